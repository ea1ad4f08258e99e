"""Tests for block-based tree ensemble training, used for large datasets, and parity with MLlib."""

import random

import numpy as np
import pytest
from pyspark.ml import Estimator
from pyspark.sql import functions as F

from freightlens.ml import ensembles, supervised, trees
from freightlens.ml.encoding import Features
from freightlens.ml.supervised import boosted_trees, random_forest, train
from freightlens.sources.streams import write_stream
from tests.builders import collect_by_key, create_df

SCHEMA = "id int, x double, noise double, kind string, y double"
FEATURES = Features(("x", "noise"), ("kind",))
EFFECTS = {"plain": 0, "slow": 20, None: -20}


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic data whose label is approximately ``x + EFFECTS[kind]``."""
    rng, rows = random.Random(3), []
    for row_id in range(1_200):
        x = rng.randrange(20)
        kind = rng.choice(list(EFFECTS))
        rows.append(
            (row_id, x, rng.randrange(20), kind, x + EFFECTS[kind] + rng.random())
        )
    return create_df(spark, SCHEMA, rows)


@pytest.fixture
def in_blocks(monkeypatch):
    """Force block-based training on small datasets and disable MLlib's ``Estimator.fit``."""
    monkeypatch.setattr(supervised, "_MANY_EXAMPLES", 1)
    monkeypatch.setattr(ensembles, "_BLOCK_ROWS", 400)
    monkeypatch.delattr(Estimator, "fit")


def collect_predictions(model, df):
    return collect_by_key(model.score(df, "guess"), "id", "guess")


def test_streaming_predictions_match_batch(spark, planted, in_blocks, tmp_path):
    model = train(random_forest(5, 3), planted, FEATURES, "y")
    planted.write.parquet(f"{tmp_path}/in")
    scored = model.score(
        spark.readStream.schema(SCHEMA).parquet(f"{tmp_path}/in"), "guess"
    )
    write_stream(
        scored, "parquet", f"{tmp_path}/state", path=f"{tmp_path}/out"
    ).awaitTermination()
    assert collect_by_key(
        spark.read.parquet(f"{tmp_path}/out"), "id", "guess"
    ) == collect_predictions(model, planted)


def test_feature_importances_reflect_effect_sizes(spark, planted, in_blocks):
    ranking = (
        train(random_forest(20), planted, FEATURES, "y").importances(spark).collect()
    )
    assert [row.feature for row in ranking] == ["kind", "x", "noise"]
    assert sum(row.importance for row in ranking) == pytest.approx(1)


@pytest.mark.parametrize("learner", [random_forest, boosted_trees])
def test_save_and_load_preserves_predictions(planted, in_blocks, tmp_path, learner):
    model = train(learner(3, 2), planted, FEATURES, "y")
    model.save(str(tmp_path))
    assert collect_predictions(
        supervised.Model.load(str(tmp_path)), planted
    ) == collect_predictions(model, planted)


def test_forest_is_independent_of_partitioning_and_batching(
    planted, in_blocks, monkeypatch
):
    expected = collect_predictions(
        train(random_forest(4, 3), planted, FEATURES, "y"), planted
    )
    monkeypatch.setattr(ensembles, "_MAX_ROWS_PER_TASK", 400)
    monkeypatch.setattr(ensembles, "_MAX_NODES_PER_JOB", 6)
    monkeypatch.setattr(ensembles, "_MAX_UNSHUFFLED_CELLS", 0)
    repartitioned_model = train(
        random_forest(4, 3), planted.repartition(5), FEATURES, "y"
    )
    assert collect_predictions(repartitioned_model, planted) == expected


def test_predictions_for_unseen_rows_stay_within_label_range(spark, planted, in_blocks):
    model = train(random_forest(5, 4), planted, FEATURES, "y")
    df = create_df(
        spark, SCHEMA, [(1, 1e9, 0, "unseen"), (2, -1e9, 0, None), (3, None, 0, "slow")]
    )
    predictions = collect_predictions(model, df.drop("y"))
    assert predictions.pop(3) is None
    min_label, max_label = planted.agg(F.min("y"), F.max("y")).first()
    assert all(
        min_label <= prediction <= max_label for prediction in predictions.values()
    )


def test_boosted_tree_predictions_match_mllib(planted, request, monkeypatch):
    mllib_predictions = collect_predictions(
        train(boosted_trees(5, 3), planted, FEATURES, "y"), planted
    )
    request.getfixturevalue("in_blocks")
    monkeypatch.setattr(ensembles, "_ROUNDS_PER_CHECKPOINT", 2)
    model = train(boosted_trees(5, 3), planted, FEATURES, "y")
    assert collect_predictions(model, planted) == pytest.approx(mllib_predictions)


def test_classifier_probabilities_are_close_to_mllib(planted, request):
    labelled = planted.withColumn("y", (F.col("y") + F.col("id") % 30 > 25).cast("int"))

    def train_and_predict():
        learner = supervised.forest_classifier(60, 4)
        return collect_predictions(train(learner, labelled, FEATURES, "y"), labelled)

    mllib_probs = train_and_predict()
    request.getfixturevalue("in_blocks")
    assert (
        np.mean(
            [abs(prob - mllib_probs[key]) for key, prob in train_and_predict().items()]
        )
        < 0.03
    )


def test_block_encoding_skips_vector_assembly_and_uses_one_partition_per_core(
    spark, planted, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(ensembles, "_BLOCK_ROWS", 600 // cores)
    monkeypatch.delattr("freightlens.ml.encoding.VectorAssembler")
    examples = supervised.select_labelled_examples(planted, FEATURES, "y")
    blocks = supervised.encode_in_blocks(examples, FEATURES, 1_200)[1].blocks
    block_ids, _, labels = zip(*blocks.collect(), strict=True)
    assert (
        blocks.getNumPartitions()
        == cores
        < len(set(map(tuple, block_ids)))
        == len(block_ids)
    )
    assert sorted(np.concatenate(labels)) == pytest.approx(
        sorted(r.y for r in planted.collect())
    )


def test_scoring_skips_vector_assembly_and_matches_mean_tree_prediction(
    spark, planted, in_blocks, request
):
    model = train(random_forest(6, 8), planted, FEATURES, "y")
    edge_cases = create_df(
        spark, SCHEMA, [(-1, float("nan"), -0.0, "unseen"), (-2, 3, float("inf"), None)]
    )
    df = planted.union(edge_cases).repartition(1)
    forest = model.predictor
    ids, vectors = zip(*model.encoder.transform(df).select("id", "features").collect())
    bins = trees.to_bins(
        np.array([vector.toArray() for vector in vectors]), forest.edges
    )
    expected = dict(
        zip(ids, sum(trees.predict(tree, bins, [8])[0] for tree in forest.trees) / 6)
    )
    assert (
        collect_by_key(
            forest.transform(model.encoder.transform(df)), "id", "prediction"
        )
        == expected
    )

    batch_size_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    request.addfinalizer(lambda: spark.conf.unset(batch_size_key))
    spark.conf.set(batch_size_key, 70)
    request.getfixturevalue("monkeypatch").delattr(
        "freightlens.ml.encoding.VectorAssembler"
    )
    assert collect_predictions(model, df) == expected
    assert collect_predictions(model, df.filter("id < -2")) == {}


def test_partition_plan_uses_all_cores_and_limits_replication_of_large_datasets():
    def plan_shards_and_replicas(num_rows, depth):
        return ensembles._plan_partitions(num_rows, size=100, depth=depth, cores=12)

    assert plan_shards_and_replicas(200_000, 10) == (2, 6)
    assert plan_shards_and_replicas(5_000_000, 10) == (12, 1)
    assert plan_shards_and_replicas(30_000_000, 10) == (24, 1)
    assert plan_shards_and_replicas(5_000_000, 15) == (3, 4)
