import random

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from freightlens.ml import encoding
from freightlens.ml.clustering import cluster
from freightlens.ml.encoding import Features
from freightlens.ml.supervised import (
    Model,
    forest_classifier,
    random_forest,
    train,
)
from tests.builders import (
    collect_by_key,
    get_executed_plan,
    create_df,
    run_in_background,
    records,
)
from tests.sql_comparison import assert_same_rows

SCHEMA = "id int, x double, noise double, kind string, y double"
FEATURES = Features(("x", "noise"), ("kind",))
EFFECTS = {"plain": 0, "": 0, "it's \\ ${odd} __THIS__": 20, None: -20}


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic data labelled ``2 * x + EFFECTS[kind]``, plus two incomplete rows."""
    rng = random.Random(1)
    rows = []
    for row_id in range(600):
        x = rng.uniform(0, 10)
        kind = rng.choice(list(EFFECTS))
        rows.append((row_id, x, rng.random(), kind, 2 * x + EFFECTS[kind]))
    return create_df(
        spark, SCHEMA, [*rows, (600, None, 0, "plain", 1e9), (601, 1, 0, "plain", None)]
    )


def test_cache_eviction_during_training_does_not_change_predictions(spark, planted):
    def train_and_predict():
        return (
            train(random_forest(10, 8), planted, FEATURES, "y")
            .score(planted, "guess")
            .toArrow()
        )

    expected = train_and_predict()
    with run_in_background({"disturbed": train_and_predict}) as futures:
        while not futures["disturbed"].done():
            for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                rdd.unpersist()
        assert_same_rows(futures["disturbed"].result(), expected)


def test_feature_importances_are_named_and_ranked(spark, planted):
    ranking = records(
        train(random_forest(20), planted, FEATURES, "y").importances(spark)
    )
    assert [row["feature"] for row in ranking] == ["kind", "x", "noise"]
    assert sum(row["importance"] for row in ranking) == pytest.approx(1)


def test_high_cardinality_categories_get_distinct_encodings(spark):
    cities = spark.range(3_000).select(F.col("id").cast("string").alias("city"))
    examples = cities.withColumn("label", F.col("city").cast("double"))
    features = Features((), ("city",))
    unseen = create_df(spark, "city string", [("unseen",)])
    target_encoder, _ = encoding.fit_mean_label_encoder(examples, features)
    for encoder in (target_encoder, encoding.fit_one_hot_encoder(examples, features)):
        vectors = encoder.transform(cities.union(unseen)).select("features")
        assert vectors.distinct().count() == 3_001
    assert target_encoder.transform(unseen).first().features[0] == 1_499.5


def test_target_leakage_does_not_inflate_random_category_importance(spark):
    rng = random.Random(2)
    xs = [rng.random() for _ in range(4_000)]
    rows = [
        (0, x, rng.random(), str(rng.randrange(800)), x + rng.gauss(0, 0.3)) for x in xs
    ]
    model = train(random_forest(20), create_df(spark, SCHEMA, rows), FEATURES, "y")
    importance = collect_by_key(model.importances(spark), "feature", "importance")
    assert importance["kind"] < 2 * importance["noise"] < 0.2


def test_model_is_independent_of_parallelism_and_partitioning(planted, monkeypatch):
    def train_and_predict(cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        model = train(random_forest(5), planted.repartition(cores), FEATURES, "y")
        return model.score(planted, "p")

    assert_same_rows(train_and_predict(2), train_and_predict(13))


@pytest.mark.parametrize("label", [0, 1])
def test_classifier_handles_single_training_example(spark, label):
    df = create_df(spark, SCHEMA, [(1, 1, 1, "a", label)])
    assert (
        train(forest_classifier(30), df, FEATURES, "y").score(df, "p").first().p
        == label
    )


def test_model_trained_on_empty_data_predicts_null(spark, planted, tmp_path):
    train(random_forest(), planted.filter("id < 0"), FEATURES, "y").save(
        str(tmp_path / "model")
    )
    model = Model.load(str(tmp_path / "model"))
    assert model.score(planted, "guess").agg(
        F.count("guess"), F.count("*")
    ).first() == (0, 602)
    assert model.importances(spark).count() == 0


@pytest.mark.parametrize(("spots", "clusters"), [(0, 0), (1, 1), (3, 3), (10, 10)])
def test_distinct_points_get_separate_clusters_despite_skew(spark, spots, clusters):
    points = [
        (10.0**-i, 0.0) for i in range(spots) for _ in range(500 if i == 0 else 1)
    ]
    df = create_df(spark, "x double, y double", [*points, (None, 1.0)])
    assigned = cluster(df, ["x", "y"], 10).assign(df, "cluster").distinct()
    cluster_by_x = collect_by_key(assigned, "x", "cluster")
    assert cluster_by_x.pop(None) is None
    assert sorted(cluster_by_x.values()) == list(range(clusters))


def test_label_is_cast_to_decimal_before_exploding_categories(spark, monkeypatch):
    plans = []

    def capture_plan(df):
        plans.append(get_executed_plan(df))
        return df

    monkeypatch.setattr(encoding, "materialize", capture_plan)
    examples = create_df(
        spark, "a string, b string, label double", [("x", "y", 1), ("x", None, 4)]
    )
    encoder, _ = encoding.fit_mean_label_encoder(examples, Features((), ("a", "b")))
    post_explode_plan, _ = plans[0].split("Generate explode")
    assert "as decimal(28,8)" not in post_explode_plan
    assert sorted(row.code for row in encoder.codes.collect()) == [
        26 / 11,
        2.5,
        29 / 11,
    ]
