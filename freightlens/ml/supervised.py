"""A common interface for training, saving and scoring regression and classification models."""

import logging
import math
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import (
    ProbabilisticClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from freightlens.ml import SEED
from freightlens.ml.encoding import (
    Encoder,
    Features,
    fit_mean_label_encoder,
    fit_one_hot_encoder,
)
from freightlens.ml.ensembles import (
    Ensemble,
    BinnedExamples,
    bin_examples,
    fit_boosted_trees,
    fit_forest,
)
from freightlens.workspace import cached, checkpoint, matching_paths

log = logging.getLogger(__name__)

_MAX_EXAMPLES_PER_TASK = 500_000

# Each task sends statistics for every open node, so the optimal task count scales with
# sqrt(example count / unit). Boosting runs many lightweight passes, which favours fewer tasks.
_FOREST_UNIT, _BOOSTING_UNIT = 1_000, 5_000
_MIN_TASKS = 2

# Minimum example counts for block-based training. The threshold is lower for deep trees because of
# MLlib's overhead per node and task.
_MANY_EXAMPLES = 100_000
_MANY_FOR_DEEP_TREES = 10_000
_DEEP_TREE_THRESHOLD = 10

_METADATA_SCHEMA = (
    "example_count long, numeric array<string>, categorical array<string>, "
    "unseen_code double, indicators long"
)


def linear_regression() -> Estimator:
    """Create an ordinary least squares regressor with an intercept."""
    return LinearRegression(regParam=0.0, tol=1e-9, maxIter=500)


def random_forest(trees: int = 100, depth: int = 5, seed: int = SEED) -> Estimator:
    """Create a random forest regressor."""
    return RandomForestRegressor(
        numTrees=trees, maxDepth=depth, cacheNodeIds=True, seed=seed
    )


def forest_classifier(trees: int = 100, depth: int = 5) -> Estimator:
    """Create a binary random forest classifier whose score is the positive class probability."""
    return RandomForestClassifier(
        numTrees=trees, maxDepth=depth, cacheNodeIds=True, seed=SEED
    )


def boosted_trees(trees: int = 100, depth: int = 5) -> Estimator:
    """Create a gradient-boosted tree regressor."""
    return GBTRegressor(maxIter=trees, maxDepth=depth, seed=SEED)


@dataclass(frozen=True)
class Model:
    """A fitted predictor and the feature encoder fitted on the same training data.

    Both are None if the training set was empty, in which case every prediction is null.
    """

    encoder: Encoder | None = None
    predictor: Transformer | Ensemble | None = None
    example_count: int = 0

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Score a batch or streaming DataFrame. Rows with a null numeric feature score as null."""
        if self.predictor is None:
            return df.withColumn(output_col, F.lit(None).cast("double"))
        prediction = F.col("prediction")
        if isinstance(self.predictor, ProbabilisticClassificationModel):
            # A classifier trained without positive examples has no probability for class 1.
            prediction = F.zeroifnull(F.get(vector_to_array(F.col("probability")), 1))
        encoded_df = self.encoder.transform(
            df, as_array=isinstance(self.predictor, Ensemble)
        )
        scored_df = self.predictor.transform(encoded_df)
        is_complete = self.encoder.features.are_complete()
        return scored_df.select(
            *df.columns, F.when(is_complete, prediction).alias(output_col)
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return a tree model's features ranked by importance (normalized gain)."""
        importances = []
        if self.predictor is not None:
            weights = self.predictor.featureImportances.toArray().tolist()
            importances = zip(weights, self.encoder.features.names, strict=True)
        ranked = sorted(importances, key=lambda pair: (-pair[0], pair[1]))
        columns = {
            "importance_rank": range(1, len(ranked) + 1),
            "feature": [name for _, name in ranked],
            "importance": [weight for weight, _ in ranked],
        }
        schema = "importance_rank int, feature string, importance double"
        return spark.createDataFrame(pa.table(columns), schema)

    def save(self, folder: str) -> None:
        """Save the model and its category codes as the next version in ``folder``.

        The ``description`` metadata is written last and acts as the version's commit marker.
        """
        spark = SparkSession.active()
        path = f"{folder}/version_{max(_list_versions(spark, folder), default=0) + 1}"
        metadata = dict.fromkeys(StructType.fromDDL(_METADATA_SCHEMA).names)
        metadata["example_count"] = self.example_count
        if encoder := self.encoder:
            if isinstance(self.predictor, Ensemble):
                self.predictor.save(f"{path}/ensemble")
            else:
                PipelineModel([self.predictor]).save(f"{path}/predictor")
            encoder.codes.write.parquet(f"{path}/codes")
            metadata |= asdict(encoder.features)
            metadata |= {
                "unseen_code": encoder.unseen_code,
                "indicators": encoder.indicators,
            }
        metadata_df = spark.createDataFrame(
            pa.Table.from_pylist([metadata]), _METADATA_SCHEMA
        )
        metadata_df.write.parquet(f"{path}/description")

    @classmethod
    def load(cls, folder: str) -> "Model":
        """Load the latest fully written model version."""
        spark = SparkSession.active()
        if not (versions := _list_versions(spark, folder, "/description/*.parquet")):
            raise FileNotFoundError(f"No model has been saved in {folder}")
        path = f"{folder}/version_{max(versions)}"
        meta = spark.read.parquet(f"{path}/description").first()
        if meta.numeric is None:
            return cls()
        features = Features(tuple(meta.numeric), tuple(meta.categorical))
        codes_df = spark.read.parquet(f"{path}/codes")
        encoder = Encoder(features, codes_df, meta.unseen_code, meta.indicators)
        if matching_paths(spark, f"{path}/ensemble"):
            return cls(encoder, Ensemble.load(f"{path}/ensemble"), meta.example_count)
        return cls(
            encoder,
            PipelineModel.load(f"{path}/predictor").stages[0],
            meta.example_count,
        )


def train(
    estimator: Estimator, df: DataFrame, features: Features, label_col: str
) -> Model:
    """Fit a model on all rows whose label and numeric features are non-null."""
    with cached(select_labelled_examples(df, features, label_col)) as train_df:
        if not (count := train_df.count()):
            log.warning(
                "No examples of %s to learn from; its predictions will be null",
                label_col,
            )
            return Model()
        if isinstance(estimator, LinearRegression):
            encoder = fit_one_hot_encoder(train_df, features)
            with cached(
                encoder.transform(train_df).select("features", "label")
            ) as vectors_df:
                return Model(encoder, estimator.fit(vectors_df), count)
        if use_blocks := should_train_in_blocks(estimator, count):
            encoder, binned = encode_in_blocks(train_df, features, count)
        else:
            encoder, vectors_df = encode_for_trees(estimator, train_df, features, count)
    if not use_blocks:
        return Model(encoder, estimator.fit(vectors_df), count)
    if isinstance(estimator, GBTRegressor):
        return Model(
            encoder,
            fit_boosted_trees(estimator, binned, [estimator.getMaxDepth()])[0],
            count,
        )
    return Model(encoder, fit_forest(estimator, binned), count)


def should_train_in_blocks(estimator: Estimator, count: int) -> bool:
    """Return whether the estimator and training set size qualify for block-based training.

    Only tree ensembles that set at most tree count, depth, seed and ``cacheNodeIds`` qualify. Other
    estimators fall back to MLlib, which supports all of their parameters.
    """
    if not isinstance(
        estimator, RandomForestRegressor | RandomForestClassifier | GBTRegressor
    ):
        return False
    params = {param.name for param in estimator.params if estimator.isSet(param)}
    min_rows = (
        _MANY_FOR_DEEP_TREES
        if estimator.getMaxDepth() > _DEEP_TREE_THRESHOLD
        else _MANY_EXAMPLES
    )
    return count >= min_rows and params <= {
        "numTrees",
        "maxIter",
        "maxDepth",
        "seed",
        "cacheNodeIds",
    }


def select_labelled_examples(
    df: DataFrame, features: Features, label_col: str, *keep: str
) -> DataFrame:
    """Select features, ``keep`` columns and ``label`` from rows with no null numerics or label."""
    return df.filter(features.are_complete() & F.isnotnull(label_col)).select(
        *features.names, *keep, F.col(label_col).cast("double").alias("label")
    )


def encode_for_trees(
    estimator: Estimator, train_df: DataFrame, features: Features, count: int
) -> tuple[Encoder, DataFrame]:
    """Fit a target encoder on ``count`` examples and return it with the training vectors.

    MLlib samples per partition, so the vectors are partitioned and sorted by content hash, with a
    partition count independent of cluster size. The same data then gives the same model on any
    cluster. The vectors are checkpointed because tree estimators zip them with state from earlier
    passes, so row order must survive executor loss.
    """
    encoder, encoded_df = fit_mean_label_encoder(train_df, features)
    unit = _FOREST_UNIT if estimator.hasParam("numTrees") else _BOOSTING_UNIT
    num_tasks = max(
        _MIN_TASKS, math.isqrt(count // unit), math.ceil(count / _MAX_EXAMPLES_PER_TASK)
    )
    vectors_df = _with_row_hash(encoded_df, features)
    sorted_df = vectors_df.repartition(num_tasks, "row").sortWithinPartitions("row")
    return encoder, checkpoint(sorted_df.drop("row"))


def encode_in_blocks(
    train_df: DataFrame, features: Features, count: int
) -> tuple[Encoder, BinnedExamples]:
    """Fit a target encoder on ``count`` examples and return it with the binned training blocks."""
    encoder, encoded_df = fit_mean_label_encoder(train_df, features, as_array=True)
    return encoder, bin_examples(_with_row_hash(encoded_df, features), count)


def _with_row_hash(encoded_df: DataFrame, features: Features) -> DataFrame:
    return encoded_df.select(
        "features", "label", F.xxhash64(*features.names, "label").alias("row")
    )


def _list_versions(spark: SparkSession, folder: str, holding: str = "") -> list[int]:
    paths = matching_paths(spark, f"{folder}/version_*{holding}")
    return [int(path.rpartition("/version_")[2].partition("/")[0]) for path in paths]
