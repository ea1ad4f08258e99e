"""Encode named columns as MLlib feature vectors.

Every category seen in training is assigned a code. Codes are stored in a lookup table and joined to
the input, so cardinality is not limited by a single machine's memory. Categories are keyed by a
hash of column name and value, which handles nulls and empty strings and keeps raw text out of saved
models.
"""

import math
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from freightlens.functions.rules import all_not_null
from freightlens.operators.joins import join_skewed
from freightlens.operators.ordered import with_row_index
from freightlens.workspace import materialize

# Prior weight, in examples, used to smooth each category's mean towards the global mean.
_SMOOTHING_EXAMPLES = 10
_FOLDS = 5


@dataclass(frozen=True)
class Features:
    """The numeric and categorical feature columns of a model."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()

    @property
    def names(self) -> tuple[str, ...]:
        """All feature column names, in feature vector order."""
        return self.numeric + self.categorical

    def are_complete(self) -> Column:
        """Check that all numeric features are non-null. Null is a valid categorical value."""
        return all_not_null(self.numeric)


@dataclass(frozen=True)
class Encoder:
    """A fitted categorical encoder, backed by a ``category`` to ``code`` lookup table.

    If ``indicators`` is set, each code indexes one of that many one-hot features, and unseen
    categories set none of them. Otherwise the code itself is the feature value, and unseen
    categories fall back to ``unseen_code``.
    """

    features: Features
    codes: DataFrame
    unseen_code: float | None = None
    indicators: int | None = None

    def transform(self, df: DataFrame, *, as_array: bool = False) -> DataFrame:
        """Add the ``features`` vector. ``as_array`` replaces dense vectors with cheaper arrays."""
        coded_df = _with_codes(df, self.features, self.codes)
        if self.indicators is None:
            return _with_dense_vector(
                coded_df, self.features, self.unseen_code, as_array
            )
        return coded_df.withColumn(
            "features", _sparse_vector(self.features, self.indicators)
        )


def fit_one_hot_encoder(train_df: DataFrame, features: Features) -> Encoder:
    """Fit a one-hot encoder for linear models, with one indicator per category."""
    if not features.categorical:
        return Encoder(features, train_df.sparkSession.range(0).toDF("category"))
    vocab_df = train_df.select(
        F.posexplode(_category_array(features)).alias("column", "category")
    )
    vocab_df = materialize(vocab_df.distinct().withColumn("all", F.lit(0)))
    indexed_df = with_row_index(vocab_df, ["all"], ["column", "category"], "code")
    codes_df = materialize(indexed_df.select("category", "code"))
    return Encoder(features, codes_df, indicators=codes_df.count())


def fit_mean_label_encoder(
    train_df: DataFrame, features: Features, *, as_array: bool = False
) -> tuple[Encoder, DataFrame]:
    """Fit a target encoder for tree models and return it with the encoded training data.

    Each category is encoded as its smoothed mean ``label``. Unlike one-hot encoding, this keeps one
    feature per column and lets a single split separate, say, all slow cities from all fast ones.
    Training examples use out-of-fold means to avoid target leakage, which would make any
    high-cardinality column look informative.
    """
    # Decimal sums are independent of row order, which keeps the model deterministic.
    label = F.col("label").try_cast("decimal(28,8)")
    prior = train_df.agg(
        F.zeroifnull(F.sum(label)).cast("double") / F.count("*")
    ).first()[0]

    def smoothed_mean(total: Column, count: Column) -> Column:
        return (total.cast("double") + _SMOOTHING_EXAMPLES * prior) / (
            count + _SMOOTHING_EXAMPLES
        )

    folds_df = train_df.withColumn(
        "_fold", F.pmod(F.xxhash64(*features.names), F.lit(_FOLDS))
    )
    category_window = Window.partitionBy("category")
    total, count = (F.sum(name).over(category_window) for name in ("total", "size"))
    means_df = materialize(
        folds_df.withColumn("label", label)
        .select(
            "label", "_fold", F.explode(_category_array(features)).alias("category")
        )
        .groupBy("category", "_fold")
        .agg(F.sum("label").alias("total"), F.count("*").alias("size"))
        .select(
            "category",
            "_fold",
            smoothed_mean(total - F.col("total"), count - F.col("size")).alias("code"),
            smoothed_mean(total, count).alias("final_code"),
            (F.col("_fold") == F.min("_fold").over(category_window)).alias("is_first"),
        )
    )
    codes_df = means_df.filter("is_first").select(
        "category", F.col("final_code").alias("code")
    )
    df = _with_codes(
        folds_df, features, means_df.select("category", "_fold", "code"), "_fold"
    )
    return Encoder(features, codes_df, prior), _with_dense_vector(
        df, features, prior, as_array
    )


def _category(name: str) -> Column:
    return F.xxhash64(F.lit(name), name)


def _category_array(features: Features) -> Column:
    return F.array(*map(_category, features.categorical)).cast("array<long>")


def _code_column_names(features: Features) -> list[str]:
    return [f"{name}__code" for name in features.categorical]


def _with_codes(
    df: DataFrame, features: Features, codes_df: DataFrame, *keys: str
) -> DataFrame:
    for name, code_col in zip(
        features.categorical, _code_column_names(features), strict=True
    ):
        keyed_df = df.withColumn("_category", _category(name))
        lookup_df = codes_df.withColumnsRenamed(
            {"category": "_category", "code": code_col}
        )
        df = join_skewed(keyed_df, lookup_df, ["_category", *keys])
    return df


def _with_dense_vector(
    coded_df: DataFrame, features: Features, unseen_code: float, as_array: bool
) -> DataFrame:
    codes = {
        name: F.coalesce(name, F.lit(unseen_code))
        for name in _code_column_names(features)
    }
    input_cols = [*features.numeric, *codes]
    if as_array:
        values = (
            F.coalesce(F.col(name).cast("double"), F.lit(math.nan))
            for name in input_cols
        )
        return coded_df.withColumns(codes).withColumn("features", F.array(*values))
    assembler = VectorAssembler(
        inputCols=input_cols, outputCol="features", handleInvalid="keep"
    )
    return assembler.transform(coded_df.withColumns(codes))


def _sparse_vector(features: Features, indicators: int) -> Column:
    """Build a sparse vector from its underlying ``VectorUDT`` struct.

    This avoids MLlib's encoder, which adds metadata for every indicator to the query plan.
    """
    numeric = [F.zeroifnull(name).cast("double") for name in features.numeric]
    hot_indices = (
        F.col(name).cast("int") + len(numeric) for name in _code_column_names(features)
    )
    indices = F.array_compact(F.array(*map(F.lit, range(len(numeric))), *hot_indices))
    ones = F.array_repeat(F.lit(1.0), F.size(indices) - len(numeric))
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(len(numeric) + indicators).alias("size"),
        indices.alias("indices"),
        F.concat(F.array(*numeric), ones).alias("values"),
    )
    vector_json = F.to_json(F.struct(vector_struct.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
