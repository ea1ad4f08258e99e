"""Descriptive statistics: box plot summaries, approximate quantiles, correlations and z-scores."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.functions.rules import all_not_null
from freightlens.operators.joins import join_group_aggregates
from freightlens.operators.ordered import with_exclusive_prefix_sum
from freightlens.workspace import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1_000

_IQR_MULTIPLIER = 1.5
_FENCE_TOLERANCE = 1e-6


def approximate_quantiles(
    value_column: str, probabilities: Mapping[str, float]
) -> list[Column]:
    """Return one named quantile aggregate per probability, all from the same mergeable sketch."""
    quantiles = F.percentile_approx(
        value_column, list(probabilities.values()), SKETCH_ACCURACY
    )
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]


def compute_box_plot_statistics(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Compute exact quartiles, whiskers and the outlier count for each group, ignoring nulls.

    Spark's exact ``percentile`` holds all values of a group in one buffer. To avoid this, distinct
    values are ranked in slices and each quartile is looked up by rank.
    """
    value_counts = materialize(
        df.filter(F.col(value_column).isNotNull())
        .groupBy(*keys, F.col(value_column).alias("value"))
        .count()
    )
    value, frequency = F.col("value"), F.col("count")
    group_sizes = value_counts.groupBy(*keys).agg(F.sum(frequency).alias("value_count"))
    ranked = with_exclusive_prefix_sum(
        value_counts, keys, ["value"], frequency, "below"
    )
    quartiles = (
        join_group_aggregates(ranked, group_sizes, keys)
        .groupBy(*keys, "value_count")
        .agg(
            *(
                _interpolated_quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            )
        )
    )

    fence_offset = _IQR_MULTIPLIER * (F.col("q3") - F.col("q1")) + _FENCE_TOLERANCE
    is_inlier = value.between(F.col("q1") - fence_offset, F.col("q3") + fence_offset)
    return (
        join_group_aggregates(value_counts, quartiles, keys)
        .groupBy(*quartiles.columns)
        .agg(
            F.min(F.when(is_inlier, value)).alias("lower_whisker"),
            F.max(F.when(is_inlier, value)).alias("upper_whisker"),
            F.sum(F.when(is_inlier, 0).otherwise(frequency)).alias("outlier_count"),
        )
    )


def _interpolated_quantile(probability: float) -> Column:
    """Aggregate ranked values, interpolating at zero-based position ``probability * (n - 1)``."""
    position = probability * (F.col("value_count") - 1)
    lower = F.max(F.when(F.col("below") <= F.floor(position), F.col("value")))
    upper = F.max(F.when(F.col("below") <= F.ceil(position), F.col("value")))
    return lower + (upper - lower) * (position - F.floor(position))


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation matrix in one pass, with one row per ordered column pair.

    Each pair uses the rows where both columns are non-null. The coefficient is null if either
    column is constant over those rows.
    """
    pairs = list(combinations_with_replacement(columns, 2))
    stack_args = ", ".join(
        f"{index}, double(nvl2(`{b}`, `{a}`, NULL)), double(nvl2(`{a}`, `{b}`, NULL))"
        for index, (a, b) in enumerate(pairs)
    )
    # Rounding error can give a constant column nonzero variance, so check its range instead.
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    # Unlike corr(), this does not raise on a constant column in ANSI mode.
    pearson = F.try_divide(
        F.covar_pop("x", "y"), F.sqrt(F.var_pop("x") * F.var_pop("y"))
    )
    names = F.lit([list(pair) for pair in pairs])[F.col("pair")]
    # An all-null row does not affect the aggregates, but keeps every pair when the input is empty.
    null_row = df.sparkSession.range(1, numPartitions=1).select()
    return (
        df.select(*columns)
        .unionByName(null_row, allowMissingColumns=True)
        .selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair, x, y)")
        .groupBy("pair")
        .agg(
            F.count("x").alias("pair_count"),
            F.when(both_vary, pearson).alias("correlation"),
        )
        .withColumn(
            "names", F.explode(F.array_distinct(F.array(names, F.reverse(names))))
        )
        .selectExpr(
            "names[0] AS column_a", "names[1] AS column_b", "pair_count", "correlation"
        )
    )


def with_z_scores(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add each column's z-score as ``z_<column>``, using the sample standard deviation.

    Rows with a null in any of ``columns`` are excluded from the statistics and get null z-scores.
    A constant column has a z-score of 0.
    """
    is_complete = all_not_null(columns)
    moments = [
        F.struct(
            F.avg(name).alias("mean"),
            F.when(F.min(name) < F.max(name), F.stddev_samp(name)).alias("spread"),
        ).alias(name)
        for name in columns
    ]
    global_moments = df.filter(is_complete).agg(F.struct(*moments)).scalar()

    def compute_z_score(name: str) -> Column:
        column_moments = F.col("_moments")[name]
        z_score = F.try_divide(
            F.col(name) - column_moments["mean"], column_moments["spread"]
        )
        return F.when(is_complete, F.zeroifnull(z_score))

    return (
        df.withColumn("_moments", global_moments)
        .withColumns({f"z_{name}": compute_z_score(name) for name in columns})
        .drop("_moments")
    )
