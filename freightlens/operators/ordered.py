"""Ordered window operations on groups that may be too large for one task.

A window sorts each group in a single task. These operators first split large groups into slices
(contiguous ranges of the sort order) and run the window per slice. State from preceding slices
(their last row or running total) is propagated separately.

Slice boundaries are randomly sampled rows, so they adapt to the data distribution. They only
affect load balancing: any choice of boundaries gives the same, complete result.

The input is scanned several times and must be deterministic. Pass a materialized table or a cheap
projection of one. Order columns sort ascending with nulls first.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.operators.joins import join_skewed
from freightlens.workspace import materialize

# Target rows per slice. Slices grow larger once there are enough of them for the cluster.
SLICE_ROWS_SETTING = "spark.freightlens.sliceRows"
DEFAULT_SLICE_ROWS = 20_000

_SLICES_PER_PARTITION = 16
_MAX_BOUNDARIES = 65_535
_MIN_BOUNDARIES_PER_GROUP = 4
_SLICE_COLUMN = "_slice"
_TASK_COLUMN = "_task"


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lag_columns: Mapping[str, str],
) -> DataFrame:
    """Add values from the previous row in each group, or nulls for the first row.

    ``lag_columns`` maps each output column to its source column. The last ``order_by`` column must
    be a non-null row ID. Rows that share an ID are treated as duplicates, and only one is kept.
    """
    id_column = order_by[-1]
    boundaries = _sample_boundaries(df, keys, order_by)
    if boundaries is None:
        sliced = df.withColumn("_lent", F.lit(0))
        window = Window.partitionBy(*keys).orderBy(*order_by)
    else:
        # A boundary row ends its slice and is replicated into the next to supply its first lag.
        # It also replaces all its duplicates, so a heavily duplicated row cannot skew the shuffle.
        interior_rows = df.join(
            F.broadcast(boundaries.select(id_column)), id_column, "left_anti"
        )
        overlap_rows = boundaries.withColumn("_lent", F.explode(F.lit([0, 1])))
        combined = interior_rows.withColumn("_lent", F.lit(0)).unionByName(overlap_rows)
        sliced = _with_slice_id(combined, boundaries, [*keys, *order_by])
        sliced = _repartition_slices(
            sliced.withColumn(_SLICE_COLUMN, F.col(_SLICE_COLUMN) + F.col("_lent")),
            keys,
        )
        window = Window.partitionBy(*keys, _SLICE_COLUMN, _TASK_COLUMN).orderBy(
            *order_by
        )

    lag_exprs = {
        name: F.lag(source).over(window) for name, source in lag_columns.items()
    }
    is_duplicate = F.equal_null(F.lag(id_column).over(window), id_column)
    return (
        sliced.withColumns({**lag_exprs, "_is_copy": is_duplicate})
        .filter("_lent = 0 AND NOT _is_copy")
        .select(*df.columns, *lag_columns)
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_column: str,
) -> DataFrame:
    """Add the sum of ``value``, a non-null integer, over the preceding rows in each group.

    ``order_by`` must be unique within each group. If ``keys`` is empty, the table is one group.
    """
    boundaries = _sample_boundaries(df, keys, order_by)
    if boundaries is None:
        return df.withColumn(
            output_column, _exclusive_prefix_sum(value, keys, order_by)
        )

    sliced = _with_slice_id(df, boundaries, [*keys, *order_by])
    slice_key = F.struct(*keys, _SLICE_COLUMN)
    # A group's first slice has no offset, so there is at most one offset per boundary.
    offsets = (
        sliced.groupBy(*keys, _SLICE_COLUMN)
        .agg(F.sum(value).alias("_amount"))
        .select(
            slice_key.alias("_slice_key"),
            _exclusive_prefix_sum(F.col("_amount"), keys, [_SLICE_COLUMN]).alias(
                "_offset"
            ),
        )
        .filter("_offset != 0")
    )
    return (
        _repartition_slices(sliced, keys)
        .withColumn(
            output_column,
            _exclusive_prefix_sum(
                value, [*keys, _SLICE_COLUMN, _TASK_COLUMN], order_by
            ),
        )
        .join(F.broadcast(offsets), slice_key == F.col("_slice_key"), "left")
        .select(
            *df.columns,
            (F.col(output_column) + F.zeroifnull("_offset")).alias(output_column),
        )
    )


def with_row_index(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add a consecutive, zero-based row index within each group."""
    return with_exclusive_prefix_sum(df, keys, order_by, F.lit(1), output_column)


def with_rank(df: DataFrame, order_by: Sequence[str], output_column: str) -> DataFrame:
    """Add a global rank: 1 plus the number of rows that sort earlier, so ties share a rank."""
    value_counts = materialize(df.groupBy(*order_by).count())
    prefix_counts = with_exclusive_prefix_sum(
        value_counts, [], order_by, F.col("count"), "_earlier"
    )
    rank = (F.col("_earlier") + 1).alias(output_column)
    return join_skewed(
        df, prefix_counts.select(*order_by, rank), order_by, nulls_match=True
    )


def _exclusive_prefix_sum(
    value: Column, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value).over(window) - value


def _sample_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame | None:
    """Sample up to ``_MAX_BOUNDARIES`` distinct rows from large groups; None if none is large."""
    spark = df.sparkSession
    row_count = df.count()
    sample_size = min(
        row_count // int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))),
        int(spark.conf.get("spark.sql.shuffle.partitions")) * _SLICES_PER_PARTITION,
        _MAX_BOUNDARIES // 2,
    )
    if sample_size < _MIN_BOUNDARIES_PER_GROUP:
        return None
    # Collect to the driver so that task retries and all downstream uses see the same boundaries.
    boundaries = (
        df.sample(sample_size / row_count, seed=0)
        .withColumn("_draws", F.count("*").over(Window.partitionBy(*keys)))
        .filter(F.col("_draws") >= _MIN_BOUNDARIES_PER_GROUP)
        .dropDuplicates([*keys, *order_by])
        .drop("_draws")
        .limit(_MAX_BOUNDARIES)
        .toArrow()
    )
    return spark.createDataFrame(boundaries, df.schema) if boundaries.num_rows else None


def _with_slice_id(
    df: DataFrame, boundaries: DataFrame, sort_columns: Sequence[str]
) -> DataFrame:
    """Add a slice ID: the number of boundaries that sort before the row, found by binary search."""
    sort_key = F.struct(*sort_columns)
    sorted_boundaries = boundaries.agg(F.sort_array(F.collect_list(sort_key))).scalar()
    slice_id = F.col(_SLICE_COLUMN)
    df = df.withColumn(_SLICE_COLUMN, F.lit(0))
    for bit in reversed(range(boundaries.count().bit_length())):
        candidate_id = slice_id + 2**bit
        is_past_boundary = F.get(sorted_boundaries, candidate_id - 1) < sort_key
        df = df.withColumn(
            _SLICE_COLUMN, F.when(is_past_boundary, candidate_id).otherwise(slice_id)
        )
    # The generator acts as an optimization barrier. Without it, Catalyst would inline the search
    # steps into any join key or filter on the slice ID, tripling the expression size per step.
    return df.withColumn(_SLICE_COLUMN, F.explode(F.array(slice_id)))


def _repartition_slices(sliced: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign each group's slices to partitions round-robin to avoid skew from hash collisions.

    A window with the added ``_TASK_COLUMN`` among its partition keys needs no further shuffle.
    """
    num_partitions = int(sliced.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group_hash = F.hash(F.lit(0), *keys).cast("long")
    partition_id = F.pmod(
        group_hash + F.col(_SLICE_COLUMN), F.lit(num_partitions)
    ).cast("int")
    return sliced.withColumn(_TASK_COLUMN, partition_id).repartitionById(
        num_partitions, _TASK_COLUMN
    )
