"""Skew-tolerant joins between a fact table and a lookup table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.workspace import materialize


def join_skewed(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    *,
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``lookup_df`` to ``fact_df``, whose join keys may be skewed.

    No broadcast hint is used. Spark broadcasts ``lookup_df`` only if its size is below
    ``spark.sql.autoBroadcastJoinThreshold``; otherwise, adaptive query execution (AQE) splits the
    skewed partitions of the shuffle join. AQE can only do so if the join itself shuffles both
    sides, and plain equality would reuse the partitioning of a side just grouped by the join key.
    Keys are therefore always compared with null-safe equality, and lookup rows with null keys are
    dropped first unless ``nulls_match`` is set.
    """
    if not nulls_match:
        lookup_df = lookup_df.dropna(subset=list(on))
    key_aliases = {key: f"_side_{key}" for key in on}
    conditions = [F.equal_null(key, alias) for key, alias in key_aliases.items()]
    return fact_df.join(
        lookup_df.withColumnsRenamed(key_aliases), conditions, how
    ).drop(*key_aliases.values())


def join_group_aggregates(
    fact_df: DataFrame, aggregates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join per-group aggregates back to each row, treating null as a valid group key.

    This replaces a window aggregate, which would process each group in a single task. The
    aggregates are materialized first so that Spark can broadcast them if they are small, avoiding
    a shuffle of the fact table.
    """
    return join_skewed(fact_df, materialize(aggregates_df), keys, nulls_match=True)
