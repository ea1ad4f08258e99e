"""Single-pass aggregation over named grouping sets (sections)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.functions.rules import lookup
from freightlens.operators.versions import get_latest_records


def aggregate_by_sections(
    df: DataFrame, sections: Mapping[str, Sequence[str]], aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate ``df`` by each named grouping set in ``sections``.

    The result has a ``section`` column, every grouping column (null outside its own sections) and
    the aggregates. An empty grouping set is the grand total and returns a row even for empty input.
    """
    columns = list(
        dict.fromkeys(column for keys in sections.values() for column in keys)
    )
    names_by_id = {_grouping_id(columns, keys): name for name, keys in sections.items()}
    grouped = df.groupingSets([list(keys) for keys in sections.values()], *columns).agg(
        lookup(F.grouping_id(), names_by_id).alias("section"), *aggregates
    )
    total_name = names_by_id.get(_grouping_id(columns, ()))
    if total_name is not None:
        empty_total = df.limit(0).agg(F.lit(total_name).alias("section"), *aggregates)
        candidates = grouped.withColumn("_has_rows", F.lit(True)).unionByName(
            empty_total, allowMissingColumns=True
        )
        grouped = get_latest_records(
            candidates, ["section", *columns], ["_has_rows"]
        ).drop("_has_rows")
    return grouped.select(
        "section", *(name for name in grouped.columns if name != "section")
    )


def section(grouped: DataFrame, name: str) -> DataFrame:
    """Return the rows of one section of an ``aggregate_by_sections`` result."""
    return grouped.filter(F.col("section") == name).drop("section")


def _grouping_id(columns: Sequence[str], keys: Sequence[str]) -> int:
    """Compute Spark's grouping ID: a bitmask of the columns excluded from the grouping set."""
    return sum(
        1 << bit for bit, column in enumerate(reversed(columns)) if column not in keys
    )
