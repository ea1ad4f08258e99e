"""Data quality checks on raw tables. They only count issues; the caller decides how to handle them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from freightlens.sources.reports import Report
from freightlens.sources.schema_checks import SchemaDrift
from freightlens.sources.schemas import SHIPMENT_RECORD

EARLIEST_VALID_TIME = datetime(1970, 1, 1, tzinfo=UTC)

_METRICS_SCHEMA = (
    "array<struct<check_type string, check_parameter string, issue_count bigint>>"
)


@dataclass(frozen=True)
class QualityChecks:
    """Configuration of the checks to run on a table. Unset checks are skipped."""

    not_null: Sequence[str] = ()
    value_ranges: Mapping[str, Sequence[float]] = field(default_factory=dict)
    unique_keys: Sequence[Sequence[str]] = ()
    delivery_consistency: bool = False
    expected_schema: StructType | None = None


SHIPMENT_CHECKS = QualityChecks(
    not_null=("shipment_id", "customer_id", "weight", "shipment_date"),
    value_ranges={"weight": (0, 1_000), "distance_miles": (0, 10_000)},
    unique_keys=(("shipment_id",),),
    delivery_consistency=True,
    expected_schema=SHIPMENT_RECORD,
)


def null_count(column: str) -> Column:
    """Return an aggregate that counts rows where ``column`` is null."""
    return F.count_if(F.isnull(column))


def out_of_range_count(column: str, lower_bound: float, upper_bound: float) -> Column:
    """Return an aggregate that counts values outside the inclusive range, ignoring nulls."""
    return F.count_if(~F.col(column).between(lower_bound, upper_bound))


def duplicate_count(key_columns: Sequence[str]) -> Column:
    """Return an aggregate that counts rows beyond the first per key. Null keys compare as equal."""
    return F.count("*") - F.count_distinct(F.struct(*key_columns))


def early_delivery_count() -> Column:
    """Return an aggregate that counts rows whose delivery date precedes the shipment date."""
    return F.count_if(F.col("delivery_date") < F.col("shipment_date"))


def compute_quality_metrics(df: DataFrame, checks: QualityChecks) -> DataFrame:
    """Return one row per check with its ``issue_count``, computed in a single scan."""
    counts = [("null_check", column, null_count(column)) for column in checks.not_null]
    counts += [
        ("value_range", column, out_of_range_count(column, *bounds))
        for column, bounds in checks.value_ranges.items()
    ]
    counts += [
        ("duplicate_check", ",".join(key), duplicate_count(key))
        for key in checks.unique_keys
    ]
    if checks.delivery_consistency:
        counts.append(("delivery_consistency", "delivery_date", early_delivery_count()))

    metrics = F.array(
        *(
            F.struct(F.lit(check_type), F.lit(param), count)
            for check_type, param, count in counts
        )
    )
    return df.agg(metrics.cast(_METRICS_SCHEMA).alias("metrics")).select(
        F.inline("metrics")
    )


def build_quality_report(
    df: DataFrame, checks: QualityChecks = SHIPMENT_CHECKS
) -> Report:
    """Build a report of quality ``metrics``, plus schema drift if an expected schema is set."""
    report = {"metrics": compute_quality_metrics(df, checks)}
    if checks.expected_schema is not None:
        drift = SchemaDrift(checks.expected_schema, df.schema)
        report["schema_findings"] = drift.findings(df.sparkSession)
        report["schema_verdict"] = drift.verdict(df.sparkSession)
    return report


def count_invalid_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count null and pre-1970 values (a sign of a clock reset) in each timestamp column."""
    counts = [
        F.struct(
            F.lit(column).alias("column_name"),
            null_count(column).alias("null_count"),
            F.count_if(F.col(column) < F.lit(EARLIEST_VALID_TIME)).alias(
                "too_early_count"
            ),
        )
        for column in columns
    ]
    return (
        df.agg(F.array(*counts).alias("counts"))
        .select(F.inline("counts"))
        .withColumn("invalid_count", F.col("null_count") + F.col("too_early_count"))
    )


def count_orphan_rows(
    fact_df: DataFrame, reference_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row with the total ``fact_rows`` and the number of ``orphan_rows``.

    An orphan's key is null or missing from ``reference_df``. Both sides are reduced to one row per
    key first, so hot keys cannot skew the join.
    """
    reference_keys = (
        reference_df.select(*keys).distinct().withColumn("_known", F.lit(True))
    )
    orphan_count = F.when(F.isnull("_known"), F.col("count"))
    return (
        fact_df.groupBy(*keys)
        .count()
        .join(reference_keys, list(keys), "left")
        .agg(
            F.zeroifnull(F.sum("count")).alias("fact_rows"),
            F.zeroifnull(F.sum(orphan_count)).alias("orphan_rows"),
        )
    )
