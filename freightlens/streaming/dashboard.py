"""Compare KPIs with their baselines to build dashboard rows and alerts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.functions.rules import indicator
from freightlens.functions.text import format_one_decimal
from freightlens.operators.joins import join_skewed
from freightlens.sources.schemas import DASHBOARD_METRICS
from freightlens.streaming.kpis import window_kpis
from freightlens.streaming.status import EVENT_TIME

BASELINES = ("baseline_on_time", "baseline_avg_delay")

# Allowed degradation from the baselines: a drop in on-time rate, and a rise in mean delay (hours).
ON_TIME_TOLERANCE = 0.1
DELAY_TOLERANCE_HOURS = 0.5

# Floating-point tolerance for comparing KPIs.
EPSILON = 1e-9


def is_anomaly(kpis: str = "", slack: float = 0.0) -> Column:
    """Return 1 where a KPI is worse than its baseline by more than the tolerance, otherwise 0.

    A KPI with a null baseline is never anomalous. ``kpis`` is the prefix of the KPI column names,
    and ``slack`` is added to both tolerances.
    """
    min_on_time = F.col("baseline_on_time") - ON_TIME_TOLERANCE - slack
    max_delay = F.col("baseline_avg_delay") + DELAY_TOLERANCE_HOURS + slack
    below_min_on_time = F.col(f"{kpis}on_time_percentage") < min_on_time
    return indicator(below_min_on_time | (F.col(f"{kpis}avg_delay") > max_delay))


def strictest_baselines() -> list[Column]:
    """Return aggregates for the strictest baselines in a group.

    KPIs that are anomalous against any row's baselines are also anomalous against these.
    """
    return [
        F.max("baseline_on_time").alias("baseline_on_time"),
        F.min("baseline_avg_delay").alias("baseline_avg_delay"),
    ]


def to_dashboard_rows(
    metrics: DataFrame, time_column: str, *extra_columns: Column | str
) -> DataFrame:
    """Cast KPIs and baselines to the dashboard schema, using ``time_column`` as the timestamp."""
    dashboard_columns = (
        F.col(field.name).cast(field.dataType) for field in DASHBOARD_METRICS
    )
    return metrics.withColumnRenamed(time_column, "timestamp").select(
        *dashboard_columns, *extra_columns
    )


def build_period_dashboard_rows(events: DataFrame, baselines: DataFrame) -> DataFrame:
    """Build dashboard rows for the end of each period, joining the baselines on service level."""
    service_baselines = baselines.select("service_level", *BASELINES)
    return to_dashboard_rows(
        join_skewed(window_kpis(events), service_baselines, ["service_level"]),
        "window_end",
    )


def alert_message() -> Column:
    """Return the formatted alert message, or null if any input column is null."""
    return F.concat(
        F.lit("Performance anomaly detected for "),
        "service_level",
        F.lit(" service: On-time "),
        format_one_decimal(F.col("on_time_percentage") * 100),
        F.lit("% vs baseline "),
        format_one_decimal(F.col("baseline_on_time") * 100),
        F.lit("%, Delay "),
        format_one_decimal(F.col("avg_delay")),
        F.lit("h vs baseline "),
        format_one_decimal(F.col("baseline_avg_delay")),
        F.lit("h"),
    )


def to_alert_rows(dashboard_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Convert per-event dashboard rows to the alert schema."""
    return dashboard_df.select(
        "message_id",
        "service_level",
        F.col("timestamp").alias(EVENT_TIME),
        "on_time_percentage",
        "baseline_on_time",
        "avg_delay",
        "baseline_avg_delay",
        alert_message().alias("alert_message"),
        *extra_columns,
    )
