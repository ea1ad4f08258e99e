"""Delivery performance metrics for prepared shipments. Undelivered shipments count as late."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.time import iso_week, utc_day
from freightlens.operators.ranking import DEFAULT_TOP_N, descending_order, top_n_rows
from freightlens.operators.sections import aggregate_by_sections
from freightlens.operators.statistics import compute_correlations
from freightlens.shipments.prepare import CITY_LANE_KEYS
from freightlens.sources.reports import Report
from freightlens.workspace import materialize

TIME_GRAINS = ("month", "week", "day")

CORRELATION_COLUMNS = (
    "weight",
    "distance_miles",
    "declared_value",
    "revenue",
    "transit_time_hours",
    "delivery_delay_hours",
)

# A lane needs at least 1/N of all shipments to be included in the worst-lanes ranking.
MIN_LANE_SHARE_DIVISOR = 1_000


def delivery_aggregations() -> list[Column]:
    """Return aggregations for volume, on-time rate, and average transit time and delay in hours."""
    return [
        F.count("*").alias("shipment_count"),
        F.avg("is_on_time").alias("on_time_rate"),
        F.avg("transit_time_hours").alias("avg_transit_time"),
        F.avg("delivery_delay_hours").alias("avg_delay_hours"),
    ]


def aggregate_performance(shipments: DataFrame, *keys: str) -> DataFrame:
    """Aggregate delivery metrics by ``keys``, or over all shipments if no keys are given."""
    return shipments.groupBy(*keys).agg(*delivery_aggregations())


def summarize_performance(shipments: DataFrame) -> DataFrame:
    """Aggregate delivery metrics overall, by service level and, if the column exists, by weather."""
    group_columns = ["service_level"]
    if "weather_condition" in shipments.columns:
        group_columns.append("weather_condition")
    sections = {"overall": (), **{name: (name,) for name in group_columns}}
    aggregated = aggregate_by_sections(shipments, sections, delivery_aggregations())
    metric_columns = aggregated.drop("section", *group_columns).columns
    return aggregated.select(
        "section", F.coalesce(*group_columns).alias("group_value"), *metric_columns
    )


def get_top_lanes(
    lane_metrics: DataFrame, metric: str = "shipment_count", top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top city lanes by ``metric``, with a rank and a route label."""
    rank_window = Window.orderBy(*descending_order(metric, CITY_LANE_KEYS))
    return top_n_rows(lane_metrics, metric, CITY_LANE_KEYS, top_n).select(
        *CITY_LANE_KEYS,
        F.row_number().over(rank_window).alias("lane_rank"),
        F.concat("origin_city", F.lit(" to "), "destination_city").alias("route"),
        *lane_metrics.drop(*CITY_LANE_KEYS).columns,
    )


def worst_lanes(lane_metrics: DataFrame) -> DataFrame:
    """Rank all city lanes that meet the minimum shipment share by on-time rate, lowest first."""
    total_shipments = lane_metrics.agg(F.sum("shipment_count")).scalar()
    # At most MIN_LANE_SHARE_DIVISOR lanes can pass the filter, so an unpartitioned window is safe.
    rank_window = Window.orderBy("on_time_rate", *map(F.asc_nulls_last, CITY_LANE_KEYS))
    return lane_metrics.filter(
        F.col("shipment_count") * MIN_LANE_SHARE_DIVISOR >= total_shipments
    ).select(
        *CITY_LANE_KEYS,
        F.row_number().over(rank_window).alias("lane_rank"),
        *lane_metrics.drop(*CITY_LANE_KEYS).columns,
    )


def compute_delivery_trends(
    shipments: DataFrame, grains: Sequence[str] = TIME_GRAINS
) -> DataFrame:
    """Aggregate delivery metrics by month, ISO week or day of the UTC ship date, in one pass."""
    day = utc_day("shipment_date")
    day_str = day.cast("string")
    periods = {
        "month": F.substring_index(day_str, "-", 2),
        "week": iso_week(day),
        "day": day_str,
    }
    with_periods = shipments.withColumns({grain: periods[grain] for grain in grains})
    return aggregate_by_sections(
        with_periods, {grain: (grain,) for grain in grains}, delivery_aggregations()
    ).select(
        F.col("section").alias("grain"),
        F.coalesce(*grains).alias("period"),
        F.col("shipment_count").alias("shipment_volume"),
        "on_time_rate",
        "avg_transit_time",
        "avg_delay_hours",
    )


def vehicle_utilization(shipments: DataFrame) -> DataFrame:
    """Return the trip count and average weight and volume utilization per vehicle type."""
    return shipments.groupBy("vehicle_type").agg(
        F.count("*").alias("trips_count"),
        F.avg("weight_utilization").alias("avg_weight_utilization"),
        F.avg("volume_utilization").alias("avg_volume_utilization"),
    )


def metric_correlations(
    shipments: DataFrame, metric_columns: Sequence[str] = CORRELATION_COLUMNS
) -> DataFrame:
    """Compute the correlation matrix, treating transit time as null if the ship date is imputed."""
    valid_transit_time = F.when(F.col("is_dated"), F.col("transit_time_hours"))
    return compute_correlations(
        shipments.withColumn("transit_time_hours", valid_transit_time), metric_columns
    )


def performance_report(shipments: DataFrame) -> Report:
    """Build the report: summary, busiest and worst lanes, monthly trend and vehicle utilization."""
    lane_metrics = materialize(aggregate_performance(shipments, *CITY_LANE_KEYS))
    return {
        "summary": summarize_performance(shipments),
        "busiest_lanes": get_top_lanes(lane_metrics),
        "worst_lanes": worst_lanes(lane_metrics),
        "monthly_trend": compute_delivery_trends(shipments, ["month"]),
        "vehicle_utilization": vehicle_utilization(shipments),
    }
