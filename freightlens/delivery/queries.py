"""Delivery analytics queries over the tables in a data directory."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.concurrency import map_concurrently
from freightlens.delivery import performance, tracking, weather
from freightlens.operators.ranking import DEFAULT_TOP_N
from freightlens.shipments.prepare import (
    CITY_LANE_KEYS,
    prepare_shipments,
    read_prepared,
    write_prepared,
)
from freightlens.sources.reports import write_report
from freightlens.tables import HISTORY_END, TableCatalog
from freightlens.workspace import materialize, new_scratch_path


def performance_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Write the performance report for the prepared shipments table as JSON; return its summary.

    The table is read from ``prepared_dir`` if given. Otherwise it is prepared and written first.
    """
    report_dir = output_dir or new_scratch_path(spark, "performance")
    if prepared_dir is None:
        tables = TableCatalog(spark, data_dir)
        shipments = write_prepared(
            prepare_shipments(tables.raw("shipments"), tables.as_of), report_dir
        )
    else:
        shipments = read_prepared(spark, prepared_dir)
    return write_report(
        performance.performance_report(shipments), report_dir, as_json=True
    )["summary"]


def service_level_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery metrics per service level, sorted by descending on-time rate."""
    by_service = performance.aggregate_performance(
        TableCatalog(spark, data_dir).shipments(), "service_level"
    )
    return by_service.orderBy(F.desc("on_time_rate"), "service_level")


def busiest_lanes(
    spark: SparkSession,
    data_dir: str,
    metric: str = "shipment_count",
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the top city lanes by ``metric`` (shipment count by default), with chart labels."""
    lane_metrics = performance.aggregate_performance(
        TableCatalog(spark, data_dir).shipments(), *CITY_LANE_KEYS
    )
    return performance.get_top_lanes(lane_metrics, metric, top_n)


def worst_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all city lanes that meet the minimum shipment share by on-time rate, lowest first."""
    lane_metrics = performance.aggregate_performance(
        TableCatalog(spark, data_dir).shipments(), *CITY_LANE_KEYS
    )
    return performance.worst_lanes(materialize(lane_metrics))


def delivery_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipment volume and delivery metrics by month, week and day."""
    return performance.compute_delivery_trends(
        TableCatalog(spark, data_dir).shipments()
    )


def vehicle_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and average weight and volume utilization per vehicle type."""
    return performance.vehicle_utilization(TableCatalog(spark, data_dir).shipments())


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix of the main shipment metrics."""
    return performance.metric_correlations(TableCatalog(spark, data_dir).shipments())


def shipment_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each shipment to the weather observed in its origin city on the ship date."""
    tables = TableCatalog(spark, data_dir)
    return weather.with_observed_weather(
        tables.shipments(), tables.raw("city_weather")
    ).select(
        "shipment_id",
        "origin_city",
        F.col("weather_date").alias("shipment_day"),
        "observed_weather",
        "weather_condition",
    )


def observed_weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivery metrics by the weather observed at the origin."""
    tables = TableCatalog(spark, data_dir)
    shipments_with_weather = weather.with_observed_weather(
        tables.shipments(), tables.raw("city_weather")
    )
    return performance.aggregate_performance(
        shipments_with_weather, "weather_condition"
    )


def weather_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the weather report and return the recommended contingency for each delivery."""
    tables = TableCatalog(spark, data_dir)
    report = weather.build_weather_report(
        tables.shipments(), tables.raw("city_weather")
    )
    return write_report(report, output_dir)["contingencies"]


def tracking_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scan with the previous scan's status and location and the gap in hours."""
    return tracking.build_timeline(TableCatalog(spark, data_dir).raw("tracking_events"))


def tracking_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scans with a long scan gap, an invalid location transition or a status regression."""
    tables = TableCatalog(spark, data_dir)
    timeline = tracking.build_timeline(tables.raw("tracking_events"))
    return tracking.anomalies(timeline, tables.rules("move"))


def facility_scan_gaps_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and p95 hours since the previous scan for each facility."""
    return tracking.summarize_scan_gaps_by_facility(tracking_timeline(spark, data_dir))


def delivery_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, estimated and maximum hours to delivery for each scanned shipment."""
    return tracking.get_latest_status(
        TableCatalog(spark, data_dir).raw("tracking_events")
    ).select(
        "shipment_id",
        "status",
        "event_timestamp",
        "min_hours_remaining",
        "estimated_hours_remaining",
        "max_hours_remaining",
    )


def active_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag undelivered shipments as on time, at risk or delayed based on their latest scan."""
    return tracking.active_shipments(
        TableCatalog(spark, data_dir).raw("tracking_events")
    )


def tracking_customer_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a delivery estimate and customer message based on each shipment's latest scan."""
    tables = TableCatalog(spark, data_dir)
    return tracking.customer_updates(tables.raw("tracking_events"), tables.shipments())
