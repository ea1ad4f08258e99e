"""Parcel tracking from scan events.

A shipment's scans are deduplicated and ordered by timestamp, then by ``event_id``. Scans with a
null shipment ID or timestamp are dropped. Statuses and locations are compared by exact match.
"""

from collections.abc import Callable, Iterable, Mapping
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.functions.rules import holds, lookup
from freightlens.functions.text import format_one_decimal
from freightlens.functions.time import hours_between
from freightlens.operators.joins import join_skewed
from freightlens.operators.ordered import with_lag
from freightlens.operators.statistics import approximate_quantiles
from freightlens.operators.versions import get_latest_records
from freightlens.sources.reports import Report

SCAN_COLUMNS = ("event_id", "shipment_id", "event_timestamp", "status", "location_id")
SCAN_ORDER = ("event_timestamp", "event_id")

DELIVERED = "Delivered"
OUT_FOR_DELIVERY = "Out for delivery"
AT_FACILITY = "At facility"
IN_TRANSIT = "In transit"

MAX_SCAN_GAP_HOURS = 24

# (min, max) hours until delivery, keyed by the status of the latest scan.
HOURS_REMAINING_BY_STATUS = {
    DELIVERED: (0.0, 0.0),
    OUT_FOR_DELIVERY: (1.0, 5.0),
    AT_FACILITY: (12.0, 24.0),
}
DEFAULT_HOURS_REMAINING = (24.0, 72.0)


def filter_valid_scans(events: DataFrame) -> DataFrame:
    """Drop scans with a null shipment ID or timestamp."""
    return events.filter(F.isnotnull("shipment_id") & F.isnotnull("event_timestamp"))


def build_timeline(
    scans: DataFrame, also_previous: Mapping[str, str] | None = None
) -> DataFrame:
    """Return each scan with the previous scan's status and location and the gap in hours.

    ``also_previous`` maps additional lag column names to their source columns, which are also kept.
    """
    also_previous = also_previous or {}
    lag_columns = {
        "prev_status": "status",
        "prev_location": "location_id",
        **also_previous,
    }
    timeline = with_lag(
        filter_valid_scans(scans).select(*SCAN_COLUMNS, *also_previous.values()),
        ["shipment_id"],
        SCAN_ORDER,
        {**lag_columns, "prev_timestamp": "event_timestamp"},
    )
    gap_hours = hours_between("prev_timestamp", "event_timestamp")
    return timeline.withColumn("time_since_last_event", gap_hours).drop(
        "prev_timestamp"
    )


def is_delay(gap_hours: Column | str = "time_since_last_event") -> Column:
    """Check whether the gap since the previous scan exceeds ``MAX_SCAN_GAP_HOURS``."""
    return holds(_to_column(gap_hours) > MAX_SCAN_GAP_HOURS)


def is_status_regression(
    prev_status: Column | str = "prev_status", status: Column | str = "status"
) -> Column:
    """Check whether the status reverted from out for delivery to in transit or at facility."""
    is_earlier_stage = _to_column(status).isin(IN_TRANSIT, AT_FACILITY)
    return holds((_to_column(prev_status) == OUT_FOR_DELIVERY) & is_earlier_stage)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def anomalies(timeline: DataFrame, allowed_transitions: DataFrame) -> DataFrame:
    """Return scans with a long scan gap, an invalid location transition or a status regression."""
    transition_lookup = allowed_transitions.select(
        F.col("from_location").alias("prev_location"),
        F.col("to_location").alias("location_id"),
        "status",
        F.lit(True).alias("is_allowed"),
    ).distinct()
    subsequent_scans = timeline.filter(F.isnotnull("time_since_last_event"))
    return (
        join_skewed(
            subsequent_scans,
            transition_lookup,
            ["prev_location", "location_id", "status"],
        )
        .select(
            "event_id",
            "shipment_id",
            "event_timestamp",
            "time_since_last_event",
            is_delay().alias("is_delay"),
            F.isnull("is_allowed").alias("is_location_issue"),
            is_status_regression().alias("is_status_regression"),
        )
        .filter("is_delay OR is_location_issue OR is_status_regression")
    )


def summarize_scan_gaps_by_facility(timeline: DataFrame) -> DataFrame:
    """Summarize the hours since the previous scan by location, using approximate quantiles."""
    gap_column = "time_since_last_event"
    return (
        timeline.filter(F.isnotnull(gap_column))
        .groupBy("location_id")
        .agg(
            F.count("*").alias("gap_count"),
            F.count_if(is_delay()).alias("delay_count"),
            *approximate_quantiles(
                gap_column, {"median_gap_hours": 0.5, "p95_gap_hours": 0.95}
            ),
            F.max(gap_column).alias("max_gap_hours"),
        )
    )


def get_latest_status(events: DataFrame) -> DataFrame:
    """Return each shipment's latest scan with the minimum, midpoint and maximum hours remaining."""

    def estimate_hours_remaining(
        agg_func: Callable[[Iterable[float]], float],
    ) -> Column:
        by_status = {
            status: agg_func(bounds)
            for status, bounds in HOURS_REMAINING_BY_STATUS.items()
        }
        return lookup(F.col("status"), by_status, agg_func(DEFAULT_HOURS_REMAINING))

    return get_latest_records(
        filter_valid_scans(events), ["shipment_id"], SCAN_ORDER
    ).withColumns(
        {
            "min_hours_remaining": estimate_hours_remaining(min),
            "estimated_hours_remaining": estimate_hours_remaining(fmean),
            "max_hours_remaining": estimate_hours_remaining(max),
        }
    )


def active_shipments(events: DataFrame) -> DataFrame:
    """Return undelivered shipments flagged as on time or at risk and, independently, as delayed."""
    estimated_hours = F.col("estimated_hours_remaining")
    hours_to_deadline = F.col("promised_delivery_hours") - F.col("elapsed_hours")
    return (
        get_latest_status(events)
        .filter(F.col("status") != DELIVERED)
        .select(
            "shipment_id",
            "status",
            "location_id",
            "event_timestamp",
            estimated_hours,
            holds(estimated_hours <= hours_to_deadline).alias("on_time"),
            holds(estimated_hours > hours_to_deadline).alias("at_risk"),
            holds(F.col("event_timestamp") > F.col("promised_delivery_time")).alias(
                "delayed"
            ),
        )
    )


def customer_updates(events: DataFrame, shipments: DataFrame) -> DataFrame:
    """Build a customer message per scanned shipment; it is null if status or location is null."""
    message = F.concat(
        F.lit("Your package is currently "),
        F.lower("status"),
        F.lit(" at "),
        "location_id",
        F.lit(". Estimated delivery in "),
        format_one_decimal(F.col("estimated_hours_remaining")),
        F.lit(" hours."),
    )
    return (
        get_latest_status(events)
        .join(shipments.select("shipment_id", "customer_id"), "shipment_id")
        .select(
            "shipment_id",
            "customer_id",
            "status",
            "location_id",
            "event_timestamp",
            "estimated_hours_remaining",
            message.alias("customer_message"),
        )
    )


def build_tracking_report(
    events: DataFrame, allowed_transitions: DataFrame, shipments: DataFrame
) -> Report:
    """Build a report of scan anomalies, active shipments and customer updates."""
    return {
        "anomalies": anomalies(build_timeline(events), allowed_transitions),
        "active_shipments": active_shipments(events),
        "customer_updates": customer_updates(events, shipments),
    }
