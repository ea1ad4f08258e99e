"""Decoding and enrichment of status messages from the live vehicle feed, in a stream or a batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from freightlens.functions.rules import indicator
from freightlens.functions.text import parse_json_object
from freightlens.functions.time import hours_between, parse_zoned_timestamp
from freightlens.operators.joins import join_skewed
from freightlens.sources.schemas import STATUS_PAYLOAD
from freightlens.sources.streams import write_stream
from freightlens.workspace import materialize

EVENT_TIME = "current_status_time"

DELAYED_ABOVE_HOURS = 1


def decode(messages: DataFrame) -> DataFrame:
    """Parse each message's JSON payload into columns and add the delay.

    Messages whose payload is not a complete JSON object are dropped. Missing fields and timestamps
    without a time zone become null.
    """
    payloads = F.array_compact(F.array(parse_json_object("payload", STATUS_PAYLOAD)))
    timestamps = {
        name: parse_zoned_timestamp(F.col(name))
        for name in (EVENT_TIME, "expected_status_time")
    }
    delay = hours_between("expected_status_time", EVENT_TIME)
    return (
        messages.select("message_id", "received_at", F.inline(payloads))
        .withColumns(timestamps)
        .withColumns(
            {
                "current_delay": delay,
                "is_delayed": indicator(delay > DELAYED_ABOVE_HOURS),
            }
        )
    )


def with_service(events: DataFrame, service_rules: DataFrame) -> DataFrame:
    """Add the service level and its baselines by joining the rules on ``service_level_id``."""
    service_levels = service_rules.withColumnRenamed("level_id", "service_level_id")
    return join_skewed(events, service_levels, ["service_level_id"])


def with_vehicle(events: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Join a snapshot of the current vehicle data, materialized to avoid recomputing it per batch."""
    return join_skewed(events, materialize(vehicles), ["vehicle_id"])


def parse_status_events(messages: DataFrame, service_rules: DataFrame) -> DataFrame:
    """Return decoded messages that have an event time, with their delay and service level."""
    return with_service(decode(messages).filter(F.isnotnull(EVENT_TIME)), service_rules)


def start_enrichment(
    messages: DataFrame,
    vehicles: DataFrame,
    service_rules: DataFrame,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Enrich every decodable message and append it to ``<folder>/events`` exactly once."""
    enriched = with_vehicle(
        with_service(decode(messages), service_rules), vehicles
    ).select(
        "message_id",
        "vehicle_id",
        "vehicle_type",
        "service_level",
        EVENT_TIME,
        "expected_status_time",
        "current_delay",
        "is_delayed",
    )
    return write_stream(
        enriched,
        "parquet",
        f"{folder}/checkpoint",
        every=every,
        path=f"{folder}/events",
    )
