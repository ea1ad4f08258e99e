"""Live monitoring: trailing KPIs per status event, and alerts when a service misses its baselines.

Spark does not support analytic window functions on streams, and a watermark would drop late events.
Instead, each batch is merged into a small table of totals per service level and second, and the
window is applied to that table. Events are stored once and joined to the per-second KPIs when the
dashboard is read. A batch reads stored events only for the periods in which it raises, updates or
retracts an alert.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from freightlens.functions.time import period_number
from freightlens.operators.joins import join_skewed
from freightlens.sources.schemas import ALERTS
from freightlens.sources.streams import write_batches
from freightlens.streaming import kpis
from freightlens.streaming.dashboard import (
    BASELINES,
    to_alert_rows,
    to_dashboard_rows,
    is_anomaly,
    strictest_baselines,
)
from freightlens.streaming.kpis import SERVICE_SECOND_KEYS, WINDOW_SECONDS
from freightlens.streaming.status import EVENT_TIME
from freightlens.streaming.stores import (
    PERIOD,
    TOMBSTONE_COLUMN,
    EventHistory,
    KeyedStore,
    periods_of,
)
from freightlens.workspace import cached

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20

_WINDOWS_PER_PERIOD = 3
_PER_SECOND_SCHEMA = (
    "service_level string, second long, events long, delays long, delay_seconds long, "
    "known_delays long, baseline_on_time double, baseline_avg_delay double, "
    "total_shipments long, delayed_count long, on_time_percentage double, avg_delay double, "
    "had_alerts boolean"
)


class Dashboard:
    """The event history (``events``) and the per-second totals and trailing KPIs (``seconds``)."""

    def __init__(self, spark: SparkSession, folder: str, window_seconds: int) -> None:
        self.events = EventHistory(
            spark, f"{folder}/events", EVENT_TIME, window_seconds * _WINDOWS_PER_PERIOD
        )
        self.seconds = KeyedStore(spark, f"{folder}/seconds", keys=SERVICE_SECOND_KEYS)

    def read(self) -> DataFrame:
        """Return every event with its current KPIs and its baselines."""
        return _build_event_dashboard_rows(self.events.read(), self.seconds.read())


class LiveMonitor:
    """Maintains the ``dashboard`` and ``alerts`` tables in a folder.

    With ``echo``, each batch logs how many alerts it changed and prints a preview to the console.
    The full change feed is available from ``alerts.changes``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_seconds: int = WINDOW_SECONDS,
        echo: bool = False,
    ) -> None:
        self.dashboard = Dashboard(spark, f"{folder}/dashboard", window_seconds)
        self.alerts = KeyedStore(
            spark, f"{folder}/alerts", keys=("message_id", EVENT_TIME)
        )
        self._checkpoint = f"{folder}/checkpoint"
        self._window_seconds = window_seconds
        self._echo = echo

    def start(self, events: DataFrame, every: str | None = None) -> StreamingQuery:
        """Create any missing tables and start processing a stream of enriched status events."""
        self.dashboard.events.create(_select_stored_columns(events).schema)
        self.dashboard.seconds.create(_PER_SECOND_SCHEMA)
        self.alerts.create(ALERTS)
        return write_batches(events, self._process, self._checkpoint, every=every)

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        history = self.dashboard.events
        with cached(batch_df):
            batch_periods = periods_of(history.with_period(batch_df))
            if not batch_periods:
                return
            history.append(_select_stored_columns(batch_df), batch_id)
            updates = self._changed_seconds(batch_df, batch_periods, batch_id)
            updates = self.dashboard.seconds.upsert(updates, batch_id)

        alert_candidates = updates.filter(F.col("had_alerts") | (is_anomaly() == 1))
        period = period_number(F.timestamp_seconds("second"), history.period_seconds)
        if periods := periods_of(alert_candidates.select(period.alias(PERIOD))):
            dashboard_df = _build_event_dashboard_rows(
                history.read(periods), alert_candidates
            )
            alert_updates = to_alert_rows(
                dashboard_df, (F.col("is_anomaly") == 0).alias(TOMBSTONE_COLUMN)
            )
            changes = self.alerts.revise(
                alert_updates, batch_id, among=history.during(periods)
            )
            if self._echo:
                log.info(
                    "Batch %d changed %d alerts; a preview follows",
                    batch_id,
                    changes.count(),
                )
                changes.show(PREVIEW_ROWS, truncate=False)

    def _changed_seconds(
        self, batch_df: DataFrame, batch_periods: set[int], batch_id: int
    ) -> DataFrame:
        """Return updated totals and KPIs for the seconds whose trailing window the batch affects."""
        # A window is shorter than a period, so it can only extend into adjacent periods.
        periods = {period + offset for period in batch_periods for offset in (-1, 0, 1)}
        existing_totals = (
            self.dashboard.seconds.read(before=batch_id)
            .filter(self.dashboard.events.during(periods, seconds="second"))
            .withColumns({"had_alerts": is_anomaly() == 1, "is_touched": F.lit(False)})
        )
        new_totals = kpis.with_totals(batch_df).withColumn("is_touched", F.lit(True))
        combined_df = existing_totals.unionByName(new_totals, allowMissingColumns=True)
        per_second = combined_df.groupBy(*SERVICE_SECOND_KEYS).agg(
            *(F.sum(name).alias(name) for name in kpis.TOTALS),
            *strictest_baselines(),
            *(F.bool_or(name).alias(name) for name in ("had_alerts", "is_touched")),
        )
        aggregates = {**kpis.sum_totals("trailing_"), "is_changed": F.max("is_touched")}
        trailing = kpis.with_rolling_aggregates(
            per_second, ["service_level"], aggregates, self._window_seconds
        )
        return trailing.filter("is_changed").select(
            *SERVICE_SECOND_KEYS,
            *kpis.TOTALS,
            *BASELINES,
            *kpis.kpi_columns("trailing_"),
            "had_alerts",
        )


def _select_stored_columns(events: DataFrame) -> DataFrame:
    return events.select(
        "message_id", "service_level", EVENT_TIME, "vehicle_type", *BASELINES
    )


def _build_event_dashboard_rows(events: DataFrame, per_second: DataFrame) -> DataFrame:
    """Build dashboard rows by inner-joining events to their per-second KPIs."""
    keyed_events = events.withColumn("second", F.unix_seconds(EVENT_TIME))
    kpi_df = per_second.select(*SERVICE_SECOND_KEYS, *kpis.KPIS)
    return to_dashboard_rows(
        join_skewed(
            keyed_events, kpi_df, SERVICE_SECOND_KEYS, how="inner", nulls_match=True
        ),
        EVENT_TIME,
        "message_id",
        "vehicle_type",
        is_anomaly().alias("is_anomaly"),
    )
