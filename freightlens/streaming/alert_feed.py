"""An append-only feed of the alerts that were raised, revised and withdrawn in each quarter hour.

An event takes effect at the end of the quarter hour in which it was received. Events and their
totals per service, second and quarter hour are stored on arrival. When quarter hours close, the
affected windows are aggregated with and without their events, and the two alert states are compared.
This makes the feed independent of micro-batch boundaries.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from freightlens.functions.rules import first_match, holds
from freightlens.functions.time import period_number
from freightlens.operators.joins import join_skewed
from freightlens.sources.schemas import ALERT_CHANGES
from freightlens.sources.streams import write_batches
from freightlens.streaming import kpis
from freightlens.streaming.dashboard import (
    BASELINES,
    EPSILON,
    alert_message,
    is_anomaly,
    strictest_baselines,
)
from freightlens.streaming.kpis import SERVICE_SECOND_KEYS, WINDOW_SECONDS
from freightlens.streaming.status import EVENT_TIME, parse_status_events
from freightlens.streaming.stores import PERIOD, AppendStore, EventHistory, periods_of
from freightlens.workspace import cached, materialize, scratch_scope

QUARTER_HOUR_SECONDS = 900

_ALERT_KPIS = ("on_time_percentage", "avg_delay")
_MIN_MESSAGES_PER_TASK = 20_000


class AlertFeed:
    """Appends to the ``changes`` table in a folder, from messages ordered by ``received_at``.

    A quarter hour is identified by the period number of its end, and closes when a later message
    is seen. A late message for a closed quarter hour is assigned to the first open one.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.changes = AppendStore(spark, f"{folder}/changes")
        self._events = EventHistory(
            spark, f"{folder}/events", EVENT_TIME, 2 * QUARTER_HOUR_SECONDS
        )
        self._totals = AppendStore(spark, f"{folder}/totals")
        self._checkpoint = f"{folder}/checkpoint"

    def start(
        self, messages: DataFrame, service_rules: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Create the feed if it does not exist and start consuming a stream of status messages."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                open_quarter, partition_sizes = (
                    _get_last_quarter_hour_and_partition_sizes(batch_df)
                )
                if open_quarter is None:
                    return
                # A replayed batch that was fully stored keeps its original quarter-hour assignments.
                if self._totals.last_load() != batch_id:
                    self._store(
                        _repartition_messages(batch_df, partition_sizes),
                        service_rules,
                        batch_id,
                    )
            self._publish(through=open_quarter - 1)

        self.changes.create(ALERT_CHANGES)
        return write_batches(messages, process_batch, self._checkpoint, every=every)

    def close(self) -> None:
        """Publish the final quarter hour. Call this once no more messages will arrive for it."""
        if self._totals.last_load() is not None:
            unpublished = self._totals.read().filter(self._is_open())
            last_quarter = unpublished.agg(F.max("quarter")).first()[0]
            if last_quarter is not None:
                self._publish(through=last_quarter)

    def _store(
        self, messages: DataFrame, service_rules: DataFrame, batch_id: int
    ) -> None:
        quarter = F.greatest(_received_quarter_hour(), self._first_open_quarter())
        events = parse_status_events(messages, service_rules).withColumn(
            "quarter", quarter
        )
        with cached(self._events.with_period(kpis.with_totals(events))) as events:
            history_rows = events.select(
                "message_id", *SERVICE_SECOND_KEYS, EVENT_TIME, "quarter", *BASELINES
            )
            self._events.create(history_rows.schema)
            self._events.append(history_rows, batch_id)
            totals = events.groupBy(*SERVICE_SECOND_KEYS, PERIOD, "quarter").agg(
                *(F.sum(name).alias(name) for name in kpis.TOTALS),
                *strictest_baselines(),
            )
            self._totals.append(totals, batch_id)

    def _first_open_quarter(self) -> Column:
        return F.lit(self.changes.last_load()).cast("long") + 1

    def _is_open(self) -> Column:
        """Match unpublished ``quarter`` values with a range predicate, so Parquet skips older loads."""
        first_open = self._first_open_quarter()
        return first_open.isNull() | (F.col("quarter") >= first_open)

    def _publish(self, through: int) -> None:
        """Append changes for open quarter hours up to ``through`` inclusive, using it as the load ID."""
        totals = self._totals.read().filter(F.col("quarter") <= through)
        unpublished_totals = totals.filter(self._is_open())
        if not (affected_periods := periods_of(unpublished_totals)):
            return
        with scratch_scope(totals.sparkSession):
            alerting_seconds = materialize(
                _find_alerting_seconds(totals, unpublished_totals, affected_periods)
            )
            events = self._events.read(periods_of(alerting_seconds))
            self.changes.append(
                _build_alert_changes(events, alerting_seconds.drop(PERIOD)), through
            )


def _get_last_quarter_hour_and_partition_sizes(
    messages: DataFrame,
) -> tuple[int | None, list[int]]:
    """Return the latest received quarter hour and the row count of each non-empty partition."""
    by_partition = messages.withColumn("part", F.spark_partition_id()).groupBy("part")
    partition_stats = by_partition.agg(
        F.max(_received_quarter_hour()), F.count("*")
    ).collect()
    quarters = (quarter for _, quarter, _ in partition_stats if quarter is not None)
    return max(quarters, default=None), [size for _, _, size in partition_stats]


def _repartition_messages(
    messages: DataFrame, partition_sizes: Collection[int]
) -> DataFrame:
    """Repartition messages when they occupy too few partitions for their volume.

    Decoding costs far more than a shuffle, and a backlog may arrive as a single file.
    """
    parallelism = messages.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(parallelism, sum(partition_sizes) // _MIN_MESSAGES_PER_TASK)
    # File splits may be empty, so count only non-empty partitions.
    return (
        messages.repartition(num_tasks)
        if len(partition_sizes) < num_tasks
        else messages
    )


def _received_quarter_hour() -> Column:
    return period_number("received_at", QUARTER_HOUR_SECONDS) + 1


def _time_bucket() -> Column:
    """Return the index of the window-sized time bucket that contains ``second``."""
    return F.floor(F.col("second") / WINDOW_SECONDS)


def _get_affected_time_ranges(unpublished_totals: DataFrame) -> DataFrame:
    """Return the ``since``/``until`` range to sum per service, ``as_of`` quarter hour and ``slot``.

    A new total affects the windows that end up to one window length after it, and none of those
    starts more than one window length before it.
    """
    nearby_buckets = F.explode(
        F.sequence(_time_bucket() - 1, _time_bucket() + 1)
    ).alias("slot")
    return (
        unpublished_totals.select(
            *SERVICE_SECOND_KEYS, F.col("quarter").alias("as_of"), nearby_buckets
        )
        .groupBy("service_level", "as_of", "slot")
        .agg(
            (F.min("second") - WINDOW_SECONDS).alias("since"),
            (F.max("second") + WINDOW_SECONDS).alias("until"),
        )
    )


def _find_alerting_seconds(
    totals: DataFrame, unpublished_totals: DataFrame, affected_periods: Collection[int]
) -> DataFrame:
    """Return the seconds affected by each ``as_of`` quarter hour that alert before or after it."""
    period = F.col(PERIOD)
    quarter = F.col("quarter")
    as_of = F.col("as_of")
    # A window is shorter than a period, so it can only extend into adjacent periods.
    nearby_totals = totals.filter(
        period.isin(
            sorted({p + offset for p in affected_periods for offset in (-1, 0, 1)})
        )
    )
    bucketed_totals = nearby_totals.withColumn("slot", _time_bucket())
    affected_ranges = _get_affected_time_ranges(unpublished_totals)
    per_second_totals = (
        join_skewed(
            bucketed_totals,
            affected_ranges,
            ["service_level", "slot"],
            how="inner",
            nulls_match=True,
        )
        .filter(
            (quarter <= as_of) & F.col("second").between(F.col("since"), F.col("until"))
        )
        .groupBy(*SERVICE_SECOND_KEYS, PERIOD, "as_of")
        .agg(
            *(F.sum(name).alias(name) for name in kpis.TOTALS),
            *(
                F.sum(F.when(quarter < as_of, F.col(name))).alias(f"old_{name}")
                for name in kpis.TOTALS
            ),
            *strictest_baselines(),
        )
    )
    window_sum_columns = {f"now_{name}": name for name in kpis.TOTALS}
    window_sum_columns |= {f"then_{name}": f"old_{name}" for name in kpis.TOTALS}
    previous_kpis = F.struct(*kpis.kpi_columns("then_")).alias("then")
    return (
        kpis.slide_sums(
            per_second_totals, ["service_level", "as_of"], window_sum_columns
        )
        .filter(~F.equal_null("now_events", "then_events"))
        .select(
            *SERVICE_SECOND_KEYS,
            PERIOD,
            "as_of",
            *BASELINES,
            *kpis.kpi_columns("now_"),
            previous_kpis,
        )
        .filter(is_anomaly() + is_anomaly(kpis="then.") > 0)
        .drop(*BASELINES)
    )


def _build_alert_changes(events: DataFrame, seconds: DataFrame) -> DataFrame:
    def has_changed(kpi: str) -> Column:
        current = F.col(kpi)
        previous = F.col(f"then.{kpi}")
        return holds(F.abs(current - previous) > EPSILON) | (
            previous.isNull() & current.isNotNull()
        )

    is_alerting = is_anomaly() == 1
    was_alerting = (is_anomaly(kpis="then.") == 1) & (F.col("quarter") < F.col("as_of"))
    change_type_rules = [
        (is_alerting & ~was_alerting, "raised"),
        (was_alerting & ~is_alerting, "withdrawn"),
        *((is_alerting & has_changed(kpi), "revised") for kpi in _ALERT_KPIS),
    ]
    change_columns = {
        "change_type": first_match(change_type_rules),
        "alert_message": F.when(is_alerting, alert_message()),
        "as_of": F.timestamp_seconds(F.col("as_of") * QUARTER_HOUR_SECONDS),
    }
    return (
        join_skewed(events, seconds, SERVICE_SECOND_KEYS, how="inner", nulls_match=True)
        .filter("quarter <= as_of")
        .withColumns(change_columns)
        .filter(F.isnotnull("change_type"))
        .select(*ALERT_CHANGES.names)
    )
