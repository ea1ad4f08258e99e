"""Shipment status and anomaly tables maintained from the stream of parcel scans."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from freightlens.delivery import tracking
from freightlens.delivery.tracking import SCAN_COLUMNS, SCAN_ORDER
from freightlens.functions.time import SECONDS_PER_DAY, hours_between
from freightlens.operators.ranking import top_n_values
from freightlens.sources.schemas import SCAN_ANOMALIES, SHIPMENT_STATUSES
from freightlens.sources.streams import use_rocksdb_state_store, write_batches
from freightlens.streaming.stores import (
    LOAD_ID,
    PERIOD,
    TOMBSTONE_COLUMN,
    EventHistory,
    KeyedStore,
    periods_of,
)
from freightlens.workspace import ScratchSpace

# Several times the scan count of a typical shipment.
MAX_RECENT_SCANS = 32

_STATE_COLUMNS = ("scan_count", "recent", "periods")
_ANOMALY_COLUMNS = (*SCAN_ANOMALIES.names, TOMBSTONE_COLUMN)
_PERIOD_ARRAY_COLUMNS = ("periods", "new_periods")


class StatusTracker:
    """Maintains the ``statuses`` table: each shipment's latest scan and delivery estimate.

    The table itself orders a shipment's rows by scan time, so a late-arriving older scan never
    overwrites a newer one and the stream can be stateless.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.statuses = KeyedStore(
            spark, f"{folder}/statuses", ("shipment_id",), SCAN_ORDER
        )
        self._checkpoint = f"{folder}/checkpoint"

    def start(self, scans: DataFrame, every: str | None = None) -> StreamingQuery:
        """Create the table if it does not exist and start processing a stream of scans."""
        self.statuses.create(SHIPMENT_STATUSES)
        return write_batches(
            scans.select(*SCAN_COLUMNS), self._process, self._checkpoint, every=every
        )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_statuses = tracking.get_latest_status(batch_df).select(
            *SHIPMENT_STATUSES.names
        )
        self.statuses.upsert(latest_statuses, batch_id)


class AnomalyTracker:
    """Maintains the ``anomalies`` table: scans after a long gap or with a status regression.

    Each scan is compared with its predecessor, which may arrive arbitrarily late. The streaming
    state holds the latest ``recent_scans`` scans per shipment. New scans that sort after or among
    those are evaluated from state alone, so processing cost scales with batch size.

    All scans are also appended to a history, which is read only for shipments whose new scans
    predate those in state. The state lists the periods in which a shipment has scans, so only
    partitions that may contain an adjacent scan are read. Neither ``recent_scans`` nor
    ``period_days`` affects the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        period_days: int = 14,
        recent_scans: int = MAX_RECENT_SCANS,
    ) -> None:
        self.anomalies = KeyedStore(spark, f"{folder}/anomalies", keys=SCAN_ORDER)
        self._history = EventHistory(
            spark, f"{folder}/scans", "event_timestamp", period_days * SECONDS_PER_DAY
        )
        self._recent_scans = recent_scans
        self._checkpoint = f"{folder}/checkpoint"
        self._scratch = ScratchSpace(spark)

    def start(self, scans: DataFrame, every: str | None = None) -> StreamingQuery:
        """Create the table if it does not exist and start processing a stream of scans."""
        self.anomalies.create(SCAN_ANOMALIES)
        new_scans = self._history.with_period(
            tracking.filter_valid_scans(scans).select(*SCAN_COLUMNS)
        )
        states = new_scans.groupBy("shipment_id").agg(
            F.count("*").alias("scan_count"),
            top_n_values(F.struct(*SCAN_ORDER, "status"), self._recent_scans).alias(
                "recent"
            ),
            F.collect_set(PERIOD).alias("periods"),
        )
        # Each batch contains both the new scans and the updated states of their shipments.
        combined_df = new_scans.unionByName(states, allowMissingColumns=True)
        with use_rocksdb_state_store(scans.sparkSession):
            return write_batches(
                combined_df,
                self._process,
                self._checkpoint,
                output_mode="update",
                every=every,
            )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        observation = Observation()
        # Spark disables adaptive query execution in a stateful stream's session. Scratch tables are
        # read back in the caller's session, where skew join optimization still applies.
        staged_df = self._scratch.put(
            "received", batch_df.observe(observation, F.count("*").alias("rows"))
        )
        if not observation.get["rows"]:
            return
        # Scans and states are written by different tasks. Filtering on a primitive column lets
        # Parquet skip the files that contain the other row type.
        new_scans = staged_df.filter(F.isnull("scan_count")).drop(*_STATE_COLUMNS)
        states = staged_df.filter(F.isnotnull("scan_count")).select(
            "shipment_id", *_STATE_COLUMNS
        )
        shipments = self._scratch.put(
            "shipments", _evaluate_scans(_with_new_scan_summary(states, new_scans))
        )
        self._history.append(new_scans, batch_id)

        updates = shipments.select("shipment_id", F.inline("verdicts")).select(
            *_ANOMALY_COLUMNS
        )
        # In-order scans never invalidate an earlier result and need no history lookup.
        if affected_periods := periods_of(
            _get_neighbouring_periods(shipments.filter("NOT is_in_order"))
        ):
            updates = self._with_history(
                updates, shipments.filter("NOT is_remembered"), batch_id
            )
        self.anomalies.revise(
            updates, batch_id, among=self._history.during(affected_periods)
        )

    def _with_history(
        self, updates: DataFrame, shipments: DataFrame, batch_id: int
    ) -> DataFrame:
        """Add anomaly updates from history for shipments whose new scans predate those in state."""
        # Materializing the keys gives Spark their size, so it avoids shuffling the history when
        # there are only a few.
        lookup_keys = self._scratch.put(
            "wanted", _get_neighbouring_periods(shipments).distinct()
        )
        if not (periods := periods_of(lookup_keys)):
            return updates
        history_scans = self._history.read(periods).join(
            lookup_keys, ["shipment_id", PERIOD], "left_semi"
        )
        affected_scans = _get_affected_scans(
            self._scratch.put("nearby", history_scans), batch_id
        )
        return updates.unionByName(
            affected_scans.withColumns(_anomaly_flags()).select(*_ANOMALY_COLUMNS)
        )


def _scan_sort_key(scan: Column) -> Column:
    return F.struct(*(scan[name].alias(name) for name in SCAN_ORDER))


def _with_new_scan_summary(states: DataFrame, new_scans: DataFrame) -> DataFrame:
    """Join each state to a summary of its new scans, including ``earliest`` and ``new_periods``.

    ``is_remembered`` is true if the state contains all new scans and their predecessors.
    ``is_in_order`` is true if the new scans also sort after all of the shipment's existing scans.
    """
    new_scan_summary = new_scans.groupBy("shipment_id").agg(
        F.count("*").alias("new_count"),
        F.min(F.struct(*SCAN_ORDER)).alias("earliest"),
        F.collect_set(PERIOD).alias("new_periods"),
    )
    recent_count = F.size("recent")
    affected_count = F.size(
        F.filter("recent", lambda scan: _scan_sort_key(scan) >= F.col("earliest"))
    )
    is_covered_by_state = (affected_count < recent_count) | (
        recent_count == F.col("scan_count")
    )
    is_in_order = is_covered_by_state & (affected_count == F.col("new_count"))
    flags = {"is_remembered": is_covered_by_state, "is_in_order": is_in_order}
    return states.join(new_scan_summary, "shipment_id").withColumns(flags)


def _evaluate_scans(shipments: DataFrame) -> DataFrame:
    """Replace each state's scans with anomaly results (``verdicts``) from its earliest new scan on.

    In-order scans cannot retract an existing anomaly, so only the flagged ones are emitted.
    """

    def evaluate_scan(scan: Column, index: Column) -> Column:
        previous = F.get("recent", index + 1)
        gap = hours_between(previous["event_timestamp"], scan["event_timestamp"])
        flags = _anomaly_flags(gap, previous["status"], scan["status"])
        fields = (
            {name: scan[name] for name in SCAN_ORDER}
            | {"time_since_last_event": gap}
            | flags
        )
        is_duplicate = scan["event_id"].eqNullSafe(previous["event_id"])
        should_emit = ~(F.col("is_in_order") & flags[TOMBSTONE_COLUMN])
        return F.when(
            should_emit & (_scan_sort_key(scan) >= F.col("earliest")) & ~is_duplicate,
            F.struct(*(value.alias(name) for name, value in fields.items())),
        )

    results = F.when(
        F.col("is_remembered"), F.array_compact(F.transform("recent", evaluate_scan))
    )
    out_of_order_periods = (
        F.when(~F.col("is_in_order"), F.col(name)).alias(name)
        for name in _PERIOD_ARRAY_COLUMNS
    )
    return shipments.select(
        "shipment_id",
        "is_remembered",
        "is_in_order",
        results.alias("verdicts"),
        *out_of_order_periods,
    )


def _get_neighbouring_periods(shipments: DataFrame) -> DataFrame:
    """Return each shipment's periods with new scans and its nearest non-empty period on each side."""
    current_period = F.col("own")
    previous_period = F.array_max(
        F.filter("periods", lambda period: period < current_period)
    )
    next_period = F.array_min(
        F.filter("periods", lambda period: period > current_period)
    )
    lookup_period = F.explode(
        F.array_compact(F.array(previous_period, current_period, next_period))
    )
    exploded_df = shipments.select(
        "shipment_id", "periods", F.explode("new_periods").alias("own")
    )
    return exploded_df.select("shipment_id", lookup_period.alias(PERIOD))


def _get_affected_scans(history_scans: DataFrame, batch_id: int) -> DataFrame:
    """Return the timeline rows for scans that are new in this batch or directly follow a new scan."""
    timeline = tracking.build_timeline(
        history_scans, also_previous={"prev_load_id": LOAD_ID}
    )
    return timeline.filter(F.greatest(LOAD_ID, "prev_load_id") == batch_id)


def _anomaly_flags(
    gap: Column | str = "time_since_last_event",
    previous_status: Column | str = "prev_status",
    status: Column | str = "status",
) -> dict[str, Column]:
    """Build the anomaly flags, by default from timeline columns. Unflagged scans become tombstones."""
    is_delay = tracking.is_delay(gap)
    is_regression = tracking.is_status_regression(previous_status, status)
    return {
        "is_delay": is_delay,
        "is_status_regression": is_regression,
        TOMBSTONE_COLUMN: ~(is_delay | is_regression),
    }
