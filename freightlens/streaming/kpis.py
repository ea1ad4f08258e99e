"""Service KPIs for status events, over fixed time windows and each event's trailing window.

``on_time_percentage`` is a fraction from 0 to 1. Null service levels form their own group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from freightlens.functions.time import SECONDS_PER_HOUR, seconds_between
from freightlens.operators.joins import join_skewed
from freightlens.sources.streams import write_batches
from freightlens.streaming.status import EVENT_TIME
from freightlens.streaming.stores import KeyedStore

WINDOW_SECONDS = 300

KPIS = ("total_shipments", "delayed_count", "on_time_percentage", "avg_delay")

# Additive integer totals, so the KPIs do not depend on how the events are batched.
TOTALS = ("events", "delays", "delay_seconds", "known_delays")

SERVICE_SECOND_KEYS = ("service_level", "second")


def with_totals(events: DataFrame) -> DataFrame:
    """Add each event's epoch ``second`` and its contribution to each of the ``TOTALS``."""
    delay = seconds_between("expected_status_time", EVENT_TIME)
    increments = (F.lit(1), F.col("is_delayed"), delay, delay.isNotNull())
    totals = {
        name: value.cast("long") for name, value in zip(TOTALS, increments, strict=True)
    }
    return events.withColumns({"second": F.unix_seconds(EVENT_TIME), **totals})


def sum_totals(prefix: str) -> dict[str, Column]:
    """Return a sum expression for each of the ``TOTALS``, keyed by its prefixed name."""
    return {f"{prefix}{name}": F.sum(name) for name in TOTALS}


def kpi_columns(prefix: str = "") -> list[Column]:
    """Build the ``KPIS`` expressions from the ``TOTALS`` columns with the given prefix."""
    events, delays, delay_seconds, known_delays = (
        F.col(f"{prefix}{name}") for name in TOTALS
    )
    mean_delay = F.try_divide(delay_seconds, known_delays) / SECONDS_PER_HOUR
    kpi_exprs = (events, delays, 1 - delays / events, mean_delay)
    return [expr.alias(name) for name, expr in zip(KPIS, kpi_exprs, strict=True)]


def compute_kpis_by(events: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the KPIs for events grouped by ``keys``."""
    totals = _aggregate_totals_by(with_totals(events), *keys)
    return totals.select(*totals.drop(*TOTALS).columns, *kpi_columns())


def window_kpis(
    events: DataFrame, seconds: int = WINDOW_SECONDS, slide_seconds: int | None = None
) -> DataFrame:
    """Compute KPIs per service level over tumbling or sliding windows, for a batch or a stream."""
    window = F.window(
        EVENT_TIME, f"{seconds} seconds", f"{slide_seconds or seconds} seconds"
    )
    return compute_kpis_by(events, window, "service_level").select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "service_level",
        *KPIS,
    )


def with_rolling_aggregates(
    per_second: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Add aggregates over a trailing window of ``seconds`` to each (key, ``second``) row."""
    frame = _block_window_spec(keys).rangeBetween(-seconds, 0)
    columns = {name: aggregate.over(frame) for name, aggregate in aggregates.items()}
    return _apply_window_in_blocks(per_second, columns, seconds)


def slide_sums(
    per_second: DataFrame,
    keys: Sequence[str],
    amounts: Mapping[str, str],
    seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Like ``with_rolling_aggregates`` for integer sums, at a cost independent of window size.

    Spark recomputes a sliding frame for each row but updates an expanding frame incrementally, so
    each sum is the difference of two running totals. It is null if the window has no non-null value.
    """
    cumulative_frame, expired_frame = (
        _block_window_spec(keys).rangeBetween(Window.unboundedPreceding, end)
        for end in (0, -seconds - 1)
    )

    def rolling_sum(column: str) -> Column:
        total = F.sum(column)
        non_null_count = F.count(column)
        has_value = non_null_count.over(cumulative_frame) > non_null_count.over(
            expired_frame
        )
        return F.when(
            has_value,
            total.over(cumulative_frame)
            - F.coalesce(total.over(expired_frame), F.lit(0)),
        )

    columns = {name: rolling_sum(column) for name, column in amounts.items()}
    return _apply_window_in_blocks(per_second, columns, seconds)


def _block_window_spec(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, "block").orderBy("second")


def _apply_window_in_blocks(
    per_second: DataFrame, columns: dict[str, Column], seconds: int
) -> DataFrame:
    # Partition time into blocks. Each block's last seconds are copied into the next for lookback.
    block_seconds = 12 * seconds
    primary_block = F.floor(F.col("second") / block_seconds)
    blocks = F.sequence(
        primary_block, F.floor((F.col("second") + seconds) / block_seconds)
    )
    return (
        per_second.withColumn("block", F.explode(blocks))
        .withColumns(columns)
        .filter(F.col("block") == primary_block)
        .drop("block")
    )


def with_trailing_kpis(events: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Add to each stored event its service level's KPIs over a trailing window of ``seconds``.

    Events are pre-aggregated per service level and second before the window is applied, so the
    window's cost depends on the time span rather than event volume, even for a skewed service level.
    """
    event_totals = with_totals(events)
    per_second = _aggregate_totals_by(event_totals, *SERVICE_SECOND_KEYS)
    trailing = with_rolling_aggregates(
        per_second, ["service_level"], sum_totals("trailing_"), seconds
    )
    kpi_df = trailing.select(*SERVICE_SECOND_KEYS, *kpi_columns("trailing_"))
    return join_skewed(
        event_totals, kpi_df, SERVICE_SECOND_KEYS, nulls_match=True
    ).drop("second", *TOTALS)


def get_window_kpi_store(spark: SparkSession, folder: str) -> KeyedStore:
    """Return the table that ``start_window_kpis`` maintains in ``folder``."""
    return KeyedStore(spark, f"{folder}/kpis", keys=("window_start", "service_level"))


def start_window_kpis(
    events: DataFrame,
    folder: str,
    every: str | None = None,
    max_lateness: str | None = None,
    seconds: int = WINDOW_SECONDS,
    slide_seconds: int | None = None,
) -> StreamingQuery:
    """Start a streaming query that upserts each window's KPIs as events arrive.

    By default windows never close, so late events are counted; each window's state is four numbers
    per service level. ``max_lateness``, such as "1 day", sets a watermark that lets Spark evict
    old windows and drop events that arrive too late.
    """
    if max_lateness:
        events = events.withWatermark(EVENT_TIME, max_lateness)
    kpi_df = window_kpis(events, seconds, slide_seconds)
    table = get_window_kpi_store(events.sparkSession, folder)
    table.create(kpi_df.schema)
    return write_batches(
        kpi_df, table.upsert, f"{folder}/checkpoint", output_mode="update", every=every
    )


def _aggregate_totals_by(event_totals: DataFrame, *keys: Column | str) -> DataFrame:
    return event_totals.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in TOTALS)
    )
