"""Parquet-backed tables used as micro-batch sinks.

Parquet files are immutable, so each batch is written as a separate numbered load. Write cost then
scales with batch size rather than table size, and replaying a batch after a failure is idempotent.
"""

import math
from collections.abc import Collection, Sequence
from dataclasses import KW_ONLY, dataclass
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from freightlens.functions.time import period_number
from freightlens.operators.versions import get_latest_records
from freightlens.workspace import matching_paths

LOAD_ID = "load_id"
PERIOD = "period"
TOMBSTONE_COLUMN = "is_withdrawn"

_EMPTY_LOAD_ID = -1
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class _Segment(NamedTuple):
    """A folder containing the loads from ``first`` to ``last``, inclusive."""

    first: int
    last: int
    folder: str


@dataclass(frozen=True)
class AppendStore:
    """An append-only table of loads with increasing IDs. A load is visible only once committed.

    Whenever ``loads_per_merge`` unmerged loads accumulate, they are compacted into one segment to
    limit the folders that readers open. ``compact`` merges all segments and is designed to run
    concurrently with the stream.
    """

    spark: SparkSession
    path: str
    _: KW_ONLY
    loads_per_merge: int = 25

    def create(self, schema: StructType | str) -> None:
        """Create an empty table with the given schema if it does not exist."""
        if not self._parts():
            self.append(_create_empty_df(self.spark, schema), _EMPTY_LOAD_ID)

    def append(self, df: DataFrame, load_id: int) -> DataFrame:
        """Append a load and return it as stored. Until it is compacted, a replay overwrites it."""
        segments = self._parts()
        if any(segment.first < segment.last >= load_id for segment in segments):
            raise ValueError(f"Load {load_id} of {self.path} is older than a merge")
        load_df = df.withColumn(LOAD_ID, F.lit(load_id).cast("long"))
        folder = self._write(load_df, f"load_{load_id}")
        prior_segments = (
            segment for segment in reversed(segments) if segment.last < load_id
        )
        unmerged = list(
            takewhile(lambda segment: segment.first == segment.last, prior_segments)
        )
        if len(unmerged) >= self.loads_per_merge:
            self._merge(unmerged[::-1])
        return self.spark.read.schema(df.schema).parquet(folder)

    def read(self) -> DataFrame:
        """Read all rows with schema merging. Columns added by later loads are null in earlier ones."""
        return self._rows(self._parts()).drop(LOAD_ID)

    def last_load(self) -> int | None:
        """Return the ID of the latest committed load, or None if there is none."""
        return max(
            (
                segment.last
                for segment in self._parts()
                if segment.last != _EMPTY_LOAD_ID
            ),
            default=None,
        )

    def compact(self) -> None:
        """Compact all loads into one segment, except the latest, which a stream may still replay."""
        self._merge(self._parts()[:-1])

    def _merge(self, segments: Sequence[_Segment]) -> None:
        if len(segments) > 1:
            self._write(
                self._thinned(self._rows(segments)),
                f"load_{segments[0].first}_{segments[-1].last}",
            )

    def _thinned(self, df: DataFrame) -> DataFrame:
        return df

    def _write(self, df: DataFrame, name: str) -> str:
        folder = f"{self.path}/{name}"
        df.write.options(**_SUCCESS_MARKER_OPTIONS).parquet(folder, mode="overwrite")
        return folder

    def _listing(self) -> list[_Segment]:
        folders = matching_paths(self.spark, f"{self.path}/load_*")
        id_ranges = (folder.rpartition("/load_")[2].split("_") for folder in folders)
        return [
            _Segment(int(ids[0]), int(ids[-1]), folder)
            for ids, folder in zip(id_ranges, folders)
        ]

    def _is_complete(self, segment: _Segment) -> bool:
        return bool(matching_paths(self.spark, f"{segment.folder}/_SUCCESS"))

    def _parts(self, before: float = math.inf) -> list[_Segment]:
        """Return, in order, the fewest committed segments covering the load IDs below ``before``."""
        segments = []
        for segment in sorted(
            self._listing(), key=lambda segment: (segment.first, -segment.last)
        ):
            is_covered = bool(segments) and segment.first <= segments[-1].last
            if segment.last < before and not is_covered and self._is_complete(segment):
                segments.append(segment)
        return segments

    def _rows(self, segments: Sequence[_Segment]) -> DataFrame:
        return self.spark.read.parquet(
            *(segment.folder for segment in segments), mergeSchema=True
        )


@dataclass(frozen=True)
class KeyedStore(AppendStore):
    """A merge-on-read table with one row per key, where each load is an upsert.

    A key's current row is the one that sorts highest by ``order``, by default the most recently
    loaded. A row with ``is_withdrawn`` set to true is a tombstone that deletes its key, so the
    loads also serve as a change feed.
    """

    keys: Sequence[str]
    order: Sequence[str] = (LOAD_ID,)

    def upsert(self, df: DataFrame, load_id: int) -> DataFrame:
        """Upsert a load of changes and return it as stored."""
        return self.append(df, load_id)

    def revise(self, updates: DataFrame, load_id: int, among: Column) -> DataFrame:
        """Apply upserts and tombstones, marked by ``is_withdrawn``, and return the stored changes.

        Tombstones are written only for existing keys. ``among`` is a predicate on the keys that
        all such tombstones must satisfy; it avoids a full table scan.
        """
        existing_df = self.read(before=load_id).filter(among)
        existing_keys = existing_df.select(*self.keys, F.lit(True).alias("_is_held"))
        joined_df = updates.join(existing_keys, list(self.keys), "left")
        changes = joined_df.filter(f"_is_held OR NOT {TOMBSTONE_COLUMN}").select(
            *updates.columns
        )
        return self.upsert(changes, load_id)

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the latest row per key, optionally using only loads with IDs below ``before``."""
        df = self._thinned(self._rows(self._parts(before)))
        if TOMBSTONE_COLUMN in df.columns:
            df = df.filter(f"{TOMBSTONE_COLUMN} IS NOT TRUE")
        return df.drop(LOAD_ID, TOMBSTONE_COLUMN)

    def changes(self, after: int = _EMPTY_LOAD_ID) -> DataFrame:
        """Return the inserts, updates and tombstones after a load, each with its ``load_id``."""
        loads = [
            segment for segment in self._listing() if segment.first == segment.last
        ]
        selected_loads = [
            load for load in loads if load.last > after or load.last == _EMPTY_LOAD_ID
        ]
        return self._rows(list(filter(self._is_complete, selected_loads)))

    def _thinned(self, df: DataFrame) -> DataFrame:
        return get_latest_records(df, self.keys, self.order)


@dataclass(frozen=True)
class EventHistory:
    """The full event history of a stream, partitioned by the period number of the ``time`` column.

    A late event changes the results of events close to it in time. Partitioning lets a batch look
    those up without scanning the full history.
    """

    spark: SparkSession
    path: str
    time: str
    period_seconds: int

    def __post_init__(self) -> None:
        existing_paths = matching_paths(self.spark, f"{self.path}/*_seconds")
        if existing_paths and not matching_paths(self.spark, self._folder):
            raise ValueError(
                f"{existing_paths[0]} cannot be resumed with periods of another length"
            )

    @property
    def _folder(self) -> str:
        return f"{self.path}/{self.period_seconds}_seconds"

    @property
    def _empty_load(self) -> str:
        return f"{self._folder}/{PERIOD}=0/{LOAD_ID}={_EMPTY_LOAD_ID}"

    def with_period(self, events: DataFrame) -> DataFrame:
        """Add the ``period`` partition column."""
        return events.withColumn(PERIOD, period_number(self.time, self.period_seconds))

    def create(self, schema: StructType) -> None:
        """Create an empty history with the given schema if it does not exist."""
        _create_empty_df(self.spark, schema).write.parquet(
            self._empty_load, mode="ignore"
        )

    def append(self, events: DataFrame, load_id: int) -> None:
        """Append a batch of events. Replaying the batch overwrites its partitions."""
        load_df = self.with_period(events).withColumn(LOAD_ID, F.lit(load_id))
        writer = load_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self._folder, mode="overwrite", partitionBy=[PERIOD, LOAD_ID])

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read all events, or only those in ``periods``, with their ``load_id``.

        If any periods are listed, at least one of them must contain events.
        """
        reader = self.spark.read.option("basePath", self._folder)
        if not periods:
            return reader.parquet(self._folder if periods is None else self._empty_load)
        period_list = ",".join(map(str, sorted(periods)))
        return reader.parquet(f"{self._folder}/{PERIOD}={{{period_list}}}")

    def during(self, periods: Collection[int], seconds: str | None = None) -> Column:
        """Build a predicate for whether ``time``, or an epoch ``seconds`` column, is in ``periods``.

        It is expressed as range conditions to allow Parquet predicate pushdown.
        """
        column, bound_template = (
            (seconds, "{}") if seconds else (self.time, "timestamp_seconds({})")
        )
        starts = sorted(period for period in periods if period - 1 not in periods)
        ends = sorted(period + 1 for period in periods if period + 1 not in periods)
        ranges = (
            f"{column} >= {bound_template.format(start * self.period_seconds)} "
            f"AND {column} < {bound_template.format(end * self.period_seconds)}"
            for start, end in zip(starts, ends, strict=True)
        )
        return F.expr(" OR ".join(ranges) or "false")


def periods_of(df: DataFrame) -> set[int]:
    """Collect the distinct periods to the driver. Their count is bounded by the data's time span."""
    return {row[PERIOD] for row in df.select(PERIOD).distinct().collect()}


def _create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = (F.lit(None).cast(field.dataType).alias(field.name) for field in fields)
    return spark.range(0, numPartitions=1).select(*columns)
