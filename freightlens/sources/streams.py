"""Streaming sources and sinks.

With ``every``, a trigger interval such as "30 seconds", a sink runs until it is stopped. Without it,
the sink processes all available data and terminates. Both modes resume from the checkpoint.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

MAX_BYTES_PER_BATCH = 64 * 2**30

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_KAFKA_OFFSET_BITS = 48


def read_stream(
    spark: SparkSession,
    source: str,
    options: Mapping[str, str],
    schema: StructType | None = None,
) -> DataFrame:
    """Read from any streaming source Spark supports. File sources need a ``path`` and a schema."""
    return spark.readStream.load(format=source, schema=schema, **options)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Stream a Parquet directory or single file, splitting a large backlog into micro-batches."""
    parent, _, name = path.rstrip("/").rpartition("/")
    # Spark requires a literal path to be a directory, but a glob pattern can also match a file.
    pattern = f"{parent}/{{{name}}}" if parent else f"{{{name}}}"
    options = {"path": pattern, "maxBytesPerTrigger": str(MAX_BYTES_PER_BATCH)}
    return read_stream(spark, "parquet", options, schema)


def messages_from_kafka(records: DataFrame) -> DataFrame:
    """Convert records from a single Kafka topic to messages, with IDs from partition and offset."""
    partition_prefix = F.shiftleft(F.col("partition").cast("long"), _KAFKA_OFFSET_BITS)
    return records.select(
        (partition_prefix + F.col("offset")).alias("message_id"),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("payload"),
    )


def write_stream(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    *,
    output_mode: str = "append",
    every: str | None = None,
    **options: str,
) -> StreamingQuery:
    """Start a query that writes to a built-in sink, such as "parquet" with a ``path`` or "console"."""
    return _build_stream_writer(stream, checkpoint, output_mode, every).start(
        format=sink, **options
    )


def write_batches(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    *,
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``batch_handler``.

    The handler must be idempotent because batches can be replayed.
    """
    return (
        _build_stream_writer(stream, checkpoint, output_mode, every)
        .foreachBatch(batch_handler)
        .start()
    )


@contextmanager
def use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless one is configured.

    Spark's default provider keeps state on the heap, which does not scale to one key per shipment.
    State row counts in progress reports cost a read per write, so they are disabled unless the
    session explicitly enables them.
    """
    unset_keys = [
        key for key in _STATE_STORE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _build_stream_writer(
    stream: DataFrame, checkpoint: str, output_mode: str, every: str | None
) -> DataStreamWriter:
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
