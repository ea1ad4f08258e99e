"""Helpers for building small test DataFrames and inspecting results."""

from collections.abc import Callable, Hashable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from freightlens.shipments.prepare import clean_shipments, derived_columns
from freightlens.sources.schemas import TABLE_SCHEMAS
from freightlens.tables import EXPORT_TIME

START = datetime(2025, 1, 6, tzinfo=UTC)


def at(hours: float = 0, seconds: float = 0) -> datetime:
    """Return a timestamp offset from ``START``, which is a Monday at midnight."""
    return START + timedelta(hours=hours, seconds=seconds)


def create_df(spark: SparkSession, schema: str | StructType, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing columns are null."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(dicts, to_arrow_schema(schema)), schema
    )


def table(spark: SparkSession, name: str, rows: list) -> DataFrame:
    """Create a DataFrame with the schema of the named source table."""
    return create_df(spark, TABLE_SCHEMAS[name], rows)


def shipments(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build cleaned shipments with derived columns. Shipment IDs default to S0, S1 and so on."""
    raw_rows = [
        {"shipment_id": f"S{n}", "record_id": n, **row} for n, row in enumerate(rows)
    ]
    cleaned_df = clean_shipments(table(spark, "shipments", raw_rows), EXPORT_TIME)
    return cleaned_df.withColumns(derived_columns())


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to its column value, or to a tuple for multiple columns. Keys must be unique."""
    rows = records(df.select(key, *columns))
    values = {row[key]: tuple(row[name] for name in columns) for row in rows}
    assert len(values) == len(rows), f"{key} is not unique"
    return {
        name: value[0] if len(columns) == 1 else value for name, value in values.items()
    }


def assert_is_quantile(value: float, quantile: float, values: list[float]) -> None:
    """Assert that ``value`` is in ``values`` with a relative rank within 0.01 of ``quantile``."""
    assert value in values
    assert sum(other < value for other in values) <= (quantile + 0.01) * len(values)
    assert sum(other <= value for other in values) >= (quantile - 0.01) * len(values)


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan, which is final once the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows read from files when collecting a filter or projection of a single table."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@contextmanager
def run_in_background(
    tasks: Mapping[Hashable, Callable],
) -> Iterator[dict[Hashable, Future]]:
    """Run slow Spark jobs concurrently, so that each test waits only for its own result."""
    pool = ThreadPoolExecutor(6)
    try:
        yield {name: pool.submit(task) for name, task in tasks.items()}
    finally:
        pool.shutdown(cancel_futures=True)
