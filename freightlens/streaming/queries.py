"""Streaming jobs that process all available data in a folder of tables and return the result.

When rerun with the same ``output_dir``, each job resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession
from freightlens.fleet.maintenance import get_latest_vehicle_records
from freightlens.sources.reports import write_report
from freightlens.streaming import baselines, kpis, scoring, status
from freightlens.tables import TableCatalog
from freightlens.workspace import materialize, new_scratch_path


def status_enrichment_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode status messages and enrich them with vehicle and service data and the current delay."""
    tables = TableCatalog(spark, data_dir)
    folder = output_dir or new_scratch_path(spark, "enrichment")
    vehicles = get_latest_vehicle_records(tables.raw("trips"))
    messages = tables.stream("status_messages")
    status.start_enrichment(
        messages, vehicles, tables.rules("service"), folder
    ).awaitTermination()
    return spark.read.parquet(f"{folder}/events")


def window_kpis_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the on-time rate and mean delay per service level in five-minute tumbling windows."""
    duration = kpis.WINDOW_SECONDS
    return sliding_window_kpis_stream(
        spark, data_dir, output_dir, duration, slide_seconds=duration
    )


def sliding_window_kpis_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seconds: int = kpis.WINDOW_SECONDS,
    slide_seconds: int = 60,
) -> DataFrame:
    """Compute the on-time rate and mean delay per service level in sliding windows."""
    tables = TableCatalog(spark, data_dir)
    folder = output_dir or new_scratch_path(spark, "window-kpis")
    events = status.parse_status_events(
        tables.stream("status_messages"), tables.rules("service")
    )
    query = kpis.start_window_kpis(
        events, folder, seconds=seconds, slide_seconds=slide_seconds
    )
    query.awaitTermination()
    return kpis.get_window_kpi_store(spark, folder).read()


def trailing_kpis_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing KPIs for all stored events in one batch, to backfill or audit the dashboard."""
    tables = TableCatalog(spark, data_dir)
    events = status.parse_status_events(
        tables.raw("status_messages"), tables.rules("service")
    )
    return kpis.with_trailing_kpis(materialize(events)).select(
        "message_id", "service_level", status.EVENT_TIME, *kpis.KPIS
    )


def monitoring_baselines_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive each service's baselines from its history and count alerts under old and new baselines.

    Overwrites the ``<output_dir>/baselines`` table. The live monitor uses this table if its
    ``baselines`` setting points to it.
    """
    tables = TableCatalog(spark, data_dir)
    events = status.parse_status_events(
        tables.raw("status_messages"), tables.rules("service")
    )
    return write_report(baselines.build_baseline_report(events), output_dir)["impact"]
