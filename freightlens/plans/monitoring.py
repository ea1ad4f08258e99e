"""Streaming job that consumes status messages and updates the dashboard store and alerts."""

import logging

from pyspark.sql import DataFrame, SparkSession

from freightlens.fleet.maintenance import get_latest_vehicle_records
from freightlens.plans.config import JobConfig, StreamSettings
from freightlens.sources.schemas import STATUS_MESSAGES
from freightlens.sources.streams import messages_from_kafka, read_stream
from freightlens.streaming.baselines import with_baselines
from freightlens.streaming.monitor import LiveMonitor
from freightlens.streaming.status import parse_status_events, with_vehicle
from freightlens.tables import TableCatalog
from freightlens.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)


def run_live_monitoring(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Run the monitor until the streaming query terminates, then return the active alerts."""
    tables = TableCatalog(spark, config.tables_dir, config.as_of, check_schemas=True)
    rules = tables.rules("service")
    if config.stream.baselines:
        rules = with_baselines(rules, spark.read.parquet(config.stream.baselines))
    monitor = LiveMonitor(
        spark, f"{config.output_dir}/monitor", echo=config.stream.echo_alerts
    )
    with scratch_scope(spark):
        # Snapshot the rules so their source tables can be overwritten while the query runs.
        events = parse_status_events(
            _read_status_stream(tables, config.stream), materialize(rules)
        )
        enriched = with_vehicle(events, get_latest_vehicle_records(tables.raw("trips")))
        query = monitor.start(enriched, config.stream.every)
        log.info("Monitoring started; alerts go to %s", monitor.alerts.path)
        try:
            query.awaitTermination()
        finally:
            query.stop()
    return monitor.alerts.read()


def _read_status_stream(tables: TableCatalog, settings: StreamSettings) -> DataFrame:
    if settings.source is None:
        return tables.stream("status_messages")
    if settings.source == "kafka":
        return messages_from_kafka(read_stream(tables.spark, "kafka", settings.options))
    return read_stream(tables.spark, settings.source, settings.options, STATUS_MESSAGES)
