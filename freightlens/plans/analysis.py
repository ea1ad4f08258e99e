"""Batch jobs that ingest shipment CSV files and write the prepared table and reports.

Each report is written to ``<output_dir>/<report>/<section>``, overwriting any previous output, so
a failed job can safely be rerun.
"""

import logging
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.concurrency import map_concurrently
from freightlens.operators.sections import section
from freightlens.plans.config import JobConfig
from freightlens.plans.reports import JSON_REPORTS, REPORTS
from freightlens.shipments.prepare import prepare_shipments, write_prepared
from freightlens.shipments.quality import build_quality_report
from freightlens.sources.csv_files import read_csv
from freightlens.sources.reports import Report, write_report
from freightlens.sources.schemas import SHIPMENTS
from freightlens.tables import TableCatalog
from freightlens.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

# Reports that train a model take longest, so they start first.
BATCH_REPORTS = ("transit", "routes", "segments", "maintenance", "performance", "cost")
FULL_REPORTS = (
    "demand",
    "fuel",
    "risk",
    "routes",
    "segments",
    "maintenance",
    "performance",
    "cost",
    "drivers",
    "revenue",
    "compliance",
)


class AnalysisResult(NamedTuple):
    """The raw row count of a run, with its persisted prepared table and reports."""

    raw_rows: int
    prepared: DataFrame
    reports: dict[str, Report]


def analyze(
    spark: SparkSession, config: JobConfig, report_names: Sequence[str]
) -> AnalysisResult:
    """Validate and prepare shipments, then write the requested and extra reports concurrently.

    Data quality issues are reported but do not fail the job. Stage failures are logged and
    re-raised. Scratch tables are cleaned up on both success and failure.
    """
    if config.shipments_csv is None:
        raise ValueError("The analysis needs shipments_csv in its configuration")
    with scratch_scope(spark):
        return _run_stages(spark, config, report_names)


def _run_stages(
    spark: SparkSession, config: JobConfig, report_names: Sequence[str]
) -> AnalysisResult:
    tables = TableCatalog(spark, config.tables_dir, config.as_of, check_schemas=True)

    with _log_stage("ingestion"):
        # CSV parsing is the job's most expensive scan, so materialize to parse only once.
        csv_df = read_csv(
            spark, config.shipments_csv, SHIPMENTS, multi_line=config.multi_line_csv
        )
        raw = materialize(csv_df)
    with _log_stage("quality"):
        quality = write_report(
            build_quality_report(raw, config.quality), f"{config.output_dir}/quality"
        )
    with _log_stage("preparation"):
        prepared = write_prepared(
            prepare_shipments(raw, config.as_of), config.output_dir
        )

    def publish_report(name: str) -> Report:
        with _log_stage(name):
            report = REPORTS[name](prepared, tables)
            return write_report(
                report, f"{config.output_dir}/{name}", as_json=name in JSON_REPORTS
            )

    unique_names = list(dict.fromkeys([*report_names, *config.extra_reports]))
    reports = dict(
        zip(
            unique_names,
            map_concurrently(spark, publish_report, unique_names),
            strict=True,
        )
    )
    return AnalysisResult(raw.count(), prepared, {"quality": quality, **reports})


def run_batch_analysis(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Write the core reports and return one row of summary metrics read from the output."""
    raw_row_count, prepared, reports = analyze(spark, config, BATCH_REPORTS)
    metrics = {
        "raw_rows": F.lit(raw_row_count).cast("long"),
        "prepared_rows": _rows(prepared),
        "quality_issues": _scalar_sum(reports["quality"]["metrics"], "issue_count"),
        "on_time_delivery_rate": _overall_value(
            reports["performance"]["summary"], "on_time_rate"
        ),
        "current_total_cost": _scalar_value(
            reports["cost"]["summary"], "current_total_cost"
        ),
        "potential_savings": _scalar_value(
            reports["cost"]["summary"], "potential_savings"
        ),
        "zoned_shipments": _rows(reports["routes"]["stops"]),
        "schedule_rows": _rows(reports["maintenance"]["schedule"]),
        "customers": _rows(reports["segments"]["customers"]),
        "zone_silhouette": _scalar_value(reports["routes"]["summary"], "silhouette"),
        "segment_silhouette": _scalar_value(
            reports["segments"]["summary"], "silhouette"
        ),
        "transit_rmse": _scalar_value(reports["transit"]["metrics"], "rmse"),
    }
    return _publish_summary(spark, metrics, config.output_dir)


def run_full_analysis(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Write the operations, fleet, business, risk and compliance reports; return key metrics."""
    _, prepared, reports = analyze(spark, config, FULL_REPORTS)
    metrics = {
        "prepared_rows": _rows(prepared),
        "quality_issues": _scalar_sum(reports["quality"]["metrics"], "issue_count"),
        "violations": _scalar_sum(
            reports["compliance"]["violations"], "violation_count"
        ),
        "on_time_delivery_rate": _overall_value(
            reports["performance"]["summary"], "on_time_rate"
        ),
        "total_revenue": _overall_value(reports["revenue"]["summary"], "total_revenue"),
        "avg_profit_margin": _overall_value(
            reports["revenue"]["summary"], "avg_profit_margin"
        ),
        "current_total_cost": _scalar_value(
            reports["cost"]["summary"], "current_total_cost"
        ),
        "zoned_shipments": _rows(reports["routes"]["stops"]),
        "schedule_rows": _rows(reports["maintenance"]["schedule"]),
        "drivers": _rows(reports["drivers"]["ranking"]),
        "fuel_trips": _rows(reports["fuel"]["savings"]),
        "customers": _rows(reports["segments"]["customers"]),
        "forecast_rows": _rows(reports["demand"]["forecast"]),
        "forecasted_shipments": _scalar_sum(
            reports["demand"]["forecast"], "forecasted_shipments"
        ),
        "high_risk_shipments": _rows(
            reports["risk"]["shipments"].filter("risk_level = 'High'")
        ),
    }
    return _publish_summary(spark, metrics, config.output_dir)


@contextmanager
def _log_stage(name: str) -> Iterator[None]:
    log.info("Stage %s started", name)
    start_time = time.monotonic()
    try:
        yield
    except Exception:
        log.exception("Stage %s failed", name)
        raise
    log.info("Stage %s finished in %.1f s", name, time.monotonic() - start_time)


def _publish_summary(
    spark: SparkSession, metrics: dict[str, Column], output_dir: str
) -> DataFrame:
    with _log_stage("summary"):
        summary = spark.range(1, numPartitions=1).withColumns(metrics).select(*metrics)
        return write_report({"summary": summary}, output_dir)["summary"]


def _rows(df: DataFrame) -> Column:
    return df.agg(F.count("*")).scalar()


def _scalar_sum(df: DataFrame, column: str) -> Column:
    return df.agg(F.sum(column)).scalar()


def _scalar_value(single_row_df: DataFrame, column: str) -> Column:
    return single_row_df.select(column).scalar()


def _overall_value(sections: DataFrame, column: str) -> Column:
    return _scalar_value(section(sections, "overall"), column)
