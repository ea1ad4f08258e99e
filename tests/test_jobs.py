import logging
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pytest

from freightlens.finance.queries import cost_optimization_report, revenue_report
from freightlens.fleet.queries import compliance_report
from freightlens.plans import analysis
from freightlens.plans.config import JobConfig, StreamSettings
from freightlens.plans.main import run
from freightlens.plans.queries import live_monitoring_job
from freightlens.plans.reports import REPORTS
from freightlens.sources.csv_files import write_csv
from freightlens.sources.schema_checks import SchemaMismatchError
from freightlens.streaming.queries import monitoring_baselines_job
from freightlens.tables import TableCatalog
from freightlens.workspace import matching_paths, get_scratch_root
from tests.sql_comparison import assert_same_rows

EXAMPLES_DIR = Path(__file__).parent.parent / "examples"


@pytest.fixture
def config(spark, awkward_tables, tmp_path):
    csv_path = str(tmp_path / "csv")
    write_csv(
        TableCatalog(spark, awkward_tables).raw("shipments").repartition(2), csv_path
    )
    return JobConfig(awkward_tables, str(tmp_path / "out"), csv_path)


def written(spark, config, section):
    return spark.read.parquet(f"{config.output_dir}/{section}")


def test_batch_job_raises_on_stage_failure_and_succeeds_on_rerun(spark, config, caplog):
    def list_scratch_paths():
        return set(
            matching_paths(spark, f"{get_scratch_root(spark)}/freightlens/scratch-*")
        )

    initial_scratch_paths = list_scratch_paths()
    missing_tables_config = replace(config, tables_dir=f"{config.tables_dir}/missing")
    with caplog.at_level(logging.ERROR), pytest.raises(
        Exception, match="PATH_NOT_FOUND"
    ):
        analysis.analyze(spark, missing_tables_config, ["cost", "maintenance"])
    assert "Stage maintenance failed" in caplog.text

    summary = run(spark, "batch", config).first()
    assert list_scratch_paths() == initial_scratch_paths
    assert len(written(spark, config, "prepared_shipments").inputFiles()) <= 8
    raw = TableCatalog(spark, config.tables_dir).raw("shipments")
    cost = cost_optimization_report(spark, config.tables_dir).first()
    assert summary.raw_rows == raw.count()
    assert summary.prepared_rows == raw.select("shipment_id").distinct().count()
    assert summary.quality_issues > summary.raw_rows - summary.prepared_rows
    assert summary.potential_savings == pytest.approx(cost.potential_savings)
    assert summary.zoned_shipments == written(spark, config, "routes/stops").count()
    assert (
        summary.transit_rmse == written(spark, config, "transit/metrics").first().rmse
    )
    assert None not in summary


def test_full_job_output_matches_standalone_reports(spark, config):
    summary = run(spark, "full", replace(config, extra_reports=list(REPORTS))).first()
    output_names = {path.name for path in Path(config.output_dir).iterdir()}
    assert output_names == {*REPORTS, "quality", "prepared_shipments", "summary"}
    violations = compliance_report(spark, config.tables_dir)
    assert_same_rows(written(spark, config, "compliance/violations"), violations)
    revenue = revenue_report(spark, config.tables_dir)
    assert_same_rows(written(spark, config, "revenue/summary"), revenue)
    assert summary.violations == sum(
        row.violation_count for row in violations.collect()
    )
    assert summary.forecast_rows == written(spark, config, "demand/forecast").count()
    assert None not in summary


def test_streaming_job_reads_configured_source(spark, tiny_tables, tmp_path):
    messages = TableCatalog(spark, tiny_tables).raw("status_messages")
    messages.repartition(2).write.json(str(tmp_path / "in"))
    source = StreamSettings(
        "json", {"path": str(tmp_path / "in"), "maxFilesPerTrigger": "1"}
    )
    alerts = run(
        spark, "streaming", JobConfig(tiny_tables, str(tmp_path / "out"), stream=source)
    )
    assert alerts.count() > 0
    assert_same_rows(alerts, live_monitoring_job(spark, tiny_tables))


def test_streaming_job_loads_derived_baselines(spark, tiny_tables, tmp_path):
    impact = monitoring_baselines_job(spark, tiny_tables, str(tmp_path)).collect()
    settings = StreamSettings(baselines=f"{tmp_path}/baselines")
    alerts = run(
        spark, "streaming", JobConfig(tiny_tables, f"{tmp_path}/out", stream=settings)
    )
    assert alerts.count() == sum(row.proposed_alerts for row in impact)
    assert alerts.count() != sum(row.current_alerts for row in impact)


def test_job_raises_schema_mismatch_on_missing_column(spark, tiny_tables, tmp_path):
    rules = TableCatalog(spark, tiny_tables).raw("operating_rules")
    drifted = rules.withColumnRenamed("level_id", "level")
    drifted.write.parquet(f"{tmp_path}/operating_rules.parquet")
    source = StreamSettings("json", {"path": str(tmp_path)})
    with pytest.raises(SchemaMismatchError, match="^missing columns: level_id$"):
        run(
            spark,
            "streaming",
            JobConfig(str(tmp_path), str(tmp_path / "out"), stream=source),
        )


def test_example_config_loads():
    config = JobConfig.from_toml(EXAMPLES_DIR / "job.toml")
    assert config.as_of == datetime(2025, 3, 3, tzinfo=UTC)
    assert config.quality.value_ranges["weight"] == [0, 1000]
    assert config.quality.expected_schema is not None
    assert config.stream.options["subscribe"] == "vehicle-status"


def test_invalid_config_is_rejected(spark):
    with pytest.raises(ValueError, match="with a zone"):
        JobConfig("in", "out", as_of=datetime(2025, 3, 3))
    with pytest.raises(ValueError, match="Unknown reports"):
        JobConfig("in", "out", extra_reports=["prices"])
    with pytest.raises(ValueError, match="Unknown mode"):
        run(spark, "api", JobConfig("in", "out"))
    with pytest.raises(ValueError, match="shipments_csv"):
        run(spark, "batch", JobConfig("in", "out"))
