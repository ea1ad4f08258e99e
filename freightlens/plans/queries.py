"""End-to-end jobs run over a data directory with default settings."""

from pyspark.sql import DataFrame, SparkSession

from freightlens.plans.config import JobConfig
from freightlens.plans.main import run
from freightlens.workspace import new_scratch_path


def live_monitoring_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the stored status messages through the live monitor and return its alerts."""
    config = JobConfig(data_dir, output_dir or new_scratch_path(spark, "monitoring"))
    return run(spark, "streaming", config)
