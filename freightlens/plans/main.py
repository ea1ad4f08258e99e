"""Command-line entry point for the end-to-end jobs."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from freightlens.plans.analysis import run_batch_analysis, run_full_analysis
from freightlens.plans.config import JobConfig
from freightlens.plans.monitoring import run_live_monitoring

MODES = {
    "batch": run_batch_analysis,
    "full": run_full_analysis,
    "streaming": run_live_monitoring,
}

# Cluster-independent settings. Master, memory and directories are set through spark-submit.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job plans and compiles hundreds of stages; these three settings reduce per-stage overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def run(spark: SparkSession, mode: str, config: JobConfig) -> DataFrame:
    """Run the job for ``mode`` and return its summary metrics, or active alerts for streaming."""
    if mode not in MODES:
        raise ValueError(f"Unknown mode {mode!r}; choose one of {', '.join(MODES)}")
    return MODES[mode](spark, config)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job from the command line."""
    parser = argparse.ArgumentParser(
        prog="freightlens", description="Run an analytics job."
    )
    parser.add_argument("--mode", required=True, choices=MODES)
    parser.add_argument(
        "--config", required=True, help="a TOML file with the job's settings"
    )
    args = parser.parse_args(argv)
    config = JobConfig.from_toml(args.config)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("freightlens").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"freightlens-{args.mode}")
    with builder.config(map=SESSION_SETTINGS).getOrCreate() as spark:
        run(spark, args.mode, config).show(truncate=False, vertical=True)
