"""Derive service baselines from historical events and measure their impact on alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.operators.joins import join_skewed
from freightlens.sources.reports import Report
from freightlens.streaming import kpis
from freightlens.streaming.dashboard import BASELINES, EPSILON, is_anomaly
from freightlens.workspace import materialize


def build_baseline_report(events: DataFrame) -> Report:
    """Compute each service level's ``baselines`` from all its events, and their alert ``impact``."""
    events = materialize(events.filter(F.isnotnull("service_level")))
    proposed_baselines = materialize(
        kpis.compute_kpis_by(events, "service_level").select(
            "service_level",
            F.col("on_time_percentage").alias("baseline_on_time"),
            F.col("avg_delay").alias("baseline_avg_delay"),
        )
    )
    flagged_events = kpis.with_trailing_kpis(events).withColumn(
        "alerts_now", is_anomaly()
    )
    impact = (
        join_skewed(
            flagged_events.drop(*BASELINES), proposed_baselines, ["service_level"]
        )
        .groupBy("service_level", *BASELINES)
        .agg(
            F.count("*").alias("event_count"),
            F.sum("alerts_now").alias("current_alerts"),
            F.sum(is_anomaly(slack=EPSILON)).alias("proposed_alerts"),
        )
        .select(
            "service_level",
            "event_count",
            *BASELINES,
            "current_alerts",
            "proposed_alerts"
        )
    )
    return {"baselines": proposed_baselines, "impact": impact}


def with_baselines(service_rules: DataFrame, baselines: DataFrame) -> DataFrame:
    """Override the baselines in ``service_rules`` for every service level in ``baselines``."""
    overrides = baselines.select("service_level", F.struct(*BASELINES).alias("derived"))
    effective_baselines = F.coalesce("derived", F.struct(*BASELINES))
    baseline_columns = {name: effective_baselines[name] for name in BASELINES}
    return (
        join_skewed(service_rules, overrides, ["service_level"])
        .withColumns(baseline_columns)
        .drop("derived")
    )
