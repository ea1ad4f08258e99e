"""Scoring and ranking drivers on safety and efficiency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.fleet.fuel import miles_per_gallon
from freightlens.functions.rules import holds, round_for_comparison
from freightlens.operators.ordered import with_rank
from freightlens.sources.reports import Report
from freightlens.workspace import materialize

TRAINING_SCORE_THRESHOLD = 0.7


def compute_driver_metrics(trips: DataFrame) -> DataFrame:
    """Compute the trip count and average safety and efficiency metrics for each driver."""
    return (
        trips.filter(F.isnotnull("driver_id"))
        .groupBy("driver_id")
        .agg(
            F.count("*").alias("trips_count"),
            F.avg("hard_brakes").alias("avg_hard_brakes"),
            F.avg("hard_accels").alias("avg_hard_accels"),
            F.avg("speeding_events").alias("avg_speeding_events"),
            F.avg(miles_per_gallon()).alias("avg_mpg"),
            F.avg("route_efficiency").alias("avg_route_efficiency"),
            F.avg("idle_time").alias("avg_idle_time"),
            F.avg("delivery_time_vs_estimate").alias("avg_time_vs_estimate"),
        )
    )


def with_scores(metrics: DataFrame) -> DataFrame:
    """Add safety, efficiency and composite scores. A perfect score is 1; scores are not clamped."""

    def score_metric(metric_col: str, zero_score_at: float) -> Column:
        return 1 - F.col(metric_col) / zero_score_at

    safety_score = (
        0.4 * score_metric("avg_hard_brakes", zero_score_at=10)
        + 0.3 * score_metric("avg_hard_accels", zero_score_at=10)
        + 0.3 * score_metric("avg_speeding_events", zero_score_at=5)
    )
    efficiency_score = (
        0.5 * F.col("avg_route_efficiency")
        + 0.3 * score_metric("avg_idle_time", zero_score_at=60)
        + 0.2 * score_metric("avg_time_vs_estimate", zero_score_at=60)
    )
    return metrics.withColumns(
        {
            "safety_score": safety_score,
            "efficiency_score": efficiency_score,
            "composite_score": 0.6 * safety_score + 0.4 * efficiency_score,
        }
    )


def rank_drivers(
    trips: DataFrame,
    min_safety: float = TRAINING_SCORE_THRESHOLD,
    min_efficiency: float = TRAINING_SCORE_THRESHOLD,
) -> DataFrame:
    """Rank drivers by composite score and flag those with low safety or efficiency for training.

    Ties share a rank, and drivers with a null score rank last.
    """
    scores = materialize(with_scores(compute_driver_metrics(trips)))
    sort_keys = {
        "_unscored": F.isnull("composite_score"),
        "_worse": -round_for_comparison("composite_score"),
    }
    is_unsafe = round_for_comparison("safety_score") < min_safety
    is_inefficient = round_for_comparison("efficiency_score") < min_efficiency
    return (
        with_rank(scores.withColumns(sort_keys), list(sort_keys), "driver_rank")
        .drop(*sort_keys)
        .withColumn("needs_training", holds(is_unsafe | is_inefficient))
    )


def build_driver_report(trips: DataFrame) -> Report:
    """Build the driver ranking and a list of drivers who need training (lowest score first)."""
    ranking = materialize(rank_drivers(trips))
    training_needs = ranking.filter("needs_training").orderBy(
        "composite_score", "driver_id"
    )
    return {"ranking": ranking, "training_needs": training_needs}
