"""Customer segmentation by shipment volume, revenue, weight, service mix and on-time rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.ml.clustering import Clustering, cluster
from freightlens.operators.joins import join_skewed
from freightlens.operators.statistics import with_z_scores
from freightlens.sources.reports import Report
from freightlens.workspace import materialize

METRIC_COLUMNS = (
    "shipment_count",
    "total_revenue",
    "avg_revenue",
    "avg_weight",
    "service_levels_used",
    "on_time_rate",
)

NUM_SEGMENTS = 4


def compute_customer_metrics(shipments: DataFrame) -> DataFrame:
    """Compute six metrics per customer and their z-scores, which are null if revenue is missing."""
    metrics = shipments.groupBy("customer_id").agg(
        F.count("*").alias("shipment_count"),
        F.sum("revenue").alias("total_revenue"),
        F.avg("revenue").alias("avg_revenue"),
        F.avg("weight").alias("avg_weight"),
        F.count_distinct("service_level").alias("service_levels_used"),
        F.avg("is_on_time").alias("on_time_rate"),
    )
    return with_z_scores(materialize(metrics), METRIC_COLUMNS)


def summarize_segments(customers: DataFrame) -> DataFrame:
    """Return the customer count and average metrics for each ``cluster``."""
    return (
        customers.filter(F.isnotnull("cluster"))
        .groupBy("cluster")
        .agg(
            F.count("*").alias("customer_count"),
            F.avg("shipment_count").alias("avg_shipments"),
            F.avg("total_revenue").alias("avg_revenue"),
            F.avg("avg_revenue").alias("avg_revenue_per_shipment"),
            F.avg("avg_weight").alias("avg_weight"),
            F.avg("service_levels_used").alias("avg_service_levels"),
            F.avg("on_time_rate").alias("avg_on_time_rate"),
        )
    )


def segment_customers(
    shipments: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Return each customer's metrics and ``cluster``, assigned by k-means on the z-scores."""
    metrics, clustering = _cluster_customers(shipments, num_segments)
    return clustering.assign(metrics, "cluster")


def build_segmentation_report(
    shipments: DataFrame, num_segments: int = NUM_SEGMENTS
) -> Report:
    """Build a report of k-means segment assignments, segment profiles and the silhouette score."""
    metrics, clustering = _cluster_customers(shipments, num_segments)
    customers = clustering.assign(metrics, "cluster")
    profiles = materialize(summarize_segments(customers))
    segment_stats = profiles.select(
        "cluster",
        F.col("customer_count").alias("segment_customers"),
        F.col("avg_revenue").alias("segment_avg_revenue"),
    )
    assignments = customers.select(
        "customer_id", "shipment_count", "total_revenue", "cluster"
    )
    return {
        "customers": join_skewed(assignments, segment_stats, ["cluster"]),
        "profiles": profiles,
        "summary": profiles.agg(
            F.count("*").alias("segment_count"),
            F.lit(clustering.silhouette(metrics)).cast("double").alias("silhouette"),
        ),
    }


def _cluster_customers(
    shipments: DataFrame, num_segments: int
) -> tuple[DataFrame, Clustering]:
    metrics = materialize(compute_customer_metrics(shipments))
    return metrics, cluster(
        metrics, [f"z_{name}" for name in METRIC_COLUMNS], num_segments
    )
