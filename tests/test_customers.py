import numpy as np
import pytest

from freightlens.customers import queries, satisfaction, segments
from tests.builders import at, collect_by_key, shipments, table


def test_recommendation_uses_first_cause_exceeding_its_threshold(spark):
    def build_delivery(region, hours_late):
        timestamps = {"promised_delivery_date": at(), "delivery_date": at(hours_late)}
        return {"origin_region": region, **timestamps}

    regions = ["late", "broken", "silent", "fine"]
    shipments_df = shipments(spark, *map(build_delivery, regions, [25, 24, 0, 0]))
    feedback_rows = [
        {"shipment_id": "S0", "rating": 1, "is_damaged": 1, "complaint": True},
        {"shipment_id": "S1", "rating": 2, "is_damaged": 1, "contact_count": 9},
        {"shipment_id": "S2", "rating": 2, "contact_count": 3},
        {"shipment_id": "S3", "rating": 2, "contact_count": 2, "complaint": False},
        {"shipment_id": "S3", "rating": 3, "is_damaged": 1},
    ]
    report = satisfaction.build_satisfaction_report(
        table(spark, "feedback", feedback_rows), shipments_df
    )
    assert collect_by_key(
        report["dissatisfaction"], "origin_region", "recommendation"
    ) == {
        "late": "Improve on-time delivery for this route",
        "broken": "Enhance package handling procedures",
        "silent": "Improve communication and tracking updates",
        "fine": "General service improvement needed",
    }
    assert tuple(report["summary"].first()) == (2, 0.2)


def test_segment_clustering_converges_on_z_scores(spark, awkward_tables, tmp_path):
    result = queries.customer_segmentation_report(spark, awkward_tables, str(tmp_path))
    customers = result.toPandas()
    metrics = (
        queries.customer_metrics(spark, awkward_tables)
        .toPandas()
        .set_index("customer_id")
    )
    assert sorted(customers.customer_id) == sorted(metrics.index)
    assert (customers.cluster.isna() == customers.total_revenue.isna()).all()

    clustered = customers.dropna(subset="cluster")
    labels = clustered.cluster.to_numpy(dtype=int)
    features = metrics.loc[clustered.customer_id].filter(regex="^z_").to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(4)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        distances.min(axis=1).sum()
        > 0.99 * distances[np.arange(len(labels)), labels].sum()
    )

    revenue_by_segment = clustered.groupby("cluster").total_revenue
    assert (clustered.segment_customers == revenue_by_segment.transform("size")).all()
    assert list(clustered.segment_avg_revenue) == pytest.approx(
        list(revenue_by_segment.transform("mean"))
    )
    assert -1 <= spark.read.parquet(str(tmp_path / "summary")).first().silhouette <= 1


def test_customers_without_revenue_get_no_segment(spark):
    report = segments.build_segmentation_report(
        shipments(spark, {"customer_id": "A", "revenue": 1}, {})
    )
    assert collect_by_key(
        report["customers"], "customer_id", "cluster", "segment_customers"
    ) == {
        "A": (0, 1),
        "UNKNOWN": (None, None),
    }
    assert tuple(report["summary"].first()) == (1, None)
