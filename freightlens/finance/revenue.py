"""Revenue and profit analytics. Refunds are included as negative revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.ml.encoding import Features
from freightlens.ml.supervised import linear_regression, train
from freightlens.operators.ranking import top_n_rows
from freightlens.operators.sections import aggregate_by_sections
from freightlens.shipments.prepare import REGION_LANE_KEYS
from freightlens.sources.reports import Report
from freightlens.workspace import materialize

FEATURES = Features(("weight", "distance_miles"), ("service_level", *REGION_LANE_KEYS))

SUMMARY_SECTIONS = {
    "overall": (),
    "service_level": ("service_level",),
    "month": ("year", "month"),
    "lane": REGION_LANE_KEYS,
}

HIGH_VALUE_MARGIN = 0.3


def with_profit(shipments: DataFrame, costs: DataFrame | None = None) -> DataFrame:
    """Add ``profit`` and ``profit_margin`` based on each shipment's booked ``cost``.

    If given, ``costs`` (one row per ``shipment_id``, with ``total_cost``) overrides the booked
    cost. It is inner joined, so shipments without a match are dropped.
    """
    if costs is not None:
        cost_overrides = costs.select("shipment_id", F.col("total_cost").alias("cost"))
        shipments = shipments.drop("cost").join(cost_overrides, "shipment_id")
    profit = F.col("revenue") - F.col("cost")
    margin = F.try_divide(profit, "revenue")
    return shipments.withColumns({"profit": profit, "profit_margin": margin})


def summarize_revenue(profits: DataFrame) -> DataFrame:
    """Aggregate revenue and margin overall, by service, by month and for the top ten lanes."""
    agg_exprs = [
        F.count("*").alias("shipment_count"),
        F.sum("revenue").alias("total_revenue"),
        F.avg("revenue").alias("avg_revenue"),
        F.avg("profit_margin").alias("avg_profit_margin"),
    ]
    renamed_df = profits.withColumnsRenamed(
        {"shipment_year": "year", "shipment_month": "month"}
    )
    summary = materialize(
        aggregate_by_sections(renamed_df, SUMMARY_SECTIONS, agg_exprs)
    )
    is_lane = F.col("section") == "lane"
    top_revenue_lanes = top_n_rows(
        summary.filter(is_lane), "total_revenue", REGION_LANE_KEYS
    )
    return summary.filter(~is_lane).unionByName(top_revenue_lanes)


def high_value_lanes(
    profits: DataFrame, min_margin: float = HIGH_VALUE_MARGIN
) -> DataFrame:
    """Return region lanes with average margin >= ``min_margin``, excluding rows with null cost."""
    return (
        profits.filter(F.isnotnull("cost"))
        .groupBy(*REGION_LANE_KEYS)
        .agg(
            F.count("*").alias("shipment_count"),
            F.sum("revenue").alias("total_revenue"),
            F.sum("profit").alias("total_profit"),
            F.avg("profit_margin").alias("avg_profit_margin"),
        )
        .filter(F.col("avg_profit_margin") >= min_margin)
    )


def predict_revenue(shipments: DataFrame) -> DataFrame:
    """Predict shipment revenue by linear regression on service level, lane, weight and distance."""
    billed_shipments = shipments.filter(
        F.isnotnull("revenue") & FEATURES.are_complete()
    )
    model = train(linear_regression(), billed_shipments, FEATURES, "revenue")
    predictions = model.score(billed_shipments, "predicted_revenue")
    return predictions.select("shipment_id", "revenue", "predicted_revenue")


def revenue_report(shipments: DataFrame, costs: DataFrame | None = None) -> Report:
    """Build a report with the revenue summary and the top high-value lanes by revenue."""
    dimension_cols = (
        "service_level",
        "shipment_year",
        "shipment_month",
        *REGION_LANE_KEYS,
    )
    metric_cols = ("revenue", "cost", "profit", "profit_margin")
    profits = materialize(
        with_profit(shipments, costs).select(*dimension_cols, *metric_cols)
    )
    return {
        "summary": summarize_revenue(profits),
        "high_value_lanes": top_n_rows(
            high_value_lanes(profits), "total_revenue", REGION_LANE_KEYS
        ),
    }
