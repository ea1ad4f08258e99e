"""Inherent shipment risk scoring and handling recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.rules import lookup, assign_tier
from freightlens.ml.encoding import Features
from freightlens.ml.supervised import Model, forest_classifier, train
from freightlens.operators.ranking import top_n_rows
from freightlens.risk.factors import (
    HIGH_RISK,
    MEDIUM_RISK,
    RISK_FACTORS,
    with_incident_label,
    with_risk_factors,
)
from freightlens.shipments.prepare import REGION_LANE_KEYS
from freightlens.sources.reports import Report
from freightlens.workspace import materialize

FEATURES = Features(
    ("distance_miles", *RISK_FACTORS), ("origin_region", "service_level")
)

# Recommended handling by risk level.
HANDLING_RECOMMENDATIONS = {
    "High": "Use premium service with additional insurance",
    "Medium": "Add protective packaging and tracking",
    "Low": "Standard handling",
}


def with_handling_recommendation(scored: DataFrame) -> DataFrame:
    """Add ``risk_level`` and ``recommendation`` based on ``risk_probability``."""
    level = assign_tier(
        F.col("risk_probability"), {HIGH_RISK: "High", MEDIUM_RISK: "Medium"}, "Low"
    )
    return scored.withColumn("risk_level", level).withColumn(
        "recommendation", lookup(F.col("risk_level"), HANDLING_RECOMMENDATIONS)
    )


def aggregate_lane_risk(scored: DataFrame) -> DataFrame:
    """Return the average risk and shipment count per region lane."""
    return scored.groupBy(*REGION_LANE_KEYS).agg(
        F.avg("risk_probability").alias("avg_risk"),
        F.count("*").alias("shipment_count"),
    )


def train_risk_model(history: DataFrame, incidents: DataFrame) -> Model:
    """Train a classifier on historical shipments and incidents to predict incident probability."""
    return _train(with_incident_label(with_risk_factors(history), incidents))


def assess_with_saved_model(model_dir: str, shipments: DataFrame) -> Report:
    """Score new shipments, recommend handling, and list high-risk shipments and riskiest lanes.

    Runs inference only, so incidents and delivery dates are not required.
    """
    scored = Model.load(model_dir).score(
        with_risk_factors(shipments), "risk_probability"
    )
    risk_scores = scored.select(
        "shipment_id", *REGION_LANE_KEYS, *RISK_FACTORS, "risk_probability"
    )
    assessed = with_handling_recommendation(materialize(risk_scores))
    return {
        "shipments": assessed,
        "high_risk": assessed.filter("risk_level = 'High'"),
        "riskiest_lanes": top_n_rows(
            aggregate_lane_risk(assessed), "avg_risk", REGION_LANE_KEYS
        ),
    }


def build_risk_report(shipments: DataFrame, incidents: DataFrame) -> Report:
    """Build a report of risk and handling per shipment, plus the riskiest shipments and lanes."""
    labelled = materialize(
        with_incident_label(with_risk_factors(shipments), incidents).select(
            "shipment_id",
            "destination_region",
            "delivery_date",
            "had_incident",
            *FEATURES.names
        )
    )
    output_columns = (
        "shipment_id",
        *REGION_LANE_KEYS,
        "had_incident",
        "risk_probability",
    )
    scored = materialize(
        _train(labelled).score(labelled, "risk_probability").select(*output_columns)
    )
    assessed = with_handling_recommendation(scored).drop(*REGION_LANE_KEYS)
    high_risk = assessed.filter("risk_level = 'High'")
    return {
        "shipments": assessed,
        "riskiest_shipments": top_n_rows(
            high_risk, "risk_probability", ["shipment_id"]
        ),
        "riskiest_lanes": top_n_rows(
            aggregate_lane_risk(scored), "avg_risk", REGION_LANE_KEYS
        ),
    }


def _train(labelled: DataFrame) -> Model:
    """Train on delivered shipments only, since undelivered ones may still have an incident."""
    delivered = labelled.filter(F.isnotnull("delivery_date"))
    return train(forest_classifier(), delivered, FEATURES, "had_incident")
