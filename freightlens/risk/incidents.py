"""Incident trends and incident probability prediction based on lane history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.functions.rules import assign_tier
from freightlens.ml.encoding import Features
from freightlens.ml.supervised import forest_classifier, train
from freightlens.operators.ranking import top_n_rows
from freightlens.risk import factors
from freightlens.sources.reports import Report
from freightlens.workspace import materialize

TREND_KEYS = ("incident_type", "region")

FEATURES = Features(
    numeric=("distance_miles", "historical_incidents", "weather_risk", "value_density"),
    categorical=("service_level",),
)

# Recommendations that apply above each incident probability threshold, and the default otherwise.
PREVENTION_RECOMMENDATIONS = {
    factors.HIGH_RISK: "Assign experienced driver and add safety checks",
    factors.MEDIUM_RISK: "Add protective packaging and route optimization",
}
DEFAULT_PREVENTION_RECOMMENDATION = "Standard procedures"


def aggregate_incident_trends(incidents: DataFrame) -> DataFrame:
    """Aggregate incident count, severity and cost by type and region."""
    return incidents.groupBy(*TREND_KEYS).agg(
        F.count("*").alias("incident_count"), *_severity_and_cost_aggregates()
    )


def recommend_prevention(probability: Column) -> Column:
    """Map an incident probability to a prevention recommendation."""
    return assign_tier(
        probability, PREVENTION_RECOMMENDATIONS, DEFAULT_PREVENTION_RECOMMENDATION
    )


def build_incident_report(shipments: DataFrame, incidents: DataFrame) -> Report:
    """Build a report of incident probabilities, recommendations, top incident types and totals."""
    labelled = factors.with_incident_history(
        factors.with_incident_label(factors.with_risk_factors(shipments), incidents),
        incidents,
    )
    labelled = materialize(
        labelled.select("shipment_id", "had_incident", *FEATURES.names)
    )
    model = train(forest_classifier(), labelled, FEATURES, "had_incident")
    probability = F.col("incident_probability")
    scored = materialize(
        model.score(labelled, "incident_probability").select(
            "shipment_id", "had_incident", "historical_incidents", probability
        )
    ).withColumn("recommendation", recommend_prevention(probability))
    high_risk = scored.filter(probability > factors.HIGH_RISK)
    return {
        "shipments": scored,
        "likeliest_incidents": top_n_rows(
            high_risk, "incident_probability", ["shipment_id"]
        ),
        "most_frequent": top_n_rows(
            aggregate_incident_trends(incidents), "incident_count", TREND_KEYS
        ),
        "summary": incidents.agg(
            F.count("*").alias("total_incidents"), *_severity_and_cost_aggregates()
        ),
    }


def _severity_and_cost_aggregates() -> list[Column]:
    return [F.avg("severity").alias("avg_severity"), F.sum("cost").alias("total_cost")]
