"""Insurance claim analysis, coverage recommendations and potential premium savings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.rules import assign_tier
from freightlens.ml.encoding import Features
from freightlens.ml.supervised import boosted_trees, train
from freightlens.operators.joins import join_skewed
from freightlens.operators.ranking import top_n_rows
from freightlens.risk.factors import with_claim_history, with_risk_factors
from freightlens.sources.reports import Report
from freightlens.workspace import materialize

PATTERN_KEYS = ("claim_type", "root_cause")

FEATURES = Features(
    numeric=("distance_miles", "historical_claims", "value_density", "fragility_risk"),
    categorical=("service_level",),
)

# Predicted claim thresholds in dollars, with the recommendation and savings rate above each.
LARGE_CLAIM, NOTABLE_CLAIM = 1_000, 500
COVERAGE_RECOMMENDATIONS = {
    LARGE_CLAIM: "Purchase additional insurance",
    NOTABLE_CLAIM: "Add protective packaging and tracking",
}
SAVINGS_RATES = {LARGE_CLAIM: 0.1, NOTABLE_CLAIM: 0.05}
DEFAULT_COVERAGE_RECOMMENDATION = "Standard coverage sufficient"


def aggregate_claim_patterns(claims: DataFrame) -> DataFrame:
    """Aggregate claim counts and amounts by type and root cause."""
    return claims.groupBy(*PATTERN_KEYS).agg(
        F.count("*").alias("claim_count"),
        F.avg("claim_amount").alias("avg_amount"),
        F.sum("claim_amount").alias("total_amount"),
    )


def predict_claim_amounts(shipments: DataFrame, claims: DataFrame) -> DataFrame:
    """Predict each shipment's claim amount if a claim is filed, training on one row per claim."""
    shipment_features = with_claim_history(with_risk_factors(shipments), claims)
    shipment_features = materialize(
        shipment_features.select("shipment_id", *FEATURES.names)
    )
    amounts = claims.select("shipment_id", "claim_amount")
    training_data = join_skewed(
        amounts, shipment_features, ["shipment_id"], how="inner"
    )
    model = train(boosted_trees(), training_data, FEATURES, "claim_amount")
    scored = model.score(shipment_features, "predicted_claim")
    return scored.select("shipment_id", "historical_claims", "predicted_claim")


def with_coverage_recommendation(predictions: DataFrame) -> DataFrame:
    """Add ``recommendation`` and ``potential_savings`` based on ``predicted_claim``."""
    claim = F.col("predicted_claim")
    savings = {threshold: claim * rate for threshold, rate in SAVINGS_RATES.items()}
    return predictions.withColumns(
        {
            "recommendation": assign_tier(
                claim, COVERAGE_RECOMMENDATIONS, DEFAULT_COVERAGE_RECOMMENDATION
            ),
            "potential_savings": assign_tier(claim, savings, 0.0),
        }
    )


def build_insurance_report(shipments: DataFrame, claims: DataFrame) -> Report:
    """Build a report of coverage per shipment, top exposures, costliest patterns and totals."""
    recommendations = with_coverage_recommendation(
        materialize(predict_claim_amounts(shipments, claims))
    )
    high_exposure = recommendations.filter(F.col("predicted_claim") > NOTABLE_CLAIM)
    totals = claims.agg(
        F.count("*").alias("total_claims"),
        F.sum("claim_amount").alias("total_claim_amount"),
    )
    return {
        "shipments": recommendations,
        "largest_exposures": top_n_rows(
            high_exposure, "predicted_claim", ["shipment_id"]
        ),
        "costliest_patterns": top_n_rows(
            aggregate_claim_patterns(claims), "total_amount", PATTERN_KEYS
        ),
        "summary": totals.withColumn(
            "potential_savings",
            recommendations.agg(F.sum("potential_savings")).scalar(),
        ),
    }
