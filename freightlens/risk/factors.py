"""Feature engineering shared by the risk, incident and claim models.

Training and scoring use the same functions. Historical lane and route counts cover all
incidents, including the shipment's own, and are zero for a null lane or route.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.rules import indicator, lookup
from freightlens.operators.joins import join_skewed
from freightlens.shipments.prepare import REGION_LANE_KEYS
from freightlens.workspace import materialize

RISK_FACTORS = ("value_density", "fragility_risk", "high_value_risk", "weather_risk")

HIGH_VALUE_DOLLARS = 1_000

# Risk score by weather condition (exact match); any other condition scores zero.
WEATHER_RISK = {"storm": 1.0, "snow": 1.0, "rain": 0.5}

# Incident probability thresholds above which a shipment is high or medium risk.
HIGH_RISK, MEDIUM_RISK = 0.7, 0.4


def with_risk_factors(shipments: DataFrame) -> DataFrame:
    """Add the value per pound and the fragility, high-value and weather risk features."""
    return shipments.withColumns(
        {
            "value_density": F.try_divide("declared_value", "weight"),
            "fragility_risk": indicator(F.col("fragile")),
            "high_value_risk": indicator(F.col("declared_value") > HIGH_VALUE_DOLLARS),
            "weather_risk": lookup(F.col("weather_condition"), WEATHER_RISK, 0.0),
        }
    )


def with_incident_label(shipments: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add ``had_incident``: 1 for a shipment with any incident, else 0."""
    labels = (
        incidents.select("shipment_id").distinct().withColumn("had_incident", F.lit(1))
    )
    return shipments.join(labels, "shipment_id", "left").fillna(0, "had_incident")


def with_incident_history(shipments: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add ``historical_incidents``: the number of incidents on the shipment's region lane."""
    return _with_event_count(
        shipments, incidents, REGION_LANE_KEYS, "historical_incidents"
    )


def filter_claims(incidents: DataFrame) -> DataFrame:
    """Return the incidents that led to an insurance claim."""
    return incidents.filter(F.isnotnull("claim_type"))


def with_claim_history(shipments: DataFrame, claims: DataFrame) -> DataFrame:
    """Add ``historical_claims``: the number of claims on the shipment's route."""
    return _with_event_count(shipments, claims, ["route_id"], "historical_claims")


def _with_event_count(
    shipments: DataFrame, events: DataFrame, join_keys: Sequence[str], count_column: str
) -> DataFrame:
    counts = materialize(
        events.groupBy(*join_keys).agg(F.count("*").alias(count_column))
    )
    return join_skewed(shipments, counts, join_keys).fillna(0, count_column)
