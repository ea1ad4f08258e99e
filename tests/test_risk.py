from pyspark.sql import functions as F

from freightlens.risk import assessment, factors, incidents, insurance
from tests.builders import collect_by_key, create_df, shipments, table


def test_risk_factors(spark):
    shipments_df = shipments(
        spark,
        {
            "declared_value": 1001,
            "weight": 10,
            "fragile": True,
            "weather_condition": "snow",
        },
        {"declared_value": 1000, "weight": 0, "weather_condition": "rain"},
        {"weather_condition": "Storm"},
    )
    columns = ("value_density", "fragility_risk", "high_value_risk", "weather_risk")
    assert collect_by_key(
        factors.with_risk_factors(shipments_df), "shipment_id", *columns
    ) == {
        "S0": (100.1, 1, 1, 1),
        "S1": (None, 0, 0, 0.5),
        "S2": (None, 0, 0, 0),
    }


def test_multiple_incidents_label_shipment_once_and_null_lanes_have_no_history(spark):
    lane = {"origin_region": "A", "destination_region": "B"}
    incidents_df = table(
        spark, "incidents", [{"shipment_id": "S0", **lane}] * 2 + [lane, {}]
    )
    labeled_df = factors.with_incident_label(shipments(spark, lane, {}), incidents_df)
    result = factors.with_incident_history(labeled_df, incidents_df)
    actual = collect_by_key(
        result, "shipment_id", "had_incident", "historical_incidents"
    )
    assert actual == {"S0": (1, 3), "S1": (0, 0)}


def test_recommendations_follow_probability_thresholds(spark):
    scored_df = create_df(
        spark, "risk_probability double", [(0.4,), (0.7,), (0.71,), (None,)]
    )
    handling_df = assessment.with_handling_recommendation(scored_df)
    assert collect_by_key(
        handling_df, "risk_probability", "risk_level", "recommendation"
    ) == {
        0.4: ("Low", "Standard handling"),
        0.7: ("Medium", "Add protective packaging and tracking"),
        0.71: ("High", "Use premium service with additional insurance"),
        None: (None, None),
    }
    prevention_df = scored_df.withColumn(
        "advice", incidents.recommend_prevention(F.col("risk_probability"))
    )
    assert collect_by_key(prevention_df, "risk_probability", "advice") == {
        0.4: "Standard procedures",
        0.7: "Add protective packaging and route optimization",
        0.71: "Assign experienced driver and add safety checks",
        None: None,
    }


def test_coverage_recommendation_and_premium_savings(spark):
    predictions_df = create_df(
        spark, "predicted_claim double", [(500,), (1000,), (2000,), (None,)]
    )
    coverage_df = insurance.with_coverage_recommendation(predictions_df)
    assert collect_by_key(
        coverage_df, "predicted_claim", "recommendation", "potential_savings"
    ) == {
        500: ("Standard coverage sufficient", 0),
        1000: ("Add protective packaging and tracking", 50),
        2000: ("Purchase additional insurance", 200),
        None: (None, None),
    }


def test_insurance_report_without_claims_returns_unscored_shipments(spark):
    shipments_df = shipments(
        spark, {"distance_miles": 5, "declared_value": 1, "weight": 1}
    )
    report = insurance.build_insurance_report(
        shipments_df, table(spark, "incidents", [])
    )
    assert tuple(report["shipments"].first()) == ("S0", 0, None, None, None)
    assert tuple(report["summary"].first()) == (0, None, None)
