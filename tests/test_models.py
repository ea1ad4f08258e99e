"""Test that the full-size standard models fit the sample tables and score the expected rows."""

from functools import partial

import numpy as np
import pandas as pd
import pytest

from freightlens.customers import queries as customers
from freightlens.delivery import queries as delivery
from freightlens.finance import queries as finance
from freightlens.fleet import queries as fleet
from freightlens.planning import queries as planning
from freightlens.risk import queries as risk
from freightlens.tables import TableCatalog
from tests.builders import run_in_background

MODEL_QUERIES = (
    finance.pricing_report,
    customers.satisfaction_model,
    planning.demand_forecast,
    risk.insurance_report,
    fleet.fuel_savings,
    delivery.weather_report,
    finance.revenue_model,
    fleet.maintenance_schedule,
    risk.risk_report,
    risk.incident_report,
    risk.new_shipment_risk_job,
    customers.customer_segment_profiles,
)


@pytest.fixture(scope="module")
def result_of(spark, small_tables):
    def run_query(query):
        return query(spark, small_tables).toPandas()

    with run_in_background(
        {query: partial(run_query, query) for query in MODEL_QUERIES}
    ) as futures:
        yield lambda query: futures[query].result()


@pytest.fixture(scope="module")
def tables(spark, small_tables):
    return TableCatalog(spark, small_tables)


@pytest.fixture(scope="module")
def shipments(tables):
    return tables.shipments().toPandas().set_index("shipment_id")


@pytest.fixture(scope="module")
def delivered(shipments):
    return shipments.query(
        "is_dated and distance_miles.notna() and transit_time_hours >= 0"
    )


def rmse(actual, predicted):
    return np.sqrt(np.mean((np.asarray(actual) - np.asarray(predicted)) ** 2))


def relative_rmse(actual, predicted):
    """Return the RMSE relative to a baseline that always predicts the mean."""
    return rmse(actual, predicted) / np.std(actual)


def roc_auc(labels, scores):
    num_positives = labels.sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(labels) - num_positives)
    )


def has_missing_risk_inputs(shipments):
    return shipments.eval(
        "distance_miles.isna() or declared_value.isna() or weight == 0"
    )


def test_weather_model(result_of, delivered):
    result = result_of(delivery.weather_report)
    assert sorted(result.shipment_id) == sorted(delivered.index)
    assert relative_rmse(result.transit_time_hours, result.prediction) <= 0.8


def test_revenue_model_matches_least_squares_fit(result_of, shipments):
    billed = shipments.dropna(subset=["revenue", "distance_miles"]).sort_index()
    categorical_features = billed[
        ["service_level", "origin_region", "destination_region"]
    ]
    design_matrix = np.column_stack(
        [
            billed.weight,
            billed.distance_miles,
            pd.get_dummies(categorical_features, dummy_na=True),
        ]
    )
    ols_predictions = design_matrix @ np.linalg.lstsq(design_matrix, billed.revenue)[0]
    result = result_of(finance.revenue_model).sort_values("shipment_id")
    assert list(result.shipment_id) == list(billed.index)
    model_rmse = rmse(result.revenue, result.predicted_revenue)
    assert model_rmse == pytest.approx(rmse(billed.revenue, ols_predictions), rel=1e-4)


def test_recommended_prices_are_close_to_quoted_prices(result_of, shipments):
    result = result_of(finance.pricing_report).set_index("shipment_id")
    has_missing_features = (
        result.utilization.isna() | shipments.distance_miles[result.index].isna()
    )
    assert (result.predicted_price.isna() == has_missing_features).all()
    assert set(result.week_of_year) == {9}
    priced = result[~has_missing_features]
    assert (abs(priced.predicted_price / priced.current_price - 1) <= 0.3).mean() >= 0.5
    multiplier = np.select(
        [priced.utilization > 0.9, priced.utilization < 0.5], [1.2, 0.9], 1
    )
    assert list(priced.recommended_price) == pytest.approx(
        list(priced.predicted_price * multiplier)
    )


def test_satisfaction_model(result_of):
    result = result_of(customers.satisfaction_model)
    assert result.feedback_id.is_unique
    assert relative_rmse(result.rating, result.predicted_rating) <= 0.85


def test_fuel_model(result_of, tables):
    result = result_of(fleet.fuel_savings).set_index("trip_id").sort_index()
    required_columns = [
        "fuel_used",
        "miles",
        "total_weight",
        "avg_speed",
        "route_elevation_change",
    ]
    trips = (
        tables.trips()
        .dropna(subset=required_columns)
        .toPandas()
        .set_index("trip_id")
        .sort_index()
    )
    assert list(result.index) == list(trips.index)
    assert relative_rmse(result.fuel_used, result.prediction) <= 0.5
    excess_cost = (trips.fuel_used - result.prediction) * trips.fuel_price_per_gallon
    assert list(result.potential_savings) == pytest.approx(
        list(excess_cost), nan_ok=True
    )


def test_maintenance_model(result_of, tables):
    key_columns = ["vehicle_id", "trip_date"]
    result = result_of(fleet.maintenance_schedule).set_index(key_columns).sort_index()
    trips = tables.trips().dropna(subset=key_columns).toPandas().sort_values("trip_id")
    readings = (
        trips.drop_duplicates(key_columns, keep="last")
        .set_index(key_columns)
        .sort_index()
    )
    features = readings[["odometer", "last_service_date", "vehicle_age"]]
    features = features.join(result.avg_daily_mileage)
    assert (result.prediction.isna() == features.isna().any(axis=1)).all()
    assert (result.groupby("vehicle_id").is_latest.agg(["sum", "last"]) == 1).all(
        axis=None
    )
    eval_mask = result.prediction.notna() & readings.miles_until_next_service.notna()
    remaining_miles = readings.miles_until_next_service[eval_mask]
    assert relative_rmse(remaining_miles, result.prediction[eval_mask]) <= 0.85


def test_demand_forecast_captures_volume_and_weekly_seasonality(
    result_of, spark, small_tables
):
    result = result_of(planning.demand_forecast)
    history = planning.daily_demand_series(spark, small_tables).toPandas()
    mean_volumes = history.groupby("origin_region").daily_shipments.mean()
    assert result.groupby("origin_region").size().to_dict() == dict.fromkeys(
        mean_volumes.index, 30
    )
    assert (result.shipment_day.min() - history.shipment_day.max()).days == 1

    # Skip low-volume regions, whose history is too sparse to learn a pattern from.
    for region, volume in mean_volumes[
        mean_volumes >= min(5, mean_volumes.max())
    ].items():
        region_rows = result[result.origin_region == region]
        forecast = region_rows.forecasted_shipments
        is_weekend = pd.to_datetime(region_rows.shipment_day).dt.weekday > 4
        assert volume / 2 < forecast.mean() < volume * 2
        assert forecast[is_weekend].mean() < forecast[~is_weekend].mean()


@pytest.mark.parametrize(
    ("query", "column", "least_area"),
    [
        (risk.risk_report, "risk_probability", 0.75),
        (risk.incident_report, "incident_probability", 0.7),
    ],
)
def test_incident_models_meet_min_auc_and_are_calibrated(
    result_of, shipments, query, column, least_area
):
    result = result_of(query).set_index("shipment_id").sort_index()
    assert (
        result[column].isna() == has_missing_risk_inputs(shipments).sort_index()
    ).all()
    scored = result.dropna(subset=column)
    assert roc_auc(scored.had_incident, scored[column]) >= least_area
    assert scored[column].mean() == pytest.approx(scored.had_incident.mean(), abs=0.03)


def test_claim_model(result_of, shipments, tables):
    result = result_of(risk.insurance_report).set_index("shipment_id").sort_index()
    assert (
        result.predicted_claim.isna() == has_missing_risk_inputs(shipments).sort_index()
    ).all()
    claims = (
        tables.raw("incidents").dropna(subset=["claim_type", "claim_amount"]).toPandas()
    )
    scored_claims = claims.join(
        result.predicted_claim.dropna(), on="shipment_id", how="inner"
    )
    assert (
        relative_rmse(scored_claims.claim_amount, scored_claims.predicted_claim) <= 0.8
    )


def test_segment_profiles_reconcile_with_customer_totals(result_of, shipments):
    profiles = result_of(customers.customer_segment_profiles)
    customer_avg_revenue = shipments.groupby("customer_id").revenue.mean().dropna()
    assert (sorted(profiles.cluster), profiles.customer_count.sum()) == (
        [0, 1, 2, 3],
        len(customer_avg_revenue),
    )
    weighted_mean = np.average(
        profiles.avg_revenue_per_shipment, weights=profiles.customer_count
    )
    assert weighted_mean == pytest.approx(customer_avg_revenue.mean())
