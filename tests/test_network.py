import math
import random

import numpy as np
import pytest

from freightlens.network import emissions, hubs, queries, routes
from freightlens.tables import TableCatalog
from tests.builders import collect_by_key, create_df, records, shipments

HUBS_SCHEMA = "hub_id int, lat double, lon double"


def miles_between(lat_a, lon_a, lat_b, lon_b):
    lat_a, lon_a, lat_b, lon_b = map(np.radians, (lat_a, lon_a, lat_b, lon_b))
    cosine = np.sin(lat_a) * np.sin(lat_b) + np.cos(lat_a) * np.cos(lat_b) * np.cos(
        lon_b - lon_a
    )
    return 3958.7613 * np.arccos(np.clip(cosine, -1, 1))


def create_stops_df(spark, *coordinates):
    rows = (
        {"destination_lat": lat, "destination_lon": lon} for lat, lon in coordinates
    )
    return routes.get_delivery_stops(shipments(spark, *rows), "destination_region")


def test_sweep_orders_stops_counterclockwise(spark):
    stops_df = create_stops_df(
        spark, (0, -1), (1, 0), (0, 1), (0, 0), (-1, 0), (5, None)
    )
    sequenced_df = routes.compute_sweep_sequence(stops_df, "destination_region")
    stop_order = collect_by_key(sequenced_df, "sequence_num", "shipment_id")
    assert stop_order == {0: "S4", 1: "S2", 2: "S3", 3: "S1", 4: "S0"}


def test_single_stop_route_has_no_distance_reduction(spark):
    zone = routes.route_efficiency(
        create_stops_df(spark, (3, 4)), "destination_region"
    ).first()
    assert tuple(zone) == (None, 1, 0, 0, None)


def test_vehicle_allocation_fills_to_seventy_percent_and_rounds_half_to_even(spark):
    rows = (
        [("full van", 1400, 350)] * 125
        + [("truck", 1401, 1)] * 45
        + [("unmeasured", 1, None)]
    )
    loads_df = create_df(
        spark, "zone string, weight double, volume_cubic_feet double", rows
    )
    allocation_df = routes.vehicle_allocation(loads_df, "zone")
    assert collect_by_key(
        allocation_df, "zone", "recommended_vehicle", "vehicles_needed"
    ) == {
        "full van": ("Small Van", 2),
        "truck": ("Medium Truck", 2),
        "unmeasured": ("Trailer", 1),
    }


def test_zone_clusters_converge_and_stops_follow_sweep_order(
    strained_spark, awkward_tables, tmp_path
):
    result = queries.route_optimization_report(
        strained_spark, awkward_tables, str(tmp_path)
    )
    stops = result.toPandas()
    geocoded_df = (
        TableCatalog(strained_spark, awkward_tables)
        .shipments()
        .dropna(subset=routes.POSITION_COLUMNS)
    )
    assert stops.shipment_id.is_unique and len(stops) == geocoded_df.count()

    points = stops[list(routes.POSITION_COLUMNS)].to_numpy()
    centroids = stops.groupby("cluster_id")[["centre_lat", "centre_lon"]].first()
    assert list(centroids.index) == list(range(10))
    squared_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == stops.cluster_id).all()

    cluster_means = stops.groupby("cluster_id")[
        list(routes.POSITION_COLUMNS)
    ].transform("mean")
    offsets = points - cluster_means.to_numpy()
    assert (offsets**2).sum() > 0.99 * squared_distances.min(axis=1).sum()
    sorted_stops = stops.assign(angle=np.arctan2(*offsets.T)).sort_values(
        ["angle", "shipment_id"]
    )
    assert (
        sorted_stops.sequence_num == sorted_stops.groupby("cluster_id").cumcount()
    ).all()

    summary = strained_spark.read.parquet(str(tmp_path / "summary")).first()
    assert (summary.zone_count, summary.avg_stops_per_zone) == (10, len(stops) / 10)
    assert 0 < summary.silhouette <= 1
    assert (
        strained_spark.read.parquet(str(tmp_path / "vehicle_allocation")).count() == 10
    )


def test_finds_nearest_hub_across_multiple_passes(spark):
    rng = random.Random(3)
    num_hubs = hubs.HUBS_PER_PASS + 9
    hub_rows = [
        (n, rng.uniform(-80, 80), rng.uniform(-180, 180)) for n in range(num_hubs)
    ]
    origins = [(n, rng.uniform(-90, 90), rng.uniform(-180, 180)) for n in range(300)]
    result = hubs.with_nearest_hub(
        create_df(spark, "id int, origin_lat double, origin_lon double", origins),
        create_df(spark, HUBS_SCHEMA, hub_rows),
    )
    actual = collect_by_key(result, "id", "distance_to_hub", "hub_id")
    for origin_id, lat, lon in origins:
        nearest = min(
            (miles_between(lat, lon, *coordinates), hub_id)
            for hub_id, *coordinates in hub_rows
        )
        assert actual[origin_id] == pytest.approx(nearest)


def test_hub_savings_handle_ties_and_missing_inputs(spark):
    trip = {
        "origin_lat": 0,
        "origin_lon": 11,
        "destination_lat": 0,
        "destination_lon": 13,
    }
    shipments_df = shipments(
        spark, {**trip, "distance_miles": 100}, trip, {**trip, "origin_lon": None}
    )
    miles_per_degree = math.radians(3958.7613)
    savings_df = hubs.compute_hub_savings(
        shipments_df,
        create_df(spark, HUBS_SCHEMA, [(2, 0, 10), (1, 0, 12), (3, 0, 12)]),
    )
    actual = collect_by_key(
        savings_df, "shipment_id", "hub_id", "hub_distance", "cost_savings"
    )
    assert actual["S0"] == pytest.approx(
        (1, 2 * miles_per_degree, 0.15 * (100 - 2 * miles_per_degree))
    )
    assert actual["S1"] == pytest.approx((1, 2 * miles_per_degree, None))
    assert actual["S2"] == (None, None, None)

    without_hubs_df = hubs.compute_hub_savings(
        shipments_df, create_df(spark, HUBS_SCHEMA, [])
    )
    assert [row[1:] for row in without_hubs_df.collect()] == [(None,) * 5] * 3


def test_proposed_hubs_and_savings_match_brute_force(spark, awkward_tables, tmp_path):
    tables = TableCatalog(spark, awkward_tables)
    result = records(
        queries.network_report(spark, awkward_tables, str(tmp_path)).orderBy("hub_id")
    )
    assert [hub["hub_id"] for hub in result] == list(range(5))
    centroids = np.array([(hub["lat"], hub["lon"]) for hub in result])

    geocoded_df = (
        tables.raw("facilities").select("facility_lat", "facility_lon").dropna()
    )
    facility_coords = geocoded_df.toPandas().to_numpy()
    facility_hub_ids = (
        ((facility_coords[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    trips = tables.shipments().dropna(subset=["origin_lat", "origin_lon"]).toPandas()
    miles_to_hub = np.array(
        [miles_between(trips.origin_lat, trips.origin_lon, *c) for c in centroids]
    )
    for hub_id, hub in enumerate(result):
        assert hub["facility_count"] == (facility_hub_ids == hub_id).sum()
        assert facility_coords[facility_hub_ids == hub_id].mean(
            axis=0
        ) == pytest.approx(centroids[hub_id], abs=0.01)
        is_assigned = miles_to_hub.argmin(axis=0) == hub_id
        miles_from_hub = miles_between(
            *centroids[hub_id], trips.destination_lat, trips.destination_lon
        )
        miles_saved = (trips.distance_miles - miles_to_hub[hub_id] - miles_from_hub)[
            is_assigned
        ].sum()
        assert hub["shipments_affected"] == is_assigned.sum()
        assert hub["total_cost_savings"] == pytest.approx(0.15 * miles_saved)
        assert hub["recommended"] == (0.15 * miles_saved >= 100_000)
    assert spark.read.parquet(str(tmp_path / "facility_hubs")).count() == len(
        facility_coords
    )


def test_emissions_and_signed_mode_shift_savings(spark):
    shipments_df = shipments(
        spark,
        {"vehicle_type": "Rail Car", "distance_miles": 100, "weight": 2000},
        {"vehicle_type": "Air Freight", "distance_miles": 400, "weight": 2000},
        {"vehicle_type": "Trailer", "distance_miles": 400, "weight": 500},
        {"vehicle_type": "Air Freight", "weight": 2000},
    )
    columns = (
        "emission_factor",
        "co2_emissions_kg",
        "recommended_vehicle",
        "potential_savings",
    )
    actual = collect_by_key(
        emissions.with_emissions(shipments_df), "shipment_id", *columns
    )
    assert actual["S0"] == (None, 20, "Rail Car", 0)
    assert actual["S1"] == pytest.approx((0.6, 240, "Medium Truck", 168))
    assert actual["S2"] == pytest.approx((0.12, 12, "Medium Truck", -6))
    assert actual["S3"] == (0.6, None, "Air Freight", None)
