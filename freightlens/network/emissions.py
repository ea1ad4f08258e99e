"""Shipment CO2 emissions and recommendations for reducing them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.functions.rules import lookup
from freightlens.functions.text import format_message
from freightlens.operators.ranking import top_n_rows
from freightlens.operators.sections import aggregate_by_sections, section
from freightlens.shipments.prepare import REGION_LANE_KEYS
from freightlens.sources.reports import Report
from freightlens.workspace import materialize

# Kilograms of CO2 per ton-mile by vehicle type, with a default for unlisted types.
EMISSION_FACTORS = {
    "Small Van": 0.25,
    "Medium Truck": 0.18,
    "Large Truck": 0.15,
    "Trailer": 0.12,
    "Air Freight": 0.6,
}
DEFAULT_EMISSION_FACTOR = 0.2
POUNDS_PER_TON = 2_000

# Recommend a medium truck for flights and heavy-truck loads below these thresholds.
SHORT_FLIGHT_MILES = 500
LIGHT_LOAD_POUNDS = 1_000

# Number of lanes and vehicle types that get a recommendation, and the fraction of emissions saved.
LANES_TO_OPTIMIZE, ROUTE_SAVING = 10, 0.15
VEHICLES_TO_UPGRADE, UPGRADE_SAVING = 3, 0.1
TOP_LANE_COUNT = 5

SUMMARY_SECTIONS = {
    "overall": (),
    "lane": REGION_LANE_KEYS,
    "vehicle_type": ("vehicle_type",),
}


def with_emissions(shipments: DataFrame) -> DataFrame:
    """Add each shipment's CO2 emissions, recommended vehicle and potential CO2 savings.

    Savings can be negative because a medium truck emits more per ton-mile than a heavy truck.
    """
    vehicle = F.col("vehicle_type")
    miles = F.col("distance_miles")
    pounds = F.col("weight")
    ton_miles = miles * pounds / POUNDS_PER_TON
    is_short_flight = (vehicle == "Air Freight") & (miles < SHORT_FLIGHT_MILES)
    is_light_load = vehicle.isin("Large Truck", "Trailer") & (
        pounds < LIGHT_LOAD_POUNDS
    )
    recommended = F.when(is_short_flight | is_light_load, "Medium Truck").otherwise(
        vehicle
    )
    factor = F.coalesce("emission_factor", F.lit(DEFAULT_EMISSION_FACTOR))
    new_factor = lookup(
        F.col("recommended_vehicle"), EMISSION_FACTORS, DEFAULT_EMISSION_FACTOR
    )
    vehicle_columns = {
        "emission_factor": lookup(vehicle, EMISSION_FACTORS),
        "recommended_vehicle": recommended,
    }
    emission_columns = {
        "co2_emissions_kg": ton_miles * factor,
        "potential_savings": ton_miles * (factor - new_factor),
    }
    return shipments.withColumns(vehicle_columns).withColumns(emission_columns)


def emission_aggregates() -> list[Column]:
    """Return aggregate expressions for total and mean emissions in kilograms."""
    return [
        F.sum("co2_emissions_kg").alias("total_emissions"),
        F.avg("co2_emissions_kg").alias("avg_emissions_per_shipment"),
    ]


def emissions_summary(emissions: DataFrame) -> DataFrame:
    """Aggregate emissions and mode-shift savings overall, by lane and by vehicle in one pass."""
    aggregates = [
        F.count("*").alias("shipment_count"),
        *emission_aggregates(),
        F.sum("potential_savings").alias("mode_shift_savings"),
    ]
    return aggregate_by_sections(emissions, SUMMARY_SECTIONS, aggregates)


def recommend_emission_reductions(summary: DataFrame) -> DataFrame:
    """Recommend route changes, vehicle upgrades and a mode shift from an emissions summary."""

    def build_recommendations(
        df: DataFrame, category: str, priority: str, savings: Column, action: Column
    ) -> DataFrame:
        return df.select(
            F.lit(category).alias("type"),
            *REGION_LANE_KEYS,
            "vehicle_type",
            F.lit(priority).alias("priority"),
            savings.alias("saving_kg"),
            action.alias("action"),
        )

    total_column = "total_emissions"
    avg_column = "avg_emissions_per_shipment"
    route_optimizations = build_recommendations(
        top_n_rows(
            section(summary, "lane"), total_column, REGION_LANE_KEYS, LANES_TO_OPTIMIZE
        ),
        "route_optimization",
        "High",
        F.col(total_column) * ROUTE_SAVING,
        format_message("Shorten the routes from %s to %s", *REGION_LANE_KEYS),
    )
    vehicle_upgrades = build_recommendations(
        top_n_rows(
            section(summary, "vehicle_type"),
            avg_column,
            ["vehicle_type"],
            VEHICLES_TO_UPGRADE,
        ),
        "vehicle_upgrade",
        "Medium",
        F.col(avg_column) * F.col("shipment_count") * UPGRADE_SAVING,
        format_message("Renew the %s fleet with cleaner vehicles", "vehicle_type"),
    )
    mode_shift = build_recommendations(
        section(summary, "overall"),
        "mode_shift",
        "High",
        F.col("mode_shift_savings"),
        F.lit("Send short flights and light loads by medium truck"),
    )
    return route_optimizations.unionByName(vehicle_upgrades).unionByName(mode_shift)


def sustainability_report(shipments: DataFrame) -> Report:
    """Build a report of recommended reductions, overall emissions and highest-emission lanes."""
    summary = materialize(emissions_summary(with_emissions(shipments)))
    lanes = section(summary, "lane").drop("vehicle_type")
    return {
        "measures": recommend_emission_reductions(summary),
        "summary": section(summary, "overall").drop(*REGION_LANE_KEYS, "vehicle_type"),
        "highest_emission_lanes": top_n_rows(
            lanes, "total_emissions", REGION_LANE_KEYS, TOP_LANE_COUNT
        ),
    }
