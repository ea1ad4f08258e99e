"""Route, hub and emissions queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from freightlens.network import emissions, hubs, routes, scorecard
from freightlens.sources.reports import write_report
from freightlens.tables import TableCatalog


def route_optimization_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the route report for ten clustered delivery zones and return their sequenced stops."""
    return write_report(
        routes.build_route_report(TableCatalog(spark, data_dir).shipments()), output_dir
    )["stops"]


def delivery_sweep_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence the stops in each destination region by sweep angle around its centroid."""
    zone_column = "destination_region"
    stops = routes.get_delivery_stops(
        TableCatalog(spark, data_dir).shipments(), zone_column, "destination_address"
    )
    return routes.compute_sweep_sequence(stops, zone_column).select(
        "shipment_id",
        zone_column,
        "sequence_num",
        *routes.POSITION_COLUMNS,
        "destination_address"
    )


def sweep_route_efficiency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the mileage savings from sweep ordering in each destination region."""
    report = routes.build_efficiency_report(
        TableCatalog(spark, data_dir).shipments(), "destination_region"
    )
    return write_report(report, output_dir)["zones"]


def zone_vehicle_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a vehicle type and fleet size for each destination city."""
    return routes.vehicle_allocation(
        TableCatalog(spark, data_dir).shipments(), "destination_city"
    )


def region_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shipment count, mean distance and total weight of each region lane."""
    return hubs.aggregate_region_flows(TableCatalog(spark, data_dir).shipments())


def nearest_hub_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing hub nearest to each origin and the savings from routing through it."""
    catalog = TableCatalog(spark, data_dir)
    return hubs.compute_hub_savings(
        catalog.shipments(), hubs.get_existing_hubs(catalog.raw("facilities"))
    )


def network_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the network report and return the five proposed hubs with their savings."""
    catalog = TableCatalog(spark, data_dir)
    report = hubs.build_network_report(catalog.raw("facilities"), catalog.shipments())
    return write_report(report, output_dir)["hubs"]


def shipment_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipment's CO2 emissions and the potential savings from switching vehicles."""
    return emissions.with_emissions(TableCatalog(spark, data_dir).shipments()).select(
        "shipment_id",
        "emission_factor",
        "co2_emissions_kg",
        "recommended_vehicle",
        "potential_savings",
    )


def emissions_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the carbon inventory: emissions overall, by region lane and by vehicle type."""
    shipments = TableCatalog(spark, data_dir).shipments()
    return emissions.emissions_summary(emissions.with_emissions(shipments))


def sustainability_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sustainability report and return the top CO2 reduction recommendations."""
    report = emissions.sustainability_report(TableCatalog(spark, data_dir).shipments())
    return write_report(report, output_dir)["measures"].drop("action")


def lane_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flows, on-time rate, revenue, emissions, incidents and ratings per region lane."""
    catalog = TableCatalog(spark, data_dir)
    return scorecard.build_lane_scorecard(
        catalog.shipments(), catalog.raw("incidents"), catalog.feedback()
    )
