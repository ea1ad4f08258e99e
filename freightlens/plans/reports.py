"""Registry of report builders, each taking the prepared shipments and the table catalog."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from freightlens.customers.satisfaction import build_satisfaction_report
from freightlens.customers.segments import build_segmentation_report
from freightlens.delivery.performance import performance_report
from freightlens.delivery.tracking import build_tracking_report
from freightlens.delivery.transit import prediction_report
from freightlens.delivery.weather import build_weather_report
from freightlens.finance.contracts import build_contract_report
from freightlens.finance.cost import build_cost_report
from freightlens.finance.pricing import build_pricing_report
from freightlens.finance.revenue import revenue_report
from freightlens.fleet.compliance import count_violations
from freightlens.fleet.drivers import build_driver_report
from freightlens.fleet.fuel import build_fuel_report
from freightlens.fleet.maintenance import build_maintenance_report
from freightlens.network.emissions import sustainability_report
from freightlens.network.hubs import build_network_report
from freightlens.network.routes import build_route_report
from freightlens.planning.demand import forecast_demand
from freightlens.planning.inventory import build_inventory_report
from freightlens.planning.workforce import build_workforce_report
from freightlens.risk.assessment import build_risk_report
from freightlens.risk.factors import filter_claims
from freightlens.risk.incidents import build_incident_report
from freightlens.risk.insurance import build_insurance_report
from freightlens.sources.reports import Report
from freightlens.tables import TableCatalog

REPORTS: dict[str, Callable[[DataFrame, TableCatalog], Report]] = {
    "performance": lambda shipments, _: performance_report(shipments),
    "transit": lambda shipments, _: prediction_report(shipments),
    "weather": lambda shipments, tables: build_weather_report(
        shipments, tables.raw("city_weather")
    ),
    "tracking": lambda shipments, tables: build_tracking_report(
        tables.raw("tracking_events"), tables.rules("move"), shipments
    ),
    "cost": lambda shipments, _: build_cost_report(shipments),
    "revenue": lambda shipments, _: revenue_report(shipments),
    "pricing": lambda shipments, tables: build_pricing_report(
        shipments, tables.rules("lane")
    ),
    "contracts": lambda shipments, tables: build_contract_report(
        shipments, tables.raw("customer_contracts")
    ),
    "segments": lambda shipments, _: build_segmentation_report(shipments),
    "satisfaction": lambda shipments, tables: build_satisfaction_report(
        tables.feedback(), shipments
    ),
    "routes": lambda shipments, _: build_route_report(shipments),
    "network": lambda shipments, tables: build_network_report(
        tables.raw("facilities"), shipments
    ),
    "sustainability": lambda shipments, _: sustainability_report(shipments),
    "drivers": lambda _, tables: build_driver_report(tables.trips()),
    "fuel": lambda _, tables: build_fuel_report(tables.trips()),
    "maintenance": lambda _, tables: build_maintenance_report(
        tables.raw("trips"), tables.today
    ),
    "compliance": lambda shipments, tables: {
        "violations": count_violations(
            trips=tables.raw("trips"),
            shipments=shipments,
            hazmat_rules=tables.rules("hazmat"),
            trade_rules=tables.rules("trade"),
        )
    },
    "workforce": lambda _, tables: build_workforce_report(
        tables.raw("work_shifts"), tables.today
    ),
    "inventory": lambda _, tables: build_inventory_report(
        tables.raw("inventory_usage")
    ),
    "demand": lambda shipments, _: {"forecast": forecast_demand(shipments)},
    "risk": lambda shipments, tables: build_risk_report(
        shipments, tables.raw("incidents")
    ),
    "incidents": lambda shipments, tables: build_incident_report(
        shipments, tables.raw("incidents")
    ),
    "insurance": lambda shipments, tables: build_insurance_report(
        shipments, filter_claims(tables.raw("incidents"))
    ),
}

# Reports written as JSON for downstream systems. All others are written as Parquet.
JSON_REPORTS = ("performance",)
