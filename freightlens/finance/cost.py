"""Shipment cost model and cost-saving recommendations."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.functions.rules import holds, lookup
from freightlens.functions.text import format_message
from freightlens.operators.ranking import top_n_rows
from freightlens.operators.sections import aggregate_by_sections, section
from freightlens.operators.statistics import (
    QUARTILES,
    approximate_quantiles,
    compute_box_plot_statistics,
)
from freightlens.shipments.prepare import CITY_LANE_KEYS
from freightlens.sources.reports import Report
from freightlens.workspace import materialize

COST_COMPONENTS = (
    "base_cost",
    "distance_cost",
    "weight_cost",
    "service_cost",
    "weather_cost",
)

BREAKDOWN_SECTIONS = {
    "service_level": ("service_level",),
    "vehicle_type": ("vehicle_type",),
    "lane": CITY_LANE_KEYS,
}

# Premium shipments delayed by less than this many hours are candidates for a cheaper service.
DOWNGRADE_DELAY_HOURS = 2
# Loads below this share of vehicle capacity are underutilized; consolidating saves part of the cost.
LOW_UTILIZATION_THRESHOLD = 0.5
CONSOLIDATION_SAVINGS_RATE = 0.15
# Recommendations cover vehicle types below this average utilization and the top N lanes by cost.
FLEET_UTILIZATION_TARGET = 0.6
NUM_LANES_TO_OPTIMIZE = 5


@dataclass(frozen=True)
class RateCard:
    """Dollar rates per shipment, mile and pound, plus surcharges. Weather keys must be lowercase."""

    base: float = 5.0
    per_mile: float = 0.15
    per_pound: float = 0.02
    free_pounds: float = 10.0
    service: Mapping[str, float] = field(
        default_factory=lambda: {"Express": 10.0, "Priority": 5.0}
    )
    weather: Mapping[str, float] = field(
        default_factory=lambda: {"rain": 3.0, "snow": 7.0, "fog": 2.0, "storm": 10.0}
    )


STANDARD_RATES = RateCard()


def with_costs(shipments: DataFrame, rates: RateCard = STANDARD_RATES) -> DataFrame:
    """Add the cost components, total cost, and ``can_downgrade`` and ``is_underutilized`` flags.

    Surcharges default to 0 when they do not apply. The total is null only if the distance is null.
    """
    billable_pounds = F.greatest(F.col("weight") - rates.free_pounds, F.lit(0.0))
    costs = {
        "base_cost": F.lit(rates.base),
        "distance_cost": F.col("distance_miles") * rates.per_mile,
        "weight_cost": billable_pounds * rates.per_pound,
        "service_cost": lookup(F.col("service_level"), rates.service, 0.0),
        "weather_cost": lookup(F.lower("weather_condition"), rates.weather, 0.0),
    }
    is_below_delay_threshold = F.col("delivery_delay_hours") < DOWNGRADE_DELAY_HOURS
    min_utilization = F.least("weight_utilization", "volume_utilization")
    return shipments.withColumns(
        {
            **costs,
            "total_cost": sum(costs.values()),
            "can_downgrade": holds(
                (costs["service_cost"] > 0) & is_below_delay_threshold
            ),
            "is_underutilized": holds(min_utilization < LOW_UTILIZATION_THRESHOLD),
        }
    )


def compute_cost_breakdown(shipment_costs: DataFrame) -> DataFrame:
    """Aggregate costs by service level, by vehicle type and by city lane in one pass."""
    aggregations = [
        F.count("*").alias("shipment_count"),
        F.sum("total_cost").alias("total_cost"),
        F.avg("total_cost").alias("avg_cost"),
        F.avg("distance_miles").alias("avg_distance"),
        F.avg("weight_utilization").alias("avg_utilization"),
    ]
    return aggregate_by_sections(shipment_costs, BREAKDOWN_SECTIONS, aggregations)


def summarize_costs(shipment_costs: DataFrame) -> DataFrame:
    """Return one row of component costs and potential downgrade and consolidation savings."""

    def sum_if(flag_column: str, amount_column: str) -> Column:
        return F.zeroifnull(F.sum(F.when(F.col(flag_column), F.col(amount_column))))

    total_cost = F.sum("total_cost")
    downgrade_savings = sum_if("can_downgrade", "service_cost")
    consolidation_savings = CONSOLIDATION_SAVINGS_RATE * sum_if(
        "is_underutilized", "total_cost"
    )
    savings = downgrade_savings + consolidation_savings
    return shipment_costs.agg(
        F.count("*").alias("shipment_count"),
        total_cost.alias("current_total_cost"),
        F.avg("total_cost").alias("avg_cost_per_shipment"),
        *(F.sum(component).alias(component) for component in COST_COMPONENTS),
        F.count_if("can_downgrade").alias("service_downgrade_opportunities"),
        F.count_if("is_underutilized").alias("vehicle_optimization_opportunities"),
        savings.alias("potential_savings"),
        F.try_divide(100 * savings, total_cost).alias("savings_percentage"),
    )


def recommend_cost_savings(
    breakdown: DataFrame, rates: RateCard = STANDARD_RATES
) -> DataFrame:
    """Recommend service downgrades, load consolidation and route reviews from a cost breakdown.

    ``impact`` is, respectively, the average cost above the cheapest service, the average
    utilization and the total lane cost.
    """

    def build_recommendations(
        df: DataFrame, action_type: str, impact: Column, action: Column
    ) -> DataFrame:
        return df.select(
            F.lit(action_type).alias("type"),
            "service_level",
            "vehicle_type",
            *CITY_LANE_KEYS,
            F.col("shipment_count").alias("affected_shipments"),
            "avg_cost",
            impact.alias("impact"),
            action.alias("action"),
        )

    by_service = section(breakdown, "service_level")
    by_vehicle = section(breakdown, "vehicle_type")
    downgrades = build_recommendations(
        by_service.filter(F.col("service_level").isin(*rates.service)),
        "service_level",
        F.col("avg_cost") - by_service.agg(F.min("avg_cost")).scalar(),
        format_message(
            "Move %s shipments that can wait to a cheaper service", "service_level"
        ),
    )
    consolidations = build_recommendations(
        by_vehicle.filter(F.col("avg_utilization") < FLEET_UTILIZATION_TARGET),
        "vehicle_utilization",
        F.col("avg_utilization"),
        format_message("Consolidate loads on %s runs", "vehicle_type"),
    )
    route_reviews = build_recommendations(
        top_n_rows(
            section(breakdown, "lane"),
            "total_cost",
            CITY_LANE_KEYS,
            NUM_LANES_TO_OPTIMIZE,
        ),
        "route_optimization",
        F.col("total_cost"),
        format_message("Review the routing from %s to %s", *CITY_LANE_KEYS),
    )
    return downgrades.unionByName(consolidations).unionByName(route_reviews)


def compute_cost_boxplot_stats(shipment_costs: DataFrame) -> DataFrame:
    """Compute exact box plot statistics of total cost per service level."""
    stats = compute_box_plot_statistics(shipment_costs, ["service_level"], "total_cost")
    return stats.withColumnRenamed("value_count", "shipment_count")


def compute_approx_cost_quartiles(shipment_costs: DataFrame) -> DataFrame:
    """Compute approximate quartiles of total cost per service level in one pass, without a sort."""
    return (
        shipment_costs.filter(F.isnotnull("total_cost"))
        .groupBy("service_level")
        .agg(
            F.count("*").alias("shipment_count"),
            F.min("total_cost").alias("min_cost"),
            *approximate_quantiles("total_cost", QUARTILES),
            F.max("total_cost").alias("max_cost"),
        )
    )


def build_cost_report(shipments: DataFrame, rates: RateCard = STANDARD_RATES) -> Report:
    """Build the report: summary, cost by service and vehicle, costliest lanes and recommendations."""
    group_columns = ("service_level", "vehicle_type", *CITY_LANE_KEYS)
    metric_columns = (
        "total_cost",
        *COST_COMPONENTS,
        "distance_miles",
        "weight_utilization",
    )
    flag_columns = ("can_downgrade", "is_underutilized")
    shipment_costs = materialize(
        with_costs(shipments, rates).select(
            *group_columns, *metric_columns, *flag_columns
        )
    )
    breakdown = materialize(compute_cost_breakdown(shipment_costs))
    lane_costs = section(breakdown, "lane").drop("service_level", "vehicle_type")
    return {
        "summary": summarize_costs(shipment_costs),
        "by_service_level": section(breakdown, "service_level").drop(
            "vehicle_type", *CITY_LANE_KEYS
        ),
        "by_vehicle_type": section(breakdown, "vehicle_type").drop(
            "service_level", *CITY_LANE_KEYS
        ),
        "costliest_lanes": top_n_rows(lane_costs, "total_cost", CITY_LANE_KEYS),
        "actions": recommend_cost_savings(breakdown, rates),
    }
