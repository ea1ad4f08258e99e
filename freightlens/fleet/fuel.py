"""Fuel economy metrics and estimates of excess fuel consumption."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlens.ml.encoding import Features
from freightlens.ml.supervised import boosted_trees, train
from freightlens.sources.reports import Report

FEATURES = Features(
    numeric=("miles", "total_weight", "avg_speed", "route_elevation_change"),
    categorical=("vehicle_type",),
)

NUM_TREES = 50


def miles_per_gallon() -> Column:
    """Return a trip's fuel economy in MPG, or null if it used no fuel."""
    return F.try_divide("miles", "fuel_used")


def fuel_cost(gallons: Column) -> Column:
    """Return the cost of ``gallons`` at the trip's fuel price."""
    return gallons * F.col("fuel_price_per_gallon")


def efficiency_factors(trips: DataFrame) -> DataFrame:
    """Aggregate MPG (mean and stddev) and fuel cost by vehicle type, route type and driver."""
    return trips.groupBy("vehicle_type", "route_type", "driver_id").agg(
        F.count("*").alias("trip_count"),
        F.avg(miles_per_gallon()).alias("avg_mpg"),
        F.stddev_samp(miles_per_gallon()).alias("mpg_stddev"),
        F.sum(fuel_cost(F.col("fuel_used"))).alias("total_fuel_cost"),
    )


def compute_excess_fuel_cost(predictions: DataFrame) -> DataFrame:
    """Compute the cost of fuel each trip used above ``prediction``; negative if it used less."""
    excess_gallons = F.col("fuel_used") - F.col("prediction")
    return predictions.select(
        "trip_id",
        "vehicle_id",
        "driver_id",
        "miles",
        "total_weight",
        "fuel_used",
        "prediction",
        fuel_cost(excess_gallons).alias("potential_savings"),
    )


def estimate_fuel_savings(trips: DataFrame) -> DataFrame:
    """Train a fuel consumption model and estimate savings for each trip with complete data."""
    valid_trips = trips.filter(F.isnotnull("fuel_used") & FEATURES.are_complete())
    model = train(boosted_trees(NUM_TREES), valid_trips, FEATURES, "fuel_used")
    return compute_excess_fuel_cost(model.score(valid_trips, "prediction"))


def build_fuel_report(trips: DataFrame) -> Report:
    """Build a report of potential savings per trip and fuel efficiency factors."""
    return {
        "savings": estimate_fuel_savings(trips),
        "efficiency_factors": efficiency_factors(trips),
    }
