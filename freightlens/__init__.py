"""Analytics for parcel and freight operations, written as Spark jobs."""

__version__ = "0.1.0"
