"""Geospatial expressions on latitude and longitude in degrees."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3958.7613

_HALF_DEGREE_RADIANS = math.radians(0.5)


class Point(NamedTuple):
    """A point defined by latitude and longitude columns."""

    lat: Column
    lon: Column

    @classmethod
    def named(cls, prefix: str) -> "Point":
        """Create a point from the ``<prefix>_lat`` and ``<prefix>_lon`` columns."""
        return cls(F.col(f"{prefix}_lat"), F.col(f"{prefix}_lon"))

    def is_known(self) -> Column:
        """Return whether both coordinates are non-null."""
        return self.lat.isNotNull() & self.lon.isNotNull()


def haversine(start: Point, end: Point) -> Column:
    """Return the haversine of the central angle between two points (monotonic in distance)."""
    sin_half_dlat = F.sin((end.lat - start.lat) * _HALF_DEGREE_RADIANS)
    sin_half_dlon = F.sin((end.lon - start.lon) * _HALF_DEGREE_RADIANS)
    return sin_half_dlat * sin_half_dlat + F.cos(F.radians(start.lat)) * F.cos(
        F.radians(end.lat)
    ) * (sin_half_dlon * sin_half_dlon)


def great_circle_miles(start: Point, end: Point) -> Column:
    """Return the great-circle distance in miles, or null if any coordinate is null."""
    haversine_term = haversine(start, end)
    # Rounding error can push the term just outside [0, 1], where sqrt and arcsine are undefined.
    half_angle = F.atan2(
        F.sqrt(F.abs(haversine_term)), F.sqrt(F.abs(1 - haversine_term))
    )
    return 2 * EARTH_RADIUS_MILES * half_angle


def sweep_angle(centre: Point, point: Point) -> Column:
    """Return the angle of ``point`` around ``centre`` in (-pi, pi], anticlockwise from due east."""
    # Adding zero normalizes -0.0 to 0.0, which keeps due west at pi and the centre itself at 0.
    return F.atan2(point.lat - centre.lat + 0.0, point.lon - centre.lon + 0.0)


def mean_coordinate(degrees: Column) -> Column:
    """Average a coordinate using decimal arithmetic so the result is independent of row order."""
    return F.avg(degrees.try_cast("decimal(28,16)")).cast("double")
