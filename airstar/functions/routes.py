"""Labels and geometry of route segments for maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between the endpoints of a route name: a right arrow between spaces.
ROUTE_ARROW = " → "


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def route_name(base: str | Column, stopover: str | Column) -> Column:
    """``A → B``."""
    return F.concat(_as_col(base), F.lit(ROUTE_ARROW), _as_col(stopover))


def route_hover(base: str | Column, stopover: str | Column, passengers: str | Column) -> Column:
    """Hover text: the passenger count in plain digits, then the route name."""
    return F.concat(F.lit("Passengers: "), _as_col(passengers).cast("string"),
                    F.lit("<br>Route: "), route_name(base, stopover))


def endpoint_array(a: str | Column, b: str | Column) -> Column:
    """Two-element list of the endpoints' values, base first."""
    return F.array(_as_col(a), _as_col(b))


EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat: Column | str, lon: Column | str, other_lat: Column | str, other_lon: Column | str) -> Column:
    """Distance over a sphere between two points in degrees, by the haversine formula.

    It is the same in both directions, also across the date line, and stays exact for
    short distances. Rounding can lift the haversine of opposite points above 1.
    """
    north, south = F.radians(lat), F.radians(other_lat)
    half_lat = F.sin((north - south) / 2)
    half_lon = F.sin((F.radians(lon) - F.radians(other_lon)) / 2)
    haversine = half_lat * half_lat + F.cos(north) * F.cos(south) * half_lon * half_lon
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))
