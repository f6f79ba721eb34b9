"""Distances, bearings and grid cells for coordinates in degrees."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldsmith.functions.scalar import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0


class Point(NamedTuple):
    latitude: Column
    longitude: Column

    @classmethod
    def named(cls, prefix: str) -> Point:
        """Create a point from the `<prefix>_latitude` and `<prefix>_longitude` columns."""
        return cls(F.col(f"{prefix}_latitude"), F.col(f"{prefix}_longitude"))


def _haversine(degrees: Column) -> Column:
    return F.pow(F.sin(F.radians(degrees) / 2), 2.0)


def _haversine_to_km(haversine: Column) -> Column:
    # Rounding error can push the haversine of antipodal points above 1, where asin returns NaN.
    return F.nanvl(F.asin(F.sqrt(haversine)), F.pi() / 2) * (2 * EARTH_RADIUS_KM)


def haversine_km(start: Point, end: Point) -> Column:
    """Return the great-circle distance in kilometres."""
    cos_lat_product = F.cos(F.radians(start.latitude)) * F.cos(F.radians(end.latitude))
    delta_lat = end.latitude - start.latitude
    delta_lon = end.longitude - start.longitude
    return _haversine_to_km(
        _haversine(delta_lat) + cos_lat_product * _haversine(delta_lon)
    )


def manhattan_km(start: Point, end: Point) -> Column:
    """Return the sum of the east-west and north-south distances, both measured from `start`."""
    corner = Point(start.latitude, end.longitude)
    meridian_km = F.radians(F.abs(end.latitude - start.latitude)) * EARTH_RADIUS_KM
    return haversine_km(start, corner) + meridian_km


def bearing_deg(start: Point, end: Point) -> Column:
    """Return the initial bearing from -180 to 180 (north is 0, east is 90), or 0 for identical points."""
    start_lat = F.radians(start.latitude)
    end_lat = F.radians(end.latitude)
    delta_lon = F.radians(end.longitude - start.longitude)
    east = F.cos(end_lat) * F.sin(delta_lon)
    north = F.sin(end_lat) * F.cos(start_lat) - F.cos(end_lat) * F.sin(
        start_lat
    ) * F.cos(delta_lon)
    return F.degrees(F.atan2(east, north))


def midpoint(start: Point, end: Point) -> Point:
    """Average the coordinates of two points, an approximation suitable for city-scale distances."""
    return Point(
        (start.latitude + end.latitude) / 2, (start.longitude + end.longitude) / 2
    )


def speed_mps(kilometres: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Return the speed in metres per second, or null if the duration is not positive."""
    duration = as_column(seconds)
    return F.when(duration > 0, as_column(kilometres) * 1000 / duration)


def grid_bin(degrees: ColumnOrName, digits: int = 3) -> Column:
    """Scale a coordinate by `10 ** digits` and round half to even, giving an exact integer grouping key."""
    return F.rint(as_column(degrees) * float(10**digits)).cast("long")


def grid_cell(point: Point, digits: int = 3) -> Column:
    """Pack a point's latitude and longitude bins into a single bigint for use as an efficient join key."""
    return (
        F.shiftleft(grid_bin(point.latitude, digits), 32)
        + grid_bin(point.longitude, digits)
        + 2**31
    )


def format_grid_cell(cell: ColumnOrName) -> Column:
    """A `grid_cell` written as its two bins, like `40764,-73980`."""
    return F.concat(
        F.shiftright(cell, 32), F.lit(","), F.pmod(cell, F.lit(2**32)) - 2**31
    )
