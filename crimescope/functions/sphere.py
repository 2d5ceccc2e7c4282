"""Points on the globe: distances, and cells of a cubic grid that don't narrow towards the poles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def _c(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_place(lat: Column | str, lon: Column | str) -> Column:
    """Whether coordinates name a place: on the globe, and not (0, 0), which stands for an unknown one."""
    lat, lon = _c(lat), _c(lon)
    return F.coalesce((F.abs(lat) <= 90) & (F.abs(lon) <= 180) & ~((lat == 0) & (lon == 0)), F.lit(False))


def distance_m(lat: Column | str, lon: Column | str, other_lat: Column | str, other_lon: Column | str) -> Column:
    """Great-circle distance in whole metres."""
    lat, lon, other_lat, other_lon = (F.radians(_c(value)) for value in (lat, lon, other_lat, other_lon))
    across, along = F.sin((other_lat - lat) / 2), F.sin((other_lon - lon) / 2)
    half = across * across + F.cos(lat) * F.cos(other_lat) * along * along
    return F.round(2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(half, F.lit(1.0))))).cast("long")


def space_point(lat: Column | str, lon: Column | str) -> dict[str, Column]:
    """Columns x, y, z in metres from the earth's centre.  Straight distances there never exceed those along the ground."""
    lat, lon = F.radians(_c(lat)), F.radians(_c(lon))
    return {"x": EARTH_RADIUS_M * F.cos(lat) * F.cos(lon), "y": EARTH_RADIUS_M * F.cos(lat) * F.sin(lon),
            "z": EARTH_RADIUS_M * F.sin(lat)}


def space_cells(metres: float, reach: float = 0.0) -> dict[str, Column]:
    """For each of x, y, z the grid numbers that a point's surroundings touch, as columns cx, cy, cz of arrays."""
    return {f"c{axis}": F.sequence(F.floor((F.col(axis) - reach) / metres), F.floor((F.col(axis) + reach) / metres))
            for axis in "xyz"}
