"""Filters and predicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def box_holds(lat: Column, lon: Column, legacy: bool = False, prefix: str = "") -> Column:
    """True when the point lies in the box, all four bounds inclusive.

    ``legacy=True`` reproduces the legacy test, which compares the east bound with ``lat_max``.
    """
    lat_min, lat_max = F.col(prefix + "lat_min"), F.col(prefix + "lat_max")
    lon_min, lon_max = F.col(prefix + "lon_min"), F.col(prefix + "lon_max")
    east = (lat_max >= lon) if legacy else (lon_max >= lon)
    return (lat_min <= lat) & (lat_max >= lat) & (lon_min <= lon) & east


def areas_containing(areas: DataFrame, lat: float, lon: float, legacy: bool = False) -> DataFrame:
    """Area rows whose box holds the point."""
    return areas.filter(box_holds(F.lit(float(lat)), F.lit(float(lon)), legacy))


def escape_like(keyword: str) -> str:
    """Escapes only the escape character itself, so ``%`` and ``_`` stay wildcards."""
    return keyword.replace("\\", "\\\\")


def filter_keyword(df: DataFrame, column: str, keyword: str) -> DataFrame:
    """Rows whose column, as text, matches ``%keyword%`` ignoring case; NULL never matches."""
    pattern = "%" + escape_like(keyword) + "%"
    return df.filter(F.col(column).cast("string").ilike(pattern))


def row_range(df: DataFrame, id_col: str, first: int, last: int | None = None) -> DataFrame:
    """Rows whose id lies in ``[first, last]``; ``last=None`` leaves the range open."""
    cond = F.col(id_col) >= F.lit(first)
    if last is not None:
        cond = cond & (F.col(id_col) <= F.lit(last))
    return df.filter(cond)
