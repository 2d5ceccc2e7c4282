"""Aggregations.  Those meant for large inputs are hash aggregates with fixed-width buffers and a
partial, map-side step, so a hot key is combined inside each task before the shuffle.
``first_by_order`` and ``dedupe_by_key`` carry strings or whole rows in their buffers, which
Spark sorts instead; ``concat_by`` collects a list per key and suits small groups only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crimescope.operators.joins import checked_broadcast


def sum_by(df: DataFrame, keys: Sequence[str], column: str = "incidents") -> DataFrame:
    """Adds up pre-aggregated counts per key combination; NULL keys form their own group."""
    return df.groupBy(*keys).agg(F.sum(column).alias(column))


def bounding_boxes(df: DataFrame, key: str = "area_id", lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Minimum and maximum latitude and longitude per key."""
    return df.groupBy(key).agg(
        F.min(lat).alias("lat_min"), F.max(lat).alias("lat_max"),
        F.min(lon).alias("lon_min"), F.max(lon).alias("lon_max"),
    )


def first_by_order(df: DataFrame, key: str, value: str, order: Sequence[Column], alias: str | None = None) -> DataFrame:
    """One row per key: the value of the row that sorts first by ``order``.

    ``order`` is a list of column expressions compared left to right; put a NULL flag before a
    nullable column to send NULLs last.  With a string value Spark runs this as a sort
    aggregate, so it suits small inputs; over large ones whose order starts with a fixed-width
    column, ``first_by_key`` gives the same answer with hash aggregates.
    """
    return df.groupBy(key).agg(F.min_by(F.col(value), F.struct(*order)).alias(alias or value))


def first_by_key(df: DataFrame, key: str, first: str, value: str, tie_break: Sequence[Column],
                 firsts: DataFrame | None = None, alias: str | None = None) -> DataFrame:
    """One row per non-NULL key: ``value`` of the row with the smallest ``first``; rows sharing that
    smallest ``first`` are ordered by ``tie_break``.

    The same answer as ``first_by_order(df, key, value, [first, *tie_break])``, in two passes that
    never sort every row: the smallest ``first`` per key is a fixed-width hash aggregate (partial
    per task, one row per key), and only the rows holding it are picked out by a join against
    that small table and ordered.  ``firsts`` may pass in the (key, first) table when it has
    already been computed.
    """
    if firsts is None:
        firsts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(first).alias(first))
    holders = df.join(checked_broadcast(firsts.select(key, first)), [key, first])
    return holders.groupBy(key).agg(F.min_by(F.col(value), F.struct(*tie_break)).alias(alias or value))


def dedupe_by_key(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """One whole row per distinct key: the row that sorts first by ``order``."""
    columns = df.columns
    chosen = df.groupBy(key).agg(F.min_by(F.struct(*[F.col(c) for c in columns]), F.struct(*order)).alias("_row"))
    return chosen.select(*[F.col("_row")[c].alias(c) for c in columns])


def concat_by(df: DataFrame, key: str, value: str, order: Sequence[Column], sep: str = ", ",
              alias: str = "joined", count_alias: str | None = None) -> DataFrame:
    """Joins each key's values with ``sep`` in ``order``.

    Meant for keys whose groups are small by nature, such as one day's observations.
    """
    ordered = F.array_sort(F.collect_list(F.struct(*order, F.col(value).alias("_v"))))
    aggs = [F.array_join(F.transform(ordered, lambda s: s["_v"]), sep).alias(alias)]
    if count_alias:
        aggs.append(F.count(F.lit(1)).alias(count_alias))
    return df.groupBy(key).agg(*aggs)


def mode_by(df: DataFrame, key: str, value: str, order: Column | str, alias: str | None = None) -> DataFrame:
    """Most frequent value per key; a tie goes to the value seen first by ``order``, then the
    smallest value.  Two aggregates, both partial, so no group is ever gathered in one place."""
    order_col = F.col(order) if isinstance(order, str) else order
    per_value = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"), F.min(order_col).alias("_first"))
    return per_value.groupBy(key).agg(
        F.min_by(F.col(value), F.struct(-F.col("_n"), F.col("_first"), F.col(value))).alias(alias or value))


def group_with_sample(df: DataFrame, keys: Sequence[str], row_key: str, count_name: str = "cnt") -> DataFrame:
    """One representative row per group (the one with the lowest ``row_key``) plus the group size.

    ``row_key`` must be unique, such as a table's primary key.  The smallest key and the size of
    each group are a fixed-width hash aggregate; the chosen rows are then joined back on the key,
    so no step sorts or carries whole rows through the aggregate.
    """
    firsts = df.groupBy(*keys).agg(F.min(row_key).alias("_first"), F.count(F.lit(1)).alias(count_name))
    firsts = checked_broadcast(firsts.select(F.col("_first").alias(row_key), count_name))
    return df.join(firsts, row_key).select(*df.columns, count_name)
