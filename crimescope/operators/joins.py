"""Joins of facts to the small dimensions and of request points to area boxes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from crimescope.operators.relational import box_holds
from crimescope.session import checkpoint_root

# Largest dimension, in rows, that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 100_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """Counts at most ``max_rows + 1`` rows to prove the frame fits the broadcast bound."""
    return df.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Marks the frame for broadcast only when its row count is within the bound.

    The frame is checkpointed first, so it is computed once for both the count and the join.
    Beyond the bound it is returned unmarked, and Spark plans a shuffle join instead.  A frame
    returned by an earlier check with the same bound is passed through as it is.
    """
    if getattr(df, "_checked_rows", None) == max_rows:
        return df
    checkpoint_root(df.sparkSession)
    stored = df.checkpoint()
    result = F.broadcast(stored) if is_small(stored, max_rows) else stored
    result._checked_rows = max_rows
    return result


def join_weather(incidents: DataFrame, daily_weather: DataFrame, weather: str | None = None,
                 broadcast: bool = True) -> DataFrame:
    """Incidents on days with a weather label (of the given label, when one is given).

    Days without a label drop out.  The label is added as ``weather``.
    """
    days = daily_weather
    if weather is not None:
        days = days.filter(F.col("weather") == F.lit(weather))
    days = days.select(F.col("weather_date").alias("occurred_on"), "weather")
    if broadcast:
        days = checked_broadcast(days)
    return incidents.join(days, "occurred_on")


def join_labels(counts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Adds the dimension's label columns to aggregated rows; keys without a dimension row drop out.

    Dimensions are bounded by their code lists, so the lookup is a broadcast behind the size check.
    """
    return counts.join(checked_broadcast(dimension), key)


# Grid cells of level 0 are this wide, and each level doubles the width; the last spans the globe.
CELL_DEGREES, GRID_LEVELS = 0.01, 17


def grid_level(*extents: Column) -> Column:
    """The first grid level whose cells are at least as wide as every extent."""
    widest = F.greatest(F.lit(CELL_DEGREES), *extents)
    return F.least(F.lit(GRID_LEVELS), F.ceil(F.log2(widest / CELL_DEGREES) - 1e-9).cast("int"))


def grid_cells(low: Column, high: Column, level: Column) -> Column:
    """The cells of a level from ``low`` to ``high``: two at most, if the level fits the extent."""
    width = F.pow(F.lit(2.0), level) * CELL_DEGREES
    return F.sequence(F.floor(low / width).cast("long"), F.floor(high / width).cast("long"))


def join_points_to_areas(points: DataFrame, areas: DataFrame, lat: str = "lat", lon: str = "lon",
                         legacy: bool = False, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Range join: every (point row, area) pair whose box holds the point.

    A bounded area table is broadcast and tested against each point.  Beyond the bound, each box
    is keyed by the few cells it touches on the grid level that fits its size, and each point by
    its cell on every level, so no pair outside a shared cell is ever formed and a box that a
    placeholder point stretches costs no more than a small one.  The legacy test, which ignores
    the east edge, is keyed by latitude alone.  Adds ``area_id`` to the point columns.
    """
    boxes = areas.select("area_id", "lat_min", "lat_max", "lon_min", "lon_max")
    p_lat, p_lon = F.col(lat), F.col(lon)
    holds = box_holds(p_lat, p_lon, legacy=legacy)
    if is_small(boxes, max_rows):
        return points.join(F.broadcast(boxes), holds).drop("lat_min", "lat_max", "lon_min", "lon_max")
    height, width = F.col("lat_max") - F.col("lat_min"), F.col("lon_max") - F.col("lon_min")
    level = F.col("_level")
    cells = (boxes.withColumn("_level", grid_level(height) if legacy else grid_level(height, width))
             .withColumn("_cy", F.explode(grid_cells(F.col("lat_min"), F.col("lat_max"), level))))
    keyed = (points.withColumn("_level", F.explode(F.sequence(F.lit(0), F.lit(GRID_LEVELS))))
             .withColumn("_cy", grid_cells(p_lat, p_lat, level)[0]))
    keys = ["_level", "_cy"]
    if not legacy:
        cells = cells.withColumn("_cx", F.explode(grid_cells(F.col("lon_min"), F.col("lon_max"), level)))
        keyed = keyed.withColumn("_cx", grid_cells(p_lon, p_lon, level)[0])
        keys.append("_cx")
    return keyed.join(cells, keys).filter(holds).drop(*keys, "lat_min", "lat_max", "lon_min", "lon_max")


def rank_areas(pairs: DataFrame, key: str, max_areas: int | None = 5) -> DataFrame:
    """Numbers each point's areas 1, 2, ... by ascending area_id and flags the first ``max_areas``.

    Each window partition holds one point's areas, bounded by the area count.
    """
    w = Window.partitionBy(key).orderBy("area_id")
    ranked = pairs.withColumn("area_rank", F.row_number().over(w))
    within = F.lit(True) if max_areas is None else F.col("area_rank") <= F.lit(max_areas)
    return ranked.withColumn("within_cap", within)


def join_as_of(moments: DataFrame, observations: DataFrame, at: str, observed_at: str) -> DataFrame:
    """For each different time ``at`` in ``moments``, the columns of the last observation not after it.

    ``observations`` has each ``observed_at`` once.  Both are sorted together day by day, so a time finds
    its observation within its day's rows; the last observation of each earlier day serves the times before
    a day's first.  Times without an earlier observation get NULLs.
    """
    found = F.struct(*observations.columns)
    rows = (moments.select(F.col(at).alias("_at")).filter(F.col("_at").isNotNull()).distinct()
            .withColumns({"_found": F.lit(None).cast(observations.select(found.alias("f")).schema["f"].dataType), "_asked": F.lit(True)})
            .unionByName(observations.select(F.col(observed_at).alias("_at"), found.alias("_found"), F.lit(False).alias("_asked")))
            .withColumn("_day", F.to_date("_at")))
    # At equal times the observation comes first.
    so_far = Window.partitionBy("_day").orderBy("_at", "_asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = rows.groupBy("_day").agg(F.max_by("_found", F.when(~F.col("_asked"), F.col("_at"))).alias("_last"))
    before = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)  # over one row a day
    carried = days.select("_day", F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    return (rows.withColumn("_found", F.last("_found", ignorenulls=True).over(so_far)).filter("_asked")
            .join(carried, "_day").select(F.col("_at").alias(at), F.coalesce("_found", "_carried").alias("_found"))
            .select(at, *[F.col("_found")[name].alias(name) for name in observations.columns]))
