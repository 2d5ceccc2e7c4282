"""The incident cube and the answers precomputed from it.

The cube counts incidents by (weather, area_id, time_bucket, offense_id).  Its size is bounded by
the code lists and the calendar, not by the number of incidents, so every answer built on it
reads a small table no matter how many facts there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from crimescope.operators.aggregates import sum_by
from crimescope.operators.joins import checked_broadcast
from crimescope.operators.ordering import top_k_per_group
from crimescope.operators.windows import share_of_total
from crimescope.plans.prepare import WAREHOUSE_SQL
from crimescope.plans.warehouse import Warehouse

CUBE_KEYS = ["weather", "area_id", "time_bucket", "offense_id"]


def incident_cube(wh: Warehouse) -> DataFrame:
    """Incident counts per (weather, area_id, time_bucket, offense_id); days without weather drop out."""
    return wh.cube.select(*CUBE_KEYS, "incidents")


def top_offenses_by_area_bucket_weather(cube: DataFrame, areas: DataFrame, offenses: DataFrame,
                                        k: int = 5) -> DataFrame:
    """The home-page top-k answer for every single area, time bucket and weather."""
    cells = cube.filter(F.col("time_bucket").isNotNull()).join(checked_broadcast(areas.select("area_id")), "area_id")
    groups = ["area_id", "time_bucket", "weather"]
    top = top_k_per_group(cells, groups, "incidents", "offense_id", k).drop("_rank")
    labeled = top.join(checked_broadcast(offenses), "offense_id")
    w = Window.partitionBy(*groups).orderBy(F.col("incidents").desc(), F.col("offense_id"))
    return (share_of_total(labeled, "incidents", groups)
            .withColumn("rank", F.row_number().over(w))
            .select("area_id", "time_bucket", "weather", "offense_id", "description", "incidents", "share", "rank"))


def share_by_area_all_conditions(cube: DataFrame, areas: DataFrame) -> DataFrame:
    """The area-share search result for every non-NULL time bucket and weather at once."""
    counts = (cube.filter(F.col("time_bucket").isNotNull())
              .groupBy("time_bucket", "weather", "area_id").agg(F.sum("incidents").alias("incidents")))
    shares = share_of_total(counts, "incidents", ["time_bucket", "weather"])
    return shares.join(checked_broadcast(areas.select("area_id", "area_name")), "area_id").select(
        "time_bucket", "weather", "area_id", "area_name", "incidents", "share")


def share_by_bucket_all_areas(cube: DataFrame, areas: DataFrame) -> DataFrame:
    """The bucket-share search result for every area name and weather; areas sharing a name pool."""
    named = cube.join(checked_broadcast(areas.select("area_id", "area_name")), "area_id")
    counts = named.groupBy("area_name", "weather", "time_bucket").agg(F.sum("incidents").alias("incidents"))
    return share_of_total(counts, "incidents", ["area_name", "weather"]).select(
        "area_name", "weather", "time_bucket", "incidents", "share")


def incidents_per_weather_day(cube: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Days and incidents per weather label, and incidents per day."""
    days = daily_weather.groupBy("weather").agg(F.count(F.lit(1)).alias("days"))
    incidents = cube.groupBy("weather").agg(F.sum("incidents").alias("incidents"))
    return (days.join(incidents, "weather", "left")
            .select("weather", "days", F.coalesce("incidents", F.lit(0)).cast("bigint").alias("incidents"))
            .withColumn("per_day", F.col("incidents") / F.col("days")))


def offense_share_by_weather(cube: DataFrame, offenses: DataFrame) -> DataFrame:
    """Each offense's share of the incidents on days of each weather label."""
    counts = cube.groupBy("weather", "offense_id").agg(F.sum("incidents").alias("incidents"))
    shares = share_of_total(counts, "incidents", ["weather"])
    return shares.join(checked_broadcast(offenses), "offense_id", "left").select(
        "weather", "offense_id", "description", "incidents", "share")


def offense_weather_lift(cube: DataFrame) -> DataFrame:
    """How much more (or less) common each offense is on days of each weather than on all days.

    share is the offense's share of the weather's incidents, overall_share its share of all
    incidents on labelled days, and lift their ratio; a NULL offense forms its own group.
    """
    counts = cube.groupBy("weather", "offense_id").agg(F.sum("incidents").alias("incidents"))
    shares = share_of_total(counts, "incidents", ["weather"])
    overall = share_of_total(counts.groupBy("offense_id").agg(F.sum("incidents").alias("all_incidents")),
                             "all_incidents", name="overall_share")
    small = checked_broadcast(overall.select(F.col("offense_id").alias("overall_offense"), "overall_share"))
    return (shares.join(small, shares["offense_id"].eqNullSafe(small["overall_offense"]), "left")
            .withColumn("lift", F.col("share") / F.col("overall_share"))
            .select("weather", "offense_id", "incidents", "share", "overall_share", "lift"))


def bucket_share_by_weather(cube: DataFrame) -> DataFrame:
    """Citywide time-of-day profile of incidents per weather label (NULL bucket included)."""
    counts = cube.groupBy("weather", "time_bucket").agg(F.sum("incidents").alias("incidents"))
    return share_of_total(counts, "incidents", ["weather"]).select("weather", "time_bucket", "incidents", "share")


def daily_area_counts(daily_counts: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Incidents per (date, area) with the date's weather label, NULL when the date has none."""
    counts = sum_by(daily_counts, ["occurred_on", "area_id"])
    days = checked_broadcast(daily_weather.select(F.col("weather_date").alias("occurred_on"), "weather"))
    return counts.join(days, "occurred_on", "left").select("occurred_on", "area_id", "weather", "incidents")


def incidents_without_weather(daily_counts: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Incident dates without a daily weather label, which every weather-filtered answer loses."""
    counts = sum_by(daily_counts, ["occurred_on"])
    days = checked_broadcast(daily_weather.select(F.col("weather_date").alias("occurred_on")))
    return counts.join(days, "occurred_on", "left_anti").select("occurred_on", "incidents")


# Reference SQL (DuckDB dialect) for the cube and its derived answers.
_CUBE_CTE = """,
cube AS (SELECT weather, area_id, time_bucket, offense_id, CAST(count(*) AS BIGINT) AS incidents
         FROM facts JOIN daily_weather ON occurred_on = weather_date
         GROUP BY weather, area_id, time_bucket, offense_id)"""

INCIDENT_CUBE_SQL = WAREHOUSE_SQL + _CUBE_CTE + "\nSELECT * FROM cube"

TOP_OFFENSES_BY_AREA_BUCKET_WEATHER_SQL = WAREHOUSE_SQL + _CUBE_CTE + """,
ranked AS (SELECT c.*, row_number() OVER (PARTITION BY area_id, time_bucket, weather
                                          ORDER BY incidents DESC, offense_id ASC NULLS LAST) AS r
           FROM cube c WHERE time_bucket IS NOT NULL AND area_id IN (SELECT area_id FROM areas)),
kept AS (SELECT r.area_id, r.time_bucket, r.weather, r.offense_id, o.description, r.incidents
         FROM ranked r JOIN offenses o USING (offense_id) WHERE r <= 5)
SELECT area_id, time_bucket, weather, offense_id, description, incidents,
       incidents / sum(incidents) OVER (PARTITION BY area_id, time_bucket, weather) AS share,
       CAST(row_number() OVER (PARTITION BY area_id, time_bucket, weather ORDER BY incidents DESC, offense_id) AS INTEGER) AS rank
FROM kept"""

SHARE_BY_AREA_ALL_CONDITIONS_SQL = WAREHOUSE_SQL + _CUBE_CTE + """,
counted AS (SELECT time_bucket, weather, area_id, CAST(sum(incidents) AS BIGINT) AS incidents FROM cube
            WHERE time_bucket IS NOT NULL GROUP BY time_bucket, weather, area_id),
shared AS (SELECT *, incidents / sum(incidents) OVER (PARTITION BY time_bucket, weather) AS share FROM counted)
SELECT s.time_bucket, s.weather, s.area_id, a.area_name, s.incidents, s.share FROM shared s JOIN areas a USING (area_id)"""

SHARE_BY_BUCKET_ALL_AREAS_SQL = WAREHOUSE_SQL + _CUBE_CTE + """,
counted AS (SELECT a.area_name, c.weather, c.time_bucket, CAST(sum(c.incidents) AS BIGINT) AS incidents
            FROM cube c JOIN areas a USING (area_id) GROUP BY a.area_name, c.weather, c.time_bucket)
SELECT *, incidents / sum(incidents) OVER (PARTITION BY area_name, weather) AS share FROM counted"""

INCIDENTS_PER_WEATHER_DAY_SQL = WAREHOUSE_SQL + _CUBE_CTE + """,
d AS (SELECT weather, CAST(count(*) AS BIGINT) AS days FROM daily_weather GROUP BY weather),
i AS (SELECT weather, CAST(sum(incidents) AS BIGINT) AS incidents FROM cube GROUP BY weather)
SELECT d.weather, d.days, coalesce(i.incidents, 0) AS incidents, coalesce(i.incidents, 0) / d.days AS per_day
FROM d LEFT JOIN i USING (weather)"""

OFFENSE_SHARE_BY_WEATHER_SQL = WAREHOUSE_SQL + _CUBE_CTE + """,
counted AS (SELECT weather, offense_id, CAST(sum(incidents) AS BIGINT) AS incidents FROM cube GROUP BY weather, offense_id)
SELECT c.weather, c.offense_id, o.description, c.incidents,
       c.incidents / sum(c.incidents) OVER (PARTITION BY c.weather) AS share
FROM counted c LEFT JOIN offenses o USING (offense_id)"""

BUCKET_SHARE_BY_WEATHER_SQL = WAREHOUSE_SQL + _CUBE_CTE + """,
counted AS (SELECT weather, time_bucket, CAST(sum(incidents) AS BIGINT) AS incidents FROM cube GROUP BY weather, time_bucket)
SELECT *, incidents / sum(incidents) OVER (PARTITION BY weather) AS share FROM counted"""

DAILY_AREA_COUNTS_SQL = WAREHOUSE_SQL + """
SELECT f.occurred_on, f.area_id, d.weather, CAST(count(*) AS BIGINT) AS incidents
FROM facts f LEFT JOIN daily_weather d ON f.occurred_on = d.weather_date
GROUP BY f.occurred_on, f.area_id, d.weather"""

INCIDENTS_WITHOUT_WEATHER_SQL = WAREHOUSE_SQL + """
SELECT occurred_on, CAST(count(*) AS BIGINT) AS incidents FROM facts
WHERE occurred_on NOT IN (SELECT weather_date FROM daily_weather) GROUP BY occurred_on"""

OFFENSE_WEATHER_LIFT_SQL = WAREHOUSE_SQL + _CUBE_CTE + """,
counted AS (SELECT weather, offense_id, CAST(sum(incidents) AS BIGINT) AS incidents FROM cube GROUP BY weather, offense_id),
overall AS (SELECT offense_id, sum(incidents) / (SELECT sum(incidents) FROM counted) AS overall_share
            FROM counted GROUP BY offense_id)
SELECT c.weather, c.offense_id, c.incidents, c.incidents / sum(c.incidents) OVER (PARTITION BY c.weather) AS share,
       o.overall_share, (c.incidents / sum(c.incidents) OVER (PARTITION BY c.weather)) / o.overall_share AS lift
FROM counted c JOIN overall o ON c.offense_id IS NOT DISTINCT FROM o.offense_id"""
