"""Home and search answers: top offenses near a point, and shares by area and time bucket.

Every answer counts facts first and looks labels up afterwards, so a code without a dimension
row still takes its place in a top-k cut or in a denominator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimescope.operators.aggregates import sum_by
from crimescope.operators.joins import checked_broadcast, join_labels
from crimescope.operators.ordering import top_k
from crimescope.operators.relational import areas_containing
from crimescope.operators.windows import share_of_total
from crimescope.plans.prepare import WAREHOUSE_SQL
from crimescope.plans.warehouse import Warehouse

OFFENSE_COLUMNS = ["offense_id", "description", "incidents", "share"]


def _weather_cells(wh: Warehouse, weather: str) -> DataFrame:
    """Cube cells of one daily weather label (exact, case-sensitive)."""
    return wh.cube.filter(F.col("weather") == F.lit(weather))


def selected_areas(areas: DataFrame, lat: float, lon: float, max_areas: int | None = 5,
                   legacy: bool = False) -> DataFrame:
    """Ids of the areas whose box holds the point: the ``max_areas`` lowest, or all when None."""
    chosen = areas_containing(areas, lat, lon, legacy).select("area_id")
    if max_areas is None:
        return checked_broadcast(chosen)
    return F.broadcast(chosen.orderBy("area_id").limit(max_areas))


def top_offenses_near(wh: Warehouse, lat: float, lon: float, bucket: str, weather: str, k: int = 5,
                      max_areas: int | None = 5, legacy: bool = False) -> DataFrame:
    """The ``k`` most common offenses in the selected areas, for a bucket and a daily weather.

    Shares are taken over the rows left after the cut and the label lookup, so they sum to 1.
    """
    areas = selected_areas(wh.areas, lat, lon, max_areas, legacy)
    counts = _weather_cells(wh, weather).filter(F.col("time_bucket") == F.lit(bucket)).join(
        areas, "area_id", "left_semi")
    top = top_k(sum_by(counts, ["offense_id"]), "incidents", "offense_id", k)
    labeled = join_labels(top, wh.offenses, "offense_id")
    return share_of_total(labeled, "incidents").select(*OFFENSE_COLUMNS)


def share_by_area(wh: Warehouse, bucket: str, weather: str) -> DataFrame:
    """Each area's share of the incidents in a bucket on days of a weather.

    Unknown and NULL areas stay in the denominator but have no row.
    """
    counts = _weather_cells(wh, weather).filter(F.col("time_bucket") == F.lit(bucket))
    shares = share_of_total(sum_by(counts, ["area_id"]), "incidents")
    return join_labels(shares, wh.areas.select("area_id", "area_name"), "area_id").select(
        "area_id", "area_name", "incidents", "share")


def _areas_named(wh: Warehouse, area_name: str) -> DataFrame:
    return checked_broadcast(wh.areas.filter(F.col("area_name") == F.lit(area_name)).select("area_id"))


def share_by_bucket(wh: Warehouse, area_name: str, weather: str) -> DataFrame:
    """Each time bucket's share of one area's incidents on days of a weather (NULL bucket included)."""
    counts = _weather_cells(wh, weather).join(_areas_named(wh, area_name), "area_id", "left_semi")
    return share_of_total(sum_by(counts, ["time_bucket"]), "incidents").select("time_bucket", "incidents", "share")


def area_bucket_share(wh: Warehouse, area_name: str, bucket: str, weather: str) -> DataFrame:
    """Share of one area's incidents on days of a weather that fall in one bucket.

    One row when the area has such incidents (0.0 when none is in the bucket), none otherwise.
    """
    counts = _weather_cells(wh, weather).join(_areas_named(wh, area_name), "area_id", "left_semi")
    in_bucket = F.col("time_bucket") == F.lit(bucket)
    shares = (counts.agg(F.coalesce(F.sum(F.when(in_bucket, F.col("incidents"))), F.lit(0)).alias("bucket_incidents"),
                         F.coalesce(F.sum("incidents"), F.lit(0)).alias("area_incidents"))
              .withColumn("share", F.col("bucket_incidents") / F.col("area_incidents")))
    return shares.filter(F.col("area_incidents") > 0).select(
        F.lit(area_name).alias("area_name"), "bucket_incidents", "area_incidents", "share")


# Names under which the three search results are published.
AREA_RESULT, TIME_RESULT, FILTER_RESULT = "crime_area", "crime_time_inteval", "crime_filter_area"


def search_results(wh: Warehouse, weather: str, area_name: str, bucket: str) -> dict[str, DataFrame]:
    """The three results of one search, each as ``(result_name, label, share)``."""
    return {
        AREA_RESULT: share_by_area(wh, bucket, weather).select(
            F.lit(AREA_RESULT).alias("result_name"), F.col("area_name").alias("label"), "share"),
        TIME_RESULT: share_by_bucket(wh, area_name, weather).select(
            F.lit(TIME_RESULT).alias("result_name"), F.col("time_bucket").alias("label"), "share"),
        FILTER_RESULT: area_bucket_share(wh, area_name, bucket, weather).select(
            F.lit(FILTER_RESULT).alias("result_name"), F.col("area_name").alias("label"), "share"),
    }


# Reference SQL (DuckDB dialect) for the standard home and search requests.
TOP_OFFENSES_NEAR_SQL = WAREHOUSE_SQL + r""",
selected AS (SELECT area_id FROM areas
             WHERE lat_min <= 34.05 AND lat_max >= 34.05 AND lon_min <= -118.27 AND lon_max >= -118.27
             ORDER BY area_id LIMIT 5),
counted AS (SELECT offense_id, CAST(count(*) AS BIGINT) AS incidents
            FROM facts JOIN daily_weather ON occurred_on = weather_date
            WHERE weather = 'Clear' AND time_bucket = 'night' AND area_id IN (SELECT area_id FROM selected)
            GROUP BY offense_id),
top5 AS (SELECT * FROM counted ORDER BY incidents DESC, offense_id ASC NULLS LAST LIMIT 5)
SELECT offense_id, description, incidents, incidents / sum(incidents) OVER () AS share
FROM top5 JOIN offenses USING (offense_id)"""


def answer_search_requests(requests: DataFrame, area_shares: DataFrame, bucket_shares: DataFrame) -> DataFrame:
    """The three search results of every logged search request, tagged with its request_id.

    ``area_shares`` and ``bucket_shares`` are the precomputed results for every condition
    (see ``crimescope.plans.cube``); their size depends on the code lists, not on the facts, so
    requests are matched to them with a broadcast lookup and a popular area never piles up in
    one task.  Texts are used exactly as typed; NULL matches nothing.
    """
    reqs = requests.select("request_id", "weather", F.col("area").alias("area_name"),
                           F.col("time_interval").alias("bucket"))
    by_area = checked_broadcast(area_shares.select(
        F.col("time_bucket").alias("bucket"), "weather", "area_name", "share"))
    crime_area = reqs.drop("area_name").join(by_area, ["bucket", "weather"]).select(
        "request_id", F.lit(AREA_RESULT).alias("result_name"), F.col("area_name").alias("label"), "share")
    by_bucket = checked_broadcast(bucket_shares.select("area_name", "weather", "time_bucket", "incidents", "share"))
    crime_time = reqs.join(by_bucket, ["area_name", "weather"]).select(
        "request_id", F.lit(TIME_RESULT).alias("result_name"), F.col("time_bucket").alias("label"), "share")
    totals = checked_broadcast(bucket_shares.groupBy("area_name", "weather").agg(
        F.sum("incidents").alias("area_incidents"),
        F.map_from_entries(F.collect_list(F.when(F.col("time_bucket").isNotNull(),
                                                  F.struct("time_bucket", "incidents")))).alias("_by_bucket")))
    crime_filter = (reqs.join(totals, ["area_name", "weather"])
                    .select("request_id", F.lit(FILTER_RESULT).alias("result_name"), F.col("area_name").alias("label"),
                            (F.coalesce(F.try_element_at("_by_bucket", F.col("bucket")), F.lit(0))
                             / F.col("area_incidents")).alias("share")))
    return crime_area.unionByName(crime_time).unionByName(crime_filter)

TOP_OFFENSES_NEAR_LEGACY_SQL = TOP_OFFENSES_NEAR_SQL.replace(
    "lon_max >= -118.27\n             ORDER BY", "lat_max >= -118.27\n             ORDER BY")

TOP_OFFENSES_ALL_AREAS_SQL = TOP_OFFENSES_NEAR_SQL.replace("\n             ORDER BY area_id LIMIT 5", "")

SHARE_BY_AREA_SQL = WAREHOUSE_SQL + r""",
counted AS (SELECT area_id, CAST(count(*) AS BIGINT) AS incidents
            FROM facts JOIN daily_weather ON occurred_on = weather_date
            WHERE weather = 'Clear' AND time_bucket = 'night' GROUP BY area_id),
shared AS (SELECT *, incidents / sum(incidents) OVER () AS share FROM counted)
SELECT s.area_id, a.area_name, s.incidents, s.share FROM shared s JOIN areas a USING (area_id)"""

SHARE_BY_BUCKET_SQL = WAREHOUSE_SQL + r""",
counted AS (SELECT time_bucket, CAST(count(*) AS BIGINT) AS incidents
            FROM facts JOIN daily_weather ON occurred_on = weather_date
            WHERE weather = 'Clear' AND area_id IN (SELECT area_id FROM areas WHERE area_name = 'Union Square')
            GROUP BY time_bucket)
SELECT *, incidents / sum(incidents) OVER () AS share FROM counted"""

AREA_BUCKET_SHARE_SQL = WAREHOUSE_SQL + r""",
counted AS (SELECT CAST(count(*) FILTER (WHERE time_bucket = 'night') AS BIGINT) AS bucket_incidents,
                   CAST(count(*) AS BIGINT) AS area_incidents
            FROM facts JOIN daily_weather ON occurred_on = weather_date
            WHERE weather = 'Clear' AND area_id IN (SELECT area_id FROM areas WHERE area_name = 'Union Square'))
SELECT 'Union Square' AS area_name, bucket_incidents, area_incidents, bucket_incidents / area_incidents AS share
FROM counted WHERE area_incidents > 0"""

ANSWER_SEARCH_REQUESTS_SQL = WAREHOUSE_SQL + r""",
counted AS (SELECT f.area_id, a.area_name, f.time_bucket, d.weather, count(*) AS n
            FROM facts f JOIN daily_weather d ON f.occurred_on = d.weather_date
            LEFT JOIN areas a USING (area_id) GROUP BY ALL),
by_area AS (SELECT time_bucket, weather, area_id, area_name, sum(n) AS n FROM counted GROUP BY ALL),
area_share AS (SELECT *, n / sum(n) OVER (PARTITION BY time_bucket, weather) AS share FROM by_area),
by_bucket AS (SELECT area_name, weather, time_bucket, sum(n) AS n FROM counted WHERE area_name IS NOT NULL GROUP BY ALL),
bucket_share AS (SELECT *, n / sum(n) OVER (PARTITION BY area_name, weather) AS share,
                        sum(n) OVER (PARTITION BY area_name, weather) AS total FROM by_bucket)
SELECT r.request_id, 'crime_area' AS result_name, s.area_name AS label, s.share
FROM search_requests r JOIN area_share s ON s.time_bucket = r.time_interval AND s.weather = r.weather
WHERE s.area_name IS NOT NULL
UNION ALL
SELECT r.request_id, 'crime_time_inteval', b.time_bucket, b.share
FROM search_requests r JOIN bucket_share b ON b.area_name = r.area AND b.weather = r.weather
UNION ALL
SELECT r.request_id, 'crime_filter_area', r.area,
       coalesce((SELECT b2.n FROM bucket_share b2 WHERE b2.area_name = r.area AND b2.weather = r.weather
                 AND b2.time_bucket = r.time_interval), 0) / t.total
FROM search_requests r JOIN (SELECT DISTINCT area_name, weather, total FROM bucket_share) t
  ON t.area_name = r.area AND t.weather = r.weather"""

PUBLISH_SEARCH_RESULTS_SQL = SHARE_BY_AREA_SQL.replace(
    "SELECT s.area_id, a.area_name, s.incidents, s.share FROM shared s JOIN areas a USING (area_id)",
    """SELECT 'crime_area' AS result_name, a.area_name AS label, s.share FROM shared s JOIN areas a USING (area_id)
UNION ALL
SELECT 'crime_time_inteval', time_bucket, incidents / sum(incidents) OVER () FROM (
  SELECT time_bucket, count(*) AS incidents FROM facts JOIN daily_weather ON occurred_on = weather_date
  WHERE weather = 'Clear' AND area_id IN (SELECT area_id FROM areas WHERE area_name = 'Union Square')
  GROUP BY time_bucket)
UNION ALL
SELECT 'crime_filter_area', 'Union Square', count(*) FILTER (WHERE time_bucket = 'night') / count(*)
FROM facts JOIN daily_weather ON occurred_on = weather_date
WHERE weather = 'Clear' AND area_id IN (SELECT area_id FROM areas WHERE area_name = 'Union Square')
HAVING count(*) > 0""")
