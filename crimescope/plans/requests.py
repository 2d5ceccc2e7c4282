"""Logged app requests: current conditions, request classification, area lookup and batch
answers to the home-page question."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from crimescope.functions import (
    celsius_text,
    clock_bucket,
    parse_decimal,
    parse_weather_payload,
    weather_category,
    weather_icon,
)
from crimescope.functions.weather import FALLBACK_CELSIUS, FALLBACK_ICON, FALLBACK_LABEL
from crimescope.operators.joins import checked_broadcast, join_points_to_areas, rank_areas
from crimescope.operators.ordering import top_k_per_group
from crimescope.operators.windows import share_of_total
from crimescope.plans.prepare import WAREHOUSE_SQL


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id; a retried request is logged as identical copies.

    Because the copies are whole equal rows, a distinct over all columns keeps one of each: a
    hash aggregate with a partial step, where keeping the first row per id would sort them.
    """
    return requests.distinct()


def current_conditions(requests: DataFrame) -> DataFrame:
    """Label, Celsius text and icon per request, and the three joined with '#'.

    A failed call (NULL or unparseable reply) shows Sunny, 19 and 01d.
    """
    reply = parse_weather_payload("weather_payload")
    first = F.get(reply.getField("weather"), 0)
    failed = reply.isNull()
    label = F.when(failed, F.lit(FALLBACK_LABEL)).otherwise(first.getField("main"))
    celsius = F.when(failed, F.lit(FALLBACK_CELSIUS)).otherwise(celsius_text(reply.getField("main").getField("temp")))
    icon = F.when(failed, F.lit(FALLBACK_ICON)).otherwise(weather_icon(first.getField("id")))
    out = distinct_requests(requests).select(
        "request_id", label.alias("label"), celsius.alias("celsius"), icon.alias("icon"))
    return out.withColumn("summary", F.concat_ws("#", "label", "celsius", "icon"))


def payload_weather_code(payload: str = "weather_payload"):
    return F.get(parse_weather_payload(payload).getField("weather"), 0).getField("id")


def request_facts(requests: DataFrame) -> DataFrame:
    """One row per request_id with its clock, parsed point and reply weather code.

    The copies of a retried request are identical, so any copy's values serve; parsing inside
    the de-duplicating aggregate reads each reply once, however often later steps use the code.
    """
    return requests.groupBy("request_id").agg(
        F.first("hour").alias("hour"), F.first("minute").alias("minute"),
        F.first(parse_decimal("latitude")).alias("lat"), F.first(parse_decimal("longitude")).alias("lon"),
        F.first(payload_weather_code()).alias("weather_code"))


def classify_requests(requests: DataFrame) -> DataFrame:
    """Each request's time bucket (stored-data rule and legacy request rule) and weather category."""
    return request_facts(requests).select(
        "request_id",
        clock_bucket("hour", "minute").alias("time_bucket"),
        clock_bucket("hour", "minute", legacy=True).alias("legacy_time_bucket"),
        "weather_code",
        weather_category("weather_code").alias("weather_category"),
    )


def request_points(requests: DataFrame) -> DataFrame:
    """Distinct requests whose latitude and longitude both read as decimal numbers."""
    return request_facts(requests).filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def locate_requests_in_areas(requests: DataFrame, areas: DataFrame, max_areas: int = 5,
                             legacy: bool = False) -> DataFrame:
    """Every (request, area) whose box holds the request's point, ranked by area_id."""
    pairs = join_points_to_areas(request_points(requests).select("request_id", "lat", "lon"), areas, legacy=legacy)
    return rank_areas(pairs, "request_id", max_areas).select("request_id", "area_id", "area_rank", "within_cap")


def payload_conditions(requests: DataFrame) -> DataFrame:
    """One row per condition reported in each request's weather reply."""
    reply = parse_weather_payload("weather_payload")
    return (distinct_requests(requests)
            .select("request_id", F.posexplode(reply.getField("weather")).alias("position", "c"))
            .select("request_id", F.col("position").cast("int").alias("position"),
                    F.col("c.id").alias("code"), F.col("c.main").alias("main"),
                    F.col("c.description").alias("description"), F.col("c.icon").alias("icon")))


def top_offenses_for_requests(requests: DataFrame, areas: DataFrame, cube: DataFrame, offenses: DataFrame,
                              k: int = 5, max_areas: int = 5, legacy: bool = False) -> DataFrame:
    """The home-page answer for every logged request at once.

    Requests are reduced to their parameters (the set of up to ``max_areas`` areas holding the
    point, the time bucket and the weather category).  Each distinct parameter set is answered
    once from the incident cube, whose size does not grow with the facts, and the answers are
    joined back to the requests.  A popular point therefore costs one answer, not one per request.
    """
    bucket = clock_bucket("hour", "minute", legacy=legacy)
    category = weather_category("weather_code")
    classified = (request_points(requests)
                  .select("request_id", "lat", "lon", bucket.alias("bucket"), category.alias("weather"))
                  .filter(F.col("bucket").isNotNull() & F.col("weather").isNotNull()))
    pairs = join_points_to_areas(classified, areas, legacy=legacy)
    ranked = rank_areas(pairs, "request_id", max_areas).filter("within_cap")
    keyed = ranked.groupBy("request_id", "bucket", "weather").agg(
        F.array_sort(F.collect_list("area_id")).alias("area_set"))
    params = keyed.select("area_set", "bucket", "weather").distinct()
    per_area = params.select("area_set", "bucket", "weather", F.explode("area_set").alias("area_id"))
    cells = cube.select("area_id", F.col("time_bucket").alias("bucket"), "weather", "offense_id", "incidents")
    counts = (per_area.join(cells, ["area_id", "bucket", "weather"])
              .groupBy("area_set", "bucket", "weather", "offense_id").agg(F.sum("incidents").alias("incidents")))
    key = ["area_set", "bucket", "weather"]
    top = top_k_per_group(counts, key, "incidents", "offense_id", k).drop("_rank")
    answers = share_of_total(top.join(checked_broadcast(offenses), "offense_id"), "incidents", key)
    return (keyed.join(checked_broadcast(answers), key)
            .select("request_id", "offense_id", "description", F.col("incidents").cast("bigint").alias("incidents"),
                    "share"))


# Reference SQL (DuckDB dialect) for the request jobs.
_REQUESTS_CTE = r"""WITH reqs AS (SELECT DISTINCT * FROM location_requests),
replies AS (SELECT *, CASE WHEN json_valid(weather_payload) AND json_type(weather_payload) = 'OBJECT'
                           THEN weather_payload END AS reply FROM reqs),
parsed AS (SELECT *, CAST(json_extract(reply, '$.weather[0].id') AS INTEGER) AS code,
                  json_extract_string(reply, '$.weather[0].main') AS main,
                  CAST(json_extract(reply, '$.main.temp') AS DOUBLE) AS temp FROM replies)"""

CURRENT_CONDITIONS_SQL = _REQUESTS_CTE + r""",
shown AS (SELECT request_id,
            CASE WHEN reply IS NULL THEN 'Sunny' ELSE main END AS label,
            CASE WHEN reply IS NULL THEN '19' ELSE printf('%.1f', temp - 273.15) END AS celsius,
            CASE WHEN reply IS NULL THEN '01d'
                 WHEN code BETWEEN 200 AND 299 THEN '11d' WHEN code BETWEEN 300 AND 699 THEN '10d'
                 WHEN code BETWEEN 700 AND 799 THEN '50d' WHEN code = 800 THEN '01d'
                 WHEN code > 800 THEN '02d' END AS icon
          FROM parsed)
SELECT *, concat_ws('#', label, celsius, icon) AS summary FROM shown"""

_BUCKET_SQL = """CASE WHEN {v} IS NULL OR {v} < 0 OR {v} > 2359 THEN NULL
     WHEN {v} < 600 THEN 'before dawn' WHEN {v} < 730 THEN 'early morning'
     WHEN {v} < 900 THEN 'morning rush' WHEN {v} < 1200 THEN 'late morning'
     WHEN {v} < 1630 THEN 'afternoon' WHEN {v} < 1900 THEN 'evening rush' ELSE 'night' END"""

CLASSIFY_REQUESTS_SQL = _REQUESTS_CTE + """
SELECT request_id,
  CASE WHEN hour = 24 THEN 'night' ELSE """ + _BUCKET_SQL.format(v="(hour * 100 + minute)") + """ END AS time_bucket,
  CASE WHEN hour BETWEEN 1 AND 5 THEN 'before dawn'
       WHEN hour = 6 OR (hour = 7 AND minute <= 30) THEN 'early morning'
       WHEN (hour = 7 AND minute > 30) OR hour = 8 THEN 'morning rush'
       WHEN hour BETWEEN 9 AND 11 THEN 'late morning'
       WHEN hour BETWEEN 12 AND 15 OR (hour = 16 AND minute <= 30) THEN 'afternoon'
       WHEN (hour = 16 AND minute > 30) OR hour BETWEEN 17 AND 18 THEN 'evening rush'
       WHEN hour BETWEEN 19 AND 24 THEN 'night' END AS legacy_time_bucket,
  code AS weather_code,
  CASE WHEN code IS NULL THEN 'Clear' WHEN code BETWEEN 200 AND 399 OR code BETWEEN 500 AND 699 THEN 'Rain'
       WHEN code BETWEEN 700 AND 799 THEN 'Mist' WHEN code = 800 THEN 'Clear' WHEN code > 800 THEN 'Clouds'
  END AS weather_category
FROM parsed"""

PAYLOAD_CONDITIONS_SQL = _REQUESTS_CTE + r""",
arrays AS (SELECT request_id, CAST(json_extract(reply, '$.weather') AS JSON[]) AS w FROM replies
           WHERE reply IS NOT NULL AND json_type(reply, '$.weather') = 'ARRAY')
SELECT request_id, CAST(i AS INTEGER) AS position,
       CAST(json_extract(w[i + 1], '$.id') AS INTEGER) AS code,
       json_extract_string(w[i + 1], '$.main') AS main,
       json_extract_string(w[i + 1], '$.description') AS description,
       json_extract_string(w[i + 1], '$.icon') AS icon
FROM arrays, LATERAL (SELECT unnest(range(len(w))) AS i)"""

_DECIMAL = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"

_POINTS_CTE = WAREHOUSE_SQL + """,
reqs AS (SELECT DISTINCT * FROM location_requests),
points AS (SELECT *,
             CASE WHEN regexp_full_match(trim(latitude), """ + _DECIMAL + """) THEN CAST(trim(latitude) AS DOUBLE) END AS lat,
             CASE WHEN regexp_full_match(trim(longitude), """ + _DECIMAL + """) THEN CAST(trim(longitude) AS DOUBLE) END AS lon,
             CASE WHEN json_valid(weather_payload) AND json_type(weather_payload) = 'OBJECT'
                  THEN CAST(json_extract(weather_payload, '$.weather[0].id') AS INTEGER) END AS code
           FROM reqs)"""

LOCATE_REQUESTS_IN_AREAS_SQL = _POINTS_CTE + """
SELECT request_id, area_id, CAST(area_rank AS INTEGER) AS area_rank, area_rank <= 5 AS within_cap FROM (
  SELECT p.request_id, a.area_id, row_number() OVER (PARTITION BY p.request_id ORDER BY a.area_id) AS area_rank
  FROM points p JOIN areas a
    ON a.lat_min <= p.lat AND a.lat_max >= p.lat AND a.lon_min <= p.lon AND a.lon_max >= p.lon)"""

_CATEGORY = """CASE WHEN code IS NULL THEN 'Clear' WHEN code BETWEEN 200 AND 399 OR code BETWEEN 500 AND 699 THEN 'Rain'
       WHEN code BETWEEN 700 AND 799 THEN 'Mist' WHEN code = 800 THEN 'Clear' WHEN code > 800 THEN 'Clouds' END"""

_LEGACY_BUCKET = """CASE WHEN hour BETWEEN 1 AND 5 THEN 'before dawn'
       WHEN hour = 6 OR (hour = 7 AND minute <= 30) THEN 'early morning'
       WHEN (hour = 7 AND minute > 30) OR hour = 8 THEN 'morning rush'
       WHEN hour BETWEEN 9 AND 11 THEN 'late morning'
       WHEN hour BETWEEN 12 AND 15 OR (hour = 16 AND minute <= 30) THEN 'afternoon'
       WHEN (hour = 16 AND minute > 30) OR hour BETWEEN 17 AND 18 THEN 'evening rush'
       WHEN hour BETWEEN 19 AND 24 THEN 'night' END"""


def _requests_answer_sql(legacy: bool) -> str:
    bucket = _LEGACY_BUCKET if legacy else (
        "CASE WHEN hour = 24 THEN 'night' ELSE " + _BUCKET_SQL.format(v="(hour * 100 + minute)") + " END")
    east = "a.lat_max >= c.lon" if legacy else "a.lon_max >= c.lon"
    return _POINTS_CTE + """,
cls AS (SELECT request_id, lat, lon, """ + bucket + """ AS bucket, """ + _CATEGORY + """ AS weather
        FROM points WHERE lat IS NOT NULL AND lon IS NOT NULL),
sel AS (SELECT request_id, area_id, bucket, weather FROM (
          SELECT c.request_id, a.area_id, c.bucket, c.weather,
                 row_number() OVER (PARTITION BY c.request_id ORDER BY a.area_id) AS rn
          FROM cls c JOIN areas a ON a.lat_min <= c.lat AND a.lat_max >= c.lat AND a.lon_min <= c.lon AND """ + east + """
          WHERE c.bucket IS NOT NULL AND c.weather IS NOT NULL) WHERE rn <= 5),
counted AS (SELECT s.request_id, f.offense_id, count(*) AS incidents
            FROM sel s JOIN facts f ON f.area_id = s.area_id AND f.time_bucket = s.bucket
            JOIN daily_weather d ON f.occurred_on = d.weather_date AND d.weather = s.weather
            GROUP BY s.request_id, f.offense_id),
top5 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY incidents DESC, offense_id ASC NULLS LAST) AS r
                        FROM counted) WHERE r <= 5)
SELECT t.request_id, t.offense_id, o.description, CAST(t.incidents AS BIGINT) AS incidents,
       t.incidents / sum(t.incidents) OVER (PARTITION BY t.request_id) AS share
FROM top5 t JOIN offenses o USING (offense_id)"""


TOP_OFFENSES_FOR_REQUESTS_SQL = _requests_answer_sql(legacy=False)
TOP_OFFENSES_FOR_REQUESTS_LEGACY_SQL = _requests_answer_sql(legacy=True)
