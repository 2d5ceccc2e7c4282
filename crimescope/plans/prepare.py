"""Preparation: raw report lines and hourly weather -> the typed star schema.

incidents (facts) <- report lines that carry a readable date and point;
areas, offenses, weapons <- labels as typed on the raw lines, boxes from the kept points;
daily_weather <- the dominant hourly condition of each local day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crimescope.functions import parse_date, parse_point, primary_condition, time_bucket, to_local_time
from crimescope.functions.dates import hhmm_text
from crimescope.operators.aggregates import bounding_boxes, concat_by, first_by_key, mode_by
from crimescope.operators.joins import checked_broadcast
from crimescope.operators.sets import add_sentinel
from crimescope.operators.windows import sequential_id, sort_partitions
from crimescope.session import checkpoint_root

# Weapon code given to lines that name no weapon, and its dimension label.
NO_WEAPON_ID, NO_WEAPON_LABEL = 100, "None"

FACT_COLUMNS = ["occurred_on", "area_id", "offense_id", "weapon_id", "address", "time_bucket", "lat", "lon"]
INCIDENT_COLUMNS = ["incident_id"] + FACT_COLUMNS


def parse_report_lines(raw: DataFrame) -> DataFrame:
    """Every raw line with its parsed date and point, and why it would be rejected (or NULL)."""
    point = parse_point("location")
    occurred_on = parse_date("date_occurred")
    return raw.select(
        "*",
        occurred_on.alias("_occurred_on"),
        point.alias("_point"),
    ).withColumn(
        "_reason",
        F.when(F.col("_occurred_on").isNull(), F.lit("bad_date"))
        .when(F.col("_point").isNull(), F.lit("bad_location")),
    )


def kept_line() -> Column:
    """A parsed report line becomes an incident when it has a readable date and point."""
    return F.col("occurred_on").isNotNull() & F.col("lat").isNotNull()


def incident_facts(raw: DataFrame, keep_report_id: bool = False) -> DataFrame:
    """Kept report lines as fact rows, without ids.  Repeated lines and revisions stay separate."""
    point = parse_point("location")
    cols = [
        parse_date("date_occurred").alias("occurred_on"),
        F.col("area_id"),
        F.col("crime_code").alias("offense_id"),
        F.coalesce(F.col("weapon_used_code"), F.lit(NO_WEAPON_ID)).alias("weapon_id"),
        F.col("address"),
        time_bucket("time_occurred").alias("time_bucket"),
        point.getField("lat").alias("lat"),
        point.getField("lon").alias("lon"),
    ]
    if keep_report_id:
        cols.append(F.col("report_id"))
    return raw.select(*cols).filter(kept_line())


# Incident ids follow these columns, ascending with NULL first.
INCIDENT_ORDER = ["occurred_on", "report_id", *FACT_COLUMNS[1:]]


def prepare_incidents(raw: DataFrame) -> DataFrame:
    """The incident fact table with gap-free ids 1..N in ``INCIDENT_ORDER``."""
    facts = incident_facts(raw, keep_report_id=True)
    order = [F.col(c).asc_nulls_first() for c in INCIDENT_ORDER]
    numbered = sequential_id(facts, order, id_col="incident_id", partitions=sort_partitions(raw))
    return numbered.select(*INCIDENT_COLUMNS)


def number_incidents(facts: DataFrame, chosen: DataFrame) -> DataFrame:
    """Some of the facts, with the ids that ``prepare_incidents`` gives them, found without sorting all facts.

    An id is one more than the number of facts before it.  One pass counts the facts of each day, and on
    the days of the chosen rows those that come before each of them.  ``facts`` have their report_id, and
    ``chosen`` are a page of rows of theirs: they are compared with every fact of their day.
    """
    checkpoint_root(facts.sparkSession)
    row = F.struct(*INCIDENT_ORDER)
    page = Window.orderBy(*[F.col(c).asc_nulls_first() for c in INCIDENT_ORDER])
    chosen = chosen.withColumn("_no", F.dense_rank().over(page)).withColumn("_row", row)
    # Facts that are alike have ids in a row.
    chosen = chosen.withColumn("_place", F.row_number().over(Window.partitionBy("_no").orderBy("_no"))).checkpoint()
    keys = F.broadcast(chosen.filter("_place = 1").select("occurred_on", "_no", "_row"))
    counts = (facts.join(keys, "occurred_on", "left").groupBy("occurred_on", "_no")
              .agg(F.count(F.lit(1)).alias("_n"), F.count_if(row < F.col("_row")).alias("_before")).checkpoint())
    earlier = Window.orderBy("occurred_on").rowsBetween(Window.unboundedPreceding, -1)  # over one row a day
    days = counts.groupBy("occurred_on").agg(F.max("_n").alias("_n")).select(
        "occurred_on", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_earlier"))
    ids = counts.filter("_no IS NOT NULL").join(days, "occurred_on").select("_no", (F.col("_earlier") + F.col("_before")).alias("_id"))
    return chosen.join(F.broadcast(ids), "_no").withColumn("incident_id", F.col("_id") + F.col("_place")).drop(
        "_no", "_row", "_place", "_id")


def quarantine_incident_reports(raw: DataFrame) -> DataFrame:
    """Raw lines that preparation rejects, with the first failing rule: bad_date or bad_location."""
    return (parse_report_lines(raw).filter(F.col("_reason").isNotNull())
            .select("report_id", "date_occurred", "location", F.col("_reason").alias("reason")))


def area_names(raw: DataFrame) -> DataFrame:
    """The name on each area's raw line with the smallest report_id (ties: smallest name, NULL last)."""
    return first_by_key(raw, "area_id", "report_id", "area_name", [F.col("area_name").isNull(), F.col("area_name")])


def build_areas(raw: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per area with a kept point: the name of its lowest report_id line, and its box."""
    boxes = bounding_boxes(facts.filter(F.col("area_id").isNotNull()), "area_id")
    return area_names(raw).join(boxes, "area_id").select(
        "area_id", "area_name", "lat_min", "lat_max", "lon_min", "lon_max")


DAILY_COUNT_KEYS = ["occurred_on", "area_id"]


def daily_counts(facts: DataFrame) -> DataFrame:
    """Incidents per (occurred_on, area_id); bounded by the calendar and the area list."""
    return facts.groupBy(*DAILY_COUNT_KEYS).agg(F.count(F.lit(1)).alias("incidents"))


SUMMARY_KEYS = ["weather", "area_id", "time_bucket", "offense_id"]


def line_summary(raw: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Every raw line reduced, in one pass, to groups of (weather, area_id, time_bucket, offense_id).

    ``weather`` is the daily label of the line's parsed date (NULL for lines without a readable
    date or on days without a label).  Each group carries:

    * ``incidents``: its kept lines (readable date and point), the fact rows;
    * ``first_report``: its smallest report_id, from which the first line of each area and
      offense code, and so the dimension labels, are found;
    * ``lat_min`` .. ``lon_max``: the box of its kept points, rolled up into the area boxes.

    The number of groups is bounded by the label, area, bucket and offense lists, not by the
    number of lines, so the partial aggregate shrinks every task's output to at most that size
    before the shuffle, and one checkpointed summary answers the cube, the dimensions built from
    raw lines, and every home and search question.
    """
    point = parse_point("location")
    lines = raw.select(
        parse_date("date_occurred").alias("occurred_on"),
        "report_id", "area_id",
        F.col("crime_code").alias("offense_id"),
        time_bucket("time_occurred").alias("time_bucket"),
        point.getField("lat").alias("lat"),
        point.getField("lon").alias("lon"),
    )
    days = checked_broadcast(daily_weather.select(F.col("weather_date").alias("occurred_on"), "weather"))
    kept = kept_line()
    return lines.join(days, "occurred_on", "left").groupBy(*SUMMARY_KEYS).agg(
        F.count_if(kept).alias("incidents"),
        F.min("report_id").alias("first_report"),
        F.min(F.when(kept, F.col("lat"))).alias("lat_min"), F.max(F.when(kept, F.col("lat"))).alias("lat_max"),
        F.min(F.when(kept, F.col("lon"))).alias("lon_min"), F.max(F.when(kept, F.col("lon"))).alias("lon_max"))


def _first_reports(summary: DataFrame, key: str, as_key: str) -> DataFrame:
    return (summary.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(F.min("first_report").alias("report_id")).withColumnRenamed(key, as_key))


def areas_from_summary(raw: DataFrame, summary: DataFrame) -> DataFrame:
    """The area dimension from ``line_summary``: the same rows as ``build_areas``.

    Boxes roll up from the summary; names come from the few raw lines holding each area's
    smallest report_id.
    """
    names = first_by_key(raw, "area_id", "report_id", "area_name", [F.col("area_name").isNull(), F.col("area_name")],
                         firsts=_first_reports(summary, "area_id", "area_id"))
    boxes = summary.filter(F.col("area_id").isNotNull()).groupBy("area_id").agg(
        F.min("lat_min").alias("lat_min"), F.max("lat_max").alias("lat_max"),
        F.min("lon_min").alias("lon_min"), F.max("lon_max").alias("lon_max"))
    return names.join(checked_broadcast(boxes.filter(F.col("lat_min").isNotNull())), "area_id").select(
        "area_id", "area_name", "lat_min", "lat_max", "lon_min", "lon_max")


def offenses_from_summary(raw: DataFrame, summary: DataFrame) -> DataFrame:
    """The offense dimension from ``line_summary``: the same rows as ``build_offenses``."""
    label = F.col("crime_code_description")
    chosen = first_by_key(raw, "crime_code", "report_id", "crime_code_description", [label.isNull(), label],
                          firsts=_first_reports(summary, "offense_id", "crime_code"))
    return chosen.select(F.col("crime_code").alias("offense_id"), F.col("crime_code_description").alias("description"))


def weather_counts(summary: DataFrame) -> DataFrame:
    """Incidents per (weather, area_id, time_bucket, offense_id) on labelled days, from ``line_summary``."""
    return summary.filter(F.col("weather").isNotNull() & (F.col("incidents") > 0)).select(
        *SUMMARY_KEYS, "incidents")


def _label_of_first_line(raw: DataFrame, code: str, label: str) -> DataFrame:
    return first_by_key(raw, code, "report_id", label, [F.col(label).isNull(), F.col(label)])


def build_offenses(raw: DataFrame) -> DataFrame:
    """One description per crime code, from the line with the smallest report_id, kept as typed."""
    chosen = _label_of_first_line(raw, "crime_code", "crime_code_description")
    return chosen.select(F.col("crime_code").alias("offense_id"), F.col("crime_code_description").alias("description"))


def build_weapons(raw: DataFrame) -> DataFrame:
    """One description per weapon code, plus the sentinel member (100, 'None')."""
    chosen = _label_of_first_line(raw, "weapon_used_code", "weapon_description")
    weapons = chosen.select(F.col("weapon_used_code").alias("weapon_id"), F.col("weapon_description").alias("description"))
    return add_sentinel(weapons, "weapon_id", {"weapon_id": NO_WEAPON_ID, "description": NO_WEAPON_LABEL})


def dimension_lines(raw: DataFrame) -> DataFrame:
    """For every code of the three dimensions: its first line's report_id and label, and its box.

    Returns dimension, code, report_id, label and lat_min .. lon_max.  The first pass finds the
    smallest report_id of every code and the box of its kept points, the second fetches the labels on
    those lines.  Both results are as short as the code lists.
    """
    sources = {"areas": ("area_id", "area_name"), "offenses": ("crime_code", "crime_code_description"),
               "weapons": ("weapon_used_code", "weapon_description")}

    def codes(labelled: bool) -> Column:
        """A line's three codes, one row each, with or without their labels."""
        return F.explode(F.array(*[
            F.struct(F.lit(table).alias("dimension"), F.col(code).alias("code"),
                     *([F.col(label).alias("label")] if labelled else [])) for table, (code, label) in sources.items()]))

    point = parse_point("location")
    lines = raw.select("report_id", parse_date("date_occurred").alias("occurred_on"), point["lat"].alias("lat"),
                       point["lon"].alias("lon"), codes(False).alias("c")).select("*", "c.*").filter("code IS NOT NULL")
    lat, lon = (F.when(kept_line(), F.col(name)) for name in ("lat", "lon"))
    firsts = checked_broadcast(lines.groupBy("dimension", "code").agg(
        F.min("report_id").alias("report_id"), F.min(lat).alias("lat_min"), F.max(lat).alias("lat_max"),
        F.min(lon).alias("lon_min"), F.max(lon).alias("lon_max")))
    keys = ["dimension", "code", "report_id"]
    return (raw.select("report_id", codes(True).alias("c")).select("report_id", "c.*")
            .join(firsts, keys)
            .groupBy(*keys, "lat_min", "lat_max", "lon_min", "lon_max")
            .agg(F.min(F.struct(F.col("label").isNull(), F.col("label")))["label"].alias("label")))


def merge_dimension_lines(parts: DataFrame) -> DataFrame:
    """``dimension_lines`` of several exports together, from those of each."""
    first = F.min(F.struct("report_id", F.col("label").isNull().alias("unlabelled"), "label"))
    return parts.groupBy("dimension", "code").agg(
        first.alias("first"), F.min("lat_min").alias("lat_min"), F.max("lat_max").alias("lat_max"),
        F.min("lon_min").alias("lon_min"), F.max("lon_max").alias("lon_max"),
    ).select("dimension", "code", "first.report_id", "first.label", "lat_min", "lat_max", "lon_min", "lon_max")


def dimension_tables(lines: DataFrame) -> dict[str, DataFrame]:
    """Areas, offenses and weapons from ``dimension_lines``."""
    def table(name: str, key: str, label: str, *more: str) -> DataFrame:
        return lines.filter(F.col("dimension") == name).select(F.col("code").alias(key), F.col("label").alias(label), *more)

    weapons = table("weapons", "weapon_id", "description")
    return {
        "areas": table("areas", "area_id", "area_name", "lat_min", "lat_max", "lon_min", "lon_max").filter("lat_min IS NOT NULL"),
        "offenses": table("offenses", "offense_id", "description"),
        "weapons": add_sentinel(weapons, "weapon_id", {"weapon_id": NO_WEAPON_ID, "description": NO_WEAPON_LABEL}),
    }


def build_dimensions(raw: DataFrame) -> dict[str, DataFrame]:
    """Areas, offenses and weapons together: the same rows as the three builders, in two passes."""
    return dimension_tables(dimension_lines(raw).checkpoint())


def localize_weather_observations(observations: DataFrame) -> DataFrame:
    """Each observation's local Pacific time, date and HHMM text, and its primary condition."""
    local = to_local_time("dt_iso")
    return observations.select(
        "dt_iso",
        local.alias("local_time"),
        F.to_date(local).alias("local_date"),
        hhmm_text(local).alias("local_hhmm"),
        primary_condition("weather").alias("condition"),
    )


def weather_conditions(observations: DataFrame) -> DataFrame:
    """Usable observations: local date, UTC time and condition, rows without a condition dropped.

    UTC orders the day's observations, since one local hour comes twice when the clocks go back.
    """
    return (localize_weather_observations(observations)
            .filter(F.col("condition").isNotNull() & F.col("local_time").isNotNull())
            .select(F.col("local_date").alias("weather_date"),
                    F.left(F.col("dt_iso"), F.lit(19)).try_cast("timestamp_ntz").alias("observed_at"), "condition"))


def build_daily_weather(observations: DataFrame, legacy: bool = False) -> DataFrame:
    """The dominant condition of each local day.

    Default: most rows; a tie goes to the condition seen earliest that day, then the smallest
    label.  ``legacy=True`` reproduces the labels published before the correction: in time order the day's last row
    gets no vote and a one-row day keeps its label minus the last character.
    """
    rows = weather_conditions(observations)
    if not legacy:
        return mode_by(rows, "weather_date", "condition", "observed_at", alias="weather").select(
            "weather_date", "weather")
    per_label = rows.groupBy("weather_date", "condition").agg(
        F.count(F.lit(1)).alias("_n"), F.min("observed_at").alias("_first"))
    per_day = rows.groupBy("weather_date").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.struct("observed_at", "condition")).alias("_last"))
    votes = (per_label.join(per_day, "weather_date")
             .withColumn("_votes", F.col("_n") - F.when(F.col("condition") == F.col("_last.condition"), 1).otherwise(0))
             .filter(F.col("_votes") > 0))
    winners = votes.groupBy("weather_date").agg(
        F.min_by(F.col("condition"), F.struct(-F.col("_votes"), F.col("_first"), F.col("condition"))).alias("weather"))
    lone = (per_day.filter(F.col("_rows") == 1)
            .select("weather_date", F.expr("left(_last.condition, length(_last.condition) - 1)").alias("weather")))
    return winners.unionByName(lone).select("weather_date", "weather")


def daily_condition_sequence(observations: DataFrame) -> DataFrame:
    """Each local day's conditions in time order (ties by label), joined with ', '."""
    rows = weather_conditions(observations)
    return concat_by(rows, "weather_date", "condition", [F.col("observed_at"), F.col("condition")],
                     alias="conditions", count_alias="observations")


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests as an independent
# statement of what preparation produces.  Each constant is a list of common table expressions.
PREPARED_FACTS_SQL = r"""
parsed_lines AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(date_occurred), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
           THEN CAST(try_strptime(trim(date_occurred), '%m/%d/%Y') AS DATE)
         WHEN regexp_full_match(trim(date_occurred), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN CAST(try_strptime(trim(date_occurred), '%Y-%m-%d') AS DATE) END AS p_date,
    replace(replace(location, '(', ''), ')', '') AS bare
  FROM incident_reports),
split_lines AS (
  SELECT *,
    CASE WHEN length(location) >= 8 AND strpos(bare, ',') > 0 THEN trim(split_part(bare, ',', 1)) END AS s_lat,
    CASE WHEN length(location) >= 8 AND strpos(bare, ',') > 0 THEN trim(substr(bare, strpos(bare, ',') + 1)) END AS s_lon
  FROM parsed_lines),
checked_lines AS (
  SELECT *,
    CASE WHEN regexp_full_match(s_lat, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
          AND regexp_full_match(s_lon, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN 1 ELSE 0 END AS point_ok
  FROM split_lines),
facts AS (
  SELECT report_id, p_date AS occurred_on, area_id, crime_code AS offense_id,
         coalesce(weapon_used_code, 100) AS weapon_id, address,
         CASE WHEN time_occurred IS NULL OR time_occurred < 0 OR time_occurred > 2359 THEN NULL
              WHEN time_occurred < 600 THEN 'before dawn'
              WHEN time_occurred < 730 THEN 'early morning'
              WHEN time_occurred < 900 THEN 'morning rush'
              WHEN time_occurred < 1200 THEN 'late morning'
              WHEN time_occurred < 1630 THEN 'afternoon'
              WHEN time_occurred < 1900 THEN 'evening rush'
              ELSE 'night' END AS time_bucket,
         CAST(s_lat AS DOUBLE) AS lat, CAST(s_lon AS DOUBLE) AS lon
  FROM checked_lines WHERE p_date IS NOT NULL AND point_ok = 1)"""

DIMENSIONS_SQL = r"""
areas AS (
  SELECT n.area_id, n.area_name, b.lat_min, b.lat_max, b.lon_min, b.lon_max
  FROM (SELECT area_id, area_name FROM (
          SELECT area_id, area_name, row_number() OVER (PARTITION BY area_id ORDER BY report_id, area_name) AS rn
          FROM incident_reports WHERE area_id IS NOT NULL) WHERE rn = 1) n
  JOIN (SELECT area_id, min(lat) AS lat_min, max(lat) AS lat_max, min(lon) AS lon_min, max(lon) AS lon_max
        FROM facts WHERE area_id IS NOT NULL GROUP BY area_id) b USING (area_id)),
offenses AS (
  SELECT crime_code AS offense_id, crime_code_description AS description FROM (
    SELECT crime_code, crime_code_description, row_number() OVER (
      PARTITION BY crime_code ORDER BY report_id, crime_code_description IS NULL, crime_code_description) AS rn
    FROM incident_reports WHERE crime_code IS NOT NULL) WHERE rn = 1),
weapons AS (
  SELECT weapon_used_code AS weapon_id, weapon_description AS description FROM (
    SELECT weapon_used_code, weapon_description, row_number() OVER (
      PARTITION BY weapon_used_code ORDER BY report_id, weapon_description IS NULL, weapon_description) AS rn
    FROM incident_reports WHERE weapon_used_code IS NOT NULL AND weapon_used_code <> 100) WHERE rn = 1
  UNION ALL SELECT 100, 'None'),
conditions AS (
  SELECT CAST(local_time AS DATE) AS weather_date, local_time, condition FROM (
    SELECT timezone('America/Los_Angeles', timezone('UTC', try_strptime(left(dt_iso, 19), '%Y-%m-%d %H:%M:%S'))) AS local_time,
           weather[1].main AS condition
    FROM weather_observations)
  WHERE condition IS NOT NULL AND local_time IS NOT NULL),
daily_weather AS (
  SELECT weather_date, condition AS weather FROM (
    SELECT weather_date, condition, row_number() OVER (
      PARTITION BY weather_date ORDER BY count(*) DESC, min(local_time), condition) AS rn
    FROM conditions GROUP BY weather_date, condition) WHERE rn = 1)"""

WAREHOUSE_SQL = "WITH " + PREPARED_FACTS_SQL.strip() + ",\n" + DIMENSIONS_SQL.strip()

PREPARE_INCIDENTS_SQL = "WITH " + PREPARED_FACTS_SQL.strip() + r"""
SELECT row_number() OVER (ORDER BY occurred_on, report_id, area_id NULLS FIRST, offense_id NULLS FIRST,
                                   weapon_id NULLS FIRST, address NULLS FIRST, time_bucket NULLS FIRST,
                                   lat NULLS FIRST, lon NULLS FIRST) AS incident_id,
       occurred_on, area_id, offense_id, weapon_id, address, time_bucket, lat, lon
FROM facts"""

QUARANTINE_INCIDENT_REPORTS_SQL = "WITH " + PREPARED_FACTS_SQL.strip() + r"""
SELECT report_id, date_occurred, location,
       CASE WHEN p_date IS NULL THEN 'bad_date' ELSE 'bad_location' END AS reason
FROM checked_lines WHERE p_date IS NULL OR point_ok = 0"""

BUILD_AREAS_SQL = WAREHOUSE_SQL + "\nSELECT * FROM areas"
BUILD_OFFENSES_SQL = WAREHOUSE_SQL + "\nSELECT * FROM offenses"
BUILD_WEAPONS_SQL = WAREHOUSE_SQL + "\nSELECT * FROM weapons"
BUILD_DAILY_WEATHER_SQL = WAREHOUSE_SQL + "\nSELECT * FROM daily_weather"

BUILD_DAILY_WEATHER_LEGACY_SQL = WAREHOUSE_SQL + r""",
ordered AS (SELECT *, row_number() OVER (PARTITION BY weather_date ORDER BY local_time, condition) AS pos,
                      count(*) OVER (PARTITION BY weather_date) AS day_rows
            FROM conditions),
votes AS (SELECT weather_date, condition, count(*) AS n, min(pos) AS first_pos
          FROM ordered WHERE pos < day_rows GROUP BY weather_date, condition),
winners AS (SELECT weather_date, condition AS weather FROM (
              SELECT *, row_number() OVER (PARTITION BY weather_date ORDER BY n DESC, first_pos) AS rn FROM votes)
            WHERE rn = 1)
SELECT * FROM winners
UNION ALL
SELECT weather_date, left(condition, length(condition) - 1) FROM ordered WHERE day_rows = 1"""

DAILY_CONDITION_SEQUENCE_SQL = WAREHOUSE_SQL + r"""
SELECT weather_date, string_agg(condition, ', ' ORDER BY local_time, condition) AS conditions,
       CAST(count(*) AS BIGINT) AS observations
FROM conditions GROUP BY weather_date"""

LOCALIZE_WEATHER_OBSERVATIONS_SQL = r"""
SELECT dt_iso, local_time, CAST(local_time AS DATE) AS local_date, strftime(local_time, '%H%M') AS local_hhmm,
       weather[1].main AS condition
FROM (SELECT *, timezone('America/Los_Angeles', timezone('UTC', try_strptime(left(dt_iso, 19), '%Y-%m-%d %H:%M:%S')))
                AS local_time FROM weather_observations)"""

INCIDENTS_SQL = WAREHOUSE_SQL + r""",
incidents AS (
  SELECT row_number() OVER (ORDER BY occurred_on, report_id, area_id NULLS FIRST, offense_id NULLS FIRST,
                                     weapon_id NULLS FIRST, address NULLS FIRST, time_bucket NULLS FIRST,
                                     lat NULLS FIRST, lon NULLS FIRST) AS incident_id,
         occurred_on, area_id, offense_id, weapon_id, address, time_bucket, lat, lon
  FROM facts)"""
