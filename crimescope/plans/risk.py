"""Risk: how dangerous areas are by time and weather, sudden rises, and how well forecasts hold.

Every answer first reduces the report lines, in one pass, to counts whose number is bounded by the
calendar and the code lists; all that follows works on those counts.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crimescope.functions import parse_date, parse_point, to_local_time
from crimescope.functions.buckets import BUCKETS, is_clock_time
from crimescope.functions.weather import primary_condition
from crimescope.operators.joins import join_as_of
from crimescope.operators.ordering import top_k, top_k_per_group
from crimescope.plans.prepare import INCIDENTS_SQL, WAREHOUSE_SQL, kept_line
from crimescope.session import checkpoint_root

# Length in hours of each time-of-day label, in clock order.
BUCKET_HOURS = [6.0, 1.5, 1.5, 3.0, 4.5, 2.5, 5.0]

# A day is a spike when it exceeds the mean of this many days before it by this many deviations.
SPIKE_DAYS, SPIKE_DEVIATIONS = 28, 3


def area_time_risk(facts: DataFrame, areas: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Incidents per hour of every area, time bucket and weather label, also where there are none.

    ``relative_risk`` compares a row's rate with the rate over all rows.
    """
    checkpoint_root(facts.sparkSession)
    counts = facts.groupBy("occurred_on", "area_id", "time_bucket").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    first, last = counts.agg(F.min("occurred_on"), F.max("occurred_on")).first()
    days = daily_weather.filter(F.col("weather_date").between(F.lit(first), F.lit(last)))
    # One row per weather label, so the list is as short as the provider's list of conditions.
    labels = days.groupBy("weather").agg(F.count(F.lit(1)).alias("days")).collect()
    if not labels:
        labels = [(None, 0)]
    buckets = F.array(*[F.struct(F.lit(name).alias("time_bucket"), F.lit(hours).alias("length"))
                        for name, hours in zip(BUCKETS, BUCKET_HOURS)])
    weathers = F.array(*[F.struct(F.lit(label).alias("weather"), F.lit(n).alias("days")) for label, n in labels])
    grid = (areas.select("area_id", "area_name", F.explode(buckets).alias("b"))
            .select("area_id", "area_name", "b.*", F.explode(weathers).alias("w"))
            .select("area_id", "area_name", "time_bucket", "w.weather",
                    (F.col("w.days") * F.col("length")).alias("hours"))
            .filter(F.col("weather").isNotNull()))
    seen = (counts.join(days, F.col("occurred_on") == F.col("weather_date"))
            .groupBy("area_id", "time_bucket", "weather").agg(F.sum("n").alias("incidents")))
    rows = grid.join(seen, ["area_id", "time_bucket", "weather"], "left").withColumn(
        "incidents", F.coalesce("incidents", F.lit(0)))
    everything = Window.partitionBy()
    overall = F.sum("incidents").over(everything) / F.sum("hours").over(everything)
    return rows.withColumns({"per_hour": F.col("incidents") / F.col("hours"), "_overall": overall}).select(
        "area_id", "area_name", "time_bucket", "weather", "incidents", "hours", "per_hour",
        F.try_divide("per_hour", "_overall").alias("relative_risk"))


def backtest_top_offenses(facts: DataFrame, daily_weather: DataFrame,
                          split: datetime.date = datetime.date(2020, 1, 1), k: int = 5) -> DataFrame:
    """How many incidents from ``split`` on had an offense that the days before it foretold.

    The forecast for an area, time bucket and weather is the ``k`` most frequent offenses there; it is
    compared with the ``k`` most frequent offenses of the whole city.
    """
    checkpoint_root(facts.sparkSession)
    place = ["area_id", "time_bucket", "weather"]
    counts = (facts.dropna(subset=["area_id", "time_bucket", "offense_id"])
              .join(daily_weather, F.col("occurred_on") == F.col("weather_date"))
              .groupBy((F.col("occurred_on") < F.lit(split)).alias("past"), *place, "offense_id")
              .agg(F.count(F.lit(1)).alias("n")).checkpoint())
    past, later = counts.filter("past"), counts.filter("NOT past")
    local = top_k_per_group(past, place, "n", "offense_id", k).select(*place, "offense_id", F.lit(True).alias("hit"))
    city = top_k(past.groupBy("offense_id").agg(F.sum("n").alias("n")), "n", "offense_id", k).select(
        "offense_id", F.lit(True).alias("city_hit"))
    judged = later.join(local, [*place, "offense_id"], "left").join(F.broadcast(city), "offense_id", "left")
    totals = judged.groupBy("area_id").agg(
        F.sum("n").alias("incidents"),
        F.coalesce(F.sum(F.when(F.col("hit"), F.col("n"))), F.lit(0)).alias("hits"),
        F.coalesce(F.sum(F.when(F.col("city_hit"), F.col("n"))), F.lit(0)).alias("citywide_hits"))
    return totals.select("*", (F.col("hits") / F.col("incidents")).alias("hit_rate"),
                         (F.col("citywide_hits") / F.col("incidents")).alias("citywide_hit_rate"))


def area_incident_spikes(daily_counts: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Days on which an area had far more incidents than on the four weeks before.

    With n days, sum S and sum of squares Q, ``count > S/n + k * deviation`` is the same as
    ``n*count - S > 0`` and ``(n*count - S)^2 > k^2 * (n*Q - S^2)``, which whole numbers decide exactly.
    """
    whole = F.col("incidents").cast("decimal(15,0)")
    area = Window.partitionBy("area_id")
    before = area.orderBy("_day").rangeBetween(-SPIKE_DAYS, -1)
    days = daily_counts.filter(F.col("area_id").isNotNull()).withColumn("_day", F.unix_date("occurred_on")).withColumns({
        "_first": F.min("_day").over(area),
        "_sum": F.coalesce(F.sum(whole).over(before), F.lit(0)).cast("decimal(17,0)"),
        "_squares": F.coalesce(F.sum(whole * whole).over(before), F.lit(0)).cast("decimal(33,0)")})
    above = (whole * SPIKE_DAYS - F.col("_sum")).cast("decimal(18,0)")
    spread = F.col("_squares") * SPIKE_DAYS - F.col("_sum") * F.col("_sum")
    spikes = days.filter((F.col("_day") - F.col("_first") >= SPIKE_DAYS) & (above > 0)
                         & (above * above > spread * SPIKE_DEVIATIONS ** 2))
    return spikes.join(daily_weather, F.col("occurred_on") == F.col("weather_date"), "left").select(
        "area_id", "occurred_on", "incidents", (F.col("_sum").cast("double") / SPIKE_DAYS).alias("usual"), "weather")


def observed_hours(raw: DataFrame, observations: DataFrame) -> DataFrame:
    """Every hour with observations between the first and the last incident: its weather and its incidents.

    An hour's condition is its most frequent one and its temperature (temp_band, in steps of five degrees
    Celsius) the highest; the hour that comes twice when the clocks go back is one hour.
    """
    checkpoint_root(raw.sparkSession)
    hour = F.when(is_clock_time("time_occurred"), F.floor(F.col("time_occurred") / 100).cast("int"))
    counts = (raw.select(parse_date("date_occurred").alias("occurred_on"), parse_point("location")["lat"].alias("lat"),
                         hour.alias("hour")).filter(kept_line())
              .groupBy("occurred_on", "hour").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    first, last = counts.agg(F.min("occurred_on"), F.max("occurred_on")).first()
    local = to_local_time("dt_iso")
    per_label = (observations.select(F.to_date(local).alias("occurred_on"), F.hour(local).alias("hour"),
                                     primary_condition("weather").alias("condition"), F.nanvl("temp", F.lit(None)).alias("temp"))
                 .filter(F.col("occurred_on").between(F.lit(first), F.lit(last)))
                 .groupBy("occurred_on", "hour", "condition").agg(F.count(F.lit(1)).alias("rows"), F.max("temp").alias("temp")))
    main = F.min(F.when(F.col("condition").isNotNull(), F.struct(-F.col("rows"), F.col("condition"))))
    celsius = F.max("temp").try_cast("decimal(20,10)") - F.lit("273.15").cast("decimal(5,2)")
    hours = per_label.groupBy("occurred_on", "hour").agg(
        main["condition"].alias("condition"), (F.floor(celsius / 5) * 5).cast("int").alias("temp_band"))
    return hours.join(counts, ["occurred_on", "hour"], "left").withColumn("n", F.coalesce("n", F.lit(0)))


def incident_rate_by_hourly_weather(raw: DataFrame, observations: DataFrame) -> DataFrame:
    """Incidents per hour for each condition and temperature of the hour they happened in, quiet hours included."""
    return (observed_hours(raw, observations).groupBy("condition", "temp_band")
            .agg(F.count(F.lit(1)).alias("hours"), F.sum("n").alias("incidents"))
            .withColumn("per_hour", F.col("incidents") / F.col("hours")))


def weather_as_of_incidents(raw: DataFrame, observations: DataFrame) -> DataFrame:
    """Every incident with the condition last observed before it, however long before.

    Of observations at one local time the later one in UTC counts, then the first condition in binary
    order.  Incidents without a readable clock time have no condition.
    """
    checkpoint_root(raw.sparkSession)
    clock = F.col("time_occurred")
    minutes = F.make_dt_interval(hours=F.floor(clock / 100).cast("int"), mins=(clock % 100).cast("int"))
    lines = (raw.select("report_id", "area_id", F.col("crime_code").alias("offense_id"), "time_occurred",
                        parse_date("date_occurred").alias("occurred_on"), parse_point("location")["lat"].alias("lat"))
             .filter(kept_line())
             .withColumn("occurred_at", F.when(is_clock_time("time_occurred"), F.col("occurred_on").cast("timestamp_ntz") + minutes)))
    age = F.lit("2100-01-01").cast("timestamp_ntz") - F.left("dt_iso", F.lit(19)).try_cast("timestamp_ntz")
    latest = F.min(F.struct(age.alias("_age"), "condition"))
    observed = (observations.select("dt_iso", to_local_time("dt_iso").alias("observed_at"), primary_condition("weather").alias("condition"))
                .filter("observed_at IS NOT NULL AND condition IS NOT NULL")
                .groupBy("observed_at").agg(latest["condition"].alias("condition")).checkpoint())
    # One row for each minute in which anything happened, however many incidents there were.
    labels = join_as_of(lines, observed, "occurred_at", "observed_at")
    return lines.join(labels, "occurred_at", "left").select(
        "report_id", "area_id", "offense_id", "occurred_at", "observed_at", "condition")


# Reference SQL (DuckDB dialect) for the risk jobs.
AREA_TIME_RISK_SQL = WAREHOUSE_SQL + """,
days AS (SELECT weather, count(*) AS days FROM daily_weather
         WHERE weather_date BETWEEN (SELECT min(occurred_on) FROM facts) AND (SELECT max(occurred_on) FROM facts)
         GROUP BY weather),
lengths AS (SELECT * FROM (VALUES ('before dawn', 6.0), ('early morning', 1.5), ('morning rush', 1.5),
            ('late morning', 3.0), ('afternoon', 4.5), ('evening rush', 2.5), ('night', 5.0)) AS t(time_bucket, length)),
seen AS (SELECT area_id, time_bucket, weather, count(*) AS n FROM facts JOIN daily_weather ON occurred_on = weather_date
         GROUP BY ALL),
rated AS (SELECT a.area_id, a.area_name, l.time_bucket, d.weather, CAST(coalesce(s.n, 0) AS BIGINT) AS incidents,
                 CAST(d.days * l.length AS DOUBLE) AS hours
          FROM areas a CROSS JOIN lengths l CROSS JOIN days d
          LEFT JOIN seen s ON s.area_id = a.area_id AND s.time_bucket = l.time_bucket AND s.weather = d.weather)
SELECT *, incidents / hours AS per_hour,
       (incidents / hours) / nullif((SELECT sum(incidents) / sum(hours) FROM rated), 0) AS relative_risk
FROM rated"""

BACKTEST_TOP_OFFENSES_SQL = WAREHOUSE_SQL + """,
usable AS (SELECT area_id, time_bucket, weather, offense_id, occurred_on < DATE '2020-01-01' AS past
           FROM facts JOIN daily_weather ON occurred_on = weather_date
           WHERE area_id IS NOT NULL AND time_bucket IS NOT NULL AND offense_id IS NOT NULL),
forecast AS (SELECT area_id, time_bucket, weather, offense_id FROM usable WHERE past
             GROUP BY area_id, time_bucket, weather, offense_id
             QUALIFY row_number() OVER (PARTITION BY area_id, time_bucket, weather ORDER BY count(*) DESC, offense_id) <= 5),
city AS (SELECT offense_id FROM usable WHERE past GROUP BY offense_id ORDER BY count(*) DESC, offense_id LIMIT 5),
judged AS (SELECT u.area_id, f.offense_id IS NOT NULL AS hit, u.offense_id IN (SELECT offense_id FROM city) AS city_hit
           FROM usable u LEFT JOIN forecast f USING (area_id, time_bucket, weather, offense_id) WHERE NOT past)
SELECT area_id, count(*) AS incidents, count(*) FILTER (WHERE hit) AS hits, count(*) FILTER (WHERE city_hit) AS citywide_hits,
       count(*) FILTER (WHERE hit) / count(*) AS hit_rate, count(*) FILTER (WHERE city_hit) / count(*) AS citywide_hit_rate
FROM judged GROUP BY area_id"""

AREA_INCIDENT_SPIKES_SQL = WAREHOUSE_SQL + """,
counted AS (SELECT area_id, occurred_on, count(*) AS n FROM facts WHERE area_id IS NOT NULL GROUP BY ALL),
compared AS (SELECT c.area_id, c.occurred_on, c.n, CAST(coalesce(sum(b.n), 0) AS HUGEINT) AS s,
                    CAST(coalesce(sum(b.n * b.n), 0) AS HUGEINT) AS q
             FROM counted c LEFT JOIN counted b
               ON b.area_id = c.area_id AND b.occurred_on < c.occurred_on AND b.occurred_on >= c.occurred_on - 28
             WHERE c.occurred_on - 28 >= (SELECT min(occurred_on) FROM counted f WHERE f.area_id = c.area_id)
             GROUP BY ALL)
SELECT area_id, occurred_on, n AS incidents, s / 28 AS usual, weather
FROM compared LEFT JOIN daily_weather ON occurred_on = weather_date
WHERE 28 * n > s AND (28 * n - s) * (28 * n - s) > 9 * (28 * q - s * s)"""

INCIDENT_RATE_BY_HOURLY_WEATHER_SQL = INCIDENTS_SQL + """,
observed AS (SELECT CAST(local_time AS DATE) AS day, hour(local_time) AS hour, condition, temp FROM (
    SELECT timezone('America/Los_Angeles', timezone('UTC', try_strptime(left(dt_iso, 19), '%Y-%m-%d %H:%M:%S'))) AS local_time,
           weather[1].main AS condition, CASE WHEN NOT isnan(temp) THEN temp END AS temp FROM weather_observations)
  WHERE CAST(local_time AS DATE) BETWEEN (SELECT min(occurred_on) FROM facts) AND (SELECT max(occurred_on) FROM facts)),
labelled AS (SELECT day, hour, condition FROM observed WHERE condition IS NOT NULL GROUP BY day, hour, condition
             QUALIFY row_number() OVER (PARTITION BY day, hour ORDER BY count(*) DESC, condition) = 1),
hours AS (SELECT day, hour, CAST(floor((CAST(CAST(max(temp) AS VARCHAR) AS DECIMAL(20, 10)) - 273.15) / 5) * 5 AS INTEGER) AS temp_band
          FROM observed GROUP BY day, hour),
happened AS (SELECT p_date AS day, time_occurred // 100 AS hour, count(*) AS n FROM checked_lines
             WHERE p_date IS NOT NULL AND point_ok = 1 AND time_occurred BETWEEN 0 AND 2359 AND time_occurred % 100 < 60
             GROUP BY ALL)
SELECT condition, temp_band, count(*) AS hours, CAST(coalesce(sum(n), 0) AS BIGINT) AS incidents,
       coalesce(sum(n), 0) / count(*) AS per_hour
FROM hours LEFT JOIN labelled USING (day, hour) LEFT JOIN happened USING (day, hour)
GROUP BY condition, temp_band"""


WEATHER_AS_OF_INCIDENTS_SQL = INCIDENTS_SQL + """,
observed AS (SELECT local_time AS observed_at, condition FROM (
    SELECT left(dt_iso, 19) AS utc, weather[1].main AS condition,
           timezone('America/Los_Angeles', timezone('UTC', try_strptime(left(dt_iso, 19), '%Y-%m-%d %H:%M:%S'))) AS local_time
    FROM weather_observations)
  WHERE local_time IS NOT NULL AND condition IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY local_time ORDER BY utc DESC, condition) = 1),
happened AS (SELECT report_id, area_id, crime_code AS offense_id,
    CASE WHEN time_occurred BETWEEN 0 AND 2359 AND time_occurred % 100 < 60
         THEN CAST(p_date AS TIMESTAMP) + to_minutes(time_occurred // 100 * 60 + time_occurred % 100) END AS occurred_at
  FROM checked_lines WHERE p_date IS NOT NULL AND point_ok = 1)
SELECT report_id, area_id, offense_id, occurred_at, observed_at, condition
FROM happened ASOF LEFT JOIN observed ON occurred_at >= observed_at"""
