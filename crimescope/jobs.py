"""Runnable jobs: each takes a session and the folder holding the raw tables, and returns its
result as a DataFrame.

Jobs that store tables, exports or published results write them under the session's output
root (see ``crimescope.session``) and return what they stored, read back from storage.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimescope.plans import approx, explorer, load, methods, models, nearby, prepare, quality, refresh, risk, scan, search
from crimescope.plans import cube as cube_plans
from crimescope.plans import requests as request_plans
from crimescope.plans.warehouse import DATABASE, Warehouse, open_warehouse, warehouse_from_raw
from crimescope.schemas import DAILY_WEATHER, WAREHOUSE_TABLES
from crimescope.session import checkpoint_root, output_root, run_folder
from crimescope.sources.files import csv_sink, keyed_json_scan, keyed_json_sink
from crimescope.sources.progress import path_exists, resume_folder
from crimescope.sources.publish import publish_results
from crimescope.sources.raw import raw_path, read_raw
from crimescope.streaming import jobs as streams

# Parameters of the standard home and search requests.
HOME_LAT, HOME_LON = 34.05, -118.27
HOME_BUCKET, HOME_WEATHER = "night", "Clear"
SEARCH_AREA = "Union Square"
EXPLORE_COLUMN, EXPLORE_KEYWORD = "address", "oak"
KEYED_WEATHER = "Clouds"


def _path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), "crimescope", *parts])


def _source_key(data_dir: str) -> str:
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def _store(spark: SparkSession, df: DataFrame, *parts: str) -> DataFrame:
    """Writes a table (replacing it) and returns it as stored."""
    path = _path(spark, "tables", *parts)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _export_csv(spark: SparkSession, df: DataFrame, name: str) -> None:
    csv_sink(df, _path(spark, "exports", name))


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "incident_reports")


def _weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "weather_observations")


def _cube(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The incident cube, read from the warehouse's checkpointed summary."""
    return cube_plans.incident_cube(wh)


# --- preparation -------------------------------------------------------------------------------

def prepare_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed incident facts with gap-free ids; stored as a table and exported as headed CSV."""
    incidents = _store(spark, prepare.prepare_incidents(_raw(spark, data_dir)), "incidents")
    _export_csv(spark, incidents, "incidents")
    return incidents


def quarantine_incident_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines that preparation rejects, with the reason, stored as the quarantine table."""
    return _store(spark, prepare.quarantine_incident_reports(_raw(spark, data_dir)), "quarantine")


def build_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area dimension: names from raw lines, boxes from kept points; stored and exported as CSV."""
    raw = _raw(spark, data_dir)
    areas = _store(spark, prepare.build_areas(raw, prepare.incident_facts(raw)), "areas")
    _export_csv(spark, areas, "areas")
    return areas


def build_offenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offense dimension from raw lines, stored."""
    return _store(spark, prepare.build_offenses(_raw(spark, data_dir)), "offenses")


def build_weapons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weapon dimension from raw lines plus the no-weapon member, stored."""
    return _store(spark, prepare.build_weapons(_raw(spark, data_dir)), "weapons")


def build_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dominant weather label per local day; stored and exported as CSV."""
    daily = _store(spark, prepare.build_daily_weather(_weather(spark, data_dir)), "daily_weather")
    _export_csv(spark, daily, "daily_weather")
    return daily


def build_daily_weather_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather labels by the legacy rules, for comparison with earlier published results."""
    return prepare.build_daily_weather(_weather(spark, data_dir), legacy=True)


def daily_condition_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each local day's conditions in time order as one text."""
    return prepare.daily_condition_sequence(_weather(spark, data_dir))


def localize_weather_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local Pacific date, time and HHMM of every observation, with its primary condition."""
    return prepare.localize_weather_observations(_weather(spark, data_dir))


# --- warehouse and quality ---------------------------------------------------------------------

def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, foreign-key, not-null and length violations of the five built tables; stored."""
    wh = warehouse_from_raw(spark, data_dir)
    return _store(spark, quality.check_constraints(wh.stored_tables()), "constraint_report")


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full rebuild: prepare, validate, then recreate the database and store the five tables."""
    return load.build_warehouse(spark, warehouse_from_raw(spark, data_dir), _path(spark, "warehouse"))


def list_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the five warehouse tables as they are stored; builds the warehouse if there is none yet."""
    root = _path(spark, "warehouse")
    if not all(path_exists(spark, f"{root}/{DATABASE}/{table}/_SUCCESS") for table in WAREHOUSE_TABLES):
        build_warehouse(spark, data_dir)
    return explorer.list_columns_frame(spark, open_warehouse(spark, f"{root}/{DATABASE}").tables())


def dimension_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area, offense and weapon codes that raw lines label in more than one way."""
    return quality.dimension_label_conflicts(_raw(spark, data_dir))


def merge_report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upserts the raw lines into the current-reports table, keeping each report's latest line."""
    path = _path(spark, "tables", "current_reports", _source_key(data_dir))
    # Each merge that changes something writes a new version; readers and a stopped run keep the last.
    version = 0
    while path_exists(spark, f"{path}/{version + 1}/_SUCCESS"):
        version += 1
    current = spark.read.parquet(f"{path}/{version}") if version else None
    checkpoint_root(spark)
    changed = quality.merge_report_revisions(current, _raw(spark, data_dir)).checkpoint()
    if current is not None:
        if changed.isEmpty():
            return current
        changed = current.join(changed.select("report_id"), "report_id", "left_anti").unionByName(changed)
    changed.write.mode("overwrite").parquet(f"{path}/{version + 1}")
    return spark.read.parquet(f"{path}/{version + 1}")


def report_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status codes of every report in revision order."""
    return quality.report_status_history(_raw(spark, data_dir))


def incidents_without_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident dates without a daily weather label, with their incident counts."""
    wh = warehouse_from_raw(spark, data_dir)
    return cube_plans.incidents_without_weather(wh.daily_counts, wh.daily_weather)


def area_box_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of areas whose boxes overlap directly or through a chain."""
    return quality.area_box_overlap_groups(warehouse_from_raw(spark, data_dir).areas)


def location_text_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every number in each raw line's location text."""
    return quality.location_text_numbers(_raw(spark, data_dir))


def rounded_incident_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident coordinates rounded to four decimals; stored for publication."""
    incidents = prepare.prepare_incidents(_raw(spark, data_dir))
    return _store(spark, quality.rounded_incident_points(incidents), "rounded_incident_points")


# --- home and search answers -------------------------------------------------------------------

def top_offenses_near(spark: SparkSession, data_dir: str, lat: float = HOME_LAT, lon: float = HOME_LON,
                      bucket: str = HOME_BUCKET, weather: str = HOME_WEATHER, k: int = 5,
                      max_areas: int = 5) -> DataFrame:
    """Home page: the most common offenses in up to five areas holding the point, published as crime_type."""
    wh = warehouse_from_raw(spark, data_dir)
    answer = search.top_offenses_near(wh, lat, lon, bucket, weather, k, max_areas)
    root = _path(spark, "published")
    publish_results({"crime_type": answer}, root)
    return spark.read.schema(answer.schema).json(f"{root}/crime_type")


def top_offenses_near_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home page with the legacy area test that ignores each box's east edge."""
    wh = warehouse_from_raw(spark, data_dir)
    return search.top_offenses_near(wh, HOME_LAT, HOME_LON, HOME_BUCKET, HOME_WEATHER, 5, 5, legacy=True)


def top_offenses_all_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home page over every area holding the point, without the five-area cap."""
    wh = warehouse_from_raw(spark, data_dir)
    return search.top_offenses_near(wh, HOME_LAT, HOME_LON, HOME_BUCKET, HOME_WEATHER, 5, None)


def share_by_area(spark: SparkSession, data_dir: str, bucket: str = HOME_BUCKET,
                  weather: str = HOME_WEATHER) -> DataFrame:
    """Search, first result: each area's share of a bucket's incidents on days of a weather."""
    return search.share_by_area(warehouse_from_raw(spark, data_dir), bucket, weather)


def share_by_bucket(spark: SparkSession, data_dir: str, area_name: str = SEARCH_AREA,
                    weather: str = HOME_WEATHER) -> DataFrame:
    """Search, second result: each bucket's share of one area's incidents on days of a weather."""
    return search.share_by_bucket(warehouse_from_raw(spark, data_dir), area_name, weather)


def area_bucket_share(spark: SparkSession, data_dir: str, area_name: str = SEARCH_AREA,
                      bucket: str = HOME_BUCKET, weather: str = HOME_WEATHER) -> DataFrame:
    """Search, third result: the share of one area's incidents that fall in one bucket."""
    return search.area_bucket_share(warehouse_from_raw(spark, data_dir), area_name, bucket, weather)


def publish_search_results(spark: SparkSession, data_dir: str, weather: str = HOME_WEATHER,
                           area_name: str = SEARCH_AREA, bucket: str = HOME_BUCKET) -> DataFrame:
    """Whole search job: the three results, each published under its fixed name."""
    results = search.search_results(warehouse_from_raw(spark, data_dir), weather, area_name, bucket)
    root = _path(spark, "published")
    publish_results(results, root)
    schema = "result_name string, label string, share double"
    out = None
    for name in results:
        part = spark.read.schema(schema).json(f"{root}/{name}")
        out = part if out is None else out.unionByName(part)
    return out


def answer_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three search results of every logged search request."""
    wh = warehouse_from_raw(spark, data_dir)
    cube = _cube(spark, wh)
    areas = wh.areas
    return search.answer_search_requests(read_raw(spark, data_dir, "search_requests"),
                                         cube_plans.share_by_area_all_conditions(cube, areas),
                                         cube_plans.share_by_bucket_all_areas(cube, areas))


# --- cube and precomputed answers --------------------------------------------------------------

def incident_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by weather, area, bucket and offense, stored for later answers."""
    return _store(spark, cube_plans.incident_cube(warehouse_from_raw(spark, data_dir)), "incident_cube")


def top_offenses_by_area_bucket_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-five offense answer for every area, bucket and weather."""
    wh = warehouse_from_raw(spark, data_dir)
    return cube_plans.top_offenses_by_area_bucket_weather(_cube(spark, wh), wh.areas, wh.offenses)


def share_by_area_all_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The area-share result for every bucket and weather."""
    wh = warehouse_from_raw(spark, data_dir)
    return cube_plans.share_by_area_all_conditions(_cube(spark, wh), wh.areas)


def share_by_bucket_all_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bucket-share result for every area name and weather."""
    wh = warehouse_from_raw(spark, data_dir)
    return cube_plans.share_by_bucket_all_areas(_cube(spark, wh), wh.areas)


def incidents_per_weather_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per day for each daily weather label."""
    wh = warehouse_from_raw(spark, data_dir)
    return cube_plans.incidents_per_weather_day(_cube(spark, wh), wh.daily_weather)


def offense_share_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each offense's share of incidents per daily weather label."""
    wh = warehouse_from_raw(spark, data_dir)
    return cube_plans.offense_share_by_weather(_cube(spark, wh), wh.offenses)


def offense_weather_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each offense's share under each weather label against its share on all labelled days."""
    return cube_plans.offense_weather_lift(_cube(spark, warehouse_from_raw(spark, data_dir)))


def bucket_share_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citywide time-of-day profile per daily weather label."""
    return cube_plans.bucket_share_by_weather(_cube(spark, warehouse_from_raw(spark, data_dir)))


def daily_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily incident counts per area with the day's weather label."""
    wh = warehouse_from_raw(spark, data_dir)
    return cube_plans.daily_area_counts(wh.daily_counts, wh.daily_weather)


# --- explorer ----------------------------------------------------------------------------------

def _explore_incidents(spark: SparkSession, data_dir: str, *request, **options) -> DataFrame:
    raw = _raw(spark, data_dir)
    return explorer.explore(warehouse_from_raw(spark, data_dir).tables(), "incidents", *request, **options,
                            facts=prepare.incident_facts(raw, keep_report_id=True))


def explore_incidents_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explorer search form: incidents whose address contains 'oak', first fifty by id."""
    return _explore_incidents(spark, data_dir, EXPLORE_COLUMN, EXPLORE_KEYWORD, [("incident_id", True)])


def explore_grouped_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explorer group form: a representative incident and a count per offense."""
    return _explore_incidents(spark, data_dir, group="offense_id", order=[("cnt", False), ("offense_id", True)])


def explore_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explorer on a table chosen at run time: incidents on streets ('st'), grouped by area."""
    return _explore_incidents(spark, data_dir, "address", " st", group="area_id",
                              order=[("cnt", False), ("area_id", True)])


# --- requests ----------------------------------------------------------------------------------

def _location_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "location_requests")


def current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condition label, Celsius text and icon of every logged request."""
    return request_plans.current_conditions(_location_requests(spark, data_dir))


def classify_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time bucket and weather category of every logged request."""
    return request_plans.classify_requests(_location_requests(spark, data_dir))


def payload_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per condition in each request's weather reply."""
    return request_plans.payload_conditions(_location_requests(spark, data_dir))


def locate_requests_in_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every area box holding each request's point, ranked, with the home-page five marked."""
    wh = warehouse_from_raw(spark, data_dir)
    return request_plans.locate_requests_in_areas(_location_requests(spark, data_dir), wh.areas)


def _answer_requests(spark: SparkSession, data_dir: str, legacy: bool) -> DataFrame:
    wh = warehouse_from_raw(spark, data_dir)
    return request_plans.top_offenses_for_requests(
        _location_requests(spark, data_dir), wh.areas, _cube(spark, wh), wh.offenses, legacy=legacy)


def top_offenses_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The home-page answer of every logged request, published keyed by request id."""
    answers = _answer_requests(spark, data_dir, legacy=False)
    # Sorted files let a lookup of one request read little.
    by_request = answers.repartitionByRange("request_id").sortWithinPartitions("request_id")
    return _store(spark, by_request, "request_answers")


def top_offenses_for_requests_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged requests replayed with the legacy bucket and area rules."""
    return _answer_requests(spark, data_dir, legacy=True)


# --- files and databases -----------------------------------------------------------------------

def weather_days_from_keyed_json(spark: SparkSession, data_dir: str, weather: str = KEYED_WEATHER) -> DataFrame:
    """Writes daily weather as keyed JSON documents, then reads back the days of one label."""
    daily = prepare.build_daily_weather(_weather(spark, data_dir))
    records = daily.select(F.concat(F.lit("day-"), F.date_format("weather_date", "yyyyMMdd")).alias("key"),
                           F.date_format("weather_date", "yyyy-MM-dd").alias("Date"), "weather")
    path = _path(spark, "exports", "daily_weather_keyed")
    keyed_json_sink(records, path, "key", shards=1)  # one record a day
    schema = "Date string, weather string"
    days = keyed_json_scan(spark, path, spark.createDataFrame([], schema).schema, {"weather": weather})
    return days.select(F.to_date("Date").alias("weather_date"), "weather").select(
        *[F.col(f.name).cast(f.dataType) for f in DAILY_WEATHER.fields])


def load_incidents_in_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends incidents to a target table in fixed id ranges; a run after a stop loads what is missing.

    A changed export has other ids, so it gets a target of its own.
    """
    folder = resume_folder(spark, _path(spark, "range-load", _source_key(data_dir)),
                           raw_path(data_dir, "incident_reports"), growing=False)
    return load.load_incidents_in_ranges(
        spark, lambda: prepare.prepare_incidents(_raw(spark, data_dir)), f"{folder}/incidents")


def incidents_near_from_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip through an embedded database that only this process uses."""
    wh = warehouse_from_raw(spark, data_dir)
    folder = run_folder(spark, "database")
    if folder.startswith("file:"):
        folder = folder[len("file:"):]
    url = f"jdbc:derby:{folder}/db;create=true"
    return load.incidents_near_from_database(spark, wh.incidents, wh.areas, url, HOME_LAT, HOME_LON, HOME_BUCKET)


# --- approximate summaries and models ----------------------------------------------------------

def approx_distinct_addresses_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct addresses per area."""
    return approx.approx_distinct_addresses_by_area(prepare.incident_facts(_raw(spark, data_dir)))


def approx_time_quantiles_by_offense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th-percentile time of day per offense."""
    return approx.approx_time_quantiles_by_offense(_raw(spark, data_dir))


def approx_top_offenses_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter offenses of each area."""
    return approx.approx_top_offenses_by_area(prepare.incident_facts(_raw(spark, data_dir)))


def weather_effect_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares effect of each weather label on daily incident counts, adjusting for weekday."""
    wh = warehouse_from_raw(spark, data_dir)
    return models.weather_effect_regression(spark, wh.daily_counts, wh.daily_weather)


def offense_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most likely offense per area, bucket and weather."""
    return models.offense_naive_bayes(_cube(spark, warehouse_from_raw(spark, data_dir)))


def incident_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense clusters of incident points finer than the area boxes."""
    return models.incident_hotspot_clusters(prepare.incident_facts(_raw(spark, data_dir)))


# --- risk --------------------------------------------------------------------------------------

def area_time_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per hour of every area, time bucket and weather, against the overall rate."""
    wh = warehouse_from_raw(spark, data_dir)
    return risk.area_time_risk(wh.facts, wh.areas, wh.daily_weather)


def backtest_top_offenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, how often the top offenses of 2019 foretold those of 2020, against a citywide list."""
    wh = warehouse_from_raw(spark, data_dir)
    return risk.backtest_top_offenses(wh.facts, wh.daily_weather)


def area_incident_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which an area had far more incidents than in its four weeks before."""
    wh = warehouse_from_raw(spark, data_dir)
    return risk.area_incident_spikes(wh.daily_counts, wh.daily_weather)


def incident_rate_by_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per hour by the weather and temperature of the hour in which they happened."""
    return risk.incident_rate_by_hourly_weather(_raw(spark, data_dir), _weather(spark, data_dir))


def weather_as_of_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incident with the weather last observed before it."""
    return risk.weather_as_of_incidents(_raw(spark, data_dir), _weather(spark, data_dir))


def incident_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How weather changes the hourly incident rate once hour of day, weekday and month are accounted for."""
    return models.incident_rate_model(risk.observed_hours(_raw(spark, data_dir), _weather(spark, data_dir)))


def nearest_incidents_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten reported incidents nearest to each request's point."""
    return nearby.nearest_incidents_for_requests(_location_requests(spark, data_dir), _raw(spark, data_dir))


def area_scan_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offense, the box with most incidents in the last four weeks beyond what earlier ones foretell."""
    return scan.area_scan_statistic(prepare.incident_facts(_raw(spark, data_dir)))


def incident_bursts_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses at which incidents followed one another within less than a week, and when."""
    return scan.incident_bursts_by_address(prepare.incident_facts(_raw(spark, data_dir)))


def method_code_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Method codes that incidents have together, how often, and how much more often than by chance."""
    return methods.method_code_sets(_raw(spark, data_dir))


def near_repeat_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offense, whether incidents follow one another nearby within a week more often than by chance."""
    return nearby.near_repeat_incidents(_raw(spark, data_dir))


# --- streaming ---------------------------------------------------------------------------------
#
# Each run reads the export files in ``data_dir`` that have come since the last one, until all have
# arrived, and returns the state of its output table.  Replaced files start a stream afresh.

# Raise this when a stream's aggregation changes, since Spark can't carry on from another one's state.
STREAM_VERSION = 2
WAREHOUSE_SOURCES = ("incident_reports", "weather_observations")


def _stream_run(spark: SparkSession, name: str, data_dir: str, *tables: str) -> tuple[str, str]:
    run = resume_folder(spark, _path(spark, "streams", f"{name}-{STREAM_VERSION}", _source_key(data_dir)),
                        [streams.source_pattern(data_dir, table) for table in tables])
    return f"{run}/out", f"{run}/checkpoint"


def stream_prepare_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident rows (without ids) from report lines as they arrive, rejects quarantined."""
    out, checkpoint = _stream_run(spark, "prepare-incidents", data_dir, "incident_reports")
    streams.stream_prepare_incidents(spark, data_dir, out, checkpoint).awaitTermination()
    return streams.streamed_incidents(spark, out)


def stream_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather labels kept current as hourly observations arrive."""
    out, checkpoint = _stream_run(spark, "daily-weather", data_dir, "weather_observations")
    streams.stream_daily_weather(spark, data_dir, out, checkpoint).awaitTermination()
    return streams.streamed_daily_weather(spark, out)


def stream_daily_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running incident counts per day and area."""
    out, checkpoint = _stream_run(spark, "daily-area-counts", data_dir, "incident_reports")
    streams.stream_daily_area_counts(spark, data_dir, out, checkpoint).awaitTermination()
    return streams.streamed_daily_area_counts(spark, out)


def stream_answer_location_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home-page answers to location requests as they arrive, once per request."""
    wh = warehouse_from_raw(spark, data_dir)
    out, checkpoint = _stream_run(spark, "location-answers", data_dir, "location_requests", *WAREHOUSE_SOURCES)
    streams.stream_answer_location_requests(spark, data_dir, out, checkpoint, wh.areas,
                                            _cube(spark, wh), wh.offenses).awaitTermination()
    return streams.streamed_answers(
        spark, out, "request_id bigint, offense_id int, description string, incidents bigint, share double")


def stream_answer_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three search results of search requests as they arrive."""
    wh = warehouse_from_raw(spark, data_dir)
    cube = _cube(spark, wh)
    areas = wh.areas
    out, checkpoint = _stream_run(spark, "search-answers", data_dir, "search_requests", *WAREHOUSE_SOURCES)
    streams.stream_answer_search_requests(
        spark, data_dir, out, checkpoint, cube_plans.share_by_area_all_conditions(cube, areas).checkpoint(),
        cube_plans.share_by_bucket_all_areas(cube, areas).checkpoint()).awaitTermination()
    return streams.streamed_answers(spark, out, "request_id bigint, result_name string, label string, share double")


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current conditions of each logged request as it arrives."""
    out, checkpoint = _stream_run(spark, "current-conditions", data_dir, "location_requests")
    streams.stream_current_conditions(spark, data_dir, out, checkpoint).awaitTermination()
    return streams.streamed_answers(
        spark, out, "request_id bigint, label string, celsius string, icon string, summary string")


def stream_requests_near_new_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location requests with the incidents newly reported close to their points, matched as both arrive."""
    out, checkpoint = _stream_run(spark, "requests-near-incidents", data_dir, "location_requests", "incident_reports")
    streams.stream_requests_near_new_incidents(spark, data_dir, out, checkpoint).awaitTermination()
    return streams.streamed_matches(spark, out)


# Reference SQL (DuckDB dialect) for the file round trips.
WEATHER_DAYS_FROM_KEYED_JSON_SQL = prepare.WAREHOUSE_SQL + """
SELECT weather_date, weather FROM daily_weather WHERE weather = 'Clouds'"""


def incremental_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folds the export in ``data_dir`` into the one stored warehouse of all exports, without a rebuild."""
    return refresh.refresh_warehouse(spark, _path(spark, "incremental"), data_dir)


def reporting_delay_by_offense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between occurrence and report per offense: median, 90th percentile and late share."""
    return quality.reporting_delay_by_offense(_raw(spark, data_dir))
