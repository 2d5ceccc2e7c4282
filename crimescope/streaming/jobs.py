"""Streaming jobs.

Each job reads new files of one raw table as they arrive and writes every micro-batch into its
own ``batch_id=<n>`` folder of an output table with overwrite mode.  A batch replayed after a
failure therefore replaces its earlier partial output instead of adding to it, and the stream's
checkpoint makes sure no committed batch is read twice: lines are neither lost nor doubled.

Request streams drop repeated request ids with Spark's streaming de-duplication, whose seen-id
state is part of the checkpoint, so a restarted stream never answers a request twice.

Running counts use Spark's streaming aggregation in complete mode: each batch writes all totals over
the older of two copies, so reading them costs the same however long the stream has run.  No
watermark drops late rows; the totals are bounded by days x areas or days x labels.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crimescope.plans import nearby, prepare, search
from crimescope.plans import requests as request_plans
from crimescope.plans.prepare import FACT_COLUMNS
from crimescope.schemas import RAW_TABLES
from crimescope.sources.progress import path_exists

# Requests and report lines that later arrivals may match.
SEEN_SCHEMA = ("request_id bigint, report_id bigint, occurred_on date, offense_id int, day date, lat double, lon double")


def source_pattern(folder: str, table: str) -> str:
    """Glob of the export files of one raw table in a landing folder (``<table>*.parquet``)."""
    return f"{folder.rstrip('/')}/{table}*.parquet"


def read_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """New export files of a raw table, read with its declared schema."""
    reader = spark.readStream.schema(RAW_TABLES[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_pattern(folder, table))


def _write_batch(df: DataFrame, table_path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")


def _read_batches(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(table_path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema + ", batch_id int")
        raise


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool, output_mode: str = "append") -> StreamingQuery:
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _write_totals(df: DataFrame, table_path: str, batch_id: int) -> None:
    df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{table_path}/{batch_id % 2}")


def _read_totals(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    """The newest complete totals."""
    copies = [path for path in (f"{table_path}/0", f"{table_path}/1") if path_exists(spark, f"{path}/_SUCCESS")]
    if not copies:
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(*copies)
    newest = rows.agg(F.max("batch_id")).first()[0]
    return rows.filter(F.col("batch_id") == F.lit(newest)).drop("batch_id")


# --- preparation ----------------------------------------------------------------------------

def stream_prepare_incidents(spark: SparkSession, source: str, out: str, checkpoint: str,
                             available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Turns arriving report lines into incident rows (without ids) and quarantined lines."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch.persist()
        _write_batch(prepare.incident_facts(lines), f"{out}/incidents", batch_id)
        _write_batch(prepare.quarantine_incident_reports(lines), f"{out}/quarantine", batch_id)
        lines.unpersist()
    return _start(read_stream(spark, source, "incident_reports", files_per_batch), handle, checkpoint, available_now)


def streamed_incidents(spark: SparkSession, out: str) -> DataFrame:
    schema = ("occurred_on date, area_id int, offense_id int, weapon_id int, address string, "
              "time_bucket string, lat double, lon double")
    return _read_batches(spark, f"{out}/incidents", schema).select(*FACT_COLUMNS)


# --- running counts ---------------------------------------------------------------------------

def stream_daily_weather(spark: SparkSession, source: str, out: str, checkpoint: str,
                         available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Keeps per-(day, condition) counts and first times current as observations arrive."""
    rows = prepare.weather_conditions(read_stream(spark, source, "weather_observations", files_per_batch))
    totals = rows.groupBy("weather_date", "condition").agg(
        F.count(F.lit(1)).alias("n"), F.min("observed_at").alias("first_time"))
    return _start(totals, lambda df, i: _write_totals(df, f"{out}/condition_counts", i), checkpoint,
                  available_now, output_mode="complete")


def streamed_daily_weather(spark: SparkSession, out: str) -> DataFrame:
    """The current daily labels: the mode of each day's latest condition counts."""
    counts = _read_totals(spark, f"{out}/condition_counts",
                          "weather_date date, condition string, n bigint, first_time timestamp_ntz")
    per_day = counts.groupBy("weather_date").agg(
        F.min_by(F.col("condition"), F.struct(-F.col("n"), F.col("first_time"), F.col("condition"))).alias("weather"))
    return per_day.select("weather_date", "weather")


def stream_daily_area_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                             available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Keeps incident counts per (day, area) current as report lines arrive, late dates included."""
    facts = prepare.incident_facts(read_stream(spark, source, "incident_reports", files_per_batch))
    counts = facts.groupBy("occurred_on", "area_id").agg(F.count(F.lit(1)).alias("incidents"))
    return _start(counts, lambda df, i: _write_totals(df, f"{out}/daily_area_counts", i), checkpoint,
                  available_now, output_mode="complete")


def streamed_daily_area_counts(spark: SparkSession, out: str) -> DataFrame:
    return _read_totals(spark, f"{out}/daily_area_counts", "occurred_on date, area_id int, incidents bigint")


# --- answering requests -----------------------------------------------------------------------

def _answering(out: str, answer: Callable[[DataFrame], DataFrame]):
    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(answer(batch), f"{out}/answers", batch_id)
    return handle


def _once_per_request(stream: DataFrame) -> DataFrame:
    """Drops later copies of a request_id; the ids seen so far live in the checkpointed state."""
    return stream.dropDuplicates(["request_id"])


def stream_answer_location_requests(spark: SparkSession, source: str, out: str, checkpoint: str,
                                    areas: DataFrame, cube: DataFrame, offenses: DataFrame,
                                    available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Answers location requests as they arrive; a retried request is answered once.

    ``areas``, ``cube`` and ``offenses`` are the fixed warehouse answers are drawn from; pass
    materialized (stored or checkpointed) frames so batches do not recompute them.
    """
    def answer(df: DataFrame) -> DataFrame:
        return request_plans.top_offenses_for_requests(df, areas, cube, offenses)

    return _start(_once_per_request(read_stream(spark, source, "location_requests", files_per_batch)),
                  _answering(out, answer), checkpoint, available_now)


def stream_answer_search_requests(spark: SparkSession, source: str, out: str, checkpoint: str,
                                  area_shares: DataFrame, bucket_shares: DataFrame,
                                  available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Answers search requests as they arrive with their three search results."""
    def answer(df: DataFrame) -> DataFrame:
        return search.answer_search_requests(df, area_shares, bucket_shares)

    return _start(_once_per_request(read_stream(spark, source, "search_requests", files_per_batch)),
                  _answering(out, answer), checkpoint, available_now)


def stream_current_conditions(spark: SparkSession, source: str, out: str, checkpoint: str,
                              available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Condition label, Celsius text and icon of each request as it is logged, once per request."""
    return _start(_once_per_request(read_stream(spark, source, "location_requests", files_per_batch)),
                  _answering(out, request_plans.current_conditions), checkpoint, available_now)


def stream_requests_near_new_incidents(spark: SparkSession, source: str, out: str, checkpoint: str,
                                       available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Matches location requests and report lines as either arrives.

    A line may be reported or a request delivered however late, so both are kept, in a table beside the answers
    and not in memory.  New requests meet all lines so far, and new lines the earlier requests; of the table,
    only the days that can match are read.
    """
    asked = nearby.requests_for_news(read_stream(spark, source, "location_requests", files_per_batch))
    reported = nearby.reported_incidents(read_stream(spark, source, "incident_reports", files_per_batch))
    arrivals = (asked.withColumn("kind", F.lit("request"))
                .unionByName(reported.withColumn("kind", F.lit("report")), allowMissingColumns=True))
    seen = f"{out}/seen"

    def side(kind: str, batches: Column) -> DataFrame:
        columns = ["request_id"] if kind == "request" else ["report_id", "occurred_on", "offense_id"]
        rows = spark.read.schema(f"{SEEN_SCHEMA}, kind string, batch_id long").parquet(seen)
        return rows.filter((F.col("kind") == kind) & batches).select(*columns, "day", "lat", "lon")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("kind").parquet(f"{seen}/batch_id={batch_id}")
        new, earlier = F.col("batch_id") == batch_id, F.col("batch_id") < batch_id
        requests, reports = side("request", new), side("report", new)
        if not batch_id:
            _write_batch(nearby.match_news(requests, reports), f"{out}/answers", batch_id)
            return
        (first, last), (first_line, last_line) = (rows.agg(F.min("day"), F.max("day")).first() for rows in (requests, reports))
        lines = side("report", new | earlier).filter(F.col("day").between(F.date_sub(F.lit(first), nearby.NEWS_DAYS), F.lit(last)))
        before = side("request", earlier).filter(F.col("day").between(F.lit(first_line), F.date_add(F.lit(last_line), nearby.NEWS_DAYS)))
        _write_batch(nearby.match_news(requests, lines).unionByName(nearby.match_news(before, reports)), f"{out}/answers", batch_id)

    return _start(arrivals, handle, checkpoint, available_now)


def streamed_matches(spark: SparkSession, out: str) -> DataFrame:
    """The different matches so far: repeated lines and retried requests match again in later batches."""
    rows = _read_batches(spark, f"{out}/answers", "request_id bigint, report_id bigint, occurred_on date, offense_id int")
    batches = {file.rsplit("/", 2)[-2] for file in rows.inputFiles()}
    matches = rows.drop("batch_id")
    return matches.distinct() if len(batches) > 1 else matches  # those of one batch differ


def streamed_answers(spark: SparkSession, out: str, schema: str) -> DataFrame:
    return _read_batches(spark, f"{out}/answers", schema).drop("batch_id")


# Reference SQL (DuckDB dialect): once every file has arrived, each stream's output equals the
# batch answer over the whole table.
STREAM_PREPARE_INCIDENTS_SQL = "WITH " + prepare.PREPARED_FACTS_SQL.strip() + """
SELECT occurred_on, area_id, offense_id, weapon_id, address, time_bucket, lat, lon FROM facts"""
STREAM_DAILY_WEATHER_SQL = prepare.BUILD_DAILY_WEATHER_SQL
STREAM_DAILY_AREA_COUNTS_SQL = prepare.WAREHOUSE_SQL + """
SELECT occurred_on, area_id, CAST(count(*) AS BIGINT) AS incidents FROM facts GROUP BY occurred_on, area_id"""
STREAM_ANSWER_LOCATION_REQUESTS_SQL = request_plans.TOP_OFFENSES_FOR_REQUESTS_SQL
STREAM_ANSWER_SEARCH_REQUESTS_SQL = search.ANSWER_SEARCH_REQUESTS_SQL
STREAM_CURRENT_CONDITIONS_SQL = request_plans.CURRENT_CONDITIONS_SQL
STREAM_REQUESTS_NEAR_NEW_INCIDENTS_SQL = nearby.MATCH_NEWS_SQL
