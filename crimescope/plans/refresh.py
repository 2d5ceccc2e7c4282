"""Incremental warehouse refresh: fold new export files into a stored warehouse.

Facts are appended, never rewritten.  Every dimension value is a minimum, a maximum or a count, so
each export leaves a small partial state, and the tables follow exactly from all states together:

* the first line of each area, offense and weapon code with its label, and the areas' boxes;
* the rows and first time of each (day, weather condition).

A ledger of folded files makes a rerun over the same export a no-op.  It knows a file by path,
size and time of change, so a new export under an old name is folded too.  Exports are numbered, and
what one adds goes to folders of its number.  The ledger is written last: a run that stops before
leaves its number free, and the next run replaces what is there, whatever files it folds.  New incidents
are numbered after the stored ones, in the preparation order within the new lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimescope.operators.windows import sequential_id, sort_partitions
from crimescope.plans import prepare
from crimescope.plans.prepare import FACT_COLUMNS, INCIDENT_COLUMNS
from crimescope.schemas import RAW_TABLES, WAREHOUSE_TABLES
from crimescope.session import checkpoint_root
from crimescope.sources.progress import FILE_SCHEMA, list_files, path_exists
from crimescope.sources.raw import raw_path

LEDGER_SCHEMA = f"{FILE_SCHEMA}, export int"
REFRESH_SCHEMA = "table_name string, rows_before bigint, rows_after bigint"


def _weather_state(observations: DataFrame) -> DataFrame:
    rows = prepare.weather_conditions(observations)
    return rows.groupBy("weather_date", "condition").agg(
        F.count(F.lit(1)).alias("n"), F.min("observed_at").alias("first_time"))


def _daily_weather(states: DataFrame) -> DataFrame:
    counts = states.groupBy("weather_date", "condition").agg(F.sum("n").alias("n"), F.min("first_time").alias("first_time"))
    return counts.groupBy("weather_date").agg(F.min_by(
        F.col("condition"), F.struct(-F.col("n"), F.col("first_time"), F.col("condition"))).alias("weather"))


def refresh_warehouse(spark: SparkSession, root: str, export_dir: str) -> DataFrame:
    """Folds the export files in ``export_dir`` not folded before into the warehouse at ``root``.

    Returns the row count of each warehouse table before and after.
    """
    checkpoint_root(spark)
    ledger_path = f"{root}/_state/folded_files"
    ledger = (spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path) if path_exists(spark, ledger_path)
              else spark.createDataFrame([], LEDGER_SCHEMA))
    export = (ledger.agg(F.max("export")).first()[0] or 0) + 1

    def fresh(table: str) -> tuple[DataFrame, list[tuple]]:
        """The rows of the files that the ledger lacks, and these files."""
        listed = list_files(spark, raw_path(export_dir, table))
        files = [tuple(row) for row in listed.join(ledger, listed.columns, "left_anti").collect()]
        reader = spark.read.schema(RAW_TABLES[table])
        return reader.parquet(*[file[0] for file in files]) if files else spark.createDataFrame([], RAW_TABLES[table]), files

    def count(table: str, exports: int) -> int:
        """Rows of a stored table; of incidents, those of the first ``exports`` exports."""
        if not exports or not path_exists(spark, f"{root}/{table}"):
            return 0
        if table == "incidents":
            return spark.read.parquet(f"{root}/{table}").filter(F.col("export") <= exports).count()
        return spark.read.schema(WAREHOUSE_TABLES[table]).parquet(f"{root}/{table}").count()

    def add(rows: DataFrame, name: str) -> DataFrame:
        """Stores what this export adds to a table, and returns the whole table."""
        rows.write.mode("overwrite").parquet(f"{root}/{name}/export={export}")
        return spark.read.parquet(f"{root}/{name}")

    before = {table: count(table, export - 1) for table in WAREHOUSE_TABLES}
    lines, line_files = fresh("incident_reports")
    observations, observation_files = fresh("weather_observations")
    folded = line_files + observation_files
    if not folded:
        return spark.createDataFrame([(table, n, n) for table, n in before.items()], REFRESH_SCHEMA)

    last = 0
    if before["incidents"]:
        last = spark.read.parquet(f"{root}/incidents").filter(F.col("export") < export).agg(F.max("incident_id")).first()[0]
    order = [F.col(c).asc_nulls_first() for c in (FACT_COLUMNS[0], "report_id", *FACT_COLUMNS[1:])]
    numbered = sequential_id(prepare.incident_facts(lines, keep_report_id=True), order, id_col="place",
                             partitions=sort_partitions(lines))
    add(numbered.select((F.col("place") + last).alias("incident_id"), *FACT_COLUMNS).select(*INCIDENT_COLUMNS), "incidents")

    codes = prepare.merge_dimension_lines(add(prepare.dimension_lines(lines), "_state/codes")).checkpoint()
    tables = prepare.dimension_tables(codes)
    tables["daily_weather"] = _daily_weather(add(_weather_state(observations), "_state/conditions"))
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{root}/{name}")

    files = [(*file, export) for file in folded]
    spark.createDataFrame(files, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(ledger_path)
    return spark.createDataFrame([(table, n, count(table, export)) for table, n in before.items()], REFRESH_SCHEMA)
