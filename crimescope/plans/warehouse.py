"""The warehouse: five typed tables, built lazily from raw inputs or opened from storage."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimescope.operators.aggregates import sum_by
from crimescope.operators.joins import checked_broadcast, join_weather
from crimescope.plans import prepare
from crimescope.schemas import WAREHOUSE_TABLES
from crimescope.session import checkpoint_root
from crimescope.sources.raw import read_raw

DATABASE = "crime_warehouse"


class Warehouse:
    """The star schema and the small aggregates every answer reads.

    ``facts`` are incident rows without ids.  Built from raw lines, the warehouse reduces them
    once to ``summary`` (see ``prepare.line_summary``): a checkpointed table whose size is bounded
    by the code lists, from which the cube, the area and offense dimensions and every home and
    search answer are taken, so one scan of the raw lines serves them all.  ``daily_counts``
    (incidents per day and area, bounded by the calendar) serves the per-day answers.
    ``incidents`` adds the gap-free ids, which only row-level jobs need.  A stored warehouse
    answers the same questions from its stored tables.
    """

    def __init__(self, facts: DataFrame, daily_weather: DataFrame, offenses: DataFrame | None = None,
                 weapons: DataFrame | None = None, raw_reports: DataFrame | None = None,
                 stored_areas: DataFrame | None = None, incidents: DataFrame | None = None):
        if raw_reports is None and (stored_areas is None or offenses is None or weapons is None):
            raise ValueError("a warehouse without raw lines needs stored areas, offenses and weapons")
        self.facts = facts
        self.daily_weather = daily_weather
        self.raw_reports = raw_reports
        self._offenses = offenses
        self._weapons = weapons
        self._areas = stored_areas
        self._incidents = incidents
        self._summary: DataFrame | None = None
        self._cube: DataFrame | None = None
        self._daily_counts: DataFrame | None = None

    @property
    def summary(self) -> DataFrame:
        if self.raw_reports is None:
            raise ValueError("the line summary needs the raw report lines")
        if self._summary is None:
            checkpoint_root(self.facts.sparkSession)
            self._summary = prepare.line_summary(self.raw_reports, self.daily_weather).checkpoint()
        return self._summary

    @property
    def cube(self) -> DataFrame:
        """Incidents per (weather, area_id, time_bucket, offense_id); unlabelled days drop out."""
        if self._cube is None:
            if self.raw_reports is not None:
                self._cube = prepare.weather_counts(self.summary)
            else:
                checkpoint_root(self.facts.sparkSession)
                ones = self.facts.withColumn("incidents", F.lit(1).cast("bigint"))
                self._cube = sum_by(join_weather(ones, self.daily_weather), prepare.SUMMARY_KEYS).checkpoint()
        return self._cube

    @property
    def daily_counts(self) -> DataFrame:
        if self._daily_counts is None:
            checkpoint_root(self.facts.sparkSession)
            self._daily_counts = prepare.daily_counts(self.facts).checkpoint()
        return self._daily_counts

    @property
    def areas(self) -> DataFrame:
        if self._areas is None:
            self._areas = checked_broadcast(prepare.areas_from_summary(self.raw_reports, self.summary))
        return self._areas

    @property
    def offenses(self) -> DataFrame:
        if self._offenses is None:
            self._offenses = checked_broadcast(prepare.offenses_from_summary(self.raw_reports, self.summary))
        return self._offenses

    @property
    def weapons(self) -> DataFrame:
        if self._weapons is None:
            self._weapons = prepare.build_weapons(self.raw_reports)
        return self._weapons

    @property
    def incidents(self) -> DataFrame:
        if self._incidents is None:
            self._incidents = prepare.prepare_incidents(self.raw_reports)
        return self._incidents

    def tables(self) -> Mapping[str, DataFrame]:
        """The five tables by name; each is built only when it is looked up."""
        return _TableView(self)

    def stored_tables(self) -> dict[str, DataFrame]:
        """The five tables for jobs that use them all: dimensions built together and materialized."""
        checkpoint_root(self.facts.sparkSession)
        tables = dict(self.tables()) if self.raw_reports is None else {
            "incidents": self.incidents, **prepare.build_dimensions(self.raw_reports), "daily_weather": self.daily_weather}
        return {name: df if name == "incidents" else df.checkpoint() for name, df in tables.items()}

    def table(self, name: str) -> DataFrame:
        if name not in WAREHOUSE_TABLES:
            raise ValueError(f"unknown table: {name!r}")
        return getattr(self, name)


class _TableView(Mapping):
    """Read-only name -> table view of a warehouse, in stored table order."""

    def __init__(self, wh: Warehouse):
        self._wh = wh

    def __getitem__(self, name: str) -> DataFrame:
        if name not in WAREHOUSE_TABLES:
            raise KeyError(name)
        return getattr(self._wh, name)

    def __contains__(self, name: object) -> bool:
        return name in WAREHOUSE_TABLES  # without building the table

    def __iter__(self) -> Iterator[str]:
        return iter(WAREHOUSE_TABLES)

    def __len__(self) -> int:
        return len(WAREHOUSE_TABLES)


def warehouse_from_raw(spark: SparkSession, data_dir: str) -> Warehouse:
    """Lazy warehouse over the raw tables in ``data_dir``; nothing runs until an answer is asked for."""
    return warehouse_from_lines(read_raw(spark, data_dir, "incident_reports"),
                                read_raw(spark, data_dir, "weather_observations"))


def warehouse_from_lines(raw: DataFrame, observations: DataFrame) -> Warehouse:
    """Lazy warehouse over report lines and weather observations from any source."""
    return Warehouse(
        facts=prepare.incident_facts(raw),
        daily_weather=prepare.build_daily_weather(observations),
        raw_reports=raw,
    )


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """A stored warehouse: the five Parquet tables under ``root``."""
    read = {name: spark.read.parquet(f"{root.rstrip('/')}/{name}") for name in WAREHOUSE_TABLES}
    incidents = read["incidents"]
    return Warehouse(
        facts=incidents.drop("incident_id"),
        offenses=read["offenses"],
        weapons=read["weapons"],
        daily_weather=read["daily_weather"],
        stored_areas=read["areas"],
        incidents=incidents,
    )
