"""The raw input tables, read as Parquet with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crimescope.schemas import RAW_TABLES


def raw_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One raw table from ``data_dir``; only the columns a query uses are read from disk."""
    return spark.read.schema(RAW_TABLES[table]).parquet(raw_path(data_dir, table))
