"""Set operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_sentinel(dimension: DataFrame, key: str, row: dict) -> DataFrame:
    """Replaces whatever the dimension holds for the sentinel's key with the sentinel row."""
    spark = dimension.sparkSession
    sentinel = spark.createDataFrame([tuple(row[c] for c in dimension.columns)], dimension.schema)
    return dimension.filter(F.col(key).isNull() | (F.col(key) != F.lit(row[key]))).unionByName(sentinel)
