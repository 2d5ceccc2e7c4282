"""Published results: each named result is one JSON dataset, replaced as a whole."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from crimescope.sources.files import json_sink


def publish_results(results: Mapping[str, DataFrame], root: str) -> list[str]:
    """Writes each result under ``root/<name>``, replacing what was published there before."""
    paths = []
    for name, df in results.items():
        path = f"{root.rstrip('/')}/{name}"
        json_sink(df, path)
        paths.append(path)
    return paths


def read_published(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """Reads one published result back with its declared schema."""
    return spark.read.schema(schema).json(f"{root.rstrip('/')}/{name}")
