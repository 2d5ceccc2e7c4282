"""The corpus tables that the operators read, and the code that their tasks import."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import crimescope


def share_code(spark: SparkSession) -> None:
    """Send this package to the executors, once a session, for clusters where it isn't installed."""
    context = spark.sparkContext
    if not any("crimescope-code" in path for path in context.listFiles):
        parent = os.path.dirname(os.path.dirname(os.path.abspath(crimescope.__file__)))
        archive = os.path.join(os.path.realpath(tempfile.mkdtemp()), "crimescope-code")
        context.addPyFile(shutil.make_archive(archive, "zip", parent, "crimescope"))


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One corpus table of `data_dir`; only the columns a query uses are read from disk."""
    share_code(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def open_folder(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """File system and path by which tasks reach a shared folder without Spark."""
    return pyarrow.fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("/") else uri.replace("file:", "file://", 1))


def free_name(rows: DataFrame, name: str) -> str:
    """`name`, with underscores in front until no column of `rows` is called so."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def columns_of(row: str, rows: DataFrame, *added: str) -> list[Column]:
    """The columns of `rows` out of the struct `row` that holds them, without those called like `added`."""
    return [F.col(row)[name].alias(name) for name in rows.columns if name.lower() not in added]
