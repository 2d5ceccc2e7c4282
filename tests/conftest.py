"""Shared fixtures: one local Spark session, the test table folders, and result comparison."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from crimescope.session import build_session

RAW_TABLES = ["incident_reports", "weather_observations", "offense_codes", "weapon_codes",
              "location_requests", "search_requests"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="crimescope-test-")
    session = build_session(master="local[4]", shuffle_partitions=8, extra={
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.driver.memory": "4g",
    })
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables of ``folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in RAW_TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if hasattr(value, "tolist"):
        return tuple(_norm(v) for v in value.tolist())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if value is pd.NaT:
        return None
    return value


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, duck_rows, columns=None):
    """Compares a Spark result with DuckDB rows as multisets, floats to nine decimals."""
    got = spark_df.collect()
    if columns is not None:
        assert list(spark_df.columns) == list(columns)
    left = rows_of([tuple(r) for r in got])
    right = rows_of(duck_rows)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs reference {len(right)}"
    for a, b in zip(left, right):
        assert a == b, f"first difference: spark {a} vs reference {b}"
