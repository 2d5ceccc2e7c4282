"""The table explorer: keyword search, sort and grouping on any warehouse table.

Table and column names are checked against the schema before anything runs, so a bad name
is an error rather than an empty page.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crimescope.functions import format_date
from crimescope.operators.aggregates import group_with_sample
from crimescope.operators.joins import is_small
from crimescope.operators.relational import filter_keyword
from crimescope.plans.prepare import INCIDENT_COLUMNS, INCIDENT_ORDER, INCIDENTS_SQL, number_incidents
from crimescope.schemas import PRIMARY_KEYS, WAREHOUSE_TABLES
from crimescope.session import checkpoint_root

PAGE_ROWS = 50
# Groups beyond this many take their sample rows from the numbered table.
NUMBERED_GROUPS = 1_000


def _render_dates(df: DataFrame) -> DataFrame:
    dates = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DateType)]
    return df.withColumns({name: format_date(name) for name in dates}) if dates else df


def _sorted_by(order: Sequence[tuple[str, bool]]) -> list[Column]:
    return [F.col(name).asc_nulls_first() if ascending else F.col(name).desc_nulls_last() for name, ascending in order]


def _page_of_facts(facts: DataFrame, column: str | None, keyword: str | None, order: Sequence[tuple[str, bool]],
                   group: str | None, page_rows: int) -> DataFrame | None:
    """The rows that a page of incidents shows, numbered after they are found; None for very many groups."""
    checkpoint_root(facts.sparkSession)
    matching = facts if keyword is None else filter_keyword(facts, column, keyword)
    if group is None:
        by_id = [(entry, ascending) for name, ascending in order
                 for entry in (INCIDENT_ORDER if name == "incident_id" else [name])]
        return number_incidents(facts, matching.orderBy(*_sorted_by(by_id)).limit(page_rows))
    groups = matching.groupBy(F.col(group).alias("_group")).agg(
        F.min("occurred_on").alias("_first"), F.count(F.lit(1)).alias("cnt")).checkpoint()
    if not is_small(groups, NUMBERED_GROUPS):
        return None
    # A group's first incident is among those of its first day.
    first = Window.partitionBy("_group").orderBy(*_sorted_by([(name, True) for name in INCIDENT_ORDER]))
    samples = (matching.join(F.broadcast(groups), F.col(group).eqNullSafe(F.col("_group")) & (F.col("occurred_on") == F.col("_first")))
               .withColumn("_at", F.row_number().over(first)).filter("_at = 1"))
    return number_incidents(facts, samples)


def explore(tables: Mapping[str, DataFrame], table: str, column: str | None = None, keyword: str | None = None,
            order: Sequence[tuple[str, bool]] | None = None, group: str | None = None,
            page_rows: int = PAGE_ROWS, facts: DataFrame | None = None) -> DataFrame:
    """Filter by keyword, then group, then sort.

    ``order`` is a list of ``(column, ascending)``.  Ungrouped output is the first ``page_rows``
    rows in that order (primary key by default).  Grouped output has one representative row per
    value (the row with the lowest primary key) plus ``cnt``, is sortable by ``cnt`` and is not cut.
    Dates are rendered as ``yyyy-MM-dd``.

    ``facts`` are the incidents with their report ids, if they aren't numbered yet.  A page is then found
    among them first, and only its rows get their ids, so that no request sorts all incidents.
    """
    if table not in tables:
        raise ValueError(f"unknown table {table!r}")
    late = facts is not None and table == "incidents" and "incident_id" not in (group, keyword and column)
    columns = INCIDENT_COLUMNS if late else tables[table].columns
    key = PRIMARY_KEYS[table]
    if keyword is not None and column is None:
        raise ValueError("a keyword needs a column")
    for name in [column if keyword is not None else None, group, *[name for name, _ in order or ()]]:
        if name is not None and name not in columns and (name != "cnt" or group is None):
            raise ValueError(f"unknown column {name!r} in table {table!r}")
    if group is not None:
        order = order or [("cnt", False), (group, True)]
    else:
        order = order or [(key, True)]
    page = _page_of_facts(facts, column, keyword, order, group, page_rows) if late else None
    if page is not None:
        return _render_dates(page.select(*INCIDENT_COLUMNS, *["cnt"] * (group is not None)).orderBy(*_sorted_by(order)))
    df = tables[table]
    if keyword is not None:
        df = filter_keyword(df, column, keyword)
    if group is not None:
        return _render_dates(group_with_sample(df, [group], key).orderBy(*_sorted_by(order)))
    return _render_dates(df.orderBy(*_sorted_by(order)).limit(page_rows))


def list_columns(tables: Mapping[str, DataFrame], table: str | None = None) -> list[tuple[str, int, str]]:
    """``(table_name, position, column_name)`` for one table or all five, in stored order."""
    names = [table] if table is not None else list(WAREHOUSE_TABLES)
    rows = []
    for name in names:
        if name not in tables:
            raise ValueError(f"unknown table {name!r}")
        rows += [(name, i + 1, col) for i, col in enumerate(tables[name].columns)]
    return rows


def list_columns_frame(spark: SparkSession, tables: Mapping[str, DataFrame], table: str | None = None) -> DataFrame:
    schema = "table_name string, position int, column_name string"
    return spark.createDataFrame(list_columns(tables, table), schema)


# Reference SQL (DuckDB dialect) for the standard explorer requests.
_SHOWN = """incident_id, strftime(occurred_on, '%Y-%m-%d') AS occurred_on, area_id, offense_id, weapon_id,
       address, time_bucket, lat, lon"""

EXPLORE_INCIDENTS_SEARCH_SQL = INCIDENTS_SQL + """
SELECT """ + _SHOWN + """ FROM incidents WHERE CAST(address AS VARCHAR) ILIKE '%oak%' ORDER BY incident_id LIMIT 50"""

EXPLORE_GROUPED_COUNTS_SQL = INCIDENTS_SQL + """
SELECT """ + _SHOWN + """, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY offense_id ORDER BY incident_id) AS rn,
            count(*) OVER (PARTITION BY offense_id) AS cnt FROM incidents) WHERE rn = 1"""

EXPLORE_TABLE_SQL = INCIDENTS_SQL + """
SELECT """ + _SHOWN + """, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY area_id ORDER BY incident_id) AS rn,
            count(*) OVER (PARTITION BY area_id) AS cnt FROM incidents
  WHERE CAST(address AS VARCHAR) ILIKE '% st%') WHERE rn = 1"""
