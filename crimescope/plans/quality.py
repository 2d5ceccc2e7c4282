"""Data quality: constraint checks, conflicting labels, report revisions and box overlaps."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crimescope.functions import extract_numbers, parse_date, parse_us_date, round_coordinate
from crimescope.operators.joins import GRID_LEVELS, checked_broadcast, grid_cells, grid_level
from crimescope.operators.windows import sort_partitions
from crimescope.plans.prepare import INCIDENTS_SQL, WAREHOUSE_SQL
from crimescope.schemas import FOREIGN_KEYS, MAX_TEXT_LENGTH, NULLABLE, PRIMARY_KEYS, WAREHOUSE_TABLES

RULE_SCHEMA = "table_name string, rule string, violations bigint"


def _rule_rows(table: str, counts: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Turns one wide row of counts into (table_name, rule, violations) rows."""
    stack = ", ".join(f"'{rule}', `{col}`" for rule, col in rules)
    return counts.selectExpr(f"stack({len(rules)}, {stack}) AS (rule, violations)").select(
        F.lit(table).alias("table_name"), "rule", F.col("violations").cast("bigint").alias("violations"))


def check_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Counts key, foreign-key, not-null and length violations per table and rule, zeros included.

    Each table is read twice: once for its key rule, and once for its not-null, length and
    foreign-key rules together, the foreign keys being flagged by left joins against the
    (broadcast, size-checked) key sets of the parent tables.
    """
    parts = []
    for table, schema in WAREHOUSE_TABLES.items():
        df = tables[table]
        key = PRIMARY_KEYS[table]
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        pk = per_key.agg(F.coalesce(F.sum(F.when(F.col(key).isNull() | (F.col("_n") > 1), F.col("_n"))), F.lit(0))
                         .alias("_pk"))
        parts.append(_rule_rows(table, pk, [(f"pk:{key}", "_pk")]))
        aggs, rules = [], []
        for i, field in enumerate(schema.fields):
            if field.name not in NULLABLE.get(table, set()):
                aggs.append(F.count_if(F.col(field.name).isNull()).alias(f"_nn{i}"))
                rules.append((f"not_null:{field.name}", f"_nn{i}"))
            if isinstance(field.dataType, T.StringType):
                aggs.append(F.count_if(F.length(field.name) > MAX_TEXT_LENGTH).alias(f"_len{i}"))
                rules.append((f"length:{field.name}", f"_len{i}"))
        flagged = df
        for column, parent in FOREIGN_KEYS.get(table, []):
            found = f"_found_{column}"
            parent_keys = checked_broadcast(tables[parent].select(F.col(PRIMARY_KEYS[parent]).alias(column))
                                            .distinct().withColumn(found, F.lit(True)))
            flagged = flagged.join(parent_keys, column, "left")
            aggs.append(F.count_if(F.col(column).isNotNull() & F.col(found).isNull()).alias(f"_fk_{column}"))
            rules.append((f"fk:{column}", f"_fk_{column}"))
        parts.append(_rule_rows(table, flagged.agg(*aggs), rules))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


# The three code/label pairs of the raw report lines.
LABEL_PAIRS = [
    ("area", "area_id", "area_name"),
    ("offense", "crime_code", "crime_code_description"),
    ("weapon", "weapon_used_code", "weapon_description"),
]


def dimension_label_conflicts(raw: DataFrame) -> DataFrame:
    """Codes that raw lines label in two or more distinct ways, with the labels in binary order.

    Lines are first reduced to distinct (code, label) pairs with counts, so a hot code is
    combined map-side and only its handful of distinct labels is gathered.
    """
    parts = []
    for kind, code, label in LABEL_PAIRS:
        pairs = (raw.filter(F.col(code).isNotNull())
                 .groupBy(code, label).agg(F.count(F.lit(1)).alias("_n")))
        per_code = pairs.groupBy(code).agg(
            F.array_sort(F.collect_list(label)).alias("labels"), F.sum("_n").alias("lines"))
        parts.append(per_code.filter(F.size("labels") >= 2).select(
            F.lit(kind).alias("kind"), F.col(code).cast("int").alias("code"), "labels",
            F.col("lines").cast("bigint").alias("lines")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _revision(columns: list[str], prefix: str = "") -> F.Column:
    """A line with its readable report date in front, so that the greatest is the latest revision."""
    return F.struct(parse_us_date(f"{prefix}date_reported").alias("_reported"),
                    *[F.col(f"{prefix}{c}").alias(c) for c in columns])


# Whole report lines that one task sorts: some 250 MB.
LINES_PER_TASK = 500_000


def latest_revisions(lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per report_id: its latest line, and the number of lines seen for it.

    Few reports have several lines, so lines are dealt out by report before they are sorted, and to so many
    ``partitions`` (by default enough for the lines) that no task sorts more as the table grows.
    """
    columns = lines.columns
    dealt = lines.repartition(partitions or sort_partitions(lines, LINES_PER_TASK), "report_id")
    chosen = dealt.groupBy("report_id").agg(F.max(_revision(columns)).alias("_line"), F.count(F.lit(1)).alias("versions"))
    return chosen.select(*[F.col("_line")[c].alias(c) for c in columns], "versions")


def merge_report_revisions(current: DataFrame | None, lines: DataFrame) -> DataFrame:
    """Upserts report lines into the current-reports table.

    Of reports already stored, only lines later than the stored one count: the report takes the
    latest of them and adds their number to its versions.  Merging lines already merged, or older
    ones, changes nothing.  Returns the rows of reports that are new or changed.
    """
    if current is None:
        return latest_revisions(lines)
    columns = lines.columns
    old = current.select(*[F.col(c).alias(f"_old_{c}") for c in columns])
    joined = lines.join(old, F.col("report_id") == F.col("_old_report_id"), "left")
    news = joined.filter(F.col("_old_report_id").isNull() | (_revision(columns) > _revision(columns, "_old_")))
    counted = current.select("report_id", F.col("versions").alias("_before"))
    return (latest_revisions(news.select(*columns), sort_partitions(lines, LINES_PER_TASK)).join(counted, "report_id", "left")
            .select(*columns, (F.col("versions") + F.coalesce("_before", F.lit(0))).alias("versions")))


def report_status_history(raw: DataFrame) -> DataFrame:
    """Each report's status codes in revision order, and how often the status changed.

    Lines with the same report date and status are one revision; unreadable dates count as oldest.
    """
    revisions = raw.select("report_id", parse_us_date("date_reported").alias("reported"), "status_code").distinct()
    ordered = revisions.groupBy("report_id").agg(
        F.sort_array(F.collect_list(F.struct("reported", "status_code"))).alias("revisions"))
    codes = ordered.select("report_id", F.transform("revisions", lambda r: r["status_code"]).alias("status_codes"))
    moved = F.filter("status_codes", lambda code, i: (i > 0) & (code != F.get("status_codes", i - 1)))
    return codes.select("report_id", "status_codes", F.size(moved).alias("changes"))


def location_text_numbers(raw: DataFrame) -> DataFrame:
    """Every number written in each raw line's location text, left to right."""
    return raw.select("report_id", "location", extract_numbers("location").alias("numbers"))


def rounded_incident_points(incidents: DataFrame) -> DataFrame:
    """Incident coordinates rounded to four decimals, halves to even."""
    return incidents.select("incident_id", round_coordinate("lat").alias("lat4"), round_coordinate("lon").alias("lon4"))


def _touching_pairs(boxes: DataFrame) -> DataFrame:
    """(a, b) with a < b for every two boxes that intersect, bounds inclusive.

    Two boxes meet on the grid level that fits the larger one; each box is keyed by the few cells it
    touches on its own level and on every coarser one.
    """
    own = grid_level(F.col("lat_max") - F.col("lat_min"), F.col("lon_max") - F.col("lon_min"))
    keyed = (boxes.withColumn("own", own)
             .withColumn("level", F.explode(F.sequence(F.col("own"), F.lit(GRID_LEVELS))))
             .withColumn("cy", F.explode(grid_cells(F.col("lat_min"), F.col("lat_max"), F.col("level"))))
             .withColumn("cx", F.explode(grid_cells(F.col("lon_min"), F.col("lon_max"), F.col("level")))))
    a, b = (keyed.select(*[F.col(c).alias(f"{side}_{c}") for c in keyed.columns]) for side in "ab")
    meets = ((F.col("a_lat_min") <= F.col("b_lat_max")) & (F.col("b_lat_min") <= F.col("a_lat_max"))
             & (F.col("a_lon_min") <= F.col("b_lon_max")) & (F.col("b_lon_min") <= F.col("a_lon_max")))
    same_cell = ((F.col("a_level") == F.col("b_level")) & (F.col("a_cy") == F.col("b_cy"))
                 & (F.col("a_cx") == F.col("b_cx")))
    pairs = a.join(b, same_cell).filter(
        (F.col("a_area_id") < F.col("b_area_id")) & (F.col("a_level") == F.greatest("a_own", "b_own")) & meets)
    return pairs.select(F.col("a_area_id").alias("src"), F.col("b_area_id").alias("dst")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every neighbour larger than a vertex to the smallest id around that vertex."""
    sym = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    smallest = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (sym.filter(F.col("v") > F.col("u")).join(smallest, "u")
            .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a vertex and its smaller neighbours to the smallest of those neighbours."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    to_min = (edges.join(smallest, "a").filter(F.col("b") != F.col("m"))
              .select(F.col("b").alias("a"), F.col("m").alias("b")))
    return to_min.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest vertex id of each vertex's connected part.

    Alternating large-star and small-star rounds (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014) rewrite the edge list, kept as (a, b) with a > b, until every
    part is a star around its smallest id; the number of rounds grows with the logarithm of the
    part size, not with its length.  Each round is a few aggregates and joins over the edges
    and is checkpointed, so the plan stays short.  Rounds go on until the edges stop changing,
    so every part is joined whole.
    """
    current = (edges.select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
               .filter(F.col("a") != F.col("b")).distinct().checkpoint())
    while True:
        following = _small_star(_large_star(current)).checkpoint()
        added = following.join(current, ["a", "b"], "left_anti").limit(1).count()
        dropped = current.join(following, ["a", "b"], "left_anti").limit(1).count()
        current = following
        if added == 0 and dropped == 0:
            break
    roots = current.groupBy("a").agg(F.min("b").alias("root"))
    return (vertices.select("id").distinct().join(roots, F.col("id") == F.col("a"), "left")
            .select("id", F.coalesce(F.col("root"), F.col("id")).alias("label")))


def area_box_overlap_groups(areas: DataFrame) -> DataFrame:
    """Groups of areas whose boxes overlap directly or through a chain."""
    boxes = areas.select("area_id", "lat_min", "lat_max", "lon_min", "lon_max")
    labels = connected_components(boxes.select(F.col("area_id").alias("id")), _touching_pairs(boxes))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("id").cast("int").alias("area_id"), F.col("label").cast("int").alias("group_id"),
        F.col("group_size").cast("bigint").alias("group_size"))


# Reference SQL (DuckDB dialect) for the quality jobs.
LOCATION_TEXT_NUMBERS_SQL = r"""
SELECT report_id, location, regexp_extract_all(location, '[+-]?[0-9]*\.[0-9]+|[0-9]+') AS numbers
FROM incident_reports"""

ROUNDED_INCIDENT_POINTS_SQL = INCIDENTS_SQL + """
SELECT incident_id,
       CAST(round_even(CAST(CAST(lat AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS lat4,
       CAST(round_even(CAST(CAST(lon AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS lon4
FROM incidents"""

DIMENSION_LABEL_CONFLICTS_SQL = " UNION ALL ".join(f"""
SELECT '{kind}' AS kind, CAST({code} AS INTEGER) AS code,
       list_sort(list(DISTINCT {label}) FILTER (WHERE {label} IS NOT NULL)) AS labels,
       CAST(count(*) AS BIGINT) AS lines
FROM incident_reports WHERE {code} IS NOT NULL GROUP BY {code} HAVING count(DISTINCT {label}) >= 2"""
                                                   for kind, code, label in LABEL_PAIRS)

_RAW_COLUMNS = ["report_id", "date_reported", "date_occurred", "time_occurred", "area_id", "area_name",
                "reporting_district", "crime_code", "crime_code_description", "mo_codes", "victim_age",
                "victim_sex", "premise_code", "premise_description", "weapon_used_code", "weapon_description",
                "status_code", "status_description", "address", "cross_street", "location"]

MERGE_REPORT_REVISIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY
           CASE WHEN regexp_full_match(date_reported, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN CAST(try_strptime(date_reported, '%m/%d/%Y') AS DATE) END DESC NULLS LAST, """ + ", ".join(
    f"{c} DESC NULLS LAST" for c in _RAW_COLUMNS) + """) AS rn,
         CAST(count(*) OVER (PARTITION BY report_id) AS BIGINT) AS versions
  FROM incident_reports) WHERE rn = 1"""


def _constraint_sql() -> str:
    parts = []
    for table, schema in WAREHOUSE_TABLES.items():
        key = PRIMARY_KEYS[table]
        parts.append(f"""SELECT '{table}' AS table_name, 'pk:{key}' AS rule,
  CAST(coalesce(sum(CASE WHEN k IS NULL OR n > 1 THEN n END), 0) AS BIGINT) AS violations
  FROM (SELECT {key} AS k, count(*) AS n FROM {table} GROUP BY {key})""")
        for field in schema.fields:
            if field.name not in NULLABLE.get(table, set()):
                parts.append(f"SELECT '{table}', 'not_null:{field.name}', CAST(count(*) FILTER (WHERE {field.name} IS NULL) AS BIGINT) FROM {table}")
            if isinstance(field.dataType, T.StringType):
                parts.append(f"SELECT '{table}', 'length:{field.name}', CAST(count(*) FILTER (WHERE length({field.name}) > {MAX_TEXT_LENGTH}) AS BIGINT) FROM {table}")
        for column, parent in FOREIGN_KEYS.get(table, []):
            parts.append(f"""SELECT '{table}', 'fk:{column}', CAST(count(*) AS BIGINT) FROM {table}
  WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {PRIMARY_KEYS[parent]} FROM {parent} WHERE {PRIMARY_KEYS[parent]} IS NOT NULL)""")
    return INCIDENTS_SQL + "\n" + "\nUNION ALL\n".join(parts)


CHECK_CONSTRAINTS_SQL = _constraint_sql()

AREA_BOX_OVERLAP_GROUPS_SQL = WAREHOUSE_SQL.replace("WITH ", "WITH RECURSIVE ", 1) + """,
edges AS (SELECT a.area_id AS src, b.area_id AS dst FROM areas a JOIN areas b
          ON a.lat_min <= b.lat_max AND b.lat_min <= a.lat_max AND a.lon_min <= b.lon_max AND b.lon_min <= a.lon_max),
reach(src, dst) AS (SELECT area_id, area_id FROM areas
                    UNION SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src)
SELECT CAST(src AS INTEGER) AS area_id, CAST(min(dst) AS INTEGER) AS group_id, CAST(count(DISTINCT dst) AS BIGINT) AS group_size
FROM reach GROUP BY src"""


def reporting_delay_by_offense(raw: DataFrame, late_days: int = 30, accuracy: int = 10_000) -> DataFrame:
    """How long after the occurrence each offense gets reported.

    Per crime code, over raw lines (repeats included) whose report and occurrence dates both
    read: the lines counted, the median and 90th-percentile delay in days from a quantile sketch
    (rank error at most lines / ``accuracy``), and the share reported more than ``late_days``
    days after the occurrence.
    """
    delay = F.datediff(parse_us_date("date_reported"), parse_date("date_occurred"))
    lines = raw.filter(F.col("crime_code").isNotNull()).select(F.col("crime_code").alias("offense_id"),
                                                               delay.alias("delay")).filter(F.col("delay").isNotNull())
    return (lines.groupBy("offense_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.percentile_approx("delay", [0.5, 0.9], accuracy).alias("_q"),
                 (F.count_if(F.col("delay") > late_days) / F.count(F.lit(1))).alias("late_share"))
            .select("offense_id", "lines", F.col("_q")[0].alias("p50_delay_days"),
                    F.col("_q")[1].alias("p90_delay_days"), "late_share"))
