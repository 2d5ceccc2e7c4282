"""What happened near a point or an incident, by distance on the ground instead of by area boxes.

Searches go through grids of cubes in space, so they hold at any latitude.  Incidents at one spot are
reduced before they are compared, so that work grows with the number of spots, not of incidents there.
"""

from __future__ import annotations

import itertools
from fractions import Fraction
from functools import reduce
from math import comb, degrees, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crimescope.functions import parse_date, parse_decimal, parse_point, parse_us_date
from crimescope.functions.dates import LOCAL_ZONE
from crimescope.functions.sphere import EARTH_RADIUS_M, distance_m, is_place, space_cells, space_point
from crimescope.plans.prepare import PREPARED_FACTS_SQL, kept_line
from crimescope.plans.quality import MERGE_REPORT_REVISIONS_SQL, latest_revisions
from crimescope.plans.requests import request_points
from crimescope.session import checkpoint_root

# The finest cells of the search grid are this wide, and each level is four times as wide as the one below.
CELL_M, TOP_LEVEL = 16, 10
# A search starts from at most this many cells, and goes down until this many incidents are left for each point.
FIRST_CELLS, CANDIDATES = 64, 300
# A task ranks the cells and incidents of about so many points at most.
POINTS_AT_ONCE = 4_000

# Incidents repeat one another within this distance and this many days.
REPEAT_M, REPEAT_DAYS = 200, 7


def placed_reports(raw: DataFrame) -> DataFrame:
    """The latest line of every report that is an incident at a known place."""
    point = parse_point("location")
    return (latest_revisions(raw).select(
        "report_id", parse_date("date_occurred").alias("occurred_on"), F.col("crime_code").alias("offense_id"),
        point["lat"].alias("lat"), point["lon"].alias("lon")).filter(kept_line() & is_place("lat", "lon")))


# --- nearest incidents -------------------------------------------------------------------------

BOX = [f"{axis}_{end}" for axis in "xyz" for end in ("min", "max")]


def _cell(level: int) -> Column:
    """Number of a spot's cell on a level; level TOP_LEVEL has a single cell, 0."""
    cx, cy, cz = (F.shiftright(axis, 2 * level) for axis in ("cx", "cy", "cz"))
    return F.shiftleft(cx, 40) + F.shiftleft(cy, 20) + cz


def _distances_to_box() -> dict[str, Column]:
    """Least and greatest distance from a point to anything in a cell's box."""
    near = [F.greatest(F.col(f"{a}_min") - F.col(a), F.col(a) - F.col(f"{a}_max"), F.lit(0.0)) for a in "xyz"]
    far = [F.greatest(F.col(a) - F.col(f"{a}_min"), F.col(f"{a}_max") - F.col(a)) for a in "xyz"]
    return {"near": F.sqrt(sum(gap * gap for gap in near)), "far": F.sqrt(sum(gap * gap for gap in far))}


def nearest_incidents(points: DataFrame, incidents: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` incidents nearest to each different point (lat, lon), ties to the lower report_id.

    A search keeps, level by level, the cells that may hold one of the nearest: those no farther than the
    cells that surely hold ``k`` incidents.  Boxes around each cell's incidents make these bounds tight
    however far a point is from all incidents.  Of incidents at the very same spot only the ``k`` with the
    lowest ids can be among the nearest, so the others stay out of the search.
    Returns lat, lon, rank and the incident's report_id, occurred_on, offense_id and distance_m.
    """
    checkpoint_root(points.sparkSession)
    same_spot = Window.partitionBy("lat", "lon").orderBy("report_id")
    shifted = {f"c{axis}": F.floor((F.col(axis) + EARTH_RADIUS_M) / CELL_M) for axis in "xyz"}
    spots = (incidents.withColumn("_of_spot", F.row_number().over(same_spot)).filter(F.col("_of_spot") <= k)
             .drop("_of_spot").withColumns(space_point("lat", "lon")).withColumns(shifted).checkpoint())
    ends = [getattr(F, end)(axis).alias(f"{axis}_{end}") for axis in "xyz" for end in ("min", "max")]
    finest = spots.groupBy("cx", "cy", "cz").agg(F.count(F.lit(1)).alias("n"), *ends).checkpoint()
    sizes = finest.agg(*[F.count_distinct(_cell(level)) for level in range(TOP_LEVEL)]).first()
    level = next((level for level in range(TOP_LEVEL) if sizes[level] <= FIRST_CELLS), TOP_LEVEL)

    places = points.select("lat", "lon").distinct().withColumns(space_point("lat", "lon")).withColumn(
        "point", F.monotonically_increasing_id()).checkpoint()
    total, parent, searches = places.count(), F.lit(0).cast("long"), places.withColumn("parent", F.lit(0).cast("long"))
    tasks = -(-total // POINTS_AT_ONCE)

    def by_point(rows: DataFrame) -> DataFrame:
        """Rows dealt out by point, to more tasks than the session has partitions if there are many points."""
        usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return rows.repartition(tasks, "point") if tasks > usual else rows

    each_point = Window.partitionBy("point")
    held = F.sum("n").over(each_point.orderBy("far").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    while True:
        cells = finest.groupBy(parent.alias("parent"), _cell(level).alias("cell")).agg(
            F.sum("n").alias("n"), *[getattr(F, name[2:])(name).alias(name) for name in BOX])
        if "cell" not in searches.columns:
            cells = F.broadcast(cells)  # at most FIRST_CELLS rows
        enough = (by_point(searches.drop("cell").join(cells, "parent").withColumns(_distances_to_box()))
                  .withColumn("_held", held).withColumn("_bound", F.min(F.when(F.col("_held") >= k, F.col("far"))).over(each_point)))
        # Distances are compared in whole metres, so one metre more may still tie.
        searches = (enough.filter(F.col("_bound").isNull() | (F.col("near") <= F.col("_bound") + 1))
                    .select("point", "lat", "lon", "x", "y", "z", "cell", "n").checkpoint())
        if level == 0 or (searches.agg(F.sum("n")).first()[0] or 0) <= CANDIDATES * total:
            break
        searches, parent, level = searches.drop("n").withColumn("parent", F.col("cell")), _cell(level), level - 1

    found = spots.select(_cell(level).alias("cell"), "report_id", "occurred_on", "offense_id",
                         F.col("lat").alias("_lat"), F.col("lon").alias("_lon"))
    order = each_point.orderBy("distance_m", "report_id")
    return (by_point(searches.select("point", "lat", "lon", "cell").join(found, "cell")
                     .withColumn("distance_m", distance_m("lat", "lon", "_lat", "_lon")))
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("lat", "lon", "rank", "report_id", "occurred_on", "offense_id", "distance_m"))


def nearest_incidents_for_requests(requests: DataFrame, raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` reported incidents nearest to every request's point.  Each different point is searched once."""
    asked = request_points(requests).filter(is_place("lat", "lon")).select("request_id", "lat", "lon")
    return asked.join(nearest_incidents(asked, placed_reports(raw), k), ["lat", "lon"]).select(
        "request_id", "rank", "report_id", "occurred_on", "offense_id", "distance_m")


# --- near repeats ------------------------------------------------------------------------------

def _whole(value: Column | str) -> Column:
    """As a whole number whose cube still fits."""
    return (F.col(value) if isinstance(value, str) else value).cast("decimal(12,0)")


# Incidents are compared within blocks of cells this many times as wide as the reach; those of one cell stay together.
BLOCK_REACH, BLOCK_ROWS = 16, 50_000
# At most about so many candidates are measured at once.
MEASURED_AT_ONCE = 2_000_000


def _count_near(metres: int, days: int):
    """Function that counts, for the places at home in a block, the incidents near and both near and soon."""
    reach = metres + 1.0
    straight = 2 * EARTH_RADIUS_M * np.sin((metres + 0.5) / (2 * EARTH_RADIUS_M))  # rounds to more than ``metres``

    def spread(first: np.ndarray, last: np.ndarray):
        """Batches of (i, j) for each i and every j in first[i]..last[i] - 1."""
        counts = last - first
        cuts = np.searchsorted(np.cumsum(counts), np.arange(0, counts.sum() + 1, MEASURED_AT_ONCE), "left")
        for start, end in itertools.pairwise(np.unique([0, *cuts, len(counts)])):
            sizes = counts[start:end]
            i = np.repeat(np.arange(start, end), sizes)
            yield i, np.arange(len(i)) - np.repeat(np.cumsum(sizes) - sizes - first[start:end], sizes)

    def starts(*columns: np.ndarray) -> np.ndarray:
        """Whether each row of sorted columns differs from the one before."""
        changed = np.ones(len(columns[0]), bool)
        changed[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
        return changed

    def count(table: pa.Table) -> pa.Table:
        names = ("offense_id", "cx", "cy", "cz", "lat", "lon", "day", "n", "home")
        columns = [table[name].to_numpy() for name in names]
        order = np.lexsort([columns[i] for i in (6, 5, 4, 3, 2, 1, 0)])
        offense, cx, cy, cz, lat, lon, day, n, home = (column[order] for column in columns)
        new_cell, new_place = starts(offense, cx, cy, cz), starts(offense, cx, cy, cz, lat, lon)
        first = np.flatnonzero(new_place)
        end, held = np.append(first[1:], len(n)), np.add.reduceat(n, first)
        # Incidents up to each row, and a key by which rows of a place and a range of days are found.
        before, span = np.concatenate([[0], np.cumsum(n)]), int(day.max() - day.min()) + 2 * days + 2
        dated = (np.cumsum(new_place) - 1) * span + (day - day.min() + days)

        # Within a cell of the block, places are sorted by a grid as fine as the reach, and by height in it.
        up, along = np.radians(lat[first]), np.radians(lon[first])
        spot = EARTH_RADIUS_M * np.stack([np.cos(up) * np.cos(along), np.cos(up) * np.sin(along), np.sin(up)])
        corner = np.stack([cx[first], cy[first], cz[first]]) * (BLOCK_REACH * reach)
        x, y, z = np.floor((spot - corner) / reach * [[1], [1], [64]]).astype("int64") + [[2], [2], [256]]
        key = (((np.cumsum(new_cell)[first] - 1) * 32 + x) * 32 + y) * 2048 + z
        by_key, mine = np.argsort(key, kind="stable"), np.flatnonzero(home[first])
        sorted_key, around, both = key[by_key], np.zeros(len(first), "int64"), np.zeros(len(first), "int64")
        for dx, dy in itertools.product((-1, 0, 1), repeat=2):
            column = key[mine] + (dx * 32 + dy) * 2048
            for i, j in spread(np.searchsorted(sorted_key, column - 65), np.searchsorted(sorted_key, column + 65, "right")):
                p, q = mine[i], by_key[j]
                near = ((spot[:, p] - spot[:, q]) ** 2).sum(axis=0) < straight * straight
                p, q = p[near], q[near]
                np.add.at(around, p, held[q])
                for pair, row in spread(first[p], end[p]):
                    at = q[pair] * span + (day[row] - day.min() + days)
                    soon = before[np.searchsorted(dated, at + days, "right")] - before[np.searchsorted(dated, at - days)]
                    np.add.at(both, p[pair], n[row] * soon)
        return pa.table({"offense_id": offense[first][mine], "n": held[mine], "around": around[mine], "both": both[mine]})

    return count


def _in_blocks(spots: DataFrame, metres: int) -> DataFrame:
    """Every spot in the wide cell that it lies in, ``home``, and if it is close to a side, in the cells beyond."""
    reach, cells = metres + 1.0, ["cx", "cy", "cz"]
    width = BLOCK_REACH * reach
    placed = (spots.withColumns(space_point("lat", "lon"))
              .withColumns({f"own_{name}": own[0] for name, own in space_cells(width).items()})
              .withColumns(space_cells(width, reach)))
    for cell in cells:
        placed = placed.withColumn(cell, F.explode(cell))
    at_home = reduce(Column.__and__, [F.col(cell) == F.col(f"own_{cell}") for cell in cells])
    return placed.select("offense_id", *cells, "lat", "lon", "day", "n", at_home.alias("home"))


def _near_partners(spots: DataFrame, metres: int, days: int) -> DataFrame:
    """Per offense and place: its incidents n, how many are near each (``around``), and pairs near and soon (``both``).

    ``spots`` have offense_id, lat, lon, day and n.  Each incident meets itself too.
    """
    block = F.pmod(F.xxhash64("offense_id", "cx", "cy", "cz"), F.lit(1 + spots.count() // BLOCK_ROWS))
    return (_in_blocks(spots, metres).groupBy(block.alias("block"))
            .applyInArrow(_count_near(metres, days), "offense_id int, n long, around long, both long"))


def _against_chance():
    """Column function for the mean of a pair count over all ways to deal an offense's dates, and its z-score."""
    @F.udf("expected double, z_score double")
    def judge(n, near, near_forks, soon, soon_forks, both):
        # Forks are ordered pairs of different near (or soon) pairs that share an incident.  Two near pairs are
        # one pair, share an incident, or share none, and are both soon as often as two soon pairs are alike.
        n, near, near_forks, soon, soon_forks = (int(value) for value in (n, near, near_forks, soon, soon_forks))
        mean = Fraction(near * soon, comb(n, 2))
        square = mean
        if n > 2:
            square += Fraction(near_forks * soon_forks, n * (n - 1) * (n - 2))
        if n > 3:
            square += Fraction((near * near - near - near_forks) * (soon * soon - soon - soon_forks),
                               comb(n, 2) * comb(n - 2, 2))
        variance = square - mean * mean
        return float(mean), float(both - mean) / sqrt(variance) if variance else None

    return judge


def near_repeat_incidents(raw: DataFrame, metres: int = REPEAT_M, days: int = REPEAT_DAYS) -> DataFrame:
    """Per offense, pairs of incidents that are near, soon after one another, and both, against chance.

    ``expected`` and ``z_score`` are exact: they follow from how many near and soon partners each incident
    has, so no dates need to be shuffled.  Pairs are counted where they meet and never listed.
    """
    checkpoint_root(raw.sparkSession)
    spots = (placed_reports(raw).filter("offense_id IS NOT NULL")
             .groupBy("offense_id", "lat", "lon", F.unix_date("occurred_on").alias("day")).agg(F.count(F.lit(1)).alias("n")).checkpoint())

    def totals(partners: Column, pairs: str, forks: str) -> list[Column]:
        others = _whole(partners - 1)
        return [F.sum(_whole("n") * others).alias(pairs), F.sum(_whole("n") * others * _whole(partners - 2)).alias(forks)]

    week = Window.partitionBy("offense_id").orderBy("day").rangeBetween(-days, days)
    soon = (spots.groupBy("offense_id", "day").agg(F.sum("n").alias("n")).withColumn("around", F.sum("n").over(week))
            .groupBy("offense_id").agg(F.sum("n").alias("reports"), *totals(F.col("around"), "soon", "soon_forks")))
    # Each incident meets itself once.
    near = (_near_partners(spots, metres, days).groupBy("offense_id")
            .agg(*totals(F.col("around"), "near", "near_forks"), F.sum(_whole("both")).alias("both")))

    counted = soon.filter("reports > 1").join(near, "offense_id").select(
        "offense_id", "reports", (F.col("near") / 2).cast("long").alias("near_pairs"), "near_forks",
        (F.col("soon") / 2).cast("long").alias("soon_pairs"), "soon_forks",
        ((F.col("both") - F.col("reports")) / 2).cast("long").alias("near_soon_pairs"))
    return counted.withColumn("chance", _against_chance()("reports", "near_pairs", "near_forks", "soon_pairs", "soon_forks", "near_soon_pairs")).select(
        "offense_id", "reports", "near_pairs", "soon_pairs", "near_soon_pairs", "chance.expected", "chance.z_score")


# --- requests near new reports -----------------------------------------------------------------

# A request is warned of incidents reported on its day or in this many days before it, within this distance.
NEWS_DAYS, NEWS_M = 7, 500
# Wider cells mean fewer copies of a request, and more distances to measure.
NEWS_CELL_M = 1_000


def reported_incidents(raw: DataFrame) -> DataFrame:
    """Report lines that are incidents at a known place, with the day of the report."""
    # Taken out of an array, so that the filter doesn't parse each text again wherever it names a column.
    parsed = F.explode(F.array(F.struct(
        parse_date("date_occurred").alias("occurred_on"), parse_us_date("date_reported").alias("day"),
        parse_point("location").alias("point"))))
    lines = raw.select("report_id", F.col("crime_code").alias("offense_id"), parsed.alias("parsed")).select(
        "report_id", "parsed.occurred_on", "offense_id", "parsed.day", "parsed.point.lat", "parsed.point.lon")
    return lines.filter(kept_line() & is_place("lat", "lon") & F.col("day").isNotNull())


def requests_for_news(requests: DataFrame) -> DataFrame:
    """Location requests with known points, and their local day."""
    day = F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(LOCAL_ZONE), F.col("received_at").cast("timestamp_ntz")))
    return (requests.select("request_id", parse_decimal("latitude").alias("lat"), parse_decimal("longitude").alias("lon"), day.alias("day"))
            .filter(is_place("lat", "lon") & F.col("day").isNotNull()))


def match_news(asked: DataFrame, reported: DataFrame) -> DataFrame:
    """Different matches of requests with the incidents newly reported near them.

    Takes rows as ``requests_for_news`` and ``reported_incidents`` return them.  Both sides meet in a cell and a
    span of days.  Matches can outnumber both tables by far, so copies are dropped before the join: only
    incidents reported for several days or places can match a request twice.
    """
    cells, span = ["cx", "cy", "cz"], NEWS_DAYS + 1
    incident = ["report_id", "occurred_on", "offense_id"]
    first, last = (F.floor(F.unix_date(day) / span) for day in (F.date_sub("day", NEWS_DAYS), F.col("day")))
    searched = (asked.distinct().withColumns(space_point("lat", "lon")).withColumns(space_cells(NEWS_CELL_M, NEWS_M + 1))
                .withColumn("span", F.explode(F.sequence(first, last))))
    for axis in cells:
        searched = searched.withColumn(axis, F.explode(axis))
    searched = searched.select("request_id", "span", *cells, *[F.col(name).alias(f"_{name}") for name in ("day", "lat", "lon")])
    placed = (reported.repartition(*incident).distinct()
              .withColumn("versions", F.count(F.lit(1)).over(Window.partitionBy(*incident)))
              .withColumns(space_point("lat", "lon"))
              .withColumns({name: own[0] for name, own in space_cells(NEWS_CELL_M).items()})
              .withColumn("span", last).drop("x", "y", "z"))

    def matches(lines: DataFrame) -> DataFrame:
        # Both sides grow with the tables, though the requests look small on disk: never broadcast them.
        # The difference in latitude alone rules out most places, before distances are measured.
        return (searched.join(lines.hint("merge"), ["span", *cells])
                .filter(F.col("day").between(F.date_sub("_day", NEWS_DAYS), F.col("_day"))
                        & (F.abs(F.col("lat") - F.col("_lat")) <= degrees((NEWS_M + 1) / EARTH_RADIUS_M)))
                .filter(distance_m("lat", "lon", "_lat", "_lon") <= NEWS_M)
                .select("request_id", *incident))

    found = matches(placed.filter("versions = 1")).unionByName(matches(placed.filter("versions > 1")).distinct())
    # The copies of a request are alike; should some differ, they can match an incident twice as well.
    alike = asked.distinct().groupBy("request_id").count().filter("count > 1").isEmpty()
    return found if alike else found.distinct()


# Reference SQL (DuckDB dialect): every request's point against every report.
_DISTANCE = """CAST(round(2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(r.lat - q.lat) / 2), 2)
         + cos(radians(q.lat)) * cos(radians(r.lat)) * pow(sin(radians(r.lon - q.lon) / 2), 2))))) AS BIGINT)"""
_PLACE = "abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0)"

_ASKED = r"""asked AS (SELECT DISTINCT request_id, received_at, CAST(trim(latitude) AS DOUBLE) AS lat, CAST(trim(longitude) AS DOUBLE) AS lon
          FROM location_requests
          WHERE regexp_matches(trim(latitude), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
            AND regexp_matches(trim(longitude), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'))"""

NEAREST_INCIDENTS_FOR_REQUESTS_SQL = (
    "WITH current_reports AS (" + MERGE_REPORT_REVISIONS_SQL + "),\n"
    + PREPARED_FACTS_SQL.strip().replace("FROM incident_reports", "FROM current_reports")) + r""",
reports AS (SELECT report_id, occurred_on, offense_id, lat, lon FROM facts WHERE """ + _PLACE + r"""),
""" + _ASKED + r""",
places AS (SELECT DISTINCT lat, lon FROM asked WHERE """ + _PLACE + """),
ranked AS (SELECT q.lat, q.lon, r.report_id, r.occurred_on, r.offense_id, """ + _DISTANCE + """ AS distance_m,
                  row_number() OVER (PARTITION BY q.lat, q.lon ORDER BY """ + _DISTANCE + """, r.report_id) AS rank
           FROM places q CROSS JOIN reports r QUALIFY rank <= 10)
SELECT request_id, CAST(rank AS INTEGER) AS rank, report_id, occurred_on, offense_id, distance_m
FROM asked JOIN ranked USING (lat, lon)"""


MATCH_NEWS_SQL = "WITH " + PREPARED_FACTS_SQL.strip() + r""",
""" + _ASKED + r""",
q AS (SELECT request_id, lat, lon, CAST(timezone('America/Los_Angeles', timezone('UTC', CAST(received_at AS TIMESTAMP))) AS DATE) AS day
      FROM asked WHERE """ + _PLACE + r"""),
r AS (SELECT DISTINCT report_id, p_date AS occurred_on, crime_code AS offense_id, CAST(s_lat AS DOUBLE) AS lat, CAST(s_lon AS DOUBLE) AS lon,
             CAST(try_strptime(date_reported, '%m/%d/%Y') AS DATE) AS day
      FROM checked_lines WHERE p_date IS NOT NULL AND point_ok = 1
        AND regexp_full_match(date_reported, '[0-9]{2}/[0-9]{2}/[0-9]{4}'))
SELECT DISTINCT request_id, report_id, occurred_on, offense_id
FROM q JOIN r ON r.day BETWEEN q.day - 7 AND q.day
WHERE abs(r.lat) <= 90 AND abs(r.lon) <= 180 AND NOT (r.lat = 0 AND r.lon = 0) AND """ + _DISTANCE + """ <= 500"""
