"""Where and when incidents pile up: boxes with more incidents than before, and bursts at one address."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crimescope.functions.sphere import is_place
from crimescope.plans.prepare import INCIDENTS_SQL
from crimescope.session import checkpoint_root

# Boxes are made of grid cells this wide, and compare this many days with all days before them.
SCAN_CELL_DEGREES, SCAN_DAYS = 0.02, 28

# Incidents at one address belong to one burst while no gap between them reaches this many days.
BURST_GAP_DAYS, BURST_INCIDENTS = 7, 3


def area_scan_statistic(facts: DataFrame, cell_degrees: float = SCAN_CELL_DEGREES, days: int = SCAN_DAYS) -> DataFrame:
    """Per offense, the box in which the last ``days`` had most incidents beyond what the days before foretell.

    A box's expected incidents are its share of the offense's earlier ones, times the recent ones; ``excess``
    is what goes beyond that.  Summed-area tables over each offense's grid give the sum of any box from its
    corners, and running minima find the best west edge for every other three, so each box is weighed though
    few are formed.  Rows grow with the third power of the grid's height and width, not with the incidents.
    Ties go to the smaller south, then north, west and east edge.  Offenses without earlier incidents, or
    without any excess, have no row.
    """
    checkpoint_root(facts.sparkSession)
    counts = (facts.filter(F.col("offense_id").isNotNull() & is_place("lat", "lon"))
              .groupBy("offense_id", "occurred_on", F.floor(F.col("lat") / cell_degrees).cast("int").alias("y"),
                       F.floor(F.col("lon") / cell_degrees).cast("int").alias("x")).agg(F.count(F.lit(1)).alias("n")).checkpoint())
    last = counts.agg(F.max("occurred_on")).first()[0]
    is_recent = F.col("occurred_on") > F.date_sub(F.lit(last).cast("date"), days)
    cells = counts.groupBy("offense_id", "y", "x").agg(
        F.coalesce(F.sum(F.when(is_recent, F.col("n"))), F.lit(0)).cast("decimal(12,0)").alias("recent"),
        F.coalesce(F.sum(F.when(~is_recent, F.col("n"))), F.lit(0)).cast("decimal(12,0)").alias("past"))
    totals = cells.groupBy("offense_id").agg(
        F.sum("recent").cast("decimal(12,0)").alias("all_recent"), F.sum("past").cast("decimal(12,0)").alias("all_past"),
        F.collect_set("y").alias("ys"), F.collect_set("x").alias("xs")).filter("all_past > 0")
    # In whole numbers, a cell's excess times all earlier incidents.
    grid = (totals.withColumn("y", F.explode("ys")).withColumn("x", F.explode("xs")).drop("ys", "xs")
            .join(cells, ["offense_id", "y", "x"], "left").fillna(0, ["recent", "past"])
            .withColumn("weight", F.col("recent") * F.col("all_past") - F.col("past") * F.col("all_recent")))
    along = Window.partitionBy("offense_id", "y").orderBy("x")
    upward = Window.partitionBy("offense_id", "x").orderBy("y")
    table = (grid.withColumns({"weight": F.sum("weight").over(along), "recent": F.sum("recent").over(along)})
             .withColumns({"weight": F.sum("weight").over(upward), "recent": F.sum("recent").over(upward)})
             .select("offense_id", "all_past", "x", "y", F.struct("weight", "recent").alias("north"),
                     F.lag(F.struct("weight", "recent")).over(upward).alias("south")).checkpoint())
    south = table.select("offense_id", "x", F.col("y").alias("south_y"), "south")
    strips = (table.drop("south").join(south, ["offense_id", "x"]).filter("south_y <= y")
              .withColumns({name: F.col(f"north.{name}") - F.coalesce(F.col(f"south.{name}"), F.lit(0)) for name in ("weight", "recent")}))
    strip = Window.partitionBy("offense_id", "south_y", "y").orderBy("x")
    # The sums up to each column, and where a box may begin: after the column up to which they are least.
    start = F.struct(F.col("before").alias("weight"), F.col("x").alias("west"), F.col("recent_before").alias("recent"))
    boxes = (strips.withColumns({"before": F.coalesce(F.lag("weight").over(strip), F.lit(0)),
                                 "recent_before": F.coalesce(F.lag("recent").over(strip), F.lit(0))})
             .withColumn("start", F.min(start).over(strip))
             .withColumn("excess", F.col("weight") - F.col("start.weight")))
    best = F.min(F.struct((-F.col("excess")).alias("excess"), "south_y", "y", F.col("start.west").alias("west"), F.col("x").alias("east"),
                          (F.col("recent") - F.col("start.recent")).alias("recent"), "all_past"))
    found = boxes.groupBy("offense_id").agg(best.alias("b")).filter("b.excess < 0")
    excess = -F.col("b.excess").cast("double") / F.col("b.all_past").cast("double")
    return found.select(
        "offense_id", (F.col("b.south_y") * cell_degrees).alias("lat_min"), ((F.col("b.y") + 1) * cell_degrees).alias("lat_max"),
        (F.col("b.west") * cell_degrees).alias("lon_min"), ((F.col("b.east") + 1) * cell_degrees).alias("lon_max"),
        F.col("b.recent").cast("long").alias("incidents"), (F.col("b.recent").cast("double") - excess).alias("expected"),
        excess.alias("excess"))


def incident_bursts_by_address(facts: DataFrame, gap_days: int = BURST_GAP_DAYS, incidents: int = BURST_INCIDENTS) -> DataFrame:
    """Runs of incidents at one address with less than ``gap_days`` between each and the next.

    One row per run of at least ``incidents``: its first and last day and its size.  Runs of spaces in an
    address count as one, and incidents without an address are left out.  Days are counted before they are
    put in order, so an address is sorted by the days on which anything happened there.
    """
    address = F.trim(F.regexp_replace("address", " +", " "))
    days = (facts.filter(F.length(address) > 0).groupBy(address.alias("address"), "occurred_on").agg(F.count(F.lit(1)).alias("n")))
    in_order = Window.partitionBy("address").orderBy("occurred_on")
    starts = F.coalesce(F.datediff("occurred_on", F.lag("occurred_on").over(in_order)) >= gap_days, F.lit(True))
    return (days.withColumn("_starts", starts.cast("int")).withColumn("_burst", F.sum("_starts").over(in_order))
            .groupBy("address", "_burst").agg(F.min("occurred_on").alias("first_day"), F.max("occurred_on").alias("last_day"),
                                              F.sum("n").alias("incidents"))
            .filter(F.col("incidents") >= incidents).drop("_burst"))


# Reference SQL (DuckDB dialect): a burst's days are found from each of its first days on.
INCIDENT_BURSTS_BY_ADDRESS_SQL = INCIDENTS_SQL + """,
days AS (SELECT trim(regexp_replace(address, ' +', ' ', 'g')) AS address, occurred_on, count(*) AS n FROM facts
         WHERE length(trim(address)) > 0 GROUP BY ALL),
edges AS (SELECT address, occurred_on AS first_day,
                 (SELECT min(e.occurred_on) FROM days e WHERE e.address = d.address AND e.occurred_on >= d.occurred_on
                    AND NOT EXISTS (SELECT 1 FROM days f WHERE f.address = e.address AND f.occurred_on > e.occurred_on
                                      AND f.occurred_on < e.occurred_on + 7)) AS last_day
          FROM days d WHERE NOT EXISTS (SELECT 1 FROM days b WHERE b.address = d.address AND b.occurred_on < d.occurred_on
                                          AND b.occurred_on > d.occurred_on - 7))
SELECT address, first_day, last_day, CAST(sum(n) AS BIGINT) AS incidents
FROM edges JOIN days USING (address) WHERE occurred_on BETWEEN first_day AND last_day
GROUP BY address, first_day, last_day HAVING sum(n) >= 3"""
