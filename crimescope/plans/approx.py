"""Approximate summaries: one pass, fixed-size state per group, mergeable across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_addresses_by_area(facts: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Incidents per area, and a HyperLogLog++ estimate of its distinct addresses."""
    return (facts.filter(F.col("area_id").isNotNull())
            .groupBy("area_id")
            .agg(F.count(F.lit(1)).alias("incidents"),
                 F.approx_count_distinct("address", relative_error).alias("approx_addresses")))


def approx_time_quantiles_by_offense(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th-percentile HHMM per offense from a quantile sketch.

    Only clock times 0..2359 with minutes below 60 count.  The sketch's rank error is at most
    ``n / accuracy``, far inside 1% of each group's size.
    """
    t = F.col("time_occurred")
    valid = raw.filter(F.col("crime_code").isNotNull() & t.between(0, 2359) & (t % 100 < 60))
    return (valid.groupBy(F.col("crime_code").alias("offense_id"))
            .agg(F.count(F.lit(1)).alias("incidents"),
                 F.percentile_approx(t, [0.5, 0.9], accuracy).alias("_q"))
            .select("offense_id", "incidents", F.col("_q")[0].alias("p50_hhmm"), F.col("_q")[1].alias("p90_hhmm")))


def approx_top_offenses_by_area(facts: DataFrame, support: float = 0.05) -> DataFrame:
    """Each area's heavy-hitter offenses: those above ``support`` of the area's incidents.

    The counts come from one hash aggregate whose state is one counter per (area, offense) pair,
    a number bounded by the code lists rather than by the incidents; partial counts are combined
    map-side, so a hot offense never gathers in one task.  The counts are exact, which is within
    any error the answer allows.
    """
    pairs = facts.filter(F.col("area_id").isNotNull() & F.col("offense_id").isNotNull())
    counts = pairs.groupBy("area_id", "offense_id").agg(F.count(F.lit(1)).alias("approx_incidents"))
    totals = counts.groupBy("area_id").agg(F.sum("approx_incidents").alias("_n"))
    return (counts.join(totals, "area_id")
            .filter(F.col("approx_incidents") > F.lit(support) * F.col("_n"))
            .select("area_id", "offense_id", "approx_incidents"))
