"""Which method codes the incidents' reports name together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimescope.session import checkpoint_root

# A set of codes is frequent if at least one in this many coded incidents has it.
ONE_IN = 2000


def method_code_sets(raw: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """Sets of two or more method codes that at least one in ``one_in`` coded incidents has.

    Per set: its codes in order, how many incidents have them all, and ``lift``, that number against the
    one expected if each code came up on its own.  An incident has the codes of all lines with its report
    id; lines without an id are left out.  Sets grow by one code at a time, and only frequent ones grow on,
    so that the others are counted but never kept.  Incidents with the same codes are counted together.
    """
    checkpoint_root(raw.sparkSession)
    texts = raw.filter("report_id IS NOT NULL AND mo_codes IS NOT NULL").groupBy("report_id").agg(
        F.concat_ws(" ", F.collect_list("mo_codes")).alias("codes"))
    codes = F.array_sort(F.array_distinct(F.filter(F.split("codes", " +"), lambda code: code != "")))
    coded = (texts.select(codes.alias("rest")).filter(F.size("rest") > 0)
             .groupBy("rest").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    total = coded.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    # Each row stands for a set that incidents have; ``rest`` are their codes after the set's last one.
    held, levels = coded.withColumn("codes", F.array().cast("array<string>")), []
    while True:
        grown = held.select("codes", "n", "rest", F.posexplode("rest").alias("at", "code")).select(
            F.array_append("codes", F.col("code")).alias("codes"), "n",
            F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"))
        frequent = (grown.groupBy("codes").agg(F.sum("n").alias("incidents"))
                    .filter(F.col("incidents") * one_in >= total).checkpoint())
        levels.append(frequent)
        if frequent.isEmpty():
            break
        # Shares add up to the codes of an average incident, so the number of frequent sets doesn't grow with the input.
        held = grown.filter(F.size("rest") > 0).join(F.broadcast(frequent.select("codes")), "codes", "left_semi")

    alone = levels[0].select(F.col("codes")[0].alias("code"), (F.col("incidents") / total).alias("share"))
    found = reduce(DataFrame.unionByName, levels[1:] or levels)
    chance = (found.select("codes", "incidents", F.explode("codes").alias("code"))
              .join(alone, "code").groupBy("codes", "incidents").agg(F.product("share").alias("chance")))
    return chance.select(F.concat_ws(" ", "codes").alias("codes"), F.size("codes").alias("n_codes"), "incidents",
                         (F.col("incidents") / (F.col("chance") * total)).alias("lift"))


# Reference SQL (DuckDB dialect): every subset of every incident's codes is formed and counted.
METHOD_CODE_SETS_SQL = f"""
WITH RECURSIVE coded AS (
  SELECT DISTINCT report_id, code FROM (SELECT report_id, unnest(string_split(mo_codes, ' ')) AS code FROM incident_reports)
  WHERE code != '' AND report_id IS NOT NULL),
total AS (SELECT count(DISTINCT report_id) AS n FROM coded),
subsets(report_id, codes, last) AS (
  SELECT report_id, [code], code FROM coded
  UNION ALL
  SELECT s.report_id, list_append(s.codes, c.code), c.code FROM subsets s JOIN coded c ON c.report_id = s.report_id AND c.code > s.last),
counted AS (SELECT codes, count(*) AS incidents FROM subsets GROUP BY codes),
frequent AS (SELECT codes, incidents, unnest(codes) AS code FROM counted, total WHERE len(codes) > 1 AND incidents * {ONE_IN} >= n)
SELECT array_to_string(f.codes, ' ') AS codes, CAST(len(f.codes) AS INTEGER) AS n_codes, f.incidents,
       f.incidents / (product(a.incidents / n) * any_value(n)) AS lift
FROM frequent f JOIN counted a ON a.codes = [f.code], total GROUP BY f.codes, f.incidents"""
