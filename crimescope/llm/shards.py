"""Shards of near equal size by k-d tree partitioning over document metadata.

The tree splits all rows at a weighted median along the widest dimension, then splits each part in
the same way, until the leaves reach the target bytes.  Every level is a few aggregates over a
narrow table, for all of its nodes at once; the driver sees one row a node.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crimescope.llm.tables import columns_of, read_table
from crimescope.session import checkpoint_root

SHARDS = 8
SCALE_BITS, TIE_BITS, ROUND_BITS = 30, 32, 12
TOLERANCE = 0.0005
ROWS_A_CHUNK = 250_000


def _axes(rows: DataFrame, dimensions: dict[str, Column]) -> tuple[DataFrame, int]:
    """Each row as a struct with its size and its axes: each dimension scaled to 30 bits, then 32 bits of a hash that parts ties.

    Also returns the bytes of all rows.
    """
    valued = rows.select(F.struct("*").alias("row"), "row_key", "size", *[column.cast("double").alias(f"_{name}") for name, column in dimensions.items()])
    bounds = valued.agg(F.sum("size").alias("bytes"), *[f(f"_{name}").alias(f"{f.__name__}_{name}")
                                                        for name in dimensions for f in (F.min, F.max)]).first()
    tie = F.shiftrightunsigned(F.xxhash64("row_key", "size"), 64 - TIE_BITS)
    axes = []
    for name in dimensions:
        low, high = bounds[f"min_{name}"], bounds[f"max_{name}"]
        share = (F.col(f"_{name}") - low) / (high - low) if low is not None and high > low else F.lit(0.0)
        step = F.floor(F.coalesce(F.nanvl(share, F.lit(0.0)), F.lit(0.0)) * ((1 << SCALE_BITS) - 1)).cast("long")
        axes.append(F.shiftleft(step, TIE_BITS).bitwiseOR(tie))
    return valued.withColumn("axes", F.array(*axes)).select("row", "size", "axes"), bounds["bytes"] or 0


def _cuts(rows: DataFrame, nodes: dict[int, int], dimensions: int) -> list[tuple[int, int, int]]:
    """(node, dimension, cut) for each node of `nodes`, which has the leaves below each.

    The cut parts the node's bytes as its leaves are parted.  It is closed in on by histograms, each
    over the bucket of the one before that holds the wanted share.
    """
    axis = [F.get("axes", F.lit(i)) for i in range(dimensions)]
    found = rows.groupBy("node").agg(F.sum("size").alias("bytes"), *[
        f(a).alias(f"{f.__name__}{i}") for i, a in enumerate(axis) for f in (F.min, F.max)]).collect()
    open_cuts, cuts = {}, []
    for row in found:
        if nodes.get(row["node"], 1) > 1:
            widest = max(range(dimensions), key=lambda i: row[f"max{i}"] - row[f"min{i}"])
            low, high = row[f"min{widest}"], row[f"max{widest}"] + 1
            leaves = nodes[row["node"]]
            open_cuts[row["node"]] = (widest, low, high, row["bytes"] * (leaves // 2) / leaves, row["bytes"])
    while open_cuts:
        # Buckets are powers of two wide, so that finding one is a shift.
        state = [(node, d, low, max(0, (high - low - 1).bit_length() - ROUND_BITS), high, float(wanted))
                 for node, (d, low, high, wanted, _) in open_cuts.items()]
        table = rows.sparkSession.createDataFrame(
            state, "node long, dimension int, low long, width int, high long, wanted double")
        value = F.get("axes", F.col("dimension"))
        sums = (rows.join(F.broadcast(table), "node").filter((value >= F.col("low")) & (value < F.col("high")))
                .groupBy("node", F.expr("shiftright(axes[dimension] - low, width)").alias("bucket"))
                .agg(F.sum("size").alias("bytes"), F.first("wanted").alias("wanted"), F.first("width").alias("width")))
        upto = F.sum("bytes").over(Window.partitionBy("node").orderBy("bucket"))
        crossing = (sums.withColumn("upto", upto).filter(F.col("upto") >= F.col("wanted"))
                    .groupBy("node").agg(F.min(F.struct("bucket", "upto", "bytes", "width")).alias("at")).collect())
        for row in crossing:
            node, at = row["node"], row["at"]
            d, low, high, wanted, total = open_cuts.pop(node)
            start = low + (at["bucket"] << at["width"])
            end = min(high, start + (1 << at["width"]))
            before = at["upto"] - at["bytes"]
            if at["width"] == 0 or at["bytes"] <= TOLERANCE * total:
                cuts.append((node, d, end if at["upto"] - wanted < wanted - before else start))
            else:
                open_cuts[node] = (d, start, end, wanted - before, total)
    return cuts


def kd_shards(rows: DataFrame, dimensions: dict[str, Column], target_bytes: int | None = None,
              shards: int | None = None) -> DataFrame:
    """Add shard (from 0) to `rows`, which must have row_key and size (bytes, not null).

    Give the target size of a shard or their number.  `dimensions` are numeric columns of metadata;
    null and not-a-number count as their smallest value.  Rows with equal metadata are parted by a
    hash of row_key and size, so a value that a third of all rows share is no obstacle; only rows
    equal in those too, such as repeated rows, stay together.  No rows give no shards.  All other columns
    are kept, but for one called shard, which gives way.
    """
    checkpoint_root(rows.sparkSession)
    placed, total = _axes(rows, dimensions)
    leaves = shards or max(1, math.ceil(total / target_bytes))
    placed, nodes = placed.withColumn("node", F.lit(0).cast("long")).checkpoint(), {0: leaves}
    # Nodes are named by the first shard below them.
    while any(n > 1 for n in nodes.values()):
        cuts = _cuts(placed, nodes, len(dimensions))
        table = rows.sparkSession.createDataFrame(
            [(node, d, cut, nodes[node] // 2) for node, d, cut in cuts], "node long, dimension int, cut long, left long")
        beyond = F.get("axes", F.col("dimension")) >= F.col("cut")
        placed = (placed.join(F.broadcast(table), "node", "left")
                  .withColumn("node", F.col("node") + F.when(beyond, F.col("left")).otherwise(0))
                  .drop("dimension", "cut", "left").checkpoint())
        nodes = {name: n for node, count in nodes.items()
                 for name, n in ([(node, count // 2), (node + count // 2, count - count // 2)] if count > 1
                                 else [(node, count)])}
    return placed.select(*columns_of("row", rows, "shard"), F.col("node").cast("int").alias("shard"))


def number_slots(rows: DataFrame, count: int) -> DataFrame:
    """Add slot, which numbers the rows of each shard from 0 without gaps.

    Rows are numbered within chunks of bounded size, and the sizes of a shard's chunks before it give
    each chunk its first number.  `count` is the number of rows.  A column that is called slot gives way.
    """
    chunks = max(64, count // ROWS_A_CHUNK)
    dealt = rows.select(F.struct("*").alias("row"), "shard", "row_key").withColumn("chunk", F.pmod(F.xxhash64("row_key", "row.size"), F.lit(chunks)))
    earlier = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (dealt.groupBy("shard", "chunk").count()
              .select("shard", "chunk", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first")))
    place = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("row_key"))
    return (dealt.withColumn("place", place).join(firsts, ["shard", "chunk"])
            .select(*columns_of("row", rows, "slot"), (F.col("first") + F.col("place") - 1).alias("slot")))


def shard_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of near equal bytes, split by id, length and source."""
    text = F.col("text").cast("string")
    rows = read_table(spark, data_dir, "documents").select(
        F.col("doc_id").alias("row_key"), "n_chars", "source",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"))
    placed = kd_shards(rows, {"id": F.col("row_key"), "chars": F.col("n_chars"),
                              "source": F.crc32(F.col("source").cast("binary"))}, shards=SHARDS).checkpoint()
    return number_slots(placed, placed.count()).select(
        F.col("row_key").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        "slot", F.lit(None).cast("int").alias("grown_shard"))
