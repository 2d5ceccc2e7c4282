"""Window operators: shares of a total and gap-free sequential ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from crimescope.session import checkpoint_root

_LOCAL_BITS = 33

# Rows that one task sorts: a few hundred megabytes of incidents.
ROWS_PER_TASK = 2_000_000


def share_of_total(df: DataFrame, column: str, partition_by: Sequence[str] = (), name: str = "share") -> DataFrame:
    """Each value divided by the sum of the column over its partition (or the whole frame).

    Apply to aggregated rows only: an unpartitioned window runs in one task.
    """
    w = Window.partitionBy(*partition_by) if partition_by else Window.partitionBy()
    return df.withColumn(name, F.col(column) / F.sum(column).over(w))


def sort_partitions(source: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Enough partitions for the rows of a source table, and no fewer than the session's shuffle setting.

    Counting a Parquet table reads only its footers.
    """
    return max(int(source.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-source.count() // rows_per_task))


def sequential_id(df: DataFrame, order_by: Sequence[Column], id_col: str = "id",
                  partitions: int | None = None) -> DataFrame:
    """Numbers the rows 1..N, without gaps, in ``order_by`` order.

    The rows are range-partitioned on the full ordering (so a hot leading key still spreads over
    many tasks), sorted inside each partition and checkpointed so that partitions are fixed.
    Row counts per partition, one small row each, give every partition its starting offset;
    the offsets are broadcast back and added to each row's position inside its partition.
    No step gathers the rows in one task.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by).checkpoint(eager=True)
    tagged = ordered.withColumn("_mono", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_mono"), _LOCAL_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select("_part", (F.sum("_n").over(running) - F.col("_n")).alias("_offset"))
    local = F.col("_mono").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    numbered = (tagged.withColumn("_part", part)
                .join(F.broadcast(offsets), "_part")
                .withColumn(id_col, F.col("_offset") + local + F.lit(1)))
    return numbered.drop("_mono", "_part", "_offset")
