"""Sorts, limits and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def top_k(df: DataFrame, measure: str, tie_break: str, k: int = 5) -> DataFrame:
    """The ``k`` rows with the largest measure; ties to the lower key, NULL key last."""
    return df.orderBy(F.col(measure).desc(), F.col(tie_break).asc_nulls_last()).limit(k)


def top_k_per_group(df: DataFrame, groups: Sequence[str], measure: str, tie_break: str, k: int = 5,
                    rank_name: str = "_rank") -> DataFrame:
    """``top_k`` inside each group; Spark plans it with a per-group limit before the shuffle."""
    w = Window.partitionBy(*groups).orderBy(F.col(measure).desc(), F.col(tie_break).asc_nulls_last())
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= k)
