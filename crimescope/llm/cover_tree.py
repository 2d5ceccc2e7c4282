"""Near-duplicate embeddings by cover trees, traversed in pairs.

Vectors of one label are compared by cosine.  The top of the tree is shared by all tasks: centres
chosen from a bounded sample, each with its vectors and their covering radius.  Two parts meet in a
task only if their radii let some pair be close enough.  There each part is a cover tree of nested
levels with halving radii, and node pairs are pruned by the same bound down to single vectors.  The
bounds are safe, so the pairs found are exact.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimescope.llm.components import components, local_labels
from crimescope.llm.tables import read_table
from crimescope.session import checkpoint_root

COSINE = 0.93
BLOCK_VECTORS = 1000
SAMPLE_VECTORS, CENTRES = 4000, 64
SLACK = 1e-6  # on distances, for rounding


def reach(cosine: float) -> float:
    """Distance between unit vectors at the threshold."""
    return math.sqrt(max(0.0, 2 - 2 * cosine)) + SLACK


def spread_centres(points: np.ndarray, count: int) -> np.ndarray:
    """`count` of the points, each the farthest from those before it."""
    chosen, gap = [], np.full(len(points), np.inf)
    while len(chosen) < min(count, len(points)) and (gap > 0).any():
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, np.linalg.norm(points - points[chosen[-1]], axis=1))
    return points[chosen]


def cover_levels(points: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Levels of a cover tree over unit vectors, from the root to single vectors.

    A level has the centre of each node, its parent's place in the level above, and the largest
    distance from the centre to a vector below it.  Every centre stays one on all levels below.
    """
    n = len(points)
    owner, gap = np.zeros(n, int), np.linalg.norm(points - points[0], axis=1)
    levels = [(np.array([0]), np.array([0]), np.array([gap.max(initial=0)]))]
    radius = 2.0
    while len(levels[-1][0]) < n:
        radius /= 2
        centres, parents = levels[-1][0].tolist(), list(range(len(levels[-1][0])))
        above, far = owner.copy(), np.flatnonzero(gap > radius) if radius > 0.01 else np.flatnonzero(
            np.arange(n) != np.array(centres)[owner])
        while len(far):
            centre = far[0]
            distance = np.linalg.norm(points[far] - points[centre], axis=1)
            near = (distance <= (radius if radius > 0.01 else -1)) & (above[far] == above[centre])
            near[0] = True
            owner[far[near]], gap[far[near]] = len(centres), distance[near]
            centres.append(centre)
            parents.append(above[centre])
            far = far[~near]
        reached = np.zeros(len(centres))
        np.maximum.at(reached, owner, gap)
        levels.append((np.array(centres), np.array(parents), reached))
    return levels


def _children(levels: list, depth: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of `nodes` at `depth`, in turn, its children one level down and their number."""
    if depth + 1 >= len(levels):
        return nodes, np.ones(len(nodes), int)
    parents = levels[depth + 1][1]
    order = np.argsort(parents, kind="stable")
    count = np.bincount(parents, minlength=len(levels[depth][0]))
    first = np.cumsum(count) - count
    sizes = count[nodes]
    offset = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return order[np.repeat(first[nodes], sizes) + offset], sizes


def close_pairs(left: np.ndarray, right: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of unit vectors with at least this cosine, by dual traversal."""
    trees, limit = (cover_levels(left), cover_levels(right)), reach(cosine)
    a, b = np.array([0]), np.array([0])
    for depth in range(max(map(len, trees)) - 1):
        # Each pair becomes all pairs of the children on both sides.
        down_a, size_a = _children(trees[0], depth, a)
        pair = np.repeat(np.arange(len(a)), size_a)
        down_b, size_b = _children(trees[1], depth, b[pair])
        a, b = np.repeat(down_a, size_b), down_b
        (centre_a, _, reach_a), (centre_b, _, reach_b) = (tree[min(depth + 1, len(tree) - 1)] for tree in trees)
        squares = 2 - 2 * (left[centre_a] @ right[centre_b].T)
        keep = np.sqrt(np.maximum(squares, 0))[a, b] <= reach_a[a] + reach_b[b] + limit
        a, b = a[keep], b[keep]
    a, b = trees[0][-1][0][a], trees[1][-1][0][b]
    close = np.concatenate([np.einsum("ij,ij->i", left[a[k:k + 50_000]], right[b[k:k + 50_000]]) >= cosine
                            for k in range(0, len(a), 50_000)] or [np.zeros(0, bool)])
    return a[close], b[close]


def _compare(cosine: float):
    def compare(group: pa.Table) -> pa.Table:
        side = group.column("side").to_numpy()
        ids, weights = group.column("rep").to_numpy(), group.column("weight").to_numpy()
        points = np.array(group.column("embedding").to_pylist(), np.float64)
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        first = np.flatnonzero(side == 0)
        second = np.flatnonzero(side == 1) if side.any() else first
        if not len(first):
            return pa.table({"rep": ids[:0], "links": ids[:0], "joined": ids[:0]})
        i, j = close_pairs(points[first], points[second], cosine)
        i, j = first[i], second[j]
        if second is first:
            i, j = i[i < j], j[i < j]
        links = np.bincount(i, weights[j], len(ids)) + np.bincount(j, weights[i], len(ids))
        found = np.flatnonzero(links)
        label = local_labels(len(ids), i, j)
        return pa.table({"rep": ids[found], "links": links[found].astype(np.int64), "joined": ids[label[found]]})
    return compare


def link_embeddings(vectors: DataFrame, cosine: float = COSINE, block: int = BLOCK_VECTORS) -> DataFrame:
    """Link vectors of one label (vec_id, embedding, label) whose cosine is at least `cosine`.

    Returns vec_id, n_links (other vectors linked directly) and component_id (the smallest vec_id
    reached by links), one row for each row of `vectors`.  A vector links with nothing if it or its
    label is null, if it is zero, or if it holds null or non-finite numbers; vectors of different
    length don't link.  Equal vectors are compared once for all.  A repeated row counts as another
    vector with the same id.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    numbers = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", numbers.alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite
                       & F.exists("embedding", lambda x: x != 0), F.lit(False))
    usable = rows.filter(sound).withColumn("length", F.size("embedding"))
    classes = usable.groupBy("label", "length", "embedding").agg(
        F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("weight")).checkpoint()

    largest = classes.groupBy("label", "length").count().agg(F.max("count")).first()[0] or 0
    sample = classes.orderBy(F.xxhash64("rep")).limit(SAMPLE_VECTORS).select("length", "embedding").toPandas()
    centres: dict[int, np.ndarray] = {}
    for length, some in sample.groupby("length"):
        points = np.array(some["embedding"].tolist())
        centres[length] = spread_centres(points / np.linalg.norm(points, axis=1, keepdims=True),
                                         min(CENTRES, math.ceil(largest / block)))

    @F.pandas_udf("cell int, gap double")
    def nearest(embeddings: pd.Series) -> pd.DataFrame:
        cells, gaps = np.zeros(len(embeddings), int), np.full(len(embeddings), 2.0)
        lengths = embeddings.map(len).to_numpy()
        for length in set(lengths.tolist()) & set(centres):
            here = np.flatnonzero(lengths == length)
            points = np.array(embeddings.iloc[here].tolist())
            points /= np.linalg.norm(points, axis=1, keepdims=True)
            distance = np.sqrt(np.maximum(2 - 2 * points @ centres[length].T, 0))
            cells[here], gaps[here] = distance.argmin(axis=1), distance.min(axis=1)
        return pd.DataFrame({"cell": cells, "gap": gaps})

    # Parts of the tree's top level; one with many vectors is dealt into blocks.
    celled = classes.withColumn("near", nearest("embedding")).select("*", "near.cell", "near.gap").drop("near").checkpoint()
    sizes = celled.groupBy("label", "length", "cell").agg(F.count(F.lit(1)).alias("n"), F.max("gap").alias("radius"))
    parts = sizes.select("label", "length", "cell", "radius", F.ceil(F.col("n") / block).cast("int").alias("blocks"))
    apart = spark.createDataFrame(
        [(int(length), i, j, float(np.linalg.norm(x - y))) for length, points in centres.items()
         for i, x in enumerate(points) for j, y in enumerate(points) if i <= j],
        "length int, cell int, other_cell int, apart double")
    # Vectors of a length that the sample missed are all in cell 0, which has no centre and meets itself.
    second = parts.select("label", "length", F.col("cell").alias("other_cell"), F.col("radius").alias("other_radius"),
                          F.col("blocks").alias("other_blocks"))
    meetings = (parts.join(F.broadcast(apart), ["length", "cell"], "left")
                .withColumns({"other_cell": F.coalesce("other_cell", "cell"), "apart": F.coalesce("apart", F.lit(0.0))})
                .join(second, ["label", "length", "other_cell"])
                .filter(F.col("apart") <= F.col("radius") + F.col("other_radius") + reach(cosine))
                .select("label", "length", "cell", "other_cell", "blocks",
                        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "other_blocks")
                .select("*", F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1)).alias("other_block"))
                .filter("cell < other_cell OR block <= other_block")
                .withColumn("meeting", F.struct("cell", "block", "other_cell", "other_block")))
    sides = meetings.select("label", "length", "cell", "block", "meeting", F.lit(0).alias("side")).union(
        meetings.filter("cell != other_cell OR block != other_block")
        .select("label", "length", "other_cell", "other_block", "meeting", F.lit(1)))
    dealt = (celled.join(parts.select("label", "length", "cell", "blocks"), ["label", "length", "cell"])
             .withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")))
    found = (dealt.join(sides, ["label", "length", "cell", "block"])
             .select("label", "length", "meeting", "side", "rep", "weight", "embedding")
             .groupBy("label", "length", "meeting")
             .applyInArrow(_compare(cosine), "rep long, links long, joined long").checkpoint())

    linked = found.groupBy("rep").agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("rep").alias("a"), F.col("joined").alias("b")))
    groups = (classes.join(linked, "rep", "left").join(joined.withColumnRenamed("node", "rep"), "rep", "left")
              .select("label", "length", "embedding", F.coalesce("component", "rep").alias("component_id"),
                      (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links")))
    known = usable.join(groups, ["label", "length", "embedding"]).select("vec_id", "n_links", "component_id")
    rest = rows.filter(~sound).select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                      F.col("vec_id").alias("component_id"))
    return known.unionByName(rest)


def link_corpus_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding, and whether it stays as its component's first."""
    found = link_embeddings(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
