"""Similarity join of documents on their word n-grams, by MinHash bands.

Texts are sets of five-word shingles.  Documents whose signatures agree in all rows of some band are
candidates, and band and row counts follow from the wanted recall at the threshold.  Candidates
joined by bands form clusters.  The full shingle sets of a cluster are compared all together where most
of it is alike, and band by band where unlike texts have chained, in blocks of bounded size.  Tasks
return the number of links and who is connected, never all pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimescope.llm.components import components, local_labels
from crimescope.llm.tables import read_table
from crimescope.session import checkpoint_root

WORDS, SIMILARITY, RECALL, ROWS = 5, 0.8, 0.999, 5
BLOCK_DOCUMENTS, PACK_DOCUMENTS = 400, 100
BLOCK_SHINGLES = 2_000_000
# About so many shingles of a block are looked at together.
RANGE_SHINGLES = 250_000
CACHE_WORDS = 500_000


def bands_for(similarity: float, recall: float, rows: int) -> int:
    """Bands of `rows` rows with which a pair at `similarity` is found with probability `recall`."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


class Shingler:
    """Sets of word n-grams as sorted 64-bit hashes, remembering the words it has seen."""

    def __init__(self, words: int):
        self.known: dict[str, int] = {}
        self.factors = np.random.default_rng(1).integers(1, 2**63, words, np.uint64) * np.uint64(2) + np.uint64(1)

    def read(self, text: str | None) -> np.ndarray:
        """Texts of fewer words than an n-gram are one shingle; texts without words have none."""
        words, known = (text or "").lower().split(), self.known
        if len(known) > CACHE_WORDS:
            known.clear()
        for word in set(words):
            if word not in known:
                known[word] = xxhash.xxh3_64_intdigest(word)
        hashes = np.fromiter((known[word] for word in words), np.uint64, len(words))
        size = min(len(self.factors), len(words))
        if not size:
            return hashes
        last = len(words) - size + 1
        mixed = sum(hashes[i:i + last] * self.factors[i] for i in range(size))
        mixed ^= mixed >> np.uint64(32)
        return np.unique(mixed * np.uint64(0x9E3779B97F4A7C15))


def sign_documents(docs: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """doc_id, the number of shingles, a digest of the shingle set and a hash for each band."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, random = Shingler(words), np.random.default_rng(2)
        factor = random.integers(1, 2**63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
        mixer = random.integers(1, 2**63, rows, np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in batches:
            counts, digests, hashes = [], [], []
            for text in batch.column(1):
                found = shingler.read(text.as_py())
                signature = np.full(bands * rows, np.iinfo(np.uint64).max, np.uint64)
                for start in range(0, len(found), 1024):
                    part = found[start:start + 1024, None] * factor
                    part ^= part >> np.uint64(29)
                    signature = np.minimum(signature, part.min(axis=0))
                band = (signature.reshape(bands, rows) * mixer).sum(axis=1, dtype=np.uint64) + np.arange(
                    bands, dtype=np.uint64)
                counts.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                hashes.append((band ^ (band >> np.uint64(31))).view(np.int64) if len(found) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(hashes, pa.list_(pa.int64()))], names=["doc_id", "shingles", "digest", "bands"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        sign, "doc_id long, shingles long, digest binary, bands array<long>")


def similar_pairs(left: list[np.ndarray], right: list[np.ndarray], similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Places (in left, in right) of the sets whose Jaccard similarity is at least `similarity`.

    The sets are sorted hashes.  Those in one range of values are counted at a time, which bounds the memory.  If
    `right` is `left`, sets aren't compared with themselves.
    """
    sets = left if right is left else left + right
    sizes = np.array([len(s) for s in sets])
    ranges = 1 + int(sizes.sum()) // RANGE_SHINGLES
    edges = np.array([2**64 * k // ranges for k in range(1, ranges)], np.uint64)
    cuts = np.array([[0, *np.searchsorted(s, edges), len(s)] for s in sets])
    common = np.zeros((len(left), len(right)), np.float32)
    for first, last in zip(cuts.T[:-1], cuts.T[1:], strict=True):
        values, places = np.unique(np.concatenate([s[i:j] for s, i, j in zip(sets, first, last, strict=True)]), return_inverse=True)
        owner = np.repeat(np.arange(len(sets)), last - first)
        shared = np.flatnonzero(np.bincount(places, minlength=len(values)) > 1)
        column = np.full(len(values), -1)
        column[shared] = np.arange(len(shared))
        column = column[places]
        order = np.argsort(column, kind="stable")
        bounds = np.searchsorted(column[order], np.arange(0, len(shared) + 4096, 4096))
        for k in range(len(bounds) - 1):
            some = order[bounds[k]:bounds[k + 1]]
            held = np.zeros((len(sets), 4096), np.float32)
            held[owner[some], column[some] - k * 4096] = 1
            common += held[:len(left)] @ held[-len(right):].T
    either = sizes[:len(left), None] + sizes[None, -len(right):] - common
    similar = common >= similarity * either - 1e-9 * either
    if right is left:
        np.fill_diagonal(similar, False)
    return np.nonzero(similar)


def _compare(similarity: float, words: int):
    def compare(group: pa.Table) -> pa.Table:
        """Links within a block, or between two blocks, of clusters or of bands."""
        shingler = Shingler(words)
        side, place = group.column("side").to_numpy(), group.column("place").to_numpy()
        ids, weights = group.column("rep").to_numpy(), group.column("weight").to_numpy()
        sets = [shingler.read(text.as_py()) for text in group.column("text")]
        left = np.flatnonzero(side == 0)
        right = np.flatnonzero(side == 1) if side.any() else left
        left_sets = [sets[k] for k in left]
        i, j = similar_pairs(left_sets, left_sets if right is left else [sets[k] for k in right], similarity)
        i, j = left[i], right[j]
        if right is left:
            i, j = i[i < j], j[i < j]
        if group.column("banded")[0].as_py():
            # Texts may meet in several bands; the first that they share counts the link.
            i, j = i[place[i] == place[j]], j[place[i] == place[j]]
            bands = np.array(group.column("bands").to_pylist())
            first = (bands[i] == bands[j]).argmax(axis=1)
            counts = bands[i, first] == place[i]
            i, j = i[counts], j[counts]
        links = np.bincount(i, weights[j], len(ids)) + np.bincount(j, weights[i], len(ids))
        found = np.flatnonzero(links)
        label = local_labels(len(ids), i, j)
        return pa.table({"rep": ids[found], "links": links[found].astype(np.int64), "joined": ids[label[found]]})
    return compare


def deal_candidates(reps: DataFrame) -> DataFrame:
    """Which texts (rep, shingles, bands) are compared together.

    Returns rep, banded, alone, place, pack, blocks and block.  A place is a cluster of texts that bands join, or one
    band of it (`banded`) if dealing out the cluster's bands sends fewer texts to tasks than comparing each
    text with all others: so texts that only chain cost in proportion to the bands they share.  Places with
    many documents or shingles are dealt into blocks, of which every two meet; small ones share a `pack` (`alone`).
    """
    members = reps.select("rep", "shingles", F.explode("bands").alias("band")).distinct().checkpoint()
    size = [F.count(F.lit(1)).alias("n"), F.sum("shingles").alias("shingles")]
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_DOCUMENTS, F.col("shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    bands = members.groupBy("band").agg(F.min("rep").alias("first"), *size).filter("n > 1").select("*", blocks).checkpoint()
    clusters = components(members.join(bands.select("band", "first"), "band").select(
        F.col("rep").alias("a"), F.col("first").alias("b")).distinct()).withColumnRenamed("node", "rep")

    shared = bands.join(clusters.withColumnRenamed("rep", "first"), "first")
    sent = shared.groupBy("component").agg(F.sum(F.col("n") * F.col("blocks")).alias("sent"))
    sizes = (clusters.join(reps.select("rep", "shingles"), "rep").groupBy("component").agg(*size).select("*", blocks)
             .join(sent, "component").withColumn("banded", F.col("n") * F.col("blocks") > F.col("sent")).checkpoint())
    columns = ["banded", "place", "n", "shingles", "blocks"]
    places = sizes.filter("NOT banded").withColumnRenamed("component", "place").select(columns).union(
        shared.join(sizes.filter("banded").select("component", "banded"), "component")
        .withColumnRenamed("band", "place").select(columns))
    places = places.withColumn("alone", (F.col("n") <= PACK_DOCUMENTS) & (F.col("blocks") == 1)).checkpoint()

    small = places.filter("alone").agg(F.sum("n"), F.sum("shingles")).first()
    packs = max(1, math.ceil((small[0] or 0) / PACK_DOCUMENTS), math.ceil((small[1] or 0) / BLOCK_SHINGLES))
    held = clusters.select("rep", F.lit(False).alias("banded"), F.col("component").alias("place")).union(
        members.select("rep", F.lit(True), "band"))
    return held.join(places, ["banded", "place"]).select(
        "rep", "banded", "alone", "place", "blocks",
        F.when(F.col("alone"), F.pmod(F.xxhash64("place"), F.lit(packs))).otherwise(F.col("place")).alias("pack"),
        F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int").alias("block"))


def join_similar(docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY, recall: float = RECALL,
                 rows: int = ROWS) -> DataFrame:
    """Link documents whose n-gram sets have a Jaccard similarity of at least `similarity`.

    Returns doc_id, class_id (the smallest doc_id reached by links) and n_links (other documents
    linked directly), one row for each row of `docs`.  Words are parted by white space and compared in
    lower case.  Copies are compared once for all.  Texts without words link with nothing, nor do rows
    without doc_id.  A repeated row counts as another document with the same id.
    """
    checkpoint_root(docs.sparkSession)
    signed = sign_documents(docs, words, bands_for(similarity, recall, rows), rows).checkpoint()
    full = signed.filter("shingles > 0 AND doc_id IS NOT NULL")
    classes = full.groupBy("digest").agg(F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("weight")).checkpoint()
    reps = (full.join(classes, (full["digest"] == classes["digest"]) & (full["doc_id"] == classes["rep"]))
            .select("rep", "weight", "shingles", "bands").dropDuplicates(["rep"]).checkpoint())
    placed = deal_candidates(reps).join(reps, "rep").select(
        "rep", "weight", "banded", "alone", "place", "pack", "blocks", "block", F.when(F.col("banded"), F.col("bands")).alias("bands"))
    texts = (docs.select(F.col("doc_id").cast("long").alias("rep"), F.col("text").cast("string").alias("text"))
             .join(placed, "rep").dropDuplicates(["rep", "banded", "place"]))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    meeting = texts.select("*", other).select(
        "banded", "alone", "pack", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        (F.col("block") > F.col("other")).cast("int").alias("side"), "place", "rep", "weight", "bands", "text")
    found = (meeting.groupBy("banded", "alone", "pack", "low", "high")
             .applyInArrow(_compare(similarity, words), "rep long, links long, joined long").checkpoint())
    linked = found.groupBy("rep").agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("rep").alias("a"), F.col("joined").alias("b")))
    groups = (classes.join(linked, "rep", "left").join(joined.withColumnRenamed("node", "rep"), "rep", "left")
              .select("digest", F.coalesce("component", "rep").alias("class_id"),
                      (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links")))
    known = full.select("doc_id", "digest").join(groups, "digest").select("doc_id", "class_id", "n_links")
    rest = signed.filter("shingles = 0 OR doc_id IS NULL").select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return known.unionByName(rest)


def drop_similar(docs: DataFrame) -> DataFrame:
    """The documents with one of each class of near copies, that with the smallest doc_id.

    Rows without doc_id all stay.
    """
    dropped = join_similar(docs).filter("doc_id != class_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def join_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return join_similar(read_table(spark, data_dir, "documents"))
