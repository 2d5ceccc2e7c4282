"""Lines that many documents share, found through a minimal perfect hash over the lines' hashes.

Two passes read the texts.  The first reduces them to 128-bit line hashes and counts the documents of
each.  Hashes found in several documents are dealt to shards, and each shard gets a minimal perfect
hash: bit arrays in levels, where a hash takes the first bit that it has to itself, and the number of
bits before it is its place in compact arrays of fingerprints, counts and largest document ids.  In the
second pass documents probe those arrays from the shared folder, one shard at a time, so neither lines
nor texts are ever joined or shuffled.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimescope.llm.tables import open_folder, read_table
from crimescope.session import run_folder

MIN_CHARACTERS = 20
MIN_DOCUMENTS = 3
SHARD_KEYS = 1_000_000
# Shards that a Python worker holds at once, some 25 MB each.
CACHED_SHARDS = 12
# Bits for each hash still without a place on a level: more make fewer levels.
ROOM = 2
# Documents whose lines are looked up together.
BLOCK_DOCUMENTS = 2_000

NO_ID = np.iinfo(np.int64).min


def line_key(line: bytes, min_characters: int = MIN_CHARACTERS) -> bytes | None:
    """What two lines are compared by, in UTF-8: without white space around it, A to Z lower-cased.

    None for keys of fewer than `min_characters` code points.
    """
    key = line.strip().lower()  # of bytes, so only ASCII white space and letters count
    if len(key) >= 4 * min_characters:  # a code point has four bytes at most
        return key
    return key if len(key) >= min_characters and len(key.decode("utf-8", "replace")) >= min_characters else None


def _slots(first: np.ndarray, second: np.ndarray, level: int, size: int) -> np.ndarray:
    """Bit of each hash on a level, mixed from both halves so that equal halves part on some level."""
    mixed = first + second * np.uint64(2 * level + 1)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return ((mixed ^ (mixed >> np.uint64(31))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Numbers n distinct 128-bit hashes from 0 to n - 1, with some three bits for each."""

    def __init__(self, sizes: list[int], bits: np.ndarray):
        self.sizes = sizes
        self.bits = bits
        self.before = np.cumsum(bits, dtype=np.int32) - 1

    @classmethod
    def build(cls, first: np.ndarray, second: np.ndarray) -> PerfectHash:
        sizes, levels = [], [np.zeros(0, bool)]
        while len(first):
            size = ROOM * len(first)
            slots = _slots(first, second, len(sizes), size)
            alone = np.bincount(slots, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            left = ~alone[slots]
            first, second = first[left], second[left]
        return cls(sizes, np.concatenate(levels))

    def find(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Number of each hash; one that isn't a member gets -1 or some member's number."""
        found = np.full(len(first), -1, np.int64)
        rest, start = np.arange(len(first)), 0
        for level, size in enumerate(self.sizes):
            slots = _slots(first[rest], second[rest], level, size) + start
            hit = self.bits[slots]
            found[rest[hit]] = self.before[slots[hit]]
            rest, start = rest[~hit], start + size
        return found


def _line_hashes(batches: Iterator[pa.RecordBatch], min_characters: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_DOCUMENTS):
            rows = batch.slice(start, BLOCK_DOCUMENTS)
            found, counts = [], []
            for text in rows.column(1).to_pylist():
                keys = {line_key(line, min_characters) for line in (text or b"").split(b"\n")} - {None}
                found += [xxhash.xxh3_128_digest(key) for key in keys]
                counts.append(len(keys))
            halves = np.frombuffer(b"".join(found), "<i8").reshape(-1, 2)
            ids = rows.column(0).take(pa.array(np.repeat(np.arange(len(counts)), counts)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), ids], names=["first", "second", "doc_id"])


def _index_shard(keys: pa.Table) -> pa.Table:
    first, second = (keys.column(name).to_numpy().view(np.uint64) for name in ("first", "second"))
    numbering = PerfectHash.build(first, second)
    order = np.argsort(numbering.find(first, second))
    columns = {"fingerprints": second[order].tobytes()}
    for name, dtype in (("documents", "<i4"), ("last_id", "<i8")):
        columns[name] = keys.column(name).to_numpy()[order].astype(dtype).tobytes()
    return pa.table({"shard": pa.array([keys.column("shard")[0].as_py()], pa.int64()),
                     "sizes": pa.array([numbering.sizes], pa.list_(pa.int64())),
                     "bits": pa.array([np.packbits(numbering.bits).tobytes()], pa.binary()),
                     **{name: pa.array([value], pa.binary()) for name, value in columns.items()}})


def build_line_index(docs: DataFrame, folder: str, min_characters: int = MIN_CHARACTERS,
                     shard_keys: int = SHARD_KEYS) -> int:
    """Index the lines that at least two rows of `docs` (doc_id, text) share; returns the number of shards.

    A line that one document repeats counts once.  `folder` must be shared by all executors and of a
    kind that pyarrow's file systems reach; each shard is a file of its own there.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                       F.col("text").cast("string").cast("binary").alias("text"))
    hashes = rows.mapInArrow(lambda batches: _line_hashes(batches, min_characters), "first long, second long, doc_id long")
    (hashes.groupBy("first", "second").agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("last_id"))
     .filter("documents > 1").write.parquet(f"{folder}/shared"))
    shared = spark.read.parquet(f"{folder}/shared")
    shards = max(1, -(-shared.count() // shard_keys))
    (shared.withColumn("shard", F.pmod("first", F.lit(shards))).groupBy("shard").applyInArrow(
        _index_shard, "shard long, sizes array<long>, bits binary, fingerprints binary, documents binary, last_id binary")
     .write.partitionBy("shard").parquet(f"{folder}/index"))
    return shards


class LineIndex:
    """Reads the shards of a line index as they are asked for, and keeps the last few."""

    def __init__(self, folder: str):
        self.files, self.path = open_folder(f"{folder}/index")
        self.held: OrderedDict[int, tuple] = OrderedDict()

    def _shard(self, number: int) -> tuple | None:
        if number not in self.held:
            folder = f"{self.path}/shard={number}"
            if self.files.get_file_info(folder).type == pa.fs.FileType.NotFound:
                return None  # no shared line fell into this shard
            row = pq.read_table(folder, filesystem=self.files, partitioning=None).to_pylist()[0]
            bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=sum(row["sizes"])).view(bool)
            self.held[number] = (PerfectHash(row["sizes"], bits), np.frombuffer(row["fingerprints"], np.uint64),
                                 np.frombuffer(row["documents"], "<i4"), np.frombuffer(row["last_id"], "<i8"))
            if len(self.held) > CACHED_SHARDS:
                self.held.popitem(last=False)
        self.held.move_to_end(number)
        return self.held[number]

    def look_up(self, hashes: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that share each line (0: fewer than two) and the largest id among them."""
        documents, last_id = np.zeros(len(hashes), np.int64), np.full(len(hashes), NO_ID)
        home = np.mod(hashes[:, 0], shards)
        order = np.argsort(home, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(home[order])) + 1) if len(order) else []:
            shard = self._shard(int(home[group[0]]))
            if shard is None:
                continue
            numbering, fingerprints, counts, last = shard
            first, second = hashes[group].view(np.uint64).T
            place = numbering.find(first, second)
            member = (place >= 0) & (fingerprints[place] == second)
            documents[group[member]], last_id[group[member]] = counts[place[member]], last[place[member]]
        return documents, last_id


def drop_repeated_lines(docs: DataFrame, folder: str, min_documents: int = MIN_DOCUMENTS,
                        min_characters: int = MIN_CHARACTERS, shard_keys: int = SHARD_KEYS) -> DataFrame:
    """Take lines that `min_documents` documents or more share out of all but the one with the largest doc_id.

    Returns doc_id, text, n_lines (before) and n_dropped for each row of `docs`; other columns are
    ignored.  Null and empty texts are one empty line, which is too short to be dropped.  Rows repeated
    with one doc_id count as a document each, and all of them keep the lines of which that id is the
    largest; a row without an id keeps a line only if no row with one has it.
    """
    shards = build_line_index(docs, folder, min_characters, shard_keys)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LineIndex(folder)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_DOCUMENTS):
                rows = batch.slice(start, BLOCK_DOCUMENTS)
                texts = [(text or b"").split(b"\n") for text in rows.column(1).to_pylist()]
                sizes = np.array([len(lines) for lines in texts])
                keys = [line_key(line, min_characters) for lines in texts for line in lines]
                long = np.flatnonzero([key is not None for key in keys])
                hashes = np.frombuffer(b"".join([xxhash.xxh3_128_digest(keys[i]) for i in long]), "<i8").reshape(-1, 2)
                documents, last_id = index.look_up(hashes, shards)
                owner = np.repeat(np.arange(len(texts)), sizes)[long]
                ids = rows.column(0).fill_null(NO_ID).to_numpy()
                drop = (documents >= min_documents) & (last_id != ids[owner])
                starts = np.cumsum(sizes) - sizes
                for row, line in zip(owner[drop], (long - starts[owner])[drop], strict=True):
                    texts[row][line] = None
                dropped = np.bincount(owner[drop], minlength=len(texts))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([b"\n".join([line for line in lines if line is not None]) for lines in texts]),
                     pa.array(sizes, pa.int64()), pa.array(dropped, pa.int64())],
                    names=["doc_id", "text", "n_lines", "n_dropped"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").cast("binary").alias("text"))
    return (rows.mapInArrow(rewrite, "doc_id long, text binary, n_lines long, n_dropped long")
            .withColumn("text", F.col("text").cast("string")))


def clean_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of lines, how many it loses, and a digest of the text that stays."""
    kept = drop_repeated_lines(read_table(spark, data_dir, "documents"), run_folder(spark, "line-index"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
