"""Exact duplicates by an extendible-hash index on shared files.

Texts that are equal after lower-casing A to Z are one entry of the index, keyed by a 64-bit hash.  A
directory over the hash's leading bits names the bucket of each key.  It doubles until no bucket is
overfull, and buckets that needn't be split stay shared by several of its slots.  Owner tasks take the
texts of a bucket each, in order of their keys: texts that share a key form a chain, along which bytes
are compared.  Every bucket is a file; documents look their entry up through the directory.
"""

from __future__ import annotations

import hashlib
import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crimescope.llm.tables import free_name, open_folder, read_table
from crimescope.session import run_folder

BUCKET_ENTRIES = 32_768
ENTRY = "bucket long, key long, digest binary, keep_id long, group_size long"


def normalised(text: str = "text") -> Column:
    """The text by which documents are compared; null counts as empty."""
    return F.translate(F.coalesce(F.col(text).cast("string"), F.lit("")),
                       string.ascii_uppercase, string.ascii_lowercase)


def _keys(texts: list[bytes]) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(text) for text in texts), np.uint64, len(texts)).view(np.int64)


def _hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text.lower() for text in batch.column(1).to_pylist()]  # of bytes, only A to Z change
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(_keys(texts)), pa.array([hashlib.sha256(text).digest() for text in texts], pa.binary())],
            names=["doc_id", "key", "digest"])


def _slot(depth: int) -> Column:
    return F.shiftrightunsigned("key", 64 - depth) if depth else F.lit(0).cast("long")


def grow_directory(keys: DataFrame, bucket_entries: int) -> DataFrame:
    """Slots of the directory over distinct `keys` (key), each with its bucket.

    The directory starts with as many slots as buckets are needed at least, and doubles as long as a slot
    has more than `bucket_entries` keys.  A bucket spans the most slots whose keys fit together, and is
    named by the first of them.
    """
    depth = max(0, math.ceil(math.log2(max(1, keys.count()) / bucket_entries)))
    while not keys.groupBy(_slot(depth)).count().filter(F.col("count") > bucket_entries).isEmpty():
        depth += 1
    counts = keys.groupBy(_slot(depth).alias("slot")).count()
    spans = (keys.sparkSession.range(2**depth).withColumnRenamed("id", "slot").join(counts, "slot", "left")
             .select("slot", "count", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("free"))
             .withColumn("bucket", F.expr("shiftleft(shiftright(slot, free), free)")))
    fitting = (spans.groupBy("free", "bucket").agg(F.coalesce(F.sum("count"), F.lit(0)).alias("entries"))
               .filter(F.col("entries") <= bucket_entries).select("free", "bucket"))
    widest = F.max(F.struct("free", "bucket"))
    return spans.join(fitting, ["free", "bucket"]).groupBy("slot").agg(widest.alias("widest")).select("slot", "widest.bucket")


class CopyIndex:
    """Reads the directory of an index, and its buckets as they are asked for."""

    def __init__(self, folder: str):
        self.files, self.path = open_folder(folder)
        slots = pq.read_table(f"{self.path}/directory", filesystem=self.files)
        self.buckets = np.zeros(len(slots), np.int64)
        self.buckets[slots.column("slot").to_numpy()] = slots.column("bucket").to_numpy()
        self.held: tuple = (None,)

    def bucket_of(self, keys: np.ndarray) -> np.ndarray:
        depth = len(self.buckets).bit_length() - 1
        return self.buckets[keys.view(np.uint64) >> np.uint64(64 - depth)] if depth else np.zeros(len(keys), np.int64)

    def _bucket(self, number: int) -> tuple:
        if self.held[0] != number:
            entries = pq.read_table(f"{self.path}/buckets/bucket={number}", filesystem=self.files, partitioning=None)
            entries = entries.sort_by("key").combine_chunks()
            self.held = (number, entries.column("key").to_numpy(), _digests(entries.column("digest")), entries)
        return self.held

    def look_up(self, keys: np.ndarray, digests: np.ndarray) -> pa.Table:
        """keep_id and group_size of each text, all of which must be in the index."""
        homes = self.bucket_of(keys)
        order = np.argsort(homes, kind="stable")
        found = []
        for group in np.split(order, np.flatnonzero(np.diff(homes[order])) + 1) if len(order) else []:
            _, held, known, entries = self._bucket(int(homes[group[0]]))
            place = np.searchsorted(held, keys[group])
            while (other := (known[place] != digests[group]).any(axis=1)).any():
                place[other] += 1  # the next text of the chain
            found.append(entries.select(["keep_id", "group_size"]).take(pa.array(place)))
        return pa.concat_tables(found).take(pa.array(np.argsort(order)))


def _digests(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 4)


def chain_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries of the texts of some buckets (bucket, key, text, last_id, copies), ordered by bucket and key.

    Only the chain of one key is held at a time.
    """
    home, chain = None, []

    def entries(chains: list) -> pa.RecordBatch:
        rows = [(bucket, key, hashlib.sha256(text).digest(), last, copies)
                for (bucket, key), links in chains for text, last, copies in links]
        columns = list(zip(*rows, strict=True)) or [()] * 5
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)],
                                          names=["bucket", "key", "digest", "keep_id", "group_size"])

    for batch in batches:
        done = []
        for bucket, key, text, last, copies in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if (bucket, key) != home:
                done.append((home, chain))
                home, chain = (bucket, key), []
            for link in chain:
                if link[0] == text:
                    link[1] = max((i for i in (link[1], last) if i is not None), default=None)
                    link[2] += copies
                    break
            else:
                chain.append([text, last, copies])
        yield entries([(at, links) for at, links in done if links])
    if chain:
        yield entries([(home, chain)])


def build_index(docs: DataFrame, folder: str, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """Write the index of `docs` (doc_id, text) under `folder`, and return the hashes of its rows.

    An entry has its key, the text's SHA-256, keep_id (the largest doc_id) and group_size.  Copies that
    meet in one batch of rows are counted before the texts are sent to the owners of their buckets, so
    that a text which fills a third of the rows doesn't burden its owner.  `folder` must be shared by all
    executors and of a kind that pyarrow's file systems reach.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    texts.mapInArrow(_hash_texts, "doc_id long, key long, digest binary").write.parquet(f"{folder}/hashes")
    hashes = spark.read.parquet(f"{folder}/hashes")
    hashes.select("key").distinct().write.parquet(f"{folder}/keys")
    grow_directory(spark.read.parquet(f"{folder}/keys"), bucket_entries).write.parquet(f"{folder}/directory")

    def address(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CopyIndex(folder)
        for batch in batches:
            lowered = [text.lower() for text in batch.column(1).to_pylist()]
            keys = _keys(lowered)
            rows = pa.table({"bucket": index.bucket_of(keys), "key": keys, "text": pa.array(lowered, pa.binary()),
                             "doc_id": batch.column(0)})
            merged = rows.group_by(["bucket", "key", "text"]).aggregate(
                [("doc_id", "max"), ("doc_id", "count", pc.CountOptions(mode="all"))])
            yield from merged.rename_columns(["bucket", "key", "text", "last_id", "copies"]).to_batches()

    (texts.mapInArrow(address, "bucket long, key long, text binary, last_id long, copies long")
     .repartition("bucket").sortWithinPartitions("bucket", "key").mapInArrow(chain_texts, ENTRY)
     .write.partitionBy("bucket").parquet(f"{folder}/buckets"))
    return hashes


def group_copies(docs: DataFrame, folder: str, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """Index the texts of `docs` under `folder`, and find each document's entry.

    Returns doc_id, keep_id, group_size, kept and digest, one row for each row of `docs`.  Null and
    empty texts are copies of one another.  A null doc_id stays only if its whole group has none;
    rows repeated with the same doc_id are all marked as kept if that id is.  Tasks look up ranges of
    keys, and a text with very many copies is looked up by several of them.
    """
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CopyIndex(folder)
        for batch in batches:
            if batch.num_rows:
                found = index.look_up(batch.column(1).to_numpy(), _digests(batch.column(2)))
                yield from pa.table({"doc_id": batch.column(0), "digest": batch.column(2), "keep_id": found.column("keep_id"),
                                     "group_size": found.column("group_size")}).to_batches()

    found = (build_index(docs, folder, bucket_entries).repartitionByRange("key", "doc_id").sortWithinPartitions("key")
             .mapInArrow(look_up, "doc_id long, digest binary, keep_id long, group_size long"))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        "digest")


def drop_copies(docs: DataFrame, folder: str) -> DataFrame:
    """The documents without their copies: of equal texts, one row with the largest doc_id stays."""
    group_copies(docs, folder).write.parquet(f"{folder}/groups")
    groups = docs.sparkSession.read.parquet(f"{folder}/groups")
    mark, lost = free_name(docs, "text_digest"), free_name(docs, "lost_id")
    marked = docs.withColumn(mark, F.unhex(F.sha2(normalised(), 256)))
    dropped = groups.filter(~F.col("kept")).select(F.col("doc_id").alias(lost), F.col("digest").alias(f"{mark}_lost"))
    stay = marked.join(dropped, (F.col(mark) == F.col(f"{mark}_lost")) & F.col("doc_id").eqNullSafe(F.col(lost)),
                       "left_anti")
    repeated = (groups.filter("kept AND group_size > 1").groupBy(F.col("digest").alias(mark)).count()
                .filter("count > 1").select(mark))
    if not repeated.isEmpty():
        once = stay.join(repeated, mark, "left_semi").dropDuplicates([mark])
        stay = stay.join(repeated, mark, "left_anti").unionByName(once)
    return stay.select(*docs.columns)


def group_corpus_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stays for it, and the size of its group of copies."""
    docs = read_table(spark, data_dir, "documents")
    groups = group_copies(docs, run_folder(spark, "copies"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
