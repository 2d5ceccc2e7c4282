"""Packing of token pieces into fixed-length training sequences by first-fit decreasing.

Documents are dealt into random groups of bounded size, and each group is packed on its own: its
pieces, longest first, go into the first sequence with room.  A tournament tree over the room left
in each sequence finds that sequence in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimescope.llm.byte_bpe import tokenizer_path, vocabulary_encoder
from crimescope.llm.tables import free_name, read_table

SEQUENCE_TOKENS = 2048
END_ID = 1
GROUP_DOCUMENTS, GROUP_PIECES = 2000, 8000


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pieces of at most `capacity` ids of each document, whose ids end with `end_id`.

    Returns doc_id, start, length, doc_tokens and ids (packed little-endian unsigned 32-bit).  A
    null or empty text is one piece that holds `end_id` alone.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary_encoder(vocabulary)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                docs_here = batch.slice(first, 256)
                rows = []
                for row, text in enumerate(docs_here.column(1).to_pylist()):
                    ids = encoder.encode(text) + end
                    rows += [(row, at // 4, len(ids) // 4, ids[at:at + capacity * 4])
                             for at in range(0, len(ids), capacity * 4)]
                places, starts, totals, pieces = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [docs_here.column(0).take(pa.array(places)), pa.array(starts, pa.int64()),
                     pa.array([len(piece) // 4 for piece in pieces], pa.int64()), pa.array(totals, pa.int64()),
                     pa.array(pieces, pa.binary())],
                    names=["doc_id", "start", "length", "doc_tokens", "ids"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, start long, length long, doc_tokens long, ids binary")


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item; every length must be from 1 to `capacity`."""
    order = np.argsort(-lengths, kind="stable")
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)  # each inner node holds the most room below it
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for item in order.tolist():
        length, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def measure_texts(docs: DataFrame) -> tuple[int, int]:
    """Number of documents and UTF-8 bytes of their texts."""
    documents, text_bytes = docs.agg(F.count(F.lit(1)), F.sum(F.octet_length(F.col("text").cast("string")))).first()
    return documents, text_bytes or 0


def assign_sequences(pieces: DataFrame, documents: int, capacity: int = SEQUENCE_TOKENS,
                     group_documents: int = GROUP_DOCUMENTS, text_bytes: int = 0) -> DataFrame:
    """Add sequence_id and offset to pieces (doc_id, start, length and whatever else they carry).

    `documents` and `text_bytes` measure the documents behind the pieces and set the number of groups.
    An id stands for a byte or more, which bounds the pieces, so that long documents make more groups
    and not larger ones.  Pieces are dealt by doc_id and start, so that a very long document doesn't
    fill a group.  The pieces of a sequence follow one another in the result, in their order.  Repeated
    pieces are packed as often as they come.  Columns that are called sequence_id or offset give way.
    """
    most_pieces = documents + text_bytes // capacity
    groups = max(1, -(-documents // group_documents), -(-most_pieces // GROUP_PIECES))
    pieces = pieces.drop("sequence_id", "offset")
    columns, dealt_to = pieces.columns, free_name(pieces, "packing_group")

    def pack(group: pa.Table) -> pa.Table:
        bins, offsets = first_fit_decreasing(group.column("length").to_numpy(), capacity)
        number = group.column(dealt_to)[0].as_py()
        placed = (group.select(columns).append_column("sequence_id", pa.array((number << 32) + bins))
                  .append_column("offset", pa.array(offsets)))
        return placed.take(pa.array(np.lexsort((offsets, bins))))

    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in pieces.schema)
    dealt = pieces.withColumn(dealt_to, F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    return dealt.groupBy(dealt_to).applyInArrow(pack, f"{schema}, sequence_id long, offset long")


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences; returns where each piece went and a checksum of its ids."""
    docs = read_table(spark, data_dir, "documents")
    pieces = cut_documents(docs, tokenizer_path("byte_bpe_50k.json"))
    light = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    documents, text_bytes = measure_texts(docs)
    return assign_sequences(light, documents, text_bytes=text_bytes).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
