"""Alignment of the tokens that two tokenizers make of the same texts.

Tokens of A and B that end at the same byte are linked, and such bytes cut a text into groups of tokens
that cover the same bytes.  All texts of a batch are merged in lockstep: one NumPy vector holds each
text's places in A and B, every step moves whichever place is behind (both, where they end together,
which is a link and a cut), and finished texts leave the vector.  Long texts take part as several
stretches of bytes, so that the number of steps is bounded.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimescope.llm.byte_bpe import PartEncoder, byte_level_tokens, tokenizer_path, vocabulary_encoder
from crimescope.llm.tables import read_table
from crimescope.session import run_folder

# Bytes of text that one place of the state vector merges.
STRETCH_BYTES = 2_048
# Texts merged together, at most this many and about this many bytes.
BLOCK_DOCUMENTS, BLOCK_BYTES = 2_000, 8_000_000

ALIGNED_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs binary, counts binary"


@functools.lru_cache(maxsize=2)
def piece_model(path: str):
    """A sentencepiece model."""
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=path)


@functools.lru_cache(maxsize=2)
def piece_tokens(path: str) -> np.ndarray:
    """Bytes of every piece of a sentencepiece model, by id."""
    model = piece_model(path)
    tokens = np.full(model.get_piece_size(), b"", object)
    for number in range(len(tokens)):
        piece = model.id_to_piece(number)
        tokens[number] = bytes([int(piece[3:5], 16)]) if model.is_byte(number) else piece.replace("▁", " ").encode()
    return tokens


@functools.lru_cache(maxsize=2)
def piece_encoder(path: str) -> PartEncoder:
    """Encoder by a sentencepiece model that puts a space before each text; the parts it gets have theirs already.

    No piece goes on behind a space, so parts that start at single spaces can be encoded one by one.
    """
    model = piece_model(path)
    return PartEncoder(lambda parts: [model.encode(part[1:]) for part in parts], tokens=piece_tokens(path))


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray, starts_a: np.ndarray, starts_b: np.ndarray,
                ) -> tuple[np.ndarray, np.ndarray]:
    """Places in `ends_a` and `ends_b` that hold the same value, found in lockstep.

    Both arrays ascend.  Merge k runs from starts_a[k] and starts_b[k] up to the next starts, or the end.
    """
    at_a, at_b = starts_a.copy(), starts_b.copy()
    stop_a, stop_b = np.append(starts_a[1:], len(ends_a)), np.append(starts_b[1:], len(ends_b))
    found_a, found_b = [], []
    while True:
        going = (at_a < stop_a) & (at_b < stop_b)
        if not going.all():
            at_a, at_b, stop_a, stop_b = at_a[going], at_b[going], stop_a[going], stop_b[going]
        if not len(at_a):
            break
        end_a, end_b = ends_a[at_a], ends_b[at_b]
        together = end_a == end_b
        found_a.append(at_a[together])
        found_b.append(at_b[together])
        at_a += end_a <= end_b
        at_b += end_b <= end_a
    return tuple(np.sort(np.concatenate([np.zeros(0, np.int64), *found])) for found in (found_a, found_b))


class Aligner:
    """Aligns the tokens of a byte-level BPE vocabulary (A) and of a sentencepiece model (B)."""

    def __init__(self, vocabulary_file: str, piece_file: str):
        self.encoders = vocabulary_encoder(vocabulary_file), piece_encoder(piece_file)
        self.tokens = byte_level_tokens(vocabulary_file), piece_tokens(piece_file)
        self.lengths = [np.array([len(token) for token in tokens]) for tokens in self.tokens]
        # Every id as text, with the mark that follows it inside its group, and with the one at the group's end.
        self.marked = [np.array([b"%d%s" % (number, mark) for mark in marks for number in range(len(tokens))], object)
                       for tokens, marks in zip(self.tokens, ((b",", b"|"), (b",", b";")), strict=True)]

    def _ids(self, side: int, text: str, spaced: bytes) -> np.ndarray:
        ids = np.frombuffer(self.encoders[side].encode(" " + text), "<u4")
        return ids if b"".join(self.tokens[side][ids].tolist()) == spaced else ids[:0]

    def align(self, texts: list[str | None]) -> list[tuple[np.ndarray, ...]]:
        """For each text its ids in A and B, and the places in them of the tokens that end together.

        Texts that are null, empty, or that the tokens of A or B don't give back have no tokens.
        """
        ids: tuple[list, list] = ([], [])
        for text in texts:
            spaced = (" " + (text or "")).encode()
            pair = [self._ids(side, text, spaced) if text else np.zeros(0, "<u4") for side in (0, 1)]
            for side in (0, 1):
                ids[side].append(pair[side] if len(pair[0]) and len(pair[1]) else pair[side][:0])
        # Ends count from the start of the first text, so both arrays ascend through all texts.
        ends = [np.cumsum(self.lengths[side][np.concatenate(ids[side])]) for side in (0, 1)]
        firsts = [np.cumsum([0, *map(len, ids[side])]) for side in (0, 1)]
        total = int(ends[0][-1]) if len(ends[0]) else 0
        text_starts = np.append(0, ends[0])[firsts[0][:-1]]
        stretches = np.union1d(np.arange(0, total, STRETCH_BYTES), text_starts[text_starts < total])
        cuts = common_ends(*ends, *[np.searchsorted(side, stretches, side="right") for side in ends])
        bounds = [np.searchsorted(cuts[side], firsts[side]) for side in (0, 1)]
        return [(*[ids[side][k] for side in (0, 1)],
                 *[cuts[side][bounds[side][k]:bounds[side][k + 1]] - firsts[side][k] for side in (0, 1)])
                for k in range(len(texts))]

    def write_groups(self, a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray) -> bytes:
        """The groups as `a1,a2|b1;a3|b2,b3`: ids of A, then of B, group by group."""
        written = np.empty(len(a) + len(b), object)
        # A token stands behind its own side's tokens before it and the other side's tokens of the groups before it.
        group_a, group_b = (np.searchsorted(cut, np.arange(len(side))) for cut, side in ((cut_a, a), (cut_b, b)))
        place_a = np.arange(len(a)) + np.append(0, cut_b + 1)[group_a]
        place_b = np.arange(len(b)) + (cut_a + 1)[group_b]
        for ids, cut, place, marked in ((a, cut_a, place_a, self.marked[0]), (b, cut_b, place_b, self.marked[1])):
            codes = ids.astype(np.int64)
            codes[cut] += len(marked) // 2
            written[place] = marked[codes]
        return b"".join(written.tolist())[:-1]


def _blocks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows with bounded numbers of texts and bytes."""
    start, held = 0, 0
    sizes = [0 if size is None else size for size in pc.binary_length(texts).to_pylist()]
    for row, size in enumerate(sizes):
        if row > start and (row - start >= BLOCK_DOCUMENTS or held + size > BLOCK_BYTES):
            yield start, row
            start, held = row, 0
        held += size
    if start < len(sizes):
        yield start, len(sizes)


def align_documents(docs: DataFrame, vocabulary_file: str, piece_file: str) -> DataFrame:
    """Align both tokenizers' tokens of each document of `docs` (doc_id, text).

    Returns doc_id, n_a, n_b, n_groups, groups_sha256 (of the groups' ids as text), and the links, one a
    group: `pairs` has each different id pair as A's id * 2^32 + B's id, and `counts` how often the
    document links it (packed little-endian 64-bit integers).  A is given a space before the text, which
    B adds by itself.  Texts without tokens, as `Aligner.align` defines them, have zeros and an empty
    digest.  Repeated rows are aligned each; other columns are ignored.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(vocabulary_file, piece_file)
        for batch in batches:
            for start, stop in _blocks(batch.column(1)):
                rows, found = batch.slice(start, stop - start), []
                for a, b, cut_a, cut_b in aligner.align(rows.column(1).to_pylist()):
                    links = (a[cut_a].astype(np.int64) << 32) | b[cut_b]
                    pairs, counts = np.unique(links, return_counts=True)
                    digest = hashlib.sha256(aligner.write_groups(a, b, cut_a, cut_b)).hexdigest() if len(a) else ""
                    found.append((len(a), len(b), len(links), digest, pairs.tobytes(), counts.astype("<i8").tobytes()))
                columns = zip(*found, strict=True)
                types = [pa.int64()] * 3 + [pa.string(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), *[pa.array(column, kind) for column, kind in zip(columns, types, strict=True)]],
                    names=["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "counts"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(align, ALIGNED_SCHEMA)


def count_links(aligned: DataFrame) -> DataFrame:
    """How many links of all documents hold each id pair: pair, n.

    Of two tokens that end together one is an ending of the other, so there are at most as many pairs as
    the tokens of both vocabularies have bytes, however many documents there are.
    """
    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, totals = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            pairs = np.concatenate([pairs, *[np.frombuffer(value, "<i8") for value in batch.column(0).to_pylist()]])
            counts = np.concatenate([totals, *[np.frombuffer(value, "<i8") for value in batch.column(1).to_pylist()]])
            pairs, places = np.unique(pairs, return_inverse=True)
            totals = np.zeros(len(pairs), np.int64)
            np.add.at(totals, places, counts)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(totals)], names=["pair", "n"])

    return (aligned.select("pairs", "counts").mapInArrow(combine, "pair long, n long")
            .groupBy("pair").agg(F.sum("n").alias("n")))


def judge_links(aligned: DataFrame, links: DataFrame) -> DataFrame:
    """Adds n_best and count_sum to the aligned documents, and drops their links.

    `links` are the pairs' counts.  n_best counts a document's links whose count is the highest that any
    pair with the same B id has; count_sum adds up the counts of all its links.
    """
    table = links.toPandas().sort_values("pair")  # bounded by the vocabularies, see count_links
    pairs, totals = table["pair"].to_numpy(np.int64), table["n"].to_numpy(np.int64)
    in_b = pairs & 0xFFFFFFFF
    highest = np.zeros(int(in_b.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, in_b, totals)
    shared = aligned.sparkSession.sparkContext.broadcast((pairs, totals, totals == highest[in_b]))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, totals, is_best = shared.value
        for batch in batches:
            best, sums = [], []
            for held, counts in zip(batch.column("pairs").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                places, times = np.searchsorted(pairs, np.frombuffer(held, "<i8")), np.frombuffer(counts, "<i8")
                best.append(int(times[is_best[places]].sum()))
                sums.append(int((times * totals[places]).sum()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(best, pa.int64()), pa.array(sums, pa.int64())],
                                             names=[*batch.schema.names[:5], "n_best", "count_sum"])

    return aligned.mapInArrow(judge, ALIGNED_SCHEMA.replace("pairs binary, counts binary", "n_best long, count_sum long"))


def align_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all documents, count the links of the whole corpus, and judge each document by them."""
    folder = run_folder(spark, "alignment")
    docs = read_table(spark, data_dir, "documents")
    align_documents(docs, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")).write.parquet(folder)
    aligned = spark.read.schema(ALIGNED_SCHEMA).parquet(folder)
    return judge_links(aligned, count_links(aligned)).withColumn("n_links", F.col("n_groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
