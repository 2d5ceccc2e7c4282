"""Byte-level BPE encoding and decoding of whole texts, with ids held as packed integers.

A text is split at every single space that stands between two characters that aren't white space.
No match of the split pattern crosses such a place, so the parts can be encoded one by one and
their ids joined.  That bounds the work for very long texts, and since words repeat, each task
encodes a part once and then looks it up.
"""

from __future__ import annotations

import base64
import functools
import itertools
import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimescope.llm.tables import read_table

# The published split pattern of the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
# White space, as the split pattern knows it, in runs so long that matching them could overflow its stack.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
# At most about this many characters of parts are cached; those not met lately go first.
CACHE_CHARACTERS = 6_000_000
# So many new parts are encoded as one text.
JOINED_PARTS = 500
# The split pattern cuts between a letter and punctuation, so such parts are put together from a word and its ending.
PUNCTUATED = re.compile(r"([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([!-/:-@\[-`{-~]+)")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PartEncoder:
    """Encodes texts to ids packed as little-endian `dtype`, remembering the parts it has seen lately.

    With `tokens`, the bytes of every token by id, parts are encoded many at a time as one text.  With
    `word_ends`, no token holds a letter and the punctuation after it.
    """

    def __init__(self, encode_parts: Callable[[list[str]], list[list[int]]], dtype: str = "<u4",
                 tokens: np.ndarray | None = None, word_ends: bool = False):
        self.encode_parts = encode_parts
        self.dtype = dtype
        self.tokens = tokens
        self.word_ends = word_ends
        self.lengths = None if tokens is None else np.array([len(token) for token in tokens])
        self.known: dict[str, bytes] = {}  # by part, without the space before it
        self.older: dict[str, bytes] = {}  # parts that were known before the newer ones filled half the cache
        self.endings: dict[str, bytes] = {}  # punctuation behind words
        self.characters = 0

    def _pack(self, parts: list[str]) -> list[bytes]:
        return [np.asarray(ids, dtype=self.dtype).tobytes() for ids in self.encode_parts(parts)]

    def _pack_joined(self, parts: list[str]) -> list[bytes]:
        """Packed ids of parts that each start at a safe cut; one by one if the tokens don't give the text back."""
        joined = "".join(parts)
        ids = np.asarray(self.encode_parts([joined])[0], dtype=self.dtype)
        if b"".join(self.tokens[ids].tolist()) != joined.encode():
            return self._pack(parts)
        stops = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum([len(part.encode()) for part in parts])) + 1
        packed = ids.tobytes()
        return [packed[start:stop] for start, stop in itertools.pairwise([0, *(stops * ids.itemsize).tolist()])]

    def _learn(self, new: set[str]) -> None:
        """Make parts known that aren't, from the older ones or by encoding them."""
        punctuated = [found for found in map(PUNCTUATED.fullmatch, new) if found] if self.word_ends else []
        wanted = new.difference(found[0] for found in punctuated)
        wanted.update(word for found in punctuated if (word := found[1]) not in self.known)
        size = sum(map(len, new)) + sum(map(len, wanted))
        if self.characters + size > CACHE_CHARACTERS // 2:
            wanted.update(found[1] for found in punctuated)
            self.older, self.known, self.characters = self.known, {}, 0
            self.endings.clear()
        self.characters += size
        known, older = self.known, self.older
        known.update((part, older[part]) for part in wanted if part in older)
        unseen = [part for part in wanted if part not in known]
        pack = self._pack if self.tokens is None else self._pack_joined
        for start in range(0, len(unseen), JOINED_PARTS):
            some = unseen[start:start + JOINED_PARTS]
            known.update(zip(some, pack([" " + part for part in some]), strict=True))
        if punctuated:
            if endings := list({found[2] for found in punctuated}.difference(self.endings)):
                self.endings.update(zip(endings, self._pack(endings), strict=True))
            known.update((found[0], known[found[1]] + self.endings[found[2]]) for found in punctuated)

    def encode(self, text: str | None) -> bytes:
        """Packed ids of one text; null counts as empty."""
        if not text:
            return b""
        first, *parts = text.split(" ")
        found, ending = list(map(self.known.get, parts)), b""
        new = {part for part, ids in zip(parts, found, strict=True) if ids is None}
        if any(not part or part[0].isspace() or part[-1].isspace() for part in new) or first[-1:].isspace():
            # White space in a row, or at an end: not every space is a safe cut.
            first, *parts = SAFE_CUT.split(text)
            if parts and parts[-1][-1].isspace():
                ending = self._pack([" " + parts.pop()])[0]
            found = list(map(self.known.get, parts))
            new = {part for part, ids in zip(parts, found, strict=True) if ids is None}
        if new:
            self._learn(new)
            known = self.known
            found = [known[part] if ids is None else ids for part, ids in zip(parts, found, strict=True)]
        return b"".join([self._pack([first])[0] if first else b"", *found, ending])


@functools.lru_cache(maxsize=2)
def byte_level_tokens(path: str) -> np.ndarray:
    """Bytes of every token of a byte-level vocabulary file, by id.

    Printable bytes stand for themselves there; the others stand, in order, for the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [byte for byte in range(256) if byte not in set(plain)]
    byte_of = {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(other)}
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    tokens = np.full(max(vocabulary.values()) + 1, b"", object)
    for token, number in vocabulary.items():
        tokens[number] = bytes(byte_of[character] for character in token) if all(c in byte_of for c in token) else token.encode()
    return tokens


@functools.lru_cache(maxsize=2)
def rank_encoding(path: str):
    """The tiktoken encoding of a local rank file, without special tokens."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode_text(encoding, text: str) -> list[int]:
    """Ids of a text, in which long white space is matched here and not by the split pattern.

    Such a run is one match, except that its last character belongs to what follows.
    """
    ids, start = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[start:run.start()]) + encoding._encode_single_piece(text[run.start():end])
        start = end
    return ids + encoding.encode_ordinary(text[start:]) if start else encoding.encode_ordinary(text)


@functools.lru_cache(maxsize=4)
def rank_encoder(path: str, dtype: str = "<u4") -> PartEncoder:
    """Encoder by a local rank file; one per Python worker, so that its cache serves many batches."""
    encoding = rank_encoding(path)
    return PartEncoder(lambda parts: [encode_text(encoding, part) for part in parts], dtype)


@functools.lru_cache(maxsize=4)
def vocabulary_encoder(path: str, dtype: str = "<u4") -> PartEncoder:
    """Encoder by a `tokenizers` vocabulary file; the special tokens' strings are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return PartEncoder(
        lambda parts: [found.ids for found in tokenizer.encode_batch_fast(parts, add_special_tokens=False)],
        dtype, byte_level_tokens(path), word_ends=True)


def encode_documents(docs: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text",
                     ) -> DataFrame:
    """Token ids of each document and the bytes they decode to.

    Returns `id_column`, ids (packed little-endian unsigned 32-bit) and decoded (binary).  Null and
    empty texts have no ids.  Repeated rows are encoded each; other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, encoding = rank_encoder(rank_file), rank_encoding(rank_file)
        for batch in batches:
            # Some texts at a time, so that long texts don't pile up in one output batch.
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                ids = [encoder.encode(text) for text in rows.column(1).to_pylist()]
                decoded = [encoding.decode_bytes(np.frombuffer(packed, "<u4").tolist()) for packed in ids]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())],
                    names=["id", "ids", "decoded"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, ids binary, decoded binary"
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_column)


def encode_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both for comparison."""
    encoded = encode_documents(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.tiktoken"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
