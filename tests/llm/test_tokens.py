"""Encoding, token counts and packing against the tokenizer libraries and exact round trips."""

from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

from crimescope.llm import byte_bpe, packing, token_files


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.tokenizer_path("byte_bpe_50k.tiktoken")


def test_separator_scan_of_given_files(spark, tmp_path):
    end = token_files.SEPARATOR
    for name, ids in {"a": [end, 5, 6, end, end, 7], "b": [], "c": [1, 2, 3, 4, 5, end]}.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    files = spark.createDataFrame([("a",), ("b",), ("c",), ("c",)], "file string")
    for block in (1, 2, 4, 100):
        found = token_files.count_tokens(files, str(tmp_path), block_ids=block)
        assert sorted(map(tuple, found.collect())) == [("a", 0, 0), ("a", 1, 2), ("a", 2, 0), ("a", 3, 1), ("c", 0, 5)]


def test_first_fit_decreasing_equals_a_plain_search():
    lengths = np.random.default_rng(3).integers(1, 101, 500)
    bins, offsets = packing.first_fit_decreasing(lengths, 100)
    room, expected = [], {}
    for item in np.argsort(-lengths, kind="stable").tolist():
        place = next((k for k, left in enumerate(room) if left >= lengths[item]), len(room))
        room += [100] * (place == len(room))
        expected[item] = (place, 100 - room[place])
        room[place] -= lengths[item]
    assert {i: (b, o) for i, (b, o) in enumerate(zip(bins.tolist(), offsets.tolist(), strict=True))} == expected


def test_packing_keeps_columns_of_any_name(spark):
    pieces = spark.createDataFrame([(i, 0, 700, "x", -1, i) for i in range(9)],
                                   "doc_id long, start long, length long, packing_group string, offset long, room long")
    rows = packing.assign_sequences(pieces, 9)
    assert rows.columns == ["doc_id", "start", "length", "packing_group", "room", "sequence_id", "offset"]
    assert sorted((row["packing_group"], row["room"], row["offset"] % 700) for row in rows.collect()) == [("x", i, 0) for i in range(9)]


def test_long_documents_are_packed_in_groups_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(packing, "read_table", lambda *_: spark.createDataFrame(
        [(1, "word " * 3000), (2, None)], "doc_id long, text string"))
    monkeypatch.setattr(packing, "GROUP_PIECES", 4)
    rows = packing.pack_corpus(spark, "unused").collect()
    assert sum(row["length"] for row in rows) == sum({row["doc_id"]: row["doc_tokens"] for row in rows}.values())
    assert len({row["sequence_id"] >> 32 for row in rows}) > 1


@pytest.mark.parametrize("text", [" " * 2_000_000, "a\n" + "\n" * 1_000_000 + "b", "x" + " " * 50_000 + " y z" + "\t" * 20_000,
                                  "one  two" + "\r\n" * 30_000 + " three"])
def test_very_long_white_space(ranks, text):
    tokenizer = Tokenizer.from_file(byte_bpe.tokenizer_path("byte_bpe_50k.json"))
    ids = np.frombuffer(byte_bpe.rank_encoder(ranks).encode(text), "<u4").tolist()
    assert ids == tokenizer.encode(text, add_special_tokens=False).ids
