"""Exact copies, similar texts and close vectors against brute force."""

from __future__ import annotations

import hashlib
import math
import string
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from crimescope.llm import components, cover_tree, exact_copies, ngram_join

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def joined(ids, links):
    """Smallest id reached from each id."""
    smallest = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    return smallest


def test_large_blocks_are_compared_in_bounded_memory():
    random = np.random.default_rng(4)
    sets = [np.unique(random.integers(0, 2**64, 50_000, np.uint64)) for _ in range(20)]
    sets += [np.unique(np.concatenate([some[:45_000], some[:5_000] ^ np.uint64(1)])) for some in sets[:5]]
    tracemalloc.start()
    found = ngram_join.similar_pairs(sets, sets, 0.8)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(zip(*map(np.ndarray.tolist, found), strict=True)) == sorted(
        [(i, i + 20) for i in range(5)] + [(i + 20, i) for i in range(5)])
    halves = ngram_join.similar_pairs(sets[:20], sets[20:], 0.8)
    assert sorted(zip(*map(np.ndarray.tolist, halves), strict=True)) == [(i, i) for i in range(5)]
    assert peak < 30_000_000, peak  # the sets themselves take 10 MB


def test_directory_doubles_until_no_bucket_is_overfull(spark):
    # Keys by their leading four bits: slot 7 is crowded, the upper half nearly empty.
    keys = [7 << 60 | i << 55 for i in range(20)] + [1 << 60, 2 << 60, -1]
    frame = spark.createDataFrame([(key,) for key in keys], "key long")
    for capacity in (30, 10, 3):
        slots = {row["slot"]: row["bucket"] for row in exact_copies.grow_directory(frame, capacity).collect()}
        depth = len(slots).bit_length() - 1
        assert sorted(slots) == list(range(2**depth))
        sizes = Counter(slots[(key % 2**64) >> (64 - depth)] if depth else 0 for key in keys)
        assert max(sizes.values()) <= capacity
        assert (len(slots), len(set(slots.values()))) == {30: (1, 1), 10: (64, 7), 3: (256, 16)}[capacity]


def test_texts_that_share_a_key_are_told_apart_by_their_bytes():
    rows = [(0, 5, b"a", 1, 1), (0, 5, b"b", 2, 1), (0, 5, b"a", 9, 2), (0, 6, b"a", None, 1), (1, 6, b"c", 4, 1), (1, 6, b"c", None, 3)]
    names = ["bucket", "key", "text", "last_id", "copies"]
    batches = [pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in part]) for part in (rows[:2], rows[2:5], rows[5:])]
    got = [(row["bucket"], row["key"], row["digest"], row["keep_id"], row["group_size"])
           for batch in exact_copies.chain_texts(iter(batches)) for row in batch.to_pylist()]
    assert got == [(bucket, key, hashlib.sha256(text).digest(), last, size) for bucket, key, text, last, size in [
        (0, 5, b"a", 9, 3), (0, 5, b"b", 2, 1), (0, 6, b"a", None, 1), (1, 6, b"c", 4, 4)]]


def test_large_clusters_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_DOCUMENTS", 7)
    monkeypatch.setattr(ngram_join, "PACK_DOCUMENTS", 5)
    base = [f"w{k}" for k in range(300)]
    rows = [(i, " ".join(base[:9 * i] + [f"new{i}"] + base[9 * i + 1:])) for i in range(30)]
    got = ngram_join.join_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(row["class_id"], row["n_links"]) for row in got} == {(0, 29)}


def test_chained_texts_are_compared_by_band(spark, monkeypatch):
    # Neighbours share most of their words, so that some band joins them; every tenth text has a near copy.
    monkeypatch.setattr(ngram_join, "BLOCK_DOCUMENTS", 4)
    monkeypatch.setattr(ngram_join, "PACK_DOCUMENTS", 2)
    word = [f"w{k}" for k in range(5000)]
    rows = [(i, " ".join(word[20 * i:20 * i + 120])) for i in range(200)]
    rows += [(1000 + i, f"{text} more") for i, text in rows[::10]]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    signed = ngram_join.sign_documents(docs, 5, 18, 5)
    placed = ngram_join.deal_candidates(signed.withColumnRenamed("doc_id", "rep")).collect()
    assert any(row["banded"] for row in placed) and len(placed) < 18 * len(rows)
    got = {row["doc_id"]: (row["class_id"], row["n_links"]) for row in ngram_join.join_similar(docs).collect()}
    assert got == {i: (i % 1000, int(i % 1000 % 10 == 0)) for i, _ in rows}


def test_components_of_a_long_chain(spark):
    order = np.random.default_rng(5).permutation(200)
    links = [(int(a), int(b)) for a, b in zip(order, order[1:], strict=False)] + [(1000, 1001), (5, 5)]
    found = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {tuple(row) for row in found} == {*((i, 0) for i in range(200)), (1000, 1000), (1001, 1000)}


def test_bands_reach_the_wanted_recall():
    for rows in (3, 5, 8):
        bands = ngram_join.bands_for(0.8, 0.999, rows)
        assert 1 - (1 - 0.8**rows) ** bands >= 0.999 > 1 - (1 - 0.8**rows) ** (bands - 1)


@pytest.mark.parametrize("block", [25, 1000])
def test_close_vectors_equal_brute_force(spark, block):
    random = np.random.default_rng(4)
    centres = random.normal(size=(6, 12))
    points = np.concatenate([c + random.normal(size=(30, 12)) * s for c, s in zip(centres, (0, .05, .2, .3, .5, 1), strict=True)])
    rows = [(i, x.astype("f4").tolist(), i % 2, "x") for i, x in enumerate(points)]
    rows += [(900, None, 0, "x"), (901, [0.0] * 12, 0, "x"), (902, [math.nan] * 12, 0, "x"), (903, rows[0][1], None, "x"),
             (904, [None] * 12, 0, "x"), (905, [1.0, 2.0], 0, "x"), (906, [math.inf] * 12, 0, "x"), (907, [], 0, "x"),
             (908, [2 * x for x in rows[0][1]], 0, "x")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, rep string")
    sound = [row for row in rows if row[0] < 900 or row[0] == 908]
    unit = np.array([row[1] for row in sound])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = np.argwhere(unit @ unit.T >= 0.93)
    links = [(sound[a][0], sound[b][0]) for a, b in close if a != b and sound[a][2] == sound[b][2]]
    smallest = joined([row[0] for row in rows], links)
    got = cover_tree.link_embeddings(frame, block=block).collect()
    assert len(got) == len(rows)
    for row in got:
        assert row["n_links"] == sum(a == row["vec_id"] for a, _ in links)
        assert row["component_id"] == smallest[row["vec_id"]]
    assert cover_tree.link_embeddings(frame.limit(0)).count() == 0


def test_vectors_of_a_length_missing_from_the_sample_are_linked(spark, monkeypatch):
    monkeypatch.setattr(cover_tree, "SAMPLE_VECTORS", 1)
    rows = [(1, [1.0, 0.0], 0), (2, [1.0, 0.1], 0), (3, [0.0, 1.0], 0),
            (4, [1.0, 0.0, 0.0], 0), (5, [1.0, 0.1, 0.0], 0), (6, [0.0, 0.0, 1.0], 0)]
    got = cover_tree.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), block=2)
    assert sorted(map(tuple, got.collect())) == [(1, 1, 1), (2, 1, 1), (3, 0, 3), (4, 1, 4), (5, 1, 4), (6, 0, 6)]
