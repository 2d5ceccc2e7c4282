"""Shared lines against a plain count; all texts are made up."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from crimescope.llm import repeated_lines

SPACE, UPPER = " \t\n\x0b\x0c\r", {c: c + 32 for c in range(65, 91)}


def expected(rows, min_documents=3, min_characters=20):
    """doc_id, lines before, lines dropped and the text that stays, by a dictionary of all lines."""
    holders = defaultdict(list)
    for i, text in rows:
        for key in {line.strip(SPACE).translate(UPPER) for line in (text or "").split("\n")}:
            holders[key].append(-1 if i is None else i)
    result = []
    for i, text in rows:
        lines = (text or "").split("\n")
        keys = [line.strip(SPACE).translate(UPPER) for line in lines]
        kept = [line for line, key in zip(lines, keys) if len(key) < min_characters or len(holders[key]) < min_documents
                or max(holders[key]) == (-1 if i is None else i)]
        result.append((-1 if i is None else i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(result)


def collected(df):
    return sorted((-1 if r.doc_id is None else r.doc_id, r.n_lines, r.n_dropped, r.text) for r in df.collect())


def test_perfect_hash_numbers_every_member_once():
    halves = np.random.default_rng(1).integers(0, 2**63, (2, 20_000)).astype(np.uint64)
    halves[0, :500] = 5  # half of the hash alone doesn't tell these apart
    numbering = repeated_lines.PerfectHash.build(*halves)
    assert sorted(numbering.find(*halves)) == list(range(20_000))
    assert len(numbering.bits) < 4 * 20_000
    assert repeated_lines.PerfectHash.build(halves[0, :0], halves[1, :0]).find(*halves[:, :3]).tolist() == [-1] * 3
