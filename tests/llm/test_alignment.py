"""Token alignment against sets of byte offsets and the tokenizer libraries; all texts are made up."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from crimescope.llm import alignment
from crimescope.llm.byte_bpe import tokenizer_path


def byte_letters() -> dict[str, int]:
    """Byte of each character of a byte-level vocabulary."""
    kept = set(range(33, 127)) | set(range(161, 173)) | set(range(174, 256))
    letters, spare = {}, 256
    for byte in range(256):
        letters[chr(byte if byte in kept else spare)] = byte
        spare += byte not in kept
    return letters


def rows_expected(found):
    counts = Counter((a[-1], b[-1]) for _, groups in found for a, b in groups)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    rows = []
    for i, groups in found:
        links = [(a[-1], b[-1]) for a, b in groups]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        rows.append((-1 if i is None else i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups),
                     len(links), sum(counts[link] == highest[link[1]] for link in links), sum(counts[link] for link in links),
                     hashlib.sha256(text.encode()).hexdigest() if groups else ""))
    return sorted(rows)


def test_lockstep_equals_intersection_of_each_run():
    chooser = np.random.default_rng(5)
    a, b = (np.flatnonzero(chooser.random(5_000) < share) for share in (0.3, 0.4))
    starts = np.arange(0, 5_000, 700)
    found = alignment.common_ends(a, b, *(np.searchsorted(side, starts) for side in (a, b)))
    assert a[found[0]].tolist() == b[found[1]].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
