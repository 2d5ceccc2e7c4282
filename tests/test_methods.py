"""Frequent sets of method codes against counting every subset, over made-up incidents."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations
from math import prod

import pytest

from crimescope.plans import methods

SCHEMA = "report_id long, mo_codes string, code string"


def test_code_sets_equal_counting_all_subsets(spark):
    chooser, rows = random.Random(3), []
    for i in range(400):
        codes = chooser.sample(["0100", "0200", "0300", "0400", "0500", "0600"], chooser.randint(1, 3))
        rows.append((i, " ".join(codes + ["0700", "0800"] * (i % 5 == 0)), "x"))
    rows += [(0, "0900  0100 0100", "x"), (0, rows[0][1], "x"), (500, None, "x"), (501, "", "x"), (None, "0100 0200", "x")]
    held: dict[int, set] = {}
    for i, codes, _ in rows:
        if i is not None and codes:
            held.setdefault(i, set()).update(codes.split())
    counts = Counter(subset for codes in held.values() for k in range(1, 9) for subset in combinations(sorted(codes), k))
    for one_in in (5, 40):
        expected = {" ".join(s): (len(s), n, n / len(held) / prod(counts[c,] / len(held) for c in s))
                    for s, n in counts.items() if len(s) > 1 and n * one_in >= len(held)}
        got = {row[0]: tuple(row)[1:] for row in methods.method_code_sets(spark.createDataFrame(rows, SCHEMA), one_in).collect()}
        assert got.keys() == expected.keys() and "0700 0800" in got
        assert all(got[s] == pytest.approx(expected[s]) for s in got)
    assert methods.method_code_sets(spark.createDataFrame([], SCHEMA)).collect() == []


def test_long_sets_of_many_equal_incidents(spark):
    """Eleven codes that always come together, among incidents whose codes hardly ever meet."""
    together = [f"{i:04d}" for i in range(11)]
    rows = [(i, " ".join(together), "x") for i in range(3000)]
    rows += [(3000 + i, f"{1000 + i % 97} {2000 + i % 89}", "x") for i in range(3000)]
    got = {row.codes: row.incidents for row in methods.method_code_sets(spark.createDataFrame(rows, SCHEMA), 100).collect()}
    assert got == {" ".join(s): 3000 for k in range(2, 12) for s in combinations(together, k)}
