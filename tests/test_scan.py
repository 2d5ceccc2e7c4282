"""The box with the largest excess against every possible box, over made-up incidents."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from fractions import Fraction

import pytest

from crimescope.plans import scan

SCHEMA = "occurred_on date, offense_id int, lat double, lon double, address string"
LAST = dt.date(2020, 6, 30)


def best_box(rows, days=28):
    """Excess, edges and recent incidents of the best box of whole degrees, by trying all."""
    recent, past = Counter(), Counter()
    for day, _, lat, lon, _ in rows:
        (recent if day > LAST - dt.timedelta(days) else past)[int(lat // 1), int(lon // 1)] += 1
    if not past:
        return None
    ys, xs = ({cell[i] for cell in [*recent, *past]} for i in (0, 1))
    found = []
    for south, north in ((a, b) for a in ys for b in ys if a <= b):
        for west, east in ((a, b) for a in xs for b in xs if a <= b):
            inside = [sum(n for (y, x), n in counts.items() if south <= y <= north and west <= x <= east) for counts in (recent, past)]
            excess = inside[0] - Fraction(inside[1] * sum(recent.values()), sum(past.values()))
            found.append((-excess, south, north, west, east, inside[0]))
    return min(found) if min(found)[0] < 0 else None


def test_best_box_equals_full_enumeration(spark):
    chooser, rows = random.Random(11), [(LAST, 99, 5.5, 5.5, None)]
    for offense in range(1, 6):
        for _ in range(60 * offense):
            rows.append((LAST - dt.timedelta(chooser.choice([1, 27, 28, 100, 300])), offense,
                         chooser.randint(-4, 3) + 0.5, chooser.randint(1, 7) + 0.25, None))
    rows += [(LAST, None, 5.5, 5.5, None), (LAST, 1, 0.0, 0.0, None), (LAST, 1, None, None, None)]
    got = {row.offense_id: row for row in scan.area_scan_statistic(spark.createDataFrame(rows, SCHEMA), 1.0).collect()}
    for offense in (1, 2, 3, 4, 5, 99):
        best = best_box([row for row in rows if row[1] == offense and row[2]])
        if best is None:
            assert offense not in got
            continue
        excess, south, north, west, east, recent = best
        row = got[offense]
        assert (row.lat_min, row.lat_max, row.lon_min, row.lon_max, row.incidents) == (south, north + 1, west, east + 1, recent)
        assert row.excess == pytest.approx(float(-excess)) and row.expected == pytest.approx(float(recent + excess))
    assert len(got) >= 4
    assert scan.area_scan_statistic(spark.createDataFrame([], SCHEMA)).collect() == []
