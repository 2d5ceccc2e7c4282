"""Nearest incidents, near repeats and warnings against plain searches over made-up places."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from crimescope.plans import nearby
from crimescope.schemas import INCIDENT_REPORTS, LOCATION_REQUESTS
from crimescope.streaming import jobs as streams


def metres(a, b):
    (lat, lon), (other_lat, other_lon) = ([math.radians(v) for v in point] for point in (a, b))
    half = math.sin((other_lat - lat) / 2) ** 2 + math.cos(lat) * math.cos(other_lat) * math.sin((other_lon - lon) / 2) ** 2
    return round(2 * 6_371_000 * math.asin(math.sqrt(min(1.0, half))))


def lines(spark, rows):
    """Report lines from (report_id, day, (lat, lon), offense)."""
    names = INCIDENT_REPORTS.fieldNames()
    filled = [{"report_id": i, "date_reported": day.strftime("%m/%d/%Y"), "date_occurred": day.strftime("%m/%d/%Y"),
               "crime_code": offense, "location": f"({lat}, {lon})", "status_code": "IC", "area_name": "x"}
              for i, day, (lat, lon), offense in rows]
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in filled], INCIDENT_REPORTS)


def asked(spark, points, received=dt.datetime(2020, 1, 8, 12)):
    names = LOCATION_REQUESTS.fieldNames()
    filled = [{"request_id": i, "received_at": received, "hour": 1, "minute": 1, "latitude": str(lat), "longitude": str(lon)}
              for i, (lat, lon) in enumerate(points)]
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in filled], LOCATION_REQUESTS)


DAY = dt.date(2020, 1, 5)


@pytest.mark.parametrize("candidates", [0, 300])
def test_nearest_equals_plain_search_near_and_far(spark, monkeypatch, candidates):
    monkeypatch.setattr(nearby, "CANDIDATES", candidates)  # 0 searches down to the finest cells
    chooser = random.Random(2)
    places = [(round(34 + chooser.gauss(0, 0.05), 4), round(-118 + chooser.gauss(0, 0.05), 4)) for _ in range(500)]
    places += [(34.1, -118.1)] * 40 + [(89.9999, 10.0), (89.9999, -170.0), (10.0, 179.9999), (10.0, -179.9999), (-45.0, 60.0)]
    rows = [(1000 - i, DAY, place, i % 3) for i, place in enumerate(places)]
    points = places[:10] + [(34.1, -118.1), (90.0, 0.0), (10.0, 180.0), (-34.0, 62.0), (51.5, 0.1), (0.0, 1.0), (34.1001, -118.1)]
    got = {}
    hidden = [(9999, DAY, (0, 0), 1), (9998, DAY, (95.0, 1.0), 1)]  # no known places
    for row in nearby.nearest_incidents_for_requests(asked(spark, [*points, (0.0, 0.0)]), lines(spark, rows + hidden)).collect():
        got.setdefault(row.request_id, []).append((row.rank, row.distance_m, row.report_id))
    assert len(got) == len(points)
    for i, point in enumerate(points):
        best = sorted((metres(point, place), report) for report, _, place, _ in rows)[:10]
        assert sorted(got[i]) == [(rank, *found) for rank, found in enumerate(best, 1)]


def test_many_points_are_dealt_to_more_tasks(spark, monkeypatch):
    places = [(round(34 + i / 100, 2), -118.0) for i in range(20)]
    requests, reports = asked(spark, places), lines(spark, [(i, DAY, place, 1) for i, place in enumerate(places)])
    usual = nearby.nearest_incidents_for_requests(requests, reports, 3).collect()
    monkeypatch.setattr(nearby, "POINTS_AT_ONCE", 1)
    points = nearby.request_points(requests).select("lat", "lon")
    assert nearby.nearest_incidents(points, nearby.placed_reports(reports), 3).rdd.getNumPartitions() == 20
    assert sorted(nearby.nearest_incidents_for_requests(requests, reports, 3).collect()) == sorted(usual)


def test_nearest_with_few_or_no_reports(spark):
    few = lines(spark, [(1, DAY, (34.0, -118.0), None), (2, DAY, (34.0, -118.0), 5)])
    got = nearby.nearest_incidents_for_requests(asked(spark, [(-34.0, 62.0)]), few).collect()
    assert sorted((row.rank, row.report_id) for row in got) == [(1, 1), (2, 2)]
    assert nearby.nearest_incidents_for_requests(asked(spark, [(1.0, 1.0)]), few.limit(0)).count() == 0
    assert nearby.nearest_incidents_for_requests(asked(spark, [(1.0, 1.0)]).limit(0), few).count() == 0


def test_near_repeats_equal_all_orders_of_the_dates(spark):
    chooser = random.Random(3)
    rows, report = [], itertools.count(1)
    for offense, size in ((1, 6), (2, 2), (3, 1), (4, 3), (5, 7), (None, 4)):
        for _ in range(size):
            place = (round(34 + chooser.choice([0, 0.001, 0.0017, 0.01]), 4), -118.0)
            rows.append((next(report), DAY + dt.timedelta(chooser.choice([0, 0, 5, 12, 40])), place, offense))
    got = {row.offense_id: row for row in nearby.near_repeat_incidents(lines(spark, rows)).collect()}
    assert set(got) == {1, 2, 4, 5}
    for offense, row in got.items():
        mine = [(day, place) for _, day, place, code in rows if code == offense]
        pairs = list(itertools.combinations(range(len(mine)), 2))
        near = [(a, b) for a, b in pairs if metres(mine[a][1], mine[b][1]) <= 200]
        days = [day for day, _ in mine]
        counts = [sum(abs((order[a] - order[b]).days) <= 7 for a, b in near) for order in itertools.permutations(days)]
        mean = sum(counts) / len(counts)
        spread = math.sqrt(sum((n - mean) ** 2 for n in counts) / len(counts))
        assert (row.reports, row.near_pairs, row.near_soon_pairs) == (len(mine), len(near), counts[0])
        assert row.soon_pairs == sum(abs((days[a] - days[b]).days) <= 7 for a, b in pairs)
        assert row.expected == pytest.approx(mean)
        assert row.z_score == (None if len(set(counts)) == 1 else pytest.approx((counts[0] - mean) / spread))
    assert nearby.near_repeat_incidents(lines(spark, rows).limit(0)).count() == 0


def test_near_partners_across_blocks_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(nearby, "BLOCK_ROWS", 100)
    chooser, spots = random.Random(5), {}
    for _ in range(600):
        place = (round(34 + chooser.random() * 0.05, 4), round(-118 + chooser.random() * 0.05, 4))
        for day in chooser.sample(range(-20, 20), chooser.randint(1, 3)):
            spots[chooser.randint(1, 2), *place, day] = chooser.randint(1, 3)
    for pole in ((90.0, 0.0), (89.9995, 100.0), (0.0005, 180.0), (0.0, -180.0)):
        spots[1, *pole, 0] = 2
    rows = spark.createDataFrame([(*spot, n) for spot, n in spots.items()], "offense_id int, lat double, lon double, day int, n long")
    expected = {}
    for (offense, *place, day), n in spots.items():
        around = both = 0
        for (other, *other_place, other_day), other_n in spots.items():
            if other == offense and metres(place, other_place) <= 200:
                around, both = around + other_n, both + n * other_n * (abs(day - other_day) <= 7)
        held = expected.setdefault((offense, *place), [0, around, 0])
        held[0], held[2] = held[0] + n, held[2] + both
    got = sorted((r.offense_id, r.n, r.around, r.both) for r in nearby._near_partners(rows, 200, 7).collect())
    assert got == sorted((offense, *counts) for (offense, _, _), counts in expected.items())
    # Most spots are sent to one block only, so what is stored on the way stays close to the size of the table.
    assert nearby._in_blocks(rows, 200).count() < 2 * len(spots)


def test_matches_arrive_in_any_order_and_survive_a_restart(spark, tmp_path):
    """Requests and lines come in turns; the stream stops after each, and repeats add nothing."""
    place, source = (34.0, -118.0), tmp_path / "source"
    source.mkdir()

    def arrive(name, rows):
        rows.coalesce(1).write.parquet(str(tmp_path / name))
        next((tmp_path / name).glob("part-*.parquet")).rename(source / f"{name}.parquet")

    def run():
        streams.stream_requests_near_new_incidents(spark, str(source), str(tmp_path / "out"), str(tmp_path / "state")).awaitTermination()
        return sorted((r.request_id, r.report_id) for r in streams.streamed_matches(spark, str(tmp_path / "out")).collect())

    arrive("location_requests-1", asked(spark, [place, (35.0, -118.0)]))
    arrive("incident_reports-1", lines(spark, [(1, DAY, place, 7), (2, DAY - dt.timedelta(30), place, 7)]))
    assert run() == [(0, 1)]
    arrive("incident_reports-2", lines(spark, [(1, DAY, place, 7), (3, dt.date(2020, 1, 1), (34.004, -118.0), None)]))
    assert run() == [(0, 1), (0, 3)]
    arrive("location_requests-2", asked(spark, [place, place]))
    assert run() == [(0, 1), (0, 3), (1, 1), (1, 3)]


def test_matches_of_moved_reports_come_once_and_no_rows_wait_in_memory(spark, tmp_path):
    """Lines and requests, made up, in several batches: some reports have lines of several places and days."""
    chooser, source = random.Random(7), tmp_path / "source"
    source.mkdir()

    def place():
        return round(34 + chooser.random() * 0.03, 4), round(-118 + chooser.random() * 0.03, 4)

    reports = [(i % 250, DAY + dt.timedelta(chooser.randint(-8, 8)), place(), 7) for i in range(400)]
    points, occurred = [place() for _ in range(60)], DAY.strftime("%m/%d/%Y")
    expected = {(i, report) for i, point in enumerate(points) for report, day, spot, _ in reports
                if 0 <= (dt.date(2020, 1, 8) - day).days <= 7 and metres(point, spot) <= 500}
    for batch in range(3):
        for table, rows in (("incident_reports", lines(spark, reports[batch::3]).withColumn("date_occurred", F.lit(occurred))),
                            ("location_requests", asked(spark, points).filter(F.col("request_id") % 3 == batch))):
            rows.coalesce(1).write.parquet(str(tmp_path / f"{table}-{batch}"))
            next((tmp_path / f"{table}-{batch}").glob("part-*.parquet")).rename(source / f"{table}-{batch}.parquet")
    for files in (None, 1):
        out = str(tmp_path / f"out-{files}")
        stream = streams.stream_requests_near_new_incidents(spark, str(source), out, str(tmp_path / f"state-{files}"), files_per_batch=files)
        stream.awaitTermination()
        got = [(row.request_id, row.report_id) for row in streams.streamed_matches(spark, out).collect()]
        assert len(got) == len(set(got)) and set(got) == expected
        assert not any(progress.stateOperators for progress in stream.recentProgress)


def test_differing_copies_of_a_request_match_once(spark):
    requests = asked(spark, [(34.0, -118.0)]).unionByName(asked(spark, [(34.001, -118.0)]))
    found = nearby.match_news(nearby.requests_for_news(requests), nearby.reported_incidents(lines(spark, [(1, DAY, (34.0, -118.0), 7)])))
    assert [(row.request_id, row.report_id) for row in found.collect()] == [(0, 1)]
