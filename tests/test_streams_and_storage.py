"""Streams fed in several files and restarted, storage round trips, refresh, summaries and models."""

from __future__ import annotations

import datetime
import os
import shutil
import tempfile

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir, duck, rows_of
from crimescope import jobs
from crimescope.plans import approx, models, prepare, refresh
from crimescope.plans.warehouse import warehouse_from_raw
from crimescope.sources.publish import publish_results, read_published
from crimescope.sources.raw import read_raw
from crimescope.streaming import jobs as streams


def split_export(table: str, parts: int, folder: str) -> list[str]:
    """Writes a raw table as ``parts`` files in shuffled row order; returns the file paths."""
    rows = pq.read_table(os.path.join(data_dir("sf0.01"), f"{table}.parquet"))
    rows = rows.take(np.random.default_rng(7).permutation(rows.num_rows))
    paths, size = [], -(-rows.num_rows // parts)
    for i in range(parts):
        path = os.path.join(folder, f"{table}-{i:02d}.parquet")
        pq.write_table(rows.slice(i * size, size), path)
        paths.append(path)
    return paths


def test_stream_prepare_survives_a_restart_without_loss_or_doubling(spark):
    landing, run = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    staged = tempfile.mkdtemp(prefix="staged-")
    files = split_export("incident_reports", 3, staged)
    for f in files[:2]:
        shutil.copy(f, landing)
    out, checkpoint = os.path.join(run, "out"), os.path.join(run, "checkpoint")
    streams.stream_prepare_incidents(spark, landing, out, checkpoint, files_per_batch=1).awaitTermination()
    shutil.copy(files[2], landing)
    streams.stream_prepare_incidents(spark, landing, out, checkpoint, files_per_batch=1).awaitTermination()
    streams.stream_prepare_incidents(spark, landing, out, checkpoint, files_per_batch=1).awaitTermination()
    expected = prepare.incident_facts(read_raw(spark, data_dir("sf0.01"), "incident_reports"))
    assert rows_of(streams.streamed_incidents(spark, out).collect()) == rows_of(expected.collect())
    quarantined = spark.read.parquet(os.path.join(out, "quarantine")).count()
    assert quarantined + expected.count() == read_raw(spark, data_dir("sf0.01"), "incident_reports").count()


def test_stream_daily_weather_takes_late_rows_into_account(spark):
    landing, run = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    split_export("weather_observations", 4, landing)
    out, checkpoint = os.path.join(run, "out"), os.path.join(run, "checkpoint")
    streams.stream_daily_weather(spark, landing, out, checkpoint, files_per_batch=1).awaitTermination()
    expected = prepare.build_daily_weather(read_raw(spark, data_dir("sf0.01"), "weather_observations"))
    assert rows_of(streams.streamed_daily_weather(spark, out).collect()) == rows_of(expected.collect())


def test_stream_answers_each_retried_request_once(spark):
    landing, run = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    staged = tempfile.mkdtemp(prefix="staged-")
    files = split_export("location_requests", 3, staged)
    out, checkpoint = os.path.join(run, "out"), os.path.join(run, "checkpoint")
    for f in files[:2]:
        shutil.copy(f, landing)
    streams.stream_current_conditions(spark, landing, out, checkpoint, files_per_batch=1).awaitTermination()
    shutil.copy(files[2], landing)
    streams.stream_current_conditions(spark, landing, out, checkpoint, files_per_batch=1).awaitTermination()
    got = streams.streamed_answers(spark, out, "request_id bigint, label string, celsius string, icon string, summary string")
    assert got.count() == got.select("request_id").distinct().count()
    assert rows_of(got.collect()) == rows_of(jobs.current_conditions(spark, data_dir("sf0.01")).collect())


def test_refresh_in_two_exports_equals_a_full_build(spark):
    root = tempfile.mkdtemp(prefix="refresh-")
    first, second = tempfile.mkdtemp(prefix="export-"), tempfile.mkdtemp(prefix="export-")
    reports = pq.read_table(os.path.join(data_dir("sf0.01"), "incident_reports.parquet"))
    weather = pq.read_table(os.path.join(data_dir("sf0.01"), "weather_observations.parquet"))
    cut, wcut = reports.num_rows // 2, weather.num_rows // 3
    pq.write_table(reports.slice(0, cut), os.path.join(first, "incident_reports.parquet"))
    pq.write_table(reports.slice(cut), os.path.join(second, "incident_reports.parquet"))
    pq.write_table(weather.slice(0, wcut), os.path.join(first, "weather_observations.parquet"))
    pq.write_table(weather.slice(wcut), os.path.join(second, "weather_observations.parquet"))
    refresh.refresh_warehouse(spark, root, first).collect()
    refresh.refresh_warehouse(spark, root, second).collect()
    again = {r.table_name: (r.rows_before, r.rows_after) for r in refresh.refresh_warehouse(spark, root, second).collect()}
    assert all(before == after for before, after in again.values())
    full = warehouse_from_raw(spark, data_dir("sf0.01"))
    for name in ["areas", "offenses", "weapons", "daily_weather"]:
        stored = spark.read.parquet(os.path.join(root, name))
        assert rows_of(stored.collect()) == rows_of(getattr(full, name).collect()), name
    incidents = spark.read.parquet(os.path.join(root, "incidents"))
    ids = sorted(r.incident_id for r in incidents.select("incident_id").collect())
    assert ids == list(range(1, len(ids) + 1))
    assert rows_of(incidents.drop("incident_id", "export").collect()) == rows_of(full.facts.collect())


def test_publishing_twice_keeps_only_the_second(spark):
    root = tempfile.mkdtemp(prefix="published-")
    publish_results({"crime_area": spark.createDataFrame([("a", 1.0)], "label string, share double")}, root)
    publish_results({"crime_area": spark.createDataFrame([("b", 0.5)], "label string, share double")}, root)
    assert [tuple(r) for r in read_published(spark, root, "crime_area", "label string, share double").collect()] == [("b", 0.5)]


def test_approximate_summaries_meet_their_error_bounds(spark):
    path = data_dir("sf0.01")
    con = duck(path)
    from crimescope.plans.prepare import WAREHOUSE_SQL
    exact = dict(con.execute(WAREHOUSE_SQL + """
        SELECT area_id, count(DISTINCT address) FROM facts WHERE area_id IS NOT NULL GROUP BY area_id""").fetchall())
    for r in jobs.approx_distinct_addresses_by_area(spark, path).collect():
        assert abs(r.approx_addresses - exact[r.area_id]) <= 0.1 * exact[r.area_id]
    values = con.execute("""SELECT crime_code, time_occurred FROM incident_reports WHERE crime_code IS NOT NULL
        AND time_occurred BETWEEN 0 AND 2359 AND time_occurred % 100 < 60""").df()
    for r in jobs.approx_time_quantiles_by_offense(spark, path).collect():
        group = np.sort(values[values.crime_code == r.offense_id].time_occurred.to_numpy())
        n = len(group)
        assert r.incidents == n
        for q, got in [(0.5, r.p50_hhmm), (0.9, r.p90_hhmm)]:
            target = int(np.ceil(q * n))
            ranks = np.nonzero(group == got)[0] + 1
            assert np.min(np.abs(ranks - target)) <= max(1, 0.01 * n)
    pairs = con.execute(WAREHOUSE_SQL + """SELECT area_id, offense_id, count(*) AS c FROM facts
        WHERE area_id IS NOT NULL AND offense_id IS NOT NULL GROUP BY ALL""").df()
    totals = pairs.groupby("area_id").c.sum()
    got = {(r.area_id, r.offense_id): r.approx_incidents for r in jobs.approx_top_offenses_by_area(spark, path).collect()}
    for row in pairs.itertuples():
        n = totals[row.area_id]
        if row.c > 0.06 * n:
            assert abs(got[(row.area_id, row.offense_id)] - row.c) <= 0.01 * n
        if row.c < 0.04 * n:
            assert (row.area_id, row.offense_id) not in got


def test_regression_equals_least_squares_on_the_same_days(spark):
    path = data_dir("sf0.01")
    from crimescope.plans.prepare import WAREHOUSE_SQL
    days = duck(path).execute(WAREHOUSE_SQL + """,
        span AS (SELECT min(occurred_on) AS lo, max(occurred_on) AS hi FROM facts)
        SELECT d.weather_date, d.weather, (SELECT count(*) FROM facts f WHERE f.occurred_on = d.weather_date) AS y
        FROM daily_weather d, span WHERE d.weather_date BETWEEN span.lo AND span.hi""").df()
    days["weekday"] = pd.to_datetime(days.weather_date).dt.strftime("%a")
    counts = days.weather.value_counts()
    baseline = sorted(counts[counts == counts.max()].index)[0]
    terms = ["intercept"] + [f"weather={w}" for w in sorted(set(days.weather) - {baseline})] + [
        f"weekday={d}" for d in ["Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]]
    x = np.column_stack([np.ones(len(days))] + [(days.weather == t.split("=")[1]).to_numpy(float) for t in terms[1:]
                                                if t.startswith("weather=")]
                        + [(days.weekday == t.split("=")[1]).to_numpy(float) for t in terms if t.startswith("weekday=")])
    beta = np.linalg.lstsq(x, days.y.to_numpy(float), rcond=None)[0]
    got = {r.term: (r.coefficient, r.days) for r in jobs.weather_effect_regression(spark, path).collect()}
    assert set(got) == set(terms)
    for i, term in enumerate(terms):
        assert got[term][0] == pytest.approx(beta[i], rel=1e-6, abs=1e-6)
        assert got[term][1] == int(x[:, i].sum())


def test_hotspots_cover_dense_cells_only(spark):
    path = data_dir("sf0.01")
    facts = prepare.incident_facts(read_raw(spark, path, "incident_reports"))
    spots = models.incident_hotspot_clusters(facts).collect()
    assert spots
    assert sorted(r.hotspot_id for r in spots) == list(range(1, len(spots) + 1))
    total = facts.filter(~((F.col("lat") == 0) & (F.col("lon") == 0))).count()
    assert sum(r.incidents for r in spots) <= total
    for r in spots:
        assert r.lat_min <= r.center_lat <= r.lat_max and r.lon_min <= r.center_lon <= r.lon_max


def test_reporting_delays_match_exact_ranks(spark):
    path = data_dir("sf0.01")
    lines = duck(path).execute("""
        SELECT crime_code, date_diff('day',
            CAST(try_strptime(date_occurred_t, '%m/%d/%Y') AS DATE), CAST(try_strptime(date_reported, '%m/%d/%Y') AS DATE)) AS delay
        FROM (SELECT *, trim(date_occurred) AS date_occurred_t FROM incident_reports)
        WHERE crime_code IS NOT NULL AND regexp_full_match(date_occurred_t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
          AND regexp_full_match(date_reported, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')""").df().dropna()
    iso = duck(path).execute("""
        SELECT crime_code, date_diff('day', CAST(try_strptime(trim(date_occurred), '%Y-%m-%d') AS DATE),
               CAST(try_strptime(date_reported, '%m/%d/%Y') AS DATE)) AS delay
        FROM incident_reports WHERE crime_code IS NOT NULL
          AND regexp_full_match(trim(date_occurred), '[0-9]{4}-[0-9]{2}-[0-9]{2}')""").df().dropna()
    lines = pd.concat([lines, iso])
    got = {r.offense_id: r for r in jobs.reporting_delay_by_offense(spark, path).collect()}
    assert set(got) == set(lines.crime_code.unique())
    for code, group in lines.groupby("crime_code"):
        r, values = got[code], np.sort(group.delay.to_numpy())
        n = len(values)
        assert r.lines == n
        assert r.late_share == pytest.approx(float((values > 30).mean()))
        for q, value in [(0.5, r.p50_delay_days), (0.9, r.p90_delay_days)]:
            ranks = np.nonzero(values == value)[0] + 1
            assert np.min(np.abs(ranks - int(np.ceil(q * n)))) <= max(1, 0.01 * n)


def _brute_force_hotspots(points, cell, factor):
    """Plain-Python hotspots: cells, the mean-based threshold and 8-neighbour flood fill."""
    import math
    counts, sums = {}, {}
    for lat, lon in points:
        if lat is None or lon is None or (lat == 0 and lon == 0):
            continue
        key = (math.floor(lat / cell), math.floor(lon / cell))
        counts[key] = counts.get(key, 0) + 1
        s = sums.setdefault(key, [0.0, 0.0])
        s[0] += lat
        s[1] += lon
    threshold = sum(counts.values()) / len(counts) * factor
    hot = {k for k, n in counts.items() if n >= threshold}
    seen, spots = set(), []
    for start in sorted(hot):
        if start in seen:
            continue
        stack, part = [start], []
        seen.add(start)
        while stack:
            cy, cx = stack.pop()
            part.append((cy, cx))
            for dy in (-1, 0, 1):
                for dx in (-1, 0, 1):
                    nxt = (cy + dy, cx + dx)
                    if nxt in hot and nxt not in seen:
                        seen.add(nxt)
                        stack.append(nxt)
        n = sum(counts[c] for c in part)
        spots.append((len(part), n, round(sum(sums[c][0] for c in part) / n, 9),
                      round(sum(sums[c][1] for c in part) / n, 9)))
    return sorted(spots)


def test_hotspots_equal_a_brute_force_flood_fill(spark):
    cell = 0.005
    points = []
    # Made-up points: a dense diagonal chain (touching by corners), a dense square, a sparse
    # background, placeholders at (0, 0) and rows without a point.
    for i in range(12):
        points += [(34.0 + i * cell + 0.001, -118.0 + i * cell + 0.001)] * 15
    for dy in range(2):
        for dx in range(2):
            points += [(34.2 + dy * cell + 0.002, -118.3 + dx * cell + 0.002)] * 12
    points += [(33.5 + i * 0.013, -117.5 - i * 0.017) for i in range(300)]
    points += [(0.0, 0.0)] * 40 + [(None, None)] * 3
    facts = spark.createDataFrame([(datetime.date(2020, 5, 1), 1, 1, 100, None, "night", lat, lon) for lat, lon in points],
                                  "occurred_on date, area_id int, offense_id int, weapon_id int, address string, "
                                  "time_bucket string, lat double, lon double")
    got = sorted((r.cells, r.incidents, round(r.center_lat, 9), round(r.center_lon, 9))
                 for r in models.incident_hotspot_clusters(facts, cell_degrees=cell).collect())
    assert got == _brute_force_hotspots(points, cell, 4.0)
    assert [g[0] for g in got] == [4, 12]


def test_connected_components_join_long_chains_whole(spark):
    from crimescope.plans.quality import connected_components
    import random
    ids = list(range(1000, 1250))
    random.Random(7).shuffle(ids)
    chain = list(zip(ids[:200], ids[1:200]))
    pairs = [(7, 8), (8, 9)]
    vertices = spark.createDataFrame([(i,) for i in ids + [7, 8, 9]], "id long")
    edges = spark.createDataFrame(chain + pairs, "src long, dst long")
    labels = {r.id: r.label for r in connected_components(vertices, edges).collect()}
    parent = {i: i for i in ids + [7, 8, 9]}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in chain + pairs:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    assert labels == {i: find(i) for i in parent}
