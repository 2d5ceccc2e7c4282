"""Plans on small hand-built tables: the rules that decide the numbers, and odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crimescope.operators.joins import join_points_to_areas
from crimescope.operators.windows import sequential_id
from crimescope.plans import cube, explorer, prepare, quality, search
from crimescope.plans.warehouse import Warehouse
from crimescope.schemas import AREAS, DAILY_WEATHER, OFFENSES, WEAPONS, WEATHER_OBSERVATIONS

DAY = dt.date(2024, 1, 2)


def facts_frame(spark, rows):
    schema = ("occurred_on date, area_id int, offense_id int, weapon_id int, address string, "
              "time_bucket string, lat double, lon double")
    return spark.createDataFrame(rows, schema)


def warehouse(spark, facts, areas, offenses, days=((DAY, "Clear"),)):
    return Warehouse(
        facts=facts_frame(spark, facts),
        stored_areas=spark.createDataFrame(areas, AREAS),
        offenses=spark.createDataFrame(offenses, OFFENSES),
        weapons=spark.createDataFrame([(100, "None")], WEAPONS),
        daily_weather=spark.createDataFrame(list(days), DAILY_WEATHER),
    )


def incident(area, offense, bucket="night", day=DAY):
    return (day, area, offense, 100, None, bucket, 34.5, -118.5)


BOX = (34.0, 35.0, -119.0, -118.0)


def test_top_k_is_cut_before_the_label_lookup(spark):
    counts = {1: 6, 2: 5, 3: 4, 4: 3, 5: 2, 6: 1}
    facts = [incident(1, code) for code, n in counts.items() for _ in range(n)]
    areas = [(1, "A", *BOX)]
    all_labels = [(c, f"o{c}") for c in counts]
    wh = warehouse(spark, facts, areas, all_labels)
    got = {r.offense_id: r.share for r in search.top_offenses_near(wh, 34.5, -118.5, "night", "Clear").collect()}
    assert got == pytest.approx({1: 0.30, 2: 0.25, 3: 0.20, 4: 0.15, 5: 0.10})
    without_3 = [lab for lab in all_labels if lab[0] != 3]
    wh = warehouse(spark, facts, areas, without_3)
    got = {r.offense_id: r.share for r in search.top_offenses_near(wh, 34.5, -118.5, "night", "Clear").collect()}
    assert got == pytest.approx({1: 6 / 16, 2: 5 / 16, 4: 3 / 16, 5: 2 / 16})


def test_home_answer_caps_areas_at_lowest_ids_and_legacy_ignores_east_edge(spark):
    areas = [(i, f"A{i}", *BOX) for i in range(1, 8)]
    facts = [incident(i, 10 + i) for i in range(1, 8)]
    labels = [(10 + i, None) for i in range(1, 8)]
    wh = warehouse(spark, facts, areas, labels)
    capped = {r.offense_id for r in search.top_offenses_near(wh, 34.5, -118.5, "night", "Clear", k=10).collect()}
    assert capped == {11, 12, 13, 14, 15}
    uncapped = {r.offense_id for r in search.top_offenses_near(wh, 34.5, -118.5, "night", "Clear", k=10,
                                                               max_areas=None).collect()}
    assert uncapped == {11, 12, 13, 14, 15, 16, 17}
    east = search.top_offenses_near(wh, 34.5, -117.0, "night", "Clear", k=10).collect()
    assert east == []
    legacy = search.top_offenses_near(wh, 34.5, -117.0, "night", "Clear", k=10, legacy=True).collect()
    assert {r.offense_id for r in legacy} == {11, 12, 13, 14, 15}
    assert all(r.description is None for r in legacy)


def test_share_by_area_keeps_unknown_areas_in_the_denominator(spark):
    facts = [incident(1, 1), incident(1, 1), incident(2, 1), incident(99, 1), incident(1, 1, bucket="afternoon")]
    wh = warehouse(spark, facts, [(1, "A", *BOX), (2, "B", *BOX)], [(1, "x")])
    got = {r.area_name: r.share for r in search.share_by_area(wh, "night", "Clear").collect()}
    assert got == pytest.approx({"A": 0.5, "B": 0.25})


def test_area_bucket_share_zero_and_missing(spark):
    facts = [incident(1, 1), incident(1, 1, "afternoon"), incident(1, 1, "afternoon"), incident(1, 1, None),
             incident(2, 1, "afternoon")]
    wh = warehouse(spark, facts, [(1, "A", *BOX), (2, "B", *BOX), (3, "C", *BOX)], [(1, "x")])
    assert search.area_bucket_share(wh, "A", "night", "Clear").collect()[0].share == pytest.approx(0.25)
    assert search.area_bucket_share(wh, "B", "night", "Clear").collect()[0].share == 0.0
    assert search.area_bucket_share(wh, "C", "night", "Clear").collect() == []
    buckets = {r.time_bucket: r.share for r in search.share_by_bucket(wh, "A", "Clear").collect()}
    assert buckets == pytest.approx({"night": 0.25, "afternoon": 0.5, None: 0.25})


def test_batch_search_answers_equal_single_answers(spark):
    facts = [incident(1, 1), incident(1, 2, "afternoon"), incident(2, 1), incident(2, 1, "afternoon")]
    wh = warehouse(spark, facts, [(1, "A", *BOX), (2, "B", *BOX)], [(1, "x"), (2, "y")])
    requests = spark.createDataFrame(
        [(1, None, "Clear", "A", "night"), (2, None, "Clear", "Nowhere", "night"), (3, None, None, "A", "night"),
         (4, None, "Clear", "B", "morning rush")],
        "request_id long, received_at timestamp_ntz, weather string, area string, time_interval string")
    c = cube.incident_cube(wh)
    batch = search.answer_search_requests(requests, cube.share_by_area_all_conditions(c, wh.areas),
                                          cube.share_by_bucket_all_areas(c, wh.areas)).collect()
    by_request = {}
    for r in batch:
        by_request.setdefault(r.request_id, set()).add((r.result_name, r.label, round(r.share, 9)))
    for rid, weather, area, bucket in [(1, "Clear", "A", "night"), (4, "Clear", "B", "morning rush")]:
        single = set()
        for df in search.search_results(wh, weather, area, bucket).values():
            single |= {(r.result_name, r.label, round(r.share, 9)) for r in df.collect()}
        assert by_request[rid] == single
    assert by_request[2] == {("crime_area", "A", 0.5), ("crime_area", "B", 0.5)}
    assert 3 not in by_request


def test_sequential_ids_are_gap_free_in_order_with_a_hot_key(spark):
    rows = [(dt.date(2024, 1, 2), k) for k in range(300)] + [(dt.date(2024, 1, 1), k) for k in range(5)]
    df = spark.createDataFrame(rows, "d date, k int")
    numbered = sequential_id(df, [F.col("d"), F.col("k")], "id", partitions=7).collect()
    ids = sorted((r.id, r.d, r.k) for r in numbered)
    assert [i for i, _, _ in ids] == list(range(1, 306))
    assert [(d, k) for _, d, k in ids] == sorted(rows)


def test_points_to_areas_grid_path_equals_broadcast_path(spark):
    areas = spark.createDataFrame([(1, "A", 34.0, 34.2, -118.4, -118.1), (2, "B", 34.1, 34.3, -118.2, -118.0),
                                   (3, "C", 33.0, 33.1, -117.0, -116.9)], AREAS)
    points = spark.createDataFrame([(i, 34.0 + i * 0.01, -118.4 + i * 0.013) for i in range(40)],
                                   "pid long, lat double, lon double")
    broadcast = {tuple(r) for r in join_points_to_areas(points, areas).select("pid", "area_id").collect()}
    grid = {tuple(r) for r in join_points_to_areas(points, areas, max_rows=0).select("pid", "area_id").collect()}
    assert broadcast == grid and broadcast


def observations(spark, rows):
    data = [(i, f"{ts} +0000 UTC", -28800, "c", 0.0, 0.0, 280.0, 280.0, 1, 1, 1.0, None, 1,
             [(800, label, "d", "i")] if label else []) for i, (ts, label) in enumerate(rows)]
    return spark.createDataFrame(data, WEATHER_OBSERVATIONS)


@pytest.mark.parametrize("labels,mode,legacy", [
    (["Rain", "Clear", "Clear"], "Clear", "Rain"),
    (["Rain", "Clear", "Clear", "Rain"], "Rain", "Clear"),
    (["Clear"], "Clear", "Clea"),
    (["Rain", None, "Clear"], "Rain", "Rain"),
])
def test_daily_weather_mode_and_legacy(spark, labels, mode, legacy):
    rows = [(f"2024-01-02 {10 + i:02d}:00:00", label) for i, label in enumerate(labels)]
    obs = observations(spark, rows)
    assert prepare.build_daily_weather(obs).collect()[0].weather == mode
    assert prepare.build_daily_weather(obs, legacy=True).collect()[0].weather == legacy


def test_weapons_keep_codes_and_one_sentinel(spark, ):
    raw = spark.createDataFrame(
        [(1, 101, "KNIFE"), (2, 102, "GUN"), (3, 102, "GUN"), (4, None, None), (5, 100, "NOT REPORTED"),
         (6, 103, "GUN")], "report_id long, weapon_used_code int, weapon_description string")
    got = sorted(tuple(r) for r in prepare.build_weapons(raw).collect())
    assert got == [(100, "None"), (101, "KNIFE"), (102, "GUN"), (103, "GUN")]


def test_explorer_groups_then_sorts_and_checks_names(spark):
    table = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], "weapon_id int, description string")
    tables = {"weapons": table}
    grouped = explorer.explore(tables, "weapons", group="description", order=[("cnt", False)]).collect()
    assert [tuple(r) for r in grouped] == [(2, "b", 2), (1, "a", 1)]
    hits = explorer.explore(tables, "weapons", "description", "_").collect()
    assert len(hits) == 3
    with pytest.raises(ValueError):
        explorer.explore(tables, "weapons", "nope", "x")
    with pytest.raises(ValueError):
        explorer.explore(tables, "nope")


def test_constraint_check_counts_planted_violations(spark):
    incidents = spark.createDataFrame(
        [(1, DAY, 1, 1, 100, "x" * 300, "night", 1.0, 1.0), (1, DAY, 9, 1, 100, None, None, 1.0, 1.0),
         (None, None, None, 7, 100, None, None, 1.0, 1.0)],
        "incident_id long, occurred_on date, area_id int, offense_id int, weapon_id int, address string, "
        "time_bucket string, lat double, lon double")
    tables = {
        "incidents": incidents,
        "areas": spark.createDataFrame([(1, "A", *BOX)], AREAS),
        "offenses": spark.createDataFrame([(1, None)], OFFENSES),
        "weapons": spark.createDataFrame([(100, "None")], WEAPONS),
        "daily_weather": spark.createDataFrame([(DAY, "Clear"), (DAY, "Rain")], DAILY_WEATHER),
    }
    got = {(r.table_name, r.rule): r.violations for r in quality.check_constraints(tables).collect()}
    assert got[("incidents", "pk:incident_id")] == 3
    assert got[("incidents", "not_null:area_id")] == 1
    assert got[("incidents", "fk:area_id")] == 1
    assert got[("incidents", "fk:offense_id")] == 1
    assert got[("incidents", "length:address")] == 1
    assert got[("daily_weather", "pk:weather_date")] == 2
    assert got[("offenses", "length:description")] == 0
    assert ("offenses", "not_null:description") not in got


def test_weather_effects_of_a_few_days_reproduce_their_counts(spark):
    from crimescope.plans.models import weather_effect_regression
    # Made-up days: a Tuesday, a Wednesday and a Friday, fewer than the regression has terms.
    days = [("2020-01-07", "Rain", 4), ("2020-01-08", "Clear", 9), ("2020-01-10", "Clear", 7)]
    frame = spark.createDataFrame(days, "day string, weather string, incidents long").selectExpr(
        "to_date(day) AS occurred_on", "to_date(day) AS weather_date", "1 AS area_id", "weather", "incidents")
    effects = {r["term"]: r["coefficient"] for r in weather_effect_regression(
        spark, frame.select("occurred_on", "area_id", "incidents"), frame.select("weather_date", "weather")).collect()}
    assert set(effects) == {"intercept", "weather=Rain", "weekday=Tue", "weekday=Wed", "weekday=Fri"}
    assert abs(effects["intercept"] + effects["weather=Rain"] + effects["weekday=Tue"] - 4) < 1e-9
    assert abs(effects["intercept"] + effects["weekday=Wed"] - 9) < 1e-9
