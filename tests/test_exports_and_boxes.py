"""Box joins of any size, files that keep their texts, and tables that take several exports."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from crimescope import jobs
from crimescope.operators.joins import join_points_to_areas
from crimescope.plans import explorer, prepare, quality, refresh
from crimescope.schemas import RAW_TABLES, WAREHOUSE_TABLES
from crimescope.sources import files
from crimescope.sources.files import csv_scan, csv_sink, keyed_json_scan, keyed_json_sink

from conftest import data_dir, rows_of

BOX = "area_id int, lat_min double, lat_max double, lon_min double, lon_max double"


def _boxes(spark):
    chooser, rows = random.Random(1), [(1, 0.0, 34.2, -118.4, 0.0), (2, 34.0, 34.0, -118.0, -118.0)]
    for i in range(3, 60):
        lat, lon, size = chooser.uniform(33.9, 34.3), chooser.uniform(-118.5, -118.1), chooser.choice([.001, .02, .3])
        rows.append((i, lat, lat + size, lon, lon + size * chooser.random()))
    return rows, spark.createDataFrame(rows, BOX)


def test_box_join_is_the_same_beyond_the_broadcast_bound(spark):
    _, boxes = _boxes(spark)
    chooser = random.Random(2)
    points = [(i, chooser.uniform(33.9, 34.4), chooser.uniform(-118.6, -118.0)) for i in range(300)]
    points += [(900, 0.0, 0.0), (901, 34.0, -118.0), (902, None, 1.0)]
    frame = spark.createDataFrame(points, "id int, lat double, lon double")
    for legacy in (False, True):
        small, large = (join_points_to_areas(frame, boxes, legacy=legacy, max_rows=n) for n in (1000, 0))
        assert small.columns == large.columns
        assert rows_of(small.collect()) == rows_of(large.collect()) and small.count() > 300


def test_touching_boxes_equal_all_pairs(spark):
    rows, boxes = _boxes(spark)
    expected = {(a[0], b[0]) for a in rows for b in rows if a[0] < b[0] and a[1] <= b[2] and b[1] <= a[2]
                and a[3] <= b[4] and b[3] <= a[4]}
    assert {tuple(row) for row in quality._touching_pairs(boxes).collect()} == expected


def test_csv_keeps_spaces_quotes_and_line_breaks(spark, tmp_path):
    texts = ["  led and trailed  ", 'say "no"', "two\nlines", "a,b", "\ttab", "plain", "a\r\nb", "c\rd", "back\\slash", '\\"']
    csv_sink(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string"), str(tmp_path / "out"))
    assert [r["t"] for r in csv_scan(spark, str(tmp_path / "out"), "id int, t string").orderBy("id").collect()] == texts


def test_keyed_json_reads_one_or_many_documents_and_indented_ones(spark, tmp_path):
    rows = spark.createDataFrame([(f"k{i}", i) for i in range(50)], "key string, n int")
    for shards in (1, 7):
        keyed_json_sink(rows, str(tmp_path / f"{shards}"), "key", shards=shards)
        assert keyed_json_scan(spark, str(tmp_path / f"{shards}"), rows.select("n").schema).count() == 50
        assert len(list((tmp_path / f"{shards}").rglob("part-*.txt"))) == shards
    (tmp_path / "indented.json").write_text('{\n  "a": {\n    "n": 1\n  },\n  "b": {"n": 2}\n}\n')
    assert keyed_json_scan(spark, str(tmp_path / "indented.json"), rows.select("n").schema, {"n": 2}).count() == 1


def test_weather_order_across_the_autumn_clock_change(spark):
    # 08:00 and 09:00 UTC are both 01:00 Pacific on this day.
    rows = [(f"2020-11-01 {hour}:00:00 +0000 UTC", [(1, label, "", "")]) for hour, label in (("09", "Clear"), ("08", "Rain"))]
    observed = spark.createDataFrame(rows, "dt_iso string, weather array<struct<id int, main string, description string, icon string>>")
    assert prepare.build_daily_weather(observed).first()["weather"] == "Rain"
    assert prepare.daily_condition_sequence(observed).first()["conditions"] == "Rain, Clear"


def test_columns_are_listed_as_stored(spark, monkeypatch):
    folder = data_dir("sf0.001")
    expected = [(name, i + 1, column) for name, schema in WAREHOUSE_TABLES.items() for i, column in enumerate(schema.names)]
    build = prepare.build_daily_weather
    monkeypatch.setattr(prepare, "build_daily_weather", lambda lines: build(lines).withColumn("source", F.lit("x")))
    jobs.build_warehouse(spark, folder)
    assert rows_of(jobs.list_columns(spark, folder).collect()) == rows_of([*expected, ("daily_weather", 3, "source")])
    monkeypatch.undo()
    jobs.build_warehouse(spark, folder)
    assert rows_of(jobs.list_columns(spark, folder).collect()) == rows_of(expected)


@pytest.mark.parametrize("request_", [
    {"order": [("incident_id", False)]}, {"order": [("area_id", True), ("incident_id", True)], "page_rows": 7},
    {"column": "address", "keyword": "oak"}, {"column": "address", "keyword": "no such street"},
    {"group": "weapon_id"}, {"group": "time_bucket", "column": "offense_id", "keyword": "1", "order": [("time_bucket", False)]},
    {"group": "address", "order": [("cnt", False), ("address", True)]}, {"column": "incident_id", "keyword": "99"}])
def test_pages_numbered_late_equal_pages_of_the_numbered_table(spark, request_):
    raw = jobs._raw(spark, data_dir("odd")).filter("report_id % 5 = 0")
    raw = raw.union(raw.filter("report_id % 3 = 0")).checkpoint()
    tables = {"incidents": prepare.prepare_incidents(raw).checkpoint()}
    late = explorer.explore(tables, "incidents", **request_, facts=prepare.incident_facts(raw, keep_report_id=True))
    assert late.collect() == explorer.explore(tables, "incidents", **request_).collect()


def test_a_page_of_incidents_sorts_only_its_rows(spark, monkeypatch):
    monkeypatch.setattr(prepare, "sequential_id", None)
    assert jobs.explore_incidents_search(spark, data_dir("sf0.001")).count() <= explorer.PAGE_ROWS


def test_csv_without_line_breaks_is_split(spark, tmp_path):
    spark.range(20_000).select("id", F.lit("x" * 50).alias("t")).coalesce(1).write.option("header", True).csv(str(tmp_path / "out"))
    default = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    whole, split = (csv_scan(spark, str(tmp_path / "out"), "id int, t string", line_breaks=breaks) for breaks in (True, False))
    assert (whole.rdd.getNumPartitions(), split.count()) == (1, 20_000) and split.rdd.getNumPartitions() > 3
    spark.conf.set("spark.sql.files.maxPartitionBytes", default)


def test_repeated_old_lines_do_not_count_as_versions(spark):
    raw = spark.read.schema(RAW_TABLES["incident_reports"]).parquet(data_dir("sf0.001") + "/incident_reports.parquet")
    first = raw.filter("date_reported = '05/05/2019' OR report_id % 50 = 0").limit(40).checkpoint()
    later = first.withColumn("date_reported", F.lit("01/01/2031"))
    stored = quality.merge_report_revisions(None, first).checkpoint()
    merged = quality.merge_report_revisions(stored, first.union(later)).checkpoint()
    assert merged.agg(F.sum("versions")).first()[0] == 80
    assert merged.filter("date_reported != '01/01/2031'").isEmpty()
    assert quality.merge_report_revisions(merged, first.union(later)).isEmpty()


def test_exports_under_one_name_are_all_folded_once(spark, tmp_path):
    source = data_dir("sf0.001")
    lines = spark.read.parquet(f"{source}/incident_reports.parquet")
    observed = spark.read.parquet(f"{source}/weather_observations.parquet")
    root, export = str(tmp_path / "warehouse"), str(tmp_path / "export")
    parts = [F.col("report_id") % 3 == 0, F.coalesce(F.col("report_id") % 3 != 0, F.lit(True))]
    for part in parts:
        lines.filter(part).coalesce(1).write.mode("overwrite").parquet(f"{export}/incident_reports.parquet")
        observed.filter(F.col("dt") % 7200 == (0 if part is parts[0] else 3600)).write.mode("overwrite").parquet(
            f"{export}/weather_observations.parquet")
        refresh.refresh_warehouse(spark, root, export).collect()
    counts = {r["table_name"]: (r["rows_before"], r["rows_after"])
              for r in refresh.refresh_warehouse(spark, root, export).collect()}
    facts = prepare.incident_facts(lines)
    assert counts["incidents"] == (facts.count(), facts.count())
    ids = spark.read.parquet(f"{root}/incidents").agg(F.countDistinct("incident_id"), F.max("incident_id")).first()
    assert tuple(ids) == (facts.count(), facts.count())
    assert rows_of(spark.read.parquet(f"{root}/daily_weather").collect()) == rows_of(
        prepare.build_daily_weather(observed.filter("dt % 7200 IN (0, 3600)")).collect())
    assert isinstance(spark.read.parquet(f"{root}/daily_weather").first()["weather_date"], datetime.date)


def test_a_stopped_refresh_doubles_nothing_when_more_files_have_come(spark, tmp_path):
    lines = spark.read.parquet(data_dir("sf0.001") + "/incident_reports.parquet")
    observed = spark.read.parquet(data_dir("sf0.001") + "/weather_observations.parquet")
    root, export = str(tmp_path / "warehouse"), str(tmp_path / "export")
    observed.write.parquet(f"{export}/weather_observations.parquet")
    parts = [lines.filter(F.pmod("report_id", F.lit(3)) == part) for part in range(3)]
    parts[0].write.parquet(f"{export}/incident_reports.parquet")
    refresh.refresh_warehouse(spark, root, export)
    ledger = {path.name: path.read_bytes() for path in (tmp_path / "warehouse/_state/folded_files").iterdir()}
    parts[1].write.mode("append").parquet(f"{export}/incident_reports.parquet")
    refresh.refresh_warehouse(spark, root, export)
    # As if that run had stopped before it wrote the ledger.
    for path in (tmp_path / "warehouse/_state/folded_files").iterdir():
        if path.name not in ledger:
            path.unlink()
    parts[2].write.mode("append").parquet(f"{export}/incident_reports.parquet")
    refresh.refresh_warehouse(spark, root, export)
    stored = spark.read.parquet(f"{root}/incidents").drop("export", "incident_id")
    assert rows_of(stored.collect()) == rows_of(prepare.incident_facts(lines).collect())
    for name, table in prepare.build_dimensions(lines).items():
        assert rows_of(spark.read.parquet(f"{root}/{name}").collect()) == rows_of(table.collect()), name


def test_status_history_follows_revisions(spark):
    lines = [(1, "02/01/2020", "IC"), (1, "01/01/2020", "IC"), (1, "01/01/2020", "IC"), (1, "03/01/2020", "AA"),
             (1, "unknown", "AO"), (1, "2020-05-01", "AO"), (2, "01/01/2020", "IC")]
    frame = spark.createDataFrame(lines, "report_id long, date_reported string, status_code string")
    assert {tuple(map(str, row)) for row in quality.report_status_history(frame).collect()} == {
        ("1", "['AO', 'IC', 'IC', 'AA']", "2"), ("2", "['IC']", "0")}


def test_large_csv_exports_are_split_so_that_many_tasks_read_them(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "RECORDS_PER_FILE", 100)
    rows = spark.range(1000).select("id", F.lit("two\nlines").alias("t")).coalesce(1)
    csv_sink(rows, str(tmp_path / "out"))
    assert len(list((tmp_path / "out").glob("part-*.csv"))) == 10
    assert rows_of(csv_scan(spark, str(tmp_path / "out"), rows.schema).collect()) == rows_of(rows.collect())


def test_report_lines_are_dealt_to_more_tasks_as_they_grow(spark, monkeypatch):
    monkeypatch.setattr(quality, "LINES_PER_TASK", 50)
    rows = [(i % 900, "01/01/2020", str(i)) for i in range(1000)]
    latest = quality.latest_revisions(spark.createDataFrame(rows, "report_id long, date_reported string, status_code string"))
    assert latest.rdd.getNumPartitions() == 20
    assert {r.report_id: (r.status_code, r.versions) for r in latest.collect()} == {
        i: (max(str(i), str(i + 900)) if i < 100 else str(i), 2 if i < 100 else 1) for i in range(900)}
