"""Jobs that are run, given more or other data, and run again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows_of
from crimescope import jobs
from crimescope.operators.windows import sequential_id
from crimescope.plans import prepare
from crimescope.plans.warehouse import warehouse_from_raw

STREAMS = {
    "incident_reports": [(jobs.stream_prepare_incidents, lambda spark, path: prepare.incident_facts(
                             spark.read.parquet(f"{path}/incident_reports*.parquet"))),
                         (jobs.stream_daily_area_counts, lambda spark, path: prepare.daily_counts(prepare.incident_facts(
                             spark.read.parquet(f"{path}/incident_reports*.parquet"))))],
    "weather_observations": [(jobs.stream_daily_weather, lambda spark, path: prepare.build_daily_weather(
        spark.read.parquet(f"{path}/weather_observations*.parquet")))],
    "location_requests": [(jobs.stream_current_conditions, lambda spark, path: jobs.current_conditions(
                              spark, data_dir("sf0.001"))),
                          (jobs.stream_answer_location_requests, lambda spark, path: jobs.top_offenses_for_requests(
                              spark, data_dir("sf0.001")))],
    "search_requests": [(jobs.stream_answer_search_requests, lambda spark, path: jobs.answer_search_requests(
        spark, data_dir("sf0.001")))],
}
KEYS = {"incident_reports": "report_id", "weather_observations": "dt", "location_requests": "request_id",
        "search_requests": "request_id"}


@pytest.mark.parametrize("table", sorted(STREAMS))
def test_streams_carry_on_with_new_files_and_restart_on_replaced_ones(spark, tmp_path, table):
    source, landing = data_dir("sf0.001"), str(tmp_path)
    for other in {"incident_reports", "weather_observations"} - {table}:
        spark.read.parquet(f"{source}/{other}.parquet").write.parquet(f"{landing}/{other}.parquet")
    rows = spark.read.parquet(f"{source}/{table}.parquet")
    early = F.xxhash64(KEYS[table]) % 2 == 0
    rows.filter(early).coalesce(1).write.parquet(f"{landing}/{table}.parquet")
    before = [job(spark, landing).count() for job, _ in STREAMS[table]]
    rows.filter(~early).coalesce(1).write.parquet(f"{landing}/{table}-later.parquet")
    for (job, expected), count in zip(STREAMS[table], before):
        whole = rows_of(expected(spark, landing).collect())
        assert 0 < count <= len(whole)
        for _ in range(2):
            assert rows_of(job(spark, landing).collect()) == whole
    rows.filter(early).limit(5).coalesce(1).write.mode("overwrite").parquet(f"{landing}/{table}-later.parquet")
    if table == "incident_reports":
        for job, expected in STREAMS[table]:
            assert rows_of(job(spark, landing).collect()) == rows_of(expected(spark, landing).collect())


def test_range_load_carries_on_and_takes_a_changed_export_afresh(spark, tmp_path):
    lines = spark.read.parquet(data_dir("sf0.001") + "/incident_reports.parquet")
    lines.write.parquet(f"{tmp_path}/incident_reports.parquet")
    facts = prepare.incident_facts(lines).count()
    first, again = (jobs.load_incidents_in_ranges(spark, str(tmp_path)) for _ in range(2))
    assert first.inputFiles() == again.inputFiles()
    assert again.agg(F.sum("rows_loaded")).first()[0] == facts
    lines.union(lines).write.mode("overwrite").parquet(f"{tmp_path}/incident_reports.parquet")
    changed = jobs.load_incidents_in_ranges(spark, str(tmp_path))
    assert changed.agg(F.sum("rows_loaded")).first()[0] == 2 * facts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dimensions_built_together_equal_those_built_one_by_one(spark, folder):
    wh = warehouse_from_raw(spark, data_dir(folder))
    together = wh.stored_tables()
    for name in ("areas", "offenses", "weapons", "daily_weather"):
        assert rows_of(together[name].collect()) == rows_of(getattr(wh, name).collect()), name
        assert together[name].columns == getattr(wh, name).columns


def test_ids_do_not_depend_on_the_number_of_partitions(spark):
    frame = spark.range(1000).select(F.xxhash64("id").alias("v"))
    few, many = (sequential_id(frame, [F.col("v")], partitions=n) for n in (1, 50))
    assert rows_of(few.collect()) == rows_of(many.collect())
