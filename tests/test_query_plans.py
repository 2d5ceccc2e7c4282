"""Physical plans: scans read only what they need, small sides are broadcast, no Python runs."""

from __future__ import annotations

import pytest

from conftest import data_dir
from crimescope import jobs
from crimescope.plans import search
from crimescope.plans.warehouse import warehouse_from_raw


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def wh(spark):
    return warehouse_from_raw(spark, data_dir("sf0.01"))


def test_home_answer_broadcasts_areas_and_days_and_runs_no_python(wh):
    text = plan_text(search.top_offenses_near(wh, 34.05, -118.27, "night", "Clear"))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert "SortMergeJoin" not in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_raw_scan_reads_only_the_columns_used(spark):
    df = jobs.approx_time_quantiles_by_offense(spark, data_dir("sf0.01"))
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line]
    assert scans
    for line in scans:
        assert "ReadSchema: struct<time_occurred:int,crime_code:int>" in line or \
               "ReadSchema: struct<crime_code:int,time_occurred:int>" in line


def test_filters_reach_the_parquet_scan(spark):
    df = jobs.approx_distinct_addresses_by_area(spark, data_dir("sf0.01"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(area_id)]" in text


@pytest.mark.parametrize("job", [jobs.top_offenses_for_requests, jobs.answer_search_requests,
                                 jobs.locate_requests_in_areas, jobs.explore_grouped_counts])
def test_request_and_explorer_jobs_have_no_cartesian_product(spark, job):
    text = plan_text(job(spark, data_dir("sf0.01")))
    assert "CartesianProduct" not in text
    assert "PythonUDF" not in text


def test_line_summary_is_a_partial_hash_aggregate(spark):
    from crimescope.plans import prepare
    from crimescope.sources.raw import read_raw
    raw = read_raw(spark, data_dir("sf0.01"), "incident_reports")
    days = prepare.build_daily_weather(read_raw(spark, data_dir("sf0.01"), "weather_observations"))
    text = prepare.line_summary(raw, days)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in text and "ObjectHashAggregate" not in text
    assert "partial_count" in text and "HashAggregate" in text


def test_explorer_groups_and_constraint_checks_stay_on_hash_aggregates_and_broadcasts(spark, wh):
    from crimescope.plans import explorer, quality
    grouped = explorer.explore(wh.tables(), "incidents", group="offense_id", order=[("cnt", False)])
    text = grouped._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in text and "SortMergeJoin" not in text
    checks = quality.check_constraints(wh.tables())._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in checks and "LeftAnti" not in checks
    assert "BroadcastHashJoin" in checks


def test_request_dedupe_is_a_hash_aggregate(spark):
    from crimescope.plans.requests import distinct_requests
    from crimescope.sources.raw import read_raw
    df = distinct_requests(read_raw(spark, data_dir("sf0.01"), "location_requests"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in text and "HashAggregate" in text
