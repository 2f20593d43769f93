"""Tests that all jobs match their reference SQL, produce scalable plans and handle empty input."""

import inspect

import pytest

from tablewright.jobs import discover_jobs
from tablewright.plans import get_job_sql
from tablewright.runtime.concurrency import run_concurrently
from tests.support import assert_matches_sql, get_physical_plan

TABLE_JOBS = [
    job
    for job in discover_jobs().values()
    if "data_dir" in inspect.signature(job).parameters
]
SQL_JOBS = [job for job in TABLE_JOBS if get_job_sql(job)]


@pytest.mark.parametrize("job", SQL_JOBS)
def test_matches_sql_with_scalable_plan(spark, data, job):
    result_df = job(spark, data)
    assert_matches_sql(result_df, get_job_sql(job), data)
    plan = get_physical_plan(result_df)
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if operator in plan
    ]


@pytest.mark.parametrize("job", SQL_JOBS)
def test_matches_sql_on_dirty_data_in_non_utc_session(
    spark, rough, no_broadcast, setting, job
):
    setting("spark.sql.session.timeZone", "America/Los_Angeles")
    assert_matches_sql(job(spark, rough), get_job_sql(job), rough)


@pytest.mark.slow
@pytest.mark.parametrize("job", SQL_JOBS)
def test_matches_sql_with_duplicate_rows_and_keys(spark, odd, job):
    assert_matches_sql(job(spark, odd), get_job_sql(job), odd)


@pytest.mark.slow
def test_all_jobs_run_concurrently_on_empty_tables(spark, empty):
    run_concurrently(spark, lambda job: job(spark, empty).collect(), TABLE_JOBS)


@pytest.mark.parametrize(
    "name",
    ["video_clean", "post_text_clean", "listing_search", "concrete_cement_what_if"],
)
def test_row_wise_jobs_scan_once_without_shuffle(spark, data, name):
    plan = get_physical_plan(discover_jobs()[name](spark, data))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


@pytest.mark.parametrize("name", ["host_review_totals", "area_share_sql_report"])
def test_grand_total_reuses_subtotal_exchange(spark, data, name):
    result_df = discover_jobs()[name](spark, data)
    result_df.collect()
    assert "ReusedExchange" in get_physical_plan(result_df)
    assert "listing_name" not in get_physical_plan(result_df)


def test_orders_are_aggregated_before_join(spark, data, no_broadcast):
    pre_join_plan = get_physical_plan(
        discover_jobs()["order_value_pivot"](spark, data)
    ).rpartition("Join")[2]
    assert "partial_sum(o_totalprice" in pre_join_plan
