"""Physical plans: filters reach the scan, no Python in the fact, no nested-loop or cubic joins."""

from __future__ import annotations

import pytest

from gridlens.operators import dimensions as dims
from gridlens.operators import market, reports, staging
from gridlens.plans.star import StarBuild
from gridlens.sources.feeds import Feeds


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def star(spark, data_dir):
    return StarBuild(spark, Feeds(spark, f"{data_dir}/sf0.001"))


def test_staging_filters_and_prunes_at_the_scan(spark, data_dir):
    prices = Feeds(spark, f"{data_dir}/sf0.001").node_prices
    p = plan(staging.stage_prices(prices))
    assert "PushedFilters: [IsNotNull(iso), EqualTo(iso,E)]" in p
    assert "received_at" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_fact_plan_stays_in_the_jvm_without_nested_loops(star):
    p = plan(star.fact())
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in p
    # The prices are joined against broadcast tables only: the large side never shuffles for a join.
    assert "SortMergeJoin" not in p


def test_reports_read_hourly_sums_and_no_prices(star):
    sums = star.hour_sums()
    for df in (reports.load_forecast_vs_actual(sums), reports.price_volatility_report(sums),
               reports.renewable_share_hourly(sums, star.dim_datetime), reports.volatility_vs_renewables(sums)):
        p = plan(df)
        assert "node_prices" not in p and "CartesianProduct" not in p and "NestedLoop" not in p


def jobs_started(spark, name, run) -> int:
    """Number of Spark jobs that ``run`` starts."""
    spark.sparkContext.setJobGroup(name, name)
    run()
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))


def test_no_job_runs_just_to_choose_a_join(spark, data_dir):
    feeds = Feeds(spark, f"{data_dir}/sf0.001")
    prices, hours = feeds.node_prices, feeds.market_hours
    assert jobs_started(spark, "plan", lambda: market.daily_onpeak_offpeak_prices(prices, hours)) == 0
    fresh = StarBuild(spark, feeds)
    assert jobs_started(spark, "build", fresh.hour_sums) > 0
    # Everything the reports share is stored by then; planning another one reads and counts nothing.
    assert jobs_started(spark, "again", lambda: reports.volatility_vs_renewables(fresh.hour_sums())) == 0


def test_zone_history_stays_in_the_jvm(spark, data_dir):
    p = plan(dims.replay_scd2(Feeds(spark, f"{data_dir}/sf0.001").market_objects))
    assert "Python" not in p and "Pandas" not in p
