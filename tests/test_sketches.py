"""Sketch estimates stay within their stated error of the exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import sf_dir
from engagekit.operators import sketches as operators
from engagekit.plans import active_users, sketches


def _within(est, exact, rel, small_abs, small_below):
    if exact < small_below:
        return abs(est - exact) <= small_abs
    return abs(est - exact) <= rel * exact


def test_daily_and_monthly_estimates(spark):
    data = sf_dir("sf0.01")
    exact = {r.ds: r.dau for r in active_users.daily_active_users(spark, data).collect()}
    est = {r.ds: r.dau_estimate for r in sketches.approx_daily_active_users(spark, data).collect()}
    assert set(exact) == set(est)
    assert all(_within(est[k], exact[k], 0.05, 2, 40) for k in exact)
    exact_m = {r.month: r.mau for r in active_users.monthly_active_users(spark, data).collect()}
    est_m = {r.month: r.mau_estimate for r in sketches.approx_monthly_active_users(spark, data).collect()}
    assert all(_within(est_m[k], exact_m[k], 0.03, 2, 60) for k in exact_m)


def test_segment_estimates_cover_small_branches(spark):
    data = sf_dir("sf0.01")
    est = sketches.approx_segment_active_users(spark, data)
    assert est.where(F.col("branch").isNull()).count() == 18
    assert est.where(F.col("mau_estimate") < 5).count() > 0


def test_segment_estimates_within_bounds(spark):
    from engagekit.operators import activity as act
    from engagekit.sources.tables import Tables
    data = sf_dir("sf0.01")
    t = Tables(spark, data)
    daily = act.segment_daily_users(act.user_days(t.activity), t.user_profiles)
    monthly = daily.groupBy(*act.SEGMENT_KEYS, F.trunc("ds", "month").alias("month")).agg(F.sum("new_users").alias("mau"))
    exact = {(r.segment if not r.is_total else None, r.month): r.mau for r in monthly.collect()}
    est = {(r.branch, r.month): r.mau_estimate for r in sketches.approx_segment_active_users(spark, data).collect()}
    assert set(exact) == set(est)
    assert all(_within(est[k], exact[k], 0.05, 3, 60) for k in exact)


def test_a_small_cohort_among_millions_of_users(spark):
    # 4,000 members, every other one back in the month after, among 4 million active users.
    day = F.lit("2022-02-10").cast("date")
    members = spark.range(4000).select(F.lit("2022-01-01").cast("date").alias("cohort"), "id")
    active = spark.range(4_000_000).where("id >= 4000 OR id % 2 = 0").select("id", day.alias("app_date"))
    got = operators.approx_cohort_retention(members, active).collect()
    assert sorted(r.horizon for r in got) == [1, 2, 3]
    assert all(_within(r.size_estimate, 4000, 0.05, 0, 0) and _within(r.retained_estimate, 2000, 0.05, 0, 0) for r in got)
