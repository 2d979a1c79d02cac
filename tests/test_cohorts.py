"""Retention on a hand-worked cohort: windows, duplicates, month ends and targets."""

from __future__ import annotations

from pyspark.sql import functions as F

from engagekit.operators import activity as act
from engagekit.operators import cohorts as coh
from helpers import activity, d, tags

# Made-up users: registration tags and active days chosen to hit each rule.
TAGS = [
    (1, 15, "2020-09-01"),
    (2, 15, "2020-09-30"),
    (3, 15, "2020-10-01"), (3, 15, "2020-10-01"),
    (4, 15, "2020-10-15"),
    (5, 15, "2020-10-20"),
    (6, 15, "2020-10-31"),
    (7, 15, "2020-10-05 08:00"),
    (8, 15, " 2020-10-06"),
    (9, 15, "2020/10/07"),
    (10, 15, None),
    (11, 15, "2020-02-30"),
]
ACTIVE = [
    (1, "2020-10-31", "A"), (2, "2020-11-15", "A"),
    (3, "2020-11-01", "A"), (3, "2020-11-01", "A"), (3, "2020-11-20", None),
    (4, "2020-10-16", "A"), (5, "2020-12-31", "A"), (6, "2021-01-31", "A"), (7, "2020-11-02", "A"),
]


def _rates(spark):
    members = coh.cohort_members(tags(spark, TAGS))
    days = act.user_days(activity(spark, ACTIVE))
    return members, days


def test_only_strict_dates_make_members(spark):
    members, _ = _rates(spark)
    got = {(r.cohort, r.id) for r in members.collect()}
    assert got == {(d("2020-09-01"), 1), (d("2020-09-01"), 2), (d("2020-10-01"), 3), (d("2020-10-01"), 4),
                   (d("2020-10-01"), 5), (d("2020-10-01"), 6)}


def test_targets_and_completion_at_window_end(spark):
    members, days = _rates(spark)
    series = coh.retention_progress(members, days)
    got = {(r.horizon, r.ds): (r.cohort_size, r.retained, r.target, r.completion_pct)
           for r in series.where(F.col("cohort") == d("2020-10-01")).collect()}
    assert got[(1, d("2020-11-30"))] == (4, 1, 2, 50.0)
    assert got[(2, d("2020-12-31"))] == (4, 2, 4, 50.0)
    assert got[(3, d("2021-01-31"))] == (4, 3, 4, 75.0)
    sep = {(r.horizon, r.target, r.completion_pct)
           for r in series.where(F.col("cohort") == d("2020-09-01")).collect()}
    assert sep == {(1, 0, 0.0), (2, 0, 0.0), (3, 0, 0.0)}


def test_curve_never_falls_and_repeats_on_empty_days(spark):
    members, days = _rates(spark)
    curve = coh.retention_curve(members, days).where(
        (F.col("cohort") == d("2020-10-01")) & (F.col("horizon") == 3)).orderBy("ds").collect()
    values = [r.retained for r in curve]
    assert len(values) == 92
    assert all(a <= b for a, b in zip(values, values[1:]))
    assert values[0] == 1 and values[-1] == 3


def test_previous_calendar_month_not_previous_row(spark):
    rates = spark.createDataFrame(
        [(1, d("2021-01-01"), 10, 5, 0.5), (1, d("2021-03-01"), 5, 1, 0.2)],
        "horizon int, cohort date, cohort_size long, retained long, rate double")
    got = {r.cohort: (r.prev_rate, r.target) for r in coh.retention_targets(rates).collect()}
    assert got[d("2021-03-01")] == (0.0, 0)


def test_half_even_target(spark):
    rates = spark.createDataFrame(
        [(1, d("2021-01-01"), 10, 5, 0.5), (1, d("2021-02-01"), 5, 0, 0.0)],
        "horizon int, cohort date, cohort_size long, retained long, rate double")
    got = {r.cohort: r.target for r in coh.retention_targets(rates).collect()}
    assert got[d("2021-02-01")] == 2


def test_curves_grow_with_horizon(spark):
    members, days = _rates(spark)
    rates = {(r.horizon, r.cohort): r.retained for r in coh.retention_rates(members, days).collect()}
    for cohort in (d("2020-09-01"), d("2020-10-01")):
        assert rates[(1, cohort)] <= rates[(2, cohort)] <= rates[(3, cohort)]


def test_month_to_date_matches_month_total(spark):
    rows = [(1, "2020-12-01", "A"), (2, "2020-12-15", "A"), (1, "2020-12-31", "A"), (3, "2021-01-03", "A")]
    days = act.user_days(activity(spark, rows))
    mtd = {r.ds: r.mtd for r in act.month_to_date_users(days).collect()}
    mau = {r.month: r.mau for r in act.monthly_active_users(days).collect()}
    assert mtd[d("2020-12-31")] == mau[d("2020-12-01")] == 2
    assert mtd[d("2020-12-14")] == 1
    assert mtd[d("2021-01-01")] == 0 and mtd[d("2021-01-03")] == 1
