"""Churn risk: snapshots one month apart, hand-worked features and outcomes, useful scores, no look-ahead."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import sf_dir
from engagekit import schemas
from engagekit.operators import activity as act
from engagekit.operators import churn, propensity
from engagekit.plans import models
from engagekit.sources.tables import Tables
from helpers import activity, d


def test_snapshots_keep_the_day_or_the_end_of_the_month():
    assert churn.snapshot_days(d("2022-05-31"), 3) == [d("2022-05-31"), d("2022-04-30"), d("2022-03-31"), d("2022-02-28")]
    assert churn.snapshot_days(d("2022-05-15"), 1) == [d("2022-05-15"), d("2022-04-15")]


def test_features_and_outcomes_by_hand(spark):
    days = act.user_days(activity(spark, [(1, "2022-03-01", "A"), (1, "2022-04-10", "A"), (1, "2022-04-30", "A"), (1, "2022-05-02", "A"),
                                          (2, "2022-04-20", "A"), (2, "2022-04-20", "B"), (3, "2022-03-31", "A")]))
    balances = spark.createDataFrame([(1, d("2022-04-01"), 0, 5), (1, d("2022-04-29"), 0, 0), (1, d("2022-05-01"), 0, 9)], "id long, bal_date date, fa_bal int, aum int")
    orders = spark.createDataFrame([(7, 2, "x", 3, d("2022-04-02")), (7, 2, "x", 3, d("2022-04-02")), (8, 2, "x", 3, d("2022-05-02"))],
                                   "order_id long, id long, trc_type string, total_amount int, create_date date")
    profiles = spark.createDataFrame([], schemas.USER_PROFILES)
    table = churn.user_snapshots(days, profiles, balances, orders, [d("2022-04-30")])
    got = {r.id: r for r in churn.with_outcome(table, days).collect()}
    assert set(got) == {1, 2}
    one, two = got[1], got[2]
    assert (one.days_month, one.days_7, one.days_30, one.days_90, one.last_age, one.first_age, one.aum, one.orders, one.label) == (2, 1, 2, 3, 0, 60, 0, 0, 0)
    assert (two.days_month, two.last_age, two.orders, two.tenure, two.label) == (1, 10, 1, 0, 1)


def test_scores_tell_who_is_lost_and_use_nothing_later(spark, tmp_path):
    data, cut = sf_dir("sf0.01"), F.lit("2022-05-31").cast("date")
    t = Tables(spark, data)
    scores = models.churn_risk_run(spark, data, store=str(tmp_path / "store"))
    month = t.activity.where(F.col("app_date").between("2022-05-01", "2022-05-31")).select("id").distinct()
    assert scores.count() == month.count() == scores.join(month, "id").count()
    came = t.activity.where(F.col("app_date").between("2022-06-01", "2022-06-30")).select("id", F.lit(0).alias("label")).distinct()
    judged = scores.join(came, "id", "left").fillna(1, ["label"])
    lost, mean = judged.agg(F.avg("label"), F.avg("score")).first()
    assert propensity.roc_auc(judged) >= 0.8 and abs(lost - mean) <= 0.1
    first = {r.id: r.score for r in scores.collect()}

    earlier = str(tmp_path / "earlier")
    for name, day in (("activity", "app_date"), ("balances", "bal_date"), ("trade_orders", "create_date"), ("user_profiles", None)):
        rows = getattr(t, name)
        (rows.where(F.col(day) <= cut) if day else rows).write.parquet(f"{earlier}/{name}.parquet")
    again = models.churn_risk_run(spark, earlier, store=str(tmp_path / "store"))
    assert {r.id: r.score for r in again.collect()} == first
