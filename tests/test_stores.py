"""Intake rules and store behaviour across reruns."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from engagekit import schemas
from engagekit.plans import active_users, forecasts, intake
from helpers import d, ts


def _write_activity(spark, rows, folder):
    spark.createDataFrame(rows, schemas.ACTIVITY).write.parquet(f"{folder}/activity.parquet")


def test_intake_quarantines_and_collapses(spark, tmp_path):
    data = str(tmp_path / "in")
    # Made-up event rows: a double delivery, a wrong calendar day, a missing time.
    rows = [
        (1, d("2021-03-01"), "A", ts("2021-03-01T10:00:00"), ts("2021-03-01T10:01:00")),
        (1, d("2021-03-01"), "A", ts("2021-03-01T10:00:00"), ts("2021-03-02T09:00:00")),
        (1, d("2021-03-01"), None, ts("2021-03-01T11:00:00"), ts("2021-03-01T11:00:00")),
        (1, d("2021-03-01"), None, ts("2021-03-01T11:00:00"), ts("2021-03-01T11:00:00")),
        (2, d("2021-03-02"), "B", ts("2021-03-01T23:30:00"), ts("2021-03-01T23:31:00")),
        (3, d("2021-03-02"), "C", None, ts("2021-03-02T08:00:00")),
    ]
    _write_activity(spark, rows, data)
    store = str(tmp_path / "store")
    log = intake.activity_intake(spark, data, store=store)
    got = {(r.id, r.event_code, r.load_ts.replace(tzinfo=None)) for r in log.collect()}
    assert got == {(1, None, dt.datetime(2021, 3, 1, 11, 0)), (1, "A", dt.datetime(2021, 3, 1, 10, 1))}
    assert spark.read.parquet(f"{store}/quarantine").count() == 2
    again = intake.activity_intake(spark, data, store=store)
    assert again.count() == 2
    assert spark.read.parquet(f"{store}/quarantine").count() == 2


def test_large_day_is_written_by_several_tasks(spark, tmp_path):
    first = F.lit("2021-03-01 00:00:00").cast("timestamp")
    rows = spark.range(200_000).select(
        "id", F.to_date(first).alias("app_date"), F.lit("A").alias("event_code"),
        first.alias("event_ts"), first.alias("load_ts"))
    rows.write.parquet(str(tmp_path / "in/activity.parquet"))
    sizes = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
             "spark.sql.adaptive.coalescePartitions.minPartitionSize": "50k"}
    for key, size in sizes.items():
        spark.conf.set(key, size)
    try:
        intake.activity_intake(spark, str(tmp_path / "in"), store=str(tmp_path / "store"))
    finally:
        for key in sizes:
            spark.conf.unset(key)
    assert len(list((tmp_path / "store/event_log/app_date=2021-03-01").glob("*.parquet"))) > 1


def test_backfill_crosses_months_and_keeps_stored_days(spark, tmp_path):
    data, path = sf_dir("sf0.001"), str(tmp_path / "series")
    whole = {r.ds: r.mtd for r in active_users.month_to_date_users(spark, data).collect()
             if d("2022-04-01") <= r.ds <= d("2022-06-10")}
    kept = [(day, -1) for day in whole if day < d("2022-04-20") or day == d("2022-05-03")]
    spark.createDataFrame(kept, "ds date, mtd long").write.parquet(path)
    for _ in range(2):
        rows = intake.series_backfill(spark, path, data, as_of="2022-06-10").collect()
        assert len(rows) == len(whole)
        assert {r.ds: r.mtd for r in rows} == whole | dict(kept)


def test_intake_fails_on_type_mismatch(spark, tmp_path):
    data = str(tmp_path / "bad")
    spark.createDataFrame([("x", "2021-03-01")], "id string, app_date string") \
        .write.parquet(f"{data}/activity.parquet")
    with pytest.raises(Exception):
        intake.activity_intake(spark, data, store=str(tmp_path / "s")).count()


def test_forecast_refresh_only_adds_new_days(spark, tmp_path):
    data = sf_dir("sf0.001")
    store = str(tmp_path / "fc")
    first = forecasts.dau_forecast_refresh(spark, data, store=store).count()
    again = forecasts.dau_forecast_refresh(spark, data, store=store)
    assert again.count() == first
    digest = spark.read.parquet(f"{store}/digest")
    assert digest.where(F.col("flagged_days") > 0).count() > 0


def test_forecast_refresh_resumes_after_a_stop(spark, tmp_path):
    """A store cut back to an earlier day, without digests and without one branch, is made whole."""
    data, full, cut = sf_dir("sf0.001"), str(tmp_path / "full"), str(tmp_path / "cut")
    want = forecasts.dau_forecast_refresh(spark, data, store=full).collect()
    earlier = F.col("ds") <= F.lit("2022-05-10").cast("date")
    series = spark.read.parquet(f"{full}/series").where(earlier)
    branch = series.agg(F.max("segment")).first()[0]
    series.where(F.col("segment") != branch).write.parquet(f"{cut}/series")
    (spark.read.parquet(f"{full}/forecasts").where(earlier & (F.col("segment") != branch))
     .withColumn("yhat_upper", F.lit(-1.0)).write.parquet(f"{cut}/forecasts"))
    got = forecasts.dau_forecast_refresh(spark, data, store=cut).collect()
    assert {(r.branch, r.ds, r.y, round(r.yhat, 6)) for r in got} == {(r.branch, r.ds, r.y, round(r.yhat, 6)) for r in want}
    assert len(got) == len(want)
    assert all((r.yhat_upper == -1.0) == (r.ds <= d("2022-05-10") and r.branch != branch) for r in got)
    digests = [sorted(map(tuple, spark.read.parquet(f"{s}/digest").collect())) for s in (full, cut)]
    assert digests[0] == digests[1]


def test_user_days_rewrite_keeps_one_copy(spark, tmp_path):
    data = sf_dir("sf0.001")
    store = str(tmp_path / "ud")
    n = active_users.activity_user_days(spark, data, store=store).count()
    assert active_users.activity_user_days(spark, data, store=store).count() == n
