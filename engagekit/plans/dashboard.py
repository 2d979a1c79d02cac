"""The combined engagement dashboard refresh for one branch (or all users)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.functions.dates import day_spine, days_in_month, month_start
from engagekit.functions.rounding import pace_from_zero, pct_half_up
from engagekit.operators import activity as act
from engagekit.operators import cohorts as coh
from engagekit.operators import forecast as fc
from engagekit.session import new_run_dir
from engagekit.sources.sinks import replace_partitions
from engagekit.sources.tables import Tables

SERIES_START = "2021-01-01"

PANEL_COLUMNS = ["panel", "horizon", "cohort", "ds", "actual", "target", "pace", "completion_pct",
                 "yhat", "yhat_lower", "yhat_upper", "flagged"]


def _panel(df: DataFrame, panel: str, **cols) -> DataFrame:
    typed = {"horizon": "int", "cohort": "date", "actual": "bigint", "target": "bigint", "pace": "bigint",
             "completion_pct": "double", "yhat": "double", "yhat_lower": "double", "yhat_upper": "double",
             "flagged": "boolean"}
    out = [F.lit(panel).alias("panel")]
    for name in PANEL_COLUMNS[1:]:
        if name == "ds":
            out.append(F.col("ds"))
        elif name in cols:
            out.append(cols[name].cast(typed[name]).alias(name))
        else:
            out.append(F.lit(None).cast(typed[name]).alias(name))
    return df.select(*out)


def mau_panel(days: DataFrame, start, as_of) -> DataFrame:
    """``(ds, dau, mtd, target, pace, completion_pct)`` of one segment's user-days, every day to ``as_of``."""
    spark = days.sparkSession
    dau = act.daily_active_users(days)
    new = act.new_in_month_by_day(days)
    targets = act.previous_month_totals(act.monthly_active_users(days))
    spine = day_spine(spark.range(1).select(month_start(F.lit(start).cast("date")).alias("lo"),
                                            F.lit(as_of).cast("date").alias("hi")), "lo", "hi")
    series = (spine.join(dau, "ds", "left").join(new, "ds", "left")
              .withColumn("month", month_start("ds")).join(targets, "month", "left")
              .fillna(0, ["dau", "new_users", "target"]))
    series = act.running_month_total(series, "new_users", "mtd")
    return series.where(F.col("ds") >= F.lit(start).cast("date")).select(
        "ds", "dau", "mtd", "target",
        pace_from_zero(F.col("target"), days_in_month("ds"), F.dayofmonth("ds")).alias("pace"),
        pct_half_up(F.col("mtd"), F.col("target")).alias("completion_pct"))


def engagement_dashboard_refresh(spark: SparkSession, data_dir: str, branch: str | None = None,
                                 as_of: str = "2022-06-30", start: str = SERIES_START,
                                 store: str | None = None) -> DataFrame:
    """Recompute the retention, active-user and forecast panels of one branch together.

    ``branch`` is an exact ``sub_branch`` text, or None for all users. Panels
    (long form, one row per panel row): ``retention_h1``-``retention_h3``
    (every cohort's cumulative returners, target, pace and completion up to
    ``as_of``), ``mau`` (month-to-date users against last month's total) and
    ``forecast`` (one-day-ahead trend forecast with drop flags). The panels
    are stored under ``store`` partitioned by panel and month, replacing the
    months they cover, and the stored copy is returned.
    """
    store = store or new_run_dir(spark, "engagement_dashboard")
    t = Tables(spark, data_dir)
    days = act.user_days(t.activity, as_of)
    members = coh.cohort_members(t.user_tags)
    if branch is not None:
        ids = t.user_profiles.where(F.col("sub_branch") == F.lit(branch)).select("id")
        days = days.join(ids, "id", "left_semi")
        members = members.join(ids, "id", "left_semi")
    retention = coh.retention_progress(members, days, as_of=as_of)
    ret_panel = _panel(retention, "retention", horizon=F.col("horizon"), cohort=F.col("cohort"),
                       actual=F.col("retained"), target=F.col("target"), pace=F.col("pace"),
                       completion_pct=F.col("completion_pct"))
    ret_panel = ret_panel.withColumn("panel", F.concat(F.lit("retention_h"), F.col("horizon").cast("string")))
    mau = mau_panel(days, start, as_of)
    mau_rows = _panel(mau, "mau", actual=F.col("mtd"), target=F.col("target"), pace=F.col("pace"),
                      completion_pct=F.col("completion_pct"))
    series = mau.select("ds", F.col("dau").cast("long").alias("y"))
    forecast = fc.trend_forecast(series)
    fc_rows = _panel(forecast, "forecast", actual=F.col("y"), yhat=F.col("yhat"),
                     yhat_lower=F.col("yhat_lower"), yhat_upper=F.col("yhat_upper"),
                     flagged=F.col("y") - F.col("yhat") < 0)
    panels = ret_panel.unionByName(mau_rows).unionByName(fc_rows).withColumn("month", month_start("ds"))
    stored = replace_partitions(panels, store, ["panel", "month"], cluster=True)
    return stored.select(*PANEL_COLUMNS)
