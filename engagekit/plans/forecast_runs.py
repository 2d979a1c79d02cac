"""Daily forecasts continued from run to run while late activity still corrects earlier days.

The store keeps the counted series, with corrections, apart from the forecasts,
which stay as they were issued: what was promised for a day can always be held
against what is now known of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.functions.dates import month_start
from engagekit.operators import activity as act
from engagekit.operators import forecast as fc
from engagekit.plans.forecasts import KEYS, SERIES_START
from engagekit.sources.runs import RunStore, newest
from engagekit.sources.tables import Tables

#: An actual this little below its forecast is no drop.
TOLERANCE = 1e-6


def _counts(activity: DataFrame, profiles: DataFrame, start, last_day) -> DataFrame:
    """``(is_total, segment, ds, y)`` for every segment and day from ``start`` to ``last_day``."""
    dau = act.segment_daily_users(act.user_days(activity), profiles).select(*KEYS, "ds", "dau")
    return fc.dense_series(dau, act.segments(profiles), start, end_col=F.lit(last_day).cast("date"), by=KEYS)


def changed_counts(activity: DataFrame, profiles: DataFrame, start, last_day, stored: DataFrame | None, loaded: int) -> DataFrame:
    """Rows of the daily series that ``stored`` lacks or holds with another count.

    Only days with activity loaded from ``loaded`` on (microseconds) and days after
    the last stored one are counted again. Branches that the store does not know
    are counted from ``start``.
    """
    if stored is None:
        return _counts(activity, profiles, start, last_day)
    last_stored = stored.agg(F.max("ds")).first()[0]
    touched = (activity.where((F.col("load_ts") >= F.timestamp_micros(F.lit(loaded))) | (F.col("app_date") > F.lit(last_stored)))
               .select("app_date").distinct())
    recounted = _counts(activity.join(touched, "app_date", "left_semi"), profiles, start, last_day)
    days = touched.select(F.col("app_date").alias("ds"), F.lit(True).alias("_touched"))
    counts = recounted.join(days, "ds", "left").where(F.col("_touched") | (F.col("ds") > F.lit(last_stored))).drop("_touched")
    unknown = act.segments(profiles).join(stored.select(*KEYS).distinct(), KEYS, "left_anti")
    if not unknown.isEmpty():
        counts = (counts.join(unknown, KEYS, "left_anti")
                  .unionByName(_counts(activity, profiles, start, last_day).join(unknown, KEYS, "left_semi")))
    return counts.join(stored, [*KEYS, "ds", "y"], "left_anti").select(*KEYS, "ds", "y")


def _judged(forecasts: DataFrame, series: DataFrame) -> DataFrame:
    """Issued forecasts with the counts known now and the drop flag."""
    return (forecasts.drop("run").join(series, [*KEYS, "ds"])
            .withColumn("flagged", F.col("y") < F.col("yhat") - TOLERANCE))


def _digests(judged: DataFrame) -> DataFrame:
    """``(is_total, segment, month, days)``: comma-separated flagged days; empty for a month without any."""
    flagged = F.when(F.col("flagged"), F.date_format("ds", "yyyy-MM-dd"))
    return judged.groupBy(*KEYS, month_start("ds").alias("month")).agg(F.array_join(F.sort_array(F.collect_list(flagged)), ",").alias("days"))


def incremental_forecast_run(spark: SparkSession, data_dir: str, store: str, until: str | None = None,
                             loaded_before: int | None = None, start: str = SERIES_START) -> DataFrame:
    """Bring the stored series, forecasts and digests up to date with the log.

    Days that newly loaded rows touch are counted again, issued forecasts stay, and
    each later day gets its one-day-ahead forecast from the corrected series.
    ``until`` (a date) and ``loaded_before`` (microseconds since 1970, UTC) limit
    the run to what was known then. A run that finds nothing new stores nothing.

    Returns every issued forecast as ``(branch, ds, y, yhat, yhat_lower,
    yhat_upper, flagged)``, branch null for all users.
    """
    runs, t = RunStore(spark, store), Tables(spark, data_dir)
    activity = t.activity.where(F.col("app_date") >= F.lit(start).cast("date"))
    if until is not None:
        activity = activity.where(F.col("app_date") <= F.lit(until).cast("date"))
    if loaded_before is not None:
        activity = activity.where(F.col("load_ts") < F.timestamp_micros(F.lit(loaded_before)))
    loaded, last_day = activity.agg(F.unix_micros(F.max("load_ts")), F.max("app_date")).first()
    if last_day is None:
        raise ValueError(f"no activity from {start} on is known")
    series, forecasts, digests = runs.read("series"), runs.read("forecasts"), runs.read("digests")
    stored = None if series is None else newest(series, [*KEYS, "ds"])

    run = runs.begin()
    series = newest(run.add("series", changed_counts(activity, t.user_profiles, start, last_day, stored, runs.facts().get("loaded", 0))), [*KEYS, "ds"])
    fresh = fc.trend_forecast(series, KEYS).drop("y")
    forecasts = run.add("forecasts", fresh if forecasts is None else fc.new_days_only(forecasts.select(*KEYS, "ds"), fresh, KEYS))
    judged = _judged(forecasts, series)
    lists = _digests(judged)
    if digests is not None:
        lists = lists.join(newest(digests, [*KEYS, "month"]), [*KEYS, "month", "days"], "left_anti")
    run.add("digests", lists)
    if any(not runs.spark.read.parquet(f"{runs.path}/{table}/{run.folder}").isEmpty() for table in run.tables):
        run.finish(loaded=loaded)
    return judged.select(act.branch_column(), "ds", "y", "yhat", "yhat_lower", "yhat_upper", "flagged")
