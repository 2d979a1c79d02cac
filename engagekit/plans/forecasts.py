"""Forecast jobs: walk-forward DAU forecasts, drop flags, digests and the stored refresh."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.operators import activity as act
from engagekit.operators import forecast as fc
from engagekit.operators import trend_breaks as tb
from engagekit.session import new_run_dir
from engagekit.sources.runs import RunStore
from engagekit.sources.sinks import append_rows, read_parquet_or_none, replace_partitions
from engagekit.sources.tables import Tables

SERIES_START = "2021-01-01"
KEYS = act.SEGMENT_KEYS
FORECAST_COLUMNS = ["branch", "ds", "y", "yhat", "yhat_lower", "yhat_upper"]


def segment_series(spark: SparkSession, data_dir: str, start=SERIES_START, known: tuple | None = None) -> DataFrame:
    """``(is_total, segment, ds, y)``: DAU of all users and of each branch, 0 on empty days.

    Runs from ``start`` to the last day of the log for every segment. The days from
    the first to the second date of ``known`` are left out, and not read either.
    """
    t = Tables(spark, data_dir)
    activity = t.activity.where(F.col("app_date") >= F.lit(start).cast("date"))
    last_day = activity.agg(F.max("app_date")).scalar()
    if known:
        activity = activity.where(~F.col("app_date").between(*map(F.lit, known)))
    dau = act.segment_daily_users(act.user_days(activity), t.user_profiles).select(*KEYS, "ds", "dau")
    series = fc.dense_series(dau, act.segments(t.user_profiles), start, end_col=last_day, by=KEYS)
    return series.where(~F.col("ds").between(*map(F.lit, known))) if known else series


def _report(forecasts: DataFrame) -> DataFrame:
    return forecasts.select(act.branch_column(), "ds", "y", "yhat", "yhat_lower", "yhat_upper")


def walk_forward_forecast(spark: SparkSession, data_dir: str, start: str = SERIES_START) -> DataFrame:
    """One-day-ahead trend forecast with an 80% band for every segment and day."""
    return _report(fc.trend_forecast(segment_series(spark, data_dir, start), KEYS))


def seasonal_walk_forward_forecast(spark: SparkSession, data_dir: str, start: str = SERIES_START) -> DataFrame:
    """One-day-ahead forecast with trend, weekly and yearly seasonality, refitted every day."""
    return _report(fc.seasonal_forecast(segment_series(spark, data_dir, start), KEYS))


def trend_break_forecast(spark: SparkSession, data_dir: str, start: str = SERIES_START, store: str | None = None) -> DataFrame:
    """One-day-ahead forecast for series whose growth changes pace, for every segment and day.

    Also stores, as table ``breaks`` of a run under ``store``, the days on which each
    segment's trend changed: ``(branch, ds, slope_before, slope_after)``, in users
    per day, branch null for all users.
    """
    run = RunStore(spark, store or new_run_dir(spark, "trend_breaks")).begin()
    series = run.add("series", segment_series(spark, data_dir, start)).where(F.col("run") == run.number)
    run.add("breaks", tb.trend_breaks(series, KEYS).select(act.branch_column(), "ds", "slope_before", "slope_after"))
    run.finish()
    return _report(tb.break_forecast(series, KEYS))


def dau_anomalies(spark: SparkSession, data_dir: str, bound: str = "yhat") -> DataFrame:
    """``(branch, ds, y, bound, residual)``: segment-days below the forecast ``bound``."""
    forecasts = fc.trend_forecast(segment_series(spark, data_dir), KEYS)
    return fc.drops(forecasts, bound, KEYS).select(act.branch_column(), "ds", "y", "bound", "residual")


def anomaly_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(branch, month, days, flagged_days)``: flagged days per segment and month."""
    forecasts = fc.trend_forecast(segment_series(spark, data_dir), KEYS)
    return (fc.digest(fc.drops(forecasts, "yhat", KEYS), KEYS)
            .select(act.branch_column(), "month", "days", "flagged_days"))


def later_forecasts(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """The rows of ``fresh`` after each segment's last stored day.

    Both inputs have the forecast columns with ``branch`` null for all users.
    """
    key = F.coalesce(F.col("branch"), F.lit("\u0000total"))
    new = fc.new_days_only(stored.withColumn("_seg", key), fresh.withColumn("_seg", key), ["_seg"])
    return new.select(*FORECAST_COLUMNS)


def forecast_increment(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Append the forecasts after each segment's last stored day to the store at ``path``; return the store.

    Days that every segment has in the store keep their stored counts, so only
    the others are read from the log. If the store lacks a segment, all are counted
    from the start.
    """
    stored = spark.read.parquet(path)
    keys = [F.col("branch").isNull().alias("is_total"), F.coalesce("branch", F.lit("")).alias("segment")]
    counts = stored.select(*keys, "ds", "y")
    spans = counts.groupBy(*KEYS).agg(F.min("ds").alias("lo"), F.max("ds").alias("hi"))
    known = spans.agg(F.max("lo"), F.min("hi")).first()
    unknown = act.segments(Tables(spark, data_dir).user_profiles).join(spans, KEYS, "left_anti")
    if known[0] is None or known[0] > known[1] or not unknown.isEmpty():
        series = segment_series(spark, data_dir)
    else:
        series = segment_series(spark, data_dir, known=tuple(known)).unionByName(counts.where(F.col("ds").between(*map(F.lit, known))))
    return append_rows(later_forecasts(stored, _report(fc.trend_forecast(series, KEYS))), path)


def refresh_series(spark: SparkSession, data_dir: str, start: str, path: str) -> DataFrame:
    """The daily series of every segment stored at ``path``, extended to the last day of the log.

    Only the log after the last stored day is read. Segments that the store
    lacks on that day (new branches) are counted from ``start``.
    """
    stored = read_parquet_or_none(spark, path)
    last = stored.agg(F.max("ds")).first()[0] if stored is not None else None
    if last is None:
        return append_rows(segment_series(spark, data_dir, start), path)
    current = stored.where(F.col("ds") == F.lit(last)).select(*KEYS)
    new = segment_series(spark, data_dir, last + timedelta(days=1)).join(current, KEYS, "left_semi")
    behind = act.segments(Tables(spark, data_dir).user_profiles).join(current, KEYS, "left_anti")
    if not behind.isEmpty():
        whole = segment_series(spark, data_dir, start).join(behind, KEYS, "left_semi")
        new = new.unionByName(fc.new_days_only(stored, whole, KEYS))
    return append_rows(new, path)


def dau_forecast_refresh(spark: SparkSession, data_dir: str, start: str = SERIES_START,
                         store: str | None = None) -> DataFrame:
    """Resume the stored forecasts after each segment's last stored day and flag drops.

    The daily series and the forecasts are stored by segment and day, and only
    days after a segment's last stored day are appended, so a rerun adds
    nothing. The comma-separated digests of flagged days are written from the
    stored forecasts, so a run that stopped before its digests is made good by
    the next one. Returns every stored forecast with ``flagged``
    (``y - yhat < 0``).
    """
    store = store or new_run_dir(spark, "dau_forecasts")
    path = f"{store}/forecasts"
    fresh = fc.trend_forecast(refresh_series(spark, data_dir, start, f"{store}/series"), KEYS)
    stored = read_parquet_or_none(spark, path)
    new = fresh if stored is None else fc.new_days_only(stored.select(*KEYS, "ds"), fresh, KEYS)
    all_rows = append_rows(new, path)
    digest = fc.digest(fc.drops(all_rows, "yhat", KEYS), KEYS)
    replace_partitions(digest.select(*KEYS, "days", "flagged_days", "month"), f"{store}/digest", ["month"],
                       cluster=True)
    return all_rows.select(act.branch_column(), "ds", "y", "yhat", "yhat_lower", "yhat_upper",
                           (F.col("y") - F.col("yhat") < 0).alias("flagged"))


# DuckDB statements of the same results over the tables as views.

_TREND = """
WITH ud AS (SELECT DISTINCT id, app_date FROM activity),
seg AS (SELECT u.id, u.app_date, s.branch, s.is_total
        FROM ud u LEFT JOIN user_profiles p ON p.id = u.id
        CROSS JOIN LATERAL (SELECT NULL::VARCHAR AS branch, TRUE AS is_total
                            UNION ALL SELECT p.sub_branch, FALSE WHERE p.sub_branch IS NOT NULL) s),
segments AS (SELECT NULL::VARCHAR AS branch, TRUE AS is_total
             UNION ALL SELECT DISTINCT sub_branch, FALSE FROM user_profiles WHERE sub_branch IS NOT NULL),
days AS (SELECT unnest(generate_series(DATE '2021-01-01', (SELECT max(app_date) FROM activity),
                                       INTERVAL 1 DAY))::DATE AS ds),
dau AS (SELECT branch, is_total, app_date AS ds, count(DISTINCT id) AS dau FROM seg GROUP BY ALL),
s AS (SELECT g.branch, g.is_total, d.ds, coalesce(x.dau, 0)::DOUBLE AS y,
             datediff('day', DATE '2000-01-01', d.ds)::DOUBLE AS x
      FROM segments g CROSS JOIN days d
      LEFT JOIN dau x ON x.is_total = g.is_total AND x.branch IS NOT DISTINCT FROM g.branch AND x.ds = d.ds),
w AS (SELECT *, regr_count(y, x) OVER win AS m, regr_slope(y, x) OVER win AS b,
             regr_intercept(y, x) OVER win AS a, regr_syy(y, x) OVER win AS syy,
             regr_sxy(y, x) OVER win AS sxy, regr_sxx(y, x) OVER win AS sxx
      FROM s WINDOW win AS (PARTITION BY branch, is_total ORDER BY ds
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
f AS (SELECT branch, ds, y::BIGINT AS y, a + b * x AS yhat,
             sqrt(greatest(syy - sxy * sxy / sxx, 0) / (m - 2)) AS sd
      FROM w WHERE m >= 14)"""

WALK_FORWARD_FORECAST_SQL = _TREND + """
SELECT branch, ds, y, yhat, yhat - 1.2816 * sd AS yhat_lower, yhat + 1.2816 * sd AS yhat_upper FROM f"""

DAU_ANOMALIES_SQL = _TREND + """
SELECT branch, ds, y, yhat AS bound, y - yhat AS residual FROM f WHERE y - yhat < 0"""

ANOMALY_DIGEST_SQL = _TREND + """
SELECT branch, date_trunc('month', ds)::DATE AS month, string_agg(strftime(ds, '%Y-%m-%d'), ',' ORDER BY ds) AS days,
       count(*)::BIGINT AS flagged_days
FROM f WHERE y - yhat < 0 GROUP BY ALL"""

DAU_FORECAST_REFRESH_SQL = _TREND + """
SELECT branch, ds, y, yhat, yhat - 1.2816 * sd AS yhat_lower, yhat + 1.2816 * sd AS yhat_upper,
       y - yhat < 0 AS flagged FROM f"""
