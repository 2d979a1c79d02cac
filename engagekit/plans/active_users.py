"""Active-user jobs: DAU, MAU, month-to-date series, snapshots and the MAU dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.functions.dates import month_start
from engagekit.operators import activity as act
from engagekit.session import new_run_dir
from engagekit.sources.sinks import replace_partitions
from engagekit.sources.tables import Tables

SERIES_START = "2021-01-01"


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users per day over the whole log: ``(ds, dau)``."""
    days = act.user_days(Tables(spark, data_dir).activity)
    return act.daily_active_users(days).select("ds", F.col("dau").cast("long"))


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users per calendar month: ``(month, mau)``."""
    days = act.user_days(Tables(spark, data_dir).activity)
    return act.monthly_active_users(days).select("month", F.col("mau").cast("long"))


def month_to_date_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-to-date distinct users for every day, resetting each month: ``(ds, mtd)``."""
    return act.month_to_date_users(act.user_days(Tables(spark, data_dir).activity))


def pace_from_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-to-date target line from 0 to last month's MAU, on active days: ``(ds, target, pace)``."""
    return act.mau_pace_from_zero(act.user_days(Tables(spark, data_dir).activity))


def active_days(spark: SparkSession, data_dir: str, start: str = SERIES_START,
                end: str = "2022-06-30") -> DataFrame:
    """``(ds)``: the dates in ``[start, end]`` with at least one active user."""
    return act.active_days(act.user_days(Tables(spark, data_dir).activity), start, end)


def activity_user_days(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Roll the log up to user-days and store them partitioned by month.

    Rewriting a month replaces that month's files only; a large month is
    split over as many tasks and files as its size asks for. Returns the
    stored roll-up.
    """
    store = store or new_run_dir(spark, "activity_user_days")
    rollup = act.user_day_rollup(Tables(spark, data_dir).activity).withColumn("month", month_start("app_date"))
    stored = replace_partitions(rollup, store, ["month"])
    return stored.select("id", "app_date", "events", "codes", "first_event_ts")


def mau_snapshot_as_of(spark: SparkSession, data_dir: str, as_of: str = "2022-06-15") -> DataFrame:
    """The active-user tiles of one day, per branch and overall.

    ``(branch, is_total, mtd, target, completion_pct, dau)`` on ``as_of``;
    later activity is ignored.
    """
    t = Tables(spark, data_dir)
    day = F.lit(as_of).cast("date")
    days = act.user_days(t.activity.where(
        F.col("app_date").between(F.add_months(month_start(day), -1), day)))
    progress = act.segment_progress(days, t.user_profiles, as_of, as_of)
    return progress.where(F.col("ds") == day).select(
        "branch", "is_total", "mtd", "target", "completion_pct", "dau")


def mau_dashboard_refresh(spark: SparkSession, data_dir: str, as_of: str = "2022-06-30",
                          start: str = SERIES_START, store: str | None = None) -> DataFrame:
    """Refresh the MAU dashboard for all users and every branch.

    Computes, for every segment and day from ``start`` to ``as_of``, daily and
    month-to-date users, last month's total as target, the paced line and the
    completion. The series of every segment is stored partitioned by month
    with dynamic overwrite, so a refresh rewrites each month it computes for
    all segments, and polling twice on one day stores that day once.
    Returns the stored series.
    """
    store = store or new_run_dir(spark, "mau_dashboard")
    t = Tables(spark, data_dir)
    day = F.lit(as_of).cast("date")
    days = act.user_days(t.activity.where(
        F.col("app_date").between(F.add_months(month_start(F.lit(start).cast("date")), -1), day)))
    series = act.segment_progress(days, t.user_profiles, start, as_of)
    out = series.withColumn("month", month_start("ds"))
    stored = replace_partitions(out, store, ["month"], cluster=True)
    return stored.select("branch", "is_total", "ds", "dau", "mtd", "target", "pace", "completion_pct")


def monthly_user_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why active users changed from month to month, for all users and every branch.

    ``(branch, month, active, new_users, stayed, came_back, lost)``.
    """
    t = Tables(spark, data_dir)
    flow = act.monthly_flow(act.user_days(t.activity), t.user_profiles)
    return flow.select(act.branch_column(), "month", "active", "new_users", "stayed", "came_back", "lost")


# DuckDB statements of the same results over the tables as views, written the
# direct way (one distinct count per day or period) as a check of the
# first-seen plans above.

DAILY_ACTIVE_USERS_SQL = """
SELECT app_date AS ds, count(DISTINCT id)::BIGINT AS dau FROM activity GROUP BY app_date
"""

MONTHLY_ACTIVE_USERS_SQL = """
SELECT date_trunc('month', app_date)::DATE AS month, count(DISTINCT id)::BIGINT AS mau
FROM activity GROUP BY 1
"""

MONTH_TO_DATE_USERS_SQL = """
WITH ud AS (SELECT DISTINCT id, app_date FROM activity),
bounds AS (SELECT date_trunc('month', min(app_date))::DATE AS lo, max(app_date) AS hi FROM ud),
days AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS ds FROM bounds)
SELECT d.ds, count(DISTINCT u.id)::BIGINT AS mtd
FROM days d LEFT JOIN ud u
  ON u.app_date BETWEEN date_trunc('month', d.ds)::DATE AND d.ds
GROUP BY d.ds
"""

PACE_FROM_ZERO_SQL = """
WITH mau AS (SELECT date_trunc('month', app_date)::DATE AS month, count(DISTINCT id) AS mau
             FROM activity GROUP BY 1),
d AS (SELECT DISTINCT app_date AS ds FROM activity),
t AS (SELECT d.ds, coalesce(m.mau, 0)::DOUBLE AS target, dayofmonth(last_day(d.ds))::DOUBLE AS n
      FROM d LEFT JOIN mau m ON m.month = (date_trunc('month', d.ds) - INTERVAL 1 MONTH)::DATE)
SELECT ds, target::BIGINT AS target,
       trunc((target / (n - 1)) * dayofmonth(ds) + (target - (target / (n - 1)) * n))::BIGINT AS pace
FROM t
"""

MAU_SNAPSHOT_AS_OF_SQL = """
WITH ud AS (SELECT DISTINCT id, app_date FROM activity WHERE app_date <= DATE '2022-06-15'),
seg AS (SELECT u.id, u.app_date, s.branch, s.is_total
        FROM ud u LEFT JOIN user_profiles p ON p.id = u.id
        CROSS JOIN LATERAL (SELECT NULL::VARCHAR AS branch, TRUE AS is_total
                            UNION ALL SELECT p.sub_branch, FALSE WHERE p.sub_branch IS NOT NULL) s),
segments AS (SELECT NULL::VARCHAR AS branch, TRUE AS is_total
             UNION ALL SELECT DISTINCT sub_branch, FALSE FROM user_profiles WHERE sub_branch IS NOT NULL),
m AS (SELECT branch, is_total,
             count(DISTINCT id) FILTER (WHERE app_date >= DATE '2022-06-01') AS mtd,
             count(DISTINCT id) FILTER (WHERE app_date BETWEEN DATE '2022-05-01' AND DATE '2022-05-31') AS target,
             count(DISTINCT id) FILTER (WHERE app_date = DATE '2022-06-15') AS dau
      FROM seg GROUP BY branch, is_total)
SELECT s.branch, s.is_total, coalesce(m.mtd, 0)::BIGINT AS mtd, coalesce(m.target, 0)::BIGINT AS target,
       CASE WHEN coalesce(m.target, 0) = 0 THEN 0.0
            ELSE ((20000 * m.mtd + m.target) // (2 * m.target)) / 100.0 END AS completion_pct,
       coalesce(m.dau, 0)::BIGINT AS dau
FROM segments s LEFT JOIN m ON s.is_total = m.is_total AND s.branch IS NOT DISTINCT FROM m.branch
"""

MAU_DASHBOARD_REFRESH_SQL = """
WITH ud AS (SELECT DISTINCT id, app_date FROM activity WHERE app_date <= DATE '2022-06-30'),
seg AS (SELECT u.id, u.app_date, s.branch, s.is_total
        FROM ud u LEFT JOIN user_profiles p ON p.id = u.id
        CROSS JOIN LATERAL (SELECT NULL::VARCHAR AS branch, TRUE AS is_total
                            UNION ALL SELECT p.sub_branch, FALSE WHERE p.sub_branch IS NOT NULL) s),
segments AS (SELECT NULL::VARCHAR AS branch, TRUE AS is_total
             UNION ALL SELECT DISTINCT sub_branch, FALSE FROM user_profiles WHERE sub_branch IS NOT NULL),
days AS (SELECT unnest(generate_series(DATE '2021-01-01', DATE '2022-06-30', INTERVAL 1 DAY))::DATE AS ds),
grid AS (SELECT s.branch, s.is_total, d.ds FROM segments s, days d),
dau AS (SELECT branch, is_total, app_date AS ds, count(DISTINCT id) AS dau FROM seg GROUP BY ALL),
mtd AS (SELECT g.branch, g.is_total, g.ds, count(DISTINCT x.id) AS mtd
        FROM grid g LEFT JOIN seg x ON x.is_total = g.is_total AND x.branch IS NOT DISTINCT FROM g.branch
         AND x.app_date BETWEEN date_trunc('month', g.ds)::DATE AND g.ds
        GROUP BY ALL),
mau AS (SELECT branch, is_total, date_trunc('month', app_date)::DATE AS month, count(DISTINCT id) AS mau
        FROM seg GROUP BY ALL),
t AS (SELECT g.branch, g.is_total, g.ds, coalesce(d.dau, 0) AS dau, m.mtd, coalesce(p.mau, 0) AS target,
             dayofmonth(last_day(g.ds))::DOUBLE AS n
      FROM grid g
      LEFT JOIN dau d ON d.is_total = g.is_total AND d.branch IS NOT DISTINCT FROM g.branch AND d.ds = g.ds
      JOIN mtd m ON m.is_total = g.is_total AND m.branch IS NOT DISTINCT FROM g.branch AND m.ds = g.ds
      LEFT JOIN mau p ON p.is_total = g.is_total AND p.branch IS NOT DISTINCT FROM g.branch
       AND p.month = (date_trunc('month', g.ds) - INTERVAL 1 MONTH)::DATE)
SELECT branch, is_total, ds, dau::BIGINT AS dau, mtd::BIGINT AS mtd, target::BIGINT AS target,
       trunc((target / (n - 1)) * dayofmonth(ds) + (target - (target / (n - 1)) * n))::BIGINT AS pace,
       CASE WHEN target = 0 THEN 0.0 ELSE ((20000 * mtd + target) // (2 * target)) / 100.0 END AS completion_pct
FROM t
"""

ACTIVITY_USER_DAYS_SQL = """
WITH r AS (SELECT DISTINCT id, app_date, event_code, event_ts, load_ts FROM activity)
SELECT id, app_date, count(*)::BIGINT AS events, count(DISTINCT event_code)::BIGINT AS codes,
       min(event_ts) AS first_event_ts
FROM r GROUP BY id, app_date
"""

STREAM_DAILY_ACTIVE_USERS_SQL = """
SELECT app_date, count(DISTINCT id)::BIGINT AS dau FROM activity GROUP BY app_date
"""

STREAM_MAU_PROGRESS_SQL = """
WITH ud AS (SELECT DISTINCT id, app_date FROM activity),
days AS (SELECT unnest(generate_series(DATE '2021-01-01', (SELECT max(app_date) FROM ud), INTERVAL 1 DAY))::DATE AS ds),
mtd AS (SELECT d.ds, count(DISTINCT u.id) AS mtd FROM days d
        LEFT JOIN ud u ON u.app_date BETWEEN date_trunc('month', d.ds)::DATE AND d.ds GROUP BY d.ds),
mau AS (SELECT date_trunc('month', app_date)::DATE AS month, count(DISTINCT id) AS mau FROM ud GROUP BY 1),
t AS (SELECT m.ds, m.mtd, coalesce(p.mau, 0) AS target FROM mtd m
      LEFT JOIN mau p ON p.month = (date_trunc('month', m.ds) - INTERVAL 1 MONTH)::DATE)
SELECT ds, mtd::BIGINT AS mtd, target::BIGINT AS target,
       CASE WHEN target = 0 THEN 0.0 ELSE ((20000 * mtd + target) // (2 * target)) / 100.0 END AS completion_pct
FROM t
"""

ACTIVE_DAYS_SQL = """
SELECT DISTINCT app_date AS ds FROM activity WHERE app_date BETWEEN DATE '2021-01-01' AND DATE '2022-06-30'
"""

MONTHLY_USER_FLOW_SQL = """
WITH um AS (SELECT DISTINCT a.id, date_trunc('month', a.app_date)::DATE AS month, p.sub_branch
            FROM activity a LEFT JOIN user_profiles p ON p.id = a.id),
seg AS (SELECT NULL::VARCHAR AS branch, TRUE AS is_total, id, month FROM um
        UNION ALL SELECT sub_branch, FALSE, id, month FROM um WHERE sub_branch IS NOT NULL),
segments AS (SELECT NULL::VARCHAR AS branch, TRUE AS is_total
             UNION ALL SELECT DISTINCT sub_branch, FALSE FROM user_profiles WHERE sub_branch IS NOT NULL),
months AS (SELECT unnest(generate_series((SELECT min(month) FROM um), (SELECT max(month) FROM um), INTERVAL 1 MONTH))::DATE AS month),
f AS (SELECT branch, is_total, month, count(*) AS active,
             count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM um b WHERE b.id = seg.id AND b.month < seg.month)) AS new_users,
             count(*) FILTER (WHERE EXISTS (SELECT 1 FROM um b WHERE b.id = seg.id AND b.month = seg.month - INTERVAL 1 MONTH)) AS stayed
      FROM seg GROUP BY ALL),
l AS (SELECT branch, is_total, (month + INTERVAL 1 MONTH)::DATE AS month, count(*) AS lost FROM seg
      WHERE NOT EXISTS (SELECT 1 FROM um b WHERE b.id = seg.id AND b.month = seg.month + INTERVAL 1 MONTH) GROUP BY ALL)
SELECT s.branch, m.month, coalesce(f.active, 0)::BIGINT AS active, coalesce(f.new_users, 0)::BIGINT AS new_users,
       coalesce(f.stayed, 0)::BIGINT AS stayed, coalesce(f.active - f.new_users - f.stayed, 0)::BIGINT AS came_back,
       coalesce(l.lost, 0)::BIGINT AS lost
FROM segments s CROSS JOIN months m
LEFT JOIN f ON f.is_total = s.is_total AND f.branch IS NOT DISTINCT FROM s.branch AND f.month = m.month
LEFT JOIN l ON l.is_total = s.is_total AND l.branch IS NOT DISTINCT FROM s.branch AND l.month = m.month
"""
