"""Distinct active users of any period, answered from a store of user-days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.operators import activity as act
from engagekit.operators import periods as per
from engagekit.session import new_run_dir
from engagekit.sources.runs import RunStore
from engagekit.sources.tables import Tables


def refresh_user_days(spark: SparkSession, data_dir: str, store: str) -> None:
    """Add the user-days that the log has gained since the last run, and count the gaps between them anew.

    Only rows loaded since then are read from the log. A late row adds a user-day
    like any other; rows already known add nothing, and then nothing is stored.
    """
    runs, t = RunStore(spark, store), Tables(spark, data_dir)
    since = F.timestamp_micros(F.lit(runs.facts().get("loaded", 0)))
    activity = t.activity.where(F.col("load_ts") >= since)
    loaded = activity.agg(F.unix_micros(F.max("load_ts"))).first()[0]
    stored, days = runs.read("user_days"), act.user_days(activity)
    run = runs.begin()
    known = run.add("user_days", days if stored is None else days.join(stored, ["id", "app_date"], "left_anti"))
    if stored is not None and known.where(F.col("run") == run.number).isEmpty():
        return
    run.add("gaps", per.activity_gaps(known.select("id", "app_date"), t.user_profiles))
    run.add("segments", act.segments(t.user_profiles))
    run.finish(loaded=loaded or 0)


def users_in_periods(spark: SparkSession, store: str, periods: DataFrame) -> DataFrame:
    """``(branch, first_day, last_day, users, stayed)`` for ``periods`` (``first_day, last_day``), from the store alone."""
    runs = RunStore(spark, store)
    gaps, segments = (runs.read(table, last_only=True).drop("run") for table in ("gaps", "segments"))
    counts = per.period_users(gaps, segments, periods)
    return counts.select(act.branch_column(), *per.PERIOD, "users", "stayed")


def period_active_users(spark: SparkSession, data_dir: str, periods: DataFrame | None = None, store: str | None = None) -> DataFrame:
    """Exact distinct users of each period, and those also active in the period before, for all users and every branch.

    By default the periods are the 7, 30 and 90 days that end on each day of 2021
    and the first half of 2022.
    """
    store = store or new_run_dir(spark, "user_days")
    refresh_user_days(spark, data_dir, store)
    return users_in_periods(spark, store, per.trailing_periods(spark, "2021-01-01", "2022-06-30") if periods is None else periods)


# DuckDB statement of the same result over the tables as views.

PERIOD_ACTIVE_USERS_SQL = """
WITH ud AS (SELECT DISTINCT id, app_date FROM activity),
p AS (SELECT (d - n + 1)::DATE AS first_day, d AS last_day, (d - 2 * n + 1)::DATE AS before
      FROM (SELECT unnest(generate_series(DATE '2021-01-01', DATE '2022-06-30', INTERVAL 1 DAY))::DATE AS d), (SELECT unnest([7, 30, 90]) AS n)),
u AS (SELECT p.first_day, p.last_day, ud.id, bool_or(ud.app_date >= p.first_day) AS here, bool_or(ud.app_date < p.first_day) AS there
      FROM p JOIN ud ON ud.app_date BETWEEN p.before AND p.last_day GROUP BY ALL),
s AS (SELECT u.*, x.branch, x.is_total FROM u LEFT JOIN user_profiles q ON q.id = u.id
      CROSS JOIN LATERAL (SELECT NULL::VARCHAR AS branch, TRUE AS is_total UNION ALL SELECT q.sub_branch, FALSE WHERE q.sub_branch IS NOT NULL) x),
c AS (SELECT branch, is_total, first_day, last_day, count(*) FILTER (WHERE here) AS users, count(*) FILTER (WHERE here AND there) AS stayed
      FROM s GROUP BY ALL),
g AS (SELECT NULL::VARCHAR AS branch, TRUE AS is_total UNION ALL SELECT DISTINCT sub_branch, FALSE FROM user_profiles WHERE sub_branch IS NOT NULL)
SELECT g.branch, p.first_day, p.last_day, coalesce(c.users, 0)::BIGINT AS users, coalesce(c.stayed, 0)::BIGINT AS stayed
FROM g CROSS JOIN p LEFT JOIN c ON c.is_total = g.is_total AND c.branch IS NOT DISTINCT FROM g.branch AND c.first_day = p.first_day AND c.last_day = p.last_day
"""
