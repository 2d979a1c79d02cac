"""Filling the days that the dashboards missed while nothing ran.

Month-to-date users and retained cohort members are kept in one table of
``(branch, horizon, cohort, ds, users)``: horizon 0 without a cohort is the
month-to-date series, horizons 1 to 3 are retention, and branch null is the total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.functions.dates import day_spine, month_start
from engagekit.operators import activity as act
from engagekit.operators import cohorts as coh
from engagekit.plans.active_users import SERIES_START
from engagekit.session import new_run_dir
from engagekit.sources.runs import RunStore
from engagekit.sources.sinks import save_table
from engagekit.sources.tables import Tables

KEYS = act.SEGMENT_KEYS
COLUMNS = ["branch", "horizon", "cohort", "ds", "users"]


def segment_members(tags: DataFrame, profiles: DataFrame) -> DataFrame:
    """``(is_total, segment, cohort, id)``: each cohort member in the total and in their branch."""
    branches = profiles.where(F.col("sub_branch").isNotNull()).select("id", "sub_branch")
    total = F.struct(F.lit(True).alias("is_total"), F.lit("").alias("segment"))
    branch = F.struct(F.lit(False).alias("is_total"), F.col("sub_branch").alias("segment"))
    both = F.when(F.col("sub_branch").isNull(), F.array(total)).otherwise(F.array(total, branch))
    return coh.cohort_members(tags).join(branches, "id", "left").select(F.inline(both), "cohort", "id")


def expected_points(profiles: DataFrame, members: DataFrame, start, as_of) -> DataFrame:
    """``(is_total, segment, horizon, cohort, ds)``: every point the dashboards show up to ``as_of``."""
    last = F.lit(as_of).cast("date")
    active = day_spine(act.segments(profiles).select(*KEYS, F.lit(start).cast("date").alias("lo"), last.alias("hi")), "lo", "hi", keep=tuple(KEYS))
    windows = (members.select(*KEYS, "cohort").distinct().withColumn("horizon", F.explode(F.array(*map(F.lit, coh.HORIZONS))))
               .select(*KEYS, "horizon", "cohort", F.add_months("cohort", 1).alias("lo"),
                       F.least(F.last_day(F.add_months("cohort", F.col("horizon"))), last).alias("hi")))
    retained = day_spine(windows, "lo", "hi", keep=(*KEYS, "horizon", "cohort"))
    return active.select(*KEYS, F.lit(0).alias("horizon"), F.lit(None).cast("date").alias("cohort"), "ds").unionByName(retained)


def month_to_date(missing: DataFrame, activity: DataFrame, profiles: DataFrame) -> DataFrame:
    """Month-to-date users of every segment on the days of the months in which ``missing`` has days.

    Only these months of ``activity`` are read.
    """
    months = missing.where("horizon = 0").select(month_start("ds").alias("month")).distinct()
    lo, hi = months.agg(F.min("month"), F.last_day(F.max("month"))).first()
    days = act.user_days(activity.where(F.col("app_date").between(F.lit(lo), F.lit(hi))))
    days = days.join(months, month_start("app_date") == F.col("month"), "left_semi")
    spine = day_spine(act.segments(profiles).crossJoin(months).withColumn("hi", F.last_day("month")), "month", "hi", keep=tuple(KEYS))
    series = spine.join(act.segment_daily_users(days, profiles), [*KEYS, "ds"], "left").fillna(0, ["new_users"])
    return (act.running_month_total(series, "new_users", "users", KEYS)
            .select(*KEYS, F.lit(0).alias("horizon"), F.lit(None).cast("date").alias("cohort"), "ds", "users"))


def retained(missing: DataFrame, activity: DataFrame, members: DataFrame, as_of) -> DataFrame:
    """Retained members on every day of the cohorts that have days in ``missing``.

    Activity is read from the first window of these cohorts on.
    """
    cohorts = missing.where("horizon > 0").select("cohort").distinct()
    first = cohorts.agg(F.add_months(F.min("cohort"), 1)).first()[0]
    days = act.user_days(activity.where(F.col("app_date") >= F.lit(first)), as_of)
    curve = coh.retention_curve(members.join(cohorts, "cohort", "left_semi"), days, by=KEYS, as_of=as_of)
    return curve.select(*KEYS, "horizon", "cohort", "ds", F.col("retained").alias("users"))


def dashboard_catch_up(spark: SparkSession, data_dir: str, store: str, as_of: str, start: str = SERIES_START) -> DataFrame:
    """Add every missing day up to ``as_of`` to the dashboard series under ``store``; return all of them.

    Stored rows stay exactly as they are. The new days appear together once all are
    written, so a run that breaks off leaves no half-filled day and can simply be
    repeated; one that finds no gap stores nothing.
    """
    runs, t = RunStore(spark, store), Tables(spark, data_dir)
    members = segment_members(t.user_tags, t.user_profiles)
    missing = expected_points(t.user_profiles, members, start, as_of)
    stored = runs.read("series")
    same = F.col("m.ds") == F.col("s.ds")
    if stored is not None:
        for name in ("horizon", "cohort", "branch"):
            same &= (act.branch_column() if name == "branch" else F.col(f"m.{name}")).eqNullSafe(F.col(f"s.{name}"))
        missing = missing.alias("m").join(stored.alias("s"), same, "left_anti")
    missing = save_table(missing, f"{new_run_dir(spark, 'missing_days')}/points")

    added = []
    if not missing.where("horizon = 0").isEmpty():
        added.append(month_to_date(missing, t.activity, t.user_profiles))
    if not missing.where("horizon > 0").isEmpty():
        added.append(retained(missing, t.activity, members, as_of))
    if added:
        values = added[0] if len(added) == 1 else added[0].unionByName(added[1])
        same = [F.col(f"v.{c}").eqNullSafe(F.col(f"m.{c}")) for c in (*KEYS, "horizon", "cohort", "ds")]
        filled = values.alias("v").join(missing.alias("m"), same, "left_semi")
        run = runs.begin()
        stored = run.add("series", filled.select(act.branch_column(), "horizon", "cohort", "ds", "users"))
        run.finish()
    return stored.select(*COLUMNS)
