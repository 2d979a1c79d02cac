"""Active-user metrics from the event log.

Every metric starts from distinct user-days, ``(id, app_date)``. Building them
is a partial aggregation, so a heavy account that logs millions of events a day
collapses to one row per day in each map task before anything is shuffled.
Monthly and month-to-date counts use each user's first active day of the month
("first-seen"), so a running sum over the days of a month gives the exact
distinct count of every prefix without rescanning the month per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.functions.dates import day_spine, days_in_month, month_start
from engagekit.functions.rounding import pace_from_zero, pct_half_up

EVENT_COLUMNS = ["id", "app_date", "event_code", "event_ts", "load_ts"]


def user_days(activity: DataFrame, as_of=None) -> DataFrame:
    """Distinct ``(id, app_date)`` pairs, optionally cut at ``as_of`` (inclusive)."""
    if as_of is not None:
        activity = activity.where(F.col("app_date") <= F.lit(as_of).cast("date"))
    return activity.select("id", "app_date").distinct()


def distinct_events(activity: DataFrame) -> DataFrame:
    """Activity rows with exact copies (equal in all five columns) removed."""
    return activity.select(*EVENT_COLUMNS).distinct()


def user_day_rollup(activity: DataFrame) -> DataFrame:
    """One row per user-day: distinct events, distinct non-null codes, first event time.

    The rows are deduplicated on all five columns (the shuffle is keyed by the
    whole row, so a heavy user spreads over all tasks), then rolled up to
    ``(id, app_date, event_code)`` and to ``(id, app_date)``, both with
    map-side partial aggregation.
    """
    per_code = (distinct_events(activity)
                .groupBy("id", "app_date", "event_code")
                .agg(F.count(F.lit(1)).alias("n"), F.min("event_ts").alias("first_ts")))
    return (per_code.groupBy("id", "app_date")
            .agg(F.sum("n").alias("events"),
                 F.count("event_code").alias("codes"),
                 F.min("first_ts").alias("first_event_ts")))


def daily_active_users(days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., ds, dau)`` from distinct user-days; days without activity get no row."""
    return (days.groupBy(*by, F.col("app_date").alias("ds"))
            .agg(F.count(F.lit(1)).alias("dau")))


def first_seen_in_month(days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each user's first active day of each month: ``(by..., id, month, first_day)``."""
    return (days.groupBy(*by, "id", month_start("app_date").alias("month"))
            .agg(F.min("app_date").alias("first_day")))


def monthly_active_users(days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., month, mau)``: distinct users per calendar month."""
    return (days.select(*by, "id", month_start("app_date").alias("month")).distinct()
            .groupBy(*by, "month").agg(F.count(F.lit(1)).alias("mau")))


def new_in_month_by_day(days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., ds, new_users)``: users whose first active day of the month is ``ds``."""
    return (first_seen_in_month(days, by)
            .groupBy(*by, F.col("first_day").alias("ds"))
            .agg(F.count(F.lit(1)).alias("new_users")))


def running_month_total(series: DataFrame, value: str, out: str, by: Sequence[str] = ()) -> DataFrame:
    """Add ``out``, the running sum of ``value`` from the 1st of each month to ``ds``."""
    w = (Window.partitionBy(*by, month_start("ds"))
         .orderBy("ds").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return series.withColumn(out, F.sum(value).over(w).cast("long"))


def month_to_date_users(days: DataFrame) -> DataFrame:
    """``(ds, mtd)`` for every day from the first month with activity to the last active day.

    A day without activity repeats the previous value; the 1st of a month
    without activity is 0.
    """
    bounds = days.agg(month_start(F.min("app_date")).alias("lo"), F.max("app_date").alias("hi"))
    spine = day_spine(bounds, "lo", "hi")
    firsts = new_in_month_by_day(days)
    series = spine.join(firsts, "ds", "left").fillna(0, ["new_users"])
    return running_month_total(series, "new_users", "mtd").select("ds", "mtd")


def previous_month_totals(mau: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., month, target)``: each month's target is the previous month's MAU."""
    return mau.select(*by, F.add_months("month", 1).alias("month"), F.col("mau").alias("target"))


def active_days(days: DataFrame, start, end) -> DataFrame:
    """Dates in ``[start, end]`` with at least one active user."""
    return (days.where(F.col("app_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
            .select(F.col("app_date").alias("ds")).distinct())


def mau_pace_from_zero(days: DataFrame) -> DataFrame:
    """``(ds, target, pace)``: for each active day, the line from 0 to last month's MAU.

    Only days with activity get a row; ``target`` is the previous calendar
    month's MAU (0 if none).
    """
    mau = monthly_active_users(days)
    targets = previous_month_totals(mau)
    active = days.select(F.col("app_date").alias("ds")).distinct()
    return (active.withColumn("month", month_start("ds"))
            .join(targets, "month", "left")
            .fillna(0, ["target"])
            .select("ds", F.col("target").cast("long").alias("target"),
                    pace_from_zero(F.col("target"), days_in_month("ds"), F.dayofmonth("ds")).alias("pace")))


# ---------------------------------------------------------------- segments

SEGMENT_KEYS = ["is_total", "segment"]


def segment_daily_users(days: DataFrame, profiles: DataFrame) -> DataFrame:
    """``(is_total, segment, ds, dau, new_users)`` of the total and of every branch.

    ``is_total`` is true for the all-users segment and ``segment`` is the
    branch text ('' for the total). Branches are the exact ``sub_branch`` text
    of the user's profile; users without a profile or a branch are only in
    the total. ``new_users`` are those whose first active day of the month is
    ``ds``. A user has one branch, so users are counted once, by branch, and
    the total adds those counts up.
    """
    branches = (profiles.where(F.col("sub_branch").isNotNull())
                .select("id", F.col("sub_branch").alias("_branch")))
    first_of_month = Window.partitionBy("id", month_start("app_date")).orderBy("app_date")
    counts = (days.withColumn("_first", (F.row_number().over(first_of_month) == 1).cast("int"))
              .join(branches, "id", "left")
              .groupBy("_branch", F.col("app_date").alias("ds"))
              .agg(F.count(F.lit(1)).alias("dau"), F.sum("_first").alias("new_users")))
    total = F.struct(F.lit(True).alias("is_total"), F.lit("").alias("segment"))
    branch = F.struct(F.lit(False).alias("is_total"), F.col("_branch").alias("segment"))
    both = F.when(F.col("_branch").isNull(), F.array(total)).otherwise(F.array(total, branch))
    return (counts.select(F.inline(both), "ds", "dau", "new_users")
            .groupBy(*SEGMENT_KEYS, "ds")
            .agg(F.sum("dau").alias("dau"), F.sum("new_users").alias("new_users")))


def segments(profiles: DataFrame) -> DataFrame:
    """``(is_total, segment)`` of the total and of every non-null branch of the profiles."""
    branches = (profiles.where(F.col("sub_branch").isNotNull())
                .select(F.lit(False).alias("is_total"), F.col("sub_branch").alias("segment"))
                .distinct())
    total = profiles.sparkSession.range(1).select(F.lit(True).alias("is_total"), F.lit("").alias("segment"))
    return total.unionByName(branches)


def branch_column() -> F.Column:
    """The reported branch: null for the total, else the branch text."""
    return F.when(F.col("is_total"), F.lit(None).cast("string")).otherwise(F.col("segment")).alias("branch")


def segment_progress(days: DataFrame, profiles: DataFrame, start, as_of) -> DataFrame:
    """Daily and month-to-date users against last month's total, per segment and day.

    One row per segment (total and every branch) and every day from ``start``
    to ``as_of``: ``dau``, ``mtd``, ``target`` (previous month's MAU of the
    segment), ``pace`` (line from 0 to the target) and ``completion_pct``.
    ``days`` must already be cut at ``as_of`` and reach back to the month
    before ``start``.

    The log is read once: each user-day is flagged when it is the user's
    first active day of the month, one aggregation per segment and day gives
    both DAU and new users, a running sum gives month-to-date users and a
    range window over the month index sums the previous month's new users,
    which is that month's MAU.
    """
    daily = segment_daily_users(days, profiles)
    first_month = month_start(F.lit(start).cast("date"))
    bounds = segments(profiles).select(
        *SEGMENT_KEYS, F.add_months(first_month, -1).alias("lo"), F.lit(as_of).cast("date").alias("hi"))
    spine = day_spine(bounds, "lo", "hi", keep=tuple(SEGMENT_KEYS))
    previous_month = (Window.partitionBy(*SEGMENT_KEYS).orderBy("_month").rangeBetween(-1, -1))
    series = (spine.join(daily, SEGMENT_KEYS + ["ds"], "left")
              .fillna(0, ["dau", "new_users"])
              .withColumn("_month", F.year("ds") * 12 + F.month("ds"))
              .withColumn("target", F.coalesce(F.sum("new_users").over(previous_month), F.lit(0))))
    series = running_month_total(series, "new_users", "mtd", SEGMENT_KEYS)
    return (series.where(F.col("ds") >= F.lit(start).cast("date"))
            .select(branch_column(), "is_total", "ds",
                    F.col("dau").cast("long").alias("dau"),
                    "mtd",
                    F.col("target").cast("long").alias("target"),
                    pace_from_zero(F.col("target"), days_in_month("ds"), F.dayofmonth("ds")).alias("pace"),
                    pct_half_up(F.col("mtd"), F.col("target")).alias("completion_pct")))


def monthly_flow(days: DataFrame, profiles: DataFrame) -> DataFrame:
    """``(is_total, segment, month, active, new_users, stayed, came_back, lost)`` for every month of the log.

    A user's active month is looked at beside the one before and the one after,
    and each month without the next one also counts as a loss in the month that
    follows. So every user is read once, as one row per active month, and a month
    in which nobody was active still shows who was lost.
    """
    by_user = Window.partitionBy("id").orderBy("month")
    months = (days.select("id", month_start("app_date").alias("month")).distinct()
              .withColumn("_before", F.lag("month").over(by_user)).withColumn("_after", F.lead("month").over(by_user)))
    following = F.add_months("month", 1)
    kind = (F.when(F.col("_before").isNull(), "new_users")
            .when(F.col("_before") == F.add_months("month", -1), "stayed").otherwise("came_back"))
    here = F.struct("month", kind.alias("kind"))
    gone = F.struct(following.alias("month"), F.lit("lost").alias("kind"))
    steps = F.when(F.col("_after") == following, F.array(here)).otherwise(F.array(here, gone))
    branches = profiles.where(F.col("sub_branch").isNotNull()).select("id", F.col("sub_branch").alias("_branch"))
    kinds = ("new_users", "stayed", "came_back", "lost")
    counts = (months.join(branches, "id", "left").select("_branch", F.inline(steps))
              .groupBy("_branch", "month").agg(*[F.count_if(F.col("kind") == k).alias(k) for k in kinds]))
    total = F.struct(F.lit(True).alias("is_total"), F.lit("").alias("segment"))
    branch = F.struct(F.lit(False).alias("is_total"), F.col("_branch").alias("segment"))
    both = F.when(F.col("_branch").isNull(), F.array(total)).otherwise(F.array(total, branch))
    flow = (counts.select(F.inline(both), "month", *kinds)
            .groupBy(*SEGMENT_KEYS, "month").agg(*[F.sum(k).alias(k) for k in kinds]))
    first, last = month_start(F.min("app_date")), month_start(F.max("app_date"))
    calendar = days.agg(F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return (segments(profiles).crossJoin(calendar).join(flow, [*SEGMENT_KEYS, "month"], "left").fillna(0, kinds)
            .select(*SEGMENT_KEYS, "month", (F.col("new_users") + F.col("stayed") + F.col("came_back")).alias("active"), *kinds))
