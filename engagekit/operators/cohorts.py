"""New-user cohorts and their retention.

A user's cohort is the month of their registration date (tag 15 of the user
tags, as strict ``yyyy-MM-dd`` text). Retention of cohort ``c`` over horizon
``H`` counts members active on any day from the first day of month ``c+1`` to
the last day of month ``c+H``; activity in the registration month itself does
not count.

The plan never rescans activity per day or per cohort: activity is reduced to
each user's first active day per month, joined once to the members, and the
first return day of each member and horizon is counted per day. A running sum
of those counts over the window days gives the whole cumulative curve of every
cohort, horizon and segment in one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.functions.dates import day_spine, month_start, parse_registration_date
from engagekit.functions.rounding import half_even, linear_pace, pct_half_up
from engagekit.operators.activity import first_seen_in_month

REGISTRATION_TAG = 15
HORIZONS = (1, 2, 3)


def registration_dates(tags: DataFrame, tag_id: int = REGISTRATION_TAG) -> DataFrame:
    """``(id, value, valid, reg_date)`` for each distinct registration tag row."""
    return (tags.where(F.col("tag_id") == tag_id)
            .select("id", "value").distinct()
            .withColumn("reg_date", parse_registration_date("value"))
            .withColumn("valid", F.col("reg_date").isNotNull())
            .select("id", "value", "valid", "reg_date"))


def cohort_members(tags: DataFrame, tag_id: int = REGISTRATION_TAG) -> DataFrame:
    """``(cohort, id)``: distinct members of each registration month."""
    reg = parse_registration_date("value")
    return (tags.where(F.col("tag_id") == tag_id)
            .select(month_start(reg).alias("cohort"), "id")
            .where(F.col("cohort").isNotNull())
            .distinct())


def cohort_sizes(members: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., cohort, cohort_size)``."""
    return members.groupBy(*by, "cohort").agg(F.count(F.lit(1)).alias("cohort_size"))


def _window(horizon: F.Column) -> tuple[F.Column, F.Column]:
    start = F.add_months("cohort", 1)
    end = F.last_day(F.add_months("cohort", horizon))
    return start, end


def first_returns(members: DataFrame, days: DataFrame, horizon: int = max(HORIZONS),
                  by: Sequence[str] = ()) -> DataFrame:
    """``(by..., cohort, id, ret_day)``: each member's first day back within ``horizon`` months.

    ``days`` are distinct user-days, already cut at the as-of date if any.
    """
    months = first_seen_in_month(days)
    return (members.join(months, "id")
            .where((F.col("month") >= F.add_months("cohort", 1))
                   & (F.col("month") <= F.add_months("cohort", horizon)))
            .groupBy(*by, "cohort", "id")
            .agg(F.min("first_day").alias("ret_day")))


def daily_returns(members: DataFrame, days: DataFrame, horizons: Sequence[int] = HORIZONS,
                  by: Sequence[str] = ()) -> DataFrame:
    """``(by..., horizon, cohort, ds, new_returns)``: members first back on each day of the window.

    Rates and curves are both sums of these counts, so a dashboard that
    needs both runs the members-to-activity join once. A member's first day
    back is the same for every horizon that contains it, so members are
    counted once and the daily counts are copied to the horizons.
    """
    hs = F.array(*[F.lit(h) for h in sorted(horizons)])
    return (first_returns(members, days, max(horizons), by)
            .groupBy(*by, "cohort", F.col("ret_day").alias("ds"))
            .agg(F.count(F.lit(1)).alias("new_returns"))
            .withColumn("horizon", F.explode(hs))
            .where(month_start("ds") <= F.add_months("cohort", F.col("horizon")))
            .select(*by, "horizon", "cohort", "ds", "new_returns"))


def retention_rates(members: DataFrame, days: DataFrame, horizons: Sequence[int] = HORIZONS,
                    by: Sequence[str] = (), daily: DataFrame | None = None) -> DataFrame:
    """``(by..., horizon, cohort, cohort_size, retained, rate)`` for every cohort with members.

    ``daily`` may pass in ``daily_returns`` already built from the same inputs.
    """
    sizes = cohort_sizes(members, by)
    hs = F.array(*[F.lit(h) for h in sorted(horizons)])
    grid = sizes.select(*by, "cohort", "cohort_size", F.explode(hs).alias("horizon"))
    daily = daily if daily is not None else daily_returns(members, days, horizons, by)
    retained = daily.groupBy(*by, "horizon", "cohort").agg(F.sum("new_returns").alias("retained"))
    return (grid.join(retained, [*by, "horizon", "cohort"], "left")
            .fillna(0, ["retained"])
            .select(*by, F.col("horizon").cast("int").alias("horizon"), "cohort",
                    F.col("cohort_size").cast("long").alias("cohort_size"),
                    F.col("retained").cast("long").alias("retained"),
                    (F.col("retained") / F.col("cohort_size")).alias("rate")))


def retention_targets(rates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``prev_rate`` and ``target`` to retention rates.

    ``prev_rate`` is the rate of the previous *calendar* month's cohort for the
    same horizon and segment (0 when that month has no members), so a gap in
    cohorts is not bridged. ``target = round_half_even(cohort_size * prev_rate)``.
    """
    prev = rates.select(*by, "horizon", F.add_months("cohort", 1).alias("cohort"),
                        F.col("rate").alias("prev_rate"))
    return (rates.join(prev, [*by, "horizon", "cohort"], "left")
            .fillna(0.0, ["prev_rate"])
            .withColumn("target", half_even(F.col("cohort_size").cast("double") * F.col("prev_rate"))))


def retention_curve(members: DataFrame, days: DataFrame, horizons: Sequence[int] = HORIZONS,
                    by: Sequence[str] = (), as_of=None, daily: DataFrame | None = None) -> DataFrame:
    """``(by..., horizon, cohort, ds, retained)`` for every window day (up to ``as_of``)."""
    daily = daily if daily is not None else daily_returns(members, days, horizons, by)
    hs = F.array(*[F.lit(h) for h in sorted(horizons)])
    windows = (cohort_sizes(members, by)
               .select(*by, "cohort", F.explode(hs).alias("horizon")))
    start, end = _window(F.col("horizon"))
    windows = windows.select(*by, "horizon", "cohort", start.alias("w_start"), end.alias("w_end"))
    if as_of is not None:
        windows = windows.withColumn("w_end", F.least("w_end", F.lit(as_of).cast("date")))
    spine = day_spine(windows, "w_start", "w_end", keep=(*by, "horizon", "cohort"))
    w = (Window.partitionBy(*by, "horizon", "cohort").orderBy("ds")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (spine.join(daily, [*by, "horizon", "cohort", "ds"], "left")
            .fillna(0, ["new_returns"])
            .withColumn("retained", F.sum("new_returns").over(w).cast("long"))
            .select(*by, F.col("horizon").cast("int").alias("horizon"), "cohort", "ds", "retained"))


def retention_progress(members: DataFrame, days: DataFrame, horizons: Sequence[int] = HORIZONS,
                       by: Sequence[str] = (), as_of=None) -> DataFrame:
    """The retention dashboard series, one row per segment, horizon, cohort and window day.

    Columns ``(by..., horizon, cohort, ds, cohort_size, retained, target, pace,
    completion_pct)``. ``days`` must already be cut at ``as_of``; window days
    after ``as_of`` get no row. ``pace`` spreads the target evenly over the
    window; ``completion_pct`` is retained against the target, half up to two
    decimals, 0 when the target is 0.

    One pass over the members-to-activity join: a cohort's rate is the last
    (largest) value of its cumulative curve, and the previous calendar
    month's rate is read with a range window over a month index, so a month
    without a cohort gives rate 0 instead of bridging to an older cohort.
    """
    daily = daily_returns(members, days, horizons, by)
    hs = F.array(*[F.lit(h) for h in sorted(horizons)])
    start, end = _window(F.col("horizon"))
    windows = (cohort_sizes(members, by)
               .select(*by, "cohort", "cohort_size", F.explode(hs).alias("horizon"))
               .select(*by, "horizon", "cohort", "cohort_size", start.alias("w_start"), end.alias("w_end")))
    last = F.col("w_end") if as_of is None else F.least("w_end", F.lit(as_of).cast("date"))
    windows = windows.withColumn("_last", last)
    spine = day_spine(windows, "w_start", "_last", keep=(*by, "horizon", "cohort", "cohort_size", "w_start", "w_end"))
    per_cohort = Window.partitionBy(*by, "horizon", "cohort")
    running = per_cohort.orderBy("ds").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    month_index = F.year("cohort") * 12 + F.month("cohort")
    previous_month = Window.partitionBy(*by, "horizon").orderBy("_month").rangeBetween(-1, -1)
    curve = (spine.join(daily, [*by, "horizon", "cohort", "ds"], "left")
             .fillna(0, ["new_returns"])
             .withColumn("retained", F.sum("new_returns").over(running).cast("long"))
             .withColumn("_rate", F.max("retained").over(per_cohort) / F.col("cohort_size"))
             .withColumn("_month", month_index)
             .withColumn("_prev_rate", F.coalesce(F.max("_rate").over(previous_month), F.lit(0.0)))
             .withColumn("target", half_even(F.col("cohort_size").cast("double") * F.col("_prev_rate"))))
    n_days = F.datediff("w_end", "w_start") + 1
    day_i = F.datediff(F.col("ds"), F.col("w_start")) + 1
    return curve.select(*by, F.col("horizon").cast("int").alias("horizon"), "cohort", "ds",
                        F.col("cohort_size").cast("long").alias("cohort_size"), "retained",
                        F.col("target").cast("long").alias("target"),
                        linear_pace(F.col("target"), n_days, day_i).alias("pace"),
                        pct_half_up(F.col("retained"), F.col("target")).alias("completion_pct"))


def pace_lines(targets: DataFrame) -> DataFrame:
    """``(horizon, cohort, ds, target, pace)`` over every day of each cohort's window."""
    start, end = _window(F.col("horizon"))
    windows = targets.select("horizon", "cohort", "target", start.alias("w_start"), end.alias("w_end"))
    spine = day_spine(windows, "w_start", "w_end", keep=("horizon", "cohort", "target", "w_start", "w_end"))
    n_days = F.datediff("w_end", "w_start") + 1
    day_i = F.datediff("ds", "w_start") + 1
    return spine.select(F.col("horizon").cast("int").alias("horizon"), "cohort", "ds",
                        F.col("target").cast("long").alias("target"),
                        linear_pace(F.col("target"), n_days, day_i).alias("pace"))


def activation_by_cohort(members: DataFrame, activity: DataFrame) -> DataFrame:
    """``(cohort, cohort_size, activated, activation_rate)``: members ever active, at any date."""
    active_ids = activity.select("id").distinct()
    activated = (members.join(active_ids, "id", "left_semi")
                 .groupBy("cohort").agg(F.count(F.lit(1)).alias("activated")))
    return (cohort_sizes(members).join(activated, "cohort", "left").fillna(0, ["activated"])
            .select("cohort", "cohort_size", F.col("activated").cast("long").alias("activated"),
                    (F.col("activated") / F.col("cohort_size")).alias("activation_rate")))


def activated_registrations(tags: DataFrame, activity: DataFrame, start: str, end: str,
                            tag_id: int = REGISTRATION_TAG) -> DataFrame:
    """Registrations whose tag text lies in ``[start, end]`` and how many of those users were ever active.

    This is the draft three-month measure: the range applies to the tag text
    (compared as text, 10 characters), ``registrations`` counts distinct
    ``(id, value)`` pairs and ``activated`` distinct ids with any activity.
    """
    pairs = (tags.where((F.col("tag_id") == tag_id) & (F.length("value") == 10)
                        & (F.col("value") >= F.lit(start)) & (F.col("value") <= F.lit(end)))
             .select("id", "value").distinct())
    active_ids = activity.select("id").distinct()
    flagged = pairs.join(active_ids.withColumn("_active", F.lit(True)), "id", "left")
    return flagged.agg(
        F.count(F.lit(1)).alias("registrations"),
        F.count_distinct(F.when(F.col("_active"), F.col("id"))).alias("activated"))


def monthly_kpis(days: DataFrame, members: DataFrame) -> DataFrame:
    """One row per active month: MAU, new users, last month's new users and how many came back.

    The user-months of the log are read once: each is flagged when the user
    registered the month before, so one aggregation gives both MAU and the
    returners. Last month's registrations come from a range window over the
    month index, which leaves 0 for a month without registrations.
    """
    months = days.select("id", month_start("app_date").alias("month")).distinct()
    came_back = members.select("id", F.add_months("cohort", 1).alias("month"), F.lit(1).alias("_new_last_month"))
    active = (months.join(came_back, ["id", "month"], "left")
              .groupBy("month").agg(F.count(F.lit(1)).alias("mau"), F.count("_new_last_month").alias("returned")))
    new = cohort_sizes(members).select(F.col("cohort").alias("month"), F.col("cohort_size").alias("new_users"))
    both = (active.unionByName(new, allowMissingColumns=True)
            .groupBy("month").agg(F.max("mau").alias("mau"), F.max("returned").alias("returned"),
                                  F.max("new_users").alias("new_users")))
    # One row per calendar month here, so an unpartitioned window stays small.
    previous_month = Window.orderBy("_m").rangeBetween(-1, -1)
    return (both.withColumn("_m", F.year("month") * 12 + F.month("month"))
            .withColumn("prev_new_users", F.coalesce(F.max("new_users").over(previous_month), F.lit(0)))
            .where(F.col("mau").isNotNull())
            .select("month", F.col("mau").cast("long").alias("mau"),
                    F.coalesce("new_users", F.lit(0)).cast("long").alias("new_users"),
                    F.col("prev_new_users").cast("long").alias("prev_new_users"),
                    F.col("returned").cast("long").alias("returned"),
                    F.when(F.col("prev_new_users") > 0,
                           F.col("returned") / F.col("prev_new_users")).alias("return_rate")))


def not_returned(members: DataFrame, days: DataFrame, as_of, horizon: int = max(HORIZONS)) -> DataFrame:
    """``(cohort, id, window_end, last_active)``: members of open cohorts not back by ``as_of``.

    A cohort is open while its window of ``horizon`` months contains ``as_of``.
    ``days`` are reduced to each user's last active day first; a member is back if
    that lies in the window. ``last_active`` is null for users never active.
    """
    day = F.lit(as_of).cast("date")
    start, end = _window(F.lit(horizon))
    last = days.where(F.col("app_date") <= day).groupBy("id").agg(F.max("app_date").alias("last_active"))
    return (members.where(day.between(start, end)).join(last, "id", "left")
            .where(F.col("last_active").isNull() | (F.col("last_active") < start))
            .select("cohort", "id", end.alias("window_end"), "last_active"))
