"""Approximate distinct counts from mergeable sketches.

HLL sketches of user ids (``hll_sketch_agg``) are the compact, additive summary
of a log: a month is the union of its days, and a total that of its branches
(``hll_union_agg``), so longer periods never rescan events and a late day only
replaces its own sketch. With ``lg_k = 16`` the relative standard error is about
0.4%, and small sets are counted almost exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.functions.dates import month_start

LG_K = 16


def day_sketches(activity: DataFrame, by: Sequence[str] = (), lg_k: int = LG_K) -> DataFrame:
    """``(by..., ds, sketch)``: an HLL sketch of the ids active each day."""
    return (activity.groupBy(*by, F.col("app_date").alias("ds"))
            .agg(F.hll_sketch_agg("id", lg_k).alias("sketch")))


def estimate(sketches: DataFrame, keys: Sequence, lg_k: int = LG_K, name: str = "estimate") -> DataFrame:
    """Union the sketches of each ``keys`` group and estimate its distinct count."""
    return (sketches.groupBy(*keys)
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).cast("double").alias(name)))


def approx_daily_active_users(activity: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """``(ds, dau_estimate)``."""
    return day_sketches(activity, lg_k=lg_k).select(
        "ds", F.hll_sketch_estimate("sketch").cast("double").alias("dau_estimate"))


def approx_monthly_active_users(activity: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """``(month, mau_estimate)``: unions of the month's day sketches."""
    return estimate(day_sketches(activity, lg_k=lg_k), [month_start("ds").alias("month")],
                    name="mau_estimate")


def approx_segment_active_users(activity: DataFrame, profiles: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """``(branch, month, mau_estimate)`` for the total (branch null) and every branch.

    Activity is first reduced to distinct user-months, so the profile join sees
    one row per user and month whatever a user's event count. The total is the
    union of the branches' sketches, that of users without a branch included.
    """
    branches = profiles.select("id", F.col("sub_branch").alias("branch"))
    months = activity.select("id", month_start("app_date").alias("month")).distinct()
    sketches = (months.join(branches, "id", "left").groupBy("branch", "month")
                .agg(F.hll_sketch_agg("id", lg_k).alias("sketch")))
    total = F.struct(F.lit(None).cast("string").alias("branch"))
    both = F.when(F.col("branch").isNull(), F.array(total)).otherwise(F.array(total, F.struct("branch")))
    shown = sketches.select("month", "sketch", F.explode(both).alias("_s")).select("_s.branch", "month", "sketch")
    return estimate(shown, ["branch", "month"], name="mau_estimate")


def approx_cohort_retention(members: DataFrame, activity: DataFrame, horizons: Sequence[int] = (1, 2, 3),
                            lg_k: int = LG_K) -> DataFrame:
    """``(horizon, cohort, size_estimate, retained_estimate, rate_estimate)`` from sketches.

    Each cohort has one sketch of its members and one of those active in each
    month of its window. Activity meets the members as one row per user and month:
    sketches of a small cohort and of all active users, intersected, would be off
    by more than the cohort. Horizons are unions of months, so a further month
    only adds its own sketches.
    """
    sizes = members.groupBy("cohort").agg(F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_k)).cast("double").alias("size_estimate"))
    months = activity.select("id", month_start("app_date").alias("month")).distinct()
    after = F.months_between("month", "cohort").cast("int")
    returned = (members.join(months, "id").withColumn("after", after).where(F.col("after").between(1, max(horizons)))
                .groupBy("cohort", "after").agg(F.hll_sketch_agg("id", lg_k).alias("sketch"))
                .withColumn("horizon", F.explode(F.array(*map(F.lit, sorted(horizons))))).where("after <= horizon"))
    grid = sizes.withColumn("horizon", F.explode(F.array(*map(F.lit, sorted(horizons)))))
    return (grid.join(estimate(returned, ["horizon", "cohort"], name="retained_estimate"), ["horizon", "cohort"], "left").fillna(0.0, ["retained_estimate"])
            .select(F.col("horizon").cast("int").alias("horizon"), "cohort", "size_estimate", "retained_estimate",
                    (F.col("retained_estimate") / F.col("size_estimate")).alias("rate_estimate")))
