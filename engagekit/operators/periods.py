"""Exact distinct users of any range of dates, from a table that does not grow with the users.

A user counts in a period by their first active day in it: the one whose previous
active day, if any, lies before the period. So it is enough to know, for each pair
of days, how many users were active on the later one and before that last on the
earlier one. Any period is a sum over these gaps, and the users of two periods
together are those of the longer period that spans both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagekit.operators.activity import SEGMENT_KEYS

PERIOD = ["first_day", "last_day"]


def activity_gaps(days: DataFrame, profiles: DataFrame) -> DataFrame:
    """``(is_total, segment, ds, previous, users)``: users active on ``ds`` and last before that on ``previous``, null for none."""
    previous = F.lag("app_date").over(Window.partitionBy("id").orderBy("app_date"))
    branches = profiles.where(F.col("sub_branch").isNotNull()).select("id", "sub_branch")
    counts = (days.withColumn("previous", previous).join(branches, "id", "left")
              .groupBy("sub_branch", F.col("app_date").alias("ds"), "previous").agg(F.count(F.lit(1)).alias("users")))
    total = F.struct(F.lit(True).alias("is_total"), F.lit("").alias("segment"))
    branch = F.struct(F.lit(False).alias("is_total"), F.col("sub_branch").alias("segment"))
    both = F.when(F.col("sub_branch").isNull(), F.array(total)).otherwise(F.array(total, branch))
    return counts.select(F.inline(both), "ds", "previous", "users").groupBy(*SEGMENT_KEYS, "ds", "previous").agg(F.sum("users").alias("users"))


def trailing_periods(spark: SparkSession, first, last, lengths: Sequence[int] = (7, 30, 90)) -> DataFrame:
    """``(first_day, last_day)``: the periods of each length that end on each day from ``first`` to ``last``."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("last_day"))
    return days.select(F.explode(F.array(*[F.date_sub("last_day", n - 1) for n in lengths])).alias("first_day"), "last_day")


def distinct_users(gaps: DataFrame, periods: DataFrame) -> DataFrame:
    """``(is_total, segment, first_day, last_day, users)`` of the periods in which anyone was active."""
    reach = periods.groupBy("first_day").agg(F.max("last_day").alias("_reach"))
    longest = periods.agg(F.max(F.datediff("last_day", "first_day"))).scalar()
    # The first days for which an active day is the user's first: after the previous one, within the longest period.
    earliest = F.date_sub("ds", longest)
    after = F.greatest(F.date_add("previous", 1), earliest)
    firsts = (gaps.select(*SEGMENT_KEYS, "ds", "users", F.explode(F.sequence(after, F.col("ds"))).alias("first_day"))
              .groupBy(*SEGMENT_KEYS, "first_day", "ds").agg(F.sum("users").alias("users")))
    within = firsts.join(reach, "first_day").where("ds <= _reach").drop("_reach")
    return within.join(periods, "first_day").where("ds <= last_day").groupBy(*SEGMENT_KEYS, *PERIOD).agg(F.sum("users").alias("users"))


def period_users(gaps: DataFrame, segments: DataFrame, periods: DataFrame) -> DataFrame:
    """``(is_total, segment, first_day, last_day, users, stayed)`` for every segment and period.

    ``stayed`` are the users also active in the equally long period just before:
    those of both periods, less those of the two together.
    """
    periods = periods.distinct()
    before = F.date_sub("first_day", F.datediff("last_day", "first_day") + 1)
    spans = periods.withColumn("_before", before)
    wanted = [spans.select(*PERIOD), spans.select(F.col("_before").alias("first_day"), F.date_sub("first_day", 1).alias("last_day")),
              spans.select(F.col("_before").alias("first_day"), "last_day")]
    counts = distinct_users(gaps, wanted[0].unionByName(wanted[1]).unionByName(wanted[2]).distinct())
    # Each count is handed to the periods that it is a part of, so that they are read once.
    roles = (spans.select(*PERIOD, F.inline(F.array(
        F.struct(F.col("first_day").alias("_first"), F.col("last_day").alias("_last"), F.lit(1).alias("_users"), F.lit(1).alias("_stayed")),
        F.struct(F.col("_before").alias("_first"), F.date_sub("first_day", 1).alias("_last"), F.lit(0).alias("_users"), F.lit(1).alias("_stayed")),
        F.struct(F.col("_before").alias("_first"), F.col("last_day").alias("_last"), F.lit(0).alias("_users"), F.lit(-1).alias("_stayed"))))))
    parts = counts.select(*SEGMENT_KEYS, F.col("first_day").alias("_first"), F.col("last_day").alias("_last"), "users").join(roles, ["_first", "_last"])
    totals = parts.groupBy(*SEGMENT_KEYS, *PERIOD).agg(F.sum(F.col("users") * F.col("_users")).alias("users"), F.sum(F.col("users") * F.col("_stayed")).alias("stayed"))
    return segments.crossJoin(periods).join(totals, [*SEGMENT_KEYS, *PERIOD], "left").fillna(0, ["users", "stayed"])
