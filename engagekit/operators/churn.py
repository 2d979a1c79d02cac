"""Who of this month's active users stays away next month?

The same features describe a user on several days, one month apart: the day the
scores are for, and earlier ones whose next month is already known. The earlier
ones teach the model. Features use nothing dated after their own day, so the model
meets the same kind of knowledge when it learns and when it scores.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.functions.dates import month_start

#: Days of history that the features look back on.
HISTORY_DAYS = 180
#: Ends, in days before the snapshot, of the spans in which active days are counted.
SPANS = (7, 14, 30, 60, 90, HISTORY_DAYS)


def snapshot_days(cutoff: date, months: int) -> list[date]:
    """``cutoff`` and the same day of the ``months`` months before; the last of a month stays the last."""
    day = pd.Timestamp(cutoff)
    step = pd.offsets.MonthEnd if day.is_month_end else lambda k: pd.DateOffset(months=k)
    return [(day - step(k)).date() if k else cutoff for k in range(months + 1)]


def _seen_from(rows: DataFrame, day: str, snapshots: Sequence[date]) -> DataFrame:
    """Each row once for every snapshot that looks back on it, with its ``age`` in days."""
    dates = F.array(*[F.lit(s) for s in snapshots])
    age = F.datediff("snapshot", day)
    return (rows.where(F.col(day).between(F.date_sub(F.lit(min(snapshots)), HISTORY_DAYS), F.lit(max(snapshots))))
            .withColumn("snapshot", F.explode(dates)).withColumn("age", age).where(F.col("age").between(0, HISTORY_DAYS - 1)))


def user_snapshots(days: DataFrame, profiles: DataFrame, balances: DataFrame, orders: DataFrame, snapshots: Sequence[date]) -> DataFrame:
    """``(id, snapshot, features...)``: the users active in each snapshot's month up to its day.

    ``days`` has one row per user and active day. Users without a profile, balance or
    order have 0 in those features.
    """
    seen = _seen_from(days, "app_date", snapshots)
    active = seen.groupBy("id", "snapshot").agg(
        F.count_if(F.col("app_date") >= month_start("snapshot")).alias("days_month"),
        *[F.count_if(F.col("age") < span).alias(f"days_{span}") for span in SPANS],
        F.min("age").alias("last_age"), F.max("age").alias("first_age"),
        F.count_distinct(F.floor(F.col("age") / 30)).alias("active_months"),
    ).where("days_month > 0")
    bought = (_seen_from(orders.dropDuplicates(["order_id"]), "create_date", snapshots).groupBy("id", "snapshot")
              .agg(F.count(F.lit(1)).alias("orders"), F.log1p(F.greatest(F.sum("total_amount").cast("double"), F.lit(0.0))).alias("order_amount")))
    # Copies of a balance row agree; the largest of the last day is one of them.
    held = (_seen_from(balances, "bal_date", snapshots).groupBy("id", "snapshot")
            .agg(F.max(F.struct("bal_date", F.coalesce("aum", F.lit(0)).alias("aum"))).alias("last"))
            .select("id", "snapshot", F.log1p(F.greatest(F.col("last.aum").cast("double"), F.lit(0.0))).alias("aum")))
    known = profiles.select("id", "account_opening_date", *[F.col(c).cast("double").alias(c) for c in ("user_level", "age_range", "gender")])
    table = (active.join(bought, ["id", "snapshot"], "left").join(held, ["id", "snapshot"], "left").join(known, "id", "left")
             .withColumn("tenure", F.greatest(F.datediff("snapshot", "account_opening_date"), F.lit(0)) / F.lit(30.0)).drop("account_opening_date"))
    return table.fillna(0, [c for c in table.columns if c not in ("id", "snapshot")])


def with_outcome(table: DataFrame, days: DataFrame) -> DataFrame:
    """The snapshots with ``label`` 1 for users without an active day in the next calendar month."""
    came = days.select("id", month_start("app_date").alias("_month")).distinct().withColumn("_came", F.lit(1))
    following = F.add_months(month_start("snapshot"), 1)
    return (table.withColumn("_month", following).join(came, ["id", "_month"], "left")
            .withColumn("label", F.when(F.col("_came").isNull(), 1).otherwise(0)).drop("_month", "_came"))
