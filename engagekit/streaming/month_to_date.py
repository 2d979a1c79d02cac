"""Month-to-date active users kept as state, so that no stored activity is read again.

The state of a user and month says when each day of activity first arrived. From it
follow the user's first day of the month as known now, and as known before the
micro-batch: one user more on the new day and one fewer on the old one. Repeats change
nothing, so the stream needs no deduplication of its own, and a month's states go once
no row of it can arrive. All of it is a streaming aggregation of built-in functions,
combined before the shuffle, so a very busy account is a few rows.

What is stored is the number of such users per day. A micro-batch adds its changes to
the months it touches, at the cost of a row for each of their days however large the
log is.

Arrival is told by the start time of the micro-batch, which Spark keeps for a rerun. A
clock must not go back by more than the time between two micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagekit.functions.dates import day_spine, month_start
from engagekit.functions.rounding import pct_half_up
from engagekit.operators import activity as act
from engagekit.sources.sinks import read_parquet_or_none, replace_partitions
from engagekit.streaming.live import SERIES_START, read_activity_stream, run

#: How far the end of a row's month may lie behind that of the newest: 70 days late, a month, and parts of a day.
LATENESS = "104 days"
_COUNTS = "ds date, new_users long, batch long, month date, slot int"
_SERIES = "ds date, mtd long, target long, completion_pct double, month date"


def change_stream(rows: DataFrame) -> DataFrame:
    """The stream of changes ``(ds, users)`` to the users first active in their month on a day, from activity ``rows``."""
    now, numbers = F.current_timestamp(), range(1, 32)
    arrived = {k: F.col(f"day_{k}") for k in numbers}
    states = (rows.where("id IS NOT NULL AND app_date IS NOT NULL")
              .select("id", F.dayofmonth("app_date").alias("day"), now.alias("arrived"),
                      F.add_months(month_start("app_date"), 1).cast("timestamp").alias("month_over"))
              .withWatermark("month_over", LATENESS).groupBy("id", "month_over")
              .agg(*[F.min(F.when(F.col("day") == k, F.col("arrived"))).alias(f"day_{k}") for k in numbers]))
    first = F.coalesce(*[F.when(arrived[k].isNotNull(), k) for k in numbers])
    first_before = F.coalesce(*[F.when(arrived[k] < now, k) for k in numbers])
    last = F.coalesce(*[F.when(arrived[k].isNotNull(), k) for k in reversed(numbers)])
    # The last day counts nobody; it says how far the log has come.
    changes = F.array(*[F.struct(day.alias("day"), F.lit(users).alias("users")) for day, users in ((first, 1), (first_before, -1), (last, 0))])
    month = F.add_months(F.col("month_over").cast("date"), -1)
    return (states.select(month.alias("month"), F.inline(changes)).where("day IS NOT NULL")
            .select(F.date_add("month", F.col("day") - 1).alias("ds"), "users"))


def _counts(spark: SparkSession, store: str, before: int | None = None) -> DataFrame:
    """New users per day as the last micro-batch left them, or as the last one before batch ``before`` did."""
    rows = read_parquet_or_none(spark, f"{store}/counts", _COUNTS)
    rows = spark.createDataFrame([], _COUNTS) if rows is None else rows
    if before is not None:
        rows = rows.where(F.col("batch") < before)
    return rows.withColumn("_last", F.max("batch").over(Window.partitionBy("month"))).where("batch = _last").drop("_last")


def add_changes(store: str, batch: DataFrame, batch_id: int, series_start: str = SERIES_START) -> None:
    """``foreachBatch`` body: add a micro-batch's changes to the counts, then renew the series of the months they bear on.

    Each month has two slots, for its newest counts and those before. A batch that is
    run again starts from the counts before it, so nothing is added twice.
    """
    spark = batch.sparkSession
    # One row for each day that the batch touches.
    daily = batch.groupBy("ds").agg(F.sum("users").alias("users")).collect()
    if not daily:
        return
    changes = spark.createDataFrame(daily, "ds date, new_users long").withColumn("month", month_start("ds"))
    touched = sorted({r.ds.replace(day=1) for r in daily})
    before = _counts(spark, store, batch_id)
    stood = before.agg(F.max("ds")).first()[0]
    known = before.where(F.col("month").isin(touched)).select("ds", "new_users", "month", (1 - F.col("slot")).alias("slot"))
    slot = F.coalesce(F.max("slot").over(Window.partitionBy("month")), F.lit(0))
    added = (known.unionByName(changes, allowMissingColumns=True).withColumn("slot", slot).groupBy("month", "slot", "ds")
             .agg(F.sum("new_users").alias("new_users")).withColumn("batch", F.lit(batch_id).cast("long")))
    replace_partitions(added.select("ds", "new_users", "batch", "month", "slot"), f"{store}/counts", ["month", "slot"], cluster=True)

    series = month_to_date_series(_counts(spark, store), series_start)
    if stood is not None:
        # A month's users are the next one's target; days without activity follow the last day seen before.
        bears_on = F.col("month").isin(touched) | F.add_months("month", -1).isin(touched) | (F.col("month") >= F.lit(stood.replace(day=1)))
        series = series.where(bears_on)
    replace_partitions(series, f"{store}/series", ["month"], cluster=True)


def month_to_date_series(counts: DataFrame, series_start: str = SERIES_START) -> DataFrame:
    """``(ds, mtd, target, completion_pct, month)`` from ``series_start`` to the last day of ``counts`` (``ds``, ``new_users``)."""
    spine = day_spine(counts.agg(F.lit(series_start).cast("date").alias("lo"), F.max("ds").alias("hi")), "lo", "hi")
    months = counts.groupBy(month_start("ds").alias("month")).agg(F.sum("new_users").alias("mau"))
    days = (spine.join(counts.select("ds", "new_users"), "ds", "left").withColumn("month", month_start("ds"))
            .join(act.previous_month_totals(months), "month", "left").fillna(0, ["new_users", "target"]))
    return act.running_month_total(days, "new_users", "mtd").select(
        "ds", "mtd", "target", pct_half_up(F.col("mtd"), F.col("target")).alias("completion_pct"), "month")


def start_month_to_date(spark: SparkSession, source: str, store: str, series_start: str = SERIES_START,
                        max_files_per_trigger: int = 1, available_now: bool = True):
    """Keep the month-to-date series under ``store`` current from the activity files of ``source``."""
    stream = change_stream(read_activity_stream(spark, source, max_files_per_trigger))
    return run(stream, lambda batch, batch_id: add_changes(store, batch, batch_id, series_start),
               f"{store}/_checkpoints/month_to_date", available_now, mode="update")


def current_progress(spark: SparkSession, store: str) -> DataFrame:
    """``(ds, mtd, target, completion_pct)`` for every day up to the last one with activity."""
    series = read_parquet_or_none(spark, f"{store}/series", _SERIES)
    series = spark.createDataFrame([], _SERIES) if series is None else series
    return series.select("ds", "mtd", "target", "completion_pct")
