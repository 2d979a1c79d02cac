"""Users who open the app again after a long time away, reported as activity streams in.

What is kept of a user is the days on which they were active lately: as far back as
late rows may reach, and the last day before that. It stays small however long or
often someone uses the app. A late row can add a return, change how long the user
was away, or withdraw a return; each of these is a report of its own, and the
last report on a day is the one that holds.

The users' days are a table with a row for each user, which a micro-batch joins with
the days it brings and writes anew beside the last one. Reports are stored by
micro-batch. A batch that is run again after a failure starts from the table before
it and replaces its own reports, so nothing is reported twice.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from engagekit.sources.sinks import read_parquet_or_none, replace_partitions
from engagekit.streaming.live import read_activity_stream, run

# Executors get this module's code with the task, so they need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

AWAY_DAYS = 30
#: Days that a row may come late, and two for the parts of a day at either end.
REACH_DAYS = 72
NEW, CHANGED, WITHDRAWN = "new", "changed", "withdrawn"
REPORTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("app_date", T.DateType()),
    T.StructField("last_active", T.DateType()),
    T.StructField("days_away", T.IntegerType()),
    T.StructField("change", T.StringType()),
])
_SEEN = "struct<days: array<int>, reports: array<struct<day: int, last: int, change: string>>>"
_USERS = f"id long, seen {_SEEN}, batch long, slot int"
_DAY_ONE = dt.date(1970, 1, 1)


def returns(days: list[int], away: int = AWAY_DAYS) -> dict[int, int]:
    """Each of the sorted ``days`` that follows ``away`` or more days without activity, with the active day before."""
    return {day: before for before, day in zip(days, days[1:]) if day - before >= away}


def changes(known: list[int], arrived: Iterable[int], away: int = AWAY_DAYS) -> tuple[list[int], list[tuple[int, int, str]]]:
    """``(days to remember, reports)`` after the days ``arrived`` for a user with the days ``known``.

    A report is ``(day, active day before, change)``; a withdrawn one names the day it was reported with.
    Days from before the first one remembered count only while nothing can have been forgotten.
    """
    if known and known[0] < known[-1] - REACH_DAYS:
        arrived = [day for day in arrived if day > known[0]]
    days = sorted({*known, *arrived})
    before, after = returns(known, away), returns(days, away)
    reports = [(day, last, CHANGED if day in before else NEW) for day, last in after.items() if before.get(day) != last]
    reports += [(day, last, WITHDRAWN) for day, last in before.items() if day not in after]
    recent = [day for day in days if day >= days[-1] - REACH_DAYS]
    return days[-len(recent) - 1:], sorted(reports)


def _seen(away: int) -> Callable[..., Column]:
    """``changes`` as a column function of a user's known days and those that arrived; either may be null."""
    report = pa.struct([("day", pa.int32()), ("last", pa.int32()), ("change", pa.string())])
    seen = pa.struct([("days", pa.list_(pa.int32())), ("reports", pa.list_(report))])

    @F.arrow_udf(_SEEN)
    def update(known: pa.Array, arrived: pa.Array) -> pa.Array:
        users = zip(known.to_pylist(), arrived.to_pylist())
        return pa.array([changes(days or [], new, away) if new else (days, []) for days, new in users], seen)

    return update


def report_returns(store: str, batch: DataFrame, batch_id: int, away: int = AWAY_DAYS) -> None:
    """``foreachBatch`` body: bring the users' days up to date with the activity rows of ``batch`` and store what changed.

    The table of users has two slots, for the newest days and those before.
    """
    spark = batch.sparkSession
    users = read_parquet_or_none(spark, f"{store}/users", _USERS)
    users = spark.createDataFrame([], _USERS) if users is None else users
    before = users.where(F.col("batch") < batch_id).agg(F.max_by("slot", "batch")).first()[0]
    known = users.where(F.col("slot") == F.lit(before)).select("id", F.col("seen.days").alias("known"))
    # One row for each day of a user, so that a very busy account is no more work than others.
    arrived = (batch.where("id IS NOT NULL AND app_date IS NOT NULL")
               .select("id", F.datediff("app_date", F.lit(_DAY_ONE)).alias("day")).distinct()
               .groupBy("id").agg(F.collect_list("day").alias("arrived")))
    slot = 0 if before is None else 1 - before
    renewed = known.join(arrived, "id", "full").select(
        "id", _seen(away)("known", "arrived").alias("seen"), F.lit(batch_id).cast("long").alias("batch"), F.lit(slot).alias("slot"))
    stored = replace_partitions(renewed, f"{store}/users", ["slot"])
    day = lambda number: F.date_add(F.lit(_DAY_ONE), number)
    reports = (stored.where((F.col("slot") == slot) & (F.col("batch") == batch_id))
               .select("id", F.explode("seen.reports").alias("new"), "batch")
               .select("id", day("new.day").alias("app_date"), day("new.last").alias("last_active"),
                       (F.col("new.day") - F.col("new.last")).alias("days_away"), "new.change", "batch"))
    replace_partitions(reports, f"{store}/reports", ["batch"])


def start_returns(spark: SparkSession, source: str, store: str, away: int = AWAY_DAYS,
                  max_files_per_trigger: int = 1, available_now: bool = True):
    """Keep the reports under ``store`` current from the activity files of ``source``."""
    return run(read_activity_stream(spark, source, max_files_per_trigger),
               lambda batch, batch_id: report_returns(store, batch, batch_id, away), f"{store}/_checkpoints/returns", available_now)


def current_returns(spark: SparkSession, store: str) -> DataFrame:
    """``(id, app_date, last_active, days_away)``: the returns that hold after all reports so far."""
    reports = read_parquet_or_none(spark, f"{store}/reports", T.StructType([*REPORTS.fields, T.StructField("batch", T.LongType())]))
    if reports is None:
        reports = spark.createDataFrame([], REPORTS).withColumn("batch", F.lit(0).cast("long"))
    last = reports.groupBy("id", "app_date").agg(F.max_by(F.struct("last_active", "days_away", "change"), "batch").alias("last"))
    return last.where(F.col("last.change") != WITHDRAWN).select("id", "app_date", "last.last_active", "last.days_away")


USER_RETURNS_SQL = """
WITH days AS (SELECT DISTINCT id, app_date FROM activity),
pairs AS (SELECT id, app_date, lag(app_date) OVER (PARTITION BY id ORDER BY app_date) AS last_active FROM days)
SELECT id, app_date, last_active, (app_date - last_active)::INT AS days_away FROM pairs WHERE app_date - last_active >= 30"""
