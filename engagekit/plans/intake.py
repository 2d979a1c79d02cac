"""Intake and maintenance jobs: the event log, registration tags, late data and backfills."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from engagekit import schemas
from engagekit.functions.dates import day_spine, month_start, utc_date
from engagekit.operators import activity as act
from engagekit.operators import cohorts as coh
from engagekit.session import new_run_dir
from engagekit.sources.sinks import append_rows, replace_partitions, save_table
from engagekit.sources.tables import table_path

EVENT_KEY = ["id", "app_date", "event_code", "event_ts"]


def read_raw_activity(spark: SparkSession, path: str) -> DataFrame:
    """Raw activity files read with the declared schema.

    Parquet files whose column types differ from the schema fail the scan
    (for example a string ``id``), instead of being coerced.
    """
    return spark.read.schema(schemas.ACTIVITY).parquet(path)


def split_valid_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, invalid)`` activity rows.

    Valid rows have ``id``, ``app_date`` and ``event_ts`` and an ``app_date``
    equal to the UTC date of ``event_ts``.
    """
    ok = (F.col("id").isNotNull() & F.col("app_date").isNotNull() & F.col("event_ts").isNotNull()
          & (F.col("app_date") == utc_date("event_ts")))
    flagged = raw.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    return (flagged.where("_ok").drop("_ok"), flagged.where(~F.col("_ok")).drop("_ok"))


def collapse_redeliveries(valid: DataFrame) -> DataFrame:
    """One row per distinct ``(id, app_date, event_code, event_ts)``, earliest ``load_ts`` kept.

    The shuffle is keyed by the whole event, so a heavy account or day
    spreads over all tasks.
    """
    return valid.groupBy(*EVENT_KEY).agg(F.min("load_ts").alias("load_ts"))


def activity_intake(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Load raw activity, quarantine invalid rows, drop double deliveries, write the log by day.

    Valid rows are written partitioned by ``app_date`` with dynamic overwrite,
    so reloading a day replaces that day. Invalid rows go to the quarantine
    (``quarantined_events``) in the same way, by ``app_date`` or, where that is
    missing, by the day of the event or of the load; a day that is loaded again
    without invalid rows leaves it. Returns the written event log.
    """
    store = store or new_run_dir(spark, "activity_intake")
    raw = read_raw_activity(spark, table_path(data_dir, "activity"))
    valid, invalid = split_valid_events(raw)
    day = F.coalesce("app_date", utc_date("event_ts"), utc_date("load_ts"))
    load = F.lit(uuid.uuid4().hex)
    replace_partitions(invalid.withColumn("load", load).withColumn("day", day), f"{store}/quarantine", ["day"])
    replace_partitions(raw.select(day.alias("day")).distinct().select(load.alias("load"), "day"), f"{store}/loads", ["day"])
    log = replace_partitions(collapse_redeliveries(valid), f"{store}/event_log", ["app_date"])
    return log.select(*EVENT_KEY, "load_ts")


def quarantined_events(spark: SparkSession, store: str) -> DataFrame:
    """The invalid activity rows of the last load of each day, with the ``day`` they are kept under."""
    of_load = [T.StructField("load", T.StringType()), T.StructField("day", T.DateType())]
    rows = spark.read.schema(T.StructType([*schemas.ACTIVITY.fields, *of_load])).parquet(f"{store}/quarantine")
    last = spark.read.schema(T.StructType(of_load)).parquet(f"{store}/loads")
    current = rows["day"].eqNullSafe(last["day"]) & (rows["load"] == last["load"])
    return rows.join(last, current, "left_semi").drop("load")


def registration_tag_validation(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Check every registration tag; write invalid ones to a quarantine table; return every row with its check."""
    store = store or new_run_dir(spark, "registration_tags")
    tags = spark.read.schema(schemas.USER_TAGS).parquet(table_path(data_dir, "user_tags"))
    checked = save_table(coh.registration_dates(tags), f"{store}/registration_dates")
    save_table(checked.where(~F.col("valid")), f"{store}/quarantine")
    return checked


def utc_micros(text: str) -> int:
    """Microseconds since the epoch of a ``yyyy-MM-dd HH:mm:ss`` text read as UTC."""
    moment = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    return int(moment.timestamp()) * 1_000_000


def late_activity_reconcile(spark: SparkSession, data_dir: str, high_water: str = "2022-05-01 00:00:00",
                            until: str = "2022-06-30", store: str | None = None) -> DataFrame:
    """Recompute DAU and month-to-date users of the months touched by late loads.

    Touched months are the months of ``app_date`` of rows loaded after the
    ``high_water`` mark (UTC). Their days up to ``until`` are recomputed over
    the whole log and overwrite those months of the stored series; other
    months are neither computed nor written. Returns the rewritten days.
    """
    store = store or new_run_dir(spark, "daily_series")
    activity = read_raw_activity(spark, table_path(data_dir, "activity"))
    touched = (activity.where(F.unix_micros("load_ts") > F.lit(utc_micros(high_water)))
               .select(month_start("app_date").alias("month")).distinct())
    days = (activity.where(F.col("app_date") <= F.lit(until).cast("date"))
            .withColumn("month", month_start("app_date"))
            .join(touched, "month", "left_semi")
            .select("id", "app_date").distinct())
    dau = act.daily_active_users(days)
    new = act.new_in_month_by_day(days)
    bounds = touched.select("month", F.least(F.last_day("month"), F.lit(until).cast("date")).alias("hi"))
    spine = day_spine(bounds, "month", "hi")
    series = spine.join(dau, "ds", "left").join(new, "ds", "left").fillna(0, ["dau", "new_users"])
    series = act.running_month_total(series, "new_users", "mtd")
    out = series.select("ds", F.col("dau").cast("long").alias("dau"), "mtd", month_start("ds").alias("month"))
    stored = replace_partitions(out, f"{store}/series", ["month"], cluster=True)
    return stored.join(touched, "month", "left_semi").select("ds", "dau", "mtd")


def backfill_series(stored: DataFrame, days: DataFrame, as_of) -> DataFrame:
    """Rows for the days up to ``as_of`` that ``stored`` lacks: ``(ds, mtd)``.

    The series runs from the first of the month of the first stored day, over
    any number of months. ``mtd`` of a filled day is the distinct users from
    the 1st of its month to that day. Stored days are never recomputed, so
    appending the result is safe to repeat: a second run finds nothing missing.
    """
    bounds = stored.agg(month_start(F.min("ds")).alias("lo")).withColumn("hi", F.lit(as_of).cast("date"))
    missing = day_spine(bounds, "lo", "hi").join(stored.select("ds"), "ds", "left_anti")
    months = missing.select(month_start("ds").alias("month"), F.last_day("ds").alias("end")).distinct()
    new = act.new_in_month_by_day(
        days.join(months.select("month"), month_start("app_date") == F.col("month"), "left_semi"))
    series = day_spine(months, "month", "end").join(new, "ds", "left").fillna(0, ["new_users"])
    return (act.running_month_total(series, "new_users", "mtd")
            .join(missing, "ds", "left_semi").select("ds", "mtd"))


def series_backfill(spark: SparkSession, stored_path: str, data_dir: str, as_of: str) -> DataFrame:
    """Append the days missing up to ``as_of`` to the month-to-date series stored at ``stored_path``."""
    stored = spark.read.parquet(stored_path)
    days = act.user_days(spark.read.schema(schemas.ACTIVITY).parquet(table_path(data_dir, "activity")))
    return append_rows(backfill_series(stored, days, as_of).select(*stored.columns), stored_path)


# DuckDB statements of the same results over the tables as views.

ACTIVITY_INTAKE_SQL = """
SELECT id, app_date, event_code, event_ts, min(load_ts) AS load_ts FROM activity
WHERE id IS NOT NULL AND app_date IS NOT NULL AND event_ts IS NOT NULL
  AND app_date = timezone('UTC', event_ts)::DATE
GROUP BY id, app_date, event_code, event_ts"""

REGISTRATION_TAG_VALIDATION_SQL = """
WITH v AS (SELECT DISTINCT id, value FROM user_tags WHERE tag_id = 15),
c AS (SELECT id, value,
             coalesce(length(value) = 10 AND regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      AND try_strptime(value, '%Y-%m-%d') IS NOT NULL, FALSE) AS valid FROM v)
SELECT id, value, valid, CASE WHEN valid THEN try_strptime(value, '%Y-%m-%d')::DATE END AS reg_date FROM c"""

LATE_ACTIVITY_RECONCILE_SQL = """
WITH touched AS (SELECT DISTINCT date_trunc('month', app_date)::DATE AS month FROM activity
                 WHERE load_ts > TIMESTAMPTZ '2022-05-01 00:00:00+00'),
days AS (SELECT unnest(generate_series(month, least(last_day(month), DATE '2022-06-30'), INTERVAL 1 DAY))::DATE AS ds
         FROM touched),
ud AS (SELECT DISTINCT id, app_date FROM activity)
SELECT d.ds, count(DISTINCT u.id) FILTER (WHERE u.app_date = d.ds)::BIGINT AS dau,
       count(DISTINCT u.id)::BIGINT AS mtd
FROM days d LEFT JOIN ud u ON u.app_date BETWEEN date_trunc('month', d.ds)::DATE AND d.ds
GROUP BY d.ds"""
