"""Pace lines and rounding rules against known golden lines."""

from __future__ import annotations

from pyspark.sql import functions as F


def _line(spark, expr_fn, n):
    return [r.v for r in spark.range(1, n + 1).select(expr_fn(F.col("id")).alias("v"), "id").orderBy("id").collect()]


def test_anchored_cohort_steps_by_horizon(spark):
    from engagekit.functions.dates import anchored_cohort
    from helpers import d
    cases = [("2021-01-10", 1, "2020-12-01"), ("2021-02-03", 1, "2021-01-01"), ("2021-02-03", 2, "2020-12-01"),
             ("2021-03-31", 2, "2021-02-01"), ("2021-04-01", 3, "2021-03-01"), ("2021-04-01", 2, "2021-02-01")]
    df = spark.createDataFrame([(d(a), h) for a, h, _ in cases], "as_of date, h int")
    got = [r.c for r in df.select(anchored_cohort(F.lit("2021-01-01").cast("date"), F.col("as_of"), F.col("h"))
                                  .alias("c")).collect()]
    assert got == [d(c) for _, _, c in cases]


def test_csv_series_round_trip(spark, tmp_path):
    from engagekit.sources.sinks import export_csv, read_csv
    from helpers import d
    series = spark.createDataFrame([(d("2021-01-01"), 3), (d("2021-01-02"), 5)], "ds date, mtd long")
    export_csv(series, str(tmp_path / "s"))
    back = read_csv(spark, str(tmp_path / "s"), series.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, series.collect()))
