"""How far the rows a model scores have moved from those it was trained on, feature by feature.

Each feature is cut at the tenths of its training values, and the population
stability index compares the two sides' shares of the resulting groups. Cut points
are exact. Equal values are counted together first, so a value that most users
share is one row, and the values of a feature are ranked in parts of similar size,
so no task sorts all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Groups that the training values are cut into.
GROUPS = 10
#: Smallest share that a group counts with, so that an empty one keeps the index finite.
LEAST_SHARE = 0.0001
#: Parts in which the values of one feature are ranked.
PARTS = 128


def value_counts(training: DataFrame, scored: DataFrame, features: Sequence[str]) -> DataFrame:
    """``(feature, value, trained, scored)``: rows of either side with each value. A missing value counts as 0."""
    def long(table: DataFrame, trained: int) -> DataFrame:
        numbers = table.select(*[F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(0.0)).alias(c) for c in features])
        return numbers.unpivot([], [F.col(f"`{c}`") for c in features], "feature", "value").withColumn("trained", F.lit(trained))

    return (long(training, 1).unionByName(long(scored, 0)).groupBy("feature", "value")
            .agg(F.sum("trained").alias("trained"), F.sum(1 - F.col("trained")).alias("scored")))


def cut_points(counts: DataFrame) -> DataFrame:
    """``(feature, cuts)``: the smallest training values that 1/10, 2/10 ... 9/10 of the training rows do not exceed, each once."""
    known = counts.where("trained > 0").select("feature", "value", "trained")
    steps = [k / PARTS for k in range(1, PARTS)]
    edges = known.groupBy("feature").agg(F.percentile_approx("value", steps).alias("edges"), F.sum("trained").alias("rows"))
    placed = known.join(edges, "feature").select("feature", "value", "trained", "rows",
                                                 F.size(F.filter("edges", lambda e: e < F.col("value"))).alias("part"))
    before = (placed.groupBy("feature", "part").agg(F.sum("trained").alias("n"))
              .select("feature", "part", (F.sum("n").over(Window.partitionBy("feature").orderBy("part")) - F.col("n")).alias("before")))
    up_to = F.col("before") + F.sum("trained").over(Window.partitionBy("feature", "part").orderBy("value"))
    tenths = lambda n: F.least(F.floor(F.lit(GROUPS) * n / F.col("rows")), F.lit(GROUPS - 1))
    ranked = placed.join(before, ["feature", "part"]).withColumn("up_to", up_to)
    return (ranked.where(tenths(F.col("up_to")) > tenths(F.col("up_to") - F.col("trained")))
            .groupBy("feature").agg(F.array_sort(F.collect_list("value")).alias("cuts")))


def feature_drift(counts: DataFrame) -> DataFrame:
    """``(feature, training_mean, scored_mean, psi)`` from ``value_counts``.

    ``psi`` is 0 where both sides are alike. Where one side has no rows, its mean and
    ``psi`` are null. ``counts`` is read several times, so pass a stored table.
    """
    sides = ("trained", "scored")
    group = F.size(F.filter(F.coalesce("cuts", F.array().cast("array<double>")), lambda c: c < F.col("value")))
    grouped = (counts.join(cut_points(counts), "feature", "left").groupBy("feature", group.alias("part"))
               .agg(*[F.sum(s).alias(s) for s in sides], *[F.sum(F.col("value") * F.col(s)).alias(f"{s}_sum") for s in sides]))
    totals = grouped.groupBy("feature").agg(
        *[F.sum(s).alias(f"{s}_rows") for s in sides], *[F.sum(f"{s}_sum").alias(f"{s}_sum") for s in sides])
    p, q = [F.when(F.col(f"{s}_rows") > 0, F.greatest(F.try_divide(s, f"{s}_rows"), F.lit(LEAST_SHARE))) for s in sides]
    index = (grouped.select("feature", *sides).join(totals, "feature").groupBy("feature")
             .agg(F.sum((q - p) * F.log(q / p)).alias("psi")))
    return totals.join(index, "feature").select(
        "feature", F.try_divide("trained_sum", "trained_rows").alias("training_mean"),
        F.try_divide("scored_sum", "scored_rows").alias("scored_mean"), "psi")
