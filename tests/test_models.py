"""Stand-in profiles and out-of-fold propensity scores."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from engagekit.operators import propensity, synthetic


def test_profiles_are_uniform_and_repeatable(spark):
    ids = spark.range(20000)
    a = synthetic.synthetic_profiles(ids, seed=4)
    b = synthetic.synthetic_profiles(ids.repartition(5), seed=4)
    assert a.exceptAll(b).count() == 0
    n = 20000
    for name, values in synthetic.PROFILE_VALUES.items():
        counts = {r[name]: r["count"] for r in a.groupBy(name).count().collect()}
        assert set(counts) == set(values)
        p = 1 / len(values)
        sd = math.sqrt(n * p * (1 - p))
        assert all(abs(c - n * p) <= 5 * sd for c in counts.values())


def test_out_of_fold_scores_learn_a_signal(spark):
    # Made-up training rows: the label depends on x1, x2 is noise.
    rows = spark.range(600).select(
        "id",
        (F.pmod(F.xxhash64("id"), F.lit(100)) / 100.0).alias("x1"),
        (F.pmod(F.xxhash64(F.col("id") + 7), F.lit(100)) / 100.0).alias("x2"))
    table = rows.withColumn("label", (F.col("x1") + 0.3 * F.col("x2") > 0.6).cast("int"))
    scores = propensity.out_of_fold_scores(table, seed=3, folds=3)
    assert scores.count() == 600
    assert propensity.roc_auc(scores) >= 0.65
    assert propensity.roc_auc(propensity.out_of_fold_scores(table, seed=3, folds=3, model="logistic")) >= 0.65
    again = propensity.out_of_fold_scores(table, seed=3, folds=3)
    diff = scores.join(again.withColumnRenamed("score", "s2"), ["id", "label"]) \
        .where(F.abs(F.col("score") - F.col("s2")) > 1e-9).count()
    assert diff == 0
