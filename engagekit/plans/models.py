"""Modelling jobs: stand-in profiles, out-of-fold propensity scores, scores for all customers, their drift, and churn risk."""

from __future__ import annotations

from datetime import date

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.operators import activity as act
from engagekit.operators import churn, drift, propensity, synthetic
from engagekit.plans.features import scoring_table, training_table_build
from engagekit.session import new_run_dir
from engagekit.sources.sinks import replace_partitions, save_table
from engagekit.sources.tables import Tables

DEFAULT_SEED = 20220701


def synthetic_profiles(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Stand-in profiles for the target users, drawn uniformly and repeatably from ``seed``."""
    return synthetic.synthetic_profiles(Tables(spark, data_dir).target_users, seed)


def label_propensity_model(spark: SparkSession, data_dir: str, seed: int = 17, folds: int = 5,
                           model: str = "forest", store: str | None = None) -> DataFrame:
    """Score every training row with an out-of-fold probability of being positive.

    The training table is built and saved first (``training_table_build``);
    ``model`` is ``forest`` (random forest) or ``logistic``.
    """
    table = training_table_build(spark, data_dir, store=store)
    return propensity.out_of_fold_scores(table, seed=seed, folds=folds, model=model)


def propensity_scoring_run(spark: SparkSession, data_dir: str, cutoff: str = "2022-05-31", start: str = "2021-12-01",
                           seed: int = 17, folds: int = 5, store: str | None = None) -> DataFrame:
    """Score all customers with a balance at ``cutoff`` by the propensity model: ``(id, score)``.

    The model is fitted on the training table once for each fold of users, saved,
    and read back for scoring; a user who was trained on is scored by the model that
    left them out. Scores are stored by cutoff, and a rerun replaces those of its
    own.
    """
    store = store or new_run_dir(spark, "propensity")
    table = training_table_build(spark, data_dir, store=store)
    fitted = new_run_dir(spark, "propensity_models")
    propensity.save_models(propensity.fit_folds(table, seed, folds), fitted)
    scores = propensity.score_folds(propensity.load_models(fitted, folds), scoring_table(spark, data_dir, cutoff, start), seed)
    day = F.lit(cutoff).cast("date")
    stored = replace_partitions(scores.withColumn("cutoff", day), f"{store}/scores", ["cutoff"])
    return stored.where(F.col("cutoff") == day).select("id", "score")


def scoring_drift_report(spark: SparkSession, data_dir: str, cutoff: str = "2022-05-31", start: str = "2021-12-01",
                         store: str | None = None) -> DataFrame:
    """How far each feature of the customers scored at ``cutoff`` is from its training values: means and stability index.

    One row per feature of the propensity model. An index above about 0.25 is the
    usual sign that the model should be trained again.
    """
    store = store or new_run_dir(spark, "drift")
    table = training_table_build(spark, data_dir, store=store)
    counts = drift.value_counts(table, scoring_table(spark, data_dir, cutoff, start), propensity.feature_columns(table))
    return drift.feature_drift(save_table(counts, f"{store}/value_counts"))


def churn_risk_run(spark: SparkSession, data_dir: str, cutoff: str = "2022-05-31", months: int = 6, seed: int = 17,
                   model: str = "logistic", store: str | None = None) -> DataFrame:
    """Score the users active in the month of ``cutoff`` with the probability of staying away in the next: ``(id, score)``.

    The model learns from up to ``months`` earlier months whose next month was over at
    ``cutoff``. It is saved and read back for scoring. Scores are stored by cutoff, and
    a rerun replaces those of its own.
    """
    store, scratch = store or new_run_dir(spark, "churn"), new_run_dir(spark, "churn_models")
    t, today = Tables(spark, data_dir), date.fromisoformat(cutoff)
    now, *earlier = churn.snapshot_days(today, months)
    over = [day for day in earlier if (pd.Timestamp(day) + pd.offsets.MonthEnd(0) + pd.offsets.MonthEnd(1)).date() <= today]
    days = save_table(act.user_days(t.activity, cutoff), f"{scratch}/user_days")
    table = save_table(churn.user_snapshots(days, t.user_profiles, t.balances, t.trade_orders, [now, *over]), f"{scratch}/snapshots")
    known = churn.with_outcome(table.where(F.col("snapshot") < F.lit(now)), days)
    propensity.save_models([propensity.fit_whole(known, seed, model)], scratch)
    scores = propensity.score_folds(propensity.load_models(scratch, folds=1), table.where(F.col("snapshot") == F.lit(now)), seed)
    # Sums over partitions differ in their last digits from run to run; scores do not.
    rounded = scores.select("id", F.round("score", 6).alias("score"), F.lit(now).alias("cutoff"))
    stored = replace_partitions(rounded, f"{store}/scores", ["cutoff"])
    return stored.where(F.col("cutoff") == F.lit(now)).select("id", "score")
