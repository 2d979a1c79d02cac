"""Approximate active-user jobs backed by HLL day sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from engagekit.operators import cohorts as coh
from engagekit.operators import sketches as sk
from engagekit.sources.tables import Tables


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(ds, dau_estimate)`` from one HLL sketch per day."""
    return sk.approx_daily_active_users(Tables(spark, data_dir).activity)


def approx_monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(month, mau_estimate)`` from unions of day sketches."""
    return sk.approx_monthly_active_users(Tables(spark, data_dir).activity)


def approx_segment_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(branch, month, mau_estimate)`` for the total and every branch."""
    t = Tables(spark, data_dir)
    return sk.approx_segment_active_users(t.activity, t.user_profiles)


def approx_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(horizon, cohort, size_estimate, retained_estimate, rate_estimate)`` from sketches."""
    t = Tables(spark, data_dir)
    return sk.approx_cohort_retention(coh.cohort_members(t.user_tags), t.activity)
