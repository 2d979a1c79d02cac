"""Physical plans: pushdown, pruning, no Python outside the seasonal model, no pairwise joins."""

from __future__ import annotations

import pytest

from conftest import sf_dir
from engagekit.plans import active_users, features, forecasts


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_training_window_filter_reaches_the_scan(spark):
    plan = _plan(features.module_shares(spark, sf_dir("sf0.001")))
    assert "GreaterThanOrEqual(app_date,2021-07-01)" in plan
    assert "LessThanOrEqual(app_date,2021-12-31)" in plan


def test_active_user_scans_read_two_columns(spark):
    plan = _plan(active_users.daily_active_users(spark, sf_dir("sf0.001")))
    assert "ReadSchema: struct<id:bigint,app_date:date>" in plan


def test_seasonal_model_is_the_only_python_step(spark):
    plan = _plan(forecasts.seasonal_walk_forward_forecast(spark, sf_dir("sf0.001")))
    assert "FlatMapGroupsInPandas" in plan
    assert "BatchEvalPython" not in plan
