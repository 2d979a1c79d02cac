"""Forecasts of series whose growth changes pace: planted breaks, no look-ahead, better than one straight line."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from engagekit.operators import trend_breaks as tb
from engagekit.plans import forecasts
from engagekit.sources.runs import RunStore
from helpers import d

START = d("2021-01-01")


def _series(values):
    return pd.DataFrame({"ds": [START + dt.timedelta(days=i) for i in range(len(values))], "y": np.asarray(values).astype(int)})


def _planted(days=300, turn=140):
    """Growth of one user a day that turns to six a day, with fuller weekends and noise."""
    t = np.arange(days)
    return 500 + t + 5 * np.maximum(t - turn, 0) + 60 * (t % 7 < 2) + np.random.default_rng(3).normal(0, 10, days).round()


def test_a_planted_break_is_found_with_its_slopes():
    breaks = tb.last_breaks(_series(_planted()))
    assert len(breaks) == 1
    found = breaks.iloc[0]
    assert abs((found.ds - START).days - 140) <= tb.BREAK_SPACING
    assert found.slope_before == pytest.approx(1, abs=0.2) and found.slope_after == pytest.approx(6, abs=0.2)


def test_a_steady_series_has_no_break():
    t = np.arange(300)
    assert tb.last_breaks(_series(500 + 2 * t + np.random.default_rng(4).normal(0, 10, 300))).empty
    assert tb.last_breaks(_series(np.zeros(40))).empty and tb.last_breaks(_series([3])).empty


def test_forecasts_follow_the_new_pace_within_the_band():
    late = tb.walk_forward_breaks(_series(_planted())).tail(100)
    assert (late.y - late.yhat).abs().mean() < 15
    assert 0.65 <= late.y.between(late.yhat_lower, late.yhat_upper).mean() <= 0.95


def test_later_days_never_change_a_forecast():
    values = _planted()
    changed = values.copy()
    changed[200:] = 7
    a, b = tb.walk_forward_breaks(_series(values)), tb.walk_forward_breaks(_series(changed))
    columns, same = ["yhat", "yhat_lower", "yhat_upper"], a.ds <= START + dt.timedelta(days=200)
    assert same.sum() == 187 and a[same][columns].equals(b[same][columns])
    assert not np.allclose(a[~same].yhat, b[~same].yhat)


def test_forecast_covers_the_rows_of_the_trend_line_and_errs_less(spark, tmp_path):
    data = sf_dir("sf0.01")
    got = forecasts.trend_break_forecast(spark, data, store=str(tmp_path)).toPandas()
    line = forecasts.walk_forward_forecast(spark, data).toPandas()
    keys = ["branch", "ds", "y"]
    both = got.merge(line, on=keys, suffixes=("", "_line"))
    assert len(both) == len(got) == len(line) and got.drop(columns="branch").notna().all(axis=None)
    late = both[both.branch.isna() & (both.ds >= d("2022-01-01"))]
    assert (late.y - late.yhat).abs().mean() <= 0.7 * (late.y - late.yhat_line).abs().mean()
    assert 0.65 <= late.y.between(late.yhat_lower, late.yhat_upper).mean() <= 0.95
    breaks = RunStore(spark, str(tmp_path)).read("breaks")
    assert breaks.where(F.col("branch").isNull()).count() >= 1
    assert breaks.columns == ["branch", "ds", "slope_before", "slope_after", "run"]
