"""One-day-ahead forecasts of daily active users whose growth changes pace.

The trend is a line made of joined straight pieces, with a weekly pattern on top.
Breaks are looked for on a grid of days and taken one at a time, the one that
lowers the squared error most first, for as long as the gain outweighs a
Bayesian information penalty. Each day has its own fit on the days before it, so a
break is used from the day on which the data show it, and later days never
change a forecast.

The 80% band is as wide as the 80th percentile of the forecast errors of the
``RECENT_DAYS`` before, relative to the forecast.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.operators.forecast import MIN_HISTORY

# Executors get this module's model code with the task, as they do that of the other forecasts.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Days between the places where the trend may break, and days of data that a break needs after it.
BREAK_SPACING = 14
MOST_BREAKS = 8
#: A break counts as this many parameters in the information penalty: its slope, its place, and the choice among places.
BREAK_COST = 3.0
RECENT_DAYS = 90
WEEK = 7
#: Slopes are fitted per 100 days, which keeps all terms of a similar size.
_SCALE = 100.0
_FIXED = 2 + WEEK - 1


@dataclass
class Fit:
    """Coefficients of a fitted trend: the fixed terms, then one for each of the ``breaks`` (places on the grid)."""

    terms: np.ndarray
    coefficients: np.ndarray

    @property
    def breaks(self) -> np.ndarray:
        return self.terms[_FIXED:] - _FIXED


def _terms(weekday: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Level, slope, six weekday effects, and the change of slope after each of the ``places``."""
    t = np.arange(len(weekday), dtype=float)
    week = (weekday[:, None] == np.arange(WEEK - 1)) - 1.0 / WEEK
    return np.column_stack([np.ones(len(t)), t / _SCALE, week, np.maximum(t[:, None] - places, 0) / _SCALE])


def _without(products: np.ndarray, term: int) -> np.ndarray:
    """Cross products of what ``term`` leaves unexplained of all columns."""
    return products - np.outer(products[:, term], products[term]) / products[term, term]


def _fit(products: np.ndarray, days: int, places: np.ndarray) -> Fit:
    """Fit ``days`` days, given the cross products of all terms and, last, of the counts."""
    products = products.copy()
    slopes = np.arange(1, _FIXED)
    products[slopes, slopes] += 1e-3  # keeps the first days solvable, when not every weekday has been seen
    rest = products
    for term in range(_FIXED):
        rest = _without(rest, term)
    free = _FIXED + np.flatnonzero(places <= days - BREAK_SPACING)
    chosen = list(range(_FIXED))
    while len(free) and len(chosen) < _FIXED + MOST_BREAKS:
        own = rest[free, free]
        new = own > 1e-6 * products[free, free]
        gains = np.where(new, rest[free, -1] ** 2 / np.where(new, own, 1.0), 0.0)
        best = int(np.argmax(gains))
        error = rest[-1, -1]
        left = max(error - gains[best], 1e-9 * products[-1, -1])
        if error <= left or days * np.log(error / left) < BREAK_COST * np.log(days):
            break
        chosen.append(int(free[best]))
        rest = _without(rest, chosen[-1])
        free = np.delete(free, best)
    terms = np.array(chosen)
    return Fit(terms, np.linalg.solve(products[np.ix_(terms, terms)], products[terms, -1]))


def _prepared(series: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray]:
    series = series.sort_values("ds").reset_index(drop=True)
    places = np.arange(BREAK_SPACING, len(series), BREAK_SPACING)
    terms = _terms(pd.to_datetime(series["ds"]).dt.weekday.to_numpy(), places)
    return series, places, terms, np.column_stack([terms, series["y"].to_numpy(dtype=float)])


def walk_forward_breaks(series: pd.DataFrame, min_history: int = MIN_HISTORY) -> pd.DataFrame:
    """Forecast every day of one series (``ds``, ``y``, no gaps) that has ``min_history`` earlier days."""
    series, places, terms, columns = _prepared(series)
    yhat = np.full(len(series), np.nan)
    products = np.zeros((columns.shape[1], columns.shape[1]))
    for day in range(len(series)):
        # The first week only teaches the pattern; its forecasts would be guesses.
        if day >= min(WEEK, min_history):
            fit = _fit(products, day, places)
            yhat[day] = terms[day, fit.terms] @ fit.coefficients
        products += np.outer(columns[day], columns[day])
    scale = np.maximum(np.abs(yhat), 1.0)
    errors = pd.Series(np.abs(columns[:, -1] - yhat) / scale)
    width = errors.rolling(RECENT_DAYS, min_periods=1).quantile(0.8).shift(1).fillna(0.0).to_numpy() * scale
    return series.assign(yhat=yhat, yhat_lower=yhat - width, yhat_upper=yhat + width).iloc[min_history:]


def last_breaks(series: pd.DataFrame) -> pd.DataFrame:
    """``(ds, slope_before, slope_after)``: the breaks of one series known on its last day, slopes in users per day."""
    series, places, _, columns = _prepared(series)
    fit = _fit(columns.T @ columns, len(series), places)
    order = np.argsort(fit.breaks)
    slopes = (fit.coefficients[1] + np.concatenate([[0.0], np.cumsum(fit.coefficients[_FIXED:][order])])) / _SCALE
    days = series["ds"].iloc[places[fit.breaks[order]]]
    return pd.DataFrame({"ds": days.to_numpy(), "slope_before": slopes[:-1], "slope_after": slopes[1:]})


def _each_series(series: DataFrame, by: Sequence[str], model, columns: str) -> DataFrame:
    """``model`` applied to each series: a row for every day of the calendar, however many users there are."""
    keys = series.select(*by).schema
    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in keys), columns])
    names = [*by, *(c.split()[0] for c in columns.split(", "))]

    def apply(pdf: pd.DataFrame) -> pd.DataFrame:
        return model(pdf).assign(**{k: pdf[k].iloc[0] for k in by})[names]

    return series.groupBy(*by).applyInPandas(apply, schema)


def break_forecast(series: DataFrame, by: Sequence[str]) -> DataFrame:
    """``(by..., ds, y, yhat, yhat_lower, yhat_upper)`` for every day of each series with enough earlier days."""
    return _each_series(series.select(*by, "ds", "y"), by, walk_forward_breaks,
                        "ds date, y bigint, yhat double, yhat_lower double, yhat_upper double")


def trend_breaks(series: DataFrame, by: Sequence[str]) -> DataFrame:
    """``(by..., ds, slope_before, slope_after)``: the days on which the trend of each series changed."""
    return _each_series(series.select(*by, "ds", "y"), by, last_breaks, "ds date, slope_before double, slope_after double")
