"""Drift of features between training and scored rows, against plain counting."""

from __future__ import annotations

import math
import random

import pytest

from conftest import sf_dir
from engagekit.operators import drift, propensity
from engagekit.plans import models
from engagekit.plans.features import scoring_table, training_table_build


def _index(old, new):
    """The stability index by its definition, one value at a time."""
    ordered = sorted(old)
    cuts = sorted({ordered[-(-k * len(old) // 10) - 1] for k in range(1, 10)})
    spans = list(zip([-math.inf, *cuts], [*cuts, math.inf]))
    share = lambda values, a, b: max(sum(a < v <= b for v in values) / len(values), 0.0001)
    return sum((share(new, a, b) - share(old, a, b)) * math.log(share(new, a, b) / share(old, a, b)) for a, b in spans)


def _matches(got, old, new):
    assert got["training_mean"] == pytest.approx(sum(old) / len(old))
    assert got["scored_mean"] == pytest.approx(sum(new) / len(new))
    assert got["psi"] == pytest.approx(_index(old, new), abs=1e-9)


def test_drift_equals_plain_counting(spark):
    rng = random.Random(5)
    makers = {"spread": lambda s: rng.gauss(s, 3), "ties": lambda s: float(rng.choice([0, 0, 0, 1, 2 + s])), "same": lambda s: 4.0,
              "a.b": lambda s: None if rng.random() < 0.2 else rng.random()}
    old, new = [[[make(side) for make in makers.values()] for _ in range(n)] for side, n in ((0, 997), (1, 1503))]
    schema = ", ".join(f"`{c}` double" for c in makers)
    counts = drift.value_counts(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), list(makers)).cache()
    got = {r["feature"]: r for r in drift.feature_drift(counts).collect()}
    assert set(got) == set(makers)
    for k, name in enumerate(makers):
        _matches(got[name], [r[k] or 0.0 for r in old], [r[k] or 0.0 for r in new])
    assert got["same"]["psi"] == 0


def test_rows_alike_do_not_drift_and_missing_sides_are_null(spark):
    rows = spark.range(100).select("id")
    same = drift.feature_drift(drift.value_counts(rows, rows, ["id"])).first()
    assert same["psi"] == 0 and same["training_mean"] == same["scored_mean"] == 49.5
    none = rows.where("id < 0")
    unscored = drift.feature_drift(drift.value_counts(rows, none, ["id"])).first()
    untrained = drift.feature_drift(drift.value_counts(none, rows, ["id"])).first()
    assert unscored["scored_mean"] is None and unscored["psi"] is None and unscored["training_mean"] == 49.5
    assert untrained["training_mean"] is None and untrained["psi"] is None and untrained["scored_mean"] == 49.5
    assert drift.feature_drift(drift.value_counts(none, none, ["id"])).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_covers_every_feature_of_the_model(spark, folder):
    data = sf_dir(folder)
    old = training_table_build(spark, data)
    features = [c for c in old.columns if c not in propensity.NOT_FEATURES]
    old, new = old.toPandas(), scoring_table(spark, data, "2022-05-31", "2021-12-01").toPandas()
    got = {r["feature"]: r for r in models.scoring_drift_report(spark, data).collect()}
    assert set(got) == set(features)
    for name in features:
        _matches(got[name], [float(v) for v in old[name]], [float(v) for v in new[name]])
