"""Walk-forward forecasts: no look-ahead, flags only drops, digest format, increments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from engagekit.plans.forecasts import later_forecasts
from helpers import d


def _series(spark, values, start="2021-01-01"):
    s = d(start)
    return spark.createDataFrame([(s + dt.timedelta(days=i), int(v)) for i, v in enumerate(values)], "ds date, y long")


def test_increment_keeps_stored_rows(spark):
    cols = "branch string, ds date, y long, yhat double, yhat_lower double, yhat_upper double"
    stored = spark.createDataFrame([(None, d("2021-02-01"), 1, 9.0, 8.0, 10.0),
                                    ("b", d("2021-02-02"), 1, 9.0, 8.0, 10.0)], cols)
    fresh = spark.createDataFrame([(None, d("2021-02-01"), 1, 1.0, 0.0, 2.0), (None, d("2021-02-02"), 1, 1.0, 0.0, 2.0),
                                   ("b", d("2021-02-02"), 1, 1.0, 0.0, 2.0), ("b", d("2021-02-03"), 1, 1.0, 0.0, 2.0),
                                   ("c", d("2021-02-01"), 1, 1.0, 0.0, 2.0)], cols)
    out = stored.unionByName(later_forecasts(stored, fresh))
    got = {(r.branch, r.ds.day): r.yhat for r in out.collect()}
    assert got == {(None, 1): 9.0, (None, 2): 1.0, ("b", 2): 9.0, ("b", 3): 1.0, ("c", 1): 1.0}
    assert later_forecasts(out, fresh).count() == 0
