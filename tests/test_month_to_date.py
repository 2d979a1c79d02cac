"""Month-to-date users kept as state equal the whole log's, across late rows, restarts and repeated batches."""

from __future__ import annotations

import shutil

import pytest
from engagekit.streaming import month_to_date as mtd
from helpers import d


def _changes(spark, rows):
    return spark.createDataFrame([(d(day), users) for day, users in rows], "ds date, users int")


def _series(spark, store):
    return {str(r.ds): (r.mtd, r.target, r.completion_pct) for r in mtd.current_progress(spark, store).collect()}


def test_changes_move_users_and_reach_the_next_target(spark, tmp_path):
    store = str(tmp_path)
    assert _series(spark, store) == {}
    mtd.add_changes(store, _changes(spark, [("2021-03-03", 2), ("2021-03-04", 0)]), 0, "2021-03-01")
    assert _series(spark, store) == {"2021-03-01": (0, 0, 0), "2021-03-02": (0, 0, 0), "2021-03-03": (2, 0, 0), "2021-03-04": (2, 0, 0)}
    mtd.add_changes(store, _changes(spark, [("2021-05-02", 1)]), 1, "2021-03-01")
    got = _series(spark, store)
    assert len(got) == 63 and got["2021-03-31"] == (2, 0, 0) and got["2021-04-30"] == (0, 2, 0) and got["2021-05-02"] == (1, 0, 0)
    # One user turns out to have come two days earlier, and another was never seen before.
    late = _changes(spark, [("2021-03-01", 1), ("2021-03-03", -1), ("2021-03-02", 1)])
    for _ in range(2):
        mtd.add_changes(store, late, 2, "2021-03-01")
        got = _series(spark, store)
        assert [got[f"2021-03-0{k}"][0] for k in (1, 2, 3)] == [1, 2, 3]
        assert got["2021-04-01"] == (0, 3, 0) and got["2021-05-02"] == (1, 0, 0)
