"""Reports on returning users: late days change them, and the stream ends with what the whole log says."""

from __future__ import annotations

import shutil

from hypothesis import given
from hypothesis import strategies as st
import pytest
from engagekit.streaming import returns as ret
from helpers import activity


def test_late_days_add_change_and_withdraw():
    days, reports = ret.changes([], [100, 140])
    assert (days, reports) == ([100, 140], [(140, 100, ret.NEW)])
    days, reports = ret.changes(days, [105])
    assert (days, reports) == ([100, 105, 140], [(140, 105, ret.CHANGED)])
    assert ret.changes(days, [105]) == (days, [])
    assert ret.changes(days, [120]) == ([100, 105, 120, 140], [(140, 105, ret.WITHDRAWN)])
    assert ret.changes([100], [60]) == ([60, 100], [(100, 60, ret.NEW)])


def test_remembered_days_reach_back_as_far_as_late_rows():
    days, _ = ret.changes([], range(0, 1000, 2))
    assert days[0] < 998 - ret.REACH_DAYS <= days[1] and days[-1] == 998


def test_days_from_before_the_forgotten_ones_do_not_count():
    days, _ = ret.changes([], range(0, 1000, 2))
    assert ret.changes(days, [days[0] - 41]) == (days, [])


def test_a_repeated_batch_reports_once_and_other_users_stay(spark, tmp_path):
    store = str(tmp_path)
    rows = lambda *pairs: activity(spark, [(user, day, "A") for user, day in pairs])
    now = lambda: sorted((r.id, str(r.app_date), r.days_away) for r in ret.current_returns(spark, store).collect())
    ret.report_returns(store, rows((1, "2022-01-01"), (1, "2022-01-01"), (2, "2022-01-01")), 0)
    assert now() == []
    for _ in range(2):
        ret.report_returns(store, rows((1, "2022-03-01"), (3, "2022-03-01")), 1)
        assert now() == [(1, "2022-03-01", 59)]
    for _ in range(2):
        ret.report_returns(store, rows((1, "2022-02-20"), (2, "2022-03-02")), 2)
        assert now() == [(1, "2022-02-20", 50), (2, "2022-03-02", 60)]
    changes = spark.read.parquet(f"{store}/reports").where("batch = 2 AND id = 1").collect()
    assert sorted(r.change for r in changes) == [ret.NEW, ret.WITHDRAWN]


@given(st.lists(st.tuples(st.integers(0, 400), st.integers(0, 70)), max_size=40), st.integers(1, 9))
def test_any_order_of_arrival_gives_the_same_returns(rows, size):
    arriving = [day for day, _ in sorted(rows, key=lambda row: row[0] + row[1])]
    known, current = [], {}
    for at in range(0, len(arriving), size):
        known, reports = ret.changes(known, arriving[at:at + size])
        for day, last, change in reports:
            assert (day in current) == (change != ret.NEW)
            current[day] = last
            if change == ret.WITHDRAWN:
                del current[day]
    assert current == ret.returns(sorted(set(arriving)))
