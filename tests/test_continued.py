"""Jobs that continue from a store: breaks, reruns and hand-worked rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from engagekit import schemas
from engagekit.operators import activity as act
from engagekit.operators import campaigns as camp
from engagekit.operators import cohorts as coh
from engagekit.plans import catch_up, forecast_runs, periods
from engagekit.sources.runs import Run, RunStore
from helpers import activity, d, tags, ts


def _profiles(spark, rows):
    """Profiles of ``(id, branch)``."""
    return spark.createDataFrame(rows, "id long, sub_branch string")


def _write(spark, folder, log, user_tags=(), profiles=()):
    log.write.mode("overwrite").parquet(f"{folder}/activity.parquet")
    tags(spark, list(user_tags)).write.mode("overwrite").parquet(f"{folder}/user_tags.parquet")
    names = schemas.TABLES["user_profiles"].names
    rows = [tuple(dict(id=i, user_id=f"U{i}", sub_branch=branch).get(n) for n in names) for i, branch in profiles]
    spark.createDataFrame(rows, schemas.TABLES["user_profiles"]).write.mode("overwrite").parquet(f"{folder}/user_profiles.parquet")


def _files(path):
    return sorted(p for p in path.rglob("*.parquet"))


def _break_off(monkeypatch):
    """Runs write their rows and fail before they become visible."""
    def fail(self, **facts):
        raise RuntimeError("stopped")
    monkeypatch.setattr(Run, "finish", fail)


def test_a_run_becomes_visible_as_a_whole(spark, tmp_path):
    store = RunStore(spark, str(tmp_path))
    run = store.begin()
    assert run.add("a", spark.range(3)).count() == 3
    assert RunStore(spark, str(tmp_path)).read("a") is None
    run.add("b", spark.range(1))
    run.finish(seen=7)
    after = RunStore(spark, str(tmp_path))
    assert (after.read("a").count(), after.read("b").count(), after.read("c"), after.facts()) == (3, 1, None, {"seen": 7})


def _log(spark, late=False):
    """Twenty days with one to three users each; with ``late``, two more days and a late row for the 18th."""
    rows = [(user, f"2022-01-{day:02d}", "A") for day in range(1, 21) for user in range(1 + day % 3)]
    log = activity(spark, rows)
    if late:
        more = activity(spark, [(1, "2022-01-21", "A"), (1, "2022-01-22", "A"), (2, "2022-01-22", "A")])
        arrived = spark.createDataFrame([(9, d("2022-01-18"), "A", ts("2022-01-18T12:00:00"), ts("2022-01-22T12:00:00"))], schemas.ACTIVITY)
        log = log.unionByName(more).unionByName(arrived)
    return log


def test_forecasts_continue_after_late_rows_and_a_break(spark, tmp_path, monkeypatch):
    data, store = str(tmp_path / "in"), str(tmp_path / "store")
    run = lambda: {(r.branch, r.ds): r for r in forecast_runs.incremental_forecast_run(spark, data, store, start="2022-01-01").collect()}
    _write(spark, data, _log(spark), profiles=[(0, "north")])
    first = run()
    assert {ds for _, ds in first} == {d(f"2022-01-{day}") for day in range(15, 21)}
    _write(spark, data, _log(spark, late=True), profiles=[(0, "north")])
    with monkeypatch.context() as patch:
        _break_off(patch)
        with pytest.raises(RuntimeError):
            run()
    second = run()
    assert len(second) == len(first) + 4
    assert all((second[k].yhat, second[k].yhat_lower) == (first[k].yhat, first[k].yhat_lower) for k in first)
    changed = {k for k in first if second[k].y != first[k].y}
    assert changed == {(None, d("2022-01-18"))} and second[None, d("2022-01-18")].y == first[None, d("2022-01-18")].y + 1
    counted = RunStore(spark, store).read("series").where("run = 2").select("ds").distinct().collect()
    assert {r.ds for r in counted} == {d("2022-01-18"), d("2022-01-21"), d("2022-01-22")}
    finished = len(RunStore(spark, store).finished)
    assert run() == second and len(RunStore(spark, store).finished) == finished == 2


def test_catch_up_after_a_break_crosses_the_month(spark, tmp_path, monkeypatch):
    data, store = str(tmp_path / "in"), str(tmp_path / "store")
    log = [(1, "2022-01-05", "A"), (1, "2022-02-01", "A"), (2, "2022-02-03", "A"), (1, "2022-02-03", "A")]
    _write(spark, data, activity(spark, log), [(1, 15, "2022-01-02"), (2, 15, "2022-01-09")], [(1, "north"), (2, None)])
    run = lambda as_of: {(r.branch, r.horizon, r.ds): r.users for r in catch_up.dashboard_catch_up(spark, data, store, as_of, "2022-01-01").collect()}
    first = run("2022-01-30")
    assert first[None, 0, d("2022-01-30")] == 1 and first["north", 0, d("2022-01-04")] == 0 and all(h == 0 for _, h, _ in first)
    with monkeypatch.context() as patch:
        _break_off(patch)
        with pytest.raises(RuntimeError):
            run("2022-02-03")
    got = run("2022-02-03")
    assert {k: v for k, v in got.items() if k in first} == first
    assert [got[None, 0, d(day)] for day in ("2022-01-31", "2022-02-01", "2022-02-02", "2022-02-03")] == [1, 1, 1, 2]
    assert [got[None, 3, d(day)] for day in ("2022-02-01", "2022-02-03")] == [1, 2] and got["north", 1, d("2022-02-03")] == 1
    files = _files(tmp_path / "store")
    assert run("2022-02-03") == got and _files(tmp_path / "store") == files


def test_user_flow_balances_across_an_empty_month(spark):
    log = activity(spark, [(1, "2022-01-05", "A"), (2, "2022-01-06", "A"), (1, "2022-03-01", "A"), (3, "2022-03-01", "A"), (1, "2022-04-01", "A")])
    flow = act.monthly_flow(act.user_days(log), _profiles(spark, [(1, "north"), (2, "south")]))
    got = {(r.segment, r.month.month): (r.active, r.new_users, r.stayed, r.came_back, r.lost) for r in flow.collect()}
    assert len(got) == 12
    assert [got["", m] for m in (1, 2, 3, 4)] == [(2, 2, 0, 0, 0), (0, 0, 0, 0, 2), (2, 1, 0, 1, 0), (1, 0, 1, 0, 1)]
    assert [got["south", m] for m in (1, 2, 3)] == [(1, 1, 0, 0, 0), (0, 0, 0, 0, 1), (0, 0, 0, 0, 0)]


def test_report_counts_first_openings_against_the_control_group(spark):
    plan = spark.createDataFrame([(1, 5, 1, camp.CONTROL_GROUP), (1, 5, 2, "mail"), (1, 5, 3, "none")], "operation_id long, tag_id int, group_seq int, group_name string")
    groups = spark.createDataFrame([(1, camp.CONTROL_GROUP, [1, 2, 3, 4]), (1, "mail", [5, 6]), (1, "mail", [6, 0])], "operation_id long, group_name string, group_user array<long>")
    log = activity(spark, [(5, "2022-01-01", "A"), (5, "2022-01-02", "A"), (1, "2022-01-02", "A"), (6, "2021-12-31", "A")])
    got = {(r.group, r.date.day): r for r in camp.daily_report(plan, groups, log, "2022-01-01", "2022-01-02").collect()}
    row = got["mail", 2]
    assert (row.p_customer_num, row.target_completion_num, row.target_completion_rate, row.lift) == (2, 1, 0.5, 0.25)
    margin = 1.96 * (0.5 * 0.5 / 2 + 0.25 * 0.75 / 4) ** 0.5
    assert row.lift_low == pytest.approx(0.25 - margin) and row.lift_high == pytest.approx(0.25 + margin)
    assert got["mail", 1].lift == 0.5 and got["none", 1].lift is None and got[camp.CONTROL_GROUP, 2].lift is None


def test_an_open_window_ends_after_three_months(spark):
    members = coh.cohort_members(tags(spark, [(1, 15, "2022-01-10")]))
    none = act.user_days(activity(spark, []))
    open_on = [day for day in ("2022-01-31", "2022-02-01", "2022-04-30", "2022-05-01") if coh.not_returned(members, none, day).count()]
    assert open_on == ["2022-02-01", "2022-04-30"]


def test_late_rows_renew_the_stored_user_days(spark, tmp_path):
    data, store = str(tmp_path / "in"), str(tmp_path / "store")
    asked = spark.createDataFrame([(d("2022-01-03"), d("2022-01-04")), (d("2022-01-04"), d("2022-01-04")), (d("2023-01-01"), d("2023-01-31"))], "first_day date, last_day date")
    log = activity(spark, [(1, "2022-01-01", "A"), (1, "2022-01-04", "A"), (2, "2022-01-03", "A"), (2, "2022-01-03", "B")])
    _write(spark, data, log, profiles=[(1, "north"), (3, "south")])
    count = lambda rows: {(r.branch, r.first_day.day, r.last_day.day): (r.users, r.stayed) for r in rows.collect()}
    first = count(periods.period_active_users(spark, data, asked, store))
    assert len(first) == 9 and first[None, 3, 4] == (2, 1) and first[None, 4, 4] == (1, 0) and first["south", 3, 4] == (0, 0)
    files = _files(tmp_path / "store")
    assert count(periods.period_active_users(spark, data, asked, store)) == first
    assert [p for p in _files(tmp_path / "store") if "finished" in str(p)] == [p for p in files if "finished" in str(p)]
    late = spark.createDataFrame([(1, d("2022-01-03"), "A", ts("2022-01-03T12:00:00"), ts("2022-02-01T12:00:00"))], schemas.ACTIVITY)
    _write(spark, data, log.unionByName(late), profiles=[(1, "north"), (3, "south")])
    got = count(periods.period_active_users(spark, data, asked, store))
    assert got[None, 4, 4] == (1, 1) and got[None, 3, 4] == (2, 1) and got[None, 1, 31] == (0, 0)
