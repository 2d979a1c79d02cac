"""Loading activity: invalid rows are set aside, and a corrected reload clears them."""

from __future__ import annotations

from engagekit import schemas
from engagekit.plans import intake
from helpers import d, ts


def _load(spark, folder, store, rows):
    data = [(user, day and d(day), "A", ts(at), ts("2022-03-09T00:00:00")) for user, day, at in rows]
    spark.createDataFrame(data, schemas.ACTIVITY).write.parquet(f"{folder}/activity.parquet")
    log = intake.activity_intake(spark, str(folder), str(store))
    bad = intake.quarantined_events(spark, str(store))
    return (sorted((r.id, r.app_date.day) for r in log.collect()), sorted((r.day.day, r.id) for r in bad.collect()))


def test_a_corrected_day_leaves_the_quarantine(spark, tmp_path):
    noon = "2022-03-0{}T12:00:00".format
    # Made-up faults: a day that is not the event's, and a missing one.
    first = [(1, "2022-03-01", noon(1)), (2, "2022-03-01", noon(2)), (3, "2022-03-02", noon(3)), (4, None, noon(4))]
    log, bad = _load(spark, tmp_path / "first", tmp_path / "store", first)
    assert log == [(1, 1)] and bad == [(1, 2), (2, 3), (4, 4)]
    log, bad = _load(spark, tmp_path / "again", tmp_path / "store", [(1, "2022-03-01", noon(1)), (2, "2022-03-01", noon(1))])
    assert log == [(1, 1), (2, 1)] and bad == [(2, 3), (4, 4)]
