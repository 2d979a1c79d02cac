"""Small frames built inside tests."""

from __future__ import annotations

import datetime as dt

from engagekit import schemas


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def activity(spark, rows):
    """Activity rows from ``(id, 'yyyy-mm-dd', code)``; event and load times at noon UTC."""
    data = [(i, d(day), code, ts(day + "T12:00:00"), ts(day + "T12:05:00")) for i, day, code in rows]
    return spark.createDataFrame(data, schemas.ACTIVITY)


def tags(spark, rows):
    return spark.createDataFrame(rows, schemas.USER_TAGS)
