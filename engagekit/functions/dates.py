"""Calendar expressions: months, registration dates, UTC days, day spines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# A registration date is valid only as exactly ten characters of the form
# yyyy-MM-dd that also name a real calendar day.
REG_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c: str | Column) -> Column:
    return F.trunc(col(c), "month")


def month_end(c: str | Column) -> Column:
    return F.last_day(col(c))


def parse_registration_date(value: str | Column) -> Column:
    """The date held in a registration tag, or null when the text is not a strict yyyy-MM-dd.

    Blanks are not trimmed: a leading blank, a time part, slashes or empty text
    make the value invalid.
    """
    v = col(value)
    return F.when(
        (F.length(v) == 10) & v.rlike(REG_DATE_PATTERN),
        F.try_to_date(v, "yyyy-MM-dd"),
    )


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def days_in_month(c: str | Column) -> Column:
    return F.dayofmonth(F.last_day(col(c)))


def day_spine(bounds: DataFrame, start: str, end: str, name: str = "ds",
              keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per day from ``start`` to ``end`` (both included) of each row of ``bounds``.

    Rows whose start is after their end give no days. ``keep`` columns of the
    bounds row are carried along, so one call builds the spine of every
    segment or cohort at once.
    """
    s, e = F.col(start), F.col(end)
    days = F.when(s <= e, F.sequence(s, e)).otherwise(F.array().cast("array<date>"))
    return bounds.select(*keep, F.explode(days).alias(name))


def months_between_starts(start: str | Column, end: str | Column) -> Column:
    """Whole calendar months from the month of ``start`` to the month of ``end``."""
    a, b = month_start(start), month_start(end)
    return ((F.year(b) - F.year(a)) * 12 + F.month(b) - F.month(a)).cast("int")


def anchored_cohort(begin: str | Column, as_of: str | Column, horizon: int | Column) -> Column:
    """The cohort a dashboard started on ``begin`` shows on ``as_of`` for a horizon.

    The display month ``M`` steps back from ``as_of``'s month by the calendar
    months elapsed since ``begin`` modulo the horizon, so a cohort stays on
    screen for its whole H-month window; the cohort is the month before ``M``.
    """
    h = F.lit(horizon) if isinstance(horizon, int) else horizon
    elapsed = months_between_starts(begin, as_of)
    display = F.add_months(month_start(as_of), -F.pmod(elapsed, h))
    return F.add_months(display, -1)
