"""Text, key and date helpers used across the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY = "yyyy-MM-dd"
COMPACT_DAY = "yyyyMMdd"


def row_key(*cols: Column, sep: str = "") -> Column:
    """Composite wide-table row key; NULL when any part is NULL.

    With the default empty separator, variable-width ids can collide (``'1'+'23'`` and
    ``'12'+'3'``); pass a separator when the parts are not fixed-width.
    """
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i and sep:
            parts.append(F.lit(sep))
        parts.append(c)
    return F.concat(*parts)


def log_day(col: Column) -> Column:
    """The day prefix of a log timestamp text: its first ten characters."""
    return F.substring(col, 1, 10)


def array_item(col: Column, index: int) -> Column:
    """1-based array access that gives NULL instead of failing when out of range."""
    return F.try_element_at(col, F.lit(index))


def parse_day(col: Column, fmt: str = ISO_DAY) -> Column:
    """Text day in ``fmt`` as DATE; text that is not a real calendar day gives NULL."""
    pattern = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z" if fmt == ISO_DAY else None
    parsed = F.try_to_date(col, fmt)
    return F.when(col.rlike(pattern), parsed) if pattern else parsed


def compact_day(col: Column) -> Column:
    """An integer ``yyyyMMdd`` day as DATE (NULL when it is not a calendar day)."""
    return F.when((col >= 10000101) & (col <= 99991231),
                  F.try_to_date(col.cast("string"), COMPACT_DAY))


def day_on_or_after(col: Column) -> Column:
    """The first calendar day that is not before an integer ``yyyyMMdd``, which may be no real day.

    20240231 gives 2024-03-01, as all days of February are smaller numbers. Outside the years
    1000 to 9999 the result is NULL.
    """
    year, month, day = F.floor(col / 10000), F.floor(col / 100) % 100, col % 100
    first = F.make_date(year.cast("int"), F.greatest(F.least(month, F.lit(12)), F.lit(1)).cast("int"), F.lit(1))
    moved = (F.when(month < 1, first)
             .when((month > 12) | (day > F.dayofmonth(F.last_day(first))), F.add_months(first, 1))
             .otherwise(F.date_add(first, F.greatest(day, F.lit(1)).cast("int") - 1)))
    return F.when((col >= 10000101) & (col <= 99991231), moved)


def shift_date(col: Column, days: int, fmt: str = ISO_DAY) -> Column:
    """Parse a text day, add ``days`` and format it back; unparsable text gives NULL."""
    return F.date_format(F.date_add(parse_day(col, fmt), days), fmt)


def strip_quotes(col: Column) -> Column:
    """Remove one pair of surrounding double quotes from a CSV field."""
    return F.when(col.rlike(r'(?s)^".*"\z') & (F.length(col) >= 2),
                  col.substr(F.lit(2), F.length(col) - 2)).otherwise(col)


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
