"""Date parsing and calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_MICROS = 86_400_000_000
# yyyy-mm-dd, alone or followed by 'T' or a space and anything else.
_DATE_TEXT = r"(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?\z"


def lenient_date(c: Column | str) -> Column:
    """Date of a text like ``2021-03-04``, ``2021-03-04T10:00:00Z`` or `` 2021-03-04 ``.

    Surrounding spaces are trimmed; anything that does not start with a valid
    calendar date (``unknown``, ``2021-02-30``) becomes NULL.
    """
    text = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(text.rlike(_DATE_TEXT),
                  F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def utc_date(c: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(_DAY_MICROS)).cast("int"))


def month_start(c: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(c, "month")
