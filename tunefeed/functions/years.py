"""Year expressions: cleaning, integer value, shape and decade."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_year(year: Column | str) -> Column:
    """Concatenate every ASCII digit run of the raw year, in order.

    ``a 19-c38~`` gives ``1938``, ``1965/66`` gives ``196566`` and ``01984``
    stays ``01984``. Non-ASCII digits are dropped. Null stays null and a year
    without digits gives the empty string. Cleaning twice equals cleaning once.
    """
    return F.regexp_replace(_col(year), "[^0-9]", "")


def year_value(cleaned: Column | str) -> Column:
    """Integer value of a cleaned year; null when empty or beyond 32 bits."""
    return _col(cleaned).try_cast("int")


def year_shape(year: Column | str) -> Column:
    """The raw year with each ASCII digit replaced by 9; other characters kept."""
    return F.regexp_replace(_col(year), "[0-9]", "9")


def decade_of(year: Column | str) -> Column:
    """The year rounded down to a multiple of ten."""
    y = _col(year)
    return (F.floor(y / 10) * 10).cast("int")


def current_year() -> int:
    """Calendar year of the run, in UTC; the default upper bound for years."""
    return datetime.datetime.now(datetime.timezone.utc).year
