"""The feed's validity rule and the reason a record fails it.

A record is valid when its title and artist are not null (blank text counts
as present) and its cleaned year -- the ASCII digits of the raw year,
concatenated -- is a whole number from min_year to max_year, both inclusive.
Cleaning happens before validation, and a year too large for 32 bits fails.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunefeed.config import MIN_YEAR
from tunefeed.functions.years import clean_year, current_year, year_value


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_record(
    title: Column | str = "title",
    artist: Column | str = "artist",
    year: Column | str = "year",
    min_year: int = MIN_YEAR,
    max_year: int | None = None,
) -> Column:
    """True for a valid record, false otherwise; never null."""
    hi = current_year() if max_year is None else max_year
    value = year_value(clean_year(_col(year)))
    in_range = F.coalesce(value.between(min_year, hi), F.lit(False))
    return _col(title).isNotNull() & _col(artist).isNotNull() & in_range


# Outcome names, in the order the checks apply.
REJECTION_REASONS = (
    "missing_title",
    "missing_artist",
    "missing_year",
    "year_no_digits",
    "year_out_of_range",
)


def rejection_reason(
    title: Column | str = "title",
    artist: Column | str = "artist",
    year: Column | str = "year",
    min_year: int = MIN_YEAR,
    max_year: int | None = None,
) -> Column:
    """The first check a record fails, or null for a valid record."""
    hi = current_year() if max_year is None else max_year
    cleaned = clean_year(_col(year))
    value = year_value(cleaned)
    return (
        F.when(_col(title).isNull(), F.lit("missing_title"))
        .when(_col(artist).isNull(), F.lit("missing_artist"))
        .when(_col(year).isNull(), F.lit("missing_year"))
        .when(cleaned == "", F.lit("year_no_digits"))
        .when(
            value.isNull() | ~value.between(min_year, hi),
            F.lit("year_out_of_range"),
        )
    )
