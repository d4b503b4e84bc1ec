"""Parsing and arithmetic for month keys, which are integers in yyyyMM format."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, last_day, lit, make_date, substring, when

from blotter.functions.columns import ColumnOrName, as_column
from blotter.functions.measures import classify

# Calendar months for each season code; the remaining months are winter.
SEASON_MONTHS = {"spr": (3, 4, 5), "sum": (6, 7, 8), "aut": (9, 10, 11)}
WINTER = "win"


def _month_key_from_digits(year: Column, month: Column) -> Column:
    digits = concat(year, month)
    return when(digits.rlike(r"^[0-9]{4}(?:0[1-9]|1[0-2])\z"), digits.try_cast("int"))


def parse_month(text: ColumnOrName) -> Column:
    """Parse a police feed month into a month key from its first four and last two characters. Null if invalid."""
    return _month_key_from_digits(substring(text, 1, 4), substring(text, -2, 2))


def parse_period(text: ColumnOrName) -> Column:
    """Parse the ``yyyy-MM`` prefix of a weather period into a month key. Null if invalid."""
    return _month_key_from_digits(substring(text, 1, 4), substring(text, 6, 2))


def month_key(day: ColumnOrName) -> Column:
    """Convert a date to a month key."""
    return F.year(day) * 100 + F.month(day)


def year_of(key: ColumnOrName) -> Column:
    """Extract the year from a month key."""
    return (as_column(key) / 100).cast("int")


def month_of(key: ColumnOrName) -> Column:
    """Extract the calendar month (1 to 12) from a month key."""
    return as_column(key) % 100


def month_index(key: ColumnOrName) -> Column:
    """Convert a month key to a sequential index that is contiguous across year boundaries."""
    return year_of(key) * 12 + month_of(key)


def month_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of calendar months between two month keys: 201511 to 201602 is 3."""
    return month_index(end) - month_index(start)


def next_month(key: ColumnOrName) -> Column:
    """Return the key of the following month."""
    return when(month_of(key) == 12, (year_of(key) + 1) * 100 + 1).otherwise(
        as_column(key) + 1
    )


def last_day_of(key: ColumnOrName) -> Column:
    """Return the month-end date for a month key."""
    return last_day(make_date(year_of(key), month_of(key), lit(1)))


def season_of(key: ColumnOrName) -> Column:
    """Return the season code for a month key."""
    return classify(month_of(key), SEASON_MONTHS, WINTER)
