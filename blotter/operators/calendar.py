"""The warehouse's monthly calendar and date dimension."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit, sequence, transform

from blotter.functions.columns import ColumnOrName, as_column
from blotter.functions.months import month_key, month_of, season_of, year_of

DEFAULT_START = date(2012, 1, 1)
DEFAULT_AS_OF = date(2018, 12, 15)


def month_range(first: int, last: int) -> Column:
    """Return an array of all month keys from ``first`` to ``last``, inclusive."""
    bounds = [lit(date(key // 100, key % 100, 1)) for key in (first, last)]
    return transform(sequence(*bounds, expr("INTERVAL 1 MONTH")), month_key)


@dataclass(frozen=True)
class Calendar:
    """A calendar covering the month of ``start`` and every later month that begins before ``as_of``."""

    start: date = DEFAULT_START
    as_of: date = DEFAULT_AS_OF

    @property
    def first(self) -> int:
        """The key of the first month."""
        return self.start.year * 100 + self.start.month

    @property
    def last(self) -> int:
        """The key of the last month, which is never before the first."""
        previous_day = self.as_of - timedelta(days=1)
        return max(self.first, previous_day.year * 100 + previous_day.month)

    def covers(self, key: ColumnOrName) -> Column:
        """Check whether a month key is in the calendar. Months are contiguous, so a range check avoids a join."""
        return as_column(key).between(self.first, self.last)

    def months(self) -> Column:
        """Return an array of the calendar's month keys."""
        return month_range(self.first, self.last)

    def dimension(self, spark: SparkSession) -> DataFrame:
        """Build the date dimension with one row per month: ``date_key``, ``year``, ``month`` and ``season``."""
        months = spark.range(0, 1, numPartitions=1).select(
            explode(self.months()).alias("date_key")
        )
        return months.withColumns(
            {
                "year": year_of("date_key"),
                "month": month_of("date_key"),
                "season": season_of("date_key"),
            }
        )
