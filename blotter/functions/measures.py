"""Ratios, relative changes, conditional sums and classification. Division by zero returns null instead of raising."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, lit, sqrt, try_divide, when

from blotter.functions.columns import ColumnOrName, as_column

RESIDENTS_PER_RATE = 1000


def per_thousand(
    count: ColumnOrName, population: ColumnOrName = "population"
) -> Column:
    """Convert a count to a rate per 1,000 residents."""
    return try_divide(count, population) * RESIDENTS_PER_RATE


def relative_change(new: ColumnOrName, old: ColumnOrName) -> Column:
    """Return ``(new - old) / old`` as a signed fraction."""
    return try_divide(as_column(new) - as_column(old), old)


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``amount`` over the rows matching an optional condition, returning 0 if there are none."""
    filtered_amount = amount if where is None else when(where, as_column(amount))
    return coalesce(F.sum(filtered_amount), lit(0))


def root_mean_square(error: ColumnOrName) -> Column:
    """Aggregate a column to its root mean square, ignoring nulls."""
    return sqrt(avg(F.pow(error, 2)))


def classify(
    value: ColumnOrName, groups: Mapping[str, Collection], default: str
) -> Column:
    """Return the name of the first group containing the value, or ``default`` for unmatched and null values."""
    value = as_column(value)
    return coalesce(
        *(when(value.isin(list(members)), name) for name, members in groups.items()),
        lit(default)
    )
