"""Normalisation, length and parsing helpers for manually entered text."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, length, lower, rtrim, when

from blotter.functions.columns import ColumnOrName, as_column

# A decimal number with optional sign, decimal point, exponent and surrounding spaces.
_DECIMAL_NUMBER = r"^ *+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *+\z"


def normalise_text(text: ColumnOrName) -> Column:
    """Normalise a name or label for comparison by lowercasing it and trimming trailing spaces."""
    return lower(rtrim(text))


def trimmed_length(text: ColumnOrName) -> Column:
    """Return the length in code points, excluding trailing spaces."""
    return length(rtrim(text))


def parse_number(text: ColumnOrName) -> Column:
    """Parse text as a finite decimal number, returning null if invalid.

    A plain cast would also accept ``NaN``, ``Infinity``, ``1d`` and hexadecimal notation.
    """
    text = as_column(text)
    number = text.try_cast("double")
    # Adding zero turns -0.0 into 0.0.
    return when(
        text.rlike(_DECIMAL_NUMBER) & (F.abs(number) < float("inf")), number + 0.0
    )


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, or an empty string if none match."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
