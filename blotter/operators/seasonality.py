"""Seasonal profiles of crime and weather, and their month-over-month changes."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, lag, last, lit, row_number, when

from blotter.functions.measures import relative_change
from blotter.operators.categories import CRIME_CATEGORIES
from blotter.operators.marts import RATE_CATEGORIES, unpivot_rates
from blotter.operators.weather import MEASURES

# Values that legacy dashboards use for the month before January: rates per 1,000, millimetres, degrees and hours.
FIXED_BASELINES = {
    "Theft": 5.11786381094887,
    "Violent": 2.50336676817331,
    "Antisocial": 3.19514114905938,
    "Other": 0.199491466424345,
    "rainfall": 62.4495757575758,
    "temp": 10.3188484848485,
    "sun_hours": 52.8869090909091,
}

_CHANGE_NAMES = {
    "rate": "rate_diff",
    "rainfall": "rain_diff",
    "temp": "temp_diff",
    "sun_hours": "sun_diff",
}


def build_seasonal_profile(trend_df: DataFrame) -> DataFrame:
    """Average crime rates and weather measures by month of year, weighting all borough-months equally."""
    means = [avg(column).alias(column) for column in (*RATE_CATEGORIES, *MEASURES)]
    return trend_df.groupBy("month").agg(count("*").alias("borough_months"), *means)


def _compute_monthly_changes(
    profile_df: DataFrame, get_previous: Callable[[str, WindowSpec], Column]
) -> DataFrame:
    window = Window.partitionBy("category").orderBy("month")
    changes = [
        relative_change(col, get_previous(col, window)).alias(name)
        for col, name in _CHANGE_NAMES.items()
    ]
    return unpivot_rates(profile_df).select("category", "month", *changes)


def compute_cyclic_changes(profile_df: DataFrame) -> DataFrame:
    """Compute month-over-month relative changes per category, comparing the first month with the last."""

    def get_previous(column: str, window: WindowSpec) -> Column:
        full_year_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        is_first = row_number().over(window) == 1
        return when(is_first, last(column).over(full_year_window)).otherwise(
            lag(column).over(window)
        )

    return _compute_monthly_changes(profile_df, get_previous)


def compute_changes_with_baselines(
    profile_df: DataFrame, baselines: Mapping[str, float] = FIXED_BASELINES
) -> DataFrame:
    """Like ``compute_cyclic_changes``, but compare with a baseline in the first month or if the previous mean is 0."""
    baseline_exprs = {measure: lit(baselines[measure]) for measure in MEASURES}
    baseline_exprs["rate"] = coalesce(
        *(when(F.col("category") == name, baselines[name]) for name in CRIME_CATEGORIES)
    )

    def get_previous(column: str, window: WindowSpec) -> Column:
        previous_mean = lag(column, 1, 0.0).over(window)
        return when(previous_mean == 0, baseline_exprs[column]).otherwise(previous_mean)

    return _compute_monthly_changes(profile_df, get_previous)
