"""Monthly temperature, rainfall and sunshine per weather grid, parsed from raw text readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    least,
    when,
)

from blotter.functions.keys import composite_key
from blotter.functions.months import month_of, parse_period
from blotter.functions.text import parse_number
from blotter.operators.calendar import Calendar
from blotter.operators.joins import join_lookup
from blotter.sources.schemas import WEATHER_TABLES

MEASURES = tuple(WEATHER_TABLES)


def parse_readings(raw_df: DataFrame) -> DataFrame:
    """Add the month key ``date_key`` and the numeric ``value``; each is null if parsing fails."""
    return raw_df.withColumns(
        {"date_key": parse_period("period_text"), "value": parse_number("reading")}
    )


def find_invalid_readings(readings_df: DataFrame) -> DataFrame:
    """Return invalid raw rows, with the first failed check in ``reason``."""
    reason = (
        when(isnull("date_key"), "unreadable_month")
        .when(isnull("grid_id"), "missing_grid")
        .when(isnull("value"), "unreadable_reading")
    )
    return (
        readings_df.withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .drop("date_key", "value")
    )


def _unique_value_or_null(value: Column) -> Column:
    """Aggregate a group to its only distinct non-null value, or null if there is none or the values conflict."""
    return when(F.min(value) == F.max(value), F.min(value))


def aggregate_monthly_readings(readings_df: DataFrame) -> DataFrame:
    """Return the unique value (or null), row count and distinct value count per measure, month and grid."""
    return (
        readings_df.dropna(subset=["date_key", "grid_id"])
        .groupBy("measure", "date_key", "grid_id")
        .agg(
            composite_key("date_key", "grid_id").alias("weather_id"),
            _unique_value_or_null(col("value")).alias("value"),
            count("*").alias("row_count"),
            count_distinct("value").alias("value_count"),
        )
    )


def filter_relevant_readings(
    readings_df: DataFrame, boroughs_df: DataFrame, calendar: Calendar
) -> DataFrame:
    """Filter readings to months in the calendar and grids referenced by a borough."""
    return join_lookup(
        readings_df.filter(calendar.covers("date_key")),
        boroughs_df,
        "grid_id",
        "left_semi",
    )


def build_weather_dimension(readings_df: DataFrame) -> DataFrame:
    """Pivot the measures into columns, keeping only grid-months present in all three feeds."""
    conditions = {measure: col("measure") == measure for measure in MEASURES}
    return (
        readings_df.groupBy("date_key", "grid_id")
        .agg(
            least(*(count_if(cond) for cond in conditions.values())).alias(
                "fewest_rows"
            ),
            *(
                _unique_value_or_null(when(cond, col("value"))).alias(measure)
                for measure, cond in conditions.items()
            ),
        )
        .filter("fewest_rows > 0")
        .withColumn("weather_id", composite_key("date_key", "grid_id"))
        .selectExpr("weather_id", "date_key", "grid_id", *MEASURES)
    )


def find_weather_conflicts(readings_df: DataFrame) -> DataFrame:
    """Return the measures in each grid-month that resolve to null because of conflicting readings."""
    return (
        readings_df.groupBy("measure", "date_key", "grid_id")
        .agg(F.min("value").alias("lowest"), F.max("value").alias("highest"))
        .filter("lowest != highest")
    )


def compute_weather_normals(weather_df: DataFrame, months: Column) -> DataFrame:
    """Average each measure over the same month of all prior years, per grid and month key in the ``months`` array."""
    observed = col("date_key")
    target_months = F.filter(
        months,
        lambda month: (month > observed) & (month_of(month) == month_of(observed)),
    )
    exploded_df = weather_df.withColumn("date_key", explode(target_months))
    return exploded_df.groupBy("grid_id", "date_key").agg(
        *(avg(measure).alias(measure) for measure in MEASURES)
    )
