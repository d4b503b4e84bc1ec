"""Borough-month panels and marts for policing effectiveness and crime by category.

Facts are aggregated by borough and month before population and weather are joined, so downstream
row counts are bounded by boroughs times months, regardless of the number of incidents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from blotter.functions.measures import per_thousand, total
from blotter.functions.months import month_of
from blotter.operators.categories import CATEGORY_COLUMNS, PENALTY, WARNING
from blotter.operators.facts import with_population, with_weather
from blotter.operators.reshape import fill_missing_months, to_long
from blotter.operators.weather import MEASURES

BOROUGH_MONTH = ("borough_id", "borough_name", "grid_id", "year", "crime_date")
MART_KEY = ("borough_name", "year", "month")
OUTCOME_COUNTS = ("facts", "warnings", "penalties")

# Maps each rate column in the trend mart to its crime category.
RATE_CATEGORIES = {
    f"{column}_rate": category for category, column in CATEGORY_COLUMNS.items()
}

# Dashboard headers for the columns of the two marts.
EFFICIENCY_HEADERS = {
    "borough_name": "Borough",
    "year": "Year",
    "month": "Month",
    "warning_ratio": "Warning Ratio",
    "penalty_ratio": "Penalty Ratio",
    "crime_rate": "Crime Count per 1000pop",
    "temp": "Temp (C)",
    "rainfall": "Rainfall (mm)",
    "sun_hours": "Sunlight Hours",
}
TREND_HEADERS = {
    "theft_rate": "Theft Count per 1000pop",
    "violent_rate": "Violent Count per 1000pop",
    "antisocial_rate": "Anti-social Count per 1000pop",
    "other_rate": "Other Count per 1000pop",
}


def outcome_totals() -> list[Column]:
    """Return the ``facts``, ``warnings`` and ``penalties`` aggregates for facts with a ``deciding_category`` column."""
    deciding_category = col("deciding_category")
    return [
        total("incidents").alias("facts"),
        total("incidents", deciding_category == WARNING).alias("warnings"),
        total("incidents", deciding_category == PENALTY).alias("penalties"),
    ]


def category_totals() -> list[Column]:
    """Return one count aggregate per crime category for facts with a ``category`` column."""
    category = col("category")
    return [
        total("incidents", category == name).alias(column)
        for name, column in CATEGORY_COLUMNS.items()
    ]


def build_monthly_category_counts(facts: DataFrame, months: Column) -> DataFrame:
    """Build a gap-filled series over the month keys in ``months`` for each category and each borough with facts.

    ``facts`` is the category's count in month ``date_key`` (possibly 0), and ``all_facts`` is the total across all four.
    """
    borough_keys = ["borough_name", "grid_id"]
    count_columns = list(CATEGORY_COLUMNS.values())
    counts = facts.groupBy(*borough_keys, col("crime_date").alias("date_key")).agg(
        *category_totals()
    )
    filled = fill_missing_months(
        counts, borough_keys, count_columns, months
    ).withColumn("all_facts", expr(" + ".join(count_columns)))
    categories = {column: category for category, column in CATEGORY_COLUMNS.items()}
    return to_long(
        filled,
        [*borough_keys, "date_key", "all_facts"],
        categories,
        "category",
        "facts",
    )


def build_panel(
    counts: DataFrame, population: DataFrame, weather: DataFrame
) -> DataFrame:
    """Add month, population and weather to borough-month counts, dropping rows that lack population or weather."""
    enriched = with_weather(with_population(counts, population), weather).filter(
        "has_population AND has_weather"
    )
    return enriched.withColumn("month", month_of("crime_date")).drop(
        "has_population", "has_weather"
    )


def build_efficiency_mart(outcome_panel: DataFrame) -> DataFrame:
    """Compute the warning ratio, penalty ratio and crime rate for each borough-month."""
    return outcome_panel.withColumn("crime_rate", per_thousand("facts")).selectExpr(
        *MART_KEY,
        "warnings / facts AS warning_ratio",
        "penalties / facts AS penalty_ratio",
        "crime_rate",
        *MEASURES,
    )


def with_rates(category_panel: DataFrame) -> DataFrame:
    """Add each category's facts per 1,000 residents as ``<category>_rate``."""
    return category_panel.withColumns(
        {f"{column}_rate": per_thousand(column) for column in CATEGORY_COLUMNS.values()}
    )


def build_trend_mart(category_panel: DataFrame) -> DataFrame:
    """Select the four category rates and the weather measures for each borough-month."""
    return category_panel.selectExpr(*MART_KEY, *RATE_CATEGORIES, *MEASURES)


def unpivot_rates(trend: DataFrame) -> DataFrame:
    """Unpivot the four rate columns into rows of ``category`` and ``rate``, keeping all other columns."""
    id_columns = [column for column in trend.columns if column not in RATE_CATEGORIES]
    return to_long(trend, id_columns, RATE_CATEGORIES, "category", "rate")


def unpivot_trend_mart(trend: DataFrame) -> DataFrame:
    """Unpivot the trend mart to one row per rate, with the lowercased dashboard header in ``cat``."""
    labels = {column: header.lower() for column, header in TREND_HEADERS.items()}
    rates = to_long(trend, [*MART_KEY, *MEASURES], labels, "cat", "rate")
    return rates.selectExpr(*MART_KEY, "cat", "rate", *MEASURES)
