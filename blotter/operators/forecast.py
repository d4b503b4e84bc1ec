"""Weather-based crime forecast and its backtest.

The model assumes crime varies with the weather. It scales a base month by
``1 + coefficient * shift``, where the shift is the mean relative change in temperature, rainfall and
sunshine. The target month's observed weather is used in place of a weather forecast, so this is a hindcast.

Each step operates on a *month pair*: a borough's category panel rows for two months, held in the
``base`` and ``target`` structs. Pairs are built without a self-join, so the panel is computed only once.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lead, struct, when

from blotter.functions.measures import RESIDENTS_PER_RATE, relative_change
from blotter.functions.months import month_diff, next_month
from blotter.operators.categories import CATEGORY_COLUMNS
from blotter.operators.facts import filter_by_months
from blotter.operators.reshape import explode_variants, add_group_placeholders
from blotter.operators.weather import MEASURES

BASE_MONTH = 201606
TARGET_MONTH = 201607

# Manually chosen sensitivity of crime to a relative change in the weather.
WEATHER_COEFFICIENT = 0.7530688

# Category weights for a borough's inaccuracy. The dashboard metric counts theft twice and omits other crime.
DASHBOARD_WEIGHTS = {"Theft": 2.0, "Violent": 1.0, "Antisocial": 1.0}
EQUAL_WEIGHTS = dict.fromkeys(CATEGORY_COLUMNS, 1.0)

_CHANGE_NAMES = {
    "temp": "temp_change",
    "rainfall": "rain_change",
    "sun_hours": "sun_change",
}
_COLUMNS = tuple(CATEGORY_COLUMNS.values())


def build_month_pairs(
    panel: DataFrame, base_month: int, target_month: int
) -> DataFrame:
    """Build a month pair for each borough that has a row in both months."""
    months = {"base": base_month, "target": target_month}
    month_structs = [
        F.max(when(col("crime_date") == month, col("cell"))).alias(name)
        for name, month in months.items()
    ]
    return (
        filter_by_months(panel, base_month, target_month)
        .withColumn("cell", struct("*"))
        .groupBy("borough_name")
        .agg(*month_structs)
        .filter("base IS NOT NULL AND target IS NOT NULL")
    )


def build_consecutive_month_pairs(panel: DataFrame) -> DataFrame:
    """Pair each borough-month with the next calendar month, where that month is present."""
    borough_window = Window.partitionBy("borough_name").orderBy("crime_date")
    return (
        panel.withColumn("base", struct("*"))
        .select(
            "borough_name", "base", lead("base").over(borough_window).alias("target")
        )
        .filter(month_diff("base.crime_date", "target.crime_date") == 1)
    )


def _weather_change_columns() -> dict[str, Column]:
    return {
        name: relative_change(f"target.{measure}", f"base.{measure}")
        for measure, name in _CHANGE_NAMES.items()
    }


def _mean_weather_change() -> Column:
    return sum(_weather_change_columns().values()) / len(_CHANGE_NAMES)


def compute_weather_changes(pairs: DataFrame) -> DataFrame:
    """Compute the relative change in each weather measure; null if a value is missing or the base is zero."""
    return pairs.withColumns(_weather_change_columns()).drop("base", "target")


def compute_outlook_shifts(weather: DataFrame, outlook: DataFrame) -> DataFrame:
    """Compute the ``shift`` from each grid's observed weather to its outlook, if any, for the next month (``target_date``).

    Multiple outlooks for the same grid and month are averaged.
    """
    base = weather.select(
        "grid_id",
        next_month("date_key").alias("target_date"),
        struct(*MEASURES).alias("base"),
    )
    mean_outlook = struct(*(avg(measure).alias(measure) for measure in MEASURES)).alias(
        "target"
    )
    target = outlook.groupBy("grid_id", col("date_key").alias("target_date")).agg(
        mean_outlook
    )
    pairs = base.join(target, ["grid_id", "target_date"])
    return pairs.select(
        "grid_id", "target_date", _mean_weather_change().alias("shift")
    ).filter("shift IS NOT NULL")


def with_forecast(
    pairs: DataFrame, coefficient: float = WEATHER_COEFFICIENT
) -> DataFrame:
    """Add each category's base (``last_``) and forecast (``new_``) rates, and the resulting ``_change`` in incidents."""
    rates = pairs.withColumn(
        "factor", 1 + coefficient * _mean_weather_change()
    ).selectExpr(
        "*",
        *(f"base.{column}_rate AS last_{column}" for column in _COLUMNS),
        *(f"base.{column}_rate * factor AS new_{column}" for column in _COLUMNS),
    )
    return rates.selectExpr(
        "*",
        *(
            f"(new_{column} - last_{column}) * base.population / {RESIDENTS_PER_RATE} AS {column}_change"
            for column in _COLUMNS
        ),
    )


def select_forecast_rates(forecast: DataFrame) -> DataFrame:
    """Select each borough's base month rates and its forecast rates for the target month."""
    rate_columns = [
        f"{prefix}_{column}" for prefix in ("last", "new") for column in _COLUMNS
    ]
    return forecast.selectExpr("borough_name", "base.year", "base.month", *rate_columns)


def select_count_changes(forecast: DataFrame) -> DataFrame:
    """Select the forecast change in incident count for each borough and category."""
    return forecast.selectExpr(
        "borough_name", *(f"{column}_change" for column in _COLUMNS)
    )


def unpivot_count_changes(changes: DataFrame) -> DataFrame:
    """Unpivot the output of ``select_count_changes`` to one row per borough and non-null change."""
    return changes.unpivot("borough_name", None, "change_type", "change_count").filter(
        "change_count IS NOT NULL"
    )


def compute_change_range(changes: DataFrame) -> DataFrame:
    """Return one row with the maximum, minimum and count of the non-null values from ``select_count_changes``."""
    return unpivot_count_changes(changes).selectExpr(
        "max(change_count) AS max_change",
        "min(change_count) AS min_change",
        "count(*) AS value_count",
    )


def _weighted_error(weights: Mapping[str, float]) -> Column:
    """Return the weighted mean of the category errors. Unweighted categories are skipped, so their nulls do not propagate."""
    nonzero_weights = {
        category: weight for category, weight in weights.items() if weight
    }
    if (
        not nonzero_weights.keys() <= CATEGORY_COLUMNS.keys()
        or sum(nonzero_weights.values()) <= 0
    ):
        raise ValueError(
            f"weights must have a positive sum and name only {', '.join(CATEGORY_COLUMNS)}."
        )
    terms = (
        weight * col(f"{CATEGORY_COLUMNS[category]}_error")
        for category, weight in nonzero_weights.items()
    )
    return sum(terms) / sum(nonzero_weights.values())


def backtest(
    forecast: DataFrame, weights: Mapping[str, float] = DASHBOARD_WEIGHTS
) -> DataFrame:
    """Compute each borough's forecast counts, signed percentage errors, and weighted and equal-weight inaccuracy.

    If a category has no facts in a month, its count is treated as missing and all derived values are null.
    """
    count_exprs = [
        f"nullif(base.{column}, 0) + {column}_change AS {column}_forecast"
        for column in _COLUMNS
    ]
    errors = {
        f"{column}_error": 100
        * relative_change(f"{column}_forecast", f"target.{column}")
        for column in _COLUMNS
    }
    return (
        forecast.selectExpr("borough_name", "target", *count_exprs)
        .withColumns(errors)
        .withColumns(
            {
                "inaccuracy": _weighted_error(weights),
                "inaccuracy_equal": _weighted_error(EQUAL_WEIGHTS),
            }
        )
        .drop("target")
    )


def summarize_backtest_errors(borough_errors: DataFrame) -> DataFrame:
    """Average the signed and absolute ``backtest`` inaccuracy across boroughs, for both weightings."""
    weightings = {"original": "inaccuracy", "equal": "inaccuracy_equal"}
    scores = borough_errors.select(
        "borough_name",
        explode_variants(
            {"weighting": name, "score": col(column)}
            for name, column in weightings.items()
        ),
    )
    return (
        add_group_placeholders(scores, [{"weighting": name} for name in weightings])
        .groupBy("weighting")
        .agg(
            count("score").alias("boroughs_scored"),
            (count("borough_name") - count("score")).alias("boroughs_skipped"),
            avg("score").alias("mean_inaccuracy"),
            avg(F.abs("score")).alias("mean_abs_inaccuracy"),
        )
    )


def build_backtest_cases(panel: DataFrame) -> DataFrame:
    """Build all historical cases on which the forecast can be evaluated.

    Returns one row per borough, category and pair of consecutive months with a non-null weather ``shift``,
    including ``target_date``, ``category``, ``base_count`` and ``actual``.
    """
    counts = explode_variants(
        {
            "category": category,
            "base_count": col(f"base.{column}"),
            "actual": col(f"target.{column}"),
        }
        for category, column in CATEGORY_COLUMNS.items()
    )
    return (
        build_consecutive_month_pairs(panel)
        .withColumns(
            {"target_date": col("target.crime_date"), "shift": _mean_weather_change()}
        )
        .filter("shift IS NOT NULL")
        .select("borough_name", "target_date", "shift", counts)
    )


def predicted_count(coefficient: Column | float) -> Column:
    """Return the count predicted with ``coefficient`` for a row from ``build_backtest_cases``."""
    return col("base_count") * (1 + col("shift") * coefficient)


def prediction_error(coefficient: Column | float) -> Column:
    """Return ``predicted_count`` minus the actual incident count."""
    return predicted_count(coefficient) - col("actual")
