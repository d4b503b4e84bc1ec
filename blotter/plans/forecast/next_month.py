"""Forecast crime for a target month from a base month. Months are keys in yyyyMM format."""

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.forecast import (
    BASE_MONTH,
    TARGET_MONTH,
    WEATHER_COEFFICIENT,
    compute_change_range,
    unpivot_count_changes,
    select_count_changes,
    select_forecast_rates,
    build_month_pairs,
    compute_weather_changes,
    with_forecast,
)
from blotter.plans.warehouse.model import Warehouse
from blotter.plans.warehouse.reports import report
from blotter.sources.store import TableStore
from blotter.sources.views import publish_view

RATE_FORECAST = "rate_forecast"
COUNT_CHANGE_FORECAST = "count_change_forecast"


def get_month_pairs(
    warehouse: Warehouse, base_month: int, target_month: int
) -> DataFrame:
    """Pair the base and target months for each borough that has both in the trend mart."""
    return build_month_pairs(warehouse.category_panel(), base_month, target_month)


@report
def weather_change(
    spark: SparkSession,
    warehouse: Warehouse,
    base_month: int = BASE_MONTH,
    target_month: int = TARGET_MONTH,
) -> DataFrame:
    """Return each borough's relative changes in temperature, rainfall and sunshine, which drive the forecast."""
    return compute_weather_changes(get_month_pairs(warehouse, base_month, target_month))


@report
def rate_forecast(
    spark: SparkSession,
    warehouse: Warehouse,
    output_dir: str | None = None,
    base_month: int = BASE_MONTH,
    target_month: int = TARGET_MONTH,
    coefficient: float = WEATHER_COEFFICIENT,
) -> DataFrame:
    """Write each borough's forecast crime rates for the target month: base month rates scaled by the weather change."""
    forecast = with_forecast(
        get_month_pairs(warehouse, base_month, target_month), coefficient
    )
    return TableStore(spark, output_dir).publish(
        RATE_FORECAST, select_forecast_rates(forecast)
    )


@report
def count_change_forecast(
    spark: SparkSession,
    warehouse: Warehouse,
    output_dir: str | None = None,
    base_month: int = BASE_MONTH,
    target_month: int = TARGET_MONTH,
    coefficient: float = WEATHER_COEFFICIENT,
) -> DataFrame:
    """Write the forecast change in incident count per borough and category."""
    forecast = with_forecast(
        get_month_pairs(warehouse, base_month, target_month), coefficient
    )
    return TableStore(spark, output_dir).publish(
        COUNT_CHANGE_FORECAST, select_count_changes(forecast)
    )


@report
def forecast_change_long(
    spark: SparkSession,
    warehouse: Warehouse,
    base_month: int = BASE_MONTH,
    target_month: int = TARGET_MONTH,
    coefficient: float = WEATHER_COEFFICIENT,
) -> DataFrame:
    """Unpivot the forecast changes to one row per borough and category, omitting boroughs without a forecast."""
    forecast = with_forecast(
        get_month_pairs(warehouse, base_month, target_month), coefficient
    )
    return unpivot_count_changes(select_count_changes(forecast))


def register_range_view(count_changes: DataFrame) -> DataFrame:
    """Register the ``forecast_change_range`` view over the stored count changes."""
    return publish_view("forecast_change_range", compute_change_range(count_changes))


@report
def forecast_change_range(
    spark: SparkSession,
    warehouse: Warehouse,
    output_dir: str | None = None,
    base_month: int = BASE_MONTH,
    target_month: int = TARGET_MONTH,
    coefficient: float = WEATHER_COEFFICIENT,
) -> DataFrame:
    """Write the forecast changes and register a view of their min and max, which set the dashboard's scale."""
    count_changes = count_change_forecast(
        spark, warehouse, output_dir, base_month, target_month, coefficient
    )
    return register_range_view(count_changes)
