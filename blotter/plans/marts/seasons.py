"""Seasonality reports: the seasonal profile and month-over-month changes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, lag

from blotter.functions.measures import relative_change
from blotter.functions.months import month_diff
from blotter.operators.categories import CATEGORY_COLUMNS
from blotter.operators.marts import MART_KEY, unpivot_rates
from blotter.operators.seasonality import (
    FIXED_BASELINES,
    compute_changes_with_baselines,
    compute_cyclic_changes,
    build_seasonal_profile,
)
from blotter.plans.marts.panels import weather_trend
from blotter.plans.warehouse.model import Warehouse
from blotter.plans.warehouse.reports import report
from blotter.sources.views import publish_view


@report
def seasonal_profile(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return mean crime rates and weather per calendar month across all boroughs and years."""
    return build_seasonal_profile(warehouse.category_panel())


def register_seasonal_views(trend_df: DataFrame) -> DataFrame:
    """Publish a view ``seasonal_variation_<category>`` per category over a stored trend mart; return all their rows."""
    changes_df = compute_cyclic_changes(build_seasonal_profile(trend_df))
    for category, column in CATEGORY_COLUMNS.items():
        publish_view(
            f"seasonal_variation_{column}",
            changes_df.filter(col("category") == category),
        )
    return changes_df


@report
def seasonal_variation(
    spark: SparkSession, warehouse: Warehouse, output_dir: str | None = None
) -> DataFrame:
    """Return month-over-month changes in the seasonal profile's rates and weather, comparing January to December.

    Also writes the trend mart and publishes one view per category over it.
    """
    return register_seasonal_views(weather_trend(spark, warehouse, output_dir))


@report
def seasonal_variation_fixed_base(
    spark: SparkSession,
    warehouse: Warehouse,
    baselines: Mapping[str, float] = FIXED_BASELINES,
) -> DataFrame:
    """Return month-over-month seasonal changes, using fixed baselines where the previous month is missing or zero.

    ``baselines`` may override any of the seven defaults: one per category and one per weather measure.
    """
    unknown_keys = baselines.keys() - FIXED_BASELINES.keys()
    if unknown_keys:
        raise ValueError(
            f"Unknown baselines {sorted(unknown_keys)}; choose from {', '.join(FIXED_BASELINES)}."
        )
    return compute_changes_with_baselines(
        seasonal_profile(spark, warehouse), {**FIXED_BASELINES, **baselines}
    )


@report
def borough_month_change(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Compare each borough's category rate with its previous recorded month and the overall calendar-month mean."""
    series_window = Window.partitionBy("borough_name", "category").orderBy("crime_date")
    previous_rate = lag("rate", 1, 0.0).over(series_window)
    return unpivot_rates(warehouse.category_panel()).select(
        *MART_KEY,
        "category",
        "rate",
        previous_rate.alias("previous_rate"),
        month_diff(lag("crime_date").over(series_window), "crime_date").alias(
            "months_back"
        ),
        relative_change("rate", previous_rate).alias("relative_change"),
        avg("rate").over(Window.partitionBy("category", "month")).alias("month_mean"),
    )
