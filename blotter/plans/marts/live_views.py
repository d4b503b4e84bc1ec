"""The six dashboard views. They read the stable export paths, so they pick up new editions without being redefined."""

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.categories import CATEGORY_COLUMNS
from blotter.operators.marts import TREND_HEADERS
from blotter.operators.reshape import create_literal_df
from blotter.sources.editions import EditionStore, export_path
from blotter.sources.filesystem import Location
from blotter.sources.views import define_view, parquet_source_sql, quote_identifier

# Every edition stores these as Parquet, so changing the export format or headers does not break the views.
TREND_SOURCE = "view_sources/weather_trend"
CHANGE_SOURCE = "view_sources/count_change_forecast"

_TREND_LONG_SQL = """
SELECT borough_name, year, month, cat, rate, temp, rainfall, sun_hours
FROM {trend} UNPIVOT INCLUDE NULLS (rate FOR cat IN ({rates}))
"""

_SEASONAL_VARIATION_SQL = """
WITH typical_year AS (
    SELECT '{category}' AS category, month,
           struct(avg({column}_rate) AS rate, avg(rainfall) AS rain, avg(temp) AS temp, avg(sun_hours) AS sun) AS means
    FROM {trend}
    GROUP BY month
), paired AS (
    SELECT *, coalesce(lag(means) OVER (PARTITION BY category ORDER BY month),
                       max_by(means, month) OVER (PARTITION BY category)) AS previous
    FROM typical_year
)
SELECT category, month,
       try_divide(means.rate - previous.rate, previous.rate) AS rate_diff,
       try_divide(means.rain - previous.rain, previous.rain) AS rain_diff,
       try_divide(means.temp - previous.temp, previous.temp) AS temp_diff,
       try_divide(means.sun - previous.sun, previous.sun) AS sun_diff
FROM paired
"""

_CHANGE_RANGE_SQL = """
SELECT max(change_count) AS max_change, min(change_count) AS min_change, count(*) AS value_count
FROM {changes} UNPIVOT (change_count FOR change_type IN ({columns}))
"""


def _build_view_queries(spark: SparkSession, folder: str) -> dict[str, str]:
    trend, changes = (
        parquet_source_sql(spark, export_path(folder, name))
        for name in (TREND_SOURCE, CHANGE_SOURCE)
    )
    rate_cols = ", ".join(
        f"{column} AS {quote_identifier(header.lower())}"
        for column, header in TREND_HEADERS.items()
    )
    change_cols = ", ".join(f"{column}_change" for column in CATEGORY_COLUMNS.values())
    return {
        "weather_trend_long": _TREND_LONG_SQL.format(trend=trend, rates=rate_cols),
        **{
            f"seasonal_variation_{column}": _SEASONAL_VARIATION_SQL.format(
                trend=trend, category=category, column=column
            )
            for category, column in CATEGORY_COLUMNS.items()
        },
        "forecast_change_range": _CHANGE_RANGE_SQL.format(
            changes=changes, columns=change_cols
        ),
    }


def define_dashboard_views(
    spark: SparkSession, folder: str, database: str | None = "dashboard"
) -> DataFrame:
    """Create and list the six views over the edition published in ``folder``. They also serve all later editions.

    The views are the long-format trend, the seasonal variation of each category, and the forecast range. With a
    ``database`` they are available to every session that shares the catalog; otherwise they are session-scoped.
    """
    if EditionStore(spark, folder).published() is None:
        raise LookupError(f"No edition is published in {folder}.")
    if database:
        # Use a dedicated empty directory, because dropping the database deletes its location.
        database_path = (Location(spark, folder) / "databases" / database).qualified()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {{home}}",
            home=database_path,
        )
    queries = _build_view_queries(spark, folder)
    full_names = {
        name: define_view(spark, name, query, database)
        for name, query in queries.items()
    }
    return create_literal_df(
        spark,
        [
            {"view_name": name, "full_name": full_name}
            for name, full_name in full_names.items()
        ],
    )
