"""One-month-ahead forecast of incident counts per borough and category.

A Poisson regression scales each series' level by seasonality, the month's weather anomalies and the
previous month's count relative to that level. The level is a trailing twelve-month mean that downweights
months far from the median of the last three. It therefore tracks a sustained level shift, such as a force
being added, but is robust to a one-off bulk delivery. Counts are never modified or capped.
"""

import math
from collections.abc import Callable

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    array_sort,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    cos,
    exp,
    expr,
    floor,
    get,
    isnotnull,
    lag,
    lit,
    log,
    sin,
    size,
    sqrt,
    struct,
    tanh,
    transform,
    try_divide,
    try_element_at,
    when,
    zip_with,
)

from blotter.functions.measures import total
from blotter.functions.months import month_of
from blotter.operators.calendar import month_range
from blotter.operators.categories import CRIME_CATEGORIES
from blotter.operators.facts import with_weather
from blotter.operators.marts import build_monthly_category_counts
from blotter.plans.models.holdout import FIRST_TEST_MONTH, LAST_TEST_MONTH
from blotter.plans.warehouse.model import Warehouse
from blotter.plans.warehouse.reports import report
from blotter.sources.scratch import snapshot
from blotter.sources.store import TableStore

COUNT_MODEL = "count_model"

# Size of a large weather anomaly in degrees, millimetres and hours, used for feature scaling.
_WEATHER_SCALES = {"temp": 5.0, "rainfall": 100.0, "sun_hours": 100.0}

# Added to every level so that a series with no incidents for a year still has a nonzero expected count.
_LEVEL_FLOOR = 0.02

# Strength of the ridge penalty, as an equivalent number of incidents.
_PRIOR_INCIDENTS = 20.0

# Approximate relative seasonal variation, and the distance in standard deviations at which a count gets half weight.
_SEASONAL_SWING, _AGREEMENT_REACH = 0.15, 4.0


def _inlier_weight(count: Column, baseline: Column) -> Column:
    """Return a weight near 1 for counts within random and seasonal variation of ``baseline``, near 0 for outliers."""
    z_score = (
        (sqrt(count + 3 / 8) - sqrt(baseline + 3 / 8))
        * 2
        / sqrt(1 + _SEASONAL_SWING**2 * baseline)
    )
    return 1 / (1 + F.pow(z_score / _AGREEMENT_REACH, 8))


def _with_level(series_df: DataFrame) -> DataFrame:
    """Add the ``past_year`` history, its ``weights``, the ``level`` and the current month's sample ``weight``.

    Inlier weights combine series, borough and overall counts, because level shifts show up sooner in aggregates.
    """
    counts_by_grain = {
        "facts": col("facts"),
        "in_borough": F.sum("facts").over(
            Window.partitionBy("date_key", "borough_name")
        ),
        "everywhere": F.sum("facts").over(Window.partitionBy("date_key")),
    }
    series_window = Window.partitionBy("borough_name", "category").orderBy("date_key")
    current_observation = struct("month", *counts_by_grain)

    def trailing_median(grain: str) -> Column:
        sorted_counts = array_sort(
            collect_list(grain).over(series_window.rowsBetween(-3, -1))
        )
        return get(sorted_counts, floor(size(sorted_counts) / 2).cast("int")).alias(
            grain
        )

    def combined_weight(observation: Column) -> Column:
        return math.prod(
            _inlier_weight(observation[grain], col("typical")[grain])
            for grain in counts_by_grain
        )

    return (
        series_df.withColumns({"month": month_of("date_key"), **counts_by_grain})
        .withColumns(
            {
                "previous": lag("facts", 1, 0).over(series_window),
                "past_year": collect_list(current_observation).over(
                    series_window.rowsBetween(-12, -1)
                ),
                "typical": struct(*map(trailing_median, counts_by_grain)),
            }
        )
        .withColumns(
            {
                "weights": transform("past_year", combined_weight),
                "weight": combined_weight(current_observation),
            }
        )
        .withColumn(
            "level", _trailing_weighted_mean(lambda observation: observation["facts"])
        )
    )


def _trailing_weighted_mean(value_fn: Callable[[Column], Column]) -> Column:
    def array_sum(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    weighted_values = zip_with(
        "past_year",
        "weights",
        lambda observation, weight: value_fn(observation) * weight,
    )
    return try_divide(array_sum(weighted_values), array_sum(col("weights")))


def _seasonal_term(trig_fn: Callable[[Column], Column], harmonic: int) -> Column:
    """Return an annual Fourier term, centred on its weighted mean over the months used for the level."""
    angular_freq = 2 * math.pi * harmonic / 12
    return trig_fn(col("month") * angular_freq) - _trailing_weighted_mean(
        lambda observation: trig_fn(observation["month"] * angular_freq)
    )


def with_forecast_features(series_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Add ``previous``, ``features``, ``offset`` and ``weight`` to the output of ``build_monthly_category_counts``.

    Features use only earlier counts and weather up to and including the target month. The sample weight
    only prevents level shifts and bulk deliveries from being learned as seasonality.
    """
    calendar_month_window = Window.partitionBy(
        "borough_name", "category", "month"
    ).orderBy("date_key")
    prior_years_window = calendar_month_window.rowsBetween(
        Window.unboundedPreceding, -1
    )
    feature_exprs = [
        lit(1.0),
        *(
            _seasonal_term(trig_fn, harmonic)
            for harmonic in (1, 2)
            for trig_fn in (sin, cos)
        ),
        *(
            tanh((col(name) - avg(name).over(prior_years_window)) / scale)
            for name, scale in _WEATHER_SCALES.items()
        ),
        log((col("previous") + 1) / (col("level") + 1))
        * try_element_at("weights", lit(-1)),
    ]
    zeros = array_repeat(lit(0.0), len(feature_exprs))
    category_features = [
        when(col("category") == name, col("signals")).otherwise(zeros)
        for name in CRIME_CATEGORIES
    ]
    return (
        with_weather(
            _with_level(series_df).withColumn("crime_date", col("date_key")), weather_df
        )
        .withColumn(
            "signals",
            array(*(coalesce(feature, lit(0.0)) for feature in feature_exprs)),
        )
        .select(
            "borough_name",
            "category",
            "date_key",
            col("facts").alias("actual"),
            "previous",
            array_to_vector(concat(*category_features)).alias("features"),
            log(col("level") + _LEVEL_FLOOR).alias("offset"),
            "weight",
        )
    )


def forecast_counts(
    series_df: DataFrame,
    weather_df: DataFrame,
    store: TableStore,
    first_test_month: int,
) -> DataFrame:
    """Train on months before ``first_test_month``, save the model, then reload it to predict the remaining months."""
    is_train = col("date_key") < first_test_month
    has_history = bool_or(is_train & (col("all_facts") > 0)).over(
        Window.partitionBy("borough_name", "category")
    )
    features_df = snapshot(
        with_forecast_features(
            series_df.withColumn("known", has_history).filter("known"), weather_df
        )
    )
    train_df = features_df.filter(is_train & isnotnull("offset"))
    test_df = features_df.filter(~is_train)
    weighted_incidents = train_df.agg(total(expr("actual * weight"))).first()[0]
    if weighted_incidents:
        regression = GeneralizedLinearRegression(
            family="poisson",
            labelCol="actual",
            offsetCol="offset",
            weightCol="weight",
            predictionCol="predicted",
            regParam=_PRIOR_INCIDENTS / weighted_incidents,
        )
        with store.transaction() as transaction:
            regression.fit(train_df).save(transaction.reserve(COUNT_MODEL))
        predictions_df = GeneralizedLinearRegressionModel.load(
            *store.paths(COUNT_MODEL)
        ).transform(test_df)
    else:
        predictions_df = test_df.withColumn("predicted", exp("offset"))
    return predictions_df.selectExpr(
        "borough_name", "category", "date_key", "actual", "previous", "predicted"
    )


@report
def learned_count_forecast(
    spark: SparkSession,
    warehouse: Warehouse,
    output_dir: str | None = None,
    first_test_month: int = FIRST_TEST_MONTH,
    last_test_month: int = LAST_TEST_MONTH,
) -> DataFrame:
    """Return one-month-ahead forecasts and actual counts per borough and category for the test period."""
    series_df = build_monthly_category_counts(
        warehouse.categorised_facts(),
        month_range(warehouse.calendar.first, last_test_month),
    )
    return forecast_counts(
        series_df, warehouse.weather, TableStore(spark, output_dir), first_test_month
    )
