"""Apply population and weather corrections to a stored warehouse.

A fact's foreign keys to these dimensions are derived from its borough and month, so correcting a value changes no
fact rows. Facts move into or out of quarantine only when a figure is removed or added.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, isnull, lit, when

from blotter.functions.months import year_of
from blotter.operators.facts import filter_by_months, with_borough
from blotter.operators.joins import join_lookup
from blotter.operators.reshape import explode_variants, to_long, union_all
from blotter.operators.weather import MEASURES
from blotter.plans.warehouse.dimensions import (
    POPULATION_CONFLICTS,
    WEATHER_CONFLICTS,
    write_dimension,
)
from blotter.plans.warehouse.incidents import FACT_TABLES, route_fact_candidates
from blotter.plans.warehouse.model import (
    DerivedWarehouse,
    StoredWarehouse,
    Warehouse,
    require_warehouse,
)
from blotter.plans.warehouse.reports import report
from blotter.plans.warehouse.tables import (
    DIM_CRIME,
    DIM_POPULATION,
    DIM_WEATHER,
    FACT_CRIME,
    MONTH_COLUMN,
    QUARANTINED_FACTS,
    check_additions,
)
from blotter.session import run_concurrently
from blotter.sources.feeds import Feeds
from blotter.sources.schemas import WEATHER_TABLES, SchemaError
from blotter.sources.scratch import Materializer, passing_snapshots
from blotter.sources.store import TableStore, Transaction

# Audit table of changed figures, by ``restatement_no``.
RESTATED_FIGURES = "restated_figures"

ADDED = "added"
CORRECTED = "corrected"
REMOVED = "removed"

# (period, place_id) is (year, borough) for population and (month key, grid) for weather measures.
_FIGURE_KEY = ["measure", "period", "place_id"]
_POPULATION = "population"


def _open_reference_sheets(
    warehouse: Warehouse, sheets: str
) -> tuple[DerivedWarehouse, list[str]]:
    """Derive a warehouse from ``sheets`` with the existing boroughs and calendar, and list the tables to replace."""
    feeds = Feeds(warehouse.feeds.spark, sheets)
    source = DerivedWarehouse(feeds, warehouse.calendar, warehouse.boroughs)
    tables_to_replace = []
    if feeds.has_table("borough_pop"):
        tables_to_replace += [DIM_POPULATION, POPULATION_CONFLICTS]
    else:
        source.population = warehouse.population
    if any(map(feeds.has_table, WEATHER_TABLES.values())):
        feeds.check_schemas(WEATHER_TABLES.values())
        tables_to_replace += [DIM_WEATHER, WEATHER_CONFLICTS]
    else:
        source.weather = warehouse.weather
    if not tables_to_replace:
        raise SchemaError(f"{sheets} holds neither borough_pop nor the weather feeds")
    return source, tables_to_replace


def _get_reference_figures(warehouse: Warehouse) -> DataFrame:
    population = warehouse.population.selectExpr(
        "year AS period", "borough_id AS place_id", "double(population) value"
    )
    weather = warehouse.weather.selectExpr(
        "date_key AS period", "grid_id AS place_id", *MEASURES
    )
    measures = to_long(
        weather,
        ["period", "place_id"],
        dict(zip(MEASURES, MEASURES)),
        "measure",
        "value",
    )
    return union_all([population.withColumn("measure", lit(_POPULATION)), measures])


def diff_reference_figures(before: Warehouse, after: Warehouse) -> DataFrame:
    """Return the added, corrected and removed population and weather figures. A null measure counts as present."""
    old_figures = _get_reference_figures(before).selectExpr(
        *_FIGURE_KEY, "value AS old_value", "true AS was_there"
    )
    joined = old_figures.join(
        _get_reference_figures(after).withColumn("is_there", lit(True)),
        _FIGURE_KEY,
        "full",
    )
    change_type = (
        when(isnull("was_there"), ADDED)
        .when(isnull("is_there"), REMOVED)
        .when(expr("value IS DISTINCT FROM old_value"), CORRECTED)
    )
    return joined.select(
        *_FIGURE_KEY, change_type.alias("change"), "old_value", "value"
    ).dropna(subset="change")


def _explode_figure_keys(borough_months: DataFrame) -> DataFrame:
    """Explode each (``borough_id``, ``grid_id``, month) row into one row per figure it references."""
    weather_keys = [
        (measure, col(MONTH_COLUMN), col("grid_id")) for measure in MEASURES
    ]
    figure_keys = [
        (_POPULATION, year_of(MONTH_COLUMN), col("borough_id")),
        *weather_keys,
    ]
    return borough_months.select(
        "*", explode_variants(dict(zip(_FIGURE_KEY, key)) for key in figure_keys)
    )


def _with_fact_counts(changes: DataFrame, warehouse: Warehouse) -> DataFrame:
    counts = (
        warehouse.facts()
        .groupBy("borough_id", "grid_id", MONTH_COLUMN)
        .agg(F.sum("incidents").alias("facts"))
    )
    counts_by_figure = (
        _explode_figure_keys(counts)
        .groupBy(*_FIGURE_KEY)
        .agg(F.sum("facts").alias("facts"))
    )
    return changes.join(counts_by_figure, _FIGURE_KEY, "left").fillna(0, "facts")


def _reroute_facts(
    transaction: Transaction,
    after: StoredWarehouse,
    changes: DataFrame,
    materialize: Materializer,
) -> None:
    """Quarantine or release facts whose figures were removed or added. Reads only the affected month partitions."""
    routing_changes = changes.filter((col("change") != CORRECTED) & (col("facts") > 0))
    months_in_year = expr("sequence(period * 100 + 1, period * 100 + 12)")
    period_months = when(col("measure") == _POPULATION, months_in_year).otherwise(
        array("period")
    )
    months = [
        month
        for (month,) in routing_changes.select(explode(period_months))
        .distinct()
        .collect()
    ]
    if not months:
        return
    table_names = (FACT_CRIME, QUARANTINED_FACTS)
    join_keys = ["borough_id", MONTH_COLUMN]
    affected_keys = _explode_figure_keys(
        after.boroughs.withColumn(MONTH_COLUMN, explode(lit(months)))
    ).join(routing_changes, _FIGURE_KEY)
    facts = join_lookup(
        filter_by_months(union_all(map(after.read, table_names)), *months),
        materialize(affected_keys),
        join_keys,
        "left_semi",
    )
    rerouted = materialize(
        route_fact_candidates(with_borough(facts.drop("reason"), after.boroughs), after)
    )
    additions = {
        name: rerouted.filter(col("table") == name).select(*FACT_TABLES[name])
        for name in table_names
    }
    delete_keys = rerouted.select("crime_id", MONTH_COLUMN)
    to_validate = {
        FACT_CRIME: additions[FACT_CRIME],
        DIM_CRIME: filter_by_months(after.read(DIM_CRIME), *months),
    }
    writes = [
        partial(transaction.revise, name, df, delete_keys, MONTH_COLUMN)
        for name, df in additions.items()
    ]
    run_concurrently(
        transaction.store.spark,
        [*writes, partial(check_additions, transaction.read, to_validate)],
    )


@report
def preview_figures(
    spark: SparkSession, warehouse: Warehouse, sheets: str
) -> DataFrame:
    """List the population and weather figures that the tables in ``sheets`` would add, correct or remove.

    Each row has the ``old_value``, the new ``value`` and the number of dependent ``facts``, including quarantined ones.
    This is read-only, so use it as a dry run for ``restate_figures``.
    """
    return _with_fact_counts(
        diff_reference_figures(warehouse, _open_reference_sheets(warehouse, sheets)[0]),
        warehouse,
    )


def restate_figures(spark: SparkSession, folder: str, sheets: str) -> DataFrame:
    """Replace the population or weather data of the warehouse in ``folder`` from ``sheets`` and return the changes.

    ``sheets`` must contain a complete ``borough_pop``, all three complete weather feeds, or both. Unlike
    ``advance_calendar``, this updates and deletes stored figures (e.g. after a census or weather reanalysis), so the
    result matches a full rebuild. Facts are released from quarantine once their figures exist, and quarantined if one
    is removed. The street and outcome feeds are not read.

    The restatement is atomic, and a no-op if there are no differences.
    """
    store = TableStore(spark, folder)
    before = require_warehouse(store)
    batch_id = store.next_batch(RESTATED_FIGURES)
    source, tables_to_replace = _open_reference_sheets(before, sheets)
    differences = diff_reference_figures(before, source)
    changes = _with_fact_counts(differences, before).select(
        lit(batch_id + 1).alias("restatement_no"), "*"
    )
    if differences.isEmpty():
        return changes.limit(0)
    with store.transaction() as transaction, passing_snapshots(spark) as materialize:
        writes = [
            partial(write_dimension, transaction, source, name)
            for name in tables_to_replace
        ]
        changes = run_concurrently(
            spark, [partial(transaction.append, RESTATED_FIGURES, changes), *writes]
        )[0]
        check_additions(
            transaction.read,
            {name: transaction.read(name) for name in (DIM_POPULATION, DIM_WEATHER)},
        )
        _reroute_facts(
            transaction,
            StoredWarehouse(transaction.read, before.feeds, before.calendar),
            changes,
            materialize,
        )
        transaction.mark_applied(RESTATED_FIGURES, batch_id)
    return changes
