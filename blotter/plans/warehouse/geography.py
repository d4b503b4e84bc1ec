"""Apply revised area and borough lookups to a stored warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit

from blotter.operators.dictionaries import encode_labels
from blotter.operators.joins import join_lookup, join_sparse
from blotter.operators.places import (
    diff_areas,
    diff_boroughs,
    build_borough_name_lookup,
)
from blotter.operators.reshape import union_all
from blotter.plans.warehouse.dimensions import (
    POPULATION_CONFLICTS,
    WEATHER_CONFLICTS,
    write_dimension,
)
from blotter.plans.warehouse.incidents import (
    FACT_TABLES,
    split_facts_by_table,
    note_waiting,
)
from blotter.plans.warehouse.model import (
    DerivedWarehouse,
    StoredWarehouse,
    Warehouse,
    require_warehouse,
)
from blotter.plans.warehouse.reports import report
from blotter.plans.warehouse.tables import (
    DIM_BOROUGH,
    DIM_CRIME,
    DIM_GEOGRAPHY,
    DIM_POPULATION,
    DIM_WEATHER,
    FACT_CRIME,
    MONTH_COLUMN,
    check_additions,
)
from blotter.session import run_concurrently
from blotter.sources.feeds import OverlayFeeds, Feeds
from blotter.sources.scratch import Materializer, passing_snapshots
from blotter.sources.store import TableStore, Transaction

# Change log of geography revisions, by ``revision_no``.
GEOGRAPHY_CHANGES = "geography_changes"


def _update_boroughs(
    transaction: Transaction, existing: StoredWarehouse, source: DerivedWarehouse
) -> DataFrame:
    """Write the borough, weather and population tables, and return the ids of boroughs whose population changed.

    Stored weather is retained for grids still in use, and stored population for boroughs whose name is unchanged,
    because published figures depend on them. Only the remaining rows are read from the source files.
    """
    unchanged_boroughs = build_borough_name_lookup(existing.boroughs).intersect(
        build_borough_name_lookup(source.boroughs)
    )
    retained_and_new = {
        DIM_POPULATION: (
            existing.population.join(unchanged_boroughs, "borough_id", "left_semi"),
            source.population.join(unchanged_boroughs, "borough_id", "left_anti"),
        ),
        DIM_WEATHER: (
            join_lookup(existing.weather, source.boroughs, "grid_id", "left_semi"),
            join_lookup(source.weather, existing.boroughs, "grid_id", "left_anti"),
        ),
    }
    revised = {
        name: union_all(dfs).select(existing.read(name).columns)
        for name, dfs in retained_and_new.items()
    }
    writes = [partial(transaction.replace, name, df) for name, df in revised.items()]
    to_rebuild = DIM_BOROUGH, POPULATION_CONFLICTS, WEATHER_CONFLICTS
    run_concurrently(
        source.feeds.spark,
        writes
        + [partial(write_dimension, transaction, source, name) for name in to_rebuild],
    )
    old = existing.population
    new = transaction.read(DIM_POPULATION)
    return old.subtract(new).union(new.subtract(old)).select("borough_id")


def _rekey_facts(
    transaction: Transaction,
    warehouse: StoredWarehouse,
    areas: DataFrame,
    materialize: Materializer,
) -> None:
    """Rebuild the given areas' rows in all ``FACT_TABLES`` from the case files, using the new geography."""
    spark = transaction.store.spark
    stored_keys = union_all(
        warehouse.read(name).select("lsoa_code", MONTH_COLUMN) for name in FACT_TABLES
    )
    changes = (
        encode_labels(warehouse.itemised_timeline(areas), warehouse.dictionaries),
        join_lookup(stored_keys, areas, "lsoa_code", "left_semi").distinct(),
    )
    encoded, delete_keys = run_concurrently(
        spark, [partial(materialize, df) for df in changes]
    )
    additions = split_facts_by_table(encoded, warehouse)
    incidents = join_sparse(
        warehouse.read(DIM_CRIME), encoded.select("crime_id"), ["crime_id"], "left_semi"
    )
    check = partial(
        check_additions,
        transaction.read,
        {FACT_CRIME: additions[FACT_CRIME], DIM_CRIME: incidents},
    )
    writes = [
        partial(transaction.revise, name, df, delete_keys, MONTH_COLUMN)
        for name, df in additions.items()
    ]
    run_concurrently(spark, [*writes, check])


@report
def preview_geography(
    spark: SparkSession, warehouse: Warehouse, lookups: str
) -> DataFrame:
    """List the areas that the ``area_lookup`` and ``boroughs`` in ``lookups`` would add, move or remove.

    Each row includes the number of affected ``facts``, including quarantined ones, and the first and
    last month that would be restated. Nothing is modified, so use it as a dry run of ``revise_geography``.
    """
    changes = diff_areas(
        warehouse.geography, DerivedWarehouse(Feeds(spark, lookups)).geography
    )
    eligible = warehouse.timeline.filter(
        isnotnull("crime_type") & warehouse.calendar.covers(MONTH_COLUMN)
    )
    counts = eligible.groupBy("lsoa_code").agg(
        F.sum("incidents").alias("facts"),
        F.min(MONTH_COLUMN).alias("first_month"),
        F.max(MONTH_COLUMN).alias("last_month"),
    )
    return changes.join(counts, "lsoa_code", "left").fillna(0, "facts")


def revise_geography(spark: SparkSession, folder: str, lookups: str) -> DataFrame:
    """Apply the ``area_lookup`` and ``boroughs`` in ``lookups`` to the warehouse in ``folder``, and return the changes.

    The revision applies to all months: facts are inserted for new areas, updated for moved areas and changed weather
    grids, and deleted for removed areas, so the result matches a full rebuild. No street or outcome feed is read, and
    the incident dimension is unchanged. Weather and population for new grids and boroughs also come from ``lookups``,
    falling back to the folder that the warehouse was loaded from.

    The revision is atomic, and is a no-op if there are no differences.
    """
    store = TableStore(spark, folder)
    existing = require_warehouse(store)
    Feeds(spark, lookups).check_schemas(["area_lookup", "boroughs"])
    source = DerivedWarehouse(OverlayFeeds(existing.feeds, lookups), existing.calendar)
    check_additions(
        existing.read, {DIM_BOROUGH: source.boroughs, DIM_GEOGRAPHY: source.geography}
    )

    batch_no = store.next_batch(GEOGRAPHY_CHANGES)
    diffs = diff_areas(existing.geography, source.geography), diff_boroughs(
        existing.boroughs, source.boroughs
    )
    changes = union_all(diffs).select(lit(batch_no + 1).alias("revision_no"), "*")
    if changes.isEmpty():
        return changes.limit(0)
    with store.transaction() as transaction, passing_snapshots(spark) as materialize:
        log_changes = partial(transaction.append, GEOGRAPHY_CHANGES, changes)
        changes, geography = run_concurrently(
            spark,
            [log_changes, partial(write_dimension, transaction, source, DIM_GEOGRAPHY)],
        )
        areas, borough_changes = changes.select("lsoa_code").dropna(), changes.filter(
            "lsoa_code IS NULL"
        )
        if not borough_changes.isEmpty():
            grid_changes = borough_changes.filter("grid_id != old_grid_id").select(
                "borough_id"
            )
            affected_boroughs = grid_changes.union(
                _update_boroughs(transaction, existing, source)
            )
            areas = areas.union(
                geography.join(affected_boroughs, "borough_id", "left_semi").select(
                    "lsoa_code"
                )
            )
            check_additions(
                transaction.read,
                {
                    name: transaction.read(name)
                    for name in (DIM_POPULATION, DIM_WEATHER)
                },
            )
        updated = StoredWarehouse(transaction.read, existing.feeds, existing.calendar)
        _rekey_facts(transaction, updated, materialize(areas), materialize)
        note_waiting(transaction, existing.calendar)
        transaction.mark_applied(GEOGRAPHY_CHANGES, batch_no)
    return changes
