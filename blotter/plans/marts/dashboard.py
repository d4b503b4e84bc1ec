"""End-to-end pipeline from raw feeds to the dashboard exports and views."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit

from blotter.operators.calendar import DEFAULT_AS_OF, DEFAULT_START, Calendar
from blotter.operators.forecast import (
    BASE_MONTH,
    TARGET_MONTH,
    WEATHER_COEFFICIENT,
    select_count_changes,
    select_forecast_rates,
    build_month_pairs,
    with_forecast,
)
from blotter.operators.marts import (
    EFFICIENCY_HEADERS,
    MART_KEY,
    TREND_HEADERS,
    build_efficiency_mart,
    build_trend_mart,
)
from blotter.operators.reshape import create_literal_df, explode_variants, union_all
from blotter.plans.forecast.next_month import COUNT_CHANGE_FORECAST, RATE_FORECAST
from blotter.plans.marts.live_views import (
    CHANGE_SOURCE,
    TREND_SOURCE,
    define_dashboard_views,
)
from blotter.plans.marts.panels import POLICE_EFFICIENCY, WEATHER_TREND
from blotter.plans.warehouse.full_load import LoadStopped, load_warehouse
from blotter.plans.warehouse.model import (
    DerivedWarehouse,
    Warehouse,
    find_stored_warehouse,
)
from blotter.plans.warehouse.reports import report
from blotter.session import run_concurrently
from blotter.sources.editions import (
    COMPLETE,
    EditionStore,
    export_path,
    read_export,
    write_export,
)
from blotter.sources.feeds import Feeds
from blotter.sources.schemas import DEFAULT_FORCES
from blotter.sources.store import WRITE_OPTIONS, TableStore

# Source table for the exports, with the counts, rates and weather of every borough-month.
BOROUGH_MONTHS = "borough_months"

EXPORTS = (POLICE_EFFICIENCY, WEATHER_TREND, RATE_FORECAST, COUNT_CHANGE_FORECAST)


def _profile_export_columns(export_name: str, df: DataFrame) -> DataFrame:
    return df.select(
        explode_variants(
            {
                "export_name": export_name,
                "column_no": position,
                "header": header,
                "row_count": count("*"),
                "null_count": count_if(isnull(header)),
            }
            for position, header in enumerate(df.columns, start=1)
        )
    )


def _check_format(file_format: str) -> None:
    if file_format not in WRITE_OPTIONS:
        raise ValueError(f"file_format must be one of {', '.join(WRITE_OPTIONS)}.")


def write_edition(
    warehouse: Warehouse,
    store: TableStore,
    months: tuple[int, int],
    coefficient: float = WEATHER_COEFFICIENT,
    file_format: str = "parquet",
    stop_after: str | None = None,
) -> EditionStore:
    """Write the four exports to the store and stage them as a complete edition, ready to publish."""
    editions = EditionStore(store.spark, store.folder)
    with editions.draft() as edition, store.transaction() as transaction:
        panel = transaction.replace(BOROUGH_MONTHS, warehouse.full_panel())
        forecast = with_forecast(build_month_pairs(panel, *months), coefficient)
        tables = {
            POLICE_EFFICIENCY: build_efficiency_mart(panel).withColumnsRenamed(
                EFFICIENCY_HEADERS
            ),
            WEATHER_TREND: build_trend_mart(panel).withColumnsRenamed(TREND_HEADERS),
            RATE_FORECAST: select_forecast_rates(forecast),
            COUNT_CHANGE_FORECAST: select_count_changes(forecast),
        }

        def export_table(name: str) -> None:
            stored = transaction.replace(
                f"export_{name}", tables[name], file_format=file_format
            )
            write_export(edition, name, stored, file_format)

        export_names = (
            EXPORTS[: EXPORTS.index(stop_after) + 1] if stop_after else EXPORTS
        )
        view_sources = {
            TREND_SOURCE: build_trend_mart(panel),
            CHANGE_SOURCE: tables[COUNT_CHANGE_FORECAST],
        }
        view_source_writes = [
            partial(write_export, edition, name, df, "parquet")
            for name, df in view_sources.items()
        ]
        run_concurrently(
            store.spark,
            [
                *(partial(export_table, name) for name in export_names),
                *view_source_writes,
            ],
        )
        if stop_after:
            raise LoadStopped(f"Stopped after {stop_after} in {store.folder}.")
    return editions


def read_published_values(
    spark: SparkSession, folder: str, base_month: int
) -> DataFrame:
    """Read the currently published values, with one row per export, borough, month and header."""
    key_renames = {EFFICIENCY_HEADERS[column]: column for column in MART_KEY}

    def unpivot_export(name: str) -> DataFrame:
        df = read_export(spark, export_path(folder, name)).withColumnsRenamed(
            key_renames
        )
        date_key = (
            expr("year * 100 + month") if "month" in df.columns else lit(base_month)
        )
        values = explode_variants(
            {"header": header, "value": col(header)}
            for header in df.drop(*MART_KEY).columns
        )
        return df.select(
            lit(name).alias("export_name"),
            "borough_name",
            date_key.alias("date_key"),
            values,
        )

    return union_all(map(unpivot_export, EXPORTS))


@report
def republish_dashboard(
    spark: SparkSession,
    warehouse: Warehouse,
    output_dir: str | None = None,
    base_month: int = BASE_MONTH,
    target_month: int = TARGET_MONTH,
    coefficient: float = WEATHER_COEFFICIENT,
    file_format: str = "parquet",
    stop_after: str | None = None,
) -> DataFrame:
    """Publish a new edition of the four exports to ``<output_dir>/exports/<name>`` and return its values.

    This does not build a warehouse. If the run fails or is halted by ``stop_after``, the previous edition stays live.
    """
    _check_format(file_format)
    store = TableStore(spark, output_dir)
    write_edition(
        warehouse,
        store,
        (base_month, target_month),
        coefficient,
        file_format,
        stop_after,
    ).publish()
    return read_published_values(spark, store.folder, base_month)


def recover_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Complete an interrupted publish in ``folder`` from the files already written, and return the edition name.

    Publishes the latest complete edition to the stable export paths, also replacing an edition with missing files.
    Nothing is recomputed, and an intact folder is left unchanged; ``was_recovered`` indicates whether recovery was
    needed. Do not run this while another job is publishing to the same folder.
    """
    editions = EditionStore(spark, folder)
    previous_edition = editions.published()
    editions.publish()
    if editions.states().get(edition := editions.published()) != COMPLETE:
        raise LookupError(f"{folder} holds no complete edition.")
    return create_literal_df(
        spark, [{"edition": edition, "was_recovered": edition != previous_edition}]
    )


def list_editions(spark: SparkSession, folder: str) -> DataFrame:
    """List the editions in ``folder`` with their ``state`` and an ``is_published`` flag."""
    editions = EditionStore(spark, folder)
    states = editions.states()
    published = editions.published()
    if not states:
        raise LookupError(f"{folder} holds no edition.")
    rows = [
        {"edition": name, "state": states[name], "is_published": name == published}
        for name in sorted(states)
    ]
    return create_literal_df(spark, rows)


def retract_edition(spark: SparkSession, folder: str, reason: str) -> DataFrame:
    """Roll back the exports and views in ``folder`` to the previous edition, and list all editions.

    Nothing is recomputed or deleted. The ``reason`` is saved with the retracted edition, which recovery never restores.
    """
    EditionStore(spark, folder).retract(reason)
    return list_editions(spark, folder)


def dashboard_export(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    base_month: int = BASE_MONTH,
    target_month: int = TARGET_MONTH,
    coefficient: float = WEATHER_COEFFICIENT,
    file_format: str = "parquet",
    forces: Sequence[str] = DEFAULT_FORCES,
    start: date = DEFAULT_START,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Build the warehouse, the marts and the forecast, and export the four dashboard tables with readable headers.

    Exports are written to ``<output_dir>/exports/<name>`` as ``parquet`` or ``csv``. Six views are also registered:
    the long-format trend, the four seasonal variations and the forecast range. If ``folder`` already contains a
    warehouse, it is reused as is. Returns the row count and null count of each exported column.
    """
    _check_format(file_format)
    store = TableStore(spark, output_dir)
    warehouse = find_stored_warehouse(TableStore(spark, folder))
    if warehouse is None:
        load_warehouse(
            DerivedWarehouse(Feeds(spark, folder, forces), Calendar(start, as_of)),
            store,
        )
        warehouse = find_stored_warehouse(store)
    write_edition(
        warehouse, store, (base_month, target_month), coefficient, file_format
    ).publish()
    define_dashboard_views(spark, store.folder, database=None)
    return union_all(
        _profile_export_columns(name, store.read(f"export_{name}")) for name in EXPORTS
    )
