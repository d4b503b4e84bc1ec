"""The warehouse read model used by reports, backed by stored tables or derived on demand from the raw feeds."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from blotter.functions.months import month_diff, parse_month
from blotter.operators.calendar import DEFAULT_AS_OF, DEFAULT_START, Calendar
from blotter.operators.categories import (
    resolve_rules,
    with_categories,
    with_deciding_category,
)
from blotter.operators.dictionaries import (
    CRIME_TYPE,
    LABEL_KINDS,
    OUTCOME_KINDS,
    build_dictionaries,
    labels_by_id,
    canonicalise_labels,
)
from blotter.operators.facts import (
    is_fact_candidate,
    with_dimension_keys,
    select_facts,
    with_borough,
)
from blotter.operators.incidents import (
    TIMELINE_COLUMNS,
    case_files,
    combine_cases,
    explode_incidents,
    get_located_incidents,
    with_same_force_outcome,
)
from blotter.operators.joins import join_lookup
from blotter.operators.marts import (
    BOROUGH_MONTH,
    category_totals,
    outcome_totals,
    build_panel,
    with_rates,
)
from blotter.operators.places import (
    build_borough_dimension,
    build_geography_dimension,
    build_population_dimension,
    population_figures,
)
from blotter.operators.reshape import union_all
from blotter.operators.weather import (
    parse_readings,
    filter_relevant_readings,
    build_weather_dimension,
)
from blotter.plans.warehouse import tables
from blotter.plans.warehouse.journal import read_journal
from blotter.sources.feeds import Feeds
from blotter.sources.filesystem import Location
from blotter.sources.schemas import DEFAULT_FORCES, OUTCOME, STREET
from blotter.sources.scratch import Materializer
from blotter.sources.store import TableStore, Transaction

log = logging.getLogger(__name__)

# Metadata key that marks a store as a warehouse and records its load settings.
SETTINGS_METADATA_KEY = "warehouse"


class Warehouse(ABC):
    """Dimensions and facts as lazy DataFrames. The ``incidents`` column is the number of facts a row represents."""

    feeds: Feeds
    calendar: Calendar
    boroughs: DataFrame
    geography: DataFrame
    population: DataFrame
    weather: DataFrame
    dictionaries: DataFrame
    timeline: DataFrame

    @abstractmethod
    def delivered_rows(self, kinds: Sequence[str] = (STREET, OUTCOME)) -> DataFrame:
        """Return the warehouse's source feed rows, with the schema of ``Feeds.rows``."""

    @abstractmethod
    def facts(
        self, category_kinds: Sequence[str] = (), itemised: bool = False
    ) -> DataFrame:
        """Return the facts with their borough and ``crime_type``, exactly one row per fact if ``itemised``.

        ``category_kinds`` lists the label kinds to add category columns for.
        """

    @abstractmethod
    def facts_with_outcomes(self, category_kinds: Sequence[str] = ()) -> DataFrame:
        """Return ``facts`` with ``first_outcome``, ``final_outcome``, ``outcome_date`` and ``months_between``."""

    @abstractmethod
    def labelled_facts(self, materialize: Materializer) -> DataFrame:
        """Return ``facts_with_outcomes``, one row per fact, with all categories and canonical labels."""

    @cached_property
    def areas(self) -> DataFrame:
        """Each census area with its borough's id, name and weather grid."""
        return with_borough(self.geography, self.boroughs)

    @cached_property
    def rules(self) -> DataFrame:
        """The category rules, read from the raw tables so that edits do not require a reload."""
        return resolve_rules(self.feeds.table("label_rules"))

    def facts_among(self, incidents: DataFrame) -> DataFrame:
        """Return the incidents that qualify as facts."""
        return select_facts(incidents, self.areas, self.calendar)

    def candidates_among(self, incidents: DataFrame) -> DataFrame:
        """Return the incidents that qualify as facts, or would if the calendar were extended."""
        return with_dimension_keys(incidents, self.areas, self.calendar).filter(
            is_fact_candidate()
        )

    def categorised_facts(self) -> DataFrame:
        """Return ``facts`` with the ``category`` of their crime type."""
        return self.facts([CRIME_TYPE])

    def decided_facts(self, category_kinds: Sequence[str] = OUTCOME_KINDS) -> DataFrame:
        """Return ``facts_with_outcomes`` with a ``deciding_category`` column."""
        return with_deciding_category(self.facts_with_outcomes(category_kinds))

    def panel(self, counts: DataFrame) -> DataFrame:
        """Join borough-month counts to the population and weather dimensions."""
        return build_panel(counts, self.population, self.weather)

    def outcome_panel(self) -> DataFrame:
        """Return fact, warning and penalty counts per borough and month."""
        return self.panel(
            self.decided_facts().groupBy(*BOROUGH_MONTH).agg(*outcome_totals())
        )

    def category_panel(self) -> DataFrame:
        """Return the count and rate of each crime category per borough and month."""
        return with_rates(
            self.panel(
                self.categorised_facts().groupBy(*BOROUGH_MONTH).agg(*category_totals())
            )
        )

    def full_panel(self) -> DataFrame:
        """Compute the outcome and category panel columns in a single pass over the facts."""
        facts = self.decided_facts(LABEL_KINDS)
        return with_rates(
            self.panel(
                facts.groupBy(*BOROUGH_MONTH).agg(*outcome_totals(), *category_totals())
            )
        )

    def _categorised(self, rows: DataFrame, kinds: Sequence[str]) -> DataFrame:
        """Add categories for ``kinds``. The rules table is read only when needed, since it may not exist."""
        return with_categories(rows, self.rules, kinds) if kinds else rows


class DerivedWarehouse(Warehouse):
    """A warehouse computed from the raw feeds on each read. Pass ``boroughs`` to override the borough dimension."""

    def __init__(
        self,
        feeds: Feeds,
        calendar: Calendar = Calendar(),
        boroughs: DataFrame | None = None,
    ):
        self.feeds = feeds
        self.calendar = calendar
        if boroughs is not None:
            self.boroughs = boroughs

    @cached_property
    def boroughs(self) -> DataFrame:
        return build_borough_dimension(self.feeds.table("boroughs"))

    @cached_property
    def geography(self) -> DataFrame:
        return build_geography_dimension(self.feeds.table("area_lookup"), self.boroughs)

    @cached_property
    def population_figures(self) -> DataFrame:
        return population_figures(self.feeds.table("borough_pop"), self.boroughs)

    @cached_property
    def population(self) -> DataFrame:
        return build_population_dimension(self.population_figures)

    @cached_property
    def weather_readings(self) -> DataFrame:
        return filter_relevant_readings(
            parse_readings(self.feeds.weather()), self.boroughs, self.calendar
        )

    @cached_property
    def weather(self) -> DataFrame:
        return build_weather_dimension(self.weather_readings)

    @cached_property
    def dictionaries(self) -> DataFrame:
        return build_dictionaries(self.timeline)

    @cached_property
    def incidents(self) -> DataFrame:
        """Incidents with a location, computed without reading the outcome feeds."""
        return get_located_incidents(case_files(self.feeds.street()))

    @cached_property
    def timeline(self) -> DataFrame:
        return with_same_force_outcome(
            get_located_incidents(case_files(self.feeds.rows(), self.feeds.forces))
        )

    def delivered_rows(self, kinds: Sequence[str] = (STREET, OUTCOME)) -> DataFrame:
        return self.feeds.rows(kinds)

    def facts(
        self, category_kinds: Sequence[str] = (), itemised: bool = False
    ) -> DataFrame:
        incidents = explode_incidents(self.incidents) if itemised else self.incidents
        return self._categorised(self.facts_among(incidents), category_kinds)

    def facts_with_outcomes(self, category_kinds: Sequence[str] = ()) -> DataFrame:
        return self._categorised(self.facts_among(self.timeline), category_kinds)

    def labelled_facts(self, materialize: Materializer) -> DataFrame:
        timeline = materialize(
            self.timeline.selectExpr(*TIMELINE_COLUMNS, "generated", "incidents")
        )
        facts = canonicalise_labels(
            self.facts_among(explode_incidents(timeline)),
            materialize(build_dictionaries(timeline, materialize)),
        )
        return self._categorised(facts, LABEL_KINDS)


class StoredWarehouse(Warehouse):
    """A warehouse backed by stored tables. Reports shuffle only aggregates and prune unneeded month partitions."""

    def __init__(
        self, read: Callable[[str], DataFrame], feeds: Feeds, calendar: Calendar
    ):
        self.read = read
        self.feeds = feeds
        self.calendar = calendar

    @cached_property
    def boroughs(self) -> DataFrame:
        return self.read(tables.DIM_BOROUGH)

    @cached_property
    def geography(self) -> DataFrame:
        return self.read(tables.DIM_GEOGRAPHY)

    @cached_property
    def population(self) -> DataFrame:
        return self.read(tables.DIM_POPULATION)

    @cached_property
    def weather(self) -> DataFrame:
        return self.read(tables.DIM_WEATHER)

    @cached_property
    def dictionaries(self) -> DataFrame:
        return read_dictionaries(self.read)

    @cached_property
    def timeline(self) -> DataFrame:
        retired_counts = (
            self.read(tables.RETIRED_IDS)
            .groupBy(col("report_id").alias("crime_id"))
            .count()
        )
        joined = join_lookup(
            with_same_force_outcome(get_located_incidents(self.cases)),
            retired_counts,
            "crime_id",
            "left",
        )
        remaining = joined.withColumn(
            "incidents", expr("incidents - IF(generated, coalesce(count, 0), 0)")
        )
        return remaining.filter("incidents > 0").drop("count")

    def itemised_timeline(self, areas: DataFrame | None = None) -> DataFrame:
        """Return one timeline row per incident, keyed by its stored id and optionally filtered to ``areas``."""
        incidents = with_same_force_outcome(get_located_incidents(self.cases))
        if areas is not None:
            incidents = join_lookup(incidents, areas, "lsoa_code", "left_semi")
        itemised = explode_incidents(incidents).selectExpr(*TIMELINE_COLUMNS)
        return join_lookup(
            itemised, self.read(tables.RETIRED_IDS), "crime_id", "left_anti"
        )

    def delivered_rows(self, kinds: Sequence[str] = (STREET, OUTCOME)) -> DataFrame:
        rows = read_journal(self.read).filter(
            col("feed").isin(*kinds) & ~col("is_withdrawn")
        )
        return rows.drop("offer_no", "is_withdrawn")

    @cached_property
    def cases(self) -> DataFrame:
        """The case files from all deliveries, merged within each bucket."""
        return combine_cases(self.read(tables.CASE_FILES), self.feeds.forces)

    def facts(
        self, category_kinds: Sequence[str] = (), itemised: bool = False
    ) -> DataFrame:
        return self._star([CRIME_TYPE], category_kinds)

    def facts_with_outcomes(self, category_kinds: Sequence[str] = ()) -> DataFrame:
        return self._star(LABEL_KINDS, category_kinds).withColumn(
            "months_between", month_diff("crime_date", "outcome_date")
        )

    def labelled_facts(self, materialize: Materializer) -> DataFrame:
        return self.facts_with_outcomes(LABEL_KINDS)

    def _star(self, kinds: Sequence[str], category_kinds: Sequence[str]) -> DataFrame:
        """Join the facts to the borough dimension and label dictionaries, categorising labels before the join.

        Includes quarantined facts: they lack only weather or population data, which the panels join separately.
        """
        stored_facts = self.read(tables.FACT_CRIME).unionByName(
            self.read(tables.QUARANTINED_FACTS).drop("reason")
        )
        facts = with_borough(stored_facts, self.boroughs).withColumn(
            "incidents", lit(1)
        )
        for kind in kinds:
            labels = self._categorised(
                labels_by_id(self.dictionaries, kind),
                [kind] if kind in category_kinds else [],
            )
            facts = join_lookup(facts, labels, f"{kind}_id")
        return facts


def read_dictionaries(read: Callable[[str], DataFrame]) -> DataFrame:
    """Union the three stored dictionaries into one DataFrame of ``label_kind``, ``label_id`` and ``label``."""
    return union_all(
        read(table).select(lit(kind).alias("label_kind"), "*")
        for kind, table in tables.DICTIONARIES.items()
    )


def record_warehouse_settings(
    transaction: Transaction, warehouse: Warehouse, forces: Sequence[str]
) -> None:
    """Record the source folder, forces and calendar in the store's metadata for ``find_stored_warehouse``."""
    transaction.note(
        SETTINGS_METADATA_KEY,
        folder=Location(warehouse.feeds.spark, warehouse.feeds.folder).qualified(),
        forces=list(forces),
        start=warehouse.calendar.start.isoformat(),
        as_of=warehouse.calendar.as_of.isoformat(),
    )


def find_stored_warehouse(store: TableStore) -> StoredWarehouse | None:
    """Return the store's published warehouse, or ``None``. All tables are read from the same commit."""
    commit = store.latest()
    settings = commit.notes.get(SETTINGS_METADATA_KEY)
    if settings is None:
        return None
    feeds = Feeds(store.spark, settings["folder"], settings["forces"])
    calendar = Calendar(
        date.fromisoformat(settings["start"]), date.fromisoformat(settings["as_of"])
    )
    return StoredWarehouse(
        lambda name: store.scan(commit.tables[name]), feeds, calendar
    )


def require_warehouse(store: TableStore) -> StoredWarehouse:
    """Return the store's published warehouse. Raises ``LookupError`` if there is none."""
    warehouse = find_stored_warehouse(store)
    if warehouse is None:
        raise LookupError(f"{store.folder} holds no warehouse.")
    return warehouse


def open_standalone_store(spark: SparkSession, output_dir: str | None) -> TableStore:
    """Open a store for publishing a single table. Rejects warehouse stores to protect their referential integrity."""
    store = TableStore(spark, output_dir)
    if find_stored_warehouse(store):
        raise ValueError(
            f"{store.folder} holds a warehouse, whose tables are only replaced together."
        )
    return store


def open_warehouse(
    spark: SparkSession,
    folder: str,
    forces: Sequence[str] | None = None,
    start: date | None = None,
    as_of: date | None = None,
) -> Warehouse:
    """Open the warehouse stored in ``folder``, or derive one if the folder contains raw tables."""
    stored = find_stored_warehouse(TableStore(spark, folder))
    if stored and (forces or start or as_of):
        raise ValueError(f"The warehouse in {folder} has its own forces and calendar.")
    calendar = Calendar(start or DEFAULT_START, as_of or DEFAULT_AS_OF)
    return stored or DerivedWarehouse(
        Feeds(spark, folder, forces or DEFAULT_FORCES), calendar
    )


def warn_outside_calendar(rows: DataFrame, calendar: Calendar) -> None:
    """Log the number of street rows outside the calendar. Reads only the month column and shuffles only aggregates."""
    month_counts = rows.filter(col("feed") == STREET).groupBy("month_text").count()
    excluded_count = month_counts.agg(
        F.sum(when(~calendar.covers(parse_month("month_text")), col("count")))
    ).first()[0]
    if excluded_count:
        message = "%d street rows lie outside the calendar of %d to %d; set start or as_of to admit them"
        log.warning(message, excluded_count, calendar.first, calendar.last)
