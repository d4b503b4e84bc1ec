"""Mapping of crime types to four categories and outcomes to three."""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, element_at, lit, when

from blotter.functions.measures import classify
from blotter.functions.text import normalise_text
from blotter.operators.dictionaries import CRIME_TYPE, LABEL_KINDS
from blotter.operators.incidents import NO_OUTCOME
from blotter.operators.joins import join_lookup

# Category names in id order, starting at 1.
CRIME_CATEGORIES = THEFT, VIOLENT, ANTISOCIAL, OTHER = (
    "Theft",
    "Violent",
    "Antisocial",
    "Other",
)
OUTCOME_CATEGORIES = NO_CONSEQUENCE, PENALTY, WARNING = (
    "No Consequence",
    "Penalty Issued",
    "Warning",
)

# The identifier used for each crime category in column names.
CATEGORY_COLUMNS = {category: category.lower() for category in CRIME_CATEGORIES}

# The category column for each label kind.
_CATEGORY_COLUMN_BY_KIND = {
    "crime_type": "category",
    "first_outcome": "first_category",
    "final_outcome": "final_category",
}

IdLists = Mapping[str, Mapping[str, Collection[int]]]

# The dictionary ids that legacy dashboards assign to each category. Unlisted ids get the default category.
LEGACY_ID_LISTS: IdLists = {
    "crime_type": {ANTISOCIAL: (1, 2, 11), VIOLENT: (3, 4, 6, 13, 14), OTHER: (16,)},
    "first_outcome": {
        NO_CONSEQUENCE: (0, 1, 4, 8, 11, 15, 16, 18, 20, 22, 23, 24, 25, 26),
        WARNING: (12, 17, 19),
    },
    "final_outcome": {
        NO_CONSEQUENCE: (0, 1, 9, 13, 15, 17, 20, 21, 22, 23),
        WARNING: (10, 14, 16),
    },
}


def _names(kind: Column) -> Column:
    return when(kind == CRIME_TYPE, lit(list(CRIME_CATEGORIES))).otherwise(
        lit(list(OUTCOME_CATEGORIES))
    )


def category_id() -> Column:
    """Return the id of ``category`` within its ``label_kind``, or 0 if the category is unknown."""
    return array_position(_names(col("label_kind")), col("category")).cast("int")


def resolve_rules(label_rules: DataFrame) -> DataFrame:
    """Deduplicate analyst-maintained rules to one ``ruled_category`` per ``label_kind`` and normalised ``label_key``.

    Rules with an unknown category are ignored. If a label has several rules, the lowest category id is used.
    """
    return (
        label_rules.withColumn("category_id", category_id())
        .filter("category_id > 0")
        .groupBy("label_kind", normalise_text("label_text").alias("label_key"))
        .agg(
            element_at(_names(col("label_kind")), F.min("category_id")).alias(
                "ruled_category"
            )
        )
    )


def _resolve_category(is_crime_type: Column) -> Column:
    """Resolve the category of ``label_key`` from its ``ruled_category``, if any, and the defaults."""
    return (
        when(is_crime_type, coalesce("ruled_category", lit(THEFT)))
        .when(col("label_key") == NO_OUTCOME.lower(), NO_CONSEQUENCE)
        .otherwise(coalesce("ruled_category", lit(PENALTY)))
    )


def categorise_labels(labels: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``category`` by joining the rules on ``label_kind`` and ``label_key``.

    Unmatched crime types default to theft and outcomes to penalty. ``NO_OUTCOME`` always maps to ``NO_CONSEQUENCE``.
    """
    joined = join_lookup(labels, rules, ["label_kind", "label_key"], "left")
    return joined.withColumn(
        "category", _resolve_category(col("label_kind") == CRIME_TYPE)
    )


def with_categories(
    rows: DataFrame, rules: DataFrame, kinds: Iterable[str] = LABEL_KINDS
) -> DataFrame:
    """Add the category column for each label kind: ``category``, ``first_category`` or ``final_category``."""
    for kind in kinds:
        kind_rules = rules.filter(col("label_kind") == kind).drop("label_kind")
        rows = (
            join_lookup(
                rows.withColumn("label_key", normalise_text(kind)),
                kind_rules,
                "label_key",
                "left",
            )
            .withColumn(
                _CATEGORY_COLUMN_BY_KIND[kind],
                _resolve_category(lit(kind == CRIME_TYPE)),
            )
            .drop("label_key", "ruled_category")
        )
    return rows


def with_deciding_category(rows: DataFrame) -> DataFrame:
    """Add ``deciding_category``, derived from ``first_category`` and ``final_category``.

    The first outcome takes precedence unless it had no consequence, so no incident is both a warning and a penalty.
    """
    first = col("first_category")
    final = col("final_category")
    return rows.withColumn(
        "deciding_category", when(first == NO_CONSEQUENCE, final).otherwise(first)
    )


def category_by_id(id_lists: IdLists = LEGACY_ID_LISTS) -> Column:
    """Return the category of a dictionary entry based on its ``label_id``, ignoring the label text."""
    return coalesce(
        *(
            when(
                col("label_kind") == kind,
                classify("label_id", groups, THEFT if kind == CRIME_TYPE else PENALTY),
            )
            for kind, groups in id_lists.items()
        )
    )
