"""Build incidents from source rows: deduplicate by id, generate missing ids and resolve final outcomes.

Everything builds on one aggregation, ``case_files``. It shuffles each source row once, pre-aggregates
hot keys before the shuffle, needs no join, and its result can be merged with that of a later delivery.

Identical anti-social reports without an id are separate incidents. They are represented by one row whose
``incidents`` column holds their count, so downstream reports sum that column instead of counting
rows. ``explode_incidents`` expands them when each needs its own row and id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_arrays,
    map_zip_with,
    min_by,
    sequence,
    struct,
    substring,
    try_element_at,
    when,
    xxhash64,
)

from blotter.functions.columns import ColumnOrName
from blotter.functions.keys import content_digest
from blotter.functions.measures import total
from blotter.functions.months import month_diff, parse_month
from blotter.functions.text import normalise_text
from blotter.operators.ids import pack_ids, unpacked_id
from blotter.operators.joins import join_lookup, apply_bloom_filter
from blotter.operators.outcomes import (
    OUTCOME_KEY,
    ranked_outcome,
    unpack_ranked_outcome,
)
from blotter.sources.buckets import Batch, estimate_task_count
from blotter.sources.schemas import STREET

# The only crime type (normalised) that forces report without an id.
ANTISOCIAL_TYPE = "anti-social behaviour"

# Label for a missing outcome.
NO_OUTCOME = "None"

CASE_KEY = ("crime_id", "generated")
INCIDENT_COLUMNS = (
    "crime_id",
    "source_id",
    "force_name",
    "crime_date",
    "lsoa_code",
    "crime_type",
    "last_outcome",
)
TIMELINE_COLUMNS = (
    "crime_id",
    "source_id",
    "force_name",
    "crime_date",
    "outcome_date",
    "months_between",
    "lsoa_code",
    "crime_type",
    "first_outcome",
    "final_outcome",
)

# A generated id is this prefix, 40 digits of a digest, a hyphen and a copy number: at most 64 characters.
_GENERATED_PREFIX = "asb-"
_DIGEST_LENGTH = 40

# Copies of one report are numbered in blocks of this size, which are distributed across the cluster.
COPIES_PER_BLOCK = 50_000

# Skew threshold: a case with roughly this many rows would overload the task that its id hashes to.
CROWDED_ROWS = 20_000

# Fraction of a delivery sampled to estimate its size and detect skewed cases. Does not affect results.
_PROBED_SHARE = 0.001

# The source columns needed to build a case file. Repetitive columns come first so that they compress together.
_CASE_RECORD_COLUMNS = (
    "is_report",
    "date_key",
    "force_name",
    "outcome",
    "crime_type",
    "lsoa_code",
    "crime_id",
)


def is_antisocial() -> Column:
    """Whether a row's ``crime_type`` is anti-social behaviour. Never null."""
    return normalise_text("crime_type").eqNullSafe(ANTISOCIAL_TYPE)


def is_identifiable() -> Column:
    """Return whether a source row has an id or is eligible for a generated one."""
    return isnotnull("crime_id") | is_antisocial()


def has_location() -> Column:
    """Return whether an incident has an area code. Incidents without one cannot be used in any report."""
    return isnotnull("lsoa_code")


def case_id(date_key: Column, source_id: ColumnOrName = "crime_id") -> Column:
    """Return a row's case id: its source id if present, otherwise a digest of its report fields and ``date_key``."""
    digest = content_digest(
        "force_name", date_key, "lsoa_code", "crime_type", "outcome"
    )
    return coalesce(
        source_id, concat(lit(_GENERATED_PREFIX), substring(digest, 1, _DIGEST_LENGTH))
    )


def _ranked_report() -> Column:
    """Build a sortable struct from a street row. Deduplication keeps the minimum; the flags sort nulls last."""
    return struct(
        expr("force_name"),
        expr("date_key IS NULL AS no_date"),
        expr("date_key AS crime_date"),
        expr("lsoa_code IS NULL AS no_area"),
        expr("lsoa_code"),
        expr("crime_type IS NULL AS no_type"),
        normalise_text("crime_type").alias("type_key"),
        expr("outcome IS NULL AS no_outcome"),
        normalise_text("outcome").alias("outcome_key"),
        expr("crime_type"),
        expr("outcome AS last_outcome"),
    )


def _select_case_records(rows: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Project identifiable source rows to case records, each with a ``copies`` count of 1."""
    derived_columns = {
        "copies": lit(1),
        "is_report": col("feed") == STREET,
        "date_key": parse_month("month_text"),
    }
    return (
        rows.filter(is_identifiable())
        .withColumns(derived_columns)
        .select(*dict.fromkeys(["copies", *_CASE_RECORD_COLUMNS, *per]))
    )


def _case_key_columns(source_id: ColumnOrName = "crime_id") -> dict[str, Column]:
    """Return the ``CASE_KEY`` expressions for a case record."""
    return {
        "crime_id": case_id(col("date_key"), source_id),
        "generated": col("is_report") & isnull("crime_id"),
    }


def _ranking_structs() -> tuple[Column, Column]:
    """Return a case record's ranked report and ranked outcome structs. Whichever does not apply is null."""
    is_report = col("is_report")
    return when(is_report, _ranked_report()), when(
        ~is_report, ranked_outcome("date_key", "outcome")
    )


def _aggregate_case_records(
    keyed_records: DataFrame, outcome_forces: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Aggregate records by case. The wide ranking structs are built inside the aggregation to keep the preceding sort narrow."""
    report, outcome = _ranking_structs()
    aggregates = [
        F.min(report).alias("report"),
        total("copies", col("is_report")).alias("report_rows"),
    ]
    if outcome_forces:
        final_outcomes = [
            F.min(when(col("force_name") == force, outcome)) for force in outcome_forces
        ]
        aggregates.append(
            map_from_arrays(lit(list(outcome_forces)), array(*final_outcomes)).alias(
                "outcomes"
            )
        )
    return keyed_records.groupBy(*CASE_KEY, *per).agg(*aggregates)


def case_files(
    rows: DataFrame, outcome_forces: Sequence[str] = (), per: Sequence[str] = ()
) -> DataFrame:
    """Aggregate source rows to one row per incident id and any additional grouping columns in ``per``.

    ``crime_id``     the source id, or a digest of the report if ``generated``
    ``report``       the retained street row: the first when ordered by force, month, area, type and outcome
    ``report_rows``  the number of street rows
    ``outcomes``     the final outcome from each of ``outcome_forces``, if any are given

    Outcomes are kept per force because an id may occur in several forces, and only the force of the
    retained report applies. ``report`` is null for a case whose report has not arrived.
    """
    return _aggregate_case_records(
        _select_case_records(rows, per).withColumns(_case_key_columns()),
        outcome_forces,
        per,
    )


def _case_hash() -> Column:
    return xxhash64(case_id(col("date_key")))


def _estimate_size_and_skew(rows: DataFrame) -> tuple[float, list[int]]:
    """Sample a delivery and return its estimated case record count and the ``_case_hash`` of each skewed case."""
    case_counts = (
        _select_case_records(rows.sample(fraction=_PROBED_SHARE, seed=0))
        .groupBy(_case_hash().alias("hash"))
        .count()
    )
    skewed_hash = when(col("count") >= CROWDED_ROWS * _PROBED_SHARE, col("hash"))
    sample_count, skewed_hashes = case_counts.agg(
        total("count"), collect_list(skewed_hash)
    ).first()
    return sample_count / _PROBED_SHARE, skewed_hashes


def _preaggregate_skewed_cases(records: DataFrame, is_skewed: Column) -> DataFrame:
    """Reduce each skewed case to its top-ranked record per feed and force, summing ``copies``."""
    key_columns = [
        column.alias(f"case_{name}") for name, column in _case_key_columns().items()
    ]
    preaggregated = (
        records.filter(is_skewed)
        .groupBy(*key_columns, "is_report", "force_name")
        .agg(
            F.sum("copies").alias("copies"),
            min_by(struct(*_CASE_RECORD_COLUMNS), struct(*_ranking_structs())).alias(
                "best"
            ),
        )
    )
    return records.filter(~is_skewed).unionByName(
        preaggregated.select("copies", "best.*")
    )


def build_case_batch(rows: DataFrame, outcome_forces: Sequence[str] = ()) -> Batch:
    """Build a batch of a delivery's ``case_files``, partitioned to match the target table's buckets.

    Rows are shuffled unsorted and with packed ids, and the bucket count scales with the row count so that each sort
    fits in its task. Only skewed cases are pre-aggregated before the shuffle. The input is read more than once.
    """
    records, (row_count, skewed_hashes) = _select_case_records(
        rows
    ), _estimate_size_and_skew(rows)
    packed = pack_ids(
        _preaggregate_skewed_cases(records, _case_hash().isin(skewed_hashes))
        if skewed_hashes
        else records
    )
    key_columns = _case_key_columns(unpacked_id())

    def aggregate_by_bucket(num_buckets: int) -> DataFrame:
        return _aggregate_case_records(
            packed.repartition(num_buckets, *key_columns.values()).withColumns(
                key_columns
            ),
            outcome_forces,
        )

    return Batch(aggregate_by_bucket, estimate_task_count(rows.sparkSession, row_count))


def build_case_files_for_keys(
    keys: DataFrame,
    rows: DataFrame,
    outcome_forces: Sequence[str] = (),
    per: Sequence[str] = (),
) -> DataFrame:
    """Build the ``case_files`` matching ``keys`` by ``crime_id`` or full case key. Most other rows are dropped before the shuffle."""
    keyed_rows = rows.withColumn("case_id", case_id(parse_month("month_text")))
    candidates = apply_bloom_filter(
        keyed_rows, keys.selectExpr("crime_id AS case_id"), ["case_id"]
    )
    return join_lookup(
        case_files(candidates, outcome_forces, per), keys, keys.columns, "left_semi"
    )


def combine_cases(parts: DataFrame, outcome_forces: Sequence[str]) -> DataFrame:
    """Merge the case files from multiple deliveries into one per id."""
    final_outcomes = [
        F.min(try_element_at("outcomes", lit(force))) for force in outcome_forces
    ]
    return parts.groupBy(*CASE_KEY).agg(
        F.min("report").alias("report"),
        F.sum("report_rows").alias("report_rows"),
        map_from_arrays(lit(list(outcome_forces)), array(*final_outcomes)).alias(
            "outcomes"
        ),
    )


def revise_cases(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming case files with existing ones, returning only the cases in ``incoming``.

    ``before`` holds the existing ``report``, ``report_rows`` and ``outcomes``, and is null for a new case.
    """
    before = existing.selectExpr(
        *CASE_KEY, "struct(report, report_rows, outcomes) AS before"
    )
    merged_outcomes = map_zip_with(
        "before.outcomes", "outcomes", lambda force, old, new: least(old, new)
    )
    return incoming.join(before, list(CASE_KEY), "left").withColumns(
        {
            "report": least("before.report", "report"),
            "report_rows": expr("report_rows + coalesce(before.report_rows, 0)"),
            "outcomes": coalesce(merged_outcomes, "outcomes"),
        }
    )


def compute_timeline_changes(revised_cases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the timeline rows to insert after ``revise_cases``, and the ``crime_id`` and ``crime_date`` of those to delete.

    A corrected incident appears in both, unless its newly retained report has no area. Additional copies
    of a report without an id continue the existing numbering, and earlier copies are unchanged.
    """
    is_changed = expr(
        "report IS DISTINCT FROM before.report OR try_element_at(outcomes, report.force_name)"
        " IS DISTINCT FROM try_element_at(before.outcomes, report.force_name)"
    )
    inserts = with_same_force_outcome(
        get_located_incidents(revised_cases.filter(col("generated") | is_changed))
    )
    deletes = revised_cases.filter(is_changed).filter(
        "NOT generated AND before.report.lsoa_code IS NOT NULL"
    )
    return (
        explode_incidents(
            inserts, already_numbered=expr("coalesce(before.report_rows, 0)")
        ),
        deletes.selectExpr("crime_id", "before.report.crime_date"),
    )


def get_deduplicated_reports(cases: DataFrame) -> DataFrame:
    """Return the cases that have a report, with or without an area, and flatten the report into columns."""
    return cases.filter("report IS NOT NULL").selectExpr(
        "*",
        "IF(generated, NULL, crime_id) AS source_id",
        "report.force_name",
        "report.crime_date",
        "report.lsoa_code",
        "report.crime_type",
        "report.last_outcome",
        "IF(generated, report_rows, 1) AS incidents",
    )


def get_located_incidents(cases: DataFrame) -> DataFrame:
    """Return the incidents whose retained report has an area. Areas are never filled from discarded duplicates."""
    return get_deduplicated_reports(cases).filter(has_location())


def _with_timeline_columns(incidents: DataFrame) -> DataFrame:
    return incidents.withColumns(
        {
            "months_between": month_diff("crime_date", "outcome_date"),
            "first_outcome": coalesce("last_outcome", lit(NO_OUTCOME)),
            "final_outcome": coalesce("outcome_type", lit(NO_OUTCOME)),
        }
    )


def with_same_force_outcome(incidents: DataFrame) -> DataFrame:
    """Add timeline columns to incidents built from case files, using the final outcome from each incident's own force."""
    force_outcome = try_element_at("outcomes", "force_name")
    return _with_timeline_columns(
        incidents.withColumns(unpack_ranked_outcome(force_outcome))
    )


def join_outcomes(incidents: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Build the timeline by joining separately cleaned incidents and final outcomes. Both have one row per id."""
    return _with_timeline_columns(
        incidents.join(outcomes, list(reversed(OUTCOME_KEY)), "left")
    )


def explode_incidents(
    incidents: DataFrame, already_numbered: Column | int = 0
) -> DataFrame:
    """Explode to one row per incident, assigning a unique id to each copy of a report without a source id.

    The id combines the report digest and copy number, so it is deterministic regardless of row order
    or task retries. The first ``already_numbered`` copies, emitted by an earlier run, are skipped.
    """
    generated_incidents = incidents.filter("generated")
    first_copy_no = lit(already_numbered) + 1
    # Set the partition count explicitly: the block rows are tiny, so AQE would coalesce them into one task.
    num_partitions = int(
        incidents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    block_end = least(col("block_start") + (COPIES_PER_BLOCK - 1), "incidents")
    copies = (
        generated_incidents.filter(first_copy_no <= col("incidents"))
        .withColumn(
            "block_start",
            explode(sequence(first_copy_no, "incidents", lit(COPIES_PER_BLOCK))),
        )
        .repartition(num_partitions, "crime_id", "block_start")
        .withColumn("copy_no", explode(sequence("block_start", block_end)))
        .withColumns(
            {"crime_id": concat_ws("-", "crime_id", "copy_no"), "incidents": lit(1)}
        )
        .drop("block_start", "copy_no")
    )
    return incidents.filter("NOT generated").unionByName(copies)
