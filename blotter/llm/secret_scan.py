"""Detect and redact credentials, using a random forest to filter out false positives from pattern matching.

The forest is trained with Spark ML and then compiled to a SQL expression. A scan is therefore a single projection of
built-in functions: no Python runs on the executors, and no text is shuffled.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    posexplode_outer,
    sha2,
    substr,
    transform,
    when,
    xxhash64,
)

from blotter.llm.columns import document_id, unique_column_name, sanitise_text
from blotter.llm.secret_candidates import (
    DICTIONARY,
    candidates,
    classify_secret,
    is_assignment_target,
)
from blotter.sources.scratch import passing_snapshots

_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")
_LEAF_PATTERN = re.compile(r"Predict: (\S+)")


@dataclass(frozen=True)
class SecretForest:
    """Decision trees as SQL expressions over ``candidate.features`` (1 = secret), and their training dictionary."""

    trees: Sequence[str]
    dictionary: Sequence[str] = DICTIONARY

    @classmethod
    def of(
        cls,
        model: RandomForestClassificationModel,
        dictionary: Sequence[str] = DICTIONARY,
    ) -> "SecretForest":
        return cls(
            [
                _tree_to_sql(iter(tree.toDebugString.splitlines()))
                for tree in model.trees
            ],
            dictionary,
        )

    def with_candidates(
        self, df: DataFrame, output_column: str, path_column: str | None
    ) -> DataFrame:
        """Add an array column of the candidates in ``text``, each with its fraction of positive tree ``votes``."""
        path = sanitise_text(path_column) if path_column else lit("")
        fields = f"candidate.value, candidate.before, ({' + '.join(self.trees)}) / {len(self.trees)}D AS votes"
        candidates_df = df.withColumn(
            output_column, candidates(sanitise_text(), path, self.dictionary)
        )
        return candidates_df.withColumn(
            output_column,
            expr(f"transform({output_column}, candidate -> struct({fields}))"),
        )


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert a Spark ML tree's debug string, which lists nodes in preorder, to a SQL expression."""
    for line in lines:
        if leaf := _LEAF_PATTERN.search(line):
            return f"{leaf[1]}D"
        if split := _SPLIT_PATTERN.search(line):
            return f"if(candidate.features[{split[1]}] <= {split[2]}D, {_tree_to_sql(lines)}, {_tree_to_sql(lines)})"
    raise ValueError("The description of a tree ends before its last leaf.")


def fit_secret_forest(
    findings: DataFrame,
    max_findings: int = 100_000,
    num_trees: int = 21,
    max_depth: int = 10,
    dictionary: Sequence[str] = DICTIONARY,
    seed: int = 0,
) -> SecretForest:
    """Train a random forest on findings with their surrounding ``text``, file ``path`` and ``is_secret`` label.

    Samples at most ``max_findings`` by hash. Rows without a label or a candidate are ignored. If no training data
    remains, the returned model classifies every candidate as a secret.
    For ``NAME=value``, the label applies to the value and the name is used as a negative example.
    """
    candidates_df = findings.select(
        "is_secret",
        candidates(sanitise_text(), sanitise_text("path"), dictionary).alias("found"),
    )
    label = col("is_secret").cast("double") * (
        ~is_assignment_target(col("found"), col("pos"))
    ).cast("double")
    exploded_df = candidates_df.select("*", posexplode_outer("found.features"))
    labelled_df = exploded_df.select(
        label.alias("label"), col("col").alias("features")
    ).dropna()
    with passing_snapshots(findings.sparkSession) as materialize:
        sample_df = materialize(
            labelled_df.orderBy(xxhash64("features", lit(seed)), "label").limit(
                max_findings
            )
        )
        if sample_df.isEmpty():
            return SecretForest(["1D"], dictionary)
        classifier = RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="0.5",
            seed=seed,
        )
        return SecretForest.of(
            classifier.fit(
                sample_df.withColumn("features", array_to_vector("features"))
            ),
            dictionary,
        )


def find_secrets(
    documents: DataFrame,
    forest: SecretForest,
    path_column: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return one row per candidate with the forest's prediction. Raw values are not included.

    Returns ``doc_id``, the zero-based ``start`` and ``length`` in code points, ``kind``, ``value_sha256`` (to track
    a leak across documents), ``probability`` (the fraction of positive votes) and ``is_secret``.

    Null or empty texts have no candidates, and long texts are not truncated. A null path is treated as empty. The
    threshold is inclusive. Rows are deduplicated on ``doc_id`` (including null), text and path. Empty input returns
    an empty result. Other columns are ignored.
    """
    path = col(path_column) if path_column else lit("")
    candidates_df = forest.with_candidates(
        documents.select(document_id(), "text", path.alias("path")), "found", "path"
    )
    exploded_df = candidates_df.select(
        "doc_id", xxhash64("text", "path").alias("row"), posexplode_outer("found")
    )
    value = col("col.value")
    findings_df = exploded_df.filter(col("pos").isNotNull()).select(
        "doc_id",
        "row",
        "pos",
        length("col.before").cast("long").alias("gap"),
        length(value).cast("long").alias("length"),
        classify_secret(value).alias("kind"),
        sha2(value, 256).alias("value_sha256"),
        col("col.votes").alias("probability"),
    )
    end_offset = F.sum(col("gap") + col("length")).over(
        Window.partitionBy("doc_id", "row").orderBy("pos")
    )
    return findings_df.distinct().select(
        "doc_id",
        (end_offset - col("length")).alias("start"),
        "length",
        "kind",
        "value_sha256",
        "probability",
        (col("probability") >= threshold).alias("is_secret"),
    )


def redact_secrets(
    documents: DataFrame,
    forest: SecretForest,
    path_column: str | None = None,
    threshold: float = 0.5,
    replacement: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret that ``find_secrets`` detects in ``text``, preserving all rows and columns.

    Null texts and texts without secrets are unchanged.
    """
    temp_column = unique_column_name(documents, "found")
    candidate_array = col(temp_column)

    def redact_candidate(candidate: Column) -> Column:
        value = when(candidate["votes"] >= threshold, replacement).otherwise(
            candidate["value"]
        )
        return concat(candidate["before"], value)

    prefix_length = aggregate(
        candidate_array,
        lit(0),
        lambda acc, x: acc + length(x["before"]) + length(x["value"]),
    )
    redacted = concat_ws(
        "",
        transform(candidate_array, redact_candidate),
        substr(sanitise_text(), prefix_length + 1),
    )
    text = when(array_max(candidate_array["votes"]) >= threshold, redacted).otherwise(
        col("text")
    )
    return (
        forest.with_candidates(documents, temp_column, path_column)
        .withColumn("text", text)
        .drop(temp_column)
    )
