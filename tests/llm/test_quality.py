"""Tests for text quality metrics and per-group quality limits."""

import random
import re
from collections import Counter

import numpy as np
from pytest import approx

from blotter.llm.columns import WORD_PATTERN, document_id
from blotter.llm.jobs import read_table
from blotter.llm.quality import (
    SIGNALS,
    QualityRules,
    evaluate_quality,
    filter_by_quality,
    fit_limits,
    compute_text_metrics,
    sketch_signals,
)
from blotter.sources.scratch import snapshot
from tests.llm.made_up import documents, edge_case_rows, random_text
from tests.support import assert_rows, get_query_plan


def reference_counts(text: str) -> tuple:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_text_metrics_match_reference(spark):
    rng, fragments = random.Random(3), [
        "a ",
        "b ",
        "ab\t",
        "🙂",
        "<#>",
        "\n",
        "\r\n",
        "\u00a0",
    ]
    noise = ["".join(rng.choices(fragments, k=size)) for size in range(150)]
    half_repeated = " ".join(
        [random_text(1, 15), random_text(2, 30), random_text(1, 15)]
    )
    rows = edge_case_rows() + list(
        enumerate(
            [*noise, "a a a a", random_text(5, 49), random_text(5, 50), half_repeated],
            start=100,
        )
    )
    quality_df = evaluate_quality(documents(spark, rows))
    assert_rows(
        quality_df.select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        ),
        [(doc_id, *reference_counts(text or "")) for doc_id, text in rows],
    )
    assert quality_df.where("kept IS NULL OR kept AND base_failed").isEmpty()
    assert evaluate_quality(documents(spark, [])).isEmpty()


def make_markup_text(seed: int) -> str:
    return random_text(seed).replace(" ", "* ", 40)


def test_uses_group_limits_with_fallback_to_language_limits(spark):
    rows = [(i, random_text(i), "en", "news") for i in range(60)]
    rows += [(100 + i, make_markup_text(i), None, None) for i in range(60)]
    test_rows = [
        (200, make_markup_text(200), "en", "news"),
        (201, random_text(201).upper(), "en", "news"),
        (202, make_markup_text(202), "en", "rare"),
        (203, make_markup_text(203), None, "rare"),
        (204, random_text(204).replace(" ", "xxxxxxxx "), "rare", "rare"),
    ]
    rejected_df = (
        evaluate_quality(documents(spark, rows + test_rows))
        .where("NOT kept")
        .select("doc_id", "failed_rules")
    )
    symbol_failure = ["symbols_per_word"]
    assert_rows(
        rejected_df,
        [
            (200, symbol_failure),
            (201, ["capital_share"]),
            (202, symbol_failure),
            (204, ["word_length"]),
        ],
    )


def test_limits_from_merged_sketches_filter_without_python_udfs_or_shuffle(spark):
    corpus_df = snapshot(
        documents(spark, [(size, "x" * size, "en", "web") for size in range(1, 101)])
    )
    sketches = (
        sketch_signals(compute_text_metrics(corpus_df.where(predicate), document_id()))
        for predicate in ("doc_id < 30", "doc_id >= 30")
    )
    limits_df = snapshot(fit_limits(next(sketches).unionByName(next(sketches))))
    assert limits_df.first().limits.word_length == approx((25 - 3 * 50, 75 + 3 * 50))

    new_batch_df = snapshot(
        documents(
            spark,
            [
                (1, random_text(1), "en", "web"),
                (2, make_markup_text(2), "en", "web"),
                (3, make_markup_text(3), "fr"),
            ],
        )
    )
    filtered_df = filter_by_quality(new_batch_df, limits_df)
    assert filtered_df.columns == new_batch_df.columns and not re.search(
        "Python|Arrow|Exchange hash", get_query_plan(filtered_df)
    )
    assert_rows(filtered_df, new_batch_df.where("doc_id != 2"))


def exact_fences(values: np.ndarray) -> np.ndarray:
    q1, q3 = np.quantile(values, [0.25, 0.75], method="inverted_cdf")
    positive_q1 = (
        np.quantile(values[values > 0], 0.25, method="inverted_cdf")
        if values.any()
        else 0
    )
    adjusted_iqr = q3 - q1 + (values > 0).mean() * (positive_q1 - q1)
    return np.array([q1 - 3 * adjusted_iqr, q3 + 3 * adjusted_iqr])


def test_quality_results_match_exact_quantiles_and_labels(spark, sample_data, tmp_path):
    data_dir = str(sample_data / "sf0.1")
    limits_dir = str(tmp_path / "limits")
    corpus_df = read_table(spark, data_dir, "documents")
    labels_df = read_table(spark, data_dir, "labels")
    quality_pdf = (
        evaluate_quality(corpus_df, limits_dir=limits_dir)
        .where("n_words > 0")
        .join(labels_df, "doc_id", "left")
        .toPandas()
    )
    expected_failed = quality_pdf.base_failed.to_numpy(copy=True)
    for signal in SIGNALS:
        counts = quality_pdf[signal.numerator].to_numpy()
        sizes = quality_pdf[signal.denominator].to_numpy()
        values = counts / sizes
        noise_margin = 3 * np.sqrt(signal.clump * counts) / sizes
        for (lang, _), group_indices in quality_pdf.groupby(
            ["lang", "source"]
        ).indices.items():
            limits = exact_fences(values)
            for group_values in (
                values[quality_pdf.lang == lang],
                values[group_indices],
            ):
                limits += min(len(group_values) / 50, 1) * (
                    exact_fences(group_values) - limits
                )
            is_outlier = (values - noise_margin > limits[1]) | (
                values + noise_margin < limits[0]
            ) & signal.has_lower_limit
            expected_failed[group_indices] |= is_outlier[group_indices]
    assert (quality_pdf.kept == ~expected_failed).all()

    pass_rate = quality_pdf[~quality_pdf.base_failed].groupby("quality").kept.mean()
    assert pass_rate[0] < 0.05 and pass_rate[1] > 0.98
    upper_limits_df = spark.read.parquet(limits_dir).selectExpr(
        *(f"limits.{sig.name}.high AS {sig.name}" for sig in SIGNALS)
    )
    assert upper_limits_df.toPandas().nunique().min() > 30


def test_limits_are_inclusive_and_persisted_limits_are_reused(spark, tmp_path):
    def get_rejected(rows):
        quality_df = evaluate_quality(
            documents(spark, rows), QualityRules(leeway=0), str(tmp_path / "limits")
        )
        return quality_df.where("NOT kept").select("doc_id", "failed_rules")

    assert_rows(get_rejected([(i, make_markup_text(i)) for i in range(50)]), [])
    new_rows = [
        (1, make_markup_text(1)),
        (2, "#" + make_markup_text(2)[1:]),
        (3, make_markup_text(3)[1:]),
    ]
    assert_rows(
        get_rejected(new_rows), [(2, ["symbols_per_word"]), (3, ["word_length"])]
    )


def test_tolerates_a_few_symbols_when_baseline_has_none(spark):
    rows = [
        *((i, random_text(i)) for i in range(60)),
        (60, random_text(60) + " R&D <b>5%</b>"),
        (61, make_markup_text(61)),
    ]
    assert_rows(
        evaluate_quality(documents(spark, rows)).where("NOT kept").select("doc_id"),
        [(61,)],
    )
