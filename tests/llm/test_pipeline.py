"""Test the corpus pipeline and jobs on synthetic input and the sample tables."""

import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from blotter.llm import jobs
from tests.llm.made_up import documents, reference_token_ids, tokenizer_file
from tests.llm.test_toxicity import LABELS_SCHEMA
from tests.support import assert_matches_sql, assert_rows


def write_corpus(spark, folder, rows, labels) -> str:
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()


@pytest.mark.parametrize(
    ("job", "sql", "unstated"),
    [
        (jobs.adaptive_quality, "text_counts.sql", ["kept", "failed_rules"]),
        (jobs.url_verdicts, "url_rulings.sql", ["verdict", "block_probability"]),
        (jobs.source_mix, "source_targets.sql", ["taken", "source", "copies"]),
    ],
    ids=["quality", "addresses", "mix"],
)
def test_job_matches_reference_sql_on_exact_columns(spark, sample, job, sql, unstated):
    assert_matches_sql(
        job(spark, sample).drop(*unstated),
        sample,
        Path(jobs.__file__).with_name(sql).read_text(),
    )


def test_sample_documents_round_trip_through_token_shards(spark, sample):
    docs_pdf = pd.read_parquet(f"{sample}/documents.parquet").sort_values("doc_id")
    encoded = reference_token_ids(tokenizer_file("word_bpe_49k.json"), docs_pdf.text, 1)
    token_counts = np.array(list(map(len, encoded)))
    checksums = [zlib.crc32(np.array(ids, "<u4")) for ids in encoded]
    expected = zip(
        docs_pdf.doc_id,
        (np.cumsum(token_counts) - token_counts).tolist(),
        token_counts.tolist(),
        checksums,
    )
    assert_rows(jobs.grammar_token_shards(spark, sample), expected)


def test_neighbour_search_reaches_90_percent_recall_on_sample(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    vectors = np.stack(
        pd.read_parquet(f"{data_dir}/embeddings.parquet")
        .sort_values("vec_id")
        .embedding
    )
    expected = {
        (query_id, neighbour_id)
        for query_id in range(0, len(vectors), 100)
        for neighbour_id in np.argsort(
            np.linalg.norm(vectors - vectors[query_id], axis=1)
        )[1:11]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in jobs.multiprobe_neighbours(spark, data_dir).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_toxicity_classifier_has_high_recall_and_few_false_positives_on_held_out_sample(
    spark, sample_data
):
    data_dir = str(sample_data / "sf0.1")
    scores_pdf = jobs.toxicity_scores(spark, data_dir).toPandas()
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    positive_rate_by_label = held_out_pdf.groupby("toxic").predicted.mean()
    assert (
        positive_rate_by_label[1] >= 0.9
        and positive_rate_by_label[0] <= 0.01
        and scores_pdf.score.between(0, 1).all()
    )
