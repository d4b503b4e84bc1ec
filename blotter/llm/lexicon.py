"""Log-odds of toxicity for words and word stems, with an informative Dirichlet prior.

See Monroe, Colaresi and Quinn, "Fightin' words" (2008).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log, try_divide, when

from blotter.llm.words import Tokens, split_tokens
from blotter.llm.workers import chunk_batches
from blotter.sources.scratch import Materializer

STEM_LENGTHS = (3, 4, 5, 6, 7)

_NON_ASCII_MARKS = "«»‹›“”„‘’…–—¡¿\u00a0"
_MIN_PENALTY = 0.01


@dataclass(frozen=True)
class LexiconConfig:
    """Smoothing and term selection settings for fitting a lexicon.

    Term counts are shrunk towards the corpus distribution by a prior equivalent to ``prior_documents`` documents.
    A term is included if its log-odds are at least ``min_log_odds`` and its likelihood-ratio statistic is at least
    ``min_significance``. The lexicon is broadcast, so fitting fails if it has more than ``max_terms`` terms.
    """

    prior_documents: float = 4.0
    min_log_odds: float = 1.5
    min_significance: float = 10.8
    max_terms: int = 200_000


@dataclass(frozen=True)
class Lexicon:
    """A table of each ``term``, its ``weight``, and leave-one-out weights that exclude one clean or toxic example.

    A word with no matching term scores ``-penalty``.
    """

    terms: pa.Table
    penalty: float

    def scores(self, tokens: Tokens, weight_column: str = "weight") -> np.ndarray:
        """Return the maximum weight among each token's terms."""
        known_terms = self.terms["term"].combine_chunks()
        weights = np.append(self.terms[weight_column].to_numpy(), 0)
        indices = pc.index_in(
            pa.concat_arrays(extract_terms(tokens.distinct)), known_terms
        ).fill_null(len(known_terms))
        max_weights = (
            weights[indices.to_numpy()].reshape(len(STEM_LENGTHS) + 1, -1).max(axis=0)
        )
        return np.where(max_weights > 0, max_weights, -self.penalty)[tokens.codes]


def extract_terms(words: pa.Array) -> list[pa.Array]:
    """Return the lowercased words and their stems of each length (e.g. ``idi-``), or null where a word is too short."""
    words = pc.utf8_trim(pc.utf8_lower(words), _NON_ASCII_MARKS)
    word_lengths = pc.utf8_length(words)

    def extract_stems(length: int) -> pa.Array:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "", "-"
        )
        return pc.if_else(pc.greater(word_lengths, length), stems, None)

    return [words, *map(extract_stems, STEM_LENGTHS)]


def _distinct_pairs(
    group_ids: np.ndarray, item_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(group_ids << 32 | item_ids)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 2**32 - 1


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean documents containing each term. A term is counted at most once per document."""
    for chunk in chunk_batches(batches):
        tokens = split_tokens(chunk["text"], with_marks=False)
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)
        word_docs, word_codes = _distinct_pairs(tokens.text_numbers(), tokens.codes)
        for terms in extract_terms(tokens.distinct):
            encoded = terms.dictionary_encode(null_encoding="encode")
            term_docs, term_codes = _distinct_pairs(
                word_docs, encoded.indices.to_numpy()[word_codes]
            )
            toxic = np.bincount(
                term_codes[is_toxic[term_docs]], minlength=len(encoded.dictionary)
            )
            clean = np.bincount(term_codes, minlength=len(encoded.dictionary)) - toxic
            yield pa.record_batch(
                {"term": encoded.dictionary, "toxic": toxic, "clean": clean}
            ).drop_null()


def fit_lexicon(
    examples: DataFrame, config: LexiconConfig, materialize: Materializer
) -> Lexicon:
    """Fit a lexicon on ``text`` and boolean ``toxic`` columns. The result is empty unless both classes have words."""
    sums = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    partial_counts = examples.select("text", "toxic").mapInArrow(
        _count_document_frequencies, "term string, toxic long, clean long"
    )
    counts = materialize(partial_counts.groupBy("term").agg(*sums))
    total_toxic, total_clean = counts.agg(*sums).first()
    if not total_toxic or not total_clean:
        counts = counts.limit(0)
        total_toxic = 1
        total_clean = 1
    toxic_rate = total_toxic / (total_toxic + total_clean)

    def compute_weight(toxic: Column, clean: Column) -> Column:
        def g_test_term(observed: Column, expected_rate: float) -> Column:
            return when(
                observed > 0,
                2
                * observed
                * log(try_divide(observed, expected_rate * (toxic + clean))),
            ).otherwise(0)

        prior = config.prior_documents
        log_odds = log(
            try_divide(toxic / toxic_rate + prior, clean / (1 - toxic_rate) + prior)
        )
        is_significant = (
            g_test_term(toxic, toxic_rate) + g_test_term(clean, 1 - toxic_rate)
            >= config.min_significance
        )
        return when(
            is_significant & (log_odds >= config.min_log_odds), log_odds
        ).otherwise(0.0)

    toxic, clean = col("toxic"), col("clean")
    weighted_terms = counts.filter(toxic > 0).withColumns(
        {
            "weight": compute_weight(toxic, clean),
            "without_clean": compute_weight(toxic, greatest(clean - 1, lit(0))),
            "without_toxic": compute_weight(toxic - 1, clean),
        }
    )
    terms = (
        weighted_terms.filter("without_clean > 0")
        .orderBy("term")
        .limit(config.max_terms + 1)
        .toArrow()
    )
    if len(terms) > config.max_terms:
        raise ValueError(
            f"Over {config.max_terms} terms are significant. Raise max_terms or min_significance."
        )
    # The penalty is the log-odds of out-of-lexicon words, which make up a larger share of clean text than toxic text.
    lexicon_toxic, lexicon_clean = (
        pc.sum(terms[name], min_count=0).as_py() for name in ("toxic", "clean")
    )
    penalty = np.log1p(-lexicon_clean / (total_clean + 1)) - np.log1p(
        -lexicon_toxic / (total_toxic + 1)
    )
    return Lexicon(terms.combine_chunks(), max(float(penalty), _MIN_PENALTY))
