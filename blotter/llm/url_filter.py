"""URL filtering using explicit allow/block rules, with a word-based classifier as the fallback.

Names like ``bestcasinobonus`` are segmented into their most likely words under a unigram model, and a multinomial
naive Bayes classifier scores the host and path tokens. Each distinct name is segmented once and word counts are
looked up with a join, so neither the vocabulary nor the classifier has to fit in memory.

Without labelled URLs, a few seed words provide weak labels. The seeds are excluded from the features, since the
classifier would otherwise just memorise the list. It learns from co-occurring words instead, so it can block a URL
that has no seed word and allow one that does.
"""

import math
import string
from collections.abc import Iterable, Iterator, Sequence
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    exp,
    explode,
    lit,
    log,
    lower,
    map_from_entries,
    md5,
    regexp_extract,
    regexp_replace,
    struct,
    translate,
    unhex,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from blotter.llm.columns import extract_matches, sanitise_text
from blotter.llm.workers import CHUNK_BYTES, chunk_batches, ship_package
from blotter.operators.joins import join_lookup
from blotter.operators.reshape import union_all
from blotter.sources.scratch import Materializer, passing_snapshots, snapshot

# Keywords for gambling, adult, pharmacy, advertising and piracy sites. Used to label URLs when no examples are given.
SEED_WORDS = (
    *("casino", "poker", "bets", "betting", "jackpot", "roulette"),
    *("adult", "porn", "xxx", "escort"),
    *("pills", "viagra"),
    *("ads", "adserver", "spam"),
    *("warez", "keygen"),
)

# A name is a sequence of consecutive letters.
_NAME_PATTERN = r"\p{L}+"
_SPARK_HASH_SEED = 42
_SEED_WORD_FREQUENCY = 1e-4
_UNKNOWN_LETTER_COST = math.log(10)
_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<[^<>]*>|&#?\w{1,8};"


class Rule(NamedTuple):
    """An allow/block rule that matches a host and its subdomains, for paths starting with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def segment(name: str, counts: dict[str, float], total: float) -> list[str]:
    """Return the most likely word segmentation of a name. Each letter makes an unknown word ten times less likely."""
    costs = [0.0]
    starts = [0]
    log_total = math.log(total)
    lengths = set(map(len, counts))
    unknown_cost, unknown_start = math.inf, 0
    for end in range(1, len(name) + 1):
        unknown_cost, unknown_start = min(
            (unknown_cost, unknown_start), (costs[-1], end - 1)
        )
        unknown_cost += _UNKNOWN_LETTER_COST
        suffixes = (name[end - length : end] for length in lengths if length <= end)
        matches = (
            (end - len(word), counts[word]) for word in suffixes if word in counts
        )
        cost, start = min(
            [
                (unknown_cost, unknown_start),
                *((costs[i] - math.log(count), i) for i, count in matches),
            ]
        )
        costs.append(cost + log_total)
        starts.append(start)
    words, end = [], len(name)
    while end:
        words.append(name[starts[end] : end])
        end = starts[end]
    return words[::-1]


def page_word_counts(pages: DataFrame) -> DataFrame:
    """Return the ``count`` of each lowercased ``word`` in the visible text of the pages' ``html``."""
    visible_text = regexp_replace(sanitise_text("html"), _MARKUP_PATTERN, " ")
    words = pages.select(
        explode(extract_matches(visible_text, _NAME_PATTERN)).alias("word")
    )
    return words.groupBy(lower("word").alias("word")).count()


def _substring_hashes(name: str, lengths: Sequence[int]) -> np.ndarray:
    """Return the distinct hashes of all substrings of the given lengths, matching Spark's ``xxhash64``."""
    substrings = (
        name[start : start + length]
        for length in lengths
        for start in range(len(name) - length + 1)
    )
    hashes = {
        xxh64_intdigest(substring.encode(), _SPARK_HASH_SEED)
        for substring in substrings
    }
    return np.fromiter(hashes, np.uint64).view(np.int64)


def segment_names(
    names: DataFrame, word_counts: DataFrame, known_words: Sequence[str] = ()
) -> DataFrame:
    """Segment each distinct ``name`` into ``words``. ``known_words`` count as frequent even if absent from the corpus.

    Names and words may have any length. ``is_clear`` is true if the result has no unknown or single-letter words.
    """
    ship_package(names.sparkSession)
    total, lengths = word_counts.agg(
        F.sum("count"), collect_set(F.length("word"))
    ).first()
    total = max(total or 0, 1 / _SEED_WORD_FREQUENCY)
    min_counts = dict.fromkeys(known_words, _SEED_WORD_FREQUENCY * total)

    def hash_substrings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(
            batches, "name", CHUNK_BYTES // max(len(lengths), 1)
        ):
            hashes = [
                _substring_hashes(name, lengths) for name in chunk["name"].to_pylist()
            ]
            yield pa.record_batch(
                {"key": chunk["key"], "hashes": pa.array(hashes, pa.list_(pa.int64()))}
            )

    def segment_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            splits, is_clear = [], []
            for name, entries in zip(batch["name"], batch["counted"]):
                counts = min_counts | {
                    word: max(n, min_counts.get(word, 0))
                    for word, n in entries.as_py() or ()
                }
                splits.append(segment(name.as_py(), counts, total))
                is_clear.append(
                    all(len(word) > 1 and word in counts for word in splits[-1])
                )
            columns = (
                batch["name"],
                pa.array(splits, pa.list_(pa.string())),
                pa.array(is_clear, pa.bool_()),
            )
            yield pa.record_batch(list(columns), ["name", "words", "is_clear"])

    keyed = names.select("name", xxhash64("name").alias("key"))
    lattice = keyed.mapInArrow(
        hash_substrings, "key long, hashes array<long>"
    ).withColumn("hash", explode("hashes"))
    vocabulary = word_counts.filter("count > 0 AND word != ''").withColumn(
        "hash", xxhash64("word")
    )
    count_map = map_from_entries(collect_set(struct("word", "count"))).alias("counted")
    matches = lattice.join(vocabulary, "hash").groupBy("key").agg(count_map)
    return keyed.join(matches, "key", "left").mapInArrow(
        segment_batches, "name string, words array<string>, is_clear boolean"
    )


def _parse_urls(df: DataFrame, passthrough_col: str) -> DataFrame:
    """Parse ``url`` into ``host``, ``path`` and an ``address`` hash key of both, retaining ``passthrough_col``."""
    url = sanitise_text("url")
    host = translate(
        regexp_extract(url, _URL_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    parts = df.select(
        passthrough_col,
        host.alias("host"),
        regexp_extract(url, _URL_PATTERN, 2).alias("path"),
    )
    return parts.withColumn("address", unhex(md5(concat("host", "path"))))


def _tokenize_urls(
    urls: DataFrame,
    word_counts: DataFrame,
    known_words: Sequence[str],
    keep: Materializer,
) -> DataFrame:
    """Tokenize each distinct ``address`` into one row per ``word``, with ``part`` indicating host or path."""
    distinct_urls = urls.select("address", "host", "path").distinct()
    parts = distinct_urls.unpivot("address", ["host", "path"], "part", "text")
    names = keep(
        parts.select(
            "address",
            "part",
            explode(extract_matches(lower("text"), _NAME_PATTERN)).alias("name"),
        )
    )
    segmented = keep(
        segment_names(names.select("name").distinct(), word_counts, known_words)
    )
    return join_lookup(names, segmented, "name").select(
        "address", "part", "is_clear", explode("words").alias("word")
    )


def score_urls(
    tokens: DataFrame,
    labels: DataFrame,
    smoothing: float,
    leave_own_out: bool,
    keep: Materializer,
) -> tuple[DataFrame, float]:
    """Return the summed naive Bayes log-likelihood ratio (``evidence``) per ``address``, and the prior log-odds.

    ``leave_own_out`` enables leave-one-out scoring: each URL is scored using only the other URLs' counts, so a wrong
    label cannot reinforce itself. Words that occur in no remaining labelled URL are ignored.
    """
    class_counts = count_if("blocked").alias("in_blocked"), count_if(
        ~col("blocked")
    ).alias("in_allowed")
    by_word = tokens.join(labels, "address", "left").groupBy("address", "part", "word")
    url_counts = keep(
        by_word.agg(struct(F.count("*").alias("n"), *class_counts).alias("own"))
    )
    class_cols = "in_blocked", "in_allowed"
    counts = url_counts.groupBy("part", "word").agg(
        *(F.sum(f"own.{name}").alias(name) for name in class_cols)
    )
    counts = keep(counts.filter("in_blocked + in_allowed > 0"))
    totals = counts.agg(*(F.sum(col(name) + smoothing) for name in class_cols)).first()
    num_blocked, num_allowed = labels.agg(*class_counts).first()

    in_blocked, in_allowed = (
        col(name) - col(f"own.{name}") * int(leave_own_out) for name in class_cols
    )
    ratio = (
        (in_blocked + smoothing)
        / (in_allowed + smoothing)
        * (totals[1] or 1)
        / (totals[0] or 1)
    )
    features = join_lookup(url_counts, counts, ["part", "word"]).filter(
        in_blocked + in_allowed > 0
    )
    prior = (
        -math.inf
        if not num_blocked
        else math.log(num_blocked / num_allowed) if num_allowed else math.inf
    )
    return (
        features.groupBy("address").agg(
            F.sum(col("own.n") * log(ratio)).alias("evidence")
        ),
        prior,
    )


def _score_urls_from_seeds(
    tokens: DataFrame,
    seed_words: Sequence[str],
    seed_odds: float,
    smoothing: float,
    keep: Materializer,
) -> tuple[DataFrame, float]:
    """Run ``score_urls`` with seed-word labels. Seeds are not features, but raise a URL's prior to ``seed_odds``."""
    is_seed = col("word").isin(list(seed_words))
    labels = keep(
        tokens.groupBy("address").agg(
            bool_or(is_seed & col("is_clear")).alias("blocked")
        )
    )
    evidence, prior = score_urls(
        tokens.filter(~is_seed), labels, smoothing, leave_own_out=True, keep=keep
    )
    seed_boost = labels.filter("blocked").select(
        "address", lit(max(math.log(seed_odds) - prior, 0.0))
    )
    return (
        evidence.union(seed_boost)
        .groupBy("address")
        .agg(F.sum("evidence").alias("evidence")),
        prior,
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        matches_host = (col("host") == rule.host) | col("host").endswith(
            f".{rule.host}"
        )
        outcome = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        return when(matches_host & col("path").startswith(rule.path), outcome)

    longest_first = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )
    return coalesce(
        *map(match_rule, longest_first),
        lit(None).cast("struct<rule: string, verdict: string>"),
    )


def classify_urls(
    pages: DataFrame,
    word_counts: DataFrame,
    rules: Sequence[Rule] = (),
    examples: DataFrame | None = None,
    seed_words: Sequence[str] = SEED_WORDS,
    smoothing: float = 0.1,
    seed_odds: float = 9.0,
) -> DataFrame:
    """Classify each ``url``, returning ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``block_probability``.

    The longest matching rule takes precedence, with ties going to block rules. If no rule matches, a URL is blocked
    when its probability exceeds 0.5. The classifier is trained on ``examples`` (``url`` and ``blocked``), or on all
    pages if none are given. In that case, URLs with a seed word in a cleanly segmented name (``is_clear``) are
    labelled as blocked and start from ``seed_odds`` instead of the prior.

    A null URL, or one without ``://``, gets an empty host and path, no rule, and the prior probability. Long URLs
    are not truncated, and URLs are deduplicated for training. If only one class has examples, the classifier always
    predicts that class. There is one output row per input row, regardless of ``page_id``, so empty input gives
    empty output. Other columns are ignored.
    """
    urls = _parse_urls(pages, "page_id")
    with passing_snapshots(pages.sparkSession) as keep:
        if examples is None:
            tokens = _tokenize_urls(urls, keep(word_counts), seed_words, keep)
            evidence, prior = _score_urls_from_seeds(
                tokens, seed_words, seed_odds, smoothing, keep
            )
        else:
            labelled = _parse_urls(
                examples.filter(col("blocked").isNotNull()), "blocked"
            )
            tokens = _tokenize_urls(
                union_all([urls, labelled]), keep(word_counts), seed_words, keep
            )
            labels = keep(
                labelled.groupBy("address").agg(
                    bool_or(col("blocked").cast("boolean")).alias("blocked")
                )
            )
            evidence, prior = score_urls(
                tokens, labels, smoothing, leave_own_out=False, keep=keep
            )
        evidence = snapshot(evidence)

    log_odds = coalesce("evidence", lit(0.0)) + prior
    scored = urls.join(evidence, "address", "left").withColumn(
        "ruling", _longest_matching_rule(rules)
    )
    return scored.select(
        "page_id",
        "host",
        "path",
        "ruling.rule",
        coalesce(
            "ruling.verdict", when(log_odds > 0, "block").otherwise("allow")
        ).alias("verdict"),
        (1 / (1 + exp(-log_odds))).alias("block_probability"),
    )
