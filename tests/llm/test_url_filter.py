"""Address rules, word segmentation and naive Bayes. All addresses are made up for the tests."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise

from pytest import approx

from blotter.llm.jobs import URL_RULES, read_table
from blotter.llm.url_filter import (
    Rule,
    classify_urls,
    page_word_counts,
    segment,
    segment_names,
)
from tests.llm.made_up import with_conflicting_columns
from tests.support import assert_rows

SHADY = ["lucky", "spin", "bonus", "win", "cash"]
PLAIN = ["garden", "library", "news", "roads", "club", "cash"]
WORD_COUNTS = dict.fromkeys(SHADY + PLAIN + ["example", "net"], 1000) | {
    "a": 5000,
    "in": 4000,
    "pin": 20,
    "new": 900,
}


def make_pages_df(spark, urls):
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return with_conflicting_columns(
        df, "host", "address", "rule", "verdict", "blocked", "evidence"
    )


def make_word_counts_df(spark):
    return spark.createDataFrame(WORD_COUNTS.items(), "word string, count long")


def test_finds_maximum_likelihood_segmentation():
    total = sum(WORD_COUNTS.values())

    def log_likelihood(words):
        return sum(
            math.log(WORD_COUNTS.get(word, 10.0 ** -len(word)) / total)
            for word in words
        )

    for name in ("winnewspin", "aspinxyzin", "cashina", "q"):
        candidates = [
            (0, *split_points, len(name))
            for size in range(len(name))
            for split_points in combinations(range(1, len(name)), size)
        ]
        best_score = max(
            log_likelihood([name[start:end] for start, end in pairwise(boundaries)])
            for boundaries in candidates
        )
        words = segment(name, WORD_COUNTS, total)
        assert "".join(words) == name and log_likelihood(words) == approx(best_score)
    assert segment("luckyzzzspinbonus", WORD_COUNTS, total) == [
        "lucky",
        "zzz",
        "spin",
        "bonus",
    ]


def test_segments_long_names_and_words_without_truncation(spark):
    long_word = "donaudampfschifffahrtsgesellschaftskapitän" * 2
    splits = [
        ["garden"] * 11 + [long_word, "club"],
        ["win"] * 3000,
        ["a", "club"],
        ["zzz"],
    ]
    names_df = spark.createDataFrame(
        [("".join(words),) for words in splits], "name string"
    )
    counts_df = make_word_counts_df(spark).union(
        page_word_counts(spark.createDataFrame([(long_word,)], "html string"))
    )
    assert_rows(
        segment_names(names_df, counts_df).drop("name"),
        zip(splits, [True, True, False, False]),
    )


def test_only_visible_words_are_counted(spark):
    html = [
        "<p class='x'>Café café&amp;tea</p><script>var p='</p>';</script>",
        None,
        "<style>" + "a{} " * 50_000,
    ]
    assert_rows(
        page_word_counts(spark.createDataFrame(zip(html), "html string")),
        [("café", 2), ("tea", 1)],
    )


def test_applies_longest_matching_rule_and_handles_malformed_urls(spark):
    cases = [
        (
            "HTTP://WWW.Éxample.ORG/En/1?x#y",
            "www.Éxample.org",
            "/En/1",
            "org/",
            "allow",
        ),
        (
            "https://a.example.org/en/12",
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("https://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("x://com/de/a\nb://c", "com", "/de/a\nb://c", "com/de/", "block"),
        ("https://example.org?to=/es/", "example.org", "", None, "allow"),
        ("https://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        ("https://tie.net/", "tie.net", "/", "tie.net/", "block"),
        ("https://a.net/" + "win" * 5000, "a.net", "/" + "win" * 5000, None, "allow"),
        *(
            (url, "", "", None, "allow")
            for url in (None, None, "", "example.org/es/", "://")
        ),
    ]
    rules = [*URL_RULES, Rule("allow", "tie.net"), Rule("block", "tie.net")]
    classified_df = classify_urls(
        make_pages_df(spark, [case[0] for case in cases]),
        make_word_counts_df(spark),
        rules,
    )
    assert_rows(
        classified_df, [(page_id, *case[1:], 0.0) for page_id, case in enumerate(cases)]
    )
    assert classify_urls(
        make_pages_df(spark, []), make_word_counts_df(spark).limit(0)
    ).isEmpty()


def site(words) -> str:
    return f"https://{''.join(words)}.example/"


def test_held_out_probabilities_match_reference_naive_bayes(spark):
    rng = random.Random(0)
    labels = {
        tuple(rng.sample(pool, 3)): pool is SHADY for pool in [SHADY, PLAIN, PLAIN] * 40
    }
    test_names = list(labels)[:30]
    train_names = list(labels)[30:]
    examples_df = spark.createDataFrame(
        [(site(name), labels[name]) for name in train_names],
        "url string, blocked boolean",
    )
    classified_df = classify_urls(
        make_pages_df(spark, map(site, test_names)),
        make_word_counts_df(spark),
        examples=examples_df,
        smoothing=1.0,
    )

    def joint_likelihood(name, blocked):
        class_examples = [
            example for example in train_names if labels[example] == blocked
        ]
        counts = Counter(
            word for example in class_examples for word in (*example, "example")
        )
        total = counts.total() + len({*SHADY, *PLAIN, "example"})
        return len(class_examples) * math.prod(
            (counts[word] + 1) / total for word in (*name, "example")
        )

    for name, row in zip(test_names, sorted(classified_df.collect()), strict=True):
        assert row.block_probability == approx(
            1 / (1 + joint_likelihood(name, False) / joint_likelihood(name, True))
        )
        assert row.verdict == ("block" if labels[name] else "allow")


def test_learns_to_block_words_that_cooccur_with_seed_words(spark):
    seed_urls = [
        site([first, "casino", second]) for first, second in combinations(SHADY, 2)
    ]
    benign_urls = [site(words) for words in combinations(PLAIN, 3)]
    classified_df = classify_urls(
        make_pages_df(
            spark, [site(["lucky", "spin", "bonus"]), *seed_urls, *benign_urls]
        ),
        make_word_counts_df(spark),
    )
    assert_rows(
        classified_df.filter("verdict = 'block'").select("page_id"),
        zip(range(1 + len(seed_urls))),
    )


def test_benign_context_overrides_seed_word_match(spark):
    seed_urls = [
        site([first, "casino", second]) for first, second in combinations(SHADY, 2)
    ]
    benign_urls = [
        site(words) for words in [*combinations(PLAIN, 3), ("adult", "library")]
    ]
    substring_match_urls = [f"https://oilspills.net/{page}" for page in range(20)]
    classified_df = classify_urls(
        make_pages_df(
            spark, [site(["poker"]), *seed_urls, *benign_urls, *substring_match_urls]
        ),
        make_word_counts_df(spark),
    )
    assert_rows(
        classified_df.filter("verdict = 'block'").select("page_id"),
        zip(range(1 + len(seed_urls))),
    )


def test_classifier_trained_on_sample_data_generalizes_beyond_seed_words(
    spark, sample_data
):
    expected_verdicts = {
        "https://freewin.example.com/": "block",
        "https://track-free.com/en/": "block",
        "https://casinopoker.com/": "block",
        "https://oilspills.net/": "allow",
        "https://adulteducation.net/": "allow",
    }
    sample_df = read_table(spark, str(sample_data / "sf0.1"), "pages")
    combined_df = (
        make_pages_df(spark, expected_verdicts)
        .selectExpr("-1 - page_id AS page_id", "url")
        .union(sample_df.select("page_id", "url"))
    )
    classified_df = classify_urls(combined_df, page_word_counts(sample_df)).filter(
        "page_id < 0"
    )
    assert_rows(
        classified_df.selectExpr("-1 - page_id", "verdict"),
        enumerate(expected_verdicts.values()),
    )
