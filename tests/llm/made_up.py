"""Small test corpora. All words, insults and credentials in these tests are synthetic."""

import os
import random
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

VOCABULARY = [
    "".join(syllables)
    for syllables in product(("ba", "ke", "mi", "lo", "ru", "sé", "ta", "nu"), repeat=3)
]

# Column names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    *(
        "size",
        "draw",
        "pattern",
        "copies",
        "document",
        "identity",
        "copy",
        "text_hash",
        "fingerprint",
        "scan",
    ),
    *(
        "Found",
        "original",
        "path",
        "row",
        "pos",
        "col",
        "score",
        "toxic",
        "kept",
        "n_words",
        "group",
        "start",
        "a.b",
    ),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "two  WORDS",
    "é É İ ǅ 🙂\u00a0no\u2003break\x85here\x00 and \u0301marks",
    "it's <|endoftext|> 12345, (a).b!\n\n  c\r\n",
    "same line\nsame line\n \n \nsame line",
    "x" * 70_000,
]


def random_text(seed: int, n_words: int = 80) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n_words))


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) rows covering nulls, duplicates, an id shared by two texts, and a very long text."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, random_text(0, 40_000)], start=-3))
    return rows + [
        (None, random_text(1)),
        (None, None),
        (20, random_text(2)),
        (20, random_text(2)),
        (21, random_text(3)),
        (21, random_text(4)),
    ]


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        dict.fromkeys((*CONFLICTING_COLUMNS, *extra_columns), lit("own"))
    )


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a two-partition DataFrame from (doc_id, text[, lang[, source]]) rows, adding conflicting columns."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    df = spark.createDataFrame(
        padded_rows, "doc_id long, text string, lang string, source string"
    ).coalesce(2)
    return with_conflicting_columns(
        df.withColumn("n_chars", length("text").cast("long"))
    )


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(
    tokenizer_path: str, texts: Sequence[str | None], *suffix_ids: int
) -> list[list[int]]:
    """Encode each full text directly with the tokenizers library and append ``suffix_ids``."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, *suffix_ids]
        for text in texts
    ]
