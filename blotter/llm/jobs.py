"""Jobs that run the corpus operators with production settings. Each is called as ``job(spark, folder)``.

The folder contains ``documents``, ``labels``, ``embeddings``, ``pages`` and ``conversations`` as ``<table>.parquet``.
It may also contain custom ``secret_labels`` (``text``, ``path``, ``is_secret``) and ``url_labels`` (``url``,
``blocked``). Vocabulary files are read from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size, when

from blotter.llm.alignment import align_tokens
from blotter.llm.chat import format_chats
from blotter.llm.collocations import mine_collocations
from blotter.llm.grammar_shards import read_documents, write_token_shards
from blotter.llm.link_counts import count_links
from blotter.llm.mixing import MixConfig, allocate
from blotter.llm.neighbours import nearest_neighbours
from blotter.llm.packing import Packer
from blotter.llm.pseudo_likelihood import score_documents
from blotter.llm.quality import evaluate_quality
from blotter.llm.secret_examples import generate_synthetic_findings
from blotter.llm.secret_scan import SecretForest, find_secrets, fit_secret_forest
from blotter.llm.simhash import near_duplicate_groups
from blotter.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from blotter.llm.url_filter import Rule, classify_urls, page_word_counts
from blotter.sources.filesystem import Location
from blotter.sources.scratch import new_scratch_path

SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
MIX_CONFIG = MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    return Location(spark, f"{folder}/{name}.parquet").exists()


def _tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(documents: DataFrame, folder: str) -> ToxicityModel:
    """Train the toxicity model on 80% of the folder's labels, holding out the rest for evaluation."""
    return fit_toxicity(
        documents,
        read_table(documents.sparkSession, folder, "labels").filter(~_is_held_out()),
    )


def train_secret_forest(spark: SparkSession, folder: str) -> SecretForest:
    """Train the secret classifier on the folder's ``secret_labels``, falling back to synthetic findings."""
    has_labels = has_table(spark, folder, "secret_labels")
    return fit_secret_forest(
        read_table(spark, folder, "secret_labels")
        if has_labels
        else generate_synthetic_findings(spark)
    )


def build_packed_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of 1,024 byte-level BPE tokens and return each piece with its ``ids`` checksum."""
    pieces = Packer(
        _tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=0, capacity=1024
    ).pieces(documents)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "padded_length",
        "ids",
    )


def pseudo_likelihood_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a masked language model trained on the full corpus."""
    return score_documents(read_table(spark, folder, "documents"))


def grammar_token_shards(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids as Re-Pair shards, read them back, and return each document's offset, length and checksum."""
    output_dir = output_dir or new_scratch_path(spark, "tokens")
    tokenizer_file = _tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    write_token_shards(
        read_table(spark, folder, "documents"), output_dir, tokenizer_file, end_id=1
    )
    return read_documents(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def adaptive_quality(
    spark: SparkSession, folder: str, limits_dir: str | None = None
) -> DataFrame:
    """Evaluate each document against the base quality rules and the thresholds for its language and source.

    The first run saves its thresholds to ``limits_dir``, and later runs reuse them.
    """
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = evaluate_quality(
        read_table(spark, folder, "documents"), limits_dir=limits_dir
    )
    failed_rules = concat_ws(",", "failed_rules").alias("failed_rules")
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", failed_rules
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(
        read_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def multiprobe_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 100 == 0), count=10
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked. Names in URLs are segmented using word counts from the pages."""
    pages = read_table(spark, folder, "pages")
    examples = (
        read_table(spark, folder, "url_labels")
        if has_table(spark, folder, "url_labels")
        else None
    )
    return classify_urls(pages, page_word_counts(pages), URL_RULES, examples)


def differencing_packing(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences and return the position of each piece."""
    return build_packed_pieces(
        read_table(spark, folder, "documents"), tokenizer_dir
    ).drop("ids")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Scan documents for candidate credentials and return each with the classifier's prediction."""
    return find_secrets(
        read_table(spark, folder, "documents"),
        train_secret_forest(spark, folder),
        path_column="source",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's allocation in a data mix with a budget of 1.5 times the corpus size."""
    return allocate(read_table(spark, folder, "documents"), MIX_CONFIG)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity and flag those held out from training."""
    documents = read_table(spark, folder, "documents")
    return score_toxicity(documents, train_toxicity_model(documents, folder)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def _align_documents(
    spark: SparkSession, folder: str, tokenizer_dir: str | None
) -> DataFrame:
    files = (
        _tokenizer_path(name, tokenizer_dir)
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    )
    return align_tokens(read_table(spark, folder, "documents"), *files)


def tokenizer_alignment(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across two vocabularies and report the corpus frequency of its alignment links."""
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    aligned = (
        _align_documents(spark, folder, tokenizer_dir)
        .withColumn("groups_sha256", digest)
        .drop("groups")
    )
    count_columns = "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"
    return count_links(aligned).documents.select(
        "doc_id", *count_columns, "groups_sha256"
    )


def vocabulary_map(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count aligned token id pairs across two vocabularies and flag the best match for each token."""
    return count_links(
        _align_documents(spark, folder, tokenizer_dir).select("links")
    ).pairs


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top 2,000 collocations of two to five words in each language."""
    return mine_collocations(read_table(spark, folder, "documents"))


def formatted_chats(
    spark: SparkSession,
    folder: str,
    content: str = "text",
    segment_turns: int | None = None,
) -> DataFrame:
    """Format each conversation as training text, with its loss mask and attachments."""
    return format_chats(
        read_table(spark, folder, "conversations"),
        content=content,
        segment_turns=segment_turns,
    )


JOBS = (
    pseudo_likelihood_scores,
    grammar_token_shards,
    adaptive_quality,
    simhash_groups,
    multiprobe_neighbours,
    url_verdicts,
    differencing_packing,
    secret_findings,
    source_mix,
    toxicity_scores,
    tokenizer_alignment,
    vocabulary_map,
    phrase_collocations,
    formatted_chats,
)
