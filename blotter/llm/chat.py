"""Format conversations as training text with a loss mask and attachment list, using only built-in Spark functions.

    <|im_start|>user
    What is this? <|image_1|><|im_end|>
    <|im_start|>assistant
    A heron.<|im_end|>

Every special token starts with ``<|``. In roles and text, a backslash is inserted after each ``<`` that could start
one. This prevents content from injecting turns or attachments, and is fully reversible.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    floor,
    format_string,
    instr,
    isnotnull,
    left,
    length,
    lit,
    posexplode_outer,
    regexp_replace,
    replace,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from blotter.llm.columns import let, extract_matches, sanitise_text
from blotter.llm.content_parts import (
    TEXT,
    PartFlattener,
    PartVisitor,
    content_parts,
    flat_part,
)

_OPENING = "opening"
_CLOSING = "closing"
_GAP = "gap"

# A line feed terminates the role, so line feeds within a role are replaced with this token.
_LINE_FEED = "<|line_feed|>"

# Extract spans from chunks of this many characters, because each substring of the full text would scan from its start.
_CHUNK_SIZE = 2048


def escape(text: Column) -> Column:
    """Escape special tokens. A trailing ``<`` is also escaped, because the next part could start with ``|``."""
    return regexp_replace(text, r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return replace(text, lit("<\\"), lit("<"))


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and loss mask settings: which roles to train on, and whether to include the end-of-turn token."""

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    learned_roles: Sequence[str] = ("assistant",)
    learns_turn_end: bool = False

    def __post_init__(self):
        delimiters = {self.turn_start, self.turn_end}
        if len(delimiters) < 2 or not all(
            re.fullmatch(r"<\|\w+\|>", delimiter) for delimiter in delimiters
        ):
            raise ValueError(
                "A turn must start and end with two different strings of the form <|name|>."
            )

    def pieces(self, role: Column, flat_parts: Column) -> Column:
        """Wrap a turn's flattened parts in its opening and closing markup."""
        escaped_role = replace(escape(role), lit("\n"), lit(_LINE_FEED))
        opening = flat_part(
            _OPENING, concat(lit(self.turn_start), escaped_role, lit("\n"))
        )
        closing = array(flat_part(_CLOSING, self.turn_end), flat_part(_GAP, "\n"))
        return concat(array(opening), flat_parts, closing)

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into each turn's ``role`` and ``text``, preserving attachment placeholders."""

        def parse_turn(turn: Column) -> Column:
            role_end = instr(turn, "\n")
            role = replace(left(turn, role_end - 1), lit(_LINE_FEED), lit("\n"))
            text = substr(
                turn, role_end + 1, length(turn) - role_end - len(self.turn_end) - 1
            )
            return struct(unescape(role).alias("role"), unescape(text).alias("text"))

        return transform(
            array_remove(split(formatted, re.escape(self.turn_start)), ""), parse_turn
        )


def masked_text(formatted: Column, spans: Column) -> Column:
    """Extract, unescape and concatenate the given spans of a formatted conversation."""

    def extract_span(chunks: Column, span: Column) -> Column:
        first = floor(span["start"] / _CHUNK_SIZE)
        offset = span["start"] % _CHUNK_SIZE
        span_chunks = F.slice(
            chunks,
            (first + 1).cast("int"),
            ceil((offset + span["length"]) / _CHUNK_SIZE).cast("int"),
        )
        return unescape(substr(concat_ws("", span_chunks), offset + 1, span["length"]))

    chunks = extract_matches(formatted, f"(?s).{{1,{_CHUNK_SIZE}}}")
    return let(
        chunks,
        lambda bound: concat_ws(
            "", transform(spans, lambda span: extract_span(bound, span))
        ),
    )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    visitor: PartVisitor = PartFlattener(),
    content: str = "text",
    segment_turns: int | None = None,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``content`` (plain text or an array of typed parts).

    Returns one row per ``conv_id`` and ``segment``, with ``n_turns`` and:

    ``text``             the formatted conversation, with attachments replaced by placeholders numbered from 1
    ``loss_spans``       the zero-based ``start`` and the ``length``, in code points, of each span included in the loss
    ``attachments``      each placeholder's ``number``, ``turn_no``, ``kind``, ``uri``, ``start`` and ``tokens``
    ``expanded_tokens``  the total token count of the attachments

    Each conversation is aggregated into one value, so it must fit in a task's memory. Set ``segment_turns`` to format
    each range of that many turn numbers separately, which distributes very long conversations across the cluster.
    Otherwise ``segment`` is 0.

    Null roles, texts and parts are treated as empty, and rows with a null ``conv_id`` form one conversation. Null turn
    numbers sort last, ties are broken by role and content, and duplicate rows are kept. Long texts are not truncated.
    Empty input gives empty output. Other columns are ignored.
    """
    turn = col("turn").cast("long")
    segment = floor(turn / segment_turns) if segment_turns else lit(0).cast("long")
    role = sanitise_text("role").alias("role")
    parts = content_parts(turns, content).alias("parts")
    df = turns.select(
        "conv_id", segment.alias("segment"), turn.alias("turn"), role, parts
    )

    window = Window.partitionBy("conv_id", "segment")
    numbered = df.withColumn(
        "turn_no",
        row_number().over(window.orderBy(asc_nulls_last("turn"), "role", "parts")),
    )
    flattened = template.pieces(
        col("role"), transform("parts", lambda part: visitor.visit(part))
    )
    loss_kinds = [TEXT, _CLOSING] if template.learns_turn_end else [TEXT]
    in_loss_mask = col("role").isin(list(template.learned_roles)) & col(
        "col.kind"
    ).isin(loss_kinds)
    exploded = numbered.select(
        "conv_id", "segment", "turn_no", "role", posexplode_outer(flattened)
    )
    exploded = exploded.select(
        "conv_id",
        "segment",
        "turn_no",
        "pos",
        "col.*",
        in_loss_mask.alias("is_learned"),
    )

    running_window = window.orderBy("turn_no", "pos").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_attachment = isnotnull("tokens")
    text = col("text")
    placeholder = format_string("<|%s_%d|>", "kind", "number")
    with_offsets = (
        exploded.withColumn("number", count("tokens").over(running_window))
        .withColumn(
            "text",
            when(is_attachment, placeholder)
            .when(col("kind") == TEXT, escape(text))
            .otherwise(text),
        )
        .withColumn("length", length(text).cast("long"))
        .withColumn("start", F.sum("length").over(running_window) - col("length"))
    )

    def collect_sorted(condition: Column, *fields: str) -> Column:
        return sort_array(collect_list(when(condition, struct(*fields))))

    is_non_empty = col("length") > 0
    return with_offsets.groupBy("conv_id", "segment").agg(
        F.max("turn_no").cast("long").alias("n_turns"),
        concat_ws("", collect_sorted(is_non_empty, "start", "text")["text"]).alias(
            "text"
        ),
        collect_sorted(is_non_empty & col("is_learned"), "start", "length").alias(
            "loss_spans"
        ),
        collect_sorted(
            is_attachment, "number", "turn_no", "kind", "uri", "start", "tokens"
        ).alias("attachments"),
        coalesce(F.sum("tokens"), lit(0)).alias("expanded_tokens"),
    )


def audit_chats(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of ``format_chats`` and compute digests for reconciliation against the source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a line feed. ``loss_chars`` and ``loss_sha256``
    are the length and hash of the text selected by the loss mask.
    """
    turns = template.read_turns(col("text"))
    loss_text = masked_text(col("text"), col("loss_spans"))
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return formatted.withColumns({"turns": turns, "learned": loss_text}).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(concat_ws("", lines), 256).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
        size("attachments").cast("long").alias("n_attachments"),
        "expanded_tokens",
        "segment",
    )
