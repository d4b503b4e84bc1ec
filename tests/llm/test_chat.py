"""Formatting chats, and reading them back. All turns and addresses here are made up for the tests."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit

from blotter.llm.chat import ChatTemplate, audit_chats, format_chats, masked_text
from blotter.llm.content_parts import IMAGE, PartFlattener, flat_part
from blotter.sources.scratch import snapshot
from tests.llm.made_up import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_rows, get_query_plan

FRAGMENTS = [
    "<",
    "|",
    "\\",
    ">",
    "<|im_end|>",
    "<|im_start|>",
    "<|line_feed|>",
    "<\\|",
    "assistant",
    "\n",
    "\r",
    "é🙂",
]
PARTS_TYPE = "array<struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>>"


def make_turns_df(spark, rows, content_type: str = "string"):
    df = spark.createDataFrame(
        rows, f"conv_id long, turn long, role string, text {content_type}"
    )
    return with_conflicting_columns(
        df, "parts", "segment", "turn_no", "kind", "tokens", "number"
    )


def adversarial_rows() -> list[tuple]:
    rng = random.Random(4)

    def make_fuzz_text() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(7)))

    def make_row(text: str | None) -> tuple:
        role = rng.choice(["user", "assistant", "assistant", None, make_fuzz_text()])
        return rng.choice([None, *range(40)]), rng.choice([None, *range(8)]), role, text

    rows = [
        make_row(text)
        for text in [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            "🙂<|" * 3000,
            *(make_fuzz_text() for _ in range(500)),
        ]
    ]
    return rows + rows[:20]


def test_turns_and_loss_mask_round_trip(spark):
    chats = defaultdict(list)
    for conv_id, turn, role, text in adversarial_rows():
        chats[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    expected = []
    for conv_id, turns in chats.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))

    formatted_df = snapshot(format_chats(make_turns_df(spark, adversarial_rows())))
    assert_rows([row[:5] for row in audit_chats(formatted_df).collect()], expected)
    assert all(
        row.text.count("<|im_") == 2 * row.n_turns for row in formatted_df.collect()
    )


def test_attachments_become_ordered_placeholders_with_uris_and_token_counts(spark):
    question = [
        {"type": "text", "text": "See <"},
        {"text": "|image_9|> "},
        {"type": "Image", "uri": "a.png", "width": 2688, "height": 57},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        None,
    ]
    answer = [
        {"type": "document", "uri": "c.pdf", "pages": 3},
        {"type": "text", "text": "Yes"},
        {"type": "video"},
    ]
    unknown_size_parts = [
        {"type": "image", "width": -1},
        {"type": "audio", "seconds": float("nan")},
        {"type": "document"},
    ]
    rows = [
        (1, 5, "assistant", answer),
        (1, 2, "user", question),
        (2, 0, "user", unknown_size_parts),
        (3, 0, "user", None),
    ]
    first, second, third = (
        format_chats(make_turns_df(spark, rows, PARTS_TYPE))
        .orderBy("conv_id")
        .collect()
    )
    assert first.text == (
        "<|im_start|>user\nSee <\\|image_9|> <|image_1|><|audio_2|><|im_end|>\n"
        "<|im_start|>assistant\n<|document_3|>Yes<|file_4|><|im_end|>\n"
    )
    assert [
        (*attachment[:4], attachment.tokens) for attachment in first.attachments
    ] == [
        (1, 1, "image", "a.png", 48 * 2),
        (2, 1, "audio", "b.wav", 38),
        (3, 2, "document", "c.pdf", 768),
        (4, 2, "file", None, 1),
    ]
    assert all(
        first.text.startswith(
            f"<|{attachment.kind}_{attachment.number}|>", attachment.start
        )
        for attachment in first.attachments
    )
    assert (
        first.loss_spans == [(first.text.index("Yes"), 3)]
        and first.expanded_tokens == 96 + 38 + 768 + 1
    )
    assert [attachment.tokens for attachment in second.attachments] == [256, 750, 256]
    assert third[2:] == (1, "<|im_start|>user\n<|im_end|>\n", [], [], 0)


def test_custom_template_and_part_flattener(spark):
    class FixedImageTokensFlattener(PartFlattener):
        def image(self, part):
            return flat_part(IMAGE, uri=part["uri"], tokens=lit(64))

    template = ChatTemplate("<|turn|>", "<|eot|>", ["model"], learns_turn_end=True)
    parts = [("image", None), ("text", "ok")]
    turns_df = make_turns_df(
        spark, [(1, 0, "model", parts)], "array<struct<type:string,text:string>>"
    )
    formatted_df = format_chats(turns_df, template, FixedImageTokensFlattener())
    actual_df = formatted_df.select(
        "text", masked_text(col("text"), col("loss_spans")), "expanded_tokens"
    )
    assert_rows(actual_df, [("<|turn|>model\n<|image_1|>ok<|eot|>\n", "ok<|eot|>", 64)])
    with pytest.raises(ValueError, match="of the form"):
        ChatTemplate(turn_end="</s>")


def test_long_conversation_can_be_formatted_in_segments(spark):
    turns_df = make_turns_df(
        spark, [(1, turn, "user", "hi") for turn in [*range(25), None]]
    )
    segments_df = format_chats(turns_df, segment_turns=10).select("segment", "n_turns")
    assert_rows(segments_df, [(0, 10), (1, 10), (2, 5), (None, 1)])


def test_query_plan_has_one_shuffle_and_no_python_udfs(spark):
    plan = get_query_plan(
        audit_chats(
            format_chats(snapshot(make_turns_df(spark, [(1, 0, "user", "hi")])))
        )
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_empty_input_returns_no_rows(spark):
    assert audit_chats(format_chats(make_turns_df(spark, []))).isEmpty()
