"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tests.llm.corpora import (
    get_physical_plan,
    uses_python_workers,
    with_conflicting_columns,
)
from txrisk.frames import create_local_df
from txrisk.llm.chat import (
    PART_FIELDS,
    FlattenedPart,
    PartVisitor,
    audit_conversations,
    format_conversations,
    parse_turns,
    with_text_parts,
)

TEXT_FRAGMENTS = [
    "<",
    "\\",
    "/",
    ">",
    "\n",
    "🙂",
    "$1",
    "turn",
    "<turn>",
    "</turn>\n",
    "<body>",
    "<image 1>",
    "<\\turn",
]
PART_SCHEMA = ", ".join(
    f"{name}: {data_type}" for name, data_type in PART_FIELDS.items()
)


def make_text_turns(spark, rows):
    turns = create_local_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return with_conflicting_columns(with_text_parts(with_conflicting_columns(turns)))


def make_multimodal_turns(spark, rows):
    return create_local_df(
        spark,
        rows,
        f"conv_id bigint, turn bigint, role string, parts array<struct<{PART_SCHEMA}>>",
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_formats_attachments_as_ordered_placeholders_with_uris_and_token_counts(spark):
    question = [
        {"type": "text", "text": "Compare these:"},
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
    ]
    answer = [
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"text": "Not <image 1>."},
    ]
    (row,) = format_conversations(
        make_multimodal_turns(
            spark, [(1, 1, "assistant", answer), (1, 0, "user", question)]
        )
    ).collect()
    assert row.formatted == (
        "<turn>user<body>Compare these:\n<image 1>\n<audio 2></turn>\n"
        "<turn>assistant<body><document 3>\nNot <\\image 1>.</turn>\n"
    )
    attachments = [
        (item.number, item.uri, item.n_tokens, row.formatted[item.start : item.end])
        for item in row.attachments
    ]
    assert attachments == [
        (1, "a.png", 6, "<image 1>"),
        (2, "b.wav", 38, "<audio 2>"),
        (3, "c.pdf", 3_000, "<document 3>"),
    ]
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "Not <\\image 1>."
    ]
    assert (row.n_turns, row.n_tokens) == (2, 3 + 6 + 38 + 3_000 + 6)


def test_handles_null_parts_missing_sizes_and_unknown_types(spark):
    parts = [
        None,
        {"type": "image"},
        {"type": "audio", "seconds": float("nan")},
        {"type": "video", "uri": "v"},
    ]
    (row,) = format_conversations(
        make_multimodal_turns(
            spark, [(1, 0, "user", None), (1, 1, None, []), (1, 2, "user", parts)]
        )
    ).collect()
    assert row.formatted == (
        "<turn>user<body></turn>\n<turn><body></turn>\n"
        "<turn>user<body>\n<image 1>\n<audio 2>\n<attachment 3></turn>\n"
    )
    assert [(item.type, item.n_tokens) for item in row.attachments] == [
        ("image", 1),
        ("audio", 1),
        ("video", 1),
    ]


def test_custom_visitor_overrides_token_count(spark):
    class FixedImageTokensVisitor(PartVisitor):
        def visit_image(self, part):
            return FlattenedPart(F.lit("image"), F.lit(None), F.lit(85))

    turns = make_multimodal_turns(
        spark, [(1, 0, "user", [{"type": "image", "width": 999, "height": 999}])]
    )
    assert format_conversations(turns, FixedImageTokensVisitor()).first().n_tokens == 85


def test_round_trip_preserves_text_with_control_strings(spark):
    rng = random.Random(2)

    def make_adversarial_text() -> str:
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 10)))

    conversations = {
        n: [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(1 + n % 7)
        ]
        for n in range(300)
    }
    conversations[300] = [
        ("assistant", "<" + "\\" * 200_000 + "turn " + "long " * 200_000)
    ]
    rows = [
        (n, turn, *message)
        for n, messages in conversations.items()
        for turn, message in enumerate(messages)
    ]
    rng.shuffle(rows)
    segments = format_conversations(make_text_turns(spark, rows), segment_turns=3)
    for row in segments.collect():
        assert (
            len(re.findall("<(?:/?turn|body|image)", row.formatted))
            == 3 * row.n_turns
            <= 9
        )
    audits = {row.conv_id: row[1:5] for row in audit_conversations(segments).collect()}
    for n, messages in conversations.items():
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        assert audits[n] == (
            len(messages),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )


def test_turn_order_is_deterministic_with_ties_duplicates_and_nulls(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
        (None, -1, "assistant", None),
    ]
    segments = format_conversations(make_text_turns(spark, rows).repartition(3))
    parsed = segments.orderBy(F.asc_nulls_last("segment")).select(
        parse_turns(F.col("formatted"))
    )
    assert [turn.text for (turns,) in parsed.collect() for turn in turns] == [
        "",
        "a",
        "a",
        "b",
        "last",
    ]
    transcript = "assistant\n\nuser\na\nuser\na\nuser\nb\nuser\nlast\n"
    assert audit_conversations(segments).first()[:5] == (
        None,
        5,
        sha256(transcript),
        0,
        sha256(""),
    )


def test_formatting_uses_one_shuffle_and_no_python_workers(spark):
    formatted = format_conversations(
        make_text_turns(spark, [(1, 0, "user", "hi"), (2, 0, "user", "ho")])
    )
    assert get_physical_plan(formatted).count(
        "Exchange"
    ) == 1 and not uses_python_workers(audit_conversations(formatted))


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_conversations(format_conversations(make_text_turns(spark, []))).collect()
        == []
    )
