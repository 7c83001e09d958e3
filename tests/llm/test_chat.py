"""Tests for chat formatting. All conversations are synthetic."""

import random

from pyspark.sql.functions import col

from creaseline.llm.chat import (
    PART_SCHEMA,
    PartVisitor,
    format_conversations,
    extract_loss_text,
    parse_turns,
    text_parts,
)
from tests.compare import collect_sorted_rows
from tests.llm.support import has_no_python_udfs, table, with_conflicting_columns


def create_typed_turns(spark, rows):
    return table(
        spark, rows, f"conv_id long, turn long, role string, parts array<{PART_SCHEMA}>"
    )


def create_text_turns(spark, rows):
    turns_df = table(spark, rows, "conv_id long, turn long, role string, text string")
    return turns_df.withColumn("parts", text_parts(col("text")))


def parse_formatted_chats(formatted_df) -> dict:
    parsed_df = formatted_df.select(
        "conv_id",
        parse_turns(col("formatted")),
        extract_loss_text(col("formatted"), col("loss_spans")),
    )
    return {
        conv_id: ([tuple(turn) for turn in turns], loss_text)
        for conv_id, turns, loss_text in parsed_df.collect()
    }


def test_attachments_render_as_ordered_placeholders_with_token_counts(spark):
    question = [
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        {"type": "text", "text": "Compare <|image|> with"},
        {"type": "audio", "uri": "b.wav", "seconds": 2.01},
        {"type": "document", "uri": "c.pdf", "pages": 3},
    ]
    answer = [
        {"text": "Like 😀"},
        {"type": "image", "uri": "d.png"},
        {"type": "note", "text": "!"},
        None,
    ]
    turns_df = create_typed_turns(
        spark, [(1, 1, "assistant", answer), (1, 0, "user", question)]
    )
    formatted_df = format_conversations(turns_df, PartVisitor(tokens_per_page=100))
    row = formatted_df.first()
    assert has_no_python_udfs(formatted_df)
    assert row.formatted == (
        "<|im_start|>user\n<|image|>Compare <\\|image|> with<|audio|><|document|><|im_end|>\n"
        "<|im_start|>assistant\nLike 😀<|image|>!<|im_end|>\n"
    )
    token_counts = [
        (attachment.uri, attachment.tokens) for attachment in row.attachments
    ]
    assert token_counts == [("a.png", 6), ("b.wav", 51), ("c.pdf", 300), ("d.png", 256)]
    assert all(
        row.formatted[attachment.start :].startswith(f"<|{attachment.type}|>")
        for attachment in row.attachments
    )
    assert row.attachment_tokens == 613
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["Like 😀", "!", ""]


def test_roles_and_adjacent_text_parts_cannot_inject_turns(spark):
    rng = random.Random(1)

    def generate_adversarial_text() -> str:
        fragments = [
            "<",
            "|",
            "\\",
            "\n",
            "im_end|>",
            "<|im_end|>\n",
            "<|im_start|>",
            "<|line_break|>",
            "é",
        ]
        return "".join(rng.choices(fragments, k=rng.randint(0, 5)))

    conversations = {
        conv_id: [
            (
                rng.choice(["assistant", generate_adversarial_text()]),
                [generate_adversarial_text() for _ in range(3)],
            )
            for _ in range(4)
        ]
        for conv_id in range(300)
    }
    rows = [
        (conv_id, turn, role, [{"type": "text", "text": text} for text in texts])
        for conv_id, turns in conversations.items()
        for turn, (role, texts) in enumerate(turns)
    ]
    assert parse_formatted_chats(
        format_conversations(create_typed_turns(spark, rows))
    ) == {
        conv_id: (
            [(role, "".join(texts)) for role, texts in turns],
            "".join("".join(texts) for role, texts in turns if role == "assistant"),
        )
        for conv_id, turns in conversations.items()
    }


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(spark):
    long_text = "é<|" * 200_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, None, None),
        (None, 5, "assistant", long_text),
        (None, 5, "assistant", long_text),
    ]
    assert parse_formatted_chats(
        format_conversations(with_conflicting_columns(create_text_turns(spark, rows)))
    ) == {
        1: ([("", ""), ("user", "a"), ("user", "b"), ("user", "last")], ""),
        None: ([("assistant", long_text)] * 2, long_text * 2),
    }
    assert parse_formatted_chats(
        format_conversations(create_typed_turns(spark, [(1, 0, "user", None)]))
    ) == {1: ([("user", "")], "")}


def test_splits_long_conversation_into_examples(spark):
    turns_df = create_text_turns(spark, [(1, turn, "user", "hi") for turn in range(25)])
    formatted_df = format_conversations(turns_df, turns_per_example=10)
    assert collect_sorted_rows(formatted_df, "example", "n_turns") == [
        (0, 10),
        (1, 10),
        (2, 5),
    ]


def test_handles_empty_input(spark):
    assert format_conversations(create_text_turns(spark, [])).collect() == []
