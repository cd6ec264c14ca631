"""Tests for chat formatting and validation. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from clubstats.llm.chat import (
    ChatTemplate,
    Role,
    validate_conversations,
    format_turns,
    build_training_records,
    turn_order,
)
from tests.llm.corpus import to_sorted_tuples, with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
CUSTOM_TEMPLATE = ChatTemplate(
    roles={
        "user": Role("user", ("assistant",), opens=True),
        "assistant": Role("bot", ("user",), trained=True),
    },
    before_label="<|start|>",
    after_label="\n",
    footer="<|end|>",
    train_on_footer=True,
)


def test_segments_and_loss_flags(spark):
    turns = spark.createDataFrame(
        [(1, 5, "assistant", "Hi"), (1, 0, "system", "Be kind"), (1, 2, "user", None)],
        TURN_SCHEMA,
    )
    record = build_training_records(format_turns(turns)).first()
    assert (
        record.text
        == "### System: Be kind</turn>\n### User: </turn>\n### Assistant: Hi</turn>\n"
    )
    assert [segment.text for segment in record.segments if segment.loss] == ["Hi"]

    custom_record = build_training_records(
        format_turns(turns.filter("turn > 0"), CUSTOM_TEMPLATE)
    ).first()
    assert custom_record.text == "<|start|>user\n<|end|><|start|>bot\nHi<|end|>"
    assert [segment.text for segment in custom_record.segments if segment.loss] == [
        "Hi",
        "<|end|>",
    ]


def test_state_machine_reports_each_error_and_continues(spark):
    conversations = {
        1: [
            (0, "user", None),
            (1, "assistant", None),
            (2, "tool", None),
            (3, "assistant", None),
        ],
        2: [
            (0, "assistant", "out_of_order"),
            (1, "user", None),
            (2, "user", "out_of_order"),
        ],
        3: [
            (0, "user", None),
            (1, "", "unknown_role"),
            (2, "user", None),
            (None, "assistant", "unnumbered"),
        ],
        4: [
            (0, "user", "repeated_turn"),
            (0, "user", "repeated_turn"),
            (1, "system", "out_of_order"),
        ],
        None: [(0, "system", None), (0, "user", "repeated_turn")],
    }
    expected = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    turns = spark.createDataFrame(
        [(*row[:2], row[2] or None, "text") for row in expected], TURN_SCHEMA
    )
    formatted = format_turns(with_conflicting_columns(turns))
    assert to_sorted_tuples(formatted.drop("segments")) == to_sorted_tuples(expected)
    assert to_sorted_tuples(validate_conversations(formatted)) == to_sorted_tuples(
        [
            (1, 4, [], True, True),
            (2, 3, ["out_of_order"], False, False),
            (3, 4, ["unknown_role", "unnumbered"], False, True),
            (4, 3, ["out_of_order", "repeated_turn"], False, False),
            (None, 2, ["repeated_turn"], False, False),
        ]
    )


@pytest.mark.parametrize("template", [ChatTemplate(), CUSTOM_TEMPLATE])
def test_text_and_role_cannot_inject_turns(spark, template):
    rng = random.Random(0)
    fragments = [
        "#",
        "### ",
        "User: ",
        "</turn>",
        "</",
        "\\",
        "\n",
        "<|end|>",
        "<|start|>",
        "<",
        "$1",
        "🙂",
        "?",
        "%",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(600)
    ] + ["#\\" * 300_000]
    messages = [
        (rng.choice(["user", "assistant", "Assistant", rng.choice(texts[:600])]), text)
        for text in texts
    ]
    turns = spark.createDataFrame(
        [(1, i, *turn) for i, turn in enumerate(messages)], TURN_SCHEMA
    )
    text = build_training_records(format_turns(turns, template)).first().text
    assert list(template.parse(text)) == messages
    assert (
        text.count(template.before_label.strip())
        == text.count(template.footer.strip())
        == len(messages)
    )


def test_conversation_spanning_all_partitions(spark, many_partitions):
    role = F.when((F.col("id") % 2 == 0) | (F.col("id") == 7001), "user").otherwise(
        "assistant"
    )
    turns = (
        spark.range(20_000)
        .select(F.lit(1), "id", role, F.lit("x"))
        .toDF("conv_id", "turn", "role", "text")
    )
    formatted = format_turns(turns)
    assert [
        row.turn
        for row in formatted.filter("problem IS NOT NULL")
        .orderBy(turn_order())
        .collect()
    ] == [7001, 7002]
    turns_per_part = build_training_records(formatted, max_turns=8000).select(
        "part", F.size("segments") / 3
    )
    assert dict(turns_per_part.collect()) == {0: 8000, 1: 8000, 2: 4000}


def test_empty_input(spark):
    assert build_training_records(
        format_turns(spark.createDataFrame([], TURN_SCHEMA))
    ).isEmpty()


def test_rejects_unsafe_templates_and_malformed_text():
    for footer in ("\n", "==", "\\end"):
        with pytest.raises(ValueError):
            ChatTemplate(footer=footer)
    with pytest.raises(ValueError):
        list(ChatTemplate().parse("### User: cut off"))
