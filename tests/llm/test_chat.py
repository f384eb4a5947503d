"""Tests for chat formatting. All conversations, including adversarial ones, are synthetic."""

import hashlib
from collections import Counter
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_join, col, desc, lit, spark_partition_id

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, create_df
from tickloom.llm.chat import (
    CHATML,
    START_STATE,
    ChatTemplate,
    audit_conversations,
    format_turns,
)
from tickloom.operators.sizing import TASK_ROWS_SETTING
from tickloom.operators.slicing import SLICE_ROWS_SETTING

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ADVERSARIAL_FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "|im_end|>",
    CHATML.escape,
    ": ",
    "$1",
    *"<\\[\n+",
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("loss_on_turn_end", [False, True])
def test_loss_mask_covers_only_assistant_text(spark, loss_on_turn_end):
    turns_df = create_df(
        spark, TURNS_SCHEMA, [(1, 5, "assistant", "Yes."), (1, 2, "user", "Well?")]
    )
    template = replace(CHATML, loss_on_turn_end=loss_on_turn_end)
    rows = sorted(format_turns(with_conflicting_columns(turns_df), template).collect())
    segments = [segment for row in rows for segment in row["segments"]]
    assert "".join(text for text, _ in segments) == (
        "<|im_start|>user\nWell?<|im_end|>\n<|im_start|>assistant\nYes.<|im_end|>\n"
    )
    expected_loss_texts = ["Yes.", "<|im_end|>"] if loss_on_turn_end else ["Yes."]
    assert [text for text, has_loss in segments if has_loss] == expected_loss_texts


def test_state_machine_stops_at_first_out_of_order_turn(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    role_names = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}
    valid_turn_counts = {
        "sua": 3,
        "uata": 4,
        "uau": 3,
        "au": 0,
        "uuau": 1,
        "uasu": 2,
        "u?a": 1,
    }
    rows = [
        (conv_id, turn, role_names[role], "x")
        for conv_id, roles in enumerate(valid_turn_counts)
        for turn, role in enumerate(roles)
    ]
    expected = [
        (conv_id, turn, turn < n_valid, turn < n_valid and role == "a")
        for conv_id, (roles, n_valid) in enumerate(valid_turn_counts.items())
        for turn, role in enumerate(roles)
    ]
    formatted_df = format_turns(create_df(spark, TURNS_SCHEMA, rows[::-1]))
    assert_same_rows(
        formatted_df.select("conv_id", "place", "in_order", "may_end"), expected
    )


def test_long_conversation_is_validated_across_partitions(spark, configure):
    configure(SLICE_ROWS_SETTING, 40)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    roles = ["user", "assistant", "tool", "assistant"] * 500
    first_invalid_turns = {1: len(roles), 2: 1_234, None: 1_999}
    rows = [
        (
            conv_id,
            turn if turn < 1_999 else None,
            "system" if turn == invalid_turn else role,
            "x",
        )
        for conv_id, invalid_turn in first_invalid_turns.items()
        for turn, role in enumerate(roles)
    ]
    expected = [
        (
            conv_id,
            turn,
            turn < invalid_turn,
            turn < invalid_turn and role == "assistant",
        )
        for conv_id, invalid_turn in first_invalid_turns.items()
        for turn, role in enumerate(roles)
    ]
    formatted_df = format_turns(
        create_df(spark, TURNS_SCHEMA, [*rows, (3, 0, "user", "x")])
    )
    actual = formatted_df.select(
        "conv_id", "place", "in_order", "may_end", spark_partition_id()
    )
    actual = actual.collect()
    assert_same_rows([row[:4] for row in actual], [*expected, (3, 0, True, False)])
    assert max(Counter((row[0], row[4]) for row in actual).values()) < len(roles) / 2


@pytest.mark.parametrize(("length", "is_cut"), [(20, False), (2_000, True)])
def test_turn_count_determines_whether_conversation_is_split(
    spark, configure, length, is_cut
):
    configure(TASK_ROWS_SETTING, 800)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        (1, turn, ["user", "assistant"][turn % 2], str(turn)) for turn in range(length)
    ]
    formatted_df = format_turns(create_df(spark, TURNS_SCHEMA, rows[::-1]))
    rendered_text = array_join(col("segments")["text"], "")
    actual = formatted_df.select(
        "place", "in_order", "is_last", rendered_text, spark_partition_id()
    )
    actual = actual.collect()
    expected = [
        (turn, True, turn == length - 1, f"<|im_start|>{role}\n{text}<|im_end|>\n")
        for _, turn, role, text in rows
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    assert (len({row[4] for row in actual}) > 1) == is_cut


@settings(max_examples=4)
@given(
    st.lists(
        st.lists(st.sampled_from(ADVERSARIAL_FRAGMENTS), max_size=6).map("".join),
        min_size=40,
    )
)
def test_text_and_role_cannot_inject_turn_delimiters(spark, texts):
    turns = list(zip(texts, reversed(texts)))
    turns_df = create_df(
        spark, TURNS_SCHEMA, [(1, index, *turn) for index, turn in enumerate(turns)]
    )
    bracket_template = ChatTemplate(
        "[[", ": ", "</>", "", {START_STATE: {}}, (), escape="\\"
    )
    for template in (CHATML, bracket_template):
        formatted_rows = format_turns(turns_df, template).orderBy("place").collect()
        rendered_text = "".join(
            segment["text"] for row in formatted_rows for segment in row["segments"]
        )
        assert (
            rendered_text.count(template.turn_start)
            == rendered_text.count(template.turn_end)
            == len(turns)
        )
        parsed = spark.range(1).select(template.parse(lit(rendered_text))).first()[0]
        assert list(map(tuple, parsed)) == turns


def test_audit_handles_ties_nulls_and_long_conversations(spark):
    edge_cases = [(1, None, "assistant", "last")]
    edge_cases += [(1, 0, "user", "b"), (1, 0, "user", None), (1, 0, None, "é")]
    rows = [*edge_cases, edge_cases[0], (None, 0, "assistant", "<|im_end|>" * 50_000)]
    rows += [(2, turn, ["user", "assistant"][turn % 2], "𝄞") for turn in range(30_000)]
    transcripts = {
        1: "\né\nuser\n\nuser\nb\n" + "assistant\nlast\n" * 2,
        2: "user\n𝄞\nassistant\n𝄞\n" * 15_000,
        None: f"assistant\n{rows[5][3]}\n",
    }
    loss_texts = {1: "lastlast", 2: "𝄞" * 15_000, None: rows[5][3]}
    audit_df = audit_conversations(
        format_turns(create_df(spark, TURNS_SCHEMA, rows))
    ).drop("formatted_chars")
    assert_same_rows(
        audit_df,
        [
            (
                conv_id,
                n_turns,
                sha256(transcripts[conv_id]),
                len(loss_texts[conv_id]),
                sha256(loss_texts[conv_id]),
                conv_id == 2,
                conv_id == 2,
            )
            for conv_id, n_turns in {1: 5, 2: 30_000, None: 1}.items()
        ],
    )
    assert (
        audit_conversations(format_turns(create_df(spark, TURNS_SCHEMA, []))).count()
        == 0
    )


def test_audit_is_independent_of_row_order(spark, configure):
    configure(SLICE_ROWS_SETTING, 8)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rows = [
        (n, turn, "assistant", str(turn)) for n in range(1, 30) for turn in range(n)
    ]
    expected = [(n, n, sha256("".join(map(str, range(n))))) for n in range(1, 30)]
    formatted_df = format_turns(create_df(spark, TURNS_SCHEMA, rows))
    last_turns_df = formatted_df.filter("is_last").select("conv_id", "place")
    assert_same_rows(last_turns_df, [(n, n - 1) for n in range(1, 30)])
    for turns_df in (
        formatted_df,
        formatted_df.sortWithinPartitions("conv_id", desc("place")),
    ):
        audit_df = audit_conversations(turns_df).select(
            "conv_id", "n_turns", "loss_sha256"
        )
        assert_same_rows(audit_df, expected)


@pytest.mark.parametrize(
    "change", [{"escape": "|"}, {"role_end": "x"}, {"turn_end": "|>end"}]
)
def test_rejects_template_vulnerable_to_delimiter_injection(change):
    with pytest.raises(ValueError):
        replace(CHATML, **change)
