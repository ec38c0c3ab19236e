"""Tests that rendered conversations parse back to their turns. All turns are synthetic."""

import hashlib
import itertools
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, length, raise_error, when

from reviewlens.llm import chat, jobs
from reviewlens.llm.corpus import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SMALL_ARROW_BATCH_CONF,
    collect_column,
    documents,
    get_physical_plan,
    with_extra_columns,
)
from tests.support.comparing import assert_rows, collect_rows
from tests.support.tables import make_dataframe, settings

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
SHARED_END_TOKEN_TEMPLATE = chat.Template(
    begin="§",
    roles={"user": ("<|user|>\n", "<|end|>"), "assistant": ("<|bot|>\n", "<|end|>")},
    other=("<|as ", "^:", "<|end|>"),
)


def test_renders_turns_in_order_with_loss_mask(spark):
    rows = [(1, 2, "assistant", "😀!"), (1, 0, "system", "Be"), (1, 1, "user", "Hi")]
    rows += [(1, 3, "tool", "7"), (1, 4, "assistant", None)]
    formatted = chat.render_conversations(make_dataframe(spark, TURNS_SCHEMA, rows))
    text = "<s>[SYS]Be[/SYS][INST]Hi[/INST][REPLY]😀!</s>[ROLE]tool[TEXT]7[/ROLE][REPLY]</s>"
    spans = [{"start": 38, "length": 2}, {"start": 75, "length": 0}]
    assert_rows(formatted, [(1, 0, 0, text, spans, 0)])
    assert "Python" not in get_physical_plan(formatted)


def test_shuffles_turns_by_conversation_only_once(spark, sample_dir):
    formatted = chat.render_conversations(
        read_table(spark, sample_dir, "conversations")
    )
    assert get_physical_plan(formatted).count("Exchange hashpartitioning") == 1


def test_escapes_only_what_round_trip_requires(spark):
    escaped = {
        "a[1] < b & c": "a[1] < b & c",
        "a[1] [/INST] & c": "a[1] &#91;/INST] & c",
        "a[1] &#60; c": "a&#91;1] &#38;#60; c",
    }
    rows = [(conv_id, 0, "user", text) for conv_id, text in enumerate(escaped)]
    formatted = chat.render_conversations(make_dataframe(spark, TURNS_SCHEMA, rows))
    expected = [f"<s>[INST]{text}[/INST]" for text in escaped.values()]
    assert collect_column(formatted, "text", "conv_id") == expected
    assert collect_column(formatted, "n_escaped", "conv_id") == [0, 1, 1]


@pytest.mark.parametrize("template", [chat.TEMPLATE, SHARED_END_TOKEN_TEMPLATE])
def test_round_trips_adversarial_roles_and_texts(spark, template):
    rng = Random(0)
    partial_markers = [
        part for marker in template.markers for part in (marker[:2], marker[2:])
    ]
    fragments = [
        *template.markers,
        *partial_markers,
        *EDGE_CASE_TEXTS[1:],
        "&",
        "&#38;",
        "&#60;",
        "#91;",
        "\\",
        "$1",
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    turn_keys = itertools.product(range(100), range(5))
    rows = [
        (
            *key,
            rng.choice(["user", "assistant", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for key in turn_keys
    ]
    formatted = chat.render_conversations(
        make_dataframe(spark, TURNS_SCHEMA, rows), template
    )
    text, spans = col("text"), col("loss_spans")
    parsed_cols = [
        chat.parse(text, template),
        chat.extract_span_texts(text, spans, template),
    ]
    expected = []
    for conv_id, conv_rows in itertools.groupby(rows, lambda row: row[0]):
        turns = [{"role": role, "text": text} for _, _, role, text in conv_rows]
        expected.append(
            (
                conv_id,
                turns,
                [turn["text"] for turn in turns if turn["role"] == "assistant"],
            )
        )
    assert_rows(formatted.select("conv_id", *parsed_cols), expected)


def test_malformed_text_parses_to_null(spark):
    texts = [
        None,
        "",
        "[INST]a[/INST]",
        "<s>[INST]a",
        "<s>[INST]a</s>",
        "<s>[INST]a[/INST]b",
    ]
    parsed = documents(spark, texts).withColumn("turns", chat.parse(col("text")))
    assert collect_column(parsed, "turns") == [None] * len(texts)


def test_order_is_deterministic_for_nulls_ties_and_long_conversations(spark):
    long_text = "<[ " * 300_000
    rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, None, None, None),
    ]
    rows += [(None, 0, "user", long_text), (1, 2, "user", "c")]
    turns = with_extra_columns(
        make_dataframe(spark, TURNS_SCHEMA, rows), "part", "source", "rendered"
    )
    formatted = chat.render_conversations(turns, turns_per_part=2)
    expected = [
        (1, 0, 0, "<s>[INST]a[/INST][INST]a[/INST]"),
        (1, 0, 1, "<s>[INST]b[/INST]"),
        (1, 1, 0, "<s>[INST]c[/INST]"),
        (1, None, 0, "<s>[ROLE][TEXT][/ROLE]"),
        (None, 0, 0, f"<s>[INST]{long_text}[/INST]"),
    ]
    assert_rows(formatted.select("conv_id", "part", "section", "text"), expected)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_caps_turns_per_row_with_duplicate_and_null_turn_numbers(
    spark, broadcast_limit
):
    rows = [(None, 0, "user", text) for text in "gfedcba"] + [
        (1, None, "user", "x")
    ] * 4
    rows += [
        (2, 1, "user", "a"),
        (2, 1, "user", "b"),
        (2, 0, "user", "z"),
        (2, 2, "user", "c"),
    ]
    rows += [(2, 3, "user", "d"), *((3, turn, "user", "y") for turn in range(3))]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        formatted = chat.render_conversations(
            make_dataframe(spark, TURNS_SCHEMA, rows), turns_per_part=3
        )
        joined_text = array_join(chat.parse(col("text"))["text"], "")
        expected = [
            (None, 0, 0, "abc"),
            (None, 0, 1, "def"),
            (None, 0, 2, "g"),
            (3, 0, 0, "yyy"),
        ]
        expected += [(1, None, 0, "xxx"), (1, None, 1, "x")]
        expected += [(2, 0, 0, "zab"), (2, 0, 1, "c"), (2, 1, 0, "d")]
        assert_rows(
            formatted.select("conv_id", "part", "section", joined_text.alias("said")),
            expected,
        )
        assert "Python" not in get_physical_plan(formatted)


def test_digest_concatenates_sections_of_oversized_part_in_order(spark):
    roles = enumerate(("user", "assistant"))
    rows = [(1, turn, role, f"{i:04}") for turn, role in roles for i in range(1_000)]
    transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in rows)
    digests = jobs.chat_digests(make_dataframe(spark, TURNS_SCHEMA, rows[::-1])).select(
        "n_turns", "turns_sha256"
    )
    assert_rows(digests, [(len(rows), hashlib.sha256(transcript.encode()).hexdigest())])


def test_hashes_long_conversations_incrementally(spark, monkeypatch):
    def size_limited_sha2(text, bits, sha2=F.sha2):
        size_error = raise_error("a long conversation is held whole")
        return when(length(text) < 20_000, sha2(text, bits)).otherwise(size_error)

    def compute_digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    turn_numbers = {
        1: [*range(0, 20_000, 10), None],
        None: [0] * 1_500,
        2: [0, 5_000],
        3: range(1_025),
    }
    rows, expected = [], []
    for conv_id, turns in turn_numbers.items():
        texts = [f"{i:04} é😀" for i in range(len(turns) - 1)]
        messages = [*(("assistant", text) for text in texts), ("user", "</s>")]
        rows += [(conv_id, turn, *message) for turn, message in zip(turns, messages)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        assistant_text = "".join(texts)
        expected.append(
            (
                conv_id,
                len(messages),
                compute_digest(transcript),
                len(assistant_text),
                compute_digest(assistant_text),
            )
        )

    input_df = make_dataframe(spark, TURNS_SCHEMA, rows[::-1])
    grouped = chat.render_conversations(input_df).groupBy("conv_id")
    char_counts = dict(collect_rows(grouped.agg(F.sum(length("text")))))
    monkeypatch.setattr(F, "sha2", size_limited_sha2)
    with settings(spark, SMALL_ARROW_BATCH_CONF):
        assert_rows(
            jobs.chat_digests(input_df),
            [(*row, char_counts[row[0]], 1) for row in expected],
        )


def test_hashes_short_conversations_without_python_udf(spark):
    rows = [(1, 3 * turn, "user", "a") for turn in range(chat.TURNS_PER_PART)]
    assert "MapInArrow" not in get_physical_plan(
        jobs.chat_digests(make_dataframe(spark, TURNS_SCHEMA, rows))
    )


def test_empty_input_returns_no_conversations(spark):
    assert jobs.chat_digests(make_dataframe(spark, TURNS_SCHEMA, [])).isEmpty()


@pytest.mark.parametrize(
    "change", [{"begin": "["}, {"begin": "&"}, {"trained_role": "nobody"}]
)
def test_rejects_ambiguous_templates(change):
    with pytest.raises(ValueError):
        chat.Template(**change)


def test_digests_match_reference_on_sample_data(spark, sample_dir):
    def compute_digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    # Scale the turn numbers so that every conversation spans multiple parts.
    turns = read_table(spark, sample_dir, "conversations").withColumn(
        "turn", col("turn") * 700
    )
    expected = []
    for conv_id, rows in itertools.groupby(
        sorted(collect_rows(turns)), lambda row: row[0]
    ):
        messages = [row[2:] for row in rows]
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        expected.append(
            (
                conv_id,
                len(messages),
                compute_digest(transcript),
                len(assistant_text),
                compute_digest(assistant_text),
            )
        )
    assert_rows(jobs.chat_digests(turns).drop("formatted_chars", "n_escaped"), expected)
