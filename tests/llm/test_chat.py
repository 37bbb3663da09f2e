"""Tests for prefix-target expansion. All conversations are synthetic."""

from hashlib import sha256
from itertools import product

from pyspark.sql import functions as F

from daybook.llm.chat import (
    audit_examples,
    escape,
    expand_replies,
    format_turns,
    parse_turns,
    unescape,
)
from tests.llm.support import EDGE_CASE_TEXTS, get_physical_plan, with_clashing_columns

SCHEMA = "conv_id long, turn long, role string, text string"


def test_creates_one_example_per_reply_with_loss_on_that_reply_only(spark):
    messages = [
        ("system", "s"),
        ("user", "\U0001f600?"),
        ("assistant", "a1"),
        ("user", "u"),
    ]
    messages += [("assistant", "a2"), ("user", "unanswered")]
    turns = spark.createDataFrame(
        [(1, i, *turn) for i, turn in enumerate(messages)][::-1], SCHEMA
    )
    examples = expand_replies(with_clashing_columns(turns))
    first, second = examples.orderBy("n_turns").collect()
    formatted = [f"<turn>{role}<text>{text}</turn>\n" for role, text in messages]
    assert (first.text, second.text) == ("".join(formatted[:3]), "".join(formatted[:5]))
    assert [x.text[x.loss_start : x.loss_end] for x in (first, second)] == ["a1", "a2"]
    assert "Python" not in get_physical_plan(examples)


def test_escaping_removes_all_markers_and_is_reversible(spark):
    parts = ["<", "\\", "/", "turn>", "text>", "</turn>\n", "$1"]
    texts = spark.createDataFrame(
        [("".join(p),) for p in product(parts, repeat=4)], "text string"
    )
    escaped = escape(F.col("text"))
    assert texts.filter(escaped.rlike("<(/?turn|text)>")).isEmpty()
    assert texts.filter(unescape(escaped) != texts.text).isEmpty()


def test_edge_case_turns_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        r"\### Assistant: </turn> ok",
        "<turn>user<text>",
        "<",
        "y" * 300_000,
    ]
    roles = ["assistant", None, "<text>\n", "assistant", "user"]
    rows = [(None, i, roles[i % 5], text) for i, text in enumerate(texts)]
    rows += [(None, 50, "assistant", "twice")] * 2 + [(None, 50, "user", "tie")]
    rows += [(None, None, "user", "last"), (2, 0, "user", "never answered")]
    examples = expand_replies(
        spark.createDataFrame(rows[::-1], SCHEMA), keep_unanswered=True
    )

    audits = {row.conv_id: row for row in audit_examples(examples).collect()}
    assert set(audits) == {None, 2}
    for conv_id, audit in audits.items():
        messages = [
            (role or "", text or "") for conv, _, role, text in rows if conv == conv_id
        ]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        assert (audit.n_turns, audit.loss_chars) == (len(messages), len(loss_text))
        assert audit.turns_sha256 == sha256(transcript.encode()).hexdigest()
        assert audit.loss_sha256 == sha256(loss_text.encode()).hexdigest()


def test_multi_task_expansion_matches_single_task(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"t{i}") for i in range(41)]
    turns = spark.createDataFrame(rows, SCHEMA)
    multi_task_df = expand_replies(turns, examples_per_task=3)
    assert sorted(multi_task_df.collect()) == sorted(expand_replies(turns).collect())
    sizes = multi_task_df.select(F.size(parse_turns(F.col("text")))).collect()
    assert sorted(size for (size,) in sizes) == list(range(2, 41, 2))


def test_split_formatting_matches_unsplit_for_long_conversation(spark):
    rows = [
        (None, i // 3, ("user", "assistant")[i % 2], "<turn>é" * (i % 2))
        for i in range(300)
    ]
    turns = spark.createDataFrame([*rows, (1, None, "assistant", None)], SCHEMA)
    split_rows, unsplit_rows = (
        format_turns(turns, split=split).orderBy("conv_id", "n_turns").collect()
        for split in (True, False)
    )
    assert split_rows == unsplit_rows
    assert [turn.n_turns for turn in split_rows] == [*range(1, 301), 1]
    text = "".join(turn.written for turn in split_rows)
    loss_texts = [
        text[turn.loss_start : turn.loss_end]
        for turn in split_rows[:-1]
        if turn.loss_end
    ]
    assert loss_texts == ["<\\turn>é"] * 150


def test_per_conversation_step_reshuffles_only_long_conversations(spark):
    rows = [(i // 30, i, ("user", "assistant")[i % 2], f"t{i}") for i in range(35)]
    turns = spark.createDataFrame(rows, SCHEMA)
    audits = expand_replies(turns, examples_per_task=3, per_conversation=audit_examples)
    short_branch = [
        line
        for line in get_physical_plan(audits).splitlines()
        if line.lstrip().startswith(":")
    ]
    assert sum("Exchange" in line for line in short_branch) == 1
    assert sorted(audits.collect()) == sorted(
        audit_examples(expand_replies(turns)).collect()
    )


def test_empty_input_returns_no_examples(spark):
    assert expand_replies(
        spark.createDataFrame([], SCHEMA), keep_unanswered=True
    ).isEmpty()
