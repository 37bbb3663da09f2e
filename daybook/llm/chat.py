"""Chat formatting by prefix-target expansion, using only native Spark expressions.

Each assistant turn becomes one training example containing all turns up to and including that
reply. The loss mask covers only the reply's text. A turn is serialized as

    <turn>role<text>text</turn>

followed by a newline. If a role or text contains one of these three markers, it is escaped with
a backslash after the `<`. This prevents turn injection and leaves all other content unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.words import text_or_empty
from daybook.operators.ordered import with_running_totals

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"

# Matches the rest of a marker after `<`, including any number of escape backslashes.
_MARKER_SUFFIX_PATTERN = r"\\*+(?:/?turn|text)>"


def escape(text: Column) -> Column:
    """Escape all turn and text markers in a string column."""
    return F.regexp_replace(text, f"<(?={_MARKER_SUFFIX_PATTERN})", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse `escape`, restoring the original text exactly."""
    return F.regexp_replace(text, rf"<\\(?={_MARKER_SUFFIX_PATTERN})", "<")


def format_turns(
    turns_df: DataFrame, *, trainable_role: str = "assistant", split: bool | None = None
) -> DataFrame:
    """Serialize each turn and compute its character offsets within the conversation.

    The input needs `conv_id`, `turn`, `role` and `text`. The result has `conv_id`, `n_turns`
    (running count), `written` (the serialized turn) and `end` (cumulative length). Replies also
    have `loss_start` and `loss_end`, which define an example without materializing its context.
    Conversations are never collected into one row, and offsets for very large ones are computed
    across multiple tasks. See `daybook.operators.ordered` for `split`.

    A null role or text is treated as an empty string. Turns are ordered by `turn` (nulls last),
    then by role and text; duplicate rows count as separate turns. Rows with a null `conv_id`
    form one conversation. Other columns are ignored, and empty input produces empty output.
    """
    role = escape(F.col("role"))
    text = escape(F.col("text"))
    serialized = F.concat(
        F.lit(TURN_START), role, F.lit(TEXT_START), text, F.lit(TURN_END)
    )
    lengths_df = turns_df.select(
        "conv_id",
        "turn",
        *(text_or_empty(name).alias(name) for name in ("role", "text")),
    ).withColumns(
        {
            "unnumbered": F.isnull("turn"),
            "turns": F.lit(1),
            "chars": F.length(serialized),
        }
    )
    # Rows that tie on these columns are identical, so their relative order does not matter.
    order_cols = ["unnumbered", "turn", "role", "text"]
    offsets_df = with_running_totals(
        lengths_df, ["conv_id"], order_cols, ["turns", "chars"], split=split
    )

    is_reply = F.col("role") == trainable_role
    start = F.col("chars_before")
    text_start = start + len(TURN_START + TEXT_START) + F.length(role)
    end = start + F.col("chars")
    return offsets_df.select(
        "conv_id",
        (F.col("turns_before") + 1).alias("n_turns"),
        serialized.alias("written"),
        F.when(is_reply, text_start).alias("loss_start"),
        F.when(is_reply, end - len(TURN_END)).alias("loss_end"),
        end.alias("end"),
    )


def expand_replies(
    turns_df: DataFrame,
    *,
    trainable_role: str = "assistant",
    keep_unanswered: bool = False,
    examples_per_task: int = 64,
    per_conversation: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Build one training example per reply. Nulls and duplicates are handled as in `format_turns`.

    The result has `conv_id`, `n_turns`, `text`, `loss_start`, `loss_end` and `is_last`, which
    flags each conversation's longest example. The loss mask covers the zero-based code point
    range [`loss_start`, `loss_end`). With `keep_unanswered`, a conversation that does not end in
    a reply also produces an example with its full text and an empty mask.

    Output size is quadratic in conversation length, so conversations with more than
    `examples_per_task` replies are expanded across multiple tasks. The last example contains all
    turns and must fit in one row; `format_turns` has no such limit. Pass a downstream transform
    that groups by `conv_id` as `per_conversation` so that it shuffles only the examples from
    long conversations.
    """
    conversations_df = _aggregate_conversations(
        format_turns(turns_df, trainable_role=trainable_role)
    )
    last_target_turn = F.try_element_at("targets", F.lit(-1))["n_turns"]
    if keep_unanswered:
        empty_target = _build_target_struct(F.col("n_turns"), *[F.col("n_chars")] * 3)
        ends_with_reply = last_target_turn == F.col("n_turns")
        targets = F.when(ends_with_reply, F.col("targets")).otherwise(
            F.array_append("targets", empty_target)
        )
        conversations_df = conversations_df.withColumn("targets", targets)
    conversations_df = conversations_df.select(
        "conv_id", "text", "targets", last_target_turn.alias("last")
    )

    is_long = F.size("targets") > examples_per_task
    chunk_starts = F.sequence(F.lit(1), F.size("targets"), F.lit(examples_per_task))
    chunks_df = (
        conversations_df.filter(is_long)
        .withColumn("first", F.explode(chunk_starts))
        .withColumn("targets", F.slice("targets", F.col("first"), examples_per_task))
        .repartition("conv_id", "first")
    )
    short_df, long_df = (
        per_conversation(_build_examples(df))
        for df in (conversations_df.filter(~is_long), chunks_df)
    )
    return short_df.unionByName(long_df)


def split_at_reply(examples_df: DataFrame) -> DataFrame:
    """Convert the output of `expand_replies` to the input format of `packing.pack_examples`.

    `example` is a composite key of `conv_id` and `n_turns`, `prompt` is everything before the
    loss span, and `text` is the span itself. The packer's end token terminates the reply.
    """
    return examples_df.select(
        F.struct("conv_id", "n_turns").alias("example"),
        F.left("text", "loss_start").alias("prompt"),
        _extract_loss_span().alias("text"),
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of structs with each turn's original `role` and `text`."""

    def parse_turn(body: Column) -> Column:
        role, content = (
            unescape(F.substring_index(body, TEXT_START, count)) for count in (1, -1)
        )
        return F.struct(role.alias("role"), content.alias("text"))

    return F.transform(
        F.regexp_extract_all(text, F.lit(f"(?s){TURN_START}(.*?){TURN_END}")),
        parse_turn,
    )


def trainable_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(_extract_loss_span())


def audit_examples(examples_df: DataFrame) -> DataFrame:
    """Compute per-conversation checksums from the examples, for validation against the source.

    `n_turns` and `turns_sha256` (hashing role, newline, text, newline for each turn) come from
    the longest example. `loss_chars` and `loss_sha256` cover all trainable text in order.
    `formatted_chars` is the total length of the conversation's examples.
    """
    turns = F.when(F.col("is_last"), parse_turns(F.col("text")))
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    # Hash or drop the contexts first so that only reply text reaches the aggregation.
    parsed_df = examples_df.withColumn("turns", turns).select(
        "conv_id",
        F.when(F.col("is_last"), F.size("turns")).cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.struct("n_turns", trainable_text().alias("text")).alias("reply"),
        F.length("text").alias("n_chars"),
    )
    aggregated_df = parsed_df.groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        F.array_join(F.sort_array(F.collect_list("reply"))["text"], "").alias("loss"),
        F.sum("n_chars").alias("formatted_chars"),
    )
    return aggregated_df.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _aggregate_conversations(formatted_df: DataFrame) -> DataFrame:
    """Concatenate each conversation's turns into `text` and collect reply offsets in `targets`."""
    target = _build_target_struct(
        *map(F.col, ("n_turns", "loss_start", "loss_end", "end"))
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("n_turns", "written")))[
        "written"
    ]
    return formatted_df.groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"),
        F.max("end").alias("n_chars"),
        F.array_join(sorted_turns, "").alias("text"),
        F.sort_array(F.collect_list(F.when(F.isnotnull("loss_end"), target))).alias(
            "targets"
        ),
    )


def _build_examples(conversations_df: DataFrame) -> DataFrame:
    """Explode `targets` into examples, truncating the text at each target's end offset."""
    return conversations_df.select(
        "conv_id", "text", "last", F.inline("targets")
    ).select(
        "conv_id",
        "n_turns",
        F.left("text", "end").alias("text"),
        "loss_start",
        "loss_end",
        (F.col("n_turns") == F.col("last")).alias("is_last"),
    )


def _extract_loss_span() -> Column:
    return F.substring(
        "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
    )


def _build_target_struct(
    n_turns: Column, loss_start: Column, loss_end: Column, end: Column
) -> Column:
    return F.struct(
        n_turns.alias("n_turns"),
        loss_start.alias("loss_start"),
        loss_end.alias("loss_end"),
        end.alias("end"),
    )
