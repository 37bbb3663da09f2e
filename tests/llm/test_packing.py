"""Tests for vector bin packing: limits, round trips and padding. All prompts are synthetic."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from daybook.errors import ConfigError
from daybook.llm.chat import expand_replies, split_at_reply
from daybook.llm.packing import SequenceLimits, assemble_sequences, pack_examples, place
from daybook.llm.tokenizer import TOKEN_DTYPE, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.llm.test_token_counts import BY_WORD, library

END, PAD = 2, 7


@given(
    st.lists(st.tuples(st.integers(0, 40), st.integers(1, 40)), max_size=30),
    st.builds(
        SequenceLimits, st.integers(1, 50), st.integers(1, 5), st.integers(1, 50)
    ),
    st.none() | st.integers(1, 9),
)
def test_packs_every_token_once_within_limits(sizes, limits, fill_gaps_from):
    n_prompt, n_loss = np.array(sizes, np.int64).reshape(-1, 2).T
    usage = defaultdict(lambda: np.zeros(3))
    placement_counts = Counter()
    for example, start, length, sequence, offset in place(
        n_prompt + n_loss, n_prompt, limits, fill_gaps_from
    ):
        positions = range(start, start + length)
        assert length > 0 and offset == usage[sequence][0]
        usage[sequence] += length, 1, sum(pos >= n_prompt[example] for pos in positions)
        assert (
            usage[sequence] <= (limits.tokens, limits.segments, limits.loss_tokens)
        ).all()
        placement_counts.update((example, pos) for pos in positions)
    assert placement_counts == Counter(
        (i, pos) for i, size in enumerate(sizes) for pos in range(sum(size))
    )


def test_pairs_examples_with_complementary_loss_token_counts():
    n_tokens = np.full(8, 50)
    n_prompt = np.array([0] * 4 + [40] * 4)
    segments = place(
        n_tokens, n_prompt, SequenceLimits(tokens=100, segments=8, loss_tokens=60)
    )
    assert Counter(sequence for *_, sequence, _ in segments) == dict.fromkeys(
        range(4), 2
    )


def test_splits_examples_to_fill_gaps_only_when_enabled():
    sizes = np.full(100, 2100), np.zeros(100, np.int64)
    assert len({segment[3] for segment in place(*sizes, SequenceLimits())}) == 100
    assert (
        len(
            {
                segment[3]
                for segment in place(*sizes, SequenceLimits(), fill_gaps_from=64)
            }
        )
        <= 53
    )
    with pytest.raises(ConfigError):
        SequenceLimits(segments=0)


def test_segments_reconstruct_every_row_regardless_of_partitioning(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        *(generate_text(i, 7 * i) for i in range(80)),
    ]
    rows = [*enumerate(texts), *[(None, "often repeated")] * 300]
    docs = with_clashing_columns(
        documents(spark, [r[1] for r in rows], [r[0] for r in rows])
    )

    def pack_and_collect(df):
        segments_df = pack_examples(
            df,
            tokenizer_path(BY_WORD),
            END,
            SequenceLimits(512),
            fill_gaps_from=16,
            pool_bytes=60_000,
        )
        return segments_df.orderBy("start", "sequence_id", "offset").collect()

    segments = pack_and_collect(docs)
    ids = defaultdict(list)
    sequence_lengths = Counter()
    for segment in segments:
        assert segment.start == len(ids[segment.doc_id, segment.copy])
        ids[segment.doc_id, segment.copy] += np.frombuffer(
            segment.ids, TOKEN_DTYPE
        ).tolist()
        sequence_lengths[segment.sequence_id] += segment.length
    expected = Counter((i, *library(BY_WORD)(text or ""), END) for i, text in rows)
    assert Counter((i, *tokens) for (i, _), tokens in ids.items()) == expected
    assert max(
        sequence_lengths.values()
    ) <= 512 and sequence_lengths.total() > 0.95 * 512 * len(sequence_lengths)
    assert (
        len(
            {
                segment.sequence_id >> 32
                for segment in segments
                if segment.doc_id is None
            }
        )
        > 3
    )
    assert pack_and_collect(docs.repartition(3)) == segments


def test_instruction_sequences_apply_loss_to_answers_only(spark):
    rows = [(1, "say yes please", "yes"), (2, None, "no prompt")]
    examples = spark.createDataFrame(rows, "doc_id long, question string, text string")
    segments_df = pack_examples(
        examples, tokenizer_path(BY_WORD), END, prompt_column="question"
    )
    (sequence,) = assemble_sequences(segments_df, 12, PAD).collect()
    ids = np.frombuffer(sequence.ids, TOKEN_DTYPE).tolist()
    loss_tokens = [
        ids[: s.offset + s.length][-s.n_loss_tokens :] for s in sequence.segments
    ]
    assert sorted(loss_tokens) == sorted(
        [*library(BY_WORD)(row[2]), END] for row in rows
    )
    assert ids[8:] == [PAD] * 4


def test_empty_input_returns_no_segments(spark):
    assert pack_examples(documents(spark, []), tokenizer_path(BY_WORD), END).isEmpty()


def test_packed_chat_examples_apply_loss_to_each_reply_once(spark):
    rows = [
        (i // 6, i, ("user", "assistant")[i % 2], generate_text(i, 5))
        for i in range(24)
    ]
    turns = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    limits = SequenceLimits(tokens=512, segments=4, loss_tokens=30)
    segments_df = pack_examples(
        split_at_reply(expand_replies(turns)),
        tokenizer_path(BY_WORD),
        END,
        limits,
        id_column="example",
        prompt_column="prompt",
    )
    loss_tokens = []
    for _, token_bytes, segments in assemble_sequences(
        segments_df, limits.tokens, PAD
    ).collect():
        assert len(segments) <= limits.segments
        assert sum(segment.n_loss_tokens for segment in segments) <= limits.loss_tokens
        ids = np.frombuffer(token_bytes, TOKEN_DTYPE).tolist()
        loss_tokens += [
            ids[: s.offset + s.length][-s.n_loss_tokens :] for s in segments
        ]
    assert sorted(loss_tokens) == sorted(
        [*library(BY_WORD)(turn[3]), END] for turn in rows[1::2]
    )
