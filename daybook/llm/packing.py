"""Pack examples into training sequences using vector bin packing.

Each sequence has limits on tokens, segments and loss tokens. The dot-product heuristic
(Panigrahy et al., 2011) fills one sequence at a time, always choosing the example whose demand
vector has the largest dot product with the remaining capacity, both normalized by the limits.

Examples are hash-partitioned into pools of a few megabytes, which also randomizes their order.
A single task tokenizes and packs each pool, so token ids are never shuffled. The output depends
only on the input rows, so a retried task produces the same sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.errors import ConfigError
from daybook.llm.rows import build_row_key
from daybook.llm.tokenizer import TOKEN_DTYPE, Encoder
from daybook.llm.words import concat_ranges, text_or_empty

# Per-example overhead added to the text size, so that pools of tiny examples also stay small.
_EXAMPLE_BYTES = 256
_PIECE_SCHEMA = (
    "copy long, start long, length long, n_loss_tokens long, example_tokens long,"
    " sequence_id long, offset long, ids binary"
)


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single packed sequence."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ConfigError(f"all limits must be positive: {self}")


def pack_examples(
    examples: DataFrame,
    tokenizer_file: str,
    end_token: int,
    limits: SequenceLimits = SequenceLimits(),
    *,
    fill_gaps_from: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    prompt_column: str | None = None,
    pool_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize examples and pack them into sequences, returning one row per piece of an example.

    An example consists of its prompt, text and `end_token`; the prompt is excluded from the loss.
    It is split only if it exceeds a limit on its own, or to fill a gap of at least
    `fill_gaps_from` tokens when no remaining piece fits whole.

    Each piece has the example's id, `copy`, its `start` and `length` within `example_tokens`,
    `sequence_id`, its `offset` in that sequence, `ids` (32-bit little-endian) and `n_loss_tokens`,
    the number of trailing tokens included in the loss. Sequence ids are unique but not consecutive.

    Null texts and prompts are treated as empty. Duplicate rows are separate examples, numbered by
    `copy` from 0 and distributed round-robin across pools. Ids may be null, other columns are
    ignored, and empty input produces empty output.
    """
    encoder = Encoder.from_file(tokenizer_file).broadcast(examples.sparkSession)
    df = examples.select(
        F.col(id_column).alias("id"),
        (text_or_empty(prompt_column) if prompt_column else F.lit("")).alias("prompt"),
        text_or_empty(text_column).alias("text"),
    )
    pooled_df, n_pools = _assign_pools(df, pool_bytes)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("lot", "ascending"), ("copy", "ascending")])
        prompts, texts = (
            _encode_texts(encoder.value, pool[name]) for name in ("prompt", "text")
        )
        eos = np.array([end_token], TOKEN_DTYPE)
        token_ids = [
            np.concatenate([prompt, text, eos]) for prompt, text in zip(prompts, texts)
        ]
        n_copies = pool["n_copies"].to_numpy()
        row_idx = np.repeat(np.arange(len(pool)), n_copies)
        copy_idx = pool["copy"].to_numpy()[row_idx] + n_pools * concat_ranges(
            np.zeros_like(n_copies), n_copies
        )
        n_tokens, n_prompt = (
            np.array([len(x) for x in arrays])[row_idx]
            for arrays in (token_ids, prompts)
        )

        pieces = np.array(list(place(n_tokens, n_prompt, limits, fill_gaps_from)))
        example_idx, start, length, sequence_idx, offset = pieces.T
        payloads = [
            token_ids[i][pos : pos + n].tobytes()
            for i, pos, n in zip(row_idx[example_idx], start, length)
        ]
        return pa.table(
            {
                "id": pool["id"].take(row_idx[example_idx]),
                "copy": copy_idx[example_idx],
                "start": start,
                "length": length,
                "n_loss_tokens": (start + length - n_prompt[example_idx]).clip(
                    0, length
                ),
                "example_tokens": n_tokens[example_idx],
                "sequence_id": (pool["pool"][0].as_py() << 32) + sequence_idx,
                "offset": offset,
                "ids": pa.array(payloads, pa.binary()),
            }
        )

    schema = f"id {df.schema['id'].dataType.simpleString()}, {_PIECE_SCHEMA}"
    return (
        pooled_df.groupBy("pool")
        .applyInArrow(pack_pool, schema)
        .withColumnRenamed("id", id_column)
    )


def assemble_sequences(pieces: DataFrame, n_tokens: int, pad_token: int) -> DataFrame:
    """Aggregate the output of `pack_examples` into one row per sequence.

    `ids` is padded to `n_tokens`. `segments` lists the `offset`, `length` and `n_loss_tokens` of
    each piece in order, from which the attention and loss masks can be built.
    """
    piece = F.struct(
        F.struct("offset", "length", "n_loss_tokens").alias("segment"), "ids"
    )
    grouped_df = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("all")
    )
    token_ids = F.aggregate("all.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids))
    padding = F.lit(np.array([pad_token], TOKEN_DTYPE).tobytes())
    return grouped_df.select(
        "sequence_id",
        F.rpad(token_ids, n_tokens * TOKEN_DTYPE.itemsize, padding).alias("ids"),
        F.col("all.segment").alias("segments"),
    )


def place(
    n_tokens: np.ndarray,
    n_prompt: np.ndarray,
    limits: SequenceLimits,
    fill_gaps_from: int | None = None,
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield (example, start, length, sequence, offset) per piece, using the dot-product heuristic."""
    capacity = np.array(astuple(limits))

    def fit_prefix(
        example: int, start: int, end: int, remaining: np.ndarray
    ) -> tuple[int, int, int]:
        """Return the demand vector of the longest prefix of [start, end) that fits `remaining`."""
        prompt_tokens = max(n_prompt[example] - start, 0)
        length = min(end - start, remaining[0], prompt_tokens + remaining[2])
        return length, 1, max(length - prompt_tokens, 0)

    items = []
    for example, end in enumerate(n_tokens):
        start = 0
        while start < end:
            items.append((example, start, *fit_prefix(example, start, end, capacity)))
            start += items[-1][2]
    table = np.array(items, np.int64).reshape(-1, 5).T.copy()
    examples = table[0]
    starts = table[1]
    demands = table[2:]

    pending = np.ones(len(items), bool)
    sequence_idx, remaining = 0, capacity.copy()
    while pending.any():
        candidates = np.flatnonzero(
            pending & (demands[0] <= remaining[0]) & (demands[2] <= remaining[2])
        )
        if remaining[1] and len(candidates):
            item = candidates[
                np.argmax(remaining / capacity**2 @ demands[:, candidates])
            ]
            allocated, pending[item] = demands[:, item].copy(), False
        elif (
            remaining.all()
            and fill_gaps_from is not None
            and remaining[0] >= fill_gaps_from
        ):
            item = np.argmax(pending)
            allocated = fit_prefix(
                examples[item], starts[item], starts[item] + demands[0, item], remaining
            )
        else:
            sequence_idx, remaining = sequence_idx + 1, capacity.copy()
            continue
        yield examples[item], starts[item], allocated[
            0
        ], sequence_idx, limits.tokens - remaining[0]
        remaining -= allocated
        starts[item] += allocated[0]
        demands[::2, item] -= allocated[::2]


def _assign_pools(df: DataFrame, pool_bytes: int) -> tuple[DataFrame, int]:
    """Assign rows to pools. Each output row represents `n_copies` examples, starting at `copy`."""
    key = build_row_key("id", "prompt", "text")
    row_bytes = (
        F.octet_length("prompt").cast("long") + F.octet_length("text") + _EXAMPLE_BYTES
    )
    key_stats = df.groupBy(key).agg(
        F.sum(row_bytes).alias("size"), F.count("*").alias("n")
    )
    total_bytes, max_copies = key_stats.agg(F.sum("size"), F.max("n")).first()
    n_pools = (total_bytes or 0) // pool_bytes + 1

    # Counting duplicates costs an extra shuffle of the texts, so skip it when all rows are unique.
    counted_df = df.withColumn("count", F.lit(1).cast("long"))
    if max_copies != 1:
        counted_df = df.groupBy(df.columns).count()
    first_copies = F.sequence(F.lit(0), F.least("count", F.lit(n_pools)) - 1)
    pooled_df = (
        counted_df.withColumn("lot", F.xxhash64(key))
        .withColumn("copy", F.explode(first_copies))
        .withColumn("n_copies", F.ceil((F.col("count") - F.col("copy")) / n_pools))
        .withColumn("pool", F.pmod(F.pmod("lot", n_pools) + F.col("copy"), n_pools))
    )
    return pooled_df.drop("count"), n_pools


def _encode_texts(encoder: Encoder, texts: pa.ChunkedArray) -> list[np.ndarray]:
    token_ids, offsets = encoder.encode(texts.combine_chunks())
    return np.split(token_ids, offsets[1:-1])
