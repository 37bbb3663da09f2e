"""Distributed n-gram counting to train a Kneser-Ney model on a full corpus.

The first pass counts words and assigns vocabulary ids. The second pre-aggregates the
highest-order n-grams in each task and shuffles them by context. The receiving task writes its
shard and emits the suffixes of its distinct n-grams, which give the continuation counts for the
next lower order.

N-grams are shuffled as compressed blocks, one per shard, about a fifth the size of Spark rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.errors import ConfigError
from daybook.llm.hash_arrays import pad_shards, extend_hash, hash_columns, publish, run
from daybook.llm.kneser_ney import CONTEXT_COLUMNS, KneserNeyModel, TokenBatch
from daybook.llm.words import segment_sums, text_or_empty
from daybook.llm.workers import CHUNK_BYTES, iter_chunks, ship_library
from daybook.sources import files
from daybook.sources.scratch import ScratchDir

# Standard discounts, used when the corpus is too small or atypical to estimate them.
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]

_BLOCK_SCHEMA = "shard long, n_records long, content binary"
_COUNT_OF_COUNTS_COLUMNS = ("n1", "n2", "n3", "n4")
_MAX_BUFFERED_WORDS = 2_000_000
# Limits skew: a single context contributes at most about this fraction of a shard's records.
_CONTEXT_SHARE = 1 / 8


def train_kneser_ney(
    docs: DataFrame,
    folder: str,
    order: int = 3,
    *,
    text_column: str = "text",
    prune_singletons: bool = False,
    shard_records: int = 800_000,
) -> KneserNeyModel:
    """Train a model on all texts and save it to `folder`, a new or empty path on shared storage.

    Scoring is fast as long as the model fits in one machine's cache. For larger corpora,
    `prune_singletons` fully discounts n-grams with a count of one, so they need not be stored.

    Each task holds about `shard_records` n-grams in memory, at roughly 200 bytes each. Scoring
    reads every shard, so increase this value if the corpus would need thousands of shards.

    Null texts are treated as empty, and duplicate rows are each counted. Empty input produces a
    model with an empty vocabulary.
    """
    spark = docs.sparkSession
    if order < 1 or not files.is_missing_or_empty(spark, folder):
        raise ConfigError(
            f"a model needs an order of 1 or more and an empty folder: {folder}"
        )
    ship_library(spark)
    texts = docs.select(text_or_empty(text_column).alias("text"))
    folder = files.qualify_path(spark, folder)
    with ScratchDir(spark) as scratch:
        model = _build_vocabulary(texts, folder, order, shard_records, scratch)
    model = replace(model, prune_singletons=prune_singletons)
    with ScratchDir(spark) as scratch:
        stats_dir = files.qualify_path(spark, scratch.root)
        blocks = texts.mapInArrow(
            partial(_count_highest_order_n_grams, model), _BLOCK_SCHEMA
        )
        for current_order in range(order, 0, -1):
            blocks = _write_order_shards(blocks, model, current_order, stats_dir)
        run(blocks)

        salted_contexts = (
            spark.read.parquet(f"{stats_dir}/contexts")
            .groupBy("key")
            .sum(*CONTEXT_COLUMNS)
        )
        model.spread_contexts.write(salted_contexts.toDF("key", *CONTEXT_COLUMNS))
        count_of_counts = (
            spark.read.parquet(f"{stats_dir}/spectra")
            .groupBy("order")
            .sum(*_COUNT_OF_COUNTS_COLUMNS)
        )
        discounts = [
            estimate_discounts(*row[1:]) for row in sorted(count_of_counts.collect())
        ]
    if prune_singletons:
        discounts[1:] = [[1.0, *rest] for _, *rest in discounts[1:]]
    model = replace(model, discounts=discounts)
    model.save()
    return model


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """Estimate discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    if not (n1 and n2 and n3):
        return FALLBACK_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    discounts = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _build_vocabulary(
    texts: DataFrame, folder: str, order: int, shard_records: int, scratch: ScratchDir
) -> KneserNeyModel:
    """Write the vocabulary and return a model with its sharding derived from the word counts."""
    partial_counts = texts.mapInArrow(_count_words, "key long, n long")
    words = scratch.store(partial_counts.groupBy("key").agg(F.sum("n").alias("n")))
    n_words, n_tokens = words.agg(F.count("*"), F.zeroifnull(F.sum("n"))).first()
    n_word_shards = n_words // (shard_records // 4 + 1) + 1

    # Interleave per-shard ranks to give frequent words small ids without a global sort.
    shard = F.pmod("key", n_word_shards)
    rank = F.row_number().over(Window.partitionBy(shard).orderBy(F.desc("n"), "key"))
    word_id = (rank.cast("long") - 1) * n_word_shards + shard + 1
    words = scratch.store(words.select("key", word_id.alias("id"), "n"))

    # Safe to collect: each hot word exceeds a fixed fraction of a shard, so there are few per shard.
    salt_factor = F.ceil(F.col("n") / (shard_records * _CONTEXT_SHARE))
    hot_word_factors = dict(
        words.filter(salt_factor > 1).select("id", salt_factor).collect()
    )
    salt_factors = [
        hot_word_factors.get(word, 1)
        for word in range(max(hot_word_factors, default=0) + 1)
    ]
    # An odd shard count keeps the low-order hash bits random within each shard.
    n_shards = math.ceil(n_tokens / shard_records) | 1
    model = KneserNeyModel(
        folder, order, n_tokens, n_words, n_shards, n_word_shards, salt_factors, []
    )
    model.vocabulary.write(words)
    return model


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(buffer: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, counts = map(np.concatenate, zip(*buffer))
        unique_idx, counts = _sum_by(keys, counts)
        return pa.record_batch({"key": keys[unique_idx].view(np.int64), "n": counts})

    buffer = []
    for batch in batches:
        for texts in iter_chunks(batch["text"]):
            tokens = TokenBatch.of(texts, padding=0)
            buffer.append((tokens.keys, np.bincount(tokens.codes)))
            if sum(len(keys) for keys, _ in buffer) > _MAX_BUFFERED_WORDS:
                yield merge_counts(buffer)
                buffer = []
    if buffer:
        yield merge_counts(buffer)


def _count_highest_order_n_grams(
    model: KneserNeyModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_chunks(batch["text"], 2 * CHUNK_BYTES):
            tokens = TokenBatch.of(texts, model.order - 1)
            word_ids = model.vocabulary.find(tokens.keys, 2)[:, 0].astype(
                _get_record_dtype(model)
            )
            for codes, positions in tokens.stretches():
                token_ids = word_ids[codes]
                n_grams = np.stack(
                    [token_ids[positions - n] for n in reversed(range(model.order))]
                )
                yield _to_blocks(model, n_grams)


def _write_order_shards(
    blocks: DataFrame, model: KneserNeyModel, order: int, stats_dir: str
) -> DataFrame:
    """Return the next lower order's blocks. Evaluating them writes the shards for `order`.

    Partial aggregates to be summed across shards are written to small files under `stats_dir`.
    Each file depends only on its shard's records, so task retries are idempotent.
    """

    def write_shard(key: tuple[pa.Scalar], shard_blocks: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        records = _from_blocks(model, shard_blocks.drop_null(), order)
        keys = hash_columns(records[:-1])
        unique_idx, counts = _sum_by(keys, records[-1].astype(np.int64))
        n_grams = records[:-1].take(unique_idx, axis=1)
        should_prune = model.prune_singletons and order > 1
        keep_mask = ~(should_prune & (counts == 1))
        model.n_grams(order).write_shard(
            shard, keys[unique_idx[keep_mask]], counts[keep_mask, None]
        )
        count_of_counts = {
            name: [np.sum(counts == n)]
            for n, name in enumerate(_COUNT_OF_COUNTS_COLUMNS, 1)
        }
        _publish_rows(
            f"{stats_dir}/spectra/{order}-{shard}", order=[order], **count_of_counts
        )

        keys = hash_columns(n_grams[:-1])
        unique_idx, stats = _sum_by(
            keys, np.stack([counts, counts == 1, counts == 2, counts > 2])
        )
        keys = keys[unique_idx]
        is_salted = model.spread_of(n_grams[:-1].take(unique_idx, axis=1)) > 1
        keep_mask = ~(is_salted | should_prune & (stats[0] == stats[1]))
        model.contexts(order).write_shard(shard, keys[keep_mask], stats.T[keep_mask])
        partial_stats = dict(
            zip(CONTEXT_COLUMNS, stats[:, is_salted]),
            key=keys[is_salted].view(np.int64),
        )
        _publish_rows(f"{stats_dir}/contexts/{order}-{shard}", **partial_stats)
        return (
            pa.table(_to_blocks(model, n_grams[1:]))
            if order > 1
            else shard_blocks.slice(0, 0)
        )

    return (
        pad_shards(blocks, model.n_shards)
        .groupBy("shard")
        .applyInArrow(write_shard, _BLOCK_SCHEMA)
    )


def _to_blocks(model: KneserNeyModel, n_grams: np.ndarray) -> pa.RecordBatch:
    """Count n-grams (one per column) and serialize their ids and counts into one block per shard."""
    context_keys = hash_columns(n_grams[:-1])
    keys = extend_hash(context_keys, n_grams[-1])
    unique_idx, counts = _sum_by(keys, np.ones(len(keys), n_grams.dtype))
    records = np.vstack([n_grams.take(unique_idx, axis=1), counts])
    shards = model.shard_of(
        keys[unique_idx], context_keys[unique_idx], model.spread_of(records[:-2])
    )

    # Sort each shard's records by first word and split them into byte planes to improve compression.
    sort_idx = np.argsort(shards << 32 | records[0].astype(np.uint32))
    planes = np.ascontiguousarray(records.take(sort_idx, axis=1).T).view(np.uint8).T
    unique_shards, sizes = np.unique(shards, return_counts=True)
    blocks = np.split(planes, np.cumsum(sizes), axis=1)[:-1]
    payloads = [pa.compress(block.tobytes(), "zstd", asbytes=True) for block in blocks]
    return pa.record_batch(
        {
            "shard": unique_shards,
            "n_records": sizes,
            "content": pa.array(payloads, pa.binary()),
        }
    )


def _from_blocks(model: KneserNeyModel, blocks: pa.Table, order: int) -> np.ndarray:
    """Deserialize blocks into an array with one record per column: the n-gram's ids and count."""
    record_dtype = _get_record_dtype(model)
    n_planes = (order + 1) * record_dtype.itemsize
    planes = [np.empty((n_planes, 0), np.uint8)]
    for n_records, payload in zip(
        blocks["n_records"].to_pylist(), blocks["content"].to_pylist()
    ):
        decompressed = pa.decompress(payload, n_planes * n_records, "zstd")
        planes.append(
            np.frombuffer(decompressed, np.uint8).reshape(n_planes, n_records)
        )
    records = np.frombuffer(np.hstack(planes).T.tobytes(), record_dtype)
    return np.ascontiguousarray(records.reshape(-1, order + 1).T)


def _get_record_dtype(model: KneserNeyModel) -> np.dtype:
    return np.dtype("<i4" if model.n_words < 2**30 else "<i8")


def _sum_by(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct key, and the sum of that key's values along the last axis."""
    sort_idx = np.argsort(keys)
    sorted_keys = keys[sort_idx]
    is_first = np.ones(len(keys), bool)
    is_first[1:] = sorted_keys[1:] != sorted_keys[:-1]
    starts = np.flatnonzero(is_first)
    return sort_idx[starts], segment_sums(
        values.take(sort_idx, axis=-1), np.append(starts, len(keys))
    )


def _publish_rows(path: str, **columns: np.ndarray | list) -> None:
    buffer = pa.BufferOutputStream()
    pq.write_table(pa.table(columns), buffer)
    publish(f"{path}.parquet", buffer.getvalue())
