"""Score texts with an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

The model is trained by `ngram_counts.train_kneser_ney` and written to shared storage as sorted
hash arrays. Workers memory-map them, so scoring is a single pass over the texts with no shuffle.

Each text is tokenised into ASCII-lowercased words followed by one end token. It is also
left-padded with end tokens as context for the first word. An out-of-vocabulary word gets its
probability from the uniform distribution that the unigrams are interpolated with.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.hash_arrays import (
    HashTable,
    extend_hash,
    hash_columns,
    publish,
    storage_of,
)
from daybook.llm.words import (
    WordBatch,
    as_bytes,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    text_or_empty,
)
from daybook.llm.workers import map_texts, struct_array

# Per-context statistics: the total count of its successor words, and the number of successors
# with a count of one, two, and three or more.
CONTEXT_COLUMNS = ("total", "n_once", "n_twice", "n_more")

# Bounds the size of the n-gram arrays, even for a single multi-megabyte text.
_TOKENS_PER_CHUNK = 1_100_000
_SCORE_SCHEMA = "n_tokens long, n_known long, unigram_score double, score double"


@dataclass(frozen=True)
class TokenBatch:
    """A batch of texts as one dictionary-encoded token stream.

    `codes` index into `keys`, the hashes of the distinct tokens. `places` holds the positions of
    the non-padding tokens, and `offsets` marks the text boundaries within `places`.
    """

    keys: np.ndarray
    codes: np.ndarray
    places: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, padding: int) -> TokenBatch:
        """Tokenise texts, left-padding each with `padding` end tokens."""
        words = WordBatch.of(pc.ascii_lower(texts))
        # Words are never empty, so the empty string is a safe sentinel for the end token.
        keys = np.fromiter(
            map(xxhash.xxh64_intdigest, [*as_bytes(words.distinct), b""]), np.uint64
        )
        n_tokens = np.diff(words.offsets) + 1
        padded_offsets = lengths_to_offsets(n_tokens + padding)
        positions = concat_ranges(padded_offsets[:-1] + padding, n_tokens)
        codes = np.full(padded_offsets[-1], len(keys) - 1)
        codes[positions] = np.insert(words.codes, words.offsets[1:], len(keys) - 1)
        return cls(keys, codes, positions, lengths_to_offsets(n_tokens))

    def stretches(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield `codes` and `places` in bounded chunks, each including its left context."""
        padding = self.places[0]
        for start in range(0, len(self.places), _TOKENS_PER_CHUNK):
            positions = self.places[start : start + _TOKENS_PER_CHUNK]
            context_start = positions[0] - padding
            yield self.codes[
                context_start : positions[-1] + 1
            ], positions - context_start


@dataclass(frozen=True)
class KneserNeyModel:
    """Lightweight metadata for a model in shared storage.

    N-grams are sharded by context. A context made up only of frequent words can cause skew, so it
    is salted across several shards, as many as the `spreads` entry for its rarest word. Word ids
    are ordered by frequency, so `spreads` only needs to cover the first few.
    """

    folder: str
    order: int
    n_tokens: int
    n_words: int
    n_shards: int
    n_word_shards: int
    spreads: list[int]
    discounts: list[list[float]]
    prune_singletons: bool = False

    @classmethod
    def load(cls, model_dir: str) -> KneserNeyModel:
        """Load a trained model's metadata from `model_dir`."""
        filesystem, path = storage_of(f"{model_dir}/model.json")
        with filesystem.open_input_stream(path) as stream:
            return cls(**{**json.loads(stream.read()), "folder": model_dir})

    def save(self) -> None:
        """Write the metadata file, which also marks the model directory as complete."""
        publish(f"{self.folder}/model.json", json.dumps(asdict(self)).encode())

    @property
    def vocabulary(self) -> HashTable:
        """Lookup table of each token's 1-based id and count."""
        return HashTable(f"{self.folder}/vocabulary", self.n_word_shards, check_bits=64)

    @property
    def spread_contexts(self) -> HashTable:
        """Lookup table of `CONTEXT_COLUMNS` for salted contexts of all orders."""
        return HashTable(
            f"{self.folder}/spread-contexts", self.n_shards // 64 + 1, check_bits=64
        )

    def contexts(self, order: int) -> HashTable:
        """Return the table of `CONTEXT_COLUMNS` for unsalted contexts of the given order."""
        return HashTable(f"{self.folder}/contexts-{order}", self.n_shards)

    def n_grams(self, order: int) -> HashTable:
        """Return the n-gram table: raw counts at the highest order, continuation counts below."""
        return HashTable(f"{self.folder}/n-grams-{order}", self.n_shards)

    def spread_of(self, contexts: np.ndarray) -> np.ndarray:
        """Return the number of salts for each context, given as a column of word ids."""
        max_salts = max(self.n_shards, 2)
        return self._spreads.take(contexts, mode="clip").min(0, initial=max_salts)

    def shard_of(
        self, keys: np.ndarray, contexts: np.ndarray, n_salts: np.ndarray
    ) -> np.ndarray:
        """Return each n-gram's shard, given its hash and its context's hash."""
        shards = contexts.view(np.int64) % self.n_shards
        salted_idx = np.flatnonzero(n_salts > 1)
        salt = (keys[salted_idx] >> 32).view(np.int64) % n_salts[salted_idx]
        shards[salted_idx] = (shards[salted_idx] + salt) % self.n_shards
        return shards

    def score(self, texts: pa.Array) -> pa.Array:
        """Compute the metrics described in `score_texts`, except perplexity."""
        tokens = TokenBatch.of(texts, self.order - 1)
        ids, counts = self.vocabulary.find(tokens.keys, 2).T
        unigram_log_probs = np.log10(
            (counts + 0.5) / (self.n_tokens + 0.5 * (self.n_words + 1))
        )
        chunk_probs = [
            self.probabilities(ids, codes)[pos] for codes, pos in tokens.stretches()
        ]
        probs = np.concatenate(chunk_probs)
        unpadded_codes = tokens.codes[tokens.places]
        return struct_array(
            n_tokens=np.diff(tokens.offsets),
            n_known=segment_sums(np.sign(counts)[unpadded_codes], tokens.offsets),
            unigram_score=segment_sums(
                unigram_log_probs[unpadded_codes], tokens.offsets
            ),
            score=segment_sums(np.log10(probs), tokens.offsets),
        )

    def probabilities(self, ids: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return the probability of each token in `ids[codes]` given the preceding tokens."""
        # Look up values that depend on a single word only once per distinct word.
        empty_contexts = np.empty((0, len(ids)), np.int64)
        empty_hashes = hash_columns(empty_contexts)
        n_salts = self.spread_of(empty_contexts)
        keys = extend_hash(empty_hashes, ids)
        scale, backoff = self._weights(1, empty_hashes[:1], n_salts[:1])
        unigram_probs = self._discounted(
            1, keys, empty_hashes, n_salts
        ) * scale + backoff / (self.n_words + 1)

        n_salts, stream_idx = self.spread_of(ids[None]), codes
        probs = unigram_probs[codes]
        token_ids = ids[codes]
        word_n_salts = n_salts[codes]
        for order in range(2, self.order + 1):
            context_arrays = keys, n_salts, *self._weights(order, keys, n_salts)
            contexts, n_salts, scale, backoff = (
                np.roll(x[stream_idx], 1) for x in context_arrays
            )
            keys = extend_hash(contexts, token_ids)
            probs = (
                self._discounted(order, keys, contexts, n_salts) * scale
                + backoff * probs
            )
            n_salts, stream_idx = np.minimum(n_salts, word_n_salts), slice(None)
        return probs

    def _discounted(
        self, order: int, keys: np.ndarray, contexts: np.ndarray, n_salts: np.ndarray
    ) -> np.ndarray:
        counts = self.n_grams(order).find(
            keys, 1, self.shard_of(keys, contexts, n_salts)
        )[:, 0]
        return counts - np.array([0, *self.discounts[order - 1]]).take(
            counts, mode="clip"
        )

    def _weights(
        self, order: int, contexts: np.ndarray, n_salts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each context's normalisation factor and lower-order backoff weight."""
        stats = self.contexts(order).find(contexts, len(CONTEXT_COLUMNS))
        salted_idx = np.flatnonzero(n_salts > 1)
        stats[salted_idx] = self.spread_contexts.find(
            contexts[salted_idx], len(CONTEXT_COLUMNS)
        )
        scale = 1 / np.maximum(stats[:, 0], 1)
        discount_mass = sum(
            d * n for d, n in zip(self.discounts[order - 1], stats.T[1:])
        )
        return scale, discount_mass * scale + (stats[:, 0] == 0)

    @cached_property
    def _spreads(self) -> np.ndarray:
        return np.array([*self.spreads, 1])


def score_texts(
    docs: DataFrame,
    model: KneserNeyModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `n_tokens`, `n_known`, `unigram_score`, `score` and `perplexity`.

    `score` is the model's log10 probability of the whole text. `unigram_score` is the same under
    a unigram model with add-0.5 smoothing, a baseline that ignores word order.

    Null text is treated as empty and has only the end token. Rows are scored independently, so
    null ids and duplicate rows are preserved. Other columns are ignored.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    scores = map_texts(
        spark,
        lambda texts: broadcast_model.value.score(texts),
        _SCORE_SCHEMA,
        text_or_empty(text_column),
    )
    return (
        docs.select(F.col(id_column).alias("id"), scores.alias("scores"))
        .select(F.col("id").alias(id_column), "scores.*")
        .withColumn("perplexity", F.pow(10, -F.col("score") / F.col("n_tokens")))
    )
