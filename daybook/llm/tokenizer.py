"""Batch text tokenization using a pretrained tokenizer file."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from daybook.errors import ConfigError
from daybook.llm.words import WordBatch, as_bytes, lengths_to_offsets, segment_sums
from daybook.llm.workers import ship_library

TOKEN_DTYPE = np.dtype("<u4")

_PACKED_IDS_TYPE = pa.large_binary()
_CACHE_BYTES = 96 << 20
_WORDS_PER_CALL = 256
# Covers every ASCII whitespace character, between character classes that tokenizers distinguish.
_PROBE_TEXT = " One two\tthree's\n's 4 5\r\n!? ?!\x0b\u0301e\x0cΣ Σ  語 語\n\n"


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ConfigError(
            "name the folder of the tokenizer files, or set TOKENIZER_DIR"
        )
    return os.path.join(directory, name)


@dataclass
class Encoder:
    """Text encoder backed by a `tokenizers` (.json) or `sentencepiece` (.model) file.

    Special tokens, truncation and padding are disabled. If the tokenizer drops whitespace, each
    distinct word is encoded only once and a text's token IDs are concatenated from its words.
    """

    suffix: str
    content: bytes

    @classmethod
    def from_file(cls, path: str) -> Encoder:
        """Load a tokenizer file. Only the calling process needs access to it."""
        if Path(path).suffix not in (".json", ".model"):
            raise ConfigError(f"{path} is neither a .json nor a .model vocabulary")
        return cls(Path(path).suffix, Path(path).read_bytes())

    def broadcast(self, spark: SparkSession) -> Broadcast[Encoder]:
        """Broadcast the encoder to the executors, so each worker loads it only once."""
        ship_library(spark)
        return spark.sparkContext.broadcast(Encoder(self.suffix, self.content))

    @property
    def version(self) -> str:
        """SHA-256 of the tokenizer file, which changes whenever its vocabulary or rules do."""
        return hashlib.sha256(self.content).hexdigest()

    @cached_property
    def drops_white_space(self) -> bool:
        """Whether whitespace only separates words and is never encoded in the token IDs."""
        if self.suffix != ".json":
            return False
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(token.content.split() != [token.content] for token in added_tokens):
            return False
        per_word_ids = [
            token_id for word in _PROBE_TEXT.split() for token_id in self._encode(word)
        ]
        return self._encode(_PROBE_TEXT) == per_word_ids

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        return self._lengths(*self._parts(texts))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets delimiting each text."""
        packed_ids, indices, offsets = self._parts(texts)
        token_offsets = lengths_to_offsets(self._lengths(packed_ids, indices, offsets))
        return (
            np.frombuffer(
                packed_ids.take(indices).buffers()[2] or b"",
                TOKEN_DTYPE,
                token_offsets[-1],
            ),
            token_offsets,
        )

    def _parts(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return packed token IDs per word or text, with indices and offsets to assemble each text."""
        if not self.drops_white_space:
            packed_ids = [
                np.array(self._encode(text), TOKEN_DTYPE).tobytes()
                for text in texts.to_pylist()
            ]
            offsets = np.arange(len(texts) + 1)
            return pa.array(packed_ids, _PACKED_IDS_TYPE), offsets[:-1], offsets
        words = WordBatch.of(texts)
        return (
            self._memo.recall(words.distinct, self._encode_words),
            words.codes,
            words.offsets,
        )

    @staticmethod
    def _lengths(
        packed_ids: pa.Array, indices: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        return (
            segment_sums(pc.binary_length(packed_ids).to_numpy()[indices], offsets)
            // TOKEN_DTYPE.itemsize
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        ids, lengths = [], [np.empty(0, np.int64)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words.slice(start, _WORDS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        buffers = lengths_to_offsets(
            np.concatenate(lengths)
        ) * TOKEN_DTYPE.itemsize, np.array(ids, TOKEN_DTYPE)
        return pa.Array.from_buffers(
            _PACKED_IDS_TYPE, len(words), [None, *map(pa.py_buffer, buffers)]
        )

    @cached_property
    def _memo(self) -> _TokenCache:
        return _TokenCache()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _encode(self) -> Callable[[str], list[int]]:
        if self.suffix == ".model":
            return SentencePieceProcessor(model_proto=self.content).encode
        tokenizer = self._tokenizer
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


class _TokenCache:
    """Per-worker cache of token IDs by word, using a third of the memory of a dict.

    Hashes only locate a candidate entry; the word itself is compared to guard against collisions.
    """

    def __init__(self) -> None:
        self._words = self._ids = pa.array([b""], _PACKED_IDS_TYPE)
        self._hashes = np.zeros(1, np.uint64)
        self._places = np.zeros(1, np.int32)

    def recall(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return packed token IDs for distinct words. Misses are encoded, and cached if they fit."""
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, as_bytes(words)), np.uint64, len(words)
        )
        sort_order = np.argsort(hashes)
        slots = np.empty_like(sort_order)
        slots[sort_order] = np.searchsorted(self._hashes, hashes[sort_order])
        indices = self._places.take(slots, mode="clip")
        is_miss = pc.not_equal(self._words.take(indices), words.cast(_PACKED_IDS_TYPE))
        misses = sort_order[is_miss.to_numpy(zero_copy_only=False)[sort_order]]

        indices[misses] = len(self._ids) + np.arange(len(misses))
        ids = pa.concat_arrays([self._ids, encode(words.take(misses))])
        if ids.nbytes + self._words.nbytes <= _CACHE_BYTES:
            self._ids = ids
            self._words = pa.concat_arrays(
                [self._words, words.take(misses).cast(_PACKED_IDS_TYPE)]
            )
            self._hashes = np.insert(self._hashes, slots[misses], hashes[misses])
            self._places = np.insert(self._places, slots[misses], indices[misses])
        # Arrow would otherwise retain the memory of every earlier, smaller copy of the cache.
        pa.default_memory_pool().release_unused()
        return ids.take(indices)
