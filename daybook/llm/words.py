"""Word splitting helpers shared by Spark expressions and Arrow batches."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name)), F.lit(""))


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded words of a batch of texts, so each distinct word is processed only once.

    Text `i` consists of the words `distinct[codes[offsets[i]:offsets[i + 1]]]`.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        """Split texts into words and dictionary-encode them."""
        words, offsets = split_words(texts)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words in order and the offsets delimiting each text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), lengths_to_offsets(
        word_lists.value_lengths().fill_null(0).to_numpy()
    )


def as_bytes(strings: pa.Array) -> np.ndarray:
    """Convert each string to a UTF-8 encoded Python `bytes` object."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each of the consecutive segments covering the last axis. Empty segments sum to 0."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros((*values.shape[:-1], len(offsets) - 1), values.dtype)
    sums[..., non_empty] = np.add.reduceat(values, offsets[non_empty], axis=-1)
    return sums
