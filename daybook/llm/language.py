"""Language identification for mixed-language text.

Each word's candidate languages are restricted to those that use its Unicode scripts. A naive
Bayes model over hashed character n-grams scores the word for each candidate. Viterbi decoding
then finds the highest-scoring label sequence, with a penalty for each language switch.
Consecutive words with the same label form a span.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import asdict, dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.errors import ConfigError
from daybook.llm.storage import load_arrays, save_arrays
from daybook.llm.words import (
    WordBatch,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    text_or_empty,
)
from daybook.llm.workers import iter_chunks, map_texts, ship_library, struct_array

UNDETERMINED = "und"
# Bounds the size of the broadcast model, which holds 0.5 MB of weights per language.
MAX_LANGUAGES = 256
SWITCH_PENALTY = 15.0

# Unicode ranges for each script. Letters outside these ranges share one fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x323AF)],
}

_NO_LETTER, _OTHER_SCRIPT = 0, 1
_N_SCRIPTS = len(SCRIPT_RANGES) + 2
_MIN_SCRIPT_SHARE = 0.02
_FEATURE_BITS = 17
_N_FEATURES = 2**_FEATURE_BITS
# Batch size limit for prediction: bytes of text times the number of languages.
_LANGUAGE_BYTES = 8 << 20
_EXCLUDED = -1e4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LABEL_SCHEMA = "lang string, score double, spans array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Script masks and feature weights per language, ordered by descending training frequency."""

    languages: tuple[str, ...]
    scripts: np.ndarray
    weights: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a saved model from `path`."""
        arrays = load_arrays(spark, path)
        return cls(
            tuple(arrays["languages"].tolist()), arrays["scripts"], arrays["weights"]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new file for reuse on unlabelled corpora."""
        save_arrays(spark, path, **asdict(self))

    def label(
        self, texts: pa.Array, switch_penalty: float = SWITCH_PENALTY
    ) -> pa.Array:
        """Predict `lang`, `score` and `spans` for each text."""
        words = WordBatch.of(texts)
        encoded = _EncodedWords.of(words.distinct)
        scores, n_covered = self._word_scores(encoded)
        scores = scores.take(words.codes, axis=1)
        span_starts, labels = viterbi_decode_spans(
            scores, words.offsets, switch_penalty
        )

        span_offsets = np.append(span_starts, len(words.codes))
        text_idx = np.searchsorted(words.offsets, span_starts, "right") - 1
        span_scores = segment_sums(scores, span_offsets).astype(np.float64)
        likelihoods = np.exp(span_scores - span_scores.max(0))
        confidence = likelihoods[labels, np.arange(len(labels))] / likelihoods.sum(0)
        votes = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            votes,
            (text_idx, labels),
            confidence * segment_sums(n_covered[words.codes], span_offsets),
        )

        n_letters = segment_sums(np.diff(encoded.offsets)[words.codes], words.offsets)
        langs = np.array(self.languages, object)
        has_letters = n_letters[text_idx] > 0
        text_idx = text_idx[has_letters]
        span_starts = span_starts[has_letters]
        labels = labels[has_letters]
        return struct_array(
            lang=pa.array(
                np.where(n_letters, langs[votes.argmax(1)], UNDETERMINED), pa.string()
            ),
            score=(votes.max(1) / np.maximum(n_letters, 1)).clip(0, 1),
            spans=_build_spans(
                texts, text_idx, span_starts - words.offsets[text_idx], langs[labels]
            ),
        )

    def _word_scores(self, encoded: _EncodedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return language-by-word scores and each word's best script coverage, in letters."""
        *n_grams, word_hashes = encoded.features()
        letter_scores = sum(self.weights.take(feature, axis=1) for feature in n_grams)
        scores = segment_sums(letter_scores, encoded.offsets) + self.weights.take(
            word_hashes, axis=1
        )
        coverage = segment_sums(
            self.scripts.take(encoded.scripts, axis=1), encoded.offsets
        )
        n_covered = coverage.max(0)
        scores = np.where(coverage == n_covered, scores / len(n_grams), -np.inf)
        return (
            np.where(n_covered > 0, np.maximum(scores - scores.max(0), _EXCLUDED), 0),
            n_covered,
        )


def train_language_model(
    docs: DataFrame,
    *,
    docs_per_language: int = 2000,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Train on a stratified sample of about `docs_per_language` labelled texts per language.

    The id is used only for sampling. Unlabelled rows are ignored; if no row has a label, the
    model's only language is `und`.
    """
    ship_library(docs.sparkSession)
    labelled_df = docs.select(
        F.col(id_column).alias("id"),
        text_or_empty(text_column).alias("text"),
        F.col(language_column).cast("string").alias("lang"),
    ).dropna(subset="lang")
    doc_counts = labelled_df.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    doc_counts = dict(doc_counts.take(MAX_LANGUAGES + 1)) or {UNDETERMINED: 1}
    if len(doc_counts) > MAX_LANGUAGES:
        raise ConfigError(
            f"{language_column} has more than {MAX_LANGUAGES} distinct labels"
        )

    lang_idx = F.array_position(F.lit(list(doc_counts)), F.col("lang")).cast("int") - 1
    bucket = F.pmod(
        F.xxhash64("id", "text"), F.get(F.lit(list(doc_counts.values())), lang_idx)
    )
    sample_df = labelled_df.filter(bucket < docs_per_language).select(
        lang_idx.alias("lang"), "text"
    )
    totals = sample_df.mapInArrow(_count_features, "lang int, feature long, n double")
    totals = totals.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(doc_counts), _N_FEATURES + _N_SCRIPTS), np.float32)
    counts[totals["lang"].to_numpy(), totals["feature"].to_numpy()] = totals[
        "n"
    ].to_numpy()

    feature_freqs, script_freqs = (
        part / np.maximum(part.sum(1, keepdims=True), 1)
        for part in np.split(counts, [_N_FEATURES], axis=1)
    )
    # Use one smoothing floor for all languages so unseen features do not favour the rarest one.
    weights = np.log(feature_freqs + 0.01 * feature_freqs.mean(0) + 0.1 / _N_FEATURES)
    return LanguageModel(
        tuple(doc_counts), (script_freqs >= _MIN_SCRIPT_SHARE).astype(np.int32), weights
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    switch_penalty: float = SWITCH_PENALTY,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and predicted `lang`, `score` and `spans`, without a shuffle.

    Spans (`start`, `end`, `lang`) use code point offsets and cover the full text, with no
    truncation. `lang` is the language with the highest letter count weighted by span confidence,
    and `score` is that weighted count as a fraction of all letters.

    Ties resolve to the most frequent training language. Text entirely in unsupported scripts also
    gets that language, with score 0. Text that is null or has no letters is `und`, with score 0
    and no spans. Duplicate rows are preserved; other columns are ignored.
    """
    labels = _predict_labels(docs, model, switch_penalty, text_column).alias("labels")
    labelled_df = docs.select(F.col(id_column).alias("id"), labels)
    return labelled_df.select(F.col("id").alias(id_column), "labels.*")


def filter_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    *,
    min_score: float = 0.3,
    switch_penalty: float = SWITCH_PENALTY,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows predicted to be in `languages` (default: all known), preserving all columns."""
    allowed_langs = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    labels = _predict_labels(docs, model, switch_penalty, text_column)
    return docs.filter(
        labels["lang"].isin(allowed_langs) & (labels["score"] >= min_score)
    )


def viterbi_decode_spans(
    scores: np.ndarray, offsets: np.ndarray, switch_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Viterbi-decode language-by-word scores into each span's first word index and language.

    Decoding is vectorised across texts, advancing one word per step.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    n_active = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    step_offsets = lengths_to_offsets(n_active)
    packed_idx = step_offsets[concat_ranges(0 * lengths, lengths)] + np.repeat(
        np.argsort(longest_first), lengths
    )
    word_idx = np.empty_like(packed_idx)
    word_idx[packed_idx] = np.arange(len(packed_idx))

    # Best path score for each language and word, relative to the best path to that word.
    path_scores = scores.take(word_idx, axis=1)
    previous = np.zeros((len(scores), len(lengths)), scores.dtype)
    for start, n in zip(step_offsets.tolist(), n_active.tolist()):
        current = path_scores[:, start : start + n]
        current += np.maximum(previous[:, :n], -switch_penalty)
        current -= np.maximum.reduce(current)
        previous = current
    path_scores = path_scores.take(packed_idx, axis=1)

    # Backtrack: keep a language until it trails the best path by more than the switch penalty.
    positions = np.arange(path_scores.shape[1], dtype=np.int32)
    last_switch = np.maximum.accumulate(
        np.where(path_scores < -switch_penalty, positions, -1), axis=1
    )
    text_starts = offsets[:-1][lengths > 0]
    last = offsets[1:][lengths > 0] - 1
    spans = [np.empty((2, 0), np.int64)]
    while len(last):
        label = path_scores[:, last].argmax(0)
        first = np.maximum(last_switch[label, last] + 1, text_starts)
        spans.append(np.stack([first, label]))
        text_starts, last = (
            text_starts[first > text_starts],
            first[first > text_starts] - 1,
        )
    span_starts, labels = np.hstack(spans)
    order = np.argsort(span_starts)
    return span_starts[order], labels[order]


@dataclass(frozen=True)
class _EncodedWords:
    """Lowercase code points (0 for non-letters) with letter positions, scripts and word offsets."""

    points: np.ndarray
    places: np.ndarray
    scripts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> _EncodedWords:
        code_points = _to_code_points(pc.utf8_lower(words))
        scripts = _build_script_table()[code_points]
        positions = np.flatnonzero(scripts)
        offsets = np.searchsorted(positions, np.flatnonzero(code_points == ord(" ")))
        return cls(
            np.where(scripts, code_points, 0), positions, scripts[positions], offsets
        )

    def features(self) -> list[np.ndarray]:
        """Return hashed character 1- to 3-grams per letter, followed by a hash per word."""
        hashes = [self.points[self.places] * _HASH_MULTIPLIER]
        for offset in (-1, 1):
            mixed = hashes[-1] ^ hashes[-1] >> 15
            hashes.append(
                (mixed + self.points[self.places + offset]) * _HASH_MULTIPLIER
            )
        hashes.append(segment_sums(hashes[-1], self.offsets) * _HASH_MULTIPLIER)
        return [(h >> (32 - _FEATURE_BITS)).astype(np.intp) for h in hashes]


def _predict_labels(
    docs: DataFrame, model: LanguageModel, penalty: float, text_column: str
) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        docs.sparkSession,
        lambda texts: broadcast_model.value.label(texts, penalty),
        _LABEL_SCHEMA,
        text_or_empty(text_column),
        _LANGUAGE_BYTES // max(len(model.languages), 4),
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts by language and feature, treating scripts as additional features."""
    n_features = _N_FEATURES + _N_SCRIPTS
    for batch in batches:
        for lang in batch["lang"].unique():
            counts = np.zeros(n_features)
            for texts in iter_chunks(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                words = WordBatch.of(texts)
                encoded = _EncodedWords.of(words.distinct)
                *n_grams, word_hashes = encoded.features()
                word_counts = np.bincount(words.codes)
                letter_weights = np.repeat(word_counts, np.diff(encoded.offsets))
                counts += np.bincount(word_hashes, word_counts, n_features)
                for feature in [
                    *n_grams,
                    encoded.scripts.astype(np.intp) + _N_FEATURES,
                ]:
                    counts += np.bincount(feature, letter_weights, n_features)
            observed = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(observed)),
                    "feature": observed,
                    "n": counts[observed],
                }
            )


def _build_spans(
    texts: pa.Array, text_idx: np.ndarray, first_word: np.ndarray, langs: np.ndarray
) -> pa.Array:
    """Build each text's spans, converting first-word indices to code point offsets."""
    is_switch = first_word > 0
    multilingual_idx, inverse = np.unique(text_idx[is_switch], return_inverse=True)
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
    code_points = _to_code_points(texts.take(multilingual_idx))
    is_space = (code_points == 0x20) | (code_points - 0x09 <= 4)
    word_starts = np.flatnonzero(is_space[:-1] & ~is_space[1:])
    text_starts = lengths_to_offsets(lengths[multilingual_idx] + 1)[inverse]
    word_idx = np.searchsorted(word_starts, text_starts) + first_word[is_switch]

    starts = np.zeros(len(text_idx), np.int64)
    ends = lengths[text_idx]
    starts[is_switch] = word_starts[word_idx] - text_starts
    ends[np.flatnonzero(is_switch) - 1] = starts[is_switch]
    spans = struct_array(start=starts, end=ends, lang=pa.array(langs, pa.string()))
    return pa.ListArray.from_arrays(
        np.searchsorted(text_idx, np.arange(len(texts) + 1)), spans
    )


def _to_code_points(strings: pa.Array) -> np.ndarray:
    """Return the code points of the space-joined strings, with a leading and trailing space."""
    joined = " ".join(["", *strings.to_numpy(zero_copy_only=False), ""])
    return np.frombuffer(joined.encode("utf-32-le"), "<u4")


@cache
def _build_script_table() -> np.ndarray:
    table = np.full(0x110000, _OTHER_SCRIPT, np.uint8)
    for script, blocks in enumerate(SCRIPT_RANGES.values(), _OTHER_SCRIPT + 1):
        for first, last in blocks:
            table[first : last + 1] = script
    table[~np.strings.isalpha(np.arange(len(table), dtype="<u4").view("<U1"))] = (
        _NO_LETTER
    )
    return table
