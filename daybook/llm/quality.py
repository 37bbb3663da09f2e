"""Threshold-based text quality rules, compiled into a single Spark projection.

No shuffle or UDF is needed. Each text is split once, and its metrics are computed with array
expressions over its words and lines.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.errors import ConfigError
from daybook.functions.binding import let
from daybook.llm.words import WORD_PATTERN, text_or_empty

REPEAT_WINDOW = 8
SYMBOL_PATTERN = r"[#*$%&|<>]"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was with on as be by at this are from or have not
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch
    de la le et les en un du une que est pour qui dans par pas au sur avec il
    el y los se del las por con no una para es su al lo como
    """.split())

# Maps each metric to its (numerator, denominator) counts. Plain counts have no denominator.
MEASURES = {
    "n_words": ("n_words", None),
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "stutter_ratio": ("n_stutters", "n_words"),
    "duplicate_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on a metric, applied to texts with at least `from_words` words."""

    measure: str
    minimum: float | None = None
    maximum: float | None = None
    from_words: int = 0

    def __post_init__(self) -> None:
        if self.measure not in MEASURES:
            raise ConfigError(
                f"unknown measure {self.measure!r}; choose from {list(MEASURES)}"
            )

    def broken(self, counts: Column) -> Column:
        """Return whether `counts` fails this rule. A ratio with a zero denominator passes."""
        numerator, denominator = MEASURES[self.measure]
        value = (
            F.try_divide(counts[numerator], counts[denominator])
            if denominator
            else counts[numerator]
        )
        out_of_bounds = (value < F.lit(self.minimum)) | (value > F.lit(self.maximum))
        return F.coalesce(
            out_of_bounds & (counts["n_words"] >= self.from_words), F.lit(False)
        )


DEFAULT_RULES = (
    QualityRule("n_words", minimum=20),
    QualityRule("mean_word_length", minimum=2.5, maximum=12),
    QualityRule("symbol_ratio", maximum=0.25),
    QualityRule("stop_word_ratio", minimum=0.03, from_words=50),
    QualityRule("repeat_word_ratio", maximum=0.3),
    QualityRule("stutter_ratio", maximum=0.4),
    QualityRule("duplicate_line_ratio", maximum=0.5),
    QualityRule("bullet_line_ratio", maximum=0.9),
    QualityRule("ellipsis_line_ratio", maximum=0.5),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, the counts from `compute_text_counts`, `broken_rules` and `kept`.

    Null texts are treated as empty, with all counts 0. Texts are never truncated. Rows are
    evaluated independently, so null ids and duplicates are preserved. Other columns are ignored.
    """
    counts = compute_text_counts(text_or_empty(text_column), stop_words).alias("counts")
    failed_rules = _get_failed_rules(F.col("counts"), rules)
    return docs.select(F.col(id_column).alias("id"), counts).select(
        F.col("id").alias(id_column),
        "counts.*",
        failed_rules.alias("broken_rules"),
        (F.size(failed_rules) == 0).alias("kept"),
    )


def filter_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that pass every rule, preserving all columns. See `assess_quality`."""
    counts = compute_text_counts(text_or_empty(text_column), stop_words)
    return docs.filter(
        let(
            counts,
            lambda text_counts: F.size(_get_failed_rules(text_counts, rules)) == 0,
        )
    )


def compute_text_counts(
    text: Column, stop_words: Collection[str] = STOP_WORDS
) -> Column:
    """Return a struct of the counts used to compute the quality metrics.

    Only lines containing a word are counted; a duplicate line is one that equals an earlier line.
    `n_repeat_words` counts words covered by 8-grams that occur more than once, and `n_stutters`
    counts words equal to the previous word. Stop words match in lowercase or capitalized form,
    with no attached punctuation.
    """
    stop_word_variants = sorted({*stop_words, *map(str.capitalize, stop_words)})

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_stutters": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.substr(1, 2).isin("- ", "* ", "• "))
            ),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
            ),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        all_words,
        lambda words: let(lines_with_words, lambda lines: build_counts(words, lines)),
    )


def _get_failed_rules(counts: Column, rules: Sequence[QualityRule]) -> Column:
    names = [F.when(rule.broken(counts), rule.measure) for rule in rules]
    return F.array_compact(F.array(*names).cast("array<string>"))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated windows, comparing text only if a cheap hash check finds a match."""
    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)

    def get_window_text(start: Column) -> Column:
        return F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = F.get(sorted_windows, i - 1)
            next_entry = F.get(sorted_windows, i + 1)
            return (entry["text"] == prev_entry["text"]) | (
                entry["text"] == next_entry["text"]
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(positions: Column) -> Column:
        gaps = F.transform(
            positions,
            lambda pos, i: F.least(F.get(positions, i + 1) - pos, window_size),
        )
        return F.aggregate(gaps, F.lit(0), lambda acc, gap: acc + gap)

    window_size = F.lit(REPEAT_WINDOW)
    windows = F.transform(
        starts,
        lambda pos: F.struct(get_window_text(pos).alias("text"), pos.alias("start")),
    )
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(
            F.size(F.array_distinct(_compute_window_hashes(words))) == F.size(words), 0
        )
        .otherwise(
            let(let(F.sort_array(windows), find_duplicate_starts), count_covered_words)
        )
    )


def _compute_window_hashes(parts: Column, width: int = 1) -> Column:
    """Hash the window starting at each word by repeatedly doubling the `width` each part covers."""
    if width >= REPEAT_WINDOW:
        return parts
    shifted = F.slice(parts, width + 1, F.size(parts))
    pair_hashes = F.zip_with(
        parts, shifted, lambda left, right: F.xxhash64(left, right)
    )
    return let(pair_hashes, lambda hashes: _compute_window_hashes(hashes, 2 * width))
