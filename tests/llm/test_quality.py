"""Tests for quality rules against a pure Python reference implementation."""

import random
from collections import Counter

import pytest

from daybook.errors import ConfigError
from daybook.llm.quality import QualityRule, assess_quality, filter_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    with_clashing_columns,
    tokenize_words,
)

# Synthetic low-quality texts, keyed by the rule that each should violate.
FAILING_TEXT_BY_RULE = {
    "n_words": generate_text(1, 19),
    "mean_word_length": " ".join(word * 9 for word in generate_text(2, 40).split()),
    "symbol_ratio": generate_text(3, 40).replace(" ", "## "),
    "stop_word_ratio": " ".join(f"word{i}" for i in range(60)),
    "repeat_word_ratio": f"{generate_text(4, 30)} " * 3,
    "stutter_ratio": " ".join(
        f"{word} {word}" for word in generate_text(5, 30).split()
    ),
    "duplicate_line_ratio": "\n".join(
        f"{generate_text(i, 12)}\nmenu\nmenu" for i in range(9)
    ),
    "bullet_line_ratio": "\n".join(f"- {generate_text(i, 12)}" for i in range(9)),
    "ellipsis_line_ratio": "\n".join(f"{generate_text(i, 12)}..." for i in range(9)),
}


def plain_counts(text):
    words = tokenize_words(text)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    ngrams = list(zip(*(words[i:] for i in range(8))))
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b\n", "b\n", "é#\t"]
    texts = ["".join(rng.choices(fragments, k=n % 70)) for n in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        f"{generate_text(1, 60_000)} {generate_text(1, 5000)}",
    ]
    assessed_df = assess_quality(
        with_clashing_columns(documents(spark, texts))
    ).orderBy("doc_id")
    counts = assessed_df.select(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert list(map(tuple, counts.collect())) == list(map(plain_counts, texts))


def test_each_rule_rejects_violations_and_keeps_clean_rows(spark):
    clean_texts = [
        generate_text(9, 20),
        generate_text(8, 500, "de"),
        generate_text(8, 500, "de"),
    ]
    docs = documents(
        spark,
        [*FAILING_TEXT_BY_RULE.values(), *clean_texts],
        [*range(len(FAILING_TEXT_BY_RULE)), None, 99, 99],
    )
    violations = dict(assess_quality(docs).select("doc_id", "broken_rules").collect())
    assert violations == {
        **{i: [rule] for i, rule in enumerate(FAILING_TEXT_BY_RULE)},
        None: [],
        99: [],
    }

    docs = with_clashing_columns(docs)
    filtered_df = filter_quality(docs)
    assert filtered_df.columns == docs.columns
    assert sorted(row.text for row in filtered_df.collect()) == sorted(clean_texts)


def test_rules_are_configurable(spark):
    docs = documents(spark, ["a b", "a b c"])
    assert filter_quality(
        docs, [QualityRule("n_words", maximum=2)]
    ).collect() == docs.take(1)
    assert filter_quality(docs, []).count() == 2
    with pytest.raises(ConfigError):
        QualityRule("beauty", minimum=1)


@pytest.mark.parametrize("operator", [assess_quality, filter_quality])
def test_plan_splits_text_once_without_python_udf_or_shuffle(spark, operator):
    result = operator(documents(spark, []))
    plan = get_physical_plan(result)
    assert "Python" not in plan and "Exchange" not in plan
    assert plan.count("split(") == 1
    assert result.isEmpty()
