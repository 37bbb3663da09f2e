"""Tests for language identification: Viterbi against brute force, and held-out accuracy."""

from itertools import pairwise, product

import numpy as np
import pytest

from daybook.errors import ConfigError
from daybook.llm.language import (
    LanguageModel,
    viterbi_decode_spans,
    filter_languages,
    identify_languages,
    train_language_model,
)
from daybook.llm.words import lengths_to_offsets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    documents,
    get_physical_plan,
    generate_text,
    with_clashing_columns,
)

LANGUAGES = ["en", "en", "de", "ru"]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_text(i, 80, LANGUAGES[i % 4]), LANGUAGES[i % 4], None)
        for i in range(200)
    ]
    rows += [(None, None, "de", None), (1, "αβγ δεζ", None, None)]
    docs = with_clashing_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    return train_language_model(docs, docs_per_language=40)


def collect_language_predictions(spark, model, texts):
    docs = with_clashing_columns(documents(spark, texts))
    return identify_languages(docs, model).orderBy("doc_id").collect()


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    offsets = lengths_to_offsets(rng.integers(0, 7, 40))
    scores = rng.normal(0, 2, (3, offsets[-1]))
    span_starts, labels = viterbi_decode_spans(scores, offsets, 1.5)
    path = np.repeat(labels, np.diff([*span_starts, offsets[-1]]))
    for start, end in pairwise(offsets):
        best_path = max(
            product(range(3), repeat=end - start),
            key=lambda p: sum(scores[x, start + i] for i, x in enumerate(p))
            - 1.5 * sum(a != b for a, b in pairwise(p)),
        )
        assert tuple(path[start:end]) == best_path


def test_identifies_languages_of_short_held_out_texts(spark, model):
    predictions = collect_language_predictions(
        spark, model, [generate_text(1000 + i, 8, LANGUAGES[i % 4]) for i in range(200)]
    )
    assert sum(row.lang == LANGUAGES[row.doc_id % 4] for row in predictions) >= 198
    assert all(0 <= row.score <= 1 for row in predictions)


def test_splits_multilingual_text_into_spans(spark, model):
    expected_spans = [
        ("en", f"\U0001f600 {generate_text(1, 30)} the whly\n"),
        ("de", f"schungß {generate_text(2, 90, 'de')}  "),
        ("ru", generate_text(3, 5, "ru")),
    ]
    text = "".join(span_text for _, span_text in expected_spans)
    for row in collect_language_predictions(spark, model, [text, "", text] * 8)[::3]:
        assert [
            (span.lang, text[span.start : span.end]) for span in row.spans
        ] == expected_spans
        assert row.lang == "de" and 0.6 < row.score < 0.9


def test_handles_edge_case_texts(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "αβγ δεζ",
        f"{generate_text(1, 9)} {generate_text(2, 60_000, 'de')}",
    ]
    predictions = collect_language_predictions(spark, model, texts)
    for row, text in zip(predictions, texts, strict=True):
        has_letters = any(map(str.isalpha, text or ""))
        assert (row.lang != "und") == bool(row.spans) == has_letters
    assert [(row.lang, round(row.score, 2)) for row in predictions[-2:]] == [
        ("en", 0),
        ("de", 1),
    ]


def test_filter_languages_returns_matching_rows_unchanged(spark, model):
    texts = [
        generate_text(1, 30),
        generate_text(1, 30),
        generate_text(2, 30, "de"),
        "αβγ",
        "123",
        None,
    ]
    docs = with_clashing_columns(documents(spark, texts, [None, None, 2, 3, 4, 5]))
    filtered_df = filter_languages(docs, model)
    assert filtered_df.collect() == docs.collect()[:3]
    assert get_physical_plan(filtered_df).count("in_chunks(") == 1
    assert [row.doc_id for row in filter_languages(docs, model, ["de"]).collect()] == [
        2
    ]


def test_empty_model_predicts_undetermined(spark):
    model = train_language_model(documents(spark, []))
    assert [
        row.lang for row in collect_language_predictions(spark, model, ["the", None])
    ] == ["und", "und"]
    assert collect_language_predictions(spark, model, []) == []


def test_saved_model_gives_same_predictions_and_cannot_be_overwritten(
    spark, model, tmp_path
):
    path = f"{tmp_path}/model.npz"
    texts = [generate_text(7, 20, lang) for lang in LANGUAGES]
    with pytest.raises(ConfigError):
        LanguageModel.load(spark, path)
    model.save(spark, path)
    loaded = LanguageModel.load(spark, path)
    assert collect_language_predictions(
        spark, loaded, texts
    ) == collect_language_predictions(spark, model, texts)
    with pytest.raises(ConfigError):
        model.save(spark, path)
