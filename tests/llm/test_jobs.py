"""End-to-end tests for the built-in corpus jobs on full tables."""

import html
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pandas as pd
import pytest

from daybook.llm import jobs
from tests.llm.support import tokenize_words
from tests.llm.test_simhash import (
    hamming_distance,
    plain_fingerprint,
    reference_connected_components,
)
from tests.llm.test_token_counts import library
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def docs(sample_data):
    return (
        pd.read_parquet(f"{sample_data}/documents.parquet")
        .set_index("doc_id")
        .sort_index()
    )


@pytest.fixture
def by_document(spark, sample_data):
    return (
        lambda job: job(spark, sample_data).toPandas().set_index("doc_id").sort_index()
    )


def assign_folds(docs):
    return np.array([zlib.crc32(str(doc_id).encode()) % 5 for doc_id in docs.index])


def test_nearest_embeddings_recall_is_at_least_90_percent(spark, sample_data):
    embeddings = pd.read_parquet(f"{sample_data}/embeddings.parquet")
    ids = embeddings.vec_id.to_numpy()
    vectors = np.stack(embeddings.embedding).astype(float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    queries = np.flatnonzero(ids % 50 == 0)
    expected = {
        (ids[q], ids[n])
        for q in queries
        for n in np.argsort(-unit_vectors @ unit_vectors[q])[1:6]
    }
    result = (
        jobs.nearest_embeddings(spark, sample_data)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(result) == len(expected) and len(expected & set(result)) >= 0.9 * len(
        expected
    )


def test_balanced_mix_preserves_corpus_size_and_meets_targets(by_document, docs):
    mix = by_document(jobs.balanced_mix)
    assert mix["size"].tolist() == [len(tokenize_words(text)) for text in docs.text]
    sources = mix.groupby("source").agg(
        {"taken": "sum", "target": "max", "size": "max"}
    )
    assert sources.target.sum() == pytest.approx(mix["size"].sum())
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2).all()
    assert mix.copies.max() <= 3


def test_trigram_model_outperforms_unigram_baseline_on_held_out_documents(
    by_document, docs
):
    scored = by_document(jobs.document_perplexity)
    held_out = assign_folds(docs) == 1
    tokens = docs.text.map(lambda text: [*tokenize_words(text, lower=True), ""])
    counts = Counter(tokens[~held_out].explode())
    total = counts.total() + 0.5 * (len(counts) + 1)
    baseline = tokens.map(
        lambda doc_tokens: sum(
            log10((counts[token] + 0.5) / total) for token in doc_tokens
        )
    )
    assert (scored.held_out == held_out).all() and (
        scored.train_tokens == counts.total()
    ).all()
    assert np.allclose(scored.base_score, baseline, rtol=1e-10)
    assert scored.score[held_out].sum() > scored.base_score[held_out].sum()


def test_quality_verdicts_match_reference_sql(spark, sample_data):
    verdicts = jobs.quality_verdicts(spark, sample_data)
    assert_matches_sql(verdicts, sample_data, jobs.QUALITY_VERDICTS_SQL)


def test_identifies_languages_of_held_out_documents(by_document, docs):
    predictions = by_document(jobs.document_languages)
    held_out = assign_folds(docs) == 0
    assert (predictions.held_out == held_out).all()
    assert (predictions.lang_pred == docs.lang)[held_out].mean() >= 0.95


def test_page_texts_match_article_blocks(spark, sample_data):
    def extract_article_text(page):
        blocks = re.split("<p>|<h1>", re.search("(?s)<article>(.*)</article>", page)[1])
        texts = [
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        ]
        return "\n\n".join(filter(None, texts))

    pages = pd.read_parquet(f"{sample_data}/pages.parquet")
    result = jobs.page_texts(spark, sample_data).select("page_id", "text").collect()
    assert dict(result) == dict(
        zip(pages.page_id, pages.html.map(extract_article_text))
    )


def test_near_duplicates_match_brute_force(by_document, docs):
    result = by_document(jobs.near_duplicates)
    fingerprints = docs.text.map(plain_fingerprint).to_dict()
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    assert result.fingerprint.tolist() == [
        f"{value % 2**64:016x}" for value in fingerprints.values()
    ]
    assert result.component_id.to_dict() == reference_connected_components(
        fingerprints, edges
    )


def test_token_counts_and_packed_segments_match_tokenizer(by_document, docs):
    ids = docs.text.map(library(jobs.VOCABULARY_FILE))
    token_counts = by_document(jobs.document_token_counts)
    segments = by_document(jobs.packed_documents)
    assert (token_counts.n_tokens == ids.map(len)).all()
    assert (token_counts.over_limit == (ids.map(len) > 2048)).all()
    assert (segments.groupby("doc_id").length.sum() == ids.map(len) + 1).all()
    for doc_id, segment in segments.iterrows():
        expected_ids = np.array([*ids[doc_id], jobs.END_TOKEN], "<u4")[segment.start :][
            : segment.length
        ]
        assert segment.ids_crc32 == zlib.crc32(expected_ids.tobytes())
    for _, sequence in segments.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
        assert sequence.length.sum() <= 4096
    assert segments.length.sum() > 0.97 * 4096 * segments.sequence_id.nunique()
