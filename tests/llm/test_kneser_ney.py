"""Tests for the distributed Kneser-Ney model against a reference implementation."""

from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest
from pyarrow import fs

from daybook.errors import ConfigError
from daybook.llm import hash_arrays
from daybook.llm.hash_arrays import HashTable
from daybook.llm.kneser_ney import KneserNeyModel, score_texts
from daybook.llm.ngram_counts import (
    FALLBACK_DISCOUNTS,
    estimate_discounts,
    train_kneser_ney,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    with_clashing_columns,
    tokenize_words,
)

END_TOKEN = ""
TRAINING_TEXTS = [
    *(generate_text(seed, 150) for seed in range(40)),
    generate_text(0, 150),
    *EDGE_CASE_TEXTS,
]


def n_grams(text, order):
    tokens = [END_TOKEN] * (order - 1) + tokenize_words(text, lower=True) + [END_TOKEN]
    return list(zip(*(tokens[i:] for i in range(order))))


class ReferenceModel:
    def __init__(self, texts, order, pruned):
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in n_grams(text, order))
        for n in range(order, 0, -1):
            counts_of_counts = Counter(counts.values())
            self.discounts[n] = [
                0,
                *estimate_discounts(*(counts_of_counts[c] for c in (1, 2, 3, 4))),
            ]
            if pruned and n > 1:
                self.discounts[n][1] = 1
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        follower_counts = self.followers[ngram[:-1]]
        lower_order_prob = self.probability(ngram[1:])
        if not follower_counts:
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = follower_counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(c, 3)] for c in follower_counts.values())
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(follower_counts.values())


@pytest.mark.parametrize(
    "order, records, pruned",
    [(3, 800_000, False), (4, 400, False), (1, 400, False), (3, 900, True)],
)
def test_scores_match_reference_model_regardless_of_sharding(
    spark, tmp_path, order, records, pruned
):
    train_df = with_clashing_columns(documents(spark, TRAINING_TEXTS))
    train_kneser_ney(
        train_df, str(tmp_path), order, prune_singletons=pruned, shard_records=records
    )
    model = KneserNeyModel.load(str(tmp_path))
    texts = [
        *TRAINING_TEXTS[35:],
        generate_text(99, 300),
        generate_text(98, 20, "de"),
        generate_text(98, 20, "de"),
    ]
    scored_df = score_texts(with_clashing_columns(documents(spark, texts)), model)
    assert "Exchange" not in get_physical_plan(scored_df)

    reference = ReferenceModel(TRAINING_TEXTS, order, pruned)
    counts = Counter(token for text in TRAINING_TEXTS for token in n_grams(text, 1))
    for row, text in zip(scored_df.orderBy("doc_id").collect(), texts, strict=True):
        token_counts = [counts[token] for token in n_grams(text, 1)]
        unigram_score = sum(
            log10((c + 0.5) / (counts.total() + 0.5 * (len(counts) + 1)))
            for c in token_counts
        )
        score = sum(
            log10(reference.probability(ngram)) for ngram in n_grams(text, order)
        )
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert (row.unigram_score, row.score) == pytest.approx(
            (unigram_score, score), rel=1e-10
        )

    ids = np.arange(3 * model.n_words)
    for context in ([1, 2, 1], [0, 0, 3], [5, 9, 0]):
        stream = np.column_stack([np.tile(context, (len(ids), 1)), ids]).ravel()
        probs = model.probabilities(ids, stream)[3::4]
        n_unused_ids = len(ids) - model.n_words - 1
        assert probs.sum() - n_unused_ids * probs[0] == pytest.approx(1)


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts(60, 20, 10, 5) == pytest.approx([0.6, 1.1, 1.8])
    assert (
        estimate_discounts(5, 0, 0, 0)
        == estimate_discounts(60, 1, 90, 5)
        == FALLBACK_DISCOUNTS
    )


def test_counts_and_scores_long_text_without_truncation(spark, tmp_path):
    docs = documents(spark, ["a b c " * 700_000], ids=[None])
    model = train_kneser_ney(docs, str(tmp_path))
    row = score_texts(docs, model).first()
    assert model.n_tokens == row.n_tokens == row.n_known == 2_100_001
    assert row.perplexity == pytest.approx(1, abs=1e-3)


def test_empty_model_has_no_known_tokens_and_cannot_be_overwritten(spark, tmp_path):
    model = train_kneser_ney(documents(spark, []), str(tmp_path))
    assert score_texts(documents(spark, ["a b"]), model).first()[1:5] == (
        3,
        0,
        0.0,
        0.0,
    )
    assert score_texts(documents(spark, []), model).isEmpty()
    with pytest.raises(ConfigError):
        train_kneser_ney(documents(spark, []), str(tmp_path))


@pytest.mark.parametrize("check_bits", [32, 64])
def test_hash_table_lookup_handles_common_rare_and_missing_values(tmp_path, check_bits):
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 30_000, dtype=np.uint64)
    values = rng.zipf(1.3, (20_000, 2))
    table = HashTable(f"file:{tmp_path}", 1, check_bits)
    for _ in range(2):
        table.write_shard(0, keys[:20_000], values)
    assert np.array_equal(
        table.find(keys, 2), np.vstack([values, np.zeros((10_000, 2))])
    )


def test_copies_shards_locally_when_storage_does_not_support_mmap(
    spark, tmp_path, monkeypatch
):
    def fake_storage_of(path):
        if path.startswith("store://"):
            return fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem()), path[8:]
        return fs.LocalFileSystem(), path

    monkeypatch.setattr(hash_arrays, "storage_of", fake_storage_of)
    table = HashTable("store://table", 1)
    keys = np.array([5, 7], np.uint64)
    table.write_shard(0, keys[:1], np.array([[3]]))
    assert table.find(keys, 1).tolist() == [[3], [0]]
