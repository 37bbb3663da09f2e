"""Tests for balanced sampling of sources."""

from collections import Counter

import numpy as np
import pytest

from daybook.llm.jobs import build_cyclic_weights
from daybook.llm.mixing import (
    LANDING_UNITS,
    apply_mix,
    sample_mix,
    run_flight_phase,
    landing,
    compute_source_targets,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    with_clashing_columns,
    tokenize_words,
)


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    balancing_vars = np.column_stack(
        [np.ones(60), [0] * 5 + [7] * 15 + list(rng.integers(1, 900, 40))]
    )
    probs = rng.uniform(0, 1, 60)
    updated_probs = np.array(
        [run_flight_phase(probs, balancing_vars, rng) for _ in range(1500)]
    )
    assert np.allclose(updated_probs @ balancing_vars, probs @ balancing_vars)
    assert (updated_probs % 1 > 0).sum(1).max() <= LANDING_UNITS
    assert np.abs(updated_probs.mean(0) - probs).max() < 0.05


def test_flight_phase_resolves_large_documents_leaving_small_error():
    rng = np.random.default_rng(0)
    balancing_vars = np.column_stack(
        [np.ones(500), [20_000, 7_000, *rng.integers(1, 900, 498)]]
    )
    probs = np.full(500, 0.4)
    for _ in range(20):
        row_error, word_error = (
            landing(run_flight_phase(probs, balancing_vars, rng), balancing_vars)
            - probs
        ) @ balancing_vars
        assert abs(row_error) <= 4 and abs(word_error) <= 30


def test_landing_phase_selects_closest_rounding():
    balancing_vars = np.array([[1, 10], [1, 30], [1, 20], [1, 99]])
    assert landing(np.array([0.3, 0.3, 0.4, 1.0]), balancing_vars).tolist() == [
        0,
        0,
        1,
        1,
    ]


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    rows = [
        ("a", 10, 3),
        ("b", 130, 3),
        ("c", 860, 2),
        ("empty", 0, 1),
        ("unweighted", 0, None),
    ]
    sources = spark.createDataFrame(rows, "source string, source_size long, weight int")
    targets = dict(
        compute_source_targets(sources, 1.0, 3.0).select("source", "target").collect()
    )
    assert targets == pytest.approx(
        {"a": 30, "b": 390, "c": 580, "empty": 0, "unweighted": 0}
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = spark.createDataFrame(
        [(s,) for s in (None, "b", "B", "é", "", "b")], "source string"
    )
    assert dict(build_cyclic_weights(docs).collect()) == {
        "": 1,
        "B": 2,
        "b": 3,
        "é": 1,
        None: 2,
    }


def test_block_sampling_meets_skewed_source_targets_regardless_of_partitioning(spark):
    sizes = np.random.default_rng(1).integers(0, 80, 1500).tolist()
    rows = [
        (i, "w " * n, "en", ["hot", "hot", "b", None][i % 4])
        for i, n in enumerate(sizes)
    ]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    mix = sorted(sample_mix(docs, build_cyclic_weights(docs), block_units=64).collect())
    assert len(mix) == 1500
    for source in ("hot", "b", None):
        source_rows = [row for row in mix if row.source == source]
        epochs = source_rows[0].target / source_rows[0].source_size
        assert (
            abs(
                sum(row.size * row.copies for row in source_rows)
                - source_rows[0].target
            )
            <= 20
        )
        assert (
            abs(sum(row.copies for row in source_rows) - epochs * len(source_rows))
            <= LANDING_UNITS
        )
        assert {row.copies for row in source_rows} <= {int(epochs), int(epochs) + 1}
    repartitioned_mix = sample_mix(
        docs.repartition(3), build_cyclic_weights(docs), block_units=64
    )
    assert sorted(repartitioned_mix.collect()) == mix


def test_apply_mix_handles_edge_case_rows(spark):
    rows = [(None, text, None, "small") for text in EDGE_CASE_TEXTS] + [
        (7, "a b", "en", "small")
    ] * 2
    rows += [(8, None, None, "wordless"), (9, "w " * 100_000, "en", "big")]
    docs = with_clashing_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    mix = sample_mix(docs, build_cyclic_weights(docs))
    sizes = Counter(row.size for row in mix.collect() for _ in range(row.n_rows))
    assert sizes == Counter(len(tokenize_words(row[1])) for row in rows)

    mixed_df = apply_mix(docs, mix)
    assert mixed_df.columns == docs.columns
    assert Counter(row[:4] for row in mixed_df.collect()) == Counter(
        rows[:-2] * 3 + rows[-1:]
    )


def test_empty_input_returns_empty_mix(spark):
    docs = spark.createDataFrame([], DOCUMENT_SCHEMA)
    assert apply_mix(docs, sample_mix(docs, build_cyclic_weights(docs))).isEmpty()
