"""Tests for approximate nearest neighbour search against brute force."""

from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from daybook.llm.neighbours import HashFamily, NeighbourIndex, build_index
from tests.llm.support import with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>"


def search(spark, rows, **options):
    vectors = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    neighbours = build_index(vectors).search(
        vectors.filter("vec_id % 10 = 0"), **options
    )
    return neighbours.orderBy("query_id", "rank").collect()


def test_probes_are_lowest_cost_perturbations_in_order():
    family = replace(HashFamily.draw(1, 5, 8, 40, seed=3), width=1.5)
    vector = np.random.default_rng(0).standard_normal((1, 8))
    projection = (
        family.directions[0] @ vector[0] / np.linalg.norm(vector) / 1.5
        + family.shifts[0]
    )
    perturbations = np.array(list(product((-1, 0, 1), repeat=5)))
    costs = (
        np.abs(perturbations)
        * np.where(perturbations < 0, projection % 1, 1 - projection % 1) ** 2
    ).sum(1)
    keys = (np.floor(projection).astype(np.int64) + perturbations) @ family.multipliers[
        0
    ]
    assert family.probes(vector)[0, 0].tolist() == keys[np.argsort(costs)][:40].tolist()


def test_recall_and_scores_against_brute_force_with_and_without_tiling(spark):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((900, 24)) * rng.uniform(0.1, 50, (900, 1))
    matrix[:300] = matrix[0] + 1e-2 * rng.standard_normal((300, 24))
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 9 * np.eye(900)
    expected = {(q, n) for q in range(0, 900, 10) for n in np.argsort(-cosines[q])[:5]}

    rows = list(enumerate(matrix.tolist()))
    neighbours = search(spark, rows)
    assert [row.rank for row in neighbours] == [1, 2, 3, 4, 5] * 90
    assert len(
        expected & {(row.query_id, row.vec_id) for row in neighbours}
    ) >= 0.9 * len(expected)
    for row in neighbours:
        assert row.score == pytest.approx(cosines[row.query_id, row.vec_id], abs=1e-12)
    assert search(spark, rows, tile_rows=64) == neighbours


def test_search_probes_small_fraction_of_index_for_clustered_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((200, 32)).repeat(10, axis=0)
    matrix = centres + 0.3 * rng.standard_normal(centres.shape)
    index = build_index(spark.createDataFrame(list(enumerate(matrix.tolist())), SCHEMA))
    buckets = index.family.buckets(matrix)
    probes = index.family.probes(matrix[::50])
    assert index.sample_recall >= 0.98 and index.rows.count() == len(matrix)
    assert (
        np.mean([np.isin(buckets, query_probes).any(1) for query_probes in probes])
        < 0.05
    )


def test_breaks_ties_by_lowest_id_and_ignores_invalid_rows(spark):
    duplicates = [(i, [1.0, 2.0]) for i in (0, 1, 1, 2, 3, 4, 5, 6, 7, 20)]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *duplicates,
        (None, [1.0, 2.0]),
        *((-10 * i, v) for i, v in enumerate(invalid_vectors, 1)),
    ]
    pairs = [(row.query_id, row.vec_id) for row in search(spark, rows)]
    assert pairs == [(0, i) for i in range(1, 6)] + [(20, i) for i in range(5)]


def test_returns_all_candidates_when_fewer_than_k(spark):
    rows = [(0, [1e300, 0.0]), (1, [-1e-300, 0.0]), (2, [0.0, 5.0])]
    assert [(row.vec_id, row.score) for row in search(spark, rows)] == [
        (2, 0.0),
        (1, -1.0),
    ]


def test_outlier_query_returns_k_neighbours(spark):
    cluster = np.array([5.0, 0, 0, 0]) + 1e-3 * np.random.default_rng(
        2
    ).standard_normal((99, 4))
    vectors = spark.createDataFrame(list(enumerate(cluster.tolist())), SCHEMA)
    outlier = spark.createDataFrame([(500, [-5.0, 1.0, 0.0, 0.0])], SCHEMA)
    assert build_index(vectors).search(outlier).count() == 5


def test_empty_input_returns_no_neighbours(spark):
    assert search(spark, []) == []


def test_loaded_index_returns_same_results_as_original(spark, tmp_path):
    matrix = np.random.default_rng(4).standard_normal((600, 8))
    vectors = spark.createDataFrame(list(enumerate(matrix.tolist())), SCHEMA)
    index = build_index(vectors, k=3)
    index.save(f"{tmp_path}/index")
    expected_df = index.search(vectors.filter("vec_id < 50")).filter("query_id < 2")
    actual_df = NeighbourIndex.load(spark, f"{tmp_path}/index").search(
        vectors.filter("vec_id < 2")
    )
    assert (
        sorted(actual_df.collect()) == sorted(expected_df.collect())
        and actual_df.count() == 6
    )
