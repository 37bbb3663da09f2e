"""Test SimHash grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from daybook.llm.components import EDGE_SCHEMA, connected_components
from daybook.llm.simhash import (
    drop_near_duplicates,
    fingerprints,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from daybook.sources.scratch import ScratchDir
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
    tokenize_words,
)


def plain_fingerprint(text, n=3):
    words = tokenize_words(text, lower=True)
    shingles = [
        " ".join(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bits = [
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    ]
    return sum(-(2**63) if bit == 63 else 2**bit for bit in bits)


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


@pytest.mark.parametrize("n", [1, 3, 5])
def test_fingerprints_match_python_reference(n):
    for texts in (
        [*EDGE_CASE_TEXTS[1:], "a b c d", "same " * 999, generate_text(1, 3000)],
        ["", " "],
    ):
        actual = fingerprints(pa.array(texts), n).to_pylist()
        assert actual == [plain_fingerprint(text, n) for text in texts]


@pytest.mark.parametrize(
    "max_distance, tile_rows", [(3, 2048), (3, 8), (1, 2048), (4, 2048)]
)
def test_fingerprint_edges_yield_same_components_as_brute_force(
    spark, max_distance, tile_rows
):
    rng = random.Random(max_distance)
    hashes = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(600):
        base = hashes[0] if rng.random() < 0.3 else rng.choice(hashes)
        hashes.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    hashes = sorted({value - 2**63 for value in hashes})
    members_df = spark.createDataFrame([(value,) for value in hashes], "member long")
    edges = build_fingerprint_edges(
        members_df, max_distance, ScratchDir(spark), tile_rows
    ).collect()
    similar_pairs = [
        pair
        for pair in combinations(hashes, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert reference_connected_components(
        hashes, edges
    ) == reference_connected_components(hashes, similar_pairs)


def test_connected_components_handles_chains_and_stars_across_tasks(spark):
    nodes = random.Random(0).sample(range(-300, 300), 600)
    edges = [
        *zip(nodes[:150], nodes[1:151]),
        *((nodes[200], node) for node in nodes[201:400]),
    ]
    edges += zip(nodes[400::2], nodes[401::2])
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges * 2], EDGE_SCHEMA
    )
    actual = connected_components(edges_df, ScratchDir(spark), task_edges=120).collect()
    expected = reference_connected_components(nodes, edges).items()
    assert sorted(map(tuple, actual)) == sorted(
        (n, root) for n, root in expected if n != root
    )


def test_near_duplicate_groups_match_brute_force(spark):
    texts = [
        f"{generate_text(i % 5, 400)} {generate_text(i, i % 9)}" for i in range(60)
    ] + EDGE_CASE_TEXTS
    hashes = list(map(plain_fingerprint, texts))
    ids = range(len(texts))
    similar_pairs = [
        (a, b)
        for a, b in combinations(ids, 2)
        if hamming_distance(hashes[a], hashes[b]) <= 3
    ]
    actual = find_near_duplicate_groups(
        with_clashing_columns(documents(spark, texts))
    ).collect()
    group_ids = reference_connected_components(ids, similar_pairs)
    assert sorted(map(tuple, actual)) == [(i, hashes[i], group_ids[i]) for i in ids]
    assert len(set(group_ids.values())) < len(set(hashes))


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    long_text = generate_text(1, 50_000)
    other_text = generate_text(2, 50)
    rows = [
        (None, long_text),
        (5, long_text),
        (5, long_text),
        (9, f"{long_text} more"),
        (5, other_text),
    ]
    rows += [(None, None), (None, "")]
    docs = with_clashing_columns(
        documents(spark, [r[1] for r in rows], [r[0] for r in rows])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = [(row.doc_id, row.text or "") for row in deduplicated_df.collect()]
    assert len(actual) == 3 and set(actual) == {
        (5, long_text),
        (5, other_text),
        (None, ""),
    }


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
