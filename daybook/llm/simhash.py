"""Near-duplicate detection using SimHash (Charikar, 2002) and anchor points (Afrati et al., 2014).

Anchors are the codewords of a covering code, so every fingerprint has a home anchor within the
covering radius. Each fingerprint is also replicated to every anchor within that radius plus the
distance threshold. Two similar fingerprints are therefore co-located at the home anchor of
either one, and are compared only there.

A code over all 64 bits would need hundreds of replicas per fingerprint. However, fingerprints
within Hamming distance `d` are within `d // 2` in at least one half, so each half is covered
separately by a Hamming code of radius 1 with 2**27 codewords. A threshold of three bits needs
33 replicas on average, with no false negatives.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.cells import assign_cells
from daybook.llm.components import EDGE_SCHEMA, connected_components, compute_star_edges
from daybook.llm.rows import deduplicate_selected_keys, build_row_key
from daybook.llm.words import (
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    split_words,
    text_or_empty,
)
from daybook.llm.workers import iter_ranges_by_size, map_texts, ship_library
from daybook.sources.scratch import ScratchDir

SHINGLE_SEED = 42

_HALF_BITS = 32
_COVERING_RADIUS = 1
_CELL_ROWS = 200_000
_PAIRS_PER_BATCH = 1_000_000


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` (64-bit SimHash as a long) and `component_id`.

    Fingerprints within Hamming distance `max_distance` are connected. `component_id` is the
    smallest id in the connected component, and is null only if all its ids are null. Null texts
    and texts without words have fingerprint 0 and are clustered like any other. Duplicate rows
    are preserved, other columns are ignored, and empty input produces empty output.
    """
    fingerprint_df, clusters = _cluster_fingerprints(
        docs, shingle_words, max_distance, id_column, text_column
    )
    return fingerprint_df.join(clusters, "member").select(
        F.col("key.id").alias(id_column),
        F.col("member").alias("fingerprint"),
        F.col("keeper.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, preserving all columns.

    The retained row has the group's smallest id, even when ids are duplicated or some are null.
    """
    _, clusters = _cluster_fingerprints(
        docs, shingle_words, max_distance, id_column, text_column
    )
    canonical_keys = clusters.filter("member = root").select(
        F.col("keeper").alias("key")
    )
    return deduplicate_selected_keys(
        docs, build_row_key(id_column, text_column), canonical_keys
    )


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute each text's SimHash: the bitwise majority of the XXH64 hashes of its shingles.

    ASCII letters are lowercased first. A text shorter than one shingle is treated as one shingle.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    all_words = pa.LargeListArray.from_arrays(
        [0, len(words)], words.cast(pa.large_binary())
    )
    joined = pc.binary_join(all_words, pa.scalar(b" ", pa.large_binary()))[0].as_py()
    word_starts = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)

    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    starts = concat_ranges(offsets[:-1], n_shingles)
    ends = starts + np.repeat(np.minimum(n_words, shingle_words), n_shingles)
    spans = map(slice, word_starts[starts].data, (word_starts[ends] - 1).data)
    digests = map(
        xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(SHINGLE_SEED)
    )
    bit_counts = _count_set_bits(
        np.fromiter(digests, np.uint64, len(starts)), lengths_to_offsets(n_shingles)
    )
    bits = np.ascontiguousarray((2 * bit_counts > n_shingles).T)
    return pa.array(np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel())


def build_fingerprint_edges(
    members: DataFrame, max_distance: int, scratch: ScratchDir, tile_rows: int = 2048
) -> DataFrame:
    """Build edges between the distinct fingerprints in the `member` column.

    The edges give the same connected components as linking every pair within `max_distance`.
    """
    ship_library(members.sparkSession)
    flip_masks = _flips_by_syndrome(_COVERING_RADIUS + max_distance // 2)
    low = F.col("member").bitwiseAND(2**_HALF_BITS - 1)
    high = F.shiftrightunsigned("member", _HALF_BITS) + 2**_HALF_BITS
    halves = members.select("member", F.explode(F.array(low, high)).alias("half"))
    anchor_masks = F.from_json(F.lit(str(flip_masks)), "array<array<long>>")[
        _compute_syndrome(F.col("half"))
    ]
    anchor = F.col("half").bitwiseXOR(F.col("flip")).alias("key")

    n_replicas = 2 * members.count() * sum(map(len, flip_masks)) // len(flip_masks)
    primary_df, replica_df = assign_cells(
        halves.withColumn("flip", anchor_masks[0]).select("member", anchor),
        halves.withColumn("flip", F.explode(anchor_masks)).select("member", anchor),
        n_replicas // _CELL_ROWS + 1,
        tile_rows,
        scratch,
    )

    def find_edges(primaries: pa.Table, replicas: pa.Table) -> pa.Table:
        node, parent = _find_edges_in_cell(
            primaries, replicas.sort_by("key"), max_distance
        )
        return pa.table({"node": node, "parent": parent})

    return (
        primary_df.groupBy("cell")
        .cogroup(replica_df.groupBy("cell"))
        .applyInArrow(find_edges, EDGE_SCHEMA)
    )


def _cluster_fingerprints(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Fingerprint the documents and cluster the fingerprints into connected components.

    Returns two DataFrames: each row's `key` and fingerprint (`member`), and each fingerprint's
    component `root` and canonical row key (`keeper`).
    """
    spark = docs.sparkSession
    results_dir = ScratchDir(spark)
    fingerprint_fn = partial(fingerprints, shingle_words=shingle_words)
    fingerprint = map_texts(spark, fingerprint_fn, "long", text_or_empty(text_column))
    fingerprint_df = results_dir.store(
        docs.select(
            build_row_key(id_column, text_column).alias("key"),
            fingerprint.alias("member"),
        )
    )
    with ScratchDir(spark) as scratch:
        # Deduplicate by fingerprint so that all copies of a text become a single graph node.
        min_key = F.min(F.struct(F.isnull("key.id").alias("lacks_id"), "key")).alias(
            "first"
        )
        distinct_df = scratch.store(fingerprint_df.groupBy("member").agg(min_key))
        edges = build_fingerprint_edges(distinct_df, max_distance, scratch)
        roots = connected_components(edges, scratch).withColumnRenamed("node", "member")
        components = distinct_df.join(roots, "member", "left")
        components = scratch.store(
            components.withColumn("root", F.coalesce("parent", "member"))
        )
        canonical_keys = scratch.store(
            components.groupBy("root").agg(F.min("first")["key"].alias("keeper"))
        )
        return fingerprint_df, results_dir.store(
            components.select("member", "root").join(canonical_keys, "root")
        )


def _count_set_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count, for each of the 64 bit positions and each segment, the hashes with that bit set."""
    # Each addition updates eight one-byte counters. Runs are capped at 255 hashes to avoid overflow.
    run_offsets = np.union1d(offsets, np.arange(0, len(hashes), 255))
    lanes = [
        segment_sums(hashes >> bit & 0x0101010101010101, run_offsets)
        for bit in range(8)
    ]
    counts_by_run = (
        np.stack(lanes).astype("<u8").view(np.uint8).reshape(8, len(run_offsets) - 1, 8)
    )
    counts_by_bit = counts_by_run.transpose(2, 0, 1).reshape(64, -1).astype(np.int64)
    return segment_sums(counts_by_bit, np.searchsorted(run_offsets, offsets))


def _compute_syndrome(half: Column) -> Column:
    """Compute the syndrome: the XOR of the positions of all set bits. Anchors have syndrome 0."""
    masks = [
        sum(1 << pos for pos in range(_HALF_BITS) if pos >> bit & 1) for bit in range(5)
    ]
    return sum(
        F.bit_count(half.bitwiseAND(mask)) % 2 * 2**bit
        for bit, mask in enumerate(masks)
    )


def _flips_by_syndrome(radius: int) -> list[list[int]]:
    """Return, per syndrome, the XOR masks of up to `radius` bits that reach an anchor, nearest first."""
    flip_masks: list[list[int]] = [[] for _ in range(_HALF_BITS)]
    for n_bits in range(radius + 1):
        for positions in combinations(range(_HALF_BITS), n_bits):
            flip_masks[reduce(xor, positions, 0)].append(
                sum(1 << pos for pos in positions)
            )
    return flip_masks


def _find_edges_in_cell(
    primaries: pa.Table, replicas: pa.Table, max_distance: int
) -> np.ndarray:
    primary_anchors = primaries["key"].to_numpy()
    replica_anchors = replicas["key"].to_numpy()
    primary_hashes = primaries["member"].to_numpy()
    replica_hashes = replicas["member"].to_numpy()
    match_starts = np.searchsorted(replica_anchors, primary_anchors)
    counts = np.searchsorted(replica_anchors, primary_anchors, "right") - match_starts
    edges = np.empty((2, 0), np.int64)
    for start, end in iter_ranges_by_size(counts, _PAIRS_PER_BATCH):
        a = np.repeat(primary_hashes[start:end], counts[start:end])
        b = replica_hashes[concat_ranges(match_starts[start:end], counts[start:end])]
        is_edge = (a < b) & (np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance)
        edges = compute_star_edges(*np.hstack([edges, [a[is_edge], b[is_edge]]]))
    return edges
