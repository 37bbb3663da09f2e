"""Approximate nearest neighbour search by cosine similarity, using multi-probe p-stable LSH.

For unit vectors, maximising cosine similarity is equivalent to minimising Euclidean distance. Each
hash table quantises a few Gaussian (2-stable) projections into bins (Datar et al., 2004). A query
probes its own bucket and the perturbed buckets most likely to contain a neighbour (Lv et al.,
2007). Candidates from all tables are merged and ranked by exact cosine similarity.

Indexed rows and probes are matched by shuffling on the bucket; neither side is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass, fields, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.llm.cells import assign_cells
from daybook.llm.storage import load_arrays, save_arrays
from daybook.llm.workers import ship_library
from daybook.sources.scratch import ScratchDir

_BUCKET_KEYS_TYPE = "array<array<long>>"
_CELL_ROWS = 60_000
_BLOCK_ROWS = 512
# Well above matrix multiplication rounding error, so no ties are dropped before exact ranking.
_TOLERANCE = 1e-12
# Search range for tuning the bucket width. At the upper bound, the probes cover nearly every row.
_BUCKET_WIDTH_RANGE = (0.25, 256.0)


@dataclass(frozen=True)
class HashFamily:
    """LSH functions for all hash tables. The leading array axes are (table, projection)."""

    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    n_probes: int
    width: float = _BUCKET_WIDTH_RANGE[1]

    @classmethod
    def draw(
        cls,
        n_tables: int,
        n_projections: int,
        dimensions: int,
        n_probes: int,
        seed: int,
    ) -> HashFamily:
        """Sample hash functions. A bucket key is a random linear combination of bin indices."""
        rng = np.random.default_rng(seed)
        shape = (n_tables, n_projections)
        directions = rng.standard_normal((*shape, dimensions))
        # The integer part of a shift only serves to avoid key collisions between tables.
        shifts = rng.uniform(0, 1000, shape)
        return cls(directions, shifts, rng.integers(1, 2**63, shape), n_probes)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        return self._locate(vectors)[0]

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each vector and table, most likely first.

        The probability that a perturbed bucket contains a neighbour decreases with the sum of
        squared distances to the boundaries crossed. This cost is additive, so keeping the best
        `n_probes` after each projection yields exactly the best perturbations overall.
        """
        base_keys, fraction = self._locate(vectors)
        keys = base_keys[..., None]
        costs = np.zeros((*base_keys.shape, 1), np.float32)
        for i in range(fraction.shape[-1]):
            offset = fraction[..., i, None].astype(np.float32)
            step = self.multipliers[:, i, None]
            keys = np.concatenate([keys, keys - step, keys + step], -1)
            costs = np.concatenate(
                [costs, costs + offset**2, costs + (1 - offset) ** 2], -1
            )
            best = np.argsort(costs, -1)[..., : self.n_probes]
            keys = np.take_along_axis(keys, best, -1)
            costs = np.take_along_axis(costs, best, -1)
        return keys

    def _locate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        projected = (
            np.tensordot(_l2_normalise(vectors), self.directions, (1, 2)) / self.width
            + self.shifts
        )
        bins = np.floor(projected)
        return (bins.astype(np.int64) * self.multipliers).sum(-1), projected - bins


@dataclass(frozen=True)
class NeighbourIndex:
    """An LSH index: materialised rows (`member`, `vector`, `keys`) and the recall from tuning."""

    rows: DataFrame
    n_rows: int
    family: HashFamily
    sample_recall: float
    k: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NeighbourIndex:
        """Load a saved index from a directory."""
        metadata = load_arrays(spark, f"{path}/index.npz")
        family = HashFamily(
            **{field.name: metadata.pop(field.name) for field in fields(HashFamily)}
        )
        return cls(spark.read.parquet(f"{path}/rows"), family=family, **metadata)

    def save(self, path: str) -> None:
        """Write the index to a new directory so that it outlives the Spark application."""
        self.rows.write.parquet(f"{path}/rows")
        metadata = {
            "n_rows": self.n_rows,
            "sample_recall": self.sample_recall,
            "k": self.k,
        }
        save_arrays(
            self.rows.sparkSession,
            f"{path}/index.npz",
            **asdict(self.family),
            **metadata,
        )

    def search(
        self,
        queries: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        tile_rows: int = 4096,
    ) -> DataFrame:
        """Return each query's approximate top `k` as `query_id`, `rank`, `vec_id` and `score`.

        `score` is the double-precision cosine similarity of the original vectors, with ties broken
        by ascending id. Rows with the query's own id are excluded. Queries with fewer than `k`
        candidates fall back to brute-force search. Queries that would be invalid for indexing are
        dropped, and duplicate query ids are deduplicated by keeping the smallest vector.
        """
        ship_library(queries.sparkSession)
        family = self.family
        scratch = ScratchDir(queries.sparkSession)
        valid_queries = _filter_valid_vectors(queries, id_column, vector_column)
        valid_queries = valid_queries.filter(
            F.size("vector") == family.directions.shape[-1]
        )
        unique_queries = valid_queries.groupBy("member").agg(
            F.min("vector").alias("vector")
        )
        hashed_queries = scratch.store(_with_bucket_keys(unique_queries, family.probes))
        n_cells = (
            self.n_rows + hashed_queries.count() * family.n_probes
        ) // _CELL_ROWS + 1
        matches = scratch.store(
            _probe(self.rows, hashed_queries, self.k, n_cells, tile_rows, scratch)
        )

        complete_ids = matches.filter(F.col("rank") == self.k).select(
            F.col("query_id").alias("member")
        )
        incomplete = hashed_queries.join(complete_ids, "member", "anti")
        if incomplete.count() == 0:
            return matches
        single_bucket = F.lit([[0]]).cast(_BUCKET_KEYS_TYPE)
        all_rows, incomplete = (
            df.withColumn("keys", single_bucket) for df in (self.rows, incomplete)
        )
        exact = _probe(all_rows, incomplete, self.k, 1, tile_rows, scratch)
        return matches.join(
            complete_ids.toDF("query_id"), "query_id", "semi"
        ).unionByName(exact)


def build_index(
    vectors: DataFrame,
    k: int = 5,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    n_tables: int = 3,
    n_probes: int = 256,
    target_recall: float = 0.98,
    sample_size: int = 200,
    seed: int = 1,
) -> NeighbourIndex:
    """Build an LSH index for top-`k` searches that probe `n_probes` buckets per table.

    The bucket width is the smallest that achieves `target_recall` on `sample_size` rows, whose
    exact neighbours are computed in one full scan. A search shuffles every vector once per table,
    so adding probes is a cheaper way to improve recall than adding tables.

    Rows are dropped if their id is null, or their vector is null, zero, not of the most common
    dimension, or has a null or non-finite component. Duplicate rows are indexed once. Identical
    vectors tie, so only their `k + 1` smallest ids can ever be returned, and only those are stored.
    Empty input yields an index that returns no matches.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    valid_rows = _filter_valid_vectors(vectors, id_column, vector_column)
    length_counts = valid_rows.groupBy(F.size("vector").alias("length")).count()
    dimensions, n_rows = length_counts.orderBy(F.desc("count"), "length").first() or (
        1,
        0,
    )
    rows = valid_rows.filter(F.size("vector") == dimensions)

    n_projections = max(6, round(math.log2(n_rows + 1)))
    family = HashFamily.draw(n_tables, n_projections, dimensions, n_probes, seed)
    with ScratchDir(spark) as scratch:
        rows = scratch.store(_limit_duplicate_vectors(rows, k + 1, scratch))
        family, recall = _tune_bucket_width(
            family, *_sample_exact_neighbours(rows, k, sample_size, seed), target_recall
        )
        hashed = ScratchDir(spark).store(_with_bucket_keys(rows, family.buckets))
    return NeighbourIndex(hashed, n_rows, family, recall, k)


def _filter_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    rows = vectors.select(
        F.col(id_column).cast("long").alias("member"),
        F.col(vector_column).alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    return rows.filter(
        F.isnotnull("member") & is_finite & F.exists("vector", lambda x: x != 0)
    )


def _limit_duplicate_vectors(
    rows: DataFrame, max_copies: int, scratch: ScratchDir
) -> DataFrame:
    """Keep the `max_copies` smallest ids per vector, shuffling only those with duplicate hashes."""
    hashed = rows.withColumn("hash", F.xxhash64("vector"))
    duplicate_hashes = scratch.store(
        hashed.groupBy("hash").count().filter("count > 1").select("hash")
    )
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("member"))
    duplicates = (
        hashed.join(duplicate_hashes, "hash", "semi").select(rows.columns).distinct()
    )
    capped = (
        duplicates.withColumn("copy", row_number)
        .filter(F.col("copy") <= max_copies)
        .drop("copy")
    )
    return (
        hashed.join(duplicate_hashes, "hash", "anti").select(rows.columns).union(capped)
    )


def _with_bucket_keys(
    rows: DataFrame, hash_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Add a `keys` column with the buckets each row hashes to or probes in each table."""

    def compute_keys(vectors: pa.Array) -> pa.Array:
        keys = np.concatenate(
            [hash_fn(block) for block in _split_into_blocks(_to_matrix(vectors))]
        )
        offsets = np.arange(0, keys.size + 1, keys[0, 0].size)
        by_table = pa.ListArray.from_arrays(offsets, keys.ravel())
        return pa.ListArray.from_arrays(
            np.arange(0, len(by_table) + 1, keys.shape[1]), by_table
        )

    return rows.withColumn(
        "keys", F.arrow_udf(compute_keys, _BUCKET_KEYS_TYPE)("vector")
    )


def _probe(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    n_cells: int,
    tile_rows: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Return each query's top `k` among the rows that share a bucket with it in any table."""

    def explode_keys(df: DataFrame, *columns: str) -> DataFrame:
        by_table = df.select(*columns, F.posexplode("keys").alias("table", "keys"))
        return by_table.select(*columns, "table", F.explode("keys").alias("key"))

    def search_cell(cell_queries: pa.Table, cell_rows: pa.Table) -> pa.Table:
        candidates = _find_nearest_candidates(
            cell_queries, cell_rows, _iter_shared_buckets(cell_queries, cell_rows), k
        )
        return candidates.drop_columns("vector")

    entries = explode_keys(rows, "member", "vector")
    probes = explode_keys(queries, "member")
    entries, probes = assign_cells(entries, probes, n_cells, tile_rows, scratch)
    # Shuffle each query vector once per cell, regardless of how many buckets it probes there.
    cell_probes = probes.groupBy("member", "table", "cell").agg(
        F.collect_list("key").alias("keys")
    )
    cell_probes = cell_probes.join(queries.select("member", "vector"), "member")
    cells = cell_probes.groupBy("table", "cell").cogroup(
        entries.groupBy("table", "cell")
    )
    candidates = cells.applyInArrow(
        search_cell, "query_id long, vec_id long, score double"
    )
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    return _select_top_k(deduplicated, k).select("query_id", "rank", "vec_id", "score")


def _sample_exact_neighbours(
    rows: DataFrame, k: int, sample_size: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sampled query vectors and the vectors of their exact `k` nearest neighbours."""
    sample = rows.orderBy(F.xxhash64("member", F.lit(seed)), "vector").limit(
        sample_size
    )
    sample = sample.groupBy("member").agg(F.min("vector").alias("vector")).toArrow()

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_indices = np.arange(len(sample)), np.arange(len(batch))
            yield from _find_nearest_candidates(
                sample, pa.table(batch), [all_indices], k
            ).to_batches()

    schema = f"query_id long, vec_id long, score double, vector {dict(rows.dtypes)['vector']}"
    matches = _select_top_k(rows.mapInArrow(scan_partition, schema), k).toArrow()
    index_by_id = {
        query_id: i for i, query_id in enumerate(sample["member"].to_pylist())
    }
    queries = _to_matrix(sample["vector"])
    # Pad with the query vector itself when the table is too small to provide k neighbours.
    neighbours = np.repeat(queries[:, None], k, axis=1)
    if len(matches):
        query_indices = [
            index_by_id[query_id] for query_id in matches["query_id"].to_pylist()
        ]
        neighbours[query_indices, matches["rank"].to_numpy() - 1] = _to_matrix(
            matches["vector"]
        )
    return queries, neighbours


def _tune_bucket_width(
    family: HashFamily,
    queries: np.ndarray,
    neighbours: np.ndarray,
    target_recall: float,
) -> tuple[HashFamily, float]:
    def measure_recall(width: float) -> float:
        candidate = replace(family, width=width)
        keys = candidate.buckets(np.concatenate(neighbours)).reshape(
            *neighbours.shape[:2], -1, 1
        )
        return float((keys == candidate.probes(queries)[:, None]).any((2, 3)).mean())

    if not len(queries):
        return family, 1.0
    low, high = _BUCKET_WIDTH_RANGE
    while high > 1.06 * low:
        mid = math.sqrt(low * high)
        low, high = (low, mid) if measure_recall(mid) >= target_recall else (mid, high)
    return replace(family, width=high), measure_recall(high)


def _iter_shared_buckets(
    queries: pa.Table, rows: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (query indices, row indices) for each bucket present on both sides."""

    def group_by_key(keys: np.ndarray, indices: np.ndarray) -> dict[int, np.ndarray]:
        order = np.argsort(keys)
        unique_keys, starts = np.unique(keys[order], return_index=True)
        return dict(zip(unique_keys.tolist(), np.split(indices[order], starts[1:])))

    probes = queries["keys"].combine_chunks()
    query_groups = group_by_key(
        probes.flatten().to_numpy(), probes.value_parent_indices().to_numpy()
    )
    row_groups = group_by_key(rows["key"].to_numpy(), np.arange(len(rows)))
    return (
        (query_groups[key], row_groups[key])
        for key in query_groups.keys() & row_groups.keys()
    )


def _find_nearest_candidates(
    queries: pa.Table,
    rows: pa.Table,
    buckets: Iterable[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> pa.Table:
    """Return each query's `k` nearest rows within its buckets, including their vectors."""
    query_ids = queries["member"].to_numpy()
    row_ids = rows["member"].to_numpy()
    query_vectors = _l2_normalise(_to_matrix(queries["vector"]))
    row_vectors = _l2_normalise(_to_matrix(rows["vector"]))
    top_scores = np.full((len(queries), k), -2.0)
    candidates = [np.empty((2, 0), np.int64)]
    for bucket_queries, bucket_rows in buckets:
        for block in _split_into_blocks(bucket_queries):
            scores = query_vectors[block] @ row_vectors[bucket_rows].T
            scores[query_ids[block, None] == row_ids[bucket_rows]] = -3.0
            top_scores[block] = np.partition(
                np.hstack([top_scores[block], scores]), -k
            )[:, -k:]
            i, j = np.nonzero(scores >= top_scores[block, :1] - _TOLERANCE)
            candidates.append(np.stack([block[i], bucket_rows[j]]))

    # Matrix multiplication rounding depends on position, so rescore with an elementwise sum to
    # give each pair the same score in every task.
    pairs = np.hstack(candidates).T
    exact = [
        (query_vectors[p[:, 0]] * row_vectors[p[:, 1]]).sum(1)
        for p in _split_into_blocks(pairs)
    ]
    (query_idx, row_idx), score = pairs.T, np.concatenate([np.empty(0), *exact]).clip(
        -1, 1
    )
    order = np.lexsort((row_ids[row_idx], -score, query_idx))
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    columns = {
        "query_id": query_ids[query_idx[top_k]],
        "vec_id": row_ids[row_idx[top_k]],
        "score": score[top_k],
    }
    return pa.table({**columns, "vector": rows["vector"].take(row_idx[top_k])})


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return candidates.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )


def _split_into_blocks(array: np.ndarray) -> list[np.ndarray]:
    return [
        array[start : start + _BLOCK_ROWS]
        for start in range(0, len(array), _BLOCK_ROWS)
    ]


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = np.asarray(pc.list_flatten(vectors), np.float64)
    return values.reshape(len(vectors), -1 if len(vectors) else 1)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    # Scale by the largest component first to avoid overflow or underflow when squaring.
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(1, keepdims=True))
