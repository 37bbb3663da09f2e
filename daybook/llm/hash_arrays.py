"""Read-only, memory-mapped lookup tables from 64-bit hashes to rows of integers.

A table is a directory of shards, each written as sorted arrays by one task. Workers memory-map
the shards, so all workers on a host share one copy in the page cache and use no heap for it.

A typical entry takes under six bytes. The high bits of a hash select a bucket and are not stored;
the low bits are a fingerprint that identifies the entry within its sorted bucket. With 32-bit
fingerprints, the false positive rate is about one in 500 million lookups. The 255 most frequent
rows are dictionary-encoded in one byte, and all other rows are stored separately.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BUCKET_ENTRIES = 8
_RARE_ROW_CODE = 255


@dataclass(frozen=True)
class HashTable:
    """Handle to a sharded hash table: its location, shard count and fingerprint size in bits."""

    folder: str
    n_shards: int
    check_bits: int = 32

    def write_shard(self, shard: int, keys: np.ndarray, values: np.ndarray) -> None:
        """Write a shard of unique keys and their rows. Idempotent, so task retries are safe."""
        arrays = _Shard.build(keys, values, np.dtype(f"uint{self.check_bits}"))
        columns = [
            pa.LargeListArray.from_arrays([0, a.size], a.ravel()) for a in arrays
        ]
        batch = pa.record_batch(columns, _Shard._fields)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write(batch)
        publish(f"{self.folder}/{shard}.arrow", sink.getvalue())

    def write(self, df: DataFrame) -> None:
        """Write a DataFrame with a unique long `key` column and integer value columns."""
        value_cols = [name for name in df.columns if name != "key"]

        def write_group(shard: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
            group = group.drop_null()
            values = np.column_stack([group[name].to_numpy() for name in value_cols])
            self.write_shard(
                shard[0].as_py(), group["key"].to_numpy().view(np.uint64), values
            )
            return pa.table({"shard": [shard[0].as_py()]})

        sharded_df = pad_shards(
            df.withColumn("shard", F.pmod("key", self.n_shards)), self.n_shards
        )
        run(sharded_df.groupBy("shard").applyInArrow(write_group, "shard long"))

    def find(
        self, keys: np.ndarray, width: int, shards: np.ndarray | None = None
    ) -> np.ndarray:
        """Look up each key's row (zeros if missing). Pass `shards` for custom partitioning."""
        shards = self.shard_of(keys) if shards is None else shards
        order = np.argsort(
            shards.astype(np.min_scalar_type(self.n_shards)), kind="stable"
        )
        key_counts = np.bincount(shards)
        keys = keys[order]
        rows = np.empty((len(keys), width), np.int64)
        start = 0
        for shard in np.flatnonzero(key_counts).tolist():
            end = start + key_counts[shard]
            rows[start:end] = _mmap_shard(f"{self.folder}/{shard}.arrow", width).find(
                keys[start:end]
            )
            start = end
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return rows.take(inverse_order, axis=0)

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard that `write` assigns to each key."""
        return keys.view(np.int64) % self.n_shards


def extend_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the updated hashes after appending one integer to each hashed sequence."""
    mixed = (hashes + values.astype(np.uint64) + 1) * 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 31
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 29
    return mixed


def hash_columns(rows: np.ndarray) -> np.ndarray:
    """Hash the integer sequence in each column. An empty sequence hashes to 0."""
    hashes = np.zeros(rows.shape[1], np.uint64)
    for values in rows:
        hashes = extend_hash(hashes, values)
    return hashes


def pad_shards(df: DataFrame, n_shards: int) -> DataFrame:
    """Append a null placeholder row per `shard` so that empty shards are also written."""
    shards_df = df.sparkSession.range(n_shards, numPartitions=1).toDF("shard")
    return df.unionByName(shards_df, allowMissingColumns=True)


def run(df: DataFrame) -> None:
    """Evaluate a DataFrame with the noop sink to trigger its tasks' file writes."""
    df.write.format("noop").mode("overwrite").save()


def publish(path: str, content: bytes | pa.Buffer) -> None:
    """Atomically write a file to shared storage from the driver or a worker."""
    filesystem, target_path = storage_of(path)
    parent_dir = target_path.rpartition("/")[0]
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as stream:
        stream.write(content)
    filesystem.move(temp_path, target_path)


def storage_of(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow filesystem and a path within it."""
    if urlsplit(path).scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(path.removeprefix("file:"))
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


class _Shard(NamedTuple):
    bucket_starts: np.ndarray
    checks: np.ndarray
    codes: np.ndarray
    common_rows: np.ndarray
    rare_places: np.ndarray
    rare_rows: np.ndarray

    @classmethod
    def build(
        cls, keys: np.ndarray, values: np.ndarray, check_dtype: np.dtype
    ) -> _Shard:
        n_buckets = len(keys) // _BUCKET_ENTRIES + 1
        buckets = _compute_bucket_indices(keys, n_buckets)
        fingerprints = keys.astype(check_dtype)
        order = np.argsort(
            keys if check_dtype == np.uint64 else buckets << 32 | fingerprints
        )
        values = values.take(order, axis=0).astype(np.int64)
        bucket_sizes = np.bincount(buckets, minlength=n_buckets)

        row_hashes = hash_columns(values.T)
        unique_hashes, counts = np.unique(row_hashes, return_counts=True)
        common_hashes = np.sort(
            unique_hashes[np.argsort(-counts, kind="stable")[:_RARE_ROW_CODE]]
        )
        codes = np.searchsorted(common_hashes, row_hashes).clip(
            max=len(common_hashes) - 1
        )
        codes[common_hashes[codes] != row_hashes] = _RARE_ROW_CODE
        common_rows = np.zeros((_RARE_ROW_CODE + 1, values.shape[1]), np.int64)
        common_rows[codes] = values
        common_rows[_RARE_ROW_CODE] = 0
        rare_idx = np.flatnonzero(codes == _RARE_ROW_CODE)
        starts = np.concatenate([[0], np.cumsum(bucket_sizes)]).astype(np.int32)
        return cls(
            starts,
            fingerprints[order],
            codes.astype(np.uint8),
            common_rows,
            rare_idx,
            values[rare_idx],
        )

    def find(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.checks):
            return self.common_rows[_RARE_ROW_CODE]
        buckets = _compute_bucket_indices(keys, len(self.bucket_starts) - 1)
        fingerprints = keys.astype(self.checks.dtype)
        first = self.bucket_starts.take(buckets).astype(np.intp)
        last = self.bucket_starts.take(buckets + 1).astype(np.intp) - 1
        pos = first
        for power in reversed(range(int((last - first).max()).bit_length())):
            probe = np.minimum(pos + (1 << power), last)
            pos = pos + (probe - pos) * (self.checks.take(probe) <= fingerprints)

        found = (first <= last) & (self.checks.take(pos, mode="clip") == fingerprints)
        codes = self.codes.take(pos, mode="clip")
        rows = self.common_rows.take(np.where(found, codes, _RARE_ROW_CODE), axis=0)
        rare_idx = np.flatnonzero(found & (codes == _RARE_ROW_CODE))
        rows[rare_idx] = self.rare_rows[
            np.searchsorted(self.rare_places, pos[rare_idx])
        ]
        return rows


def _compute_bucket_indices(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((keys >> 32) * n_buckets >> 32).view(np.int64)


# Keep the cache well below the OS limit on memory mappings per process.
@lru_cache(maxsize=30_000)
def _mmap_shard(path: str, width: int) -> _Shard:
    with pa.memory_map(_resolve_local_path(path)) as file:
        columns = pa.ipc.open_file(file).get_batch(0).columns
    shard = _Shard(*(column.values.to_numpy() for column in columns))
    return shard._replace(
        common_rows=shard.common_rows.reshape(-1, width),
        rare_rows=shard.rare_rows.reshape(-1, width),
    )


def _resolve_local_path(path: str) -> str:
    """Return a local path to memory-map, caching remote files on the executor."""
    filesystem, source_path = storage_of(path)
    if isinstance(filesystem, fs.LocalFileSystem):
        return source_path
    cache_path = f"{SparkFiles.getRootDirectory()}/{hashlib.sha256(path.encode()).hexdigest()}.arrow"
    if not os.path.exists(cache_path):
        with filesystem.open_input_stream(source_path) as stream:
            publish(cache_path, stream.read())
    return cache_path
