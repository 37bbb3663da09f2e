"""Helpers for running vectorised Python UDFs on executors in size-limited chunks."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from daybook.sources import files
from daybook.sources.scratch import ScratchDir

# Word-level arrays use about 30x the memory of their text, so Spark's batches are split into chunks.
CHUNK_BYTES = 3 << 20

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_contexts_with_library: weakref.WeakSet = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on all current and future executors of the session."""
    context = spark.sparkContext
    if context in _contexts_with_library or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(_PACKAGE_DIR.parent)), source.read_bytes()
            )
    path = f"{ScratchDir(spark).root}/{_PACKAGE_DIR.name}-sources.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(files.qualify_path(spark, path))
    _contexts_with_library.add(context)


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `chunk_bytes`, without splitting any individual text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    for start, end in iter_ranges_by_size(sizes, chunk_bytes):
        yield texts.slice(start, end - start)


def iter_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return index ranges whose total size, excluding each range's last item, is below `limit`."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    return pairwise([0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(sizes)])


def map_texts(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text_col: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to chunks of a non-null text column as an Arrow UDF."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = [func(chunk) for chunk in iter_chunks(texts, chunk_bytes)]
        # Workers are reused across tasks and would otherwise retain peak memory in later stages.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    ship_library(spark)
    return F.arrow_udf(apply_in_chunks, return_type)(text_col)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
