"""Read incoming files as a stream and run streaming queries over all available data."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from daybook.session import direct_write_defaults, stream_defaults
from daybook.sources import files
from daybook.sources.scratch import ScratchDir


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Stream the Parquet files under a directory in micro-batches, using an explicit schema."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return reader.parquet(path, recursiveFileLookup=True)


def run_available_now(spark: SparkSession, *writers: DataStreamWriter) -> None:
    """Run streaming queries concurrently over all available data, then stop them.

    Each query resumes from its checkpoint the next time it starts.
    """
    queries = []
    try:
        with stream_defaults(spark):
            for writer in writers:
                queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replay(
    df: DataFrame, batch_key: Column, batches_per_delivery: Sequence[int] = (2, 1)
) -> Iterator[DataFrame]:
    """Replay a stored table into a landing directory incrementally to test a streaming job.

    Yields a stream over the directory after each delivery. Process it fully before advancing, so
    that the job stops and resumes between deliveries. Rows with the same `batch_key` value are
    delivered together, and keys arrive in no particular order.
    """
    spark = df.sparkSession
    n_batches = sum(batches_per_delivery)
    batched_df = df.withColumn("_piece", F.pmod(F.hash(batch_key), F.lit(n_batches)))
    with ScratchDir(spark) as scratch:
        landing_path = f"{scratch.root}/landing"
        pending_ids = iter(range(n_batches))
        with direct_write_defaults(spark):
            batched_df.write.partitionBy("_piece").parquet(f"{scratch.root}/depot")
        files.ensure_folder(spark, landing_path)
        for delivery_size in batches_per_delivery:
            n_files = sum(
                _land_micro_batch(spark, scratch, batch_id)
                for batch_id in islice(pending_ids, delivery_size)
            )
            yield read_file_stream(
                spark, landing_path, df.schema, math.ceil(n_files / delivery_size) or 1
            )


def _land_micro_batch(spark: SparkSession, scratch: ScratchDir, batch_id: int) -> int:
    """Move one micro-batch to the landing directory and return its file count."""
    n_files = files.count(spark, f"{scratch.root}/depot/_piece={batch_id}")
    if n_files:
        scratch.move(f"depot/_piece={batch_id}", f"landing/{batch_id}")
    return n_files
