"""Token counting with a content-hash cache to avoid tokenizing the same text twice.

The cache is an append-only Parquet dataset of (`tokenizer`, `content`, `n_tokens`): two SHA-256
digests and a count. Concurrent runs may append duplicate entries, which is harmless because their
counts are identical.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.rows import deduplicate_selected_keys, build_row_key
from daybook.llm.tokenizer import Encoder
from daybook.llm.words import text_or_empty
from daybook.llm.workers import map_texts
from daybook.sources import files
from daybook.sources.scratch import ScratchDir

_CACHE_SCHEMA = "content binary, n_tokens long"


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    cache_folder: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `n_bytes`, `n_tokens` and `cached` (true for a cache hit).

    Each distinct uncached text is tokenized once, and its count is appended to the cache before
    this function returns. Texts are re-read and shuffled only if there are cache misses.

    Null texts are treated as empty and have no tokens. Texts are never truncated. Null ids and
    duplicate rows are preserved, other columns are ignored, and empty input produces empty output.
    """
    spark = docs.sparkSession
    scratch = ScratchDir(docs.sparkSession)
    encoder = Encoder.from_file(tokenizer_file)
    partition_path = f"{cache_folder}/tokenizer={encoder.version}"
    files.ensure_folder(spark, partition_path)
    cache = spark.read.schema(_CACHE_SCHEMA).parquet(partition_path)

    texts = docs.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    key = build_row_key("id", "text")
    content_hash = F.unhex(F.sha2(normalise_text(F.col("text"), encoder), 256)).alias(
        "content"
    )
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    digests = scratch.store(texts.select(key.alias("key"), n_bytes, content_hash))

    distinct_digests = digests.groupBy("content").agg(F.min("key").alias("key"))
    # Spark knows the digests' size, so it can broadcast a small batch to filter the cache pre-shuffle.
    hits = cache.join(
        distinct_digests.select("content"), "content", "semi"
    ).dropDuplicates(["content"])
    lookup_df = scratch.store(distinct_digests.join(hits, "content", "left"))
    counts = (
        lookup_df.dropna(subset="n_tokens")
        .drop("key")
        .withColumn("cached", F.lit(True))
    )
    misses = lookup_df.filter(F.isnull("n_tokens"))
    if not misses.isEmpty():
        broadcast_encoder = encoder.broadcast(spark)
        n_tokens = map_texts(
            spark,
            lambda chunk: pa.array(broadcast_encoder.value.count(chunk)),
            "long",
            F.col("text"),
        )
        new_counts = deduplicate_selected_keys(texts, key, misses).select(
            content_hash, n_tokens.alias("n_tokens")
        )
        new_counts = scratch.store(new_counts)
        new_counts.write.mode("append").parquet(partition_path)
        counts = counts.unionByName(new_counts.withColumn("cached", F.lit(False)))
    return digests.join(counts, "content").select(
        F.col("key.id").alias(id_column), "n_bytes", "n_tokens", "cached"
    )


def normalise_text(text: Column, encoder: Encoder) -> Column:
    """Collapse and trim whitespace if the tokenizer ignores it, leaving the token count unchanged."""
    if not encoder.drops_white_space:
        return text
    return F.trim(F.regexp_replace(text, r"\s{2,}+|[\x09-\x0D]", " "))
