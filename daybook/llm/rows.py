"""Helpers for joining results computed on narrow tables back to the wide source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_row_key(id_column: str, *content_columns: str) -> Column:
    """Build a join key that distinguishes rows even when ids are null or duplicated.

    The key is never null. Identical texts with different ids get different keys, so heavily
    duplicated content does not create a hot key.
    """
    # xxhash64 skips nulls, so add null flags to distinguish (null, "a") from ("a", null).
    digest = F.xxhash64(*content_columns, *map(F.isnull, content_columns))
    return F.struct(F.col(id_column).alias("id"), digest.alias("digest"))


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it differs from every lowercased column name in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_selected_keys(
    df: DataFrame, key: Column, selected_keys: DataFrame
) -> DataFrame:
    """Return one row of `df` for each `key` present in the `key` column of `selected_keys`.

    `df` is shuffled only once, with map-side deduplication before the shuffle.
    """
    key_column = get_unique_column_name(df, "key")
    # Match key types exactly: even a nullability mismatch adds a cast and another shuffle to the join.
    deduped_df = df.withColumn(
        key_column, key.cast(selected_keys.schema["key"].dataType)
    ).dropDuplicates([key_column])
    return deduped_df.join(
        selected_keys.select(F.col("key").alias(key_column)), key_column, "semi"
    ).drop(key_column)
