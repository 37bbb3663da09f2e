"""Idempotent streaming sinks for catalog tables: a replayed micro-batch is stored only once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from daybook.plans.incremental import upsert_rows
from daybook.session import direct_write_defaults, small_task_defaults
from daybook.sources import catalog
from daybook.sources.scratch import ScratchDir
from daybook.sources.sinks import append_idempotent, overwrite_partition
from daybook.sources.tables import Table, read_table


def get_checkpoint_location(table: Table) -> str:
    """Return the checkpoint path for a table's stream, next to the table and equally durable."""
    return f"{table.path.rstrip('/')}_checkpoint"


def build_append_writer(stream_df: DataFrame, table: Table) -> DataStreamWriter:
    """Build a writer that validates each micro-batch and appends it to a regular table.

    Rows are clustered by partition to produce well-sized files, then written unsorted. A sort would
    buffer all of a task's rows, which for a hot partition can be an entire input split.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with direct_write_defaults(batch_df.sparkSession, small_files=False):
            append_piece(batch_df, batch_id, table, get_checkpoint_location(table))

    return build_foreach_batch_writer(stream_df, write_batch, table)


def append_piece(
    df: DataFrame, batch_id: int, table: Table, checkpoint_location: str
) -> None:
    """Append a micro-batch idempotently. Its commit marker lasts as long as the checkpoint."""
    append_idempotent(
        df, table, f"{checkpoint_location}/receipts/{table.name}/{batch_id}"
    )


def build_batch_partitioned_writer(
    stream_df: DataFrame, table: Table, keep: Callable[..., DataFrame]
) -> DataStreamWriter:
    """Build a writer that applies `keep` to each micro-batch and partitions the output by batch id.

    `keep` receives the micro-batch, the rows written by earlier batches, and a `scratch` directory
    that exists until the batch is written. A replayed batch sees the same earlier rows and
    overwrites its own partition. Readers can resume from any batch id.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        target_df = read_table(batch_df.sparkSession, table)
        previous_df = target_df.filter(F.col(table.partition_column) < batch_id)
        with small_task_defaults(batch_df.sparkSession), ScratchDir(
            batch_df.sparkSession
        ) as scratch:
            overwrite_partition(
                keep(batch_df, previous_df, scratch=scratch), table, (batch_id,)
            )

    return build_foreach_batch_writer(stream_df, write_batch, table)


def build_upsert_writer(
    aggregated_df: DataFrame, table: Table, keys: Sequence[str]
) -> DataStreamWriter:
    """Build a writer that upserts a streaming aggregation on the partition column and `keys`.

    Each micro-batch emits full totals for the groups it updates, not deltas. These replace the
    existing rows, so the write is idempotent. Other partitions are not modified.
    """
    # Stateful streams run without adaptive execution, which the rewrite needs to size its files.
    spark = aggregated_df.sparkSession
    return build_foreach_batch_writer(
        aggregated_df,
        lambda batch_df, _: upsert_rows(spark, batch_df, table, keys),
        table,
    )


def build_foreach_batch_writer(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    *tables: Table,
) -> DataStreamWriter:
    """Build a `foreachBatch` writer for the tables, checkpointed next to the first table."""
    spark = stream_df.sparkSession

    def write_and_refresh(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, batch_id)
        # A micro-batch has its own session and cached file listings, so refresh the outer session.
        for table in tables:
            spark.catalog.refreshTable(table.sql_name)

    for table in tables:
        catalog.with_stored_schema(spark, table)
    writer = stream_df.writeStream.outputMode("update").foreachBatch(write_and_refresh)
    return writer.option("checkpointLocation", get_checkpoint_location(tables[0]))
