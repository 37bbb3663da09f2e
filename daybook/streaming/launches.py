"""Serve launch requests from a stream."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from daybook.config import JobConfig
from daybook.operators.filters import is_one_of
from daybook.plans.launches import SERVED_MEASURES, serve_launches
from daybook.sources.catalog import with_stored_schema

# Above this many ids, push down a range filter and use a semi join for the exact match.
_MAX_LISTED_IDS = 10_000


def serve_requests(
    requests_df: DataFrame,
    batches_df: DataFrame,
    configs: Mapping[str, JobConfig],
    checkpoint_location: str,
) -> DataStreamWriter:
    """Update each partition to its latest valid requested batch after every micro-batch.

    The tables record which launch wrote each partition, so the query is stateless and a late
    or replayed micro-batch cannot overwrite a newer launch.
    """
    for config in configs.values():
        with_stored_schema(batches_df.sparkSession, config.table(SERVED_MEASURES))
    return requests_df.writeStream.option(
        "checkpointLocation", checkpoint_location
    ).foreachBatch(
        lambda micro_batch_df, _: serve_launches(
            micro_batch_df,
            filter_requested_batches(micro_batch_df, batches_df),
            configs,
        )
    )


def filter_requested_batches(
    requests_df: DataFrame, batches_df: DataFrame
) -> DataFrame:
    """Return the requested batches, using a predicate that can be pushed down to the scan."""
    ids_df = requests_df.select("launch_id").distinct()
    launch_ids = [launch_id for (launch_id,) in ids_df.take(_MAX_LISTED_IDS + 1)]
    if len(launch_ids) <= _MAX_LISTED_IDS:
        return batches_df.filter(is_one_of("launch_id", launch_ids))
    id_range = ids_df.agg(F.min("launch_id"), F.max("launch_id")).first()
    return batches_df.filter(F.col("launch_id").between(*id_range)).join(
        ids_df, "launch_id", "semi"
    )
