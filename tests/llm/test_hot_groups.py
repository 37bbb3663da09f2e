"""Tests that skewed keys are split across tasks, even with auto-broadcast joins disabled."""

import pytest
from pyspark.sql import functions as F

from daybook.llm.mixing import sample_mix
from daybook.llm.simhash import find_near_duplicate_groups
from daybook.llm.token_counts import count_tokens
from daybook.llm.tokenizer import tokenizer_path
from daybook.sources.scratch import ScratchDir
from tests.llm.test_token_counts import BY_WORD

N_DOCS = 6000

# Spark's default behaviour, with its thresholds scaled down to a few thousand rows.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.files.maxPartitionBytes": "512k",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def docs(spark):
    """Return synthetic documents, half of which share the same text and source."""
    session = spark.newSession()
    for name, value in LARGE_TABLE_CONF.items():
        session.conf.set(name, value)
    return session.range(N_DOCS, numPartitions=8).selectExpr(
        "id AS doc_id",
        "if(id % 2 = 0, 'one and the same', concat_ws(' ', id, id * 7, id * 13)) AS text",
        "if(id % 2 = 0, 'big', string(id % 199)) AS source",
    )


def max_rows_per_task(df, stored_steps):
    ScratchDir(df.sparkSession).store(df)
    return max(n_rows for step in stored_steps for n_rows in step.rows_per_task)


def test_sample_mix_splits_skewed_source_across_tasks(docs, stored_steps):
    weights = docs.groupBy("source").agg(F.count("*").alias("weight"))
    mix = sample_mix(docs, weights, budget=0.5, block_units=64)
    assert max_rows_per_task(mix, stored_steps) < N_DOCS / 4


def test_near_duplicate_labelling_splits_large_group_across_tasks(docs, stored_steps):
    assert (
        max_rows_per_task(find_near_duplicate_groups(docs), stored_steps) < N_DOCS / 4
    )


def test_count_tokens_splits_large_duplicate_group_across_tasks(
    docs, stored_steps, tmp_path
):
    counts = count_tokens(docs, tokenizer_path(BY_WORD), str(tmp_path))
    assert max_rows_per_task(counts, stored_steps) < N_DOCS / 4
