"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the input schema, including any extra columns.

In every stage, text is never truncated, a null id never causes a row to be dropped, and empty
input produces empty output. Each stage documents how it handles other nulls, empty text, ties
and duplicate rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from daybook.errors import ConfigError
from daybook.llm.jobs import (
    train_language_identifier,
    packing_manifest,
    read_texts,
    build_cyclic_weights,
    training_sequences,
)
from daybook.llm.language import filter_languages
from daybook.llm.mixing import apply_mix, sample_mix
from daybook.llm.quality import filter_quality
from daybook.llm.simhash import drop_near_duplicates
from daybook.llm.storage import read_or_compute
from daybook.sources import files
from daybook.sources.scratch import ScratchDir


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that have no letters or are not predominantly in a known language.

    Null and empty texts are dropped, and duplicate rows get the same result. Documents without a
    `lang` label are classified but not used for training. If no document is labeled, no language
    is known and all documents are dropped.
    """
    return filter_languages(docs, train_language_identifier(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail any of the standard quality rules.

    Null and empty texts are dropped as too short, and duplicate rows get the same result. The
    stop word rule supports English, German, French and Spanish, and rejects long texts with no
    stop words from these languages.
    """
    return filter_quality(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate clusters of documents linked by a SimHash Hamming distance of at most 3.

    Each cluster keeps the document with the smallest id, nulls last. Duplicate rows are reduced
    to one, and all null and empty texts form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, for at most three epochs.

    Null is treated as its own source, and null or empty text counts as zero words. Duplicate rows
    are sampled the same number of times, and upsampled copies keep the original document id.
    """
    return apply_mix(
        docs, sample_mix(docs, build_cyclic_weights(docs), budget=1.0, max_epochs=3.0)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all documents, including upsampled copies, into sequences of 4,096 tokens.

    Null or empty text produces only the end token. Duplicate rows are numbered in `copy`.
    """
    return packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to `documents`. Each result is written as Parquet and read by the next."""
    docs = read_texts(spark, data_dir)
    previous_scratch = None
    for _, stage in STAGES:
        scratch = ScratchDir(spark)
        docs = scratch.store(stage(spark, docs, data_dir))
        if previous_scratch:
            previous_scratch.discard()
        previous_scratch = scratch
    return docs


def build(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Like `run`, but checkpoint each stage under `folder` and return the training sequences.

    An interrupted build resumes from the first incomplete stage. Because checkpoints are reused,
    use a new folder whenever the documents or the stages change.
    """
    source = files.qualify_path(spark, data_dir)
    metadata_path = f"{folder}/source.json"
    previous_source = files.read_json(spark, metadata_path)
    if previous_source is None and files.is_missing_or_empty(spark, folder):
        files.write_json(spark, metadata_path, source)
    elif previous_source != source:
        raise ConfigError(f"{folder} is neither empty nor a build from {source}")

    docs = read_texts(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = read_or_compute(
            spark, f"{folder}/{name}", partial(stage, spark, docs, data_dir)
        )
    return read_or_compute(
        spark, f"{folder}/sequences", partial(training_sequences, docs)
    )
