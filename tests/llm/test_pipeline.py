"""Tests for each corpus pipeline stage. The low-quality and duplicate documents are synthetic."""

import zlib
from collections import Counter

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

import corpus_pipeline
from daybook.errors import ConfigError
from daybook.sources.scratch import ScratchDir
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    generate_text,
    with_clashing_columns,
)

LONG_TEXT = generate_text(99, 30_000)
CLEAN_DOCS = [
    (i, generate_text(i, 200, ("en", "de")[i % 2]), ("en", "de")[i % 2], "big")
    for i in range(40)
]
CLEAN_DOCS += [(40, LONG_TEXT, "en", "big"), (None, generate_text(41, 60), None, None)]
NO_LANGUAGE_DOCS = [
    (50, None, "en", "big"),
    (51, "", None, None),
    (52, "12 34 " * 50, "en", "big"),
]
LOW_QUALITY_DOCS = [
    (60, generate_text(60, 5), "en", "big"),
    (61, generate_text(61, 90).replace(" ", "$$ "), "en", "big"),
]
DUPLICATE_DOCS = [
    (70, *CLEAN_DOCS[0][1:]),
    CLEAN_DOCS[1],
    (71, f"{LONG_TEXT} and more", "en", "other"),
]


def test_each_stage_processes_previous_stage_output(spark):
    rows = CLEAN_DOCS + NO_LANGUAGE_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS
    docs = with_clashing_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = ScratchDir(spark).store(stage(spark, docs, "unused"))
        assert docs.dtypes == input_dtypes
        stage_outputs.append(Counter(row[:4] for row in docs.collect()))
    assert stage_outputs[:3] == [
        Counter(CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS),
        Counter(CLEAN_DOCS + DUPLICATE_DOCS),
        Counter(CLEAN_DOCS),
    ]
    assert stage_outputs[3][CLEAN_DOCS[-1]] == 3 and stage_outputs[3].keys() < set(
        CLEAN_DOCS
    )

    segments = (
        corpus_pipeline.pack_sequences(spark, docs, "unused")
        .filter("start = 0")
        .collect()
    )
    assert Counter(s.doc_id for s in segments) == Counter(
        row[0] for row in stage_outputs[3].elements()
    )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    spark.createDataFrame([], DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    segments_df = corpus_pipeline.run(spark, str(tmp_path))
    assert segments_df.isEmpty() and "sequence_id" in segments_df.columns


def test_stages_handle_edge_case_rows_normally_filtered_upstream(spark):
    clean_rows = [CLEAN_DOCS[0], CLEAN_DOCS[0], CLEAN_DOCS[2], CLEAN_DOCS[-1]]
    edge_case_rows = [
        (100 + i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = with_clashing_columns(
        spark.createDataFrame(clean_rows + edge_case_rows, DOCUMENT_SCHEMA)
    )

    def count_output_rows(stage):
        return Counter(row[:4] for row in stage(spark, docs, "unused").collect())

    assert count_output_rows(corpus_pipeline.keep_good_quality) == Counter(clean_rows)
    # The first three edge-case texts have no words, so they deduplicate to one row.
    distinct_rows = {*clean_rows, edge_case_rows[0], *edge_case_rows[3:]}
    assert count_output_rows(corpus_pipeline.keep_one_of_near_copies) == Counter(
        distinct_rows
    )
    mix_counts = count_output_rows(corpus_pipeline.mix_sources)
    assert {mix_counts[row] for row in edge_case_rows} == {3} and mix_counts[
        CLEAN_DOCS[0]
    ] in (0, 2)
    segments = (
        corpus_pipeline.pack_sequences(spark, docs, "unused")
        .filter("start = 0")
        .collect()
    )
    assert [
        segment.doc_tokens for segment in segments if segment.doc_id in (100, 101)
    ] == [1, 1]
    assert sorted(segment.copy for segment in segments if segment.doc_id == 0) == [0, 1]


def test_failed_build_resumes_and_produces_expected_sequences(
    spark, tmp_path, monkeypatch
):
    data_dir = f"{tmp_path}/data"
    output_dir = f"{tmp_path}/corpus"
    calls = Counter()
    docs = spark.createDataFrame(CLEAN_DOCS[:30] + LOW_QUALITY_DOCS, DOCUMENT_SCHEMA)
    docs.write.parquet(f"{data_dir}/documents.parquet")

    def spy_on_quality_filter(*args):
        calls["first"] += 1
        return corpus_pipeline.keep_good_quality(*args)

    def fail_on_first_call(_, df, __):
        calls["second"] += 1
        return df.filter(f"assert_true(doc_id != 7 OR {calls['second']} > 1) IS NULL")

    stages = [
        ("first", spy_on_quality_filter),
        ("second", fail_on_first_call),
        corpus_pipeline.STAGES[-1],
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises((PySparkException, Py4JJavaError)):
        corpus_pipeline.build(spark, data_dir, output_dir)
    corpus_df = corpus_pipeline.build(spark, data_dir, output_dir)
    assert calls == {"first": 1, "second": 2}

    sequences = dict(corpus_df.select("sequence_id", "ids").collect())
    segments = corpus_pipeline.pack_sequences(
        spark, docs.filter("doc_id < 30"), data_dir
    ).collect()
    assert sequences.keys() == {segment.sequence_id for segment in segments}
    assert {len(ids) for ids in sequences.values()} == {4 * 4096}
    for segment in segments:
        ids = sequences[segment.sequence_id][4 * segment.offset :][: 4 * segment.length]
        assert zlib.crc32(ids) == segment.ids_crc32

    for source_dir, existing_dir in (
        (f"{tmp_path}/other", output_dir),
        (data_dir, data_dir),
    ):
        with pytest.raises(ConfigError):
            corpus_pipeline.build(spark, source_dir, existing_dir)
