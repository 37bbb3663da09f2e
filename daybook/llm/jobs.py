"""Predefined corpus jobs. Each takes a SparkSession and the directory of input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.kneser_ney import score_texts
from daybook.llm.language import LanguageModel, identify_languages, train_language_model
from daybook.llm.main_text import extract_main_text
from daybook.llm.mixing import sample_mix
from daybook.llm.neighbours import build_index
from daybook.llm.ngram_counts import train_kneser_ney
from daybook.llm.packing import SequenceLimits, assemble_sequences, pack_examples
from daybook.llm.quality import STOP_WORDS, assess_quality
from daybook.llm.simhash import find_near_duplicate_groups
from daybook.llm.token_counts import count_tokens
from daybook.llm.tokenizer import tokenizer_path
from daybook.operators.ordered import with_rank
from daybook.sources import files
from daybook.sources.scratch import ScratchDir

VOCABULARY_FILE = "word_bpe_49k.json"
END_TOKEN, PAD_TOKEN = 2, 0
CONTEXT_TOKENS = 2048
SEQUENCE_LIMITS = SequenceLimits(tokens=4096, segments=256, loss_tokens=4096)

# Documents are hashed by id into five folds; each training job holds one out.
_LANGUAGE_FOLD, _SCORING_FOLD = 0, 1
_SMALL_FILE_BYTES = 128 << 20


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from Parquet."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def read_texts(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table for CPU-heavy processing, repartitioning a single small file across cores."""
    df = read_input(spark, data_dir, table_name)
    filesystem, path = files.resolve(spark, f"{data_dir}/{table_name}.parquet")
    status = filesystem.getFileStatus(path)
    if status.isFile() and status.getLen() < _SMALL_FILE_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of every 50th `vec_id`."""
    embeddings = read_input(spark, data_dir, "embeddings")
    return build_index(embeddings, k=5).search(
        embeddings.filter(F.col("vec_id") % 50 == 0)
    )


def build_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign cyclic weights 1, 2, 3, 1, ... to sources ordered by name, nulls last."""
    sort_key = F.struct(F.isnull("source").alias("is_null"), "source").alias("place")
    sources_df = (
        docs.select("source")
        .distinct()
        .select("source", sort_key, F.lit(0).alias("all"))
    )
    ranked_df = with_rank(sources_df, ["all"], "place", "rank")
    return ranked_df.select("source", ((F.col("rank") - 1) % 3 + 1).alias("weight"))


def balanced_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a data mix the size of the corpus."""
    docs = read_texts(spark, data_dir)
    mix_df = sample_mix(docs, build_cyclic_weights(docs), budget=1.0, max_epochs=3.0)
    return mix_df.withColumn("row", F.explode(F.sequence(F.lit(1), "n_rows"))).select(
        F.col("key.id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "source",
        "copies",
    )


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on four of the five folds."""
    docs = read_texts(spark, data_dir)
    is_held_out = _in_fold(_SCORING_FOLD)
    model = train_kneser_ney(docs.filter(~is_held_out), ScratchDir(spark).root, order=3)
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the default rules."""
    quality_df = assess_quality(read_texts(spark, data_dir))
    too_short_or_repetitive = F.arrays_overlap(
        "broken_rules", F.lit(["n_words", "repeat_word_ratio"])
    )
    return quality_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        too_short_or_repetitive.alias("base_failed"),
        "kept",
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )


QUALITY_VERDICTS_SQL = rf"""
    WITH split AS (
        SELECT row_number() OVER () AS place, doc_id, coalesce(text, '') AS whole,
            regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
            [x FOR x IN string_split(whole, chr(10)) IF regexp_matches(x, '[^\x20\x09-\x0D]')]
                AS lines
        FROM documents),
    windows AS (
        SELECT place, unnest(range(1, len(words) - 6)) AS start,
            unnest([words[i:i + 7] FOR i IN range(1, len(words) - 6)]) AS phrase
        FROM split),
    repeats AS (
        SELECT place, len(list_distinct(flatten(list(range(start, start + 8))))) AS n
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY place, phrase) > 1) GROUP BY place),
    counted AS (
        SELECT doc_id, words, lines, len(words) AS n_words,
            length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
            len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
            len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
            n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
        FROM split LEFT JOIN repeats USING (place)),
    judged AS (
        SELECT * EXCLUDE (words, lines), concat_ws(',',
            if(n_words < 20, 'n_words', NULL),
            if(word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words, 'mean_word_length', NULL),
            if(n_symbols > 0.25 * n_words, 'symbol_ratio', NULL),
            if(n_words >= 50 AND 0.03 * n_words > len([x FOR x IN words IF list_contains(
                {sorted({*STOP_WORDS, *map(str.capitalize, STOP_WORDS)})}, x)]),
                'stop_word_ratio', NULL),
            if(n_repeat_words > 0.3 * n_words, 'repeat_word_ratio', NULL),
            if(len([x FOR x IN list_zip(words, words[2:]) IF x[1] = x[2]]) > 0.4 * n_words,
                'stutter_ratio', NULL),
            if(n_dup_lines > 0.5 * len(lines), 'duplicate_line_ratio', NULL),
            if(len([x FOR x IN lines IF x[:2] IN ('- ', '* ', '• ')]) > 0.9 * len(lines),
                'bullet_line_ratio', NULL),
            if(len([x FOR x IN lines IF x LIKE '%...' OR x LIKE '%…']) > 0.5 * len(lines),
                'ellipsis_line_ratio', NULL)) AS broken_rules
        FROM counted)
    SELECT * EXCLUDE (broken_rules), broken_rules = '' AS kept, broken_rules FROM judged
"""


def train_language_identifier(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on four of the five folds."""
    return train_language_model(docs.filter(~_in_fold(_LANGUAGE_FOLD)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and count its language spans."""
    docs = read_texts(spark, data_dir)
    return identify_languages(docs, train_language_identifier(docs)).select(
        "doc_id",
        _in_fold(_LANGUAGE_FOLD).alias("held_out"),
        F.col("lang").alias("lang_pred"),
        "score",
        F.size("spans").alias("n_spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_texts(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    docs = read_texts(spark, data_dir)
    groups = find_near_duplicate_groups(docs, shingle_words=3, max_distance=3)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document, starting from an empty cache."""
    docs = read_texts(spark, data_dir)
    counts = count_tokens(docs, tokenizer_path(VOCABULARY_FILE), ScratchDir(spark).root)
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack documents and return each segment's position and the CRC-32 of its token ids."""
    return _pack_documents(docs).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
        "copy",
    )


def training_sequences(docs: DataFrame) -> DataFrame:
    """Build the padded token ids and segments for the sequences in `packing_manifest`."""
    return assemble_sequences(_pack_documents(docs), SEQUENCE_LIMITS.tokens, PAD_TOKEN)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the manifest."""
    return packing_manifest(read_input(spark, data_dir, "documents"))


def _pack_documents(docs: DataFrame) -> DataFrame:
    return pack_examples(
        docs,
        tokenizer_path(VOCABULARY_FILE),
        END_TOKEN,
        SEQUENCE_LIMITS,
        fill_gaps_from=64,
    )


def _in_fold(fold: int) -> Column:
    """Return a predicate for membership in `fold`. A null `doc_id` belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(fold)
