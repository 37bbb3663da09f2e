"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "en": "th an er on re in ed nd ha at ing tion wh ly".split(),
    "de": "en er ch ein sch ung keit ver ge ü ö ß pf tz".split(),
    "ru": "ст но то на ен ов ни ра во ко".split(),
}
COMMON_WORDS = {
    "en": ["the", "of", "and"],
    "de": ["der", "die", "und"],
    "ru": ["и", "в", "не"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "  ÀÉ İ Σ ς joined too \x1c\x85 \U0001f600 é ́x  ",
    "12 34 ... !!",
    "nul\x00inside <|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> it's 'll",
    "line\nline\n\nline \n \nline\r\n",
    "x" * 3000,
]

# Column names that the operators use internally.
CLASHING_NAMES = (
    "id key copies copy count counts content member vector labels scores score size pool lot"
    " n_tokens n_turns targets kept fingerprint weight"
).split()


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate synthetic text that resembles the given language."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(COMMON_WORDS[lang])
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        )
        for _ in range(n_words)
    )


def tokenize_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def documents(spark: SparkSession, texts, ids=None) -> DataFrame:
    """Create a DataFrame of English documents from one source. Ids default to 0, 1, 2, etc."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame(
        [(doc_id, text, "en", "web") for doc_id, text in zip(ids, texts)],
        DOCUMENT_SCHEMA,
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns named like the operators' internal columns to test for name collisions."""
    return df.withColumns({name: F.lit("extra") for name in CLASHING_NAMES})


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
