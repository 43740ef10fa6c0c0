"""Helpers for building small synthetic text corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = (
    "ba",
    "den",
    "fi",
    "gol",
    "hu",
    "ka",
    "lé",
    "mor",
    "nu",
    "pa",
    "ris",
    "to",
    "vü",
)
VOCABULARY = [first + second for first in SYLLABLES for second in ("", *SYLLABLES)]
EDGE_CASE_TEXTS = [None, "", " \t\r\n", "x", "Ünï ÇODE 😀 名前", "\x00\x0b\x1c\x85﻿"]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate a text of ``num_words`` random words."""
    return " ".join(rng.choices(VOCABULARY, k=num_words))


def mutate_text(rng: random.Random, text: str, num_substitutions: int) -> str:
    """Apply ``num_substitutions`` random word substitutions to the text."""
    words = text.split()
    for _ in range(num_substitutions):
        words[rng.randrange(len(words))] = rng.choice(VOCABULARY)
    return " ".join(words)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add literal columns, each with its own name as its value."""
    return df.withColumns({name: F.lit(name) for name in column_names})
