"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import data_dir, rows
from tonewire.llm.blocks import BLOCK_BYTES

# Lower the block size so that even a small corpus is split into many blocks.
SMALL_BLOCK_CONF = {BLOCK_BYTES: "20000"}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "\x00\x00 a\x00",
    "ÉÈ ß İ 日本語 😀 nb sp",
    "ab" * 40_000,
    "la " * 30_000,
]

# Intermediate column names used internally by the operators.
INTERNAL_COLUMN_NAMES = "row block key digest hits items found part slice position label fold draw vector run place".split()


def generate_prose(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""

    def make_word() -> str:
        word_id = int(vocab_size ** rng.random())
        return "".join(
            "ta ne ri o ku sa le mi dé ans".split()[int(digit)]
            for digit in str(word_id)
        )

    return " ".join(
        make_word() + rng.choice([""] * 12 + [",", ".", ".\n"]) for _ in range(n_words)
    )


def edited(rng: random.Random, text: str, n_edits: int, vocab_size: int = 10**9) -> str:
    """Apply ``n_edits`` random word substitutions, sampling each replacement from ``vocab_size`` new words."""
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(vocab_size)}"
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, docs: list[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(docs, "doc_id bigint, text string")


def load_generated_documents(
    spark: SparkSession, scale_factor: str
) -> list[tuple[int, str]]:
    return rows(
        spark.read.parquet(f"{data_dir(scale_factor)}/documents.parquet").select(
            "doc_id", "text"
        )
    )


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns that collide with an operator's output and internal columns, plus one with a dot in its name."""
    return df.withColumns(
        {
            name: lit("extra")
            for name in (*output_columns, *INTERNAL_COLUMN_NAMES, "a.b")
        }
    )


def split(text: str | None, word_pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return re.findall(word_pattern, (text or "").encode().lower().decode())


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()
