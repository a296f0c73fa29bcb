"""Helpers for building small synthetic test corpora and querying the sample corpus with DuckDB."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.sources.tables import create_local_df, get_table_path

# Null, empty and blank texts, whitespace that is not a word delimiter, and characters outside the Basic Multilingual Plane.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "two\xa0words\u2003joined \x1c here",
    "ÉCOLE İ ß 😀 \x00 end",
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate text by sampling words independently from a synthetic vocabulary."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words)).translate(
        _DIGITS_TO_LETTERS
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with different words."""
    return " ".join(
        f"{word}x" if position in positions else word
        for position, word in enumerate(text.split())
    )


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Create a multi-partition documents DataFrame from (id, text) pairs or from texts, which use their index as id."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return create_local_df(spark, pairs, "doc_id long, text string").repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with the operators' internal columns, plus one that needs quoting."""
    default_names = ("doc_key", "text_key", "row", "words", "count", "start", "a.b c")
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in dict.fromkeys((*default_names, *names))
        ),
    )


def run_corpus_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "conversations"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{get_table_path(data_dir, table)}'"
            )
        return connection.sql(query).to_arrow_table()


_DIGITS_TO_LETTERS = str.maketrans("0123456789", "aeioulnrst")
