"""Column expressions for tokenization and shingling, and the keys used to join results back to documents."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Non-null composite join key. Distinguishes rows that have the same id, or a null id, but different text.
DOC_KEY_COLUMNS = ("doc_key", "text_key")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string and invalid UTF-8 bytes by U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def build_shingle_structs(words_col: str, length: int) -> Column:
    """Return an array with one struct per shingle of `length` consecutive words.

    Fewer than `length` words produce a single null-padded shingle, and an empty array produces none.
    """
    n_shingles = F.greatest(F.size(words_col) - (length - 1), F.lit(1))
    return F.arrays_zip(
        *(F.slice(words_col, offset + 1, n_shingles) for offset in range(length))
    )


def shingle_to_text(shingle: Column, length: int) -> Column:
    """Join the words of one `build_shingle_structs` element with single spaces."""
    return F.concat_ws(" ", *(shingle[str(offset)] for offset in range(length)))


def doc_key_expressions() -> list[Column]:
    """Return the expressions that compute `DOC_KEY_COLUMNS` for a document row."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")),
        F.hash("text"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `DOC_KEY_COLUMNS` and the null-filled `text` of each document."""
    key_columns = (
        expr.alias(name)
        for name, expr in zip(DOC_KEY_COLUMNS, doc_key_expressions(), strict=True)
    )
    return docs.select("doc_id", *key_columns, text_or_empty().alias("text"))


def filter_by_keys(docs: DataFrame, keys: DataFrame, keep: bool) -> DataFrame:
    """Keep (semi join) or drop (anti join) the documents whose `DOC_KEY_COLUMNS` match a row in `keys`."""
    join_conditions = [
        expr == keys[name]
        for name, expr in zip(DOC_KEY_COLUMNS, doc_key_expressions(), strict=True)
    ]
    return docs.join(
        keys.select(*DOC_KEY_COLUMNS),
        join_conditions,
        "left_semi" if keep else "left_anti",
    )
