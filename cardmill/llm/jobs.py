"""Jobs that run the corpus operators on a data directory.

The jobs read `documents` (doc_id, text, lang, source, n_chars), `benchmark` (item_id, text), `pages` (page_id, url),
`conversations` (conv_id, turn, role, text) and, if present, `labels` (doc_id, toxic). Most return a compact
report with one row per input row; the underlying operators also return the texts and spans.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.llm import (
    decontamination,
    language,
    likelihood,
    mixing,
    quality,
    simhash,
    substrings,
)
from cardmill.llm.chat import TURNS_PER_PART, format_conversations
from cardmill.llm.quality_rules import (
    MAX_REPEAT_PERCENT,
    MIN_WORDS,
    QUALITY_RULES,
    Rule,
    build_rules_with_insults,
)
from cardmill.llm.secret_scan import SHAPES, find_secrets
from cardmill.llm.text import text_or_empty, extract_words
from cardmill.llm.topics import classify_topic
from cardmill.llm.urls import ALLOW, BLOCK, apply_url_rules
from cardmill.sources.files import HadoopDirectory
from cardmill.sources.tables import create_local_df, get_table_path

# Default (host, path, verdict) rules, used when no rules table is given.
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
# Large sources are downsampled the most, while rare topics are upsampled only slightly.
MIX_TARGETS = {
    "source": mixing.TemperedTarget(0.5),
    "lang": mixing.TemperedTarget(0.7),
    "topic": mixing.TemperedTarget(0.9),
}


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, table))


def formatted_conversations(
    spark: SparkSession, data_dir: str, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Format each conversation as one training text, with its turn spans and loss mask spans."""
    return format_conversations(
        read_corpus_table(spark, data_dir, "conversations"), part_turns=part_turns
    )


def predict_languages(
    spark: SparkSession, data_dir: str, profile_size: int = language.PROFILE_SIZE
) -> DataFrame:
    """Predict each document's language, using profiles trained on the labels with one of five folds held out."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(0, n_folds=5)
    )
    profiles = language.learn_profiles(docs.filter("NOT held_out"), profile_size)
    return language.identify_language(
        docs.select("doc_id", "held_out", "text"), profiles
    ).drop("text")


def build_quality_rules(
    docs: DataFrame, data_dir: str, labelled_rows: int = quality.LABELLED_ROWS
) -> list[Rule]:
    """Return the quality rules, including insults learned from `docs` if the directory has a `labels` table."""
    if not HadoopDirectory(docs.sparkSession, data_dir).has("labels.parquet"):
        return list(QUALITY_RULES)
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return build_rules_with_insults(quality.learn_insults(docs, labels, labelled_rows))


def evaluate_document_quality(
    spark: SparkSession,
    data_dir: str,
    sample_rows: int = quality.SAMPLE_ROWS,
    labelled_rows: int = quality.LABELLED_ROWS,
) -> DataFrame:
    """Report whether each document passes the quality rules, along with its basic counts.

    `base_failed` flags documents that are too short or too repetitive, which are always rejected.
    """
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words AS base_failed"
    evaluated = quality.evaluate_quality(
        docs,
        build_quality_rules(docs, data_dir, labelled_rows),
        count_columns,
        sample_rows,
    )
    return evaluated.selectExpr("doc_id", *count_columns, base_failed, "kept")


def find_near_duplicate_components(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    radius: int = simhash.RADIUS,
) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words, radius
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def detect_benchmark_contamination(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = decontamination.SHINGLE_WORDS,
    min_similarity: float = decontamination.MIN_SIMILARITY,
    radius: int = decontamination.HAMMING_RADIUS,
) -> DataFrame:
    """Report whether each document contains benchmark items, how many, and which is the most similar."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    matches = decontamination.find_benchmark_items(
        docs, benchmark, shingle_words, min_similarity, radius
    )
    return decontamination.build_contamination_report(docs, matches)


def repeated_passage_removal(
    spark: SparkSession, data_dir: str, min_words: int = substrings.MIN_WORDS
) -> DataFrame:
    """Report the number of words removed from each document as duplicate passages, and a digest of the remainder."""
    cleaned = substrings.remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), min_words
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def scan_for_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest of those matching a known pattern."""
    scanned = find_secrets(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    kinds = [pattern.kind for pattern in SHAPES]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def draw_balanced_sample(
    spark: SparkSession, data_dir: str, token_share: float = mixing.TOKEN_SHARE
) -> DataFrame:
    """Sample documents to spread tokens more evenly over sources, languages and topics, returning one row per draw."""
    sampled = rebalance(read_corpus_table(spark, data_dir, "documents"), token_share)
    return sampled.select("doc_id", "copy", *MIX_TARGETS, "n_tokens", "rate")


def rebalance(docs: DataFrame, token_share: float = mixing.TOKEN_SHARE) -> DataFrame:
    """Resample documents to `MIX_TARGETS`, counting words as tokens and deriving `topic` from keywords."""
    # Store the words in `n_tokens`, which is overwritten anyway, to avoid a name collision with an input column.
    tokenized = docs.withColumn("n_tokens", extract_words(F.lower(text_or_empty())))
    words = F.col("n_tokens")
    annotated = tokenized.withColumns(
        {"n_tokens": F.size(words).cast("long"), "topic": classify_topic(words)}
    )
    return mixing.mix_to_targets(annotated, MIX_TARGETS, token_share)


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: str | None = None, default: str = ALLOW
) -> DataFrame:
    """Report whether each page's URL is allowed and which rule matched.

    `rules` is the path to a Parquet table (host, path, verdict) that replaces the built-in rules.
    """
    default_rules = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    pages = read_corpus_table(spark, data_dir, "pages")
    return apply_url_rules(
        pages, spark.read.parquet(rules) if rules else default_rules, default
    )


def document_likelihoods(
    spark: SparkSession,
    data_dir: str,
    order: int = likelihood.ORDER,
    prior: float = likelihood.PRIOR_STRENGTH,
) -> DataFrame:
    """Compute each document's log10 probability under an n-gram model trained with one of seven folds held out.

    `base_score` is the log10 probability under a unigram model with add-one smoothing.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    return likelihood.score_documents(
        docs, ~_in_fold(2, n_folds=7), order, prior
    ).selectExpr(
        "doc_id",
        "NOT is_training AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_score AS base_score",
        "score",
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
