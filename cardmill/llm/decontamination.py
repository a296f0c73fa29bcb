"""Benchmark contamination detection, using only DataFrame functions.

Every sliding window of a document that has the length of some benchmark item gets a SimHash fingerprint.
Fingerprints are split into radius + 1 bit blocks, so a window and an item within the Hamming radius agree on at least
one block, which serves as a join key (Norouzi et al., 2012). Candidate pairs are then verified by the weighted
Jaccard similarity of their shingles.

Benchmark items vary in length, so there are dozens of windows per word. A lossless prefilter prunes nearly all of
them before fingerprinting: a window cannot reach a similarity of s unless at least that fraction of its shingles
occurs in items of the same length.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmill.llm.simhash import build_block_masks
from cardmill.llm.text import (
    DOC_KEY_COLUMNS,
    filter_by_keys,
    shingle_to_text,
    select_keyed_texts,
    build_shingle_structs,
    text_or_empty,
    extract_words,
)
from cardmill.operators.joins import broadcast_if_small
from cardmill.operators.skew import repartition_for_parallelism
from cardmill.workspace import materialize_as_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# At a similarity of 0.8, fingerprints differ in about 10 bits and fall within this radius 97% of the time.
HAMMING_RADIUS = 15

# Words are runs of letters, marks and digits, so matching ignores punctuation and whitespace.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Weights are scaled to integers up to this value, so their sums do not depend on row order.
_MAX_SHINGLE_WEIGHT = 1000
# Broadcast row limit multiplier for the benchmark's shingle hashes, which are joined against every word of the corpus.
_HASH_ALLOWANCE = 25


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Return one row for each document and each item of `benchmark` (`item_id`, `text`) that it contains.

    The output has `doc_id`, `DOC_KEY_COLUMNS`, `item_id`, and the `similarity` and `start` and `end` word offsets of
    the best window. Ties go to the earliest window. Matching is case-insensitive. A shingle shared by n items has
    weight 1 / (1 + ln n), which down-weights task template boilerplate; a shingle found in no item has weight 1.

    Items with the same words are deduplicated, keeping the lowest id. Texts and items that are null or have fewer
    than `shingle_words` words never match. A document shorter than an item is compared as a whole.
    Duplicate rows (same id and text) are reported once.
    """
    if not (0 < min_similarity <= 1 and 0 <= radius < 64):
        raise ValueError(
            "The similarity must be above 0 and at most 1, and the radius between 0 and 63 bits."
        )
    items = materialize_as_table(_prepare_benchmark_items(benchmark, shingle_words))
    item_shingles = materialize_as_table(_compute_shingle_weights(items))
    windows = _build_candidate_windows(
        select_keyed_texts(docs), item_shingles, shingle_words, min_similarity
    )
    scored = _with_weighted_jaccard(
        _match_within_radius(windows, items, radius), item_shingles
    )
    best_window = F.max(
        F.struct("similarity", (-F.col("start")).alias("earliest"), "length")
    ).alias("best")
    matches = (
        scored.filter(F.col("similarity") >= min_similarity)
        .groupBy("doc_id", *DOC_KEY_COLUMNS, "item", "item_id")
        .agg(best_window)
    )
    start = -F.col("best.earliest")
    end = start + F.col("best.length") + (shingle_words - 1)
    return matches.select(
        "doc_id",
        *DOC_KEY_COLUMNS,
        "item_id",
        "best.similarity",
        start.alias("start"),
        end.alias("end"),
    )


def build_contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items`, and the best match's `item_id` and `similarity` for every row."""
    per_document = matches.groupBy(*DOC_KEY_COLUMNS).agg(
        F.count("*").alias("n_items"),
        F.min_by("item_id", F.struct(-F.col("similarity"), "item_id")).alias("item_id"),
        F.max("similarity").alias("similarity"),
    )
    report = (
        select_keyed_texts(docs)
        .join(per_document, list(DOC_KEY_COLUMNS), "left")
        .fillna({"n_items": 0})
    )
    return report.select(
        "doc_id",
        (F.col("n_items") > 0).alias("contaminated"),
        "n_items",
        "item_id",
        "similarity",
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Filter out documents that appear in the `matches` from `find_benchmark_items`, preserving all columns."""
    return filter_by_keys(
        docs,
        broadcast_if_small(matches.select(*DOC_KEY_COLUMNS).distinct()),
        keep=False,
    )


def _prepare_benchmark_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Deduplicate items and return `item` (a digest), the lowest `item_id`, `shingles`, `size` and `fingerprint`."""
    tokenized = benchmark.select("item_id", _tokenize(text_or_empty())).filter(
        F.size("words") >= shingle_words
    )
    deduplicated = tokenized.groupBy("words").agg(F.min("item_id").alias("item_id"))
    digest = F.md5(F.array_join("words", " ")).alias("item")
    shingled = deduplicated.select(digest, "item_id", _build_shingles(shingle_words))
    return _with_fingerprint(shingled.withColumn("size", F.size("shingles")))


def _compute_shingle_weights(items: DataFrame) -> DataFrame:
    """Return one row per `item` and `shingle`, with the item's `size`, the shingle's count `in_item` and `weight`."""
    exploded = items.select("item", "size", F.explode("shingles").alias("shingle"))
    shingle_counts = exploded.groupBy("item", "size", "shingle").agg(
        F.count("*").alias("in_item")
    )
    weight = F.round(_MAX_SHINGLE_WEIGHT / (1 + F.ln(F.count("*")))).cast("long")
    return shingle_counts.join(
        shingle_counts.groupBy("shingle").agg(weight.alias("weight")), "shingle"
    )


def _build_candidate_windows(
    texts: DataFrame,
    item_shingles: DataFrame,
    shingle_words: int,
    min_similarity: float,
) -> DataFrame:
    """Return the `size`, `start`, `shingles` and `fingerprint` of every window that passes the prefilter."""
    starts = materialize_as_table(
        _find_candidate_starts(texts, item_shingles, shingle_words, min_similarity)
    )
    candidate_texts = texts.join(
        broadcast_if_small(starts.select(*DOC_KEY_COLUMNS)),
        list(DOC_KEY_COLUMNS),
        "left_semi",
    )
    tokenized = (
        repartition_for_parallelism(candidate_texts, *DOC_KEY_COLUMNS)
        .distinct()
        .join(starts, list(DOC_KEY_COLUMNS))
        .select("*", _tokenize(F.col("text")))
    )
    shingled = tokenized.select(
        "doc_id", *DOC_KEY_COLUMNS, "windows", _build_shingles(shingle_words)
    )
    exploded = shingled.select(
        "doc_id", *DOC_KEY_COLUMNS, "shingles", F.inline("windows")
    )
    sliced = exploded.withColumn(
        "shingles", F.slice("shingles", F.col("start") + 1, F.col("size"))
    )
    return _with_fingerprint(
        repartition_for_parallelism(sliced, *DOC_KEY_COLUMNS, "size", "start")
    )


def _find_candidate_starts(
    texts: DataFrame,
    item_shingles: DataFrame,
    shingle_words: int,
    min_similarity: float,
) -> DataFrame:
    """Collect, per document, the `windows` in which enough shingles occur in benchmark items of the same size."""
    tokenized = texts.select(*DOC_KEY_COLUMNS, _tokenize(F.col("text")))
    with_counts = tokenized.withColumn(
        "n_shingles", F.size("words") - (shingle_words - 1)
    )
    shingles = with_counts.select(
        *DOC_KEY_COLUMNS,
        "n_shingles",
        F.posexplode(build_shingle_structs("words", shingle_words)).alias(
            "at", "parts"
        ),
    )
    hashed = shingles.withColumn(
        "hash", F.xxhash64(shingle_to_text(F.col("parts"), shingle_words))
    ).drop("parts")
    benchmark_hashes = item_shingles.select(
        F.xxhash64("shingle").alias("hash"), "size"
    ).distinct()
    hits = (
        hashed.join(broadcast_if_small(benchmark_hashes, _HASH_ALLOWANCE), "hash")
        .drop("hash")
        .repartition(*DOC_KEY_COLUMNS)
        .distinct()
    )

    # Derive each window from its first hit: it must start after the previous hit and cover the last required hit.
    window_spec = Window.partitionBy(*DOC_KEY_COLUMNS, "size").orderBy("at")
    ranked = hits.withColumns(
        {
            "rank": F.row_number().over(window_spec),
            "before": F.lag("at", 1, -1).over(window_spec),
        }
    )
    min_hits = F.ceil(F.col("size") * math.nextafter(min_similarity, 0))
    last_required_hits = ranked.select(
        *DOC_KEY_COLUMNS,
        "size",
        (F.col("rank") - min_hits + 1).alias("rank"),
        F.col("at").alias("last"),
    )
    start_ranges = ranked.join(
        last_required_hits, [*DOC_KEY_COLUMNS, "size", "rank"]
    ).selectExpr(
        *DOC_KEY_COLUMNS,
        "size",
        "greatest(before + 1, last - size + 1) AS earliest",
        "least(at, greatest(n_shingles - size, 0)) AS latest",
    )
    starts = start_ranges.filter("earliest <= latest").withColumn(
        "start", F.explode(F.sequence("earliest", "latest"))
    )
    return starts.groupBy(*DOC_KEY_COLUMNS).agg(
        F.collect_list(F.struct("size", "start")).alias("windows")
    )


def _match_within_radius(
    windows: DataFrame, items: DataFrame, radius: int
) -> DataFrame:
    """Join each window to every `item` of the same size within the Hamming radius, emitting each pair once."""
    masks = build_block_masks(radius + 1)

    def explode_blocks(df: DataFrame) -> DataFrame:
        masked = df.withColumn(
            "mask", F.explode(F.array(*(F.lit(mask).cast("long") for mask in masks)))
        )
        return masked.withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))

    item_index = explode_blocks(items.drop("shingles")).withColumnRenamed(
        "fingerprint", "item_fingerprint"
    )
    differing_bits = F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))
    first_equal_block = F.coalesce(
        *(F.when(differing_bits.bitwiseAND(mask) == 0, mask) for mask in masks)
    )
    candidate_pairs = explode_blocks(windows).join(
        broadcast_if_small(item_index), ["size", "mask", "bits"]
    )
    within_radius = candidate_pairs.filter(
        (F.bit_count(differing_bits) <= radius) & (F.col("mask") == first_equal_block)
    )
    return within_radius.select(
        "doc_id", *DOC_KEY_COLUMNS, "size", "start", "item", "item_id", "shingles"
    )


def _with_weighted_jaccard(
    candidates: DataFrame, item_shingles: DataFrame
) -> DataFrame:
    """Compute the weighted Jaccard `similarity` of each window-item pair, treating shingles as multisets."""
    pair_columns = [
        "doc_id",
        *DOC_KEY_COLUMNS,
        "size",
        "start",
        "item",
        "item_id",
        "length",
    ]
    exploded = candidates.withColumn("length", F.size("shingles")).select(
        *pair_columns, F.explode("shingles").alias("shingle")
    )
    window_counts = exploded.groupBy(*pair_columns, "shingle").agg(
        F.count("*").alias("in_window")
    )
    weights = broadcast_if_small(item_shingles.select("shingle", "weight").distinct())
    item_counts = broadcast_if_small(item_shingles.select("item", "shingle", "in_item"))
    joined = window_counts.join(weights, "shingle", "left").join(
        item_counts, ["item", "shingle"], "left"
    )
    weight_sums = (
        joined.fillna({"weight": _MAX_SHINGLE_WEIGHT, "in_item": 0})
        .groupBy(*pair_columns)
        .agg(
            F.expr("sum(weight * least(in_window, in_item)) AS shared"),
            F.expr("sum(weight * in_window) AS own"),
        )
    )
    item_weights = broadcast_if_small(
        item_shingles.groupBy("item").agg(F.expr("sum(weight * in_item) AS other"))
    )
    return weight_sums.join(item_weights, "item").selectExpr(
        *pair_columns, "shared / (own + other - shared) AS similarity"
    )


def _tokenize(text: Column) -> Column:
    return extract_words(F.lower(text), _WORD_PATTERN).alias("words")


def _build_shingles(shingle_words: int) -> Column:
    shingle_structs = build_shingle_structs("words", shingle_words)
    return F.transform(
        shingle_structs, lambda words: shingle_to_text(words, shingle_words)
    ).alias("shingles")


def _with_fingerprint(df: DataFrame) -> DataFrame:
    """Add the SimHash `fingerprint` of `shingles`: the bits that are set in more than half of their hashes."""
    zero = F.lit(0).cast("long")

    def compute_simhash(hashes: Column) -> Column:
        def set_bit_if_majority(acc: Column, bit: Column) -> Column:
            n_set = F.size(F.filter(hashes, lambda value: value.bitwiseAND(bit) != 0))
            return F.when(2 * n_set > F.size(hashes), acc.bitwiseOR(bit)).otherwise(acc)

        return F.aggregate(
            F.array(*(F.lit(bit).cast("long") for bit in build_block_masks(64))),
            zero,
            set_bit_if_majority,
        )

    # Passing the hashes as a lambda argument evaluates them once; a non-nullable result avoids an inferred null filter.
    fingerprint = F.transform(
        F.array(F.transform("shingles", lambda shingle: F.xxhash64(shingle))),
        compute_simhash,
    )[0]
    return df.withColumn("fingerprint", F.coalesce(fingerprint, zero))
