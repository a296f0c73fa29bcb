"""Quality filtering with a rule cascade that short-circuits on the first rule to reject a text.

For independent rules, the expected cost is minimized by running them in descending order of rejection rate per unit
cost (Hellerstein and Stonebraker, 1993). Both are estimated on a sample. Rule order never affects which texts are kept.
"""

import logging
import time
from collections.abc import Sequence
from functools import partial
from string import ascii_lowercase, ascii_uppercase, punctuation
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.llm.annotate import annotate_documents
from cardmill.llm.quality_rules import QUALITY_RULES, TextMetrics, Rule
from cardmill.llm.text import text_or_empty, extract_words

SAMPLE_ROWS = 2000
# Maximum number of labelled ids sampled to learn insults.
LABELLED_ROWS = 10_000

_SEED = 7
# Insult thresholds: minimum distinct uses in toxic texts, and minimum ratio of those to uses in non-toxic texts.
_MIN_TOXIC_USES, _MIN_ODDS = 5, 4
_log = logging.getLogger(__name__)


class RuleProfile(NamedTuple):
    """A rule with its mean CPU time per text and the fraction of texts it rejects."""

    rule: Rule
    nanoseconds: float
    rejection_rate: float


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = QUALITY_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleProfile]:
    """Profile every rule on the executors, using a uniform sample of about `sample_rows` documents."""
    sample = docs.select("text").sample(
        fraction=min(1.0, sample_rows / max(docs.count(), 1)), seed=_SEED
    )
    profiled = annotate_documents(
        sample,
        partial(_profile_rules_on_text, rules),
        "trials array<struct<nanoseconds: long, rejected: int>>",
    )
    trials = profiled.select(F.posexplode("trials").alias("number", "trial"))
    means = trials.groupBy("number").agg(
        F.avg("trial.nanoseconds"), F.avg("trial.rejected")
    )
    stats_by_rule = {rule_index: stats for rule_index, *stats in means.collect()}
    return [
        RuleProfile(rule, *stats_by_rule.get(rule_index, (0.0, 0.0)))
        for rule_index, rule in enumerate(rules)
    ]


def order_rules_by_efficiency(profiles: Sequence[RuleProfile]) -> list[Rule]:
    """Sort rules by descending rejection rate per unit cost. Rules that rejected nothing come last, cheapest first."""
    ranked = sorted(
        profiles,
        key=lambda profile: (
            -profile.rejection_rate / max(profile.nanoseconds, 1),
            profile.nanoseconds,
        ),
    )
    for rule, nanoseconds, rate in ranked:
        _log.info(
            "Rule %s rejects %.1f%% at %.0f microseconds a text",
            rule.name,
            100 * rate,
            nanoseconds / 1000,
        )
    return [profile.rule for profile in ranked]


def apply_rules(
    docs: DataFrame, ordered: Sequence[Rule], measures: Sequence[str] = ()
) -> DataFrame:
    """Add `kept`, `rejected_by` (the name of the first rejecting rule) and the metric columns named in `measures`.

    Each row is evaluated independently on its full text, so duplicate rows get the same result. Null text is
    treated as empty.
    """
    schema = ", ".join(
        ["kept boolean", "rejected_by string", *(f"{name} long" for name in measures)]
    )
    return annotate_documents(docs, partial(_evaluate_text, ordered, measures), schema)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = QUALITY_RULES,
    measures: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Run `apply_rules` with the rules in the lowest-cost order for these documents.

    The order depends on timings, so `rejected_by` may differ between runs for a text that fails several rules.
    """
    return apply_rules(
        docs,
        order_rules_by_efficiency(profile_rules(docs, rules, sample_rows)),
        measures,
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = QUALITY_RULES
) -> DataFrame:
    """Return the documents that pass every rule, preserving the input schema."""
    packed = docs.select(F.struct("*").alias("row"), "text")
    return evaluate_quality(packed, rules).filter("kept").select("row.*")


def learn_insults(
    docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS
) -> list[str]:
    """Return words that occur almost only in toxic texts, to extend the `abusive` rule to the corpus's languages.

    `labels` has columns `doc_id` and `toxic` (0 or 1). Reads the full texts of a uniform sample of at most
    `labelled_rows` ids. Null ids and labels are ignored, and an id with both labels counts as toxic. Toxic uses
    are deduplicated by the next previously unseen word in the text, so duplicates of one toxic text do not cause
    its ordinary words to be classified as insults.
    """
    labels_by_id = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.expr("max(toxic) > 0 AS is_toxic"))
    )
    sample = labels_by_id.orderBy(F.xxhash64("doc_id", F.lit(_SEED)), "doc_id").limit(
        labelled_rows
    )
    normalized_text = F.translate(
        text_or_empty(), ascii_uppercase + punctuation, ascii_lowercase
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    tokenized = labelled.select(
        "is_toxic", F.array_distinct(extract_words(normalized_text)).alias("word")
    )
    with_next_word = tokenized.withColumn(
        "next", F.expr("slice(array_append(word, ''), 2, size(word))")
    )
    word_pairs = with_next_word.select(
        "is_toxic", F.inline_outer(F.arrays_zip("word", "next"))
    )
    word_counts = word_pairs.groupBy("word").agg(
        F.expr("count(DISTINCT if(is_toxic, next, NULL)) AS n_toxic"),
        F.expr("count_if(NOT is_toxic) AS n_other"),
    )
    insults = word_counts.filter(
        f"n_toxic >= greatest({_MIN_TOXIC_USES}, {_MIN_ODDS} * n_other)"
    )
    return sorted(word for (word,) in insults.select("word").collect())


def _profile_rules_on_text(rules: Sequence[Rule], text: str) -> dict:
    trials = []
    for rule in rules:
        metrics = TextMetrics(text)
        start_ns = time.thread_time_ns()
        rejected = rule.rejects(metrics)
        trials.append(
            {"nanoseconds": time.thread_time_ns() - start_ns, "rejected": int(rejected)}
        )
    return {"trials": trials}


def _evaluate_text(ordered: Sequence[Rule], wanted: Sequence[str], text: str) -> dict:
    metrics = TextMetrics(text)
    rejected_by = next((rule.name for rule in ordered if rule.rejects(metrics)), None)
    return {"kept": rejected_by is None, "rejected_by": rejected_by} | {
        name: metrics[name] for name in wanted
    }
