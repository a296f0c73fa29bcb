"""URL filtering against any number of allow and block rules, using a sort-merge range join.

Hosts are keyed by their reversed labels, so `www.example.com` has the key `com.example.www.`, and a rule for
`example.com` and its subdomains is the interval of all keys with the prefix `com.example.`. These intervals are
either nested or disjoint, so a single sweep over rules and URLs in key order, with a stack of open intervals,
finds every rule that matches a URL's host.

The key space is split into balanced range partitions, and a single host may span several of them. Each rule is
replicated to every partition that its interval overlaps, so the rules are neither broadcast nor collected.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.llm.text import lower_ascii
from cardmill.operators.joins import union_by_name
from cardmill.settings import SHUFFLE_PARTITIONS

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
# Matches the userinfo before the host, and the trailing dot and port after it.
_HOST_STRIP_PATTERN = r"(?s)^.*@|\.?(:\d*)?\z"
_SAMPLES_PER_SLICE = 32
_MAX_SAMPLES = 200_000


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the matched `rule` and the `verdict` for each row of `pages` (`page_id`, `url`).

    A row of `rules` (`host`, `path`, `verdict`) matches URLs on its host or any subdomain whose path starts with
    the rule's path. The longest rule takes precedence; ties go to a blocking rule, then to the longer host.

    `rule` is null if no rule matches the URL as written. If a rule matches after normalization (stripping the
    userinfo, port and trailing dot, and using `/` for an empty path), its verdict applies; otherwise `default` does.
    A null URL, or one without `://`, has an empty host and path. Rules without a host are ignored, a null rule path
    matches every path, any verdict other than `allow` blocks, and duplicate rules count once.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(
            f"The default verdict must be {ALLOW} or {BLOCK}, not {default}."
        )
    n_partitions = SHUFFLE_PARTITIONS.of(pages.sparkSession)
    probes = _build_url_probes(pages)
    intervals = _build_rule_intervals(rules)
    boundaries = _sample_range_boundaries(probes, n_partitions)

    @F.arrow_udf("int")
    def get_partition_id(range_keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(boundaries, range_keys.to_numpy(zero_copy_only=False)),
            pa.int32(),
        )

    replicated_rules = intervals.withColumn(
        "slice",
        F.explode(F.sequence(get_partition_id("key"), get_partition_id("key_after"))),
    )
    events = union_by_name(
        [probes.withColumn("slice", get_partition_id("place")), replicated_rules]
    ).drop("place", "key_after")
    sorted_events = events.repartitionById(n_partitions, "slice").sortWithinPartitions(
        "key", F.isnull("blocks")
    )
    evaluated = sorted_events.mapInArrow(
        _sweep, "page_id long, host string, path string, rule string, blocks boolean"
    )
    verdict = (
        F.when(F.isnull("blocks"), default)
        .when(F.col("blocks"), BLOCK)
        .otherwise(ALLOW)
    )
    return evaluated.withColumn("verdict", verdict).drop("blocks")


def _build_url_probes(pages: DataFrame) -> DataFrame:
    """Parse the URLs, adding the host `key` and `place`, a range key salted to differ between pages of one host."""
    url = F.coalesce(F.make_valid_utf8("url"), F.lit(""))
    host = lower_ascii(F.regexp_extract(url, _URL_PATTERN, 1))
    path = F.regexp_extract(url, _URL_PATTERN, 2)
    parsed = pages.select(
        F.col("page_id").cast("long"), host.alias("host"), path.alias("path")
    )
    keyed = parsed.withColumn("key", _reverse_host_key(F.col("host")))
    return keyed.withColumn(
        "place", F.concat("key", F.lit("\0"), F.hex(F.xxhash64("page_id", "path")))
    )


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Deduplicate the rules and add the half-open key interval that each covers, from `key` to `key_after`."""
    grouped = rules.filter("host != ''").groupBy(
        lower_ascii(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    keyed = grouped.agg(F.bool_or(~F.col("verdict").eqNullSafe(ALLOW)).alias("blocks"))
    keyed = keyed.withColumn("key", _reverse_host_key(F.col("host")))
    # Every key ends in ".", and "/" is the next ASCII character, which gives an exclusive upper bound.
    return keyed.withColumn("key_after", F.regexp_replace("key", r"\.\z", "/"))


def _reverse_host_key(host: Column) -> Column:
    labels = F.split(F.regexp_replace(host, _HOST_STRIP_PATTERN, ""), r"\.")
    return F.concat(F.array_join(F.reverse(labels), "."), F.lit("."))


def _sample_range_boundaries(probes: DataFrame, n_partitions: int) -> np.ndarray:
    """Estimate balanced range partition boundaries from a bounded sample of URLs. They affect only load balancing."""
    sample_size = min(_SAMPLES_PER_SLICE * n_partitions, _MAX_SAMPLES)
    sample = probes.select("place").sample(
        fraction=min(1.0, sample_size / max(probes.count(), 1)), seed=0
    )
    range_keys = sorted(range_key for (range_key,) in sample.collect())
    return np.array(
        [
            range_keys[i * len(range_keys) // n_partitions]
            for i in range(1, n_partitions)
            if range_keys
        ],
        object,
    )


class _Rule(NamedTuple):
    host: str
    path: str
    blocks: bool

    def fits_as_written(self, host: str, path: str) -> bool:
        return f".{host}".endswith(f".{self.host}") and path.startswith(self.path)


class _HostRuleIndex:
    """The rules of one host interval, indexed by path. A lookup checks one prefix per distinct rule path length."""

    def __init__(self, key: str) -> None:
        self.key = key
        self._by_path: dict[str, list[_Rule]] = {}
        self._lengths: set[int] = set()

    def add(self, rule: _Rule) -> None:
        self._by_path.setdefault(rule.path, []).append(rule)
        self._lengths.add(len(rule.path))

    def fitting(self, path: str) -> Iterator[_Rule]:
        for length in self._lengths:
            yield from self._by_path.get(path[:length], ())


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    host_stack: list[_HostRuleIndex] = []
    for batch in batches:
        rule_names, blocked_flags = [], []
        columns = (
            batch[name].to_pylist() for name in ("key", "host", "path", "blocks")
        )
        for key, host, path, blocks in zip(*columns, strict=True):
            while host_stack and not key.startswith(host_stack[-1].key):
                host_stack.pop()
            if blocks is None:
                rule_name, is_blocked = _match_url_rule(host_stack, host, path)
                rule_names.append(rule_name)
                blocked_flags.append(is_blocked)
                continue
            if not host_stack or host_stack[-1].key != key:
                host_stack.append(_HostRuleIndex(key))
            host_stack[-1].add(_Rule(host, path, blocks))
        pages = batch.filter(batch["blocks"].is_null()).select(
            ["page_id", "host", "path"]
        )
        pages_with_rule = pages.append_column(
            "rule", pa.array(rule_names, batch["host"].type)
        )
        yield pages_with_rule.append_column(
            "blocks", pa.array(blocked_flags, pa.bool_())
        )


def _match_url_rule(
    host_stack: list[_HostRuleIndex], host: str, path: str
) -> tuple[str | None, bool | None]:
    """Return the name of the best matching rule and whether it blocks the URL.

    The name is None unless the rule matches the URL as written. Both values are None if no rule matches.
    """
    matches = [
        (
            rule.fits_as_written(host, path),
            len(rule.host) + len(rule.path),
            rule.blocks,
            len(rule.host),
            rule,
        )
        for rule_index in host_stack
        for rule in rule_index.fitting(path or "/")
    ]
    if not matches:
        return None, None
    matches_as_written, *_, rule = max(matches)
    return rule.host + rule.path if matches_as_written else None, rule.blocks
