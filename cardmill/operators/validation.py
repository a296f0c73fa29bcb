"""Per-stage row count metrics and checks for join fan-out."""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from threading import Thread

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cardmill.errors import DataCheckError
from cardmill.functions.sql_text import named_columns
from cardmill.operators.joins import union_by_name

StageObserver = Callable[[str, DataFrame], DataFrame]


class StageRowCounter:
    """Collects row counts at named stages of a plan during execution, without an extra pass over the data.

    The counts are intended for logging: a retried task may be counted twice, and a stage that
    Spark optimizes away is omitted.
    """

    def __init__(self) -> None:
        self._observations: list[tuple[str, Observation]] = []
        self.n_columns: dict[str, int] = {}

    def watch(self, stage: str, rows: DataFrame) -> DataFrame:
        """Return `rows` with an observation that adds to the row count of `stage` on first execution."""
        observation = Observation()
        self._observations.append((stage, observation))
        self.n_columns[stage] = len(rows.columns)
        return rows.observe(observation, F.expr("count(*) AS n"))

    def result(self, patience_seconds: float = 60) -> dict[str, int]:
        """Return the counts after the plan has run. Uses a timeout because Spark may drop listener events under load."""
        counts: Counter[str] = Counter()

        def collect_counts() -> None:
            for stage, observation in self._observations:
                # Spark prunes branches that cannot produce rows, and fetching their metrics then raises.
                with suppress(Py4JJavaError):
                    counts[stage] += observation.get["n"]

        collector_thread = Thread(target=collect_counts, daemon=True)
        collector_thread.start()
        collector_thread.join(patience_seconds)
        return dict(counts)


def count_stage_rows(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return the exact `n_rows` and `n_columns` of each named `stage`, including empty ones."""
    return union_by_name(
        df.agg(
            *named_columns(
                stage=F.lit(stage), n_rows="count(*)", n_columns=F.lit(len(df.columns))
            )
        )
        for stage, df in stages.items()
    )


def unwatched(stage: str, rows: DataFrame) -> DataFrame:
    """No-op replacement for `StageRowCounter.watch`, used when row counts are not needed."""
    return rows


def find_fanout_keys(
    base_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return non-null `base_df` keys with multiple `lookup_df` matches, and how many rows a join would add."""
    duplicate_keys_df = (
        lookup_df.groupBy(*keys)
        .agg(*named_columns(n_matches="count(*)"))
        .filter("n_matches > 1")
    )
    base_counts_df = base_df.groupBy(*keys).agg(*named_columns(n_base_rows="count(*)"))
    return duplicate_keys_df.join(base_counts_df, list(keys)).selectExpr(
        "*", "n_base_rows * (n_matches - 1) AS extra_rows"
    )


def check_row_preservation(
    spine_df: DataFrame, assembled_df: DataFrame, description: str
) -> None:
    """Raise `DataCheckError` if the assembled row count differs from that of the base population."""
    expected = spine_df.count()
    actual = assembled_df.count()
    if actual != expected:
        raise DataCheckError(
            f"Assembling {description} turned {expected} rows into {actual}"
        )
