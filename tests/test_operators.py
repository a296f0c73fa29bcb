"""Test the generic operators against brute-force results, in a session that splits small tables into many partitions."""

import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardmill.errors import DataCheckError
from cardmill.operators.graph import connected_components
from cardmill.operators.joins import assemble_features, join_as_of
from cardmill.operators.quantiles import describe_values, exact_quantiles
from cardmill.operators.ranking import with_running_totals, with_rank
from cardmill.operators.trailing import (
    TrailingAggregate,
    add_trailing_features,
    add_missing_months,
)
from cardmill.operators.validation import StageRowCounter, check_row_preservation
from cardmill.sources.tables import create_local_df
from tests.compare import to_sorted_tuples

few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)
groups = st.sampled_from(["big", "big", "big", "small", None])


@few_examples
@given(
    st.dictionaries(
        st.tuples(groups, st.integers(-500, 500)), st.integers(-9, 9), min_size=40
    )
)
def test_running_totals_match_brute_force_sums(strained_spark, amounts):
    df = create_local_df(
        strained_spark,
        [(*key, n) for key, n in amounts.items()],
        "g string, at int, n long",
    )
    result = with_running_totals(df, ["g"], [F.desc("at")], ["n"]).collect()
    assert len(result) == len(amounts)
    for row in result:
        group_amounts = {at: n for (group, at), n in amounts.items() if group == row.g}
        assert row.n_through == sum(
            n for at, n in group_amounts.items() if at >= row.at
        )
        assert row.n_total == sum(group_amounts.values())


def test_ranks_are_consecutive_across_partitions(strained_spark):
    ranked_df = with_rank(strained_spark.range(1000), [], [F.desc("id")], "place")
    assert to_sorted_tuples(ranked_df) == [(i, 1000 - i) for i in range(1000)]


QUANTILE_METHODS = {
    "full sort": lambda df, probabilities, **kwargs: exact_quantiles(
        df, ["place"], "value", probabilities, **kwargs
    ),
    "sort near the ranks": lambda df, probabilities, **kwargs: describe_values(
        df, probabilities, 10**9, **kwargs
    ),
    "sort in a task": lambda df, probabilities, **kwargs: describe_values(
        df, probabilities, 0, **kwargs
    ),
}


@pytest.mark.parametrize("method", QUANTILE_METHODS)
@settings(few_examples, max_examples=2)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 2), st.none() | st.integers(-20, 20) | st.floats(-1e30, 1e30)
        ),
        min_size=30,
    )
)
@example([(size, i - 9) for size in range(1, 102) for i in range(size)])
@example([(0, 5 + i * 1e-9) for i in range(50)] + [(1, None)])
def test_quantiles_match_in_memory_percentiles(strained_spark, method, pairs):
    df = create_local_df(strained_spark, pairs, "place int, value double")
    values_by_group = defaultdict(list)
    for group, value in sorted(
        (pair for pair in pairs if pair[1] is not None), key=lambda pair: pair[1]
    ):
        values_by_group[group].append(value)
    percentiles = [0, 7, 25, 50, 90, 100]

    def compute_quantiles(interpolate):
        probabilities = {
            f"p{percentile}": percentile / 100 for percentile in percentiles
        }
        quantiles_df = QUANTILE_METHODS[method](
            df, probabilities, interpolate=interpolate
        )
        return {
            group: quantiles
            for group, *quantiles in quantiles_df.dropna(subset="p0").collect()
        }

    def get_nearest_rank_quantiles(values):
        return [
            values[max(math.ceil(percentile * len(values) / 100) - 1, 0)]
            for percentile in percentiles
        ]

    interpolated = {
        group: list(np.percentile(values, percentiles))
        for group, values in values_by_group.items()
    }
    assert compute_quantiles(True) == {
        group: pytest.approx(values, rel=1e-12)
        for group, values in interpolated.items()
    }
    assert compute_quantiles(False) == {
        group: get_nearest_rank_quantiles(values)
        for group, values in values_by_group.items()
    }


@pytest.mark.parametrize("within", [None, 1, 7])
def test_as_of_join_matches_latest_state(spark, within):
    events = list(itertools.product([1, 2, 3], range(-30, 30)))
    states = random.Random(within).sample(events[:120], 25)
    states_df = create_local_df(
        spark, [(key, at, at) for key, at in states], "key int, at long, since long"
    )
    result_df = join_as_of(
        create_local_df(spark, events, "key int, at long"),
        states_df,
        ["key"],
        "at",
        within,
    )

    def get_latest_state(key, at):
        candidates = [
            since
            for state_key, since in states
            if state_key == key and 0 <= at - since <= (within or 99)
        ]
        return max(candidates, default=None)

    assert to_sorted_tuples(result_df) == [
        (key, at, get_latest_state(key, at)) for key, at in events
    ]


@pytest.mark.parametrize(
    "links",
    [
        pytest.param([], id="no links"),
        pytest.param(list(itertools.pairwise(range(300))), id="rising chain"),
        pytest.param(
            list(itertools.pairwise(random.Random(1).sample(range(300), 300))),
            id="shuffled chain",
        ),
        pytest.param(
            [(999, leaf) for leaf in range(-50, 50)] + [(7, 7), (999, 3)],
            id="star with a high hub",
        ),
        pytest.param(
            np.random.default_rng(2).integers(0, 200, (120, 2)).tolist(), id="random"
        ),
    ],
)
def test_connected_components_match_naive_union_find(spark, links):
    labels = {node: node for edge in links for node in edge}
    for endpoints in links:
        min_label, max_label = sorted(labels[node] for node in endpoints)
        labels = {
            node: min_label if label == max_label else label
            for node, label in labels.items()
        }
    result_df = connected_components(create_local_df(spark, links, "a long, b long"))
    assert to_sorted_tuples(result_df) == sorted(
        (node, label) for node, label in labels.items() if node != label
    )


def test_long_chain_forms_single_component(spark):
    result_df = connected_components(spark.range(20_000).selectExpr("id", "id + 1"))
    assert to_sorted_tuples(result_df.groupBy("component").count()) == [(0, 20_000)]


def test_missing_months_do_not_extend_trailing_window(spark):
    monthly_df = create_local_df(
        spark, [(1, 10, 5), (1, 14, 7)], "customer_id long, month int, x int"
    )
    features = {
        "recent": TrailingAggregate("sum", "x", "m1_m3"),
        "older": TrailingAggregate("sum", "x", "m4_m6"),
    }
    rows = add_trailing_features(add_missing_months(monthly_df), features).collect()
    by_month = {row.month: (row.recent, row.older) for row in rows}
    assert sorted(row.month for row in rows) == list(range(10, 20))
    assert [by_month[month] for month in (12, 13, 14, 16, 19)] == [
        (5, None),
        (None, 5),
        (7, 5),
        (7, None),
        (None, 7),
    ]


def test_row_counter_omits_pending_counts_after_timeout(spark):
    counter = StageRowCounter()
    df = counter.watch("late", spark.range(5))
    assert counter.result(patience_seconds=0.1) == {}
    df.collect()
    assert counter.result() == {"late": 5}


def test_duplicate_join_key_fails_row_preservation_check(spark):
    spine_df = create_local_df(spark, [(1,), (None,)], "key int")
    joined_df = assemble_features(
        spine_df,
        [create_local_df(spark, [(None, 1), (None, 2)], "key int, x int")],
        ["key"],
    )
    with pytest.raises(DataCheckError, match="2 rows into 3"):
        check_row_preservation(spine_df, joined_df, "the test")
