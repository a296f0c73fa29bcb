"""Wide spend statistics: the same aggregates for many overlapping segments of a customer's purchases.

For a segment with no purchases, every aggregate is null, including the count.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from cardmill.functions.codes import CARD_TYPES, MERCHANT_GROUPS, PRODUCT_TYPES
from cardmill.functions.numbers import to_cents
from cardmill.functions.sql_text import literal, named_columns
from cardmill.operators.skew import repartition_by_row_count


class Part(NamedTuple):
    """A purchase segment, defined by the column values to match and the suffix for its feature names."""

    suffix: str
    values: Mapping[str, str]
    has_last_date: bool = False

    def within(self, scope: "Part") -> "Part":
        return Part(
            self.suffix + scope.suffix,
            {**self.values, **scope.values},
            self.has_last_date,
        )


OVERALL_SEGMENT = Part("", {})
SEGMENTS = tuple(
    Part(f"_{column}_{value.lower()}", {column: value}, has_last_date=True)
    for column, values in (
        ("merchant_group", MERCHANT_GROUPS),
        ("sub_prod_type", PRODUCT_TYPES),
    )
    for value in values
)
CARD_TYPE_SEGMENTS = tuple(
    Part(f"_{card_type.lower()}", {"card_type": card_type}) for card_type in CARD_TYPES
)

_MAX_SEGMENTS = 63


def compute_spend_stats(
    purchases: DataFrame,
    keys: Sequence[str],
    segments: Sequence[Part] = (OVERALL_SEGMENT,),
    tag: str = "",
    n_rows: int = 0,
) -> DataFrame:
    """Compute the count, sum, max, min and mean of `amount` and the latest `sales_date` per key and segment.

    `tag` is inserted into the column names, e.g. '_ol' in `sum_ol_amt`. Purchases are pre-aggregated by
    segment bitmask, so the shuffle carries only a few dozen narrow rows per key rather than wide rows.
    `n_rows`, an upper bound on the purchase count, is used to limit how many wide rows each task builds.
    """
    bitmask_df = purchases.select(
        *keys,
        "sales_date",
        *named_columns(
            cents=to_cents("amount"), parts=_build_segment_bitmask(segments)
        ),
    )
    partial_agg_df = bitmask_df.groupBy(*keys, "parts").agg(
        *named_columns(
            n="count(*)",
            total="sum(cents)",
            top="max(cents)",
            low="min(cents)",
            last="max(sales_date)",
        )
    )
    agg_exprs = {}
    for bit, segment in enumerate(segments):
        agg_exprs |= _build_stat_exprs(segment, f"parts & {1 << bit}L != 0", tag)
    return (
        repartition_by_row_count(partial_agg_df, keys, n_rows)
        .groupBy(*keys)
        .agg(*named_columns(**agg_exprs))
    )


def compute_segment_stats(
    purchases: DataFrame, keys: Sequence[str], tag: str = "", n_rows: int = 0
) -> DataFrame:
    """Compute spend statistics overall and for each merchant group and product type."""
    return compute_spend_stats(
        purchases, keys, (OVERALL_SEGMENT, *SEGMENTS), tag, n_rows
    )


def compute_card_type_stats(
    purchases: DataFrame, keys: Sequence[str], n_rows: int = 0
) -> DataFrame:
    """Compute the statistics of `compute_segment_stats` across all cards and for each `card_type`."""
    segments = [
        segment.within(scope)
        for scope in (OVERALL_SEGMENT, *CARD_TYPE_SEGMENTS)
        for segment in (OVERALL_SEGMENT, *SEGMENTS)
    ]
    return compute_spend_stats(purchases, keys, segments, n_rows=n_rows)


def _build_segment_bitmask(segments: Sequence[Part]) -> str:
    """Build a SQL expression for a bitmask with one bit set for each segment a purchase belongs to."""
    if len(segments) > _MAX_SEGMENTS:
        raise ValueError(
            f"At most {_MAX_SEGMENTS} parts fit the membership mask, not {len(segments)}"
        )

    def get_match_mask(column: str, value: str | None) -> int:
        return sum(
            1 << bit
            for bit, segment in enumerate(segments)
            if segment.values.get(column, value) == value
        )

    masks = [f"{(1 << len(segments)) - 1}L"]
    for column in sorted({column for segment in segments for column in segment.values}):
        values = sorted(
            {segment.values[column] for segment in segments if column in segment.values}
        )
        cases = " ".join(
            f"WHEN {literal(value)} THEN {get_match_mask(column, value)}L"
            for value in values
        )
        masks.append(f"CASE {column} {cases} ELSE {get_match_mask(column, None)}L END")
    return " & ".join(masks)


def _build_stat_exprs(segment: Part, predicate: str, tag: str) -> dict[str, str]:
    def build_agg_expr(function: str, column: str) -> str:
        return f"{function}(IF({predicate}, {column}, NULL))"

    count = build_agg_expr("sum", "n")
    total = f"{build_agg_expr('sum', 'total')} / 100"
    agg_exprs = {
        f"count{tag}_spending": count,
        f"sum{tag}_amt": total,
        f"max{tag}_amt": f"{build_agg_expr('max', 'top')} / 100",
        f"min{tag}_amt": f"{build_agg_expr('min', 'low')} / 100",
        f"avg{tag}_amt": f"{total} / {count}",
    }
    if segment.has_last_date:
        agg_exprs[f"last_date{tag}"] = build_agg_expr("max", "last")
    return {name + segment.suffix: expr for name, expr in agg_exprs.items()}
