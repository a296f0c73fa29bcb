"""Groups of customers linked by shared cards."""

from pyspark.sql import DataFrame, SparkSession

from cardmill.functions.numbers import sum_money
from cardmill.functions.sql_text import named_columns
from cardmill.operators.filters import drop_missing
from cardmill.operators.graph import connected_components
from cardmill.operators.joins import union_by_name
from cardmill.operators.skew import skew_aware_join
from cardmill.sources.tables import read_table
from cardmill.workspace import materialize


def linked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into connected components by shared cards, with each group's size and shopping limit.

    The group ID is the lowest customer ID in the group. Each cardholder gets one edge to the card's lowest
    customer ID, which yields the same components as generating an edge for every pair of holders.
    """
    cards_df = drop_missing(read_table(spark, data_dir, "cards"), "customer_id")
    cardholders_df = drop_missing(cards_df, "card_no")
    card_owners_df = cardholders_df.groupBy("card_no").agg(
        *named_columns(owner="min(customer_id)", card_limit="max(limit_shop)")
    )
    edges_df = skew_aware_join(
        cardholders_df, card_owners_df, ["card_no"], "inner"
    ).select("customer_id", "owner")
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "customer_id"
    )

    owned_cards_df = card_owners_df.withColumnRenamed("owner", "customer_id")
    by_customer = union_by_name(
        [cards_df.select("customer_id"), owned_cards_df]
    ).groupBy("customer_id")
    members_df = materialize(
        by_customer.agg(
            *named_columns(n_cards="count(card_no)", card_limit="sum(card_limit)")
        )
        .join(components_df, "customer_id", "left")
        .selectExpr("*", "coalesce(component, customer_id) AS group_id")
    )
    group_totals_df = members_df.groupBy("group_id").agg(
        *named_columns(
            group_customers="count(*)",
            group_cards="sum(n_cards)",
            group_limit_shop=sum_money("card_limit"),
        )
    )
    return skew_aware_join(
        members_df.select("customer_id", "group_id"),
        group_totals_df,
        ["group_id"],
        "left",
    )
