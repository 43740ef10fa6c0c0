"""Customer- and order-level reports: RFM scores, repurchase intervals and identity resolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.columns import flag
from marketloom.functions.numbers import (
    MONEY_TOTAL_TYPE,
    money_or_zero,
    truncating_divide,
)
from marketloom.functions.orders import DELIVERED_AT, PURCHASED_AT
from marketloom.functions.times import date_of, floor_days_between
from marketloom.operators.components import connected_components
from marketloom.operators.distributions import unpivot_columns
from marketloom.operators.enrich import get_customer_purchases, sum_payments_by_order
from marketloom.operators.joins import lookup_join
from marketloom.operators.ordered import (
    has_large_group,
    max_preceding,
    with_window_aggregates,
    sum_preceding,
)
from marketloom.operators.quantiles import rank_distinct_values, value_at
from marketloom.runtime import materialize
from marketloom.sources.shop import Source, open_shop

SCORE_LEVELS = 5


def get_purchases_with_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return one row per order that has a customer and purchase time, with its total payment."""
    return get_customer_purchases(orders).join(
        sum_payments_by_order(payments), "order_id", "left"
    )


def compute_rfm_metrics(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return ``customer_id, recency_days, frequency, monetary`` for each customer.

    Recency is measured from the latest purchase date across all customers.
    """
    customer_totals = materialize(
        get_purchases_with_payments(orders, payments)
        .groupBy("customer_id")
        .agg(
            date_of(F.max(PURCHASED_AT)).alias("last_day"),
            F.count("*").alias("frequency"),
            money_or_zero(F.sum("payment_value")).alias("monetary"),
        )
    )
    (as_of_date,) = customer_totals.agg(F.max("last_day")).first()
    recency = F.datediff(F.lit(as_of_date), "last_day").alias("recency_days")
    return customer_totals.select("customer_id", recency, "frequency", "monetary")


def score_customers(rfm_metrics: DataFrame, levels: int = SCORE_LEVELS) -> DataFrame:
    """Score each RFM metric from 1 to ``levels`` by the share of customers ranking strictly lower.

    Only the score thresholds are needed, so customers are compared with a few exact order
    statistics instead of being ranked individually. Ties get the same score.
    """
    score_inputs = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    values = unpivot_columns(
        rfm_metrics.withColumns(score_inputs), list(score_inputs), MONEY_TOTAL_TYPE
    )
    threshold_ranks = [
        truncating_divide(F.col("group_rows") * level - 1, levels)
        for level in range(1, levels)
    ]
    thresholds = dict(
        rank_distinct_values(values, ["column_name"])
        .groupBy("column_name")
        .agg(F.array(*map(value_at, threshold_ranks)))
        .collect()
    )
    return rfm_metrics.withColumns(
        {
            name: sum(
                (flag(metric > threshold) for threshold in thresholds.get(name, [])),
                F.lit(1),
            )
            for name, metric in score_inputs.items()
        }
    )


def compute_repurchase_intervals(orders: DataFrame) -> DataFrame:
    """Number each customer's orders and compute days since the previous purchase and delivery.

    Purchases and deliveries are combined into one event timeline per customer, so the latest
    delivery before each purchase can be found with a running maximum instead of a self-join
    on orders.
    """
    purchases = materialize(get_customer_purchases(orders, DELIVERED_AT))
    valid_delivered_at = F.when(
        F.col(DELIVERED_AT) > F.col(PURCHASED_AT), F.col(DELIVERED_AT)
    )
    # Deliveries get position 0 and purchases 1, so deliveries sort first on timestamp ties.
    event = F.posexplode(F.array(valid_delivered_at, PURCHASED_AT)).alias(
        "bought", "moment"
    )
    timeline = purchases.select("order_id", "customer_id", event).filter(
        F.isnotnull("moment")
    )
    is_purchase = F.col("bought") == 1
    windowed = with_window_aggregates(
        timeline,
        ["customer_id"],
        ["moment", "bought", "order_id"],
        {
            "earlier_orders": sum_preceding("bought"),
            "last_purchase": max_preceding(F.when(is_purchase, F.col("moment"))),
            "last_delivery": max_preceding(F.when(~is_purchase, F.col("moment"))),
        },
        split=has_large_group(purchases, "customer_id"),
    )
    return windowed.filter(is_purchase).select(
        "order_id",
        "customer_id",
        (F.col("earlier_orders") + 1).alias("order_number"),
        floor_days_between("last_purchase", "moment").alias("days_since_purchase"),
        floor_days_between("last_delivery", "moment").alias("days_since_delivery"),
    )


def link_accounts(customers: DataFrame) -> DataFrame:
    """Return ``customer_id, identity``, assigning the same identity to linked accounts.

    Accounts are linked directly or transitively by ``customer_unique_id``. Only accounts with
    several such IDs create transitive links, so connected components runs on those few edges
    between IDs rather than on all accounts.
    """
    valid_customers = customers.filter(F.isnotnull("customer_id"))
    accounts = materialize(
        valid_customers.groupBy("customer_id").agg(
            F.min("customer_unique_id").alias("node")
        )
    )
    edges = lookup_join(
        valid_customers.select("customer_id", "customer_unique_id"),
        accounts,
        "customer_id",
    )
    components = connected_components(edges, "customer_unique_id", "node")
    identity = F.coalesce(
        F.concat(F.lit("person:"), F.coalesce("root", "node")),
        F.concat(F.lit("account:"), "customer_id"),
    )
    return lookup_join(accounts, components, "node").select(
        "customer_id", identity.alias("identity")
    )


def group_accounts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each account with its group's minimum ID, account count and distinct order count."""
    accounts = materialize(link_accounts(customers))
    order_counts = (
        orders.join(accounts, "customer_id")
        .groupBy("identity")
        .agg(F.count_distinct("order_id").alias("group_orders"))
    )
    groups = (
        accounts.groupBy("identity")
        .agg(F.min("customer_id").alias("group_id"), F.count("*").alias("accounts"))
        .join(order_counts, "identity", "left")
        .fillna({"group_orders": 0})
    )
    return lookup_join(accounts, groups, "identity").drop("identity")


def customer_rfm_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    shop = open_shop(spark, source)
    return score_customers(compute_rfm_metrics(shop.orders, shop.payments))


def repurchase_intervals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's order sequence with days since the previous purchase and delivery."""
    return compute_repurchase_intervals(open_shop(spark, source).orders)


def customer_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group accounts by resolved identity so retention can be measured per person."""
    shop = open_shop(spark, source)
    return group_accounts(shop.customers, shop.orders)
