"""Instalment cash flow and seller payout reports. Allocations preserve totals to the cent."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.functions.numbers import (
    MONEY_TOTAL_TYPE,
    money_or_zero,
    truncating_divide,
)
from marketloom.functions.orders import price_with_freight
from marketloom.functions.times import month_number, format_month
from marketloom.operators.enrich import get_purchase_months
from marketloom.operators.joins import lookup_join, union_by_name
from marketloom.operators.ordered import (
    has_large_group,
    max_preceding,
    count_preceding,
    with_window_aggregates,
    sum_preceding,
    sum_over_group,
)
from marketloom.runtime import materialize
from marketloom.sources.shop import Source, open_shop

CENT = Decimal("0.01")


def schedule_instalments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the ``billed``, ``due`` and ``outstanding`` amounts over time.

    Instalments are due monthly from the purchase month, and the first includes the rounding
    remainder. Every payment has at least one instalment. Each row covers ``months`` months starting
    at ``month``, and spans several when no plan starts or ends. Payments for unknown or undated
    orders have a null month.
    """
    num_instalments = F.greatest(F.col("payment_installments").cast("bigint"), F.lit(1))
    valid_payments = payments.filter(F.isnotnull("payment_value")).withColumn(
        "plan", num_instalments
    )
    plans = materialize(
        lookup_join(valid_payments, get_purchase_months(orders), "order_id")
        .groupBy(month_number("month").alias("start"), "plan")
        .agg(
            F.sum("payment_value").alias("total"),
            F.sum(_divide_to_cents(F.col("payment_value"), F.col("plan"))).alias(
                "regular"
            ),
        )
    )
    total = money_or_zero(F.sum("total"))
    undated = plans.filter(F.isnull("start")).groupBy("start")
    undated = undated.agg(total.alias("billed"), total.alias("due"))
    month_index = F.col("start") - 1
    month = F.format_string(
        "%04d-%02d", truncating_divide(month_index, 12), month_index % 12 + 1
    )
    return (
        union_by_name(
            [_build_monthly_intervals(plans.filter(F.isnotnull("start"))), undated]
        )
        .orderBy("start")
        .select(
            F.when(F.isnotnull("start"), month).alias("month"),
            "months",
            *[
                money_or_zero(amount).alias(amount)
                for amount in ("billed", "due", "outstanding")
            ],
        )
    )


def _build_monthly_intervals(plans: DataFrame) -> DataFrame:
    """Build intervals of constant monthly amounts from three deltas per plan of any length."""
    start, total, regular, num_instalments = map(
        F.col, ("start", "total", "regular", "plan")
    )
    first_instalment = total - regular * (num_instalments - 1)

    def make_delta(month: Column, billed: Column, due: Column) -> Column:
        amounts = billed.cast(MONEY_TOTAL_TYPE).alias("billed"), due.cast(
            MONEY_TOTAL_TYPE
        ).alias("due")
        return F.struct(month.cast("bigint").alias("at"), *amounts)

    plan_deltas = F.array(
        make_delta(start, total, first_instalment),
        make_delta(start + 1, -total, regular - first_instalment),
        make_delta(start + num_instalments, F.lit(0), -regular),
    )
    deltas = plans.select(F.inline(plan_deltas)).groupBy("at")
    deltas = deltas.agg(F.sum("billed").alias("billed"), F.sum("due").alias("due"))
    window_aggs = {
        "start": max_preceding("at"),
        "monthly_billed": sum_preceding("billed"),
        "monthly_due": sum_preceding("due"),
        "backdated": sum_preceding((F.col("billed") - F.col("due")) * F.col("at")),
    }
    months = F.col("at") - start
    billed = F.col("monthly_billed")
    due = F.col("monthly_due")
    return (
        with_window_aggregates(deltas, [], ["at"], window_aggs)
        .filter(start.isNotNull())
        .select(
            start,
            months.alias("months"),
            (billed * months).alias("billed"),
            (due * months).alias("due"),
            ((billed - due) * F.col("at") - F.col("backdated")).alias("outstanding"),
        )
    )


def allocate_payments(items: DataFrame, paid_orders: DataFrame) -> DataFrame:
    """Allocate each order's ``payment_value`` as a ``payout`` per seller, pro rata by ``revenue``.

    Only sellers with positive revenue in the order are included; if there are none, all its sellers
    get equal shares. Each payout is the difference between two rounded cumulative shares, and
    payments without a seller go to a null seller, so payouts sum exactly to the amount paid.
    """
    valid_items = items.filter(F.isnotnull("order_id") & F.isnotnull("seller_id"))
    seller_revenue = valid_items.groupBy("order_id", "seller_id").agg(
        F.sum(price_with_freight()).alias("revenue")
    )
    weight = F.greatest("revenue", F.lit(0))
    window_aggs = {
        "before": sum_preceding(weight),
        "whole": sum_over_group(weight),
        "place": count_preceding(),
        "sellers": sum_over_group(F.lit(1)),
    }
    is_skewed = has_large_group(valid_items, "order_id")
    has_revenue = F.col("whole") > 0
    weighted = with_window_aggregates(
        seller_revenue, ["order_id"], ["seller_id"], window_aggs, is_skewed
    )

    def prorate(preceding: Column, current: Column | int, total: Column) -> Column:
        paid = F.col("payment_value")
        return _divide_to_cents(paid * (preceding + current), total) - _divide_to_cents(
            paid * preceding, total
        )

    payout = F.when(has_revenue, prorate(F.col("before"), weight, F.col("whole")))
    payout = payout.otherwise(prorate(F.col("place"), 1, F.col("sellers")))
    allocations = lookup_join(
        weighted.filter((weight > 0) | ~has_revenue), paid_orders, "order_id"
    )
    unallocated = paid_orders.filter(F.isnotnull("payment_value")).join(
        valid_items.select("order_id").distinct(), "order_id", "left_anti"
    )
    return union_by_name(
        [
            allocations.withColumn("payout", money_or_zero(payout)).drop(*window_aggs),
            unallocated.withColumn("payout", money_or_zero("payment_value")),
        ]
    )


def sum_payouts(items: DataFrame, payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Sum allocated payments per seller and purchase month. Unknown orders have a null month."""
    order_totals = payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("payment_value")
    )
    return (
        allocate_payments(
            items, order_totals.join(get_purchase_months(orders), "order_id", "full")
        )
        .groupBy("seller_id", "month")
        .agg(
            F.count("order_id").alias("orders"),
            money_or_zero(F.sum("revenue")).alias("item_revenue"),
            money_or_zero(F.sum("payout")).alias("payout"),
        )
        .withColumn("month", format_month("month"))
    )


def _divide_to_cents(amount: Column, divisor: Column) -> Column:
    """Divide ``amount`` by ``divisor``, truncating to whole cents."""
    return truncating_divide(amount * 100, divisor) * F.lit(CENT)


def instalment_cash_flow(spark: SparkSession, source: Source) -> DataFrame:
    """Report monthly cash flow from instalment plans and the outstanding customer balance."""
    shop = open_shop(spark, source)
    return schedule_instalments(shop.payments, shop.orders)


def seller_payouts(spark: SparkSession, source: Source) -> DataFrame:
    """Report each seller's monthly share of actual payments alongside their item revenue."""
    shop = open_shop(spark, source)
    return sum_payouts(shop.items, shop.payments, shop.orders)
