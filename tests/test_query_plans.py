"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from marketloom import plans, quality, recipes, reports
from marketloom.operators import baskets
from marketloom.operators.enrich import count_order_copies
from marketloom.operators.joins import lookup_join, deduplicate_by_key
from marketloom.runtime import Generations
from marketloom.sources.batch_table import BatchTable
from marketloom.streaming.event_log import EventLog
from marketloom.streaming.sessions import recompute_sessions, sessionize
from tests.building import parse_timestamp
from tests.comparing import assert_rows_equal


@pytest.fixture
def plan(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_splits_skewed_partitions(spark, plan, settings, how):
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    join_key = (
        F.when(F.col("id") % 3 == 0, 0)
        .otherwise(F.col("id"))
        .cast("string")
        .alias("key")
    )
    facts_df = spark.range(60_000, numPartitions=8).select(
        join_key, F.md5(F.col("id").cast("string")).alias("load")
    )
    lookup_df = deduplicate_by_key(
        facts_df.withColumnRenamed("load", "value"), "key", "value"
    )
    joined_df = (
        lookup_join(facts_df, lookup_df, "key", how)
        .groupBy("key")
        .agg(F.max("load"), F.max("value"))
    )
    joined_df.collect()
    assert "skew=true" in plan(joined_df)


@pytest.mark.parametrize(
    "job",
    [
        reports.delivery_performance_by_state,
        reports.delivery_time_histogram,
        reports.delivery_time_density,
        reports.payment_methods,
        reports.revenue_cube,
        reports.open_order_backlog,
        reports.products_bought_together,
        reports.seller_scorecard,
        reports.zip_prefix_locations,
        reports.delivery_survival,
        reports.revenue_bridge,
        reports.seller_payouts,
        quality.price_outliers,
        quality.value_counts,
        plans.order_file_audit,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(
    spark, awkward, plan, settings, job
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.search(
        "EvalPython|Cartesian|NestedLoop|Broadcast", plan(job(spark, awkward))
    )


def test_ranking_prunes_columns_and_avoids_global_sort(spark, awkward, plan):
    plan_text = plan(reports.revenue_by_category(spark, awkward))
    assert (
        "TakeOrderedAndProject(limit=20" in plan_text
        and "rangepartitioning" not in plan_text
    )
    assert (
        "struct<product_id:string,price:decimal(18,2),freight_value:decimal(18,2)>"
        in plan_text
    )


def test_top_products_per_category_applies_limit_before_shuffle(spark, awkward, plan):
    plan_text = plan(reports.top_products_per_category(spark, awkward))
    assert re.search(r"WindowGroupLimit .* 3, Partial", plan_text)


def test_date_range_uses_partition_pruning_and_predicate_pushdown(
    spark, awkward, plan, tmp_path
):
    plans.write_warehouse(spark, awkward, str(tmp_path))
    plan_text = plan(
        recipes.filter_date_range(
            spark, str(tmp_path), date(2023, 9, 2), date(2024, 1, 5)
        )
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*>= 2023-09\), [^]]*<= 2024-01\)", plan_text
    )
    assert "GreaterThanOrEqual(order_purchase_timestamp,2023-09-02T00:00)" in plan_text


def test_event_log_pushes_down_filter_for_days_around_batch(spark, plan, tmp_path):
    events_df = spark.createDataFrame(
        [(date(2024, 3, 1), "o1")], "day date, order_id string"
    )
    event_log = EventLog(BatchTable(spark, str(tmp_path), schema=events_df.schema))
    event_log.add(0, events_df)
    plan_text = plan(event_log.earlier(1, events_df, within_days=1))
    assert "In(day, [2024-02-29,2024-03-01,2024-03-02])" in plan_text


def test_reconciliation_uses_single_shuffle(spark, awkward, plan):
    assert plan(quality.payment_reconciliation(spark, awkward)).count("Exchange") == 1


@pytest.mark.parametrize(
    "job",
    [reports.monthly_payment_revenue, reports.monthly_item_revenue, reports.top_states],
)
def test_duplicate_orders_are_aggregated_before_join(spark, awkward, plan, job):
    last_join = plan(job(spark, awkward)).rpartition("Join")[2]
    assert re.search(
        r"keys=\[order_id#\d+, [^]]+\], functions=\[partial_count", last_join
    )


def test_hot_order_id_aggregates_to_one_row_per_month(spark):
    orders_df = spark.range(90_000).select(
        F.lit("hot").alias("order_id"), F.col("id") % 2
    )
    assert_rows_equal(
        count_order_copies(orders_df, orders_df[1]),
        [("hot", 0, 45_000), ("hot", 1, 45_000)],
    )


def test_page_rank_iteration_shuffles_edges_twice(spark, plan, settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    iteration_plans = []
    original_advance = Generations.advance
    monkeypatch.setattr(
        Generations,
        "advance",
        lambda self, df: iteration_plans.append(plan(df)) or original_advance(self, df),
    )
    baskets_df = spark.createDataFrame([(1, 1), (1, 2), (2, 2), (2, 3)], "b int, i int")
    baskets.page_rank(baskets.build_memberships(baskets_df, "b", "i"), tolerance=0.05)
    shuffles = re.findall(
        r"hashpartitioning\((\w+)#.*ENSURE_REQUIREMENTS.*\n(.*)", iteration_plans[-1]
    )
    assert [key for key, child in shuffles if "AS payment" not in child] == [
        "item",
        "basket",
    ]


def test_session_recompute_reads_only_days_near_late_purchase(spark, plan, tmp_path):
    def make_purchases(*days):
        data = [("c", day, parse_timestamp(f"{day} 12:00")) for day in days]
        schema = "customer_id string, order_id string, moment timestamp_ntz"
        return spark.createDataFrame(data, schema)

    make_purchases("2022-01-01", "2023-01-01", "2024-01-01").write.parquet(
        str(tmp_path), "overwrite"
    )
    stored_df = spark.read.parquet(str(tmp_path))
    _, recomputed_df = recompute_sessions(
        sessionize(stored_df), stored_df, make_purchases("2022-01-01", "2024-01-01")
    )
    pushed_filters = re.search(r"PushedFilters: .*", plan(recomputed_df))[0]
    assert re.findall(r"moment,([\d-]+)T00", pushed_filters) == [
        *("2022-01-01", "2022-01-02"),
        *("2024-01-01", "2024-01-02"),
    ]
    assert recomputed_df.count() == 2
