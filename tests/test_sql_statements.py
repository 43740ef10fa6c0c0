"""Tests that every job with a SQL spec returns exactly the same result as that spec."""

from datetime import date
from functools import partial

import pytest

from marketloom.cli import GROUPS
from marketloom.specs import list_spec_names, load_spec_sql
from tests.comparing import assert_matches_sql

JOBS = {name: getattr(group, name) for group in GROUPS for name in group.__all__}
# The SQL specs for these jobs hard-code this date range.
JOBS |= {
    name: partial(JOBS[name], start=date(2023, 3, 15), end=date(2024, 2, 29))
    for name in (
        "dashboard_tables",
        "filter_date_range",
        "monthly_item_revenue_in_range",
    )
}
JOBS_WITH_SPECS = sorted(list_spec_names() & JOBS.keys())

# Jobs that use a different code path for large groups.
SPLITTING = [
    "agg_median",
    "customer_rfm_scores",
    "fulfilment_stage_durations",
    "numeric_summary_stats",
    "order_status_history",
    "price_outliers",
    "product_revenue_concentration",
    "products_bought_together",
    "repurchase_intervals",
    "seller_payouts",
    "zip_prefix_locations",
]


@pytest.mark.parametrize("name", JOBS_WITH_SPECS)
def test_job_matches_sql_spec(on_every_extract, name):
    def assert_matches_spec(spark, folder):
        assert_matches_sql(JOBS[name](spark, folder), folder, load_spec_sql(name))

    on_every_extract(assert_matches_spec)


@pytest.mark.parametrize("name", SPLITTING)
def test_splitting_large_groups_preserves_results(
    spark, awkward, as_on_a_cluster, name
):
    assert_matches_sql(JOBS[name](spark, awkward), awkward, load_spec_sql(name))
