"""Tests for physical plan properties that matter at scale but do not show in small results."""

import re
from collections import Counter
from itertools import pairwise

import pytest

from milemarker.operators.joins import salted_join
from milemarker.plans import commerce, credit, lifecycle, outreach, owners, reports
from milemarker.sources.warehouse import Warehouse

pytestmark = pytest.mark.usefixtures("without_broadcasts")


@pytest.fixture
def explain(spark, small_warehouse, capsys):
    def get_physical_plan(plan) -> str:
        plan(spark, small_warehouse).explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    "plan",
    [
        reports.headline_kpis,
        lifecycle.cohort_retention,
        lifecycle.ordered_funnel,
        commerce.cohort_payback,
        commerce.daily_subscriber_base,
        owners.model_features,
        outreach.contact_plan,
    ],
)
def test_plan_has_no_cross_join_python_udf_or_forced_broadcast(explain, plan):
    assert not re.findall(
        r"Cartesian|NestedLoop|Python|InPandas|Broadcast", explain(plan)
    )


@pytest.mark.parametrize(
    "plan",
    [
        credit.attribution_models,
        credit.attribution_lookback,
        credit.attribution_reconciliation,
        commerce.subscription_renewals,
        lifecycle.events_in_window,
        owners.point_in_time_features,
    ],
)
def test_salted_plan_broadcasts_only_bounded_hot_key_list(explain, plan):
    plan_text = explain(plan)
    assert not re.findall(r"Cartesian|NestedLoop|Python|InPandas", plan_text)
    operators = re.findall(r"(\w+)[\w ]* \(\d+\)$", plan_text, re.MULTILINE)
    relevant_operators = [
        name for name in operators if name not in ("Project", "Filter")
    ]
    broadcast_inputs = {
        child
        for parent, child in pairwise(relevant_operators)
        if parent == "BroadcastExchange"
    }
    assert broadcast_inputs == {"TakeOrderedAndProject"}


def test_funnel_pushes_down_event_filter_and_prunes_columns(explain):
    plan_text = explain(lifecycle.lifecycle_funnel)
    assert "In(event_name, [app_login,feature_use,purchase_intent])" in plan_text
    assert (
        "ReadSchema: struct<user_id:string,event_timestamp:date,event_name:string>"
        in plan_text
    )


def test_funnel_shuffles_each_of_its_five_tables_once(explain):
    assert explain(lifecycle.lifecycle_funnel).count("hashpartitioning(") == 5


def test_attribution_sorts_timeline_once(explain):
    plan_text = explain(credit.attribution_models)
    assert len(re.findall(r"Arguments: \[user_id#\d+ ASC.*day#", plan_text)) == 1


def test_frequency_cap_applies_window_group_limit_before_shuffle(explain):
    assert re.search(
        r"row_number\(\), 3, Partial", explain(outreach.apply_frequency_cap)
    )


@pytest.mark.parametrize(
    "plan",
    [
        owners.touch_features,
        commerce.product_revenue,
        commerce.order_economics,
    ],
)
def test_deduplication_avoids_sort_aggregate(explain, plan):
    assert "SortAggregate" not in explain(plan)


@pytest.fixture
def scans(capsys):
    """Return a function that runs a query and counts scans per table, excluding reused scans."""

    def count_scans(df) -> Counter:
        df.collect()
        df.explain("formatted")
        plan_text = capsys.readouterr().out
        table_by_node_id = dict(
            re.findall(
                r"\((\d+)\) Scan parquet.*?/(\w+)\.parquet\]", plan_text, re.DOTALL
            )
        )
        executed_node_ids = re.findall(
            r"Scan parquet +\((\d+)\)", plan_text.split("== Initial Plan ==")[0]
        )
        return Counter(table_by_node_id[node_id] for node_id in executed_node_ids)

    return count_scans


def test_salted_join_computes_key_counts_once(spark, small_warehouse, scans):
    warehouse = Warehouse(spark, small_warehouse)
    joined_df = salted_join(
        warehouse.events,
        warehouse.users,
        ["user_id"],
        spread_by="event_id",
        rows_per_shard=99,
    )
    assert scans(joined_df) == {"app_events": 2, "app_users": 1}
