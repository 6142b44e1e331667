"""Tables with one row per user are never broadcast, regardless of Spark's size estimate."""

import re

import pytest

from milemarker.plans import lifecycle, modeling, outreach, owners
from tests.builders import assignment, event, order, user, write_warehouse

ROWS = {
    "app_users": [user("a")],
    "vehicles": [{"vehicle_id": "v", "user_id": "a"}],
    "user_features": [{"user_id": "a", "product_affinity_score": 0.5}],
    "experiment_assignments": [assignment("a", "control", 5)],
    "campaigns": [{"campaign_id": "CA03", "primary_channel": "push"}],
    "app_events": [event("e", "a", "app_login", 1)],
    "app_orders": [order("o", "a", 6, 5)],
}


@pytest.mark.parametrize(
    "plan",
    [
        lifecycle.events_in_window,
        owners.vehicle_age_and_warranty,
        outreach.target_campaigns,
        outreach.recommend_offers,
        outreach.contact_plan,
        modeling.stratified_split,
        outreach.margin_routed_contacts,
    ],
)
def test_joins_on_user_id_use_sort_merge_join(
    spark, tmp_path, monkeypatch, capsys, plan
):
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def explain_and_checkpoint(df):
        df.explain()
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", explain_and_checkpoint)
    result_df = plan(spark, write_warehouse(tmp_path, **ROWS))
    assert [row.user_id for row in result_df.collect()] == ["a"]
    result_df.explain()

    executed_plans = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert set(re.findall(r"(\w+Join) \[user_id#", executed_plans)) == {"SortMergeJoin"}
