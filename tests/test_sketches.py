"""Tests that sketch estimates stay within their stated error bounds of the exact results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from milemarker.operators import sketches
from tests.builders import BASE_DATE
from tests.comparison import connect_duckdb

EXACT_REACH_SQL = """
    SELECT [campaign_id, channel, month], count(DISTINCT user_id)
    FROM (SELECT *, strftime(touchpoint_time, '%Y-%m') AS month FROM touchpoints)
    WHERE touchpoint_status = 'delivered' AND month IS NOT NULL
    GROUP BY CUBE (campaign_id, channel, month)
"""
OBSERVATIONS_SQL = """
    SELECT [measure, segment], list(value::DOUBLE)
    FROM (
        SELECT 'lead_sla_hours', lead_type, sla_hours FROM dealer_leads
        UNION ALL
        SELECT 'talk_seconds', campaign_id, talk_seconds
        FROM call_center_contacts WHERE contact_status = 'reached'
        UNION ALL
        SELECT 'event_delay_days', channel, received_at::DATE - event_timestamp
        FROM (SELECT DISTINCT * FROM app_events)
    ) observed(measure, segment, value)
    WHERE value IS NOT NULL
    GROUP BY measure, segment
"""


@pytest.fixture(params=["medium_warehouse", "messy_warehouse"])
def warehouse(request) -> str:
    return request.getfixturevalue(request.param)


def test_reach_sketch_stays_small_and_accurate_at_high_cardinality(spark):
    touchpoints_df = spark.range(500_000).select(
        F.col("id").cast("string").alias("user_id"),
        F.lit("CA01").alias("campaign_id"),
        F.lit("push").alias("channel"),
        F.lit(BASE_DATE).alias("touchpoint_time"),
        F.lit("delivered").alias("touchpoint_status"),
    )
    sketches_df = sketches.reach_sketches(touchpoints_df)
    size_bytes, estimated_users = sketches_df.select(
        F.length("sketch"), F.hll_sketch_estimate("sketch")
    ).first()
    assert size_bytes < 33 * 1024
    assert estimated_users == pytest.approx(500_000, rel=0.03)


def _query_by_key(warehouse: str, sql: str) -> dict[tuple, object]:
    with connect_duckdb(warehouse) as connection:
        return {tuple(key): value for key, value in connection.sql(sql).fetchall()}
