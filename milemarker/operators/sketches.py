"""Approximate distinct counts and quantiles from sketches whose size is independent of user count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milemarker.functions.dates import year_month
from milemarker.functions.predicates import arrival_delay_days, is_reached
from milemarker.operators.facts import deduplicate_events, filter_attributable_touches
from milemarker.operators.frames import union_all

REACH_DIMENSIONS = ("campaign_id", "channel", "touch_month")

# 2^15 registers: at most 32 KiB per sketch, for a standard error of about 0.6%.
REACH_PRECISION = 15

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an estimate is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000


def reach_sketches(touchpoints: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the users reached per campaign, channel and month."""
    return (
        filter_attributable_touches(touchpoints)
        .withColumn("touch_month", year_month("touchpoint_time"))
        .groupBy(*REACH_DIMENSIONS)
        .agg(F.hll_sketch_agg("user_id", REACH_PRECISION).alias("sketch"))
    )


def reach_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users for every dimension combination; rolled-up dimensions are null."""
    reached_users = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.cube(*REACH_DIMENSIONS).agg(reached_users.alias("reached_users"))


def service_time_quantiles(
    leads: DataFrame, calls: DataFrame, events: DataFrame
) -> DataFrame:
    """Estimate p50, p90 and p99 of dealer response hours, call duration and event arrival delay."""
    answered_calls = calls.filter(is_reached())
    unique_events = deduplicate_events(
        events, "channel", "event_timestamp", "received_at"
    )
    observations = union_all(
        [
            _select_measure(leads, "lead_sla_hours", "lead_type", F.col("sla_hours")),
            _select_measure(
                answered_calls, "talk_seconds", "campaign_id", F.col("talk_seconds")
            ),
            _select_measure(
                unique_events, "event_delay_days", "channel", arrival_delay_days()
            ),
        ]
    )
    estimates = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return observations.groupBy("measure", "segment").agg(
        F.count("*").alias("observations"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def _select_measure(
    df: DataFrame, measure_name: str, segment_col: str, value: Column
) -> DataFrame:
    return df.filter(value.isNotNull()).select(
        F.lit(measure_name).alias("measure"),
        F.col(segment_col).alias("segment"),
        value.cast("double").alias("value"),
    )
