"""Data-driven attribution: estimate the conversions lost if each channel were removed.

This is the removal effect in a first-order Markov chain (Anderl et al., 2016, "Mapping the
customer journey"). Unlike rule-based models, it also uses non-converting journeys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milemarker.functions.arithmetic import total
from milemarker.functions.columns import make_struct, explode_structs
from milemarker.functions.predicates import is_paid
from milemarker.operators.facts import deduplicate_touches, filter_attributable_touches
from milemarker.operators.joins import salted_join
from milemarker.operators.journeys import (
    TOUCHES_PER_BLOCK,
    add_journey_position,
    with_previous_channel,
)
from milemarker.operators.matrices import TILE_SIZE, invert_matrix
from milemarker.operators.ranking import add_row_position
from milemarker.sources.storage import materialize_as_parquet


def channel_transitions(
    orders: DataFrame, touchpoints: DataFrame, block_size: int = TOUCHES_PER_BLOCK
) -> DataFrame:
    """Count transitions from ``previous_channel`` (null at the journey start) to ``channel``.

    A journey ends on the day of the user's first paid order; ``won`` flags whether it converted.
    """
    first_purchase = (
        orders.filter(is_paid())
        .groupBy("user_id")
        .agg(F.min("order_timestamp").alias("first_paid"))
    )
    touches = salted_join(
        deduplicate_touches(
            filter_attributable_touches(touchpoints),
            "user_id",
            "touchpoint_time",
            "channel",
        ),
        first_purchase,
        ["user_id"],
        spread_by="touchpoint_id",
        census=touchpoints,
    )
    is_converted = F.col("first_paid").isNotNull()
    journeys = touches.filter(
        ~is_converted | (F.col("touchpoint_time") <= F.col("first_paid"))
    ).select(
        "user_id",
        "touchpoint_time",
        "touchpoint_id",
        "channel",
        is_converted.alias("won"),
    )
    transitions = with_previous_channel(add_journey_position(journeys), block_size)
    return transitions.groupBy("won", "previous_channel", "channel").agg(
        F.count("*").alias("steps")
    )


def markov_attribution(
    orders: DataFrame,
    touchpoints: DataFrame,
    block_size: int = TOUCHES_PER_BLOCK,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Compute each channel's removal effect and share of buyers; null if no journey converts.

    The removal effect is P(reach channel) * P(convert from channel) / P(convert). The chain's
    fundamental matrix gives both numerator terms for all channels at once, regardless of the
    number of channels or the journey length.
    """
    transitions = materialize_as_parquet(
        channel_transitions(orders, touchpoints, block_size)
    )
    states = materialize_as_parquet(_build_states(transitions))
    num_states, num_buyers = states.agg(F.count("*"), total("wins")).first()
    fundamental_matrix = invert_matrix(
        _identity_minus_transitions(transitions, states), num_states, tile_size
    )

    direct_conversion_probs = states.select(
        F.col("state").alias("column"), F.expr("wins / entries AS win_now")
    )
    state_metrics = (
        fundamental_matrix.join(direct_conversion_probs, "column")
        .groupBy(F.col("row").alias("state"))
        .agg(
            F.sum(F.col("value") * F.col("win_now")).alias("win_chance"),
            F.sum(F.when(F.col("row") == F.col("column"), F.col("value"))).alias(
                "own_visits"
            ),
        )
    )
    # Total visits / expected visits per journey reaching the channel = journeys reaching it.
    conversions_via_channel = (
        F.col("entries") / F.col("own_visits") * F.col("win_chance")
    )
    removal_effect = F.try_divide(conversions_via_channel, F.lit(num_buyers)).alias(
        "removal_effect"
    )
    effects = materialize_as_parquet(
        states.join(state_metrics, "state").select("channel", removal_effect)
    )
    share = F.col("removal_effect") / effects.agg(F.sum("removal_effect")).scalar()
    return effects.withColumns(
        {"credit_share": share, "attributed_buyers": share * num_buyers}
    )


def _build_states(transitions: DataFrame) -> DataFrame:
    """Return each channel's ``state`` index, visits (``entries``) and conversions (``wins``).

    A converting journey counts toward its final channel, the only one it enters more than it exits.
    """
    converted_steps = F.when(F.col("won"), F.col("steps")).otherwise(0)
    channel_deltas = explode_structs(
        [
            make_struct(channel="channel", entries="steps", wins=converted_steps),
            make_struct(
                channel="previous_channel", entries=F.lit(0), wins=-converted_steps
            ),
        ]
    )
    channels = (
        transitions.select(channel_deltas)
        .filter(F.col("channel").isNotNull())
        .groupBy("channel")
        .agg(F.sum("entries").alias("entries"), F.sum("wins").alias("wins"))
    )
    return add_row_position(channels, ["channel"]).withColumn(
        "state", F.col("position") - 1
    )


def _identity_minus_transitions(transitions: DataFrame, states: DataFrame) -> DataFrame:
    """Return the entries of I - Q, where Q is the channel-to-channel transition matrix."""
    source_states = states.selectExpr(
        "channel AS previous_channel", "state AS row", "entries"
    )
    negated_transitions = (
        transitions.join(source_states, "previous_channel")
        .join(states.selectExpr("channel", "state AS column"), "channel")
        .selectExpr("row", "column", "entries", "-steps AS steps")
    )
    identity = states.select("state", "state", "entries", "entries")
    cells = negated_transitions.union(identity).groupBy("row", "column")
    return cells.agg((F.sum("steps") / F.max("entries")).alias("value"))
