"""Tests for attribution and customer journeys on data skewed towards a single user."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from milemarker.operators import journeys, markov
from milemarker.sources.warehouse import Warehouse
from tests.builders import order, touch, collect_tuples
from tests.comparison import assert_same_rows
from tests.messy_data import generate_messy_rows


def test_long_paths_are_built_in_bounded_blocks_and_grouped_by_path_string(table):
    channels = ["push", "sms"] * 1500
    touchpoints = [
        *(touch(f"a{n:04}", "a", name, n // 1000) for n, name in enumerate(channels)),
        *(
            touch(f"b{n:04}", "b", name, 0)
            for n, name in enumerate(["push > sms", *channels[2:]])
        ),
    ]
    orders_df = table(
        "app_orders",
        [
            order(f"{user_id}{day}", user_id, day, 1)
            for user_id in "ab"
            for day in (0, 2)
        ],
    )

    paths_df = journeys.conversion_paths(
        orders_df, table("touchpoints", touchpoints), block_size=64
    )

    assert sorted(collect_tuples(paths_df, "path", "orders", "buyers")) == [
        (" > ".join(channels[:1000]), 1, 1),
        (" > ".join(channels), 3, 2),
    ]
    steps_df = journeys._build_path_steps(
        journeys.add_journey_position(table("touchpoints", touchpoints[:3000])), 64
    )
    blocks_df = journeys._build_path_blocks(steps_df, 64).select(
        F.size("labels"), F.spark_partition_id()
    )
    block_sizes, partition_ids = zip(*blocks_df.collect())
    assert max(block_sizes) == 64 and len(set(partition_ids)) > 1


def test_removal_effects_match_iterative_markov_reference(spark, messy_warehouse):
    user_journeys = _build_journeys(generate_messy_rows())
    channels = {state for states in user_journeys for state in states[1:-1]}
    effects = {
        channel: 1
        - _conversion_probability(user_journeys, channel)
        / _conversion_probability(user_journeys, None)
        for channel in channels
    }
    num_buyers = sum(states[-1] == "won" for states in user_journeys)
    shares = {
        channel: effect / sum(effects.values()) for channel, effect in effects.items()
    }
    expected = [
        (name, effects[name], shares[name], shares[name] * num_buyers)
        for name in channels
    ]

    warehouse = Warehouse(spark, messy_warehouse)
    result_df = markov.markov_attribution(
        warehouse.orders, warehouse.touchpoints, block_size=3, tile_size=3
    )
    assert_same_rows(result_df.collect(), expected)


def test_removal_effects_are_null_when_no_journey_converts(table):
    touchpoints_df = table(
        "touchpoints", [touch("t1", "a", "push", 5), touch("t2", "b", "sms", 5)]
    )
    orders_before_first_touch_df = table("app_orders", [order("o", "b", 1, 10)])
    result_df = markov.markov_attribution(orders_before_first_touch_df, touchpoints_df)
    assert collect_tuples(result_df) == [("push", None, None, None)]


def test_computes_removal_effects_for_over_a_thousand_channels(table):
    rng = random.Random(1)
    channels = [f"c{n}" for n in range(1100)]
    touch_channels = rng.sample(channels * 3, 3300)
    rows = {
        "touchpoints": [
            touch(f"t{n}", f"u{n // 6}", name, n % 6)
            for n, name in enumerate(touch_channels)
        ],
        "app_orders": [order(f"o{n}", f"u{n}", 9, 1) for n in range(0, 550, 3)],
    }
    state_index = {
        name: n for n, name in enumerate(["start", *channels, "won", "lost"])
    }
    transitions = np.zeros((len(state_index) - 2, len(state_index)))
    for source, target in (
        step for states in _build_journeys(rows) for step in pairwise(states)
    ):
        transitions[state_index[source], state_index[target]] += 1
    transitions /= transitions.sum(axis=1, keepdims=True)

    def solve_conversion_probability(removed_state: str) -> float:
        probs = transitions * (
            np.arange(len(state_index)) != state_index[removed_state]
        )
        return np.linalg.solve(np.eye(len(probs)) - probs[:, :-2], probs[:, -2])[0]

    result_df = markov.markov_attribution(
        *(table(name, rows[name]) for name in sorted(rows))
    )

    effects = dict(collect_tuples(result_df, "channel", "removal_effect"))
    assert effects.keys() == set(channels)
    for name in channels[::137]:
        assert effects[name] == pytest.approx(
            1
            - solve_conversion_probability(name) / solve_conversion_probability("lost"),
            abs=1e-9,
        )


def _build_journeys(rows: dict[str, list[dict]]) -> list[list[str]]:
    purchase_times = defaultdict(list)
    touches = defaultdict(set)
    for row in rows["app_orders"]:
        if row["order_status"] == "paid":
            purchase_times[row["user_id"]].append(row["order_timestamp"])
    for row in rows["touchpoints"]:
        user_id, day = row["user_id"], row["touchpoint_time"]
        if (
            row["touchpoint_status"] == "delivered"
            and day
            and day <= min([day, *purchase_times[user_id]])
        ):
            touches[user_id].add((day, row["touchpoint_id"], row["channel"]))
    outcomes = {
        user_id: "won" if purchase_times[user_id] else "lost" for user_id in touches
    }
    return [
        ["start", *(channel for *_, channel in sorted(steps)), outcomes[user_id]]
        for user_id, steps in touches.items()
    ]


def _conversion_probability(
    user_journeys: list[list[str]], removed_channel: str | None
) -> float:
    transition_counts = Counter(
        step for states in user_journeys for step in pairwise(states)
    )
    outgoing_counts = Counter(source for source, _ in transition_counts.elements())
    probs = Counter()
    for _ in range(500):
        previous_probs, probs = probs, Counter(won=1.0)
        for (source, target), count in transition_counts.items():
            if target != removed_channel:
                probs[source] += (
                    count / outgoing_counts[source] * previous_probs[target]
                )
    return probs["start"]
