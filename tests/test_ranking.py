"""Tests for distributed row positions, running totals and medians against plain Python results."""

import random
import statistics
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from milemarker.operators.frames import create_local_dataframe
from milemarker.operators.ranking import (
    medians,
    add_row_position,
    add_running_total,
    top_rows,
)
from tests.builders import collect_tuples
from tests.comparison import assert_same_rows

_RNG = random.Random(3)
ROWS = [
    (
        key,
        _RNG.choice(["big", "big", "small", None]),
        _RNG.choice([5, 5, _RNG.randrange(99)]),
    )
    for key in range(400)
]


@pytest.fixture
def rows(spark):
    return create_local_dataframe(spark, ROWS, "key int, team string, value int")


def test_positions_are_consecutive_across_partitions(rows):
    sorted_rows = sorted(ROWS, key=lambda row: (-row[2], row[0]))
    expected = [
        (*row, position, len(ROWS)) for position, row in enumerate(sorted_rows, start=1)
    ]
    assert_same_rows(
        add_row_position(rows, [F.desc("value"), "key"]).collect(), expected
    )


def test_positions_are_stable_for_nondeterministic_input(spark):
    noise = F.reflect(F.lit("java.lang.Math"), F.lit("random"))
    ranked_df = add_row_position(
        spark.range(500, numPartitions=3).withColumn("noise", noise), ["noise"]
    )
    first_run, second_run = (
        sorted(ranked_df.select("position", "id").collect()) for _ in range(2)
    )
    assert first_run == second_run
    assert [row.position for row in first_run] == list(range(1, 501))


def test_tied_values_are_ranked_across_multiple_partitions(rows):
    tied_df = add_row_position(rows, ["value", "key"]).filter(F.col("value") == 5)
    assert tied_df.select(F.spark_partition_id()).distinct().count() > 1


def test_positions_and_totals_reset_per_group_including_null(rows):
    expected_positions, expected_totals = [], []
    for team in ("big", "small", None):
        group_rows = [row for row in ROWS if row[1] == team]
        running_totals = list(accumulate(row[2] for row in group_rows))
        expected_positions += [
            (*row, position, len(group_rows))
            for position, row in enumerate(group_rows, start=1)
        ]
        expected_totals += [
            (*row, total, running_totals[-1])
            for row, total in zip(group_rows, running_totals)
        ]
    assert_same_rows(
        add_row_position(rows, ["key"], within=["team"]).collect(), expected_positions
    )
    assert_same_rows(
        add_running_total(rows, "value", ["key"], within=["team"]).collect(),
        expected_totals,
    )


def test_medians_are_exact_and_skip_nulls(spark):
    values = [(1, 0.5, None), (2, None, None), (7, -3.0, None), (100, 0.25, None)]
    df = create_local_dataframe(spark, values, "even int, odd double, blank double")
    assert medians(df, df.columns) == {
        "even": statistics.median([1, 2, 7, 100]),
        "odd": 0.25,
    }


def test_top_rows_supports_mixed_sort_directions(rows):
    top_four = sorted(ROWS, key=lambda row: (-row[2], row[0]))[:4]
    expected = [(position, *row) for position, row in enumerate(top_four, start=1)]
    assert collect_tuples(top_rows(rows, [F.desc("value"), "key"], 4)) == expected
