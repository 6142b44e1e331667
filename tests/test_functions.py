"""Tests for column expressions, validated against exact arithmetic in Python."""

import hashlib
import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from milemarker.functions.arithmetic import round_with_tolerance, rounded_ratio
from milemarker.functions.columns import case_when, hash_bucket
from milemarker.functions.dates import explode_range
from milemarker.operators.enrichment import vehicle_age_bucket, warranty_remaining
from milemarker.operators.frames import create_local_dataframe
from tests.builders import collect_tuples


@pytest.mark.parametrize("places", [2, 4, 6])
def test_rounded_ratio_rounds_exact_halves_away_from_zero(spark, places):
    rng = random.Random(places)
    pairs = [
        (
            Decimal(rng.randint(-(10**9), 10**9)) / 100,
            rng.choice([1, 2, -2, 3, 8, 200, 20_000]),
        )
        for _ in range(500)
    ]
    pairs += [(Decimal("358.39"), 2), (Decimal(10**13 - 1), 2 * 10**17)]
    df = create_local_dataframe(spark, pairs, "amount decimal(18,2), divisor long")
    expected = [
        (float((amount / divisor).quantize(Decimal(10) ** -places, ROUND_HALF_UP)),)
        for amount, divisor in pairs
    ]
    assert (
        collect_tuples(df.select(rounded_ratio("amount", "divisor", places)))
        == expected
    )


def test_rounded_ratio_is_null_when_undefined(spark):
    df = create_local_dataframe(
        spark, [(1, 0), (0, 0), (None, 2), (2, None)], "top long, bottom long"
    )
    assert collect_tuples(df.select(rounded_ratio("top", "bottom"))) == [(None,)] * 4


def test_round_with_tolerance_ignores_floating_point_error(spark):
    df = create_local_dataframe(
        spark, [(0.12499999999,), (-0.12499999999,), (0.12499,)], "value double"
    )
    assert collect_tuples(df.select(round_with_tolerance("value", 2))) == [
        (0.13,),
        (-0.13,),
        (0.12,),
    ]


def test_hash_bucket_is_reproducible_outside_spark(spark):
    keys = ["u1", "U1", "车主", ""]
    df = create_local_dataframe(spark, [(key,) for key in keys], "key string")
    digests = (hashlib.sha256(f"trial:{key}".encode()).hexdigest() for key in keys)
    expected = [(int(digest[:15], 16) % 1000,) for digest in digests]
    assert collect_tuples(df.select(hash_bucket("key", "trial", 1000))) == expected


def test_case_when_returns_first_match_and_skips_null_conditions(spark):
    df = create_local_dataframe(spark, [(1,), (5,), (50,), (None,)], "value int")
    size_col = case_when(
        [(F.col("value") < 3, "small"), (F.col("value") < 9, "medium")], "other"
    )
    assert collect_tuples(df.select(size_col)) == [
        ("small",),
        ("medium",),
        ("other",),
        ("other",),
    ]


def test_explode_range_skips_reversed_and_null_bounds(spark):
    df = create_local_dataframe(
        spark, [(1, 3), (5, 4), (7, None), (9, 9)], "first int, last int"
    )
    assert collect_tuples(df.select(explode_range("first", "last"))) == [
        (1,),
        (2,),
        (3,),
        (9,),
    ]


def test_vehicle_age_bucket_and_warranty_boundaries(spark):
    expected = [
        (-1, "0-30d", 37),
        (29, "0-30d", 36),
        (30, "0-30d", 35),
        (31, "31-90d", 35),
        (91, "91-180d", 33),
        (365, "181-365d", 24),
        (366, "366d+", 24),
        (1079, "366d+", 1),
        (5000, "366d+", 0),
        (None, None, None),
    ]
    ages_df = create_local_dataframe(spark, [row[:1] for row in expected], "age int")
    age = F.col("age")
    assert (
        collect_tuples(
            ages_df.select(age, vehicle_age_bucket(age), warranty_remaining(age))
        )
        == expected
    )
