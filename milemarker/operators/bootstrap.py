"""Bootstrap confidence interval for the treatment's revenue lift per user.

Revenue per user is zero-inflated and long-tailed, so a normal approximation can be misleading.
Sampling n users with replacement is equivalent to drawing multinomial counts over the distinct
amounts, so users are first aggregated into a histogram. Sampling then has two stages: allocate
each resample's users to histogram shards, then draw their amounts within each shard. Both the
cost and the shard count scale with the number of distinct amounts rather than with users times
resamples.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milemarker.functions.arithmetic import integer_divide, safe_divide, total
from milemarker.operators.experiments import (
    filter_compared_arms,
    revenue_after_assignment,
)
from milemarker.operators.frames import merge_summaries
from milemarker.operators.ranking import add_row_position
from milemarker.vocabulary import CONTROL, TREATMENT

NUM_RESAMPLES = 1000
AMOUNTS_PER_SHARD = 5_000

_ARMS = (CONTROL, TREATMENT)


def revenue_histogram(assignments: DataFrame, orders: DataFrame) -> DataFrame:
    """Count control and treatment ``users`` by ``variant`` and 30-day revenue ``amount``."""
    return (
        revenue_after_assignment(filter_compared_arms(assignments), orders)
        .groupBy("variant", F.col("revenue_30d").alias("amount"))
        .agg(F.count("*").alias("users"))
    )


def shard_histogram(
    histogram: DataFrame, shard_size: int = AMOUNTS_PER_SHARD
) -> DataFrame:
    """Add a zero-based ``shard`` within each arm, with at most ``shard_size`` amounts per shard."""
    shard = integer_divide(F.col("position") - 1, shard_size).alias("shard")
    ranked = add_row_position(histogram, ["amount"], within=["variant"])
    return ranked.select("variant", shard, F.col("amount").cast("double"), "users")


def resampled_lifts(
    histogram: DataFrame,
    num_resamples: int = NUM_RESAMPLES,
    seed: int = 42,
    shard_size: int = AMOUNTS_PER_SHARD,
) -> DataFrame:
    """Compute ``revenue_lift`` per ``resample``, deterministically for a given input and seed."""
    sharded = shard_histogram(histogram, shard_size)
    shard_counts = sorted(
        sharded.groupBy("variant", "shard").agg(F.sum("users").alias("users")).collect()
    )
    cumulative_users = {
        arm: np.cumsum([0, *(row.users for row in shard_counts if row.variant == arm)])
        for arm in _ARMS
    }

    def draw_sample_sizes(
        arm: str, shard: int
    ) -> tuple[np.ndarray, np.random.Generator]:
        """Return the shard's sample size for each resample, and the shard's random generator.

        The arm's shard range is bisected until one shard remains. Each split has its own seed, so
        all tasks compute the same splits and their sample sizes sum to the arm's user count.
        """
        offsets = cumulative_users[arm]
        low = 0
        high = len(offsets) - 1
        sample_sizes = np.full(num_resamples, offsets[-1])
        while True:
            rng = np.random.default_rng([seed, _ARMS.index(arm), low, high])
            if high - low == 1:
                return sample_sizes, rng
            middle = (low + high) // 2
            left_fraction = (offsets[middle] - offsets[low]) / (
                offsets[high] - offsets[low]
            )
            left_sizes = rng.binomial(sample_sizes, left_fraction)
            if shard < middle:
                high, sample_sizes = middle, left_sizes
            else:
                low = middle
                sample_sizes = sample_sizes - left_sizes

    def resample_shard(key: tuple[str, int], pdf: pd.DataFrame) -> pd.DataFrame:
        sample_sizes, rng = draw_sample_sizes(*key)
        pdf = pdf.sort_values("amount")
        amounts = pdf["amount"].to_numpy()
        probabilities = pdf["users"].to_numpy() / pdf["users"].sum()
        revenue = [
            rng.multinomial(size, probabilities) @ amounts for size in sample_sizes
        ]
        resample_ids = np.arange(1, len(sample_sizes) + 1)
        return pd.DataFrame(
            {
                "resample": resample_ids,
                "variant": key[0],
                "users": sample_sizes,
                "revenue": revenue,
            }
        )

    shard_resamples = sharded.groupBy("variant", "shard").applyInPandas(
        resample_shard, "resample int, variant string, users long, revenue double"
    )
    return shard_resamples.groupBy("resample").agg(
        _lift(F.col("revenue").cast("decimal(28,2)"))
    )


def bootstrap_interval(histogram: DataFrame, lifts: DataFrame) -> DataFrame:
    """Return the observed lift with its bootstrap standard error and 95% percentile interval."""
    observed = histogram.agg(
        _arm_total(CONTROL, F.col("users")).alias("control_users"),
        _arm_total(TREATMENT, F.col("users")).alias("treatment_users"),
        _lift(F.col("amount") * F.col("users")),
    )
    bootstrap_stats = lifts.agg(
        F.stddev("revenue_lift").alias("std_error"),
        F.percentile("revenue_lift", 0.025).alias("ci_low"),
        F.percentile("revenue_lift", 0.975).alias("ci_high"),
    )
    return merge_summaries([observed, bootstrap_stats])


def _arm_total(arm: str, value: Column) -> Column:
    return total(F.when(F.col("variant") == arm, value))


def _lift(revenue: Column) -> Column:
    control_mean, treatment_mean = (
        safe_divide(_arm_total(arm, revenue), _arm_total(arm, F.col("users")))
        for arm in _ARMS
    )
    return (treatment_mean - control_mean).alias("revenue_lift")
