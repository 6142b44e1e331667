"""Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process.

Conditioned on all other variables, the ``c`` customers of a dish occupy ``t`` tables with
probability proportional to ``S(c, t) * weight ** t``, where ``S`` are the generalised Stirling
numbers for the discount (Teh, 2006). Predictions depend on the seating arrangement only through
these table counts, so each dish is resampled in a single draw, and a dish with billions of
customers costs no more than a small one.
"""

import numpy as np

TABULATED_CUSTOMERS = 256

_MAX_CELLS_PER_BATCH = 1 << 20


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Tabulate ``log S(c, t)`` for ``c`` and ``t`` up to ``max_customers``."""
    table = np.full((max_customers + 1, max_customers + 1), -np.inf)
    table[1, 1] = 0
    for c in range(1, max_customers):
        table[c + 1, 1 : c + 2] = _next_stirling_row(table[c, 1 : c + 1], discount)
    return table


def sample_table_counts(
    customers: np.ndarray,
    weight: np.ndarray,
    discount: float,
    random: np.random.Generator,
    exact: bool = False,
) -> np.ndarray:
    """Sample the table count of every dish.

    Dishes with up to ``TABULATED_CUSTOMERS`` customers use the exact distribution. Larger ones use
    a saddle-point approximation, whose error shrinks as the customer count grows. With ``exact``,
    every sample is exact, and run time is quadratic in the largest customer count.
    """
    table_counts = np.minimum(customers, 1)
    is_large = customers > TABULATED_CUSTOMERS
    sampler = _sample_exact if exact else _sample_saddle_point
    table_counts[is_large] = sampler(
        customers[is_large], weight[is_large], discount, random
    )

    pending = np.flatnonzero((customers > 1) & ~is_large)
    stirling = log_stirling(int(customers[pending].max(initial=1)), discount)
    bucket_limit = 2
    while len(pending):
        in_bucket = customers[pending] <= bucket_limit
        for batch in np.array_split(
            pending[in_bucket],
            in_bucket.sum() * bucket_limit // _MAX_CELLS_PER_BATCH + 1,
        ):
            logits = stirling[:, 1 : bucket_limit + 1].T[:, customers[batch]].copy()
            logits += np.arange(len(logits))[:, None] * np.log(weight[batch])
            cum_weights = np.cumsum(np.exp(logits - logits.max(axis=0)), axis=0)
            table_counts[batch] = 1 + (
                cum_weights < random.random(len(batch)) * cum_weights[-1]
            ).sum(axis=0)
        pending = pending[~in_bucket]
        bucket_limit = 2 * bucket_limit
    return table_counts


def _next_stirling_row(row: np.ndarray, discount: float) -> np.ndarray:
    """Compute ``log S(c + 1, t)`` for ``t`` in 1..c+1 from ``log S(c, t)`` for ``t`` in 1..c."""
    existing_table_term = row + np.log(len(row) - discount * np.arange(1, len(row) + 1))
    return np.logaddexp(
        np.append(existing_table_term, -np.inf), np.append(-np.inf, row)
    )


def _sample_exact(
    customers: np.ndarray,
    weight: np.ndarray,
    discount: float,
    random: np.random.Generator,
) -> np.ndarray:
    """Sample dishes by ascending customer count, keeping only the latest Stirling row in memory."""
    table_counts = np.empty_like(customers)
    row = np.zeros(1)
    for dish in np.argsort(customers, kind="stable"):
        while len(row) < customers[dish]:
            row = _next_stirling_row(row, discount)
        logits = row + np.arange(len(row)) * np.log(weight[dish])
        table_counts[dish] = 1 + np.argmax(logits + random.gumbel(size=len(row)))
    return table_counts


def _sample_saddle_point(
    customers: np.ndarray,
    weight: np.ndarray,
    discount: float,
    random: np.random.Generator,
) -> np.ndarray:
    """Sample from a binomial that matches the saddle-point mean and variance.

    The sizes of all tables except the first customer's form a Poisson process, conditioned on the
    total customer count. The exponential ``tilt`` towards large tables is found by bisection so
    that the expected total equals the observed one.
    """
    low = np.full(len(customers), -60.0)
    high = np.full(len(customers), 60.0)
    for _ in range(50):
        mid = (low + high) / 2
        tilt = np.exp(mid)
        other_customers = weight * tilt * (1 + tilt) ** -discount
        exceeds_total = other_customers + (1 - discount) * tilt > customers - 1
        low = np.where(exceeds_total, low, mid)
        high = np.where(exceeds_total, mid, high)
    mean = weight / discount * -np.expm1(-discount * np.log1p(tilt))
    customer_variance = other_customers + (1 - discount) * tilt * (
        other_customers + 1 + tilt
    )
    success_prob = np.clip(other_customers**2 / (customer_variance * mean), 1e-6, 1)
    trials = np.ceil(mean / success_prob).astype(np.int64)
    return np.minimum(1 + random.binomial(trials, mean / trials), customers)
