"""Gibbs sampling of per-dish table counts in a Pitman-Yor Chinese restaurant process.

Given the parent's probability G of the dish and the restaurant's auxiliary variable
g ~ Gamma(strength / discount + total tables), the dishes are independent. The c customers of a dish
occupy t tables with probability proportional to S(c, t) * (discount * g * G) ** t, where the
generalised Stirling number S sums over all seating arrangements with t tables (Teh, 2006).
"""

import numpy as np

# Up to this many customers the table count is sampled from its exact distribution.
MAX_TABULATED = 256
_WEIGHTS_PER_BATCH = 1 << 21


def estimate_discount(n_singletons: int, n_doubletons: int) -> float:
    """Estimate the discount from the numbers of dishes with exactly one and two customers."""
    return (n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)


def log_stirling_numbers(discount: float, max_customers: int) -> np.ndarray:
    """Build a lookup table of ``log S(c, t)`` for c up to ``max_customers``."""
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[1, 1] = 0
    for c in range(1, max_customers):
        existing_table_terms = log_s[c, 1 : c + 1] + np.log(
            c - discount * np.arange(1, c + 1)
        )
        log_s[c + 1, 1 : c + 1] = existing_table_terms
        log_s[c + 1, 1:] = np.logaddexp(log_s[c + 1, 1:], log_s[c, :-1])
    return log_s


def sample_table_counts(
    customer_counts: np.ndarray,
    base_weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count. ``base_weights`` holds the product g * G for each dish."""
    table_counts = np.ones(len(customer_counts), np.int64)
    is_large = customer_counts > MAX_TABULATED
    table_counts[is_large] = _sample_table_counts_normal(
        customer_counts[is_large], base_weights[is_large], discount, rng
    )

    log_s = log_stirling_numbers(discount, MAX_TABULATED)
    log_rates = np.log(discount * np.maximum(base_weights, np.finfo(float).tiny))
    order = np.flatnonzero(~is_large)[
        np.argsort(customer_counts[~is_large], kind="stable")
    ]
    sizes, starts = np.unique(customer_counts[order], return_index=True)
    for size, dish_indices in zip(sizes, np.split(order, starts[1:])):
        for batch in np.array_split(
            dish_indices, len(dish_indices) * size // _WEIGHTS_PER_BATCH + 1
        ):
            candidate_counts = np.arange(1, size + 1)[:, None]
            log_weights = (
                log_s[size, candidate_counts] + candidate_counts * log_rates[batch]
            )
            cum_weights = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
            table_counts[batch] += (
                cum_weights < rng.random(len(batch)) * cum_weights[-1]
            ).sum(axis=0)
    return table_counts


def _sample_table_counts_normal(
    customer_counts: np.ndarray,
    base_weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts from a normal approximation, which needs no Stirling numbers.

    Excluding the first customer's table, the generating function in z is (1 - z) ** (discount - 1) *
    exp(base_weights * (1 - (1 - z) ** discount)). The mean and variance are evaluated at the saddle
    point, which is found by bisection on the log odds of z.
    """
    extra_customers = customer_counts - 1.0
    low = np.full(len(extra_customers), -60.0)
    high = np.full(len(extra_customers), 60.0)
    for _ in range(50):
        mid = (low + high) / 2
        odds = np.exp(mid)
        other_table_customers = base_weights * discount * odds * (1 + odds) ** -discount
        exceeds_target = other_table_customers + (1 - discount) * odds > extra_customers
        low = np.where(exceeds_target, low, mid)
        high = np.where(exceeds_target, mid, high)
    mean = -base_weights * np.expm1(-discount * np.log1p(odds))
    customer_variance = other_table_customers * (1 + (1 - discount) * odds) + (
        1 - discount
    ) * odds * (1 + odds)
    stddev = np.sqrt(np.maximum(mean - other_table_customers**2 / customer_variance, 0))
    return 1 + np.clip(np.rint(rng.normal(mean, stddev)), 0, extra_customers).astype(
        np.int64
    )
