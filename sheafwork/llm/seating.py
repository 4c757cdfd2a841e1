"""Gibbs sampling of per-dish table counts in a Pitman-Yor Chinese restaurant process.

Given a dish's new-table ``weight``, a seating arrangement with ``t`` tables has probability
``weight ** t`` times a factor per table. Summing these factors over all such arrangements gives a
generalised Stirling number (Teh, "A Bayesian Interpretation of Interpolated Kneser-Ney", 2006).
Predictions depend only on ``t``, so sampling ``t`` reseats all of the dish's customers at once.
"""

from __future__ import annotations

import numpy as np

from sheafwork.llm.arrays import segment_ids, segment_sums, concat_ranges

MAX_ROOM_CUSTOMERS = 512
_CELLS_PER_BATCH = 1 << 18


def log_stirling_numbers(discount: float) -> np.ndarray:
    """Compute log generalised Stirling numbers, indexed by ``[c, t]`` for ``c`` customers at ``t`` tables."""
    log_stirling = np.full((MAX_ROOM_CUSTOMERS + 1, MAX_ROOM_CUSTOMERS + 1), -np.inf)
    log_stirling[1, 1] = 0
    for customers in range(1, MAX_ROOM_CUSTOMERS):
        tables = np.arange(1, customers + 1)
        existing_table_term = log_stirling[customers, tables] + np.log(
            customers - discount * tables
        )
        log_stirling[customers + 1, tables] = np.logaddexp(
            existing_table_term, log_stirling[customers, tables - 1]
        )
        log_stirling[customers + 1, customers + 1] = 0
    return log_stirling.astype(np.float32)


def sample_table_counts(
    customers: np.ndarray,
    weights: np.ndarray,
    log_stirling: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count from its conditional distribution.

    A dish with more than ``MAX_ROOM_CUSTOMERS`` customers is split into evenly sized groups (rooms)
    that share its weight. The split itself does not change the process; only the even sizing is an
    approximation. No customers are dropped, and the cost is linear in the number of customers.
    """
    customers = customers.astype(np.int64)
    room_counts = -(-customers // MAX_ROOM_CUSTOMERS)
    dish_idx = segment_ids(room_counts)
    room_sizes = (customers[dish_idx] + concat_ranges(0, room_counts)) // room_counts[
        dish_idx
    ]
    log_weights = np.log(np.maximum(weights[dish_idx] / room_counts[dish_idx], 1e-300))
    tables = np.ones(len(room_sizes), np.int64)
    width = 2
    while width <= MAX_ROOM_CUSTOMERS:
        bucket_rows = np.flatnonzero((room_sizes > width // 2) & (room_sizes <= width))
        candidate_counts = np.arange(1, width + 1)
        for start in range(0, len(bucket_rows), _CELLS_PER_BATCH // width):
            rows = bucket_rows[start : start + _CELLS_PER_BATCH // width]
            logits = (
                log_stirling[room_sizes[rows], 1 : width + 1]
                + log_weights[rows, None] * candidate_counts
            )
            cumulative = np.exp(logits - logits.max(axis=1, keepdims=True)).cumsum(
                axis=1
            )
            tables[rows] += (
                cumulative < rng.random((len(rows), 1)) * cumulative[:, -1:]
            ).sum(axis=1)
        width *= 2
    return segment_sums(tables, room_counts)


def sample_opening_weights(
    tables: np.ndarray, discount: float, strength: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample the auxiliary variable that makes each restaurant's dishes conditionally independent.

    Its mean is ``strength + discount * tables``, the standard new-table weight.
    """
    return discount * rng.gamma(strength / discount + tables)
