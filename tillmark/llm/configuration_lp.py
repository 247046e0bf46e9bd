"""Plan sequence packing by solving and rounding the bin packing configuration linear program (LP).

A *configuration* is a multiset of piece lengths that fits in one sequence. The LP chooses how often to use each one
so that the demand for every length is covered with the fewest sequences. Its only input is the length histogram, so
its size depends on the sequence length and not on the corpus.

Each length has a dual price and each configuration a usage. Both follow multiplicative weight updates: a price rises
while demand for its length is unmet, and a usage rises while the configuration's total price exceeds the cost of one
sequence. New configurations come from column generation, by solving a knapsack problem over the prices.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np

Configuration = tuple[int, ...]

MAX_PRICING_ROUNDS = 40
UPDATES_PER_PRICING = 60
# Usage grows by a factor of e when a configuration is priced 1% above the cost of a sequence.
# PRICE_RATE is the fraction of each shortage penalty that carries over into the prices.
USE_RATE, PRICE_RATE = 100.0, 0.3
# Initial usage of a new configuration, as a fraction of the maximum that the demand allows.
ENTRY_SHARE = 0.01
CONVERGENCE_TOLERANCE = 2e-5
ROUNDING_PASSES = 3


@dataclass(frozen=True)
class PackingPlan:
    """The sequence count per configuration, and a lower bound on the total sequence count of any packing."""

    sequences: dict[Configuration, int]
    lower_bound: int


def plan_sequences(histogram: np.ndarray) -> PackingPlan:
    """Pack exactly ``histogram[n]`` pieces of each length n into sequences of ``len(histogram) - 1`` tokens.

    The LP solution is rounded to whole sequences, and the LP is solved again for the remaining pieces. After each
    rounding pass, best fit completes the packing. The packing with the fewest sequences is kept, so the plan is
    never worse than the initial best-fit packing.
    """
    remaining = histogram.astype(np.int64)
    rounded: Counter[Configuration] = Counter()
    best = complete_with_best_fit(rounded, remaining)
    lower_bound = 0
    for _ in range(ROUNDING_PASSES):
        if not remaining.any() or best.total() == lower_bound:
            break
        usages, dual_bound = solve_lp_relaxation(remaining)
        lower_bound = max(lower_bound, math.ceil(dual_bound * (1 - 1e-12)))
        rounded += _round_solution(usages, remaining)
        best = min(complete_with_best_fit(rounded, remaining), best, key=Counter.total)
    return PackingPlan(dict(sorted(best.items(), reverse=True)), lower_bound)


def solve_lp_relaxation(demand: np.ndarray) -> tuple[dict[Configuration, float], float]:
    """Return fractional configuration usages that cover the demand, and the dual lower bound on their sum."""
    capacity = len(demand) - 1
    lengths = np.flatnonzero(demand).tolist()
    prices = np.where(demand > 0, np.arange(capacity + 1) / capacity, 0)
    # These configurations cover the demand on their own. Re-add them every round so that prices cannot diverge.
    feasible = complete_with_best_fit(Counter(), demand)
    usages, dual_bound = dict(feasible), 0.0
    for _ in range(MAX_PRICING_ROUNDS):
        best_values, solutions = solve_knapsack(prices)
        dual_bound = max(dual_bound, float(demand @ prices / best_values[capacity]))
        if abs(sum(usages.values()) - dual_bound) <= CONVERGENCE_TOLERANCE * dual_bound:
            break
        candidates = [
            tuple(sorted((length, *solutions[capacity - length]), reverse=True))
            for length in lengths
        ]
        for configuration in (*candidates, *feasible):
            max_usage = min(
                demand[length] / configuration.count(length)
                for length in set(configuration)
            )
            usages[configuration] = max(
                usages.get(configuration, 0), ENTRY_SHARE * max_usage
            )
        usages, prices = _update_weights(usages, prices, demand)
    return usages, dual_bound


def solve_knapsack(prices: np.ndarray) -> tuple[np.ndarray, list[Configuration]]:
    """Solve the unbounded knapsack for every capacity, returning the best total prices and the chosen lengths."""
    best_values = np.zeros(len(prices))
    solutions = [()]
    for capacity in range(1, len(prices)):
        candidate_values = best_values[:capacity] + prices[capacity:0:-1]
        residual = int(candidate_values.argmax())
        best_values[capacity] = candidate_values[residual]
        solutions.append(
            (*solutions[residual], capacity - residual)
            if prices[capacity - residual] > 0
            else solutions[residual]
        )
    return best_values, solutions


def _update_weights(
    initial_usages: dict[Configuration, float], prices: np.ndarray, demand: np.ndarray
) -> tuple[dict[Configuration, float], np.ndarray]:
    """Alternately update usages and prices. A penalty on the current shortage damps oscillation."""
    config_indices = np.repeat(
        np.arange(len(initial_usages)),
        [len(configuration) for configuration in initial_usages],
    )
    lengths = np.fromiter(
        (length for configuration in initial_usages for length in configuration),
        np.int64,
    )
    usages = np.fromiter(initial_usages.values(), np.float64)
    for _ in range(UPDATES_PER_PRICING):
        shortage = demand / np.maximum(
            np.bincount(lengths, usages[config_indices], len(demand)), 1e-100
        )
        config_values = np.bincount(
            config_indices, (prices * shortage ** (1 / USE_RATE))[lengths]
        )
        usages = np.clip(
            usages * np.minimum(config_values, 2) ** USE_RATE, 1e-100, demand.max()
        )
        prices = prices * np.clip(shortage, 1 / 3, 3) ** (PRICE_RATE / USE_RATE)
    keep_mask = (
        np.bincount(config_indices, usages[config_indices] / demand[lengths]) > 1e-3
    )
    return {
        configuration: usage
        for configuration, usage, keep in zip(
            initial_usages, usages.tolist(), keep_mask
        )
        if keep
    }, prices


def _round_solution(
    usages: dict[Configuration, float], remaining: np.ndarray
) -> Counter[Configuration]:
    """Round usages down, then round up fractional parts of at least 0.5, largest first.

    The assigned pieces are subtracted from ``remaining`` in place.
    """
    floors = [
        (configuration, int(usage))
        for configuration, usage in Counter(usages).most_common()
        if usage >= 1
    ]
    remainders = Counter(
        {
            configuration: usage % 1
            for configuration, usage in usages.items()
            if usage % 1 >= 0.5
        }
    )
    rounded: Counter[Configuration] = Counter()
    for configuration, target_count in floors + [
        (configuration, 1) for configuration, _ in remainders.most_common()
    ]:
        lengths, multiplicities = np.unique(configuration, return_counts=True)
        count = min(target_count, int((remaining[lengths] // multiplicities).min()))
        remaining[lengths] -= count * multiplicities
        rounded[configuration] += count
    return +rounded


def complete_with_best_fit(
    partial_packing: Counter[Configuration], remaining: np.ndarray
) -> Counter[Configuration]:
    """Pack the remaining pieces using best-fit decreasing. Identical sequences are updated in bulk."""
    capacity = len(remaining) - 1
    sequences = partial_packing.copy()
    by_free_space: list[list[Configuration]] = [[] for _ in range(capacity + 1)]
    sequences[()] = int(remaining.sum())
    for configuration in sequences:
        by_free_space[capacity - sum(configuration)].append(configuration)
    for length in np.flatnonzero(remaining)[::-1].tolist():
        num_pending = int(remaining[length])
        while num_pending:
            free_space = next(
                free_space
                for free_space in range(length, capacity + 1)
                if by_free_space[free_space]
            )
            best_fit = by_free_space[free_space][-1]
            pieces_per_sequence = min(free_space // length, num_pending)
            num_sequences = min(sequences[best_fit], num_pending // pieces_per_sequence)
            extended = tuple(
                sorted(best_fit + (length,) * pieces_per_sequence, reverse=True)
            )
            if not sequences[extended]:
                by_free_space[free_space - pieces_per_sequence * length].append(
                    extended
                )
            sequences.update({extended: num_sequences, best_fit: -num_sequences})
            if not sequences[best_fit]:
                by_free_space[free_space].pop()
            num_pending -= num_sequences * pieces_per_sequence
    del sequences[()]
    return +sequences
