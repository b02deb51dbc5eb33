"""Compute a bin-packing plan for sequences from a histogram of piece lengths.

A configuration is a list of lengths that fit in one sequence. A linear program determines how often to
use each one so that all pieces fit in as few sequences as possible. Its size depends only on the
capacity, not on the number of pieces.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

# Piece lengths in descending order.
Configuration = tuple[int, ...]

_PRICING_STEPS = 40
_UPDATES_PER_STEP = 25
_FINAL_TEMPERATURE = 0.25
_NEGLIGIBLE_SHARE = 1e-4


def solve_knapsack(
    lengths: np.ndarray, prices: np.ndarray, capacity: int, jitter: np.ndarray
) -> list[int]:
    """Solve the unbounded knapsack problem, returning the best length to add for each amount of free space, or 0.

    ``lengths`` must be sorted ascending. ``jitter[space % len(jitter)]`` is added to the values before
    choosing, which spreads the choices across solutions of nearly equal value.
    """
    best_value = np.zeros(capacity + 1)
    choice = [0] * (capacity + 1)
    for space, n_feasible in enumerate(
        np.searchsorted(lengths, np.arange(capacity + 1), "right")
    ):
        values = prices[:n_feasible] + best_value[space - lengths[:n_feasible]]
        best_value[space] = values.max(initial=0)
        if best_value[space] > 0:
            choice[space] = int(
                lengths[(values + jitter[space % len(jitter), :n_feasible]).argmax()]
            )
    return choice


def _complete_configuration(
    length: int, choices: list[int], capacity: int
) -> Configuration:
    pieces, space = [length], capacity - length
    while choices[space]:
        pieces.append(choices[space])
        space -= choices[space]
    return tuple(sorted(pieces, reverse=True))


def solve_fractional(
    histogram: dict[int, int], capacity: int
) -> dict[Configuration, float]:
    """Compute a fractional sequence count for each configuration using multiplicative weights.

    Each length has a weight, stored as a price in tokens: ``temperature * log(weight)``. A
    configuration is used in proportion to the product of its pieces' weights. Each update multiplies
    a length's weight by a power of demand over supply, and the knapsack step adds a high-value
    configuration for each length. Lowering the temperature concentrates usage on the best configurations.
    """
    lengths, demand = np.array(sorted(histogram.items())).T
    prices = lengths.astype(float)
    step_sizes = lengths / capacity
    # Cap each price at one piece's share of a sequence packed with only that length.
    max_prices = capacity / (capacity // lengths)
    rng = np.random.default_rng(0)
    singletons = [(length,) for length in lengths.tolist()]
    solution: dict[Configuration, float] = {}
    for temperature in np.geomspace(
        max(capacity / 128, 1), _FINAL_TEMPERATURE, _PRICING_STEPS
    ):
        jitter = temperature * (
            rng.gumbel(size=(61, lengths.size)) + np.log(demand * lengths)
        )
        choices = solve_knapsack(lengths, prices, capacity, jitter)
        pool = list(
            dict.fromkeys(
                [
                    *singletons,
                    *solution,
                    *(
                        _complete_configuration(length, choices, capacity)
                        for (length,) in singletons
                    ),
                ]
            )
        )
        row = np.repeat(np.arange(len(pool)), [len(pieces) for pieces in pool])
        column = np.searchsorted(
            lengths, [length for pieces in pool for length in pieces]
        )
        base_usage = 1 / np.bincount(row, 1 / demand[column])
        for _ in range(_UPDATES_PER_STEP):
            surplus = np.bincount(row, prices[column]) - capacity
            usage = base_usage * np.exp(np.clip(surplus / temperature, -200, 200))
            supply = np.bincount(column, usage[row])
            # Limit weight increases, since the configurations that would constrain them may not be in the pool yet.
            prices = np.minimum(
                prices + temperature * step_sizes * np.log(demand / supply).clip(max=1),
                max_prices,
            )
        solution = {
            pool[i]: usage[i]
            for i in np.flatnonzero(usage > _NEGLIGIBLE_SHARE * base_usage)
        }
    return solution


def round_solution(
    solution: dict[Configuration, float], remaining: Counter[int]
) -> Counter[Configuration]:
    """Round to integer sequence counts, subtracting the assigned pieces from ``remaining`` in place.

    Configurations with the longest pieces go first, as those are the hardest to place later. Each
    rounding remainder carries over to the next configuration, so a similar one compensates for it.
    """
    plan: Counter[Configuration] = Counter()
    carry = 0.5
    for pieces in sorted(solution, reverse=True):
        target_count, carry = divmod(carry + solution[pieces], 1)
        required = Counter(pieces) if target_count else {}
        n_sequences = min(
            [
                int(target_count),
                *(remaining[length] // count for length, count in required.items()),
            ]
        )
        if n_sequences:
            plan[pieces] = n_sequences
            remaining.subtract(
                {length: count * n_sequences for length, count in required.items()}
            )
    return plan


def add_best_fit(
    plan: Counter[Configuration], remaining: Counter[int], capacity: int
) -> Counter[Configuration]:
    """Pack the ``remaining`` pieces using best-fit decreasing, adding new sequences as needed."""
    bins_by_space: list[list[tuple[Configuration, int]]] = [
        [] for _ in range(capacity + 1)
    ]

    def add_bins(pieces: Configuration, n_sequences: int) -> None:
        if pieces and n_sequences:
            bins_by_space[capacity - sum(pieces)].append((pieces, n_sequences))

    for pieces, n_sequences in plan.items():
        add_bins(pieces, n_sequences)
    for length, count in sorted(remaining.items(), reverse=True):
        space = length
        while count:
            space = next(
                (free for free in range(space, capacity) if bins_by_space[free]),
                capacity,
            )
            pieces, n_sequences = (
                bins_by_space[space].pop() if space < capacity else ((), count)
            )
            per_sequence = min(space // length, count)
            n_filled = min(n_sequences, count // per_sequence)
            add_bins(pieces, n_sequences - n_filled)
            add_bins(pieces + (length,) * per_sequence, n_filled)
            count -= n_filled * per_sequence
    final_plan: Counter[Configuration] = Counter()
    for bins in bins_by_space:
        for pieces, n_sequences in bins:
            final_plan[tuple(sorted(pieces, reverse=True))] += n_sequences
    return final_plan


def plan_sequences(histogram: dict[int, int], capacity: int) -> Counter[Configuration]:
    """Return the number of sequences per configuration, covering exactly the pieces in ``histogram``."""
    remaining = Counter(histogram)
    plan = (
        round_solution(solve_fractional(histogram, capacity), remaining)
        if histogram
        else Counter()
    )
    return add_best_fit(plan, remaining, capacity)
