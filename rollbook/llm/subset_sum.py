"""Choose how many documents of each length to sample so that their total length matches a budget."""

import numpy as np

# Portion of the budget reserved for the exact subset-sum solver. Its DP table has about twice as many entries.
RESERVE = 1 << 15


def sample_to_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many documents to sample for each length, out of the ``counts`` available.

    ``lengths`` must be positive and ascending. All but ``RESERVE`` of the budget is sampled
    proportionally, which preserves the length distribution. A bounded knapsack over the remaining
    documents then fills the rest as closely as possible. Budgets up to ``RESERVE`` use only the knapsack.
    """
    rng = np.random.default_rng(seed)
    sampled_counts = _sample_proportionally(
        lengths, counts, max(budget - RESERVE, 0), rng
    )
    return sampled_counts + _solve_subset_sum(
        lengths, counts - sampled_counts, budget - int(sampled_counts @ lengths), rng
    )


def _sample_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Stochastically round each length's quota, longest first, so shorter lengths absorb the rounding error."""
    sampled_counts = np.zeros_like(counts)
    remaining_size = int(counts @ lengths)
    for index in reversed(range(len(lengths))):
        length = int(lengths[index])
        count = int(counts[index])
        sampled_counts[index] = quota = min(
            int(count * budget / remaining_size + rng.random()), count, budget // length
        )
        budget = budget - quota * length
        remaining_size = remaining_size - count * length
    return sampled_counts


def _solve_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the per-length counts whose total length is closest to ``budget``; ties go to the smaller total."""
    items = [
        (length_index, num_docs)
        for length_index, count in enumerate(
            np.minimum(counts, 2 * budget // lengths).tolist()
        )
        for num_docs in _split_into_powers_of_two(count)
    ]
    # For backtracking, record the item that first made each sum reachable.
    last_item = np.zeros(2 * budget + 1, np.int32)
    reachable = np.arange(2 * budget + 1) == 0
    for item_index in rng.permutation(len(items)):
        if reachable[budget]:
            break
        length_index, num_docs = items[item_index]
        weight = num_docs * lengths[length_index]
        new_sums = weight + np.flatnonzero(reachable[:-weight] & ~reachable[weight:])
        reachable[new_sums], last_item[new_sums] = True, item_index

    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - budget).argmin()]
    sampled_counts = np.zeros_like(counts)
    while total:
        length_index, num_docs = items[last_item[total]]
        sampled_counts[length_index] += num_docs
        total -= num_docs * lengths[length_index]
    return sampled_counts


def _split_into_powers_of_two(count: int) -> list[int]:
    """Split ``count`` into 1, 2, 4, ... and a remainder, so every integer up to ``count`` is a subset sum."""
    sizes = [1 << power for power in range((count + 1).bit_length() - 1)]
    return sizes + [count - sum(sizes)] * (count > sum(sizes))
