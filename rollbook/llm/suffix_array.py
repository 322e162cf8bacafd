"""Build the suffix array of a text shard, and merge sorted suffixes from multiple shards."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from rollbook.llm.arrays import concat_ranges, find_runs

# Two ranks and a position must fit in one 63-bit sort key.
MAX_TEXT_BYTES = (1 << 21) - 1
# Number of consecutive positions processed by each lane of the vectorized LCP scan.
_LANE_SIZE = 64


def suffix_ranks(text: np.ndarray) -> np.ndarray:
    """Return the sorted rank of each suffix, using prefix doubling (Larsson and Sadakane, 2007).

    Suffixes with the same first ``depth`` bytes form a group, ranked by its position in the suffix
    array. Each pass sorts every group by the rank of the suffix ``depth`` bytes later, which
    doubles the depth. Singleton groups are final and are skipped in later passes.
    """
    size, bits = len(text), len(text).bit_length()
    keys, depth = _pack_prefixes(text, 63 - bits)
    # Ranks are 1-based so that the empty suffix keeps rank 0 and sorts first.
    ranks = np.zeros(size + 1, np.int32)
    suffixes = np.arange(size)
    sorted_positions = np.arange(1, size + 1, dtype=np.int32)
    while len(suffixes):
        keys <<= bits
        keys |= suffixes
        keys.sort()
        suffixes = keys & ((1 << bits) - 1)
        keys >>= bits
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        group_ranks = np.maximum.accumulate(sorted_positions * is_group_start[:-1])
        ranks[suffixes] = group_ranks
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        suffixes = suffixes.take(tied)
        sorted_positions = sorted_positions.take(tied)
        keys = group_ranks.take(tied).astype(np.int64) << bits | ranks.take(
            suffixes + depth
        )
        depth *= 2
    return ranks[:size] - 1


def _pack_prefixes(text: np.ndarray, bits: int) -> tuple[np.ndarray, int]:
    """Pack the longest prefix of each suffix that fits in ``bits``, encoding only the byte values in use."""
    alphabet = np.cumsum(np.bincount(text, minlength=256) > 0)
    base = max(int(alphabet[-1]), 1) + 1
    symbols = np.concatenate([alphabet.take(text), np.zeros(bits, np.int64)])
    keys, depth = np.zeros(len(text), np.int64), 0
    while base ** (depth + 1) <= 1 << bits:
        keys *= base
        keys += symbols[depth : depth + len(text)]
        depth += 1
    return keys, depth


def build_suffix_array(ranks: np.ndarray) -> np.ndarray:
    """Invert ``ranks`` to get the start position of each suffix in sorted order."""
    suffix_array = np.empty(len(ranks), np.int64)
    suffix_array[ranks] = np.arange(len(ranks))
    return suffix_array


def uint64_windows(text: np.ndarray, extra_positions: int = 1) -> np.ndarray:
    """Return the eight bytes at each position as a uint64, zero-padded for ``extra_positions`` past the end."""
    padded = np.concatenate([text, np.zeros(extra_positions + 7, np.uint8)])
    return np.ndarray(len(text) + extra_positions, "<u8", padded, strides=1)


def compute_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, max_length: int
) -> np.ndarray:
    """Return each entry's longest common prefix (LCP) length with its predecessor, capped at ``max_length``.

    Uses the algorithm of Kasai et al. (2001): in text order, the LCP drops by at most one byte
    from one suffix to the next, so the comparison resumes from there. The scan is vectorized over
    many lanes of the text and compares eight bytes at a time.
    """
    size, words = len(text), uint64_windows(text)
    lane_starts = np.arange(0, size, _LANE_SIZE)
    predecessors = np.full(len(lane_starts) * _LANE_SIZE, size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    lcp_by_step = np.empty((_LANE_SIZE, len(lane_starts)), np.int32)
    lcp = np.zeros(len(lane_starts), np.int64)
    for step, previous in enumerate(
        predecessors.reshape(-1, _LANE_SIZE).T.astype(np.int64, order="C")
    ):
        current = np.minimum(lane_starts + step, size)
        max_lcp = np.minimum(size - np.maximum(current, previous), max_length)
        lcp = np.minimum(np.maximum(lcp - 1, 0), max_lcp)
        matched = _count_matching_bytes(words, current + lcp, previous + lcp)
        lcp += matched
        active = np.flatnonzero((matched == 8) & (lcp < max_lcp))
        while len(active):
            matched = _count_matching_bytes(
                words, current[active] + lcp[active], previous[active] + lcp[active]
            )
            lcp[active] += matched
            active = active[(matched == 8) & (lcp[active] < max_lcp[active])]
        lcp_by_step[step] = lcp = np.minimum(lcp, max_lcp)
    return lcp_by_step.T.ravel().take(suffix_array)


def _count_matching_bytes(
    words: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the matching leading bytes, up to eight, at each pair of positions."""
    difference = words[left] ^ words[right]
    return np.bitwise_count(~difference & (difference - 1)) >> 3


def merge_sorted_runs(
    text: np.ndarray,
    suffixes: np.ndarray,
    length: int,
    sizes: np.ndarray,
    groups: np.ndarray,
    owners: np.ndarray,
) -> np.ndarray:
    """Flag the ``suffixes`` whose first ``length`` bytes also occur under a smaller owner in the same group.

    The input consists of sorted runs, each with a size, a group and an owner, in ascending order of
    group and owner. Adjacent runs are merged pairwise until one run per group remains. Each suffix
    of the right run is located in the left run by binary search, and is flagged as a duplicate
    instead of inserted if it matches there. Returns a boolean mask over ``text``.
    """
    group_starts, run_counts = find_runs(groups)
    first_run = np.repeat(group_starts, run_counts)
    last_run_index = np.repeat(run_counts - 1, run_counts)
    run_index = concat_ranges(0, run_counts)
    run_ids = np.repeat(np.arange(len(sizes)), sizes)
    # Reserve a four-byte prefix on each key for the run pair's ID, so that one search covers all pairs.
    windows = sliding_window_view(
        np.concatenate([np.zeros(4, np.uint8), text]), length + 4
    )

    def build_search_keys(indices: np.ndarray) -> np.ndarray:
        keys = windows[suffixes[indices]]
        keys[:, :4] = (
            (first_run + run_index // 2)
            .astype(">u4")[run_ids[indices], None]
            .view(np.uint8)
        )
        return keys.view(f"S{length + 4}").ravel()

    duplicate_mask = np.zeros(len(text), bool)
    while (needs_merge := (last_run_index > 0)[run_ids]).any():
        suffixes, run_ids = suffixes[needs_merge], run_ids[needs_merge]
        is_right = (run_index % 2 == 1)[run_ids]
        left = np.flatnonzero(~is_right)
        right = np.flatnonzero(is_right)
        left_keys = build_search_keys(left)
        right_keys = build_search_keys(right)
        insert_at = np.searchsorted(left_keys, right_keys)
        candidates = np.minimum(insert_at, len(left_keys) - 1)
        is_duplicate = (left_keys[candidates] == right_keys) & (
            owners[run_ids[left[candidates]]] < owners[run_ids[right]]
        )
        duplicate_mask[suffixes[right[is_duplicate]]] = True
        merged = np.insert(left, insert_at[~is_duplicate], right[~is_duplicate])
        suffixes, run_ids, run_index, last_run_index = (
            suffixes[merged],
            run_ids[merged],
            run_index // 2,
            last_run_index // 2,
        )
    return duplicate_mask
