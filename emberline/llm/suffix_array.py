"""Build suffix and longest common prefix (LCP) arrays for a shard of bytes, and merge sorted runs."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

import numpy as np

# Two ranks and a position are packed into one 64-bit key, so a single sort refines all groups at once.
_POSITION_BITS = 20
MAX_SHARD_BYTES = (1 << _POSITION_BITS) - 1
_INITIAL_DEPTH = 5
_LANE_BYTES = 32


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order.

    Uses prefix doubling, following Larsson and Sadakane, "Faster Suffix Sorting" (2007). Suffixes that
    share their first ``depth`` bytes form a group, ranked by its position in the array. Sorting each group
    by the rank of the suffix ``depth`` bytes later doubles the depth. Singleton groups are already
    sorted and are skipped in later rounds.
    """
    size = len(text)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"A shard holds {MAX_SHARD_BYTES} bytes at most")
    slots = suffixes = np.arange(size)
    padded = np.pad(text, (0, _INITIAL_DEPTH))
    keys = np.zeros(size, np.int64)
    for shift in range(_INITIAL_DEPTH):
        keys = keys << 8 | padded[shift : shift + size]
    keys = keys << 3 | np.minimum(size - suffixes, _INITIAL_DEPTH)

    suffix_array = np.empty(size, np.int64)
    rank_by_suffix = np.zeros(size + 1, np.int32)
    depth = _INITIAL_DEPTH
    while len(slots):
        packed_keys = np.sort(keys << _POSITION_BITS | suffixes)
        keys = packed_keys >> _POSITION_BITS
        suffixes = packed_keys & MAX_SHARD_BYTES
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks = np.maximum.accumulate((slots + 1) * is_group_start[:-1])
        suffix_array[slots], rank_by_suffix[suffixes] = suffixes, ranks
        unsorted = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        keys = (
            ranks[unsorted] << _POSITION_BITS
            | rank_by_suffix[np.minimum(suffixes + depth, size)]
        )
        depth *= 2
    return suffix_array


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the LCP length of each suffix in ``suffix_array`` with its predecessor, capped at ``max_length``.

    Kasai's algorithm scans the text and starts each comparison at the previous LCP length minus one.
    This vectorized version splits the text into short lanes and scans them in lockstep, eight bytes per comparison.
    """
    size = len(text)
    predecessors = np.empty(size, np.int64)
    lcp = np.empty(size, np.int64)
    predecessors[suffix_array] = np.append(size, suffix_array)[:-1]
    words = np.ndarray(size + 1, "<u8", np.pad(text, (0, 8)), strides=1).copy()
    lengths = np.zeros(size // _LANE_BYTES + 1, np.int64)
    for step in range(_LANE_BYTES):
        suffixes = np.arange(step, size, _LANE_BYTES)
        prev_suffixes = predecessors[suffixes]
        limits = np.minimum(max_length, size - np.maximum(suffixes, prev_suffixes))
        lengths = np.maximum(lengths[: len(suffixes)] - 1, 0)
        active = np.flatnonzero(lengths < limits)
        while len(active):
            matched = lengths[active]
            diff_bits = (
                words[suffixes[active] + matched]
                ^ words[prev_suffixes[active] + matched]
            )
            lengths[active] = (
                matched + np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
            )
            active = active[(diff_bits == 0) & (matched + 8 < limits[active])]
        lcp[suffixes] = lengths = np.minimum(lengths, limits)
    return lcp[suffix_array]


def merge_sorted_runs(runs: Iterable[np.ndarray], key: str) -> np.ndarray:
    """Merge record arrays sorted by ``key`` pairwise, using binary search to find the insertion points."""
    queue = deque(runs)
    while len(queue) > 1:
        left, right = queue.popleft(), queue.popleft()
        queue.append(np.insert(left, np.searchsorted(left[key], right[key]), right))
    return queue[0]
