"""Suffix array construction by two-stage sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003).

A suffix is *S-type* if it sorts before its successor, the suffix starting one byte later, and
*L-type* otherwise. Only S-type suffixes are sorted by comparison. An L-type suffix sorts after its
successor, so its position can be induced from the successor's in one scan over first-byte buckets.
"""

import numpy as np

from reelmart.llm.arrays import bounds_of, uint64_windows, run_start_mask

# A symbol encodes a byte and its suffix type; 0 is the end sentinel. Each sort key packs seven.
_SYMBOL_BITS = 9
_KEY_SYMBOLS = 7
# Tie-breaking keys pack only three symbols to leave room for the current rank.
_TIE_SYMBOLS = 3
_TIE_BITS = 32


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of the byte array `data`, in lexicographic order."""
    if not len(data):
        return np.empty(0, np.int64)
    run_ends = np.flatnonzero(data[:-1] != data[1:])
    is_s_type = np.repeat(
        data[run_ends] < data[run_ends + 1], np.diff(run_ends, prepend=-1)
    )
    is_s_type = np.pad(is_s_type, (0, len(data) - len(is_s_type)))
    return _induced_sort(data, _sort_s_type_suffixes(data, is_s_type))


def build_lcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and the previous one.

    If the same byte precedes both, the LCP is one less than that of the suffix one byte earlier
    (Kärkkäinen, Manzini and Puglisi, 2009), so only the remaining (irreducible) pairs are compared.
    """
    if not len(data):
        return np.empty(0, np.int64)
    prev_bytes = np.concatenate([[256], data[:-1]], dtype=np.int16)[suffix_array]
    irreducible = np.flatnonzero(run_start_mask(prev_bytes))[1:]
    curr = suffix_array[irreducible]
    prev = suffix_array[irreducible - 1]
    ends = np.zeros(len(data), np.int64)
    ends[curr], ends[suffix_array[0]] = (
        curr + _common_prefix_lengths(data, curr, prev),
        suffix_array[0],
    )
    return np.maximum.accumulate(ends)[suffix_array] - suffix_array


def _sort_s_type_suffixes(data: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
    """Return the start offsets of the S-type suffixes in lexicographic order.

    Suffixes are compared symbol by symbol up to the next S-type suffix. Remaining ties are broken
    by prefix doubling, using the ranks of later S-type suffixes.
    """
    symbols = np.pad(2 * data.astype(np.int64) + is_s_type + 1, (0, _KEY_SYMBOLS))
    keys = symbols[: len(data) + 1].copy()
    for offset in range(1, _KEY_SYMBOLS):
        keys <<= _SYMBOL_BITS
        keys |= symbols[offset : offset + len(keys)]
    starts = np.flatnonzero(is_s_type)
    order = np.empty_like(starts)
    ranks = np.empty_like(starts)

    def sort_and_rank(
        slots: np.ndarray, suffixes: np.ndarray, sort_keys: np.ndarray, kind: str
    ) -> np.ndarray:
        """Sort `suffixes` into `slots`, update their ranks, and return the slots still tied."""
        permutation = np.argsort(sort_keys, kind=kind)
        suffixes = suffixes[permutation]
        is_run_start = run_start_mask(sort_keys[permutation])
        order[slots], ranks[suffixes] = suffixes, np.maximum.accumulate(
            slots * is_run_start
        )
        return slots[~(is_run_start & np.roll(is_run_start, -1))]

    def break_ties(slots: np.ndarray, sort_keys: np.ndarray) -> np.ndarray:
        suffixes = order[slots]
        return sort_and_rank(
            slots, suffixes, ranks[suffixes] << _TIE_BITS | sort_keys, "stable"
        )

    indices = np.arange(len(starts))
    tied = active = sort_and_rank(indices, indices, keys[starts], "quicksort")
    gaps = np.diff(starts, append=len(data))
    depth = _KEY_SYMBOLS
    while len(active := active[gaps[order[active]] >= depth]):
        next_keys = keys[starts[order[active]] + depth]
        active = break_ties(
            active, next_keys >> (_KEY_SYMBOLS - _TIE_SYMBOLS) * _SYMBOL_BITS
        )
        depth += _TIE_SYMBOLS
    stride = 1
    while len(tied):
        tied = break_ties(tied, ranks.take(order[tied] + stride, mode="clip"))
        stride *= 2
    return starts[order]


def _induced_sort(data: np.ndarray, sorted_s_type: np.ndarray) -> np.ndarray:
    """Induce the full suffix array from the sorted S-type suffixes.

    Buckets are scanned in ascending order, appending each L-type predecessor to its own bucket.
    Within a bucket, L-type suffixes precede S-type ones. L-type suffixes that start with a repeated
    byte are induced from the same bucket, in order of increasing run length.
    """
    prev_bytes = np.concatenate([[-1], data[:-1]], dtype=np.int16)
    s_type_bounds = bounds_of(np.bincount(data[sorted_s_type], minlength=256))
    queues = [[np.empty(0, np.int64)] for _ in range(256)]
    queues[data[-1]].append(np.array([len(data) - 1]))
    buckets = []
    for byte in np.flatnonzero(np.bincount(data)).tolist():
        levels = [np.concatenate(queues[byte])]
        while len(levels[-1]):
            levels.append(levels[-1][prev_bytes[levels[-1]] == byte] - 1)
        bucket = np.concatenate(
            [*levels, sorted_s_type[s_type_bounds[byte] : s_type_bounds[byte + 1]]]
        )
        buckets.append(bucket)
        targets = prev_bytes[bucket]
        pending = np.flatnonzero(targets > byte)
        pending = pending[np.argsort(targets[pending], kind="stable")]
        induced = bucket[pending] - 1
        targets = targets[pending]
        run_bounds = [*np.flatnonzero(run_start_mask(targets)).tolist(), len(targets)]
        for start, end in zip(run_bounds, run_bounds[1:]):
            queues[targets[start]].append(induced[start:end])
    return np.concatenate(buckets)


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return LCP lengths of the suffixes at `left` and `right`, comparing eight bytes at a time."""
    windows = uint64_windows(data)
    max_lengths = len(data) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    depth = 0
    while len(active):
        diff_bits = windows[left[active] + depth] ^ windows[right[active] + depth]
        lengths[active] += np.bitwise_count(diff_bits - 1 & ~diff_bits) >> 3
        depth += 8
        active = active[(diff_bits == 0) & (max_lengths[active] > depth)]
    return np.minimum(lengths, max_lengths)
