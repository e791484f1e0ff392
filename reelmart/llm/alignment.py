"""Banded alignment of two sequences of hashes (Ukkonen, "Algorithms for Approximate String
Matching", 1985).

An alignment with `e` edits stays within `e` diagonals of the main diagonal, so only that band is
searched, and each diagonal stores only the furthest point reachable with `e` edits. Time is
quadratic in the edit distance rather than the sequence length, and memory is linear in the length.
"""

import numpy as np

_UNREACHED = -(1 << 40)
_INITIAL_LOOKAHEAD = 256
_MAX_CELLS = 1 << 20


def edit_distance(source: np.ndarray, target: np.ndarray, max_edits: int) -> int | None:
    """Return the Levenshtein distance between two sequences, or None if it exceeds `max_edits`."""
    final_diagonal = len(target) - len(source)
    if abs(final_diagonal) > max_edits:
        return None
    diagonals = np.arange(-max_edits - 1, max_edits + 2)
    last_rows = np.minimum(len(source), len(target) - diagonals)
    furthest = np.full(len(diagonals), _UNREACHED)
    main_index = max_edits + 1
    furthest[main_index] = -1
    for edits in range(max_edits + 1):
        remaining_edits = max_edits - edits
        low = main_index + max(-edits, final_diagonal - remaining_edits, -len(source))
        high = (
            main_index + min(edits, final_diagonal + remaining_edits, len(target)) + 1
        )
        rows = np.maximum(furthest[low:high], furthest[low + 1 : high + 1]) + 1
        rows = np.minimum(
            np.maximum(rows, furthest[low - 1 : high - 1]), last_rows[low:high]
        )
        furthest[low:high] = _extend_diagonals(
            source, target, rows, diagonals[low:high], last_rows[low:high]
        )
        if furthest[main_index + final_diagonal] == len(source):
            return edits
    return None


def _extend_diagonals(
    source: np.ndarray,
    target: np.ndarray,
    rows: np.ndarray,
    diagonals: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Advance each row index along its diagonal, in place, while the sequences match."""
    active = np.flatnonzero(rows < ends)
    active = active[source[rows[active]] == target[rows[active] + diagonals[active]]]
    lookahead = _INITIAL_LOOKAHEAD
    while len(active):
        lookahead = max(1, min(lookahead, _MAX_CELLS // len(active)))
        positions = rows[active, None] + np.arange(lookahead)
        target_values = target.take(positions + diagonals[active, None], mode="clip")
        stop_mask = (source.take(positions, mode="clip") != target_values) | (
            positions >= ends[active, None]
        )
        stopped = stop_mask.any(axis=1)
        rows[active] += np.where(stopped, stop_mask.argmax(axis=1), lookahead)
        active = active[~stopped]
        lookahead = lookahead * 4
    return rows
