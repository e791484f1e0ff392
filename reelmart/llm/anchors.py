"""Content-defined chunking in which identical byte windows always get the same anchor.

A window's anchor is the minimum hash of its fixed-length n-grams, as in winnowing (Schleimer,
Wilkerson and Aiken, 2003). It depends only on the window's bytes, and adjacent windows usually
share it. A chunk is a run of consecutive windows with the same anchor.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from reelmart.llm.arrays import (
    GOLDEN_GAMMA,
    uint64_windows,
    mix64,
    run_start_mask,
    ragged_indices,
)

_BLOCK_WINDOWS = 1 << 16
# Repetitive text can keep one anchor indefinitely, so chunks are capped at this many anchor ranges.
_MAX_RANGES = 4


class AnchoredChunks(NamedTuple):
    """A batch of chunks. Chunk `i` spans `lengths[i]` bytes from `starts[i]` in text `rows[i]`.

    `recurs` is true if the anchor occurs more than once in the chunk; false positives are possible.
    """

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    recurs: np.ndarray


def split_anchored_chunks(
    data: np.ndarray, bounds: np.ndarray, window: int, ngram_size: int
) -> Iterator[AnchoredChunks]:
    """Yield chunks that cover every `window`-byte window of each text exactly once.

    Anchors are hashes of `ngram_size` bytes. The texts are concatenated in `data`, delimited by the
    offsets in `bounds`, and processed in blocks.
    """
    ngrams_per_window = window - ngram_size + 1
    for offset in range(0, len(data) - window + 1, _BLOCK_WINDOWS):
        hashes = _hash_ngrams(
            data[offset : offset + _BLOCK_WINDOWS + window - 1], ngram_size
        )
        min_hashes = hashes
        for shift in _doubling_shifts(1, ngrams_per_window):
            min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])

        is_run_start = run_start_mask(min_hashes)
        is_run_start[
            bounds[(bounds > offset) & (bounds < offset + len(min_hashes))] - offset
        ] = True
        run_starts = np.flatnonzero(is_run_start) + offset
        rows = np.searchsorted(bounds, run_starts, side="right") - 1
        run_ends = np.append(run_starts[1:], offset + len(min_hashes))
        window_counts = np.maximum(
            np.minimum(run_ends, bounds[rows + 1] - window + 1) - run_starts, 0
        )

        max_windows = _MAX_RANGES * ngrams_per_window
        run_index, chunk_index = ragged_indices(-(-window_counts // max_windows))
        anchors = min_hashes[run_starts[run_index] - offset]
        sorted_hashes = np.sort(hashes[hashes <= anchors.max(initial=0)])
        yield AnchoredChunks(
            rows[run_index],
            (run_starts - bounds[rows])[run_index] + chunk_index * max_windows,
            np.minimum(
                window_counts[run_index] - chunk_index * max_windows, max_windows
            )
            + window
            - 1,
            anchors.view(np.int64),
            np.searchsorted(sorted_hashes, anchors, side="right")
            - np.searchsorted(sorted_hashes, anchors)
            > 1,
        )


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of `ngram_size` bytes by repeatedly combining hashes of shorter ones."""
    base_size = min(ngram_size, 8)
    hashes = mix64(
        uint64_windows(data)[: len(data) - base_size + 1] << 8 * (8 - base_size)
    )
    for shift in _doubling_shifts(base_size, ngram_size):
        shifted_hashes = hashes[shift:]
        hashes = hashes[:-shift] * (GOLDEN_GAMMA + 2 * shift)
        hashes += shifted_hashes
    return hashes


def _doubling_shifts(span: int, target_span: int) -> Iterator[int]:
    """Yield the offsets at which to merge two ranges to grow `span` to `target_span` by doubling."""
    while span < target_span:
        yield min(span, target_span - span)
        span *= 2
