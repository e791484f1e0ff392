"""Vectorized word splitting and 64-bit hashing of words and word shingles.

A word is a run of characters other than whitespace and ASCII control characters.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmart.llm.arrays import (
    GOLDEN_GAMMA,
    bounds_of,
    uint64_windows,
    flatten_bytes,
    mix64,
    ragged_indices,
)

SHINGLE_WORDS = 5

# Non-ASCII Unicode whitespace characters, encoded as UTF-8.
UNICODE_SPACES = [
    chr(code).encode()
    for code in (
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    )
]

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Byte offsets of the words in a batch of texts.

    Word `i` is `data[starts[i]:ends[i]]`; text `t` contains words `bounds[t]:bounds[t + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        windows = uint64_windows(self.data)
        lengths = self.ends - self.starts
        hashes = windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        word_idx, block_idx = ragged_indices(extra_blocks)
        offsets = self.starts[long_words][word_idx] + 8 * (block_idx + 1)
        values = (
            windows[offsets]
            & _LOW_BYTE_MASKS[np.minimum(self.ends[long_words][word_idx] - offsets, 8)]
        )
        values = mix64(values + (block_idx + 1).astype(np.uint64) * GOLDEN_GAMMA)
        hashes[long_words] += np.add.reduceat(values, bounds_of(extra_blocks)[:-1])
        return mix64(hashes)


def split_words(texts: pa.Array) -> WordSpans:
    """Split each text into words and return their byte spans."""
    data, text_offsets = flatten_bytes(texts)
    in_word = data > ord(" ")
    lead_offsets = np.flatnonzero((data == 0xC2) | (data >= 0xE1))
    if len(lead_offsets):
        lookahead = uint64_windows(data)[lead_offsets]
        for width in (2, 3):
            codes = [
                int.from_bytes(s, "little") for s in UNICODE_SPACES if len(s) == width
            ]
            space_offsets = lead_offsets[
                np.isin(lookahead & _LOW_BYTE_MASKS[width], codes)
            ]
            in_word[space_offsets[:, None] + np.arange(width)] = False
    mid_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[1:], in_word[:-1], out=mid_word[1:-1])
    mid_word[text_offsets] = False
    starts = np.flatnonzero(in_word > mid_word[:-1])
    ends = np.flatnonzero(in_word > mid_word[1:]) + 1
    return WordSpans(data, starts, ends, np.searchsorted(starts, text_offsets))


def hash_shingles(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> list[np.ndarray]:
    """Return case-insensitive hashes of each text's shingles of `shingle_words` words, in order.

    A text with fewer words yields a single shingle, and a text with no words yields none.
    """
    words = split_words(pc.utf8_lower(texts))
    word_counts = np.diff(words.bounds)
    pad_width = shingle_words - 1
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], pad_width), 0)
    hashes = padded[: len(padded) - pad_width].copy()
    for offset in range(1, shingle_words):
        hashes *= GOLDEN_GAMMA
        hashes += padded[offset : offset + len(hashes)]
    hashes = mix64(hashes)
    starts = words.bounds[:-1] + pad_width * np.arange(len(word_counts))
    ends = starts + np.maximum(word_counts - pad_width, word_counts > 0)
    return [hashes[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def build_term_vectors(terms: np.ndarray, bounds: np.ndarray, dim: int) -> np.ndarray:
    """Build a feature-hashed vector of square-rooted relative term frequencies for each row.

    `dim` must be a power of two. Rows with terms have unit L2 norm; empty rows are zero vectors.
    """
    term_counts = np.diff(bounds)
    buckets = np.repeat(np.arange(len(term_counts)) * dim, term_counts) + (
        terms & dim - 1
    ).astype(np.int64)
    freqs = (
        np.bincount(buckets, minlength=len(term_counts) * dim)
        .astype(np.float32)
        .reshape(-1, dim)
    )
    return np.sqrt(freqs / np.maximum(term_counts, 1).astype(np.float32)[:, None])
