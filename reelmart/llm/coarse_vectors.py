"""4-bit scalar quantisation for pruning dissimilar vector pairs without false negatives.

Each code is stored with its angular quantisation error. By the triangle inequality, the angle
between two codes is at most the angle between the original vectors plus both errors.
"""

import numpy as np

_QUANTISATION_STEPS = 7
# In radians; exceeds the floating-point error of any angle, even one near zero.
_TOLERANCE = 1e-4


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Quantise non-zero rows, returning codes (two components per byte) and errors in radians."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    scaled = np.pad(scaled, ((0, 0), (0, vectors.shape[1] % 2)))
    levels = (np.rint(scaled * _QUANTISATION_STEPS) + _QUANTISATION_STEPS).astype(
        np.uint8
    )
    codes = levels[:, ::2] << 4 | levels[:, 1::2]
    cosines = np.sum(_decode_unit_vectors(codes) * scaled, axis=1) / np.linalg.norm(
        scaled, axis=1
    )
    return codes, np.arccos(np.minimum(cosines, 1))


def may_have_neighbour(
    codes: np.ndarray, errors: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Return a mask that is False only for rows that cannot reach `min_cosine` with another row."""
    unit_vectors = _decode_unit_vectors(codes)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -1)
    min_angles = np.arccos(np.clip(cosines.max(axis=1), -1, 1))
    return min_angles <= np.arccos(min_cosine) + errors + errors.max() + _TOLERANCE


def _decode_unit_vectors(codes: np.ndarray) -> np.ndarray:
    levels = np.stack([codes >> 4, codes & 15], axis=2).reshape(len(codes), -1) - float(
        _QUANTISATION_STEPS
    )
    return levels / np.linalg.norm(levels, axis=1, keepdims=True)
