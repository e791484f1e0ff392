"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a unit vector passes it if their inner product exceeds the cap height.
Similar vectors pass many of the same filters. The directions are never materialised: after a random
rotation the space is split into blocks, and a direction consists of one random codeword per block.
Inner products are then sums over blocks, so the search can prune any partial combination that
cannot reach the height.
"""

from dataclasses import dataclass, replace
from functools import cached_property
from itertools import count
from math import ceil, log, sqrt

import numpy as np

from reelmart.llm.arrays import bounds_of

_MIN_WIDTH = 16
_MAX_CODEWORDS = 256
_TRIAL_PAIRS = 4000


@dataclass(frozen=True)
class CapFilters:
    """Filters from `codes` independent product codes, each covering `cap_share` of the sphere.

    A code has about 1 / `cap_share` filters, so a vector passes about one filter per code.
    """

    dimension: int
    cap_share: float
    seed: int = 0
    codes: int = 1

    def with_recall(self, cosine: float, recall: float) -> "CapFilters":
        """Return a copy with enough codes for `recall` of the pairs at `cosine` to share a filter.

        Recall is estimated on random pairs. The codes are random too, so it holds for any pair.
        """
        rng = np.random.default_rng(self.seed)
        left, noise = _l2_normalise(rng.standard_normal((2, _TRIAL_PAIRS, self._width)))
        noise = _l2_normalise(
            noise - left * np.sum(left * noise, axis=1, keepdims=True)
        )
        right = cosine * left + sqrt(1 - cosine**2) * noise
        for n_codes in count(1):
            code = self._code(n_codes - 1)
            matches = (self._list_decode(vectors, *code) for vectors in (left, right))
            shared = np.intersect1d(
                *(rows * self._size + filters for rows, filters in matches)
            )
            left, right = (
                np.delete(vectors, shared // self._size, 0) for vectors in (left, right)
            )
            if len(left) <= (1 - recall) * _TRIAL_PAIRS:
                return replace(self, codes=n_codes)

    def passed_by(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of the filters each vector passes, as flat values and list offsets."""
        padded = np.pad(
            _l2_normalise(vectors), ((0, 0), (0, self._width - self.dimension))
        )
        matches = [self._list_decode(padded, *code) for code in self._codes]
        rows = np.concatenate([code_rows for code_rows, _ in matches])
        filters = np.concatenate(
            [ids + i * self._size for i, (_, ids) in enumerate(matches)]
        )
        lengths = np.bincount(rows, minlength=len(vectors))
        return filters[np.argsort(rows, kind="stable")], bounds_of(lengths)

    def directions(self) -> np.ndarray:
        """Materialise all filter directions in id order. Only suitable for small codes."""
        choices = np.indices([self._codewords] * self._blocks).reshape(self._blocks, -1)
        return np.vstack(
            [
                np.hstack([block[ids] for block, ids in zip(codewords, choices)])
                @ rotation.T
                for rotation, codewords in self._codes
            ]
        )

    @cached_property
    def height(self) -> float:
        """The inner-product threshold at which a cap covers `cap_share` of the sphere."""
        heights = np.linspace(1, 0, 100_001)
        area = np.cumsum((1 - heights**2) ** ((self._width - 3) / 2))
        return float(heights[np.searchsorted(area, 2 * self.cap_share * area[-1])])

    def _list_decode(
        self, vectors: np.ndarray, rotation: np.ndarray, codewords: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For one code, return row indices and filter ids whose inner product exceeds `height`."""
        subvectors = (
            (vectors @ rotation).reshape(len(vectors), self._blocks, -1).swapaxes(0, 1)
        )
        scores = subvectors @ codewords.swapaxes(1, 2)
        max_scores = scores.max(axis=2)
        rows = np.arange(len(vectors))
        filters = np.zeros(len(vectors), np.int64)
        slack = max_scores.sum(axis=0) - self.height
        for score_gaps in max_scores[:, :, None] - scores:
            feasible, codeword_ids = np.nonzero(score_gaps[rows] < slack[:, None])
            rows = rows[feasible]
            filters = filters[feasible] * self._codewords + codeword_ids
            slack = slack[feasible] - score_gaps[rows, codeword_ids]
        return rows, filters

    def _code(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Generate a random rotation and per-block codewords that concatenate to unit vectors."""
        rng = np.random.default_rng([self.seed, index + 1])
        rotation = np.linalg.qr(rng.standard_normal((self._width, self._width))).Q
        shape = (self._blocks, self._codewords, self._width // self._blocks)
        return rotation, _l2_normalise(rng.standard_normal(shape)) / sqrt(self._blocks)

    @cached_property
    def _codes(self) -> list[tuple[np.ndarray, np.ndarray]]:
        return list(map(self._code, range(self.codes)))

    @cached_property
    def _blocks(self) -> int:
        return max(2, ceil(-log(self.cap_share, _MAX_CODEWORDS)))

    @cached_property
    def _codewords(self) -> int:
        return ceil(self.cap_share ** (-1 / self._blocks))

    @cached_property
    def _size(self) -> int:
        return self._codewords**self._blocks

    @cached_property
    def _width(self) -> int:
        return ceil(max(self.dimension, _MIN_WIDTH) / self._blocks) * self._blocks


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
