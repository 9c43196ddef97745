"""Locality-sensitive filters on the sphere, from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a unit vector passes it if their inner product is at least the cap height. A product code
builds each direction by concatenating one short codeword from each of a few small codebooks. This gives millions of
directions, but the filters a vector passes can be enumerated from its inner products with the codewords alone.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from wardline.llm.arrays import concat_ranges
from wardline.llm.vectors import normalise_rows

# In fewer dimensions, caps small enough to separate unrelated vectors would be narrower than the search angle.
_MIN_DIMENSIONS = 64
_FILTERS_PER_CODE = 2
_MAX_CODEWORDS = 512
_TRIAL_CODES = 8
_TRIAL_PAIRS = 1024


@dataclass(frozen=True)
class CapFilters:
    """Independent product codes, regenerated from the seed on demand so only these parameters are sent to tasks."""

    dimensions: int
    books: int
    words: int
    height: float
    codes: int
    seed: int

    @classmethod
    def design(
        cls,
        dimensions: int,
        cap_fraction: float,
        cosine: float,
        miss_rate: float,
        seed: int,
    ) -> "CapFilters":
        """Build caps that each cover ``cap_fraction`` of the sphere, with enough codes to meet ``miss_rate``.

        The collision probability of a single code is estimated on random pairs with similarity ``cosine``. More
        similar pairs have a lower false negative rate.
        """
        num_directions = _FILTERS_PER_CODE / cap_fraction
        num_codebooks = next(
            n for n in count(2) if num_directions ** (1 / n) <= _MAX_CODEWORDS
        )
        dimensions = (
            math.ceil(max(dimensions, _MIN_DIMENSIONS) / num_codebooks) * num_codebooks
        )
        code_params = (
            dimensions,
            num_codebooks,
            math.ceil(num_directions ** (1 / num_codebooks)),
            _cap_height(dimensions, cap_fraction),
        )
        collision_rate = cls(*code_params, _TRIAL_CODES, seed)._catch_rate(cosine)
        return cls(
            *code_params,
            math.ceil(math.log(miss_rate) / math.log1p(-collision_rate)),
            seed,
        )

    def passed(
        self, unit_vectors: np.ndarray, code: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """List-decode one code, returning the row index and filter id for every filter that a row passes.

        A row's slack is the margin by which its best direction exceeds the cap height. Codewords are chosen one
        codebook at a time, each reducing the slack by its gap to that codebook's best score. Branches with negative
        slack are pruned, so every remaining branch leads to a matching filter.
        """
        scores = self.word_products(unit_vectors, code)
        max_scores = scores.max(axis=2)
        slack = max_scores.sum(axis=0) - np.float32(self.height)
        rows = np.flatnonzero(slack >= 0)
        remaining_slack, filter_ids = slack[rows], np.full(len(rows), code)
        for codebook_scores, codebook_max in zip(scores, max_scores):
            candidate_rows, codeword_ids = np.nonzero(
                codebook_scores >= (codebook_max - slack)[:, None]
            )
            candidate_counts = np.bincount(candidate_rows, minlength=len(unit_vectors))
            indices = concat_ranges(
                (np.cumsum(candidate_counts) - candidate_counts)[rows],
                candidate_counts[rows],
            )
            rows, remaining_slack, filter_ids = (
                np.repeat(values, candidate_counts[rows])
                for values in (rows, remaining_slack, filter_ids)
            )
            remaining_slack -= (
                codebook_max[rows] - codebook_scores[rows, codeword_ids[indices]]
            )
            rows, remaining_slack, filter_ids = (
                values[remaining_slack >= 0]
                for values in (
                    rows,
                    remaining_slack,
                    filter_ids * self.words + codeword_ids[indices],
                )
            )
        return rows, filter_ids

    def word_products(self, unit_vectors: np.ndarray, code: int) -> np.ndarray:
        """Compute the inner product of each row with each codeword, per codebook.

        Each code assigns coordinates to its codebooks using its own random permutation.
        """
        rng = np.random.default_rng([self.seed, code])
        subvectors = unit_vectors.astype(np.float32)[
            :, rng.permutation(self.dimensions)
        ].reshape(len(unit_vectors), self.books, -1)
        codewords = rng.standard_normal(
            (self.books, self.dimensions // self.books, self.words), np.float32
        )
        codewords /= np.linalg.norm(codewords, axis=1, keepdims=True) * math.sqrt(
            self.books
        )
        return np.ascontiguousarray(subvectors.swapaxes(0, 1)) @ codewords

    def rotation(self) -> np.ndarray:
        """Return a random rotation to apply before filtering, so that sparse vectors spread across the codebooks."""
        gaussian_matrix = np.random.default_rng(self.seed).standard_normal(
            (self.dimensions, self.dimensions)
        )
        return np.linalg.qr(gaussian_matrix)[0]

    def _catch_rate(self, cosine: float) -> float:
        rng = np.random.default_rng(self.seed)
        anchors, orthogonal = rng.standard_normal((2, _TRIAL_PAIRS, self.dimensions))
        anchors = normalise_rows(anchors)
        orthogonal = normalise_rows(
            orthogonal - anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
        )
        neighbours = cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
        num_collisions = 0
        for code in range(self.codes):
            hits = [
                set(zip(*self.passed(unit_vectors, code)))
                for unit_vectors in (anchors, neighbours)
            ]
            num_collisions += len({row for row, _ in set.intersection(*hits)})
        return max(num_collisions, 1) / (self.codes * _TRIAL_PAIRS + 1)


def _cap_height(dimensions: int, cap_fraction: float) -> float:
    """Return the inner product threshold of a cap that covers ``cap_fraction`` of the unit sphere."""
    heights = np.linspace(1, -1, 200_001)
    cumulative_area = np.cumsum((1 - heights**2) ** ((dimensions - 3) / 2))
    return float(
        heights[np.searchsorted(cumulative_area, cap_fraction * cumulative_area[-1])]
    )
