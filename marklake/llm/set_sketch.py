"""SetSketch (Ertl, 2021): compact, mergeable and locality-sensitive sketches of sets.

Each element seeds a stream of exponentially spaced points, each assigned to a random register. A
register stores the truncated logarithm of its minimum point in 16 bits. The probability that two
sets have equal values in a register approximates their Jaccard similarity, and the sketch of a
union is the element-wise maximum of the sketches.
"""

from typing import NamedTuple

import numpy as np

from marklake.llm.batches import GOLDEN_RATIO_64, expand_runs, mix64

# The paper's 16-bit configuration, which supports sets of up to 10**18 elements.
BASE, RATE, HIGHEST_VALUE = 1.001, 20, 65535

# Search grid for maximum likelihood; finer than the resolution of a few hundred registers.
_GRID = np.linspace(0, 1, 65)[:, None]


def sketch_sets(
    elements: np.ndarray, sizes: np.ndarray, n_registers: int
) -> np.ndarray:
    """Sketch concatenated sets of 64-bit elements.

    Returns an array of shape (n_sets, n_registers). An empty set has an all-zero sketch.
    """
    minima = np.full((len(sizes), n_registers), np.inf)
    set_indices, _ = expand_runs(sizes)
    last_points, n_drawn = np.zeros(len(elements)), 0
    while len(elements):
        draw_indices = np.arange(n_drawn, n_drawn + 1 + n_drawn // 3, dtype=np.uint64)
        bits = mix64(elements + draw_indices[:, None] * GOLDEN_RATIO_64)
        points = np.log(((bits >> np.uint64(24)).view(np.int64) + 0.5) / 2**40)
        points /= -RATE * n_registers
        points[0] += last_points
        np.cumsum(points, axis=0, out=points)
        register_indices = (bits.view(np.int64) & 0xFFFFFF) * n_registers >> 24
        np.minimum.at(
            minima.ravel(),
            (register_indices + set_indices * n_registers).ravel(),
            points.ravel(),
        )
        # Points only increase, so drop an element once it exceeds all its set's register minima.
        is_active = points[-1] < minima.max(axis=1)[set_indices]
        elements = elements[is_active]
        set_indices = set_indices[is_active]
        last_points = points[-1][is_active]
        n_drawn += len(draw_indices)
    return (
        np.floor(1 - np.log(minima) / np.log(BASE))
        .clip(0, HIGHEST_VALUE)
        .astype(np.uint16)
    )


class SketchComparison(NamedTuple):
    """Per-pair counts of registers in which the first sketch is higher, lower or equal.

    ``share`` is the first set's size divided by the sum of both sizes. Using these values jointly
    gives a more accurate estimate than the fraction of equal registers alone.
    """

    higher: np.ndarray
    lower: np.ndarray
    equal: np.ndarray
    share: np.ndarray

    def ceiling(self) -> np.ndarray:
        """Return the upper bound on Jaccard similarity implied by the set sizes."""
        return np.minimum(self.share, 1 - self.share) / np.maximum(
            self.share, 1 - self.share
        )

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of a Jaccard similarity given the three register counts."""
        p_higher = _higher_register_probability(
            self.share - (1 - self.share) * similarity
        )
        p_lower = _higher_register_probability(1 - self.share - self.share * similarity)
        outcomes = (
            (self.higher, p_higher),
            (self.lower, p_lower),
            (self.equal, 1 - p_higher - p_lower),
        )
        return sum(count * np.log(np.maximum(prob, 1e-15)) for count, prob in outcomes)

    def estimate(self) -> np.ndarray:
        """Return the maximum likelihood estimate of the Jaccard similarity."""
        best_index = self.log_likelihood(_GRID * self.ceiling()).argmax(axis=0)
        return _GRID[best_index, 0] * self.ceiling()

    def may_reach(
        self, threshold: float, min_likelihood_ratio: float = 1e-7
    ) -> np.ndarray:
        """Return whether each pair's similarity could reach ``threshold``.

        Pairs are ruled out by their set sizes or a likelihood ratio below ``min_likelihood_ratio``.
        """
        estimate = self.estimate()
        log_ratio = self.log_likelihood(threshold) - self.log_likelihood(estimate)
        is_plausible = (estimate >= threshold) | (
            log_ratio >= np.log(min_likelihood_ratio)
        )
        return is_plausible & (self.ceiling() >= threshold - 1e-9)


def compare_sketches(
    first: np.ndarray,
    second: np.ndarray,
    first_sizes: np.ndarray,
    second_sizes: np.ndarray,
) -> SketchComparison:
    """Compare sketches of non-empty sets row by row, or one sketch against many."""
    n_higher = (first > second).sum(axis=-1)
    n_lower = (first < second).sum(axis=-1)
    size_fraction = first_sizes / (first_sizes + second_sizes)
    return SketchComparison(
        n_higher, n_lower, first.shape[-1] - n_higher - n_lower, size_fraction
    )


def _higher_register_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set has the higher value in a register.

    ``exclusive_fraction`` is the fraction of the union that belongs only to that set.
    """
    return -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / np.log(BASE)
