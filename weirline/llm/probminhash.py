"""ProbMinHash signatures of weighted shingles, and the similarity that they estimate (Ertl, IEEE TKDE 2022)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from weirline.llm.arrays import mix64, split_words

# The odd 64-bit increment used by SplitMix64.
_HASH_INCREMENT = np.uint64(0x9E3779B97F4A7C15)

# Each signature register stores the selected shingle's hash, truncated to this type.
REGISTER_DTYPE = np.dtype("<u2")

# A candidate pair is verified unless its estimated similarity is this many standard errors below the threshold.
_MARGIN_STANDARD_ERRORS = 4.5
_ROUNDING_TOLERANCE = 1e-9


class ShingleBag(NamedTuple):
    """The sorted hashes of a text's distinct shingles, and their relative frequencies."""

    shingles: np.ndarray
    weights: np.ndarray


def build_shingle_bags(texts: pa.Array, width: int) -> Iterator[ShingleBag]:
    """Yield a bag of `width`-word shingles per text. A shorter text, even an empty one, produces a single shingle."""
    words = split_words(texts)
    # Zero-pad each text so that short texts still form a complete shingle.
    hashes = np.insert(
        words.spelling_hashes()[words.ids], np.repeat(words.bounds[1:], width), 0
    )
    rolling_hashes = np.zeros(len(hashes) - width + 1, np.uint64)
    for offset in range(width):
        rolling_hashes = (
            rolling_hashes * _HASH_INCREMENT
            + hashes[offset : offset + len(rolling_hashes)]
        )
    rolling_hashes = mix64(rolling_hashes)
    for index, (start, end) in enumerate(pairwise(words.bounds)):
        count = max(end - start - width + 1, 1)
        shingles, occurrences = np.unique(
            rolling_hashes[start + index * width :][:count], return_counts=True
        )
        yield ShingleBag(shingles, occurrences / count)


def compute_signature(bag: ShingleBag, num_registers: int) -> np.ndarray:
    """Compute a ProbMinHash signature. The probability that two texts match in a register is `probability_jaccard`.

    Each shingle generates arrivals at random registers, as a Poisson process with its weight as the rate and its hash
    as the seed. Each register stores the earliest shingle to arrive. A shingle is pruned once its arrival time exceeds
    every register's minimum, so most shingles of a long text are processed only once.
    """
    min_times = np.full(num_registers, np.inf)
    signature = np.zeros(num_registers, np.uint64)
    (shingles, weights), last_times, drawn = bag, np.zeros(len(bag.shingles)), 0
    arrivals_to_fill = num_registers * (math.log(num_registers) + 2)
    while len(shingles):
        draws = math.ceil(arrivals_to_fill / len(shingles))
        bits = mix64(
            shingles
            + np.arange(drawn + 1, drawn + draws + 1, dtype=np.uint64)[:, None]
            * _HASH_INCREMENT
        )
        interarrival_times = -np.log(
            ((bits >> np.uint64(24)).view(np.int64) + 0.5) / 2.0**40
        )
        times = last_times + np.cumsum(interarrival_times, axis=0) / weights
        register_ids = (bits.view(np.int64) & 0xFFFFFF) * num_registers >> 24
        np.minimum.at(min_times, register_ids.ravel(), times.ravel())
        draw_idx, shingle_idx = np.nonzero(times == min_times[register_ids])
        signature[register_ids[draw_idx, shingle_idx]] = shingles[shingle_idx]
        active = times[-1] < min_times.max()
        shingles = shingles[active]
        weights = weights[active]
        last_times = times[-1][active]
        drawn = drawn + draws
    return signature.astype(REGISTER_DTYPE)


def probability_jaccard(left: ShingleBag, right: ShingleBag) -> float:
    """Return the sum over shared shingles i of 1 / sum_j max(x_j / x_i, y_j / y_i) (Moulton and Jiang, 2018).

    Without repeated shingles this is the standard Jaccard index. After sorting by x / y, each maximum comes from one
    bag up to i and from the other after it, so all inner sums can be computed from cumulative sums.
    """
    _, left_idx, right_idx = np.intersect1d(
        left.shingles, right.shingles, assume_unique=True, return_indices=True
    )
    order = np.argsort(left.weights[left_idx] / right.weights[right_idx])
    x = left.weights[left_idx[order]]
    y = right.weights[right_idx[order]]
    return float(
        np.sum(1 / ((1 - np.cumsum(x)) / x + (1 - y.sum() + np.cumsum(y)) / y))
    )


@dataclass(frozen=True)
class SimilarityConfig:
    """The near-duplicate similarity threshold and the LSH parameters for candidate generation.

    With the defaults, the false negative rate is about 1 in 15,000 at the threshold, and far lower above it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_registers: int = 5
    # Only affects how the work on a large bucket is partitioned.
    tile_texts: int = 1024

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_registers, self.tile_texts)
            < 1
        ):
            raise ValueError(
                "the threshold must lie above 0 and at most at 1, and all sizes must be positive"
            )

    @property
    def registers(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_registers

    @property
    def min_agreement(self) -> float:
        """The minimum number of matching registers for a candidate pair to be verified."""
        expected = self.registers * self.threshold
        return expected - _MARGIN_STANDARD_ERRORS * math.sqrt(
            expected * (1 - self.threshold)
        )

    @property
    def max_odds(self) -> float:
        """The upper bound on the odds of unshared to shared shingle weight, summed over two near-duplicate texts."""
        return 1 / self.threshold - 1 + _ROUNDING_TOLERANCE

    def links(self, left: ShingleBag, right: ShingleBag) -> bool:
        """Return whether the exact similarity of two texts meets the threshold."""
        return probability_jaccard(left, right) >= self.threshold - _ROUNDING_TOLERANCE
