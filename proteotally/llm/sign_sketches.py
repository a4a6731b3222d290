"""SimHash sign sketches: one bit per projection onto 128 random hyperplanes (Charikar, 2002).

A hyperplane separates two vectors with probability angle / pi, regardless of their magnitude. The
Hamming distance between two sketches is therefore binomial, and a large distance rules out a match.
"""

import math
from dataclasses import dataclass

import numpy as np

SKETCH_WORDS = 2
SKETCH_BITS = 64 * SKETCH_WORDS
# Longer posting lists skip the sketch filter, and all of their vectors go on to verification.
SCREENED_LIST = 256


@dataclass(frozen=True)
class SignSketches:
    """Hamming filter: true matches exceed ``max_distance`` with probability <= ``miss_rate``."""

    max_distance: int
    miss_rate: float
    seed: int

    def of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Compute one sketch per row, packed into ``SKETCH_WORDS`` integers."""
        rng = np.random.default_rng([self.seed, 0, SKETCH_BITS])
        hyperplanes = rng.standard_normal((unit_vectors.shape[1], SKETCH_BITS))
        return np.packbits(unit_vectors @ hyperplanes > 0, axis=1).view(np.int64)

    def are_near(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            sum(np.bitwise_count((left ^ right).view(np.uint64)).T) <= self.max_distance
        )

    def may_link(self, keys: np.ndarray, sketches: np.ndarray) -> np.ndarray:
        """Flag postings that may match another with the same key. Input must be sorted by key."""
        _, starts, lengths = np.unique(keys, return_index=True, return_counts=True)
        starts, lengths = np.repeat(starts, lengths), np.repeat(lengths, lengths)
        is_candidate = lengths > SCREENED_LIST
        pending, step = np.arange(len(keys)), 1
        # Cyclic shifts of up to half the list length, in both directions, cover every pair.
        while len(
            pending := pending[~is_candidate[pending] & (2 * step <= lengths[pending])]
        ):
            left, start, length = (
                array.take(pending, axis=0) for array in (sketches, starts, lengths)
            )
            for shift in (step, -step):
                right = sketches.take(
                    start + (pending - start + shift) % length, axis=0
                )
                is_candidate[pending] |= self.are_near(left, right)
            step += 1
        return is_candidate


def design_sketches(cosine: float, miss_rate: float, seed: int = 0) -> SignSketches:
    """Choose the lowest Hamming threshold missing at most ``miss_rate`` of pairs at ``cosine``."""
    flip_prob = math.acos(cosine) / math.pi
    distance = SKETCH_BITS
    tail_prob = 0.0
    while distance:
        matching_bits = SKETCH_BITS - distance
        pmf = (
            math.comb(SKETCH_BITS, distance)
            * flip_prob**distance
            * (1 - flip_prob) ** matching_bits
        )
        if tail_prob + pmf > miss_rate:
            break
        distance = distance - 1
        tail_prob = tail_prob + pmf
    return SignSketches(distance, tail_prob, seed)
