"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A unit vector passes a filter if its dot product with the filter's direction reaches a threshold,
which defines a spherical cap. A code's directions are all sums of one codeword from each of a few
small random codebooks. There are ``words ** books`` directions, yet ``words * books`` dot products
suffice to list-decode a vector into all the filters that it passes. Each codebook also contains
the negation of every codeword, which needs no extra dot product.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from statistics import NormalDist

import numpy as np

from proteotally.llm.batches import sizes_to_offsets, concat_ranges

MAX_CODEWORDS = 1024
FILTERS_PER_CODE = 3
# Candidate cap sizes, expressed as the expected number of vectors that pass a filter.
CAP_OCCUPANCIES = tuple(0.5**exponent for exponent in range(11))
RELATED_COSINE = 0.8
# Limits on the unrelated vectors that collide with a vector in one of its filters: as a count,
# as a fraction of all vectors, and as a count multiplied by the fraction of vectors in dense
# clusters, whose long posting lists cannot be prefiltered.
MOST_SHARERS = 4
MOST_SHARED = 1e-4
CROWD_SHARERS = 0.1
TRIAL_PAIRS = 2_000
MIN_TRIAL_HITS = 400


@dataclass(frozen=True)
class CapFilters:
    """A set of spherical-cap filters built from ``codes`` independent product codes.

    Each code has ``books`` codebooks of ``words`` codewords and their negations. ``bar`` is the
    dot product threshold.
    """

    books: int
    words: int
    bar: float
    codes: int
    seed: int

    def passed_by(
        self, unit_vectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each code, yield the vectors' row indices and the ids of the filters they pass."""
        unit_vectors = unit_vectors.astype(np.float32)
        for code in range(self.codes):
            rng = np.random.default_rng([self.seed, code])
            codebooks = rng.standard_normal(
                (self.books * self.words, unit_vectors.shape[1]), "f"
            )
            rows, filter_ids = self.decode(
                (codebooks @ unit_vectors.T).reshape(self.books, self.words, -1)
            )
            yield rows, filter_ids * self.codes + code

    def decode(self, dot_products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and filter ids whose summed dot products reach the threshold.

        A filter id encodes one codeword, or its negation, per codebook. ``dot_products`` is
        indexed by codebook, codeword and row. Codewords that cannot reach the threshold even with
        the best of every other codebook are pruned first, and combinations are built from the rest.
        """
        n_rows = dot_products.shape[2]
        magnitudes = np.abs(dot_products)
        max_products = magnitudes.max(axis=1)
        slack = max_products.sum(axis=0) - self.bar
        flat_idx = np.flatnonzero(magnitudes >= (max_products - slack)[:, None, :])
        word_idx, row = np.divmod(flat_idx, n_rows)
        book_row_idx = word_idx // self.words * n_rows + row
        order = book_row_idx.argsort()
        flat_idx = flat_idx[order]
        word_idx = word_idx[order]
        book_row_idx = book_row_idx[order]
        deficits = max_products.ravel()[book_row_idx, None] - dot_products.ravel()[
            flat_idx, None
        ] * np.float32([1, -1])
        selected, is_negated = np.nonzero(
            deficits <= slack[book_row_idx % n_rows, None]
        )
        deficits = deficits[selected, is_negated]
        codewords = 2 * (word_idx[selected] % self.words) + is_negated
        counts = np.bincount(book_row_idx[selected], minlength=max_products.size)
        starts = sizes_to_offsets(counts)

        rows = np.arange(n_rows)
        filter_ids = np.zeros(n_rows, np.int64)
        for book in range(self.books):
            book_rows = book * n_rows + rows
            candidates = concat_ranges(starts[book_rows], counts[book_rows])
            parents = np.repeat(np.arange(len(rows)), counts[book_rows])
            new_slack = slack[parents] - deficits[candidates]
            parents, candidates, slack = (
                arr[new_slack >= 0] for arr in (parents, candidates, new_slack)
            )
            rows = rows[parents]
            filter_ids = filter_ids[parents] * 2 * self.words + codewords[candidates]
        return rows, filter_ids


def estimate_max_cap(n_vectors: int, samples: Sequence[np.ndarray]) -> float:
    """Estimate the largest fraction of the sphere that a filter should cover.

    ``samples`` holds one matrix of sampled unit vectors per dimensionality. Larger caps reach a
    given recall with fewer filters but cause more collisions between unrelated vectors, so
    off-centre or densely clustered data gets small caps. The choice affects only the cost.
    """
    normal = NormalDist()
    n_vectors = max(n_vectors, 1_000)
    similarities = [unit_vectors @ unit_vectors.T for unit_vectors in samples]
    n_clustered = sum(
        np.count_nonzero((sim >= RELATED_COSINE).sum(axis=1) > 1)
        for sim in similarities
    )
    clustered_fraction = (n_clustered + 1) / (sum(map(len, samples)) + 1)
    max_collisions = min(
        MOST_SHARERS, MOST_SHARED * n_vectors, CROWD_SHARERS / clustered_fraction
    )
    unrelated_cosines = np.concatenate(
        [[0.0], *(sim[sim < RELATED_COSINE] for sim in similarities)]
    )
    cosines, counts = np.unique(
        unrelated_cosines.clip(-RELATED_COSINE).round(2), return_counts=True
    )
    for occupancy in CAP_OCCUPANCIES:
        threshold = -normal.inv_cdf(occupancy / n_vectors)
        # A vector that passes a filter exceeds the threshold by about 1 / threshold.
        collision_probs = map(
            normal.cdf,
            (cosines * (threshold + 1 / threshold) - threshold)
            / np.sqrt(1 - cosines**2),
        )
        if (
            n_vectors * np.average(list(collision_probs), weights=counts)
            <= max_collisions
        ):
            break
    return occupancy / n_vectors


def design_filters(
    cap_fraction: float, cosine: float, miss_rate: float, seed: int = 0
) -> CapFilters:
    """Build enough filters to miss only ``miss_rate`` of the pairs with similarity ``cosine``.

    Each filter covers ``cap_fraction`` of the sphere. Codewords are Gaussian, so in any dimension
    the dot products of two unit vectors with a codeword are standard normal, with correlation
    equal to their cosine. A code's recall can therefore be estimated from simulated pairs.
    """
    n_filters = FILTERS_PER_CODE / cap_fraction
    n_books = max(2, math.ceil(math.log(n_filters, MAX_CODEWORDS)))
    threshold = -NormalDist().inv_cdf(cap_fraction) * math.sqrt(n_books)
    single_code = CapFilters(
        n_books, math.ceil(n_filters ** (1 / n_books) / 2), threshold, 1, seed
    )
    rng = np.random.default_rng(seed)
    hits = 0
    trials = 0
    while hits < MIN_TRIAL_HITS:
        left_products, noise = rng.standard_normal(
            (2, n_books, single_code.words, TRIAL_PAIRS), "f"
        )
        right_products = cosine * left_products + math.sqrt(1 - cosine**2) * noise
        matches = [
            set(zip(*single_code.decode(products)))
            for products in (left_products, right_products)
        ]
        hits += len({pair for pair, _ in matches[0] & matches[1]})
        trials += TRIAL_PAIRS
    return replace(single_code, codes=math.ceil(math.log(miss_rate, 1 - hits / trials)))
