"""Random product codes as spherical-cap filters, after Becker, Ducas, Gama and Laarhoven (2016).

The space is randomly rotated and split into blocks, each with a codebook of random unit vectors.
A filter direction concatenates one codeword per block, giving ``codebook_size ** num_blocks``
filters. The inner product with a filter is a sum over blocks, so the filters above a threshold
are cheap to enumerate.
"""

import math

import numpy as np

MAX_BITS_PER_BLOCK = 10
SPARE_BITS = 8


class ProductCode:
    """Filter directions sized for about ``population`` unit vectors of the same dimension.

    There are a few hundred filters per vector, so unrelated vectors rarely collide, unless the
    dimension is too low to distinguish that many directions.
    """

    def __init__(self, dimension: int, population: int, seed: int) -> None:
        bits = min(math.log2(max(population, 1)) + SPARE_BITS, 0.7 * dimension)
        num_blocks = math.ceil(bits / MAX_BITS_PER_BLOCK)
        rng = np.random.default_rng([seed, dimension])
        rotation = np.linalg.qr(rng.standard_normal((dimension, dimension)))[0]
        codebooks = []
        for axes in np.array_split(rotation, num_blocks):
            codewords = rng.standard_normal(
                (round(2 ** (bits / num_blocks)), len(axes))
            )
            codebooks.append(
                codewords / np.linalg.norm(codewords, axis=1, keepdims=True) @ axes
            )
        self.books = np.stack(codebooks) / math.sqrt(num_blocks)

    def margin(self, cosine: float, num_stddevs: float) -> float:
        """Return ``num_stddevs`` standard deviations of the difference between two vectors with
        similarity ``cosine``, projected onto one filter direction.
        """
        return num_stddevs * math.sqrt(2 * (1 - cosine) / self.books.shape[2]) + 1e-9

    def decode(
        self, vectors: np.ndarray, margin: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and filter ids for all filters above each unit vector's threshold.

        The threshold is ``margin`` below the vector's maximum inner product. A global threshold
        would give some vectors no filters and others thousands. A partial codeword is pruned as
        soon as it cannot reach the threshold even with the best remaining codewords.
        """
        rows, filters = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
        slack = np.full(len(vectors), margin)
        for codebook in self.books:
            products = vectors @ codebook.T
            score_gaps = products.max(axis=1, keepdims=True) - products
            candidate_rows, candidate_codes = np.nonzero(score_gaps <= margin)
            row_offsets = np.searchsorted(candidate_rows, np.arange(len(vectors) + 1))
            candidate_counts = np.diff(row_offsets)[rows]
            prefix_index = np.repeat(np.arange(len(rows)), candidate_counts)
            index_shifts = row_offsets[rows] - (
                np.cumsum(candidate_counts) - candidate_counts
            )
            rows, codes = (
                rows[prefix_index],
                candidate_codes[
                    np.arange(len(prefix_index)) + index_shifts[prefix_index]
                ],
            )
            slack = slack[prefix_index] - score_gaps[rows, codes]
            filters = filters[prefix_index] * len(codebook) + codes
            rows, filters, slack = (
                array[slack >= 0] for array in (rows, filters, slack)
            )
        return rows, filters
