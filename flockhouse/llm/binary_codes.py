"""Binary quantisation of vectors, and multi-index hashing for nearest-neighbour search by Hamming distance."""

import numpy as np

from flockhouse.llm.arrays import sizes_to_offsets, concat_ranges

NUM_SUBSTRINGS = 16
SUBSTRING_BITS = 12
CODE_BITS = NUM_SUBSTRINGS * SUBSTRING_BITS

_SUBSTRING_VALUES = np.arange(1 << SUBSTRING_BITS, dtype=np.uint16)
_MASKS_BY_POPCOUNT = [
    _SUBSTRING_VALUES[np.bitwise_count(_SUBSTRING_VALUES) == flips]
    for flips in range(SUBSTRING_BITS + 1)
]
_UNSEEN_DISTANCE = CODE_BITS + 1


def learn_rotations(sample: np.ndarray, n_iterations: int = 15) -> np.ndarray:
    """Learn a projection onto `CODE_BITS` axes by iterative quantisation (Gong and Lazebnik, 2011).

    Each rotation minimises the quantisation error between the normalised sample and the vertices of the binary
    hypercube. Vectors with fewer dimensions than bits use several rotations with different random initialisations.
    Those with more are first projected onto their principal axes.
    """
    normalised = sample / np.abs(sample).max(axis=1, keepdims=True)
    normalised /= np.linalg.norm(normalised, axis=1, keepdims=True)
    principal_axes = np.linalg.eigh(normalised.T @ normalised).eigenvectors[
        :, -CODE_BITS:
    ]
    projected = normalised @ principal_axes
    n_dims = principal_axes.shape[1]
    rng, blocks = np.random.default_rng(0), []
    for _ in range(-(-CODE_BITS // n_dims)):
        rotation = np.linalg.qr(rng.normal(size=(n_dims, n_dims))).Q
        for _ in range(n_iterations):
            # Regularise towards the current rotation so it stays well defined on axes that the sample does not span.
            u, _, vh = np.linalg.svd(
                projected.T @ np.sign(projected @ rotation) + 1e-6 * rotation
            )
            rotation = u @ vh
        blocks.append(principal_axes @ rotation)
    return np.hstack(blocks)[:, :CODE_BITS]


def encode(vectors: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """Pack the signs of the rotated vectors into one 16-bit integer per substring."""
    bits = (vectors @ rotations > 0).reshape(
        len(vectors), NUM_SUBSTRINGS, SUBSTRING_BITS
    )
    return np.packbits(bits, axis=2, bitorder="little").view("<u2")[:, :, 0]


class MultiIndex:
    """Multi-index hashing, with one hash table per code substring (Norouzi, Punjani and Fleet, 2012)."""

    def __init__(self, codes: np.ndarray):
        self._words = _as_uint64_words(codes)
        self._members = [np.argsort(substring, kind="stable") for substring in codes.T]
        self._sizes = [
            np.bincount(substring, minlength=len(_SUBSTRING_VALUES))
            for substring in codes.T
        ]
        self._starts = [sizes_to_offsets(sizes) for sizes in self._sizes]

    def search(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return a mask per query of all codes within the smallest Hamming radius that contains at least `k` codes.

        Each iteration increases the radius by one bit and probes the next table with one more flipped bit than its
        previous probe. By the pigeonhole principle, any code that is still unseen lies outside the current radius.
        """
        n_codes = self._words.shape[1]
        query_words = _as_uint64_words(queries)
        distances = np.full(len(queries) * n_codes, _UNSEEN_DISTANCE, np.uint8)
        histogram = np.zeros((len(queries), _UNSEEN_DISTANCE), np.int64)
        radii = np.zeros(len(queries), np.int64)
        active = np.arange(len(queries))
        for radius in range(CODE_BITS + 1):
            flips, table = divmod(radius, NUM_SUBSTRINGS)
            buckets = queries[active, table, None] ^ _MASKS_BY_POPCOUNT[flips]
            sizes = self._sizes[table][buckets]
            code_ids = self._members[table][
                concat_ranges(self._starts[table][buckets.ravel()], sizes.ravel())
            ]
            query_ids = np.repeat(active, sizes.sum(axis=1))
            unseen = np.flatnonzero(
                distances[query_ids * n_codes + code_ids] == _UNSEEN_DISTANCE
            )
            query_ids, code_ids = query_ids[unseen], code_ids[unseen]
            hamming = sum(
                np.bitwise_count(q[query_ids] ^ c[code_ids])
                for q, c in zip(query_words, self._words)
            )
            distances[query_ids * n_codes + code_ids] = hamming
            histogram += np.bincount(
                query_ids * _UNSEEN_DISTANCE + hamming, minlength=histogram.size
            ).reshape(histogram.shape)
            radii[active] = radius
            active = active[
                histogram[active, : radius + 1].sum(axis=1) < min(k, n_codes)
            ]
            if not len(active):
                break
        return distances.reshape(len(queries), n_codes) <= radii[:, None]


def _as_uint64_words(codes: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.ascontiguousarray(codes).view("<u8").T)
