"""Gap-weighted subsequence kernel for words (Lodhi et al., 2002) and a support vector machine built on it.

Word similarity is based on shared subsequences, and each skipped character multiplies a subsequence's weight by `DECAY`.
Subsequences that skip more than `MAX_GAPS` characters contribute little and are pruned (Seewald and Kleedorfer, 2007).
This makes the feature count linear in word length, so features can be hashed and enumerated explicitly.
"""

from collections.abc import Iterator
from itertools import combinations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flockhouse.llm.arrays import (
    code_points,
    parent_indices,
    concat_ranges,
    run_offsets,
    mix64,
    slice_by_bytes,
)

SUBSEQUENCE_LENGTHS = (3, 4, 5)
MAX_GAPS = 2
DECAY = 0.5
FEATURE_BITS = 22
NUM_FEATURES = 1 << FEATURE_BITS
BYTES_PER_STEP = 1 << 14

# The character offsets that each pattern selects, relative to the start of the subsequence.
SUBSEQUENCE_PATTERNS = [
    (0, *rest)
    for length in SUBSEQUENCE_LENGTHS
    for rest in combinations(range(1, length + MAX_GAPS), length - 1)
]


class SubsequenceHasher:
    """Vectorised hashing of the subsequences at every position of a batch of words, including boundary markers.

    Attributes:
        words, room: For each position, the word index and the number of characters remaining in that word.
    """

    def __init__(self, words: pa.Array):
        codes, self.offsets = code_points(
            pc.binary_join_element_wise("^", words, "$", "")
        )
        self.words = parent_indices(self.offsets)
        self.room = self.offsets[1:][self.words] - np.arange(len(codes))
        hashes = mix64(
            np.pad(codes, (0, max(SUBSEQUENCE_LENGTHS) + MAX_GAPS)).astype(np.uint64)
        ).view(np.int64)
        # Use different bits of a character's hash for each position in a subsequence.
        self._by_place = [
            (hashes >> (10 * position)) & (NUM_FEATURES - 1)
            for position in range(max(SUBSEQUENCE_LENGTHS))
        ]
        self._features = {(): np.zeros(len(codes), np.int64)}

    def features(self, pattern: tuple[int, ...]) -> np.ndarray:
        """Return the feature hash of `pattern` at each position, even where it extends past the end of the word."""
        if pattern not in self._features:
            last_char_hashes = self._by_place[len(pattern) - 1][
                pattern[-1] : pattern[-1] + len(self.room)
            ]
            self._features[pattern] = self.features(pattern[:-1]) ^ last_char_hashes
        return self._features[pattern]

    def subsequences(
        self, patterns: list[tuple[int, ...]]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yield each pattern's feature hashes, a mask of those that end within their word, and its gap count."""
        return (
            (
                self.features(pattern),
                self.room > pattern[-1],
                pattern[-1] + 1 - len(pattern),
            )
            for pattern in patterns
        )


class SparseFeatures(NamedTuple):
    """L2-normalised word feature vectors in sparse COO format. The kernel is the inner product of these vectors."""

    words: np.ndarray
    features: np.ndarray
    values: np.ndarray


def extract_features(words: pa.Array) -> SparseFeatures:
    hasher = SubsequenceHasher(words)
    rows = hasher.words * NUM_FEATURES
    keys = [
        ((rows + f) * (MAX_GAPS + 1) + gaps)[in_bounds]
        for f, in_bounds, gaps in hasher.subsequences(SUBSEQUENCE_PATTERNS)
    ]
    flat_indices, gaps = np.divmod(np.sort(np.concatenate(keys)), MAX_GAPS + 1)
    run_starts = run_offsets(flat_indices)[:-1]
    values = np.add.reduceat((DECAY ** np.arange(MAX_GAPS + 1))[gaps], run_starts)
    rows, features = np.divmod(flat_indices[run_starts], NUM_FEATURES)
    return SparseFeatures(
        rows, features, values / np.sqrt(np.bincount(rows, values**2))[rows]
    )


class NystromProjection:
    """Nystrom kernel approximation that projects words onto the subspace spanned by a set of landmark words."""

    def __init__(self, landmarks: pa.Array):
        self._size = len(landmarks)
        entries = extract_features(landmarks)
        feature_order = np.argsort(entries.features)
        self._entries = SparseFeatures(*(column[feature_order] for column in entries))
        eigenvalues, eigenvectors = np.linalg.eigh(self.kernel(landmarks))
        self._whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
            eigenvalues[eigenvalues > 1e-6]
        )

    def kernel(self, words: pa.Array) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        return np.vstack(
            [
                self._kernel(batch)
                for batch in slice_by_bytes(words, BYTES_PER_STEP // 8)
            ]
        )

    def coordinates(self, words: pa.Array) -> np.ndarray:
        return self.kernel(words) @ self._whitening

    def feature_weights(self, coef: np.ndarray) -> np.ndarray:
        """Convert coefficients in the projected space to per-feature weights, so scoring does not need the landmarks."""
        entry_weights = (self._whitening @ coef)[
            self._entries.words
        ] * self._entries.values
        weights = np.zeros(NUM_FEATURES, np.float32)
        np.add.at(weights, self._entries.features, entry_weights)
        return weights

    def _kernel(self, words: pa.Array) -> np.ndarray:
        word_entries = extract_features(words)
        starts = np.searchsorted(self._entries.features, word_entries.features)
        sizes = (
            np.searchsorted(self._entries.features, word_entries.features, "right")
            - starts
        )
        match_indices = concat_ranges(starts, sizes)
        flat_indices = (
            np.repeat(word_entries.words, sizes) * self._size
            + self._entries.words[match_indices]
        )
        products = (
            np.repeat(word_entries.values, sizes) * self._entries.values[match_indices]
        )
        return np.bincount(flat_indices, products, len(words) * self._size).reshape(
            len(words), self._size
        )


def score_words(weights: np.ndarray, words: pa.Array, floor: float) -> np.ndarray:
    """Return the inner product of each word's feature vector with `weights`, clipped below at `floor` (must be >= 0).

    Duplicate features only need merging to compute the norm, which is smallest when there are none. Assuming none
    gives an upper bound on the score, which prunes nearly all words without extracting their features.
    """
    bounds = np.concatenate(
        [
            _upper_bounds(weights, batch)
            for batch in slice_by_bytes(words, BYTES_PER_STEP)
        ]
    )
    candidates = np.flatnonzero(bounds > floor)
    exact_scores = []
    for batch in slice_by_bytes(words.take(candidates), BYTES_PER_STEP):
        entries = extract_features(batch)
        exact_scores.append(
            np.bincount(
                entries.words, weights[entries.features] * entries.values, len(batch)
            )
        )
    bounds[candidates] = np.concatenate(exact_scores)
    return np.maximum(bounds, floor)


def _upper_bounds(weights: np.ndarray, words: pa.Array) -> np.ndarray:
    hasher = SubsequenceHasher(words)
    products, squares = np.zeros((2, len(hasher.words)), np.float32)
    for length, gaps in product(SUBSEQUENCE_LENGTHS, range(MAX_GAPS + 1)):
        patterns = [
            pattern
            for pattern in SUBSEQUENCE_PATTERNS
            if (len(pattern), pattern[-1] + 1) == (length, length + gaps)
        ]
        values = (hasher.room >= length + gaps) * np.float32(DECAY**gaps)
        products += values * sum(
            weights.take(hasher.features(pattern)) for pattern in patterns
        )
        squares += values * values * len(patterns)
    products, squares = (
        np.add.reduceat(terms, hasher.offsets[:-1], dtype=float)
        for terms in (products, squares)
    )
    return products / np.sqrt(np.maximum(squares, 1))


def fit_svm(
    samples: np.ndarray, labels: np.ndarray, costs: np.ndarray, bias: float
) -> np.ndarray:
    """Fit coefficients that minimise the squared hinge loss with a fixed `bias`, using Newton's method (Chapelle, 2007)."""

    def loss(coef: np.ndarray) -> float:
        return (
            coef @ coef
            + costs @ np.maximum(1 - labels * (samples @ coef + bias), 0) ** 2
        )

    coef = np.zeros(samples.shape[1])
    for _ in range(30):
        is_support = labels * (samples @ coef + bias) < 1
        weighted = samples[is_support].T * costs[is_support]
        hessian = weighted @ samples[is_support] + np.eye(len(coef))
        step = np.linalg.solve(hessian, weighted @ (labels[is_support] - bias)) - coef
        next_coef = min((coef + step / 2**halvings for halvings in range(8)), key=loss)
        if loss(next_coef) > loss(coef) * (1 - 1e-4):
            break
        coef = next_coef
    return coef
