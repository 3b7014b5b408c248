"""Shingle sets, their MinHash signatures, and comparing the documents of one posting list inside a task."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from flockhouse.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    mix64,
    slice_by_bytes,
    split_words,
    to_struct_array,
)
from flockhouse.llm.workers import SLICE_BYTES, align_batches_to_groups

# One bit of a 64-bit mask stands for each coordinate.
NUM_PERMUTATIONS = 64
SKETCH_SCHEMA = "n_shingles long, digest binary, postings array<long>, signature binary"

_MULTIPLIERS = mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)


@dataclass(frozen=True)
class SimilarityConfig:
    """When two texts are near-duplicates.

    Attributes:
        shingle_words: The words in a shingle. A text with fewer has its whole sequence as its one shingle.
        percent: The least share of the union of two shingle sets that their intersection must make up.
        miss_rate: The accepted chance that a pair exactly at that share has too few collisions to be examined.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-6

    @property
    def min_collisions(self) -> int:
        """How many coordinates two signatures must agree in."""
        share = self.percent / 100
        chances = (
            math.comb(NUM_PERMUTATIONS, n)
            * share**n
            * (1 - share) ** (NUM_PERMUTATIONS - n)
            for n in range(NUM_PERMUTATIONS)
        )
        return max(1, sum(chance <= self.miss_rate for chance in accumulate(chances)))


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted 64-bit hashes of each text's distinct shingles, and their offsets. Only A to Z are lower-cased."""
    words, word_offsets = split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    distinct = encoded.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[encoded.indices.to_numpy()]

    padded = np.insert(hashes, np.repeat(word_offsets[1:], shingle_words), 0)
    rolled = np.zeros(max(len(padded) - shingle_words, 0), np.uint64)
    for word in range(shingle_words):
        rolled = rolled * _MULTIPLIERS[0] + padded[word : word + len(rolled)]
    n_words = np.diff(word_offsets)
    sizes = np.maximum(n_words - shingle_words + 1, n_words > 0)
    shingles = mix64(
        rolled[
            concat_ranges(
                word_offsets[:-1] + shingle_words * np.arange(len(texts)), sizes
            )
        ]
    )

    offsets = sizes_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_new = np.ones(len(shingles), bool)
    is_new[1:] = shingles[1:] != shingles[:-1]
    is_new[offsets[:-1][sizes > 0]] = True
    return shingles[is_new], sizes_to_offsets(is_new)[offsets]


def sketch(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    """Each text's set size, a 128-bit `digest` of the set, and its MinHash values in two forms.

    `postings` has each value with its coordinate in the lowest bits. `signature` has 16 bits of each, for counting.
    """
    shingles, offsets = shingle_sets(texts, similarity.shingle_words)
    sizes = np.diff(offsets)
    minima = np.zeros((len(texts), NUM_PERMUTATIONS), np.uint64)
    for coordinate, multiplier in enumerate(_MULTIPLIERS):
        minima[sizes > 0, coordinate] = np.minimum.reduceat(
            shingles * multiplier, offsets[:-1][sizes > 0]
        )
    postings = mix64(minima) // NUM_PERMUTATIONS * NUM_PERMUTATIONS + np.arange(
        NUM_PERMUTATIONS, dtype=np.uint64
    )
    rows = np.arange(len(texts) + 1) * NUM_PERMUTATIONS
    return to_struct_array(
        n_shingles=sizes,
        digest=pa.array(
            [
                xxhash.xxh3_128_digest(shingles[a:b])
                for a, b in pairwise(offsets.tolist())
            ],
            pa.binary(),
        ),
        postings=to_list_array(postings.view(np.int64).ravel(), rows),
        signature=to_binary_array((postings >> 48).astype("<u2"), rows),
    )


def entries_with_candidates(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Of entries sorted by tile, those that collide often enough with another in their tile."""
    for entries in align_batches_to_groups(batches, "posting", "tile"):
        is_wanted = np.zeros(len(entries), bool)
        for left, right in _candidate_pairs(entries, similarity):
            is_wanted[left] = is_wanted[right] = True
        yield entries.filter(is_wanted)


def confirmed_links(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """From entries with their texts, sorted by tile, just enough true links between their components (`a`, `b`)."""
    for entries in align_batches_to_groups(batches, "posting", "tile"):
        tiles = (entries[start:end] for start, end in pairwise(_tile_offsets(entries)))
        links = np.array(
            [link for tile in tiles for link in _spanning_edges(tile, similarity)],
            np.int64,
        )
        yield pa.record_batch(dict(zip("ab", links.reshape(-1, 2).T)))


def _spanning_edges(
    tile: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    is_candidate = np.zeros((len(tile), len(tile)), bool)
    for left, right in _candidate_pairs(tile, similarity):
        is_candidate[left, right] = True
    sets = [
        shingle_sets(part, similarity.shingle_words)
        for part in slice_by_bytes(tile["text"], SLICE_BYTES)
    ]
    sizes = np.concatenate([np.diff(offsets) for _, offsets in sets])
    vocabulary, members = np.unique(
        np.concatenate([shingles for shingles, _ in sets]), return_inverse=True
    )
    offsets = sizes_to_offsets(sizes)
    is_own = np.zeros(len(vocabulary), np.int32)
    ids = tile["component"].to_numpy()
    groups = tile["component"].to_numpy().copy()
    for row in np.flatnonzero(is_candidate.any(axis=1)):
        partners = np.flatnonzero(is_candidate[row] & (groups != groups[row]))
        if not len(partners):
            continue
        own = members[offsets[row] : offsets[row + 1]]
        is_own[own] = 1
        found = is_own[members[concat_ranges(offsets[partners], sizes[partners])]]
        is_own[own] = 0
        common = np.add.reduceat(
            found, sizes_to_offsets(sizes[partners])[:-1], dtype=np.int64
        )
        similar = partners[
            100 * common >= similarity.percent * (sizes[row] + sizes[partners] - common)
        ]
        groups[np.isin(groups, groups[similar])] = groups[row]
        yield from ((ids[row], partner) for partner in ids[similar])


def _candidate_pairs(
    entries: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The row numbers of the pairs within each tile that have enough collisions and that this tile must examine.

    Pairs are skipped uncounted if they are already connected or if their sizes rule them out. A pair that shares
    several prefix postings belongs to the one with the lowest coordinate.
    """
    tile, posting, block, group, size, prefix = (
        entries[name].to_numpy()
        for name in ("tile", "posting", "block", "component", "n_shingles", "prefix")
    )
    signatures = (
        flatten_bytes(entries["signature"])[0].view("<u2").reshape(-1, NUM_PERMUTATIONS)
    )
    earlier_prefix = prefix & ((1 << (posting % NUM_PERMUTATIONS)) - 1)
    is_single_block = tile == tile_number(block, block)
    offsets = _tile_offsets(entries)
    min_collisions = similarity.min_collisions
    tile_ends = np.repeat(offsets[1:], np.diff(offsets))
    rows = np.arange(len(entries))
    for distance in range(1, np.diff(offsets).max()):
        left = rows = rows[rows + distance < tile_ends[rows]]
        right = left + distance
        is_open = (group[left] != group[right]) & (
            is_single_block[left] | (block[left] != block[right])
        )
        is_open &= 100 * np.minimum(
            size[left], size[right]
        ) >= similarity.percent * np.maximum(size[left], size[right])
        left, right = left[is_open], right[is_open]
        agreeing = np.packbits(
            signatures[left] == signatures[right], bitorder="little"
        ).view("<u8")
        met_earlier = (
            agreeing.view("<i8") & earlier_prefix[left] & earlier_prefix[right]
        )
        is_candidate = (np.bitwise_count(agreeing) >= min_collisions) & (
            met_earlier == 0
        )
        yield left[is_candidate], right[is_candidate]


def tile_number(lower_block, higher_block):
    """One number for a pair of blocks, whether these are arrays or columns."""
    return lower_block * (1 << 31) + higher_block


def _tile_offsets(entries: pa.RecordBatch) -> np.ndarray:
    return run_offsets(entries["posting"].to_numpy(), entries["tile"].to_numpy())
