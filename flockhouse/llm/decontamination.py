"""Benchmark decontamination using approximate substring matching.

An item that allows k edits is split into k + 1 seeds, so any match contains at least one seed unchanged. An
Aho-Corasick automaton finds exact seed hits, and Myers' bit-parallel algorithm (1999) computes the edit distance
around them. No match within the edit limit is missed, and matching never shuffles the documents. Short items use
a separate automaton and must match on word boundaries.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache, reduce
from itertools import chain, islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, col, count, inline, lit, pmod, struct, xxhash64

from flockhouse.llm.arrays import code_points, sizes_to_offsets, concat_ranges
from flockhouse.llm.scripts import NO_SCRIPT, SCRIPT_RANGES, script_numbers
from flockhouse.llm.tables import (
    broadcast_if_small,
    stored,
    text_version,
    sanitized_text,
)
from flockhouse.llm.workers import text_udf_column

WORD_BITS = 64
# The prefilter compares code points modulo this value, which can cause false positives but no false negatives.
ALPHABET_SIZE = 128
HITS_PER_STEP = 1 << 14
# These scripts do not separate words with spaces, so every position is treated as a word boundary.
UNSPACED_SCRIPTS = ("Han", "Kana", "Thai", "Lao", "Khmer", "Myanmar", "Tibetan")

_MATCH_ARROW_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("item_id", "distance", "start", "end")]
)
_MATCHES_SCHEMA = "array<struct<item_id: long, distance: long, start: long, end: long>>"

BenchmarkItem = tuple[int | None, str]


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = 10,
    min_chars: int = 16,
    chars_per_pass: int = 1_000_000,
) -> DataFrame:
    """Return one row per document row and benchmark item (`item_id`, `text`) matched within the edit limit.

    The output has `doc_id`, `version` (a hash of the text), `item_id`, the minimum edit `distance`, and the `start`
    and `end` code point offsets of the first match at that distance. Matching ignores case and whitespace type. Null
    and empty texts never match, benchmark items are deduplicated, and null ids are preserved.

    Args:
        error_percent: Maximum insertions, deletions and substitutions, as a percentage of the item's length.
        min_chars: Shorter items must match exactly and on word boundaries, so "yes" does not match "eyes".
        chars_per_pass: Number of benchmark characters broadcast at once. Larger benchmarks take multiple passes.
    """
    if not 0 <= error_percent < 100:
        raise ValueError("The error budget must be at least 0 and below 100 percent.")
    spark = docs.sparkSession
    items = benchmark.select(
        col("item_id").cast("long"),
        btrim(sanitized_text(), lit(" \t\n\r\f\v")).alias("text"),
    )

    def match_block(block: list[BenchmarkItem]) -> DataFrame:
        broadcast_items = spark.sparkContext.broadcast(block)
        matches = text_udf_column(
            spark,
            lambda: ItemMatcher(broadcast_items.value, error_percent, min_chars),
            _MATCHES_SCHEMA,
        )
        doc_matches = docs.select("doc_id", text_version(), matches.alias("matches"))
        return doc_matches.select("doc_id", "version", inline("matches"))

    blocks = _partition_items(
        items.filter(col("text") != "").distinct(), chars_per_pass
    )
    return reduce(DataFrame.unionByName, map(match_block, blocks))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **match_options: int
) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all columns. See `find_benchmark_matches` for options."""
    contaminated_versions = stored(
        find_benchmark_matches(docs, benchmark, **match_options)
        .select("version")
        .distinct()
    )
    rows = docs.select(struct("*").alias("row"), text_version())
    return rows.join(
        broadcast_if_small(contaminated_versions), "version", "left_anti"
    ).select("row.*")


def _partition_items(items: DataFrame, max_chars: int) -> Iterator[list[BenchmarkItem]]:
    """Hash-partition items into blocks, doubling the block count until each fits `max_chars` or has a single item."""
    n_blocks = max(
        1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // max_chars)
    )
    if n_blocks > 1:
        items = stored(items)
    while True:
        partitioned = items.withColumn(
            "block", pmod(xxhash64("item_id", "text"), lit(n_blocks))
        )
        block_sizes = partitioned.groupBy("block").agg(
            F.sum(F.length("text")).alias("chars"), count("*").alias("items")
        )
        if (
            n_blocks == 1
            or block_sizes.filter(
                (col("chars") > max_chars) & (col("items") > 1)
            ).isEmpty()
        ):
            break
        n_blocks *= 2
    for block_id in range(n_blocks):
        yield [
            (row.item_id, row.text)
            for row in partitioned.filter(col("block") == block_id).collect()
        ]


class ItemMatcher:
    """Finds approximate matches for a block of benchmark items.

    Seed hits are verified in two stages. An item's seeds are grouped into segments that fit in a machine word. By
    the pigeonhole principle, every match has a segment with fewer edits than seeds, which must contain a seed hit.
    A vectorized prefilter checks this for all hits, and full items are compared only around the few that pass. Items
    shorter than `min_chars` are delegated to `WordMatcher`.
    """

    def __init__(
        self, items: list[BenchmarkItem], error_percent: int, min_chars: int = 1
    ):
        self._short_items = WordMatcher(
            [(item_id, text) for item_id, text in items if len(text) < min_chars]
        )
        items = [(item_id, text) for item_id, text in items if len(text) >= min_chars]
        self._ids = [item_id for item_id, _ in items]
        joined_text, _, offsets = _normalize_texts(
            pa.array([text for _, text in items], pa.string())
        )
        self._texts = [joined_text[start:end] for start, end in pairwise(offsets)]
        self._budgets = [len(text) * error_percent // 100 for text in self._texts]
        segments = []
        patterns = []
        seed_locations = defaultdict(list)
        for item_idx, (text, max_edits) in enumerate(zip(self._texts, self._budgets)):
            for boundaries in _parts(len(text), max_edits + 1):
                for start, end in pairwise(boundaries):
                    seed_locations[text[start:end]].append(
                        (len(segments), end - boundaries[0])
                    )
                patterns.append(text[boundaries[0] : boundaries[-1]][:WORD_BITS])
                segments.append(
                    (item_idx, boundaries[0], len(patterns[-1]), len(boundaries) - 2)
                )
        self._parts = np.array(segments, np.int64).reshape(-1, 4)
        self._masks = np.zeros((len(segments), ALPHABET_SIZE), np.uint64)
        for masks, pattern in zip(self._masks, patterns):
            for character, mask in _position_masks(pattern).items():
                masks[ord(character) % ALPHABET_SIZE] |= np.uint64(mask)
        self._uses = np.array(
            list(chain.from_iterable(seed_locations.values())), np.int64
        ).reshape(-1, 2)
        self._use_offsets = sizes_to_offsets(
            [len(locations) for locations in seed_locations.values()]
        )
        self._pieces = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for seed_idx, seed in enumerate(seed_locations):
            self._pieces.add_word(seed, seed_idx)
        self._pieces.make_automaton()

    def __call__(self, texts: pa.Array) -> pa.Array:
        joined_text, codes, offsets = _normalize_texts(texts)
        candidate_starts = defaultdict(set)
        for doc_idx, item_idx, start in self._likely_starts(
            joined_text, codes, offsets
        ):
            candidate_starts[doc_idx, item_idx].add(start)
        matches = [[] for _ in range(len(texts))]
        for (doc_idx, item_idx), starts in sorted(candidate_starts.items()):
            pattern, max_edits = self._texts[item_idx], self._budgets[item_idx]
            doc_start, doc_end = offsets[doc_idx], offsets[doc_idx + 1]
            windows = _merge_windows(
                (
                    max(s - max_edits, doc_start),
                    min(s + len(pattern) + max_edits, doc_end),
                )
                for s in sorted(starts)
            )
            distance, end = min(
                _find_best_match_end(pattern, joined_text[low:high], low)
                for low, high in windows
            )
            if distance <= max_edits:
                _, match_length = _find_best_match_end(
                    pattern[::-1],
                    joined_text[max(end - len(pattern) - max_edits, doc_start) : end][
                        ::-1
                    ],
                    0,
                )
                matches[doc_idx].append(
                    (
                        self._ids[item_idx],
                        distance,
                        end - match_length - doc_start,
                        end - doc_start,
                    )
                )
        for doc_idx, item_id, start, end in self._short_items.first_places(
            joined_text, codes, offsets
        ):
            matches[doc_idx].append((item_id, 0, start, end))
        return pa.array(matches, pa.list_(_MATCH_ARROW_TYPE))

    def _likely_starts(
        self, joined_text: str, codes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (document index, item index, estimated start) for each seed hit whose segment also matches."""
        hits = self._pieces.iter(joined_text) if self._texts else iter(())
        symbols = codes % ALPHABET_SIZE
        while hit_batch := list(islice(hits, HITS_PER_STEP)):
            last_positions, seed_indices = np.array(hit_batch).T
            location_counts = (
                self._use_offsets[seed_indices + 1] - self._use_offsets[seed_indices]
            )
            segments, ends_in_segment = self._uses[
                concat_ranges(self._use_offsets[seed_indices], location_counts)
            ].T
            last_positions = np.repeat(last_positions, location_counts)
            item_indices, starts_in_item, lengths, max_edits = self._parts[segments].T
            starts = last_positions + 1 - ends_in_segment
            columns = (
                symbols.take(starts - max_edits + i, mode="clip")
                for i in range((lengths + 2 * max_edits).max())
            )
            distances = myers_distances(
                (self._masks[segments, column] for column in columns),
                lengths.astype(np.uint64),
            )
            is_candidate = reduce(np.minimum, distances) <= max_edits
            doc_indices = (
                np.searchsorted(offsets, last_positions[is_candidate], "right") - 1
            )
            yield from zip(
                doc_indices.tolist(),
                item_indices[is_candidate].tolist(),
                (starts - starts_in_item)[is_candidate].tolist(),
            )


class WordMatcher:
    """Finds exact matches that neither start nor end inside a word or digit sequence."""

    def __init__(self, items: list[BenchmarkItem]):
        joined_text, _, offsets = _normalize_texts(
            pa.array([text for _, text in items], pa.string())
        )
        ids_by_phrase = defaultdict(list)
        for (item_id, _), (start, end) in zip(items, pairwise(offsets)):
            if phrase := joined_text[start:end].strip():
                ids_by_phrase[phrase].append(item_id)
        self._ids = list(ids_by_phrase.values())
        self._lengths = np.array([len(phrase) for phrase in ids_by_phrase], np.int64)
        self._phrases = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for phrase_idx, phrase in enumerate(ids_by_phrase):
            self._phrases.add_word(phrase, phrase_idx)
        self._phrases.make_automaton()

    def first_places(
        self, joined_text: str, codes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (document index, item id, start, end) for the first match of each item in each normalized text."""
        if not self._ids:
            return
        in_word = _word_character_mask()[codes]
        is_boundary = np.ones(len(codes) + 1, bool)
        is_boundary[1:-1] = ~(in_word[:-1] & in_word[1:])
        is_boundary[offsets] = True
        hits = self._phrases.iter(joined_text)
        first_matches = {}
        while hit_batch := list(islice(hits, HITS_PER_STEP)):
            last_positions, phrase_indices = np.array(hit_batch).T
            doc_indices = np.searchsorted(offsets, last_positions, "right") - 1
            ends = last_positions + 1
            starts = ends - self._lengths[phrase_indices]
            doc_starts = offsets[doc_indices]
            is_valid = (starts >= doc_starts) & is_boundary[starts] & is_boundary[ends]
            candidates = np.column_stack(
                [doc_indices, phrase_indices, starts - doc_starts, ends - doc_starts]
            )
            for doc_idx, phrase_idx, start, end in candidates[is_valid].tolist():
                first_matches.setdefault((doc_idx, phrase_idx), (start, end))
        for (doc_idx, phrase_idx), (start, end) in first_matches.items():
            yield from (
                (doc_idx, item_id, start, end) for item_id in self._ids[phrase_idx]
            )


@cache
def _word_character_mask() -> np.ndarray:
    """Return a mask of the code points that are digits, or letters or marks of a space-delimited script."""
    in_word = script_numbers() != NO_SCRIPT
    for first, last in chain.from_iterable(
        SCRIPT_RANGES[script] for script in UNSPACED_SCRIPTS
    ):
        in_word[first : last + 1] = False
    return in_word | np.strings.isdecimal(
        np.arange(len(in_word), dtype="<u4").view("<U1")
    )


def myers_distances(masks: Iterable, pattern_length: int | np.ndarray) -> Iterator:
    """For each text position, yield the minimum edit distance between the pattern and a substring ending there.

    `masks` provides, for each text character, a bitmask of its positions in the pattern. Masks are either Python
    integers of any width, or arrays of 64-bit words to vectorize many searches.
    """
    last_bit = pattern_length - 1
    all_ones = (1 << last_bit) - 1 + (1 << last_bit)
    vertical_pos = all_ones
    vertical_neg = 0
    distance = pattern_length
    for match_mask in masks:
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance = (
            distance
            + ((horizontal_pos >> last_bit) & 1)
            - ((horizontal_neg >> last_bit) & 1)
        )
        vertical_pos = (
            (horizontal_neg << 1) | ~(diagonal_zero | (horizontal_pos << 1))
        ) & all_ones
        vertical_neg = (horizontal_pos << 1) & diagonal_zero & all_ones
        yield distance


def _find_best_match_end(pattern: str, text: str, offset: int) -> tuple[int, int]:
    """Return the minimum edit distance of `pattern` within `text`, and the first such match's end plus `offset`."""
    masks = _position_masks(pattern)
    distances = [
        len(pattern),
        *myers_distances((masks.get(character, 0) for character in text), len(pattern)),
    ]
    min_distance = min(distances)
    return min_distance, offset + distances.index(min_distance)


def _position_masks(pattern: str) -> dict[str, int]:
    masks = defaultdict(int)
    for position, character in enumerate(pattern):
        masks[character] |= 1 << position
    return masks


def _parts(length: int, n_seeds: int) -> list[list[int]]:
    """Split an item evenly into seeds, group them evenly into segments, and return each segment's seed boundaries."""
    boundaries = [length * i // n_seeds for i in range(n_seeds + 1)]
    n_segments = -(-n_seeds // max(1, WORD_BITS // -(-length // n_seeds)))
    return [
        boundaries[n_seeds * i // n_segments : n_seeds * (i + 1) // n_segments + 1]
        for i in range(n_segments)
    ]


def _merge_windows(windows: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in windows:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = end
        else:
            merged.append([start, end])
    return merged


def _normalize_texts(texts: pa.Array) -> tuple[str, np.ndarray, np.ndarray]:
    """Normalize case and whitespace, and return the concatenated string, its code points and the text offsets."""
    codes, offsets = code_points(pc.utf8_lower(texts))
    codes = codes.copy()
    codes[
        ((codes >= ord("\t")) & (codes <= ord("\r")))
        | (codes == ord("\N{NO-BREAK SPACE}"))
    ] = ord(" ")
    return codes.tobytes().decode("utf-32-le"), codes, offsets
