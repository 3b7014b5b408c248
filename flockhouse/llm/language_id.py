"""Span-level language identification for mixed-language text.

A word's script determines its candidate languages, and each candidate is scored using character n-grams.
Viterbi decoding then labels all words in a text jointly, with a penalty for each language switch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from flockhouse.llm.arrays import (
    code_points,
    to_list_array,
    sizes_to_offsets,
    slice_by_bytes,
    to_struct_array,
)
from flockhouse.llm.sampling import stratified_sample
from flockhouse.llm.scripts import NO_SCRIPT, NUM_SCRIPTS, letters, script_numbers
from flockhouse.llm.tables import unnest_row, sanitized_text
from flockhouse.llm.viterbi import viterbi_decode
from flockhouse.llm.workers import SLICE_BYTES, text_udf_column, ship_library

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
NUM_BUCKETS = 1 << BUCKET_BITS
# Fixed-point scale for storing natural-log scores as integers.
SCORE_SCALE = 64
# Minimum fraction of a language's letters that must be in a script for the language to count as using it.
MIN_SCRIPT_SHARE = 0.02

_EXCLUDED_SCORE = -(1 << 28)
_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<lang: string, start: long, end: long>>"


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram scores (`gram_scores`) and a script usage mask (`uses`) for each of the `languages`."""

    languages: list[str]
    gram_scores: np.ndarray
    uses: np.ndarray


def train_language_model(
    docs: DataFrame, docs_per_language: int = 5_000
) -> LanguageModel:
    """Train an n-gram model on the full texts of up to `docs_per_language` documents per non-null `lang`."""
    ship_library(docs.sparkSession)
    sample = stratified_sample(
        docs.select("doc_id", "lang", "text"), "doc_id", col("lang"), docs_per_language
    )
    batch_counts = sample.select("lang", sanitized_text().alias("text")).mapInArrow(
        _count_features, "lang string, slot int, n long"
    )
    total_counts = batch_counts.groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    rows = (
        total_counts.groupBy("lang")
        .agg(collect_list(struct("slot", "n")).alias("counts"))
        .toArrow()
        .sort_by("lang")
    )
    scores = np.zeros((len(rows), NUM_BUCKETS), np.int16)
    script_mask = np.zeros((len(rows), NUM_SCRIPTS), bool)
    for lang_idx, entries in enumerate(rows["counts"]):
        counts = np.bincount(
            *entries.values.flatten(), minlength=NUM_BUCKETS + NUM_SCRIPTS
        )
        ngram_counts = counts[:NUM_BUCKETS]
        script_counts = counts[NUM_BUCKETS:]
        # Uniform smoothing gives unseen n-grams the same score in every language, regardless of training set size.
        probabilities = 0.99 * ngram_counts / ngram_counts.sum() + 0.01 / NUM_BUCKETS
        scores[lang_idx] = np.round(
            np.log(probabilities) * SCORE_SCALE / MAX_NGRAM_LENGTH
        )
        script_mask[lang_idx] = script_counts >= MIN_SCRIPT_SHARE * script_counts.sum()
    return LanguageModel(rows["lang"].to_pylist(), scores, script_mask)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add the primary language `lang_pred`, its `score`, and `spans` (`lang`, `start`, `end` in code points).

    The primary language covers the most letters, with ties broken alphabetically, and the score is the fraction it
    covers. Letters in a script that no language uses are not attributed to any language. Null texts and texts without
    letters are labeled `und`, with score 0 and no spans, as are all texts if the model has no languages.

    Args:
        switch_penalty: Log-likelihood gain required to switch languages.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    penalty = round(switch_penalty * SCORE_SCALE)
    labels = text_udf_column(
        docs.sparkSession,
        lambda: partial(label_texts, broadcast_model.value, penalty),
        _PREDICTION_SCHEMA,
    )
    rows = docs.select(struct("*").alias("row"), labels.alias("labels"))
    return unnest_row(
        rows, **{name: col("labels")[name] for name in ("lang_pred", "score", "spans")}
    )


def label_texts(model: LanguageModel, penalty: int, texts: pa.Array) -> pa.Array:
    """Label texts in chunks. Intermediate arrays have one row per language, so more languages mean smaller chunks."""
    chunks = slice_by_bytes(texts, SLICE_BYTES // max(len(model.languages), 2))
    return pa.concat_arrays(
        [_predict_languages(model, penalty, _WordBatch(chunk)) for chunk in chunks]
    )


class _WordBatch:
    """Lowercased texts tokenized into single-script words, with the n-grams ending in or just after each word."""

    def __init__(self, texts: pa.Array):
        codes, self.text_offsets = code_points(
            pc.binary_join_element_wise(pc.utf8_lower(texts), "", " ")
        )
        has_letter = np.logical_or.reduceat(letters()[codes], self.text_offsets[:-1])
        scripts = script_numbers()[codes] * np.repeat(
            has_letter, np.diff(self.text_offsets)
        )
        in_word = scripts != NO_SCRIPT
        prev_scripts = np.roll(scripts, 1)
        is_start = in_word & (scripts != prev_scripts)
        self.starts = np.flatnonzero(is_start)
        self.ends = np.flatnonzero(
            (prev_scripts != NO_SCRIPT) & (scripts != prev_scripts)
        )
        self.scripts = scripts[self.starts]
        self.texts = np.searchsorted(self.text_offsets, self.starts, "right") - 1

        is_scored = in_word | (prev_scripts != NO_SCRIPT)
        self.first_grams = np.flatnonzero(is_start[is_scored])
        in_word = in_word[is_scored]
        symbols = codes[is_scored] * in_word
        ngram_hashes = np.zeros(len(in_word), np.uint32)
        self.grams = []
        for length in range(1, MAX_NGRAM_LENGTH + 1):
            ngram_hashes = (
                (np.roll(ngram_hashes * in_word, 1) >> 7)
                + symbols * 0x9E3779B1
                + length
            ) * 0x85EBCA6B
            self.grams.append((ngram_hashes >> (32 - BUCKET_BITS)).astype(np.intp))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count features per batch and language. `slot` indexes the n-gram buckets, then the per-script letter counts."""
    for batch in batches:
        for language in batch["lang"].unique():
            counts = np.zeros(NUM_BUCKETS + NUM_SCRIPTS, np.int64)
            for texts in slice_by_bytes(
                batch["text"].filter(pc.equal(batch["lang"], language)),
                SLICE_BYTES // 4,
            ):
                words = _WordBatch(texts.cast(pa.string()))
                counts[:NUM_BUCKETS] += sum(
                    np.bincount(buckets, minlength=NUM_BUCKETS)
                    for buckets in words.grams
                )
                np.add.at(
                    counts[NUM_BUCKETS:], words.scripts, words.ends - words.starts
                )
            slots = np.flatnonzero(counts).astype(np.int32)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(slots)),
                    "slot": slots,
                    "n": counts[slots],
                }
            )


def _word_scores(model: LanguageModel, words: _WordBatch, penalty: int) -> np.ndarray:
    """Score each language (row) relative to the best for each word. Unknown scripts score equally in all languages.

    A word may be a name or loanword, so its cost is capped at the switch penalty unless its script excludes the language.
    """
    is_candidate = model.uses[:, words.scripts]
    scores = np.full(is_candidate.shape, -(1 << 60))
    for lang_idx in np.flatnonzero(is_candidate.any(axis=1)):
        position_scores = sum(
            model.gram_scores[lang_idx].take(buckets) for buckets in words.grams
        )
        word_totals = np.add.reduceat(
            position_scores, words.first_grams, dtype=np.int64
        )
        np.copyto(scores[lang_idx], word_totals, where=is_candidate[lang_idx])
    return np.maximum(
        scores - scores.max(axis=0),
        np.where(is_candidate, -max(penalty, 1), _EXCLUDED_SCORE),
    ).astype(np.int32)


def _predict_languages(
    model: LanguageModel, penalty: int, words: _WordBatch
) -> pa.Array:
    n_texts = len(words.text_offsets) - 1
    lang_names = pa.array([*model.languages, UNDETERMINED])
    first_words = last_words = labels = np.zeros(0, np.int64)
    if model.languages and len(words.starts):
        is_text_start = np.diff(words.texts, prepend=-1) > 0
        first_words, last_words, labels = viterbi_decode(
            _word_scores(model, words, penalty), is_text_start, penalty
        )
    text_indices = words.texts[first_words]
    word_lengths = words.ends - words.starts
    span_offsets = np.searchsorted(text_indices, np.arange(n_texts + 1))

    known_letter_offsets = sizes_to_offsets(
        word_lengths * model.uses.any(axis=0)[words.scripts]
    )
    lang_fractions = np.zeros((n_texts, len(lang_names)))
    np.add.at(
        lang_fractions,
        (text_indices, labels),
        known_letter_offsets[last_words + 1] - known_letter_offsets[first_words],
    )
    lang_fractions /= np.maximum(np.bincount(words.texts, word_lengths, n_texts), 1)[
        :, None
    ]
    text_starts = words.text_offsets[text_indices]
    spans = to_struct_array(
        lang=lang_names.take(labels),
        start=words.starts[first_words] - text_starts,
        end=words.ends[last_words] - text_starts,
    )
    return to_struct_array(
        lang_pred=lang_names.take(
            np.where(
                np.diff(span_offsets) > 0,
                lang_fractions.argmax(axis=1),
                len(model.languages),
            )
        ),
        score=lang_fractions.max(axis=1),
        spans=to_list_array(spans, span_offsets),
    )
