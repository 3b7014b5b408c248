"""Score texts for toxicity with a string-kernel support vector machine (SVM) that is robust to obfuscated spellings.

Training uses multiple-instance learning (Andrews, Tsochantaridis and Hofmann, 2003): each labeled sentence is a bag
of words and is toxic if any of its words is. Every word in a clean sentence is a negative example. Each toxic sentence
contributes one positive example, its witness, which is reselected on each training pass. A text's score is derived
from its highest word margins.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct

from flockhouse.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    parent_indices,
    run_offsets,
    mix64,
    slice_by_bytes,
    split_words,
)
from flockhouse.llm.sampling import stratified_sample
from flockhouse.llm.string_kernel import (
    NUM_FEATURES,
    NystromProjection,
    SubsequenceHasher,
    fit_svm,
    score_words,
)
from flockhouse.llm.tables import unnest_row, sanitized_text
from flockhouse.llm.workers import SLICE_BYTES, WordCache, text_udf_column

THRESHOLD = 0.7
# BIAS is the margin of a word with no similarity to any landmark. Margins below CLEAN_MARGIN count as equally clean.
BIAS, CLEAN_MARGIN = -1.25, -1.0
SVM_COST = 30.0
TRAINING_PASSES = 4
NEGATIVES_PER_PASS = 800
SENTENCES_PER_DOCUMENT = 8

_SUBSTRING_PATTERNS = [tuple(range(length)) for length in (4, 5)]


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero SVM `weights`, their indices (`features`), and logistic `calibration` coefficients for text scores."""

    features: np.ndarray
    weights: np.ndarray
    calibration: np.ndarray


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    docs_per_label: int = 1_500,
    chars_per_label: int = 6_000_000,
    landmarks: int = 768,
) -> ToxicityModel:
    """Train a model on texts (single sentences or longer) labeled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Training samples up to `docs_per_label` whole texts per label and keeps as many as fit in `chars_per_label`,
    shortest first. Other label values are ignored, and an id with both labels is treated as toxic. If there are no
    toxic examples, the model gives every text the same low score.
    """
    doc_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = broadcast(
        stratified_sample(doc_labels, "doc_id", col("toxic"), docs_per_label)
    )
    examples = (
        docs.select("doc_id", sanitized_text().alias("text"))
        .join(sampled_labels, "doc_id")
        .drop("doc_id")
        .distinct()
    )
    cumulative_chars = F.sum(F.length("text")).over(
        Window.partitionBy("toxic").orderBy(F.length("text"), "text")
    )
    sample = (
        examples.withColumn("used", cumulative_chars)
        .filter(col("used") <= chars_per_label)
        .toArrow()
    )
    sample = sample.sort_by([("toxic", "ascending"), ("used", "ascending")])
    return fit_documents(
        sample["text"].combine_chunks().cast(pa.string()),
        sample["toxic"].to_numpy() == 1,
        landmarks,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `toxicity` score from 0 to 1. Null and empty texts score the same as texts with only clean words."""
    score = text_udf_column(docs.sparkSession, lambda: ToxicityScorer(model), "double")
    return unnest_row(
        docs.select(struct("*").alias("row"), score.alias("score")),
        toxicity=col("score"),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, with their original columns."""
    scored = score_toxicity(docs.select(struct("*").alias("original"), "text"), model)
    return scored.filter(col("toxicity") < threshold).select("original.*")


class ToxicityScorer:
    """Scores batches of texts with a `ToxicityModel`."""

    def __init__(self, model: ToxicityModel):
        weights = np.zeros(NUM_FEATURES, np.float32)
        weights[model.features] = model.weights
        self._margins = WordCache(
            lambda words: pa.array(_margins(weights, _strip_non_letters(words))),
            most_bytes=8 << 20,
        )
        self._calibration = model.calibration

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(_sigmoid(self.summaries(texts) @ self._calibration))

    def summaries(self, texts: pa.Array) -> np.ndarray:
        """Return calibration features per text: an intercept, the top two margins and the positive-margin word rate."""
        words, offsets = _tokenize_words(texts)
        cached_margins, indices = self._margins(words)
        margins = cached_margins.to_numpy()[indices]
        candidates = np.flatnonzero(margins > CLEAN_MARGIN)
        margins = margins[candidates]
        text_indices = np.searchsorted(offsets, candidates, "right") - 1
        ranks = _rank_within_groups(margins, text_indices)
        top_margins = np.full((len(texts), 2), CLEAN_MARGIN)
        top_margins[text_indices[ranks < 2], ranks[ranks < 2]] = np.minimum(
            margins[ranks < 2], 1
        )
        positive_pct = (
            100
            * np.bincount(text_indices, margins > 0, len(texts))
            / np.maximum(np.diff(offsets), 1)
        )
        return np.column_stack(
            [np.ones(len(texts)), top_margins, np.minimum(positive_pct, 1)]
        )


def fit_documents(
    texts: pa.Array, is_toxic: np.ndarray, landmarks: int
) -> ToxicityModel:
    """Train the SVM on sentences, then calibrate its scores on the whole texts."""
    weights = fit_sentences(*label_sentences(texts, is_toxic), landmarks)
    features = np.flatnonzero(weights)
    scorer = ToxicityScorer(ToxicityModel(features, weights[features], np.zeros(0)))
    calibration_features = np.vstack(
        [scorer.summaries(chunk) for chunk in slice_by_bytes(texts, SLICE_BYTES)]
    )
    return ToxicityModel(
        features, weights[features], _fit_logistic(calibration_features, is_toxic)
    )


def label_sentences(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return sentences and labels: all sentences of clean texts and the highest-evidence sentences of toxic texts."""
    sentence_lists = pc.split_pattern_regex(texts, r"[.!?]+\s+|\n+")
    sentences = sentence_lists.flatten()
    text_offsets = sentence_lists.offsets.to_numpy()
    words, offsets = _tokenize_words(sentences)
    evidence = np.zeros(len(sentences))
    np.maximum.at(
        evidence,
        parent_indices(offsets),
        _score_word_evidence(
            _strip_non_letters(words), offsets[text_offsets], is_toxic
        ),
    )
    text_indices = parent_indices(text_offsets)
    max_evidence = np.zeros(len(texts))
    np.maximum.at(max_evidence, text_indices, evidence)
    has_strong_evidence = (2 * evidence > max_evidence[text_indices]) & (
        _rank_within_groups(evidence, text_indices) < SENTENCES_PER_DOCUMENT
    )
    is_selected = has_strong_evidence | ~is_toxic[text_indices]
    return sentences.filter(is_selected), is_toxic[text_indices][is_selected]


def fit_sentences(
    sentences: pa.Array, is_toxic: np.ndarray, landmarks: int
) -> np.ndarray:
    """Train the SVM with hard negative mining between passes and return the weight of each kernel feature."""
    words, offsets = _tokenize_words(sentences)
    words = _strip_non_letters(words)
    sentence_indices = parent_indices(offsets)
    in_toxic_bag = is_toxic[sentence_indices]
    candidates = words.filter(in_toxic_bag)
    bag_indices = sentence_indices[in_toxic_bag]
    negatives, negative_counts = _count_words_by_frequency(words.filter(~in_toxic_bag))
    candidate_scores = _score_word_evidence(words, offsets, is_toxic)[in_toxic_bag]
    weights = np.zeros(NUM_FEATURES, np.float32)
    hard_negative_indices = np.arange(min(len(negatives), NEGATIVES_PER_PASS))
    for _ in range(TRAINING_PASSES):
        witnesses, witness_counts = _count_words_by_frequency(
            candidates.filter(
                (_rank_within_groups(candidate_scores, bag_indices) == 0)
                & (candidate_scores > 0)
            )
        )
        if not len(witnesses):
            break
        if weights.any():
            margins = _margins(weights, negatives)
            top_indices = np.argsort(-margins, kind="stable")[:NEGATIVES_PER_PASS]
            hard_negative_indices = np.union1d(
                hard_negative_indices, top_indices[margins[top_indices] > CLEAN_MARGIN]
            )
        positives = witnesses[: landmarks // 2]
        similarity = (
            NystromProjection(positives)
            .kernel(negatives.take(hard_negative_indices))
            .max(axis=1)
        )
        nearest_indices = hard_negative_indices[
            np.argsort(-similarity, kind="stable")[: landmarks - len(positives)]
        ]
        projection = NystromProjection(
            pa.concat_arrays([positives, negatives.take(nearest_indices)])
        )
        samples = projection.coordinates(
            pa.concat_arrays(
                [
                    witnesses,
                    _obfuscate_words(positives),
                    negatives.take(hard_negative_indices),
                ]
            )
        )
        labels = np.where(
            np.arange(len(samples)) < len(samples) - len(hard_negative_indices),
            1.0,
            -1.0,
        )
        sample_weights = np.full(len(samples), 0.1)
        sample_weights[: len(witnesses)], sample_weights[labels < 0] = np.sqrt(
            witness_counts
        ), np.sqrt(negative_counts[hard_negative_indices])
        weights = projection.feature_weights(
            fit_svm(samples, labels, SVM_COST * sample_weights, BIAS)
        )
        candidate_scores = _margins(weights, candidates)
    return weights


def _score_word_evidence(
    words: pa.Array, offsets: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Score each word's association with toxic bags as the higher of its whole-word and average substring scores.

    Substring scores cover rare variants of an insult. Averaging their square roots avoids false positives on harmless
    words that only share a prefix with one.
    """
    ratios = _likelihood_ratios(*_deduplicate_by_context(words, offsets), is_toxic)
    evidence = []
    for chunk in slice_by_bytes(words, 1 << 17):
        hasher = SubsequenceHasher(chunk)
        position_totals = sum(
            np.sqrt([ratios[hashes] * is_valid, is_valid])
            for hashes, is_valid, _ in hasher.subsequences(_SUBSTRING_PATTERNS)
        )
        sqrt_sums, substring_counts = np.add.reduceat(
            position_totals, hasher.offsets[:-1], axis=1
        )
        evidence.append(
            np.maximum(
                (sqrt_sums / np.maximum(substring_counts, 1)) ** 2,
                ratios[_hash_whole_words(hasher)],
            )
        )
    return np.concatenate(evidence)


def _deduplicate_by_context(
    words: pa.Array, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Keep the first occurrence of each word for a given previous and next word.

    This prevents duplicates of a toxic text from making all of its words look toxic.
    """
    word_ids = words.dictionary_encode().indices.to_numpy().astype(np.uint32)
    context_hashes = mix64(
        word_ids.astype(np.uint64) << 32 | np.roll(word_ids, 1)
    ) + np.roll(word_ids, -1)
    is_first = np.zeros(len(words), bool)
    is_first[np.unique(context_hashes, return_index=True)[1]] = True
    return words.filter(is_first), sizes_to_offsets(is_first)[offsets]


def _likelihood_ratios(
    words: pa.Array, offsets: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Return each hashed word's and substring's log-likelihood ratio, comparing its bags' toxic rate to the base rate.

    The ratio is 0 unless most bags containing the feature are toxic. The first toxic bag is discounted, since any rare
    word can occur in one by chance.
    """
    chunk_boundaries = offsets[run_offsets(offsets[:-1] // 20_000)]
    bag_indices = parent_indices(offsets)
    counts = np.zeros((2, NUM_FEATURES), np.int32)
    for start, end in zip(chunk_boundaries[:-1], chunk_boundaries[1:]):
        hasher, row_offsets = (
            SubsequenceHasher(words[start:end]),
            bag_indices[start:end] * NUM_FEATURES,
        )
        substring_keys = (
            (row_offsets[hasher.words] + hashes)[is_valid]
            for hashes, is_valid, _ in hasher.subsequences(_SUBSTRING_PATTERNS)
        )
        bag_feature_keys = np.sort(
            np.concatenate([row_offsets + _hash_whole_words(hasher), *substring_keys])
        )
        bags, features = np.divmod(
            bag_feature_keys[run_offsets(bag_feature_keys)[:-1]], NUM_FEATURES
        )
        np.add.at(counts.ravel(), is_toxic[bags] * NUM_FEATURES + features, np.int32(1))
    toxic_features = np.flatnonzero(counts[1] > counts[0])
    clean_counts, toxic_counts = counts[:, toxic_features]
    toxic_rate = (toxic_counts + 0.5) / (toxic_counts + clean_counts + 1)
    base_rate = min(is_toxic.sum() / max(len(is_toxic), 1), 0.5)
    ratios = np.zeros(NUM_FEATURES, np.float32)
    ratios[toxic_features] = np.maximum(
        (toxic_counts - 1) * np.log(toxic_rate / base_rate)
        + clean_counts * np.log((1 - toxic_rate) / (1 - base_rate)),
        0,
    )
    return ratios


def _hash_whole_words(hasher: SubsequenceHasher) -> np.ndarray:
    ((trigrams, is_valid, _),) = hasher.subsequences([(0, 1, 2)])
    return np.add.reduceat(trigrams * is_valid, hasher.offsets[:-1]) % NUM_FEATURES


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return lowercase words and per-text offsets. Runs of three or more single-character words are merged into one."""
    words, offsets = split_words(pc.utf8_lower(texts))
    is_single_char = pc.utf8_length(words).to_numpy() == 1
    continues_run = np.zeros(len(words) + 1, bool)
    continues_run[1:-1] = is_single_char[1:] & is_single_char[:-1]
    continues_run[offsets] = False
    is_start = ~(
        continues_run & (np.roll(continues_run, 1) | np.roll(continues_run, -1))
    )
    data, byte_offsets = flatten_bytes(words)
    return (
        to_binary_array(data, byte_offsets[is_start]).view(pa.string()),
        sizes_to_offsets(is_start)[offsets],
    )


def _strip_non_letters(words: pa.Array) -> pa.Array:
    has_non_letters = pc.invert(pc.utf8_is_alpha(words))
    return pc.replace_with_mask(
        words,
        has_non_letters,
        pc.replace_substring_regex(words.filter(has_non_letters), r"[^\pL\pM]+", ""),
    )


def _obfuscate_words(words: pa.Array) -> pa.Array:
    """Generate up to four variants of each word by inserting a `?`, so the model learns obfuscated spellings."""
    variants = (
        f"{w[:i]}?{w[i:]}"
        for w in words.to_pylist()
        for i in sorted({len(w) * n // 5 for n in range(1, 5)})
    )
    return pa.array(variants, pa.string())


def _margins(weights: np.ndarray, words: pa.Array) -> np.ndarray:
    return score_words(weights, words, CLEAN_MARGIN - BIAS) + BIAS


def _count_words_by_frequency(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    distinct_words, counts = (
        words.filter(pc.not_equal(words, "")).value_counts().flatten()
    )
    order = np.argsort(-counts.to_numpy(), kind="stable")
    return distinct_words.take(order), counts.to_numpy()[order]


def _rank_within_groups(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return each value's zero-based rank within its group, highest first. `groups` must be sorted ascending."""
    ranks = np.empty(len(values), np.int64)
    ranks[np.lexsort((-values, groups))] = np.arange(len(values)) - np.searchsorted(
        groups, groups
    )
    return ranks


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_logistic(
    features: np.ndarray, is_toxic: np.ndarray, l2_penalty: float = 0.3
) -> np.ndarray:
    """Fit an L2-regularized logistic regression with Newton's method.

    A synthetic negative example, a text with only clean words, is added so that the fit is defined for any sample.
    """
    features = np.vstack([features, [1, CLEAN_MARGIN, CLEAN_MARGIN, 0]])
    is_toxic = np.append(is_toxic, False)
    coefficients = np.zeros(features.shape[1])
    for _ in range(25):
        probabilities = _sigmoid(features @ coefficients)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + l2_penalty * np.eye(len(coefficients))
        coefficients -= np.linalg.solve(
            hessian, features.T @ (probabilities - is_toxic) + l2_penalty * coefficients
        )
    return coefficients
