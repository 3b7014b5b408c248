"""Tests for toxicity scoring. All insults in this file are made-up words."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from flockhouse.llm.string_kernel import (
    DECAY,
    SUBSEQUENCE_LENGTHS,
    MAX_GAPS,
    NystromProjection,
    score_words,
)
from flockhouse.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    label_sentences,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_numbered_documents,
    random_text,
    with_clashing_columns,
)

INSULTS = ["blorfhead", "snargle", "quibwit", "drazzock"]


def make_sentence(rng, insult=None):
    return f"{random_text(rng, rng.randint(2, 8))} {insult or ''} {random_text(rng, rng.randint(2, 8))}."


def reference_kernel(word_a, word_b):
    def extract_features(word):
        padded_word, weights = f"^{word}$", Counter()
        for length in SUBSEQUENCE_LENGTHS:
            for indices in combinations(range(len(padded_word)), length):
                if (gaps := indices[-1] - indices[0] + 1 - length) <= MAX_GAPS:
                    weights["".join(padded_word[index] for index in indices)] += (
                        DECAY**gaps
                    )
        return weights

    def dot_product(x, y):
        return sum(weight * y[subsequence] for subsequence, weight in x.items())

    x = extract_features(word_a)
    y = extract_features(word_b)
    return dot_product(x, y) / (math.sqrt(dot_product(x, x) * dot_product(y, y)) or 1)


def score_texts(spark, model, texts):
    return np.array(
        [
            row.toxicity
            for row in score_toxicity(make_numbered_documents(spark, texts), model)
            .orderBy("doc_id")
            .collect()
        ]
    )


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").coalesce(1)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        make_sentence(rng, rng.choice(INSULTS) if doc_id % 5 == 0 else None)
        for doc_id in range(600)
    ]
    labels = [
        *((doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)),
        (0, 0),
        (None, 1),
        (1, None),
        (601, 0),
    ]
    return train_toxicity(
        make_numbered_documents(spark, [*texts, None, None]),
        make_labels(spark, labels),
        400,
        landmarks=64,
    )


def test_kernel_matches_reference_and_feature_weights_match_projection():
    landmarks = ["snargle", "banana", "aaaaaa", "é😀x"]
    words = ["snargle", "snxargle", "ananas", "aaa", "é😀", "a", ""]
    projection = NystromProjection(pa.array(landmarks))
    coefficients = np.array([1.0, -2.0, 0.5, 3.0])

    expected = [
        [reference_kernel(word, landmark) for landmark in landmarks] for word in words
    ]

    assert projection.kernel(pa.array(words)) == pytest.approx(np.array(expected))
    for signed_coefficients in (coefficients, -coefficients):
        scores = score_words(
            projection.feature_weights(signed_coefficients), pa.array(words), floor=0.1
        )
        assert scores == pytest.approx(
            np.maximum(
                projection.coordinates(pa.array(words)) @ signed_coefficients, 0.1
            ),
            rel=1e-5,
        )


def test_classifies_unseen_sentences_with_obfuscated_insults(spark, model):
    rng = random.Random(2)
    obfuscators = [
        str.upper,
        " ".join,
        ".".join,
        lambda w: f"{w[:3]}x{w[3:]}",
        lambda w: w[:5] + w[4:],
        "*{}!".format,
    ]
    toxic = [
        make_sentence(rng, obfuscate(insult))
        for insult in INSULTS
        for obfuscate in obfuscators
    ]
    clean = [make_sentence(rng) for _ in range(300)]
    long_text = random_text(rng, 60_000)

    scores = score_texts(
        spark, model, [*toxic, f"{long_text} {toxic[0] * 700}", *clean, long_text]
    )

    assert (scores >= THRESHOLD).tolist() == [True] * (len(toxic) + 1) + [False] * (
        len(clean) + 1
    )


def test_labels_only_insulting_sentences_toxic_despite_duplicates_and_similar_words():
    rng = random.Random(3)
    toxic = [
        f"{make_sentence(rng)} {make_sentence(rng, INSULTS[n % 4])} {make_sentence(rng)}"
        for n in range(80)
    ]
    toxic += [f"{toxic[0]} {n}" for n in range(60)] + [
        f"{toxic[1]} {make_sentence(rng, 'snarfomatic')}"
    ]
    texts = [make_sentence(rng) for _ in range(200)] + toxic

    sentences, is_toxic = label_sentences(pa.array(texts), np.arange(len(texts)) >= 200)

    assert is_toxic.sum() == len(toxic)
    assert is_toxic.tolist() == [
        any(insult in sentence for insult in INSULTS)
        for sentence in sentences.to_pylist()
    ]


def test_drop_toxic_preserves_clean_edge_case_rows(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "fine"), (3, "fine"), (3, "fine")]
    docs = with_clashing_columns(
        make_documents(spark, [*rows, (None, "you snargle"), (3, "you snargle")])
    )

    assert drop_toxic(docs, model).collect() == docs.collect()[:-2]
    assert drop_toxic(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1)]])
def test_empty_or_single_class_training_data_gives_valid_scores(spark, labels):
    texts = ["some snargle", None]

    scores = score_texts(
        spark,
        train_toxicity(
            make_numbered_documents(spark, texts), make_labels(spark, labels)
        ),
        texts,
    )

    assert 0 < scores[1] <= scores[0] < 1 and scores[1] < THRESHOLD
