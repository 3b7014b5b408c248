import random

import numpy as np
import pytest

from flockhouse.llm.language_id import identify_languages, train_language_model
from flockhouse.llm.viterbi import viterbi_decode
from tests.llm.support import (
    collect_by_id,
    make_documents,
    make_numbered_documents,
    random_text,
    with_clashing_columns,
)

# Synthetic languages. The first two share a script and some letters.
ALPHABETS = {"aa": "aeiklmn", "bb": "aeorstu", "el": "αβγδεζη", "hi": "कखगिाी"}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (lang, random_text(rng, 60, letters))
        for lang, letters in ALPHABETS.items()
        for _ in range(30)
    ]
    rows += [(None, "ignored"), ("aa", None), ("digits", "123")]
    labelled_df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)],
        "doc_id long, lang string, text string",
    )
    return train_language_model(labelled_df.coalesce(2), docs_per_language=20)


def reference_best_path_score(scores, is_doc_start, penalty):
    path_scores = np.zeros(len(scores), np.int64)
    for step_scores, is_start in zip(scores.T, is_doc_start):
        path_scores = (
            np.maximum(path_scores, path_scores.max() - (0 if is_start else penalty))
            + step_scores
        )
    return path_scores.max()


@pytest.mark.parametrize(
    ("steps", "spread", "penalty"),
    [(1, 5, 3), (128, 9, 0), (1_500, 9, 12), (3_000, 2, 200)],
)
def test_viterbi_finds_highest_scoring_path(steps, spread, penalty):
    rng = np.random.default_rng(steps)
    scores = -rng.integers(0, spread, (3, steps), dtype=np.int32)
    is_doc_start = rng.random(steps) < 0.002
    is_doc_start[0] = True

    span_starts, span_ends, labels = viterbi_decode(scores, is_doc_start, penalty)

    assert [*span_starts, steps] == [0, *(span_ends + 1)] and set(
        np.flatnonzero(is_doc_start)
    ) <= set(span_starts)
    emission_score = sum(
        scores[label, start : end + 1].sum()
        for start, end, label in zip(span_starts, span_ends, labels)
    )
    assert emission_score - penalty * (
        ~is_doc_start[span_starts]
    ).sum() == reference_best_path_score(scores, is_doc_start, penalty)


def test_splits_unseen_mixed_text_at_language_boundaries(spark, model):
    rng = random.Random(2)
    segments = [
        (lang, random_text(rng, n, ALPHABETS[lang][2:]))
        for lang, n in [("aa", 9), ("bb", 40), ("hi", 1), ("aa", 8)]
    ]
    text_with_foreign_word = f"{segments[0][1]} or {segments[3][1]}"
    long_text = " ".join([segments[1][1]] * 3_000)
    mixed_text = "😀 ".join(segment for _, segment in segments)

    actual = collect_by_id(
        identify_languages(
            make_numbered_documents(
                spark, [mixed_text, text_with_foreign_word, long_text]
            ),
            model,
        )
    )

    assert [
        (span.lang, actual[0].text[span.start : span.end]) for span in actual[0].spans
    ] == segments
    letter_counts = [len(segment.replace(" ", "")) for _, segment in segments]
    assert (actual[0].lang_pred, actual[0].score) == (
        "bb",
        pytest.approx(letter_counts[1] / sum(letter_counts)),
    )
    assert [tuple(span) for span in actual[1].spans] == [
        ("aa", 0, len(text_with_foreign_word))
    ]
    assert [tuple(span) for span in actual[2].spans] == [("bb", 0, len(long_text))]


def test_handles_edge_case_rows_and_empty_input(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! ́"),
        (4, "中文"),
        (None, "ΩΨ"),
        (6, "kill"),
        (6, "kill"),
    ]

    actual = identify_languages(
        with_clashing_columns(make_documents(spark, rows)), model
    ).collect()

    assert model.languages == list(ALPHABETS)
    assert [(row.lang_pred, row.score, len(row.spans)) for row in actual] == [
        *[("und", 0, 0)] * 3,
        ("aa", 0, 1),
        ("el", 1, 1),
        ("aa", 1, 1),
        ("aa", 1, 1),
    ]
    assert identify_languages(make_documents(spark, []), model).count() == 0


def test_predicts_undetermined_without_training_data(spark):
    empty_model = train_language_model(
        spark.createDataFrame([], "doc_id long, lang string, text string")
    )

    assert (
        identify_languages(make_numbered_documents(spark, ["words"]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
