import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flockhouse.llm.decontamination import (
    ItemMatcher,
    drop_contaminated,
    find_benchmark_matches,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_numbered_documents,
    random_text,
    with_clashing_columns,
)


def reference_edit_distances(pattern, text, free_start=True):
    """Return the last row of the standard dynamic programming matrix for edit distance."""
    positions = np.arange(len(text) + 1)
    text_chars = np.array(list(text), object)
    row = positions * (not free_start)
    for character in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (text_chars != character))
        )
        row = np.minimum.accumulate(row - positions) + positions
    return row


def assert_matches_reference(items, texts, percent):
    actual = ItemMatcher(list(enumerate(items)), percent)(
        pa.array(texts, pa.string())
    ).to_pylist()
    for text, matches in zip(texts, actual, strict=True):
        distance_rows = enumerate(
            reference_edit_distances(item, text) for item in items
        )
        expected = [
            (n, row.min(), row.argmin())
            for n, row in distance_rows
            if row.min() <= len(items[n]) * percent // 100
        ]
        assert [
            (match["item_id"], match["distance"], match["end"]) for match in matches
        ] == expected
        for match in matches:
            excerpt = text[match["start"] : match["end"]]
            assert (
                reference_edit_distances(
                    items[match["item_id"]], excerpt, free_start=False
                )[-1]
                == match["distance"]
            )
    return sum(map(len, actual))


def apply_random_edits(rng, text, num_edits):
    characters = list(text)
    for _ in range(num_edits):
        position = rng.randrange(len(characters))
        characters[position : position + rng.randint(0, 1)] = rng.choice(
            ["", "x", "😀"]
        )
    return "".join(characters)


def make_benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string").coalesce(1)


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab", min_size=1, max_size=90), max_size=3),
    st.lists(st.text("ab", max_size=120), max_size=3),
)
def test_matcher_agrees_with_reference_on_repetitive_texts(items, texts):
    assert_matches_reference(items, texts, percent=30)


@pytest.mark.parametrize("percent", [0, 1, 10, 20])
def test_edited_items_match_only_within_max_edit_distance(percent):
    rng = random.Random(percent)
    items = [random_text(rng, count) for count in (4, 11, 12, 25, 60)]
    variants = [
        apply_random_edits(rng, item, rng.randint(0, len(item) * percent // 50 + 1))
        for item in items * 6
    ]
    texts = [
        random_text(rng, rng.randint(0, 9))
        + variant
        + random_text(rng, rng.randint(0, 9))
        for variant in variants
    ]
    split_item = [items[3][:70], items[3][70:]]

    assert 5 < assert_matches_reference(items, texts + split_item, percent) < len(texts)


def test_multi_pass_search_handles_nulls_duplicates_and_edge_case_texts(spark):
    rng = random.Random(1)
    first, second, third = (random_text(rng, 20) for _ in range(3))
    long_text = random_text(rng, 100_000)
    benchmark = make_benchmark(
        spark,
        [
            (1, first),
            (1, first),
            (None, second),
            (3, third),
            (4, None),
            (5, ""),
            (6, "x"),
        ],
    )
    rows = [
        (1, "😀" + first.upper().replace(" ", "\n")),
        (None, second),
        (3, long_text + third),
        (4, first),
        (4, first),
    ]

    matches_df = find_benchmark_matches(
        make_documents(spark, rows + list(enumerate(EDGE_CASE_TEXTS, 10))),
        benchmark,
        chars_per_pass=300,
    )

    assert sorted(
        (row.doc_id or 0, row.item_id, row.distance, row.start)
        for row in matches_df.collect()
    ) == [
        (0, None, 0, 0),
        (1, 1, 0, 1),
        (3, 3, 0, len(long_text)),
        (4, 1, 0, 0),
        (4, 1, 0, 0),
        (14, 6, 0, 0),
    ]


def test_short_items_require_exact_whole_word_match(spark):
    # The benchmark questions are synthetic.
    items = [
        (1, "17 + 25 = 42"),
        (2, "水是什么"),
        (3, "Yes"),
        (4, "yes"),
        (5, "\N{NO-BREAK SPACE}"),
        (6, "कम"),
    ]
    contaminated = [
        "So 17 +\n25 = 42.",
        "请问水是什么呢",
        "eyes, YES, yes",
        "他说yes了",
    ]
    clean = [
        "117 + 25 = 42",
        "17 + 25 = 421",
        "17 + 26 = 42",
        "yesterday",
        "y",
        "",
        "es",
        "कमी",
        None,
    ]
    docs = make_numbered_documents(spark, contaminated + clean)
    benchmark = make_benchmark(spark, items)

    matches = (
        find_benchmark_matches(docs, benchmark)
        .select("doc_id", "item_id", "distance", "start", "end")
        .collect()
    )

    assert sorted(map(tuple, matches)) == [
        (0, 1, 0, 3, 15),
        (1, 2, 0, 2, 6),
        (2, 3, 0, 6, 9),
        (2, 4, 0, 6, 9),
        (3, 3, 0, 2, 5),
        (3, 4, 0, 2, 5),
    ]
    assert [
        row.text
        for row in drop_contaminated(docs, benchmark).orderBy("doc_id").collect()
    ] == clean


def test_drop_contaminated_preserves_clean_rows_and_handles_empty_input(spark):
    item = random_text(random.Random(2), 20)
    docs = with_clashing_columns(
        make_numbered_documents(spark, [f"so {item}", *EDGE_CASE_TEXTS])
    )
    benchmark = make_benchmark(spark, [(1, item)])

    assert (
        drop_contaminated(docs, benchmark).orderBy("doc_id").collect()
        == docs.collect()[1:]
    )
    assert (
        drop_contaminated(docs, benchmark.limit(0)).count() == len(EDGE_CASE_TEXTS) + 1
    )
    assert drop_contaminated(docs.limit(0), benchmark).count() == 0
