import random
import re
from collections import Counter

import pytest

from flockhouse.llm.suffix_dedup import remove_repeats, find_repeated_spans
from flockhouse.llm.suffix_index import SuffixIndex
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_numbered_documents,
    random_text,
    with_clashing_columns,
)


def reference_suffix_dedup(texts, size):
    """Return the removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + size] for data in encoded for i in range(len(data) - size + 1)
    )
    results = []
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - size + 1):
            if window_counts[data[i : i + size]] > 1:
                duplicate_mask[i : i + size] = b"\1" * size
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def make_corpus(size):
    """Build a corpus with roughly `size`-byte excerpts of one passage, plus repeats within documents and across their boundaries."""
    rng = random.Random(size)
    passage = random_text(rng, size)

    def sample_excerpt():
        start = rng.randrange(2 * size)
        return passage[start : start + size + rng.randint(-size // 5, size // 3)]

    texts = [
        random_text(rng, rng.randint(0, 40))
        + sample_excerpt()
        + random_text(rng, rng.randint(0, 40))
        for _ in range(40)
    ]
    for length in (size - 1, size, size + 1):
        substring = random_text(rng, size, "abcdefgh")[:length]
        texts += [f"1{substring}2", f"3{substring}4"]
    split_text = random_text(rng, size)
    repeated_text = random_text(rng, size)
    long_text = random_text(rng, 40_000)
    texts += [
        split_text[: size - 10],
        split_text[size - 10 : size + 10],
        split_text[: size + 10],
        f"{repeated_text}|{repeated_text}",
    ]
    texts += [
        "b" * size,
        "c" * (size + 1),
        "de" * size,
        long_text,
        long_text[60_000:70_000],
        random_text(rng, 900, "ab"),
    ]
    return texts + EDGE_CASE_TEXTS


@pytest.mark.parametrize(("size", "batches"), [(200, 4), (24, 1)])
def test_remove_repeats_matches_sliding_window_reference(spark, size, batches):
    texts = make_corpus(size)

    actual = collect_by_id(
        remove_repeats(
            with_clashing_columns(make_numbered_documents(spark, texts)), size, batches
        )
    )

    for doc_id, (spans, kept_bytes) in enumerate(reference_suffix_dedup(texts, size)):
        assert (
            [tuple(span) for span in actual[doc_id].removed],
            actual[doc_id].kept_bytes,
        ) == (spans, kept_bytes)
        assert actual[doc_id].bytes == "mine"
        assert (
            "�" not in actual[doc_id].text
            if spans
            else actual[doc_id].text == texts[doc_id]
        )


def test_handles_null_and_duplicate_ids(spark):
    rng = random.Random(3)
    unchanged_text = random_text(rng, 60)
    shared_text = random_text(rng, 60)
    rows = [
        (1, unchanged_text),
        (1, unchanged_text),
        (None, unchanged_text),
        (2, f"a{shared_text}"),
        (2, f"b{shared_text}"),
    ]

    actual = (
        remove_repeats(make_documents(spark, rows), batches=1)
        .select("doc_id", "text")
        .collect()
    )

    assert Counter(map(tuple, actual)) == Counter(
        [
            (1, unchanged_text),
            (1, unchanged_text),
            (None, unchanged_text),
            (2, "a"),
            (2, "b"),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents(spark, [])).count() == 0


def test_reopened_index_merges_equal_size_levels_and_matches_across_levels(
    spark, tmp_path
):
    rng = random.Random(4)
    passages = [random_text(rng, 50) for _ in range(5)]
    texts = [
        f"{passages[n]} {random_text(rng, 50)} {passages[n - 2]}" for n in range(5)
    ]
    level_sizes = []

    for doc_id, text in enumerate(texts):
        index = SuffixIndex(spark, str(tmp_path / "an index"), buckets=2)
        index.add(make_documents(spark, [(doc_id, text)]))
        level_sizes.append([num_batches for _, num_batches in index.levels])

    assert level_sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1]]
    actual = collect_by_id(
        find_repeated_spans(make_numbered_documents(spark, texts), index.matches())
    )
    assert [list(map(tuple, actual[n].removed)) for n in range(5)] == [
        spans for spans, _ in reference_suffix_dedup(texts, 200)
    ]
