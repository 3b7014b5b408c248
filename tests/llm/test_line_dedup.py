import random
from collections import Counter

import pytest

from flockhouse.llm.line_dedup import (
    delete_repeated_lines,
    delete_repeated_runs,
    winnow_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_numbered_documents,
    uses_python_worker,
    with_clashing_columns,
)


def reference_line_dedup(texts, min_run):
    """Return (deduplicated text, original line count, deleted line count) for each text."""
    seen, results = set(), []
    for text in texts:
        lines, deleted = (text or "").split("\n"), set()
        non_blank_lines = [
            (index, line.strip(" \t\r\f\v"))
            for index, line in enumerate(lines)
            if line.strip(" \t\r\f\v")
        ]
        for start in range(len(non_blank_lines) - min_run + 1):
            indices, run = zip(*non_blank_lines[start : start + min_run])
            if run in seen:
                deleted.update(range(indices[0], indices[-1] + 1))
            seen.add(run)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in deleted
        )
        results.append((deduped_text if deleted else text, len(lines), len(deleted)))
    return results


@pytest.mark.parametrize(("min_run", "gram"), [(3, 2), (5, 2), (4, 1), (1, 1)])
def test_delete_repeated_runs_matches_reference(spark, min_run, gram):
    rng = random.Random(min_run)
    lines = ["a", "b", "c", " a\r", "é", "", "  "]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 25))) for _ in range(60)]
    long_text = "\n".join(f"line {index % 40_000}" for index in range(50_000))
    texts += [*EDGE_CASE_TEXTS, texts[7], "z\n" * 20, long_text]

    actual = collect_by_id(
        delete_repeated_runs(
            with_clashing_columns(make_numbered_documents(spark, texts)), min_run, gram
        )
    )

    expected = reference_line_dedup(texts, min_run)
    assert [
        (row.text, row.n_lines, row.n_lines_deleted)
        for _, row in sorted(actual.items())
    ] == expected
    assert {(row.lines, row.deleted, row["a.b"]) for row in actual.values()} == {
        ("mine",) * 3
    }


def test_keeps_first_occurrence_and_deletes_blank_lines_only_inside_long_runs(spark):
    unchanged_rows = [
        (None, "a"),
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (2, None),
        (3, "\n\n"),
    ]
    rows = [
        *unchanged_rows,
        (4, "a\n\nb\n\nc"),
        (5, "d\n\n b\r\ne"),
        (6, "e"),
        (7, "f\nf"),
    ]

    deduped_df = delete_repeated_lines(
        with_clashing_columns(make_documents(spark, rows))
    )

    expected = [
        *((*row, 0) for row in unchanged_rows),
        (4, "", 5),
        (5, "d\n\ne", 1),
        (6, "", 1),
        (7, "f", 1),
    ]
    assert Counter(
        map(tuple, deduped_df.select("doc_id", "text", "n_lines_deleted").collect())
    ) == Counter(expected)


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a\nb\nc"),
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (2, "a\nb\nc\nd"),
        (2, "other"),
        (3, "a\nb\nc"),
    ]

    actual = (
        delete_repeated_runs(make_documents(spark, rows))
        .select("doc_id", "text")
        .collect()
    )

    assert Counter(map(tuple, actual)) == Counter(
        [*rows[:3], (2, "d"), (2, "other"), (3, "")]
    )


def test_handles_empty_input_and_uses_no_python_workers(spark):
    docs = make_documents(spark, [])
    deduped_df = delete_repeated_runs(docs)

    assert deduped_df.count() == 0
    assert not uses_python_worker(deduped_df) and not uses_python_worker(
        winnow_fingerprints(docs, 3, 2)
    )
