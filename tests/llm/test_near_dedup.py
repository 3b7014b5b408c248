import random
import re
from itertools import combinations

import pytest

from flockhouse.llm.components import connected_components
from flockhouse.llm.minhash import SimilarityConfig
from flockhouse.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from flockhouse.llm.tables import stored
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_numbered_documents,
    random_text,
    with_clashing_columns,
    words,
)


def shingles(text, size):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_duplicate_groups(texts, shingle_size):
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    pairs = combinations(
        [
            (doc_id, shingle_set)
            for doc_id, shingle_set in shingle_sets.items()
            if shingle_set
        ],
        2,
    )
    candidates = (
        (a, b, x, y)
        for (a, x), (b, y) in pairs
        if 5 * min(len(x), len(y)) >= 4 * max(len(x), len(y))
    )
    component_ids = reference_components(
        shingle_sets,
        [(a, b) for a, b, x, y in candidates if 5 * len(x & y) >= 4 * len(x | y)],
    )
    return {
        doc_id: (
            doc_id,
            len(shingle_sets[doc_id]),
            component_id,
            component_id == doc_id,
        )
        for doc_id, component_id in component_ids.items()
    }


def apply_random_edits(rng, base_words, num_edits):
    edited = list(base_words)
    for position in rng.sample(range(len(edited)), num_edits):
        edited[position] = words(rng, 1)[0]
    return edited


def make_mixed_corpus():
    """Build a corpus of near duplicates, borderline matches, a transitive chain with dissimilar ends, exact duplicates and unrelated texts."""
    rng = random.Random(5)
    similar_base, borderline_base, chain_words = (words(rng, 100) for _ in range(3))
    texts = [apply_random_edits(rng, similar_base, 1) for _ in range(40)]
    texts += [
        apply_random_edits(rng, borderline_base, rng.randint(2, 8)) for _ in range(50)
    ]
    texts += [chain_words := apply_random_edits(rng, chain_words, 2) for _ in range(25)]
    texts += [words(rng, rng.randint(1, 60)) for _ in range(30)]
    texts = (
        [" ".join(tokens) for tokens in texts]
        + EDGE_CASE_TEXTS * 2
        + ["One Two", "one\ttwo\n", "É b", "é b", "a b a b a"]
    )
    long_base = words(rng, 30_000)
    texts += [
        " ".join(long_base),
        " ".join(apply_random_edits(rng, long_base, 300)),
        " ".join(long_base[:20_000]),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("size", "block_weight"), [(2, 1_000_000), (2, 6_000), (5, 6_000)]
)
def test_groups_match_all_pairs_reference(spark, size, block_weight):
    texts = make_mixed_corpus()

    actual = collect_by_id(
        near_duplicate_groups(
            make_numbered_documents(spark, texts), SimilarityConfig(size), block_weight
        )
    )

    assert {
        doc_id: tuple(row) for doc_id, row in actual.items()
    } == reference_duplicate_groups(dict(enumerate(texts)), size)


def test_uses_inclusive_threshold_and_handles_null_and_duplicate_ids(spark):
    rows = [
        (1, "a b c d e f"),
        (2, "a b c d e"),
        (3, "a b c d"),
        (2, "a b c d e"),
        (None, "a b c d e"),
    ]
    rows += [(7, "p q r"), (8, "p q r"), (8, "x y z"), (9, "x y z")]

    actual = near_duplicate_groups(
        make_documents(spark, rows), SimilarityConfig(2)
    ).collect()

    assert sorted(
        (row.doc_id or 0, row.component_id or 0, row.kept) for row in actual
    ) == [
        (0, 0, True),
        (1, 1, True),
        (2, 1, False),
        (2, 1, False),
        (3, 3, True),
        (7, 7, True),
        (8, 7, False),
        (8, 7, False),
        (9, 7, False),
    ]


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(random.Random(1), 200)
    docs = with_clashing_columns(
        make_numbered_documents(spark, [text, text + " more", None, None, "other"])
    )

    deduped_df = drop_near_duplicates(docs)

    assert collect_by_id(deduped_df) == {
        doc_id: row for doc_id, row in collect_by_id(docs).items() if doc_id != 1
    }


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents(spark, [])).count() == 0


def test_connected_components_merges_chains_and_stars_across_tasks(spark):
    rng = random.Random(2)
    chain = rng.sample(range(-150, 150), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((5_000, leaf) for leaf in range(4_900, 5_000)),
        (9_000, 9_001),
    ]

    components_df = connected_components(
        stored(spark.createDataFrame(edges, "a long, b long")),
        stored,
        links_per_task=150,
    )

    assert dict(components_df.collect()) == reference_components(
        {node for edge in edges for node in edge}, edges
    )
