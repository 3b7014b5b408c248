import numpy as np
import pyarrow as pa
import pytest

from flockhouse.llm.binary_codes import (
    SUBSTRING_BITS,
    NUM_SUBSTRINGS,
    MultiIndex,
    learn_rotations,
)
from flockhouse.llm.neighbours import nearest_neighbours
from tests.llm.support import with_clashing_columns


@pytest.mark.parametrize("wanted", [1, 40, 5_000])
def test_search_returns_exactly_the_codes_within_hamming_radius(wanted):
    rng = np.random.default_rng(wanted)
    codes = rng.integers(
        0, 1 << SUBSTRING_BITS, (2_000, NUM_SUBSTRINGS), dtype=np.uint16
    )
    queries = np.vstack(
        [
            codes[:3] ^ np.uint16(1),
            codes[3:6] ^ np.uint16((1 << SUBSTRING_BITS) - 1),
            codes[6:8],
        ]
    )

    candidate_mask = MultiIndex(codes).search(queries, wanted)

    distances = np.bitwise_count(queries[:, None] ^ codes).sum(axis=2)
    radii = np.sort(distances, axis=1)[:, min(wanted, len(codes)) - 1]
    assert (candidate_mask == (distances <= radii[:, None])).all()


@pytest.mark.parametrize("dimension", [8, 300])
def test_learned_rotations_reduce_quantization_error(dimension):
    rng = np.random.default_rng(1)
    sample = rng.normal(size=(6, dimension))[rng.integers(0, 6, 400)] + rng.normal(
        0, 0.2, (400, dimension)
    )

    assert (
        np.abs(sample @ learn_rotations(sample)).sum()
        > 1.05 * np.abs(sample @ learn_rotations(sample, 0)).sum()
    )


@pytest.mark.parametrize(("spread", "shift"), [(0, 0), (0.5, 0), (0, 0.2)])
def test_recall_against_brute_force_is_high_across_norms_and_means(
    spark, spread, shift
):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(6_000, 32))
    matrix *= rng.lognormal(0, spread, (len(matrix), 1)) / np.linalg.norm(
        matrix, axis=1, keepdims=True
    )
    matrix = (matrix + shift).astype(np.float32)
    vectors = spark.createDataFrame(
        pa.table({"vec_id": range(len(matrix)), "embedding": list(matrix)})
    )

    neighbours = nearest_neighbours(
        vectors, vectors.filter("vec_id < 60"), k=5, shard_size=3_000, block_size=40
    ).collect()

    scores = matrix[:60].astype(float) @ matrix.T.astype(float)
    np.fill_diagonal(scores, -np.inf)
    exact_top_k = np.argsort(-scores, axis=1)[:, :5]
    assert len(neighbours) == 300
    assert (
        np.mean([row.vec_id in exact_top_k[row.query_id] for row in neighbours]) >= 0.95
    )
    assert [row.score for row in neighbours] == pytest.approx(
        [scores[row.query_id, row.vec_id] for row in neighbours], rel=1e-12
    )


@pytest.mark.parametrize("step", [0.0, 1e-5])
def test_duplicate_id_is_ranked_once_and_does_not_shrink_search_radius(spark, step):
    rows = [
        (vec_id, [float(np.cos(vec_id / 10)), float(np.sin(vec_id / 10))])
        for vec_id in range(30)
    ]
    x, y = rows[1][1]
    duplicates = [(1, [x + step * i, y]) for i in range(1_200)]
    vectors = spark.createDataFrame(
        rows * 2 + duplicates, "vec_id long, embedding array<double>"
    ).coalesce(2)

    neighbours = (
        nearest_neighbours(vectors, vectors.filter("vec_id = 0"))
        .orderBy("rank")
        .collect()
    )

    assert [row.vec_id for row in neighbours] == list(range(1, 21))
    assert neighbours[0].score == pytest.approx(x + step * 1_199)


def test_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (9, [1.0, 0.0]),
        (3, [1.0, 0.0]),
        (5, [1.0, 0.0]),
        (5, [1.0, 0.0]),
        (7, [-2.0, 1.0]),
        (None, [9.0, 9.0]),
    ]
    rows += list(
        enumerate(
            [
                None,
                [],
                [0.0, 0.0],
                [nan, 1.0],
                [inf, 1.0],
                [None, 1.0],
                [1.0, 1.0, 1.0],
            ],
            20,
        )
    )
    vectors = with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>").coalesce(1)
    )

    neighbours = (
        nearest_neighbours(vectors, vectors.filter("vec_id >= 9"))
        .orderBy("rank")
        .collect()
    )

    assert [tuple(row) for row in neighbours] == [
        (9, 1, 3, 1.0),
        (9, 2, 5, 1.0),
        (9, 3, 7, -2.0),
    ]
    assert nearest_neighbours(vectors.limit(0), vectors).count() == 0
    assert nearest_neighbours(vectors, vectors.limit(0)).count() == 0
