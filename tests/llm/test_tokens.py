import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flockhouse.llm.packing import (
    assemble_sequences,
    split_into_chunks,
    pack_chunks,
    plan_best_fit,
)
from flockhouse.llm.token_files import open_shard, read_token_files, write_token_files
from flockhouse.llm.tokens import Encoder, load_tokenizer_definition
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_numbered_documents,
    random_text,
    with_clashing_columns,
)

FRAGMENTS = [
    *"aB1.'s \n\t\r\x00\x1c\x85\xa0 　àé中ก😀",
    "  ",
    " the",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(load_tokenizer_definition())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(load_tokenizer_definition())


def unpack_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


def reference_best_fit(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in bin_loads if load + length <= capacity]
        if candidate_loads:
            bin_loads[bin_loads.index(max(candidate_loads))] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=5
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, encode, texts):
    assert [
        unpack_token_ids(ids)
        for ids in encoder(pa.array(texts, pa.string())).to_pylist()
    ] == list(map(encode, texts))


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    definition = load_tokenizer_definition(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )

    (ids,) = Encoder(definition, end_id=7)(pa.array(["Two  Words"])).to_pylist()

    assert unpack_token_ids(ids) == [
        *Tokenizer.from_str(definition)
        .encode("Two  Words", add_special_tokens=False)
        .ids,
        7,
    ]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=80)
        )
    )
)
def test_plan_from_length_histogram_matches_best_fit_decreasing(case):
    capacity, lengths = case
    bin_loads = Counter()

    for step in plan_best_fit(Counter(lengths), capacity):
        for bin_id in range(step.first_bin, step.first_bin + step.bins):
            assert bin_loads[bin_id] == step.offset
            bin_loads[bin_id] += step.per_bin * step.length

    assert sorted(bin_loads.values()) == reference_best_fit(lengths, capacity)


def test_plan_stays_small_for_a_trillion_chunks():
    rng = random.Random(1)

    assert (
        len(
            list(
                plan_best_fit(
                    {length: rng.randrange(10**9) for length in range(1, 2049)}, 2048
                )
            )
        )
        < 20_000
    )


def test_packed_sequences_contain_every_token_once_without_gaps(spark, encode):
    rng, capacity = random.Random(2), 32
    texts = (
        [random_text(rng, rng.randint(0, 12)) for _ in range(80)]
        + EDGE_CASE_TEXTS
        + [" a" * n for n in (30, 31, 32, 63)]
    )

    packed_df = pack_chunks(
        with_clashing_columns(
            split_into_chunks(make_numbered_documents(spark, texts), capacity).drop(
                "ids"
            )
        ),
        capacity,
    )
    with_ids_df = (
        packed_df.drop("ids")
        .join(
            split_into_chunks(make_numbered_documents(spark, texts), capacity),
            packed_df.columns[:4],
        )
        .cache()
    )

    chunks = with_ids_df.orderBy("doc_id", "piece").collect()
    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(with_ids_df).collect()
    }
    for doc_id, text in enumerate(texts):
        doc_chunks = [chunk for chunk in chunks if chunk.doc_id == doc_id]
        assert [chunk.length for chunk in doc_chunks[1:]] == [capacity] * (
            (len(encode(text)) - 1) // capacity
        )
        assert [chunk.start for chunk in doc_chunks] == [
            0,
            *accumulate(chunk.length for chunk in doc_chunks[:-1]),
        ]
        assert [
            token
            for chunk in doc_chunks
            for token in sequences[chunk.sequence_id][
                chunk.offset : chunk.offset + chunk.length
            ]
        ] == encode(text)
    assert sorted(map(len, sequences.values())) == reference_best_fit(
        [chunk.length for chunk in chunks], capacity
    )


def test_packing_handles_edge_cases_and_rejects_oversized_chunks(spark):
    chunks_df = split_into_chunks(
        make_documents(spark, [(None, None), (1, ""), (1, ""), (1, "a")])
    )

    actual = pack_chunks(chunks_df).orderBy("offset").collect()

    assert [(row.sequence_id, row.offset, row.length) for row in actual] == [
        (0, 0, 2),
        (0, 2, 1),
        (0, 3, 1),
        (0, 4, 1),
    ]
    assert pack_chunks(chunks_df.limit(0)).count() == 0
    with pytest.raises(ValueError, match="length"):
        pack_chunks(chunks_df, capacity=1)


@pytest.mark.parametrize(("end_id", "id_bytes"), [(0, 2), (70_000, 4)])
def test_token_files_round_trip_all_rows_in_order(
    spark, tmp_path, encode, end_id, id_bytes
):
    rng = random.Random(3)
    output_dir = str(tmp_path / "some tokens")
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, 30) for _ in range(40)),
        random_text(rng, 50_000),
    ]
    rows = [(None, "first"), (-5, "a"), (-5, "b"), (-5, "b"), *enumerate(texts)]
    docs = with_clashing_columns(make_documents(spark, rng.sample(rows, len(rows))))

    manifest = (
        write_token_files(docs, output_dir, end_id=end_id, shards=4)
        .orderBy("shard")
        .collect()
    )
    (tmp_path / "some tokens" / "shard-000001-of-a-lost-task.bin").write_bytes(b"\1")

    expected = [[*encode(text)[:-1], end_id] for _, text in rows]
    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    assert [(row.doc_id, unpack_token_ids(row.ids)) for row in actual] == [
        (row[0], ids) for row, ids in zip(rows, expected)
    ]
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(map(len, expected))
    )
    memmaps = [open_shard(output_dir, shard.name, id_bytes)[0] for shard in manifest]
    assert len(memmaps) == 4 and isinstance(memmaps[0], np.memmap)
    assert np.concatenate(memmaps).tolist() == [
        token for ids in expected for token in ids
    ]


def test_empty_corpus_writes_no_shards(spark, tmp_path):
    assert write_token_files(make_documents(spark, []), str(tmp_path)).count() == 0
    assert read_token_files(spark, str(tmp_path)).count() == 0
