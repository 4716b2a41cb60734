"""Test wavelet matrices against plain arrays, and token shards against IDs from the tokenizers library."""

import random
import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    encode_text,
    random_text,
    read_sample_rows,
    edge_case_texts,
)
from tests.support import assert_same_rows, collect_sorted_tuples
from topicsieve.llm import library_encoder
from topicsieve.llm.batches import flatten_bytes
from topicsieve.llm.library_encoder import LibraryEncoder
from topicsieve.llm.queries import store_token_ids
from topicsieve.llm.token_shards import write_token_shards
from topicsieve.llm.wavelet import WaveletMatrix


@pytest.mark.parametrize(
    "length, largest",
    [(0, 1), (1, 0), (511, 5), (512, 300), (513, 70_000), (140_000, 49_407)],
)
def test_wavelet_matrix_matches_plain_array(length, largest):
    values = np.minimum(np.random.default_rng(length).zipf(1.2, length) - 1, largest)
    original = WaveletMatrix.of(values)
    matrix = WaveletMatrix.from_bytes(
        length, original.planes.tobytes(), original.ones_before.tobytes()
    )
    assert np.array_equal(matrix.values(), values) and np.array_equal(
        matrix.access(np.arange(length)), values
    )
    for value in (-1, 0, 1, 3, largest, 10**6):
        positions = np.flatnonzero(values == value)
        assert np.array_equal(
            matrix.rank(value, np.append(positions, length)),
            np.arange(len(positions) + 1),
        )
        if len(positions):
            assert np.array_equal(
                matrix.select(value, np.arange(len(positions))), positions
            )


@pytest.fixture(scope="module", params=["word_level", "byte_level"])
def encoders(request) -> tuple:
    return LibraryEncoder(
        request.getfixturevalue(f"{request.param}_path")
    ), request.getfixturevalue(request.param)


@settings(max_examples=300, deadline=None)
@given(st.lists(edge_case_texts | st.text(), min_size=1, max_size=5))
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(*flatten_bytes(pa.array(texts, pa.string())))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        encode_text(tokenizer, text) for text in texts
    ]


def test_each_distinct_word_is_encoded_once(word_level_path, monkeypatch):
    encoder = LibraryEncoder(word_level_path)
    seen = []
    original_encode = library_encoder._encode
    monkeypatch.setattr(
        library_encoder,
        "_encode",
        lambda *args: seen.extend(args[1]) or original_encode(*args),
    )
    for _ in range(2):
        encoder.encode(*flatten_bytes(pa.array([" The river,\nthe flood."] * 50)))
    assert sorted(b" ".join(seen).split()) == [b",", b".", b"flood", b"river", b"the"]


def test_reads_and_searches_edge_case_rows_across_shards(
    spark, as_if_large, tmp_path, word_level, word_level_path
):
    rng = random.Random(1)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((doc_id, random_text(rng, 60)) for doc_id in rng.sample(range(10, 999), 40)),
    ]
    shards = write_token_shards(
        documents(spark, rows),
        str(tmp_path),
        word_level_path,
        end_id=2,
        shard_tokens=300,
    )
    stored_rows = shards.documents().orderBy("start").collect()
    expected = [(doc_id, [*encode_text(word_level, text), 2]) for doc_id, text in rows]
    assert_same_rows(((row.doc_id, row.token_ids) for row in stored_rows), expected)
    assert [row.doc_id for row in stored_rows] == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]
    files = list(tmp_path.glob("shards/*.parquet"))
    assert (
        len(files) > 5 and max(pq.read_metadata(file).num_rows for file in files) == 1
    )

    stream = [
        (token, row.doc_id, offset)
        for row in stored_rows
        for offset, token in enumerate(row.token_ids)
    ]
    token_id = encode_text(word_level, "same")[0]
    n_tokens = len(stream)
    assert collect_sorted_tuples(shards.tokens_between(3000, n_tokens + 9)) == [
        (i, stream[i][0]) for i in range(3000, n_tokens)
    ]
    assert collect_sorted_tuples(shards.counts([2, token_id, 10**6])) == [
        (2, len(rows)),
        (token_id, 3),
        (10**6, 0),
    ]
    assert collect_sorted_tuples(shards.occurrences(token_id)) == [
        (i, *entry[1:]) for i, entry in enumerate(stream) if entry[0] == token_id
    ]


def test_empty_table(spark, tmp_path, word_level_path):
    shards = write_token_shards(
        documents(spark, []), str(tmp_path), word_level_path, end_id=2
    )
    assert (
        collect_sorted_tuples(shards.documents())
        == collect_sorted_tuples(shards.tokens_between(0, 5))
        == []
    )


def test_query_round_trips_tokenizer_ids(spark, sample_dir, word_level):
    expected, start = [], 0
    for doc in sorted(
        read_sample_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = np.array([*encode_text(word_level, doc["text"]), 2], "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_sorted_tuples(store_token_ids(spark, sample_dir)) == expected
