"""Test the dynamic-programming BPE encoder against the tokenizers library and a naive merge implementation."""

import hashlib
import random
import sys
import weakref
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    encode_text,
    read_sample_rows,
    edge_case_texts,
)
from tests.support import assert_same_rows, table, collect_sorted_tuples
from topicsieve.llm import bpe
from topicsieve.llm.batches import flatten_bytes
from topicsieve.llm.pieces import ByteLevelPreTokenizer, character_kinds
from topicsieve.llm.queries import encode_documents


def encode_texts(vocabulary: bpe.Vocabulary, texts: list[str]) -> list[list[int]]:
    ids, offsets = vocabulary.encode(*flatten_bytes(pa.array(texts, pa.string())))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(max_examples=400, deadline=None)
@given(st.lists(edge_case_texts | st.text(), min_size=1, max_size=5))
def test_matches_reference_tokenizer_on_arbitrary_text(
    byte_level, byte_level_path, texts
):
    assert encode_texts(bpe.load_vocabulary(byte_level_path), texts) == [
        encode_text(byte_level, text) for text in texts
    ]


def test_matches_reference_tokenizer_across_unicode_range(byte_level, byte_level_path):
    code_points = [*range(0x3100), *range(0xE000, sys.maxunicode, 101)]
    text = "".join(
        f"a{chr(code_point)}1{chr(code_point)} {chr(code_point)}!"
        for code_point in code_points
    )
    assert encode_texts(bpe.load_vocabulary(byte_level_path), [text]) == [
        encode_text(byte_level, text)
    ]


def test_special_token_does_not_span_texts(byte_level, byte_level_path):
    texts = ["a <|endof", "text|> b '", "s"]
    assert encode_texts(bpe.load_vocabulary(byte_level_path), texts) == [
        encode_text(byte_level, text) for text in texts
    ]


@pytest.mark.parametrize("seed", range(20))
def test_matches_naive_bpe_with_random_merges(seed):
    rng = random.Random(seed)
    tokens = {byte: bytes([byte]) for byte in range(256)}
    merges = []
    while len(merges) < 25:
        left, right = rng.choices([*b"ab", *b"ab", *range(256, len(tokens))], k=2)
        if tokens[left] + tokens[right] not in tokens.values():
            merges.append((left, right, len(tokens)))
            tokens[len(tokens)] = tokens[left] + tokens[right]

    def encode_naive(text: str) -> list[int]:
        for left, right, merged in merges:
            text = text.replace(chr(left) + chr(right), chr(merged))
        return list(map(ord, text))

    texts = ["".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(200)]
    vocabulary = bpe.Vocabulary(
        tokens, merges, {}, ByteLevelPreTokenizer(character_kinds(), ())
    )
    assert encode_texts(vocabulary, texts) == list(map(encode_naive, texts))


def test_edge_case_rows_round_trip(spark, byte_level, byte_level_path):
    round_trip_df = bpe.decode(
        bpe.encode(documents(spark, EDGE_CASE_DOCUMENTS), byte_level_path),
        byte_level_path,
    )
    expected = [
        (doc_id, len(ids := encode_text(byte_level, text)), ids, text or "")
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(collect_sorted_tuples(round_trip_df), expected)


def test_decoding_invalid_ids_matches_reference_tokenizer(
    spark, byte_level, byte_level_path
):
    partial_emoji_ids = encode_text(byte_level, "😀")[:1]
    rows = [
        (0, None),
        (1, []),
        (2, [*partial_emoji_ids, 64]),
        (3, [64, 60_000, None, -1, 50256]),
    ]
    decoded_df = bpe.decode(
        table(spark, "n int, token_ids array<int>", rows), byte_level_path
    ).select("n", "text")
    assert collect_sorted_tuples(decoded_df) == [
        (0, ""),
        (1, ""),
        (2, byte_level.decode([*partial_emoji_ids, 64])),
        (3, "a<|endoftext|>"),
    ]


def test_empty_table(spark, byte_level_path):
    assert (
        collect_sorted_tuples(
            bpe.decode(
                bpe.encode(documents(spark, []), byte_level_path), byte_level_path
            )
        )
        == []
    )


def test_unreferenced_vocabulary_is_freed_immediately():
    tokens = {byte: bytes([byte]) for byte in range(256)}
    vocabulary = bpe.Vocabulary(
        tokens, [], {}, ByteLevelPreTokenizer(character_kinds(), ())
    )
    encode_texts(vocabulary, ["some text"])
    vocabulary_ref = weakref.ref(vocabulary)
    del vocabulary
    assert vocabulary_ref() is None


def test_rejects_unsupported_tokenizer(word_level_path):
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        bpe.load_vocabulary(word_level_path)


def test_query_digests_match_reference_tokenizer(spark, sample_dir, byte_level):
    def compute_digests(doc: dict) -> tuple:
        ids = np.array(encode_text(byte_level, doc["text"]), "<u4")
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in (ids, doc["text"].encode())),
        )

    assert_same_rows(
        collect_sorted_tuples(encode_documents(spark, sample_dir)),
        map(compute_digests, read_sample_rows(sample_dir, "documents")),
    )
