"""Tests for BPE round trips and parity with the tokenizers library."""

import hashlib
import os
import struct
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from openbell.llm import bpe, chunks, queries
from tests.llm.corpus import assert_clashing_columns_unchanged
from tests.support import index_by_key, to_records, table

# Fragments at whose boundaries the pre-tokenization regex and the chunking must agree.
TEXT_FRAGMENTS = [
    *" \n\t\r.,'!a1sé\xa0 　\x85\x1c",
    "  ",
    "'ll",
    "'re",
    "<|endoftext|>",
    "the",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=12
).map("".join)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(chunks.get_default_tokenizer())


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXT_STRATEGY, min_size=1))
def test_encode_matches_library_and_round_trips(library, vocabulary, texts):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert vocabulary.decode(ids).to_pylist() == texts


def test_token_ids_do_not_depend_on_next_text_in_batch(library, vocabulary):
    endings = [first + second for first in TEXT_FRAGMENTS for second in TEXT_FRAGMENTS]
    texts = [
        text
        for ending in endings
        for next_text in TEXT_FRAGMENTS
        for text in (ending, "", next_text)
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


@pytest.mark.parametrize("neighbour", ["a", "!"])
def test_pre_tokenization_matches_library_for_every_code_point(library, neighbour):
    text = neighbour.join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    )
    expected = [span for _, span in library.pre_tokenizer.pre_tokenize_str(text)]
    assert not set(expected) ^ {word.span() for word in bpe.WORD_PATTERN.finditer(text)}


@pytest.mark.parametrize("unit", ["a", "ab", "!", " ", "\n", "0", "é", "aab"])
def test_overlapping_pairs_merge_left_to_right(library, vocabulary, unit):
    texts = [unit * count for count in (*range(12), 4097)]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


def test_full_cache_does_not_change_token_ids(library, monkeypatch, sample_texts):
    monkeypatch.setattr(chunks, "_MEMORY_BYTES", 5000)
    vocabulary = bpe.Vocabulary.load()
    for text in list(sample_texts.values())[:20]:
        assert (
            vocabulary.encode(pa.array([text]))[0].as_py() == library.encode(text).ids
        )
    assert vocabulary.memory["known"][0].nbytes <= 5000


@settings(deadline=None)
@given(st.lists(st.integers(90, 260) | st.integers(50_250, 50_260), max_size=8))
def test_decode_matches_library_for_arbitrary_ids(library, vocabulary, ids):
    decoded = vocabulary.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_handles_edge_case_rows(spark, library, vocabulary, odd_docs, no_docs):
    rows = to_records(bpe.decode(bpe.encode(odd_docs, vocabulary), vocabulary))
    assert len(rows) == odd_docs.count()
    assert_clashing_columns_unchanged(rows)
    for row in rows:
        assert (row["token_ids"], row["decoded_text"]) == (
            library.encode(row["text"] or "").ids,
            row["text"] or "",
        )
    assert bpe.decode(bpe.encode(no_docs, vocabulary), vocabulary).collect() == []
    invalid_ids_df = table(
        spark,
        "no int; token_ids array<int>",
        enumerate([None, [], [None, 64, -1, 10**9]]),
    )
    assert index_by_key(
        bpe.decode(invalid_ids_df, vocabulary), "no", "decoded_text"
    ) == {0: "", 1: "", 2: "a"}


def test_round_trip_query_matches_library(spark, tiny_dir, library, sample_texts):
    actual = index_by_key(
        queries.bpe_round_trip(spark, tiny_dir),
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    assert actual.keys() == sample_texts.keys()
    for doc_id, text in sample_texts.items():
        ids = library.encode(text, add_special_tokens=False).ids
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        ]
        assert actual[doc_id] == (len(ids), *digests)
