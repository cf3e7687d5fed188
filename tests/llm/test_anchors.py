"""Tests for removing duplicate word spans, checked against a reference that indexes every n-gram."""

from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from openbell.llm import anchors, parcels
from openbell.llm.word_windows import Words
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_unchanged,
    documents,
    generate_text,
    words_of,
)
from tests.support import LARGE_DATA_CONFIG, configured, to_records


def reference_removals(rows, window_size=anchors.WINDOW_WORDS) -> dict:
    """Map each (doc_id, text) to its word count, removed word positions and remaining text."""
    words_by_doc = {(doc_id, text): words_of(text) for doc_id, text, *_ in rows}
    ngrams = {
        key: list(zip(*[words[i:] for i in range(window_size)]))
        for key, words in words_by_doc.items()
    }
    min_doc_ids = {}
    for doc_id, text in (key for key in words_by_doc if key[0] is not None):
        min_doc_ids |= {
            ngram: min(min_doc_ids.get(ngram, doc_id), doc_id)
            for ngram in ngrams[doc_id, text]
        }
    results = {}
    for key, words in words_by_doc.items():
        starts = [
            pos
            for pos, ngram in enumerate(ngrams[key])
            if key[0] is not None and min_doc_ids[ngram] < key[0]
        ]
        removed = {pos + i for pos in starts for i in range(window_size)}
        results[key] = (
            len(words),
            removed,
            " ".join(word for pos, word in enumerate(words) if pos not in removed),
        )
    return results


def assert_matches_reference(actual, rows, window_size=anchors.WINDOW_WORDS):
    expected = reference_removals(rows, window_size)
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(
        row[:2] for row in rows
    )
    for row in actual:
        spans = row["removed_spans"]
        removed = {pos for span in spans for pos in range(span["start"], span["end"])}
        assert (row["n_words"], removed, row["kept_text"]) == expected[
            row["doc_id"], row["text"]
        ]
        assert all(
            left["end"] < right["start"] for left, right in zip(spans, spans[1:])
        )


def to_record_batch(rows) -> pa.RecordBatch:
    doc_ids, texts = zip(*rows)
    return pa.record_batch(
        {"doc_id": doc_ids, "variant": [0] * len(rows), "text": texts}
    )


def simulate_shuffle(router, entries) -> list[parcels.Entries]:
    """Shuffle entries in process and return the resulting buckets."""
    batches = list(router.send(entries))
    return (
        list(
            parcels.read_buckets(
                pa.Table.from_batches(batches).sort_by("address").to_batches()
            )
        )
        if batches
        else []
    )


def append_marks_column(docs, matches) -> pa.RecordBatch:
    bitmap_batches = map(
        anchors._build_bitmaps, simulate_shuffle(parcels.ShuffleRouter(2), matches)
    )
    marks = {
        row["doc_id"]: row["marks"]
        for batch in bitmap_batches
        for row in batch.to_pylist()
    }
    return docs.append_column(
        "marks", pa.array(map(marks.get, docs["doc_id"].to_pylist()), pa.binary())
    )


def run_in_process(
    rows, window_size, n_buckets
) -> tuple[list[dict], list[list[parcels.Entries]]]:
    """Run the stages sequentially without Spark, and return the output rows and the buckets of both shuffles."""
    search = anchors._RepeatedWindowSearch(window_size)
    docs = to_record_batch(rows)
    probe_buckets = simulate_shuffle(
        parcels.ShuffleRouter(n_buckets, search.spread_probes), [search.probes(docs)]
    )
    docs_with_hits = append_marks_column(docs, map(search.hits, probe_buckets))
    context_buckets = simulate_shuffle(
        parcels.ShuffleRouter(n_buckets, search.spread_surroundings),
        [search.surroundings(docs_with_hits)],
    )
    deduplicated = anchors._remove_marked_words(
        docs["text"],
        append_marks_column(docs, map(search.repeats, context_buckets))["marks"],
    )
    return [
        doc | result for doc, result in zip(docs.to_pylist(), deduplicated.to_pylist())
    ], [probe_buckets, context_buckets]


@given(st.lists(st.text(" \t\n\v\f\r\0aé📈 ", max_size=12), min_size=1, max_size=5))
@settings(deadline=None)
def test_splits_words_on_ascii_whitespace_only(texts):
    words = Words.of(pa.array(texts))
    _, starts = words.windows(1)
    actual = [
        word[:-1].decode() for word in words.texts(starts, starts + 1).to_pylist()
    ]
    assert [
        actual[start:end] for start, end in zip(words.firsts, words.firsts[1:])
    ] == list(map(words_of, texts))


@given(
    st.lists(st.text("abc", max_size=40).map(" ".join), min_size=1, max_size=8),
    st.integers(1, 8),
)
@settings(deadline=None, max_examples=200)
def test_finds_all_duplicates_for_any_window_size(texts, window_size):
    rows = list(enumerate(texts))[::-1]
    assert_matches_reference(run_in_process(rows, window_size, 3)[0], rows, window_size)


@pytest.mark.parametrize("n_shared", [7, 12, 40])
def test_phrase_shared_by_all_documents_does_not_skew_buckets(n_shared):
    rows = [
        (
            i,
            f"{generate_text(i, 9 + i % 7)} {generate_text(-1, n_shared)} {generate_text(10**6 + i, 9)}",
        )
        for i in range(2, 1500)
    ]
    actual, shuffles = run_in_process(rows, anchors.WINDOW_WORDS, 100)
    assert_matches_reference(actual, rows)
    for buckets in shuffles:
        sizes = [len(bucket.key) for bucket in buckets]
        assert max(sizes) < 2 * sum(sizes) / 100


def test_oversized_bucket_is_processed_in_chunks(monkeypatch):
    monkeypatch.setattr(parcels, "_TEXT_BYTES_AT_ONCE", 2000)
    rows = [
        (i, generate_text(i // 2, 60) + generate_text(100 + i, 5)) for i in range(40)
    ]
    actual, (_, context_buckets) = run_in_process(rows, anchors.WINDOW_WORDS, 1)
    assert_matches_reference(actual, rows)
    assert len(context_buckets) > 5


def test_removes_13_word_duplicates_but_not_12_at_any_offset(spark):
    source_words = [f"w{i}" for i in range(400)]
    rows = [(0, " ".join(source_words))]
    for offset in range(14):
        copied_words = source_words[29 * offset : 29 * offset + 12 + offset // 7]
        rows.append(
            (
                offset + 1,
                "\n".join([f"own{offset}"] * (offset % 5) + copied_words + ["end"]),
            )
        )
    actual = to_records(anchors.remove_repeated_words(documents(spark, rows)))
    assert_matches_reference(actual, rows)
    assert sorted(row["doc_id"] for row in actual if row["removed_spans"]) == list(
        range(8, 15)
    )


def test_matches_reference_with_small_batches_multi_stage_shuffle_and_no_broadcast(
    spark,
):
    rng = Random(1)
    shared_phrases = [generate_text(i, 5 + 3 * i) for i in range(12)]
    rows = [
        (
            rng.getrandbits(40),
            " ".join(rng.choices([*shared_phrases, generate_text(99 + i, 9)], k=5)),
        )
        for i in range(60)
    ]
    with configured(spark, LARGE_DATA_CONFIG):
        deduplicated_df = anchors.remove_repeated_words(
            documents(spark, rows), bucket_bytes=2000, load_bytes=50_000, fan_out=8
        )
        assert_matches_reference(to_records(deduplicated_df), rows)


def test_handles_edge_case_rows(spark, odd_docs):
    duplicate_id_row = (9, generate_text(77) + generate_text(2, 20))
    docs_df = odd_docs.unionByName(
        documents(spark, [duplicate_id_row]), allowMissingColumns=True
    )
    actual = to_records(anchors.remove_repeated_words(docs_df))
    assert_matches_reference(actual, [*EDGE_CASE_ROWS, duplicate_id_row])
    assert_clashing_columns_unchanged(
        row for row in actual if row["text"] != duplicate_id_row[1]
    )


def test_handles_empty_input_and_rejects_zero_window_size(no_docs):
    assert anchors.remove_repeated_words(no_docs).collect() == []
    with pytest.raises(ValueError, match="one word"):
        anchors.remove_repeated_words(no_docs, 0)
