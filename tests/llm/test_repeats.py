"""Tests for suffix arrays and repeated-substring removal against brute-force references."""

import hashlib
import itertools
import os
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from openbell.llm import queries, repeats
from openbell.llm.suffix_arrays import (
    build_lcp_array,
    find_canonical_starts,
    build_suffix_array,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_unchanged,
    documents,
    generate_text,
)
from tests.support import index_by_key, to_records

BYTE_FRAGMENTS = [b"\0", b"a", b"ab", b"\xff", b"abcabcabcabc", b"\0" * 7]
REPETITIVE_BYTES_STRATEGY = st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=60).map(
    b"".join
)


def reference_removals(
    texts: dict[int, str], min_bytes: int
) -> dict[int, tuple[list, bytes]]:
    """Return the removed spans and remaining bytes of each text, keyed by document ID."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = texts[doc_id].encode()
        substrings = [
            data[pos : pos + min_bytes] for pos in range(len(data) - min_bytes + 1)
        ]
        removed_mask = np.zeros(len(data), bool)
        for pos in (
            pos for pos, substring in enumerate(substrings) if substring in seen
        ):
            removed_mask[pos : pos + min_bytes] = True
        seen.update(substrings)
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        spans = [{"start": start, "end": end} for start, end in boundaries]
        results[doc_id] = spans, bytes(itertools.compress(data, ~removed_mask))
    return results


@settings(deadline=None)
@given(REPETITIVE_BYTES_STRATEGY | st.binary())
def test_suffix_array_is_fully_sorted_without_limit(text):
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8), len(text))
    assert suffix_array.tolist() == sorted(range(len(text)), key=lambda pos: text[pos:])


@settings(max_examples=300, deadline=None)
@given(REPETITIVE_BYTES_STRATEGY, st.sampled_from([5, 8, 10, 20, 50]))
def test_lcp_array_matches_reference_up_to_limit(text, limit):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, limit)
    prefixes = [text[pos : pos + limit] for pos in suffix_array]
    assert prefixes == sorted(prefixes)
    expected = [
        len(os.path.commonprefix(pair)) for pair in itertools.pairwise([b"", *prefixes])
    ]
    assert build_lcp_array(data, suffix_array, limit).tolist() == expected


@settings(deadline=None)
@given(REPETITIVE_BYTES_STRATEGY, st.sampled_from([9, 40, 1000]))
def test_equal_substrings_share_canonical_start_across_shards(text, shard_bytes):
    starts = np.arange(0, len(text) - 9, 2)
    canonical_starts = find_canonical_starts(
        np.frombuffer(text, np.uint8), starts, 10, shard_bytes
    )
    assert [text[pos : pos + 10] for pos in canonical_starts] == [
        text[pos : pos + 10] for pos in starts
    ]
    assert set(canonical_starts) <= set(starts) and len(set(canonical_starts)) == len(
        {text[pos : pos + 10] for pos in starts}
    )


def test_matches_require_fifty_bytes_and_do_not_span_documents(spark):
    passage = generate_text(1).encode().hex()[:50]
    texts = [f"<{passage}>", f"[{passage[:49]}]", passage[:25], passage[25:]]
    texts += [f"é{passage}ü", 2 * generate_text(2), f"({passage})"]
    actual = index_by_key(
        repeats.remove_repeats(documents(spark, enumerate(texts))),
        "doc_id",
        "kept_text",
    )
    assert actual == dict(enumerate(texts)) | {4: "éü", 6: "()"}


def test_matches_reference_with_small_shards_and_oversized_buckets(
    spark, either_size, monkeypatch
):
    rng = Random(1)
    stage_calls = []
    original_stage = repeats.stage
    monkeypatch.setattr(
        repeats, "stage", lambda df: stage_calls.append(df) or original_stage(df)
    )
    # A third of the texts share a phrase that is shorter than the minimum match length but fills one bucket.
    fragments = [generate_text(i, 12) for i in range(60)] + ["ab" * 40, "é" * 30]
    texts = {i: "".join(rng.choices(fragments, k=3)) for i in range(100)}
    for i in range(100, 150):
        texts[i] = "".join(
            f"{rng.getrandbits(40):x} the one phrase that they all share "
            for _ in range(6)
        )
    texts[150] = generate_text(0, 3000) + texts[120]
    result_df = repeats.remove_repeats(
        documents(spark, texts.items()), shard_bytes=2000, bucket_bytes=600
    )
    assert index_by_key(
        result_df, "doc_id", "removed_spans", "kept_bytes"
    ) == reference_removals(texts, 50)
    assert len(stage_calls) > 1


def test_skewed_bucket_is_split_across_tasks(spark, monkeypatch):
    rng = Random(2)
    lines = [
        f"{rng.getrandbits(40):x} the one phrase that they all share "
        for _ in range(600)
    ]
    texts = {i: "".join(rng.choices(lines, k=6)) for i in range(200)}
    docs = documents(spark, texts.items()).repartition(8, "doc_id")
    shuffled_dfs = []
    original_repartition = type(docs).repartitionById
    monkeypatch.setattr(
        type(docs),
        "repartitionById",
        lambda *args: shuffled_dfs.append(original_repartition(*args))
        or shuffled_dfs[-1],
    )
    monkeypatch.setattr(repeats, "_TRIAL_SHARE", 0.5)
    result_df = repeats.remove_repeats(docs, shard_bytes=2000, bucket_bytes=600)
    assert index_by_key(
        result_df, "doc_id", "removed_spans", "kept_bytes"
    ) == reference_removals(texts, 50)

    payloads_df = (
        shuffled_dfs[0]
        .where("text is not null")
        .withColumn("task", F.spark_partition_id())
    )
    bucket_stats = sorted(
        payloads_df.groupBy("bucket")
        .agg(F.sum("n_bytes"), F.count_distinct("task"))
        .drop("bucket")
        .collect()
    )
    (_, n_tasks_smallest), (_, n_tasks_largest) = bucket_stats[0], bucket_stats[-1]
    assert n_tasks_smallest == 1 and n_tasks_largest > 2


def test_handles_edge_cases(odd_docs, no_docs):
    expected = reference_removals(
        {
            doc_id: text or ""
            for doc_id, text, _ in EDGE_CASE_ROWS
            if doc_id is not None
        },
        12,
    )
    rows = to_records(repeats.remove_repeats(odd_docs, 12))
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert_clashing_columns_unchanged(rows)
    for row in rows:
        unchanged = [], (row["text"] or "").encode()
        assert (row["removed_spans"], row["kept_bytes"]) == expected.get(
            row["doc_id"], unchanged
        )
    assert repeats.remove_repeats(no_docs).collect() == []
    with pytest.raises(ValueError, match="min_bytes"):
        repeats.remove_repeats(no_docs, 7)


def test_repeated_passage_removal_query_matches_reference(
    spark, tiny_dir, sample_texts
):
    result_df = queries.repeated_passage_removal(spark, tiny_dir)
    actual = index_by_key(
        result_df, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
    )
    assert actual.keys() == sample_texts.keys()
    for doc_id, (spans, kept_bytes) in reference_removals(sample_texts, 50).items():
        n_bytes = len(sample_texts[doc_id].encode())
        assert actual[doc_id] == (
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
