"""Tests for similarity digests against a pure-Python reference and on edited texts."""

import itertools
import math
import zlib

from openbell.llm import digests
from tests.llm.corpus import generate_text
from tests.support import index_by_key, to_records, table


def reference_digest(text: str | None) -> str:
    data, counts = (text or "").encode(), [0] * 128
    padded = bytes(4) + data
    for pos in range(4, len(padded)):
        for salt, (lag_a, lag_b) in enumerate(
            itertools.combinations([1, 2, 3, 4], 2), start=1
        ):
            hashed = (
                int.from_bytes(
                    [salt, padded[pos], padded[pos - lag_a], padded[pos - lag_b]]
                )
                * 0x9E3779B1
                % 2**32
            )
            counts[(hashed ^ hashed >> 16) * 0x85EBCA6B % 2**32 >> 25] += 1
    quartiles = [sorted(counts)[rank] for rank in (31, 63, 95)]
    codes = int(
        "".join(
            str(sum(count > quartile for quartile in quartiles)) for count in counts
        ),
        4,
    )
    ratios = "".join(
        f"{15 * quartile // max(quartiles[2], 1):x}" for quartile in quartiles[:2]
    )
    return f"{zlib.crc32(data) % 256:02x}{int(math.log(len(data) + 1, 1.2)):02x}{ratios}{codes:064x}"


def reference_distance(left: str, right: str) -> int:
    header_diffs = [
        abs(int(left[a:b], 16) - int(right[a:b], 16))
        for a, b in [(2, 4), (4, 5), (5, 6)]
    ]
    codes = [
        [int(digest[6:], 16) >> shift & 3 for shift in range(0, 256, 2)]
        for digest in (left, right)
    ]
    bucket_distance = sum([0, 1, 2, 6][abs(a - b)] for a, b in zip(*codes))
    return min(
        (left[:2] != right[:2])
        + sum(diff if diff < 2 else 12 * (diff - 1) for diff in header_diffs)
        + bucket_distance,
        400,
    )


def test_digest_matches_reference_on_edge_cases(odd_docs, no_docs):
    rows = to_records(odd_docs.withColumn("digest", digests.compute_digest()))
    assert [row["digest"] for row in rows] == [
        reference_digest(row["text"]) for row in rows
    ]
    assert reference_digest(None) == "0" * 70
    assert no_docs.select(digests.compute_digest()).collect() == []


def test_distance_is_bounded_and_symmetric(spark):
    sample_digests = [
        reference_digest(text)
        for text in (
            "",
            "a",
            generate_text(1),
            generate_text(2),
            generate_text(1, 90),
            generate_text(3, 900),
        )
    ] + ["f" * 70]
    pairs_df = table(
        spark,
        "a string; b string",
        [*itertools.product(sample_digests, sample_digests), (None, sample_digests[0])],
    )
    for a, b, distance in pairs_df.withColumn(
        "difference", digests.digest_distance("a", "b")
    ).collect():
        assert (
            distance
            == (a and reference_distance(a, b))
            == (a and reference_distance(b, a))
        )


def test_similarity_decreases_as_more_text_changes(spark):
    text = generate_text(1, 400)
    replacement = generate_text(2, 400)
    edit_lengths = {
        percent: len(text) * percent // 100 for percent in (0, 2, 20, 50, 100)
    }
    edits = [
        (percent, text, text[: len(text) - length] + replacement[:length])
        for percent, length in edit_lengths.items()
    ]
    pairs_df = table(spark, "share int; a string; b string", edits).withColumns(
        {c: digests.compute_digest(c) for c in "ab"}
    )
    similarity = index_by_key(
        pairs_df.withColumn("likeness", digests.digest_similarity("a", "b")),
        "share",
        "likeness",
    )
    assert (
        1
        == similarity[0]
        > similarity[2]
        > similarity[20]
        > similarity[50]
        > similarity[100]
        >= 0
    )
    assert similarity[2] > 0.9
