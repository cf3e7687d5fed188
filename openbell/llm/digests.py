"""Similarity digests: locality-sensitive hashes that change little when a text changes little.

The byte triplets of a five-byte sliding window are hashed into 128 buckets, and each bucket is encoded by the
quartile of its count (Oliver, Cheng and Chen, "TLSH - A Locality Sensitive Hash", 2013).
A digest is 70 hex digits: a checksum, the log-scaled length, two quartile ratios and the bucket codes.
The hash function differs from the paper's, so digests are not comparable with other TLSH implementations.
"""

import itertools
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from openbell.llm.arrays import flatten_bytes
from openbell.llm.columns import apply_in_blocks, text_or_empty

N_BUCKETS = 128
MAX_DIFFERENCE = 400

_WINDOW_BYTES = 5
_LENGTH_BASE = 1.2
_BATCH_BYTES = 2**16
# Odd 32-bit hash multipliers: the golden ratio constant and the first constant of MurmurHash3's finaliser.
_HASH_MULTIPLIERS = np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B)

# Distance penalties: per step of length or quartile ratio beyond the first, and per bucket in opposite quartiles.
_STEP_COST = 12
_OPPOSITE_COST = 6
_LOW_BITS_MASK = 0x55555555


def _count_triplets_by_bucket(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return per-text bucket counts of the six triplets that each byte forms with two of the four preceding bytes."""
    n_texts = len(offsets) - 1
    lookback = _WINDOW_BYTES - 1
    # Zero-pad each text so its first bytes have a full window. Counts for the padding go to a discarded extra row.
    pad_indices = np.repeat(offsets[:-1], lookback)
    row_offsets = (
        np.insert(
            np.repeat(np.arange(n_texts, dtype=np.uint32), np.diff(offsets)),
            pad_indices,
            n_texts,
        )
        * N_BUCKETS
    )
    padded = np.insert(data, pad_indices, 0)
    counts = np.zeros((n_texts + 1) * N_BUCKETS, np.int64)
    for start in range(lookback, len(padded), _BATCH_BYTES):
        batch = padded[start - lookback : start + _BATCH_BYTES].astype(np.uint32)
        current = batch[lookback:] << 16
        shifted = batch << 8
        for salt, (near, far) in enumerate(
            itertools.combinations(range(1, _WINDOW_BYTES), 2), start=1
        ):
            hashes = (
                current
                | shifted[lookback - near : -near]
                | batch[lookback - far : -far]
                | salt << 24
            ) * _HASH_MULTIPLIERS[0]
            buckets = (hashes ^ hashes >> 16) * _HASH_MULTIPLIERS[1] >> 25
            counts += np.bincount(
                buckets + row_offsets[start : start + _BATCH_BYTES],
                minlength=len(counts),
            )
    return counts.reshape(-1, N_BUCKETS)[:-1]


def _compute_digests(texts: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    counts = _count_triplets_by_bucket(data, offsets)
    quartiles = np.sort(counts)[:, N_BUCKETS // 4 - 1 : -1 : N_BUCKETS // 4]
    codes = (counts[:, :, None] > quartiles[:, None, :]).sum(axis=2)
    ratios = 15 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    fields = [
        [
            zlib.crc32(data[start:end]) % 256
            for start, end in itertools.pairwise(offsets)
        ],
        np.log1p(np.diff(offsets)) // np.log(_LENGTH_BASE),
        ratios @ [16, 1],
        codes.reshape(len(texts), -1, 4) @ [64, 16, 4, 1],
    ]
    return pa.array(
        [row.tobytes().hex() for row in np.column_stack(fields).astype(np.uint8)],
        pa.string(),
    )


def compute_digest(text: Column | str = "text") -> Column:
    """Compute the digest of a text's UTF-8 bytes. Any length is supported; null or empty text gives all zeros."""
    return apply_in_blocks(
        _compute_digests, text_or_empty(text), "string", 4 * _BATCH_BYTES
    )


def _parse_hex_field(digest: Column | str, start: int, length: int) -> Column:
    return F.conv(F.substring(digest, start + 1, length), 16, 10).cast("bigint")


def _above_quartile_bits(codes: Column) -> list[Column]:
    """Return three bitmasks marking which of 16 two-bit codes are above the first, second and third quartile."""
    high = F.shiftright(codes, 1).bitwiseAND(_LOW_BITS_MASK)
    low = codes.bitwiseAND(_LOW_BITS_MASK)
    return [high.bitwiseOR(low), high, high.bitwiseAND(low)]


def _bucket_distance(left: Column, right: Column) -> Column:
    diff_masks = [
        x.bitwiseXOR(y)
        for x, y in zip(_above_quartile_bits(left), _above_quartile_bits(right))
    ]
    n_opposite = F.bit_count(diff_masks[0].bitwiseAND(diff_masks[2]))
    return (
        sum(map(F.bit_count, diff_masks))
        + (_OPPOSITE_COST - len(diff_masks)) * n_opposite
    )


def digest_distance(left: Column | str, right: Column | str) -> Column:
    """Return the distance between two digests, from 0 (equal) to ``MAX_DIFFERENCE``, or null if either is null."""

    def field_diff(start: int, length: int) -> Column:
        return F.abs(
            _parse_hex_field(left, start, length)
            - _parse_hex_field(right, start, length)
        )

    def parse_buckets(digest: Column | str) -> Column:
        return F.array(
            *[
                _parse_hex_field(digest, start, 8)
                for start in range(6, 6 + N_BUCKETS // 2, 8)
            ]
        )

    header_diffs = [field_diff(2, 2), field_diff(4, 1), field_diff(5, 1)]
    header_cost = F.sign(field_diff(0, 2)) + sum(
        F.greatest(diff, (diff - 1) * _STEP_COST) for diff in header_diffs
    )
    total = F.aggregate(
        F.zip_with(parse_buckets(left), parse_buckets(right), _bucket_distance),
        header_cost,
        lambda acc, x: acc + x,
    )
    return F.when(
        F.isnotnull(left) & F.isnotnull(right),
        F.least(total, F.lit(MAX_DIFFERENCE)).cast("int"),
    )


def digest_similarity(left: Column | str, right: Column | str) -> Column:
    """Convert the distance between two digests to a similarity score from 0 to 1."""
    return 1 - digest_distance(left, right) / MAX_DIFFERENCE
