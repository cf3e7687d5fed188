"""Flat array representation of the words in a batch of texts, with sliding windows and rolling hashes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from openbell.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

# 2**64 divided by the golden ratio, the Fibonacci hashing multiplier. It is odd, so it is invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)
_SPACE = ord(" ")


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers so that every output bit depends on every input bit."""
    hashes = values.astype(np.uint64)
    for _ in range(2):
        hashes ^= hashes >> 32
        hashes *= _HASH_BASE
    return (hashes ^ hashes >> 32).view(np.int64)


@dataclass(frozen=True)
class Words:
    """Words delimited by ASCII whitespace, indexed consecutively across a batch of texts.

    ``data`` holds each word followed by one space. ``bounds`` holds each word's byte offset, and ``firsts``
    the index of each text's first word. Both offset arrays have a final entry marking the exclusive end.
    """

    data: np.ndarray
    bounds: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split a string or binary array into words. The array must not contain nulls."""
        raw_bytes, offsets = flatten_bytes(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        )
        is_whitespace = (raw_bytes == _SPACE) | (
            (raw_bytes >= ord("\t")) & (raw_bytes <= ord("\r"))
        )
        keep_mask = ~(is_whitespace & np.roll(is_whitespace, 1))
        data = raw_bytes[keep_mask]
        space_indices = np.flatnonzero(is_whitespace[keep_mask])
        data[space_indices] = _SPACE
        return cls(
            data,
            np.append(0, space_indices + 1),
            np.flatnonzero(is_whitespace & keep_mask).searchsorted(offsets),
        )

    def windows(self, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of ``n_words`` words within a text."""
        counts = np.maximum(np.diff(self.firsts) - n_words + 1, 0)
        return lengths_to_parent_indices(counts), concat_ranges(
            self.firsts[:-1], counts
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute the polynomial rolling hash of each word span ``[start, end)``, in constant time per span."""
        powers, inverse_powers = (
            np.full(len(self.data), base, np.uint64).cumprod()
            for base in (_HASH_BASE, _HASH_BASE_INVERSE)
        )
        prefix_sums = np.append(np.uint64(0), np.cumsum(powers * self.data))
        return mix_hash64(
            (prefix_sums[self.bounds[ends]] - prefix_sums[self.bounds[starts]])
            * inverse_powers[self.bounds[starts]]
        )

    def texts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the bytes of each word span ``[start, end)``. Spans may overlap."""
        lengths = self.bounds[ends] - self.bounds[starts]
        spans = pa.LargeListViewArray.from_arrays(
            self.bounds[starts], lengths, self.data
        )
        return to_binary_array(spans.flatten().to_numpy(), lengths_to_offsets(lengths))

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Rebuild each text from the words selected by ``mask``, separated by single spaces."""
        lengths = np.diff(self.bounds)
        untrimmed = to_binary_array(
            self.data[np.repeat(mask, lengths)],
            lengths_to_offsets(lengths * mask)[self.firsts],
        )
        return pc.ascii_rtrim(untrimmed.cast(pa.string()), " ")
