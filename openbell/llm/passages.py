"""Document passages that represent the fixed-width substrings starting in them and are shuffled in compressed blocks."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import zstandard

from openbell.llm.arrays import (
    to_binary_array,
    iter_block_slices,
    mark_run_starts,
    flatten_bytes,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from openbell.llm.suffix_arrays import sliding_uint64_view, find_canonical_starts

# 2**64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_BATCH_BYTES = 2**15


def _hash_windows(data: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every full sliding window of ``window_size`` bytes. The window size must be at least 8."""
    words = sliding_uint64_view(data).copy()
    hashes = np.zeros(max(len(data) - window_size + 1, 0), np.uint64)
    for offset in (*range(0, window_size - 8, 8), window_size - 8):
        hashes ^= words[offset : offset + len(hashes)]
        hashes ^= hashes >> 29
        hashes *= _HASH_MULTIPLIER
    return hashes


@dataclass(frozen=True)
class Passages:
    """Passages concatenated in one byte buffer, each with a length, a doc_id and an offset in that document."""

    data: np.ndarray
    lengths: np.ndarray
    doc_ids: np.ndarray
    origins: np.ndarray
    width: int

    @classmethod
    def joined(cls, chunks: Sequence["Passages"]) -> "Passages":
        """Concatenate several sets of passages."""
        columns = zip(
            *(
                (chunk.data, chunk.lengths, chunk.doc_ids, chunk.origins)
                for chunk in chunks
            )
        )
        return cls(*map(np.concatenate, columns), chunks[0].width)

    @classmethod
    def unpacked(cls, text: bytes, places: bytes, width: int) -> "Passages":
        """Deserialize the output of ``packed``."""
        columns = np.frombuffer(zstandard.decompress(places), np.int64).reshape(3, -1)
        return cls(np.frombuffer(zstandard.decompress(text), np.uint8), *columns, width)

    def packed(self) -> tuple[bytes, bytes]:
        """Serialize to compressed text and compressed location metadata (lengths, doc_ids and origins)."""
        locations = np.stack([self.lengths, self.doc_ids, self.origins], dtype=np.int64)
        return zstandard.compress(self.data), zstandard.compress(locations.tobytes(), 1)

    @cached_property
    def offsets(self) -> np.ndarray:
        """Start offset of each passage in ``data``, followed by the final end offset."""
        return lengths_to_offsets(self.lengths)

    @cached_property
    def n_strings(self) -> np.ndarray:
        """Number of ``width``-byte substrings in each passage."""
        return np.maximum(self.lengths - self.width + 1, 0)

    @cached_property
    def starts(self) -> np.ndarray:
        """Start offset of each substring in ``data``. All per-substring arrays use this order."""
        return concat_ranges(self.offsets[:-1], self.n_strings)

    def __getitem__(self, rows: slice | np.ndarray) -> "Passages":
        if isinstance(rows, slice):
            data = self.data[self.offsets[rows.start] : self.offsets[rows.stop]]
        else:
            data, _ = flatten_bytes(to_binary_array(self.data, self.offsets).take(rows))
        return Passages(
            data, self.lengths[rows], self.doc_ids[rows], self.origins[rows], self.width
        )

    def shards(self, shard_bytes: int) -> Iterator["Passages"]:
        """Split into shards of about ``shard_bytes``. Pieces of a long passage overlap, so no substring is lost."""
        for rows in iter_block_slices(self.lengths, shard_bytes):
            shard = self[rows]
            if len(shard.data) <= shard_bytes:
                yield shard
                continue
            for start in range(0, shard.n_strings[0], shard_bytes):
                data = shard.data[start : start + shard_bytes + self.width - 1]
                yield Passages(
                    data,
                    np.array([len(data)]),
                    shard.doc_ids,
                    shard.origins + start,
                    self.width,
                )

    def is_repeat(self, shard_bytes: int) -> np.ndarray:
        """Return a mask of the substrings that also occur in a passage with a smaller doc_id."""
        encoded = to_binary_array(self.data, self.offsets).dictionary_encode()
        data, offsets = flatten_bytes(encoded.dictionary)
        # Identical passages are deduplicated, so they are indexed only once in the suffix arrays.
        starts = concat_ranges(offsets[encoded.indices.to_numpy()], self.n_strings)
        canonical_starts = find_canonical_starts(data, starts, self.width, shard_bytes)
        doc_ids = np.repeat(self.doc_ids, self.n_strings)
        min_doc_ids = np.full(len(data), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, canonical_starts, doc_ids)
        return min_doc_ids[canonical_starts] < doc_ids

    def without_loners(self) -> "Passages":
        """Drop passages that cannot match because they share no substring hash with another document."""
        index_bits = len(self.lengths).bit_length()
        keys = np.concatenate(
            [
                _hash_windows(shard.data, self.width)[shard.starts]
                for shard in self.shards(_HASH_BATCH_BYTES)
            ]
        )
        keys &= ~np.uint64(2**index_bits - 1)
        keys |= lengths_to_parent_indices(self.n_strings).view(np.uint64)
        keys.sort()
        hash_matches = np.flatnonzero(keys[1:] ^ keys[:-1] < 2**index_bits)
        pairs = (
            np.stack([keys[hash_matches], keys[hash_matches + 1]]).view(np.int64)
            % 2**index_bits
        )
        group_ids = np.cumsum(mark_run_starts(keys[hash_matches] >> index_bits))
        is_shared = np.isin(
            group_ids, group_ids[self.doc_ids[pairs[0]] != self.doc_ids[pairs[1]]]
        )
        return self[np.flatnonzero(np.bincount(pairs[:, is_shared].ravel()))]

    def minimizers(self, anchor_bytes: int) -> np.ndarray:
        """Return each substring's minimum hash over windows of ``anchor_bytes``. Adjacent substrings usually share it."""
        min_hashes = _hash_windows(self.data, anchor_bytes)
        n_covered = 1
        n_windows = self.width - anchor_bytes + 1
        while n_covered < n_windows:
            step = min(n_covered, n_windows - n_covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered = n_covered + step
        return min_hashes[self.starts]

    def runs(
        self, mask: np.ndarray, labels: np.ndarray
    ) -> tuple["Passages", np.ndarray]:
        """Merge consecutive selected substrings with the same label into passages, and return them with their labels."""
        starts, labels = self.starts[mask], labels[mask]
        run_starts = np.flatnonzero(
            mark_run_starts(starts - np.arange(len(starts))) | mark_run_starts(labels)
        )
        run_offsets = starts[run_starts]
        lengths = np.diff(run_starts, append=len(starts)) + self.width - 1
        parent_indices = np.searchsorted(self.offsets, run_offsets, "right") - 1
        origins = (
            self.origins[parent_indices] + run_offsets - self.offsets[parent_indices]
        )
        data = self.data[concat_ranges(run_offsets, lengths)]
        return (
            Passages(data, lengths, self.doc_ids[parent_indices], origins, self.width),
            labels[run_starts],
        )
