"""Shuffle one entry per word of a corpus in compressed blocks, since individual rows would be many times larger."""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openbell.llm.arrays import (
    to_binary_array,
    mark_run_starts,
    flatten_bytes,
    lengths_to_offsets,
)

SHUFFLE_BLOCK_SCHEMA = "address bigint, numbers binary, text binary"
BATCH_BYTES = 16 * 2**20
FAN_OUT = 2**14

# Key bits retained in addition to the bucket id. More bits would prevent few additional collisions.
KEY_BITS = 32
_TEXT_BYTES_AT_ONCE = 2**20
_N_NUMERIC_FIELDS = 6
_ENTRY_BYTES = 8 * _N_NUMERIC_FIELDS


@dataclass(frozen=True)
class Entries:
    """A columnar batch of text positions, each with a hash key for partitioning, a numeric value and optional bytes.

    A text is identified by its doc_id and its variant, which distinguishes texts that share an id.
    """

    key: np.ndarray
    doc_id: np.ndarray
    variant: np.ndarray
    place: np.ndarray
    value: np.ndarray
    text: pa.Array | None = None

    def __getitem__(self, mask: np.ndarray) -> "Entries":
        numbers = (self.key, self.doc_id, self.variant, self.place, self.value)
        return Entries(*[column[mask] for column in numbers], self.text.filter(mask))

    def columns(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a matrix with one row per numeric field and a last row of text lengths, plus the text bytes."""
        empty_text = np.empty(0, np.uint8), np.zeros(len(self.key) + 1, np.int64)
        data, offsets = empty_text if self.text is None else flatten_bytes(self.text)
        return (
            np.stack(
                [
                    self.key,
                    self.doc_id,
                    self.variant,
                    self.place,
                    self.value,
                    np.diff(offsets),
                ]
            ),
            data,
        )

    @classmethod
    def of_columns(cls, chunks: Sequence[tuple[np.ndarray, np.ndarray]]) -> "Entries":
        """Concatenate several results of ``columns`` into one batch."""
        *numbers, lengths = np.concatenate([numbers for numbers, _ in chunks], axis=1)
        return cls(
            *numbers,
            to_binary_array(
                np.concatenate([data for _, data in chunks]),
                lengths_to_offsets(lengths),
            ),
        )


def _iter_entry_batches(
    chunks: Iterable[tuple[np.ndarray, np.ndarray]], batch_bytes: int
) -> Iterator[Entries]:
    buffer, buffered_bytes = [], 0
    for numbers, data in chunks:
        buffer.append((numbers, data))
        buffered_bytes += numbers.nbytes + data.nbytes
        if buffered_bytes >= batch_bytes:
            batch = Entries.of_columns(buffer)
            buffer = []
            buffered_bytes = 0
            yield batch
    if buffered_bytes:
        yield Entries.of_columns(buffer)


def _compress_numbers(numbers: np.ndarray) -> bytes:
    """Split the integers into byte planes and compress them, since most planes are nearly all zeros."""
    planes = numbers.view(np.uint8).reshape(_N_NUMERIC_FIELDS, -1, 8).transpose(0, 2, 1)
    return zstandard.compress(np.ascontiguousarray(planes), 1)


def _decompress_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    for batch in batches:
        for address, *payloads in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            planes, data = (
                np.frombuffer(zstandard.decompress(payload), np.uint8)
                for payload in payloads
            )
            numbers = (
                np.ascontiguousarray(planes.reshape(_ENTRY_BYTES, -1).T)
                .view(np.int64)
                .T
            )
            yield address, (numbers, data)


def read_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[Entries]:
    """Decompress a partition's shuffle blocks and yield the entries of each bucket.

    A bucket with a lot of text is split into several chunks, but entries with equal keys always stay together.
    """
    for _, blocks in itertools.groupby(
        _decompress_blocks(batches), lambda block: block[0]
    ):
        bucket = Entries.of_columns([columns for _, columns in blocks])
        chunk_ids = bucket.key % (
            1 + bucket.text.total_values_length // _TEXT_BYTES_AT_ONCE
        )
        yield from (
            (bucket[chunk_ids == chunk_id] for chunk_id in np.unique(chunk_ids))
            if chunk_ids.any()
            else [bucket]
        )
    # Spark reuses the Python worker for later tasks, which may need far less memory.
    pa.default_memory_pool().release_unused()


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes entries to buckets by key.

    ``spread`` is applied to each batch before partitioning, and may re-key entries that would skew a bucket.
    A batch is split into at most ``fan_out`` blocks. With more buckets than that, entries are first shuffled
    to a range of buckets and then repartitioned from there.
    """

    n_buckets: int
    spread: Callable[[Entries], Entries] = lambda batch: batch
    load_bytes: int = BATCH_BYTES
    fan_out: int = FAN_OUT

    def send(self, entries: Iterable[Entries]) -> Iterator[pa.RecordBatch]:
        """Serialize a task's entries into rows of ``SHUFFLE_BLOCK_SCHEMA``."""
        return self._deal(
            (chunk.columns() for chunk in entries), self._range_sizes()[0]
        )

    def deliver(self, blocks: DataFrame) -> DataFrame:
        """Shuffle and sort the blocks so that ``read_buckets`` can read them."""
        spark = blocks.sparkSession
        range_sizes = self._range_sizes()
        parallelism = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            spark.sparkContext.defaultParallelism,
        )
        n_partitions = min(self.n_buckets, parallelism)
        for range_size, next_range_size in itertools.zip_longest(
            range_sizes, range_sizes[1:]
        ):
            # A range's blocks need not be co-located, so salt them across the partitions of all its buckets.
            bucket_expr = f"least(address * {range_size} + pmod(xxhash64(numbers), {range_size}), {self.n_buckets - 1})"
            partition_id = F.expr(
                f"int({bucket_expr} * {n_partitions} div {self.n_buckets})"
            )
            blocks = blocks.repartitionById(
                n_partitions, partition_id
            ).sortWithinPartitions("address")
            if next_range_size:
                blocks = self._dealt_again(blocks, next_range_size)
        return blocks

    def _range_sizes(self) -> list[int]:
        """Return the number of buckets per address in each shuffle round."""
        sizes = [math.ceil(self.n_buckets / self.fan_out)]
        while sizes[-1] > 1:
            sizes.append(math.ceil(sizes[-1] / self.fan_out))
        return sizes

    def _dealt_again(self, blocks: DataFrame, range_size: int) -> DataFrame:
        return blocks.mapInArrow(
            lambda batches: self._deal(
                (chunk for _, chunk in _decompress_blocks(batches)), range_size
            ),
            SHUFFLE_BLOCK_SCHEMA,
        )

    def _deal(
        self, chunks: Iterable[tuple[np.ndarray, np.ndarray]], range_size: int
    ) -> Iterator[pa.RecordBatch]:
        for batch in map(self.spread, _iter_entry_batches(chunks, self.load_bytes)):
            numbers, _ = batch.columns()
            numbers[0] %= self.n_buckets << KEY_BITS
            addresses = (numbers[0] >> KEY_BITS) // range_size
            order = np.argsort(
                addresses.astype(np.min_scalar_type(self.n_buckets)), kind="stable"
            )
            numbers, (data, offsets) = numbers.take(order, axis=1), flatten_bytes(
                batch.text.take(order)
            )
            block_starts = np.flatnonzero(mark_run_starts(addresses[order]))
            block_bounds = list(itertools.pairwise([*block_starts, len(order)]))
            yield pa.record_batch(
                {
                    "address": addresses[order[block_starts]],
                    "numbers": [
                        _compress_numbers(numbers[:, start:end])
                        for start, end in block_bounds
                    ],
                    "text": [
                        zstandard.compress(data[offsets[start] : offsets[end]])
                        for start, end in block_bounds
                    ],
                }
            )
        pa.default_memory_pool().release_unused()
