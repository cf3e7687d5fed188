"""Exact substring deduplication: remove passages that already occur in an earlier document.

1. Each task splits its documents into shards. A shard's suffix array and longest common prefixes identify
   the duplicates within it, so a passage is emitted once per shard, however many documents contain it.
2. Merging every pair of shards would be quadratic. Instead, the remaining substrings are bucketed by
   minimizer, which equal substrings share; adjacent substrings are shuffled together as one passage.
3. Each bucket indexes its candidate passages, again shard by shard, and merges the sorted shards by
   binary search. Every match is verified on the bytes; hashes only select candidates.
4. A bucket too large for memory is deduplicated in batches. The remaining substrings are repartitioned by
   their full hash into more buckets, until every bucket fits. Batches need not be co-located, so a skewed
   bucket, such as that of a phrase in every third document, is salted across many partitions.
"""

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from openbell.llm.arrays import mark_run_starts, flatten_bytes
from openbell.llm.columns import packed, replace_spans, text_or_empty, unpacked
from openbell.llm.passages import Passages
from openbell.llm.suffix_arrays import SHARD_BYTES
from openbell.operators.joins import MAX_HOT_KEYS, lookup_join
from openbell.sources.scratch import stage

MIN_BYTES = 50
BUCKET_BYTES = 2 * 2**20

_ANCHOR_LENGTH_BYTES = 16
_BUCKETS_PER_TASK = 16
# Overlapping passages take about four times the size of their source text; a batch allows for twice that.
_BATCH_SIZE_FACTOR = 8
_SKEW_THRESHOLD_BATCHES = 4
# Fraction of documents sampled to detect skewed buckets. This affects only partitioning, not results.
_TRIAL_SHARE = 0.01

# Each row is either a compressed block of passages for a bucket, or a duplicate span found in a document.
_PASSAGE_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "text": pa.binary(), "places": pa.binary()}
    | dict.fromkeys(["n_bytes", "doc_id", "start", "end"], pa.int64())
)


def _rows(bucket: np.ndarray, **columns: Iterable) -> pa.RecordBatch:
    null_columns = {
        field.name: pa.nulls(len(bucket), field.type) for field in _PASSAGE_SCHEMA
    }
    return pa.record_batch(
        null_columns | {"bucket": bucket, **columns}, schema=_PASSAGE_SCHEMA
    )


def _iter_passage_batches(
    chunks: Iterable[Passages], batch_bytes: int
) -> Iterator[tuple[Passages, bool]]:
    """Yield batches of about ``batch_bytes``, each with a flag indicating whether it is the only batch."""
    buffer = []
    buffered_bytes = 0
    is_only_batch = True
    for chunk in chunks:
        if buffered_bytes >= batch_bytes:
            yield Passages.joined(buffer), False
            buffer = []
            buffered_bytes = 0
            is_only_batch = False
        buffer.append(chunk)
        buffered_bytes += len(chunk.data)
    yield Passages.joined(buffer), is_only_batch


@dataclass(frozen=True)
class _Pass:
    """One shuffle pass, which partitions passages into buckets and deduplicates each bucket."""

    width: int
    anchor: int
    n_buckets: int
    shard_bytes: int
    load_bytes: int
    crowded: frozenset[int] = frozenset()

    def next(self) -> "_Pass":
        # Duplicates within one document are never merged, so the batch size must grow to guarantee termination.
        n_buckets = min(16 * self.n_buckets, 2**48)
        return _Pass(
            self.width, self.width, n_buckets, self.shard_bytes, 2 * self.load_bytes
        )

    def balanced_for(self, blocks: DataFrame, sample_fraction: float = 1.0) -> "_Pass":
        """Mark the largest buckets as skewed if they exceed several batches, estimated from a sample of their blocks."""
        sizes = blocks.groupBy("bucket").agg(
            (F.sum("n_bytes") / sample_fraction).alias("n_bytes")
        )
        skewed_buckets = sizes.where(
            F.col("n_bytes") > _SKEW_THRESHOLD_BATCHES * self.load_bytes
        ).orderBy(F.desc("n_bytes"))
        return replace(
            self,
            crowded=frozenset(
                row["bucket"] for row in skewed_buckets.take(MAX_HOT_KEYS)
            ),
        )

    def task(self, n_partitions: int) -> Column:
        """Return each row's partition id, based on its bucket or on a salt if the bucket is skewed."""
        partition_key = F.when(
            F.col("bucket").isin(list(self.crowded)), F.xxhash64("places")
        ).otherwise(F.col("bucket"))
        return F.pmod(partition_key, F.lit(n_partitions)).cast("int")

    def index_documents(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        def to_passages(batch: pa.RecordBatch) -> Passages:
            (data, offsets), doc_ids = (
                flatten_bytes(batch["text"]),
                batch["doc_id"].to_numpy(),
            )
            return Passages(
                data, np.diff(offsets), doc_ids, np.zeros_like(doc_ids), self.width
            )

        return self._deal(map(to_passages, batches))

    def merge_buckets(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        splits = (
            (
                is_span,
                batch.filter(
                    batch["text"].is_null() if is_span else batch["text"].is_valid()
                ),
            )
            for batch in batches
            for is_span in (True, False)
        )
        for is_span, group in itertools.groupby(
            (split for split in splits if len(split[1])), lambda split: split[0]
        ):
            group_batches = (batch for _, batch in group)
            yield from group_batches if is_span else self._settle(group_batches)

    def _settle(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            row
            for batch in batches
            for row in zip(batch["bucket"].to_pylist(), batch["text"], batch["places"])
        )
        for bucket_id, bucket_blocks in itertools.groupby(
            blocks, lambda block: block[0]
        ):
            chunks = (
                Passages.unpacked(text.as_py(), locations.as_py(), self.width)
                for _, text, locations in bucket_blocks
            )
            for passages, is_only_batch in _iter_passage_batches(
                chunks, self.load_bytes
            ):
                if is_only_batch and bucket_id not in self.crowded:
                    passages = passages.without_loners()
                    yield self._spans(passages, passages.is_repeat(self.shard_bytes))
                else:
                    yield from self.next()._deal([passages])

    def _deal(self, chunks: Iterable[Passages]) -> Iterator[pa.RecordBatch]:
        """Emit the duplicate spans within each shard, and assign the remaining substrings to buckets."""
        buffer, buffered_bytes = [], 0
        for shard in (
            shard for chunk in chunks for shard in chunk.shards(self.shard_bytes)
        ):
            is_repeat = shard.is_repeat(self.shard_bytes)
            yield self._spans(shard, is_repeat)
            passages, minimizers = shard.runs(~is_repeat, shard.minimizers(self.anchor))
            buffer.append((passages, (minimizers >> 16) % self.n_buckets))
            buffered_bytes += len(passages.data)
            if buffered_bytes >= 2 * self.load_bytes:
                yield self._parcels(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield self._parcels(buffer)

    @staticmethod
    def _spans(passages: Passages, is_repeat: np.ndarray) -> pa.RecordBatch:
        repeats, _ = passages.runs(is_repeat, is_repeat)
        return _rows(
            repeats.doc_ids,
            doc_id=repeats.doc_ids,
            start=repeats.origins,
            end=repeats.origins + repeats.lengths,
        )

    @staticmethod
    def _parcels(buffer: list[tuple[Passages, np.ndarray]]) -> pa.RecordBatch:
        buckets = np.concatenate([buckets for _, buckets in buffer]).astype(np.int64)
        order = np.argsort(buckets, kind="stable")
        passages, buckets = (
            Passages.joined([passages for passages, _ in buffer])[order],
            buckets[order],
        )
        bucket_starts = np.flatnonzero(mark_run_starts(buckets))
        bounds = np.append(bucket_starts, len(buckets))
        blocks = [
            passages[slice(*row_range)].packed()
            for row_range in itertools.pairwise(bounds)
        ]
        texts = [text for text, _ in blocks]
        locations = [locations for _, locations in blocks]
        return _rows(
            buckets[bucket_starts],
            text=texts,
            places=locations,
            n_bytes=np.diff(passages.offsets[bounds]),
        )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(window))
        .groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return doc_id, start and end of each maximal byte span duplicated from earlier documents.

    A byte of the UTF-8 text is in a span if it lies in a substring of ``min_bytes`` (at least 8) that also occurs
    in a document with a smaller doc_id. ``shard_bytes`` and ``bucket_bytes`` bound memory and do not affect results.
    """
    if not 8 <= min_bytes <= shard_bytes:
        raise ValueError("min_bytes must be at least 8, and at most shard_bytes.")
    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    ).dropna()
    n_buckets = (
        1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // bucket_bytes
    )
    n_partitions = max(
        n_buckets // _BUCKETS_PER_TASK,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    shuffle = _Pass(
        min_bytes,
        min(_ANCHOR_LENGTH_BYTES, min_bytes),
        n_buckets,
        shard_bytes,
        _BATCH_SIZE_FACTOR * bucket_bytes,
    )
    pending = texts.mapInArrow(
        shuffle.index_documents, from_arrow_schema(_PASSAGE_SCHEMA)
    )
    spans = []
    sample = texts.sample(_TRIAL_SHARE, seed=0).mapInArrow(
        shuffle.index_documents, pending.schema
    )
    while not spans or not pending.isEmpty():
        shuffle = (
            shuffle.balanced_for(pending)
            if spans
            else shuffle.balanced_for(sample, _TRIAL_SHARE)
        )
        partitioned = pending.repartitionById(n_partitions, shuffle.task(n_partitions))
        sorted_df = partitioned.sortWithinPartitions(F.isnotnull("text"), "bucket")
        merged = stage(sorted_df.mapInArrow(shuffle.merge_buckets, pending.schema))
        spans.append(merged.where("text is null").select("doc_id", "start", "end"))
        pending = merged.where("text is not null")
        shuffle = shuffle.next()
    return _merge_spans(reduce(DataFrame.unionByName, spans))


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, **sizes: int
) -> DataFrame:
    """Add removed_spans (see ``find_repeated_spans``), kept_bytes (the bytes outside those spans) and kept_text.

    Substrings are matched against the original input, never within one document or across document boundaries.
    A span may split a multi-byte character; kept_text replaces the leftover bytes with U+FFFD. Rows with a null
    doc_id are left intact and do not affect other rows. Rows with the same doc_id are treated as one document
    and share their spans.
    """
    grouped_spans = find_repeated_spans(docs, min_bytes, **sizes).groupBy("doc_id")
    span_lists = grouped_spans.agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )
    deduplicated = (
        lookup_join(packed(docs, "doc_id"), span_lists, ["doc_id"])
        .withColumn(
            "spans",
            F.coalesce("spans", F.array().cast(span_lists.schema["spans"].dataType)),
        )
        .withColumn(
            "kept",
            replace_spans(text_or_empty("row.text").cast("binary"), F.col("spans")),
        )
    )
    output_cols = {
        "kept_bytes": F.col("kept").cast("binary"),
        "kept_text": F.make_valid_utf8("kept"),
    }
    return unpacked(deduplicated, removed_spans=F.col("spans"), **output_cols)
