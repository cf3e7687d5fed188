"""Cross-document deduplication of word spans, using fixed-size blocks as anchors.

Each document is split into non-overlapping *blocks* of half a window, so every window contains a full block.

1. Probe. Blocks are indexed by hash, and every block-length sliding window is looked up in that index. Only
   hashes and positions are shuffled, about six bytes per word.
2. Extend. Both sides of a hit send a few words of context to the block's bucket. There the hit is extended
   left and right to each full window that contains it, and duplicates are confirmed by comparing bytes. A long
   duplicate has one hit per block, and their overlapping extensions merge into one maximal span.

There is no pairwise comparison: each occurrence is checked against the earliest one in its group. A block that
is frequent within one map-side buffer is a *hot key*. To avoid skew, its occurrences all count as hits without
being colocated, and their extensions are partitioned by the hash of the full window, after the duplicates
within each buffer have been resolved locally.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openbell.llm import parcels
from openbell.llm.arrays import (
    to_binary_array,
    to_list_array,
    iter_block_slices,
    mark_run_starts,
    flatten_bytes,
    lengths_to_offsets,
)
from openbell.llm.columns import packed, text_or_empty, unpacked
from openbell.llm.parcels import Entries, ShuffleRouter
from openbell.llm.word_windows import Words, mix_hash64
from openbell.operators.joins import prepare_lookup, lookup_join
from openbell.session import repartition_if_small
from openbell.sources.scratch import stage

WINDOW_WORDS = 13
BUCKET_BYTES = 4 * 2**20

# A block that occurs more often than this in one map-side buffer is a hot key.
_HOT_KEY_THRESHOLD = 8
# Estimated size of one hit in bytes of text, used to size the buckets.
_HIT_BYTES = 80
_SPLIT_BATCH_BYTES = 2**18

_TEXT_KEY = ["doc_id", "variant"]
_BITMAP_SCHEMA = "doc_id bigint, variant bigint, marks binary, n_marks bigint"
_RESULT_SCHEMA = {
    "n_words": "bigint",
    "removed_spans": "array<struct<start bigint, end bigint>>",
    "kept_text": "string",
}


def _factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as integer group ids, in order of first occurrence."""
    return pc.dictionary_encode(values).indices.to_numpy()


def _min_doc_id_per_group(
    group_ids: np.ndarray, doc_ids: np.ndarray, subset: np.ndarray | slice = np.s_[:]
) -> np.ndarray:
    """Return the minimum doc_id of each row's group, considering only the rows in ``subset``."""
    min_doc_ids = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids[subset], doc_ids[subset])
    return min_doc_ids[group_ids]


def _build_range_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of the positions covered by any ``[start, end)`` range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def _build_entries(
    batch: pa.RecordBatch,
    words: Words,
    doc_indices: np.ndarray,
    word_indices: np.ndarray,
    key: np.ndarray,
    *text: pa.Array
) -> Entries:
    """Build shuffle entries for the given words, with ``value`` initialised to 0."""
    doc_id, variant = (batch[name].to_numpy()[doc_indices] for name in _TEXT_KEY)
    return Entries(
        key,
        doc_id,
        variant,
        word_indices - words.firsts[doc_indices],
        np.zeros_like(word_indices),
        *text
    )


def _salt_keys(entries: Entries, should_salt: np.ndarray) -> np.ndarray:
    """Return the entries' keys, substituting pseudo-random ones for entries that need not be colocated."""
    return np.where(
        should_salt,
        mix_hash64(mix_hash64(entries.doc_id ^ entries.variant) + entries.place),
        entries.key,
    )


def _build_bit_range_entries(
    entries: Entries,
    row_indices: np.ndarray,
    start_bits: np.ndarray,
    n_bits: np.ndarray,
) -> Entries:
    """Build entries, keyed by text, for the bit ranges to set in the selected rows' bitmaps."""
    doc_id = entries.doc_id[row_indices]
    variant = entries.variant[row_indices]
    return Entries(
        mix_hash64(doc_id ^ variant) << parcels.KEY_BITS,
        doc_id,
        variant,
        start_bits,
        n_bits,
    )


def _build_bitmaps(bits: Entries) -> pa.RecordBatch:
    """Aggregate bit ranges into one bitmap per text."""
    order = np.lexsort([bits.variant, bits.doc_id])
    is_group_start = mark_run_starts(bits.doc_id[order]) | mark_run_starts(
        bits.variant[order]
    )
    group_starts = np.flatnonzero(is_group_start)
    starts = bits.place[order]
    ends = (bits.place + bits.value)[order]
    offsets = lengths_to_offsets(np.maximum.reduceat(ends + 7, group_starts) // 8)
    bit_offsets = 8 * offsets[np.cumsum(is_group_start) - 1]
    bitmaps = np.packbits(
        _build_range_mask(starts + bit_offsets, ends + bit_offsets, 8 * offsets[-1])
    )
    n_set_bits = np.add.reduceat(
        np.bitwise_count(bitmaps), offsets[:-1], dtype=np.int64
    )
    columns = [
        bits.doc_id[order[group_starts]],
        bits.variant[order[group_starts]],
        to_binary_array(bitmaps, offsets),
        n_set_bits,
    ]
    return pa.record_batch(columns, [*_TEXT_KEY, "marks", "n_marks"])


def _find_set_bits(marks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bitmap index of every set bit and its position within that bitmap."""
    bitmaps, offsets = flatten_bytes(marks.fill_null(b""))
    set_bits = np.flatnonzero(np.unpackbits(bitmaps))
    bitmap_indices = offsets.searchsorted(set_bits // 8, "right") - 1
    return bitmap_indices, set_bits - 8 * offsets[bitmap_indices]


def _iter_text_batches(texts: pa.Array) -> Iterator[slice]:
    return iter_block_slices(pc.binary_length(texts).to_numpy() + 1, _SPLIT_BATCH_BYTES)


@dataclass(frozen=True)
class _RepeatedWindowSearch:
    """The executor-side steps of the duplicate search, for a given window length."""

    window: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def probes(self, batch: pa.RecordBatch) -> Entries:
        """Return a probe for every block-length sliding window. Its value is later set to 1 if its key is hot."""
        words = Words.of(batch["text"])
        doc_indices, starts = words.windows(self.block)
        return _build_entries(
            batch, words, doc_indices, starts, words.hashes(starts, starts + self.block)
        )

    @staticmethod
    def spread_probes(entries: Entries) -> Entries:
        """Flag and salt hot keys. One occurrence keeps its key, so that the flag reaches those from other buffers."""
        group_ids = _factorize(entries.key)
        is_hot = np.bincount(group_ids)[group_ids] > _HOT_KEY_THRESHOLD
        is_first = mark_run_starts(np.maximum.accumulate(group_ids))
        return replace(
            entries,
            key=_salt_keys(entries, is_hot & ~is_first),
            value=entries.value | is_hot,
        )

    def hits(self, bucket: Entries) -> Entries:
        """Mark the probes that match a block of an earlier document, and the blocks they match.

        Each word has two bits: the first for a regular hit that starts there, the second for a hot-key hit.
        """
        group_ids = _factorize(bucket.key)
        is_block = bucket.place % self.block == 0
        matches_earlier = (
            _min_doc_id_per_group(group_ids, bucket.doc_id, is_block) < bucket.doc_id
        )
        is_matched_block = is_block & (
            _min_doc_id_per_group(group_ids, ~bucket.doc_id) < ~bucket.doc_id
        )
        is_hot = np.bincount(group_ids, bucket.value)[group_ids] > 0
        hit_indices = np.flatnonzero(matches_earlier | is_matched_block | is_hot)
        return _build_bit_range_entries(
            bucket,
            hit_indices,
            2 * bucket.place[hit_indices] + is_hot[hit_indices],
            np.ones_like(hit_indices),
        )

    def surroundings(self, batch: pa.RecordBatch) -> Entries:
        """Return each hit with the context its windows cover. Hot-key hits get a separate entry per window."""
        words, (doc_indices, set_bits), margin = (
            Words.of(batch["text"]),
            _find_set_bits(batch["marks"]),
            self.window - self.block,
        )
        hit_starts = words.firsts[doc_indices] + set_bits // 2
        is_hot = set_bits % 2 == 1
        starts = np.maximum(hit_starts - margin, words.firsts[doc_indices])
        ends = np.minimum(hit_starts + self.window, words.firsts[doc_indices + 1])
        emit_context = ~is_hot & (ends - starts >= self.window)

        window_doc_indices, window_starts = words.windows(self.window)
        is_hot_window = _build_range_mask(
            starts[is_hot], hit_starts[is_hot] + 1, words.firsts[-1]
        )[window_starts]
        hot_starts = window_starts[is_hot_window]
        key_ranges = np.append(hit_starts[emit_context], hot_starts), np.append(
            hit_starts[emit_context] + self.block, hot_starts + self.window
        )
        starts = np.append(starts[emit_context], hot_starts)
        ends = np.append(ends[emit_context], hot_starts + self.window)
        doc_indices = np.append(
            doc_indices[emit_context], window_doc_indices[is_hot_window]
        )
        return _build_entries(
            batch,
            words,
            doc_indices,
            starts,
            words.hashes(*key_ranges),
            words.texts(starts, ends),
        )

    @staticmethod
    def spread_surroundings(entries: Entries) -> Entries:
        """Resolve entries that duplicate an earlier document's entry in the same buffer.

        Their keys are salted, their text is dropped, and their value becomes their word count.
        """
        is_duplicate = (
            _min_doc_id_per_group(_factorize(entries.text), entries.doc_id)
            < entries.doc_id
        )
        word_counts = entries.value.copy()
        word_counts[is_duplicate] += pc.count_substring(
            entries.text.filter(is_duplicate), " "
        ).to_numpy()
        return replace(
            entries,
            key=_salt_keys(entries, is_duplicate),
            value=word_counts,
            text=pc.if_else(is_duplicate, b"", entries.text),
        )

    def repeats(self, bucket: Entries) -> Entries:
        """Extend each hit over the surrounding windows that occur in an earlier document, and mark that span."""
        words = Words.of(bucket.text)
        entry_indices, window_starts = words.windows(self.window)
        doc_ids = bucket.doc_id[entry_indices]
        is_duplicate = (
            _min_doc_id_per_group(
                _factorize(words.texts(window_starts, window_starts + self.window)),
                doc_ids,
            )
            < doc_ids
        )
        entry_indices, positions = (
            entry_indices[is_duplicate],
            (window_starts - words.firsts[entry_indices] + bucket.place[entry_indices])[
                is_duplicate
            ],
        )
        is_leftmost = mark_run_starts(entry_indices)
        resolved_indices = np.flatnonzero(bucket.value)
        starts = positions[is_leftmost]
        ends = positions[np.roll(is_leftmost, -1)] + self.window
        bit_ranges = np.append(starts, bucket.place[resolved_indices]), np.append(
            ends - starts, bucket.value[resolved_indices]
        )
        return _build_bit_range_entries(
            bucket, np.append(entry_indices[is_leftmost], resolved_indices), *bit_ranges
        )


def _compute_bitmaps(
    texts: DataFrame,
    map_fn: Callable[[pa.RecordBatch], Entries],
    reduce_fn: Callable[[Entries], Entries],
    entry_router: ShuffleRouter,
    result_router: ShuffleRouter,
) -> DataFrame:
    """Shuffle the entries from ``map_fn`` into buckets, then regroup the bits set by ``reduce_fn`` by text.

    The result has the schema ``_BITMAP_SCHEMA``.
    """

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return entry_router.send(
            map_fn(batch[row_slice])
            for batch in batches
            for row_slice in _iter_text_batches(batch["text"])
        )

    def reduce_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return result_router.send(map(reduce_fn, parcels.read_buckets(batches)))

    bit_ranges_df = entry_router.deliver(
        texts.mapInArrow(map_partition, parcels.SHUFFLE_BLOCK_SCHEMA)
    ).mapInArrow(reduce_partition, parcels.SHUFFLE_BLOCK_SCHEMA)
    return stage(
        result_router.deliver(bit_ranges_df).mapInArrow(
            lambda batches: map(_build_bitmaps, parcels.read_buckets(batches)),
            _BITMAP_SCHEMA,
        )
    )


def _find_repeated_words(
    texts: DataFrame, window_words: int, bucket_bytes: int, **sizes: int
) -> DataFrame:
    """Return a bitmap of the words to remove for each text with a duplicate span. ``texts`` must be distinct."""
    search = _RepeatedWindowSearch(window_words)
    parallelism = texts.sparkSession.sparkContext.defaultParallelism

    def build_router(
        df: DataFrame, size_col: Column, **options: Callable
    ) -> ShuffleRouter:
        return ShuffleRouter(
            max((df.agg(F.sum(size_col)).first()[0] or 0) // bucket_bytes, parallelism),
            **options,
            **sizes
        )

    result_router = build_router(texts, F.octet_length("text"))
    texts = repartition_if_small(texts, "doc_id")
    hits_df = _compute_bitmaps(
        texts,
        search.probes,
        search.hits,
        replace(result_router, spread=search.spread_probes),
        result_router,
    )
    candidates_df = lookup_join(texts, hits_df.drop("n_marks"), _TEXT_KEY, "inner")
    context_router = build_router(
        hits_df, F.col("n_marks") * _HIT_BYTES, spread=search.spread_surroundings
    )
    return _compute_bitmaps(
        candidates_df,
        search.surroundings,
        search.repeats,
        context_router,
        result_router,
    ).drop("n_marks")


def _remove_marked_words(texts: pa.Array, marks: pa.Array) -> pa.Array:
    def process_slice(row_slice: slice) -> pa.Array:
        words, (doc_indices, positions) = Words.of(texts[row_slice]), _find_set_bits(
            marks[row_slice]
        )
        keep_mask = np.ones(words.firsts[-1], bool)
        keep_mask[words.firsts[doc_indices] + positions] = False
        is_span_start = mark_run_starts(doc_indices) | mark_run_starts(
            positions - np.arange(len(positions))
        )
        spans = pa.StructArray.from_arrays(
            [positions[is_span_start], positions[np.roll(is_span_start, -1)] + 1],
            ["start", "end"],
        )
        span_lists = to_list_array(
            spans, doc_indices[is_span_start].searchsorted(np.arange(len(words.firsts)))
        )
        return pa.StructArray.from_arrays(
            [np.diff(words.firsts), span_lists, words.joined(keep_mask)],
            list(_RESULT_SCHEMA),
        )

    return pa.concat_arrays(
        [process_slice(row_slice) for row_slice in _iter_text_batches(texts)]
    )


def remove_repeated_words(
    docs_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    bucket_bytes: int = BUCKET_BYTES,
    **sizes: int
) -> DataFrame:
    """Remove word spans that occur in an earlier document, adding n_words, removed_spans and kept_text.

    A word is removed if it lies in a window of ``window_words`` words that also occurs in a document with a
    smaller doc_id. Words are compared without normalisation. Windows come from the original input, never cross
    document boundaries, and are not matched within a document. removed_spans lists the maximal runs of removed
    words as zero-based ``[start, end)`` ranges, and kept_text joins the remaining words with single spaces.

    A null or empty text has no words, and a text shorter than a window keeps all its words. So does a row with
    a null doc_id, which also never causes removals from other rows. Rows that share a doc_id are processed
    independently and not compared with each other, so duplicate rows get identical results. ``bucket_bytes``
    and ``sizes`` (passed to ``ShuffleRouter``) limit task memory beyond what a single text needs, and do not
    affect the result.
    """
    if window_words < 1:
        raise ValueError("A window must have one word at least.")
    packed_df = packed(
        docs_df, F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    duplicate_ids_df = stage(
        packed_df.dropna(subset=["doc_id"]).groupBy("doc_id").count().where("count > 1")
    )
    packed_df = prepare_lookup(duplicate_ids_df, ["doc_id"])(packed_df).withColumn(
        "variant", F.expr("if(count > 1, xxhash64(text), 0)")
    )
    texts_df = packed_df.select(*_TEXT_KEY, "text").dropna(subset=["doc_id"])
    if not duplicate_ids_df.isEmpty():
        texts_df = texts_df.where("variant = 0").union(
            stage(texts_df.where("variant != 0").distinct())
        )

    marked_df = lookup_join(
        packed_df,
        _find_repeated_words(texts_df, window_words, bucket_bytes, **sizes),
        _TEXT_KEY,
    )
    remove_words_udf = F.arrow_udf(
        _remove_marked_words, ", ".join(map(" ".join, _RESULT_SCHEMA.items()))
    ).asNondeterministic()
    result_df = marked_df.select(
        "row", remove_words_udf("text", "marks").alias("result")
    )
    return unpacked(
        result_df, **{name: F.col("result")[name] for name in _RESULT_SCHEMA}
    )
