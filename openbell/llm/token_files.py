"""Store token ids as Parquet list columns, with a layout optimised for selective reads.

A dataset directory holds two tables. ``documents`` has one row per document, sorted by doc_id within
and across files. Small pages and page indexes let filters skip irrelevant rows, and metadata can be
read without scanning the token ids. ``parts`` holds each file's start offset in the token stream.
"""

import json
import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from openbell.llm.arrays import (
    to_list_array,
    iter_block_slices,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
)
from openbell.llm.chunks import (
    CHUNK_BLOCK_BYTES,
    get_default_tokenizer,
    encode_by_chunks,
    is_plain_byte_level,
)
from openbell.llm.columns import packed, text_or_empty
from openbell.operators.joins import lookup_join
from openbell.operators.ranks import with_running_totals

# Parquet writer options for each supported token id encoding.
ENCODINGS = {
    "dictionary": {"parquet.enable.dictionary": "true"},
    "delta": {"parquet.enable.dictionary": "false", "parquet.writer.version": "v2"},
}

_TOKEN_SCHEMA = "part_offset bigint, n_tokens bigint, token_ids array<int>"
_RESERVED_COLUMNS = (
    "part",
    "part_start",
    "part_offset",
    "start",
    "n_tokens",
    "token_ids",
)
_CHUNKS_PER_CALL = 128
_BLOCK_BYTES = 6 * 2**20
_MEMORY_BYTES = 11 * 2**20


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> pa.Array:
    return pa.array(
        [tokenizer.encode(text, add_special_tokens=False).ids for text in texts],
        pa.list_(pa.int32()),
    )


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token of a byte-level tokenizer, indexed by token id."""
    lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    lengths |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])


def _encode_chunks(
    tokenizer: Tokenizer, token_sizes: np.ndarray, chunks: list[str]
) -> pa.Array:
    """Encode chunks as pre-tokenised sequences without offset tracking, then split the ids per chunk by byte length."""
    encoded = [np.zeros(0, np.int32)]
    for start in range(0, len(chunks), _CHUNKS_PER_CALL):
        batch = chunks[start : start + _CHUNKS_PER_CALL]
        (encoding,) = tokenizer.encode_batch_fast(
            [batch], is_pretokenized=True, add_special_tokens=False
        )
        encoded.append(np.array(encoding.ids, np.int32))
    ids, (_, byte_offsets) = np.concatenate(encoded), flatten_bytes(
        pa.array(chunks, pa.string())
    )
    return to_list_array(
        ids, np.searchsorted(lengths_to_offsets(token_sizes[ids]), byte_offsets)
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks of about ``_BLOCK_BYTES``, since each block has to look up all cached chunks."""
    buffer = []
    for batch in batches:
        for row_slice in iter_block_slices(
            pc.binary_length(batch["text"]).to_numpy(), CHUNK_BLOCK_BYTES
        ):
            buffer.append(batch[row_slice])
            if sum(buffered.nbytes for buffered in buffer) >= _BLOCK_BYTES:
                yield pa.concat_batches(buffer)
                buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _tokenise_documents(
    docs: DataFrame, tokenizer_path: str, eos_token_id: int
) -> DataFrame:
    """Replace the text column with token_ids, n_tokens and part_offset, the token offset within the partition."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    use_chunk_encoding = is_plain_byte_level(json.loads(tokenizer.to_str()))
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, _token_byte_lengths(tokenizer), {})
    )

    def encode(texts: pa.Array) -> pa.Array:
        worker_tokenizer, token_sizes, cache = broadcast_state.value
        if use_chunk_encoding:
            return encode_by_chunks(
                texts,
                partial(_encode_chunks, worker_tokenizer, token_sizes),
                cache,
                _MEMORY_BYTES,
            )
        return _encode_texts(worker_tokenizer, texts.to_pylist())

    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer threading because Spark allocates one core to this task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokens_written = 0
        for block in _coalesce_batches(batches):
            ids, offsets = flatten_lists(encode(block["text"]))
            offsets_with_eos = lengths_to_offsets(np.diff(offsets) + 1)
            yield (
                block.drop_columns("text")
                .append_column(
                    "part_offset", pa.array(tokens_written + offsets_with_eos[:-1])
                )
                .append_column("n_tokens", pa.array(np.diff(offsets_with_eos)))
                .append_column(
                    "token_ids",
                    to_list_array(
                        np.insert(ids, offsets[1:], eos_token_id), offsets_with_eos
                    ),
                )
            )
            tokens_written += offsets_with_eos[-1]
        pa.default_memory_pool().release_unused()

    packed_df = packed(docs, "text").withColumn("row", F.col("row").dropFields("text"))
    schema = StructType([packed_df.schema["row"], *StructType.fromDDL(_TOKEN_SCHEMA)])
    return packed_df.mapInArrow(tokenise_partition, schema).select(
        "row.*", *schema.names[1:]
    )


def write_token_files(
    docs: DataFrame,
    path: str,
    eos_token_id: int,
    tokenizer_path: str | None = None,
    encoding: str = "dictionary",
    n_files: int | None = None,
    row_group_bytes: int = 16 * 2**20,
    page_rows: int = 128,
) -> None:
    """Tokenise each text in full, append ``eos_token_id``, and write the ids to a new directory sorted by doc_id.

    All other columns are stored as metadata, except the reserved names part, part_start, part_offset,
    start, n_tokens and token_ids. A null or empty text yields only the EOS token. Null doc_ids sort
    last, ties are broken by text hash, and duplicate rows are kept. ``n_files`` defaults to the number
    of input partitions. Texts are shuffled once; token ids are never shuffled.
    """
    spark = docs.sparkSession
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    text_df = docs.drop(*_RESERVED_COLUMNS).withColumn("text", text_or_empty())
    sorted_df = text_df.repartitionByRange(
        n_files or docs.rdd.getNumPartitions() or 1, *sort_keys
    ).sortWithinPartitions(sort_keys)
    tokenised_df = _tokenise_documents(
        sorted_df, tokenizer_path or get_default_tokenizer(), eos_token_id
    )
    parquet_options = {
        "parquet.block.size": row_group_bytes,
        "parquet.page.row.count.limit": page_rows,
        # Row sizes vary by three orders of magnitude, so the writer must check its buffer sizes often.
        "parquet.page.size.row.check.min": 1,
        "parquet.page.size.row.check.max": page_rows,
    }
    writer = tokenised_df.withColumn("part", F.spark_partition_id()).write.options(
        **parquet_options, **ENCODINGS[encoding]
    )
    writer.parquet(f"{path}/documents", compression="zstd")

    part_sizes = (
        spark.read.parquet(f"{path}/documents")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    parts = with_running_totals(part_sizes, ["part"], ["n_tokens"])
    parts.selectExpr("part", "n_tokens_before as part_start", "n_tokens").write.parquet(
        f"{path}/parts"
    )


def _with_global_offsets(docs: DataFrame, parts: DataFrame) -> DataFrame:
    joined_df = lookup_join(docs, parts.select("part", "part_start"), ["part"], "inner")
    return joined_df.withColumn("start", F.expr("part_start + part_offset")).drop(
        "part", "part_start", "part_offset"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read doc_id, the metadata columns, n_tokens, token_ids and start, the document's global token offset.

    Unselected columns are pruned, and a filter on doc_id is pushed down to skip row groups and pages.
    """
    return _with_global_offsets(
        spark.read.parquet(f"{path}/documents"), spark.read.parquet(f"{path}/parts")
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens at offsets ``[start, stop)`` as doc_id, start and token_ids, clipped to that range.

    Matching documents are located from the offsets alone, so only their token_ids pages are fetched.
    """
    parts = spark.read.parquet(f"{path}/parts").where(
        f"part_start < {stop:d} and part_start + n_tokens > {start:d}"
    )
    first_part, last_part = parts.agg(F.min("part"), F.max("part")).first()
    docs = spark.read.parquet(f"{path}/documents").where(
        F.col("part").between(first_part, last_part)
    )
    slice_start = F.greatest("start", F.lit(start))
    slice_end = F.least(F.expr("start + n_tokens"), F.lit(stop))
    overlapping_df = _with_global_offsets(docs, parts).where(slice_start < slice_end)
    min_doc_id, max_doc_id = overlapping_df.agg(
        F.min("doc_id"), F.max("doc_id")
    ).first()
    sliced_ids = F.slice(
        "token_ids",
        (slice_start - F.col("start") + 1).cast("int"),
        (slice_end - slice_start).cast("int"),
    )
    pruned_df = overlapping_df.where(
        F.col("doc_id").between(min_doc_id, max_doc_id) | F.isnull("doc_id")
    )
    return pruned_df.select(
        "doc_id", slice_start.alias("start"), sliced_ids.alias("token_ids")
    )
