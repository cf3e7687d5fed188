"""Tests for token file contents and Parquet layout."""

import itertools
import os
import struct
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from openbell.llm import chunks, queries
from openbell.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_null_safe, generate_text
from tests.support import index_by_key, configured, final_plan, to_records

END_OF_TEXT_ID = 50256
TEXTS = [generate_text(i, 100 + i) for i in range(300)]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(chunks.get_default_tokenizer())


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def folder(spark, tmp_path_factory, request):
    path = tmp_path_factory.mktemp("tokens") / request.param
    docs_df = documents(spark, reversed(list(enumerate(TEXTS))))
    write_token_files(
        docs_df,
        str(path),
        END_OF_TEXT_ID,
        encoding=request.param,
        n_files=3,
        row_group_bytes=2**15,
        page_rows=8,
    )
    return path


def test_writes_sorted_documents_with_page_indexes(folder, library):
    files = [
        pq.ParquetFile(path) for path in sorted(folder.glob("documents/*.parquet"))
    ]
    stored_ids = [
        token_ids
        for file in files
        for token_ids in file.read(["token_ids"])["token_ids"].to_pylist()
    ]
    assert stored_ids == [[*library.encode(text).ids, END_OF_TEXT_ID] for text in TEXTS]
    assert len(files) == 3 and all(file.num_row_groups > 1 for file in files)
    row_group = files[0].metadata.row_group(0)
    columns = {
        row_group.column(i).path_in_schema: row_group.column(i)
        for i in range(row_group.num_columns)
    }
    token_column = columns["token_ids.list.element"]
    assert {"dictionary": "DICTIONARY", "delta": "DELTA_BINARY_PACKED"}[
        folder.name
    ] in " ".join(token_column.encodings)
    assert token_column.has_offset_index and columns["doc_id"].has_column_index


def test_read_uses_column_pruning_and_predicate_pushdown(spark, folder):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = final_plan(
            read_token_files(spark, str(folder))
            .where("doc_id = 7")
            .select("source", "start")
        )
    assert "token_ids" not in plan and "EqualTo(doc_id,7)" in plan


@pytest.mark.parametrize(("start", "stop"), [(5, 6), (30_000, 90_000), (10**9, 10**10)])
def test_read_token_range_matches_stream_slice(spark, folder, library, start, stop):
    token_stream = [
        token_id
        for text in TEXTS
        for token_id in (*library.encode(text).ids, END_OF_TEXT_ID)
    ]
    rows = sorted(
        read_token_range(spark, str(folder), start, stop).collect(),
        key=lambda row: row.start,
    )
    assert [token_id for row in rows for token_id in row.token_ids] == token_stream[
        start:stop
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_edge_case_rows_round_trip(spark, odd_docs, tmp_path, name):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    write_token_files(odd_docs, str(tmp_path), END_OF_TEXT_ID, tokenizer_path)
    rows = sorted(
        to_records(read_token_files(spark, str(tmp_path))), key=lambda row: row["start"]
    )
    encode = Tokenizer.from_file(tokenizer_path).encode
    expected = [
        (doc_id, [*encode(text or "").ids, END_OF_TEXT_ID], source)
        for doc_id, text, source in EDGE_CASE_ROWS
    ]
    assert sort_null_safe(
        (row["doc_id"], row["token_ids"], row["source"]) for row in rows
    ) == sort_null_safe(expected)
    assert [row["doc_id"] for row in rows] == [-5, *range(1, 10), 9, 2**62, None, None]
    assert [row["start"] for row in rows] == [
        0,
        *itertools.accumulate(row["n_tokens"] for row in rows[:-1]),
    ]
    assert {row["dotted.name"] for row in rows} == {"mine"}


def test_writes_empty_input_and_rejects_overwrite(spark, no_docs, tmp_path):
    write_token_files(no_docs, str(tmp_path), END_OF_TEXT_ID)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(Exception, match="already exists"):
        write_token_files(no_docs, str(tmp_path), END_OF_TEXT_ID)


def test_token_file_contents_returns_offsets_counts_and_checksums(
    spark, tiny_dir, library, sample_texts, tmp_path, either_size
):
    result_df = queries.token_file_contents(spark, tiny_dir, str(tmp_path))
    actual = index_by_key(result_df, "doc_id", "start", "n_tokens", "ids_crc32")
    assert actual.keys() == sample_texts.keys() and list(
        Path(tmp_path).glob("documents/*.parquet")
    )
    start = 0
    for doc_id, text in sample_texts.items():
        token_ids = [*library.encode(text, add_special_tokens=False).ids, 2]
        assert actual[doc_id] == (
            start,
            len(token_ids),
            zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
        )
        start += len(token_ids)
