"""Tests for streaming jobs under restarts, late-arriving data and micro-batch replay."""

import os
import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from openbell.sources.store import UpsertTable, PartitionOverwriteTable, SnapshotTable
from openbell.streaming import arrivals, catch_up
from tests.support import (
    assert_same_rows,
    index_by_key,
    configured,
    write_input_folder,
    run_duckdb_sql,
)

STREAMS = {
    "stream_latest_closes": ("price_bars", UpsertTable, "upsert"),
    "stream_listing_returns": ("price_bars", UpsertTable, "upsert"),
    "stream_calendar_ingest": ("calendar_pages", UpsertTable, "upsert"),
    "stream_prospectus_scores": (
        "prospectus_files",
        PartitionOverwriteTable,
        "replace_partition",
    ),
    "stream_trailing_listing_counts": ("listings", SnapshotTable, "replace"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_output_is_independent_of_restarts_and_arrival_order(
    spark, tiny_dir, tmp_path, monkeypatch, name
):
    source, table_class, write_method = STREAMS[name]
    source_dir = tmp_path / "in" / f"{source}.parquet"
    source_dir.mkdir(parents=True)
    for static_table in {"listings", "tone_dictionary"} - {source}:
        shutil.copy(Path(tiny_dir, f"{static_table}.parquet"), tmp_path / "in")
    source_table = pq.read_table(Path(tiny_dir, f"{source}.parquet"))
    batch_indexes = np.array_split(
        np.random.default_rng(0).permutation(len(source_table)), 2
    )

    def run_stream():
        return getattr(catch_up, name)(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )

    pq.write_table(source_table.take(batch_indexes[0]), source_dir / "first.parquet")
    assert run_stream().count() > 0

    original_write = getattr(table_class, write_method)

    def write_then_fail(*args):
        original_write(*args)
        raise InterruptedError

    pq.write_table(source_table.take(batch_indexes[1]), source_dir / "second.parquet")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(table_class, write_method, write_then_fail)
        run_stream()
    assert_same_rows(run_stream(), run_duckdb_sql(tiny_dir, name))


def test_new_text_files_are_scored_exactly_once_in_bounded_batches(spark, tmp_path):
    input_dir = write_input_folder(tmp_path / "in", prospectus_files=None)
    text_dir = tmp_path / "in/prospectus_files"
    text_dir.mkdir()

    def stream_word_counts():
        scores_df = catch_up.stream_prospectus_scores(
            spark, input_dir, str(tmp_path / "out")
        )
        return index_by_key(scores_df, "file_name", "word_count")

    (text_dir / "first.txt").write_text("One word. " * 500)
    assert stream_word_counts() == {"first.txt": 1000}
    for name, text in {
        "a b.txt": "Two words.",
        "old.txt": "A very old text.",
        "empty.txt": "",
    }.items():
        (text_dir / name).write_text(text)
    os.utime(text_dir / "old.txt", (0, 1))
    with configured(spark, {arrivals.MAX_BATCH_BYTES_SETTING: "20"}):
        assert (
            stream_word_counts()
            == stream_word_counts()
            == {"first.txt": 1000, "a b.txt": 2, "old.txt": 4, "empty.txt": 0}
        )
    assert (
        len(
            list(
                tmp_path.glob(
                    "out/streams/prospectus_scores/_checkpoint/commits/[0-9]*"
                )
            )
        )
        == 3
    )


def test_rows_appended_to_csv_are_ingested_incrementally(spark, tmp_path):
    def stream_closes(csv_text):
        (tmp_path / "price_bars.csv").write_text(csv_text)
        latest_df = catch_up.stream_latest_closes(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return index_by_key(latest_df, "ticker", "close_price")

    initial_csv = "ticker,date,close,fetched_at\nAA,2021-03-05,1,2021-03-06\nCC,2021-03-05,,2021-03-06\n"
    assert stream_closes(initial_csv) == {"AA": 1}
    assert stream_closes(
        initial_csv + "AA,2021-03-05,2,2021-03-07\nBB,2020-01-02,3,2020-01-03\n"
    ) == {"AA": 2, "BB": 3}
    assert (
        spark.read.parquet(str(tmp_path / "out/streams/inbox/price_bars")).count() == 4
    )
