"""Tests for reading large and malformed CSV files. The malformed lines are synthetic."""

import csv
from datetime import date
from random import Random

import pytest

from openbell.jobs import ingest, screen
from openbell.jobs.workspace import Workspace
from openbell.sources.delimited import read_csv_lines
from openbell.sources.raw import SPLIT_CSV_SETTING, MissingInputError, RawTables
from tests.support import (
    index_by_key,
    configured,
    final_plan,
    read_latest_version,
    to_records,
)

SCHEMA = {
    "listing_id": "bigint",
    "ticker": "string",
    "ipo_date": "date",
    "offer_price": "double",
}
HEADER = "Listing_ID,ticker,IPODate,offer_price"
SMALL_SPLITS_CONFIG = {"spark.sql.files.maxPartitionBytes": "4096"}

VALID_LINES = {
    '1," a,""b""\\",2021-02-28,1.0E7': (1, ' a,"b"\\', date(2021, 2, 28), 1e7),
    "2,NULL,,": (2, "NULL", None, None),
    '3,"","2020-02-29","-.5"': (3, None, date(2020, 2, 29), -0.5),
    ',5" disk,,': (None, '5" disk', None, None),
}
MALFORMED_LINES = {
    "10,A,2021-02-28": (10, "wrong_width"),
    "11,A,2021-02-30,1,x": (11, "wrong_width"),
    "": (None, "wrong_width"),
    "12,A,2021-02-30,1": (12, "bad_value"),
    "13,A,2021,1": (13, "bad_value"),
    "14,A,,$14-$16": (14, "bad_value"),
    "15,A,,NaN": (15, "bad_value"),
    "16,A,,1e999": (16, "bad_value"),
    '17,"never closed,,1': (17, "bad_value"),
    "1.8,A,,": (None, "bad_value"),
}


def test_validates_each_line_independently(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "\r\n".join(["﻿" + HEADER, *MALFORMED_LINES, *VALID_LINES])
    )
    actual = [
        tuple(row)
        for row in read_csv_lines(spark, str(tmp_path / "a.csv"), SCHEMA).collect()
    ]
    malformed_rows = [
        (key, None, None, None, status, line)
        for line, (key, status) in MALFORMED_LINES.items()
    ]
    assert actual == malformed_rows + [
        (*values, "ok", None) for values in VALID_LINES.values()
    ]


def test_quarantines_invalid_utf8_with_original_bytes(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(HEADER.encode() + b"\n1,Soci\xe9t\xe9,,\n")
    result_df = read_csv_lines(spark, str(tmp_path / "a.csv"), SCHEMA).selectExpr(
        "status", "binary(corrupt_record)"
    )
    assert result_df.collect() == [("bad_value", b"1,Soci\xe9t\xe9,,")]


@pytest.mark.parametrize("text", ["", HEADER])
def test_empty_or_header_only_file_returns_no_rows(spark, tmp_path, text):
    (tmp_path / "listings.csv").write_text(text)
    assert screen.load_csv_input(spark, str(tmp_path)).collect() == []


def test_reads_directory_and_rejects_mismatched_headers(spark, tmp_path):
    for file_name, listing_ids in {
        "a.csv": range(1000),
        "b.csv": range(1000, 1003),
    }.items():
        (tmp_path / file_name).write_text(
            "\n".join(["listing_id,offer_price", *[f"{i},10" for i in listing_ids]])
        )
    (tmp_path / "empty.csv").touch()
    with configured(spark, SMALL_SPLITS_CONFIG):
        prices = index_by_key(
            read_csv_lines(spark, str(tmp_path), SCHEMA), "listing_id", "offer_price"
        )
    assert prices == dict.fromkeys(range(1003), 10)
    (tmp_path / "swapped.csv").write_text("offer_price,listing_id\n10,1003")
    with pytest.raises(ValueError, match="offer_price,listing_id"):
        read_csv_lines(spark, str(tmp_path), SCHEMA)


def test_splits_large_file_across_partitions(spark, tmp_path):
    rng = Random(2)
    tickers = {
        i: "".join(rng.choices("\",\\ '#\té📈A", k=rng.randint(1, 12)))
        for i in range(2000)
    }
    tickers[7] = '"",' * 50_000
    with open(tmp_path / "listings.csv", "w", newline="") as file:
        csv.writer(file).writerows([("listing_id", "ticker"), *tickers.items()])
    with configured(spark, SMALL_SPLITS_CONFIG):
        lines_df = read_csv_lines(spark, str(tmp_path / "listings.csv"), SCHEMA)
        assert lines_df.rdd.getNumPartitions() > 20 and "Exchange" not in final_plan(
            lines_df
        )
        assert index_by_key(lines_df, "listing_id", "ticker") == tickers
        assert RawTables(spark, str(tmp_path))["listings"].rdd.getNumPartitions() == 1
    with configured(spark, SMALL_SPLITS_CONFIG | {SPLIT_CSV_SETTING: "true"}):
        listings_df = RawTables(spark, str(tmp_path))["listings"]
        assert listings_df.rdd.getNumPartitions() > 20
        assert index_by_key(listings_df, "listing_id", "ticker") == tickers


def test_load_partitions_and_counts_by_status_and_replaces_previous_load(
    spark, tmp_path
):
    for lines in (["99,earlier,,"], [*VALID_LINES, *MALFORMED_LINES]):
        (tmp_path / "listings.csv").write_text("\n".join([HEADER, *lines]))
        screen.load_csv_input(spark, str(tmp_path), str(tmp_path / "out"))
    loaded_df = read_latest_version(spark, tmp_path / "out/loaded/listings")
    assert {
        tuple(row) for row in loaded_df.where("status = 'ok'").select(*SCHEMA).collect()
    } == set(VALID_LINES.values())
    assert {
        row["corrupt_record"] for row in to_records(loaded_df.where("status != 'ok'"))
    } == set(MALFORMED_LINES)
    counts = index_by_key(
        read_latest_version(spark, tmp_path / "out/loaded/listings_status_counts"),
        "status",
        "n_lines",
    )
    assert counts == {"ok": 4, "wrong_width": 3, "bad_value": 7}
    assert {path.split("/")[-2] for path in loaded_df.inputFiles()} == {
        f"status={status}" for status in counts
    }
    with pytest.raises(MissingInputError):
        screen.load_csv_input(spark, str(tmp_path), table="price_bars")


def test_downstream_jobs_read_valid_loaded_rows_until_source_changes(spark, tmp_path):
    (tmp_path / "listings.csv").write_text(
        "ticker,ipo_date,offer_price\nAA,2021-03-05,10\nAA,2021-03-05,20"
    )
    bars = [
        "ticker,date,close,fetched_at",
        "AA,2021-03-05,11,2021-03-06 01:00:00",
        "AA,2021-03-05,1,2021-03-07,5",
    ]
    (tmp_path / "price_bars.csv").write_text("\n".join(bars))
    workspace = Workspace(spark, str(tmp_path), str(tmp_path / "out"))

    def compute_first_day_metrics():
        return index_by_key(
            workspace.run(ingest.listing_price_metrics),
            "ticker",
            "first_day_close",
            "underpricing",
        )

    assert compute_first_day_metrics() == {"AA": (1, -0.9)}
    for table_name in ("listings", "price_bars"):
        workspace.run(screen.load_csv_input, table=table_name)
        assert "FileScan parquet" in final_plan(workspace.inputs()[table_name])
    assert compute_first_day_metrics() == {"AA": (11, 0.1)}
    (tmp_path / "price_bars.csv").write_text(
        "\n".join([bars[0], "AA,2021-03-05,12,2021-03-08 01:00:00"])
    )
    assert compute_first_day_metrics() == {"AA": (12, 0.2)}


def test_generated_ids_preserve_line_order_across_partitions(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "\n".join(["ticker,offer_price", *[f"AA,{i}" for i in range(5000)]])
    )
    with configured(spark, SMALL_SPLITS_CONFIG):
        prices = index_by_key(
            read_csv_lines(spark, str(tmp_path / "a.csv"), SCHEMA),
            "listing_id",
            "offer_price",
        )
    assert [prices[key] for key in sorted(prices)] == list(range(5000))
