"""Tests for year-partitioned and ticker-bucketed tables, and for row counts collected during writes."""

import logging
import uuid
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from openbell.jobs import analyse, ingest, prepare
from openbell.jobs.workspace import Workspace
from openbell.operators.tallies import Tally
from openbell.plans import listing_index, master, prices
from openbell.sources.store import SnapshotTable, YearPartitionedTable
from tests.support import (
    LARGE_DATA_CONFIG,
    DEFAULT_LISTING,
    assert_same_rows,
    index_by_key,
    configured,
    final_plan,
    write_input_folder,
    read_latest_version,
    timestamp_at_hour,
    run_duckdb_sql,
    table,
    write_raw,
)

IPO_DATES = {
    "A": date(2020, 5, 1),
    "B": date(2021, 1, 1),
    "C": date(2021, 12, 31),
    "D": None,
}


def count_spark_jobs(spark, action) -> int:
    """Run ``action`` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counted")
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


@pytest.fixture
def deals(spark):
    rows = [
        (ipo_date, ipo_date and ipo_date.year, ticker)
        for ticker, ipo_date in IPO_DATES.items()
    ]
    return table(spark, "ipo_date date; ipo_year int; ticker string", rows)


@pytest.mark.parametrize(
    "columns", [["ipo_date", "ipo_year", "ticker"], ["ticker", "ipo_date"]]
)
def test_single_year_read_skips_other_partitions(spark, tmp_path, deals, columns):
    df = deals.select(columns)
    partitioned_table = YearPartitionedTable(spark, str(tmp_path), dict(df.dtypes))
    assert (
        partitioned_table.replace(df.limit(0)).collect()
        == partitioned_table.read_only(2021).collect()
        == []
    )
    assert_same_rows(partitioned_table.replace(df), df)
    (other_year_file,) = Path(partitioned_table.current_folder()).glob(
        "ipo_year=2020/*.parquet"
    )
    other_year_file.write_text("Spoiled for the test: reading this would fail.")
    assert sorted(
        index_by_key(partitioned_table.read_only(2021), "ticker", "ipo_date")
    ) == ["B", "C"]


def test_year_filter_prunes_feature_table_partitions(features):
    assert "PartitionFilters: [isnotnull(ipo_year" in final_plan(
        features.where("ipo_year = 2021").select("ticker")
    )
    assert (
        len(features.inputFiles()) == features.select("ipo_year").distinct().count() > 1
    )


def test_report_mart_reads_only_requested_year_partitions(spark, tiny_dir, tmp_path):
    workspace = Workspace(spark, tiny_dir, str(tmp_path))
    expected_df = (
        workspace.run(prepare.build_feature_table)
        .where("ipo_year in (2020, 2021)")
        .groupBy("sector")
        .count()
    )
    (other_year_file,) = Path(workspace.features.current_folder()).glob(
        "ipo_year=2022/*.parquet"
    )
    other_year_file.write_text("Spoiled for the test: reading this would fail.")
    assert workspace.run(analyse.build_report_mart, years=[2021, 2020]).count() == 14
    actual_df = read_latest_version(spark, tmp_path / "reports_2020_2021/sector_counts")
    assert index_by_key(actual_df, "sector", "n_listings") == index_by_key(
        expected_df, "sector", "count"
    )
    assert not (tmp_path / "reports").exists()


def test_attachments_are_committed_atomically_with_rows(spark, tmp_path, deals):
    def make_note_writer(text):
        return lambda folder: table(spark, "note string", [(text,)]).write.parquet(
            f"{folder}/note"
        )

    snapshot_table = SnapshotTable(spark, str(tmp_path), dict(deals.dtypes))
    snapshot_table.replace(deals, attach=make_note_writer("first"))
    failing_df = deals.repartition(2).withColumn(
        "ticker", F.expr("string(raise_error('stopped'))")
    )
    with pytest.raises(Exception, match="stopped"):
        snapshot_table.replace(failing_df, attach=make_note_writer("second"))
    df, folder = snapshot_table.read_with_attachments()
    assert (df.count(), spark.read.parquet(f"{folder}/note").collect()) == (
        4,
        [("first",)],
    )


@pytest.mark.parametrize("n_rows", [0, 10])
def test_tally_triggers_no_extra_spark_jobs(spark, tmp_path, n_rows):
    def make_write_action(df):
        return lambda: SnapshotTable(spark, str(tmp_path), {"id": "bigint"}).replace(
            df.where("id < 5").distinct()
        )

    tally = Tally(
        {"even": F.col("id") % 2 == 0, "unknown": F.lit(None).cast("boolean")}
    )
    ids_df = spark.range(10).where(F.col("id") < n_rows)
    assert (
        count_spark_jobs(spark, make_write_action(tally.watch(ids_df)))
        == count_spark_jobs(spark, make_write_action(ids_df))
        > 0
    )
    assert count_spark_jobs(spark, lambda: str(tally)) == 0
    assert (tally.n_rows, tally.counts) == (n_rows, {"even": n_rows // 2, "unknown": 0})


def test_jobs_log_counts_without_extra_scan(spark, tmp_path, caplog):
    listings = [
        DEFAULT_LISTING,
        DEFAULT_LISTING | {"listing_id": 2, "ticker": "BB"},
        {"ticker": "CC", "offer_price": 1.0},
    ]
    bars = [
        {
            "ticker": "AA",
            "trade_date": DEFAULT_LISTING["ipo_date"],
            "close_price": 11.0,
            "fetched_at": timestamp_at_hour(1),
        }
    ]
    workspace = Workspace(
        spark, write_input_folder(tmp_path, listings=listings, price_bars=bars)
    )

    def count_price_metrics_jobs():
        # Disable AQE because its job count depends on the order in which stages finish.
        with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
            return count_spark_jobs(
                spark, lambda: workspace.run(ingest.listing_price_metrics)
            )

    n_jobs_without_logging = count_price_metrics_jobs()
    with caplog.at_level(logging.INFO, "openbell"):
        assert count_price_metrics_jobs() == n_jobs_without_logging
        workspace.run(prepare.clean_listings)
    assert "price status: ok 1, no_ipo_date_close 0, no_data 1" in caplog.text
    assert (
        "Dropped 1 of 3 listings: incomplete 1, no_ticker 0, no_ipo_date 1, no_offer_price 0"
        in caplog.text
    )


@pytest.fixture(scope="module")
def with_closes(spark, tiny_dir, tmp_path_factory):
    workspace = Workspace(spark, tiny_dir, str(tmp_path_factory.mktemp("with closes")))
    ingest.store_closes(workspace)
    return workspace


def test_bucketed_closes_give_same_results_as_raw_bars(spark, tiny_dir, with_closes):
    for catalog_table in spark.catalog.listTables(pattern="closes_*"):
        spark.sql(f"DROP TABLE {catalog_table.name}")
    deals_df = prices.filter_priced_deals(
        master.build_deals(with_closes.raw["listings"])
    )
    closes_df = with_closes.closes.read()
    expected = run_duckdb_sql(tiny_dir, "listing_price_windows")
    assert_same_rows(
        prices.stored_windows(deals_df, closes_df).select(expected.column_names),
        expected,
    )
    assert_same_rows(
        with_closes.run(ingest.listing_price_metrics),
        run_duckdb_sql(tiny_dir, "listing_price_metrics"),
    )

    buckets = [
        spark.read.parquet(str(path)).collect()
        for path in Path(with_closes.closes.path).glob("*/*.parquet")
    ]
    assert len(buckets) == 8 and all(bucket == sorted(bucket) for bucket in buckets)


def test_bucketed_closes_are_not_shuffled(spark, with_closes):
    with configured(spark, LARGE_DATA_CONFIG):
        deals_df = table(
            spark,
            "listing_id bigint; ticker string; ipo_date date; offer_price double",
            [DEFAULT_LISTING],
        )
        anchors_df = prices.with_anchor_bars(
            deals_df, with_closes.closes.read(), prices.stored_windows
        )
        for plan in map(
            final_plan,
            [
                anchors_df,
                listing_index.daily_returns(deals_df, with_closes.closes.read()),
            ],
        ):
            assert "Bucketed: true" in plan and plan.count("Exchange ") == 1
            assert "LocalTableScan" in plan.partition("Exchange ")[2].splitlines()[1]


def test_closes_table_is_rebuilt_when_price_bars_change(spark, tmp_path):
    workspace = Workspace(
        spark,
        write_input_folder(tmp_path / "in", listings=[DEFAULT_LISTING]),
        str(tmp_path / "out"),
    )
    assert ingest.load_or_build_closes(workspace).collect() == []
    bar = {
        "ticker": "AA",
        "trade_date": DEFAULT_LISTING["ipo_date"],
        "close_price": 12.0,
        "fetched_at": timestamp_at_hour(1),
    }
    write_raw(tmp_path / "in/price_bars.parquet", "price_bars", [bar])
    assert index_by_key(
        workspace.run(ingest.listing_price_metrics), "ticker", "first_day_close"
    ) == {"AA": 12}
    assert len(workspace.closes.superseded_folders()) == 1
