"""Tests for batch job outputs, idempotency and recovery after interruption."""

import itertools
import logging
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from openbell import cli
from openbell.jobs import analyse, ingest, prepare, study
from openbell.jobs.workspace import Workspace
from openbell.plans import hypotheses
from openbell.plans.features import FEATURES_SCHEMA
from openbell.queries import reports
from openbell.sources.raw import MissingInputError
from tests.support import (
    LARGE_DATA_CONFIG,
    DEFAULT_LISTING,
    assert_same_rows,
    index_by_key,
    configured,
    write_input_folder,
    read_latest_version,
    to_records,
    run_duckdb_sql,
    write_raw,
)

PAGE_TEMPLATE = "<table><thead><tr><th>Symbol</th><th>Date</th><th>Price</th></tr></thead>{}</table>"


def make_calendar_page(**prices):
    rows = "".join(
        f"<tr><td>{ticker}</td><td>2021-03-05</td><td>{price}</td></tr>"
        for ticker, price in prices.items()
    )
    return [{"page_id": 1, "scrape_year": 2021, "html": PAGE_TEMPLATE.format(rows)}]


def test_master_merge_retains_listings_and_picks_up_new_files(spark, tmp_path):
    input_dir = write_input_folder(tmp_path / "in", listings=[DEFAULT_LISTING])
    output_dir = str(tmp_path / "out")
    initial_records = to_records(
        prepare.merge_master_listings(spark, input_dir, output_dir)
    )
    write_raw(tmp_path / "in/listings.parquet", "listings", [])
    assert (
        to_records(prepare.merge_master_listings(spark, input_dir, output_dir))
        == initial_records
    )

    new_files = [{"file_name": "AA_2021-03-05_risk_factors.txt", "body": ""}]
    write_raw(tmp_path / "in/prospectus_files.parquet", "prospectus_files", new_files)
    assert index_by_key(
        prepare.merge_master_listings(spark, input_dir, output_dir),
        "ticker",
        "mda_path",
    ) == {"AA": "AA_2021-03-05_mda.txt"}


def test_calendar_refresh_preserves_master_corrections(spark, tmp_path):
    input_dir = write_input_folder(
        tmp_path / "in",
        listings=[DEFAULT_LISTING],
        calendar_pages=make_calendar_page(BB=2),
    )
    workspace = Workspace(spark, input_dir, str(tmp_path / "out"))

    def merge_and_get_prices(*upstream_jobs):
        *_, merged_df = map(
            workspace.run, [*upstream_jobs, prepare.merge_master_listings]
        )
        return index_by_key(merged_df, "ticker", "offer_price")

    def update_offer_price(ticker, price):
        corrected_price = F.when(F.col("ticker") == ticker, price).otherwise(
            F.col("offer_price")
        )
        workspace.master.replace(
            workspace.master.read().withColumn("offer_price", corrected_price)
        )

    assert merge_and_get_prices(ingest.merge_calendar_refresh) == {"AA": 10, "BB": 2}
    update_offer_price("BB", 3)
    assert merge_and_get_prices() == {"AA": 10, "BB": 3}
    write_raw(
        tmp_path / "in/calendar_pages.parquet",
        "calendar_pages",
        make_calendar_page(CC=4),
    )
    workspace.run(ingest.merge_calendar_refresh)
    workspace.run(ingest.merge_calendar_refresh)
    update_offer_price("AA", 11)
    assert merge_and_get_prices() == {"AA": 11, "BB": 3, "CC": 4}


def test_feature_rebuild_after_input_changes_matches_fresh_build(
    spark, tiny_dir, tmp_path
):
    input_dir = str(
        shutil.copytree(tiny_dir, tmp_path / "in", copy_function=shutil.copyfile)
    )
    rerun_workspace, fresh_workspace = (
        Workspace(spark, input_dir, str(tmp_path / name)) for name in ("rerun", "fresh")
    )
    initial_df = rerun_workspace.run(prepare.build_feature_table, lookback=5)
    closes = to_records(pq.read_table(f"{tiny_dir}/index_closes.parquet"))
    write_raw(tmp_path / "in/index_closes.parquet", "index_closes", closes[::2])
    for workspace in (rerun_workspace, fresh_workspace):
        workspace.run(ingest.attach_filings)
    rebuilt_df = prepare.load_or_build_features(rerun_workspace)
    assert_same_rows(
        rebuilt_df, fresh_workspace.run(prepare.build_feature_table, lookback=5)
    )
    assert (
        rebuilt_df.dropna(subset=["word_count"]).count()
        > initial_df.dropna(subset=["word_count"]).count()
    )
    assert (
        prepare.load_or_build_features(rerun_workspace).inputFiles()
        == rebuilt_df.inputFiles()
    )


def test_logged_value_counts_are_not_truncated(spark, caplog):
    with caplog.at_level(logging.INFO, "openbell"):
        ingest.log_value_counts(
            spark.range(120).selectExpr("concat('group', id) as name"), "name", "Counts"
        )
    assert all(f"group{i} 1" in caplog.text for i in range(120))


def test_calendar_merge_is_idempotent(spark, tiny_dir, tmp_path):
    first_df = ingest.merge_calendar_refresh(spark, tiny_dir, str(tmp_path))
    second_df = ingest.merge_calendar_refresh(spark, tiny_dir, str(tmp_path))
    assert first_df.where("change = 'inserted'").count() > 0
    assert set(index_by_key(second_df, "listing_id", "change").values()) == {
        "unchanged"
    }
    assert_same_rows(
        second_df.drop("listing_id", "change"), first_df.drop("listing_id", "change")
    )


def test_attach_filings_reuses_cached_texts_unless_forced(spark, tiny_dir, tmp_path):
    def run_job(**options):
        statuses = index_by_key(
            ingest.attach_filings(spark, tiny_dir, str(tmp_path), **options),
            "listing_id",
            "status",
        )
        stored_df = Workspace(spark, tiny_dir, str(tmp_path)).inputs()[
            "prospectus_files"
        ]
        return statuses, index_by_key(stored_df, "file_name", "body")

    initial_statuses, texts = run_job()
    assert "ok" in initial_statuses.values()
    assert run_job() == (
        {
            key: status.replace("ok", "cached")
            for key, status in initial_statuses.items()
        },
        texts,
    )
    forced_statuses, _ = run_job(force=True, max_listings=50)
    assert len(forced_statuses) == 50
    assert "cached" not in forced_statuses.values()


def test_features_build_without_optional_inputs(spark, tmp_path, caplog):
    missing_tables = dict.fromkeys(
        ["index_closes", "underwriter_ranks", "sector_rules", "stop_words"]
    )
    input_dir = write_input_folder(
        tmp_path, listings=[DEFAULT_LISTING], **missing_tables
    )
    with caplog.at_level(logging.INFO, "openbell"):
        features_df = prepare.build_feature_table(spark, input_dir)
    assert dict(features_df.dtypes) == FEATURES_SCHEMA
    assert index_by_key(
        features_df,
        "ticker",
        "vix_at_pricing",
        "underwriter_rank",
        "word_count",
        "hot_market_dummy",
    ) == {"AA": (None, None, None, 1)}
    for message in (
        *[f"{name} is missing" for name in missing_tables],
        "Dropped 0",
        "Industrials 1",
        "[0.05,",
    ):
        assert message in caplog.text


def test_readability_report_requires_only_listings_and_prospectus_files(
    spark, tiny_dir, tmp_path
):
    for name in ("listings", "prospectus_files"):
        shutil.copy(f"{tiny_dir}/{name}.parquet", tmp_path)
    assert_same_rows(
        reports.fog_decile_curve(spark, str(tmp_path)),
        run_duckdb_sql(tiny_dir, "fog_decile_curve"),
    )


def test_master_can_be_bootstrapped_from_calendar_pages(spark, tmp_path):
    html = "<table><thead><tr><th>Symbol</th><th>Date</th></tr></thead><tr><td>aa</td><td>2021-03-05</td></tr></table>"
    pages = [{"page_id": 1, "scrape_year": 2021, "html": html}]
    input_dir = write_input_folder(
        tmp_path / "in", calendar_pages=pages, listings=None, prospectus_files=None
    )
    ingest.merge_calendar_refresh(spark, input_dir, str(tmp_path / "out"))
    master_df = prepare.merge_master_listings(spark, input_dir, str(tmp_path / "out"))
    assert index_by_key(master_df, "listing_id", "ticker") == {1: "AA"}


def test_features_are_unaffected_by_duplicate_reordered_and_null_rows(
    spark, tiny_dir, tmp_path
):
    def read_reversed(name):
        return to_records(pq.read_table(f"{tiny_dir}/{name}.parquet"))[::-1]

    amended_listings = [
        row | {"listing_id": row["listing_id"] + 10**9, "offer_price": 1.0}
        for row in read_reversed("listings")
    ]
    input_dir = write_input_folder(
        tmp_path,
        listings=[*amended_listings, *read_reversed("listings"), {"listing_id": 0}],
        **{
            name: [*read_reversed(name), {}, *read_reversed(name)]
            for name in ("index_closes", "underwriter_ranks", "tone_dictionary")
        },
        **{
            name: read_reversed(name)
            for name in ("prospectus_files", "sector_rules", "stop_words")
        },
    )
    with configured(spark, LARGE_DATA_CONFIG):
        assert_same_rows(
            prepare.build_feature_table(spark, input_dir),
            run_duckdb_sql(tiny_dir, "build_feature_table"),
        )


def test_features_require_tone_dictionary(spark, tmp_path):
    with pytest.raises(MissingInputError, match="tone_dictionary"):
        prepare.build_feature_table(
            spark,
            write_input_folder(
                tmp_path, listings=[DEFAULT_LISTING], tone_dictionary=None
            ),
        )


@pytest.mark.usefixtures("text_features")
def test_hypothesis_report_matches_individual_tests(
    spark, small_dir, study_dir, features
):
    results_df = analyse.hypothesis_test_report(spark, small_dir, study_dir)
    actual = index_by_key(
        results_df, "hypothesis", "n", "statistic", "effect_size", "ci_low"
    )
    tech_result = hypotheses.run_tech_returns_test(features).first()
    hot_market_result = hypotheses.run_hot_market_test(features).first()
    assert actual["H1"] == (
        features.count(),
        tech_result.statistic,
        tech_result.effect_size,
        None,
    )
    assert actual["H2"] == (
        features.count(),
        hot_market_result.statistic,
        None,
        hot_market_result.ci_low,
    )
    assert all(statistic is not None for _, statistic, *_ in actual.values())
    report = "".join(
        path.read_text() for path in Path(study_dir).glob("hypotheses/report/*/*.txt")
    )
    assert report.count("Decision") == 6


@pytest.fixture(scope="module")
def unbroken(spark, tiny_dir, tmp_path_factory):
    """Return the stage counts and feature table from an uninterrupted study run."""
    output_dir = tmp_path_factory.mktemp("unbroken")
    return study.run_study_end_to_end(
        spark, tiny_dir, str(output_dir)
    ), read_latest_version(spark, output_dir / "features")


def test_downstream_stages_include_new_listings_and_texts(tiny_dir, tmp_path, unbroken):
    extended_dir = str(
        shutil.copytree(tiny_dir, tmp_path / "in", copy_function=shutil.copyfile)
    )
    refreshed_listings = sorted(
        to_records(run_duckdb_sql(tiny_dir, "merge_calendar_refresh")),
        key=lambda row: str(row["ipo_date"]),
    )
    new_ids = itertools.count(
        max(row["listing_id"] or 0 for row in refreshed_listings) + 1
    )
    for row in sorted(refreshed_listings, key=lambda row: row["ticker"]):
        row["listing_id"] = row["listing_id"] or next(new_ids)
    write_raw(tmp_path / "in/listings.parquet", "listings", refreshed_listings)

    files = {
        row["file_name"]: row["body"]
        for row in to_records(pq.read_table(f"{tiny_dir}/prospectus_files.parquet"))
    }
    full_texts = {
        row["url"]: row["plain_text"]
        for row in to_records(run_duckdb_sql(extended_dir, "filing_plain_text"))
    }
    sections = {
        row["url"]: row
        for row in to_records(run_duckdb_sql(extended_dir, "filing_sections"))
    }
    for row in to_records(run_duckdb_sql(extended_dir, "latest_filing_before_listing")):
        stem, url = f"{row['ticker']}_{row['ipo_date']}", row["url"]
        if f"{stem}.txt" not in files and url in full_texts:
            files[f"{stem}.txt"] = full_texts[url]
            files |= {
                f"{stem}_{name}.txt": sections[url][name]
                for name in ("risk_factors", "mda")
            }
    file_records = [{"file_name": name, "body": body} for name, body in files.items()]
    write_raw(
        tmp_path / "in/prospectus_files.parquet", "prospectus_files", file_records
    )

    counts_df, features_df = unbroken
    assert sorted(features_df.columns) == sorted(FEATURES_SCHEMA)
    assert_same_rows(
        features_df.select(*FEATURES_SCHEMA),
        run_duckdb_sql(extended_dir, "build_feature_table"),
    )
    counts_by_stage = index_by_key(counts_df, "stage", "row_count", "rows_with_text")
    for stage, job in [
        ("filings", "attach_filings"),
        ("master", "merge_master_listings"),
        ("clean", "clean_listings"),
    ]:
        paths = run_duckdb_sql(extended_dir, job)["full_text_path"]
        assert counts_by_stage[stage] == (len(paths), len(paths.drop_null()))
    assert counts_by_stage["prices"] == (
        len(run_duckdb_sql(extended_dir, "listing_price_metrics")),
        None,
    )


def test_resumed_study_matches_uninterrupted_run(
    spark, tiny_dir, tmp_path, monkeypatch, unbroken
):
    counts_df, features_df = unbroken

    def interrupt_after_write(*args):
        ingest.attach_filings(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setitem(study.STAGES, "filings", interrupt_after_write)
        study.run_study_end_to_end(spark, tiny_dir, str(tmp_path / "resumed"))
    assert_same_rows(
        study.run_study_end_to_end(spark, tiny_dir, str(tmp_path / "resumed")),
        counts_df,
    )
    assert_same_rows(
        read_latest_version(spark, tmp_path / "resumed/features"), features_df
    )
    assert len(list(tmp_path.glob("resumed/calendar/version-*"))) == 1


def test_cli_runs_jobs_and_queries(
    spark, tiny_dir, tmp_path, monkeypatch, capsys, caplog
):
    monkeypatch.setattr(cli, "get_session", lambda master, settings: spark)
    path_args = ["--input", tiny_dir, "--output", str(tmp_path)]
    with caplog.at_level(logging.INFO, "openbell"):
        cli.main(["listing_price_metrics", *path_args, "--max-listings", "5"])
        cli.main(["year_month_volume", *path_args])
    assert spark.read.csv(str(tmp_path / "price_metrics/*"), header=True).count() == 5
    assert_same_rows(
        read_latest_version(spark, tmp_path / "year_month_volume"),
        run_duckdb_sql(tiny_dir, "year_month_volume"),
    )
    assert "n_jan" in capsys.readouterr().out
    assert "per price status" in caplog.text
    with pytest.raises(SystemExit, match="listings is missing"):
        cli.main(
            [
                "year_month_volume",
                "--input",
                str(tmp_path),
                "--conf",
                "spark.sql.shuffle.partitions=8",
            ]
        )
