"""Tests that repeated feature fits keep intermediate text data small and avoid redundant tokenization."""

from datetime import date

import numpy as np
import pytest

from openbell.functions import words
from openbell.jobs import analyse, prepare
from openbell.jobs.workspace import Workspace
from openbell.operators import terms
from openbell.plans import master, prospectuses
from openbell.sources.raw import RawTables
from tests.support import (
    DEFAULT_LISTING,
    assert_same_rows,
    measure_disk_bytes,
    write_input_folder,
    raw,
)


@pytest.fixture
def study(spark, tmp_path, monkeypatch):
    """Return three years of deals, their raw tables, and an accumulator counting tokenizations of the first year's risk factors."""
    tokenize_count = spark.sparkContext.accumulator(0)
    split_words = words.split_words

    def split_words_spy(texts, keep):
        tokenize_count.add(texts.to_pylist().count("risks"))
        return split_words(texts, keep)

    for module in (words, terms):
        monkeypatch.setattr(module, "split_words", split_words_spy)
    listings = [
        DEFAULT_LISTING | {"listing_id": year, "ipo_date": date(year, 3, 5)}
        for year in (2020, 2021, 2022)
    ]
    files = [{"file_name": "AA_2020-03-05_risk_factors.txt", "body": "risks"}]
    tables = RawTables(
        spark, write_input_folder(tmp_path, listings=listings, prospectus_files=files)
    )
    return (
        master.with_text_paths(
            master.build_deals(tables["listings"]), tables["prospectus_files"]
        ),
        tables,
        tokenize_count,
    )


def test_vectors_are_stored_and_joined_without_weights(spark):
    # Synthetic documents built from random tokens.
    token_ids = np.random.default_rng(5).integers(0, 1000, (400, 2000))
    rows = [
        {
            "file_name": f"T{i}_2021-03-05.txt",
            "body": " ".join(map("w{}".format, token_ids[i])),
        }
        for i in range(400)
    ]
    files_df = raw(spark, "prospectus_files", rows)
    listings_df = raw(
        spark,
        "listings",
        [DEFAULT_LISTING | {"listing_id": i, "ticker": f"T{i}"} for i in range(400)],
    )
    vocabulary = prospectuses.fit_corpus_vocabulary(
        listings_df, files_df, raw(spark, "stop_words", []), ngram_range=(1, 1)
    )

    def join_documents():
        prospectuses.compute_text_metrics(
            files_df, raw(spark, "tone_dictionary", []), vocabulary
        ).documents(listings_df)

    assert measure_disk_bytes(spark, join_documents) < 14 * sum(
        len(set(doc_token_ids)) for doc_token_ids in token_ids
    )


def test_hypothesis_report_tokenizes_once_for_both_feature_tables(spark, study):
    _, tables, tokenize_count = study
    assert analyse.hypothesis_test_report(spark, tables.folder).count() == 6
    assert tokenize_count.value == 1


def test_text_features_from_shared_scan_match_standalone_build(spark, tmp_path):
    # Synthetic prospectuses.
    bodies = {
        "AA": "risk of loss",
        "BB": "risk of growth",
        "CC": "growth and loss and loss",
    }
    listings = [
        DEFAULT_LISTING | {"listing_id": i, "ticker": ticker}
        for i, ticker in enumerate([*bodies, "DD"])
    ]
    files = [
        {"file_name": f"{ticker}_2021-03-05.txt", "body": body}
        for ticker, body in bodies.items()
    ]
    input_dir = write_input_folder(tmp_path, listings=listings, prospectus_files=files)
    _, text_features_df = prepare.load_or_build_feature_tables(
        Workspace(spark, input_dir)
    )
    assert text_features_df.where("prospectus_uniqueness > 0").count() == 3
    assert_same_rows(
        text_features_df, prepare.build_text_feature_table(spark, input_dir)
    )
