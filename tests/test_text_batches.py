"""Tests that Python UDFs receive text in small Arrow batches, regardless of partition size."""

import pandas as pd
import pyarrow as pa
import pytest

from openbell import session
from openbell.functions import markup, words
from openbell.jobs import ingest
from openbell.jobs.workspace import Workspace
from openbell.operators import terms
from openbell.plans import features
from openbell.queries import ingestion, reports
from tests.support import (
    DEFAULT_LISTING,
    configured,
    write_input_folder,
    timestamp_at_hour,
    measure_peak_memory,
)

ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Synthetic prospectus text.
BODY = "Risk factors abound. " * 50
TICKERS = [f"T{i}" for i in range(400)]


@pytest.fixture
def inputs(tmp_path):
    listings = [
        DEFAULT_LISTING | {"listing_id": i, "ticker": ticker}
        for i, ticker in enumerate(TICKERS)
    ]
    files = [
        {"file_name": f"{ticker}_2021-03-05.txt", "body": BODY} for ticker in TICKERS
    ]
    documents = [
        {
            "url": ticker,
            "fetched_at": timestamp_at_hour(1),
            "http_status": 200,
            "html": BODY,
        }
        for ticker in TICKERS
    ]
    return write_input_folder(
        tmp_path, listings=listings, prospectus_files=files, filing_documents=documents
    )


@pytest.fixture
def in_small_batches(spark, monkeypatch):
    """Yield a predicate that is true if the UDFs received at least one batch and none was oversized."""
    n_batches = spark.sparkContext.accumulator(0)
    n_oversized = spark.sparkContext.accumulator(0)
    split_words = words.split_words
    decoded_texts = markup._decoded_texts

    def record_batch(batch):
        n_batches.add(1)
        n_oversized.add(len(batch) > 3)
        return batch

    def decoded_texts_spy(batch: pd.Series) -> pd.Series:
        return decoded_texts(record_batch(batch))

    monkeypatch.setattr(markup, "_decoded_texts", decoded_texts_spy)
    for module in (words, terms):
        monkeypatch.setattr(
            module,
            "split_words",
            lambda batch, keep: split_words(record_batch(batch), keep),
        )
    monkeypatch.setattr(session, "BATCH_BYTES", 2 * len(BODY), raising=False)
    with configured(spark, {ARROW_BATCH_BYTES_SETTING: "1"}):
        spark.conf.unset(ARROW_BATCH_BYTES_SETTING)
        yield lambda: n_batches.value > n_oversized.value == 0


def test_user_configured_batch_size_is_preserved(spark, inputs):
    with configured(spark, {ARROW_BATCH_BYTES_SETTING: "123456"}):
        Workspace(spark, inputs).inputs()
        assert spark.conf.get(ARROW_BATCH_BYTES_SETTING) == "123456"


def test_extract_listing_texts_uses_small_batches(spark, inputs, in_small_batches):
    tables = Workspace(spark, inputs).inputs()
    filing_urls_df = tables["listings"].selectExpr(
        "ticker", "ipo_date", "ticker as url"
    )
    assert len(
        ingest._extract_listing_texts(
            filing_urls_df, tables["filing_documents"]
        ).collect()
    ) == 3 * len(TICKERS)
    assert in_small_batches()


def test_filing_sections_uses_small_batches(spark, inputs, in_small_batches):
    assert [
        row.risk_factors for row in ingestion.filing_sections(spark, inputs).collect()
    ] == ["abound."] * 400
    assert in_small_batches()


def test_text_features_use_small_batches(spark, inputs, in_small_batches):
    tables = Workspace(spark, inputs).inputs()
    assert features.measure_texts(tables["listings"], tables).vectors.count() == len(
        TICKERS
    )
    assert in_small_batches()


def test_filing_plain_text_uses_small_batches(spark, inputs, in_small_batches):
    assert [
        row.plain_text for row in ingestion.filing_plain_text(spark, inputs).collect()
    ] == [BODY.strip()] * 400
    assert in_small_batches()


def test_tone_decile_curves_uses_small_batches(spark, inputs, in_small_batches):
    reports.tone_decile_curves(spark, inputs).collect()
    assert in_small_batches()


def test_decoding_materializes_one_python_string_at_a_time():
    wide_char = "\N{CHART WITH UPWARDS TREND}"
    batch = pa.array(
        [None, *[f"\n{BODY}\t &amp;&#32; {wide_char}\n\n\n&lt;&nbsp;"] * 1000]
    )
    decoded, peak_bytes = measure_peak_memory(lambda: markup._decoded_texts(batch))
    assert decoded.to_pylist() == [None, *[f"{BODY}& {wide_char}\n\n<"] * 1000]
    assert peak_bytes < 2 * batch.nbytes
