"""Tests that each task uses one Python worker, so an executor never has more workers than cores."""

import os
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.accumulators import AccumulatorParam

from openbell.functions import markup
from openbell.jobs import ingest, restate
from openbell.jobs.workspace import Workspace
from tests.support import (
    DEFAULT_LISTING,
    index_by_key,
    write_input_folder,
    timestamp_at_hour,
    table,
)

# Synthetic calendar page.
PAGE_HTML = (
    "<table><thead><tr><th>Symbol</th><th>IPO&#32;Date</th><th>Company</th></tr></thead>"
    "<tr><td><a>BB</a></td><td>2022-04-06</td><td>Bell &amp; Bow</td></tr>"
    "<tr><td>CC</td><td>2022-04-06</td><td></td></tr></table>"
)
EXPECTED_COMPANY_NAMES = {"BB": "Bell & Bow", "CC": None}


class SetUnionAccumulatorParam(AccumulatorParam):
    def zero(self, value):
        return set()

    def addInPlace(self, left, right):
        return left | right


@pytest.fixture
def workspace(spark, tmp_path):
    pages = [
        {
            "page_id": 1,
            "scrape_year": 2022,
            "url": "page",
            "fetched_at": timestamp_at_hour(1),
            "html": PAGE_HTML,
        }
    ]
    input_dir = write_input_folder(
        tmp_path / "in", listings=[DEFAULT_LISTING], calendar_pages=pages
    )
    return Workspace(spark, input_dir, str(tmp_path / "out"))


@pytest.fixture
def workers_per_task(spark, monkeypatch):
    """Return a callable that reports the maximum number of Python workers any task used to decode cells."""
    task_pids = spark.sparkContext.accumulator(set(), SetUnionAccumulatorParam())
    original_visible_texts = markup._visible_texts

    def visible_texts_spy(batch):
        task_pids.add({(TaskContext.get().taskAttemptId(), os.getpid())})
        return original_visible_texts(batch)

    monkeypatch.setattr(markup, "_visible_texts", visible_texts_spy)
    return lambda: max(Counter(task_id for task_id, _ in task_pids.value).values())


def test_listing_calendar_uses_one_worker_per_task(workspace, workers_per_task):
    assert (
        index_by_key(
            workspace.run(ingest.build_listing_calendar), "ticker", "company_name"
        )
        == EXPECTED_COMPANY_NAMES
    )
    assert workers_per_task() == 1


def test_extracted_rows_stay_aligned_with_null_and_empty_tables(spark):
    rows_html = "<tr><th>a</th></tr><tr><td> a </td><td></td><td><b>a</b>&lt;</td></tr><tr></tr><tr><td> a </td>"
    html_df = table(
        spark,
        "no int; html string",
        [(1, None), (2, rows_html), (3, ""), (4, None), (5, "<tr><td>b")],
    )
    decoded_df = html_df.coalesce(1).select(
        "no", markup.extract_row_texts("html", "td").alias("rows")
    )
    assert index_by_key(decoded_df, "no", "rows") == {
        1: None,
        2: [[], ["a", "", "a<"], [], ["a"]],
        3: [],
        4: None,
        5: [["b"]],
    }


def test_restatement_deals_use_one_worker_per_task(workspace, workers_per_task):
    assert index_by_key(
        restate._build_version_deals(workspace.inputs(), "new"),
        "ticker",
        "company_name",
    ) == EXPECTED_COMPANY_NAMES | {"AA": None}
    assert workers_per_task() == 1
