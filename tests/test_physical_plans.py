"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from openbell.functions import words
from openbell.jobs import ingest
from openbell.operators import joins, terms, uniqueness
from openbell.plans import (
    calendar,
    features,
    filings,
    market,
    master,
    prices,
    prospectuses,
    tone,
)
from openbell.sources.raw import RawTables
from openbell.streaming import writers
from tests.support import (
    DEFAULT_LISTING,
    index_by_key,
    configured,
    final_plan,
    write_input_folder,
    table,
)

SHUFFLE_MARKER = "- Exchange "


@pytest.fixture
def scan(spark, tiny_dir):
    """Yield a reader that mimics tables with more splits than cores: plain scans, with auto-broadcast disabled."""
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    ):
        yield lambda name: spark.read.parquet(f"{tiny_dir}/{name}.parquet")


def get_operators_below_python(plan: str) -> str:
    """Return the operators between the plan's only ArrowEvalPython node and its input scan."""
    _, subplan = plan.split("ArrowEvalPython")
    return subplan.partition("FileScan")[0]


def test_deduplication_prunes_unused_columns(scan):
    plan = final_plan(master.build_deals(scan("listings")).select("underpricing"))
    scanned_cols = re.findall(r"(\w+):", plan.partition("ReadSchema: ")[2])
    assert set(scanned_cols) == {
        "listing_id",
        "ticker",
        "ipo_date",
        "first_day_return_pct",
    }


def test_index_filters_are_pushed_down(scan):
    pushed_filters = final_plan(
        market.build_daily_series(scan("index_closes"))
    ).partition("PushedFilters")[2]
    assert (
        "In(symbol" in pushed_filters
        and "GreaterThanOrEqual(trade_date" in pushed_filters
    )


def test_calendar_rows_are_parsed_without_shuffle(scan):
    assert SHUFFLE_MARKER not in final_plan(
        calendar.parse_calendar_rows(scan("calendar_pages"))
    )


def test_bars_are_partially_aggregated_before_shuffle(scan):
    assert (
        "partial_max"
        in final_plan(prices.latest_closes(scan("price_bars"))).partition(
            SHUFFLE_MARKER
        )[2]
    )


def test_texts_are_scored_once_before_any_shuffle(scan):
    plan = final_plan(
        tone.compute_text_scores(scan("prospectus_files"), scan("tone_dictionary"))
    )
    assert SHUFFLE_MARKER not in get_operators_below_python(plan)
    assert "BroadcastHashJoin" in plan


def test_texts_are_vectorised_once_before_any_shuffle(scan):
    listings_df = master.build_deals(scan("listings"))
    plan = final_plan(
        prospectuses.term_weights(
            listings_df, scan("prospectus_files"), scan("stop_words")
        )
    )
    assert SHUFFLE_MARKER not in get_operators_below_python(plan)


@pytest.mark.parametrize(
    ("columns", "passes"),
    [
        (features.FEATURES_SCHEMA, {"full": 2, "risk": 1, "mda": 1}),
        (["gunning_fog"], {"mda": 1}),
    ],
)
def test_features_tokenise_only_required_sections_at_most_twice(
    spark, tmp_path, monkeypatch, columns, passes
):
    counters = {
        body: spark.sparkContext.accumulator(0) for body in ("full", "risk", "mda")
    }
    original_split_words = words.split_words

    def split_words_spy(texts, keep):
        for body in texts.to_pylist():
            counters[body].add(1)
        return original_split_words(texts, keep)

    for module in (words, terms):
        monkeypatch.setattr(module, "split_words", split_words_spy)
    suffixes = {"full": "", "risk": "_risk_factors", "mda": "_mda"}
    files = [
        {"file_name": f"AA_2021-03-05{suffix}.txt", "body": body}
        for body, suffix in suffixes.items()
    ]
    tables = RawTables(
        spark,
        write_input_folder(
            tmp_path, listings=[DEFAULT_LISTING], prospectus_files=files
        ),
    )
    features.build_feature_table(tables, columns).collect()
    assert {
        body: counter.value for body, counter in counters.items() if counter.value
    } == passes


def test_filings_are_shuffled_once_and_never_checkpointed(
    spark, scan, monkeypatch, either_size
):
    checkpointed_cols = []
    original_checkpoint = joins.checkpoint
    monkeypatch.setattr(
        joins,
        "checkpoint",
        lambda df: checkpointed_cols.extend(df.columns) or original_checkpoint(df),
    )
    listings_df = scan("filing_documents").selectExpr(
        "'AA' as ticker", "date '2021-03-05' as ipo_date", "url"
    )
    plan = final_plan(
        ingest._extract_listing_texts(listings_df, scan("filing_documents"))
    )
    assert set(checkpointed_cols) == {"ticker", "ipo_date", "url"}
    assert (
        plan.partition("FileScan")[0].count(SHUFFLE_MARKER)
        == plan.count("FileScan")
        == 1
    )


def test_superseded_downloads_are_never_parsed(scan):
    plan = final_plan(
        filings.extract_plain_text(
            filings.get_latest_downloads(scan("filing_documents"))
        )
    )
    assert "WindowGroupLimit" in get_operators_below_python(plan)


def test_filing_is_decoded_once_and_split_into_sections_in_one_python_worker(scan):
    texts_df = filings.extract_plain_text(
        filings.get_latest_downloads(scan("filing_documents"))
    )
    plan = final_plan(
        filings.with_sections(texts_df).select("url", *filings.SECTION_PATTERNS)
    )
    assert plan.count("ArrowEvalPython") == plan.count("regexp_replace") == 1


def test_only_small_text_tables_are_repartitioned(spark, tiny_dir):
    tables = RawTables(spark, tiny_dir)
    assert (
        tables["prospectus_files"].rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "256"}):
        assert SHUFFLE_MARKER not in final_plan(tables["prospectus_files"])


def test_anchor_bars_use_hash_aggregate(scan):
    deals_df = master.build_deals(scan("listings")).select(*prices.LISTING_KEY_SCHEMA)
    plan = final_plan(prices.with_anchor_bars(deals_df, scan("price_bars")))
    assert (
        "HashAggregate(keys=[listing_id" in plan
        and "SortAggregate(key=[listing_id" not in plan
    )


def test_return_reconciliation_avoids_sort_aggregate_by_listing(scan):
    metrics_df = prices.price_metrics(
        master.build_deals(scan("listings")), scan("price_bars")
    )
    assert "SortAggregate(key=[listing_id" not in final_plan(
        prices.reconcile_returns(metrics_df)
    )


def test_stored_closes_are_sorted_only_after_shuffle(spark, scan, tmp_path):
    closes_table = writers.get_closes_table(spark, str(tmp_path))
    bars_df = scan("price_bars").where("month(trade_date) = 3")
    closes_table.upsert(bars_df)
    closes_table.upsert(bars_df)
    post_shuffle, _, pre_shuffle = final_plan(closes_table.read()).partition(
        SHUFFLE_MARKER
    )
    assert "Sort" in post_shuffle and "Sort" not in pre_shuffle
    assert sorted(closes_table.read().collect()) == sorted(
        prices.latest_closes(bars_df).select(*closes_table.schema).collect()
    )


def test_centroid_distance_does_not_explode_terms(spark, either_size):
    rows = [
        (1, "a", [0, 3, 9], [0.5, 0.5, 0.5]),
        (2, "a", [], []),
        (3, "b", [3], [1.0]),
        (4, None, [3], [1.0]),
    ]
    documents_df = spark.createDataFrame(
        rows, "key int, sector string, term_nos array<int>, weights array<double>"
    )
    centroid_rows = [(5, "a", 0.6, 2), (-1, "a", 0.0, 2), (3, "a", 0.8, 2)]
    centroids_df = table(
        spark, "term_no int; sector string; centre double; docs bigint", centroid_rows
    )
    distances_df = uniqueness.distance_from_centroids(
        documents_df, centroids_df, "key", "sector"
    )
    assert "Generate" not in final_plan(distances_df)
    assert index_by_key(distances_df, "key", "group_docs", "distance") == {
        1: (2, 0.6),
        2: (2, 1),
        3: (None, 0),
        4: (None, 0),
    }
