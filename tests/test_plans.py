"""Edge-case tests for the study's transformation rules, using small synthetic datasets."""

import json
import math
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from openbell.plans import (
    calendar,
    features,
    filings,
    market,
    master,
    prices,
    prospectuses,
    quality,
    sectors,
    tone,
)
from openbell.sources.literals import literal_table
from tests.support import index_by_key, configured, timestamp_at_hour, raw, table

BASE_DATE = date(2021, 3, 5)


def after(days: int) -> date:
    return BASE_DATE + timedelta(days)


def make_calendar_page(page_id, headers, *rows, year=2021):
    head = "".join(f"<th> {header} </th>" for header in headers)
    body = "".join(
        "<TR>" + "".join(f"<td>{cell}</td>" for cell in row) + "</TR>" for row in rows
    )
    return {
        "page_id": page_id,
        "scrape_year": year,
        "html": f"<table><thead><tr>{head}</tr></thead>{body}</table>",
    }


def make_deals(spark, *rows):
    defaults = [
        {"listing_id": i, "ipo_date": BASE_DATE, "offer_price": 10.0}
        for i in range(1, len(rows) + 1)
    ]
    return master.build_deals(
        raw(spark, "listings", [default | row for default, row in zip(defaults, rows)])
    )


def test_parse_calendar_rows(spark):
    pages = [
        make_calendar_page(
            1,
            ["Ticker", "Symbol", "Price", "Shares", "Company"],
            [
                "AA",
                "other",
                "$10",
                "2,000,000",
                " <b>Caf&eacute; </b> &amp;<i>Co&nbsp;</i>",
            ],
            [],
            ["", "BB", "", "", ""],
            ["CC"],
        ),
        make_calendar_page(
            2, ["Symbol", "Price", "Shares", "$ Raised"], ["DD", "10", "5", "1.2B"]
        ),
        {
            "page_id": 3,
            "html": "<table><tr><td>Symbol</td></tr><tr><td>EE</td></tr></table>",
        },
        {"page_id": 4, "html": "<p>nothing</p>"},
        {"page_id": 5},
    ]
    parsed_df = calendar.parse_calendar_rows(raw(spark, "calendar_pages", pages))
    assert sorted(
        parsed_df.select(
            "page_id", "row_no", "status", "ticker", "company_name", "offer_size_m"
        ).collect()
    ) == [
        (1, 1, "ok", "AA", "Café&Co", 20.0),
        (1, 3, "no_ticker", None, None, None),
        (1, 4, "ragged", None, None, None),
        (2, 1, "ok", "DD", None, None),
        (3, 1, "ragged", None, None, None),
    ]


def test_calendar_deduplication_keeps_first_row_including_nulls(spark):
    headers = ["Symbol", "Price"]
    pages = [
        make_calendar_page(1, headers, ["AA", "1"]),
        make_calendar_page(2, headers, ["AA", ""], ["AA", "3"], ["aa", "4"], year=2020),
    ]
    result_df = calendar.listing_calendar(
        calendar.parse_calendar_rows(raw(spark, "calendar_pages", pages))
    )
    assert index_by_key(result_df, "ticker", "offer_price") == {"AA": None, "aa": 4.0}


def test_deals_are_normalised_and_deduplicated(spark):
    result_df = make_deals(
        spark,
        {
            "ticker": "\xa0aa\t",
            "sector": " ",
            "first_day_return_pct": 50.0,
            "offer_size_m": math.inf,
        },
        {"ticker": "AA", "sector": "Energy"},
        {"ticker": "AA", "ipo_date": None, "first_day_return_pct": math.nan},
        {"ticker": "aa", "ipo_date": None},
        {"ticker": "  "},
    )
    assert index_by_key(
        result_df, "listing_id", "ticker", "sector", "offer_size_m", "first_day_close"
    ) == {
        1: ("AA", None, None, 15.0),
        3: ("AA", None, None, None),
    }


def test_calendar_upsert_overwrites_only_with_non_null_values(spark):
    existing_df = make_deals(
        spark,
        {"ticker": "AA", "sector": "Energy"},
        {"ticker": "BB"},
        {"ticker": "CC", "ipo_date": None},
    )
    scraped_rows = [
        {"ticker": "aa", "ipo_date": BASE_DATE, "offer_price": 1.0},
        {"ticker": "Aa", "ipo_date": BASE_DATE, "offer_price": 12.0},
        {"ticker": "BB", "ipo_date": BASE_DATE, "offer_price": 10.0},
        {"ticker": "CC", "offer_price": 1.0},
        {"ticker": "dd", "ipo_date": BASE_DATE},
    ]
    merged_df = master.assign_new_ids(
        master.upsert_calendar(existing_df, raw(spark, "listings", scraped_rows))
    )
    assert index_by_key(
        merged_df, "ticker", "listing_id", "offer_price", "sector", "change"
    ) == {
        "AA": (1, 12.0, "Energy", "updated"),
        "BB": (2, 10.0, None, "unchanged"),
        "CC": (3, 10.0, None, "unchanged"),
        "DD": (4, None, None, "inserted"),
    }


def test_sector_rules_apply_in_order(spark):
    rules = [
        (9, "ticker", "own", "Unknown"),
        (10, "ticker", "own", "Energy"),
        (1, "spac_strong", r"merger\s+corp", "SPAC"),
        (2, "keyword", "(clinic)", "Healthcare"),
        (3, "keyword", r"(\w)\1x", "Healthcare"),
        (4, "keyword", r"\bgrid\b", "Utilities"),
    ]
    cases = {
        ("OWN", "Clinic", "unknown"): ("unknown", "label"),
        ("OWN", "Clinic", "Unknown"): ("Industrials", "ticker"),
        ("A", "Clinic MERGER\xa0Corp", "nan"): ("SPAC", "spac_strong"),
        ("B", "Grid Clinic", None): ("Healthcare", "keyword"),
        ("C", "Zoox", None): ("Healthcare", "keyword"),
        ("D", "Égrid", None): ("Industrials", "default"),
        ("E", None, "None"): ("Industrials", "default"),
    }
    rows = [(i, *case) for i, case in enumerate(cases)]
    listings_df = table(
        spark, "no int; ticker string; company_name string; sector string", rows
    )
    result_df = sectors.classify(listings_df, raw(spark, "sector_rules", rules))
    assert index_by_key(result_df, "no", "sector", "decided_by") == dict(
        enumerate(cases.values())
    )


def test_issuer_lookup_keeps_first_valid_entry(spark):
    entries = [
        {"ticker": "aa", "cik_str": 10**10},
        {"ticker": "aa", "cik_str": -1},
        {"ticker": "aa", "cik_str": 1.5},
        {"ticker": 5, "cik_str": 1},
        "not an entry",
        {"ticker": "aa", "cik_str": 7, "title": "Café"},
        {"ticker": "AA", "cik_str": 8},
    ]
    # The truncated JSON body is synthetic test data.
    bodies = [
        '{"0": {"ticker": "AA", "cik_str": 1}, "1": {"tick',
        json.dumps({str(9 - i): entry for i, entry in enumerate(entries)}),
        '{"0": {"ticker": "AA", "cik_str": 2}, "1": {"ticker": " b", "cik_str": 0, "title": null}}',
        None,
    ]
    result_df = filings.build_issuer_lookup(
        raw(spark, "issuer_directory", enumerate(bodies))
    )
    assert index_by_key(result_df, "ticker", "cik", "title") == {
        "AA": ("0000000007", "Café"),
        " B": ("0000000000", None),
    }


def test_selects_latest_registration_before_listing(spark):
    def make_index_json(*entries, **overrides):
        forms, filing_dates = zip(*entries)
        accession_numbers = [f"0-{i}" for i in range(len(entries))]
        recent = {
            "form": forms,
            "filingDate": filing_dates,
            "accessionNumber": accession_numbers,
            "primaryDocument": ["d"] * 9,
        }
        return json.dumps({"filings": {"recent": recent | overrides}})

    entries = [
        ("S-1", "2021-03-05"),
        ("S-11", "2021-03-04"),
        ("F-1/A", "2021-03-01"),
        ("S-1", "2021-03-01"),
        ("S-1", ""),
    ]
    fetches = [
        ("0000000001", timestamp_at_hour(1), make_index_json(("S-1", "2021-03-03"))),
        ("0000000001", timestamp_at_hour(2), make_index_json(*entries)),
        ("0000000001", timestamp_at_hour(3), make_index_json(*entries)[:-1]),
        ("0000000002", timestamp_at_hour(1), make_index_json(*entries)),
        ("0000000002", timestamp_at_hour(2), make_index_json(*entries, form=None)),
    ]
    result_df = filings.get_latest_registrations(
        make_deals(
            spark,
            {"ticker": "A"},
            {"ticker": "A", "ipo_date": after(1)},
            {"ticker": "B"},
            {"ticker": "C"},
        ),
        table(
            spark,
            "ticker string; cik string",
            [("A", "0000000001"), ("B", "0000000002")],
        ),
        filings.parse_index_entries(raw(spark, "filing_indexes", fetches)),
        "archive",
    )
    assert index_by_key(result_df, "listing_id", "url") == {
        1: "archive/1/02/d",
        2: "archive/1/00/d",
        3: None,
        4: None,
    }


def test_price_metrics(spark):
    bars = [
        ("GAPS", after(1), 99.0, timestamp_at_hour(1)),
        ("GAPS", after(1), 11.0, timestamp_at_hour(2)),
        ("GAPS", after(1), 12.0, timestamp_at_hour(2)),
        ("GAPS", after(1), math.nan, timestamp_at_hour(3)),
        ("GAPS", after(6), 1.0, timestamp_at_hour(1)),
        ("GAPS", after(9), 18.0, timestamp_at_hour(1)),
        ("GAPS", after(45), 1.0, timestamp_at_hour(1)),
        ("ZERO", after(0), 0.0, timestamp_at_hour(1)),
        ("ZERO", after(44), 5.0, timestamp_at_hour(1)),
        ("EARLY", after(-3), 5.0, timestamp_at_hour(1)),
        ("NONE", after(-4), 5.0, timestamp_at_hour(1)),
    ]
    offer_prices = {
        "GAPS": 10.0,
        "ZERO": 0.0,
        "EARLY": 10.0,
        "NONE": 10.0,
        "UNPRICED": None,
    }
    deals_df = make_deals(
        spark,
        *[
            {"ticker": ticker, "offer_price": price}
            for ticker, price in offer_prices.items()
        ],
    )
    result_df = prices.price_metrics(deals_df, raw(spark, "price_bars", bars))
    assert index_by_key(
        result_df, "ticker", *list(prices.PRICE_METRICS_SCHEMA)[3:]
    ) == {
        "GAPS": (12.0, 0.2, 0.5, None, "ok"),
        "ZERO": (0.0, None, None, None, "ok"),
        "EARLY": (None, None, None, None, "no_ipo_date_close"),
        "NONE": (None, None, None, None, "no_data"),
    }


def test_rolling_return_is_null_for_windows_with_index_gaps(spark):
    closes = [1.0, 2.0, 8.0, None, 3.0, 0.0, 1.0, 1.0, 1.0]
    rows = [(after(2 * i), None, close) for i, close in enumerate(closes)]
    result_df = market.rolling_stats(
        literal_table(spark, rows, market.MARKET_SERIES_SCHEMA), lookback=2
    )
    rolling_returns = [
        row["nasdaq_30d_return"] for row in result_df.orderBy("trade_date").collect()
    ]
    assert rolling_returns == [
        None,
        None,
        pytest.approx(math.log(8)),
        None,
        None,
        None,
        None,
        None,
        0.0,
    ]


def test_hot_market_threshold_counts_listings_not_days(spark):
    listings_df = table(
        spark,
        "no int; ipo_date date",
        enumerate([*map(after, [0, 0, 0, 90, 91]), None]),
    )
    actual = index_by_key(
        listings_df.transform(market.hot_market(listings_df)),
        "no",
        "trailing_count",
        "hot_market_dummy",
    )
    assert actual == {
        0: (3, 1),
        1: (3, 1),
        2: (3, 1),
        3: (4, 1),
        4: (2, 0),
        5: (None, 0),
    }


def test_calendar_features_ignore_session_time_zone(spark):
    with configured(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        listings_df = table(
            spark,
            "ipo_date date; filing_date date",
            [(date(2011, 12, 30), date(2012, 1, 1))],
        )
        actual = (
            features.with_calendar_features(listings_df)
            .select(*features.CALENDAR_FEATURES)
            .first()
        )
    assert actual == (2011, 4, 12, 4, 1, -2)


@pytest.mark.parametrize("unranked_flag", [0.0, None])
def test_underwriter_rank_uses_highest_value(spark, unranked_flag):
    ranks_df = raw(
        spark,
        "underwriter_ranks",
        [("ALDER\xa0", 8), ("alder", 3), ("Birch", 7), ("Cedar", None), (None, 9)],
    )
    listings_df = table(
        spark,
        "lead_underwriter string",
        zip(["Alder", "Birch", "Cedar", "Alder & Co."]),
    )
    ranked_df = listings_df.transform(
        features.underwriter_rank(ranks_df, unranked_flag)
    )
    assert index_by_key(
        ranked_df, "lead_underwriter", "underwriter_rank", "top_tier_underwriter"
    ) == {
        "Alder": (8, 1),
        "Birch": (7, 0),
        "Cedar": (None, unranked_flag),
        "Alder & Co.": (None, unranked_flag),
    }


def test_spac_flag_matches_blank_check_names(spark):
    expected = {
        "Oak ACQUISITION Corp": 1,
        "Blank\xa0Check Ltd": 1,
        "Aerospac": 1,
        "Spacé": 0,
        "Spaces Inc": 0,
        None: 0,
    }
    flagged_df = features.with_spac_flag(
        table(spark, "company_name string", zip(expected))
    )
    assert index_by_key(flagged_df, "company_name", "is_spac") == expected


def test_lexicon_can_exclude_retired_words(spark):
    dictionary_df = raw(
        spark,
        "tone_dictionary",
        [{"word": "new", "negative": 2009}, {"word": "old", "negative": -2020}],
    )
    assert set(index_by_key(tone.build_lexicon(dictionary_df), "word", "category")) == {
        "NEW",
        "OLD",
    }
    assert set(
        index_by_key(
            tone.build_lexicon(dictionary_df, with_retired=False), "word", "category"
        )
    ) == {"NEW"}


def test_short_texts_are_treated_as_missing(spark):
    bodies = {
        "LONG": "loss " * 100 + ".",
        "SHORT": "loss " * 100,
        "FEW": "losses " * 99,
    }
    files = [
        {"file_name": f"{ticker}_{BASE_DATE}{suffix}.txt", "body": body}
        for ticker, body in bodies.items()
        for suffix in ("", "_mda")
    ]
    dictionary_df = raw(spark, "tone_dictionary", [{"word": "Loss", "negative": 1}])
    text_metrics = prospectuses.compute_text_metrics(
        raw(spark, "prospectus_files", files), dictionary_df
    )
    scores_df = prospectuses.gated_scores(text_metrics.scores)
    assert index_by_key(
        scores_df, "ticker", "lm_negative_ratio", "rf_word_count", "gunning_fog"
    ) == {
        "LONG": (1.0, None, 40.0),
        "SHORT": (None, None, None),
        "FEW": (None, None, 39.6),
    }


def test_tone_audit_detects_changed_and_missing_texts(spark):
    stored_rows = [
        (1, "same.txt", 0.5),
        (2, "changed.txt", 0.5),
        (3, "lost.txt", 0.5),
        (4, "unscored.txt", None),
    ]
    audit_df = prospectuses.tone_audit(
        table(
            spark,
            "listing_id int; full_text_path string; lm_negative_ratio double",
            stored_rows,
        ),
        raw(
            spark,
            "prospectus_files",
            [("same.txt", None, "a loss"), ("changed.txt", None, "a gain")],
        ),
        raw(spark, "tone_dictionary", [{"word": "LOSS", "negative": 1}]),
    )
    assert index_by_key(audit_df, "listing_id", "agrees") == {
        1: True,
        2: False,
        3: False,
    }


def test_placeholder_sector_fails_validation(spark):
    df = table(spark, "sector string", [("Energy",), ("Unknown",), (None,)])
    df = df.withColumns(dict.fromkeys(quality.CHECKED_COLUMNS[1:], F.lit(1)))
    with pytest.raises(
        quality.FailedCheckError, match="no_placeholder_sector fails for 2"
    ):
        quality.validate(df)
