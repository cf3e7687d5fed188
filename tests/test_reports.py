"""Tests for the reports, using small synthetic datasets and hand-computed expected results."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pytest import approx

from openbell.plans import (
    aftermarket,
    filings,
    price_audit,
    prices,
    reports,
    underwriters,
)
from openbell.plans.cleaning import TARGET
from openbell.plans.features import FEATURES_SCHEMA
from openbell.sources.literals import literal_table
from tests.support import index_by_key, timestamp_at_hour, raw, table

BASE_DATE = date(2021, 3, 1)


def days_after_base(days: int) -> date:
    return BASE_DATE + timedelta(days)


def listings(spark, **columns):
    """Build a feature table from the given columns, with listing IDs starting at 0 and all other columns null."""
    rows = [
        dict(zip(columns, values), listing_id=i)
        for i, values in enumerate(zip(*columns.values(), strict=True))
    ]
    return literal_table(
        spark, rows, FEATURES_SCHEMA | {"risk_factors_word_count": "bigint"}
    )


def collect_sorted(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_histograms(spark):
    result_df = reports.return_histograms(
        listings(spark, underpricing=[0, 10, 10, 70, 80])
    ).where("n_listings > 0")
    assert collect_sorted(result_df) == [
        ("full", 0, 0, 1, 1, 0.2),
        ("full", 10, 10, 11, 2, 0.4),
        ("full", 70, 70, 71, 1, 0.2),
        ("full", 79, 79, 80, 1, 0.2),
        ("trimmed", 0, 10, 11, 2, 2 / 3),
        ("trimmed", 59, 69, 70, 1, 1 / 3),
    ]


def test_densities_and_summaries(spark):
    features_df = listings(spark, underpricing=[-1, 1], top_tier_underwriter=[1, 1])
    bandwidth = math.sqrt(2) * 2**-0.2
    midpoint_density = approx(
        math.exp(-0.5 / bandwidth**2) / (bandwidth * math.sqrt(2 * math.pi))
    )
    assert index_by_key(
        reports.return_density(features_df, 3), "point_no", "x", "density"
    )[1] == (approx(0), midpoint_density)
    violins = index_by_key(
        reports.underwriter_tier_violins(features_df, 3),
        "point_no",
        "tier",
        "x",
        "density",
        "q1",
    )
    assert violins[1] == ("top", approx(0), midpoint_density, -0.5) and violins[2][
        1
    ] == approx(1 + 2 * bandwidth)
    summaries = index_by_key(
        reports.describe_returns_and_tone(features_df),
        "column_name",
        "n",
        "std_value",
        "p95",
    )
    assert summaries["underpricing"] == approx((2, math.sqrt(2), 0.9)) and summaries[
        TARGET
    ] == (0, None, None)


def test_sector_reports(spark):
    features_df = listings(
        spark,
        sector=["SPAC"] * 5 + ["Farming"],
        ipo_year=[2020, 2020, 2021, 2021, 2021, 2021],
        hot_market_dummy=[0, 0, 0, 1, 1, 0],
        winsorized_underpricing=[1, 2, 3, 4, 100, 7],
    )
    assert collect_sorted(reports.sector_counts(features_df)) == [
        ("Farming", 1, 2, None),
        ("SPAC", 5, 1, 4),
    ]
    assert collect_sorted(reports.sector_year_medians(features_df)) == [
        ("Farming", 2020, 0, None),
        ("Farming", 2021, 1, 7),
        ("SPAC", 2020, 2, 1.5),
        ("SPAC", 2021, 3, 4),
    ]
    box_plot_df = reports.sector_boxes(features_df, TARGET)
    assert index_by_key(
        box_plot_df,
        "sector",
        "q1",
        "q3",
        "whisker_low",
        "whisker_high",
        "n_outliers",
        "median_rank",
    ) == {
        "SPAC": (2, 4, 1, 4, 1, 1),
        "Farming": (7, 7, 7, 7, 0, 2),
    }
    regime_medians_df = reports.hot_cold_sector_medians(features_df)
    assert collect_sorted(regime_medians_df) == [
        ("Farming", 1, 0, 7, None, 2),
        ("SPAC", 3, 2, 2, 52, 1),
    ]


def test_monthly_reports_and_extremes(spark):
    ipo_dates = [days_after_base(0), days_after_base(30), days_after_base(31)]
    features_df = listings(
        spark,
        ipo_date=ipo_dates,
        ipo_year=[2021] * 3,
        ipo_month=[3, 3, 4],
        underpricing=[1, 2, 2],
    )
    assert collect_sorted(reports.monthly_volume_returns(features_df)) == [
        (BASE_DATE, 2, 1.5),
        (days_after_base(31), 1, 2),
    ]
    assert collect_sorted(reports.year_month_volume(features_df)) == [
        (2021, 0, 0, 2, 1, *[0] * 8)
    ]
    extremes_df = reports.extreme_listings(features_df, 2).select(
        "side", "place", "listing_id"
    )
    assert collect_sorted(extremes_df) == [
        ("bottom", 1, 0),
        ("bottom", 2, 1),
        ("top", 1, 1),
        ("top", 2, 2),
    ]


def test_decile_curves_exclude_tails(spark):
    x = [0, 1, 1, 1, 2, 2, 9]
    predictors = dict.fromkeys(
        ["gunning_fog", "vix_at_pricing", *reports.MAIN_TONE_COLUMNS], x
    )
    features_df = listings(spark, underpricing=[-99, 1, 2, 3, 4, 8, 99], **predictors)
    expected = [(1, 3, 1, 1.5, 2, 2.5), (3, 2, 2, 5, 6, 7)]
    assert collect_sorted(reports.fog_decile_curve(features_df)) == expected
    assert collect_sorted(reports.vix_decile_curve(features_df)) == [
        (1, 3, 1, 2),
        (3, 2, 2, 6),
    ]
    expected_by_tone = [
        (tone, *row, approx(math.sqrt(0.75)))
        for tone in sorted(reports.MAIN_TONE_COLUMNS)
        for row in expected
    ]
    assert collect_sorted(reports.tone_decile_curves(features_df)) == expected_by_tone


def test_binned_medians(spark):
    offer_sizes = [1, 10, 1000, 0]
    negative_ratios = [0, 1, 3, None]
    features_df = listings(
        spark,
        underpricing=[1, 2, 6, 9],
        offer_size_m=offer_sizes,
        lm_negative_ratio=negative_ratios,
    )
    assert collect_sorted(reports.text_feature_bin_medians(features_df, 2)) == [
        ("lm_negative_ratio", 1, 0, 1, 0.5, 2, 1.5),
        ("lm_negative_ratio", 2, 1, 3, 2, 1, 6),
    ]
    curve = index_by_key(
        reports.offer_size_curve(features_df, 3),
        "bin_no",
        "bin_low",
        "n_listings",
        "median_return",
    )
    assert curve == {1: (-0.003, 2, 1.5), 2: (1, 0, None), 3: (2, 1, 6)}


def test_correlations(spark):
    predictors = {
        "offer_price": [1, 3, 2],
        "vix_at_pricing": [5, 4, None],
        "is_spac": [0, 0, 0],
    }
    features_df = listings(spark, underpricing=[1, 2, 3], **predictors)
    return_correlations_df = reports.feature_correlations(features_df).where(
        "feature_a = 'underpricing' and n_pairs > 0"
    )
    assert index_by_key(
        return_correlations_df, "feature_b", "n_pairs", "correlation"
    ) == {
        "underpricing": (3, 1),
        "offer_price": (3, approx(0.5)),
        "vix_at_pricing": (2, -1),
        "is_spac": (3, None),
    }
    top_correlated_df = reports.top_correlated_features(features_df).where("rank_a = 0")
    assert index_by_key(top_correlated_df, "rank_b", "feature_b") == {
        0: "underpricing",
        1: "vix_at_pricing",
        2: "offer_price",
    }


def test_scatter_points(spark):
    scatter_values = dict.fromkeys(reports.SCATTER_COLUMNS, [1, 1]) | {
        "vix_at_pricing": [20, None]
    }
    features_df = listings(
        spark, **scatter_values, offer_size_m=[0, 100], hot_market_dummy=[1, 0]
    )
    assert collect_sorted(reports.predictor_scatter_points(features_df)) == [
        (0, "Hot", 1, 1, 1, 20, 1, 1)
    ]
    panels_df = reports.listing_scatter_points(features_df)
    assert collect_sorted(panels_df) == [
        ("offer_size", 1, 2, 1, "Cold"),
        ("volatility", 0, 20, 1, "Hot"),
    ]


def test_reconciliation_prefers_return_from_price_bars(spark):
    rows = [
        (1, "A", 0.5, 0.25),
        (2, "B", 0.1 + 0.2, 0.3),
        (3, "C", None, 0.1),
        (4, "D", None, None),
    ]
    metrics_df = table(
        spark,
        "listing_id int; ticker string; underpricing double; calendar_return double",
        rows,
    )
    assert index_by_key(
        prices.reconcile_returns(metrics_df),
        "ticker",
        "best_return",
        "gap",
        "return_source",
    ) == {
        "A": (0.5, 0.25, "prices"),
        "B": (0.1 + 0.2, 0, "prices"),
        "C": (0.1, None, "calendar"),
        "D": (None, None, "none"),
    }


def test_filing_coverage_counts_each_step(spark):
    rows = [
        (BASE_DATE, None, None, None),
        (BASE_DATE, "1", None, None),
        (BASE_DATE, "2", BASE_DATE, "lost"),
        (BASE_DATE, "3", BASE_DATE, "fetched"),
    ]
    registrations_df = table(
        spark, "ipo_date date; cik string; filing_date date; url string", rows
    )
    downloads_df = raw(
        spark,
        "filing_documents",
        [
            {"url": url, "fetched_at": timestamp_at_hour(1)}
            for url in ("fetched", "other")
        ],
    )
    assert collect_sorted(filings.coverage(registrations_df, downloads_df)) == [
        (2021, 4, 3, 2, 1)
    ]


def test_excess_returns_start_at_first_close(spark):
    closes = [
        (1, -1, 99.0),
        (1, 0, 10.0),
        (1, 1, 20.0),
        (1, 2, 30.0),
        (2, 0, 4.0),
        (2, 1, 4.0),
    ]
    dated_closes = [(*row, days_after_base(row[1])) for row in closes]
    windows_df = table(
        spark,
        "listing_id int; day_offset int; close_price double; trade_date date",
        dated_closes,
    )
    index_df = table(
        spark,
        "trade_date date; nasdaq_close double",
        [(days_after_base(0), 100.0), (days_after_base(1), 125.0)],
    )
    assert collect_sorted(aftermarket.excess_return_curve(windows_df, index_df)) == [
        (0, 2, 0, 0, 0),
        (1, 2, 0, 0.25, 0.5),
    ]


def test_league_table_merges_unambiguous_name_prefixes(spark, either_size):
    names = [
        "Alder",
        "ALDER Birch",
        "alder birch & co",
        "Cedar",
        "Cedar East",
        "Cedar West",
        "Cedarwood",
        None,
        "Elm",
    ]
    deals_df = listings(
        spark,
        lead_underwriter=names,
        ipo_date=[BASE_DATE] * 8 + [None],
        offer_size_m=[1, 2, -5, 4, 4.00001, None, 0, 99, 1],
        underpricing=[0.5, -0.25, None, 0, 0, 0, 0, 0, 0],
        offer_price=[8] * 9,
        shares_offered=[1e6] * 9,
    )
    assert collect_sorted(underwriters.build_league_table(deals_df)) == [
        ("alder birch & co", 2021, 3, 3, 0.125, 2, 3),
        ("cedar", 2021, 1, 4, 0, 0, 1),
        ("cedar east", 2021, 1, 4.00001, 0, 0, 2),
        ("cedar west", 2021, 1, 0, 0, 0, 4),
        ("cedarwood", 2021, 1, 0, 0, 0, 5),
        ("unknown", 2021, 1, 99, 0, 0, None),
    ]


def test_price_windows_are_audited_in_trading_days(spark, either_size):
    deals_df = listings(
        spark,
        ticker=["AA", "BB", "CC"],
        ipo_date=[BASE_DATE, BASE_DATE, days_after_base(900)],
        offer_price=[1] * 3,
    )
    trading_days_df = raw(
        spark,
        "index_closes",
        [
            {"trade_date": days_after_base(day)}
            for day in (-1, 0, 1, 1, 4, 5, 6, 7, 44, 45)
        ],
    )
    quotes = [
        (-1, 5, 1),
        (1, 5, 1),
        (1, 0, 2),
        (2, 5, 1),
        (4, math.nan, 1),
        (6, 5, 1),
        (6, 5, 2),
        (45, 5, 1),
    ]
    bars_df = raw(
        spark,
        "price_bars",
        [
            ("AA", days_after_base(day), close, timestamp_at_hour(hour))
            for day, close, hour in quotes
        ],
    )
    assert [
        row[3:]
        for row in collect_sorted(
            price_audit.audit_windows(deals_df, bars_df, trading_days_df)
        )
    ] == [
        (7, 2, 1, 1, 1, 2, 2),
        (7, 0, 0, 0, None, None, None),
        (0, 0, 0, 0, None, None, None),
    ]
