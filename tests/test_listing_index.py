"""Tests for the new-listing index against hand-calculated values."""

from datetime import timedelta

import pytest

from openbell.jobs import analyse
from tests.support import (
    DEFAULT_LISTING,
    index_by_key,
    write_input_folder,
    timestamp_at_hour,
)


def days_after_ipo(offset):
    return DEFAULT_LISTING["ipo_date"] + timedelta(offset)


def closes(key_column, symbol, prices_by_offset, hour=1):
    base_row = {key_column: symbol, "fetched_at": timestamp_at_hour(hour)}
    return [
        base_row | {"trade_date": days_after_ipo(offset), "close_price": price}
        for offset, price in prices_by_offset.items()
    ]


def test_index_handles_gaps_corrections_shared_tickers_and_missing_market_days(
    spark, tmp_path
):
    listings = [
        DEFAULT_LISTING,
        DEFAULT_LISTING | {"listing_id": 2, "ticker": "BB"},
        DEFAULT_LISTING | {"listing_id": 3, "ipo_date": days_after_ipo(1)},
    ]
    bars = 2 * closes("ticker", "AA", {-1: 99.0, 0: 10.0, 1: 7.0, 2: 15.0, 45: 30.0})
    bars += closes("ticker", "AA", {1: 5.0}, hour=2) + closes(
        "ticker", "BB", {0: 4.0, 1: 0.0, 2: 8.0}
    )
    market_closes = closes("symbol", "^CMP", {0: 100.0, 2: 110.0, 45: 220.0})
    input_dir = write_input_folder(
        tmp_path, listings=listings, price_bars=bars, index_closes=market_closes
    )
    index_df = analyse.build_new_listing_index(spark, input_dir)
    assert index_by_key(index_df, "trade_date", *index_df.columns[1:]) == {
        days_after_ipo(1): (1, -0.5, 50, 0.5, None),
        days_after_ipo(2): pytest.approx((3, 5 / 3, 400 / 3, 0, 0.9)),
        days_after_ipo(45): pytest.approx((1, 1, 800 / 3, 0, 0)),
    }


def test_index_is_empty_without_price_bars(spark, tmp_path):
    assert (
        analyse.build_new_listing_index(
            spark, write_input_folder(tmp_path, listings=[DEFAULT_LISTING])
        ).collect()
        == []
    )
