"""Tests for data quality rules and the job that quarantines rows violating them."""

import json
import math
from collections import Counter
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from openbell.jobs import screen
from openbell.operators.rules import (
    Forbidden,
    Known,
    Unique,
    count_violations,
    parse_rules,
    with_rule_violations,
)
from openbell.plans import quality
from openbell.plans.features import FEATURES_SCHEMA
from openbell.sources.literals import literal_table
from openbell.sources.schemas import LISTINGS_SCHEMA
from tests.support import (
    DEFAULT_LISTING,
    index_by_key,
    write_input_folder,
    read_latest_version,
    to_records,
    table,
)

# Each case pairs overrides to a valid listing with the rules it is expected to violate.
LISTING_RULE_CASES = [
    ({"ticker": "AA"}, []),
    ({"ticker": " aa\t"}, ["repeated_deal"]),
    (
        {
            "ticker": "AA",
            "ipo_date": date(2022, 1, 3),
            "sector": "unknown",
            "filing_date": date(2022, 1, 3),
        },
        [],
    ),
    ({"ticker": " "}, ["missing_ticker"]),
    ({"ticker": None}, ["missing_ticker"]),
    (
        {"ticker": "BB", "ipo_date": None, "filing_date": date(2030, 1, 1)},
        ["missing_date"],
    ),
    ({"ticker": "BB", "ipo_date": None}, ["missing_date"]),
    (
        {"offer_price": -math.inf, "first_day_return_pct": math.nan},
        ["missing_price", "missing_return"],
    ),
    ({"offer_price": 0.0, "first_day_return_pct": -100.0}, ["bad_price", "total_loss"]),
    (
        {"filing_date": date(2021, 3, 6), "sector": " None "},
        ["filed_late", "placeholder_sector"],
    ),
]
BAR_RULE_CASES = [
    (("aa ", 1.0, 2.0, 2.0), []),
    (("BB", math.nan, None, 9.0), []),
    (("", 1.0, 2.0, math.inf), ["missing_close"]),
    (("ZZ", 1.0, 2.0, 0.5), ["close_outside_range", "unlisted_ticker"]),
    (("ZZ", 1.0, 2.0, 0.5), ["close_outside_range", "unlisted_ticker"]),
]


def test_quarantines_invalid_rows_unchanged_and_keeps_valid_rows(
    spark, tmp_path, either_size
):
    listings = [
        DEFAULT_LISTING | {"listing_id": i, "ticker": f"T{i}"} | overrides
        for i, (overrides, _) in enumerate(LISTING_RULE_CASES)
    ]
    input_dir = write_input_folder(tmp_path / "in", listings=listings)
    columns = dict(
        zip(
            ["ticker", "low_price", "high_price", "close_price"],
            zip(*[bar for bar, _ in BAR_RULE_CASES]),
        )
    )
    pq.write_table(
        pa.table(columns | {"volume": range(len(BAR_RULE_CASES))}),
        f"{input_dir}/price_bars.parquet",
    )

    summary = index_by_key(
        screen.validate_raw_inputs(spark, input_dir, str(tmp_path)),
        "rule",
        "n_rows",
        "violations",
        "passed",
    )
    expected_violations = Counter(
        rule for _, rules in LISTING_RULE_CASES + BAR_RULE_CASES for rule in rules
    )
    row_counts = {
        "listings": len(LISTING_RULE_CASES),
        "price_bars": len(BAR_RULE_CASES),
    }
    assert summary == {
        rule.name: (row_counts[rule.table], expected_violations[rule.name], False)
        for rule in quality.RAW_RULES
    }
    for name, key, cases in [
        ("listings", "listing_id", LISTING_RULE_CASES),
        ("price_bars", "volume", BAR_RULE_CASES),
    ]:
        actual = index_by_key(
            read_latest_version(spark, tmp_path / "checked" / name),
            key,
            "broken_rules",
            "verdict",
        )
        assert actual == {
            i: (rules, "quarantined" if rules else "kept")
            for i, (_, rules) in enumerate(cases)
        }
    stored_df = (
        read_latest_version(spark, tmp_path / "checked/listings")
        .select(*LISTINGS_SCHEMA)
        .orderBy("listing_id")
    )
    assert repr(to_records(stored_df)) == repr(
        to_records(pq.read_table(f"{input_dir}/listings.parquet"))
    )


def test_empty_tables_pass_and_rerun_with_custom_rules_overwrites_results(
    spark, tmp_path
):
    summary_df = screen.validate_raw_inputs(
        spark, write_input_folder(tmp_path / "none"), str(tmp_path)
    )
    assert (
        list(
            index_by_key(summary_df, "rule", "n_rows", "violations", "passed").values()
        )
        == [(0, 0, True)] * 12
    )

    rules = [
        {
            "kind": "forbidden",
            "table": "listings",
            "name": "dear",
            "condition": "offer_price > 5",
        }
    ]
    (tmp_path / "rules.json").write_text(json.dumps(rules))
    input_dir = write_input_folder(tmp_path / "one", listings=[DEFAULT_LISTING])
    screen.validate_raw_inputs(
        spark, input_dir, str(tmp_path), str(tmp_path / "rules.json")
    )
    assert index_by_key(
        read_latest_version(spark, tmp_path / "rule_violations"), "rule", "violations"
    ) == {"dear": 1}
    assert index_by_key(
        read_latest_version(spark, tmp_path / "checked/listings"),
        "verdict",
        "broken_rules",
    ) == {"quarantined": ["dear"]}


def test_null_keys_pass_and_order_ties_are_not_duplicates(spark):
    tables = {
        "rows": table(
            spark,
            "no int; a int; b int",
            [(1, 1, None), (2, 1, None), (3, 1, 2), (3, 1, 2), (4, 1, 2)],
        ),
        "known": table(spark, "a int; b int", [(1, None), (2, 2)]),
    }
    rules = [
        Unique("rows", "again", ["a", "b"], "no"),
        Known("rows", "strange", ["a", "b"], "known"),
    ]
    actual = sorted(
        (row["no"], row["broken_rules"])
        for row in to_records(with_rule_violations(tables.get, "rows", rules))
    )
    assert actual == [
        (1, []),
        (2, []),
        (3, ["strange"]),
        (3, ["strange"]),
        (4, ["again", "strange"]),
    ]


def test_each_feature_rule_detects_its_violation(spark):
    valid_row = (
        dict.fromkeys(
            (
                name
                for name, sql_type in FEATURES_SCHEMA.items()
                if sql_type == "double"
            ),
            0.5,
        )
        | DEFAULT_LISTING
    )
    overrides_by_rule = {
        "placeholder_sector": {"sector": "Unknown"},
        "repeated_deal": {"ticker": "T0"},
        "missing_target": {"winsorized_underpricing": math.nan},
        "missing_code": {"industry_encoded": None},
        "share_outside_range": {"rf_lm_positive_ratio": 1.5},
        "tone_without_text": {"full_text_path": None},
        "filed_late": {"days_from_filing_to_pricing": -1},
        "missing_market_state": {"vix_at_pricing": None},
    }
    listings = [
        {
            "listing_id": i,
            "ticker": f"T{i}",
            "sector": "Energy",
            "full_text_path": "a.txt",
        }
        for i in range(8)
    ]
    df = literal_table(
        spark,
        [
            valid_row | listing | overrides
            for listing, overrides in zip(listings, overrides_by_rule.values())
        ],
        FEATURES_SCHEMA,
    )
    assert index_by_key(
        quality.count_feature_violations(df), "rule", "n_rows", "violations"
    ) == dict.fromkeys(overrides_by_rule, (8, 1))


def test_rejects_invalid_rule_definitions():
    for rules_json in (
        '[{"kind": "strange"}]',
        '[{"kind": "unique", "table": "listings"}]',
    ):
        with pytest.raises(ValueError, match="not declared properly"):
            parse_rules(rules_json)
    with pytest.raises(ValueError, match="same name"):
        count_violations({}.get, "rows", [Forbidden("rows", "twice", "true")] * 2)
