"""Tests for column functions on edge cases and against Python reference implementations."""

import math
import re
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from openbell.functions import (
    dates,
    distributions,
    markup,
    numbers,
    strings,
    text,
    words,
)
from openbell.plans import filings
from tests import brute_force
from tests.support import index_by_key, table

NAN, INF = math.nan, math.inf


def apply_column_function(spark, function, values, sql_type="string"):
    df = table(spark, f"no int; x {sql_type}", enumerate(values))
    return [row[1] for row in sorted(df.select("no", function(F.col("x"))).collect())]


def assert_function_outputs(spark, function, expected, sql_type="string"):
    assert (
        dict(zip(expected, apply_column_function(spark, function, expected, sql_type)))
        == expected
    )


def test_string_normalization_trims_unicode_whitespace(spark):
    assert_function_outputs(
        spark,
        strings.tidy,
        {
            "\t a b\xa0\N{EM SPACE}": "a b",
            " \n": None,
            "": None,
            None: None,
            "NULL": "NULL",
        },
    )
    assert_function_outputs(spark, strings.ticker_key, {"\xa0brk.b ": "BRK.B"})


def test_whitespace_matches_unicode_property():
    assert set(strings.WHITESPACE) == set(
        regex.findall(r"\p{White_Space}", "".join(map(chr, range(0x3100))))
    )


def test_parse_amount(spark):
    valid_cases = {
        "$1,234.50": 1234.5,
        "+12.5%": 12.5,
        "$\xa0-.5": -0.5,
        "2.5e3": 2500.0,
        "7.": 7.0,
    }
    invalid_cases = dict.fromkeys(
        [
            "",
            "1.2B",
            "TBD",
            "$10-$12",
            "NaN",
            "Infinity",
            "1d",
            "0x10",
            "1e999",
            "-",
            None,
        ]
    )
    assert_function_outputs(spark, numbers.parse_amount, valid_cases | invalid_cases)


def test_numeric_functions_handle_null_and_non_finite_values(spark):
    assert apply_column_function(
        spark, numbers.finite, [1.0, NAN, INF, -INF, None], "double"
    ) == [1.0, None, None, None, None]
    quotients = apply_column_function(
        spark,
        lambda x: numbers.safe_divide(F.lit(10), x, -1.0),
        [2.0, 0.0, NAN, None],
        "double",
    )
    assert quotients == [5.0, -1.0, -1.0, -1.0]
    assert_function_outputs(
        spark, lambda x: numbers.safe_divide(F.lit(10), x), {0.0: None}, "double"
    )
    assert_function_outputs(
        spark,
        lambda x: numbers.clip(x, 1.0, 5.0),
        {0.0: 1.0, 3.0: 3.0, 9.0: 5.0, None: None},
        "double",
    )


def test_parse_date(spark):
    valid_cases = dict.fromkeys(
        ["Mar 5, 2021", "Mar 05, 2021", "2021-03-05", "03/05/2021"], date(2021, 3, 5)
    )
    invalid_cases = dict.fromkeys(
        [
            "2021-02-30",
            "13/05/2021",
            "Foo 5, 2021",
            "2021-03-05 10:00",
            "2021-3-5",
            "TBD",
            "",
            None,
        ]
    )
    assert_function_outputs(spark, dates.parse_date, valid_cases | invalid_cases)


def test_plain_text(spark):
    cases = {
        "<!DOCTYPE html><title>T</title><STYLE>p > b {}</STYLE><p>a</p>": "T a",
        "a<script type='x'>if (1 < 2) '<b>'</script>b<!-- x > y -->c": "a b c",
        '<a title="1 > 0">x</a> < 5': "x < 5",
        "&lt;b&gt; &amp;lt; &#x2014;&#39;&hearts;a&nbsp;b&nbsp;": "<b> &lt; \N{EM DASH}'\N{BLACK HEART SUIT}a\xa0b",
        "a \t b\tc\n\n\n\nd\n \n\ne": "a b c\n\nd\n \n\ne",
        "<p></p>": "",
        None: None,
    }
    assert_function_outputs(spark, markup.plain_text, cases)


def test_long_input_does_not_overflow_regex_stack(spark):
    page = (
        "<p "
        + 'a="b" ' * 50_000
        + ">x<!--"
        + "-" * 500_000
        + "--><script>"
        + "<" * 500_000
        + "</script>y"
    )
    assert apply_column_function(spark, markup.plain_text, [page]) == ["x y"]
    table_body = "z" * 500_000
    assert apply_column_function(
        spark,
        lambda html: markup.extract_table(html, "main"),
        [f"{page}<table>{table_body}"],
    ) == [table_body]


def test_malformed_html_does_not_fail_or_hang(spark):
    # The malformed pages are synthetic.
    unclosed_tags = "<a " * 200_000
    assert apply_column_function(spark, markup.plain_text, [unclosed_tags]) == [
        unclosed_tags.strip()
    ]
    assert apply_column_function(spark, markup.plain_text, [f"a&#{'9' * 5000};b"]) == [
        "a\N{REPLACEMENT CHARACTER}b"
    ]


def test_extract_table_matches_id_or_falls_back_to_first_table(spark):
    cases = {
        "<table>a</table><TABLE class=x ID='main'>b</TABLE>": "b",
        "<table>a</table><table id=main>b</table>": "b",
        '<table>a</table><table data-id="main">b</table><table id="main2">c</table><table id="MAIN">d</table>': "a",
        '<table>a</table><table title=" id=main ">b</table>': "a",
        "<!-- <table id=main>a</table> --><table>b</table>": "b",
        "<p>none</p>": None,
    }
    assert_function_outputs(
        spark, lambda page: markup.extract_table(page, "main"), cases
    )


def test_is_json_object_accepts_only_a_single_valid_object(spark):
    valid_cases = dict.fromkeys(["{}", ' {"a": [1, {"b": null}]} '], True)
    invalid_cases = dict.fromkeys(
        ['{"a": 1', '{"a": 1} x', "{}, {}", "[{}]", "{'a': 1}", "null", "3", "", None],
        False,
    )
    assert_function_outputs(spark, markup.is_json_object, valid_cases | invalid_cases)


def _reference_tokenize(body: str) -> list[str]:
    return [
        token
        for token in regex.findall(r"[\p{L}\p{N}_]+", body.lower())
        if not token.isdecimal()
    ]


def _is_complex_word(token: str) -> bool:
    stem = re.sub("(ing|ed|es|ly)$", "", token)
    return len(re.findall("[aeiouy]+", stem)) - stem.endswith("e") >= 3


_TEXT_FRAGMENTS = [
    *"aeiyEbtl_7 .!?'-\n\xa0",
    *"éßİΣ株²٣𝛼📈",
    "\N{COMBINING ACUTE ACCENT}",
    "ing",
    "ed",
    "es",
    "ly",
    "ta",
    "ro",
]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.randoms(use_true_random=True))
def test_text_metrics_match_reference_implementation(spark, rng):
    bodies = [
        "".join(rng.choices(_TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(500)
    ]

    def compute_metrics(body):
        return F.struct(
            text.compute_token_profile(body, lambda _: True), text.sentence_count(body)
        )

    for body, actual in zip(
        bodies, apply_column_function(spark, compute_metrics, bodies)
    ):
        n_sentences = sum(bool(segment.strip()) for segment in re.split("[.!?]+", body))
        tokens = _reference_tokenize(body)
        assert actual == (
            (len(tokens), sum(map(_is_complex_word, tokens)), tokens),
            n_sentences,
        ), body


def test_tokenization_handles_null_and_invalid_utf8(spark):
    def tokenize(body):
        return text.compute_token_profile(body.cast("string"), lambda _: True)["listed"]

    # The invalid UTF-8 byte is synthetic.
    cases = {
        b"Our firm's Q3: 15%": ["our", "firm", "s", "q3"],
        b"bro\xffken": ["bro", "ken"],
        None: [],
    }
    assert_function_outputs(spark, tokenize, cases, "binary")


def test_large_batches_are_split_at_document_boundaries(monkeypatch):
    monkeypatch.setattr(words, "_SLICE_BYTES", 10)
    slices = list(
        words.split_words(
            pa.array(["a b", "", "c " * 20, "d", "e f g h i j"]), str.isalpha
        )
    )
    assert len(slices) > 1
    assert [
        count for batch_slice in slices for count in np.diff(batch_slice.offsets())
    ] == [2, 0, 20, 1, 6]


def test_section_extraction_skips_table_of_contents(spark):
    short_prefix = "📈" * 10_000
    long_prefix = "📈" * 10_001
    filler = "📈" * 999
    risk_factors = {
        "no heading": "",
        "Risk Factors 9 ... RISK\xa0FACTORS the last one\n": "the last one",
        f"{short_prefix}Item 1A. Risk Factors a RISK FACTORS b RISK FACTORS c": "b RISK FACTORS c",
        f"{long_prefix}Item 1A. Risk Factors a RISK FACTORS b": "a RISK FACTORS b",
        f"risk factors{filler}ITEM 2 item 3 rest": f"{filler}ITEM 2",
        f"risk factors {filler}Management’s Discussion and Analysis rest": filler,
    }
    sections_df = filings.with_sections(
        table(spark, "plain_text string", zip(risk_factors))
    )
    assert index_by_key(sections_df, "plain_text", "risk_factors") == risk_factors
    assert sorted(index_by_key(sections_df, "plain_text", "mda").values()) == [
        "",
        "",
        "",
        "",
        "",
        "rest",
    ]


@pytest.mark.parametrize(
    ("name", "arguments"),
    [
        *[("normal_tail", (z,)) for z in (-2, 0, 1.96, 20)],
        *[
            ("correlation_tail", case)
            for case in [(0.5, 5), (-0.2, 40), (0.001, 100_000), (0.3, 5000), (0, 9)]
        ],
        *[
            ("chi_square_tail", case)
            for case in [(0.3, 1), (3.84, 1), (5, 8), (15.5, 8), (900, 2)]
        ],
        *[
            ("f_tail", case)
            for case in [(0.01, 1, 10), (3.0, 2, 1000), (80, 1, 100_000), (1, 2, 2)]
        ],
        *[("kolmogorov_tail", (x,)) for x in (0.3, 0.99, 1, 1.36, 6)],
    ],
)
def test_tail_probabilities_match_numerical_integration(name, arguments):
    expected = getattr(brute_force, name)(*arguments)
    assert getattr(distributions, name)(*arguments) == pytest.approx(
        expected, rel=1e-8, abs=0
    )


def test_p_values_propagate_nulls_and_round_tiny_values_to_zero(spark):
    assert_function_outputs(
        spark,
        lambda z: distributions.p_value(distributions.normal_tail, z),
        {0: 0.5, 37.3: 0, None: None},
        "double",
    )
    assert distributions.two_sided_correlation_tail(-1.0, 10) == 0
    assert distributions.correlation_tail(-1.0, 10) == 1
