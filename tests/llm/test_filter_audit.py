"""Tests for the filter audit against a brute-force reference that applies the filters in every order."""

import itertools
import math
from random import Random

import pytest
from pyspark.sql import functions as F

from openbell.llm import filter_audit
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_unchanged,
    sort_null_safe,
    with_clashing_columns,
    words_of,
)
from tests.support import to_records, table

FILTER_NAMES = "wxyz"


def run_audit(spark, rows):
    flags_df = table(
        spark,
        "part string; good boolean; "
        + "; ".join(f"{name} boolean" for name in FILTER_NAMES),
        rows,
    )
    clashing_df = with_clashing_columns(flags_df).withColumns(
        dict.fromkeys(["failed", "state", "bit", "sizes"], F.lit(7))
    )
    return filter_audit.audit_filters(
        clashing_df,
        {name: F.col(name) for name in FILTER_NAMES},
        F.col("part"),
        {"good": F.col("good")},
    )


@pytest.fixture(scope="module")
def rows():
    rng = Random(5)
    flag_rows = [
        {
            name: rng.choice([True, False, False, None])
            for name in ["good", *FILTER_NAMES]
        }
        for _ in range(200)
    ]
    return [row | {"part": rng.choice(["a", "a", None])} for row in flag_rows] + [
        dict.fromkeys(FILTER_NAMES) | {"part": ""}
    ]


@pytest.fixture(scope="module")
def audit(spark, rows):
    return run_audit(spark, rows)


def reference_audit(rows):
    steps = []
    for order in itertools.permutations(FILTER_NAMES):
        remaining = rows
        for step, name in enumerate(order, start=1):
            removed, remaining = [row for row in remaining if row[name]], [
                row for row in remaining if not row[name]
            ]
            failing = [row for row in rows if row[name]]
            n_unique_fails = sum(
                not any(row[other] for other in FILTER_NAMES if other != name)
                for row in failing
            )
            counts = (
                len(remaining),
                len(removed),
                len(failing) - len(removed),
                n_unique_fails,
                sum(bool(r["good"]) for r in removed),
            )
            steps.append((name, "".join(order), step, *counts))
    return [
        (*step, sum(other[4] for other in steps if other[0] == name))
        for name, *step in steps
    ]


@pytest.mark.parametrize("n_filters", [1, 2, 5, filter_audit.MAX_FILTERS])
def test_orders_per_edge_is_product_of_prefix_and_suffix_permutations(n_filters):
    edges = filter_audit.count_orders_per_edge(n_filters)
    assert len(edges) == n_filters * 2 ** (n_filters - 1)
    for (state, _), n_orders in edges.items():
        assert n_orders == math.factorial(state.bit_count()) * math.factorial(
            n_filters - 1 - state.bit_count()
        )


def test_steps_match_reference_for_every_order(audit, rows):
    rows_by_part = {
        part: [row for row in rows if row["part"] == part] for part in ("a", "", None)
    }
    expected = [
        (part, *step)
        for part, part_rows in rows_by_part.items()
        for step in reference_audit(part_rows)
    ]
    assert sort_null_safe(audit.steps().collect()) == sort_null_safe(expected)


def test_fair_shares_sum_to_total_removed(audit, rows):
    shares = to_records(audit.shares().where("part = 'a'"))
    part_rows = [row for row in rows if row["part"] == "a"]
    assert sum(share["fair_share"] for share in shares) == pytest.approx(
        sum(any(map(r.get, FILTER_NAMES)) for r in part_rows)
    )
    for share in shares:
        assert share["fails"] == sum(bool(row[share["filter"]]) for row in part_rows)
        assert share["unique_fails"] < share["fair_share"] < share["fails"]


def test_custom_orders_may_omit_filters(audit):
    partial_order_df = audit.steps(["zw"], ">").where("part = 'a'")
    expected_df = (
        audit.steps(["zwxy"])
        .where("part = 'a' and step <= 2")
        .withColumn("filter_order", F.lit("z>w"))
    )
    assert sort_null_safe(partial_order_df.collect()) == sort_null_safe(
        expected_df.collect()
    )
    for invalid_orders in (["zz"], ["q"], itertools.repeat("z")):
        with pytest.raises(ValueError):
            audit.steps(invalid_orders)


def test_document_stats_on_edge_cases(odd_docs, either_size):
    def reference_stats(doc_id, text):
        same_text_ids = [
            other_id
            for other_id, other_text, _ in EDGE_CASE_ROWS
            if (other_text or "") == text and None not in (doc_id, other_id)
        ]
        is_duplicate = any(other_id < doc_id for other_id in same_text_ids)
        words = words_of(text)
        n_capitals = sum("A" <= char <= "Z" for char in text)
        return (
            doc_id,
            len(words),
            len(set(words)),
            len(text),
            n_capitals,
            bool(set(text) & set("#$%&*|")),
            is_duplicate,
        )

    actual = to_records(filter_audit.compute_document_stats(odd_docs))
    columns = [
        "doc_id",
        "n_words",
        "n_distinct_words",
        "n_chars",
        "n_capitals",
        "has_symbol",
        "is_later_copy",
    ]
    expected = [
        reference_stats(doc_id, text or "") for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert sort_null_safe(map(row.get, columns) for row in actual) == sort_null_safe(
        expected
    )
    assert_clashing_columns_unchanged(actual)


def test_empty_input(spark, no_docs):
    assert (
        filter_audit.compute_document_stats(no_docs).collect()
        == run_audit(spark, []).steps().collect()
        == []
    )
