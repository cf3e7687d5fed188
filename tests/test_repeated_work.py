"""Tests that known results are reused instead of recomputed."""

import pyarrow as pa
import pytest

from openbell.functions import words
from openbell.functions.text import build_token_measure
from openbell.learning.importance import permutation_importance
from tests.support import index_by_key


def test_word_predicate_is_cached_across_batches():
    evaluated_words = []
    measure = build_token_measure(
        lambda word: evaluated_words.append(word) or word == "loss"
    )
    for text in ("a loss", "loss after a loss"):
        (tokens,) = words.split_words(pa.array([text]), measure.keep)
        assert measure.compute(tokens)[0]["listed"].as_py() == ["loss"] * text.count(
            "loss"
        )
    assert evaluated_words == ["a", "loss", "after"]


def test_word_cache_is_bounded_and_skips_long_words(monkeypatch):
    monkeypatch.setattr(words, "_REMEMBERED_WORDS", 3)
    cache = words.WordPredicateCache(str.isalpha)
    assert [cache[word] for word in ["a", "1", "b", "2", "a", "z" * 99]] == [
        True,
        False,
        True,
        False,
        True,
        True,
    ]
    assert list(cache) == ["2", "a"]


def test_permutation_importance_skips_prediction_for_unchanged_rows(spark):
    predicted_row_counts = []

    def predict(df, feature_values, output_col):
        predicted_row_counts.append(df.count())
        return df.withColumn(output_col, feature_values[0])

    examples_df = spark.range(50).selectExpr(
        "id as key", "array(double(id), 1d) as features", "double(id) as target"
    )
    importance_df = permutation_importance(
        examples_df, ["varying", "constant"], predict, 4, 42
    )
    assert index_by_key(importance_df, "feature", "importance_mean") == {
        "varying": pytest.approx(2, abs=0.5),
        "constant": 0,
    }
    assert predicted_row_counts[-1] <= 4 * (50 + 1)
