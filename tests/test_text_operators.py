"""Tests for the lexicon, TF-IDF and uniqueness operators against dense brute-force references."""

import random
from collections import Counter
from datetime import date

import numpy as np
import pytest
import regex

from openbell.operators import lexicon, terms, uniqueness
from tests.support import (
    LARGE_DATA_CONFIG,
    assert_same_rows,
    index_by_key,
    measure_disk_bytes,
    configured,
    table,
)

STOP_WORDS = ["the", "of"]


@pytest.mark.parametrize("slots", [1, lexicon.SIEVE_SLOTS])
def test_lexicon_matches_are_exact_despite_prefilter_false_positives(
    spark, either_size, monkeypatch, slots
):
    monkeypatch.setattr(lexicon, "SIEVE_SLOTS", slots)
    texts = [
        "The company had bad results, WEAK margins 12",
        "fine",
        "",
        "1 2",
        "straße bad weak bad",
    ]
    documents_df = table(spark, "no int; body string", enumerate(texts))
    lexicon_rows = [
        ("sad", "BAD"),
        ("sad", "BAD"),
        ("sad", "WEAK"),
        ("sad", "STRASSE"),
        ("soft", "WEAK"),
    ]
    lexicon_df = table(spark, "category string; word string", lexicon_rows)

    ratios_df = lexicon.category_ratios(
        documents_df, "body", lexicon_df, ["sad", "soft"]
    )
    assert index_by_key(ratios_df, "no", "word_count", "sad_ratio", "soft_ratio") == {
        0: (7, 2 / 7, 1 / 7),
        1: (1, 0, 0),
        2: (0, None, None),
        3: (0, None, None),
        4: (4, 1, 1 / 4),
    }
    matches = index_by_key(
        lexicon.first_matches(documents_df, "body", lexicon_df, "sad", 3),
        "no",
        "first_matches",
        "n_matches",
    )
    assert matches == dict.fromkeys([1, 2, 3], ([], 0)) | {
        0: (["BAD", "WEAK"], 2),
        4: (["STRASSE", "BAD", "WEAK"], 4),
    }


@pytest.fixture(scope="module")
def corpus():
    """Return (key, group, day, text) rows.

    Includes duplicate texts, empty texts, a single-document group and a group with no tokens.
    """
    rng = random.Random(4)
    sample_words = [
        "Risk",
        "risk.",
        "the",
        "of",
        "a",
        "42",
        "cash-flow",
        "é𝛼",
        "debt",
        "growth",
        "x_y",
    ]
    texts = [
        " ".join(rng.choices(sample_words, k=rng.randrange(14))) for _ in range(30)
    ] + ["debt of the risk"] * 10
    rows = [
        (key, rng.choice("aab"), date(2021, 1, rng.randint(1, 6)), text)
        for key, text in enumerate(texts)
    ]
    first_day = date(2021, 1, 1)
    second_day = date(2021, 1, 2)
    return [
        *rows,
        (90, "lone", first_day, "risk"),
        (91, "mute", first_day, ""),
        (92, "mute", second_day, "a"),
    ]


def reference_tfidf(corpus, max_terms, ngram_lengths=(1, 2)):
    doc_term_counts = []
    for *_, text in corpus:
        tokens = [
            token
            for token in regex.findall(r"[\p{L}\p{N}_]{2,}", text.lower())
            if token not in STOP_WORDS
        ]
        doc_term_counts.append(
            Counter(
                " ".join(tokens[i : i + n])
                for n in ngram_lengths
                for i in range(len(tokens) - n + 1)
            )
        )
    total_counts = sum(doc_term_counts, Counter())
    shared_terms = [
        term
        for term in total_counts
        if sum(term in counts for counts in doc_term_counts) >= 2
    ]
    top_terms = sorted(shared_terms, key=lambda term: (-total_counts[term], term))[
        :max_terms
    ]
    tf = np.array([[counts[term] for term in top_terms] for counts in doc_term_counts])
    idf = np.log((1 + len(doc_term_counts)) / (1 + (tf > 0).sum(axis=0))) + 1
    weights = (tf > 0) * (1 + np.log(np.maximum(tf, 1))) * idf
    return top_terms, weights / np.maximum(
        np.linalg.norm(weights, axis=1, keepdims=True), 1e-99
    )


def fit_and_vectorize(
    spark, corpus, max_terms, ngram_range=(1, 2), stop_words=STOP_WORDS
):
    documents_df = table(spark, "key int; sector string; day date; body string", corpus)
    stop_words_df = table(spark, "word string", zip(stop_words))
    vocabulary = terms.fit_vocabulary(
        documents_df, "body", stop_words_df, max_terms, ngram_range
    )
    return vocabulary, vocabulary.with_vectors(documents_df, "body")


@pytest.mark.parametrize(
    ("lengths", "n_more_stop_words"),
    [((1, 2), 0), ((1, 2), 20_000), ((1,), 0), ((2, 3, 4), 0)],
)
def test_tfidf_weights_match_reference(spark, corpus, lengths, n_more_stop_words):
    stop_words = [*[f"unused{i}" for i in range(n_more_stop_words)], *STOP_WORDS]
    expected_terms, weights = reference_tfidf(corpus, 50, lengths)
    vocabulary, vectors_df = fit_and_vectorize(
        spark, corpus, 50, (min(lengths), max(lengths)), stop_words
    )
    assert vocabulary.terms["term"].to_pylist() == expected_terms
    vectors = index_by_key(vectors_df, "key", "term_nos", "weights")
    for (key, *_), expected in zip(corpus, weights):
        actual = dict(zip(*vectors[key]))
        assert actual == pytest.approx(
            {i: weight for i, weight in enumerate(expected) if weight}
        )


def test_no_shared_terms_yields_empty_vocabulary_and_distance_of_one(spark):
    vocabulary, vectors_df = fit_and_vectorize(
        spark, [(1, "a", None, "one text"), (2, "a", None, "")], 20
    )
    assert len(vocabulary.terms) == 0
    assert index_by_key(
        uniqueness.distance_from_group_centroid(vectors_df, "key", "sector"),
        "key",
        "distance",
    ) == {1: 1, 2: 1}


def test_centroid_distances_match_reference(spark, corpus, either_size):
    _, weights = reference_tfidf(corpus, 20)
    _, vectors_df = fit_and_vectorize(spark, corpus, 20)

    def expected_distance(vector, peer_indices):
        centroid = weights[peer_indices].mean(axis=0)
        return pytest.approx(
            1 - vector @ centroid / np.linalg.norm(centroid) if centroid.any() else 1,
            abs=1e-12,
        )

    group_distances = index_by_key(
        uniqueness.distance_from_group_centroid(vectors_df, "key", "sector"),
        "key",
        "group_docs",
        "distance",
    )
    past_distances = index_by_key(
        uniqueness.distance_from_past_centroid(vectors_df, "key", "sector", "day"),
        "key",
        "earlier_docs",
        "distance",
    )
    for (key, group, day, _), vector in zip(corpus, weights):
        peer_indices = [i for i, row in enumerate(corpus) if row[1] == group]
        earlier_indices = [i for i in peer_indices if corpus[i][2] < day]
        assert group_distances[key] == (
            len(peer_indices),
            expected_distance(vector, peer_indices) if len(peer_indices) > 1 else 0,
        )
        assert past_distances[key] == (
            len(earlier_indices),
            expected_distance(vector, earlier_indices) if earlier_indices else None,
        )


def test_past_centroid_distance_is_unchanged_when_day_spans_multiple_blocks(
    spark, corpus, either_size, monkeypatch
):
    _, vectors_df = fit_and_vectorize(spark, corpus, 20)
    expected_df = uniqueness.distance_from_past_centroid(
        vectors_df, "key", "sector", "day"
    )
    monkeypatch.setattr(uniqueness, "BLOCK_ROWS", 2)
    assert_same_rows(
        uniqueness.distance_from_past_centroid(vectors_df, "key", "sector", "day"),
        expected_df,
    )


def test_past_centroid_is_joined_per_vector_not_per_term(spark):
    vectors_df = spark.range(2000, numPartitions=2).selectExpr(
        "xxhash64(id) as key",
        "'Energy' as sector",
        "date_from_unix_date(int(id % 100)) as day",
        "sequence(0, 299) as term_nos",
        "array_repeat(1 / sqrt(300), 300) as weights",
    )
    with configured(spark, LARGE_DATA_CONFIG):
        disk_bytes = measure_disk_bytes(
            spark,
            lambda: uniqueness.distance_from_past_centroid(
                vectors_df, "key", "sector", "day"
            ).collect(),
        )
    assert disk_bytes < 6 * 2000 * 300
