"""Tests for quality metrics (against brute force), line rules (by example) and verdicts (against labels)."""

from collections import Counter
from random import Random

import pyarrow.parquet as pq

from openbell.llm import quality, queries
from tests.llm.corpus import (
    assert_clashing_columns_unchanged,
    documents,
    sort_null_safe,
    generate_text,
    words_of,
)
from tests.support import index_by_key, to_records

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]

LINE_CASES = {
    "A plain sentence.": None,
    'She said "stop!"': None,
    "Write to us. help@example.com": None,
    "これは文です。": None,
    "Вчера мы долго искали на этом сайте кнопку Home, но так её и не нашли.": None,
    "请按Home键返回主屏幕。": None,
    "« Home »": "navigation",
    "It costs $5, or 10% less.": None,
    " ": None,
    "Our privacy policy " + "is long, " * 20 + "and dull.": None,
    "Home | News | Sport | Weather": "navigation",
    "Shop > Shoes > Boots": "navigation",
    "Read more...": "navigation",
    "This site uses cookies.": "boilerplate",
    "© 2020. ALL RIGHTS RESERVED.": "boilerplate",
    "cheap shoes best shoes v1.2": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "One### two&&& three.": "punctuation",
}


def plain_measures(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_match_reference_on_repetitive_texts(spark):
    rng = Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "é<", "\r\n", "\v"], k=i % 70))
        for i in range(400)
    ]
    actual = index_by_key(
        quality.assess_quality(documents(spark, enumerate(texts))),
        "doc_id",
        *METRIC_COLUMNS,
    )
    assert actual == dict(enumerate(map(plain_measures, texts)))


def test_reports_first_violated_rule_per_line(spark):
    actual = index_by_key(
        quality.assess_quality(documents(spark, enumerate(LINE_CASES))),
        "text",
        "broken_rules",
        "clean_text",
    )
    assert actual == {
        line: ([rule], "") if rule else ([], line) for line, rule in LINE_CASES.items()
    }


def test_drops_document_only_when_max_loss_is_exceeded(spark):
    body = generate_text(1).strip()
    menu = " | ".join(words_of(generate_text(2, 90)))
    with_boilerplate = f"Home | News | Sport\n{body}\nAll rights reserved."
    docs = documents(spark, [(1, body), (2, with_boilerplate), (3, f"{menu}\n{body}")])
    assert index_by_key(quality.clean(docs), "doc_id", "text") == {1: body, 2: body}
    assert (
        quality.clean(docs, max_loss=0.9).count()
        == quality.clean(docs, rules={}).count()
        == 3
    )


def test_preserves_non_latin_prose(spark):
    (russian,) = (line for line in LINE_CASES if line.startswith("Вчера"))
    assert index_by_key(
        quality.clean(documents(spark, [(1, russian)])), "doc_id", "text"
    ) == {1: russian}


def test_handles_edge_cases(odd_docs, no_docs):
    assessed = to_records(quality.assess_quality(odd_docs))
    cleaned = to_records(quality.clean(odd_docs))
    assert [tuple(row[name] for name in METRIC_COLUMNS) for row in assessed] == [
        plain_measures(row["text"]) for row in assessed
    ]
    assert sort_null_safe([row["doc_id"]] for row in cleaned) == sort_null_safe(
        zip([1, 8, 9, 9, -5, 2**62, None])
    )
    assert len(assessed) == odd_docs.count() and list(cleaned[0]) == odd_docs.columns
    assert_clashing_columns_unchanged(assessed + cleaned)
    assert quality.clean(no_docs).collect() == []


def test_quality_verdicts_query_matches_reference_and_labels(spark, small_dir):
    actual = {
        row["doc_id"]: row
        for row in to_records(queries.quality_verdicts(spark, small_dir))
    }
    for doc in to_records(pq.read_table(f"{small_dir}/documents.parquet")):
        assert tuple(
            actual[doc["doc_id"]][name] for name in METRIC_COLUMNS
        ) == plain_measures(doc["text"])
    assert not any(row["kept"] for row in actual.values() if row["base_failed"])
    labels = to_records(pq.read_table(f"{small_dir}/labels.parquet"))
    eligible_labels = [
        row for row in labels if not actual[row["doc_id"]]["base_failed"]
    ]
    assert (
        sum(actual[row["doc_id"]]["kept"] != row["quality"] for row in eligible_labels)
        <= len(eligible_labels) / 100
    )
