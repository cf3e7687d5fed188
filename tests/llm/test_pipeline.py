"""Tests for the corpus pipeline stages, run in sequence and in isolation."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from openbell.llm import chunks
from openbell.sources.scratch import stage
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_unchanged,
    documents,
    sort_null_safe,
    generate_text,
    with_clashing_columns,
)
from tests.support import to_records

# Fake credential, used only for testing.
TEXT_WITH_SECRET = 'Then token = "9f3c07be51d84a26c0e7b19d5a4f8362d10c7e95" was set.'


def test_chained_stages_produce_expected_outputs(spark):
    extra_rows = [
        (30, " | ".join(generate_text(30).split()), "a"),
        (31, "Home | News | Sport\n" + generate_text(31), "b"),
        (32, generate_text(31), "a"),
        (33, generate_text(33) + TEXT_WITH_SECRET, "b"),
    ]
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS + extra_rows))
    stage_outputs = {}
    columns = docs.columns
    for name, transform in corpus_pipeline.STAGES:
        docs = stage(transform(spark, docs, "unused"))
        stage_outputs[name] = to_records(docs)
    cleaned, deduplicated, redacted, mixed, encoded = stage_outputs.values()
    for rows in (cleaned, deduplicated, redacted, mixed):
        assert list(rows[0]) == columns and all(
            row["n_chars"] == len(row["text"]) for row in rows
        )
        assert_clashing_columns_unchanged(rows)

    assert Counter(row["doc_id"] for row in cleaned) == Counter(
        [1, 8, 9, 9, -5, 2**62, None, 31, 32, 33]
    )
    assert Counter(row["doc_id"] for row in deduplicated) == Counter(
        [1, 8, -5, None, 31, 33]
    )
    texts = {row["doc_id"]: row["text"] for row in redacted}
    assert (len(redacted), texts[31], texts[33]) == (
        6,
        generate_text(31),
        generate_text(33) + 'Then token = "[SECRET]" was set.',
    )
    assert [row["doc_id"] for row in mixed].count(33) == 3
    tokenizer = Tokenizer.from_file(chunks.get_default_tokenizer())
    expected = [
        (row["doc_id"], tokenizer.encode(texts[row["doc_id"]]).ids, True)
        for row in mixed
    ]
    assert sort_null_safe(
        (row["doc_id"], row["token_ids"], row["round_trips"]) for row in encoded
    ) == sort_null_safe(expected)


@pytest.mark.parametrize(
    ("name", "n_wordless"), list(zip(dict(corpus_pipeline.STAGES), [0, 1, 4, 0, 4]))
)
def test_each_stage_handles_edge_cases_in_isolation(spark, odd_docs, name, n_wordless):
    tagged_df = odd_docs.withColumn(
        "lang", F.expr("if(coalesce(text, '') rlike '[A-Za-z]', lang, 'none')")
    )
    rows = to_records(dict(corpus_pipeline.STAGES)[name](spark, tagged_df, "unused"))
    assert [row["lang"] for row in rows].count("none") == n_wordless < len(rows)


def test_empty_input(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
