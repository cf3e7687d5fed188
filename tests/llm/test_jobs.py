"""End-to-end tests for the corpus jobs, run through the CLI."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from openbell import cli, llm
from openbell.llm import jobs, token_files
from openbell.llm.queries import read_documents
from tests.llm.corpus import (
    assert_clashing_columns_unchanged,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import index_by_key, to_records

# Fake credential, used only for testing.
TEXT_WITH_SECRET = 'Then token = "9f3c07be51d84a26c0e7b19d5a4f8362d10c7e95" was set.'


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that chains CLI commands over documents and returns the final output directory."""

    def run_commands(docs, *commands):
        with_clashing_columns(docs).coalesce(2).write.parquet(
            f"{tmp_path}/0/documents.parquet"
        )
        for i, command in enumerate(commands):
            cli.main(
                [
                    *command.split(),
                    "--input",
                    f"{tmp_path}/{i}",
                    "--output",
                    f"{tmp_path}/{i + 1}",
                ],
                llm,
                [jobs],
            )
        return f"{tmp_path}/{len(commands)}"

    return run_commands


def test_jobs_can_be_chained(spark, run):
    texts = [
        generate_text(1),
        generate_text(1),
        "Too short.",
        generate_text(1)[:100] + "X. " + generate_text(2),
        generate_text(3) + TEXT_WITH_SECRET,
    ]
    commands = [
        "clean_documents",
        "drop_near_duplicates --max-distance 2",
        "remove_repeated_passages",
        "redact_secrets",
    ]
    rows = to_records(
        read_documents(spark, run(documents(spark, enumerate(texts)), *commands))
    )
    expected = {
        0: generate_text(1),
        3: "X. " + generate_text(2),
        4: generate_text(3) + 'Then token = "[SECRET]" was set.',
    }
    assert {row["doc_id"]: row["text"] for row in rows} == expected
    assert all(row["n_chars"] == len(row["text"]) for row in rows)
    assert_clashing_columns_unchanged(rows)


def test_drops_toxic_documents_including_unlabeled(spark, run, tmp_path):
    # The insult is synthetic test data.
    docs = documents(
        spark,
        [
            (i, generate_text(i, 20) + "You stupid idiot." * (i % 3 == 0))
            for i in range(90)
        ],
    )
    spark.range(60).selectExpr(
        "id as doc_id", "int(id % 3 = 0) as toxic"
    ).write.parquet(f"{tmp_path}/labels")
    filtered_df = read_documents(
        spark, run(docs, f"drop_toxic_documents --labels {tmp_path}/labels")
    )
    assert sorted(index_by_key(filtered_df, "doc_id", "text")) == [
        i for i in range(90) if i % 3
    ]


def test_mixes_overlapping_sources_by_weight(spark, run, tmp_path):
    docs = documents(
        spark,
        [
            (i, generate_text(i, 10), ["web", "web news", "spam"][i % 3])
            for i in range(24)
        ],
    )
    output_dir = run(
        docs.withColumn("source", F.split("source", " ")),
        "mix_sources --weights web=1 news=2",
    )
    assert Counter(
        row["doc_id"] % 3 for row in to_records(read_documents(spark, output_dir))
    ) == {0: 8, 1: 16}
    with pytest.raises(ValueError, match="spam"):
        jobs.mix_sources(spark, output_dir, f"{tmp_path}/again", ["spam=1"])


def test_normalizes_whitespace_only_when_words_are_removed(spark, run):
    docs = documents(spark, enumerate(["a b\nc  d", "x\ty a b c z", None]))
    result_df = read_documents(
        spark, run(docs, "remove_repeated_words --window-words 3")
    )
    assert index_by_key(result_df, "doc_id", "text", "n_chars") == {
        0: ("a b\nc  d", 8),
        1: ("x y z", 5),
        2: (None, None),
    }


def test_writes_clusters_and_filter_shares(spark, tiny_dir, tmp_path):
    for command in (
        "cluster_embeddings --n-clusters 3 --rounds 1",
        "audit_filters --part source",
    ):
        cli.main(
            [*command.split(), "--input", tiny_dir, "--output", str(tmp_path)],
            llm,
            [jobs],
        )
    assigned_df, clusters_df, steps_df, shares_df = (
        spark.read.parquet(f"{tmp_path}/{name}.parquet")
        for name in ("embeddings", "clusters", "filter_steps", "filter_shares")
    )
    assert Counter(row["cluster"] for row in to_records(assigned_df)) == index_by_key(
        clusters_df, "cluster", "n_vectors"
    )
    reassigned_df = jobs.assign_embeddings(
        spark, tiny_dir, f"{tmp_path}/again", f"{tmp_path}/clusters.parquet"
    )
    assert index_by_key(reassigned_df, "vec_id", "cluster", "distance") == index_by_key(
        assigned_df, "vec_id", "cluster", "distance"
    )
    with pytest.raises(ValueError, match="32 dimensions"):
        jobs.assign_embeddings(
            spark, tiny_dir, f"{tmp_path}/narrow", f"{tmp_path}/clusters.parquet", 32
        )
    n_sources = read_documents(spark, tiny_dir).select("source").distinct().count()
    assert (steps_df.count(), shares_df.count()) == (600 * n_sources, 5 * n_sources)


def test_writes_balanced_shards(spark, run):
    output_dir = run(
        documents(spark, [(i, generate_text(i)) for i in range(6)]),
        "write_shards --n-shards 3",
    )
    assert Counter(
        row["shard"] for row in to_records(spark.read.parquet(f"{output_dir}/shards"))
    ) == {0: 2, 1: 2, 2: 2}


def test_writes_token_files(spark, run):
    output_dir = run(
        documents(spark, [(1, "Hello world"), (2, None)]),
        "write_token_files --end-id 50256 --encoding delta",
    )
    actual = index_by_key(
        token_files.read_token_files(spark, f"{output_dir}/tokens"),
        "doc_id",
        "start",
        "token_ids",
    )
    assert actual == {1: (0, [15496, 995, 50256]), 2: (3, [50256])}


def test_does_not_overwrite_existing_table(spark, run):
    data_dir = run(documents(spark, [(1, "Too short.")]))
    with pytest.raises(AnalysisException, match="already exists"):
        jobs.clean_documents(spark, data_dir, data_dir)
    assert index_by_key(read_documents(spark, data_dir), "doc_id", "text") == {
        1: "Too short."
    }
