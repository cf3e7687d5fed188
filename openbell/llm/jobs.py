"""Batch jobs that run the corpus operators from an input directory to an output directory.

Jobs read ``documents.parquet`` and most write a table of the same name, so they can be chained. Existing
tables are never overwritten. Each job handles nulls, duplicates and other edge cases as its operator does.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from openbell.llm import (
    anchors,
    clustering,
    mixing,
    quality,
    queries,
    repeats,
    secret_scan,
    sharding,
    simhash,
    token_files,
    toxicity,
)
from openbell.llm.columns import packed, refresh_n_chars, unpacked, word_count
from openbell.llm.secret_examples import generate_synthetic_findings
from openbell.operators.joins import lookup_join
from openbell.sources.scratch import stage


def _write(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.parquet(path)


def _write_documents(docs: DataFrame, output_dir: str) -> DataFrame:
    return _write(refresh_n_chars(docs), f"{output_dir}/documents.parquet")


def clean_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    max_loss: float = quality.MAX_LOSS,
) -> DataFrame:
    """Remove low-quality lines, and drop documents that are too short, repetitive or lose too much text."""
    return _write_documents(
        quality.clean(queries.read_documents(spark, data_dir), max_loss=max_loss),
        output_dir,
    )


def drop_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    docs = queries.read_documents(spark, data_dir)
    return _write_documents(
        simhash.drop_near_duplicates(docs, shingle_words, max_distance), output_dir
    )


def remove_repeated_passages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    min_bytes: int = repeats.MIN_BYTES,
) -> DataFrame:
    """Remove passages that appear in an earlier document. All rows are kept, even if their text becomes empty."""
    deduped_df = repeats.remove_repeats(
        packed(queries.read_documents(spark, data_dir), "doc_id", "text"), min_bytes
    )
    return _write_documents(
        unpacked(deduped_df, text=F.when(F.isnotnull("text"), F.col("kept_text"))),
        output_dir,
    )


def remove_repeated_words(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    window_words: int = anchors.WINDOW_WORDS,
) -> DataFrame:
    """Remove word sequences that appear in an earlier document.

    All rows are kept. Texts with no removals are unchanged; in the rest, words are rejoined with single spaces.
    """
    docs = packed(queries.read_documents(spark, data_dir), "doc_id", "text")
    deduped_df = anchors.remove_repeated_words(docs, window_words)
    return _write_documents(
        unpacked(
            deduped_df, text=F.expr("if(size(removed_spans) > 0, kept_text, text)")
        ),
        output_dir,
    )


def drop_toxic_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    labels: str | None = None,
    threshold: float = toxicity.THRESHOLD,
) -> DataFrame:
    """Drop documents classified as toxic, along with all rows that share their doc_id. Null ids match each other.

    ``labels`` is a Parquet training table of doc_id and toxic, defaulting to ``labels.parquet`` in ``data_dir``.
    """
    join_key = F.struct("doc_id").alias("key")
    scores_df = stage(queries.toxicity_scores(spark, data_dir, labels))
    toxic_keys_df = (
        scores_df.where(F.col("toxic_probability") > threshold)
        .select(join_key)
        .distinct()
    )
    non_toxic_df = lookup_join(
        packed(queries.read_documents(spark, data_dir), join_key),
        toxic_keys_df,
        ["key"],
        "left_anti",
    )
    return _write_documents(unpacked(non_toxic_df), output_dir)


def redact_secrets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    findings: str | None = None,
    path_column: str = "source",
    threshold: float = secret_scan.THRESHOLD,
) -> DataFrame:
    """Mask credentials.

    ``findings`` is a Parquet table of reviewed findings to train the filter on. Synthetic findings are the default.
    """
    model = secret_scan.fit_filter(
        spark.read.parquet(findings) if findings else generate_synthetic_findings(spark)
    )
    redacted_df = secret_scan.redact(
        queries.read_documents(spark, data_dir), model, path_column, threshold
    )
    return _write_documents(redacted_df, output_dir)


def mix_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    weights: Sequence[str] = (),
    total_words: int | None = None,
    max_epochs: int = mixing.MAX_EPOCHS,
    seed: int = mixing.SEED,
) -> DataFrame:
    """Upsample and downsample documents so word counts per source match the weights, given as SOURCE=WEIGHT.

    Sources without a weight are excluded; if no weights are given, all are weighted equally. The source column may
    be an array for documents that belong to several sources. A weight for an unknown source raises ValueError.
    """
    docs = queries.read_documents(spark, data_dir)
    is_multi_source = docs.schema["source"].dataType.typeName() == "array"
    corpus = mixing.Corpus(
        docs,
        F.col("source") if is_multi_source else F.array("source"),
        word_count(),
        seed,
    )
    source_weights = {
        source: float(weight)
        for source, _, weight in (entry.rpartition("=") for entry in weights)
    }
    if unknown := source_weights.keys() - corpus.source_sizes.keys():
        raise ValueError(f"No document belongs to the sources {sorted(unknown)}.")
    mixture = corpus.plan(
        source_weights or dict.fromkeys(corpus.source_sizes, 1), total_words, max_epochs
    )
    return _write_documents(corpus.mix(mixture), output_dir)


def write_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    n_shards: int = queries.N_SHARDS,
    seed: int = sharding.SEED,
) -> DataFrame:
    """Write the documents in random order to ``shards``, with an equal number of rows per shard."""
    return sharding.write_shards(
        queries.read_documents(spark, data_dir), f"{output_dir}/shards", n_shards, seed
    )


def write_token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    end_id: int,
    tokenizer: str | None = None,
    encoding: str = "dictionary",
) -> DataFrame:
    """Write each document's token ids, followed by ``end_id``, to ``tokens`` using dictionary or delta encoding."""
    tokens_dir = f"{output_dir}/tokens"
    token_files.write_token_files(
        queries.read_documents(spark, data_dir), tokens_dir, end_id, tokenizer, encoding
    )
    return token_files.read_token_files(spark, tokens_dir)


def cluster_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    n_clusters: int = clustering.N_CLUSTERS,
    rounds: int = clustering.N_ITERATIONS,
    dimensions: int = clustering.Grid.dimensions,
    seed: int = clustering.SEED,
) -> DataFrame:
    """Write the usable rows of ``embeddings.parquet`` with their cluster and distance, and list the clusters."""
    embeddings_df = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    model = clustering.fit(
        embeddings_df, n_clusters, rounds, seed, clustering.Grid(dimensions)
    )
    assigned_df = _write(
        model.assign(embeddings_df), f"{output_dir}/embeddings.parquet"
    )
    return _write(model.summary(assigned_df), f"{output_dir}/clusters.parquet")


def assign_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    clusters: str,
    dimensions: int = clustering.Grid.dimensions,
) -> DataFrame:
    """Write the usable rows of ``embeddings.parquet`` with their nearest centroid of an earlier clustering.

    ``clusters`` is the ``clusters.parquet`` that ``cluster_embeddings`` wrote. Its centroids do not move, so the
    cluster numbers of all deliveries mean the same.
    """
    model = clustering.Clustering.of_summary(
        spark.read.parquet(clusters), clustering.Grid(dimensions)
    )
    assigned_df = model.assign(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return _write(assigned_df, f"{output_dir}/embeddings.parquet")


def audit_filters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    labels: str | None = None,
    part: str = "lang",
) -> DataFrame:
    """Write what the standard filters remove at each step of every ordering, plus each filter's Shapley value.

    ``labels`` is a Parquet table of doc_id, quality and toxic, defaulting to ``labels.parquet`` in ``data_dir``.
    """
    audit = queries.standard_audit(spark, data_dir, labels, part)
    _write(audit.steps(), f"{output_dir}/filter_steps.parquet")
    return _write(audit.shares(), f"{output_dir}/filter_shares.parquet")
