"""The corpus operators as commands over a folder that holds ``documents.parquet``, with their usual settings."""

import hashlib
import itertools
import zlib
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegralType

from openbell.llm import (
    anchors,
    bpe,
    clustering,
    filter_audit,
    quality,
    repeats,
    secret_scan,
    sharding,
    simhash,
    token_files,
    toxicity,
)
from openbell.llm.arrays import flatten_lists
from openbell.llm.columns import apply_in_blocks, text_or_empty, word_count
from openbell.llm.flow import Source
from openbell.llm.mixing import Corpus
from openbell.llm.secret_examples import generate_synthetic_findings
from openbell.operators.joins import lookup_join
from openbell.session import configure_arrow_batch_size
from openbell.sources.literals import literal_table
from openbell.sources.scratch import new_scratch_path, stage

N_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
END_ID = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configure the Arrow batch size for full documents and read the corpus: doc_id, text, lang, source and n_chars."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def assign_cyclic_weights(sources: Iterable[Source]) -> dict[Source, int]:
    """Assign the repeating weights 1, 2, 3 to the sources of a corpus that has no weights of its own."""
    return dict(zip(sources, itertools.cycle([1, 2, 3])))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def _checksum_token_ids(
    checksum_fn: Callable[[memoryview], object], result_type: str
) -> Column:
    """Compute a checksum of token_ids encoded as little-endian unsigned 32-bit integers."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(id_lists)
        return pa.array(
            [
                checksum_fn(ids[start:end].astype("<u4").data)
                for start, end in itertools.pairwise(offsets)
            ]
        )

    return apply_in_blocks(compute_checksums, F.col("token_ids"), result_type)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return its token count and digests of the ids and the decoded text."""
    return bpe.round_trip(_read_texts(spark, data_dir), bpe.Vocabulary.load()).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        _checksum_token_ids(
            lambda data: hashlib.sha256(data).hexdigest(), "string"
        ).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the first document of its near-duplicate group."""
    groups = simhash.find_near_duplicates(_read_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept after line-level filtering."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality.assess_quality(_read_texts(spark, data_dir)).select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        F.size("broken_rules").alias("n_removed_lines"),
        "lost_share",
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, labels_path: str | None = None
) -> DataFrame:
    """Train a classifier chain that predicts the other categories before the toxic label, and score each document.

    Labels have doc_id and toxic columns and default to ``labels.parquet`` in ``data_dir``. Any other 0/1 column
    except quality is a category; if there are none, weak labels are derived from keywords. A category with no
    positive examples gets null scores.
    """
    docs, labels = _read_texts(spark, data_dir), spark.read.parquet(
        labels_path or f"{data_dir}/labels.parquet"
    )
    flag_cols = [
        field.name
        for field in labels.schema
        if isinstance(field.dataType, IntegralType | BooleanType)
    ]
    category_cols = [
        name for name in flag_cols if name not in ("doc_id", "quality", "toxic")
    ]
    labels = labels.groupBy("doc_id").agg(
        *[F.max(name).alias(name) for name in (*category_cols, "toxic")]
    )
    examples = lookup_join(docs, labels, ["doc_id"], "inner")
    categories = category_cols or list(toxicity.CATEGORY_KEYWORDS)
    chain = toxicity.fit_classifier_chain(
        examples if category_cols else toxicity.with_weak_labels(examples),
        [*categories, "toxic"],
    )
    output_types = {"toxic": "boolean"} | {
        f"{name}_probability": "double" for name in ("toxic", *categories)
    }
    scores = toxicity.score(docs, chain)
    missing_cols = {
        name: F.lit(None).cast(sql_type)
        for name, sql_type in output_types.items()
        if name not in scores.columns
    }
    return scores.withColumns(missing_cols).select("doc_id", *output_types)


def shuffled_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents in random order to 40 shards with equal row counts, and return each one's shard and slot."""
    shards = sharding.write_shards(
        read_documents(spark, data_dir),
        output_dir or new_scratch_path(spark, "shards"),
        N_SHARDS,
    )
    return shards.select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("bigint") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more bytes that occur in an earlier document, and summarize removals per document."""
    deduplicated = repeats.remove_repeats(_read_texts(spark, data_dir))
    return deduplicated.withColumn(
        "n_bytes", F.octet_length(text_or_empty()).cast("bigint")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_file_contents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, length and checksum."""
    token_dir = output_dir or new_scratch_path(spark, "tokens")
    token_files.write_token_files(read_documents(spark, data_dir), token_dir, END_ID)
    stored = token_files.read_token_files(spark, token_dir)
    return stored.select(
        "doc_id",
        "start",
        "n_tokens",
        _checksum_token_ids(zlib.crc32, "bigint").alias("ids_crc32"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials, using source as its path, and return their locations and the redacted text."""
    model = secret_scan.fit_filter(generate_synthetic_findings(spark))
    scanned = secret_scan.scan(read_documents(spark, data_dir), model, "source")
    return scanned.select(
        "doc_id",
        F.size("secrets").cast("bigint").alias("n_secrets"),
        "secrets",
        "redacted_text",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to the same word count using cyclic source weights, and return the words sampled per document."""
    sizes = stage(
        read_documents(spark, data_dir).select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    corpus = Corpus(
        sizes.withColumn("sources", F.array("source")), F.col("sources"), F.col("size")
    )
    mixture = corpus.plan(assign_cyclic_weights(corpus.source_sizes))
    target_rows = [
        ([source], size, mixture.targets[source])
        for source, size in corpus.source_sizes.items()
    ]
    targets = literal_table(
        spark,
        target_rows,
        {"sources": "array<string>", "source_size": "bigint", "target": "double"},
    )
    sampled = lookup_join(corpus.select(mixture), targets, ["sources"]).withColumn(
        "copies", F.size("drawn_for")
    )
    return sampled.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies as taken",
        "source",
        "copies",
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ``embeddings.parquet``; give each vector's cluster and distance, the inertias and a centroid digest."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    model = clustering.fit(vectors)
    assignments = stage(model.assign(vectors).select("vec_id", "cluster", "distance"))
    digest = F.sha2(
        F.array_join(F.col("centroid").cast("array<string>"), ","), 256
    ).alias("centroid_sha256")
    clusters = model.summary(assignments).select(
        "cluster", "cluster_inertia", "inertia", digest
    )
    return lookup_join(assignments, clusters, ["cluster"]).select(
        *assignments.columns, *clusters.columns[1:]
    )


def standard_audit(
    spark: SparkSession,
    data_dir: str,
    labels_path: str | None = None,
    group_col: str = "lang",
) -> filter_audit.FilterAudit:
    """Audit the standard filters by ``group_col``, treating null as '', and count the good and toxic documents removed.

    Labels have doc_id, quality and toxic columns and default to ``labels.parquet`` in ``data_dir``. A document
    counts as good or toxic if any of its label rows marks it as such.
    """
    grouped_labels = spark.read.parquet(
        labels_path or f"{data_dir}/labels.parquet"
    ).groupBy("doc_id")
    doc_labels = grouped_labels.agg(
        F.expr("any(quality = 1) as good"), F.expr("any(toxic = 1) as toxic")
    ).where("good or toxic")
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", F.col(group_col).cast("string").alias("part")
    )
    labeled_stats = lookup_join(
        filter_audit.compute_document_stats(docs), doc_labels, ["doc_id"]
    )
    filters = {
        name: F.expr(reject_expr)
        for name, reject_expr in filter_audit.STANDARD_FILTERS.items()
    }
    count_conditions = {name: F.col(name) for name in ("good", "toxic")}
    return filter_audit.audit_filters(
        labeled_stats, filters, F.coalesce("part", F.lit("")), count_conditions
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents kept and removed per language at each step of every ordering of the five filters."""
    return standard_audit(spark, data_dir).steps()


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of 13 or more words that occur in an earlier document, and summarize removals per document."""
    return anchors.remove_repeated_words(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.expr(
            "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) as n_removed"
        ),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )
