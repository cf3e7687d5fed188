"""Pipeline from raw documents to token ids: clean, deduplicate, redact, mix and encode.

Each stage takes a session, the previous stage's output and the input directory. All stages except
the last preserve the input schema and recompute n_chars where the text changed. Handling of nulls,
duplicate rows, empty tables and extra columns follows each stage's underlying operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from openbell.llm import bpe, quality, secret_scan, simhash
from openbell.llm.columns import refresh_n_chars, word_count
from openbell.llm.mixing import Corpus
from openbell.llm.queries import read_documents, assign_cyclic_weights
from openbell.llm.secret_examples import generate_synthetic_findings
from openbell.session import configure_arrow_batch_size
from openbell.sources.scratch import stage


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines, and drop documents that are null, too short, repetitive or lose too much text."""
    configure_arrow_batch_size(spark)
    return refresh_n_chars(quality.clean(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words form one cluster."""
    configure_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping rows. Null texts and texts with no credentials are unchanged."""
    configure_arrow_batch_size(spark)
    return refresh_n_chars(
        secret_scan.redact(
            docs, secret_scan.fit_filter(generate_synthetic_findings(spark)), "source"
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each source's share of words matches its target weight.

    Each document appears zero to three times and keeps its id. A null source is treated as a separate
    source, and documents with no words are dropped.
    """
    corpus = Corpus(docs, F.array("source"), word_count())
    return corpus.mix(corpus.plan(assign_cyclic_weights(corpus.source_sizes)))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document and return doc_id, source, lang, token_ids, n_tokens and round_trips.

    round_trips is true if the ids decode to the original text. A null text has no ids and round-trips
    as the empty string.
    """
    configure_arrow_batch_size(spark)
    return bpe.round_trip(docs, bpe.Vocabulary.load()).select(
        "doc_id",
        "source",
        "lang",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.expr("decoded_text = coalesce(text, '')").alias("round_trips"),
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output as Parquet for the next."""
    docs = read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
