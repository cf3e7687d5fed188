"""Term counting and TF-IDF weighting for a corpus."""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from openbell.functions.words import (
    WordMeasure,
    Words,
    compute_word_measures,
    split_words,
)
from openbell.sources.literals import collect_small_table

MAX_TERMS = 5000
MIN_DOCUMENTS = 2
# Minimum and maximum number of words in a term.
NGRAM_RANGE = (1, 2)


def count_terms_per_batch(
    texts: DataFrame,
    text: str,
    word_filter: Callable[[str], bool],
    ngram_range: tuple[int, int] = (1, 1),
) -> DataFrame:
    """Count the n-grams of words that pass ``word_filter``, returning term, total_count and doc_count.

    Each Arrow batch is counted locally without a shuffle, so a term has one row per batch that contains it.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch[text], word_filter):
                yield from map(Words.frequencies, words.ngrams(*ngram_range))

    return texts.select(text).mapInArrow(
        count_batches, "term string, total_count bigint, doc_count bigint"
    )


def term_frequencies(
    texts: DataFrame,
    text: str,
    word_filter: Callable[[str], bool],
    ngram_range: tuple[int, int] = (1, 1),
) -> DataFrame:
    """Sum ``count_terms_per_batch`` by term. Only partial counts are shuffled, never (text, term) pairs."""
    batch_counts_df = count_terms_per_batch(texts, text, word_filter, ngram_range)
    return batch_counts_df.groupBy("term").agg(
        F.sum("total_count").alias("total_count"), F.sum("doc_count").alias("doc_count")
    )


@dataclass(frozen=True)
class Vocabulary:
    """A fixed list of terms with their IDF, plus their counts if fitted. A term's index is its term_no."""

    terms: pa.Table
    stop_words: frozenset[str]
    ngram_range: tuple[int, int]

    def numbered(self, spark: SparkSession) -> DataFrame:
        """Return the terms as a DataFrame with a term_no column."""
        return spark.createDataFrame(
            self.terms.append_column(
                "term_no", pa.array(range(len(self.terms)), pa.int32())
            )
        )

    def vector_measure(self) -> WordMeasure:
        """Build a measure that encodes each text as a sparse vector.

        Its fields are the parallel arrays term_nos and term_counts, and the TF-IDF L2 norm. ``weights`` derives
        the normalised values from them.
        """
        vocab_terms = self.terms["term"].combine_chunks()
        idf = self.terms["idf"].to_numpy()

        def vectorise(words: Words) -> pa.Array:
            text_indices, term_indices = [], []
            for ngrams in words.ngrams(*self.ngram_range):
                vocab_indices = (
                    pc.index_in(ngrams.spellings, vocab_terms)
                    .fill_null(-1)
                    .to_numpy()[ngrams.word_nos]
                )
                text_indices.append(ngrams.text_nos[vocab_indices >= 0])
                term_indices.append(vocab_indices[vocab_indices >= 0])
            matched_terms = Words(
                words.n_texts,
                vocab_terms,
                np.concatenate(text_indices),
                np.concatenate(term_indices),
            )
            distinct_terms, counts = matched_terms.distinct()
            tfidf = (1 + np.log(counts)) * idf[distinct_terms.word_nos]
            norms = np.sqrt(
                np.bincount(distinct_terms.text_nos, tfidf * tfidf, words.n_texts)
            )
            flat_arrays = {"term_nos": distinct_terms.word_nos, "term_counts": counts}
            list_arrays = {
                name: pa.ListArray.from_arrays(distinct_terms.offsets(), values)
                for name, values in flat_arrays.items()
            }
            return pa.record_batch(list_arrays | {"norm": norms}).to_struct_array()

        sql_type = (
            "struct<term_nos: array<int>, term_counts: array<bigint>, norm: double>"
        )
        return WordMeasure(sql_type, _build_word_filter(self.stop_words), vectorise)

    def weights(self) -> Column:
        """Compute the L2-normalised TF-IDF weights from the fields of a ``vector_measure``.

        Weights are several times larger than counts, so compute them after the vector is stored or shuffled.
        """
        idf = F.from_json(
            F.lit(json.dumps(self.terms["idf"].to_pylist())), "array<double>"
        )
        return F.zip_with(
            "term_nos",
            "term_counts",
            lambda term_no, count: (1 + F.log(count)) * idf[term_no] / F.col("norm"),
        )

    def with_counts(self, documents: DataFrame, text: str) -> DataFrame:
        """Replace the text column with the fields of its ``vector_measure``."""
        measures_df = documents.withColumn(
            "_measures", compute_word_measures(text, {"vector": self.vector_measure()})
        )
        return measures_df.select("*", "_measures.vector.*").drop(text, "_measures")

    def with_vectors(self, documents: DataFrame, text: str) -> DataFrame:
        """Replace the text column with its TF-IDF unit vector: parallel arrays term_nos, term_counts and weights."""
        return (
            self.with_counts(documents, text)
            .withColumn("weights", self.weights())
            .drop("norm")
        )


def fit_vocabulary(
    documents: DataFrame,
    text: str,
    stop_words: DataFrame,
    max_terms: int = MAX_TERMS,
    ngram_range: tuple[int, int] = NGRAM_RANGE,
) -> Vocabulary:
    """Build a vocabulary of the most frequent n-grams that occur in at least ``MIN_DOCUMENTS`` documents.

    The stop words are a curated list that does not grow with the corpus, so they are shipped in the task closure.
    """
    stop_word_set = frozenset(
        row["word"] for row in collect_small_table(stop_words.dropna(), "stop words")
    )
    idf = F.log((1 + documents.count()) / (1 + F.col("doc_count"))) + 1
    frequencies_df = term_frequencies(
        documents, text, _build_word_filter(stop_word_set), ngram_range
    )
    candidates_df = frequencies_df.where(
        F.col("doc_count") >= MIN_DOCUMENTS
    ).withColumn("idf", idf)
    return Vocabulary(
        candidates_df.orderBy(F.desc("total_count"), "term").limit(max_terms).toArrow(),
        stop_word_set,
        ngram_range,
    )


def _build_word_filter(stop_words: frozenset[str]) -> Callable[[str], bool]:
    return lambda word: len(word) > 1 and word not in stop_words
