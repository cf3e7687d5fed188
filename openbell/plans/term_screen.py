"""Screen prospectus unigrams and bigrams for correlation with returns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from openbell.functions.distributions import p_value, two_sided_correlation_tail
from openbell.functions.numbers import clip
from openbell.plans import prospectuses, tone
from openbell.plans.cleaning import TARGET
from openbell.plans.hypotheses import MIN_CORRELATION_ROWS
from openbell.sources.scratch import stage

FALSE_DISCOVERY_RATE = 0.05

# Floating-point tolerance: weights that differ by no more than this are treated as equal.
_MIN_SPREAD = 1e-12


def _term_correlations(documents: DataFrame) -> DataFrame:
    """Compute the correlation between each term's weight and the return across all documents, with its p-value.

    The vectors stay sparse: documents without a term contribute implicit zeros, accounted for by their count.
    """
    target_varies = F.min(TARGET) < F.max(TARGET)
    n_docs, target_mean, target_variance = documents.agg(
        F.count("*"), F.avg(TARGET), F.when(target_varies, F.var_pop(TARGET))
    ).first()
    term_weights = documents.select(
        TARGET, F.inline(F.arrays_zip("term_nos", "weights")).alias("term_no", "weight")
    )
    doc_fraction = F.try_divide(F.count("*"), F.lit(n_docs))
    weight = F.col("weight")
    covariance = doc_fraction * F.avg(weight * (F.col(TARGET) - F.lit(target_mean)))
    weight_variance = doc_fraction * (
        F.var_pop(weight) + (1 - doc_fraction) * F.avg(weight) ** 2
    )
    is_testable = F.lit(n_docs >= MIN_CORRELATION_ROWS) & (
        (doc_fraction < 1) | (F.max(weight) - F.min(weight) > _MIN_SPREAD)
    )
    correlation = clip(
        F.try_divide(covariance, F.sqrt(weight_variance * F.lit(target_variance))),
        -1.0,
        1.0,
    )
    correlations = term_weights.groupBy("term_no").agg(
        F.when(is_testable, correlation).alias("correlation")
    )
    return correlations.withColumn(
        "p_value",
        p_value(two_sided_correlation_tail, F.col("correlation"), F.lit(n_docs)),
    )


def _with_q_values(test_results: DataFrame) -> DataFrame:
    """Add the Benjamini-Hochberg ``q_value``. The unpartitioned windows are bounded by the vocabulary size."""
    p_value_window = Window.orderBy("p_value")
    n_tests = F.count("p_value").over(
        p_value_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    scaled = test_results.withColumn(
        "_scaled",
        F.try_divide(
            F.col("p_value") * n_tests, F.count("p_value").over(p_value_window)
        ),
    )
    return scaled.withColumn(
        "q_value", F.min("_scaled").over(Window.orderBy(F.desc_nulls_first("p_value")))
    )


def screen_terms(
    listings: DataFrame, files: DataFrame, stop_words: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Test each vocabulary term for correlation with the winsorised return; ``has_tone`` flags terms in the tone lexicon."""
    spark = listings.sparkSession
    vocabulary = prospectuses.fit_corpus_vocabulary(listings, files, stop_words)
    documents = stage(
        prospectuses.with_vectors(listings, files, vocabulary).select(
            TARGET, "term_nos", "weights"
        )
    )
    tone_words = tone.build_lexicon(dictionary).select("word").distinct()
    return (
        _with_q_values(
            vocabulary.numbered(spark).join(_term_correlations(documents), "term_no")
        )
        .join(tone_words, F.upper("term") == F.col("word"), "left")
        .withColumns(
            {
                "significant": F.col("q_value") < FALSE_DISCOVERY_RATE,
                "has_tone": F.isnotnull("word"),
            }
        )
        .select(
            "term",
            "doc_count",
            "correlation",
            "p_value",
            "q_value",
            "significant",
            "has_tone",
        )
    )
