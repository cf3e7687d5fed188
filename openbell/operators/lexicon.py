"""Match text tokens against lexicons.

A lexicon is a table of (category, word) with upper-case words. Texts are never shuffled. A fixed-size
Bloom filter drops nearly all non-matching tokens on the map side, and the remaining candidates are
joined with the lexicon, so the lexicon can be of any size.
"""

import zlib
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from openbell.functions.text import build_token_measure
from openbell.functions.words import WordMeasure, compute_word_measures
from openbell.operators.joins import Step, broadcast_if_small
from openbell.session import run_concurrently

SIEVE_SLOTS = 2**19


def _build_bloom_filter(words: DataFrame) -> Callable[[str], bool]:
    """Build a single-hash Bloom filter over ``words`` and return its membership test, which allows false positives."""
    bits = np.zeros(SIEVE_SLOTS, bool)
    bit_indices = (
        words.select(F.crc32(F.col("word").cast("binary")) % len(bits))
        .dropna()
        .distinct()
    )
    bits[bit_indices.toArrow().column(0).to_numpy()] = True
    return lambda token: bits[zlib.crc32(token.upper().encode()) % len(bits)]


def _build_token_matcher(words: DataFrame) -> tuple[WordMeasure, Step]:
    """Return a measure that extracts candidate tokens, and a transform that joins them with ``words``.

    The transform reads the measure from the profile column and explodes it to one row per candidate,
    indexed by _position. It keeps at least one row for every text.
    """
    might_contain, words = run_concurrently(
        words.sparkSession,
        partial(_build_bloom_filter, words),
        partial(broadcast_if_small, words),
    )

    def match_tokens(profiled_df: DataFrame) -> DataFrame:
        passthrough_cols = profiled_df.drop("profile").columns
        return (
            profiled_df.selectExpr(
                *passthrough_cols,
                "profile.n_words as word_count",
                "profile.n_complex",
                "profile.listed",
            )
            .select(
                *passthrough_cols,
                "word_count",
                "n_complex",
                F.posexplode_outer("listed").alias("_position", "_token"),
            )
            .join(words, F.upper("_token") == F.col("word"), "left")
        )

    return build_token_measure(might_contain), match_tokens


def _with_word_profile(texts: DataFrame, text: str, measure: WordMeasure) -> DataFrame:
    return texts.withColumn(
        "profile", compute_word_measures(text, {"profile": measure})["profile"]
    ).drop(text)


def build_category_scorer(
    lexicon: DataFrame, categories: Sequence[str]
) -> tuple[WordMeasure, Step]:
    """Return the measure and transform used by ``category_ratios``, for callers that also compute other word measures."""
    category_flags = lexicon.groupBy("word").agg(
        *[F.bool_or(F.col("category") == c).alias(c) for c in categories]
    )
    measure, match_tokens = _build_token_matcher(category_flags)

    def compute_ratios(profiled_df: DataFrame) -> DataFrame:
        per_text = match_tokens(profiled_df).groupBy(
            *profiled_df.drop("profile").columns, "word_count", "n_complex"
        )
        return per_text.agg(
            *[
                F.try_divide(F.count_if(c), F.col("word_count")).alias(f"{c}_ratio")
                for c in categories
            ]
        )

    return measure, compute_ratios


def category_ratios(
    texts: DataFrame, text: str, lexicon: DataFrame, categories: Sequence[str]
) -> DataFrame:
    """Replace the text column with word_count, n_complex and ``<category>_ratio``, the fraction of words per category.

    The other columns are kept and must uniquely identify the text. A text with no words has null ratios.
    """
    measure, compute_ratios = build_category_scorer(lexicon, categories)
    return compute_ratios(_with_word_profile(texts, text, measure))


def first_matches(
    texts: DataFrame, text: str, lexicon: DataFrame, category: str, limit: int
) -> DataFrame:
    """Replace the text column with first_matches, its first ``limit`` words in ``category``, and the total n_matches."""
    key_cols = [name for name in texts.columns if name != text]
    measure, match_tokens = _build_token_matcher(
        lexicon.where(F.col("category") == category).select("word").distinct()
    )
    position_window = Window.partitionBy(*key_cols).orderBy("_position")
    match_within_limit = F.when(
        F.col("word").isNotNull() & (F.col("_seen") <= limit),
        F.struct("_position", "word"),
    )
    return (
        match_tokens(_with_word_profile(texts, text, measure))
        .withColumn("_seen", F.count("word").over(position_window))
        .groupBy(*key_cols)
        .agg(
            F.sort_array(F.collect_list(match_within_limit))["word"].alias(
                "first_matches"
            ),
            F.count("word").alias("n_matches"),
        )
    )
