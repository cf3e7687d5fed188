"""Tone dictionary parsing, and per-file tone and readability scores."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from openbell.functions.text import (
    gunning_fog,
    is_token,
    sentence_count,
    compute_token_profile,
)
from openbell.operators.lexicon import category_ratios
from openbell.operators.terms import term_frequencies
from openbell.sources.literals import fill_missing_labels

TONE_FLAG_COLUMNS = ["negative", "positive", "uncertainty", "litigious", "constraining"]
# Modal strength codes in the newer dictionary schema; the older schema has one flag column per strength.
MODAL_CODES = {"strong": 1, "weak": 3}

TONE_CATEGORIES = [f"lm_{tone}" for tone in TONE_FLAG_COLUMNS] + [
    f"lm_modal_{strength}" for strength in MODAL_CODES
]
RATIO_COLUMNS = [f"{category}_ratio" for category in TONE_CATEGORIES]
TONE_SCHEMA = {"word_count": "bigint"} | dict.fromkeys(RATIO_COLUMNS, "double")


def _explode_categories(dictionary: DataFrame, with_retired: bool = True) -> DataFrame:
    """Explode each dictionary row into one (category, word) row per flagged category."""

    def is_set(flag: str) -> Column:
        return F.col(flag) != 0 if with_retired else F.col(flag) > 0

    modal_flags = [
        F.coalesce(F.col("modal") == code, is_set(f"{strength}_modal"))
        for strength, code in MODAL_CODES.items()
    ]
    flags = [*map(is_set, TONE_FLAG_COLUMNS), *modal_flags]
    categories = F.array(
        *[F.when(flag, category) for flag, category in zip(flags, TONE_CATEGORIES)]
    )
    exploded = dictionary.select(
        F.explode(categories).alias("category"), F.upper("word").alias("word")
    )
    return exploded.dropna(subset=["category"])


def build_lexicon(dictionary: DataFrame, with_retired: bool = True) -> DataFrame:
    """Return the distinct (category, upper-cased word) pairs. A flag value below zero marks a word as retired."""
    return _explode_categories(dictionary, with_retired).dropna().distinct()


def category_sizes(dictionary: DataFrame, n_examples: int = 5) -> DataFrame:
    """Return each category's row count, distinct word count and first ``n_examples`` words in alphabetical order."""
    grouped = _explode_categories(dictionary).groupBy("category")
    sizes = grouped.agg(
        F.count("*").alias("n_rows"), F.count_distinct("word").alias("n_words")
    )
    examples = (
        build_lexicon(dictionary)
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("category").orderBy("word"))
        )
        .where(F.col("place") <= n_examples)
        .groupBy("category")
        .agg(F.sort_array(F.collect_list("word")).alias("first_words"))
    )
    all_categories = fill_missing_labels(
        sizes.join(examples, "category", "left"),
        "category",
        TONE_CATEGORIES,
        ["n_rows", "n_words"],
    )
    return all_categories.withColumn(
        "first_words", F.coalesce("first_words", F.array())
    )


def count_tokens(files: DataFrame) -> DataFrame:
    """Count each token's total occurrences and the number of files that contain it."""
    return term_frequencies(files, "body", is_token).toDF(
        "token", "occurrences", "n_files"
    )


def compute_tone_ratios(files: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Compute each file's ``word_count`` and the fraction of its words in each tone category."""
    return category_ratios(
        files.select("file_name", "body"),
        "body",
        build_lexicon(dictionary),
        TONE_CATEGORIES,
    ).drop("n_complex")


def compute_readability(files: DataFrame) -> DataFrame:
    """Compute ``n_words``, ``n_sentences``, ``n_complex`` and ``gunning_fog`` for each file."""
    return (
        files.select(
            "file_name",
            compute_token_profile("body").alias("tokens"),
            sentence_count("body").alias("n_sentences"),
        )
        .select("file_name", "tokens.n_words", "n_sentences", "tokens.n_complex")
        .withColumn(
            "gunning_fog",
            gunning_fog(F.col("n_words"), F.col("n_sentences"), F.col("n_complex")),
        )
    )


def text_size_columns(fog_for: Column | bool = True) -> list[Column]:
    """Build the ``n_chars`` and ``n_sentences`` columns, counting sentences only where ``fog_for`` is true."""
    masked_body = F.when(F.lit(fog_for), F.col("body"))
    return [
        F.length("body").alias("n_chars"),
        sentence_count(masked_body).alias("n_sentences"),
    ]


def ratios_to_scores(ratios: DataFrame) -> DataFrame:
    """Return per-file length, word count, tone ratios and fog index from category ratios with ``text_size_columns``."""
    fog_index = gunning_fog(
        F.col("word_count"), F.col("n_sentences"), F.col("n_complex")
    )
    return ratios.select(
        "file_name", "n_chars", *TONE_SCHEMA, fog_index.alias("gunning_fog")
    )


def compute_text_scores(files: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Compute tone and readability scores for every file in a single scan."""
    with_sizes = files.select("file_name", "body", *text_size_columns())
    return ratios_to_scores(
        category_ratios(with_sizes, "body", build_lexicon(dictionary), TONE_CATEGORIES)
    )
