"""Extract text features for each listing from its three stored prospectus files."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openbell.functions.words import compute_word_measures
from openbell.operators import uniqueness
from openbell.operators.joins import broadcast_if_small, lookup_join
from openbell.operators.lexicon import build_category_scorer
from openbell.operators.terms import MAX_TERMS, NGRAM_RANGE, Vocabulary, fit_vocabulary
from openbell.plans import text_files, tone
from openbell.plans.calendar import DEAL_KEY
from openbell.plans.text_files import FULL_TEXT, MDA, RISK_FACTORS, section_value
from openbell.sources.scratch import checkpoint, stage

# Thresholds that exclude stubs: a text must exceed MIN_CHARS, and tone scores also require at least MIN_WORDS.
MIN_CHARS = 500
MIN_WORDS = 100

UNIQUENESS = "prospectus_uniqueness"
RISK_TONE_SCHEMA = {
    f"rf_{name}": sql_type for name, sql_type in tone.TONE_SCHEMA.items()
}
GATED_SCORES_SCHEMA = tone.TONE_SCHEMA | RISK_TONE_SCHEMA | {"gunning_fog": "double"}

_SECTION_LENGTHS = {
    "total_prospectus_word_count": FULL_TEXT,
    "risk_factors_word_count": RISK_FACTORS,
    "mda_word_count": MDA,
}
TEXT_FEATURES_SCHEMA = (
    {"listing_id": "bigint", "ticker": "string"}
    | dict.fromkeys(
        [*tone.RATIO_COLUMNS, *[f"rf_{ratio}" for ratio in tone.RATIO_COLUMNS]],
        "double",
    )
    | dict.fromkeys(_SECTION_LENGTHS, "bigint")
    | {"fog_index_mda": "double", UNIQUENESS: "double"}
)
# Maps each text feature to its source section.
SECTION_BY_FEATURE = (
    dict.fromkeys([*tone.TONE_SCHEMA, UNIQUENESS], FULL_TEXT)
    | dict.fromkeys(RISK_TONE_SCHEMA, RISK_FACTORS)
    | {"gunning_fog": MDA}
)


def is_section(section: str) -> Column:
    """Return a predicate for files that may hold the given section, based only on the file name suffix."""
    file_name = F.col("file_name")
    return (
        ~file_name.endswith(RISK_FACTORS) & ~file_name.endswith(MDA)
        if section == FULL_TEXT
        else file_name.endswith(section)
    )


@dataclass(frozen=True)
class TextMetrics:
    """The results of a single pass over the texts: per-file scores and the term vectors of the full texts."""

    scores: DataFrame
    terms: Vocabulary | None
    vectors: DataFrame | None

    def documents(self, listings: DataFrame) -> DataFrame:
        """Return listing_id, sector, ipo_date, term_nos and weights for listings with a full text."""
        joined = _join_full_text_vectors(
            listings.select("listing_id", *DEAL_KEY, "sector"), self.vectors
        )
        term_counts = stage(
            joined.select(
                "listing_id", "sector", "ipo_date", "term_nos", "term_counts", "norm"
            )
        )
        return term_counts.withColumn("weights", self.terms.weights()).drop(
            "term_counts", "norm"
        )


def compute_text_metrics(
    files: DataFrame, dictionary: DataFrame, vocabulary: Vocabulary | None = None
) -> TextMetrics:
    """Tokenise and score each text once, before any join, so that only metrics are shuffled and not raw text."""
    profile, compute_ratios = build_category_scorer(
        tone.build_lexicon(dictionary), tone.TONE_CATEGORIES
    )
    vector_measure = (
        {"vector": replace(vocabulary.vector_measure(), only=is_section(FULL_TEXT))}
        if vocabulary
        else {}
    )
    measures = compute_word_measures(
        "body", {"profile": profile} | vector_measure
    ).alias("measures")
    file_metrics = stage(
        files.select(
            "file_name", *tone.text_size_columns(fog_for=is_section(MDA)), measures
        )
    )
    scores = tone.ratios_to_scores(
        compute_ratios(
            file_metrics.select(
                "file_name", "n_chars", "n_sentences", "measures.profile"
            )
        )
    )
    vectors = (
        file_metrics.where(is_section(FULL_TEXT)).select(
            "file_name", "measures.vector.*"
        )
        if vocabulary
        else None
    )
    return TextMetrics(scores, vocabulary, vectors)


def gated_scores(scores: DataFrame) -> DataFrame:
    """Return the ``GATED_SCORES_SCHEMA`` columns per deal, null where a text is too short to score reliably."""
    meets_char_threshold = F.col("n_chars") > MIN_CHARS
    meets_tone_thresholds = meets_char_threshold & (F.col("word_count") >= MIN_WORDS)
    conditions = dict.fromkeys(tone.TONE_SCHEMA, meets_tone_thresholds) | {
        "gunning_fog": meets_char_threshold
    }
    return (
        text_files.parse_file_names(scores)
        .withColumns(
            {
                name: F.when(condition, F.col(name))
                for name, condition in conditions.items()
            }
        )
        .groupBy(*DEAL_KEY)
        .agg(
            *[section_value(FULL_TEXT, name).alias(name) for name in tone.TONE_SCHEMA],
            *[
                section_value(RISK_FACTORS, name).alias(f"rf_{name}")
                for name in tone.TONE_SCHEMA
            ],
            section_value(MDA, "gunning_fog").alias("gunning_fog"),
        )
    )


def with_gated_scores(listings: DataFrame, gated: DataFrame) -> DataFrame:
    """Left-join ``gated_scores`` to the listings, leaving the scores null where full_text_path is null."""
    score_structs = gated.select(
        *DEAL_KEY, F.struct(*GATED_SCORES_SCHEMA).alias("_scores")
    )
    return (
        listings.join(score_structs, DEAL_KEY, "left")
        .withColumn("_scores", F.when(F.isnotnull("full_text_path"), F.col("_scores")))
        .select(*listings.columns, "_scores.*")
    )


def _select_full_texts(files: DataFrame) -> DataFrame:
    return files.select("file_name", "body").where(is_section(FULL_TEXT))


def _build_corpus(listings: DataFrame, files: DataFrame) -> DataFrame:
    """Return the full texts that match a listing.

    Unmatched texts are far fewer than matched ones. Anti-joining on their file names avoids shuffling
    the texts, even when the file names of all listings are too many to broadcast.
    """
    texts = _select_full_texts(files)
    listing_names = listings.select(text_files.file_name(FULL_TEXT).alias("file_name"))
    unmatched_names = broadcast_if_small(
        texts.select("file_name").join(listing_names, "file_name", "left_anti")
    )
    return texts.join(unmatched_names, "file_name", "left_anti")


def fit_corpus_vocabulary(
    listings: DataFrame,
    files: DataFrame,
    stop_words: DataFrame,
    max_terms: int = MAX_TERMS,
    ngram_range: tuple[int, int] = NGRAM_RANGE,
) -> Vocabulary:
    """Fit the vocabulary on the full texts that match a listing."""
    return fit_vocabulary(
        _build_corpus(listings, files), "body", stop_words, max_terms, ngram_range
    )


def compute_corpus_metrics(
    listings: DataFrame, files: DataFrame, scores: DataFrame, vocabulary: Vocabulary
) -> TextMetrics:
    """Reuse precomputed ``scores`` for all files, and reread only the listings' full texts to vectorise them."""
    return TextMetrics(
        scores,
        vocabulary,
        stage(vocabulary.with_counts(_build_corpus(listings, files), "body")),
    )


def _join_full_text_vectors(listings: DataFrame, vectors: DataFrame) -> DataFrame:
    keyed_listings = listings.withColumn("file_name", text_files.file_name(FULL_TEXT))
    # Force a sort-merge join: Spark estimates the vectors from their compressed size and might broadcast them.
    return vectors.join(keyed_listings.hint("merge"), "file_name")


def with_vectors(
    listings: DataFrame, files: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Inner-join listings to the term vectors of their full texts. Texts are vectorised before the join."""
    return _join_full_text_vectors(
        listings, vocabulary.with_vectors(_select_full_texts(files), "body")
    )


def term_weights(
    listings: DataFrame, files: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Return the corpus term vectors in long format: listing_id, term, term_count and weight."""
    vocabulary = fit_corpus_vocabulary(listings, files, stop_words)
    entry = F.inline(F.arrays_zip("term_nos", "term_counts", "weights")).alias(
        "term_no", "term_count", "weight"
    )
    exploded = with_vectors(listings, files, vocabulary).select("listing_id", entry)
    joined = lookup_join(
        exploded, vocabulary.numbered(listings.sparkSession), ["term_no"]
    )
    return joined.select("listing_id", "term", "term_count", "weight")


def _build_document_vectors(
    listings: DataFrame, files: DataFrame, stop_words: DataFrame
) -> DataFrame:
    vectors = with_vectors(
        listings, files, fit_corpus_vocabulary(listings, files, stop_words)
    )
    return checkpoint(
        vectors.select("listing_id", "sector", "ipo_date", "term_nos", "weights")
    )


def compute_uniqueness(documents: DataFrame) -> DataFrame:
    """Compute the distance between each listing's term vector and its sector centroid."""
    distances = uniqueness.distance_from_group_centroid(
        documents, "listing_id", "sector"
    )
    return distances.withColumnsRenamed(
        {"group_docs": "sector_docs", "distance": UNIQUENESS}
    )


def sector_uniqueness(
    listings: DataFrame, files: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Apply ``compute_uniqueness`` to every listing with a full text."""
    return compute_uniqueness(_build_document_vectors(listings, files, stop_words))


def point_in_time_uniqueness(
    listings: DataFrame, files: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Compute ``sector_uniqueness`` against only the sector's prospectuses with an earlier ipo_date."""
    distances = uniqueness.distance_from_past_centroid(
        _build_document_vectors(listings, files, stop_words),
        "listing_id",
        "sector",
        "ipo_date",
    )
    return distances.withColumnRenamed("distance", "past_uniqueness")


def build_text_feature_table(listings: DataFrame, scores: DataFrame) -> DataFrame:
    """Build text features with no minimum length. ``listings`` must already have the uniqueness column.

    A missing section is treated as empty, but without a full text all measures are null.
    """
    deal_features = (
        text_files.parse_file_names(scores)
        .groupBy(*DEAL_KEY)
        .agg(
            *[
                section_value(FULL_TEXT, ratio).alias(ratio)
                for ratio in tone.RATIO_COLUMNS
            ],
            *[
                section_value(RISK_FACTORS, ratio).alias(f"rf_{ratio}")
                for ratio in tone.RATIO_COLUMNS
            ],
            *[
                section_value(section, "word_count").alias(name)
                for name, section in _SECTION_LENGTHS.items()
            ],
            section_value(MDA, "gunning_fog").alias("fog_index_mda"),
        )
        .dropna(subset=["total_prospectus_word_count"])
        .fillna(0, list(_SECTION_LENGTHS))
    )
    return (
        listings.select("listing_id", *DEAL_KEY, UNIQUENESS)
        .join(deal_features, DEAL_KEY, "left")
        .select(*TEXT_FEATURES_SCHEMA)
    )


def tone_audit(
    stored: DataFrame, files: DataFrame, dictionary: DataFrame, tolerance: float = 1e-5
) -> DataFrame:
    """Recompute each stored negative-tone ratio from its text, and flag whether they match within ``tolerance``."""
    recomputed = tone.compute_tone_ratios(
        _select_full_texts(files), dictionary
    ).selectExpr(
        "file_name as full_text_path",
        "lm_negative_ratio as recomputed_ratio",
        "word_count",
    )
    within_tolerance = F.coalesce(
        F.abs(F.col("stored_ratio") - F.col("recomputed_ratio")) < tolerance,
        F.lit(False),
    )
    return (
        stored.select(
            "listing_id",
            "full_text_path",
            F.col("lm_negative_ratio").alias("stored_ratio"),
        )
        .dropna(subset=["stored_ratio"])
        .join(recomputed, "full_text_path", "left")
        .select(
            "listing_id",
            "full_text_path",
            "stored_ratio",
            "recomputed_ratio",
            "word_count",
        )
        .withColumn("agrees", within_tolerance)
    )
