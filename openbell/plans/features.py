"""Build the feature table: cleaned listings with calendar, market, deal and prospectus features."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from fractions import Fraction
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from openbell.functions.strings import normalise_name
from openbell.operators.encoding import fill_with_group_medians, fill_with_medians
from openbell.operators.joins import Step, prepare_lookup
from openbell.operators.terms import MAX_TERMS, NGRAM_RANGE
from openbell.plans import cleaning, market, master, prospectuses, tone
from openbell.plans.calendar import DEAL_KEY
from openbell.plans.market import MARKET_FEATURES
from openbell.plans.prospectuses import GATED_SCORES_SCHEMA, UNIQUENESS, TextMetrics
from openbell.session import run_concurrently
from openbell.sources.raw import RawTables
from openbell.sources.scratch import stage

TOP_TIER_RANK = 8
# Matches lower-cased company names that indicate a blank-check company (SPAC).
SPAC_NAME_PATTERN = r"acqui(?:sition|re)|blank\s+check|spac\b"

CALENDAR_FEATURES = dict.fromkeys(
    [
        "ipo_year",
        "ipo_quarter",
        "ipo_month",
        "ipo_dayofweek",
        "is_quarter_end_month",
        "days_from_filing_to_pricing",
    ],
    "int",
)
_LOG_SIZE_FEATURES = ["log_offer_size", "log_shares_offered"]
_RANK_FEATURES = ["underwriter_rank", "top_tier_underwriter"]
DEAL_FEATURES = dict.fromkeys(_LOG_SIZE_FEATURES + _RANK_FEATURES, "double") | {
    "is_spac": "int"
}
FEATURES_SCHEMA = (
    cleaning.CLEAN_SCHEMA
    | CALENDAR_FEATURES
    | MARKET_FEATURES
    | {"hot_market_dummy": "int"}
    | DEAL_FEATURES
    | GATED_SCORES_SCHEMA
    | {UNIQUENESS: "double"}
)

# The cleaned columns that each feature is derived from.
_FEATURE_DEPENDENCIES = {
    **dict.fromkeys(CALENDAR_FEATURES, ["ipo_date", "filing_date"]),
    **dict.fromkeys([*MARKET_FEATURES, "hot_market_dummy"], ["ipo_date"]),
    **dict.fromkeys(_LOG_SIZE_FEATURES, cleaning.MEDIAN_IMPUTED_COLUMNS),
    **dict.fromkeys(_RANK_FEATURES, ["lead_underwriter"]),
    "is_spac": ["company_name"],
    **dict.fromkeys(GATED_SCORES_SCHEMA, [*DEAL_KEY, "full_text_path"]),
    UNIQUENESS: ["listing_id", *DEAL_KEY, "sector"],
}


@dataclass(frozen=True)
class FeatureSettings:
    """Feature parameters: market lookback in trading days, hot-market window and quantile, and vocabulary limits."""

    lookback: int = market.LOOKBACK_ROWS
    hot_days: int = market.HOT_WINDOW_DAYS
    hot_quantile: Fraction = market.HOT_QUANTILE
    max_terms: int = MAX_TERMS
    ngram_range: tuple[int, int] = NGRAM_RANGE

    def __post_init__(self) -> None:
        min_n, max_n = self.ngram_range
        sizes_valid = (
            min(self.lookback, self.max_terms, min_n) >= 1
            and min_n <= max_n
            and self.hot_days >= 0
        )
        if not (sizes_valid and 0 <= self.hot_quantile <= 1):
            raise ValueError(f"Impossible settings: {self}")

    def as_note(self) -> dict:
        """Serialise the settings as table metadata."""
        return {"settings": asdict(self) | {"hot_quantile": str(self.hot_quantile)}}

    @classmethod
    def from_note(cls, metadata: Mapping) -> "FeatureSettings":
        """Load the settings from table metadata, falling back to the defaults if it has none."""
        serialised = (cls().as_note() | metadata)["settings"]
        parsed_fields = {
            "hot_quantile": Fraction(serialised["hot_quantile"]),
            "ngram_range": tuple(serialised["ngram_range"]),
        }
        return cls(**serialised | parsed_fields)


def with_calendar_features(listings: DataFrame) -> DataFrame:
    """Add the IPO date parts (Monday is weekday 0) and the days since the first filing."""
    return listings.withColumns(
        {
            "ipo_year": F.year("ipo_date"),
            "ipo_quarter": F.quarter("ipo_date"),
            "ipo_month": F.month("ipo_date"),
            "ipo_dayofweek": F.weekday("ipo_date"),
            "is_quarter_end_month": F.when(
                F.month("ipo_date").isin(3, 6, 9, 12), 1
            ).otherwise(0),
            "days_from_filing_to_pricing": F.datediff("ipo_date", "filing_date"),
        }
    )


def with_log_sizes(listings: DataFrame) -> DataFrame:
    """Add log1p transforms of the offer size and share count."""
    return listings.withColumns(
        {
            "log_offer_size": F.log1p("offer_size_m"),
            "log_shares_offered": F.log1p("shares_offered"),
        }
    )


def with_spac_flag(listings: DataFrame) -> DataFrame:
    """Add is_spac, based only on the company name."""
    return listings.withColumn(
        "is_spac",
        F.when(F.lower("company_name").rlike(f"(?U){SPAC_NAME_PATTERN}"), 1).otherwise(
            0
        ),
    )


def underwriter_rank(ranks: DataFrame, unranked_flag: float | None = 0.0) -> Step:
    """Return a step that adds the lead underwriter's highest prestige rank and a binary top-tier flag."""
    ranks_by_name = ranks.groupBy(normalise_name("underwriter").alias("_name"))
    join_rank = prepare_lookup(
        ranks_by_name.agg(
            F.max("prestige_rank").cast("double").alias("underwriter_rank")
        ),
        ["_name"],
    )
    top_tier_flag = F.coalesce(
        (F.col("underwriter_rank") >= TOP_TIER_RANK).cast("double"),
        F.lit(unranked_flag),
    )

    def add_rank(listings: DataFrame) -> DataFrame:
        ranked = join_rank(
            listings.withColumn("_name", normalise_name("lead_underwriter"))
        )
        return ranked.withColumn("top_tier_underwriter", top_tier_flag).drop("_name")

    return add_rank


def impute_missing_features(features: DataFrame) -> DataFrame:
    """Impute null market features with column medians and null underwriter ranks with the sector median."""
    return fill_with_group_medians(
        fill_with_medians(features, list(MARKET_FEATURES)),
        "underwriter_rank",
        ["sector"],
    )


def measure_texts(
    listings: DataFrame,
    tables: RawTables,
    columns: Collection[str] = FEATURES_SCHEMA.keys(),
    settings: FeatureSettings = FeatureSettings(),
    scores: DataFrame | None = None,
) -> TextMetrics:
    """Compute text metrics for the sections that ``columns`` need. Only vocabulary fitting takes a second pass."""
    sections = sorted(
        {
            section
            for name, section in prospectuses.SECTION_BY_FEATURE.items()
            if name in columns
        }
    )
    files = tables["prospectus_files"].where(
        reduce(or_, map(prospectuses.is_section, sections))
    )
    vocabulary = None
    if not any(
        name in columns for name in tone.TONE_SCHEMA | prospectuses.RISK_TONE_SCHEMA
    ):
        tables = tables.without("tone_dictionary")
    if UNIQUENESS in columns:
        stop_words = tables.or_empty("stop_words")
        vocabulary = prospectuses.fit_corpus_vocabulary(
            listings, files, stop_words, settings.max_terms, settings.ngram_range
        )
        if scores is not None:
            return prospectuses.compute_corpus_metrics(
                listings, files, scores, vocabulary
            )
    return prospectuses.compute_text_metrics(
        files, tables["tone_dictionary"], vocabulary
    )


def score_texts(tables: RawTables) -> DataFrame:
    """Score each file's tone and readability. Scores are independent of listings and settings, so fits can share them."""
    return stage(
        prospectuses.compute_text_metrics(
            tables["prospectus_files"], tables["tone_dictionary"]
        ).scores
    )


def prepare_steps(
    spark: SparkSession, step_factories: Sequence[Callable[[], Step]]
) -> Step:
    """Build the independent lookup tables concurrently and compose their steps into one."""
    steps = run_concurrently(spark, *step_factories)
    return lambda df: reduce(DataFrame.transform, steps, df)


def _select_required_groups(
    groups: Sequence[tuple[Collection[str], Callable[[], Step]]],
    columns: Collection[str],
) -> list:
    return [
        factory
        for output_columns, factory in groups
        if any(name in columns for name in output_columns)
    ]


def _text_features(
    listings: DataFrame, texts: TextMetrics, columns: Collection[str]
) -> Step:
    def prepare_gated_scores_step() -> Step:
        return partial(
            prospectuses.with_gated_scores,
            gated=stage(prospectuses.gated_scores(texts.scores)),
        )

    def prepare_uniqueness_step() -> Step:
        uniqueness_scores = prospectuses.compute_uniqueness(texts.documents(listings))
        return lambda df: df.join(
            uniqueness_scores.select("listing_id", UNIQUENESS), "listing_id", "left"
        )

    groups = [
        (GATED_SCORES_SCHEMA, prepare_gated_scores_step),
        ([UNIQUENESS], prepare_uniqueness_step),
    ]
    return prepare_steps(
        listings.sparkSession, _select_required_groups(groups, columns)
    )


def _feature_groups(
    listings: DataFrame,
    tables: RawTables,
    columns: Collection[str],
    settings: FeatureSettings = FeatureSettings(),
    market_series: DataFrame | None = None,
    texts: TextMetrics | None = None,
) -> list[Callable[[], Step]]:
    """Return a step factory for each feature group that the requested ``columns`` need."""

    def prepare_market_step() -> Step:
        series = (
            market.build_daily_series(tables.or_empty("index_closes"))
            if market_series is None
            else market_series
        )
        return market.market_state(listings, series, settings.lookback)

    def prepare_text_step() -> Step:
        return _text_features(
            listings,
            texts or measure_texts(listings, tables, columns, settings),
            columns,
        )

    groups = [
        (CALENDAR_FEATURES, lambda: with_calendar_features),
        (MARKET_FEATURES, prepare_market_step),
        (
            ["hot_market_dummy"],
            lambda: market.hot_market(
                listings, settings.hot_days, settings.hot_quantile
            ),
        ),
        (_LOG_SIZE_FEATURES, lambda: with_log_sizes),
        (
            _RANK_FEATURES,
            lambda: underwriter_rank(tables.or_empty("underwriter_ranks")),
        ),
        (["is_spac"], lambda: with_spac_flag),
        (prospectuses.SECTION_BY_FEATURE, prepare_text_step),
    ]
    return _select_required_groups(groups, columns)


def add_features(
    listings: DataFrame,
    tables: RawTables,
    settings: FeatureSettings = FeatureSettings(),
    market_series: DataFrame | None = None,
    texts: TextMetrics | None = None,
) -> DataFrame:
    """Add all features to cleaned listings, reusing a precomputed market series and text metrics if given."""
    step_factories = _feature_groups(
        listings, tables, FEATURES_SCHEMA, settings, market_series, texts
    )
    return listings.transform(prepare_steps(tables.spark, step_factories)).select(
        *FEATURES_SCHEMA
    )


def add_text_features(
    listings: DataFrame,
    tables: RawTables,
    settings: FeatureSettings = FeatureSettings(),
    texts: TextMetrics | None = None,
) -> DataFrame:
    """Build the text feature table without applying a minimum text length.

    Reuses the listings' uniqueness column if present, and precomputed text metrics if given.
    """
    missing_columns = [] if UNIQUENESS in listings.columns else [UNIQUENESS]
    texts = texts or measure_texts(
        listings, tables, [*GATED_SCORES_SCHEMA, *missing_columns], settings
    )
    return prospectuses.build_text_feature_table(
        listings.transform(_text_features(listings, texts, missing_columns)),
        texts.scores,
    )


def build_feature_table(
    tables: RawTables, columns: Collection[str] = FEATURES_SCHEMA.keys()
) -> DataFrame:
    """Build the requested feature columns directly from the raw inputs, reading only their dependencies."""
    cleaned_columns = {
        source for name in columns for source in _FEATURE_DEPENDENCIES.get(name, [name])
    }
    deals = master.build_deals(tables["listings"])
    if cleaned_columns & master.TEXT_PATHS.keys():
        deals = master.with_text_paths(deals, tables["prospectus_files"])
    listings = cleaning.filter_complete_deals(deals, tables, cleaned_columns)
    step_factories = [
        partial(cleaning.cleaner, listings, cleaned_columns),
        *_feature_groups(listings, tables, columns),
    ]
    return listings.transform(prepare_steps(tables.spark, step_factories)).select(
        *columns
    )


def fit_features(
    complete_deals: DataFrame,
    tables: RawTables,
    settings: FeatureSettings = FeatureSettings(),
    scores: DataFrame | None = None,
) -> tuple[DataFrame, TextMetrics]:
    """Fit features on the given complete deals only, and return the feature table and its text metrics.

    Reuses precomputed ``scores`` from ``score_texts`` if given.
    """
    compute_metrics = partial(
        measure_texts, complete_deals, tables, FEATURES_SCHEMA, settings, scores
    )
    clean, texts = run_concurrently(
        tables.spark, partial(cleaning.cleaner, complete_deals), compute_metrics
    )
    return (
        stage(add_features(clean(complete_deals), tables, settings, texts=texts)),
        texts,
    )


def refit_market_features(
    features: DataFrame, tables: RawTables, settings: FeatureSettings
) -> DataFrame:
    """Recompute only the market features with new settings; no other feature depends on them."""
    columns = [*MARKET_FEATURES, "hot_market_dummy"]
    listings = features.drop(*columns)
    add_market_features = prepare_steps(
        tables.spark, _feature_groups(listings, tables, columns, settings)
    )
    return stage(add_market_features(listings).select(*FEATURES_SCHEMA))
