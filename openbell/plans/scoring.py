"""Predict returns for unseen listings using previously fitted statistics, without refitting.

The fitted state is a single table with ``STATISTICS_SCHEMA``. It can be written and read like any other table,
and its large parts, such as the target encodings, are never collected to the driver.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openbell.learning.linear import LinearModel
from openbell.operators import uniqueness
from openbell.operators.joins import Step, prepare_lookup
from openbell.operators.quantiles import column_quantiles
from openbell.operators.terms import Vocabulary
from openbell.plans import cleaning, features, market, prospectuses, sectors, text_files
from openbell.plans.calendar import DEAL_KEY
from openbell.plans.cleaning import (
    TARGET_ENCODED_COLUMNS,
    MEDIAN_IMPUTED_COLUMNS,
    TARGET,
)
from openbell.plans.features import FeatureSettings
from openbell.plans.prospectuses import UNIQUENESS, TextMetrics
from openbell.sources.literals import literal_table, collect_small_table
from openbell.sources.raw import RawTables
from openbell.sources.scratch import stage

STATISTICS_SCHEMA = {
    "statistic": "string",
    "label": "string",
    "position": "int",
    "value": "double",
}


def _as_statistic(
    df: DataFrame, name: str, value: str, label: str = "null", position: str = "null"
) -> DataFrame:
    return df.selectExpr(
        f"'{name}'", f"string({label})", f"int({position})", f"double({value})"
    ).toDF(*STATISTICS_SCHEMA)


def export_fitted_statistics(
    feature_table: DataFrame,
    text_metrics: TextMetrics,
    model: LinearModel | None,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Export the fitted state of a feature table, its text metrics and a linear model as a single table."""
    activity = market.market_activity(
        feature_table, settings.hot_days, settings.hot_quantile
    )
    # Median imputation leaves the median unchanged, so it can be recomputed from the imputed columns.
    medians = column_quantiles(
        feature_table, dict.fromkeys(MEDIAN_IMPUTED_COLUMNS, [0.5])
    )
    constants = {
        **{f"median_{name}": median for name, (median,) in medians.items()},
        **feature_table.agg(F.avg(TARGET).alias("mean_target")).first().asDict(),
        **activity.agg(F.max("threshold").alias("hot_threshold")).first().asDict(),
        "lookback": settings.lookback,
        "hot_days": settings.hot_days,
        "shortest_term": settings.ngram_range[0],
        "longest_term": settings.ngram_range[1],
        "intercept": model and model.intercept,
    }
    literal_rows = [
        *[("constant", name, None, value) for name, value in constants.items()],
        *[
            ("weight", name, None, weight)
            for name, weight in (model.weights if model else {}).items()
        ],
        *[
            ("idf", term["term"], index, term["idf"])
            for index, term in enumerate(text_metrics.terms.terms.to_pylist())
        ],
        *[
            ("stop_word", word, None, None)
            for word in sorted(text_metrics.terms.stop_words)
        ],
    ]
    centroids = uniqueness.compute_centroids(
        text_metrics.documents(feature_table), "sector"
    )
    encodings = {
        name: feature_table.select(name, category).dropna().distinct()
        for name, category in TARGET_ENCODED_COLUMNS.items()
    }
    statistic_dfs = [
        literal_table(feature_table.sparkSession, literal_rows, STATISTICS_SCHEMA),
        _as_statistic(
            activity, "n_listings", "n_listings", position="unix_date(ipo_date)"
        ),
        _as_statistic(centroids, "sector_centre", "centre", "sector", "term_no"),
        *[
            _as_statistic(df, name, name, TARGET_ENCODED_COLUMNS[name])
            for name, df in encodings.items()
        ],
    ]
    return reduce(DataFrame.union, statistic_dfs)


class DealScorer:
    """Score new deals independently of each other, using the output of ``export_fitted_statistics``."""

    def __init__(self, statistics: DataFrame):
        self._statistics = statistics
        self._constants = dict(self._part("constant", "label", "value").collect())
        intercept = self._constants["intercept"]
        weights = dict(self._part("weight", "label", "value").collect())
        self.model = (
            None
            if intercept is None
            else LinearModel(intercept, weights, rank=1 + len(weights))
        )

    def predict(self, deals: DataFrame, tables: RawTables) -> DataFrame:
        """Apply ``with_features`` and add the linear model's output as ``predicted`` (null if there is no model)."""
        predicted = (
            self.model.prediction() if self.model else F.lit(None).cast("double")
        )
        return self.with_features(deals, tables).withColumn("predicted", predicted)

    def with_features(self, deals: DataFrame, tables: RawTables) -> DataFrame:
        """Add the model features to deals with the master table's schema, filling remaining null features with 0."""
        filled_deals = deals.fillna({"lead_underwriter": cleaning.UNKNOWN_UNDERWRITER})
        imputed_cols = {
            name: F.coalesce(name, self._constant(f"median_{name}"))
            for name in MEDIAN_IMPUTED_COLUMNS
        }
        listings = stage(
            sectors.classify(filled_deals, tables.or_empty("sector_rules")).withColumns(
                imputed_cols
            )
        )
        series = market.build_daily_series(tables.or_empty("index_closes"))
        step_factories = [
            *[
                partial(self._category_code, encoded_col, category_col)
                for encoded_col, category_col in TARGET_ENCODED_COLUMNS.items()
            ],
            partial(
                market.market_state, listings, series, int(self._constants["lookback"])
            ),
            partial(self._hot_market, listings),
            partial(features.underwriter_rank, tables.or_empty("underwriter_ranks")),
            partial(self._text_features, listings, tables),
        ]
        steps = [
            features.with_calendar_features,
            features.with_log_sizes,
            features.with_spac_flag,
        ]
        enriched = reduce(
            DataFrame.transform,
            [*steps, features.prepare_steps(tables.spark, step_factories)],
            listings,
        )
        feature_cols = [
            name
            for name in features.FEATURES_SCHEMA
            if name in MEDIAN_IMPUTED_COLUMNS or name not in listings.columns
        ]
        zero_filled_cols = {
            name: F.coalesce(F.col(name).cast("double"), F.lit(0.0))
            for name in feature_cols
            if name != TARGET
        }
        return enriched.withColumns(zero_filled_cols)

    def _part(self, statistic: str, *columns: str) -> DataFrame:
        return self._statistics.where(F.col("statistic") == statistic).selectExpr(
            *columns
        )

    def _constant(self, name: str) -> Column:
        return F.lit(self._constants[name]).cast("double")

    def _category_code(self, encoded_col: str, category_col: str) -> Step:
        join_encoding = prepare_lookup(
            self._part(
                encoded_col, f"label as {category_col}", f"value as {encoded_col}"
            ),
            [category_col],
        )
        return lambda df: join_encoding(df).withColumn(
            encoded_col, F.coalesce(encoded_col, self._constant("mean_target"))
        )

    def _hot_market(self, listings: DataFrame) -> Step:
        """Build the hot-market step. Trailing counts include training listings and the row itself, but no other new listings."""
        training_counts = self._part(
            "n_listings",
            "date_from_unix_date(position) as ipo_date",
            "value as n_listings",
        )
        all_counts = training_counts.union(listings.select("ipo_date", F.lit(0.0)))
        daily_counts = all_counts.groupBy("ipo_date").agg(
            F.sum("n_listings").alias("n_listings")
        )
        trailing_counts = market.with_trailing_counts(
            daily_counts, int(self._constants["hot_days"])
        )
        is_hot = F.col("trailing_count") + 1 >= self._constant("hot_threshold")
        return prepare_lookup(
            trailing_counts.select(
                "ipo_date", is_hot.cast("int").alias("hot_market_dummy")
            ),
            ["ipo_date"],
        )

    def _text_features(self, listings: DataFrame, tables: RawTables) -> Step:
        vocabulary = Vocabulary(
            self._part("idf", "label as term", "value as idf", "position")
            .toArrow()
            .sort_by("position"),
            frozenset(
                word
                for (word,) in collect_small_table(
                    self._part("stop_word", "label"), "stop words"
                )
            ),
            (
                int(self._constants["shortest_term"]),
                int(self._constants["longest_term"]),
            ),
        )
        filter_to_listings = prepare_lookup(
            listings.select(*DEAL_KEY), DEAL_KEY, "left_semi"
        )
        files = filter_to_listings(
            text_files.parse_file_names(tables["prospectus_files"])
        )
        text_metrics = prospectuses.compute_text_metrics(
            files, tables["tone_dictionary"], vocabulary
        )
        centroids = self._part(
            "sector_centre",
            "position as term_no",
            "label as sector",
            "value as centre",
            "1 as docs",
        )
        distances = uniqueness.distance_from_centroids(
            text_metrics.documents(listings), centroids, "listing_id", "sector"
        )
        uniqueness_scores = distances.select(
            "listing_id", F.col("distance").alias(UNIQUENESS)
        )
        text_scores = prospectuses.gated_scores(text_metrics.scores)
        return lambda df: prospectuses.with_gated_scores(df, text_scores).join(
            uniqueness_scores, "listing_id", "left"
        )


def predict_cohorts(
    pipelines: Mapping[str, PipelineModel | None], cohorts: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``actual`` (the target, if any) and ``predicted`` (null without a model) per model, cohort and deal.

    Features are computed once, and all models are applied in a single scan.
    """
    cohort_dfs = [
        df.withColumn("cohort", F.lit(cohort)) for cohort, df in cohorts.items()
    ]
    df = stage(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), cohort_dfs)
    )
    for name, pipeline in pipelines.items():
        scored = (
            pipeline.transform(df)
            if pipeline
            else df.withColumn("predicted", F.lit(None).cast("double"))
        )
        df = scored.withColumnRenamed("predicted", name)
    id_cols = ["cohort", *DEAL_KEY, "actual"]
    unpivoted = df.withColumnRenamed("target", "actual").unpivot(
        id_cols, list(pipelines), "model", "predicted"
    )
    return unpivoted.select("model", *id_cols, "predicted")
