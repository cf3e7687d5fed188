"""Jobs that publish reports, statistical tests and model results, mostly from the feature table."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from openbell.jobs.ingest import store_closes
from openbell.jobs.prepare import load_or_build_feature_tables, load_or_build_features
from openbell.jobs.workspace import Workspace
from openbell.plans import (
    attribution,
    hypotheses,
    listing_index,
    market,
    master,
    models,
    prospectuses,
    quality,
    reports,
    text_lift,
    tone,
)
from openbell.plans.cleaning import TARGET
from openbell.session import run_concurrently
from openbell.sources.literals import literal_table

log = logging.getLogger(__name__)

_MART_SCHEMA = {"figure_no": "int", "dataset": "string", "row_count": "bigint"}


def _build_and_write_all(
    workspace: Workspace, folder: str, builders: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Build and write several tables concurrently, and return them by name, read back from storage."""

    def publish(name: str) -> DataFrame:
        return workspace.publish(f"{folder}/{name}", builders[name]())

    return dict(
        zip(
            builders,
            run_concurrently(
                workspace.spark, *[partial(publish, name) for name in builders]
            ),
        )
    )


def build_report_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = (),
) -> DataFrame:
    """Write the fourteen datasets for the standard figures and return their names and row counts.

    If ``years`` is given, only those listing years are read from the feature table, and the datasets are
    written to a separate directory, such as ``reports_2020_2021``.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    features = load_or_build_features(workspace)
    if years:
        features = workspace.features.read_only(*years)
    builders = {
        "return_histograms": partial(reports.return_histograms, features),
        "sector_counts": partial(reports.sector_counts, features),
        "sector_year_medians": partial(reports.sector_year_medians, features),
        "sector_return_boxes": partial(reports.sector_boxes, features, TARGET),
        "monthly_volume_returns": partial(reports.monthly_volume_returns, features),
        "tone_decile_curves": partial(reports.tone_decile_curves, features),
        "year_month_volume": partial(reports.year_month_volume, features),
        "hot_cold_sector_medians": partial(reports.hot_cold_sector_medians, features),
        "vix_decile_curve": partial(reports.vix_decile_curve, features),
        "feature_correlations": partial(reports.feature_correlations, features),
        "extreme_listings": partial(reports.extreme_listings, features),
        "fog_decile_curve": partial(reports.fog_decile_curve, features),
        "dictionary_category_sizes": partial(
            tone.category_sizes, workspace.raw["tone_dictionary"]
        ),
        "sector_tone_boxes": partial(
            reports.sector_boxes, features, "lm_negative_ratio"
        ),
    }
    published = _build_and_write_all(
        workspace, "_".join(["reports", *map(str, sorted(set(years)))]), builders
    )
    row_counts = run_concurrently(spark, *[df.count for df in published.values()])
    return literal_table(
        spark, zip(range(1, len(published) + 1), published, row_counts), _MART_SCHEMA
    )


def build_new_listing_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store closing prices by ticker and use them to build a daily equal-weight index of recent listings.

    A listing is a constituent for its first 44 days. The output includes drawdown and excess return over the market.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    tables = workspace.inputs()
    returns = listing_index.daily_returns(
        master.build_deals(tables["listings"]), store_closes(workspace)
    )
    market_series = market.build_daily_series(tables.or_empty("index_closes"))
    return workspace.publish(
        "new_listing_index", listing_index.equal_weight_index(returns, market_series)
    )


def hypothesis_test_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    financial_regressors: Sequence[str] = hypotheses.FINANCIAL_REGRESSORS,
    text_regressors: Sequence[str] = hypotheses.TEXT_REGRESSORS,
) -> DataFrame:
    """Run the six hypothesis tests and write the results as a table and a text report.

    The sixth tests whether adding ``text_regressors`` improves a linear model fitted on ``financial_regressors``.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    tables = load_or_build_feature_tables(workspace)
    results = hypotheses.run_all(
        *tables, financial=financial_regressors, textual=text_regressors
    )
    report = hypotheses.format_report(results.collect())
    log.info("Hypothesis tests:\n%s", report)
    workspace.publish(
        "hypotheses/report",
        literal_table(spark, [(report,)], {"value": "string"}),
        "text",
    )
    return workspace.publish("hypotheses/results", results)


@dataclass(frozen=True)
class ModelComparison:
    """The six fitted models with their test predictions and scores, plus the boosted model's feature attributions."""

    fitted: Mapping[str, models.FitResult]
    scores: DataFrame
    attributions: DataFrame


def compare_models(
    experiment: models.Experiment, trials: int = models.SEARCH_TRIALS
) -> ModelComparison:
    """Tune, refit, evaluate and compare all six models, and compute feature attributions for the boosted model."""
    fit_results = models.fit_all(experiment, trials)
    compute_attributions = partial(
        attribution.attributions, experiment, fit_results["boosted_trees"].model
    )
    scores, attributions = run_concurrently(
        experiment.spark,
        partial(models.compare, experiment, fit_results),
        compute_attributions,
    )
    return ModelComparison(fit_results, scores, attributions)


def train_and_compare_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = TARGET,
    date_column: str = "ipo_date",
    trials: int = models.SEARCH_TRIALS,
    test_from: date = models.TEST_START_DATE,
) -> DataFrame:
    """Train six return models on listings before ``test_from`` and compare them on the held-out later listings.

    Also writes the hyperparameter search results, all test predictions with residuals, and the boosted
    model's feature attributions. Use ``compare_models`` to get the fitted models.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    comparison = compare_models(
        models.Experiment(
            load_or_build_features(workspace), target, date_column, test_from
        ),
        trials,
    )
    results = {
        "comparison": comparison.scores,
        "predictions": models.union_predictions(comparison.fitted),
        "monthly_drift": models.monthly_drift(
            models.union_predictions(comparison.fitted), date_column
        ),
        "attributions": comparison.attributions,
        "leading_features": attribution.top_features(comparison.attributions),
        "text_dependence": attribution.text_feature_dependence(comparison.attributions),
        **{
            f"{name}_search": fit.search
            for name, fit in comparison.fitted.items()
            if fit.search is not None
        },
    }
    write_tasks = [
        partial(workspace.publish, f"models/{name}", df) for name, df in results.items()
    ]
    scores, *_ = run_concurrently(spark, *write_tasks)
    return scores


def run_main_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the feature table, then run summaries, the tone audit, statistical tests and cross-validation.

    Each section is written to its own table. The result combines their metrics in long format, with
    columns section, subject, measure and value.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    features = load_or_build_features(workspace)
    tables = workspace.inputs()
    coverage = quality.validate(features)
    sample = text_lift.build_model_sample(features)
    builders = {
        "coverage": lambda: coverage,
        "sector_counts": partial(reports.sector_counts, features),
        "summaries": partial(reports.describe_returns_and_tone, features),
        "dictionary": partial(tone.category_sizes, tables["tone_dictionary"]),
        "tone_audit": partial(
            prospectuses.tone_audit,
            features,
            tables["prospectus_files"],
            tables["tone_dictionary"],
        ),
        "group_tests": partial(hypotheses.group_comparisons, features),
        "correlation_tests": partial(hypotheses.rank_correlations, features),
        "cross_validation": lambda: text_lift.cross_validate(sample)[0],
        "feature_importance": partial(text_lift.feature_importance, sample),
    }
    published = _build_and_write_all(workspace, "analysis", builders)
    published["tone_audit"] = published["tone_audit"].selectExpr(
        "count(*) n_checked", "count_if(not agrees) n_disagreeing"
    )
    findings = reduce(
        DataFrame.unionByName,
        [_unpivot_findings(name, df) for name, df in published.items()],
    )
    return workspace.publish("analysis/findings", findings)


def _unpivot_findings(section: str, table: DataFrame) -> DataFrame:
    """Unpivot a small report to one row per metric, using its first non-null string column, if any, as the subject."""
    label_cols = [name for name, sql_type in table.dtypes if sql_type == "string"]
    metric_cols = [
        name
        for name, sql_type in table.dtypes
        if sql_type in ("int", "bigint", "double", "boolean")
    ]
    subject = F.coalesce(*label_cols, F.lit("all listings")).alias("subject")
    wide_df = table.select(
        F.lit(section).alias("section"),
        subject,
        *[F.col(name).cast("double") for name in metric_cols],
    )
    return wide_df.unpivot(["section", "subject"], metric_cols, "measure", "value")
