"""Jobs that build the master, cleaned and feature tables.

Each table records the versions of its sources. A job rebuilds an upstream table if any of that table's
sources has changed, so a result never mixes stale and fresh inputs.
"""

import logging
from collections.abc import Callable
from dataclasses import asdict
from fractions import Fraction
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from openbell.jobs.ingest import log_value_counts, load_or_build_market_series
from openbell.jobs.workspace import Workspace
from openbell.plans import cleaning, features, master
from openbell.plans.features import FeatureSettings
from openbell.plans.prospectuses import TextMetrics
from openbell.sources.store import SnapshotTable

log = logging.getLogger(__name__)

# Returns text metrics shared between tables, or None if each table should compute its own.
_MeasuredTextsProvider = Callable[[], TextMetrics | None]


def _get_master_source_stamps(workspace: Workspace) -> dict:
    return workspace.refreshed.stamps() | workspace.text_stamps()


def merge_master_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the master CSV with one normalised row per deal, including its return and text file names.

    An existing master is the source of truth, so manual corrections are preserved. Only rows that
    a calendar refresh has changed since the last run are overwritten.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    source_stamps = _get_master_source_stamps(workspace)
    tables = workspace.inputs()
    deals = master.with_text_paths(
        master.build_deals(tables["listings"]), tables["prospectus_files"]
    )
    return workspace.master.replace(deals, source_stamps)


def load_or_build_master(workspace: Workspace) -> DataFrame:
    """Read the master table, building it first if it is missing or stale."""
    build = partial(workspace.run, merge_master_listings)
    return workspace.master.read_or_build(
        build, partial(_get_master_source_stamps, workspace)
    )


def _get_cleaning_source_stamps(workspace: Workspace) -> dict:
    load_or_build_master(workspace)
    return workspace.master.stamps() | workspace.raw.stamps("sector_rules")


def clean_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_master: bool = False,
) -> DataFrame:
    """Drop incomplete deals, classify, impute, winsorise and encode, then write Parquet partitioned by year.

    The master table is rebuilt first; with ``keep_master``, only if it is stale. The written table
    also includes the one-hot encoded exchange in the map column exchange_indicators.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    if not keep_master:
        workspace.run(merge_master_listings)
    source_stamps = _get_cleaning_source_stamps(workspace)
    drop_tally = cleaning.completeness_tally()
    written_df = workspace.clean.replace(
        cleaning.clean(drop_tally.watch(workspace.master.read()), workspace.raw),
        source_stamps,
    )
    if log.isEnabledFor(logging.INFO):
        log.info(
            "Dropped %d of %d listings: %s",
            drop_tally.counts["incomplete"],
            drop_tally.n_rows,
            drop_tally,
        )
    log_value_counts(written_df, "sector", "Listings per sector")
    return written_df.select(*cleaning.CLEAN_SCHEMA)


def _get_text_source_stamps(workspace: Workspace) -> dict:
    build = partial(workspace.run, clean_listings, keep_master=True)
    workspace.clean.read_or_build(
        build, partial(_get_cleaning_source_stamps, workspace)
    )
    return (
        workspace.clean.stamps()
        | workspace.text_stamps()
        | workspace.raw.stamps("tone_dictionary", "stop_words")
    )


def _get_feature_source_stamps(workspace: Workspace) -> dict:
    load_or_build_market_series(workspace)
    return (
        _get_text_source_stamps(workspace)
        | workspace.market.stamps()
        | workspace.raw.stamps("underwriter_ranks")
    )


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lookback: int = FeatureSettings.lookback,
    hot_days: int = FeatureSettings.hot_days,
    hot_quantile: Fraction = FeatureSettings.hot_quantile,
    max_terms: int = FeatureSettings.max_terms,
    ngram_range: tuple[int, int] = FeatureSettings.ngram_range,
) -> DataFrame:
    """Add calendar, market, deal and prospectus features to the cleaned listings and write them partitioned by year.

    Market features use a window of ``lookback`` trading days. A market is hot if its listing count over the
    last ``hot_days`` reaches the ``hot_quantile``. Uniqueness uses a vocabulary of ``max_terms`` n-grams with
    lengths in ``ngram_range``. Later jobs on the same output folder reuse these settings.

    Missing index closes, underwriter ranks, sector rules or stop words produce a warning. A missing tone
    dictionary fails the job.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    settings = FeatureSettings(
        lookback, hot_days, hot_quantile, max_terms, tuple(ngram_range)
    )
    return _write_features(workspace, settings)


def _write_features(
    workspace: Workspace,
    settings: FeatureSettings,
    texts: _MeasuredTextsProvider = lambda: None,
) -> DataFrame:
    workspace.raw.require("tone_dictionary")
    source_stamps = _get_feature_source_stamps(workspace)
    listings = workspace.clean.read().select(*cleaning.CLEAN_SCHEMA)
    features_df = features.add_features(
        listings,
        workspace.inputs(),
        settings,
        load_or_build_market_series(workspace),
        texts(),
    )
    return workspace.features.replace(features_df, source_stamps | settings.as_note())


def load_feature_settings(workspace: Workspace) -> FeatureSettings:
    """Return the settings of the last feature table build, or the defaults."""
    return FeatureSettings.from_note(workspace.features.made_from())


def load_or_build_features(workspace: Workspace) -> DataFrame:
    """Read the feature table, first building it and any upstream tables that are missing or stale."""
    build = partial(
        workspace.run, build_feature_table, **asdict(load_feature_settings(workspace))
    )
    return workspace.features.read_or_build(
        build, partial(_get_feature_source_stamps, workspace)
    )


def _get_text_feature_source_stamps(workspace: Workspace) -> dict:
    settings = load_feature_settings(workspace)
    return _get_text_source_stamps(workspace) | {
        "vocabulary": f"{settings.max_terms} terms of {settings.ngram_range} words"
    }


def build_text_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute text features for every listing's stored prospectus, regardless of length, and write them as Parquet."""
    workspace = Workspace(spark, data_dir, output_dir)
    return _write_text_features(workspace, workspace.clean)


def _write_text_features(
    workspace: Workspace,
    listings: SnapshotTable,
    texts: _MeasuredTextsProvider = lambda: None,
) -> DataFrame:
    workspace.raw.require("tone_dictionary")
    source_stamps = _get_text_feature_source_stamps(workspace)
    text_features_df = features.add_text_features(
        listings.read(), workspace.inputs(), load_feature_settings(workspace), texts()
    )
    written_df = workspace.text_features.replace(text_features_df, source_stamps)
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%d listings have no full text.",
            written_df.where("total_prospectus_word_count is null").count(),
        )
    return written_df


def load_or_build_text_features(workspace: Workspace) -> DataFrame:
    """Read the text feature table, building it first if it is missing or stale."""
    build = partial(workspace.run, build_text_feature_table)
    return workspace.text_features.read_or_build(
        build, partial(_get_text_feature_source_stamps, workspace)
    )


def load_or_build_feature_tables(workspace: Workspace) -> tuple[DataFrame, DataFrame]:
    """Return the feature and text feature tables. If both need building, text metrics are computed only once."""
    settings = load_feature_settings(workspace)
    get_text_metrics = cache(
        lambda: features.measure_texts(
            workspace.clean.read(), workspace.inputs(), settings=settings
        )
    )
    build = partial(_write_features, workspace, settings, get_text_metrics)
    features_df = workspace.features.read_or_build(
        build, partial(_get_feature_source_stamps, workspace)
    )
    build = partial(
        _write_text_features, workspace, workspace.features, get_text_metrics
    )
    return features_df, workspace.text_features.read_or_build(
        build, partial(_get_text_feature_source_stamps, workspace)
    )
