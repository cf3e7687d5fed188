"""Measure how a calendar refresh changes the features of existing listings.

New deals shift the medians, clipping bounds, category codes, market activity and sector vocabulary, which in turn
changes the features of existing deals. This job previews that impact without modifying the study's own tables.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from openbell.jobs.prepare import load_feature_settings
from openbell.jobs.workspace import Workspace
from openbell.operators.differences import compare_columns
from openbell.operators.tallies import Tally
from openbell.plans import calendar, cleaning, master, models
from openbell.plans.calendar import DEAL_KEY
from openbell.plans.cleaning import TARGET
from openbell.plans.features import FEATURES_SCHEMA, add_features
from openbell.session import run_concurrently
from openbell.sources.literals import literal_table
from openbell.sources.raw import RawTables
from openbell.sources.scratch import stage
from openbell.sources.store import YearPartitionedTable

log = logging.getLogger(__name__)

_VERSION_SUMMARY_SCHEMA = {
    "version": "string",
    "rows_written": "bigint",
    "incomplete_dropped": "bigint",
}


def get_version_table(workspace: Workspace, version: str) -> YearPartitionedTable:
    """Return the feature table from before ('old') or after ('new') the refresh."""
    return workspace.yearly_table(f"restatement/{version}_features", FEATURES_SCHEMA)


def _build_version_deals(tables: RawTables, version: str) -> DataFrame:
    existing_deals = master.build_deals(tables["listings"])
    if version == "old":
        return existing_deals
    scraped_calendar = calendar.listing_calendar(
        calendar.parse_calendar_rows(tables.or_empty("calendar_pages"))
    )
    return master.build_deals(
        master.assign_new_ids(
            stage(master.upsert_calendar(existing_deals, scraped_calendar))
        )
    )


def _write_version(workspace: Workspace, version: str) -> tuple[str, int, int]:
    tables = workspace.inputs()
    drop_tally = cleaning.completeness_tally()
    write_tally = Tally()
    deals = master.with_text_paths(
        _build_version_deals(tables, version), tables["prospectus_files"]
    )
    complete_deals = cleaning.filter_complete_deals(drop_tally.watch(deals), tables)
    features_df = add_features(
        complete_deals.transform(cleaning.cleaner(complete_deals)),
        tables,
        load_feature_settings(workspace),
    )
    get_version_table(workspace, version).replace(write_tally.watch(features_df))
    log.info(
        "Wrote %d rows of the %s version. Dropped: %s",
        write_tally.n_rows,
        version,
        drop_tally,
    )
    return version, write_tally.n_rows, drop_tally.counts["incomplete"]


def restate_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the year-partitioned feature table before and after a calendar refresh, and count the restated values.

    The result has one row per year and model column, including the target. The number of rows written and
    incomplete rows dropped for each version is saved to ``restatement/versions``.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    workspace.raw.require("tone_dictionary")
    summaries = run_concurrently(
        spark,
        *[partial(_write_version, workspace, version) for version in ("old", "new")],
    )
    workspace.publish(
        "restatement/versions", literal_table(spark, summaries, _VERSION_SUMMARY_SCHEMA)
    )
    old_df, new_df = (
        get_version_table(workspace, version).read() for version, *_ in summaries
    )
    changes = compare_columns(
        old_df,
        new_df,
        DEAL_KEY,
        [TARGET, *models.select_features(old_df)],
        by=["ipo_year"],
    )
    return workspace.publish("restatement/changes", changes)
