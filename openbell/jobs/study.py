"""End-to-end study pipeline, from raw pages, filings and price bars to the report tables."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from openbell.jobs import analyse, ingest, prepare
from openbell.jobs.workspace import Workspace

log = logging.getLogger(__name__)

STAGES = {
    "calendar": ingest.build_listing_calendar,
    "refresh": ingest.merge_calendar_refresh,
    "filings": ingest.attach_filings,
    "prices": ingest.listing_price_metrics,
    "market": ingest.build_market_series,
    "master": prepare.merge_master_listings,
    "clean": partial(prepare.clean_listings, keep_master=True),
    "features": prepare.build_feature_table,
    "reports": analyse.build_report_mart,
}

_PROGRESS_SCHEMA = {
    "stage_no": "int",
    "stage": "string",
    "row_count": "bigint",
    "rows_with_text": "bigint",
}


def run_study_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_name: str = "first",
) -> DataFrame:
    """Run all nine stages in order, each on the output of earlier ones, and return the row counts per stage.

    A stage is checkpointed only after its tables are fully written. Rerunning with the same
    ``run_name`` resumes at the first stage without a checkpoint; a new name reruns every stage.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    stage_summaries = []
    for stage_no, (stage, job) in enumerate(STAGES.items(), start=1):
        checkpoint = workspace.table(f"runs/{run_name}/{stage}", _PROGRESS_SCHEMA)
        if checkpoint.exists():
            log.info("Stage %d, %s, is already done.", stage_no, stage)
        else:
            log.info("Running stage %d, %s.", stage_no, stage)
            result = workspace.run(job)
            text_count = (
                F.count("full_text_path")
                if "full_text_path" in result.columns
                else F.lit(None).cast("bigint")
            )
            checkpoint.replace(
                result.agg(
                    F.lit(stage_no), F.lit(stage), F.count("*"), text_count
                ).toDF(*_PROGRESS_SCHEMA)
            )
        stage_summaries.append(checkpoint.read())
    return reduce(DataFrame.unionByName, stage_summaries)
