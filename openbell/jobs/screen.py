"""Jobs that validate raw inputs and quarantine invalid rows with the failure reason.

Each job reads its input once and writes the valid and quarantined rows as partitions of one table. The
partitions therefore always add up to the input, and a rerun replaces them together.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from openbell.jobs.workspace import Workspace
from openbell.operators.rules import (
    VIOLATIONS_SCHEMA,
    Rule,
    count_violations,
    parse_rules,
)
from openbell.operators.tallies import Tally
from openbell.plans.quality import RAW_RULES
from openbell.session import run_concurrently
from openbell.sources import delimited, files
from openbell.sources.literals import literal_table
from openbell.sources.raw import MissingInputError
from openbell.sources.schemas import DELIVERED_SCHEMAS, Schema

log = logging.getLogger(__name__)

KEPT, QUARANTINED = "kept", "quarantined"


def quarantine_invalid_rows(
    workspace: Workspace, rules: Sequence[Rule] = RAW_RULES
) -> DataFrame:
    """Write each input that has rules to ``checked/<name>``, partitioned by verdict, and return violations per rule."""

    def read_input(name: str) -> DataFrame:
        return workspace.raw.read(name, DELIVERED_SCHEMAS[name])

    def write_validated(name: str, df: DataFrame) -> None:
        validated_df = df.withColumn(
            "verdict", F.when(F.size("broken_rules") > 0, QUARANTINED).otherwise(KEPT)
        )
        workspace.divided_table(
            f"checked/{name}", dict(validated_df.dtypes), "verdict"
        ).replace(validated_df)

    table_names = dict.fromkeys(rule.table for rule in rules)
    workspace.raw.require(*table_names)
    checks = [
        partial(
            count_violations,
            read_input,
            name,
            rules,
            ["ticker"],
            partial(write_validated, name),
        )
        for name in table_names
    ]
    violation_counts = [
        literal_table(workspace.spark, [], VIOLATIONS_SCHEMA),
        *run_concurrently(workspace.spark, *checks),
    ]
    return workspace.publish(
        "rule_violations", reduce(DataFrame.union, violation_counts)
    )


def validate_raw_inputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules_file: str | None = None,
) -> DataFrame:
    """Validate the raw inputs against data quality rules, quarantine failing rows and count the violations.

    Rows are written unchanged, with the names of all rules they violate. Violations do not fail the job.
    ``rules_file`` is a JSON list of rules that replaces the twelve defaults for listings and price bars.
    """
    rules = parse_rules(files.read_text(spark, rules_file)) if rules_file else RAW_RULES
    return quarantine_invalid_rows(Workspace(spark, data_dir, output_dir), rules)


def load_delimited_lines(
    workspace: Workspace,
    path: str,
    name: str,
    schema: Schema,
    sources: Mapping | None = None,
) -> DataFrame:
    """Write ``delimited.read_csv_lines`` output to ``loaded/<name>``, partitioned by status, plus a status count table."""
    parsed_df = delimited.read_csv_lines(workspace.spark, path, schema)
    status_tally = Tally.of_values("status", delimited.STATUSES)
    written_df = workspace.loaded_lines(name, schema).replace(
        status_tally.watch(parsed_df), sources or {}
    )
    log.info("Lines of %s per status: %s", name, status_tally)
    counts_df = literal_table(
        workspace.spark,
        status_tally.counts.items(),
        {"status": "string", "n_lines": "bigint"},
    )
    workspace.publish(f"loaded/{name}_status_counts", counts_df)
    return written_df


def load_csv_input(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "listings",
) -> DataFrame:
    """Load a large ``<table>.csv`` into a typed table, quarantining malformed lines with the failure reason.

    The file is split across tasks, so multiline values are not supported. Until the file changes, later jobs
    on the same output folder read the valid rows of the typed table instead of the CSV.
    """
    path = f"{data_dir}/{table}.csv"
    if table not in DELIVERED_SCHEMAS or not files.exists(spark, path):
        raise MissingInputError(
            f"{path} is missing, or is none of the inputs {', '.join(DELIVERED_SCHEMAS)}."
        )
    workspace = Workspace(spark, data_dir, output_dir)
    return load_delimited_lines(
        workspace, path, table, DELIVERED_SCHEMAS[table], workspace.raw.stamps(table)
    )
