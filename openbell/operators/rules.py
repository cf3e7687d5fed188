"""Declarative row-level data quality rules, evaluated in a single pass.

Rules are evaluated on *normalised* values: strings are trimmed of Unicode whitespace, and empty strings, NaN and
infinities become null. A comparison with null is not a violation. Output rows keep their original values.
"""

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openbell.functions.numbers import finite
from openbell.functions.strings import tidy
from openbell.operators.joins import Step, prepare_lookup
from openbell.operators.tallies import Tally
from openbell.session import run_concurrently
from openbell.sources.literals import literal_table

VIOLATIONS_SCHEMA = {
    "table_name": "string",
    "rule": "string",
    "n_rows": "bigint",
    "violations": "bigint",
    "passed": "boolean",
}

# Loads a table by name.
TableLoader = Callable[[str], DataFrame]

_NORMALISERS = {"string": tidy, "double": finite, "float": finite}


@dataclass(frozen=True)
class Forbidden:
    """A row violates this rule if it matches the SQL ``condition``."""

    table: str
    name: str
    condition: str

    def prepare(self, tables: TableLoader, flag_col: str) -> Step:
        """Return a transform that adds ``flag_col``, true for rows that violate the rule."""
        return lambda rows: rows.withColumn(flag_col, F.expr(self.condition))


@dataclass(frozen=True)
class Unique:
    """A row violates this rule if another row has the same ``key`` and a smaller value in the ``order`` column."""

    table: str
    name: str
    key: Sequence[str]
    order: str

    def prepare(self, tables: TableLoader, flag_col: str) -> Step:
        """Return a transform that adds ``flag_col``, true for violations. The lookup holds only duplicate keys."""
        grouped = tables(self.table).dropna(subset=list(self.key)).groupBy(*self.key)
        min_order_df = grouped.agg(
            F.when(F.min(self.order) < F.max(self.order), F.min(self.order)).alias(
                flag_col
            )
        ).dropna()
        with_min_order = prepare_lookup(min_order_df, self.key)
        return lambda rows: with_min_order(rows).withColumn(
            flag_col, F.col(flag_col) < F.col(self.order)
        )


@dataclass(frozen=True)
class Known:
    """A row violates this rule if its non-null ``key`` has no match in the ``source`` table."""

    table: str
    name: str
    key: Sequence[str]
    source: str

    def prepare(self, tables: TableLoader, flag_col: str) -> Step:
        """Return a transform that adds ``flag_col``, true for rows that violate the rule."""
        with_match = prepare_lookup(
            tables(self.source)
            .select(*self.key, F.lit(False).alias(flag_col))
            .distinct(),
            self.key,
        )
        has_key = reduce(and_, map(F.isnotnull, self.key))
        return lambda rows: with_match(rows).withColumn(
            flag_col, F.coalesce(flag_col, has_key)
        )


Rule = Forbidden | Unique | Known


def parse_rules(rules_json: str) -> list[Rule]:
    """Parse a JSON list of rules. Each has a ``kind`` (the lowercased rule class name) and that class's fields."""
    rule_classes = {
        rule_class.__name__.lower(): rule_class
        for rule_class in (Forbidden, Unique, Known)
    }
    try:
        return [
            rule_classes[fields.pop("kind")](**fields)
            for fields in json.loads(rules_json)
        ]
    except (KeyError, TypeError) as error:
        raise ValueError(f"A rule is not declared properly: {error}") from None


def _normalise_columns(rows: DataFrame, case_blind: Collection[str]) -> DataFrame:
    normalised = {
        name: _NORMALISERS[sql_type](rows[f"`{name}`"])
        for name, sql_type in rows.dtypes
        if sql_type in _NORMALISERS
    }
    return rows.withColumns(
        {
            name: F.upper(value) if name in case_blind else value
            for name, value in normalised.items()
        }
    )


def with_rule_violations(
    tables: TableLoader,
    table: str,
    rules: Sequence[Rule],
    case_blind: Collection[str] = (),
) -> DataFrame:
    """Return the table with a broken_rules column listing the rules that each row violates.

    ``case_blind`` columns are upper-cased for case-insensitive comparison.
    """

    def load_normalised(name: str) -> DataFrame:
        return _normalise_columns(tables(name), case_blind)

    df = tables(table)
    rules_by_flag = {
        f"_broken_{i}": rule for i, rule in enumerate(rules) if rule.table == table
    }
    transforms = run_concurrently(
        df.sparkSession,
        *[
            partial(rule.prepare, load_normalised, flag_col)
            for flag_col, rule in rules_by_flag.items()
        ],
    )
    flagged_df = reduce(
        DataFrame.transform,
        transforms,
        _normalise_columns(df.withColumn("_row", F.struct("*")), case_blind),
    )
    violated_rules = F.array(
        *[
            F.when(F.col(flag_col), rule.name)
            for flag_col, rule in rules_by_flag.items()
        ]
    ).cast("array<string>")
    return flagged_df.select(
        "_row.*", F.array_compact(violated_rules).alias("broken_rules")
    )


def _discard(rows: DataFrame) -> None:
    rows.select().write.save(format="noop", mode="append")


def count_violations(
    tables: TableLoader,
    table: str,
    rules: Sequence[Rule],
    case_blind: Collection[str] = (),
    write: Callable[[DataFrame], object] = _discard,
) -> DataFrame:
    """Return the violation count of each rule for a table, in ``VIOLATIONS_SCHEMA``.

    Duplicate rows are included, and an empty table has no violations. The counts are collected while
    ``write`` persists the result of ``with_rule_violations``.
    """
    rule_names = [rule.name for rule in rules if rule.table == table]
    if len(set(rule_names)) < len(rule_names):
        raise ValueError(f"Two rules for {table} have the same name.")
    tally = Tally({name: F.array_contains("broken_rules", name) for name in rule_names})
    flagged_df = with_rule_violations(tables, table, rules, case_blind)
    write(tally.watch(flagged_df))
    summary_rows = [
        (table, name, tally.n_rows, count, count == 0)
        for name, count in tally.counts.items()
    ]
    return literal_table(flagged_df.sparkSession, summary_rows, VIOLATIONS_SCHEMA)
