"""Rule-based sector classification, since few listings have a sector label in the IPO calendar."""

import itertools
import re

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from openbell.operators.dedup import first_per_key
from openbell.sources.literals import collect_small_table

DEFAULT_SECTOR = "Industrials"
# Placeholder sector labels, and the strings that represent null in exported tables.
PLACEHOLDER_SECTORS = ["Unknown", "Other/Diversified"]
MISSING_LABELS = ["nan", "None"]

_GROUP_REFERENCE_PATTERN = re.compile(r"\\[1-9k]|\(\?P?<\w")


def classify(listings: DataFrame, rules: DataFrame) -> DataFrame:
    """Set ``sector`` and record its source in ``decided_by``: the label, a rule's layer or the default.

    The listing's own label takes precedence, then a ticker override, then the first rule whose
    pattern matches the company name.
    """
    rules = rules.replace(
        dict.fromkeys(PLACEHOLDER_SECTORS, DEFAULT_SECTOR), subset=["sector"]
    )
    overrides = first_per_key(
        rules.where("layer = 'ticker'"), ["match_text"], ["rule_id"]
    ).select(
        F.col("match_text").alias("_ticker"),
        F.array("sector", "layer").alias("_override"),
    )
    has_valid_label = ~F.col("sector").isin(PLACEHOLDER_SECTORS + MISSING_LABELS)
    classification = F.coalesce(
        F.when(has_valid_label, F.array("sector", F.lit("label"))),
        "_override",
        *_compile_name_rules(rules.where("layer != 'ticker'")),
        F.lit([DEFAULT_SECTOR, "default"]),
    )
    return (
        listings.join(overrides, F.lower("ticker") == F.col("_ticker"), "left")
        .withColumn("_decision", classification)
        .withColumns(
            {"sector": F.col("_decision")[0], "decided_by": F.col("_decision")[1]}
        )
        .drop("_ticker", "_override", "_decision")
    )


def _compile_name_rules(rules: DataFrame) -> list[Column]:
    """Build expressions, in rule order, that return [sector, layer] if the company name matches, else null.

    The rules are manually maintained and each may be evaluated against every name, so they are inlined in the query plan.
    Consecutive rules with the same sector and layer are merged into one regex, unless that would renumber
    capture groups that a rule references.
    """
    sorted_rules = sorted(
        collect_small_table(rules, "rules for company names"),
        key=lambda rule: rule.rule_id,
    )

    def grouping_key(rule: Row) -> tuple:
        return (
            rule.sector,
            rule.layer,
            rule.rule_id if _GROUP_REFERENCE_PATTERN.search(rule.match_text) else None,
        )

    match_exprs = []
    for (sector, layer, _), rule_group in itertools.groupby(sorted_rules, grouping_key):
        pattern = "|".join(f"(?iUd:{rule.match_text})" for rule in rule_group)
        match_exprs.append(
            F.when(F.col("company_name").rlike(pattern), F.lit([sector, layer]))
        )
    return match_exprs
