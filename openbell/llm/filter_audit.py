"""Audit how document filters interact: what each removes under every ordering, and its Shapley share of removals.

What a filter removes depends on which filters ran before it, but not on their order. Orderings are therefore
paths through a lattice whose *states* are sets of filters and whose *edges* add one filter to a state. The
corpus is scanned once and aggregated by group (``part``) and set of failed filters, and those counts are summed
once per edge. Each step of an ordering is then an edge lookup. A filter's Shapley value weights each of its edges
by the number of orderings through it: the paths into the edge's start times the paths out of its end.
"""

import itertools
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from openbell.llm.columns import WORD_PATTERN, text_or_empty, unpacked
from openbell.operators.joins import broadcast_if_small, lookup_join
from openbell.sources.literals import literal_table
from openbell.sources.scratch import checkpoint, stage

# The cost per group grows fourfold with each additional filter.
MAX_FILTERS = 10
MAX_LISTED_ORDERS = 50_000

SYMBOL_PATTERN = "[#$%&*|]"
# Failure condition of each standard filter, over the output of ``compute_document_stats``.
STANDARD_FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct_words < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_chars",
    "D": "has_symbol",
    "E": "is_later_copy",
}


def compute_document_stats(docs_df: DataFrame) -> DataFrame:
    """Replace text with n_words, n_distinct_words, n_chars, n_capitals (A-Z), has_symbol and is_later_copy.

    is_later_copy is true if a row with a smaller doc_id has the same text, compared by SHA-256. Rows that share a
    doc_id therefore do not flag each other, and a row with a null doc_id is never flagged and never flags another.
    Null text is treated as empty.
    """
    text = text_or_empty()
    words_df = docs_df.select(
        F.struct("*").dropFields("text").alias("row"), "doc_id", text.alias("text")
    ).withColumn("words", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0))
    counts = {
        "n_words": F.size("words"),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "n_chars": F.length("text"),
        "n_capitals": F.regexp_count("text", F.lit("[A-Z]")),
    }
    stats = {name: count.cast("bigint") for name, count in counts.items()} | {
        "has_symbol": words_df.text.rlike(SYMBOL_PATTERN)
    }
    stats_df = stage(
        words_df.withColumns(stats | {"digest": F.unhex(F.sha2("text", 256))}).drop(
            "text", "words"
        )
    )
    id_ranges_df = stats_df.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    stats_df = lookup_join(
        stats_df, id_ranges_df.where("first_id < last_id").drop("last_id"), ["digest"]
    )
    is_later_copy = F.expr("coalesce(first_id < doc_id, false)")
    return unpacked(
        stats_df, **{name: F.col(name) for name in stats}, is_later_copy=is_later_copy
    )


def count_orders_per_edge(n_filters: int) -> dict[tuple[int, int], int]:
    """Count the filter orderings through each edge, keyed by (state bitmask, bit of the added filter)."""
    full_mask = 2**n_filters - 1
    edges = [
        (state, 1 << i)
        for state in range(full_mask)
        for i in range(n_filters)
        if not state >> i & 1
    ]
    paths_to, paths_from = {0: 1}, {full_mask: 1}
    for state, bit in edges:
        paths_to[state | bit] = paths_to.get(state | bit, 0) + paths_to[state]
    for state, bit in reversed(edges):
        paths_from[state] = paths_from.get(state, 0) + paths_from[state | bit]
    return {
        (state, bit): paths_to[state] * paths_from[state | bit] for state, bit in edges
    }


@dataclass(frozen=True)
class FilterAudit:
    """Document counts for every edge of the filter lattice.

    ``edges`` has the columns part, state, bit, filter and n_orders, plus these counts:

    - kept: documents remaining after the edge.
    - removed: documents removed by the edge.
    - redundant: documents that fail the edge's filter but were already removed.
    - unique_fails: documents that fail the edge's filter and no other.
    - <category>_lost: removed documents that belong to the category.
    - shapley: the filter's removed count, summed over all orderings.
    """

    filters: Sequence[str]
    counts: Sequence[str]
    edges: DataFrame

    def steps(
        self, orders: Iterable[Sequence[str]] | None = None, separator: str = ""
    ) -> DataFrame:
        """Return the counts per part, filter_order and 1-based step for the given orderings (all by default).

        An ordering may omit filters. Raises ValueError if there are more than ``MAX_LISTED_ORDERS`` orderings, or
        if one contains an unknown or duplicate filter.
        """
        orders = itertools.permutations(self.filters) if orders is None else orders
        order_list = list(itertools.islice(orders, MAX_LISTED_ORDERS + 1))
        step_rows = []
        if len(order_list) > MAX_LISTED_ORDERS:
            raise ValueError(
                "There are too many orders to list; name those of interest."
            )
        for order in order_list:
            bits = [1 << self.filters.index(name) for name in order]
            if len(set(bits)) < len(bits):
                raise ValueError(f"The order {order} repeats a filter.")
            step_rows += [
                (separator.join(order), i + 1, sum(bits[:i]), bit)
                for i, bit in enumerate(bits)
            ]
        schema = {"filter_order": "string", "step": "int", "state": "int", "bit": "int"}
        steps_df = broadcast_if_small(
            literal_table(self.edges.sparkSession, step_rows, schema)
        )
        return self.edges.join(steps_df, ["state", "bit"]).select(
            "part", "filter_order", "step", *self.counts
        )

    def shares(self) -> DataFrame:
        """Return fails, unique_fails and fair_share per part and filter.

        fair_share is the filter's Shapley value: its mean removed count over all orderings. Within a part, the
        shares sum to the total number of documents removed.
        """
        return self.edges.groupBy("part", "filter").agg(
            F.max("removed").alias("fails"),
            F.max("unique_fails").alias("unique_fails"),
            (F.max("shapley") / F.sum("n_orders")).alias("fair_share"),
        )


def audit_filters(
    df: DataFrame,
    filters: Mapping[str, Column],
    group_col: Column,
    categories: Mapping[str, Column] | None = None,
) -> FilterAudit:
    """Audit filters, each given as its failure condition, for each value of ``group_col`` (output as ``part``).

    ``categories`` maps names to conditions for rows whose removals are counted separately. A null condition is
    treated as false, and null group values form their own group. Rows are not deduplicated; empty input has no
    groups and therefore no edges. Requires 1 to ``MAX_FILTERS`` filters.
    """
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(f"There must be 1 to {MAX_FILTERS} filters.")
    loss_conditions = {
        f"{name}_lost": condition for name, condition in (categories or {}).items()
    }
    failed_mask = sum(
        F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())
    )
    counts = F.struct(
        F.count("*").alias("n"),
        *[F.count_if(cond).alias(name) for name, cond in loss_conditions.items()],
    )
    counts_df = df.groupBy(group_col.alias("part"), failed_mask.alias("failed")).agg(
        counts.alias("sizes")
    )

    def sum_if(condition: str, field: str = "n") -> Column:
        return F.sum(F.when(F.expr(condition), F.col("sizes")[field]).otherwise(0))

    removed_by_edge = "failed & (state | bit) = bit"
    aggregations = {
        "kept": sum_if("failed & (state | bit) = 0"),
        "removed": sum_if(removed_by_edge),
        "redundant": sum_if("failed & bit != 0 and failed & state != 0"),
        "unique_fails": sum_if("failed = bit"),
        **{name: sum_if(removed_by_edge, name) for name in loss_conditions},
    }
    edge_literals = [
        f"({state}, {bit}, {n}L)"
        for (state, bit), n in count_orders_per_edge(len(filters)).items()
    ]
    edges_df = (
        counts_df.selectExpr(
            "*", f"inline(array({', '.join(edge_literals)})) as (state, bit, n_orders)"
        )
        .groupBy("part", "state", "bit", "n_orders")
        .agg(*[column.alias(name) for name, column in aggregations.items()])
        .withColumn("filter", F.lit(list(filters))[F.bit_count(F.col("bit") - 1)])
        .withColumn(
            "shapley",
            F.sum(F.col("removed") * F.col("n_orders")).over(
                Window.partitionBy("part", "bit")
            ),
        )
    )
    return FilterAudit(list(filters), [*aggregations, "shapley"], checkpoint(edges_df))
