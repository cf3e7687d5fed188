"""Mix sources to target weights when a document may belong to several sources.

Documents are aggregated by *pattern*, the set of sources they belong to. A min-cost flow allocates each
pattern's tokens to its sources, so that shared documents are not double-counted and repetition is spread
as evenly as the quotas allow. Within a pattern, documents are then sampled in a seeded order.

The functions take ``sources``, an array of strings, and ``size``, a token count. A null element is treated
as a regular source. A null or empty array belongs to no source, and a null or negative size counts as 0;
such documents are never sampled.
"""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from openbell.llm.columns import packed, unpacked
from openbell.llm.flow import Pattern, Source, allocate_capped_shares, min_cost_flow
from openbell.operators.joins import lookup_join
from openbell.operators.ranks import with_running_totals
from openbell.sources.literals import literal_table
from openbell.sources.scratch import stage

MAX_EPOCHS = 3
MAX_PATTERNS = 1_000_000
SEED = 42

_TOKEN_RANGES_SCHEMA = {
    "pattern": "array<string>",
    "stretches": "array<struct<source string, first bigint, end bigint>>",
}


def _source_sort_key(source: Source) -> tuple:
    return source is None, source or ""


@dataclass(frozen=True)
class Mixture:
    """The target token count of each source, and the tokens allocated to it from each pattern.

    Overlapping sources may together request more tokens than their documents can provide, in which case
    their allocations (``supplies``) fall short of their targets.
    """

    targets: dict[Source, float]
    supplies: dict[Source, dict[Pattern, int]]


class Corpus:
    """Documents and their token counts. Only per-pattern totals are collected, at most ``MAX_PATTERNS`` rows."""

    def __init__(
        self, docs: DataFrame, sources: Column, size: Column, seed: int = SEED
    ):
        size = F.greatest(size.cast("bigint"), F.lit(0))
        pattern = F.array_sort(
            F.array_distinct(F.coalesce(sources.cast("array<string>"), F.array()))
        )
        self._rows = packed(
            docs, "doc_id", pattern.alias("pattern"), size.alias("size")
        ).withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "size"))
        self._measures = stage(self._rows.select("pattern", "draw", "size"))
        totals = (
            self._measures.groupBy("pattern")
            .sum("size")
            .limit(MAX_PATTERNS + 1)
            .collect()
        )
        if len(totals) > MAX_PATTERNS:
            raise ValueError(
                f"The documents belong to over {MAX_PATTERNS} sets of sources; merge the small sources."
            )
        totals.sort(key=lambda row: list(map(_source_sort_key, row["pattern"])))
        self.pattern_sizes: dict[Pattern, int] = {
            tuple(pattern): n_tokens for pattern, n_tokens in totals
        }

    @property
    def source_sizes(self) -> dict[Source, int]:
        """Token count per source, sorted by source name in code point order with null last."""
        sizes = Counter()
        for pattern, n_tokens in self.pattern_sizes.items():
            sizes.update(dict.fromkeys(pattern, n_tokens))
        return {source: sizes[source] for source in sorted(sizes, key=_source_sort_key)}

    def plan(
        self,
        weights: Mapping[Source, float],
        total_tokens: int | None = None,
        max_epochs: int = MAX_EPOCHS,
    ) -> Mixture:
        """Allocate ``total_tokens`` (default: the corpus size) by weight. Sources without a weight get no tokens.

        Each target is capped at ``max_epochs`` times its source's size, and each document at ``max_epochs`` copies.
        """
        if any(weight < 0 for weight in weights.values()):
            raise ValueError("Weights must not be negative.")
        total_tokens = (
            sum(self.pattern_sizes.values()) if total_tokens is None else total_tokens
        )
        caps = {
            source: max_epochs * n_tokens
            for source, n_tokens in self.source_sizes.items()
        }
        targets = allocate_capped_shares(
            total_tokens, {source: weights.get(source, 0) for source in caps}, caps
        )
        quotas = {source: round(target) for source, target in targets.items()}
        return Mixture(targets, min_cost_flow(self.pattern_sizes, quotas, max_epochs))

    def select(self, mixture: Mixture) -> DataFrame:
        """Add a drawn_for column listing the source that each sampled copy of the document counts toward.

        A pattern's documents are cycled in seeded order to form a token stream, and its sources are assigned
        consecutive ranges of that stream. A whole document goes to the range containing its midpoint, so a
        source is off by at most one document per pattern. Rows with the same doc_id and size are sampled together.
        """
        return unpacked(self._drawn(mixture), drawn_for=F.col("drawn_for"))

    def mix(self, mixture: Mixture) -> DataFrame:
        """Return the documents with their original columns, one row per copy sampled by ``select``."""
        return unpacked(self._drawn(mixture).select("row", F.explode("drawn_for")))

    def _drawn(self, mixture: Mixture) -> DataFrame:
        totals = (
            self._measures.where("size > 0")
            .groupBy("pattern", "draw")
            .agg(F.sum("size").alias("size"))
        )
        running_totals = with_running_totals(totals, ["draw"], ["size"], ["pattern"])
        token_ranges = literal_table(
            running_totals.sparkSession,
            self._stretches(mixture).items(),
            _TOKEN_RANGES_SCHEMA,
        )
        # Convert token ranges to a few bounds on the draw hash per pattern, to avoid shuffling the documents.
        bounds = (
            lookup_join(running_totals, token_ranges, ["pattern"], "inner")
            .selectExpr(
                "pattern",
                "draw",
                "size_before + size div 2 as middle",
                "inline(stretches)",
            )
            .where("first <= middle and middle < end")
            .groupBy("pattern", "source", "first", "end")
            .agg(F.min("draw").alias("lowest"), F.max("draw").alias("highest"))
            .groupBy("pattern")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("source", "lowest", "highest"))
                ).alias("bounds")
            )
        )
        matching_bounds = F.filter(
            "bounds",
            lambda bound: F.col("draw").between(bound["lowest"], bound["highest"]),
        )
        drawn_for = F.coalesce(
            F.when(F.col("size") > 0, matching_bounds["source"]),
            F.array().cast("array<string>"),
        )
        return lookup_join(self._rows, bounds, ["pattern"]).withColumn(
            "drawn_for", drawn_for
        )

    def _stretches(self, mixture: Mixture) -> dict[Pattern, list[tuple]]:
        """Split each pattern's token stream into ranges at allocation and epoch boundaries."""
        token_ranges, used_tokens = {}, Counter()
        for source, allocations in mixture.supplies.items():
            for pattern, n_tokens in allocations.items():
                size, start, end = (
                    self.pattern_sizes[pattern],
                    used_tokens[pattern],
                    used_tokens[pattern] + n_tokens,
                )
                epoch_offsets = range(start - start % size, end, size)
                token_ranges.setdefault(pattern, []).extend(
                    (source, start - offset, end - offset) for offset in epoch_offsets
                )
                used_tokens[pattern] = end
        return token_ranges
