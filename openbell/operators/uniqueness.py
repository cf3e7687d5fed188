"""Cosine distance between each document's term vector and its group's centroid.

Each document has a sparse unit vector stored as the arrays term_nos and weights. It is compared with
the sum of its peers' vectors, which has the same direction as their mean. This takes one aggregation
and one join, and avoids pairwise document comparisons.
"""

import operator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from openbell.functions.numbers import zero_below
from openbell.operators.joins import prepare_lookup, lookup_join
from openbell.sources.scratch import stage

MIN_DISTANCE = 1e-12
# Each (group, day) is salted into blocks of about this many documents to avoid skew on high-volume days.
BLOCK_ROWS = 500

# Sentinel term added to every document with weight 0. It keeps documents without terms in
# the result, and its row count gives the number of documents.
_PRESENCE_TERM_NO = -1


def _entries(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    term_nos = F.array_append("term_nos", _PRESENCE_TERM_NO).alias("term_no")
    weights = F.array_append("weights", 0.0).alias("weight")
    return documents.select(
        *passthrough_cols, F.inline(F.arrays_zip(term_nos, weights))
    )


def _distance(similarity: Column) -> Column:
    """Convert cosine similarity to distance. A zero vector has null similarity and gets the maximum distance, 1."""
    return zero_below(1 - F.coalesce(similarity, F.lit(0.0)), MIN_DISTANCE)


def compute_centroids(documents: DataFrame, group: str) -> DataFrame:
    """Return each group's L2-normalised centroid as term_no, group, centre (the weight) and docs (the group size)."""
    # Each window partition is bounded by the vocabulary size.
    group_window = Window.partitionBy(group)
    norm = F.sqrt(F.sum(F.col("total") * F.col("total")).over(group_window))
    return (
        _entries(documents, group)
        .groupBy("term_no", group)
        .agg(F.sum("weight").alias("total"), F.count("*").alias("docs"))
        .withColumns(
            {
                "centre": F.try_divide("total", norm),
                "docs": F.max("docs").over(group_window),
            }
        )
        .drop("total")
    )


def _densify_centroids(centroids_df: DataFrame, group: str) -> DataFrame:
    """Return one row per group with docs and centre, a dense array of weights starting at ``_PRESENCE_TERM_NO``."""
    previous_term_no = F.lag("term_no", 1, _PRESENCE_TERM_NO - 1).over(
        Window.partitionBy(group).orderBy("term_no")
    )
    zero_padding = F.array_repeat(
        F.lit(0.0), (F.col("term_no") - previous_term_no - 1).cast("int")
    )
    segment = F.struct(
        "term_no",
        F.array_append(zero_padding, F.coalesce("centre", F.lit(0.0))).alias("weights"),
    )
    dense_centroid = F.flatten(F.sort_array(F.collect_list("_run"))["weights"])
    return (
        centroids_df.withColumn("_run", segment)
        .groupBy(group)
        .agg(F.max("docs").alias("docs"), dense_centroid.alias("centre"))
    )


def distance_from_centroids(
    documents: DataFrame, centroids_df: DataFrame, key: str, group: str
) -> DataFrame:
    """Return key, group, group_docs and each document's cosine distance from its group's centroid (0 if it has none).

    Joining each document to a dense centroid is much cheaper than joining on individual terms.
    """

    def multiply_by_centroid(term_no: Column, weight: Column) -> Column:
        return F.coalesce(
            weight * F.get("centre", term_no - _PRESENCE_TERM_NO), F.lit(0.0)
        )

    vectors_df = documents.select(key, group, "term_nos", "weights").where(
        "term_nos is not null"
    )
    similarity = F.sum("_product")
    return (
        lookup_join(vectors_df, _densify_centroids(centroids_df, group), [group])
        .withColumn(
            "_product",
            F.aggregate(
                F.zip_with("term_nos", "weights", multiply_by_centroid),
                F.lit(0.0),
                operator.add,
            ),
        )
        .groupBy(key, group)
        .agg(
            F.max("docs").alias("group_docs"),
            F.when(F.count("docs") == 0, 0.0)
            .otherwise(_distance(similarity))
            .alias("distance"),
        )
    )


def distance_from_group_centroid(
    documents: DataFrame, key: str, group: str
) -> DataFrame:
    """Apply ``distance_from_centroids`` with centroids computed from ``documents``; 0 for single-document groups."""
    scored_df = distance_from_centroids(
        documents, compute_centroids(documents, group), key, group
    )
    return scored_df.withColumn("distance", F.expr("if(group_docs = 1, 0, distance)"))


def _with_dot_products(documents: pa.Table, totals: pa.Table) -> pa.Table:
    """Replace each vector in a block with its dot product against the group's summed vectors from earlier days."""
    term_nos = documents["term_nos"]
    weights = documents["weights"]
    past_weights = totals["past"].take(
        pc.index_in(pc.list_flatten(term_nos), totals["term_no"].combine_chunks())
    )
    term_products = (
        pc.multiply(pc.list_flatten(weights), past_weights).fill_null(0.0).to_numpy()
    )
    dot_products = np.bincount(
        pc.list_parent_indices(term_nos).to_numpy(), term_products, len(documents)
    )
    return documents.drop_columns(["term_nos", "weights"]).append_column(
        "product", pa.array(dot_products, pa.float64())
    )


def distance_from_past_centroid(
    documents: DataFrame, key: str, group: str, date: str
) -> DataFrame:
    """Compute each document's cosine distance from the centroid of its group's documents on earlier dates.

    Returns key, group, date, earlier_docs and distance.

    Vectors are pre-aggregated by day and block, so each running sum has at most one row per block.
    The full historical vector is never materialised per day: a document needs only the entries for its own
    terms, and the squared norm grows with each block by 2 * past * today + today^2, summed over that block's terms.
    Vectors are shuffled as arrays, which is much smaller than exploding to one keyed row per term.
    """

    def sum_preceding(value: str, window: WindowSpec) -> Column:
        return F.coalesce(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )

    day_keys = [date, group]
    block_keys = [date, group, "_block"]
    with_n_blocks = prepare_lookup(
        documents.groupBy(*day_keys).agg(
            F.ceil(F.count("*") / BLOCK_ROWS).alias("_n_blocks")
        ),
        day_keys,
    )
    salted_df = with_n_blocks(documents).withColumn(
        "_block", F.pmod(F.xxhash64(key), "_n_blocks")
    )
    blocks_df = salted_df.select(key, *block_keys, "term_nos", "weights").repartition(
        *block_keys
    )
    term_window = Window.partitionBy("term_no", group).orderBy(date, "_block")
    group_window = Window.partitionBy(group).orderBy(date)
    totals_df = stage(
        _entries(blocks_df, *block_keys)
        .groupBy("term_no", *block_keys)
        .agg(
            F.sum("weight").alias("today"),
            F.count_if(F.col("term_no") == _PRESENCE_TERM_NO).alias("docs"),
        )
        .withColumn("past", sum_preceding("today", term_window))
        .withColumn("opens_day", ~F.lag(date).over(term_window).eqNullSafe(F.col(date)))
    )
    explode_blocks_expr = "explode(sequence(0, _n_blocks - 1)) as _block"
    past_totals_df = with_n_blocks(totals_df.where("opens_day")).selectExpr(
        *day_keys, explode_blocks_expr, "term_no", "past"
    )
    dot_products_df = (
        blocks_df.groupBy(*block_keys)
        .cogroup(past_totals_df.groupBy(*block_keys))
        .applyInArrow(
            _with_dot_products,
            blocks_df.selectExpr(key, *block_keys, "double(null) as product").schema,
        )
        .groupBy(key, group, date)
        .agg(F.sum("product").alias("product"))
    )
    daily_stats_df = (
        totals_df.groupBy(group, date)
        .agg(
            F.sum("docs").alias("docs"),
            F.expr("sum((2 * past + today) * today)").alias("growth"),
        )
        .select(
            group,
            date,
            sum_preceding("docs", group_window).alias("earlier_docs"),
            F.sqrt(sum_preceding("growth", group_window)).alias("past_length"),
        )
    )
    distance = F.when(
        F.col("earlier_docs") > 0, _distance(F.try_divide("product", "past_length"))
    )
    scored_df = lookup_join(dot_products_df, daily_stats_df, [group, date])
    return scored_df.select(
        key, group, date, "earlier_docs", distance.alias("distance")
    )
