"""Connected components: in-memory union-find for small graphs, and a distributed algorithm for any size."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from openbell.operators.joins import prepare_lookup, lookup_join
from openbell.sources.scratch import checkpoint


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges into ``roots`` in place. ``roots`` maps each node index to the smallest node in its component."""
    while len(left):
        left, right = roots[left], roots[right]
        left, right = (
            np.minimum(left, right)[left != right],
            np.maximum(left, right)[left != right],
        )
        np.minimum.at(roots, right, left)
        while len(left) and not np.array_equal(ancestors := roots[roots], roots):
            roots[:] = ancestors


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of a (``left``, ``right``) edge list with a representative node of its component.

    Uses randomised contraction: each iteration ranks the nodes in a new random order, labels every node with the
    minimum of itself and its neighbours, and merges nodes that share a label. This takes a logarithmic number
    of iterations on a shrinking graph, even for a chain. Neighbours are reduced by aggregation, so node degree
    is not limited.
    """
    edges = checkpoint(edges.select("left", "right"))
    mappings = []
    while not mappings or not edges.isEmpty():
        ranked = [
            F.struct(F.xxhash64(F.lit(len(mappings)), side), F.col(side).alias("name"))
            for side in ("left", "right")
        ]
        candidates = edges.select(
            F.explode(F.array("left", "right")).alias("node"),
            F.least(*ranked).alias("first"),
        )
        mappings.append(
            checkpoint(
                candidates.groupBy("node").agg(F.min("first")["name"].alias("label"))
            )
        )
        join_labels = prepare_lookup(mappings[-1], ["node"], "inner")
        for side in ("left", "right"):
            edges = (
                join_labels(edges.withColumnRenamed(side, "node"))
                .drop("node")
                .withColumnRenamed("label", side)
            )
        contracted = edges.where(F.col("left") != F.col("right"))
        endpoints = F.least("left", "right").alias("left"), F.greatest(
            "left", "right"
        ).alias("right")
        edges = checkpoint(contracted.select(*endpoints).distinct())

    labels = mappings.pop()
    for mapping in reversed(mappings):
        relabelled = lookup_join(
            mapping, labels.selectExpr("node as label", "label as later"), ["label"]
        )
        # A label is always a member of its component, so components that converged earlier can keep theirs.
        labels = relabelled.select("node", F.coalesce("later", "label").alias("label"))
    return labels
