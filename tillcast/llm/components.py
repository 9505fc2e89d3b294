"""Connected components of links between documents, by star contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.shared import stored


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the classes of ``a[i]`` and ``b[i]`` in ``labels``, where each label is its class's smallest member."""
    while True:
        of_a, of_b = labels[a], labels[b]
        apart = of_a != of_b
        if not apart.any():
            return labels
        a, b = a[apart], b[apart]
        np.minimum.at(labels, np.maximum(of_a, of_b)[apart], np.minimum(of_a, of_b)[apart])
        while (labels[labels] != labels).any():
            labels = labels[labels]


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the smallest node that links reach from it.

    Links need no order and may repeat.  Nodes without a link to another node
    have no row.  Each round points every node's larger neighbours, then its
    smaller ones, at the smallest of them; it ends when nothing changes, after
    about log2 of the longest path.  Both steps are joins on a node, so a node
    with very many links can be split by Spark as a skewed join key.
    """
    pairs = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    pairs = stored(pairs.filter("u <> v").distinct(), "links")
    seen = None
    while True:
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy(F.col("u").alias("x")).agg(F.min("v").alias("m"))
        least = least.select("x", F.least("x", "m").alias("m"))
        large = both.filter("v > u").join(least, F.col("u") == F.col("x")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = stored(large, "links")
        roots = large.groupBy(F.col("u").alias("x")).agg(F.min("v").alias("m"))
        small = large.join(roots, F.col("u") == F.col("x")).filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = stored(small.union(roots.select("x", "m")).distinct(), "links")
    centres = pairs.select(F.col("v").alias("node")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(centres.select("node", F.col("node").alias("component")))
