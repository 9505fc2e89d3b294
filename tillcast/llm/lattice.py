"""Near-duplicate embeddings by hashing to the E8 lattice.

Vectors of one label are projected to eight dimensions, in several tables with
projections of their own, and rounded to the nearest point of the E8 lattice.
Vectors that share a cell, or a neighbouring cell that both lie close to, are
compared: first by the signs of random projections, then by their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.components import connected_components
from tillcast.llm.shared import meeting_groups, stored

#: Bits of the sign sketch, and how many may differ in a pair that is compared.
SKETCH_BITS, SKETCH_APART = 128, 32


def _neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8, which lead to the cells around a cell."""
    whole = [a * np.eye(8)[i] + b * np.eye(8)[j] for i, j in combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    half = [np.array(x) / 2 for x in product((1, -1), repeat=8) if np.prod(x) == 1]
    return np.array(whole + half)


NEIGHBOURS = _neighbours()


def _even(points: np.ndarray) -> np.ndarray:
    """Nearest whole-numbered points with an even sum."""
    near = np.rint(points)
    odd = np.flatnonzero(near.sum(1) % 2)
    off = points[odd] - near[odd]
    worst = np.abs(off).argmax(1)
    near[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
    return near


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """The nearest E8 point of each row."""
    whole, half = _even(points), _even(points - 0.5) + 0.5
    closer = ((points - half) ** 2).sum(1) < ((points - whole) ** 2).sum(1)
    return np.where(closer[:, None], half, whole)


def cells(units: np.ndarray, tables: int, probes: int, scale: float) -> np.ndarray:
    """Cell numbers of unit vectors, ``probes`` + 1 for each table: the own cell and the nearest ones around it."""
    rng = np.random.default_rng(8)
    mixers = rng.integers(1, 2**63, 8, dtype=np.uint64) | np.uint64(1)
    out = []
    for table in range(tables):
        points = units @ np.random.default_rng([8, table]).standard_normal((units.shape[1], 8)) * scale
        home = nearest_e8(points)
        order = np.argpartition(-((points - home) @ NEIGHBOURS.T), probes, axis=1)[:, :probes]
        near = np.concatenate([home[:, None], home[:, None] + NEIGHBOURS[order]], 1)
        codes = (2 * near).astype(np.int64).view(np.uint64)
        mixed = ((codes + np.uint64(1000)) * mixers).sum(2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(table)
        out.append(mixed ^ (mixed >> np.uint64(29)))
    return np.concatenate(out, 1)


def sketch(units: np.ndarray) -> np.ndarray:
    """Signs of random projections, 64 to a number."""
    planes = np.random.default_rng(9).standard_normal((units.shape[1], SKETCH_BITS))
    return np.packbits(units @ planes > 0, axis=1).view(np.uint64)


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    return np.array([np.asarray(x, float) for x in column])


def close_vectors(vectors: DataFrame, similarity: float, tables: int, probes: int, scale: float) -> DataFrame:
    """Pairs ``a`` < ``b`` of ``node`` whose ``embedding`` has at least this cosine, within a ``label``."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            sizes = np.diff(lists.offsets.to_numpy())
            flat, starts = lists.values.to_numpy(zero_copy_only=False).astype(float), lists.offsets.to_numpy()[:-1]
            label, node = batch.column("label").to_numpy(zero_copy_only=False), batch.column("node").to_numpy()
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                units = flat[starts[rows][:, None] + np.arange(size)]
                units /= np.abs(units).max(1, keepdims=True)
                units /= np.linalg.norm(units, axis=1, keepdims=True)
                keys = cells(units, tables, probes, scale)
                keys ^= (label[rows].astype(np.int64).view(np.uint64) * np.uint64(0xD6E8FEB86659FD93) + np.uint64(size))[:, None]
                marks = sketch(units)
                times = keys.shape[1]
                columns = [keys.ravel(), np.repeat(marks[:, 0], times), np.repeat(marks[:, 1], times)]
                arrays = [pa.array(x.view(np.int64)) for x in columns] + [pa.array(np.repeat(node[rows], times))]
                yield pa.RecordBatch.from_arrays(arrays, names=["key", "s0", "s1", "node"])

    rows = vectors.select("node", "label", "embedding").mapInArrow(place, "key long, s0 long, s1 long, node long")
    groups = meeting_groups(stored(rows, "cells"), "key", "node", ["s0", "s1", "node"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, flat = batch.column("members").offsets.to_numpy(), batch.column("members").values
            s0, s1 = (flat.field(x).to_numpy().view(np.uint64) for x in ("s0", "s1"))
            node = flat.field("node").to_numpy()
            side, cross = flat.field("side").to_numpy(), batch.column("cross").to_numpy(zero_copy_only=False)
            for k, (start, end) in enumerate(zip(ends, ends[1:])):
                for at in range(start, end, 512):
                    own, rest = slice(at, min(at + 512, end)), slice(at, end)
                    apart = np.bitwise_count(s0[own][:, None] ^ s0[None, rest]) + np.bitwise_count(s1[own][:, None] ^ s1[None, rest])
                    near = apart <= SKETCH_APART
                    if cross[k]:
                        near &= side[own][:, None] != side[None, rest]
                    i, j = np.nonzero(near)
                    a, b = node[own][i[i < j]], node[rest][j[i < j]]
                    if len(a):
                        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])

    pairs = groups.mapInArrow(compare, "a long, b long").filter("a <> b").distinct()

    @F.pandas_udf("double")
    def cosine(left: pd.Series, right: pd.Series) -> pd.Series:
        out = np.zeros(len(left))
        for i, (x, y) in enumerate(zip(left, right)):
            x, y = np.asarray(x, float), np.asarray(y, float)
            x, y = x / np.abs(x).max(), y / np.abs(y).max()
            out[i] = x @ y / np.sqrt((x @ x) * (y @ y)) if len(x) == len(y) else -1
        return pd.Series(out)

    left = vectors.select(F.col("node").alias("a"), F.col("embedding").alias("x"), F.col("label").alias("label_a"))
    right = vectors.select(F.col("node").alias("b"), F.col("embedding").alias("y"), F.col("label").alias("label_b"))
    met = pairs.join(left, "a").join(right, "b").filter("label_a = label_b")
    return met.filter(cosine("x", "y") >= similarity).select("a", "b")


def near_vectors(
    embeddings: DataFrame, similarity: float = 0.98, tables: int = 5, probes: int = 3, scale: float = 1.1
) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vec_id``, ``embedding``, ``label``.

    Rows link when their labels are equal and their cosine reaches
    ``similarity``.  ``n_links`` counts the other rows linked directly;
    ``component_id`` is the smallest id that links reach.  A null label, and a
    vector that is null, empty, zero or holds null or non-finite numbers, links
    with nothing.  Equal vectors are compared once.  The tables miss fewer than
    one in a thousand pairs at a cosine of 0.98.
    """
    rows = embeddings.select("vec_id", "embedding", "label")
    sound = F.col("label").isNotNull() & F.coalesce(
        (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0),
        F.lit(False),
    )
    usable = rows.filter(sound)
    classes = stored(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")), "vectors")
    pairs = stored(close_vectors(classes.filter("node is not null"), similarity, tables, probes, scale), "pairs")
    both = pairs.union(pairs.select("b", "a"))
    sizes = classes.select(F.col("node").alias("b"), F.col("copies").alias("other"))
    linked = both.join(sizes, "b").groupBy(F.col("a").alias("of")).agg(F.sum("other").alias("others"))
    reached = connected_components(pairs, "a", "b").withColumnRenamed("node", "at")
    known = (
        classes.join(linked, F.col("node") == F.col("of"), "left")
        .join(reached, F.col("node") == F.col("at"), "left")
        .select(
            F.col("label").alias("class_label"),
            F.col("embedding").alias("class_vector"),
            (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links"),
            F.coalesce("component", "node").alias("root"),
        )
    )
    found = rows.join(known, (F.col("label") == F.col("class_label")) & (F.col("embedding") == F.col("class_vector")), "left")
    component = F.coalesce("root", "vec_id")
    return found.select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )
