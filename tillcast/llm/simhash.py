"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint keeps, for each of 64 bits, what most word shingles of a text
have there; texts that share most shingles differ in few bits.  Fingerprints
that can be close meet in groups.  There each gets a row of distances to fixed
pivot fingerprints: two fingerprints at distance d differ by at most d in
every column, so pairs with a larger difference are discarded, and the
survivors' own distance is checked.  No pair within the distance is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.components import connected_components, merge_labels
from tillcast.llm.shared import meeting_groups, stored

PIVOTS = np.random.default_rng(20).integers(0, 2**64, 12, dtype=np.uint64)
WORDS_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The 64-bit fingerprint of a text, as an unsigned number; 0 for a text without words.

    A-Z count as lower case and ASCII white space parts words.  A text of fewer
    words than a shingle is one shingle.  A bit is set if over half of all
    shingles, repeats included, have it in their XXH64 (seed 42).
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    last = max(len(words) - shingle, 0)
    ones = np.zeros(64, np.int64)
    for at in range(0, last + 1, WORDS_AT_ONCE):
        part = words[at : at + WORDS_AT_ONCE + shingle - 1]
        runs = zip(*(part[i:] for i in range(shingle))) if len(part) >= shingle else [part]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(42)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > last + 1, bitorder="little").view(np.uint64)[0])


def close_pairs(prints: np.ndarray, side: np.ndarray, cross: bool, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of fingerprints at most ``distance`` bits apart, block by block.

    With ``cross``, only pairs of different ``side`` count.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    for at in range(0, len(prints), 512):
        rows = slice(at, at + 512)
        near = np.abs(table[rows, 0][:, None] - table[None, at:, 0]) <= distance
        for pivot in (1, 2, 3):
            near &= np.abs(table[rows, pivot][:, None] - table[None, at:, pivot]) <= distance
        if cross:
            near &= side[rows][:, None] != side[None, at:]
        i, j = np.nonzero(near)
        i, j = i[i < j] + at, j[i < j] + at
        kept = np.abs(table[i, 4:] - table[j, 4:]).max(1, initial=0) <= distance
        i, j = i[kept], j[kept]
        kept = np.bitwise_count(prints[i] ^ prints[j]) <= distance
        yield i[kept], j[kept]


def close_fingerprints(prints: DataFrame, distance: int = 4, group: int = 64) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints of column ``bits`` that are close.

    Of ``distance`` + k equal blocks of bits, two close fingerprints have at
    least k in common, so they meet under some choice of k blocks.  k grows
    with the number of fingerprints, so that a group of unrelated ones stays
    near ``group`` rows.  A group returns a link from each member to the
    smallest one reached, not all pairs.
    """
    total = prints.count()
    same = next((k for k in range(1, 5) if total <= group * 2 ** (64 * k / (distance + k))), 5)
    edges = np.linspace(0, 64, distance + same + 1).astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, same)]
    keys = [F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m))) for i, m in enumerate(masks)]
    rows = prints.select("bits", F.explode(F.array(*keys)).alias("key"))
    groups = meeting_groups(rows, "key", "bits", ["bits"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            ends, flat = members.offsets.to_numpy(), members.values
            bits = flat.field("bits").to_numpy().view(np.uint64)
            side, cross = flat.field("side").to_numpy(), batch.column("cross").to_numpy(zero_copy_only=False)
            froms, tos = [], []
            for k, (start, end) in enumerate(zip(ends, ends[1:])):
                own = bits[start:end]
                labels = np.arange(len(own))
                for i, j in close_pairs(own, side[start:end], cross[k], distance):
                    labels = merge_labels(labels, i, j)
                moved = np.flatnonzero(labels != np.arange(len(own)))
                froms.append(own[moved])
                tos.append(own[labels[moved]])
            both = [np.concatenate(x).view(np.int64) if x else np.zeros(0, np.int64) for x in (froms, tos)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in both], names=["a", "b"])

    return groups.mapInArrow(link, "a long, b long").distinct()


def simhash_components(documents: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hex) and ``component_id`` of every row.

    ``component_id`` is the smallest id that links of at most ``distance`` bits
    reach, the row's own included.  Null and empty texts have fingerprint zero
    and link like any other.  Rows that repeat an id each get a row; a null id
    is never the smallest.
    """

    @F.pandas_udf("long")
    def bits_of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(x, shingle) for x in texts], np.uint64).view(np.int64))

    marked = stored(documents.select(F.col(doc_id).alias("doc_id"), bits_of(text).alias("bits")), "fingerprints")
    prints = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("least")), "fingerprints")
    reached = connected_components(close_fingerprints(prints.select("bits"), distance), "a", "b")
    placed = prints.join(reached, F.col("bits") == F.col("node"), "left").select("bits", "least", F.coalesce("component", "bits").alias("root"))
    placed = stored(placed, "fingerprints")
    names = placed.groupBy(F.col("root").alias("of")).agg(F.min("least").alias("component_id"))
    classes = placed.join(names, F.col("root") == F.col("of")).select(F.col("bits").alias("class"), "component_id")
    return marked.join(classes, F.col("bits") == F.col("class")).select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )
