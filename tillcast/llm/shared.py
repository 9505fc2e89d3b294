"""Helpers that several operators use: stored intermediates, size-checked
broadcasts, distributed positions and bounded pair groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.sources.tables import stored

#: Largest table, in bytes of rows, that a join may send to every executor.
BROADCAST_BYTES = 48 * 2**20


def broadcast_if_small(table: DataFrame, row_bytes: int, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a stored table for a broadcast join when its counted rows fit ``limit``.

    Larger tables come back as they are, and Spark joins them by a shuffle.
    """
    return F.broadcast(table) if table.count() * row_bytes <= limit else table


def add_positions(
    rows: DataFrame,
    keys: list[str],
    order: list[Column],
    position: str,
    amount: str | None = None,
    before: str | None = None,
    buckets: int = 512,
    bucket: Column | None = None,
) -> DataFrame:
    """Number the rows of each key from 0 without gaps, in a fixed shuffled order.

    The order is by a hash of ``order``, then by ``order`` itself.  Rows are
    numbered inside hash buckets, and bucket offsets come from a running sum
    over the small bucket table, so a key that holds most rows is still spread
    over ``buckets`` groups.  With ``amount``, ``before`` gets the sum of
    ``amount`` over all earlier rows of the key.  With ``bucket``, rows are not
    shuffled but lie in the order of that column, then of ``order``.
    """
    hashed = F.xxhash64(F.lit(position), *order)
    dealt = rows.withColumn("_bucket", F.pmod(hashed, F.lit(buckets)).cast("int") if bucket is None else bucket)
    totals = [F.count(F.lit(1)).alias("_n")] + ([F.sum(amount).alias("_sum")] if amount else [])
    sizes = dealt.groupBy(*keys, "_bucket").agg(*totals)
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
        F.col("_bucket").alias("_of"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_rows_before"),
        *([F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum_before")] if amount else []),
    )
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*([hashed] if bucket is None else []), *order)
    numbered = dealt.withColumn("_row", F.row_number().over(inside) - 1)
    if amount:
        running = inside.rowsBetween(Window.unboundedPreceding, -1)
        numbered = numbered.withColumn("_inner", F.coalesce(F.sum(amount).over(running), F.lit(0)))
    match = F.col("_bucket").eqNullSafe(F.col("_of"))
    for i, k in enumerate(keys):
        match = match & F.col(k).eqNullSafe(F.col(f"_key{i}"))
    joined = numbered.join(offsets, match)
    added = [(F.col("_rows_before") + F.col("_row")).cast("long").alias(position)]
    if amount:
        added.append((F.col("_sum_before") + F.col("_inner")).alias(before))
    return joined.select(*rows.columns, *added)


def meeting_groups(rows: DataFrame, key: str, member: str, columns: list[str], limit: int = 2048) -> DataFrame:
    """Bring rows that share ``key`` together in groups of about 2 x ``limit`` rows at most.

    Returns one row per group: ``cross`` and a list column ``members`` of
    structs (``side`` and ``columns``).  Keys of one row are left out.  A key
    with more rows than ``limit`` is cut into parts by a hash of ``member``,
    and every two parts meet in a group of their own, with ``cross`` true;
    there only rows of different ``side`` need comparing.  So every two rows
    of a key meet exactly once, and no task has to hold a whole hot key.
    """
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    hot = sizes.filter(F.col("_n") > limit).select(F.col(key).alias("_hot"), F.ceil(F.col("_n") / limit).cast("int").alias("_parts"))
    tagged = rows.join(hot, F.col(key) == F.col("_hot"), "left").withColumn("_parts", F.coalesce("_parts", F.lit(1)))
    own = F.pmod(F.xxhash64(F.lit("part"), member), F.col("_parts")).cast("int")
    met = tagged.withColumn("side", own).withColumn("_other", F.explode(F.expr("sequence(0, _parts - 1)")))
    low, high = F.least("side", "_other"), F.greatest("side", "_other")
    grouped = met.groupBy(F.col(key), low.alias("_low"), high.alias("_high")).agg(
        F.collect_list(F.struct("side", *columns)).alias("members")
    )
    return grouped.filter(F.size("members") > 1).select((F.col("_low") != F.col("_high")).alias("cross"), "members")
