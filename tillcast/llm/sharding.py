"""Even shards that keep linked documents together, by balanced label
propagation, in DataFrame functions only.

Equal texts form a group that moves as one.  Groups are neighbours when they
share a bond, such as a sentence.  Every group starts in a shard by hash.  In
each round every bond calls its groups to the shard where most of its documents
are, and a group follows the strongest call while the shard has room.  Rounds go
on while they cut fewer bonds.  At last each group takes its seat, and documents
without links, which may stand anywhere, even out the shards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.shared import add_positions, stored

#: While labels move, a shard may hold this many times its share, so that full shards can still trade groups.
SLACK = 1.1
#: A round that lowers the cut by less than this part is the last.
LEAST_GAIN = 0.01
#: Shorter sentences, in characters, make no neighbours.
SENTENCE = 20


def _per_shard(values: list[int]):
    return F.array(*[F.lit(int(v)) for v in values])


def cut_bonds(members: DataFrame) -> DataFrame:
    """``bond``, its ``rows``, the shard ``most`` of them are in with their number ``held``, and ``cut``.

    ``members`` has ``bond``, ``shard`` and ``n`` rows.  ``cut`` is the share, in millionths, of a
    bond's pairs of rows that lie in different shards.
    """
    held = members.groupBy("bond", "shard").agg(F.sum("n").alias("n"))
    most = F.max(F.struct("n", F.xxhash64("bond", "shard").alias("tie"), "shard"))
    told = held.groupBy("bond").agg(F.sum("n").alias("rows"), most.alias("most"), F.sum(F.col("n").cast("double") * F.col("n")).alias("together"))
    cut = F.round((1 - F.col("together") / F.col("rows") / F.col("rows")) * 1e6).cast("long")
    return told.select("bond", "rows", F.col("most.shard").alias("most"), F.col("most.n").alias("held"), cut.alias("cut"))


def propagate_labels(groups: DataFrame, bonds: DataFrame, shards: int, capacity: int, rounds: int = 12) -> DataFrame:
    """``group``, ``n`` and the ``shard`` it wishes for, of every row of ``group`` (unique) and ``n`` rows.

    ``bonds`` has a row for every ``member`` (a group) of a ``bond``.  Groups
    move only to shards that hold fewer than ``capacity`` rows with them.
    """
    labels = stored(groups.select("group", "n", F.pmod(F.xxhash64("group"), F.lit(shards)).cast("int").alias("shard")), "labels")
    best, least = labels, None
    for turn in range(rounds):
        members = stored(bonds.join(labels, F.col("member") == F.col("group")).select("member", "bond", "n", "shard"), "labels")
        called = stored(cut_bonds(members), "labels")
        cut = called.agg(F.sum("cut")).first()[0] or 0
        if least is not None and cut > least * (1 - LEAST_GAIN):
            return labels if cut < least else best
        best, least = labels, cut
        if not cut:
            break
        calls = members.join(called.withColumnRenamed("bond", "of"), F.col("bond") == F.col("of"))
        others = F.col("held") - F.when(F.col("most") == F.col("shard"), F.col("n")).otherwise(0)
        calls = calls.groupBy("member", "n", "shard", "most").agg(F.sum(F.round(others / F.col("rows") * 1e6).cast("long")).alias("weight"))
        loudest = F.max(F.struct("weight", (F.col("most") == F.col("shard")).alias("stays"), F.xxhash64("member", "most").alias("tie"), "most"))
        wishes = calls.groupBy("member", "n", "shard").agg(loudest["most"].alias("wish"))
        # Only half of the groups move at a time, so that neighbours don't swap places.
        wishes = wishes.filter((F.col("wish") != F.col("shard")) & (F.pmod(F.xxhash64("member", F.lit(turn)), F.lit(2)) == 0))
        held = {r["shard"]: r["n"] for r in labels.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        free = _per_shard([max(0, capacity - held.get(s, 0)) for s in range(shards)])
        queued = add_positions(wishes.select("member", "n", "wish"), ["wish"], [F.col("member")], "place", "n", "before")
        moved = queued.filter(F.col("before") + F.col("n") <= F.get(free, F.col("wish"))).select("member", "wish")
        labels = labels.join(moved, F.col("group") == F.col("member"), "left").select("group", "n", F.coalesce("wish", "shard").alias("shard"))
        labels = stored(labels, "labels")
    return best if least == 0 else labels


def _groups(documents: DataFrame, part: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Linked nodes with their ``group``, these groups with their ``n`` rows, and the ``bond`` rows of groups that share one."""
    sizes = documents.filter("link is not null").groupBy(F.col("link").alias("of")).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    cut = F.pmod(F.xxhash64(F.lit("part"), "node"), F.ceil(F.col("n") / part)).cast("int")
    group = F.when(F.col("n") > 1, F.xxhash64("link", cut)).otherwise(F.xxhash64(F.lit("own"), "node"))
    grouped = stored(documents.join(sizes, F.col("link") == F.col("of"), "left").select("node", "bonds", group.alias("group"), (F.col("n") > 1).alias("equal")), "links")
    bonds = grouped.select("group", F.explode("bonds").alias("bond")).distinct()
    shared = bonds.groupBy(F.col("bond").alias("of")).agg(F.count(F.lit(1)).alias("m")).filter("m > 1")
    # A bond of more groups than fit half a shard is cut into parts too.
    piece = F.pmod(F.xxhash64(F.lit("part"), "group"), F.ceil(F.col("m") / part)).cast("int")
    bonds = bonds.join(shared, F.col("bond") == F.col("of")).select(F.col("group").alias("member"), F.xxhash64("bond", piece).alias("bond"))
    bonds = stored(bonds, "links")
    bound = bonds.select("member").distinct()
    single = grouped.filter("equal is null").join(bound, F.col("group") == F.col("member"), "left_semi")
    linked = stored(grouped.filter("equal").union(single).select("node", "group"), "links")
    return linked, stored(linked.groupBy("group").agg(F.count(F.lit(1)).alias("n")), "links"), bonds


def balanced_shards(documents: DataFrame, shards: int) -> DataFrame:
    """``node`` and ``shard`` of every row of ``node`` (unique), ``link`` and ``bonds``.

    Rows with an equal, non-null ``link`` belong together; rows that share an
    entry of the list ``bonds`` are neighbours, which come together where they
    can.  Shard sizes differ by at most one row.  A link with more rows than
    half a shard is cut into parts of about that size, each kept together.  Any
    other link is split only when no shard has room left for all of it.
    """
    total = documents.count()
    room = [total // shards + (s < total % shards) for s in range(shards)]
    part = max(1, total // shards // 2)
    linked, groups, bonds = _groups(documents, part)
    groups = propagate_labels(groups, bonds, shards, int(max(room) * SLACK) + 1)

    seats, left, turn = [], [], 0
    # Large links choose first, while there is room for them; single documents come last, and ask once.
    several = F.col("n") > 1
    for waiting, once in (
        (groups.filter(several & (F.col("n") > part // 8)), False),
        (groups.filter(several & (F.col("n") <= part // 8)), False),
        (groups.filter(~several), True),
    ):
        smallest = 0
        while smallest <= max(room):
            space = _per_shard(room)
            wished = F.when(F.get(space, F.col("shard")) >= F.col("n"), F.col("shard"))
            fitting = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.get(space, s) >= F.col("n"))
            other = F.get(fitting, F.pmod(F.xxhash64(F.lit(turn), "group"), F.greatest(F.size(fitting), F.lit(1))).cast("int"))
            asked = waiting.select("group", "n", F.col("shard").alias("wish"), F.coalesce(wished, other).alias("shard"))
            # The first link that asks a shard always fits, so every turn seats some.
            queued = add_positions(asked, ["shard"], [F.col("group")], "place", "n", "before")
            admitted = F.coalesce(F.col("before") + F.col("n") <= F.get(space, F.col("shard")), F.lit(False))
            answered = stored(queued.select("group", "n", "wish", "shard", admitted.alias("admitted")), "links")
            told = answered.groupBy("admitted", "shard").agg(F.sum("n").alias("n"), F.min("n").alias("least")).collect()
            for row in told:
                if row["admitted"]:
                    room[row["shard"]] -= row["n"]
            smallest = total + 1 if once else min((row["least"] for row in told if not row["admitted"]), default=total + 1)
            seats.append(answered.filter("admitted").select(F.col("group").alias("of"), "shard"))
            waiting = answered.filter("not admitted").select("group", "n", F.col("wish").alias("shard"))
            turn += 1
        left.append(waiting.select("group", "n"))

    seated = linked.join(reduce(DataFrame.union, seats), F.col("group") == F.col("of")).select("node", "shard")
    # Links that fit nowhere lie end to end in the free places, then come the documents without links.
    left = stored(reduce(DataFrame.union, left), "links")
    behind = left.agg(F.sum("n")).first()[0] or 0
    begun = add_positions(left.withColumn("all", F.lit(0)), ["all"], [F.col("group")], "order", "n", "before")
    split = linked.join(begun.select(F.col("group").alias("of"), "before"), F.col("group") == F.col("of"))
    split = add_positions(split.select("node", "group", "before"), ["group"], [F.col("node")], "place")
    single = documents.select("node").join(linked.select(F.col("node").alias("taken")), F.col("node") == F.col("taken"), "left_anti")
    single = add_positions(single.withColumn("all", F.lit(0)), ["all"], [F.col("node")], "place")
    rest = split.select("node", (F.col("before") + F.col("place")).alias("place")).union(single.select("node", F.col("place") + behind))
    upto = [sum(room[: s + 1]) for s in range(shards)]
    open_shard = F.size(F.filter(_per_shard(upto), lambda end: end <= F.col("place")))
    return seated.union(rest.select("node", open_shard.alias("shard")))


def shard_documents(documents: DataFrame, shards: int = 40, repeat: str | None = None, order: tuple[str, str] | None = None) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row of ``doc_id`` and ``text``.

    Documents with equal texts are linked, and those that agree in one of their
    two sentences of smallest hash are neighbours.  ``size`` is the text's UTF-8
    bytes plus 16 for its frame, ``slot`` its place in the shard from 0 without
    gaps.  Null texts are linked with nothing and have size 16.  Rows that
    repeat an id are rows of their own.

    ``repeat`` names a column that numbers deliberate repeats of a document:
    only rows equal in it are linked, so repeats spread over the shards.
    ``order`` names a block and a place in it, which slots then follow;
    otherwise they are shuffled.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    among = F.col(repeat) if repeat else F.lit(0)
    link = F.when(F.col("text").isNotNull(), F.xxhash64("text", size, among))
    sentences = F.filter(F.split("text", r"[.!?\n]+\s*"), lambda s: F.length(s) >= SENTENCE)
    bonds = F.slice(F.array_sort(F.array_distinct(F.transform(sentences, lambda s: F.xxhash64(s, among)))), 1, 2)
    ordered = [F.col(c).alias(f"_order{i}") for i, c in enumerate(order or ())]
    rows = stored(
        documents.select(
            F.monotonically_increasing_id().alias("node"), "doc_id", (size + 16).alias("size"),
            F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), link.alias("link"), bonds.alias("bonds"), *ordered,
        ),
        "documents",
    )
    placed = balanced_shards(rows.select("node", "link", "bonds"), shards).withColumnRenamed("node", "of")
    joined = rows.join(placed, F.col("node") == F.col("of"))
    if order:
        slotted = add_positions(joined, ["shard"], [F.col("_order1"), F.col("node")], "slot", bucket=F.col("_order0"))
    else:
        slotted = add_positions(joined, ["shard"], [F.col("link"), F.col("node")], "slot")
    return slotted.select("doc_id", "size", "text_crc32", "shard", "slot")
