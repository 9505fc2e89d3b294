"""Removal of long passages that occur more than once, by bucket-pointer refinement.

Places of the texts are sorted into buckets of equal short grams, and buckets
are split by the buckets that later places of the same text lie in, until the
grams reach through most of a repeated string.

1. Sorting every byte would move the corpus many times over.  So of every
   window of ``length`` bytes, the position with the smallest hash of its 8
   bytes is the window's anchor.  Equal windows have equal anchors at the same
   offset, and the anchors that follow inside them are equal too.  Only anchors,
   about one in 50 bytes, go into buckets.
2. Each pass renames a bucket by its old name and that of the next anchor's
   bucket.  The second pass reads the names that the first one gave, so names
   reach further each time.  Places alone in a bucket leave before the next pass.
3. Anchors left together are compared by all text that their windows cover.
   Anchors equal in that too repeat as a whole.
4. What is left differs near the end of a passage.  One anchor of each text
   sends hashes of what 16 neighbouring windows have in common.  Where these
   agree, it sends the hashes of the single windows, and equal ones repeat.

Every bucket is a count over hashes, so a passage that very many documents
share is never gathered as a list.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.shared import BROADCAST_BYTES, stored

BASE = 0x9E3779B97F4A7C15
PIECE = 1 << 18
POSITION = np.uint64((1 << 20) - 1)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class SpanHasher:
    """Hashes of any span of a text from sums over its prefixes."""

    def __init__(self, longest: int):
        self.up, self.down = _powers(BASE, longest), _powers(pow(BASE, -1, 2**64), longest)

    def read(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[: len(data)], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])


def anchors(text: bytes, length: int, hasher: SpanHasher) -> Iterator[tuple[np.ndarray, ...]]:
    """(place, next place, first window, last window, gram hash, hash of all windows) of each anchor, piece by piece.

    Near the end of a text, anchors without a window of their own (last before first) serve the ones before them.
    The last anchor has no next place (-1).
    """
    width = length // 4 + 1
    gram = length - 3 * width
    at, done = 0, False
    while not done:
        part = text[at : at + PIECE + length]
        done = at + len(part) == len(text)
        eights = np.ndarray((len(part) - 7,), "<u8", part, 0, (1,))
        least, span = _mixed(eights * np.uint64(BASE)) & ~POSITION | np.arange(len(eights), dtype=np.uint64), 1
        while 2 * span <= width:
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        if width > span:
            least = np.minimum(least[: span - width], least[width - span :])
        place = (least & POSITION).astype(np.int64)
        first = np.append(0, np.flatnonzero(np.diff(place)) + 1)
        last = np.append(first[1:], len(place)) - 1
        place = place[first]
        following = np.append(place[1:] + at, -1)
        # The next piece starts with the first anchor whose windows this piece does not hold whole.
        keep = np.searchsorted(place, len(part) - gram, "right") if done else np.searchsorted(last, len(part) - length, "right")
        begin = at
        at += 0 if done else int(first[keep])
        place, following, first, last = place[:keep], following[:keep], first[:keep], np.minimum(last, len(part) - length)[:keep]
        hasher.read(np.frombuffer(part, np.uint8))
        whole = hasher.spans(first, np.maximum(last + length, first)) ^ _mixed((place - first).astype(np.uint64) * np.uint64(BASE) + np.uint64(1))
        yield place + begin, following, first + begin, last + begin, hasher.spans(place, place + gram), whole


def _batch(names: str, *columns: list) -> pa.RecordBatch:
    arrays = [pa.array(np.concatenate(c).view(np.int64) if c else np.zeros(0, np.int64)) for c in columns]
    return pa.RecordBatch.from_arrays(arrays, names=names.split())


def _look_up(places: DataFrame, groups: DataFrame, keys: dict[str, str]) -> DataFrame:
    """Join places with the counted groups ``n`` that they belong to, always by a shuffle, as groups grow with the corpus.

    ``keys`` leads from columns of ``groups`` to those of ``places``.  Groups with over a thousandth of all places, fewer
    than a thousand, are known to every task, which deals their places to several parts.
    """
    share = (groups.agg(F.sum("n")).first()[0] or 0) // 1000 + 1
    parts = F.ceil(F.col("n") / share).cast("int")
    large = groups.filter(F.col("n") > share).select(*[F.col(x).alias(f"large_{x}") for x in keys], parts.alias("parts"))
    dealt = places.join(F.broadcast(large), [F.col(y) == F.col(f"large_{x}") for x, y in keys.items()], "left")
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("row", "place"), F.coalesce("parts", F.lit(1))).cast("int"))
    split = groups.withColumn("of_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("n")
    met = dealt.join(split.hint("merge"), [F.col(y) == F.col(x) for x, y in keys.items()] + [F.col("part") == F.col("of_part")])
    return met.drop(*keys, *[f"large_{x}" for x in keys], "parts", "part", "of_part")


def _lists_if_small(table: DataFrame, lists: str, item_bytes: int) -> DataFrame:
    """Mark a stored table of one list per text for a broadcast join if all its items together are small."""
    size = table.agg(F.sum(F.size(lists) * F.lit(item_bytes) + 64)).first()[0] or 0
    return F.broadcast(table) if size <= BROADCAST_BYTES else table


def _shared(places: DataFrame) -> DataFrame:
    """The places whose bucket holds others too."""
    # Buckets are counted before their places are looked up, so a passage in very many documents combines early.
    buckets = places.groupBy(F.col("bucket").alias("name")).agg(F.count(F.lit(1)).alias("n"))
    return _look_up(places, stored(buckets.filter("n > 1"), "buckets"), {"name": "bucket"})


def _refined(places: DataFrame) -> DataFrame:
    """Split every bucket by the bucket of the next place.  A place whose next one has left is alone as well, and leaves."""
    names = places.groupBy(F.col("row").alias("of"), F.col("place").alias("at")).agg(F.min("bucket").alias("beyond"))
    met = places.join(names, (F.col("row") == F.col("of")) & (F.col("following") == F.col("at")))
    return met.withColumn("bucket", F.xxhash64("bucket", "beyond", F.col("following") - F.col("place"))).drop("of", "at", "beyond")


def _spelled(texts: DataFrame, places: DataFrame, length: int, step: int) -> DataFrame:
    """Cut the windows of each place into runs of ``step`` by their distance from it; ``window`` hashes what a run has in common."""
    listed = places.groupBy(F.col("row").alias("of")).agg(F.collect_set(F.struct("first", "last", "place", "near", "copies")).alias("places"))
    listed = stored(listed, "anchors")

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher(PIECE + 2 * length)
        for batch in batches:
            ends, flat = batch.column("places").offsets.to_numpy(), batch.column("places").values
            first, last, place, near, copies = (flat.field(x).to_numpy().astype(np.int64) for x in ("first", "last", "place", "near", "copies"))
            low, high = (place - last) // step, (place - first) // step
            out, held = [[] for _ in range(7)], 0
            for row, text, start, end in zip(batch.column("row").to_pylist(), batch.column("text"), ends, ends[1:]):
                data, pieces = np.frombuffer(text.as_buffer(), np.uint8), first[start:end] // PIECE
                for piece in np.unique(pieces):
                    own, base = start + np.flatnonzero(pieces == piece), piece * PIECE
                    hasher.read(data[base : base + PIECE + 2 * length])
                    runs = high[own] - low[own] + 1
                    of = np.repeat(own, runs)
                    run = np.arange(len(of)) - np.repeat(np.cumsum(runs) - runs, runs) + low[of]
                    latest = place[of] - run * step
                    hashes = hasher.spans(latest - base, latest - base + length - step + 1) ^ _mixed(run.astype(np.uint64) + np.uint64(1))
                    edges = np.maximum(latest - step + 1, first[of]), np.minimum(latest, last[of])
                    for column, values in zip(out, (np.full(len(of), row), near[of], copies[of], place[of], *edges, hashes)):
                        column.append(values)
                    held += len(of)
                    if held > PIECE:
                        yield _batch("row near copies place first last window", *out)
                        out, held = [[] for _ in range(7)], 0
            yield _batch("row near copies place first last window", *out)

    # Few texts have open places, so the others stay out of a shuffle if a list of row numbers is small.
    ids = listed.select(F.col("of").alias("id"))
    if ids.count() * 64 <= BROADCAST_BYTES:
        texts = texts.join(F.broadcast(ids), F.col("row") == F.col("id"), "left_semi")
    met = texts.join(_lists_if_small(listed, "places", 64), F.col("row") == F.col("of")).select("row", "text", "places")
    return met.mapInArrow(spell, "row long, near long, copies long, place long, first long, last long, window long")


def _met(windows: DataFrame) -> DataFrame:
    """The windows that another place has too, unless all places that have them are known to repeat as a whole."""
    # Equal windows have equal anchors too, so two hashes must agree.
    met = windows.groupBy(F.col("near").alias("core"), F.col("window").alias("same")).agg(F.count(F.lit(1)).alias("n"), F.min("copies").alias("least"))
    met = stored(met.filter("n > 1 and least = 1").drop("least"), "windows")
    return _look_up(windows, met, {"core": "near", "same": "window"})


def repeated_spans(documents: DataFrame, length: int = 400) -> DataFrame:
    """``row``, ``start`` and ``end`` of the bytes that repeated strings cover, as maximal runs.

    ``documents`` has a ``row`` and a ``text``; only equal texts may share a ``row``.  A string repeats when it
    starts at another place too, in any text; the copies may overlap.  ``length`` is at least 48 bytes.
    """
    if length < 48:
        raise ValueError("repeated strings of fewer than 48 bytes are not searched for")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher(PIECE + length)
        for batch in batches:
            out: list[list] = [[] for _ in range(7)]
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text")):
                for found in anchors(text.as_buffer().to_pybytes(), length, hasher):
                    for column, values in zip(out, (np.full(len(found[0]), row), *found)):
                        column.append(values)
            yield _batch("row place following first last bucket whole", *out)

    long = documents.select("row", "text").filter(F.octet_length("text") >= length)
    places = long.mapInArrow(find, "row long, place long, following long, first long, last long, bucket long, whole long")
    places = places.select("row", *[F.col(x).cast("int").alias(x) for x in ("place", "following", "first", "last")], "bucket", "whole")
    places = stored(_shared(places), "anchors")
    places = stored(_refined(places), "anchors")
    places = stored(_refined(_shared(places)).filter("first <= last"), "anchors")
    places = places.withColumnRenamed("bucket", "near")
    place = F.xxhash64("row", "place")
    copies = places.groupBy(F.col("near").alias("core"), F.col("whole").alias("all")).agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("one"))
    copies = stored(copies, "buckets")
    mixed = copies.groupBy(F.col("core").alias("name")).agg((F.count(F.lit(1)) > 1).alias("mixed"))
    copies = copies.join(mixed, F.col("core") == F.col("name")).drop("name").filter("n > 1 or mixed").withColumn("copies", F.col("n"))
    found = _look_up(places, stored(copies, "buckets"), {"core": "near", "all": "whole"})
    found = found.select("row", "place", "first", "last", "near", "copies", (F.col("mixed") & (place == F.col("one"))).alias("open"))
    found = stored(found.filter("copies > 1 or open"), "anchors")
    whole = found.filter("copies > 1").select("row", F.col("first").alias("start"), (F.col("last") + length).alias("end"))

    common = stored(_spelled(long, found.filter("open"), length, 16), "windows")
    windows = stored(_spelled(long, _met(common), length, 1), "windows")
    single = _met(windows).filter("copies = 1").select("row", F.col("first").alias("start"), (F.col("first") + length).alias("end"))

    by_start = Window.partitionBy("row").orderBy("start", "end")
    reach = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    runs = whole.union(single).withColumn("fresh", F.when(F.col("start") <= reach, 0).otherwise(1))
    runs = runs.withColumn("run", F.sum("fresh").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("row", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")).select("row", "start", "end")


def remove_repeats(documents: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept`` (the remaining bytes) and ``kept_sha256``.

    Every row of ``doc_id`` and ``text`` gives one row.  Texts count as UTF-8
    bytes, null as empty.  All copies of a repeated string go, the first too.
    Rows that repeat an id, and rows without one, are documents of their own;
    a hash of id and text tells them apart.
    """
    text = F.coalesce("text", F.lit(""))
    texts = documents.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("row"))
    runs = repeated_spans(texts.select("row", "text"), length)
    cuts = runs.groupBy(F.col("row").alias("of")).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts"))
    cuts = stored(cuts, "cuts")
    found = texts.join(_lists_if_small(cuts, "cuts", 32), F.col("row") == F.col("of"), "left")

    @F.pandas_udf("binary")
    def cut(texts, cuts):
        def rest(text, spans):
            if text is None:
                return None
            data, at, parts = text.encode("utf-8", "surrogatepass"), 0, []
            for span in spans:
                parts.append(data[at : span["start"]])
                at = span["end"]
            return b"".join([*parts, data[at:]])

        return texts.combine(cuts, rest)

    touched = F.when(F.col("cuts").isNotNull(), F.col("text"))
    size = F.octet_length("text").cast("long")
    removed = F.aggregate(F.coalesce("cuts", F.array()), F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    kept = found.withColumn("_cut", cut(touched, "cuts")).withColumn("kept", F.coalesce("_cut", F.col("text").cast("binary")))
    return kept.select(
        "doc_id", size.alias("n_bytes"), removed.alias("n_removed"),
        F.coalesce(F.size("cuts"), F.lit(0)).cast("long").alias("n_spans"), "kept", F.sha2("kept", 256).alias("kept_sha256"),
    )
