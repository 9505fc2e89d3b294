"""Benchmark decontamination by winnowing, in DataFrame functions only.

Of every run of consecutive word k-grams that a window spans, the one with the
smallest hash is kept as a fingerprint.  Equal windows keep equal fingerprints,
so every shared window is found by joining the kept ones.  Each hit is then
extended word by word on both sides, and counts when it grows to a whole
window.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.shared import stored

#: Everything that parts words once A-Z are lower case: ASCII other than digits and letters.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM = 5
#: A kept fingerprint is a 33-bit hash above 31 bits of position.
POSITION_BITS = 31
#: Stands for the document itself among its fingerprints, so that documents without hits stay.
ITSELF = -(1 << 40)
#: Fingerprint rows of the benchmark that one pass over the documents may broadcast, at most about 400 bytes each.
BLOCK_ROWS = 200_000


def words(text: Column) -> Column:
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, BREAKS), "")


def _grams(column: str, size: int) -> Column:
    """Hash and position of each gram of ``size`` words, packed into one number."""
    packed = F.transform(column, lambda _, i: F.shiftleft(F.xxhash64(F.slice(column, i + 1, size)), POSITION_BITS).bitwiseOR(i.cast("long")))
    return F.slice(packed, 1, F.greatest(F.size(column) - size + 1, F.lit(0)))


def _least(column: str, width: int) -> Column:
    """The smallest value of every ``width`` neighbours."""
    least = F.transform(column, lambda _, i: F.array_min(F.slice(column, i + 1, width)))
    return F.array_distinct(F.slice(least, 1, F.greatest(F.size(column) - width + 1, F.lit(0))))


def fingerprints(table: DataFrame, plans: list[tuple[int, int]]) -> DataFrame:
    """Add ``kept``, the fingerprints of ``words`` under every plan of gram size and neighbours."""
    for i, (size, width) in enumerate(plans):
        table = table.withColumn(f"_grams{i}", _grams("words", size))
    kept = [_least(f"_grams{i}", width) if width > 1 else F.col(f"_grams{i}") for i, (_, width) in enumerate(plans)]
    return table.withColumn("kept", F.concat(*kept)).drop(*[f"_grams{i}" for i in range(len(plans))])


def _agreeing(pairs: list[Column]) -> Column:
    """How many of the comparisons hold before the first that does not."""
    return reduce(lambda more, same: F.when(same, more + 1).otherwise(0), reversed(pairs), F.lit(0))


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document, the words and benchmark items that share a window of ``window`` words.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``.  An item of fewer words is one window.  Returns ``doc_id``,
    ``n_words``, ``n_hit`` (words inside shared windows), ``item_ids`` (sorted
    strings) and ``contaminated``.  A null or wordless text has no words and no
    hits.  Items with a null id mark words but are not listed; rows that repeat
    a document id are reported together, once.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("words"))
    items = items.filter(F.size("words") > 0).groupBy("words").agg(F.collect_set("item").alias("items"))
    items = stored(items.withColumn("window", F.least(F.size("words"), F.lit(window))), "items")
    lengths = sorted(r["window"] for r in items.select("window").distinct().collect())
    long = [n for n in lengths if n >= GRAM]
    plans = [(n, 1) for n in lengths if n < GRAM] + ([(GRAM, long[0] - GRAM + 1)] if long else [])

    at, reach = F.col("item_at"), window - GRAM
    chosen = None
    for size, width in plans:
        served = items.filter(F.col("window") == size) if size < GRAM else items.filter(F.col("window") >= GRAM)
        prints = fingerprints(served, [(size, width)]).withColumn("print", F.explode("kept"))
        prints = prints.withColumn("item_at", F.col("print").bitwiseAND((1 << POSITION_BITS) - 1).cast("int"))
        around = F.slice("words", F.greatest(at - reach, F.lit(0)) + 1, F.lit(2 * window))
        part = prints.select(
            F.shiftright("print", POSITION_BITS).alias("key"), F.lit(size).alias("gram"), "window",
            around.alias("around"), F.least(at, F.lit(reach)).alias("item_at"), "items",
        )
        chosen = part if chosen is None else chosen.union(part)

    texts = documents.select("doc_id", words(F.col("text")).alias("words"))
    if chosen is None:
        return texts.groupBy("doc_id").agg(F.max(F.size("words")).cast("long").alias("n_words")).select(
            "doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("item_ids"), F.lit(False).alias("contaminated")
        )
    chosen = stored(chosen, "items")
    blocks = -(-chosen.count() // BLOCK_ROWS)
    itself = chosen.sparkSession.range(1).select(
        F.lit(ITSELF).alias("key"), F.lit(0).alias("gram"), F.lit(0).alias("window"),
        F.array().cast("array<string>").alias("around"), F.lit(0).alias("item_at"), F.array().cast("array<string>").alias("items"),
    )
    marked = fingerprints(texts, plans).select(
        "doc_id", "words", F.explode_outer(F.concat("kept", F.array(F.lit(ITSELF)))).alias("print")
    )
    itself_print = F.col("print") == ITSELF
    marked = marked.select(
        "doc_id", "words",
        F.when(itself_print, F.lit(ITSELF)).otherwise(F.shiftright("print", POSITION_BITS)).alias("doc_key"),
        F.when(itself_print, 0).otherwise(F.col("print").bitwiseAND((1 << POSITION_BITS) - 1)).cast("int").alias("at"),
    )

    def same(offset: Column) -> Column:
        return F.coalesce(F.get("words", F.col("at") + offset) == F.get("around", at + offset), F.lit(False))

    left = _agreeing([same(F.lit(-i)) for i in range(1, reach + 1)])
    right = _agreeing([same(F.col("gram") + i) for i in range(reach)])
    equal = F.slice("words", F.col("at") + 1, F.col("gram")) == F.slice("around", at + 1, F.col("gram"))
    hits = None
    for block in range(blocks):
        part = chosen.filter(F.pmod(F.xxhash64("key"), F.lit(blocks)) == block) if blocks > 1 else chosen
        found = marked.join(F.broadcast(part.union(itself) if block == 0 else part), F.col("doc_key") == F.col("key"))
        found = found.filter((F.col("gram") == 0) | equal).select(
            "doc_id", F.size("words").alias("n"), "at", "gram", "window", "items",
            F.when(F.col("gram") > 0, left).alias("left"), F.when(F.col("gram") > 0, right).alias("right"),
        )
        found = found.filter("gram = 0 or left + gram + right >= window").select(
            "doc_id", "n", F.when(F.col("gram") > 0, F.sequence(F.col("at") - F.col("left"), F.col("at") + F.col("gram") + F.col("right") - 1)).alias("hit"), "items",
        )
        hits = found if hits is None else hits.union(found)
    told = hits.groupBy("doc_id").agg(F.max("n").alias("n"), F.collect_set("hit").alias("hit"), F.collect_set("items").alias("items"))
    n_hit = F.size(F.array_distinct(F.flatten("hit"))).cast("long")
    return told.select(
        "doc_id", F.col("n").cast("long").alias("n_words"), n_hit.alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten("items"))).alias("item_ids"), (n_hit > 0).alias("contaminated"),
    )
