"""Credential scans that tell copied examples from live secrets, in DataFrame
functions only.

Candidates are found by pattern in every whole text.  Each value is then looked
up across the corpus: a value in the files of many owners, or in very many
repositories of one, is an example that people copy.  One that a single owner
has in a few places looks live.  Long mixed tokens, which no pattern names, are
reported only when they look live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.shared import stored

#: The kinds of candidates in the order of reports, with the pattern, the group that holds the value and its least length.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "owned": (r"[A-Za-z0-9_-]{20,}", 0, 20),
}
KINDS = list(PATTERNS)


def _matches(text: Column, kind: str) -> Column:
    """Every match of a kind: its number, the characters before it since the last, its length and value."""
    pattern, group, _ = PATTERNS[kind]
    whole, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    found = F.transform(
        F.arrays_zip(whole.alias("whole"), F.transform(gaps, F.length).alias("gap"), values.alias("value")),
        lambda m, i: F.struct(F.lit(kind).alias("kind"), i.alias("i"), m["gap"].alias("gap"), F.length(m["whole"]).alias("size"), m["value"].alias("value")),
    )
    maybe = F.contains(text, F.lit("AKIA")) if kind == "access" else F.regexp_like(text, F.lit(pattern))
    return F.when(maybe, F.filter(found, lambda m: m["size"].isNotNull()))


def scan_credentials(
    documents: DataFrame, owner: str = "source", repository: str = "doc_id", max_owners: int = 1, max_repositories: int = 10
) -> DataFrame:
    """``doc_id`` and ``found``, the sorted spans of every document with any.

    A span has ``start`` and ``end`` in characters (end exclusive), ``kind``,
    ``value_hash``, ``owners`` and ``repositories`` that have the value, and
    ``live``: no more than ``max_owners`` owners have it, in no more than
    ``max_repositories`` repositories.  Rows without an owner count as no owner;
    whether a value that no known owner has is live is left open, as null.  Tokens of no named pattern are kept only if live, and
    only where no other span lies.  Rows that repeat an id are reported
    together, equal spans once.
    """
    spans = F.concat(*[F.coalesce(_matches(F.col("text"), k), F.array()) for k in KINDS])
    # Numbered before the matches spread over rows, so that those of one text share a number.
    texts = documents.select(
        "doc_id", F.col(owner).alias("owner"), F.col(repository).alias("repository"), "text", F.monotonically_increasing_id().alias("row")
    )
    rows = texts.select("doc_id", "owner", "repository", "row", F.explode(spans).alias("m")).select("doc_id", "owner", "repository", "row", "m.*")
    upto = Window.partitionBy("row", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("size")).over(upto)
    least = F.element_at(F.create_map(*[F.lit(x) for k in KINDS for x in (k, PATTERNS[k][2])]), F.col("kind"))
    placed = rows.select("doc_id", "owner", "repository", "kind", "value", (end - F.col("size")).alias("start"), end.alias("end"))
    mixed = F.regexp_like("value", F.lit("[0-9]")) & F.regexp_like("value", F.lit("[a-z]")) & F.regexp_like("value", F.lit("[A-Z]"))
    placed = placed.filter((F.length("value") >= least) & ((F.col("kind") != "owned") | mixed))
    placed = stored(placed.select("doc_id", "owner", "repository", "kind", "start", "end", F.xxhash64("value").alias("value_hash")).distinct(), "spans")

    by_owner = placed.groupBy("value_hash", "owner", "repository").agg(F.lit(1).alias("one"))
    by_owner = by_owner.groupBy(F.col("value_hash").alias("hash"), "owner").agg(F.count("repository").alias("repositories"))
    known = by_owner.groupBy("hash").agg(F.count("owner").alias("owners"), F.sum("repositories").alias("repositories"))
    told = placed.join(known, F.col("value_hash") == F.col("hash")).withColumn("live", F.when(F.col("owners") > 0, (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    span = F.struct("start", order.alias("rank"), "end", "kind", "value_hash", "owners", "repositories", "live")
    each = told.filter("kind <> 'owned' or live").groupBy("doc_id").agg(F.array_sort(F.collect_set(span)).alias("all"))
    base = F.filter("all", lambda s: s["kind"] != "owned")
    return each.withColumn("base", base).select(
        "doc_id",
        F.filter("all", lambda s: (s["kind"] != "owned") | ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))).alias("found"),
    )
