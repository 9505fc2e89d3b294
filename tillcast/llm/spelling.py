"""Spelling variants: words that differ by one letter, grouped under the form
that is written most.

Words become vectors of letter counts.  One inserted or deleted letter changes
the squared distance of two such vectors by one, a replaced letter by two at
most.  Products of blocks of vectors give all distances in a block at once, and
only pairs at most two apart are compared letter by letter.

A block holds words of one length and the next that share their first or their
last half, since one edit leaves one half as it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.shared import meeting_groups, stored

LETTERS = "([A-Za-zÀ-ÿ]+)"
#: Letters are counted in so many columns, by code point; those that share a column only bring more pairs.
COLUMNS = 160
#: Most words whose products are taken at once.
BLOCK = 2048


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other letters as they are."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.lower(text) == text, text).otherwise(F.translate(text, upper, upper.lower()))


def text_words(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` of every run of Latin letters in ``text``; null texts have none."""
    runs = documents.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(1))).alias("word"))
    return runs.select("doc_id", lower_ascii(F.col("word")).alias("word"))


def letter_counts(words: list[str]) -> np.ndarray:
    """One row of letter counts for each word."""
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    cells = np.repeat(np.arange(len(words)) * COLUMNS, [len(w) for w in words]) + letters % COLUMNS
    return np.bincount(cells, minlength=len(words) * COLUMNS).reshape(-1, COLUMNS).astype(np.float32)


def close_pairs(counts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Places of the rows that are at most two apart, squared, each pair once."""
    sizes = (counts * counts).sum(1)
    for at in range(0, len(counts), BLOCK):
        part = slice(at, at + BLOCK)
        apart = sizes[part, None] + sizes[at:] - 2 * (counts[part] @ counts[at:].T)
        a, b = np.nonzero(np.triu(apart <= 2, 1))
        yield from zip((a + at).tolist(), (b + at).tolist())


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    at, end = 0, len(a)
    while at < end and a[at] == b[at]:
        at += 1
    return a[at + 1 :] == b[at + 1 :] and a != b if len(a) == len(b) else a[at:] == b[at + 1 :]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a block: how many near words it has there, and the one written most."""
    for batch in batches:
        out: list[list] = [[], [], [], []]
        for cross, members in zip(batch.column("cross").to_pylist(), batch.column("members")):
            side, word, n, longer, tail = (members.values.field(i).to_pylist() for i in range(5))
            found: dict[int, list] = {}
            for a, b in close_pairs(letter_counts(word)):
                # Longer words meet each other in the block of their own length.
                if longer[a] and longer[b] or cross and side[a] == side[b] or not one_edit(word[a], word[b]):
                    continue
                # Pairs with both halves in common meet in the block of the first half.
                if tail[a] is not None and tail[a] == tail[b]:
                    continue
                for x, y in ((a, b), (b, a)):
                    best = (-n[y], word[y])
                    if x in found:
                        found[x][0] += 1
                        found[x][1] = min(found[x][1], best)
                    else:
                        found[x] = [1, best]
            for x, (near, (most, form)) in found.items():
                for column, value in zip(out, (word[x], near, -most, form)):
                    column.append(value)
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out, kinds)], names=["word", "near", "form_n", "form"])


def near_words(counted: DataFrame) -> DataFrame:
    """``word``, ``n_near``, ``form`` and ``form_n`` of every word that has words one letter away.

    ``counted`` has each ``word`` once, with its number ``n``.  ``form`` is the
    near word of the largest ``n``, the first in code-point order of equal ones.
    """
    size = F.length("word")

    def block(longer: bool) -> list[Column]:
        short = size - 1 if longer else size
        half = F.floor(short / 2).cast("int")
        first = F.substring("word", F.lit(1), half)
        last = F.substring("word", half + (2 if longer else 1), size)
        keys = (F.concat_ws(" ", F.lit("first"), short, first), F.lit(None).cast("string")), (F.concat_ws(" ", F.lit("last"), short, last), first)
        return [F.struct(key.alias("key"), F.lit(longer).alias("longer"), other.alias("tail")) for key, other in keys]

    blocks = counted.select("word", "n", F.explode(F.array(*block(False), *block(True))).alias("b")).select("word", "n", "b.*")
    met = meeting_groups(blocks, "key", "word", ["word", "n", "longer", "tail"])
    found = met.mapInArrow(_compare, "word string, near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("most"), "form"))
    found = found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best"))
    return found.select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.most")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``of`` and ``root``: the last word that forms lead to.  Each pass doubles the steps taken."""
    links = stored(forms.select(F.col("word").alias("of"), F.col("form").alias("root")), "forms")
    while True:
        ahead = links.select(F.col("of").alias("at"), F.col("root").alias("next"))
        moved = links.join(ahead, F.col("root") == F.col("at"), "left")
        moved = stored(moved.select("of", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        links = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            return links


def spelling_variants(words: DataFrame, shortest: int = 5, least: int = 3, ratio: int = 2) -> DataFrame:
    """``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root`` of every distinct word.

    ``words`` has one row for each time that a ``word`` is written.  Words of
    fewer than ``shortest`` letters or written fewer than ``least`` times are
    left out.  Near words differ by exactly one inserted, deleted or replaced
    letter.  ``form`` is the near word written most, if it is written at least
    ``ratio`` times as often, else null; ``root`` is the last word that forms
    lead to, the word itself without one.
    """
    counted = words.filter(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counted = stored(counted.filter(F.col("n") >= least), "words")
    near = near_words(counted).withColumnRenamed("word", "near_to")
    led = F.col("form_n") >= ratio * F.col("n")
    table = counted.join(near, F.col("word") == F.col("near_to"), "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(led, F.col("form")).alias("form"), F.when(led, F.col("form_n")).alias("form_n")
    )
    table = stored(table, "words")
    found = table.join(_roots(table.filter("form is not null")), F.col("word") == F.col("of"), "left")
    return found.select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
