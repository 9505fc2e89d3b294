"""Language identification by prediction by partial matching.

Every language gets a tree of byte contexts of order 0 to ``order``.  A byte
that a context has followed is coded there; otherwise the context's escape
probability is paid and the next shorter context tried, down to all 256 bytes
being equally likely.  Escapes are scaled so that each context's probabilities
sum to one over all bytes, which makes the summed code length exact.  A text
belongs to the language that codes it in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

UNKNOWN = "und"
PIECE = 1 << 20


def packed(data: np.ndarray, order: int) -> np.ndarray:
    """The byte at each position with the ``order`` bytes before it, the last byte lowest."""
    grams = data[order:].astype(np.uint64)
    for back in range(1, order + 1):
        grams |= data[order - back : len(data) - back].astype(np.uint64) << np.uint64(8 * back)
    return grams


def _pieces(texts: list[bytes], order: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text numbers, their first gram, grams) in pieces of about ``PIECE`` bytes; long texts span several."""
    pad = b"\n" * order
    numbers, starts, parts, size = [], [], [], 0
    for i, text in enumerate(texts):
        for at in range(0, len(text), PIECE):
            part = (pad + text[:PIECE] if at == 0 else text[at - order : at + PIECE])
            numbers.append(i)
            starts.append(size)
            parts.append(part)
            size += len(part)
            if size >= PIECE:
                yield np.array(numbers), np.array(starts), np.frombuffer(b"".join(parts), np.uint8)
                numbers, starts, parts, size = [], [], [], 0
    if parts:
        yield np.array(numbers), np.array(starts), np.frombuffer(b"".join(parts), np.uint8)


class ContextTrees:
    """Frozen context trees of several languages; ``costs`` gives code lengths in bits."""

    def __init__(self, languages: list[str], order: int, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.languages, self.order = languages, order
        self.trees = [self._tree(*counts[name]) for name in languages]
        every = np.unique(np.concatenate([counts[name][0] for name in languages])) if languages else np.zeros(0, np.uint64)
        self.grams = every
        self.table = np.stack([self._bits(tree, every, order) for tree in self.trees], 1) if languages else None

    def _tree(self, grams: np.ndarray, counts: np.ndarray) -> list[tuple]:
        """For each order: grams with their probabilities, and contexts with their scaled escapes."""
        tree: list[tuple] = []
        for k in range(self.order + 1):
            own, place = np.unique(grams & np.uint64((1 << 8 * (k + 1)) - 1), return_inverse=True)
            n = np.bincount(place, counts, len(own))
            contexts, of = np.unique(own >> np.uint64(8), return_inverse=True)
            total, kinds = np.bincount(of, n), np.bincount(of)
            chance = n / (total + kinds)[of]
            shorter = np.exp2(-self._bits(tree, own, k - 1))
            left = 1 - np.bincount(of, shorter)
            escape = np.where(kinds < 256, kinds / (total + kinds) / np.maximum(left, 1e-12), 0)
            chance = np.where(kinds[of] < 256, chance, n / total[of])
            tree.append((own, -np.log2(chance), contexts, -np.log2(np.maximum(escape, 1e-12))))
        return tree

    def _bits(self, tree: list[tuple], grams: np.ndarray, order: int) -> np.ndarray:
        if order < 0:
            return np.full(len(grams), 8.0)
        own, bits, contexts, escape = tree[order]
        wanted = grams & np.uint64((1 << 8 * (order + 1)) - 1)
        at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
        known = own[at] == wanted
        out = bits[at]
        if not known.all():
            rest = wanted[~known]
            context = np.minimum(np.searchsorted(contexts, rest >> np.uint64(8)), len(contexts) - 1)
            paid = np.where(contexts[context] == rest >> np.uint64(8), escape[context], 0.0)
            out[~known] = paid + self._bits(tree, rest, order - 1)
        return out

    def costs(self, grams: np.ndarray) -> np.ndarray:
        """Bits that each language needs for the last byte of each gram."""
        if not hasattr(self, "slots"):
            self.shift = np.uint64(64 - max(10, int(len(self.grams) * 8).bit_length()))
            self.slots = np.zeros(1 << int(64 - self.shift), np.int32)
            self.slots[self._slot(self.grams)] = np.arange(len(self.grams), dtype=np.int32)
        row = self.slots[self._slot(grams)]
        out = self.table[row]
        lost = np.flatnonzero(self.grams[row] != grams)
        if len(lost):
            rest, place = np.unique(grams[lost], return_inverse=True)
            out[lost] = np.stack([self._bits(tree, rest, self.order) for tree in self.trees], 1)[place]
        return out

    def _slot(self, grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def lengths(self, texts: list[bytes]) -> np.ndarray:
        """Code length in bits of each whole text, one column per language."""
        total = np.zeros((len(texts), len(self.languages)))
        for numbers, starts, data in _pieces(texts, self.order):
            # A gram belongs to a text only when all its bytes do: the last `order` grams before the next text do not.
            ends = np.append(starts[1:], len(data)) - self.order
            cost = np.vstack([self.costs(packed(data, self.order)), np.zeros(len(self.languages))])
            sums = np.add.reduceat(cost, np.stack([starts, ends], 1).ravel(), axis=0)[::2]
            np.add.at(total, numbers, sums)
        return total


def train_languages(documents: DataFrame, text: str = "text", lang: str = "lang", order: int = 3, max_rows: int = 3000) -> ContextTrees:
    """Learn context trees from the rows with a text and a language.

    At most about ``max_rows`` rows of each language are used, chosen evenly by
    a hash of the text; this bounds the model whatever the corpus size.
    """
    known = documents.select(F.col(lang).alias("lang"), F.col(text).alias("text")).filter("lang is not null and text is not null")
    rows = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    share = F.lit(0.0)
    for name, n in rows.items():
        share = F.when(F.col("lang") == name, F.lit(min(1.0, max_rows / n))).otherwise(share)
    spread = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                for _, starts, data in _pieces([x.encode("utf-8", "replace") for x in texts], order):
                    inside = np.ones(len(data) - order, bool)
                    for back in range(1, order + 1):
                        inside[starts[1:] - back] = False
                    grams, n = np.unique(packed(data, order)[inside], return_counts=True)
                    yield pd.DataFrame({"lang": name, "gram": grams.view(np.int64), "n": n})

    counted = known.filter(spread < share).mapInPandas(count, "lang string, gram long, n long")
    table = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    counts = {name: (part["gram"].to_numpy().view(np.uint64), part["n"].to_numpy(float)) for name, part in table.groupby("lang")}
    return ContextTrees(sorted(counts), order, counts)


def identify_language(documents: DataFrame, model: ContextTrees, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, from its whole text.

    ``score`` is the share of the best language when each counts 2 to the power
    of minus its code length; ties go to the first name.  A text that is null
    or has no letter, or any text when no language was learned, gets ``und``
    and 0.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)
    result = StructType([StructField("lang", StringType()), StructField("score", DoubleType())])

    @F.pandas_udf(result)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        trees = sent.value
        for batch in batches:
            names = np.full(len(batch), UNKNOWN, object)
            scores = np.zeros(len(batch))
            rows = np.flatnonzero(batch.notna().to_numpy())
            if len(rows) and trees.languages:
                bits = trees.lengths([batch.iloc[i].encode("utf-8", "replace") for i in rows])
                best = bits.argmin(1)
                names[rows] = np.array(trees.languages, object)[best]
                scores[rows] = 1 / np.exp2(np.maximum(bits.min(1)[:, None] - bits, -1000)).sum(1)
            yield pd.DataFrame({"lang": names, "score": scores})

    lettered = F.when(F.regexp_like(text, F.lit(r"\p{L}")), F.col(text))
    others = [c for c in documents.columns if c not in ("lang_pred", "score")]
    found = documents.select(*others, predict(lettered).alias("_found"))
    return found.select(*others, F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score"))
