"""Temperature mixing of sources into a training sequence.

The token share of each source is raised to an exponent from 0 (all equal) to 1
(as they are) and normalised.  The exponent is found by bisection.  The
weights are then realised as blocks: each holds every source in its weight, and
each pass over a source runs through its documents in a new shuffled order.
"""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.shared import add_positions, stored


def _measure(totals: DataFrame, exponent: float) -> tuple[float, float]:
    """Entropy of the weights in nats, and the largest weight in relation to the source's own share."""
    raised = totals.select(F.pow("share", F.lit(exponent)).alias("w"), "share")
    row = raised.agg(F.sum("w"), F.sum(F.col("w") * F.log("w")), F.max(F.col("w") / F.col("share"))).first()
    return log(row[0]) - row[1] / row[0], row[2] / row[0]


def find_exponent(totals: DataFrame, entropy: float | None, repeats: float, budget_share: float, steps: int = 20) -> float:
    """The exponent nearest 1 that reaches ``entropy``, but none that repeats a source more than ``repeats`` times.

    ``totals`` has the positive ``share`` of each source.  ``entropy`` is a
    part of the most possible (0 to 1); without it, only the repetition limit
    counts, and the sources are as equal as that allows.  Both measures move
    one way with the exponent, so bisection finds it.
    """
    sources = totals.count()
    goal = entropy * log(max(sources, 1)) if entropy is not None else None

    def flat_enough(exponent: float) -> bool:
        spread, most = _measure(totals, exponent)
        return most * budget_share > repeats or (goal is not None and spread >= goal - 1e-9)

    if sources < 2 or flat_enough(1.0):
        return 1.0
    low, high = 0.0, 1.0
    if not flat_enough(low):
        return low
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (middle, high) if flat_enough(middle) else (low, middle)
    return low if goal is not None and _measure(totals, low)[1] * budget_share <= repeats else high


def mix_sources(
    documents: DataFrame,
    entropy: float | None = 0.95,
    repeats: float = 4.0,
    budget: int | None = None,
    blocks: int = 100,
    seed: int = 0,
) -> DataFrame:
    """The documents to train on, in order: ``doc_id``, ``source``, ``tokens``, ``epoch``, ``block`` and ``place``.

    ``documents`` has ``doc_id``, ``source`` and ``tokens``.  ``budget`` is the
    number of tokens wanted, by default all there are.  A source's quota is its
    weight times the budget, at most ``repeats`` times its tokens; a document
    is taken in an epoch when the tokens before it are below the quota, so a
    quota is exceeded by less than one document.  A null source is a source of
    its own.  Documents without tokens count one, so none is left out for being
    short.  Repeated ids are separate documents.
    """
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "source", F.greatest(F.coalesce("tokens", F.lit(0)), F.lit(1)).cast("long").alias("tokens")
    )
    rows = stored(rows, "mix")
    totals = stored(rows.groupBy("source").agg(F.sum("tokens").alias("total")), "mix")
    every = totals.agg(F.sum("total")).first()[0] or 1
    wanted = budget or every
    totals = totals.withColumn("share", F.col("total") / every)
    exponent = find_exponent(totals.select("share"), entropy, repeats, wanted / every)
    scale = totals.agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0] or 1.0
    # Rounded, so that a quota that equals the source's tokens isn't missed by a fraction.
    quota = F.least(F.round(F.pow("share", F.lit(exponent)) / scale * wanted), F.floor(F.col("total") * repeats)).cast("long")
    plan = totals.select(F.col("source").alias("of"), "total", F.greatest(quota, F.lit(1)).alias("quota"))
    epochs = F.sequence(F.lit(0), F.floor((F.col("quota") - 1) / F.col("total")).cast("int"))
    passes = rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).withColumn("epoch", F.explode(epochs))
    passes = passes.select("row", "doc_id", "source", "tokens", "epoch", "total", "quota")
    dealt = add_positions(passes, ["source", "epoch"], [F.lit(seed), F.col("epoch"), F.col("row")], "turn", "tokens", "before")
    gone = F.col("epoch") * F.col("total") + F.col("before")
    taken = dealt.filter(gone < F.col("quota")).withColumn("block", F.floor(gone / F.col("quota") * blocks).cast("int"))
    return add_positions(taken, ["block"], [F.lit(seed), F.col("epoch"), F.col("row")], "place").select(
        "doc_id", "source", "tokens", "epoch", "block", "place"
    )
