"""Repair of damaged conversations by the cheapest edits, with Hirschberg's
divide and conquer.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn.  While turns are read, it is in one of four states: nothing
yet, or after a system, user or assistant turn.  Costs from the front and from
the back, four numbers each, meet at a middle turn and tell which state the
cheapest repair crosses there; each half is then solved by itself, so no table
of all turns and states is kept.

Turns are sorted over the whole table and cut into pieces, and pieces of one
conversation are joined by the same four-state costs.  So a conversation may
have any number of turns.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.shared import broadcast_if_small, stored

#: Most turns in a piece, as a power of two.
PIECE_BITS = 12
INITIALS = "sua"
SPACE = " \t\n\x0b\x0c\r"
DELETE, REROLE, INSERT = 3, 2, 2

# States: 0 nothing yet, 1 after system, 2 after user, 3 after assistant.
FOLLOWS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
#: The state after the one user or assistant turn that may stand next.
NEXT = (2, 2, 3, 2)
#: Cost and edits that finish a conversation from each state.
FINISH = {0: (0, ""), 1: (2 * INSERT, "II"), 2: (INSERT, "I"), 3: (0, "")}

Front = dict[int, tuple[int, int]]


@lru_cache(maxsize=None)
def _moves(code: int) -> tuple[tuple[tuple[int, int, str], ...], ...]:
    """For each state before a turn: (state after it, cost, edits) of the best edits that use up the turn.

    ``code`` is three times the role's place in ``INITIALS`` (behind them for
    other roles), plus 1 for a truncated turn or 2 for one that must go.
    """
    role, fault = (INITIALS + "-")[code // 3], code % 3
    table = []
    for before in range(4):
        best: dict[int, tuple[int, str]] = {}
        state = before
        for inserts in range(3):
            tries = [(state, DELETE, "D")]
            if fault < 2:
                tries.append((NEXT[state], REROLE + fault, "R"))
                if (state, role) in FOLLOWS:
                    tries.append((FOLLOWS[state, role], fault, "K"))
            for after, cost, edit in tries:
                found = (cost + INSERT * inserts, "I" * inserts + edit)
                best[after] = min(best.get(after, found), found)
            state = NEXT[state]
        table.append(tuple((after, *found) for after, found in best.items()))
    return tuple(table)


def _advance(front: Front, table) -> Front:
    """Least cost of each state behind a turn or piece.

    Beside its cost, each state has the rank of its edits among those of all
    states, in text order.  Edits of two states never begin one another, since
    they use up the same turns and end with one, so ranks settle all ties.
    """
    best: dict = {}
    for before, (cost, rank) in front.items():
        for after, more, edits in table[before]:
            found = (cost + more, rank, edits)
            if after not in best or found < best[after]:
                best[after] = found
    ranked = sorted(best, key=lambda state: best[state][1:])
    return {state: (best[state][0], rank) for rank, state in enumerate(ranked)}


def _forward(codes, state: int) -> Front:
    front = {state: (0, 0)}
    for code in codes:
        front = _advance(front, _moves(code))
    return front


def _backward(codes, state: int) -> dict[int, int]:
    """Least cost from each state before ``codes`` to ``state`` behind them."""
    costs = {state: 0}
    for code in reversed(codes):
        table = _moves(code)
        found = {}
        for before in range(4):
            ways = [more + costs[after] for after, more, _ in table[before] if after in costs]
            if ways:
                found[before] = min(ways)
        costs = found
    return costs


def cheapest_edits(codes, before: int, after: int) -> list[str]:
    """The cheapest edits from one state to another, one text for each turn; the first in text order of equal ones."""
    if len(codes) == 1:
        return [edits for state, _, edits in _moves(codes[0])[before] if state == after]
    middle = len(codes) // 2
    front, back = _forward(codes[:middle], before), _backward(codes[middle:], after)
    crossing = min((s for s in front if s in back), key=lambda s: (front[s][0] + back[s], front[s][1]))
    return cheapest_edits(codes[:middle], before, crossing) + cheapest_edits(codes[middle:], crossing, after)


def _steps(codes, before: int, after: int, finish: str) -> list[dict]:
    """Every edit with its turn's place and the role that it gives, if any."""
    out, state = [], before
    edits = cheapest_edits(codes, before, after)
    edits[-1] += finish
    for at, (code, some) in enumerate(zip(codes, edits)):
        for edit in some:
            role = None
            if edit in "IR":
                state = NEXT[state]
                role = "user" if state == 2 else "assistant"
            elif edit == "K":
                state = FOLLOWS[state, INITIALS[code // 3]]
            out.append({"at": at, "edit": edit, "role": role})
    return out


def _piece_costs(codes: pd.Series) -> pd.Series:
    """State before, state after, cost and rank of every way through a piece, end to end."""

    def ways(piece):
        piece = piece.tolist()
        return [x for before in range(4) for after, found in _forward(piece, before).items() for x in (before, after, *found)]

    return codes.map(ways)


def _crossings(pieces: pd.Series) -> pd.DataFrame:
    """The states between the pieces of a conversation on the cheapest repair."""

    def chain(ways):
        fronts, tables = [{0: (0, 0)}], []
        for flat in ways:
            table = [[], [], [], []]
            flat = flat.tolist()
            for i in range(0, len(flat), 4):
                table[flat[i]].append(tuple(flat[i + 1 : i + 4]))
            tables.append(table)
            fronts.append(_advance(fronts[-1], table))
        cost, _, state = min((cost + FINISH[s][0], rank, s) for s, (cost, rank) in fronts[-1].items())
        states = [state]
        for front, table in zip(reversed(fronts[:-1]), reversed(tables)):
            into = [(front[s][0] + more, front[s][1], s) for s in front for after, more, _ in table[s] if after == states[-1]]
            states.append(min(into)[2])
        return {"cost": cost, "states": states[::-1], "finish": FINISH[state][1]}

    return pd.DataFrame([chain(p) for p in pieces], columns=["cost", "states", "finish"])


def _repair(codes: pd.Series, before: pd.Series, after: pd.Series, finish: pd.Series) -> pd.Series:
    return pd.Series([_steps(c.tolist(), *rest) for c, *rest in zip(codes, before, after, finish)], dtype=object)


def _in_order(rows: DataFrame) -> DataFrame:
    """All turns, numbered in ``seq`` by conversation and turn."""
    text, role = (F.coalesce(c, F.lit("")).alias(c) for c in ("text", "role"))
    turns = rows.select("conv_id", "turn", role, text, F.monotonically_increasing_id().alias("row"))
    # The row number lets even equal rows be dealt to different tasks.
    turns = turns.orderBy("conv_id", F.asc_nulls_first("turn"), "role", "text", "row").drop("row")
    return stored(turns.withColumn("seq", F.monotonically_increasing_id()), "turns")


def _code(role: Column, fault: Column) -> Column:
    place = F.instr(F.lit(INITIALS), F.substring(role, 1, 1))
    other = (role == "") | (place == 0)
    return (F.when(other, len(INITIALS)).otherwise(place - 1) * 3 + fault).cast("int")


def repair_conversations(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repaired turns, and a report on every conversation.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    left out.  Turns count in the order of ``turn``, nulls first, then of role
    and text.  Null texts and roles are empty; rows with a null ``conv_id`` are
    one conversation.  The first fault of a turn counts: ``blank`` (white space
    only), ``duplicate`` (role and text stood earlier in the conversation) or
    ``truncated`` (no ``.``, ``!`` or ``?`` at the end).

    Edits are K (keep), R (give it the user's or assistant's role, 2), D
    (delete, 3) and I (insert an empty user or assistant turn, 2).  Blank turns
    and duplicates must go; each truncated turn that stays costs 1.  Of equally
    cheap repairs, the first in the text order of their edits is taken.

    The turns have ``conv_id``, ``piece`` and ``place`` (their order), ``turn``
    (null if inserted), ``role``, ``text`` and ``edit``.  The report has
    ``conv_id``, ``gaps`` (turn numbers missing between the first and the
    last), counts of the faults, ``illegal`` (neighbours whose roles can't
    follow each other), ``cost`` and ``audit``, the edits in order.
    """
    piece_costs = F.pandas_udf(_piece_costs, "array<int>")
    crossings = F.pandas_udf(_crossings, "struct<cost:long, states:array<int>, finish:string>")
    repair = F.pandas_udf(_repair, "array<struct<at:int, edit:string, role:string>>")
    turns = _in_order(rows)
    trimmed = F.rtrim("text", F.lit(SPACE))
    first = turns.groupBy("conv_id", "role", F.md5(F.col("text").cast("binary"))).agg(F.min("seq").alias("first"))
    fault = F.when(trimmed == "", "blank").when(~F.substring(trimmed, -1, 1).isin(".", "!", "?"), "truncated")
    told = turns.select("conv_id", "turn", "seq", "role", fault.alias("fault")).join(first.select("first"), F.col("seq") == F.col("first"), "left")
    fault = F.when(F.col("first").isNull() & ~F.col("fault").eqNullSafe("blank"), "duplicate").otherwise(F.col("fault"))
    told = told.select("conv_id", "turn", "seq", "role", fault.alias("fault"))
    weight = F.when(F.col("fault").isNull(), 0).when(F.col("fault") == "truncated", 1).otherwise(2)
    told = stored(told.select("conv_id", "turn", "seq", "fault", _code(F.col("role"), weight).alias("code")), "turns")

    listed = F.sort_array(F.collect_list(F.struct("seq", "code")))
    pieces = told.groupBy("conv_id", F.shiftright("seq", PIECE_BITS).alias("piece")).agg(F.min("seq").alias("head"), listed.alias("codes"))
    pieces = stored(pieces.select("conv_id", "head", F.col("codes.code").alias("codes")), "pieces")
    # A piece's turns have numbers without gaps, so turn i of it is number head + i.
    roles = F.transform("codes", lambda c: F.floor(c / 3).cast("int"))
    ends = F.struct("head", piece_costs("codes").alias("ways"), roles.alias("roles"))
    met = pieces.select("conv_id", ends.alias("p"))

    def illegal(a: Column, b: Column) -> Column:
        return F.when((a * 4 + b).isin(0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1), 0).otherwise(1)

    inner = F.zip_with(F.slice("p.roles", F.lit(1), F.size("p.roles") - 1), F.slice("p.roles", F.lit(2), F.size("p.roles") - 1), illegal)
    edge = F.struct(
        F.col("p.head").alias("head"), F.col("p.ways").alias("ways"), F.aggregate(inner, F.lit(0).cast("long"), lambda n, x: n + x).alias("illegal"),
        F.get("p.roles", F.lit(0)).alias("first"), F.element_at("p.roles", -1).alias("last"),
    )
    chains = met.select("conv_id", edge.alias("edge")).groupBy("conv_id").agg(F.sort_array(F.collect_list("edge")).alias("edges"))
    between = F.zip_with(F.slice("edges", F.lit(1), F.size("edges") - 1), F.slice("edges", F.lit(2), F.size("edges") - 1), lambda a, b: illegal(a["last"], b["first"]))
    broken = F.aggregate("edges", F.lit(0).cast("long"), lambda n, e: n + e["illegal"]) + F.aggregate(between, F.lit(0), lambda n, x: n + x)
    chains = stored(chains.select("conv_id", F.col("edges.head").alias("heads"), broken.alias("illegal"), crossings("edges.ways").alias("way")), "pieces")

    last = F.col("i") == F.size("heads") - 1
    crossed = chains.select("heads", "way", F.posexplode("heads").alias("i", "of")).select(
        "of", F.get("way.states", F.col("i")).alias("before"), F.get("way.states", F.col("i") + 1).alias("after"),
        F.when(last, F.col("way.finish")).otherwise("").alias("finish"),
    )
    solved = pieces.join(crossed, F.col("head") == F.col("of"))
    solved = stored(solved.select("conv_id", "head", repair("codes", "before", "after", "finish").alias("steps")), "edits")

    steps = solved.select(F.col("head").alias("piece"), F.posexplode("steps").alias("place", "step"))
    steps = steps.filter("step.edit <> 'D'").select("piece", "place", (F.col("piece") + F.col("step.at")).alias("of"), F.col("step.edit").alias("edit"), F.col("step.role").alias("given"))
    new = F.col("edit") == "I"
    repaired = turns.join(broadcast_if_small(stored(steps, "edits"), 80), F.col("seq") == F.col("of")).select(
        "conv_id", "piece", "place", F.when(~new, F.col("turn")).alias("turn"), F.coalesce("given", "role").alias("role"),
        F.when(new, "").otherwise(F.col("text")).alias("text"), "edit",
    )

    counts = [F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")]
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long")
    report = told.groupBy("conv_id").agg(gaps.alias("gaps"), *counts)
    part = F.struct("head", F.array_join("steps.edit", "").alias("edits"))
    audits = solved.groupBy("conv_id").agg(F.array_join(F.sort_array(F.collect_list(part))["edits"], "").alias("audit"))
    for more in (chains.select("conv_id", "illegal", F.col("way.cost").alias("cost")), audits):
        more = more.withColumnRenamed("conv_id", "of")
        report = report.join(more, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")
    return repaired, report
