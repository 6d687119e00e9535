"""Conversations put right with the fewest edits: a system turn or none, then user and assistant in turn.

Each turn is kept, given another role or deleted, and turns without text are inserted, so
that the roles read ``(s?(ua)+)?``.  After any turn a conversation is in one of four
states, so a stretch of turns is summed up by its cheapest way from each state to each
other.  The repair meets in the middle: the costs up to there and those from there on give
the state in which the best repair crosses, and each half is then solved alone.  Space
is linear in the turns.

A conversation is cut into blocks of at most 4,096 turns.  The same step finds the states
between blocks from their sums, and then all blocks are repaired side by side.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.batches import slices
from cardwatch.session import checkpoint_root

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 2, 3, 2, 1
BLOCK_BITS = 12
# The state after a role, by the state before it: at the start, after system, after user, after assistant.
STATES = range(4)
START, CLOSED = 0, 3
NEXT = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
# What is inserted to end a conversation that is in each state.
ENDING = ["", "ua", "a", ""]
# Edits are written K, D, U or A (kept, deleted, now user or assistant), u or a (inserted).
AUDIT = str.maketrans("UAua", "RRII")
# A turn is written by the initial of its role, in capitals if its text is cut off, or - if it must go.
MUST_GO, OTHER = "-", "x"

BLANKS = r"[\x20\x09-\x0D]"

# The cheapest ways to each state, as (cost, place in the order of their audits); None if there is none.
Ways = tuple[tuple[int, int] | None, ...]


@cache
def moves(turn: str, state: int) -> dict[int, tuple[int, str]]:
    """{next state: (cost, edits)}: the best way past one turn, with what is inserted before it."""
    best: dict[int, tuple[int, str]] = {}
    inserted, at = "", state
    for _ in range(3):
        ways = [(DELETE, "D", at)]
        if turn != MUST_GO:
            extra = CUT_OFF if turn.isupper() else 0
            ways += [(KEEP + extra, "K", NEXT[at].get(turn.lower()))]
            ways += [(REROLE + extra, role.upper(), NEXT[at].get(role)) for role in "ua"]
        for cost, edit, after in ways:
            way = (cost + INSERT * len(inserted), inserted + edit)
            if after is not None and (after not in best or rank(way) < rank(best[after])):
                best[after] = way
        role = "a" if at == 2 else "u"
        inserted, at = inserted + role, NEXT[at][role]
    return best


def rank(way: tuple[int, str]) -> tuple[int, str]:
    return way[0], way[1].translate(AUDIT)


def ordered(ways: dict[int, tuple]) -> Ways:
    """Ways by state, their audits replaced by their places in order."""
    audits = sorted({way[1:] for way in ways.values()})
    return tuple((ways[s][0], audits.index(ways[s][1:])) if s in ways else None for s in STATES)


@cache
def past(ways: Ways, turn: str) -> tuple[int, Ways]:
    """(least cost, ways after one more turn less that cost): so few differ that each is worked out once."""
    best: dict[int, tuple] = {}
    for state, way in enumerate(ways):
        for after, (cost, edits) in moves(turn, state).items() if way else ():
            new = (way[0] + cost, way[1], edits.translate(AUDIT))
            best[after] = min(best.get(after, new), new)
    least = min(way[0] for way in best.values())
    return least, ordered({s: (way[0] - least, *way[1:]) for s, way in best.items()})


def forward(turns: str, state: int) -> Ways:
    """The cheapest ways from a state past these turns."""
    total, ways = 0, ordered({state: (0, "")})
    for turn in turns:
        least, ways = past(ways, turn)
        total += least
    return tuple(way and (way[0] + total, way[1]) for way in ways)


@cache
def before(costs: tuple[float, ...], turn: str) -> tuple[float, tuple[float, ...]]:
    """(least cost, costs from each state before one more turn less that cost)."""
    found = [min(cost + costs[after] for after, (cost, _) in moves(turn, state).items()) for state in STATES]
    least = min(found)
    return least, tuple(cost - least for cost in found)


def backward(turns: str, state: int) -> list[float]:
    """The cheapest cost from each state past these turns to a state."""
    total, costs = 0.0, tuple(0.0 if s == state else float("inf") for s in STATES)
    for turn in reversed(turns):
        least, costs = before(costs, turn)
        if least == float("inf"):
            return [least] * len(STATES)
        total += least
    return [cost + total for cost in costs]


def crossing(ways: Ways, rest: list[float]) -> int:
    """The state in which the cheapest repair crosses; of several, the one whose audit comes first."""
    return min((way[0] + rest[s], way[1], s) for s, way in enumerate(ways) if way)[2]


def edits(turns: str, enter: int, leave: int) -> str:
    """The cheapest edits of these turns from one state to another; of several, those whose audit comes first."""
    if len(turns) < 2:
        return moves(turns, enter)[leave][1] if turns else ""
    half = len(turns) // 2
    middle = crossing(forward(turns[:half], enter), backward(turns[half:], leave))
    return edits(turns[:half], enter, middle) + edits(turns[half:], middle, leave)


def states_between(blocks: list[list[Ways]]) -> list[int]:
    """The states before, between and after blocks, each given by its ways from every state."""
    ways = [ordered({START: (0, "")})]
    for block in blocks:
        best: dict[int, tuple] = {}
        for state, way in enumerate(ways[-1]):
            for after, more in enumerate(block[state]) if way else ():
                if more:
                    new = (way[0] + more[0], way[1], more[1])
                    best[after] = min(best.get(after, new), new)
        ways.append(ordered(best))
    rest = [float(INSERT * len(end)) for end in ENDING]
    states = []
    for i in range(len(blocks), -1, -1):
        states.append(crossing(ways[i], rest))
        if i:
            # Going back, the way into the state just chosen is all that counts.
            rest = [block[states[-1]][0] if block[states[-1]] else float("inf") for block in blocks[i - 1]]
    return states[::-1]


def repaired(turns: str) -> str:
    """The edits of a whole conversation."""
    states = states_between([[forward(turns, s) for s in STATES]])
    return edits(turns, *states) + ENDING[states[-1]]


def block_sums(turns: pd.Series) -> pd.Series:
    """Cost and place of the way from each state to each other, -1 where there is none."""
    return turns.map(lambda t: [n for s in STATES for way in forward(t, s) for n in way or (-1, -1)])


def block_states(sums: pd.Series) -> pd.Series:
    def ways(flat: list[int]) -> list[Ways]:
        pairs = [(int(c), int(p)) if c >= 0 else None for c, p in zip(flat[::2], flat[1::2], strict=True)]
        return [tuple(pairs[i : i + len(STATES)]) for i in range(0, len(pairs), len(STATES))]

    return sums.map(lambda blocks: states_between([ways(b) for b in blocks]))


def block_edits(turns: pd.Series, enter: pd.Series, leave: pd.Series, last: pd.Series) -> pd.Series:
    rows = zip(turns, enter, leave, last, strict=True)
    return pd.Series([edits(t, int(a), int(b)) + (ENDING[int(b)] if end else "") for t, a, b, end in rows])


def initial(role: Column) -> Column:
    return F.substring(role, 1, 1)


def in_order(df: DataFrame) -> DataFrame:
    """Number the turns (``at``) in order over all conversations, however long one is, and store them."""
    checkpoint_root(df.sparkSession)
    ties = [F.substring("text", 1, 32), F.xxhash64("text"), F.monotonically_increasing_id()]
    named = [c.alias(f"tie_{i}") for i, c in enumerate(ties)]
    keys = ["conv_id", "turn", "role", *[f"tie_{i}" for i in range(len(ties))]]
    rows = df.select("conv_id", "turn", "role", "text", *named).repartitionByRange(*keys).sortWithinPartitions(*keys)
    return rows.select("conv_id", F.monotonically_increasing_id().alias("at"), "turn", "role", "text").checkpoint()


def with_faults(turns: DataFrame) -> DataFrame:
    """Add ``fault``: blank, duplicate (said before in the same role), truncated (no end mark) or null."""
    said = turns.where(F.rlike("text", F.lit(r"[^\x20\x09-\x0D]")))
    firsts = said.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = (F.when(~F.rlike("text", F.lit(r"[^\x20\x09-\x0D]")), "blank").when(F.col("first").isNull(), "duplicate")
             .when(~F.rlike("text", F.lit(rf"[.!?]{BLANKS}*\z")), "truncated"))
    return turns.join(firsts, "at", "left").withColumn("fault", fault).drop("first")


def repair(df: DataFrame) -> DataFrame:
    """Every turn of (conv_id, turn, role, text) with its fault and edit, and the turns that are inserted.

    Returns conv_id, at and step (their order gives the order of the turns), turn, role,
    text, fault, edit (K, D, R or I) and new_role, null for a deleted turn.  An inserted
    turn has no turn, role or fault, and an empty text.

    Turns go by ``turn``, nulls first; ties by role, then by text.  A null role or text
    counts as one blank.  Rows with a null conv_id form one conversation.  Other columns
    are left out.
    """
    blank = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    turns = with_faults(in_order(df.select("conv_id", "turn", *blank))).checkpoint()
    who = F.when(initial(F.col("role")).isin("s", "u", "a"), initial(F.col("role"))).otherwise(OTHER)
    sign = F.when(F.col("fault") == "truncated", F.upper(who)).when(F.col("fault").isNotNull(), MUST_GO).otherwise(who)
    block = F.shiftright("at", BLOCK_BITS).alias("block")
    listed = F.array_sort(F.collect_list(F.struct("at", sign.alias("sign"))))
    blocks = turns.groupBy("conv_id", block).agg(listed.alias("l")).select("conv_id", "block", "l.at", F.array_join("l.sign", "").alias("signs"))

    sums_of, states_of, edits_of = (F.pandas_udf(f, kind) for f, kind in ((block_sums, "array<int>"), (block_states, "array<int>"), (block_edits, "string")))
    sums = blocks.select("conv_id", F.struct("block", sums_of("signs").alias("ways")).alias("b"))
    sums = sums.groupBy("conv_id").agg(F.array_sort(F.collect_list("b")).alias("b"))
    states = sums.select("conv_id", "b.block", states_of("b.ways").alias("states"))
    between = states.select("conv_id", F.posexplode("block").alias("i", "block"), "states")
    between = between.select(F.col("conv_id").alias("conv"), F.col("block").alias("of"), F.get("states", F.col("i")).alias("enter"),
                             F.get("states", F.col("i") + 1).alias("leave"), (F.col("i") + 2 == F.size("states")).alias("last"))
    known = blocks.join(between, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("block") == F.col("of")))

    # One piece for each turn: what is inserted before it and its own edit; then what is inserted at the end.
    done = known.select("conv_id", "at", edits_of("signs", "enter", "leave", "last").alias("edits"))
    pieces = done.select("conv_id", "at", F.posexplode(F.regexp_extract_all("edits", F.lit("([ua]*[KDUA]|[ua]+$)"), F.lit(1))).alias("i", "piece"))
    after = F.col("i") >= F.size("at")
    steps = pieces.select("conv_id", F.when(after, F.element_at("at", -1)).otherwise(F.get("at", F.col("i"))).alias("at"),
                          F.when(after, 3).otherwise(0).alias("from"), F.posexplode(F.split("piece", "")).alias("step", "edit")).where("edit <> ''")
    inserted = F.col("edit").isin("u", "a")
    steps = steps.select("conv_id", "at", F.when(inserted, F.col("from") + F.col("step")).otherwise(2).alias("step"), "edit")
    own = turns.select(F.col("at").alias("own_at"), "turn", "role", "text", "fault")
    rows = steps.join(own, (F.col("at") == F.col("own_at")) & ~inserted, "left")
    new_role = F.when(F.lower("edit") == "u", "user").when(F.lower("edit") == "a", "assistant").when(F.col("edit") == "K", F.col("role"))
    return rows.select("conv_id", "at", "step", "turn", "role", F.coalesce("text", F.lit("")).alias("text"), "fault",
                       F.translate("edit", "UAua", "RRII").alias("edit"), new_role.alias("new_role"))


class Summary:
    """What was wrong with one conversation and how it reads now, taken turn by turn."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.last_role, self.illegal, self.audit = conv_id, None, 0, []
        self.faults, self.first_turn, self.last_turn, self.distinct, self.cost = Counter(), None, None, 0, 0
        self.text, self.started = hashlib.sha256(), False

    def add(self, turn: int | None, role: str | None, text: str, fault: str | None, edit: str, new_role: str | None) -> None:
        if edit != "I":
            self.faults[fault] += 1
            self.illegal += self.last_role is not None and self.last_role[:1] + role[:1] not in ("su", "ua", "au")
            self.last_role = role
            if turn is not None and turn != self.last_turn:
                self.first_turn, self.last_turn, self.distinct = turn if self.distinct == 0 else self.first_turn, turn, self.distinct + 1
        self.audit.append(edit)
        self.cost += {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + (CUT_OFF if fault == "truncated" and edit != "D" else 0)
        if new_role is not None:
            self.text.update(f"{chr(10) if self.started else ''}{new_role}:{text}".encode())
            self.started = True

    def row(self) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.distinct if self.distinct else 0
        faults = [self.faults[f] for f in ("blank", "duplicate", "truncated")]
        return self.conv_id, gaps, *faults, self.illegal, self.cost, "".join(self.audit), self.text.hexdigest()


SUMMARY = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
           "cost bigint, audit string, repaired_sha256 string")


def summaries(repairs: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair``: its faults, the cost and the initials of its edits, and a hash.

    ``gaps`` counts the turn numbers that are missing between the first and the last,
    ``illegal`` the neighbouring turns whose roles may not follow each other.  The hash
    covers the repaired ``role:text`` lines in order, so a conversation is read by one
    task, turn by turn, and only its audit is held.
    """
    columns = ["turn", "role", "text", "fault", "edit", "new_role"]
    names = [c.split()[0] for c in SUMMARY.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made(done: list[Summary]) -> pa.RecordBatch:
            values = list(zip(*(s.row() for s in done), strict=True)) or [()] * len(names)
            kinds = [pa.string() if n in ("audit", "repaired_sha256") else pa.int64() for n in names]
            return pa.RecordBatch.from_arrays([pa.array(v, type=k) for v, k in zip(values, kinds, strict=True)], names=names)

        current = None
        for batch in batches:
            done = []
            for part in slices(iter([batch]), "text"):
                for conv_id, *turn in zip(*(part.column(c).to_pylist() for c in ["conv_id", *columns]), strict=True):
                    if current is None or current.conv_id != conv_id:
                        done += [current] if current else []
                        current = Summary(conv_id)
                    current.add(*turn)
            yield made(done)
        if current:
            yield made([current])

    ordered = repairs.repartition("conv_id").sortWithinPartitions("conv_id", "at", "step")
    return ordered.select("conv_id", *columns).mapInArrow(run, SUMMARY)
