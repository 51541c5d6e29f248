"""Repair of conversations: the cheapest edits that give each a proper order of turns.

A proper conversation is empty or has an optional system turn and then user and
assistant in turn, the assistant last.  Blank turns and repeated ones have to go;
a truncated turn may stay at a price.  Turns are kept, given the other role,
deleted, or put in without text.

Edits are arcs of a lattice: a node is the number of turns read and what the
conversation so far allows next.  The auction algorithm finds the cheapest way:
a path grows along the best arc of its last node while that node's price allows
it, and else the price rises and the path draws back.  In the end the prices
show which arcs lie on cheapest paths, and of those the one with the least
letters is traced.  Long conversations are solved block by block from their end,
so work grows with their length.

Turns are read in order: by turn number (null first), then role and text.  A null
role or text reads as one space.  A task streams the turns of a conversation and
keeps two bytes for each, about what its list of edits takes; texts pass
through one by one.  Columns other than the four named ones don't travel along.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from typing import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fretewise.llm.memo import take_over

#: Costs of the edits; a truncated turn that isn't deleted costs ``TRUNCATED`` more.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
#: What may follow: nothing read yet, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: Cost of ending after each of them, at most: ending is free or not allowed.
ENDINGS = (0, None, None, 0)
#: Turns of a lattice that are solved at once.
BLOCK = 32

Arc = tuple[str, int, int, int]  # edit, cost, turns read, state after it


def wanted(state: int) -> str:
    return "a" if state == USER else "u"


@lru_cache(maxsize=None)
def arcs_of(initial: str, fault: str, state: int) -> tuple[Arc, ...]:
    """The edits possible before one turn, by letter."""
    need, more = wanted(state), TRUNCATED if fault == "truncated" else 0
    arcs = [("D", DELETE, 1, state), ("I", INSERT, 0, NEXT[state][need])]
    if fault not in ("blank", "duplicate"):
        if initial in NEXT[state]:
            arcs.append(("K", more, 1, NEXT[state][initial]))
        arcs.append(("R", REROLE + more, 1, NEXT[state][need]))
    return tuple(arcs)


class Lattice:
    """The lattice of one block; ``ahead`` is what it costs to go on from each state at its end, ``None`` if impossible."""

    def __init__(self, turns: Sequence[tuple[str, str]], ahead: tuple[int | None, ...], last: bool):
        self.turns, self.ahead, self.last, self.goal = turns, ahead, last, 4 * len(turns) + 4
        self.price = [0] * (self.goal + 1)

    def arcs(self, node: int) -> list[tuple[str, int, int]]:
        """(``edit``, ``cost``, ``node`` reached), ending before all edits."""
        at, state = divmod(node, 4)
        if at < len(self.turns):
            return [(edit, cost, 4 * (at + read) + to) for edit, cost, read, to in arcs_of(*self.turns[at], state)]
        end = [] if self.ahead[state] is None else [("", self.ahead[state], self.goal)]
        # Turns put in between two blocks belong to the later one.
        return end + ([("I", INSERT, 4 * at + NEXT[state][wanted(state)])] if self.last else [])

    def cost_from(self, state: int) -> int:
        """Auction: the cost of the cheapest path from ``state`` at the start.

        No price is ever above an arc's cost plus the price behind it, so prices
        stay valid for the next call.
        """
        price, path = self.price, [state]
        while path[-1] != self.goal:
            node = path[-1]
            best, to = min((cost + price[to], to) for _, cost, to in self.arcs(node))
            if price[node] < best:
                price[node] = best
                if len(path) > 1:
                    path.pop()
            else:
                path.append(to)
        return price[state]

    def cheapest(self, state: int) -> tuple[str, int]:
        """Letters of the first cheapest path from ``state`` in the order of letters, and the state at its end.

        Only arcs that use up their node's price can lie on it.  Some end at a
        node whose price never had to rise to its true cost; these are left again.
        """
        self.cost_from(state)
        price, path, dead = self.price, [("", state)], set()
        while path[-1][1] != self.goal:
            node = path[-1][1]
            step = next(((edit, to) for edit, cost, to in self.arcs(node) if to not in dead and price[node] == cost + price[to]), None)
            if step:
                path.append(step)
            else:
                dead.add(node)
                path.pop()
        return "".join(edit for edit, _ in path), path[-2][1] % 4


@lru_cache(maxsize=20_000)
def short_edits(turns: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    """Edits for a few turns, remembered: many conversations are alike."""
    return block_edits(turns)


def cheapest_edits(turns: Sequence[tuple[str, str]]) -> tuple[int, str]:
    """Cost and letters of the edits for the turns of one conversation, given as (initial of the role, fault)."""
    return short_edits(tuple(turns)) if len(turns) <= BLOCK else block_edits(turns)


def block_edits(turns: Sequence[tuple[str, str]]) -> tuple[int, str]:
    """The cheapest edits, block by block."""
    starts = range(0, max(1, len(turns)), BLOCK)
    ahead: list[tuple[int | None, ...]] = [ENDINGS]
    for start in reversed(starts):
        block = Lattice(turns[start:start + BLOCK], ahead[-1], start == starts[-1])
        ahead.append(tuple(block.cost_from(state) for state in range(4)))
    edits, state = [], START
    for start, costs in zip(starts, reversed(ahead[:-1])):
        letters, state = Lattice(turns[start:start + BLOCK], costs, start == starts[-1]).cheapest(state)
        edits.append(letters)
    return ahead[-1][START], "".join(edits)


def repaired(turns: Iterable[tuple[str, str]], edits: str) -> Iterator[tuple[str, str]]:
    """The turns (``role``, ``text``) after the edits."""
    state, source = START, iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(source)
        if edit in "IR":
            role = ROLES[wanted(state)]
        if edit != "D":
            state = NEXT[state][role[:1]]
            yield role, text


def faulty_turns(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(``conv``, ``turn``, ``role``, ``text``, ``fault``), in order within each conversation.

    ``fault`` is the first of blank (nothing but white space), duplicate (role and
    text of an earlier turn), truncated (no ``.``, ``!`` or ``?`` at its end), or empty.
    """
    space = F.lit(" ")
    rows = turns.select(F.col(conv).alias("conv"), F.col(turn).cast("long").alias("turn"),
                        F.coalesce(F.col(role), space).alias("role"), F.coalesce(F.col(text), space).alias("text"))
    earlier = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    fault = F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(earlier, "duplicate").when(
        ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated").otherwise("")
    # One exchange serves the window and the order.
    return rows.repartition("conv").withColumn("fault", fault).sortWithinPartitions("conv", "turn", "role", "text")


PLAN = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def plan_of(turns: Iterable[tuple[int | None, str, str]]) -> tuple:
    """Figures of one conversation and its cheapest edits, from (``turn``, ``initial``, ``fault``) in order."""
    read, numbers, first, last, illegal = [], 0, None, None, 0
    for number, initial, fault in turns:
        if number is not None and number != last:
            first, last, numbers = number if first is None else first, number, numbers + 1
        illegal += bool(read) and read[-1][0] + initial not in ("su", "ua", "au")
        read.append((initial, fault))
    faults = [sum(f == name for _, f in read) for name in ("blank", "duplicate", "truncated")]
    return (0 if first is None else last - first + 1 - numbers, *faults, illegal, *cheapest_edits(read))


def by_conversation(batches: Iterator[pa.RecordBatch], use: Callable[[object, Iterator[tuple]], Iterator[tuple]], schema: pa.Schema,
                    rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """``use`` each conversation, whose rows come one after another; its results leave in batches."""
    take_over()
    found: list[tuple] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)

    every = (row for b in batches for part in range(0, len(b), 256) for row in zip(*(c.to_pylist() for c in b.slice(part, 256).columns)))
    for conv, turns in groupby(every, itemgetter(0)):
        for result in use(conv, turns):
            found.append(result)
            if len(found) >= rows:
                yield batch()
                found = []
    if found:
        yield batch()


def repair_plans(turns: DataFrame) -> DataFrame:
    """For each conversation of :func:`faulty_turns`: ``gaps``, its faults by kind, ``illegal`` neighbours, ``cost`` and ``audit``.

    ``audit`` has the letter of each edit in order: Keep, Rerole, Delete, Insert.
    """
    kind = turns.schema["conv"].dataType
    key = pa.int64() if kind.typeName() == "long" else pa.string()
    numbers = [pa.field(n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    schema = pa.schema([pa.field("conv", key), *numbers, pa.field("audit", pa.string())])
    brief = turns.select("conv", "turn", F.substring("role", 1, 1).alias("initial"), "fault")
    return brief.mapInArrow(lambda batches: by_conversation(
        batches, lambda conv, rows: [(conv, *plan_of(r[1:] for r in rows))], schema), f"conv {kind.simpleString()}, {PLAN}")


def planned_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Each conversation's plan, followed by its turns in order."""
    none = F.lit(None)
    heads = plans.select("conv", F.lit(0).alias("kind"), none.cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    both = heads.union(turns.select("conv", F.lit(1), "turn", "role", "text"))
    return both.repartition("conv").sortWithinPartitions("conv", "kind", "turn", "role", "text").select("conv", "role", "text")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """(``conv``, ``place``, ``role``, ``text``): the conversations after their edits."""
    kind = turns.schema["conv"].dataType
    key = pa.int64() if kind.typeName() == "long" else pa.string()
    schema = pa.schema([("conv", key), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def edited(conv: object, rows: Iterator[tuple]) -> Iterator[tuple]:
        audit = next(rows)[2]
        return ((conv, i, *turn) for i, turn in enumerate(repaired((r[1:] for r in rows), audit)))

    return planned_turns(turns, plans).mapInArrow(
        lambda batches: by_conversation(batches, edited, schema), f"conv {kind.simpleString()}, place long, role string, text string")


def repaired_digests(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """(``conv``, ``repaired_sha256``): a digest of the repaired turns as lines ``role:text``, made while they pass."""
    kind = turns.schema["conv"].dataType
    key = pa.int64() if kind.typeName() == "long" else pa.string()
    schema = pa.schema([("conv", key), ("repaired_sha256", pa.string())])

    def digest(conv: object, rows: Iterator[tuple]) -> list[tuple]:
        total, audit = sha256(), next(rows)[2]
        for i, (role, text) in enumerate(repaired((r[1:] for r in rows), audit)):
            total.update(f"{chr(10) if i else ''}{role}:{text}".encode())
        return [(conv, total.hexdigest())]

    return planned_turns(turns, plans).mapInArrow(
        lambda batches: by_conversation(batches, digest, schema), f"conv {kind.simpleString()}, repaired_sha256 string")
