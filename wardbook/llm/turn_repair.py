"""Cheapest repair of damaged conversations, by dynamic programming over runs of equal turns.

A repaired conversation has an optional system turn and then alternating user
and assistant turns, or no turns at all. The edits and what each costs:

    K  keep a turn                         0
    R  give it the user's or assistant's role  3
    D  delete it                           4, the only edit for blank and repeated turns
    I  insert an empty turn                3
    -  a truncated turn that stays         3 more

What an edit allows next depends only on the role before it, so a turn is a
small min-plus matrix over four states, and a turn's role and fault, one
character, decide which. Equal characters in a row are a run: its matrix is a
product of cached powers of two, and its edits are put together from those of
half runs, which are cached too. Of several cheapest repairs the one whose
edits come first in ASCII order is taken.

Turns stay in Spark. One task sees only the characters of a conversation, one
byte a turn, never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.llm.frames import stage

#: ASCII white space; a turn without any other character is blank.
WHITE = " \t\n\x0b\x0c\r"
#: Turns numbered together: a long conversation is spread over tasks by this many turn numbers.
BLOCK_TURNS = 4096
ROLES, FAULTS = "sua", ("blank", "duplicate", "truncated")
#: States: no turn yet, after a system turn, after a user turn, after an assistant turn.
AT_START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEVER = 1 << 40
#: Cost of ending in each state, with the turns that must still be inserted.
ENDING = (0, 6, 3, 0)

Costs = tuple[int, ...]


def due(state: int) -> tuple[str, int]:
    """The role that an inserted or changed turn takes, and the state after it."""
    return ("a", AFTER_ASSISTANT) if state == AFTER_USER else ("u", AFTER_USER)


def own_edits(symbol: str, state: int) -> list[tuple[str, int, int, str]]:
    """Edits of one turn as (letter, cost, state after it, role given), letters in ASCII order."""
    role, fault = divmod(int(symbol, 16), 4)
    edits = [("D", 4, state, "-")]
    if fault in (0, 3):
        extra = 3 if fault == 3 else 0
        follows = {0: state == AT_START, 1: state != AFTER_USER, 2: state == AFTER_USER}.get(role, False)
        if follows:
            edits.append(("K", extra, role + 1, "k"))
        given, after = due(state)
        edits.append(("R", 3 + extra, after, given))
    return edits


@lru_cache(maxsize=None)
def power(symbol: str, k: int) -> tuple[Costs, ...]:
    """Min-plus matrix of 2**k equal turns: least cost from each state before them to each after them."""
    if k:
        half = power(symbol, k - 1)
        return tuple(tuple(min(row[m] + half[m][q] for m in range(4)) for q in range(4)) for row in half)
    matrix = [[NEVER] * 4 for _ in range(4)]
    for start in range(4):
        state, inserted = start, 0
        for _ in range(3):  # more than two insertions before a turn only go round
            for _, cost, after, _ in own_edits(symbol, state):
                matrix[start][after] = min(matrix[start][after], inserted + cost)
            state, inserted = due(state)[1], inserted + 3
    return tuple(map(tuple, matrix))


def before(matrix: tuple[Costs, ...], ahead: Costs) -> Costs:
    """Cost from each state to the end, given the costs after the turns of ``matrix``."""
    return tuple(min(step + rest for step, rest in zip(row, ahead)) for row in matrix)


def relative(costs: Costs) -> Costs:
    """Only differences decide between edits, and they take few values."""
    least = min(costs)
    return tuple(c - least for c in costs)


@lru_cache(maxsize=20_000)
def chosen(symbol: str, k: int, state: int, ahead: Costs) -> tuple[str, str, int]:
    """Edits and given roles for 2**k equal turns entered in ``state``, and the state after them."""
    if k:
        first = chosen(symbol, k - 1, state, relative(before(power(symbol, k - 1), ahead)))
        second = chosen(symbol, k - 1, first[2], ahead)
        return first[0] + second[0], first[1] + second[1], second[2]
    here = before(power(symbol, 0), ahead)
    letters = roles = ""
    while True:
        fitting = [e for e in own_edits(symbol, state) if e[1] + ahead[e[2]] == here[state]]
        given, after = due(state)
        if 3 + here[after] == here[state] and (not fitting or fitting[0][0] > "I"):
            letters, roles, state = letters + "I", roles + given, after
        else:
            letter, _, state, role = fitting[0]
            return letters + letter, roles + role, state


def repair(symbols: str) -> tuple[int, str, str]:
    """Least cost, edits and given roles for a conversation's turns, one hexadecimal digit each.

    A digit is four times the role (system, user, assistant, other) plus the fault (none, blank,
    duplicate, truncated). Roles are u or a where an edit gives one, k for kept, - for deleted.
    """
    runs = [(symbol, sum(1 for _ in run)) for symbol, run in groupby(symbols)]
    parts = [(symbol, k) for symbol, size in runs for k in range(size.bit_length()) if size >> k & 1]
    ahead = [ENDING]
    for part in reversed(parts):
        ahead.append(before(power(*part), ahead[-1]))
    cost, state, letters, roles = ahead.pop()[AT_START], AT_START, [], []
    for part in parts:
        edits, given, state = chosen(*part, state, relative(ahead.pop()))
        letters.append(edits)
        roles.append(given)
    while ENDING[state]:
        given, state = due(state)
        letters.append("I")
        roles.append(given)
    return cost, "".join(letters), "".join(roles)


def by_turn(symbols: str) -> tuple[list[str], list[str]]:
    """The edits and given roles of each turn; insertions stand before the next turn, the last ones after it."""
    _, letters, roles = repair(symbols)
    ends = [i + 1 for i, letter in enumerate(letters) if letter != "I"]
    ends[-1] = len(letters)
    starts = [0, *ends]
    return [letters[a:b] for a, b in zip(starts, ends)], [roles[a:b] for a, b in zip(starts, ends)]


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Turns with their place: ``block`` by turn number, then ``place`` from 1 within it."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    turns = conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        text.alias("text"), F.floor(F.col("turn") / BLOCK_TURNS).alias("block"))
    order = Window.partitionBy("conv_id", "block").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    core = F.btrim("text", F.lit(WHITE))
    return turns.select(
        "*", F.row_number().over(order).alias("place"), F.md5(F.concat("role", F.lit("\0"), "text")).alias("digest"),
        F.when(core == "", "blank").when(~F.right(core, F.lit(1)).isin(".", "!", "?"), "truncated").alias("own_fault"))


def same_place(a: DataFrame, b: DataFrame) -> Column:
    return a.conv_id.eqNullSafe(b.conv_id) & a.block.eqNullSafe(b.block) & (a.place == b.place)


def repair_turns(conversations: DataFrame) -> DataFrame:
    """One row per turn with its fault and its part of the cheapest repair.

    ``conversations`` has conv_id, turn, role and text; other columns are ignored.
    Turns follow ``turn`` (null first), equal ones role and text. A null role or
    text counts as empty; rows without conv_id form one conversation; repeated
    rows are duplicates of the first; no rows give no rows.

    Adds block and place (order within the conversation), fault (blank, duplicate
    of an earlier turn, truncated, or null), edits (see the module) and repaired:
    the turns (role, text) that stand in its place, none if it is deleted.
    """
    turns = stage(numbered_turns(conversations), "numbered-turns")
    first = turns.groupBy("conv_id", "digest").agg(F.min(F.struct("block", "place")).alias("at")).select(
        "conv_id", "at.block", "at.place", F.lit(True).alias("is_first"))
    small = turns.select("conv_id", "block", "place", F.substring("role", 1, 1).alias("initial"), "own_fault")
    fault = F.when(F.col("own_fault") == "blank", "blank").when(F.col("is_first").isNull(), "duplicate").otherwise(F.col("own_fault"))
    faulty = small.join(first, same_place(small, first), "left").select(
        small.conv_id, small.block, small.place, "initial", fault.alias("fault"))
    number = lambda column, values: F.coalesce(*[F.when(F.col(column) == v, i) for i, v in enumerate(values)], F.lit(len(values)))
    kind = F.pmod(number("fault", FAULTS) + 1, F.lit(4))
    symbol = F.lower(F.hex(number("initial", ROLES) * 4 + kind))
    joined = lambda items, field: F.array_join(F.transform(F.sort_array(F.collect_list(items)), lambda s: s[field]), "")
    blocks = faulty.groupBy("conv_id", "block").agg(joined(F.struct("place", symbol.alias("symbol")), "symbol").alias("symbols"))
    whole = blocks.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", "symbols"))).alias("blocks"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conv_id, parts in zip(batch["conv_id"], batch["blocks"]):
                parts = parts.as_py()
                edits, given = by_turn("".join(p["symbols"] for p in parts))
                at = 0
                for part in parts:
                    size = len(part["symbols"])
                    yield pa.RecordBatch.from_pydict({
                        "conv_id": pa.array([conv_id.as_py()] * size, batch["conv_id"].type),
                        "block": pa.array([part["block"]] * size, pa.int64()), "place": pa.array(range(1, size + 1), pa.int32()),
                        "symbol": list(part["symbols"]), "edits": edits[at:at + size], "given": given[at:at + size]})
                    at += size

    id_type = turns.schema["conv_id"].dataType.simpleString()
    edited = whole.mapInArrow(run, f"conv_id {id_type}, block long, place int, symbol string, edits string, given string")
    of_symbol = F.pmod(F.conv("symbol", 16, 10).cast("int"), F.lit(4))
    role = lambda g, own: F.when(g == "u", "user").when(g == "a", "assistant").otherwise(own)
    steps = F.arrays_zip(F.split("edits", "").alias("edit"), F.split("given", "").alias("role"))
    stays = F.filter(steps, lambda s: s["edit"] != "D")
    repaired = F.transform(stays, lambda s: F.struct(
        role(s["role"], turns.role).alias("role"), F.when(s["edit"] == "I", "").otherwise(turns.text).alias("text")))
    return turns.join(edited, same_place(turns, edited)).select(
        turns.conv_id, turns.block, turns.place, "turn", "role", "text",
        F.get(F.array(F.lit(None), *map(F.lit, FAULTS)), of_symbol).alias("fault"), "edits", repaired.alias("repaired"))


REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")


class Report:
    """Running totals and digest of one conversation whose turns come in order."""

    def __init__(self) -> None:
        self.faults = dict.fromkeys(FAULTS, 0)
        self.illegal = self.cost = self.turns = 0
        self.first = self.last = self.initial = None
        self.edits: list[str] = []
        self.sha = hashlib.sha256()
        self.between = b""

    def add(self, turn: int | None, role: str, fault: str | None, edits: str, repaired: list[dict]) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1
        if self.initial is not None:
            self.illegal += self.initial + role[:1] not in ("su", "ua", "au")
        self.initial = role[:1]
        if fault:
            self.faults[fault] += 1
        self.cost += 3 * edits.count("I") + 3 * edits.count("R") + 4 * edits.count("D")
        self.cost += 3 if fault == "truncated" and "D" not in edits else 0
        self.edits.append(edits)
        for made in repaired:
            self.sha.update(self.between + f"{made['role']}:{made['text']}".encode())
            self.between = b"\n"

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.edits), self.sha.hexdigest()


def repair_reports(repaired: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_turns`.

    Gives the missing turn numbers (gaps), turns by fault, neighbouring roles out
    of order (illegal), the cost and edits of the repair (audit) and the SHA-256
    of the repaired ``role:text`` lines. Turns stream past in order, so no task
    holds the texts of a conversation.
    """
    order = [F.col("conv_id"), F.col("block").asc_nulls_first(), F.col("place")]
    names = [field.split()[0] for field in REPORT.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, report = None, None
        done: list[tuple] = []

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(["conv_id", *names], row)) for row in done], schema)

        for batch in batches:
            schema = pa.schema([("conv_id", batch["conv_id"].type), *[(n, pa.int64()) for n in names[:6]],
                                *[(n, pa.string()) for n in names[6:]]])
            for own, *turn in zip(*[batch[c].to_pylist() for c in ("conv_id", "turn", "role", "fault", "edits", "repaired")]):
                if report is None or own != conv_id:
                    if report:
                        done.append((conv_id, *report.row()))
                    conv_id, report = own, Report()
                report.add(*turn)
            if done:
                yield rows()
                done = []
        if report:
            done.append((conv_id, *report.row()))
            yield rows()

    id_type = repaired.schema["conv_id"].dataType.simpleString()
    return (repaired.repartition("conv_id").sortWithinPartitions(*order)
            .select("conv_id", "turn", "role", "fault", "edits", "repaired").mapInArrow(run, f"conv_id {id_type}, {REPORT}"))
