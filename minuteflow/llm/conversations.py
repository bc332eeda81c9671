"""Repair of chat logs whose turns were lost, doubled, cut short or given to the wrong speaker.

A repaired conversation alternates user and assistant, ends with the assistant and may open with a system turn.
Four edits lead there: Keep (cost 0), Rerole to user or assistant (1), Delete (2) and Insert an empty user or
assistant turn (5).  Blank and repeated turns must go; a turn that breaks off costs 5 more if it stays.  The cheapest
edits win, and of equally cheap ones the first in the alphabet of their initials.

What a turn can cost depends only on its role and fault, so equal neighbours are counted as one run.  One turn is a 4 x 4
matrix of costs between the states of the pattern, and a run is a power of it in min-plus arithmetic, built from
powers of two that are kept for later runs.  Costs are carried from the end to the start; the edits are then read off
from the start, half by half of each run.

A conversation's texts pass through one task in order, as the digest of the repaired text demands, but are never
held together: memory grows by one byte a turn of the longest conversation.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minuteflow.config import ship_package
from minuteflow.llm.text import SPACES

REROLE, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5
BLANK, REPEATED, BROKEN = 1, 2, 3
NEVER = 1 << 60

# States of the pattern: nothing yet, after system, after user, after assistant.  Each takes a role to the next one.
STATES = range(4)
NEXT = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
FILLER = [next(r for r in roles if r != "s") for roles in NEXT]
ENDS = (0, 3)
ROLE_NAMES = {"s": "system", "u": "user", "a": "assistant"}


def _choices(symbol: str, state: int):
    """(initial, cost, next state, turns consumed) of each edit at one turn, in alphabetical order.

    A symbol is the turn's role initial, in upper case if it breaks off, `-` for other roles and `x` if it must go.
    """
    yield "D", DELETE, state, 1
    yield "I", INSERT, NEXT[state][FILLER[state]], 0
    if symbol != "x":
        extra = CUT_SHORT if symbol.isupper() or symbol == "=" else 0
        if symbol.lower() in NEXT[state]:
            yield "K", extra, NEXT[state][symbol.lower()], 1
        yield "R", REROLE + extra, NEXT[state][FILLER[state]], 1


def _after_inserts(costs) -> list[int]:
    """Costs to go when any number of turns may be inserted first."""
    out = list(costs)
    for _ in STATES:
        out = [min(out[s], INSERT + out[NEXT[s][FILLER[s]]]) for s in STATES]
    return out


@lru_cache(1 << 12)
def _power(symbol: str, k: int) -> tuple[tuple[int, ...], ...]:
    """Least cost from each state to each other one over 2**k turns of one symbol."""
    if k:
        half = _power(symbol, k - 1)
        return tuple(tuple(min(half[a][m] + half[m][b] for m in STATES) for b in STATES) for a in STATES)
    columns = []
    for end in STATES:
        togo = [NEVER if s != end else 0 for s in STATES]
        columns.append(_after_inserts([min(cost + togo[to] for _, cost, to, used in _choices(symbol, s) if used)
                                       for s in STATES]))
    return tuple(tuple(min(columns[b][a], NEVER) for b in STATES) for a in STATES)


def _before(matrix, togo) -> tuple[int, ...]:
    return tuple(min(matrix[a][b] + togo[b] for b in STATES) for a in STATES)


def _levelled(togo) -> tuple[int, ...]:
    least = min(togo)
    return tuple(min(t - least, NEVER) for t in togo)


@lru_cache(1 << 14)
def _edits(symbol: str, k: int, state: int, togo: tuple[int, ...]) -> tuple[str, int]:
    """Edits of 2**k turns of one symbol from a state, given the costs to go after them; and the state they lead to."""
    if k:
        first, state = _edits(symbol, k - 1, state, _levelled(_before(_power(symbol, k - 1), togo)))
        second, state = _edits(symbol, k - 1, state, togo)
        return first + second, state
    here, done = _before(_power(symbol, 0), togo), ""
    while True:
        for initial, cost, to, used in _choices(symbol, state):
            if cost + (togo if used else here)[to] == here[state]:
                done, state = done + initial, to
                break
        if used:
            return done, state


@lru_cache(1 << 14)
def cheapest_edits(runs: tuple[tuple[str, int], ...]) -> tuple[int, str]:
    """Cost and initials of the cheapest edits of a conversation given as runs (symbol, number of turns)."""
    togo = tuple(_after_inserts([0 if s in ENDS else NEVER for s in STATES]))
    steps = []
    for symbol, count in reversed(runs):
        for k in range(count.bit_length()):
            if count >> k & 1:
                steps.append((symbol, k, _levelled(togo)))
                togo = _before(_power(symbol, k), togo)
    state, audit = 0, []
    for symbol, k, after in reversed(steps):
        part, state = _edits(symbol, k, state, after)
        audit.append(part)
    while state not in ENDS:
        audit.append("I")
        state = NEXT[state][FILLER[state]]
    return togo[0], "".join(audit)


class _Conversation:
    """What is known of one conversation while its turns pass by in order."""

    def __init__(self) -> None:
        self.faults = [0, 0, 0, 0]
        self.illegal = self.turns = 0
        self.low = self.high = self.role = None
        self.runs: list[list] = []

    def add(self, turn: int | None, role: str, fault: int) -> None:
        self.faults[fault] += 1
        if self.role is not None and self.role + role not in ("su", "ua", "au"):
            self.illegal += 1
        self.role = role
        if turn is not None and turn != self.high:
            self.turns += 1
            self.low, self.high = turn if self.low is None else self.low, turn
        if fault in (BLANK, REPEATED):
            symbol = "x"
        elif role in ROLE_NAMES:
            symbol = role.upper() if fault == BROKEN else role
        else:
            symbol = "=" if fault == BROKEN else "-"
        if self.runs and self.runs[-1][0] == symbol:
            self.runs[-1][1] += 1
        else:
            self.runs.append([symbol, 1])

    def report(self) -> tuple:
        gaps = 0 if self.high is None else self.high - self.low + 1 - self.turns
        cost, audit = cheapest_edits(tuple(map(tuple, self.runs)))
        return gaps, *self.faults[1:], self.illegal, cost, audit


class _Repaired:
    """Digest of a repaired conversation, fed with its turns in order."""

    def __init__(self, audit: str) -> None:
        self.audit, self.at, self.state = audit, 0, 0
        self.digest = hashlib.sha256()
        self.between = b""

    def _write(self, role: bytes, text: bytes) -> None:
        self.digest.update(self.between + role + b":" + text)
        self.between = b"\n"

    def _fill(self, text: bytes = b"") -> None:
        role = FILLER[self.state]
        self._write(ROLE_NAMES[role].encode(), text)
        self.state = NEXT[self.state][role]

    def _insert(self) -> None:
        while self.audit[self.at : self.at + 1] == "I":
            self._fill()
            self.at += 1

    def add(self, role: bytes, text: bytes) -> None:
        self._insert()
        edit = self.audit[self.at]
        self.at += 1
        if edit == "K":
            self._write(role, text)
            self.state = NEXT[self.state][role[:1].decode()]
        elif edit == "R":
            self._fill(text)

    def close(self) -> str:
        self._insert()
        return self.digest.hexdigest()


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _reports(batches):
    """One record per conversation from its turns (role initial and fault) in order."""
    current, key = None, None
    for batch in batches:
        done = []
        for conv_id, turn, role, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "fault"))):
            if current is None or conv_id != key:
                if current is not None:
                    done.append((key, *current.report()))
                current, key = _Conversation(), conv_id
            if fault is not None:
                current.add(turn, role, fault)
        yield _table(done, batch.schema.field("conv_id").type, [pa.int64()] * 6 + [pa.string()], [*COUNTS, "audit"])
    if current is not None:
        yield _table([(key, *current.report())], batch.schema.field("conv_id").type,
                     [pa.int64()] * 6 + [pa.string()], [*COUNTS, "audit"])


def _with_digests(batches):
    """Each conversation's record with the digest of its repaired text, from the record followed by its turns in order."""
    record, current = None, None
    types, names = [pa.int64()] * 6 + [pa.string()] * 2, [*COUNTS, "audit", "repaired_sha256"]
    for batch in batches:
        done = []
        for conv_id, report, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "report", "role", "text"))):
            if report is None:
                current.add(role, text)
                continue
            if current is not None:
                done.append((*record, current.close()))
            record, current = (conv_id, *report.values()), _Repaired(report["audit"])
        yield _table(done, batch.schema.field("conv_id").type, types, names)
    if current is not None:
        yield _table([(*record, current.close())], batch.schema.field("conv_id").type, types, names)


def _table(rows: list[tuple], key: pa.DataType, types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * (1 + len(types))
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [key, *types])], ["conv_id", *names])


def repair(turns: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and the digest of the repaired text.

    `turns` has conv_id, turn, role and text.  Turns are taken by number, null first; of equal numbers, by role, the
    text's first characters and its digest.  `known` may name conversations (conv_id) to report even if no turn is left.

    * gaps: turn numbers missing between the first and the last one;
    * blank, duplicate, truncated: turns without a word, with role and text of an earlier turn, and whose last visible
      character is none of `.!?`; a turn counts once, for the first fault that fits;
    * illegal: neighbours other than system-user, user-assistant and assistant-user, by the roles' initials;
    * cost and audit: the cheapest edits and their initials in order;
    * repaired_sha256: digest of the repaired turns as `role:text` lines.

    A null role or text counts as empty; an empty role matches no speaker.  Turns with a null conv_id form one
    conversation.  Repeated rows are repeated turns.  An empty table gives no rows.  Further columns are ignored.
    """
    ship_package(turns.sparkSession)
    key, counts = turns.schema["conv_id"].dataType.simpleString(), ", ".join(f"{c} long" for c in COUNTS)
    order = [F.col("turn").asc_nulls_first(), "role", "head", "digest"]
    plain = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                         F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    plain = plain.select("*", F.substring("text", 1, 32).alias("head"), F.md5("text").alias("digest"))

    # Faults move no texts, and repeats are sought apart for each text, so a long conversation spreads over tasks.
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "head", "digest").orderBy(order[0])) > 1
    visible = F.btrim("text", F.lit(SPACES))
    fault = (F.when(F.col("visible") == "", BLANK).when(seen, REPEATED)
             .when(~F.col("visible").isin(".", "!", "?"), BROKEN).otherwise(0))
    light = (plain.select("conv_id", "turn", "role", "head", "digest", F.substring(visible, -1, 1).alias("visible"))
             .select("conv_id", "turn", "role", "head", "digest", fault.alias("fault")))
    if known is not None:
        light = light.unionByName(known.select("conv_id").distinct(), allowMissingColumns=True)
    reports = (light.repartition("conv_id").sortWithinPartitions("conv_id", *order)
               .select("conv_id", "turn", F.substring("role", 1, 1).alias("role"), "fault")
               .mapInArrow(_reports, f"conv_id {key}, {counts}, audit string"))

    # The record stands before the conversation's turns, so one pass in order applies its edits.
    records = reports.select("conv_id", F.struct(*COUNTS, "audit").alias("report"))
    return (plain.unionByName(records, allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("report").isNull(), *order)
            .select("conv_id", "report", F.col("role").cast("binary").alias("role"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(_with_digests, f"conv_id {key}, {counts}, audit string, repaired_sha256 string"))
