"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is an optional system turn and then user and assistant turns in
alternation, or nothing.  The repair is the cheapest list of edits that gets there, found
by iterative-deepening A*: a depth-first search tries edits in alphabetical order under a
cost bound, and the bound rises to the lowest cost that exceeded it until a list fits.  The
first one found is the result, so of equally cheap ones the alphabetically first.

Every state that failed (a turn and the role before it) keeps the cost that it proved
necessary, for later visits.  Long conversations are searched stretch by stretch, first from
the end to learn what each rest costs, then from the start; so the work grows with their length.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
#: What edits cost; a turn that is cut off adds TRUNCATED unless it is deleted.
COST = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
TRUNCATED = 5
#: Turns of a stretch.
STRIDE = 32
USER, ASSISTANT = "user", "assistant"
#: What stands before: nothing, a system turn, a user turn, an assistant turn.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The role that has to come next, and what then stands before.
_NEXT = {_NOTHING: (USER, _USER), _SYSTEM: (USER, _USER), _USER: (ASSISTANT, _ASSISTANT), _ASSISTANT: (USER, _USER)}
_BLANKS = " \t\n\v\f\r"
FAULTS = ("blank", "duplicate", "truncated")
TURN = pa.struct([("role", pa.string()), ("text", pa.string())])


def first_faults(turns: Sequence[tuple[str, str]]) -> list[str]:
    """The first fault of each turn (role, text), or an empty string."""
    seen, faults = set(), []
    for turn in turns:
        text = turn[1].rstrip(_BLANKS)
        faults.append("blank" if not text else "duplicate" if turn in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return faults


def _code(role: str, fault: str) -> str:
    """A turn as the search sees it: the role's initial if a turn may keep it, as a capital
    letter if the turn is cut off, and "-" if the turn has to go."""
    if fault in ("blank", "duplicate"):
        return "-"
    initial = role[0] if role[:1] and role[0] in "sua" else "x"
    return initial.upper() if fault else initial


@functools.cache
def _edits(code: str, before: int) -> list[tuple[str, int, int, int]]:
    """(edit, cost, turns used, what then stands before), alphabetically, for a turn or the end."""
    role, after = _NEXT[before]
    found = [(INSERT, COST[INSERT], 0, after)]
    if code:
        found.append((DELETE, COST[DELETE], 1, before))
    if code and code != "-":
        extra = TRUNCATED if code.isupper() else 0
        found.append((REROLE, COST[REROLE] + extra, 1, after))
        if code.lower() == role[0]:
            found.append((KEEP, COST[KEEP] + extra, 1, after))
        elif code.lower() == "s" and before == _NOTHING:
            found.append((KEEP, COST[KEEP] + extra, 1, _SYSTEM))
    return sorted(found)


class Search:
    """The search over one conversation, given as the codes of its turns."""

    def __init__(self, codes: str):
        self.codes = codes
        #: Per turn and what stands before it, the cost that the rest needs at least.
        self.least = [0] * 4 * (len(codes) + 1)

    def _within(self, start: int, goal: int, bound: int) -> tuple[int, str] | None:
        """From a state, the alphabetically first edits up to turn ``goal`` with which the whole rest
        costs up to ``bound``, and the state that they reach."""
        path: list[str] = []
        open_states = [(start, bound, 0)]
        while open_states:
            state, left, tried = open_states.pop()
            at, before = divmod(state, 4)
            if at == goal and (at < len(self.codes) or before in (_NOTHING, _ASSISTANT)):
                return state, "".join(path)
            edits = _edits(self.codes[at : at + 1], before)
            for i in range(tried, len(edits)):
                edit, cost, used, after = edits[i]
                rest = 4 * (at + used) + after
                if cost + self.least[rest] <= left:
                    open_states += [(state, left, i + 1), (rest, left - cost, 0)]
                    path.append(edit)
                    break
            else:
                self.least[state] = max(self.least[state], min(c + self.least[4 * (at + u) + a] for _, c, u, a in edits))
                if path:
                    path.pop()
        return None

    def _cheapest(self, start: int, goal: int) -> tuple[int, str]:
        while (found := self._within(start, goal, self.least[start])) is None:
            pass
        return found

    def edits(self) -> tuple[int, str]:
        """The lowest cost and its alphabetically first edits."""
        goals = list(range(len(self.codes), 0, -STRIDE)) or [0]
        for start, goal in zip([*goals[1:], 0], goals):
            rest = min(self.least[4 * goal : 4 * goal + 4])
            for at in range(goal - 1, start - 1, -1):  # turns with a fault cost as much as a deletion
                rest += 0 if self.codes[at].islower() else COST[DELETE]
                self.least[4 * at : 4 * at + 4] = [rest] * 4
            for before in range(4):
                self._cheapest(4 * start + before, goal)
        state, path = 0, []
        for goal in reversed(goals):
            state, part = self._cheapest(state, goal)
            path.append(part)
        return self.least[0], "".join(path)


@functools.lru_cache(1 << 16)
def cheapest_edits(codes: str) -> tuple[int, str]:
    return Search(codes).edits()


def apply_edits(turns: Sequence[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The repaired conversation; inserted turns are empty."""
    repaired: list[tuple[str, str]] = []
    rest = iter(turns)
    before = _NOTHING
    for edit in edits:
        turn = next(rest) if edit != INSERT else ("", "")
        if edit == DELETE:
            continue
        role, after = _NEXT[before]
        if edit == KEEP:
            role = turn[0]
            after = _SYSTEM if role[0] == "s" else after
        repaired.append((role, turn[1]))
        before = after
    return repaired


def repair(rows: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation of ``rows`` (key, turn, role, text): how many turn numbers are
    missing between the lowest and the highest (gaps), turns by first fault (blank, duplicate,
    truncated), neighbours whose roles may not follow each other (illegal), the cost and initials
    of the edits (audit), and the repaired turns.

    Turns come in the order of ``turn``, nulls first, equal ones by role and text.  A null role
    or text is one space, and no row is dropped for a null key.  A conversation is read whole by
    one task, as a training example is; no conversation meets another."""
    schema = f"key {rows.schema[key].dataType.simpleString()}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired array<struct<role: string, text: string>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for rows in batch.column(1).to_pylist():
                turns = [(r["role"], r["text"]) for r in rows]
                faults = first_faults(turns)
                pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
                cost, audit = cheapest_edits("".join(_code(role, fault) for (role, _), fault in zip(turns, faults)))
                numbers = {r["turn"] for r in rows} - {None}
                gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
                repaired = [{"role": r, "text": t} for r, t in apply_edits(turns, audit)]
                found.append((gaps, *(faults.count(f) for f in FAULTS), sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, repaired))
            types = [pa.int64()] * 6 + [pa.string(), pa.list_(TURN)]
            columns = [pa.array(values, kind) for values, kind in zip(zip(*found), types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["key", "gaps", *FAULTS, "illegal", "cost", "audit", "repaired"])

    space = F.lit(" ")
    turn = F.struct(F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    whole = rows.groupBy(F.col(key).alias("key")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return whole.mapInArrow(run, schema).withColumnRenamed("key", key)
