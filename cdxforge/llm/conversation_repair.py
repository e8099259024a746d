"""Repair the structure of conversations at the lowest cost.

A repaired conversation is empty, or an optional system turn followed by pairs of a user's
and an assistant's turn.  Each turn is kept, given another role or deleted, and turns without
text may be inserted.  Of all cheapest repairs, the one counts whose letters (D delete, I insert,
K keep, R other role) come first in ASCII order.

Each step through a conversation has one integer as its weight: its cost in the high digits, its
letters in two low digits that belong to the turn, with zeros after them.  The letters of a turn
end with D, K or R, which no other letters follow, so that sums of weights compare as (cost, letters)
do and a plain minimum over the turns decides everything.  More than one insertion in a row never pays:
two could be left out, or the system turn alone before them deleted for less.
"""

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdxforge.llm.storage import map_arrow

SPACES = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
LEGAL = {"su", "ua", "au"}
LETTERS = " DIKR"
DIGIT = 3  # bits of a letter
# Turns whose letters share one integer; it keeps long conversations from needing ever longer ones.
BLOCK = 128

# What a conversation may go on with: nothing yet, after system, after user, after assistant.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
FINAL = (0, 3)

SCHEMA = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "messages array<struct<role: string, text: string>>"
)


@lru_cache(maxsize=None)
def _steps(initial: str, fault: str) -> list[tuple[int, int, int, int]]:
    """(state before, state after, cost, letters) of every edit of one turn."""
    found = [(q, q, DELETE, LETTERS.index("D") << DIGIT) for q in range(len(NEXT))]
    if fault in ("blank", "duplicate"):
        return found
    extra = TRUNCATED if fault == "truncated" else 0
    for before in range(len(NEXT)):
        inserted = [(NEXT[before][r], INSERT) for r in ROLES if r in NEXT[before]]
        for state, cost in [(before, 0), *inserted]:
            for role, after in NEXT[state].items():
                edits = [("K", 0)] * (role == initial) + [("R", REROLE)] * (role in ROLES)
                for letter, price in edits:
                    code = LETTERS.index(letter)
                    digits = LETTERS.index("I") << DIGIT | code if cost else code << DIGIT
                    found.append((before, after, cost + price + extra, digits))
    return found


def _block(turns: tuple[tuple[str, str], ...], ends: list[tuple[int, int] | None]) -> list[tuple[int, str, int] | None]:
    """For each state before ``turns``: (cost to the end of the conversation, letters of these turns, state after them).

    ``ends`` has the cost and the rank of the remaining letters for each state after them.
    """
    width = 2 * DIGIT * len(turns) + 2 * DIGIT
    best = [None if e is None else (e[0] << width) + (e[1] << DIGIT) + state for state, e in enumerate(ends)]
    for place, turn in enumerate(reversed(turns), 1):
        new: list[int | None] = [None] * len(NEXT)
        for before, after, cost, digits in _steps(*turn):
            if best[after] is not None:
                total = best[after] + (cost << width) + (digits << 2 * DIGIT * place)
                if new[before] is None or total < new[before]:
                    new[before] = total
        best = new
    found = []
    for total in best:
        if total is None:
            found.append(None)
            continue
        codes = (LETTERS[total >> at & 7] for at in range(width - DIGIT, DIGIT, -DIGIT))
        found.append((total >> width, "".join(codes).replace(" ", ""), total & 7))
    return found


@lru_cache(maxsize=50_000)
def cheapest_edits(turns: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    """(cost, letters) of the best repair of ``turns``, each a role's initial and a fault or ''."""
    ends: list[tuple[int, int] | None] = [None] * len(NEXT)
    last = {state: "" for state in FINAL} | {2: "I"}
    order = sorted(set(last.values()))
    for state, letters in last.items():
        ends[state] = (INSERT * len(letters), order.index(letters))
    blocks = []
    for start in reversed(range(0, len(turns), BLOCK)):
        found = _block(turns[start : start + BLOCK], ends)
        blocks.append(found)
        # Letters of later blocks only matter by their order.
        keys = [None if f is None else (f[1].ljust(2 * BLOCK), ends[f[2]][1]) for f in found]
        order = sorted({k for k in keys if k is not None})
        ends = [None if f is None else (f[0], order.index(k)) for f, k in zip(found, keys)]
    state, letters = 0, []
    for found in reversed(blocks):
        _, part, state = found[state]
        letters.append(part)
    return ends[0][0], "".join(letters) + last[state]


def _repair(turns: list[dict]) -> dict:
    """Faults and the repaired messages of one conversation, whose turns come in order."""
    seen, shape = set(), []
    for turn in turns:
        role, text = turn["role"] or "", turn["text"] or ""
        body = text.rstrip(SPACES)
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated"
        seen.add((role, text))
        shape.append((role[:1], fault))
    cost, audit = cheapest_edits(tuple(shape))
    messages, state, left = [], 0, iter(turns)
    for letter in audit:
        turn = {"role": None, "text": ""} if letter == "I" else next(left)
        if letter == "D":
            continue
        # Only a system turn that is kept leaves a choice: it comes first.
        initial = "s" if letter == "K" and turn["role"][0] == "s" else next(r for r in NEXT[state] if r in ROLES)
        state = NEXT[state][initial]
        messages.append({"role": turn["role"] if letter == "K" else ROLES[initial], "text": turn["text"] or ""})
    numbers = {t["turn"] for t in turns} - {None}
    faults = [fault for _, fault in shape]
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(a[0] + b[0] not in LEGAL for a, b in zip(shape, shape[1:])),
        "cost": cost,
        "audit": audit,
        "messages": messages,
    }


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    message = pa.struct([("role", pa.string()), ("text", pa.string())])
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([("conv_id", pa.int64()), *[(n, pa.int64()) for n in names], ("audit", pa.string()), ("messages", pa.list_(message))])
    for batch in batches:
        rows = [{"conv_id": row["conv_id"]} | _repair(row["turns"]) for row in batch.to_pylist()]
        yield pa.RecordBatch.from_pylist(rows, schema)


def repair(conversations: DataFrame) -> DataFrame:
    """The faults, the cheapest repair and the repaired ``messages`` of every conversation (conv_id, turn, role, text).

    Turns come in order of ``turn``, those without one first, equals by role and text.  A turn has one fault
    at most: blank, duplicate (role and text were there before) or truncated (does not end with '.', '!' or '?');
    the first two are always deleted.  ``gaps`` counts missing turn numbers, ``illegal`` neighbours that may not
    follow each other.  Null roles and texts count as empty, and a role that is none of system, user and assistant
    cannot be kept.  Turns without conv_id are one conversation; other columns are left out.  A conversation is
    one row of the result, so it has to fit in one.
    """
    turn = F.struct(*[F.col(name).cast(kind).alias(name) for name, kind in (("turn", "long"), ("role", "string"), ("text", "string"))])
    whole = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return map_arrow(whole, _repaired, SCHEMA)
