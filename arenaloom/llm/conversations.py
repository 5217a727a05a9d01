"""Repair conversations: the cheapest edits that make turns alternate between user and assistant.

A sound conversation may open with a system turn and then alternates user and assistant, ending with the
assistant.  Each turn is kept (K), given another role (R) or deleted (D), and empty turns are inserted (I).
The edits are found by a depth-first branch-and-bound search over one letter for each turn's role and one
for its fault; texts are not part of the search and are joined to its result afterwards.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# What a repair costs.  Blank and repeated turns must be deleted; a truncated turn costs TRUNCATED if it stays.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

# States of the search: nothing said yet, or who spoke last.  From each, what an inserted turn leads to.
NONE, SYSTEM, USER, ASSISTANT = range(4)
INSERTED = {NONE: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
# Turns that may be kept in a state, by the initial of their role.
KEPT = {NONE: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
# Turns to insert at the end, so that the assistant has the last word.
CLOSING = {NONE: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
# A prefix that costs this much more than another can't win: two turns inserted and one deleted make up for any state.
SLACK = 2 * INSERT + DELETE


@lru_cache(maxsize=None)
def _moves(state: int, initial: str, fault: str) -> list[tuple[int, str, int]]:
    """What can be done with a turn in a state, the dearest first: cost, edits and next state."""
    found = [(DELETE, "D", state)]
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        for edits, before in (("", state), ("I", INSERTED[state])):
            cost = extra + INSERT * len(edits)
            found.append((cost + REROLE, edits + "R", INSERTED[before]))
            if initial in KEPT[before]:
                found.append((cost, edits + "K", KEPT[before][initial]))
    return sorted(found, reverse=True)


def _search(initials: str, faults: str, entries: dict[int, tuple[int, str]], last: bool) -> dict[int, tuple[int, str]]:
    """The cheapest (cost, edits) by which each state is reached after these turns, from those before them.

    With ``last``, only the best way to end the conversation is sure to be among them.
    """
    size = len(initials)
    rest = [0] * (size + 1)  # what the turns from here on cost at least
    for i in range(size - 1, -1, -1):
        rest[i] = rest[i + 1] + {"b": DELETE, "d": DELETE, "t": TRUNCATED}.get(faults[i], 0)
    ranked = sorted(edits for _, edits in entries.values())  # a digit stands for the edits before these turns
    stack = [(cost, str(ranked.index(edits)), state, 0) for state, (cost, edits) in entries.items()]
    best = {(0, state): (cost, edits) for cost, edits, state, _ in stack}
    limit = None
    while stack:
        cost, edits, state, i = stack.pop()
        if best[i, state] < (cost, edits) or (limit is not None and cost + rest[i] > limit):
            continue
        if i == size:
            full = cost + (INSERT * len(CLOSING[state]) if last else SLACK)
            limit = full if limit is None else min(limit, full)
            continue
        for more, edit, after in _moves(state, initials[i], faults[i]):
            reached = (cost + more, edits + edit)
            if (i + 1, after) not in best or reached < best[i + 1, after]:
                best[i + 1, after] = reached
                stack.append((*reached, after, i + 1))
    ends = {state: best[size, state] for state in INSERTED if (size, state) in best}
    return {state: (cost, ranked[int(edits[0])] + edits[1:]) for state, (cost, edits) in ends.items()}


def cheapest_edits(initials: str, faults: str, block: int = 16) -> tuple[int, str]:
    """Cost and edits of the cheapest repair; of equally cheap ones, the edits that are first in ASCII order.

    ``initials`` has s, u, a or x (any other role) for each turn, ``faults`` b (blank), d (duplicate),
    t (truncated) or f (fine).  Every edit that comes before a turn is settled with it, so of two ways to
    one state neither's edits begin the other's, and the better one stays better whatever follows.
    Hence a long conversation is searched ``block`` turns at a time, from the best way to each state.
    """
    ways = {NONE: (0, "")}
    for start in range(0, len(initials), block):
        end = start + block
        ways = _search(initials[start:end], faults[start:end], ways, end >= len(initials))
    return min((cost + INSERT * len(CLOSING[state]), edits + CLOSING[state]) for state, (cost, edits) in ways.items())


def _repair(initials: str, faults: str) -> tuple[int, str, str, list[int]]:
    """Cost and edits; for each edit, the initial of the turn's new role (- if deleted) and the turn's place (-1 if inserted)."""
    cost, edits = cheapest_edits(initials, faults)
    state, place, roles, places = NONE, -1, [], []
    for edit in edits:
        place += edit != "I"
        places.append(-1 if edit == "I" else place)
        if edit != "D":
            state = KEPT[state][initials[place]] if edit == "K" else INSERTED[state]
        roles.append("-" if edit == "D" else "-sua"[state])
    return cost, edits, "".join(roles), places


_short_repair = lru_cache(maxsize=100_000)(_repair)  # most conversations are short, and many alike


def _repairs(initials: pd.Series, faults: pd.Series) -> pd.DataFrame:
    found = [(_short_repair if len(i) <= 32 else _repair)(i, f) for i, f in zip(initials, faults, strict=True)]
    return pd.DataFrame(found, columns=["cost", "audit", "roles", "places"])


def _keyed(turns: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns with nulls read as one space, and a checksum that stands for role and text."""
    said = turns.select(
        F.col(conv).alias("conv"),
        F.col(turn).alias("turn"),
        F.coalesce(role, F.lit(" ")).alias("role"),
        F.coalesce(text, F.lit(" ")).alias("text"),
    )
    return said.withColumn("key", F.unhex(F.md5(F.concat(F.md5("role"), "text"))))


def plan_repairs(
    turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that repair it.

    ``gaps`` counts the turn numbers missing between the first and the last; ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault (no text; role and text seen earlier; no full stop,
    exclamation or question mark at the end); ``illegal`` counts neighbours whose roles may not follow each
    other.  ``cost`` and ``audit`` are the price and the initials of the edits, and ``edits`` holds
    what ``repaired_turns`` needs.

    Turns are taken by number, null ones first, and those of one number by role, then by the beginning and
    the checksum of their text.  A null role or text counts as one space, and turns with a null conversation
    id form one conversation.  An empty table gives an empty result.  Of each turn only some 100 bytes are
    brought together by conversation, never its text.
    """
    said = _keyed(turns, conv, turn, role, text)
    initial = F.substring("role", 1, 1)
    narrow = said.select(
        "conv",
        F.struct(F.col("turn").isNotNull(), "turn", "role", F.substring("text", 1, 32), "key").alias("at"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "b")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "t").otherwise("f").alias("fault"),
    ).repartition("conv")
    seen = F.row_number().over(Window.partitionBy("conv", "at.key").orderBy("at")) > 1
    fault = F.when(F.col("seen") & (F.col("fault") != "b"), "d").otherwise(F.col("fault"))
    told = narrow.withColumn("seen", seen).withColumn("fault", fault).groupBy("conv").agg(
        F.array_sort(F.collect_list(F.struct("at", "seen", "initial", "fault"))).alias("turns")
    )
    repairs = F.pandas_udf(_repairs, "cost bigint, audit string, roles string, places array<int>")
    told = told.select(
        "conv",
        F.col("turns.at.turn").alias("numbers"),
        F.col("turns.at.key").alias("keys"),
        F.array_join("turns.initial", "").alias("initials"),
        F.array_join("turns.fault", "").alias("faults"),
    ).withColumn("repair", repairs("initials", "faults"))
    numbers = F.array_compact("numbers")
    gaps = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))
    key_of = F.transform("repair.places", lambda i: F.when(i >= 0, F.get("keys", i)))
    letters = [F.split(F.col(f"repair.{c}"), "").alias(c) for c in ("audit", "roles")]
    return told.select(
        F.col("conv").alias(conv),
        F.coalesce(gaps, F.lit(0)).cast("bigint").alias("gaps"),
        *[F.regexp_count("faults", F.lit(k[0])).cast("bigint").alias(k) for k in ("blank", "duplicate", "truncated")],
        F.regexp_count("initials", F.lit("(?=..)(?!su|ua|au).")).cast("bigint").alias("illegal"),
        "repair.cost",
        "repair.audit",
        F.arrays_zip(*letters, key_of.alias("key")).alias("edits"),
    )


def repaired_turns(
    turns: DataFrame, plans: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The repaired conversations: one row per turn with its ``place``, ``edit``, ``role`` and ``text``.

    ``plans`` is the result of ``plan_repairs`` for these turns.  Places ascend within a conversation and
    leave out deleted turns.  Inserted turns have an empty text.
    """
    said = _keyed(turns, conv, turn, role, text).groupBy("conv", "key").agg(F.first("role").alias("old"), F.first("text").alias("text"))
    edits = plans.select(F.col(conv).alias("id"), F.posexplode("edits").alias("place", "e")).where("e.audit != 'D'")
    rows = edits.join(said, edits.id.eqNullSafe(said.conv) & (edits["e.key"] == said.key), "left")
    new = F.when(F.col("e.roles") == "u", "user").otherwise("assistant")
    return rows.select(
        F.col("id").alias(conv),
        "place",
        F.col("e.audit").alias("edit"),
        F.when(F.col("e.audit") == "K", F.col("old")).otherwise(new).alias(role),
        F.coalesce("text", F.lit("")).alias(text),
    )
