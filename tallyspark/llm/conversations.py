"""Repair the structure of conversations at the least cost of edits.

A repaired conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn.  Every turn is kept (K), given another role (R) or deleted (D), and
empty turns can be inserted (I) anywhere.  All cheapest repairs of a conversation are
shortest paths through a lattice of *(turns read, what the last written turn was)*.

The paths are found with an auction: every node has a price, a path grows from the start
along arcs whose cost equals the difference of their nodes' prices, and where there is none
the last node's price rises to the least that any arc asks and the path draws back.
At the end every arc of every shortest path is tight, that is, costs exactly that difference,
so following the first tight arc in alphabetical order gives the repair whose letters come first.

Long conversations are cut into stretches of ``STRETCH`` turns, solved from the last to the
first: the prices at the end of a stretch are then known, and time grows with the number of turns
and not with its square.  Equal stretches are solved once.

Turns are ordered by turn number (null first), role and text.  A null role or text counts as one
space; a row in which both are null is no turn, and a conversation without turns gets an
empty result.  A null conversation id is a conversation of its own.  An empty table gives
an empty result, and other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP_TRUNCATED, RE_ROLE, DELETE, INSERT = 5, 1, 2, 5
STRETCH = 16

#: What the last written turn was: nothing, a system, user or assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_INITIAL = {SYSTEM: "s", USER: "u", ASSISTANT: "a"}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The cost of ending after each of the four, and the insertions that this takes.
_ENDS = (0, 2 * INSERT, INSERT, 0), ("", "II", "I", "")
_ALLOWED = {"su", "ua", "au"}

BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt."
_RESULT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)
_SCHEMA = pa.schema([(column.split()[0], pa.string() if column.endswith("string") else pa.int64()) for column in _RESULT.split(", ")])


def turn_fault(text: Column, copy: Column) -> Column:
    """The first fault of a turn as a letter; ``copy`` numbers the turns of equal role and text from 1."""
    last = F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    return (
        F.when(last == "", BLANK).when(copy > 1, DUPLICATE).when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    )


def _arcs(turns: str, at: int, state: int) -> Iterator[tuple[str, int, tuple[int, int]]]:
    """Letter, cost and end of each arc of a node, in alphabetical order.

    ``turns`` holds two letters for each turn: its role's initial and its fault.
    """
    initial, fault = turns[2 * at : 2 * at + 2]
    after = _NEXT[state]
    yield "D", DELETE, (at + 1, state)
    yield "I", INSERT, (at, after)
    if fault in (BLANK, DUPLICATE):
        return
    extra = KEEP_TRUNCATED if fault == TRUNCATED else 0
    if initial == _INITIAL[after]:
        yield "K", extra, (at + 1, after)
    elif initial == "s" and state == NOTHING:
        yield "K", extra, (at + 1, SYSTEM)
    yield "R", RE_ROLE + extra, (at + 1, after)


@lru_cache(maxsize=50_000)
def solve_stretch(turns: str, ahead: tuple[int, ...]) -> tuple[tuple[int, str, int], ...]:
    """For each state before ``turns``: the least cost to the end, the letters, and the state after.

    ``ahead`` has the least cost from each state after these turns to the conversation's end.
    """
    n = len(turns) // 2
    price = {(n, state): cost for state, cost in enumerate(ahead)}  # all others start at 0, below any true cost
    arcs: dict[tuple[int, int], list[tuple[str, int, tuple[int, int]]]] = {}
    solved = []
    for state in range(4):
        path = [(0, state)]
        while path[-1][0] < n:
            node = path[-1]
            if node not in arcs:
                arcs[node] = list(_arcs(turns, *node))
            asked, end = min(((cost + price.get(end, 0), end) for _, cost, end in arcs[node]), key=itemgetter(0))
            if price.get(node, 0) < asked:
                price[node] = asked
                if len(path) > 1:
                    path.pop()
            else:
                path.append(end)
        node, letters = (0, state), []
        while node[0] < n:
            letter, node = next((letter, end) for letter, cost, end in arcs[node] if cost + price.get(end, 0) == price.get(node, 0))
            letters.append(letter)
        solved.append((price.get((0, state), 0), "".join(letters), node[1]))
    return tuple(solved)


def cheapest_edits(turns: str) -> tuple[int, str]:
    """The least cost of repairing ``turns`` (see ``_arcs``), and the alphabetically first edits of that cost."""
    ahead, tails = _ENDS
    stretches = []
    for at in reversed(range(0, len(turns), 2 * STRETCH)):
        base = min(ahead)  # equal stretches at different distances from the end share one solution
        solved = solve_stretch(turns[at : at + 2 * STRETCH], tuple(cost - base for cost in ahead))
        ahead = tuple(base + cost for cost, _, _ in solved)
        stretches.append(solved)
    state, edits = NOTHING, []
    for solved in reversed(stretches):
        _, letters, state = solved[state]
        edits.append(letters)
    return ahead[NOTHING], "".join(edits) + tails[state]


def repaired_turns(turns: Iterable[tuple[str, str]], edits: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn after ``edits``."""
    turns, state = iter(turns), NOTHING
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        state = SYSTEM if edit == "K" and state == NOTHING and role[0] == "s" else _NEXT[state]
        yield (role if edit == "K" else ROLES[state]), text


def _repair(conv_id: int | None, rows: Iterable[tuple]) -> tuple:
    """The result row of one conversation from its (conv_id, again, turn, role, fault, text) rows.

    They come twice in the same order, first without their texts: an early edit can depend on the last turn.
    """
    codes, numbers = [], 0
    first = last = None
    passes = groupby(rows, key=itemgetter(1))
    for _, _, turn, role, fault, _ in next(passes)[1]:
        if fault is None:
            continue
        codes.append((role[:1] or " ") + fault)
        if turn is not None and turn != last:
            first = turn if first is None else first
            last, numbers = turn, numbers + 1
    turns = "".join(codes)
    cost, edits = cheapest_edits(turns)
    texts = ((role, text) for _, _, _, role, fault, text in next(passes)[1] if fault)
    digest = hashlib.sha256()
    for i, (role, text) in enumerate(repaired_turns(texts, edits)):
        digest.update(f"{'\n' if i else ''}{role}:{text}".encode())
    initials, faults = turns[::2], turns[1::2]
    illegal = sum(a + b not in _ALLOWED for a, b in zip(initials, initials[1:], strict=False))
    gaps = 0 if first is None else last - first + 1 - numbers
    return (conv_id, gaps, *(faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)), illegal, cost, edits, digest.hexdigest())


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Find the faults of every conversation of ``turns`` (conv_id, turn, role, text) and its cheapest repair.

    Returns one row per conv_id: ``gaps`` in the turn numbers; how many turns are ``blank``, are a ``duplicate``
    of an earlier one or end ``truncated``; ``illegal`` pairs of neighbouring roles; the ``cost`` and letters
    (``audit``) of the repair; and the sha256 of the repaired turns, each as role:text, joined by line feeds.

    All turns of a conversation meet in one task, since its edits are one string and its digest is taken over the
    whole repaired text.  That task reads them as a sorted stream and keeps two letters for each in memory; Spark sorts, and spills, the texts.
    """
    turn, real = F.col("turn").asc_nulls_first(), F.col("role").isNotNull() | F.col("text").isNotNull()
    clean = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.when(real, F.coalesce("role", F.lit(" "))).alias("role"),
        F.when(real, F.coalesce("text", F.lit(" "))).alias("text"),
    ).repartition("conv_id")
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(turn))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(turn, "role", "text"))
    fault = F.when(F.col("role").isNotNull(), turn_fault(F.col("text"), F.col("copy")))
    judged = clean.withColumn("copy", copy).withColumn("fault", fault).withColumn("place", place)
    once, again = (F.struct(F.lit(x).alias("again"), text.alias("text")) for x, text in ((False, F.lit(None).cast("string")), (True, F.col("text"))))
    twice = judged.select("conv_id", "turn", "role", "fault", "place", F.explode(F.array(once, again)).alias("pass"))
    ordered = twice.select("conv_id", "pass.again", "turn", "role", "fault", "pass.text", "place").sortWithinPartitions("conv_id", "again", "place")

    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repaired = (_repair(conv_id, rows) for conv_id, rows in groupby(_rows(batches), key=itemgetter(0)))
        while done := list(islice(repaired, 1000)):
            columns = zip(zip(*done, strict=True), _SCHEMA, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in columns], schema=_SCHEMA)

    return ordered.drop("place").mapInArrow(repair, _RESULT)
