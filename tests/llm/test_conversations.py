"""Conversation repair against all edits tried one by one, and odd rows.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from tallyspark.llm import conversations as conv

SPACE = " \t\n\v\f\r"


def plain_repair(turns):
    """The cheapest edits by trying them in order of cost and letters; turns are (role initial, fault)."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, edits, at, roles = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if not re.fullmatch("s?(ua)*u?", roles) or cost > 60:
            continue
        heapq.heappush(heap, (cost + 5, edits + "I", at, roles + "u"))
        heapq.heappush(heap, (cost + 5, edits + "I", at, roles + "a"))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, roles))
            if fault in "t.":
                extra = 5 * (fault == "t")
                heapq.heappush(heap, (cost + extra, edits + "K", at + 1, roles + role))
                heapq.heappush(heap, (cost + extra + 1, edits + "R", at + 1, roles + "u"))
                heapq.heappush(heap, (cost + extra + 1, edits + "R", at + 1, roles + "a"))


def test_edits_are_the_first_of_the_cheapest(monkeypatch):
    rng = random.Random(3)
    for stretch in (1, 2, conv.STRETCH):
        monkeypatch.setattr(conv, "STRETCH", stretch)
        for _ in range(150):
            turns = [(rng.choice("uuuaaas x"), rng.choice("......tbd")) for _ in range(rng.randint(0, 6))]
            assert conv.cheapest_edits("".join(map("".join, turns))) == plain_repair(turns)


def test_long_conversations_take_time_in_proportion():
    cost, edits = conv.cheapest_edits("u.u.a." * 60_000)
    assert (cost, edits) == (90_000, "KRRRKK" * 30_000)  # three new roles for every six turns


def faults(turns):
    """Expected counts of a conversation whose (turn, role, text) rows are in order."""
    seen, found = set(), []
    for _, role, text in turns:
        bare = text.strip(SPACE)
        found.append("b" if not bare else "d" if (role, text) in seen else "." if bare[-1] in ".!?" else "t")
        seen.add((role, text))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:], strict=False)]
    return gaps, *(found.count(f) for f in "bdt"), sum(p not in ("su", "ua", "au") for p in pairs), found


@pytest.mark.parametrize("partitions", [1, 5])
def test_conversations_of_every_kind(spark, partitions):
    rng, rows, want = random.Random(8), [], {}
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", "Yes. ", "é", "end. ", "a.\nb"]
    for conv_id in [*range(60), None]:
        turns = [(rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "system", " "]), rng.choice(texts)) for _ in range(rng.randint(1, 7))]
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        *counts, found = faults(turns)
        cost, edits = plain_repair(list(zip([r[:1] for _, r, _ in turns], found, strict=True)))
        kept = list(conv.repaired_turns([t[1:] for t in turns], edits))
        assert re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in kept))
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
        want[conv_id] = (*counts, cost, edits, digest)
        rows += [(conv_id, *t, "x", 1) for t in turns]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string, place int").repartition(partitions)
    got = {r.conv_id: tuple(r)[1:] for r in conv.repair_conversations(table).collect()}
    assert got == want


def test_null_rows_empty_conversations_and_tables(spark):
    rows = [(1, None, None, None), (2, 0, None, "a."), (2, 1, "assistant", None), (3, 5, "user", "Long. " * 100_000), (3, 6, "assistant", "Yes.")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in conv.repair_conversations(table).collect()}
    assert tuple(got[1])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert (got[2].blank, got[2].illegal, got[2].cost, got[2].audit) == (1, 1, 4, "DD")
    assert (got[3].cost, got[3].audit) == (0, "KK")
    assert conv.repair_conversations(table.limit(0)).count() == 0
