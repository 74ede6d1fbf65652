"""SimHash groups against a brute-force version over all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tallyspark.llm import simhash
from tallyspark.llm.components import connected_components


def brute_groups(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    ids, found = sorted(prints), {}
    for start in ids:
        if start not in found:
            found[start], queue = start, [start]
            while queue:
                at = queue.pop()
                for other in ids:
                    if other not in found and (prints[at] ^ prints[other]).bit_count() <= max_bits:
                        found[other] = start
                        queue.append(other)
    return found


def plain_print(text: str | None, shingle: int) -> int:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = lower.encode().split()
    groups = [words[i : i + shingle] for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(b" ".join(g), 42) for g in groups]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_match_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n", "one", "One", "a b", "A\tB", "É a b c", "é a b c", "x " * 5000]
    for _ in range(40):
        base = rng.choices(words, k=rng.randint(1, 400))
        for _ in range(rng.randint(1, 8)):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += texts[:20]
    docs = spark.createDataFrame([(i, t, "p") for i, t in enumerate(texts)], "doc_id long, text string, print string").repartition(3)
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    prints = {i: plain_print(t, 3) for i, t in enumerate(texts)}
    assert {i: p for i, (p, _) in got.items()} == prints
    assert {i: c for i, (_, c) in got.items()} == brute_groups(prints, 3)
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_links_join_all_close_fingerprints(spark):
    """Dense balls of fingerprints fill single meeting places far beyond the pairwise limit."""
    rng = random.Random(6)
    prints = set()
    for _ in range(12):
        centre = rng.getrandbits(64)
        near = [centre ^ sum(1 << b for b in rng.sample(range(rng.choice([8, 30, 64])), rng.randint(0, 4))) for _ in range(rng.choice([3, 150]))]
        prints |= set(near)
    signed = {p: int(np.uint64(p).view(np.int64)) for p in prints}
    rows = spark.createDataFrame([(s,) for s in signed.values()], "print long").repartition(2)
    links = simhash.fingerprint_links(rows, 3)
    pairs = {(r.a, r.b) for r in links.collect()}
    back = {s: p for p, s in signed.items()}
    assert all((back[a] ^ back[b]).bit_count() <= 3 for a, b in pairs)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    want = brute_groups(prints=dict(enumerate(sorted(prints, key=signed.__getitem__))), max_bits=3)
    order = sorted(signed.values())
    assert {i: roots.get(s, s) for i, s in enumerate(order)} == {i: order[g] for i, g in want.items()}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100)] + [(500, i) for i in range(501, 900)] + [(7, 7), (950, 949), (950, 949)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 101)} | {i: 500 for i in range(501, 900)} | {950: 949}


def test_one_of_each_group_stays(spark):
    """Ids that unlike texts share, repeated rows and columns with clashing names lose nothing else."""
    long = " ".join(f"w{i}" for i in range(300))
    rows = [(1, long, "a"), (1, "quite another text", "b"), (2, long, "c"), (3, "third one here", "d"), (3, "third one here", "d"), (None, long, "e"), (4, long + " end", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row string").withColumn("_copies", F.lit(7))
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r._row for r in kept.collect()) == ["a", "b", "d", "e"]
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0
