"""Dataset manifests against trees folded in plain Python, for groups of many sizes."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tallyspark.llm import manifest

FIELDS = ["id", "part", "n", "body"]


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(leaves):
    """The top, and for each leaf the (sibling, stands before) pairs on its way up."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i : i + 2])) for i in range(0, len(levels[-1]), 2)])
    proofs = [[(level[j ^ 1], j & 1) if (j := i >> k) ^ 1 < len(level) else ("", 0) for k, level in enumerate(levels[:-1])] for i in range(len(leaves))]
    return levels[-1][0], proofs


def plain_fold(value, proof):
    for sibling, before in proof:
        value = digest(sibling + value if before else value + sibling)
    return value


def make_rows(sizes):
    return [(i * 3 if i % 10 else None, part, i if i % 4 else None, f"é{i}" * (i % 5)) for part, size in sizes.items() for i in range(size)]


@pytest.mark.parametrize("levels", [2, 12])
def test_proofs_equal_a_plain_tree(spark, levels):
    rows = make_rows({None: 1, "": 2, "a": 77, "b": 16, "ä": 5})
    rows += rows[:20]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "id long, part string, n long, body string, tree string, idx int").repartition(5)
    got = manifest.prove_rows(table, "id", "part", FIELDS, {"n": F.when(F.col("id") % 2 == 0, F.col("n") + 1).otherwise(F.col("n"))}, levels).collect()
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(r))):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([plain_leaf(r) for r in groups[g]]) for g in names}
    root, crown = plain_tree([trees[g][0] for g in names])
    want = []
    for above, name in zip(crown, names, strict=True):
        top, proofs = trees[name]
        for row, proof in zip(groups[name], proofs, strict=True):
            seen = (*row[:2], row[2] + 1 if row[2] is not None and row[0] is not None and row[0] % 2 == 0 else row[2], row[3])
            folded = plain_fold(plain_leaf(seen), proof + above)
            want.append((str(row[0]), plain_leaf(row), top, root, [s for s, _ in proof + above if s], folded, seen == row))
    assert sorted((str(r[0]), *tuple(r)[1:]) for r in got) == sorted(want)


def test_some_leaves_fetch_only_what_they_cannot_derive(spark):
    assert list(manifest.missing_nodes([0, 1, 2], 11, 4)) == [(0, 3), (2, 1), (3, 1)]
    leaves = [digest(str(i)) for i in range(43)]
    table = spark.createDataFrame([("t", i, d) for i, d in enumerate(leaves)], "tree string, id long, digest string")
    forest = manifest.grow(table, ["id"], 3)
    top, proofs = plain_tree(leaves)
    some = forest.leaves.filter(F.col("id").isin(3, 4, 17, 42))
    for r in manifest.prove(some, forest.nodes, 3).collect():
        assert (r.top, [s or "" for s in r.siblings]) == (top, [s for s, _ in proofs[r.id]])


def test_an_empty_table_has_no_proofs(spark):
    table = spark.createDataFrame([], "id long, part string, n long, body string")
    assert manifest.prove_rows(table, "id", "part", FIELDS).count() == 0
