"""A manifest that fixes every row of a dataset by one digest, and proofs that rows are unchanged.

Rows are the leaves of hash trees, one tree for each group (such as a language), and the trees'
tops are the leaves of one more tree, whose top is the *root*.  A digest is the lower-case hex sha256 of
texts joined without a gap.  Two neighbouring nodes make one of the next level; a last node without a
neighbour is digested alone.  A row's proof is the list of neighbours on its way to the root.

Trees are built in tiers of ``block_levels`` levels, so no task holds more than one block of a tree,
however large a group is.  Proofs are made in the same blocks, as an *octopus*: a block works
out which nodes it can neither take from its own leaves nor derive, fetches just these in one join,
derives all others once, and reads each leaf's proof off the result.

Leaves are ordered by key and digest, so repeated rows and keys have fixed places.  Null
groups and keys come first.  An empty table gives an empty result.  Columns that are not named are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import new_work_dir

#: A block has 2 to the power of this many leaves, unless the caller says otherwise.
BLOCK_LEVELS = 12
_NODE = "tree string, size long, height int, level int, idx long, digest string"


def row_digest(values: Iterable[Column]) -> Column:
    """The digest of a row: each value as byte count, colon and text, or a dash for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@dataclass(frozen=True)
class Forest:
    """Stored hash trees.

    ``leaves``: tree, idx (its place), size (leaves of its tree), height (levels above them), digest, and other columns.
    ``nodes``: tree, size, height, level (0: leaves), idx, digest.
    """

    leaves: DataFrame
    nodes: DataFrame

    def tops(self) -> DataFrame:
        return self.nodes.filter(F.col("level") == F.col("height"))


def _numbered(leaves: DataFrame, order: list[str], path: str) -> DataFrame:
    """Store ``leaves`` in order and add idx, size and height: places come from each stored part's row count."""
    keys = ["tree", *order]
    ranged = leaves.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranged.withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    stored = leaves.sparkSession.read.parquet(path).withColumn("_part", F.shiftright("_at", 33))
    runs = stored.groupBy("tree", "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("_rows").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    size = F.sum("_rows").over(tree)
    height = F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0)
    places = runs.select("tree", "_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), size.alias("size"), height.alias("height"))
    return stored.join(places, ["tree", "_part"]).withColumn("idx", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")


def _fold_block(nodes: pa.Table, levels: int) -> pa.Table:
    """All nodes up to ``levels`` above one block of neighbouring nodes."""
    tree, size, height, level = (nodes[c][0].as_py() for c in ("tree", "size", "height", "level"))
    rows = sorted(zip(nodes["idx"].to_pylist(), nodes["digest"].to_pylist(), strict=True))
    first, digests, found = rows[0][0], [d for _, d in rows], []
    for above in range(level + 1, min(level + levels, height) + 1):
        digests = [_digest("".join(digests[i : i + 2])) for i in range(0, len(digests), 2)]
        first >>= 1
        found += [(above, first + i, d) for i, d in enumerate(digests)]
    above, places, values = zip(*found, strict=True)
    n = len(found)
    same = [pa.array([tree] * n), pa.array([size] * n), pa.array([height] * n, pa.int32())]
    return pa.Table.from_arrays([*same, pa.array(above, pa.int32()), pa.array(places), pa.array(values)], names=nodes.column_names)


def grow(leaves: DataFrame, order: list[str], block_levels: int = BLOCK_LEVELS) -> Forest:
    """Build a tree for each value of ``tree`` (a string, never null) from the leaves' ``digest``, ordered by ``order``."""

    def fold_block(nodes: pa.Table) -> pa.Table:
        return _fold_block(nodes, block_levels)

    spark = leaves.sparkSession
    folder = new_work_dir(spark, "manifest")
    numbered = _numbered(leaves, order, f"{folder}/leaves")
    names = [column.split()[0] for column in _NODE.split(", ")]
    tiers = [numbered.withColumn("level", F.lit(0)).select(names)]
    tallest = numbered.agg(F.max("height")).first()[0] or 0
    for level in range(0, tallest, block_levels):
        base = tiers[-1].filter((F.col("level") == level) & (F.col("height") > level))
        blocks = base.groupBy("tree", F.shiftright("idx", block_levels))
        blocks.applyInArrow(fold_block, _NODE).write.parquet(path := f"{folder}/nodes-{level}")
        tiers.append(spark.read.parquet(path))
    nodes = tiers[0]
    for tier in tiers[1:]:
        nodes = nodes.unionByName(tier)
    return Forest(numbered, nodes)


def missing_nodes(leaves: Iterable[int], size: int, height: int) -> Iterator[tuple[int, int]]:
    """Level and place of every node that proofs for ``leaves`` need but that cannot be derived from them."""
    known = set(leaves)
    for level in range(height):
        count = ((size - 1) >> level) + 1
        for i in sorted(known):
            if i ^ 1 < count and i ^ 1 not in known:
                yield level, i ^ 1
        known = {i >> 1 for i in known}


def _needs(leaves: pa.Table) -> pa.Table:
    tree, block, size, height = (leaves[c][0].as_py() for c in ("tree", "block", "size", "height"))
    found = list(missing_nodes(leaves["idx"].to_pylist(), size, height))
    columns = {"tree": [tree] * len(found), "block": [block] * len(found), "level": [x for x, _ in found], "idx": [i for _, i in found]}
    kinds = {"tree": pa.string(), "block": pa.int64(), "level": pa.int32(), "idx": pa.int64()}
    return pa.table({name: pa.array(values, kinds[name]) for name, values in columns.items()})


def _expand(rows: pa.Table) -> pa.Table:
    """Derive the nodes above one block's leaves and fetched nodes; add to each leaf its siblings and its tree's top."""
    fetched = rows.filter(pc.is_valid(rows["level"]))
    own = rows.filter(pc.is_null(rows["level"])).drop_columns(["level", "block"])
    places, height = own["idx"].to_pylist(), own["height"][0].as_py()
    levels: list[dict[int, str]] = [{} for _ in range(height + 1)]
    levels[0] = dict(zip(places, own["digest"].to_pylist(), strict=True))
    for level, i, digest in zip(*(fetched[c].to_pylist() for c in ("level", "idx", "digest")), strict=True):
        levels[level][i] = digest
    for below, above in pairwise(levels):
        for i in {i >> 1 for i in below}:
            above[i] = _digest(below[2 * i] + below.get(2 * i + 1, ""))
    siblings = pa.array([nodes.get((i >> level) ^ 1) for i in places for level, nodes in enumerate(levels[:-1])], pa.string())
    offsets = pa.array(range(0, height * len(places) + 1, height) if height else [0] * (len(places) + 1), pa.int32())
    own = own.append_column("siblings", pa.ListArray.from_arrays(offsets, siblings))
    return own.append_column("top", pa.array([levels[height][0]] * len(places)))


def prove(leaves: DataFrame, nodes: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Add to ``leaves``, all or some of a forest's, the ``siblings`` on the way up (null: none) and their tree's ``top``."""
    own = leaves.withColumn("block", F.shiftright("idx", block_levels))
    needs = own.select("tree", "block", "size", "height", "idx").groupBy("tree", "block").applyInArrow(_needs, "tree string, block long, level int, idx long")
    fetched = needs.join(nodes.select("tree", "level", "idx", "digest"), ["tree", "level", "idx"])
    rows = own.withColumn("level", F.lit(None).cast("int")).unionByName(fetched, allowMissingColumns=True)
    kinds = ", ".join(f"`{c}` {kind}" for c, kind in leaves.dtypes)
    return rows.groupBy("tree", "block").applyInArrow(_expand, f"{kinds}, siblings array<string>, top string")


def fold(digest: Column, siblings: Column, place: Column) -> Column:
    """The top that follows from a leaf's ``digest``, its ``siblings`` and its ``place``."""

    def step(sibling: Column, level: Column) -> Column:
        right = F.call_function("shiftright", place, level).bitwiseAND(F.lit(1)) == 1
        other = F.coalesce(sibling, F.lit(""))
        return F.struct(F.when(right, other).otherwise("").alias("before"), F.when(right, "").otherwise(other).alias("after"))

    return F.aggregate(F.transform(siblings, step), digest, lambda value, s: F.sha2(F.concat(s["before"], value, s["after"]), 256))


def prove_rows(
    rows: DataFrame, key: str, group: str, fields: list[str], seen: dict[str, Column] | None = None, block_levels: int = BLOCK_LEVELS
) -> DataFrame:
    """Build the manifest of ``rows`` and check each row against its own proof.

    Leaves are digests of ``fields``, in trees by ``group`` and ordered by ``key``.  ``seen`` has the columns
    that are to be checked in place of the original ones, as another copy of the rows shows them.

    Returns the key; ``leaf``; ``subroot``, the top of its group's tree; ``root``; ``proof``, the siblings from the leaf to the root;
    ``folded_root``, which follows from the values seen and the proof; and ``verified``, whether it is the root.
    """
    as_seen = {name: F.col(name) for name in fields} | (seen or {})
    leaves = rows.select(
        F.col(key).alias("key"),
        F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("")).alias("tree"),  # null comes first
        row_digest(F.col(name) for name in fields).alias("digest"),
        row_digest(as_seen[name] for name in fields).alias("seen"),
    )
    forest = grow(leaves, ["key", "digest"], block_levels)
    tops = forest.tops().select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    crown = grow(tops, ["group"], block_levels)
    above = prove(crown.leaves, crown.nodes, block_levels).select(
        F.col("group").alias("tree"), F.col("idx").alias("group_idx"), F.col("siblings").alias("group_siblings"), F.col("top").alias("root")
    )
    proved = prove(forest.leaves, forest.nodes, block_levels).join(above, "tree")
    folded = fold(fold(F.col("seen"), F.col("siblings"), F.col("idx")), F.col("group_siblings"), F.col("group_idx"))
    return proved.select(
        F.col("key").alias(key),
        F.col("digest").alias("leaf"),
        F.col("top").alias("subroot"),
        "root",
        F.array_compact(F.concat("siblings", "group_siblings")).alias("proof"),
        folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
