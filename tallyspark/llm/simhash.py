"""Near-duplicate groups by SimHash fingerprints.

A fingerprint holds one bit for each bit that is set in over half of the hashes of a
text's word shingles.  Two texts are linked if their fingerprints differ in few bits.

Candidates come from a pigeonring filter.  The 64 bits form a ring of segments.  If two
fingerprints differ in at most ``max_bits`` bits, some segment starts a chain in which the
first 1, 2, 3, ... segments together differ in no more than their proportional share of
``max_bits``.  With 8 segments and 3 bits, the first two segments are then equal, and so
are two of the next three.  So fingerprints meet only where four such segments agree,
and a pair is compared in full only if its chain keeps within its shares.

Copies of a fingerprint are merged first, and each meeting place returns links that
join its fingerprints into groups, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.components import connected_components
from tallyspark.llm.tables import stored
from tallyspark.llm.text import documents, map_arrow, row_key, unused_name, utf8
from tallyspark.operators.materialize import materialize

SEGMENTS = 8
#: Segments at the start of a chain that decide where fingerprints meet.
CHAIN = 5
_SEED = 42
_FEW = 32


def fingerprint(text: bytes, shingle: int) -> bytes:
    """The 8-byte fingerprint; no word gives zero, and fewer than ``shingle`` words are one shingle."""
    words = text.lower().split()
    if not words:
        return bytes(8)
    groups = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) > shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(g), _SEED) for g in groups), ">u8")
    set_bits = sum(
        np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
        for part in np.array_split(hashes, len(hashes) // 100_000 + 1)
    )
    return np.packbits(2 * set_bits > len(hashes)).tobytes()


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id, ``row`` (see ``row_key``) and ``print`` (long) of every text."""

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        raw = b"".join([fingerprint(text, shingle) for text in batch["text"].to_pylist()])
        prints = pa.array(np.frombuffer(raw, ">i8").astype(np.int64))
        return pa.RecordBatch.from_arrays([batch["doc_id"], batch["row"], prints], ["doc_id", "row", "print"])

    rows = docs.select(F.col("doc_id").cast("long"), row_key().alias("row"), utf8().alias("text"))
    return map_arrow(rows, step, "doc_id long, row long, print long")


def _ring_mask(start: int, chosen: Iterable[int]) -> int:
    """The bits of the segments that lie ``chosen`` places after ``start`` on the ring."""
    return sum(0xFF << 8 * ((start + i) % SEGMENTS) for i in chosen)


def meeting_masks(max_bits: int) -> list[tuple[int, int]]:
    """(start, mask): linked fingerprints agree under one of these masks at least."""
    share = [length * max_bits // SEGMENTS for length in range(CHAIN + 1)]
    left_out = [
        out for out in combinations(range(CHAIN), share[CHAIN]) if all(sum(i < length for i in out) <= share[length] for length in range(CHAIN + 1))
    ]
    return [(start, _ring_mask(start, set(range(CHAIN)) - set(out))) for start in range(SEGMENTS) for out in left_out]


def _within_shares(differing: np.ndarray, start: np.ndarray | int, max_bits: int) -> np.ndarray:
    """Indexes of the differences whose chain from ``start`` keeps within its shares, to the full length."""
    left = np.arange(len(differing))
    for length in range(CHAIN, SEGMENTS + 1):
        masks = np.array([_ring_mask(s, range(length)) for s in range(SEGMENTS)], np.uint64)
        own = masks[start[left]] if isinstance(start, np.ndarray) else masks[start]
        left = left[np.bitwise_count(differing[left] & own) <= length * max_bits // SEGMENTS]
    return left


def _spanning_links(prints: np.ndarray, start: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join whatever is linked within one meeting place: fewer than it has fingerprints."""
    rest, queue = prints[1:], [prints[0]]
    while len(rest):
        if not queue:
            queue, rest = [rest[0]], rest[1:]
        at = queue.pop()
        near = _within_shares(rest ^ at, start, max_bits)
        yield np.full(len(near), at), rest[near]
        queue += list(rest[near])
        rest = np.delete(rest, near)


def _links(mask_no: np.ndarray, place: np.ndarray, prints: np.ndarray, starts: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within every meeting place of rows sorted by (mask_no, place)."""
    edges = np.flatnonzero((np.diff(mask_no) != 0) | (np.diff(place) != 0)) + 1
    bounds = np.concatenate([[0], edges, [len(place)]])
    sizes = np.diff(bounds)
    group = np.repeat(np.arange(len(sizes)), sizes)
    few = sizes[group] <= _FEW
    for step in range(1, min(_FEW, int(sizes.max(initial=0)))):
        i = np.flatnonzero((group[step:] == group[:-step]) & few[step:])
        near = i[_within_shares(prints[i] ^ prints[i + step], starts[mask_no[i]], max_bits)]
        yield prints[near], prints[near + step]
    for g in np.flatnonzero(sizes > _FEW):
        a, b = bounds[g], bounds[g + 1]
        yield from _spanning_links(prints[a:b], int(starts[mask_no[a]]), max_bits)


def fingerprint_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that join all fingerprints of the distinct column ``print`` differing in at most ``max_bits`` bits."""
    masks = meeting_masks(max_bits)
    starts = np.array([start for start, _ in masks])
    signed = [mask - 2**64 if mask >= 2**63 else mask for _, mask in masks]
    places = prints.select(
        "print", F.posexplode(F.array(*(F.col("print").bitwiseAND(F.lit(mask).cast("long")) for mask in signed))).alias("mask_no", "place")
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64))
        for batch in batches:
            rows = tuple(np.concatenate([h, batch[c].to_numpy()]) for h, c in zip(held, ("mask_no", "place", "print"), strict=True))
            if not batch.num_rows:
                continue
            # The last meeting place may go on in the next batch.
            others = np.flatnonzero((rows[0] != rows[0][-1]) | (rows[1] != rows[1][-1]))
            last = others[-1] + 1 if len(others) else 0
            held = tuple(r[last:] for r in rows)
            yield from emit(*(r[:last] for r in rows))
        yield from emit(*held)

    def emit(mask_no: np.ndarray, place: np.ndarray, own: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(own):
            for a, b in _links(mask_no, place, own.view(np.uint64), starts, max_bits):
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    met = places.repartition("mask_no", "place").sortWithinPartitions("mask_no", "place")
    return met.mapInArrow(run, "a long, b long")


def _grouped(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """doc_id, row, print, ``root`` (a fingerprint that names the group) and component_id of every document."""
    prints = materialize(fingerprints(docs, shingle))
    first = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(fingerprint_links(first.select("print"), max_bits))
    members = roots.union(roots.select("root", "root").distinct()).toDF("print", "root").join(first, "print")
    least = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = members.join(least, "root").select("print", "root", "component_id")
    groups = first.join(linked, "print", "left").select(
        "print", F.coalesce("root", "print").alias("root"), F.coalesce("component_id", "first_id").alias("component_id")
    )
    return prints.join(stored(groups, "near-duplicates"), "print")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    ``component_id`` is the smallest doc_id that can be reached over links, the document's
    own included.  Null text counts as empty; texts without a word have fingerprint zero and
    are linked like any others.  Repeated rows give repeated results; a null doc_id is never
    the smallest.  Other columns are ignored, and an empty table gives an empty result.
    """
    found = _grouped(docs, shingle, max_bits)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group; all columns stay as they are.

    Unlike texts that share a doc_id are in groups of their own, and both stay.  Of rows equal in
    doc_id and text one is kept.  Documents without an id stay.
    """
    row, copies = unused_name(docs, "_row"), unused_name(docs, "_copies")
    smallest = _grouped(docs, shingle, max_bits).filter("doc_id = component_id").groupBy("root", "row").count()
    chosen = smallest.groupBy("root").agg(F.min(F.struct("row", "count")).alias("one"))
    chosen = stored(chosen.select(F.col("one.row").alias(row), F.col("one.count").alias(copies)), "kept")
    kept = docs.filter("doc_id is not null").withColumn(row, row_key()).join(chosen, row)
    # Only repeated rows are shuffled with their texts.
    kept = kept.filter(F.col(copies) == 1).union(kept.filter(F.col(copies) > 1).dropDuplicates([row]))
    return kept.select(*docs.columns).union(docs.filter("doc_id is null"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: shingles of 3 words, fingerprints within 3 bits."""
    return near_duplicate_groups(documents(spark, data_dir), shingle=3, max_bits=3)
