"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits, each the majority vote of its word
shingles' hashes.  Two fingerprints are linked when few bits differ.

Links come from a grid:

1. A fingerprint is embedded as the bit counts of its two-bit segments.  The
   Manhattan distance of two such vectors never exceeds the number of
   differing bits.  With the segments in ``r + SAME`` groups, vectors within
   distance ``r`` agree in at least ``SAME`` whole groups, so each choice of
   that many groups gives a fingerprint one grid cell.
2. Fingerprints are shuffled to their cells and compared bit by bit there.  A
   cell returns one link for each fingerprint that it connects, not its pairs.
3. Crowded cells are never compared pair by pair.  Their fingerprints are
   linked through values instead: two differ in at most ``r + s`` bits just
   when some 64-bit value lies within ``r`` bits of one and ``s`` of the
   other, and every value gathers a bounded set of fingerprints.

Copies are collapsed to one fingerprint before.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from cairn.llm.components import connected_components
from cairn.llm.tables import limit_batches, stored

SEED = 42
#: Groups of segments that make up a cell; with four, unrelated fingerprints seldom share one.
SAME = 4
#: Fingerprints that a cell compares pair by pair.
MOST_COMPARED = 1_000
#: The lower bit of every two-bit segment.
LOWER_BITS = 0x5555555555555555
UPPER, LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
TO_LOWER = bytes.maketrans(UPPER, LOWER)
#: Shingles hashed at a time, so that a very long text needs no more memory.
SLICE = 50_000


def fingerprint(text: str | None, shingle: int) -> int:
    """The signed 64-bit fingerprint of a text; zero without words."""
    # bytes are split at exactly the characters 0x20 and 0x09 to 0x0D
    words = (text or "").encode().translate(TO_LOWER).split()
    if not words:
        return 0
    n = max(len(words) - shingle + 1, 1)
    ones = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_digest
    for begin in range(0, n, SLICE):
        part = words[begin : begin + SLICE + shingle - 1]
        joined = b" ".join(part)
        ends = np.cumsum([len(w) + 1 for w in part]) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])
        last = ends[shingle - 1 :] if len(part) >= shingle else ends[-1:]
        hashes = b"".join(
            [digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), last.tolist())]
        )
        bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    votes = np.packbits(2 * ones > n)
    return int(np.frombuffer(votes.tobytes(), dtype=">i8")[0])


def fingerprints(docs: DataFrame, id_column: str, text: str, shingle: int) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of every document."""

    @F.pandas_udf(LongType())
    def of_text(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select(F.col(id_column).alias("doc_id"), of_text(F.col(text)).alias("bits"))


def _signed(value: int) -> Column:
    return F.lit(value - 2**64 if value >= 2**63 else value)


def cells(bits: Column, radius: int) -> Column:
    """The grid cells of a fingerprint: its counts in some groups, all others marked as open."""
    low = _signed(LOWER_BITS)
    first, second = bits.bitwiseAND(low), F.shiftrightunsigned(bits, 1).bitwiseAND(low)
    # A segment's count, 0 to 2, stands in its own two bits; 3 is free for the mark.
    counts = first.bitwiseXOR(second).bitwiseOR(F.shiftleft(first.bitwiseAND(second), 1))
    groups = [sum(3 << 2 * k for k in range(g, 32, radius + SAME)) for g in range(radius + SAME)]
    return F.array(*[counts.bitwiseOR(_signed(sum(open_))) for open_ in combinations(groups, radius)])


def connect(bits: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the fingerprints of a cell as all links within the distance would."""
    near = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    root = np.arange(len(bits))
    while True:
        least = np.where(near, root, len(bits)).min(axis=1)
        if (least == root).all():
            linked = root != np.arange(len(bits))
            return bits[root[linked]], bits[linked]
        root = least


def _compare_cells(max_distance: int):
    """Compares what comes sorted by cell; fingerprints of crowded cells are returned without a partner."""

    def links(cell: np.ndarray, bits: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        edges = np.flatnonzero(np.diff(cell, prepend=cell[0] - 1, append=cell[-1] - 1))
        starts, sizes = edges[:-1], np.diff(edges)
        pair = starts[sizes == 2]
        close = np.bitwise_count(bits[pair] ^ bits[pair + 1]) <= max_distance
        found = [(bits[pair[close]], bits[pair[close] + 1])]
        for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            found.append(connect(bits[start : start + size], max_distance))
        return zip(*found)

    def batch_of(a: np.ndarray, b: np.ndarray | None) -> pa.RecordBatch:
        other = pa.nulls(len(a), pa.int64()) if b is None else pa.array(b.view(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), other], ["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_bits, crowded = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64), None
        for batch in batches:
            cell = np.concatenate([held, batch.column("cell").to_numpy()])
            bits = np.concatenate([held_bits, batch.column("bits").to_numpy().view(np.uint64)])
            if not len(cell):
                continue
            numbers, sizes = np.unique(cell, return_counts=True)
            many = np.isin(cell, [*numbers[sizes > MOST_COMPARED], *([] if crowded is None else [crowded])])
            if many.any():
                yield batch_of(bits[many], None)
            crowded = cell[-1] if many[-1] else None
            last = ~many & (cell == cell[-1])
            held, held_bits = cell[last], bits[last]
            whole = ~many & ~last
            if whole.any():
                yield batch_of(*map(np.concatenate, links(cell[whole], bits[whole])))
        if len(held):
            yield batch_of(*map(np.concatenate, links(held, held_bits)))

    return compare


def _flips(radius: int) -> np.ndarray:
    """Masks that flip up to ``radius`` bits, those with fewer bits first."""
    masks = [sum(1 << b for b in c) for r in range(radius + 1) for c in combinations(range(64), r)]
    return np.array(masks, dtype=np.uint64).view(np.int64)


def _linked_through_values(crowded: DataFrame, max_distance: int) -> DataFrame:
    """Links that connect all of ``bits`` within ``max_distance`` of each other, without comparing pairs."""
    wide, narrow = (max_distance + 1) // 2, max_distance // 2
    flips, near = _flips(wide), len(_flips(narrow))

    @F.pandas_udf(ArrayType(LongType()))
    def values_around(bits: pd.Series) -> pd.Series:
        return pd.Series(list(bits.to_numpy()[:, None] ^ flips))

    around = crowded.select("bits", F.posexplode(values_around("bits")).alias("nth", "value"))
    # A value's neighbours number 64 choose the radius at most, whatever the corpus.
    hubs = around.groupBy("value").agg(
        F.min(F.when(F.col("nth") < near, F.col("bits"))).alias("a"),
        F.collect_set("bits").alias("others"),
    )
    return (
        hubs.where(F.col("a").isNotNull() & (F.size("others") > 1))
        .select("a", F.explode("others").alias("b"))
        .where(F.col("a") != F.col("b"))
    )


def linked_fingerprints(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all of ``bits`` within ``max_distance`` of each other."""
    in_cells = distinct.select(F.explode(cells(F.col("bits"), max_distance)).alias("cell"), "bits")
    compared = stored(
        in_cells.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(_compare_cells(max_distance), "a long, b long"),
        "compared-cells",
    )
    crowded = compared.where("b is null").select(F.col("a").alias("bits")).distinct()
    return compared.where("b is not null").unionByName(_linked_through_values(crowded, max_distance))


def near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    shingle: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    ``component_id`` is the smallest id reachable over links.  Null and empty
    texts have fingerprint zero and are linked like any other; repeated rows
    come back as often as they occur; null ids join a component but never
    name it, unless it has no other id.
    """
    limit_batches(docs.sparkSession)
    prints = stored(fingerprints(docs, id_column, text, shingle), "fingerprints")
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    members = connected_components(linked_fingerprints(distinct.select("bits"), max_distance))
    grouped = distinct.join(members, distinct["bits"] == members["node"], "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component")
    )
    named = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    names = grouped.join(named, "component").select("bits", "component_id")
    return prints.join(names, "bits").select(
        "doc_id",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
