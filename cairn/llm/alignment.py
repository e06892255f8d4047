"""Which tokens of two tokenizers stand for the same bytes, and how often they meet.

Both token sequences of a text cover the same bytes, so the places where both
have a token end cut them into groups, and two tokens are linked where their
bytes overlap.

How many documents hold a pair of linked ids is found with an inverted index:

1. Documents are numbered and taken in blocks of ``BLOCK``.  For every pair a
   block has a compressed bitmap of the documents that hold it.  Further
   bitmaps, the planes, hold the binary digits of how often beyond the first.
2. The blocks of a pair have no document in common.  OR-merging its bitmaps
   means laying them side by side, and their popcounts add up to the number of
   documents.
3. Each pair's numbers are joined to its bitmaps, whose set bits hand them back
   to the documents as scores.

The index has one row for each pair of a block, not for each pair of a document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from cairn.llm.byte_bpe import ByteBpe
from cairn.llm.piece_bpe import PieceBpe
from cairn.llm.tables import limit_batches, stored
from cairn.runtime import broadcast_if_small

#: Documents in a block; a bitmap of a block has BLOCK / 8 bytes.
BLOCK = 4096
#: Texts whose tokens are held at a time.
TEXTS_HELD = 200
#: Pairs of documents gathered before their bitmaps are written, so that long texts need no more memory.
PAIRS_HELD = 2_000_000
#: Token ids are below 2**ID_BITS.
ID_BITS = 16
INDEX = "pair long, block long, plane int, n_docs int, docs binary"
SCORES = "row long, n_links long, n_best long, count_sum long"


def encode_both(first: ByteBpe, second: PieceBpe, text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of a text by both, or none if the second does not stand for a space and the text.

    The first also encodes the space that the second puts before every text;
    its tokens are bytes and always join to what they were made from.
    """
    if text:
        ids = second.ids(text)
        if second.keeps(text, ids):
            return first.encode_plain(" " + text), ids
    return np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int32)


def _ends(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every byte after which a token ends, whether one of each side does."""
    at = np.zeros((2, int(a_sizes.sum()) + 1), dtype=bool)
    at[0, np.cumsum(a_sizes)] = at[1, np.cumsum(b_sizes)] = True
    places = np.flatnonzero(at[0] | at[1])
    return at[0, places], at[1, places]


def group_sizes(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each side lie between places where both have an end.

    Takes the bytes of each token.
    """
    in_a, in_b = _ends(a_sizes, b_sizes)
    both = in_a & in_b
    return np.diff(np.cumsum(in_a)[both], prepend=0), np.diff(np.cumsum(in_b)[both], prepend=0)


def overlaps(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of every two tokens that overlap.

    Between two neighbouring ends lies exactly one overlap.
    """
    in_a, in_b = _ends(a_sizes, b_sizes)
    return np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b


def bitmaps(pairs: np.ndarray, docs: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Pairs with the number and the compressed bitmap of their documents.

    ``pairs`` and ``docs`` are sorted by both and hold no repeated combination.
    Below one document in 16 a bitmap is a list of 16-bit numbers instead.
    """
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    counts = np.diff(first, append=len(pairs))
    for is_list in (True, False):
        chosen = (counts * 16 < BLOCK) == is_list
        inside, n = docs[np.repeat(chosen, counts)], counts[chosen]
        if is_list:
            data, sizes = inside.astype("<u2"), 2 * n
        else:
            bits = np.zeros((len(n), BLOCK), dtype=bool)
            bits[np.repeat(np.arange(len(n)), n), inside] = True
            data, sizes = np.packbits(bits, axis=1), np.full(len(n), BLOCK // 8)
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())]
        yield pairs[first[chosen]], n, pa.Array.from_buffers(pa.binary(), len(n), buffers)


def set_bits(column: pa.Array, counts: np.ndarray) -> np.ndarray:
    """The documents of all bitmaps of a column, one after the other."""
    out = np.empty(int(counts.sum()), dtype=np.int64)
    is_list = counts * 16 < BLOCK
    in_list = np.repeat(is_list, counts)
    lists, maps = (b"".join(column.filter(pa.array(c)).to_pylist()) for c in (is_list, ~is_list))
    out[in_list] = np.frombuffer(lists, dtype="<u2")
    bits = np.unpackbits(np.frombuffer(maps, dtype=np.uint8)).reshape(-1, BLOCK)
    out[~in_list] = np.nonzero(bits)[1]
    return out


def align(
    docs: DataFrame,
    first: ByteBpe,
    second: PieceBpe,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    note: Callable[..., str] | None = None,
) -> DataFrame:
    """The tokens of every row of ``docs`` by both tokenizers, and how many groups they match in.

    ``row`` numbers the rows; ``a_ids`` and ``b_ids`` are the token ids, which
    :func:`groups` puts into their groups.  ``note`` may give a text to keep for
    each row with tokens, made of both ids and both group sizes while they are
    at hand.  The result is a stored table, so that row numbers stay as they are.

    Null and empty texts have no tokens and an empty note, nor have texts whose
    bytes one of the tokenizers changes.  Repeated rows and ids are treated row
    by row.  Other columns are left out.
    """
    limit_batches(docs.sparkSession, TEXTS_HELD)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column("text").to_pylist():
                a, b = encode_both(first, second, value)
                sizes = group_sizes(first.sizes[a], second.sizes[b])
                rows.append((a, b, len(sizes[0]), note(a, b, *sizes) if note and len(a) else ""))
            if rows:
                columns = [pa.array(c, schema_type) for c, schema_type in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], schema.names)

    types = [pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int64(), pa.string()]
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"))
    ids = ArrayType(IntegerType())
    schema = StructType([texts.schema["doc_id"]]).add("a_ids", ids).add("b_ids", ids)
    schema = schema.add("n_groups", LongType()).add("note", StringType())
    found = texts.mapInArrow(encode, schema)
    return stored(found.select(F.monotonically_increasing_id().alias("row"), "*"), "aligned-tokens")


def groups(first: ByteBpe, second: PieceBpe):
    """A function from both token ids to how many of each side every group takes."""

    @F.pandas_udf("a_sizes array<int>, b_sizes array<int>")
    def sizes(a: pd.Series, b: pd.Series) -> pd.DataFrame:
        found = [group_sizes(first.sizes[i], second.sizes[j]) for i, j in zip(a, b)]
        return pd.DataFrame(found, columns=["a_sizes", "b_sizes"])

    return sizes


def pair_index(aligned: DataFrame, first: ByteBpe, second: PieceBpe) -> DataFrame:
    """Bitmaps of the documents that hold each pair of linked ids.

    ``plane`` 0 has all documents with the pair.  Plane ``k`` above 0 has those
    whose number of further links has the binary digit ``k - 1``.
    """
    a_bytes, b_bytes = first.sizes, second.sizes

    def written(block: int, held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        keys, times = map(np.concatenate, zip(*held))
        order = np.argsort(keys)
        keys = keys[order]
        pairs, docs, more = keys // BLOCK, keys % BLOCK, times[order] - 1
        for plane in range(int(more.max()).bit_length() + 1):
            on = (more >> (plane - 1) & 1).astype(bool) if plane else np.ones(len(keys), dtype=bool)
            for pair, n, column in bitmaps(pairs[on], docs[on]):
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(pair, pa.int64()),
                        pa.array(np.full(len(pair), block), pa.int64()),
                        pa.array(np.full(len(pair), plane), pa.int32()),
                        pa.array(n, pa.int32()),
                        column,
                    ],
                    ["pair", "block", "plane", "n_docs", "docs"],
                )

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, size = -1, [], 0
        for batch in batches:
            for row, a, b in zip(*(batch.column(c) for c in ("row", "a_ids", "b_ids"))):
                row = row.as_py()
                if held and (row // BLOCK != block or size > PAIRS_HELD):
                    yield from written(block, held)
                    held, size = [], 0
                block = row // BLOCK
                a, b = a.values.to_numpy(), b.values.to_numpy()
                in_a, in_b = overlaps(a_bytes[a], b_bytes[b])
                pairs, times = np.unique(a[in_a].astype(np.int64) << ID_BITS | b[in_b], return_counts=True)
                held.append((pairs * BLOCK + row % BLOCK, times))
                size += len(pairs)
        if held:
            yield from written(block, held)

    return aligned.where(F.size("a_ids") > 0).select("row", "a_ids", "b_ids").mapInArrow(index, INDEX)


def pair_counts(index: DataFrame) -> DataFrame:
    """``n_docs`` of every pair, and whether no pair of the same first id has more (``is_best``)."""
    counts = index.where("plane = 0").groupBy("pair").agg(F.sum("n_docs").alias("n_docs"))
    first = F.shiftright("pair", ID_BITS)
    most = counts.groupBy(first.alias("first")).agg(F.max("n_docs").alias("most"))
    return counts.join(most, first == F.col("first")).select(
        "pair", F.col("n_docs").alias("in_docs"), (F.col("n_docs") == F.col("most")).alias("is_best")
    )


def link_scores(aligned: DataFrame, first: ByteBpe, second: PieceBpe) -> DataFrame:
    """Scores of every row of ``aligned`` that has tokens.

    ``n_links`` counts its links, ``n_best`` those whose pair is in as many
    documents as any pair of the same first id, and ``count_sum`` adds up the
    documents of their pairs.
    """
    index = stored(pair_index(aligned, first, second), "pair-index")
    counts = stored(pair_counts(index), "pair-counts")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds up scores while the block stays the same; parts of a block may come apart."""
        block, sums = -1, np.zeros((3, BLOCK), dtype=np.int64)

        def done() -> pa.RecordBatch:
            docs = np.flatnonzero(sums[0])
            return pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (docs + block * BLOCK, *sums[:, docs])],
                ["row", "n_links", "n_best", "count_sum"],
            )

        for batch in batches:
            blocks, n = batch.column("block").to_numpy(), batch.column("n_docs").to_numpy()
            plane, in_docs = batch.column("plane").to_numpy(), batch.column("in_docs").to_numpy()
            best = batch.column("is_best").to_numpy(zero_copy_only=False)
            links = np.left_shift(1, np.maximum(plane - 1, 0).astype(np.int64))
            values = np.stack([links, links * best, links * in_docs])
            edges = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
            for a, b in zip(edges, edges[1:]):
                if a == b:
                    continue
                if blocks[a] != block:
                    yield done()
                    block = int(blocks[a])
                    sums[:] = 0
                docs = set_bits(batch.column("docs").slice(a, b - a), n[a:b])
                for k in range(3):
                    np.add.at(sums[k], docs, np.repeat(values[k, a:b], n[a:b]))
        yield done()

    scored = index.join(broadcast_if_small(counts), "pair").select(
        "block", "plane", "n_docs", "docs", "in_docs", "is_best"
    )
    parts = scored.repartition("block").sortWithinPartitions("block").mapInArrow(score, SCORES)
    sums = parts.groupBy("row").agg(*[F.sum(c).alias(c) for c in ("n_links", "n_best", "count_sum")])
    return stored(sums, "link-scores")


@lru_cache(maxsize=1)
def _written_ids() -> list[str]:
    """All token ids as text, each before every sign that can follow."""
    return [f"{number}{sign}" for number in range(2**ID_BITS) for sign in ",|;"]


def group_text(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> str:
    """Groups as ``a1,a2|b1;a3|b2,b3``: ids of both sides, in order."""
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    a_signs, b_signs = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
    a_signs[a_ends - 1], b_signs[b_ends - 1] = 1, 2
    ids = np.empty(len(a) + len(b), dtype=np.int64)
    ids[np.arange(len(a)) + np.repeat(b_ends - b_sizes, a_sizes)] = 3 * a + a_signs
    ids[np.arange(len(b)) + np.repeat(a_ends, b_sizes)] = 3 * b + b_signs
    return "".join(map(_written_ids().__getitem__, ids.tolist()))[:-1]


def group_digest(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> str:
    """SHA-256 of the groups written as text."""
    return sha256(group_text(a, b, a_sizes, b_sizes).encode()).hexdigest()
