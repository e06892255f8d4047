"""BPE encoding that encodes text shared by several documents once.

Every text is cut where a rolling hash of the last 32 bytes has a given form,
so equal passages are cut alike wherever they stand.  Chunks that occur more
than once are encoded once and joined back to their documents by digest.

BPE of a chunk alone can differ from BPE of the whole text around the cut.
Each joint is therefore encoded again, from the last word start before it to
the next word start after it.  No token crosses a word start, so from there on
the chunk's tokens and those of the whole text agree.  A chunk without a word
start is encoded again as a whole.

Most documents share nothing.  A fixed-size bitmap of shared digests finds
them while scanning, and they are encoded in place without a shuffle.  A chance
hit in the bitmap costs a shuffle of that chunk and changes no result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from cairn.llm.byte_bpe import ByteBpe
from cairn.llm.tables import limit_batches, stored

#: A cut follows one byte in 2**CUT_BITS on average.
CUT_BITS = 9
#: Size of the bitmap of shared digests: 2**BITMAP_BITS bits, 8 MB.
BITMAP_BITS = 26
#: Texts encoded before their ids are handed back.
ROWS = 500
#: Bytes hashed at a time.
SLICE = 1 << 20
GEAR = np.random.default_rng(7).integers(0, 2**32, size=256, dtype=np.uint32)
#: The end of a word: some character, not white space, before a plain space or line end.
WORD_END = re.compile(r"[^\s\x1c-\x1f](?=[ \n])")


def cut_points(data: bytes) -> list[int]:
    """Where ``data`` is cut, moved on to the start of a UTF-8 character."""
    cuts = []
    for at in range(0, len(data), SLICE):
        begin = max(at - 31, 0)
        rolling = GEAR[np.frombuffer(data[begin : at + SLICE], dtype=np.uint8)]
        for step in (1, 2, 4, 8, 16):
            rolling[step:] = rolling[step:] + (rolling[:-step] << np.uint32(step))
        found = np.flatnonzero(rolling[at - begin :] < 2 ** (32 - CUT_BITS)) + at + 1
        cuts.extend(found.tolist())
    for k, cut in enumerate(cuts):
        while cut < len(data) and data[cut] & 0xC0 == 0x80:
            cut += 1
        cuts[k] = cut
    return sorted({c for c in cuts if c < len(data)})


def chunks(text: str | None) -> list[bytes]:
    data = (text or "").encode()
    edges = [0, *cut_points(data), len(data)]
    return [data[a:b] for a, b in zip(edges, edges[1:]) if b > a]


def digest(chunk: bytes) -> bytes:
    return blake2b(chunk, digest_size=16).digest()


def _shared_bitmap(docs: DataFrame) -> np.ndarray:
    """Bitmap of the digests of chunks that occur more than once in ``docs``."""

    @F.pandas_udf(ArrayType(BinaryType()))
    def digests(texts: pd.Series) -> pd.Series:
        return pd.Series([[digest(c) for c in chunks(t)] for t in texts])

    keys = docs.select(F.explode(digests("text")).alias("key"))
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    slot = F.shiftright(F.conv(F.hex(F.substring("key", 1, 4)), 16, 10).cast("long"), 32 - BITMAP_BITS)
    words = (
        shared.select(slot.alias("slot"))
        .groupBy(F.shiftright("slot", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits"))
        .toPandas()  # at most 2**(BITMAP_BITS - 6) rows
    )
    bitmap = np.zeros(2 ** (BITMAP_BITS - 6), dtype=np.int64)
    bitmap[words.word.to_numpy(dtype=np.int64)] = words.bits.to_numpy(dtype=np.int64)
    return bitmap.view(np.uint8)


def _is_shared(bitmap: np.ndarray, key: bytes) -> bool:
    slot = int.from_bytes(key[:4], "big") >> (32 - BITMAP_BITS)
    return bool(bitmap[slot >> 3] >> (slot & 7) & 1)


def join_pieces(bpe: ByteBpe, pieces: list[tuple[str | None, np.ndarray | None]]) -> np.ndarray:
    """Token ids of a text from pieces that are plain text or already encoded."""
    out, open_text = [], ""
    for text, ids in pieces:
        if ids is None:
            open_text += text
            continue
        text = bpe.decode(ids)
        first = WORD_END.search(text)
        if first is None:
            open_text += text
            continue
        last = len(text) - 1
        while not WORD_END.match(text, last - 1):
            last -= 1
        begin, end = len(text[: first.end()].encode()), len(text[:last].encode())
        ends = bpe.ends(ids)
        out.append(bpe.encode(open_text + text[: first.end()]))
        out.append(ids[np.searchsorted(ends, begin, "right") : np.searchsorted(ends, end, "right")])
        open_text = text[last:]
    out.append(bpe.encode(open_text))
    return np.concatenate(out)


def encode_documents(
    docs: DataFrame, bpe: ByteBpe, *, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every row of ``docs``.

    Null and empty texts have no tokens; repeated rows and ids are encoded
    row by row.
    """
    limit_batches(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    bitmap = docs.sparkSession.sparkContext.broadcast(_shared_bitmap(texts))

    @F.pandas_udf("array<struct<key: binary, text: string>>")
    def pieces(texts: pd.Series) -> pd.Series:
        """Texts that hold a shared chunk, in pieces; null for all others.

        A shared chunk is a piece with its digest; what lies between two of
        them is one piece without.
        """
        out = []
        for value in texts:
            parts, plain = [], b""
            for chunk in chunks(value):
                key = digest(chunk)
                if not _is_shared(bitmap.value, key):
                    plain += chunk
                    continue
                if plain:
                    parts.append({"key": None, "text": plain.decode()})
                parts.append({"key": key, "text": chunk.decode()})
                plain = b""
            if parts and plain:
                parts.append({"key": None, "text": plain.decode()})
            out.append(parts or None)
        return pd.Series(out, dtype=object)

    @F.pandas_udf(ArrayType(IntegerType()))
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([bpe.encode(t) for t in texts], dtype=object)

    @F.pandas_udf(ArrayType(IntegerType()))
    def join(texts: pd.Series, encoded: pd.Series) -> pd.Series:
        out = []
        for plain, found in zip(texts, encoded):
            ids = {part["nth"]: part["ids"] for part in found}
            out.append(join_pieces(bpe, [(t, ids.get(nth)) for nth, t in enumerate(plain)]))
        return pd.Series(out, dtype=object)

    def encode_alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Token ids of the texts without a shared chunk."""
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                values = part.column("text").to_pylist()
                alone = [not any(_is_shared(bitmap.value, digest(c)) for c in chunks(t)) for t in values]
                ids = pa.array([bpe.encode(t) for t, a in zip(values, alone) if a], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").filter(pa.array(alone)), ids], ["doc_id", "token_ids"]
                )

    schema = StructType([texts.schema["doc_id"], StructField("token_ids", ArrayType(IntegerType()))])
    alone = texts.mapInArrow(encode_alone, schema)

    # Written once: the row numbers must stay the same for both uses below.
    cut = stored(
        texts.select("doc_id", F.explode(F.array(pieces("text"))).alias("parts"))
        .where(F.col("parts").isNotNull())
        .withColumn("row", F.monotonically_increasing_id()),
        "texts-with-shared-chunks",
    )
    shared = cut.select("row", F.posexplode("parts").alias("nth", "part")).where("part.key is not null")
    once = (
        shared.groupBy("part.key")
        .agg(F.first("part.text").alias("text"))
        .select("key", encode("text").alias("ids"))
    )
    encoded = (
        shared.select("row", "nth", "part.key")
        .join(once, "key")
        .groupBy("row")
        .agg(F.collect_list(F.struct("nth", "ids")).alias("encoded"))
    )
    plain = F.transform("parts", lambda p: F.when(p["key"].isNull(), p["text"]))
    rejoined = (
        cut.select("row", "doc_id", plain.alias("plain"))
        .join(encoded, "row")
        .select("doc_id", join("plain", "encoded").alias("token_ids"))
    )
    return alone.unionByName(rejoined)


def decoded(bpe: ByteBpe):
    """A function from a column of token ids to their text."""

    @F.pandas_udf(StringType())
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([bpe.decode(i) for i in ids], dtype=object)

    return decode


def digests(bpe: ByteBpe):
    """A function from token ids to their number and the SHA-256 of ids and decoded text.

    Ids are hashed as decimal numbers joined by commas.  The decoded text is
    hashed where it is made, so it is never held for more than one row.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest_ids(ids: pd.Series) -> pd.DataFrame:
        rows = [
            (
                len(i),
                sha256(",".join(map(str, i.tolist())).encode()).hexdigest(),
                sha256(bpe.decode(i).encode()).hexdigest(),
            )
            for i in ids
        ]
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest_ids
