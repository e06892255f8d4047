"""Periodic runs: stretches of text that say the same words again and again.

A run is a stretch of words with smallest period ``q`` that holds at least
three periods and 24 words and that no neighbouring word extends.

Periods are searched an octave at a time.  For periods below ``2 * size``, a
run covers a whole block of ``size`` words that begins at a multiple of
``size`` and stands again one period later.  Hence:

1. A document is exploded into one tile for each block that recurs within its
   octave.  A tile holds the words around its block; neighbours overlap.
2. Each tile is solved on its own.  Z-functions to both sides of the block's
   start tell for every period how far the words repeat.  A period whose words
   are themselves a repetition belongs to a shorter one and is left out.
3. The fragments are shuffled by document and period and joined where they
   touch.  No task needs a whole document's tiles.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.tables import limit_batches, stored

MIN_WORDS, MIN_PERIODS = 24, 3
#: Blocks of the first octave, which takes all periods below twice this size.
FIRST_BLOCK = 8
WORD = re.compile(r"[^\x20\x09-\x0D]+")
MIX = 0x9E3779B97F4A7C15
TILES = "array<struct<size: int, at: int, begin: int, words: array<int>>>"


def word_numbers(text: str | None) -> np.ndarray:
    """The words of a text as numbers, equal ones alike."""
    numbers: dict[str, int] = {}
    return np.array([numbers.setdefault(w, len(numbers)) for w in WORD.findall(text or "")], dtype=np.int64)


def recurring_blocks(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """Size and start of every block that seems to stand again within its octave.

    Blocks are compared by hash, so a few may not recur; none is missed.
    """
    if len(words) < MIN_WORDS:
        return
    size, mix, hashes = 1, MIX, words.astype(np.uint64)
    while size < FIRST_BLOCK or 2 * size * MIN_PERIODS <= len(words):
        hashes = hashes[:-size] * np.uint64(mix) + hashes[size:]
        size, mix = 2 * size, mix * mix % 2**64
        if size < FIRST_BLOCK:
            continue
        # Row k holds the blocks that begin less than ``size`` words after block k.
        rows = np.zeros((len(hashes) // size + 2, size), dtype=np.uint64)
        rows.reshape(-1)[: len(hashes)] = hashes
        again = (rows[1:] == rows[:-1, :1]).any(axis=1)
        if size == FIRST_BLOCK:
            again |= (rows[:-1, 1:] == rows[:-1, :1]).any(axis=1)
        for k in np.flatnonzero(again).tolist():
            if k * size < len(hashes):
                yield size, k * size


def z_function(words: list[int]) -> list[int]:
    """How many words from each place on equal those from the start on."""
    n = len(words)
    z, left, right = [n] + [0] * (n - 1), 0, 0
    for i in range(1, n):
        same = min(right - i, z[i - left]) if i < right else 0
        if i + same >= right:
            while i + same < n and words[same] == words[i + same]:
                same += 1
            left, right = i, i + same
        z[i] = same
    return z


def solve_tile(size: int, at: int, begin: int, words: np.ndarray) -> list[tuple[int, int, int]]:
    """Periods of a tile with the range of words that stand again one period later."""
    here = at - begin
    forward = np.array(z_function(words[here:].tolist()))
    shortest = 1 if size == FIRST_BLOCK else size
    periods = np.flatnonzero(forward[: 2 * size] >= size)
    periods = periods[periods >= shortest]
    if not len(periods):
        return []
    repeated = np.zeros(2 * size, dtype=bool)
    for root in (np.flatnonzero(forward[1:size] >= np.arange(1, size)[: len(forward) - 1]) + 1).tolist():
        if not repeated[root]:
            repeated[2 * root : root + int(forward[root]) + 1 : root] = True
    before = words[:here][::-1].tolist()
    reach = min(2 * size, len(words) - here)
    backward = z_function([*before, -1, *words[: here + reach][::-1].tolist()])
    out = []
    for q in periods[~repeated[periods]].tolist():
        back = backward[here + 1 + reach - q] if here else 0
        out.append((q, at - back, at + int(forward[q])))
    return out


def collapsed(text: str | None, runs: list[dict]) -> str:
    """The words of a text outside runs and in the first period of each, joined by spaces."""
    words = WORD.findall(text or "")
    dropped = np.zeros(len(words) + 1, dtype=np.int64)
    for run in runs:
        dropped[run["start"] + run["period"]] += 1
        dropped[run["start"] + run["length"]] -= 1
    return " ".join([w for w, n in zip(words, np.cumsum(dropped).tolist()) if not n])


def _fragments(held: DataFrame) -> DataFrame:
    """``row``, ``period``, ``begin`` and ``end`` of what repeats within each tile."""

    @F.pandas_udf(TILES)
    def tiles(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            words = word_numbers(text)
            out.append(
                [
                    {"size": size, "at": at, "begin": max(at - size, 0), "words": words[max(at - size, 0) : at + 4 * size]}
                    for size, at in recurring_blocks(words)
                ]
            )
        return pd.Series(out, dtype=object)

    @F.pandas_udf("array<struct<period: int, begin: int, end: int>>")
    def solve(size: pd.Series, at: pd.Series, begin: pd.Series, words: pd.Series) -> pd.Series:
        found = [solve_tile(*tile) for tile in zip(size, at, begin, words)]
        return pd.Series([[dict(zip(("period", "begin", "end"), f)) for f in t] for t in found], dtype=object)

    tile = held.select("row", F.explode(tiles("text")).alias("tile")).select("row", "tile.*")
    solved = tile.select("row", F.explode(solve("size", "at", "begin", "words")).alias("part"))
    return solved.select("row", "part.*")


def stitch(fragments: DataFrame) -> DataFrame:
    """``row`` and ``runs`` (``start``, ``length`` and ``period``, in order) from touching fragments."""
    one = Window.partitionBy("row", "period").orderBy("begin", "end")
    reached = F.max("end").over(one.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("begin") > reached, F.lit(True)).cast("int")
    whole = (
        fragments.withColumn("apart", apart)
        .withColumn("stretch", F.sum("apart").over(one))
        .groupBy("row", "period", "stretch")
        .agg(F.min("begin").alias("start"), F.max("end").alias("end"))
        .withColumn("length", F.col("end") - F.col("start") + F.col("period"))
        .where(F.col("length") >= F.greatest(F.lit(MIN_WORDS), MIN_PERIODS * F.col("period")))
    )
    run = F.struct(*[F.col(c).cast("long").alias(c) for c in ("start", "length", "period")])
    by_start = F.array_sort(F.collect_list(F.struct("start", "period", run.alias("run"))))
    return whole.groupBy("row").agg(F.transform(by_start, lambda r: r["run"]).alias("runs"))


def periodic_runs(docs: DataFrame, *, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every row of ``docs``.

    ``runs`` lists ``start`` (word number from 0), ``length`` and ``period`` by
    start, then period.  ``collapsed`` is the text with single spaces, in
    which each run says its words once.

    Null and empty texts have no runs and collapse to an empty text.  Repeated
    rows and ids are treated row by row.  Other columns are left out.
    """
    limit_batches(docs.sparkSession)

    @F.pandas_udf("boolean")
    def may_repeat(texts: pd.Series) -> pd.Series:
        return pd.Series([any(True for _ in recurring_blocks(word_numbers(t))) for t in texts], dtype=bool)

    @F.pandas_udf("string")
    def collapse(texts: pd.Series, runs: pd.Series) -> pd.Series:
        return pd.Series([collapsed(t, r) for t, r in zip(texts, runs)], dtype=object)

    # Inlined so that the text and the test are computed once, not again in every filter.
    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = texts.select("doc_id", F.inline(F.array(F.struct("text", may_repeat("text").alias("held")))))
    # Written once: the row numbers must stay the same for both uses below.
    held = stored(
        texts.where("held").select("doc_id", "text", F.monotonically_increasing_id().alias("row")),
        "texts-with-repeats",
    )
    none = F.expr("cast(array() as array<struct<start: bigint, length: bigint, period: bigint>>)")
    found = (
        held.join(stitch(_fragments(held)), "row", "left")
        .withColumn("runs", F.coalesce("runs", none))
        .select("doc_id", "runs", collapse("text", "runs").alias("collapsed"))
    )
    plain = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return texts.where("not held").select("doc_id", none.alias("runs"), plain.alias("collapsed")).unionByName(found)
