"""Language identification by compression.

For each language a context tree records which byte followed each run of up
to three bytes.  A text is read with every tree: a byte seen after the longest
known context costs its code length there, and an unseen one pays the tree's
escape probability and falls back to a shorter context.  The language with the
shortest total code is the prediction.  The statistics are frozen after
training, so texts are scored independently and in any order.

The trees are learnt from a bounded sample of each language's text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.tables import limit_batches
from cairn.runtime import broadcast_if_small

ORDER = 3
#: Bytes of text learnt from in each language, about.
SAMPLE_BYTES = 2_000_000
#: Bytes scored at a time, so that very long texts need no more memory.
SLICE = 1 << 21
UNDETERMINED = "und"


def _slices(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of texts as (row numbers, where each begins, context-and-byte codes).

    Every text is preceded by ``ORDER`` zero bytes, and every byte becomes one
    32-bit number that holds it and the three bytes before it.
    """
    rows, parts, size = [], [], 0

    def packed():
        lengths = np.array([len(p) - ORDER for p in parts])
        data = np.frombuffer(b"".join(parts), dtype=np.uint8).astype(np.uint32)
        codes = data[ORDER:].copy()
        for back in range(1, ORDER + 1):
            codes |= data[ORDER - back : len(data) - back] << np.uint32(8 * back)
        begins = np.concatenate([[0], np.cumsum(lengths + ORDER)[:-1]])
        own = np.ones(len(codes), dtype=bool)
        for back in range(ORDER):  # codes that reach from one text into the next
            own[begins[1:] - 1 - back] = False
        return np.array(rows), np.concatenate([[0], np.cumsum(lengths)[:-1]]), codes[own]

    for row, text in enumerate(texts):
        data = bytes(ORDER) + (text or "").encode()
        for at in range(0, len(data) - ORDER, SLICE):
            rows.append(row)
            parts.append(data[at : at + SLICE + ORDER])
            size += len(parts[-1])
            if size >= SLICE:
                yield packed()
                rows, parts, size = [], [], 0
    if parts:
        yield packed()


class ContextTrees:
    """Frozen byte statistics of several languages and the code lengths they give."""

    def __init__(self, languages: list[str], language: np.ndarray, code: np.ndarray, count: np.ndarray):
        self.languages = languages
        self.orders = []
        for order in range(ORDER, -1, -1):
            key = (language.astype(np.uint64) << np.uint64(32)) | (
                code & np.uint64(2 ** (8 * (order + 1)) - 1)
            ).astype(np.uint64)
            seen, where = np.unique(key, return_inverse=True)
            times = np.bincount(where, weights=count)
            context, place = np.unique(seen >> np.uint64(8), return_inverse=True)
            self.orders.append(
                (seen, times, context, np.bincount(place, weights=times), np.bincount(place))
            )
        self.known = np.unique(code).astype(np.uint32)
        self.lengths = self.code_lengths(self.known)

    def code_lengths(self, codes: np.ndarray) -> np.ndarray:
        """Bits that each code's last byte takes after its context, a row for each language."""
        out = np.zeros((len(self.languages), len(codes)))
        for k in range(len(self.languages)):
            open_ = np.ones(len(codes), dtype=bool)
            for order, (seen, times, context, total, kinds) in zip(range(ORDER, -1, -1), self.orders):
                key = np.uint64(k << 32) | (codes.astype(np.uint64) & np.uint64(2 ** (8 * (order + 1)) - 1))
                at = np.minimum(np.searchsorted(context, key >> np.uint64(8)), len(context) - 1)
                reached = open_ & (context[at] == key >> np.uint64(8))
                whole = total[at] + kinds[at]
                byte = np.minimum(np.searchsorted(seen, key), len(seen) - 1)
                hit = reached & (seen[byte] == key)
                out[k][hit] += np.log2(whole[hit] / times[byte[hit]])
                missed = reached & ~hit
                out[k][missed] += np.log2(whole[missed] / kinds[at[missed]])
                open_ &= ~hit
            out[k][open_] += 8.0
        return out

    def total_lengths(self, texts: pd.Series) -> np.ndarray:
        """Code length of every text in every language, in bits."""
        totals = np.zeros((len(texts), len(self.languages)))
        for rows, begins, codes in _slices(texts):
            kind, different = pd.factorize(codes)
            at = np.minimum(np.searchsorted(self.known, different), len(self.known) - 1)
            lengths = self.lengths[:, at]
            new = self.known[at] != different
            if new.any():
                lengths[:, new] = self.code_lengths(different[new])
            for k, of_language in enumerate(lengths):
                np.add.at(totals[:, k], rows, np.add.reduceat(of_language[kind], begins))
        return totals


def fit_languages(docs: DataFrame, *, text: str = "text", language: str = "lang") -> ContextTrees | None:
    """Learn the trees from ``docs``; rows without a language or text are skipped.

    About ``SAMPLE_BYTES`` are taken from each language, as whole documents
    chosen by a hash of their text.  Returns None when there is nothing to learn.
    """
    limit_batches(docs.sparkSession)
    known = docs.select(F.col(language).alias("lang"), F.col(text).alias("text")).where(
        F.col("lang").isNotNull() & (F.octet_length("text") > 0)
    )
    sizes = known.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("bytes"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    sample = known.join(broadcast_if_small(sizes), "lang").where(draw * F.col("bytes") <= SAMPLE_BYTES)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                for _, _, codes in _slices(texts):
                    code, times = np.unique(codes, return_counts=True)
                    yield pd.DataFrame({"lang": name, "code": code.astype("int64"), "times": times})

    # bounded by the sample: at most one row for each sampled byte
    counts = (
        sample.select("lang", "text")
        .mapInPandas(count, "lang string, code long, times long")
        .groupBy("lang", "code")
        .agg(F.sum("times").alias("times"))
        .toPandas()
        .sort_values(["lang", "code"])
    )
    if counts.empty:
        return None
    names = sorted(counts.lang.unique())
    of = pd.Categorical(counts.lang, categories=names).codes
    return ContextTrees(names, of, counts.code.to_numpy(np.uint64), counts.times.to_numpy(float))


def identify_languages(docs: DataFrame, trees: ContextTrees | None, *, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (the prediction's share of the evidence).

    Null texts and texts without a letter are ``und`` with score 0, and so are
    all texts when ``trees`` is None.  Of languages with equal code lengths the
    first by name is taken.
    """
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if trees is None:
        return docs.withColumns({"lang_pred": nothing["lang"], "score": nothing["score"]})
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(trees)  # bounded by the training sample

    @F.pandas_udf("lang string, score double")
    def best(texts: pd.Series) -> pd.DataFrame:
        trees = shared.value
        bits = trees.total_lengths(texts)
        first = bits.argmin(axis=1)
        excess = np.minimum(bits - bits.min(axis=1, keepdims=True), 1000)
        return pd.DataFrame(
            {
                "lang": np.array(trees.languages, dtype=object)[first],
                "score": 1 / np.exp2(-excess).sum(axis=1),
            }
        )

    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    found = docs.withColumn("_found", F.when(has_letter, best(F.col(text))).otherwise(nothing))
    return found.withColumns(
        {"lang_pred": F.col("_found.lang"), "score": F.col("_found.score")}
    ).drop("_found")
