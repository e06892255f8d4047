"""Passages that documents share, exactly or with small changes.

1. Every document is sampled by minimizers: of each ``WINDOW`` neighbouring
   runs of ``SEED_WORDS`` words, the one with the smallest hash.  Equal
   passages are sampled alike.  A run that a document repeats is looked up
   twice: as it is, and told apart by how often it has occurred before, for
   texts that repeat one run over and over.  Long runs are sampled too, at least
   one in every passage of the least length: few unrelated documents hold
   them, so one match is enough.
2. Each sampled run is joined to its first document, so a run that a third of
   the corpus repeats gives one match per occurrence, never one per pair.
3. The matches of two documents are chained: in rising order in both, with a
   cost for the words between them.  A Fenwick tree holds the best chain that
   ends before each place.
4. Chains are aligned word by word between and around their matches.  Every
   stretch counts that is long enough and has enough words that agree.
5. The first document that holds a long run may hold none of the passage around
   it.  Where three places or more have a long run and the words around it
   differ, every stretch of the least length that no passage covers is looked
   up whole.  So each such stretch of equal words is found, whoever holds it first.

Words are compared by 32-bit hashes of their lower-case (A to Z) bytes.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cairn.llm.tables import discard, limit_batches, packed, stored, unpacked
from cairn.runtime import BROADCAST_MAX_ROWS, materialize

SEED_WORDS, WINDOW = 5, 16
#: Length of the long runs, in hundredths of the shortest passage.
LONG_PART = 64
FACTOR = 0x9E3779B97F4A7C15
#: Words between two matches at which a new chain is as good as going on.
MAX_GAP = 32
#: Words looked at together where a passage goes on past changed words.
STEP = 64
#: Words beyond the outermost matches that are compared at first; more where a passage goes on.
MARGIN, WIDER = 96, 32
#: Occurrences from which a run is joined apart from the others, and the part of all runs that is counted for it.
FREQUENT, FREQUENT_SAMPLE = 2_000, 50
#: Words of short documents that are sampled at a time.
WORDS_TOGETHER = 200_000
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
TO_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def word_hashes(text: str | None) -> np.ndarray:
    # bytes are split at exactly the white space that WORDS leaves out
    words = (text or "").encode().translate(TO_LOWER).split()
    return np.frombuffer(b"".join(map(xxhash.xxh32_digest, words)), dtype=">u4").astype(np.uint32)


def _times_before(values: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """How often each value occurs before its place in its document; ``owners`` tells the documents."""
    order = np.lexsort((values, owners))
    ordered, times, here = values[order], np.empty(len(values), dtype=np.uint64), np.arange(len(values))
    is_new = np.ones(len(values), dtype=bool)
    is_new[1:] = (ordered[1:] != ordered[:-1]) | (np.diff(owners[order]) != 0)
    times[order] = here - np.maximum.accumulate(np.where(is_new, here, 0))
    return times


def _run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, at the same cost for every size."""
    # Sums of words times powers of an odd number, modulo 2**64: a run is the difference of two.
    steps = np.full(len(words), FACTOR, dtype=np.uint64)
    steps[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * np.cumprod(steps), dtype=np.uint64)])
    steps[1:] = pow(FACTOR, -1, 2**64)
    runs = (sums[size:] - sums[:-size]) * np.cumprod(steps)[: len(words) - size + 1]
    for _ in range(2):
        runs = (runs ^ (runs >> np.uint64(32))) * np.uint64(FACTOR)
    return runs ^ (runs >> np.uint64(29))


def _ranges(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The first ``counts`` places from each of ``begins`` on."""
    return np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def minimizers(
    words: np.ndarray, begins: np.ndarray, sizes: np.ndarray, size: int, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the sampled runs of ``size`` words.

    ``words`` holds documents from ``begins`` on, with ``window`` words or more after each.
    """
    counts = np.maximum(sizes - size + 1, 0)
    runs, within = _run_hashes(words, size), _ranges(begins, counts)
    # Runs that leave their document are never the smallest.
    own = np.full(len(words) + window, 2**64 - 1, dtype=np.uint64)
    own[within] = runs[within]
    starts = _ranges(begins, np.where(counts > 0, np.maximum(counts - window + 1, 1), 0))
    places = sliding_window_view(own, window).argmin(axis=1)[starts] + starts
    places = places[np.diff(places, prepend=-1) != 0]
    return runs[places], places


def _long_words(min_words: int) -> int:
    return max(min_words * LONG_PART // 100, SEED_WORDS)


def seeds(texts: list[np.ndarray], min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The short and long runs of ``texts`` that are looked up in other documents.

    Gives the number of each run's text, its hash, its place and a hash of all
    words that a passage of ``min_words`` words around it can hold.  The last
    bit of a run's hash tells long runs; short ones have 0 for the words around.
    """
    long = _long_words(min_words)
    beside = max(min_words - long, 0)
    # Zeros keep the texts apart.
    ahead, apart = np.zeros(long + 2 * beside, np.uint32), np.zeros(max(WINDOW, beside + 1), np.uint32)
    words = np.concatenate([ahead, *[part for text in texts for part in (text, apart)]])
    sizes = np.array([len(text) for text in texts], dtype=np.int64)
    begins = len(ahead) + np.cumsum(sizes + len(apart)) - sizes - len(apart)
    owners, hashes, places, around = [], [], [], []
    for is_long, (size, window) in enumerate([(SEED_WORDS, WINDOW), (long, beside + 1)]):
        runs, at = minimizers(words, begins, sizes, size, window)
        runs = runs & np.uint64(2**64 - 2) | np.uint64(is_long)
        owner = np.searchsorted(begins, at, side="right") - 1
        times = _times_before(runs, owner)
        again = times > 0
        near = _run_hashes(words, len(ahead))[at - beside].astype(np.uint32) if is_long else np.zeros(len(at), np.uint32)
        # A run's second place is matched with the first and with the second place elsewhere.
        hashes += [runs, (runs + times * np.uint64(2))[again]]
        for column, values in ((owners, owner), (places, at - begins[owner]), (around, near)):
            column += [values, values[again]]
    return (
        np.concatenate(owners),
        np.concatenate(hashes).view(np.int64),
        np.concatenate(places).astype(np.int32),
        np.concatenate(around).view(np.int32),
    )


def uncertain_stretches(
    words: np.ndarray, places: np.ndarray, begins: np.ndarray, ends: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and places of all stretches of ``min_words`` words around the long runs at ``places``.

    Also tells which of them lie in a passage from one of ``begins`` to its end.
    """
    long = _long_words(min_words)
    size = max(min_words, long)
    if len(words) < size:
        return np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, bool)
    at = np.unique(np.asarray(places)[:, None] - np.arange(size - long + 1))
    at = at[(at >= 0) & (at <= len(words) - size)]
    covered = np.zeros(len(words), dtype=bool)
    for begin, end in zip(begins, ends):
        covered[begin : max(end - size + 1, begin)] = True
    return _run_hashes(words, size)[at].view(np.int64), at.astype(np.int32), covered[at]


def chain(places: np.ndarray, others: np.ndarray, long: np.ndarray) -> list[list[int]]:
    """Collinear chains of at least two matches or one ``long`` one, each a list of match numbers.

    A match is worth ``MAX_GAP``; going on from another match costs half the
    words passed over in either document.  That cost is a sum of a part for
    each match, so the best predecessor is a prefix maximum over ``others``.
    """
    order = np.lexsort((-others, places)).tolist()
    xs, ys = places.tolist(), others.tolist()
    ranks = sorted(set(ys))
    tree = [(0.0, -1)] * (len(ranks) + 1)
    best, before = [0.0] * len(xs), [-1] * len(xs)
    for i in order:
        x, y = xs[i], ys[i]
        rank = bisect_left(ranks, y)
        top, node = (0.0, -1), rank
        while node:
            top = max(top, tree[node])
            node -= node & -node
        shift = (x + y) / 2
        going_on = top[0] - shift if top[1] >= 0 else 0.0
        best[i] = MAX_GAP + max(going_on, 0.0)
        before[i] = top[1] if going_on > 0 else -1
        node = rank + 1
        entry = (best[i] + shift, i)
        while node < len(tree):
            tree[node] = max(tree[node], entry)
            node += node & -node
    chains, used, reached = [], set(), set()
    for i in sorted(order, key=lambda i: -best[i]):
        links = []
        while i >= 0 and i not in used:
            used.add(i)
            links.append(i)
            i = before[i]
        # A short and a long run can start at one place.
        matches = {(xs[i], ys[i]) for i in links}
        if (len(links) > 1 or links and long[links[0]]) and not matches <= reached:
            reached |= matches
            chains.append(links[::-1])
    return chains


def _blocks(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int]]:
    """Places in ``a`` and ``b`` and lengths of the runs of words that agree, in order."""
    if not len(a) or not len(b):
        return []
    if len(a) == len(b) and (a == b).all():
        return [(0, 0, len(a))]
    return SequenceMatcher(None, a.tolist(), b.tolist(), autojunk=False).get_matching_blocks()[:-1]


def _equal_run(a: np.ndarray, b: np.ndarray) -> int:
    """Words that agree from the start of ``a`` and ``b`` up to the first that differ."""
    n, size = min(len(a), len(b)), STEP
    begin = 0
    while begin < n:
        differ = np.flatnonzero(a[begin : min(begin + size, n)] != b[begin : min(begin + size, n)])
        if len(differ):
            return begin + int(differ[0])
        begin, size = begin + size, 2 * size
    return n


def _onward(a: np.ndarray, b: np.ndarray) -> tuple[list[tuple[int, int, int]], tuple[int, int]]:
    """Blocks from the start of ``a`` and ``b`` on, past changed words, while half of the words agree.

    Also gives how many words of each were left for the last look ahead.
    """
    blocks, x, y = [], 0, 0
    while True:
        near = _blocks(a[x : x + STEP], b[y : y + STEP])
        blocks += [(x + i, y + j, n) for i, j, n in near]
        if 2 * sum(n for _, _, n in near) < STEP:
            return blocks, (len(a) - x, len(b) - y)
        x, y = x + near[-1][0] + near[-1][2], y + near[-1][1] + near[-1][2]
        n = _equal_run(a[x:], b[y:])
        if n:
            blocks.append((x, y, n))
            x, y = x + n, y + n


def _backward(a: np.ndarray, b: np.ndarray) -> tuple[list[tuple[int, int, int]], tuple[int, int]]:
    """The same from the end of ``a`` and ``b`` towards their start."""
    blocks, left = _onward(a[::-1], b[::-1])
    return [(len(a) - x - n, len(b) - y - n, n) for x, y, n in reversed(blocks)], left


def _chain_blocks(
    a: np.ndarray, b: np.ndarray, places: list[int], others: list[int]
) -> tuple[list[tuple[int, int, int]], tuple[int, int], tuple[int, int]]:
    """All blocks around and between a chain's matches, and the words left before and after them."""
    x, y = places[0], others[0]
    blocks, left_before = _backward(a[:x], b[:y])
    for next_x, next_y in zip(places, others):
        if next_x < x or next_y < y:
            continue
        if max(next_x - x, next_y - y) <= 2 * STEP:
            blocks += [(x + i, y + j, n) for i, j, n in _blocks(a[x:next_x], b[y:next_y])]
        else:
            after, _ = _onward(a[x:next_x], b[y:next_y])
            blocks += [(x + i, y + j, n) for i, j, n in after]
            if after:
                x, y = x + after[-1][0] + after[-1][2], y + after[-1][1] + after[-1][2]
            blocks += [(x + i, y + j, n) for i, j, n in _backward(a[x:next_x], b[y:next_y])[0]]
        n = _equal_run(a[next_x:], b[next_y:])
        blocks.append((next_x, next_y, n))
        x, y = next_x + n, next_y + n
    after, left_after = _onward(a[x:], b[y:])
    return blocks + [(x + i, y + j, n) for i, j, n in after], left_before, left_after


def _parts(blocks: list[tuple[int, int, int]], price: float) -> list[list[tuple[int, int, int]]]:
    """``blocks`` parted where more than about ``MAX_GAP`` words in a row differ."""
    parts, begin = [], 0
    while begin < len(blocks):
        score, top, cut = 0.0, 0.0, begin + 1
        for k in range(begin, len(blocks)):
            x, y, n = blocks[k]
            if k > begin:
                before = blocks[k - 1]
                score -= price * max(x - before[0] - before[2], y - before[1] - before[2])
                if top - score > price * MAX_GAP:
                    break
            score += n
            if score >= top:
                top, cut = score, k + 1
        else:
            cut = len(blocks)
        parts.append(blocks[begin:cut])
        begin = cut
    return parts


def _best_stretches(
    blocks: list[tuple[int, int, int]], price: float, min_words: int
) -> list[tuple[int, int, int, int, int]]:
    """The best stretch of at least ``min_words`` words, then the best ones on either side of it."""
    found, todo = [], [blocks]
    while todo:
        blocks = todo.pop()
        if not blocks or blocks[-1][0] + blocks[-1][2] - blocks[0][0] < min_words:
            continue
        scores, score = [], 0.0
        for k, (x, y, n) in enumerate(blocks):
            if k:
                before = blocks[k - 1]
                score -= price * max(x - before[0] - before[2], y - before[1] - before[2])
            scores.append(score)
            score += n
        best, low, first = (-1e-6, 0, 0), 0, 0
        for k, (x, y, n) in enumerate(blocks):
            while first <= k and x + n - blocks[first][0] >= min_words:
                low = first if scores[first] < scores[low] else low
                first += 1
            if first:
                best = max(best, (scores[k] + n - scores[low], low, k + 1))
        _, i, j = best
        if j:
            (x, y, _), (end_x, end_y, n) = blocks[i], blocks[j - 1]
            found.append((x, end_x + n, y, end_y + n, sum(m for _, _, m in blocks[i:j])))
            todo += [blocks[:i], blocks[j:]]
    return sorted(found)


def align(
    a: np.ndarray,
    b: np.ndarray,
    places: np.ndarray,
    others: np.ndarray,
    similarity: float,
    min_words: int,
) -> tuple[list[tuple[int, int, int, int, int]], tuple[int, int], tuple[int, int]]:
    """The passages of a chain: begin and end in ``a`` and ``b``, and words that agree.

    Words that agree score one, others cost a price.  The price makes every
    stretch without a negative score at least ``similarity`` alike.  Also
    gives the words of ``a`` and ``b`` that were left before and after them.
    """
    blocks, before, after = _chain_blocks(a, b, places.tolist(), others.tolist())
    price = similarity / (1 - similarity)
    found = [p for part in _parts(blocks, price) for p in _best_stretches(part, price, min_words)]
    return found, before, after


def _is_covered(
    covered: np.ndarray, a: np.ndarray, b: np.ndarray, places: np.ndarray, others: np.ndarray, min_words: int
) -> bool:
    """Whether a chain's matches, and the words that agree on either side, are in passages already."""
    x, y, last, last_other = places[0], others[0], places[-1], others[-1]
    before = _equal_run(a[max(x - min_words, 0) : x][::-1], b[max(y - min_words, 0) : y][::-1])
    after = _equal_run(a[last : last + min_words], b[last_other : last_other + min_words])
    return bool(covered[places].all() and covered[x - before] and covered[last + max(after, 1) - 1])


def align_all(
    a: np.ndarray,
    b: np.ndarray,
    chains: list[tuple[np.ndarray, np.ndarray]],
    more: tuple[tuple[bool, bool], tuple[bool, bool]],
    similarity: float,
    min_words: int,
) -> tuple[list[tuple[int, int, int, int, int]], bool]:
    """The passages of all chains of two documents, and whether one may go on beyond the given words.

    ``more`` tells whether ``a`` and ``b`` have more words before and after
    the given ones.  A text that repeats itself has very many chains; those
    that lie in passages found before are passed over.
    """
    covered, found, goes_on = np.zeros(len(a), dtype=bool), [], False
    for places, others in chains:
        if _is_covered(covered, a, b, places, others, min_words):
            continue
        got, before, after = align(a, b, places, others, similarity, min_words)
        goes_on = goes_on or _goes_on(before, more[0]) or _goes_on(after, more[1])
        for passage in got:
            if not covered[passage[0] : passage[1]].all():
                found.append(passage)
                covered[passage[0] : passage[1]] = True
    return found, goes_on


def shared_passages(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    min_words: int = 50,
    similarity: float = 0.8,
) -> DataFrame:
    """Passages of at least ``min_words`` words that an earlier document (by id) holds too.

    One row per passage and earlier document: ``doc_id``, ``begin`` and
    ``end`` (in words, end excluded), ``first_doc_id``, ``first_begin``,
    ``first_end`` and ``matched_words``.  Null ids and texts take no part;
    rows that repeat an id count as one document's text each and are not
    compared with each other.
    """
    limit_batches(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text")).dropna()

    sampled = stored(_sampled_runs(texts, min_words), "sampled-runs")
    is_long = F.col("seed").bitwiseAND(1) == 1
    is_other = F.col("doc_id") != F.col("first_doc")
    is_uncertain = F.coalesce(F.col("around") != F.col("first_around"), F.lit(False))
    pairs = (
        _with_first_places(sampled)
        .where(is_other | is_uncertain)
        .groupBy("doc_id", "first_doc")
        .agg(
            F.collect_list(F.when(is_other, F.col("place"))).alias("places"),
            F.collect_list(F.when(is_other, F.col("first_place"))).alias("others"),
            F.collect_list(F.when(is_other, is_long)).alias("long"),
            F.collect_list(F.when(is_uncertain, F.col("place"))).alias("uncertain"),
        )
        .where((F.size("places") > 1) | F.get("long", F.lit(0)) | (F.size("uncertain") > 0))
    )
    chained = stored(
        pairs.select("doc_id", "first_doc", _chains(), "uncertain").where(
            (F.size("chains") > 0) | (F.size("uncertain") > 0)
        ),
        "chains",
    )
    discard(sampled)
    linked = chained.where(F.size("chains") > 0).drop("uncertain")
    found = _passages_of(texts, linked, similarity, min_words)
    places = chained.where(F.size("uncertain") > 0).select("doc_id", "uncertain")
    if not places.isEmpty():
        rest = _stretches_elsewhere(texts, places, found, min_words)
        found = found.union(_passages_of(texts, rest, similarity, min_words))
    return found.select(
        "doc_id",
        "p.begin",
        "p.end",
        F.col("first_doc").alias("first_doc_id"),
        "p.first_begin",
        "p.first_end",
        "p.matched_words",
    )


def _sampled_runs(texts: DataFrame, min_words: int) -> DataFrame:
    """``doc_id``, ``seed``, ``place`` and ``around`` of every run that is looked up."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [word_hashes(t) for t in batch["text"].to_pylist()]
            # Short documents are sampled together, which takes far less time than one by one.
            parts = np.cumsum([len(w) for w in words]) // WORDS_TOGETHER
            for part in np.unique(parts):
                rows = np.flatnonzero(parts == part)
                owners, *found = seeds([words[r] for r in rows], min_words)
                ids = batch["doc_id"].take(pa.array(rows[owners]))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, found)], ["doc_id", "seed", "place", "around"])

    columns = StructType([texts.schema["doc_id"]]).add("seed", "long").add("place", "integer").add("around", "integer")
    return texts.mapInArrow(sample, columns)


def _first_places(sampled: DataFrame) -> DataFrame:
    """The first document and place of every run that several documents hold."""
    return (
        sampled.groupBy("seed")
        .agg(
            F.min(F.struct("doc_id", "place", "around")).alias("first"),
            F.max("doc_id").alias("last_doc"),
            (F.count("*") > 2).alias("many"),
        )
        .where(F.col("first.doc_id") < F.col("last_doc"))
        .select(
            "seed",
            F.col("first.doc_id").alias("first_doc"),
            F.col("first.place").alias("first_place"),
            F.when(F.col("many"), F.col("first.around")).alias("first_around"),
        )
    )


def _with_first_places(sampled: DataFrame) -> DataFrame:
    """Every sampled run that several documents hold, with its first document and place.

    Runs are shuffled once, for their first places and for the join.  Very
    frequent ones would fill single tasks: their first places are found by
    partial aggregation and broadcast.  A sample tells which runs are frequent;
    it decides only how a run is joined.
    """
    counts = sampled.sample(1 / FREQUENT_SAMPLE, seed=1).groupBy("seed").count()
    frequent = materialize(counts.where(F.col("count") >= FREQUENT // FREQUENT_SAMPLE).select("seed"))
    if frequent.isEmpty():
        rest = sampled.repartition("seed")
        return rest.join(_first_places(rest), "seed")
    rest = sampled.join(F.broadcast(frequent), "seed", "left_anti").repartition("seed")
    often = sampled.join(F.broadcast(frequent), "seed", "left_semi")
    return rest.join(_first_places(rest), "seed").unionByName(often.join(F.broadcast(_first_places(often)), "seed"))


def _chains() -> Column:
    """The chains of the matches in ``places``, ``others`` and ``long``."""

    @F.arrow_udf("array<struct<places: array<int>, others: array<int>>>")
    def chains(places: pa.Array, others: pa.Array, long: pa.Array) -> pa.Array:
        ends = places.offsets.to_numpy() - places.offsets[0].as_py()
        xs, ys, is_long = (column.flatten().to_numpy(zero_copy_only=False) for column in (places, others, long))
        links, chain_ends, row_ends = [], [0], [0]
        for i, j in zip(ends.tolist(), ends[1:].tolist()):
            for found in chain(xs[i:j], ys[i:j], is_long[i:j]):
                links += [i + link for link in found]
                chain_ends.append(len(links))
            row_ends.append(len(chain_ends) - 1)
        taken = np.array(links, dtype=np.int64)
        lists = [pa.ListArray.from_arrays(pa.array(chain_ends, pa.int32()), pa.array(v[taken], pa.int32())) for v in (xs, ys)]
        structs = pa.StructArray.from_arrays(lists, ["places", "others"])
        return pa.ListArray.from_arrays(pa.array(row_ends, pa.int32()), structs)

    return chains("places", "others", "long").alias("chains")


def _stretches_elsewhere(texts: DataFrame, places: DataFrame, found: DataFrame, min_words: int) -> DataFrame:
    """Chains of the stretches around ``uncertain`` runs that no passage ``found`` covers.

    Each stretch is looked up whole and joined to the first document that holds it.
    """
    wanted = places.groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("uncertain"))).alias("places"))
    spans = found.groupBy("doc_id").agg(F.collect_list("p.begin").alias("begins"), F.collect_list("p.end").alias("ends"))
    none = F.array().cast("array<int>")

    @F.pandas_udf("hashes array<long>, at array<int>, covered array<boolean>")
    def look(texts: pd.Series, places: pd.Series, begins: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = [uncertain_stretches(word_hashes(t), *row, min_words) for t, *row in zip(texts, places, begins, ends)]
        return pd.DataFrame(dict(zip(["hashes", "at", "covered"], map(list, zip(*rows)))))

    looked = (
        _texts_with(texts, wanted.join(spans, "doc_id", "left"), places.count())
        .select("doc_id", look("text", "places", F.coalesce("begins", none), F.coalesce("ends", none)).alias("s"))
        .select("doc_id", F.explode(F.arrays_zip("s.hashes", "s.at", "s.covered")).alias("s"))
    )
    stretches = stored(
        looked.select("doc_id", F.col("s.hashes").alias("hash"), F.col("s.at").alias("place"), F.col("s.covered").alias("covered")),
        "uncertain-stretches",
    )
    firsts = (
        stretches.groupBy("hash")
        .agg(F.min(F.struct("doc_id", "place")).alias("first"), F.max("doc_id").alias("last_doc"))
        .where(F.col("first.doc_id") < F.col("last_doc"))
        .select("hash", F.col("first.doc_id").alias("first_doc"), F.col("first.place").alias("first_place"))
    )
    pairs = (
        stretches.where(~F.col("covered"))
        .join(firsts, "hash")
        .where(F.col("doc_id") != F.col("first_doc"))
        .groupBy("doc_id", "first_doc")
        .agg(
            F.collect_list("place").alias("places"),
            F.collect_list("first_place").alias("others"),
            F.collect_list(F.lit(True)).alias("long"),
        )
    )
    chained = stored(pairs.select("doc_id", "first_doc", _chains()), "more-chains")
    discard(stretches)
    return chained


def _texts_with(texts: DataFrame, wanted: DataFrame, rows: int) -> DataFrame:
    """``texts`` joined to what is ``wanted`` of them; they stay where they are if that came from few ``rows``."""
    return texts.join(F.broadcast(wanted) if rows <= BROADCAST_MAX_ROWS else wanted, "doc_id")


def _passages_of(texts: DataFrame, chained: DataFrame, similarity: float, min_words: int) -> DataFrame:
    """Each passage ``p`` of the chained documents, with ever more words around their chains while it goes on."""
    margin, found = MARGIN, []
    while True:
        lines_up, stretches = _compare(texts, chained, margin, similarity, min_words)
        compared = stored(lines_up, "compared")
        discard(stretches)
        found.append(compared.where(F.size("chains") == 0).select("doc_id", "first_doc", F.explode("found").alias("p")))
        chained = compared.where(F.size("chains") > 0).select("doc_id", "first_doc", "chains")
        if chained.isEmpty():
            return reduce(DataFrame.union, found)
        margin *= WIDER


def _compare(
    texts: DataFrame, chained: DataFrame, margin: int, similarity: float, min_words: int
) -> tuple[DataFrame, DataFrame]:
    """The passages ``found`` for each two documents, with ``margin`` words on either side of their chains.

    Documents whose passages may go on beyond the margin keep their
    ``chains``; those of the rest are empty.  Also gives the stored table of
    words that the result reads.
    """
    begin = lambda name: F.greatest(F.array_min(F.transform("chains", lambda c: c[name][0])) - margin, F.lit(0))
    end = lambda name: F.array_max(F.transform("chains", lambda c: F.element_at(c[name], -1))) + margin
    chained = chained.select(
        "*",
        begin("places").alias("begin"),
        end("places").alias("end"),
        begin("others").alias("first_begin"),
        end("others").alias("first_end"),
    )

    # The words of every stretch that takes part, cut out once however many documents are compared with it.
    own = chained.select("doc_id", "begin", "end")
    first = chained.select("first_doc", "first_begin", "first_end")
    wanted = own.union(first).distinct().groupBy("doc_id").agg(
        F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends")
    )

    @F.pandas_udf("array<binary>")
    def cut(texts: pd.Series, begins: pd.Series, ends: pd.Series) -> pd.Series:
        out = []
        for value, b, e in zip(texts, begins, ends):
            words = word_hashes(value)
            out.append([words[i:j].tobytes() for i, j in zip(b, e)])
        return pd.Series(out, dtype=object)

    zipped = F.arrays_zip("begins", "ends", cut("text", "begins", "ends").alias("words"))
    stretches = stored(
        _texts_with(texts, wanted, chained.count())
        .select("doc_id", F.explode(zipped).alias("s"))
        .select("doc_id", F.col("s.begins").alias("begin"), F.col("s.ends").alias("end"), "s.words"),
        "stretches",
    )
    firsts_words = stretches.toDF("first_doc", "first_begin", "first_end", "first_words")

    passage = "struct<begin: int, end: int, first_begin: int, first_end: int, matched_words: int>"

    @F.pandas_udf(f"found array<{passage}>, goes_on boolean")
    def aligned(a: pd.Series, b: pd.Series, chains: pd.Series, spans: pd.DataFrame) -> pd.DataFrame:
        names = ["begin", "end", "first_begin", "first_end", "matched_words"]
        found, goes_on = [], []
        for raw, first_raw, links, span in zip(a, b, chains, spans.itertuples(index=False)):
            words, first_words = np.frombuffer(raw, np.uint32), np.frombuffer(first_raw, np.uint32)
            at, first_at = span.begin, span.first_begin
            shifted = [(np.asarray(c["places"]) - at, np.asarray(c["others"]) - first_at) for c in links]
            after = (len(words) == span.end - at, len(first_words) == span.first_end - first_at)
            more = ((at > 0, first_at > 0), after)
            got, beyond = align_all(words, first_words, shifted, more, similarity, min_words)
            shift = (at, at, first_at, first_at, 0)
            found.append([dict(zip(names, map(sum, zip(g, shift)))) for g in got])
            goes_on.append(beyond)
        return pd.DataFrame({"found": found, "goes_on": goes_on})

    compared = chained.join(stretches, ["doc_id", "begin", "end"]).join(
        firsts_words, ["first_doc", "first_begin", "first_end"]
    )
    spans = F.struct("begin", "end", "first_begin", "first_end")
    found = compared.select(
        "doc_id", "first_doc", "chains", aligned("words", "first_words", "chains", spans).alias("a")
    ).select(
        "doc_id",
        "first_doc",
        F.filter("chains", lambda _: F.col("a.goes_on")).alias("chains"),
        "a.found",
    )
    return found, stretches


def _goes_on(left: tuple[int, int], more: tuple[bool, bool]) -> bool:
    """Whether words that were not given could make a passage longer."""
    at_end = any(not n and not m for n, m in zip(left, more))
    return not at_end and any(n < STEP and m for n, m in zip(left, more))


def without_passages(value: str, begins: np.ndarray, ends: np.ndarray) -> str:
    """``value`` without the words from each begin to each end, and the space after them."""
    words = [m.start() for m in WORDS.finditer(value)] + [len(value)]
    kept, at = [], 0
    for begin, end in sorted(zip(begins.tolist(), ends.tolist())):
        kept.append(value[at : max(words[min(begin, len(words) - 1)], at)])
        at = max(at, words[min(end, len(words) - 1)])
    return "".join([*kept, value[at:]])


def drop_repeated_passages(
    docs: DataFrame, passages: DataFrame, *, id_column: str | Column = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` with every passage of ``passages`` cut out; its first document keeps it.

    ``id_column`` names the column that ``passages`` calls ``doc_id``, or computes it.
    """

    @F.pandas_udf(StringType())
    def cut(texts: pd.Series, begins: pd.Series, ends: pd.Series) -> pd.Series:
        rows = zip(texts, begins, ends)
        return pd.Series([t if b is None else without_passages(t, b, e) for t, b, e in rows], dtype=object)

    limit_batches(docs.sparkSession)
    spans = passages.groupBy(F.col("doc_id").alias("_passage_doc")).agg(
        F.collect_list("begin").alias("_begins"), F.collect_list("end").alias("_ends")
    )
    key = F.col(id_column) if isinstance(id_column, str) else id_column
    joined = docs.select(packed(docs), key.alias("_id")).join(spans, F.col("_id") == F.col("_passage_doc"), "left")
    return joined.select(*unpacked(docs, **{text: cut(F.col("doc")[text], "_begins", "_ends")}))
