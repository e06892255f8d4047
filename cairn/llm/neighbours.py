"""Approximate nearest neighbours by inner product with an adaptive dimension scan.

Vectors are divided among lists by their nearest centre, and a query looks
only into the lists nearest to it.  Inside a list most candidates are given up
early: vectors are rotated at random, so the distance over the first columns
estimates the whole one, and a candidate is dropped as soon as a hypothesis
test on its partial distance puts it beyond the nearest ones found so far.
What remains is scored exactly, in double precision, on the original vectors.

One extra component makes all vectors equally long, which turns the largest
inner product into the smallest distance.

Lists are held in packs of bounded size, and so are the queries that look into
a list, so a crowded list becomes many small tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.tables import stored

#: Vectors the centres are fitted on, at most about.
SAMPLE = 20_000
#: Vectors in a list, about, as long as there are no more than ``MAX_LISTS`` lists.
LIST_SIZE, MAX_LISTS = 4_000, 4_096
#: Vectors and queries handled together.
PACK, QUERIES = 8_192, 256
#: Sampled vectors that are searched by brute force to find how many lists to probe.
TRIALS = 500
#: Columns scanned between two tests, and the width of the test.
COLUMNS, WIDTH = 32, 2.1
#: Share of the candidates below which they are picked out one by one.
FEW = 0.05
#: Rounding error of a squared distance in single precision, for vectors of length 1.
ROUNDING = 1e-5


@dataclass(frozen=True)
class Lists:
    """Centres of the lists and the rotation, in the space with the extra component."""

    centres: np.ndarray
    rotation: np.ndarray
    length: float

    def extend(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with the component that makes them all ``length`` long, rotated."""
        rest = np.maximum(self.length**2 - (vectors**2).sum(axis=1), 0)
        return np.column_stack([vectors, np.sqrt(rest)]) @ self.rotation

    def turn(self, queries: np.ndarray) -> np.ndarray:
        return np.column_stack([queries, np.zeros(len(queries))]) @ self.rotation

    def distances(self, points: np.ndarray) -> np.ndarray:
        return (self.centres**2).sum(axis=1) - 2 * points @ self.centres.T


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def fit_lists(sample: np.ndarray, length: float, count: int, seed: int = 5) -> Lists:
    """Centres by k-means on ``sample``."""
    draw = np.random.default_rng(seed)
    width = sample.shape[1] + 1
    rotation, _ = np.linalg.qr(draw.normal(size=(width, width)))
    lists = Lists(np.zeros((1, width)), rotation, length)
    points = lists.extend(sample)
    centres = points[draw.choice(len(points), size=min(count, len(points)), replace=False)]
    for _ in range(10):
        nearest = Lists(centres, rotation, length).distances(points).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return Lists(centres, rotation, length)


def scan(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, lists: Lists, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest vectors of a pack to each query: query ids, vector ids, scores."""
    q = lists.turn(queries).astype(np.float32)
    x = lists.extend(vectors).astype(np.float32)
    width = q.shape[1]
    part, pairs = np.zeros((len(q), len(x)), dtype=np.float32), None
    part[query_ids[:, None] == ids] = np.inf
    reach = np.full(len(q), np.inf, dtype=np.float32)
    for at in range(0, width, COLUMNS):
        own, columns = q[:, at : at + COLUMNS], x[:, at : at + COLUMNS]
        if pairs is None:
            part += (own**2).sum(axis=1)[:, None] + (columns**2).sum(axis=1)
            part -= 2 * own @ columns.T
            reach = np.minimum(reach, _reach(q, x, part, k) + ROUNDING * lists.length**2)
        else:
            part += ((own[pairs[0]] - columns[pairs[1]]) ** 2).sum(axis=1)
        seen = min(at + COLUMNS, width)
        limit = (1 + WIDTH * np.sqrt(1 / seen - 1 / width)) ** 2 * seen / width
        if pairs is None:
            left = part <= limit * reach[:, None]
            if np.count_nonzero(left) < FEW * left.size or seen == width:
                pairs, part = np.nonzero(left), part[left]
        else:
            left = part <= limit * reach[pairs[0]]
            pairs, part = (pairs[0][left], pairs[1][left]), part[left]
    rows = []
    for i, alive in enumerate(np.split(pairs[1], np.searchsorted(pairs[0], np.arange(1, len(q))))):
        alive = alive[ids[alive] != query_ids[i]]
        score = vectors[alive] @ queries[i]
        best = np.lexsort((ids[alive], -score))[:k]
        rows.append((np.full(len(best), query_ids[i]), ids[alive[best]], score[best]))
    return tuple(np.concatenate(column) for column in zip(*rows))


def _reach(q: np.ndarray, x: np.ndarray, part: np.ndarray, k: int) -> np.ndarray:
    """A distance within which each query has ``k`` vectors, from those nearest by ``part``."""
    if part.shape[1] <= k + 1:
        return np.full(len(q), np.inf, dtype=np.float32)
    near = np.argpartition(part, k - 1, axis=1)[:, :k]
    return np.array([((x[n] - point) ** 2).sum(axis=1).max() for n, point in zip(near, q)])


def enough_probes(lists: Lists, sample: np.ndarray, k: int, recall: float) -> int:
    """Lists a query must look into to meet ``recall`` of its ``k`` nearest.

    Measured on the sample by brute force.  Neighbours in a sample lie farther
    off than those in the whole table, so the whole table needs no more.
    """
    asked = sample[:TRIALS]
    scores = asked @ sample.T
    np.fill_diagonal(scores, -np.inf)
    near = np.argpartition(-scores, min(k, len(sample) - 1), axis=1)[:, :k]
    home = lists.distances(lists.extend(sample)).argmin(axis=1)
    place = lists.distances(lists.turn(asked)).argsort(axis=1).argsort(axis=1)
    return int(np.quantile(np.take_along_axis(place, home[near], axis=1), recall, method="higher")) + 1


def nearest_neighbours(
    vectors: DataFrame,
    is_query,
    *,
    id_column: str = "vec_id",
    vector: str = "embedding",
    k: int = 20,
    recall: float = 0.97,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest of each query.

    ``is_query`` is a condition on ``vec_id``.  Null ids and vectors that are
    null, zero, of an unusual width, or hold null or non-finite components
    take no part.  A repeated id counts once, with its smallest vector.  Equal
    scores are ranked by id.  Queries look into as many lists as ``recall``
    takes on a sample.  A query gets fewer than ``k`` rows only when
    there are fewer other vectors.
    """
    v = F.col("v")
    usable = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    clean = stored(
        vectors.select(F.col(id_column).alias("vec_id"), F.col(vector).alias("v"))
        .where(F.col("vec_id").isNotNull() & v.isNotNull())
        .where(usable & F.exists(v, lambda x: x != 0))
        .groupBy("vec_id")
        .agg(F.min("v").alias("v")),
        "vectors",
    )
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    widths = clean.groupBy(F.size("v").alias("width")).agg(
        F.count(F.lit(1)).alias("n"), F.max(square).alias("square")
    )
    common = widths.orderBy(F.desc("n"), "width").first()
    if common is None:
        return clean.select(
            F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")
        )
    clean = clean.where(F.size("v") == common["width"])
    share = SAMPLE / common["n"]
    sample = clean.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < share * (1 << 20)).toPandas()
    count = max(1, min(round(common["n"] / LIST_SIZE), MAX_LISTS))
    known = _matrix(sample.sort_values("vec_id").v)
    fitted = fit_lists(known, float(np.sqrt(common["square"])), count)
    probes = enough_probes(fitted, known, k, recall)
    lists = vectors.sparkSession.sparkContext.broadcast(fitted)  # at most MAX_LISTS centres

    @F.pandas_udf("int")
    def home(vectors: pd.Series) -> pd.Series:
        here = lists.value
        return pd.Series(here.distances(here.extend(_matrix(vectors))).argmin(axis=1))

    placed = stored(clean.withColumn("list", home("v")), "placed-vectors")
    sizes = np.zeros(len(fitted.centres), dtype=np.int64)
    for row in placed.groupBy("list").count().collect():  # one row per list
        sizes[row["list"]] = row["count"]

    @F.pandas_udf("array<int>")
    def probed(vectors: pd.Series) -> pd.Series:
        """The nearest lists, and more of them while they hold too few vectors."""
        here = lists.value
        order = here.distances(here.turn(_matrix(vectors))).argsort(axis=1)
        enough = (sizes[order].cumsum(axis=1) <= k).sum(axis=1) + 1
        return pd.Series([o[: max(probes, n)] for o, n in zip(order, enough)])

    def packed(rows: DataFrame, size: int, ids: str, values: str) -> DataFrame:
        """Rows of each list in packs of about ``size``."""
        counts = rows.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / size).alias("packs"))
        held = F.collect_list(F.struct("vec_id", "v"))
        return (
            rows.join(F.broadcast(counts), "list")  # one row per list
            .groupBy("list", F.pmod(F.xxhash64("vec_id"), F.col("packs")).alias("pack"))
            .agg(held.alias("held"))
            .select("list", F.col("held.vec_id").alias(ids), F.flatten("held.v").alias(values))
        )

    asked = clean.where(is_query).select("vec_id", "v", F.explode(probed("v")).alias("list"))
    work = packed(placed, PACK, "ids", "vectors").join(packed(asked, QUERIES, "query_ids", "queries"), "list")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        here = lists.value
        shape = (-1, len(here.rotation) - 1)
        for batch in batches:
            for row in batch.itertuples():
                found = scan(
                    np.asarray(row.queries, np.float64).reshape(shape),
                    np.asarray(row.query_ids),
                    np.asarray(row.vectors, np.float64).reshape(shape),
                    np.asarray(row.ids),
                    here,
                    k,
                )
                yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found)))

    found = work.drop("list").repartition(F.xxhash64("query_ids", "ids")).mapInPandas(
        search, "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
