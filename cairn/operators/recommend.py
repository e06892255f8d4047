"""Columns that suit the ones a matrix row already has."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.operators import matrix
from cairn.runtime import broadcast_if_small, join_path, written

#: Matrix entries of one group of rows, and similarities of one strip of columns, on average.
GROUP_ENTRIES, STRIP_SIMILARITIES = 400_000, 2_000_000
#: Numbers that a task works on at a time.
AT_ONCE = 1_000_000


def _row_parts(starts: np.ndarray, costs: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Neighbouring rows, by number, whose entries cost about ``most`` together; one row at least."""
    per_row = np.cumsum(np.add.reduceat(costs, starts))
    begin = 0
    while begin < len(starts):
        done = per_row[begin - 1] if begin else 0
        end = max(int(np.searchsorted(per_row, done + most, side="right")), begin + 1)
        yield begin, end
        begin = end


def _best(scores: np.ndarray, columns: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row places, columns and scores of each row's ``count`` highest positive scores.

    ``columns`` ascend, so equal scores go to the smaller column.
    """
    least = np.zeros(len(scores))
    if scores.shape[1] > count:
        least = np.partition(scores, -count, axis=1)[:, -count]
    row, at = np.nonzero((scores >= least[:, None]) & (scores > 0))
    found = scores[row, at]
    order = np.lexsort((at, -found, row))
    row, at, found = row[order], at[order], found[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < count
    return row[kept], columns[at[kept]], found[kept]


def _rounded(scores: np.ndarray) -> np.ndarray:
    """Half up to nine decimals; doubles above a few million have no more than that."""
    return np.where(scores < 2**22, np.floor(scores * 1e9 + 0.5) / 1e9, scores)


def best_columns(rows: pd.DataFrame, similar: pd.DataFrame, count: int) -> pd.DataFrame:
    """``i, j, score`` of the best new columns for ``rows`` (``i, j, value``), each row's best first.

    ``similar`` has for each column ``k`` the arrays ``columns`` and
    ``values``: the columns like it and how much.  They are laid out as a full
    table if that is not much larger, and else followed one by one.
    """
    nothing = pd.DataFrame({"i": np.empty(0, np.int64), "j": np.empty(0, np.int64), "score": np.empty(0)})
    if not len(rows) or not len(similar):
        return nothing
    sizes = similar["columns"].map(len).to_numpy()
    columns, at = np.unique(np.concatenate(similar["columns"].to_list()), return_inverse=True)
    alike, ends = np.concatenate(similar["values"].to_list()), np.cumsum(sizes)
    table = None
    if len(similar) * len(columns) <= 8 * len(at):
        table = np.zeros((len(similar), len(columns)))
        table[np.repeat(np.arange(len(similar)), sizes), at] = alike

    rows = rows.sort_values(["i", "j"])
    i, own, value = (rows[c].to_numpy() for c in ("i", "j", "value"))
    k = pd.Index(similar["k"]).get_indexer(own)
    value, k = np.where(k < 0, 0.0, value), np.maximum(k, 0)
    starts = np.flatnonzero(np.r_[True, i[1:] != i[:-1]])
    bounds = np.r_[starts, len(i)]
    costs = np.full(len(i), len(columns)) if table is not None else sizes[k] + len(columns)
    found = []
    for begin, end in _row_parts(starts, costs, AT_ONCE):
        part = slice(bounds[begin], bounds[end])
        first = bounds[begin:end] - bounds[begin]
        row = np.repeat(np.arange(end - begin), np.diff(bounds[begin : end + 1]))
        if table is not None:
            scores = np.zeros((end - begin, len(columns)))
            nth = np.arange(len(row)) - first[row]
            for step in range(nth.max() + 1):
                now = np.flatnonzero(nth == step)
                scores[row[now]] += table[k[part][now]] * value[part][now, None]
        else:
            n = sizes[k[part]]
            steps = np.arange(n.sum()) + np.repeat(ends[k[part]] - np.cumsum(n), n)
            cell = np.repeat(row, n) * len(columns) + at[steps]
            terms = alike[steps] * np.repeat(value[part], n)
            scores = np.bincount(cell, terms, (end - begin) * len(columns)).reshape(end - begin, -1)
        place = np.minimum(np.searchsorted(columns, own[part]), len(columns) - 1)
        has = columns[place] == own[part]
        scores[row[has], place[has]] = 0.0
        best, j, score = _best(_rounded(scores), columns, count)
        found.append(pd.DataFrame({"i": i[part][first][best], "j": j, "score": score}))
    return pd.concat(found, ignore_index=True)


def _largest(entries: DataFrame, keys: list[str]) -> int:
    """Entries of the largest matrix."""
    return entries.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def recommend_columns(entries: DataFrame, count: int, folder: str, matrix_key: Sequence[str] = ()) -> DataFrame:
    """``*matrix_key, i, rank, j, score``: up to ``count`` new columns ``j`` for every row ``i``.

    Two columns are as similar as the cosine of the angle between them.  A
    column's score for a row adds up the row's values, each times the
    similarity of its column, rounded to nine decimals; only positive scores
    count, and ties go to the smaller column.  ``entries`` must be
    consolidated.  Columns that a row has are never recommended, not even
    where its value is zero.

    Similarities are the block product of the matrix, its columns scaled to
    length 1, with itself; two columns are equally like each other, so each pair
    is computed and stored once.  Scores are the matrix times the similarities.  Most
    of them are never recommended, so they are not stored: each group of rows
    meets the similarities of its columns, one strip of columns at a time, and
    passes on only the best of every row.  With one strip these are final, with
    more the strips' best are ranked together.  Intermediates are written to the
    new folder ``folder``.
    """
    keys = list(matrix_key)
    store = lambda df, name: written(df, join_path(folder, name))
    entries = store(entries.select(*keys, "i", "j", "value"), "entries")
    length = F.sqrt(F.sum(F.col("value") * F.col("value")))
    lengths = store(entries.groupBy(*keys, "j").agg(length.alias("_length")).where("_length > 0"), "lengths")
    scaled = entries.join(broadcast_if_small(lengths), [*keys, "j"]).withColumn(
        "value", F.col("value") / F.col("_length")
    )
    units = store(matrix.to_blocks(scaled.drop("_length"), keys), "units")
    alike = matrix.multiply_blocks(matrix.transpose_blocks(units, keys, sort_cells=False), units, keys, upper=True)
    upper = store(alike.where(F.col("value") != 0), "similarities")
    similarities = upper.unionByName(matrix.transpose(upper.where("i < j"), keys))

    groups = _largest(entries, keys) // GROUP_ENTRIES + 1
    strips = _largest(similarities, keys) // STRIP_SIMILARITIES + 1
    rows = entries.withColumn("_group", F.pmod(F.xxhash64("i"), F.lit(groups)).cast("int"))
    # Renamed, so that its columns are not taken for those of ``rows``.
    wanted = rows.select(*keys, "_group", "j").distinct().toDF(*keys, "_group", "k")
    similar = (
        similarities.groupBy(*keys, F.col("i").alias("k"), F.pmod("j", F.lit(strips)).cast("int").alias("_strip"))
        .agg(F.collect_list(F.struct("j", "value")).alias("_c"))
        .select(*keys, "k", "_strip", F.col("_c.j").alias("columns"), F.col("_c.value").alias("values"))
        .join(wanted, [*keys, "k"])
    )
    rows = rows.withColumn("_strip", F.explode(F.sequence(F.lit(0), F.lit(strips - 1))))

    def score(key: tuple, rows: pd.DataFrame, similar: pd.DataFrame) -> pd.DataFrame:
        best = best_columns(rows, similar, count)
        best["rank"] = best.groupby("i").cumcount() + 1
        for name, value in zip(keys, key):
            best[name] = value
        return best[[*keys, "i", "rank", "j", "score"]]

    together = [*keys, "_group", "_strip"]
    schema = entries.select(*keys, "i", F.lit(1).alias("rank"), "j", F.col("value").alias("score")).schema
    best = rows.groupBy(*together).cogroup(similar.groupBy(*together)).applyInPandas(score, schema)
    if strips > 1:
        order = Window.partitionBy(*keys, "i").orderBy(F.desc("score"), "j")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return best
