"""Distributed matrices as tables.

The canonical form is the coordinate (entry) table ``(i, j, value)``, with an
optional ``matrix_id`` so that many matrices are processed in one job.
Tiles are ``(block_i, block_j, cells array<struct<r, c, value>>)`` with
cells ordered by ``r`` then ``c``; a tile never holds more than
``rows_per_block * cols_per_block`` cells, so its size is bounded whatever
the matrix size.

Products:

* :func:`multiply_small` joins A's entries with a right-hand matrix that a
  count proves small (broadcast), then sums: no shuffle of A beyond the
  final aggregation.
* :func:`multiply_blocks` joins tiles on the shared block index, brings the
  pairs of one output tile together, multiplies each pair in an Arrow batch
  (sparse: by matching the shared index), and sums partial products per output
  cell.  This is the block matrix product; ``gram`` is ``transpose(A) * A`` on
  tiles.
* :func:`dense_gram` computes AᵀA of a tall dense ``array<double>`` column
  as ``d(d+1)/2`` sums in one aggregation (code-generated, one scan).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.operators.comoments import co_moments, correlations
from cairn.runtime import broadcast_if_small, guard, materialize, run_folder, written

BLOCK = 1024


def _keys(matrix_key: Sequence[str]) -> list[str]:
    return list(matrix_key)


def valid_entry(i: Column, j: Column, value: Column) -> Column:
    """An entry is valid when its value is present and both indices are >= 0."""
    return value.isNotNull() & (i >= 0) & (j >= 0)


def consolidate(entries: DataFrame, matrix_key: Sequence[str] = ()) -> DataFrame:
    """Valid entries with repeated coordinates added up (zero sums kept)."""
    keys = _keys(matrix_key)
    ok = valid_entry(F.col("i"), F.col("j"), F.col("value"))
    return (
        entries.where(ok)
        .groupBy(*keys, "i", "j")
        .agg(F.sum("value").alias("value"))
    )


def invalid_entries(entries: DataFrame) -> DataFrame:
    """Entries with a null value or a negative index (the quarantine)."""
    return entries.where(~F.coalesce(valid_entry(F.col("i"), F.col("j"), F.col("value")), F.lit(False)))


def validate(entries: DataFrame, matrix_key: Sequence[str] = ()) -> DataFrame:
    """Per matrix: entry counts by problem, repeated coordinates and shape."""
    keys = _keys(matrix_key)
    neg = (F.col("i") < 0) | (F.col("j") < 0)
    null_v = F.col("value").isNull()
    ok = ~neg & ~null_v
    per_coord = (
        entries.where(ok)
        .groupBy(*keys, "i", "j")
        .agg(F.count(F.lit(1)).alias("_k"))
        .groupBy(*keys)
        .agg(F.count_if(F.col("_k") > 1).alias("repeated_coordinates"))
    )
    counts = entries.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(neg).alias("negative_index"),
        F.count_if(null_v).alias("null_value"),
        F.count_if(ok).alias("valid"),
        F.count_if(ok & (F.col("value") == 0)).alias("explicit_zeros"),
        (F.max(F.when(ok, F.col("i"))) + 1).alias("num_rows"),
        (F.max(F.when(ok, F.col("j"))) + 1).alias("num_cols"),
    )
    if not keys:
        counts = counts.withColumn("_all", F.lit(0))
        per_coord = per_coord.withColumn("_all", F.lit(0))
    joined = counts.join(per_coord, keys or ["_all"], "left")
    return joined.select(
        *keys,
        *[
            F.col(c).cast("bigint")
            for c in ("entries", "negative_index", "null_value", "valid", "explicit_zeros")
        ],
        F.coalesce(F.col("repeated_coordinates"), F.lit(0)).cast("bigint").alias(
            "repeated_coordinates"
        ),
        F.col("num_rows").cast("bigint"),
        F.col("num_cols").cast("bigint"),
    )


def shape(entries: DataFrame, matrix_key: Sequence[str] = ()) -> DataFrame:
    """``num_rows, num_cols`` from the largest indices (per matrix)."""
    keys = _keys(matrix_key)
    grouped = entries.groupBy(*keys) if keys else entries.groupBy()
    return grouped.agg(
        (F.max("i") + 1).cast("bigint").alias("num_rows"),
        (F.max("j") + 1).cast("bigint").alias("num_cols"),
    )


def transpose(entries: DataFrame, matrix_key: Sequence[str] = ()) -> DataFrame:
    """Swap row and column indices: a projection, no shuffle."""
    keys = _keys(matrix_key)
    return entries.select(*keys, F.col("j").alias("i"), F.col("i").alias("j"), "value")


def to_blocks(
    entries: DataFrame,
    matrix_key: Sequence[str] = (),
    rows_per_block: int = BLOCK,
    cols_per_block: int = BLOCK,
) -> DataFrame:
    """Tile consolidated entries: one row per non-empty tile, cells sorted."""
    keys = _keys(matrix_key)
    cells = entries.select(
        *keys,
        F.expr(f"(i - pmod(i, {rows_per_block})) div {rows_per_block}").alias("block_i"),
        F.expr(f"(j - pmod(j, {cols_per_block})) div {cols_per_block}").alias("block_j"),
        F.struct(
            F.pmod(F.col("i"), F.lit(rows_per_block)).cast("int").alias("r"),
            F.pmod(F.col("j"), F.lit(cols_per_block)).cast("int").alias("c"),
            F.col("value").cast("double").alias("value"),
        ).alias("cell"),
    )
    return cells.groupBy(*keys, "block_i", "block_j").agg(
        F.array_sort(F.collect_list("cell")).alias("cells")
    )


def transpose_blocks(
    blocks: DataFrame, matrix_key: Sequence[str] = (), sort_cells: bool = True
) -> DataFrame:
    """Transpose a tiled matrix: swap the block grid and every tile, no shuffle.

    ``sort_cells=False`` skips re-sorting each tile's cells, for tiles that
    only feed a product.
    """
    keys = _keys(matrix_key)
    swapped = F.transform(
        F.col("cells"),
        lambda cell: F.struct(
            cell["c"].alias("r"), cell["r"].alias("c"), cell["value"].alias("value")
        ),
    )
    return blocks.select(
        *keys,
        F.col("block_j").alias("block_i"),
        F.col("block_i").alias("block_j"),
        (F.array_sort(swapped) if sort_cells else swapped).alias("cells"),
    )


def blocks_to_entries(
    blocks: DataFrame,
    matrix_key: Sequence[str] = (),
    rows_per_block: int = BLOCK,
    cols_per_block: int = BLOCK,
) -> DataFrame:
    """Back from tiles to the coordinate table."""
    keys = _keys(matrix_key)
    cells = blocks.select(*keys, "block_i", "block_j", F.inline("cells"))
    return cells.select(
        *keys,
        (F.col("block_i") * rows_per_block + F.col("r")).cast("bigint").alias("i"),
        (F.col("block_j") * cols_per_block + F.col("c")).cast("bigint").alias("j"),
        "value",
    )


# A pair of tiles is multiplied densely (BLAS) when there are more single
# products than this fraction of the dense product's multiply-adds (a single
# product costs about as much as a thousand BLAS steps).
DENSE_TILE_RATIO = 1e-3


# Output tiles a task keeps open while summing its tile pairs; more are
# flushed, which bounds a task's memory at this many dense tiles.
MAX_OPEN_TILES = 16
# Tiles of either side that one group of an inner block's pairs takes.
TILES_PER_SIDE = 4
# Sparse partial products of one output tile that wait to be added up.
MAX_PARTS = 8
# Inner blocks whose pairs are added up in one task for an output tile.
INNER_PER_TASK = 64


def _tile_product_parts(lk, la, lv, rk, rb, rv):
    """One pair of tiles: ``("dense", values, seen)`` or ``("sparse", frame)``.

    The product sums over k of left[k, a] * right[k, b].  Sparse tiles are
    matched on k; dense enough tiles go through two matrix products (values,
    and presence counts that keep the structural entries whose sum is 0).
    """
    lk, la, rk, rb = (np.asarray(x, dtype=np.int64) for x in (lk, la, rk, rb))
    lv, rv = np.asarray(lv, dtype=float), np.asarray(rv, dtype=float)
    if lk.size == 0 or rk.size == 0:
        return None
    kmax = int(max(lk.max(), rk.max())) + 1
    offered = np.bincount(rk, minlength=kmax)
    merged_rows = int(np.dot(np.bincount(lk, minlength=kmax), offered))
    if merged_rows == 0:
        return None
    amax, bmax = int(la.max()) + 1, int(rb.max()) + 1
    if merged_rows > DENSE_TILE_RATIO * amax * kmax * bmax:
        left = np.zeros((amax, kmax))
        right = np.zeros((kmax, bmax))
        np.add.at(left, (la, lk), lv)
        np.add.at(right, (rk, rb), rv)
        # Presence counts are small integers, exact in single precision.
        left_seen = np.zeros((amax, kmax), dtype=np.float32)
        right_seen = np.zeros((kmax, bmax), dtype=np.float32)
        left_seen[la, lk] = 1.0
        right_seen[rk, rb] = 1.0
        finite = np.where(np.isfinite(left), left, 0.0) @ np.where(np.isfinite(right), right, 0.0)
        if not (np.isfinite(lv).all() and np.isfinite(rv).all()):
            finite += _not_finite(left, right, left_seen, right_seen)
        return ("dense", finite, (left_seen @ right_seen) > 0)
    # Every left entry meets the right entries of its k, which lie side by side once sorted.
    order = np.argsort(rk, kind="stable")
    matches = offered[lk]
    first = (np.cumsum(offered) - offered)[lk] - (np.cumsum(matches) - matches)
    at = order[np.repeat(first, matches) + np.arange(merged_rows)]
    a, b, value = np.repeat(la, matches), rb[at], np.repeat(lv, matches) * rv[at]
    if merged_rows * 8 < amax * bmax:
        return ("sparse", pd.DataFrame({"a": a, "b": b, "value": value}))
    cell = a * bmax + b
    values = np.bincount(cell, weights=value, minlength=amax * bmax)
    seen = np.bincount(cell, minlength=amax * bmax) > 0
    return ("dense", values.reshape(amax, bmax), seen.reshape(amax, bmax))


def _not_finite(left, right, left_seen, right_seen) -> np.ndarray:
    """What products with an infinite or undefined factor add to each output cell: 0, +-inf or NaN.

    An absent entry is no factor, but a stored zero is, and zero times infinity
    is undefined.  Such products are counted by kind with a few more matrix
    products, so a tile full of them needs no more room than any other.
    """

    def kinds(tile, seen):
        sign = np.sign(np.nan_to_num(tile, nan=0.0)).astype(np.float32)
        endless = np.isinf(tile).astype(np.float32)
        undefined = np.isnan(tile).astype(np.float32)
        zero = seen * (tile == 0)
        return sign, endless, undefined, zero

    (ls, li, lu, lz), (rs, ri, ru, rz) = kinds(left, left_seen), kinds(right, right_seen)
    lf, rf = ls * (1 - li), rs * (1 - ri)
    undefined = np.hstack([lu, left_seen, li, lz]) @ np.vstack([right_seen, ru, rz, ri])
    endless = np.hstack([li, np.abs(lf)]) @ np.vstack([np.abs(rs), ri])
    balance = np.hstack([li * ls, lf]) @ np.vstack([rs, ri * rs])
    out = np.where(endless > 0, np.where(balance > 0, np.inf, -np.inf), 0.0)
    return np.where((undefined > 0) | (endless > np.abs(balance)), np.nan, out)


def _tile_cells(parts) -> pd.DataFrame:
    """Sum the partial products of one output tile into ``a, b, value``."""
    dense = [p for p in parts if p[0] == "dense"]
    sparse = [p[1] for p in parts if p[0] == "sparse"]
    if dense:
        shape = (
            max(p[1].shape[0] for p in dense),
            max(p[1].shape[1] for p in dense),
        )
        if sparse:
            cells = pd.concat(sparse, ignore_index=True)
            shape = (max(shape[0], int(cells.a.max()) + 1), max(shape[1], int(cells.b.max()) + 1))
        values = np.zeros(shape)
        seen = np.zeros(shape, dtype=bool)
        for _, v, m in dense:
            values[: v.shape[0], : v.shape[1]] += v
            seen[: m.shape[0], : m.shape[1]] |= m
        if sparse:
            np.add.at(values, (cells.a.to_numpy(), cells.b.to_numpy()), cells.value.to_numpy())
            seen[cells.a.to_numpy(), cells.b.to_numpy()] = True
        a, b = np.nonzero(seen)
        return pd.DataFrame({"a": a, "b": b, "value": values[a, b]})
    cells = pd.concat(sparse, ignore_index=True)
    return cells.groupby(["a", "b"], sort=False)["value"].sum().reset_index()


def _tile_product(lk, la, lv, rk, rb, rv) -> pd.DataFrame:
    """``a, b, value`` of one pair of tiles, for every (a, b) some k connects."""
    part = _tile_product_parts(lk, la, lv, rk, rb, rv)
    if part is None:
        return pd.DataFrame({"a": [], "b": [], "value": []})
    return _tile_cells([part])


class _OpenTile:
    """One output tile while its partial products are added up.

    Few cells are kept as a list; a tile that fills up becomes one table, so
    its size never depends on how many products it receives.
    """

    def __init__(self, block: int):
        self.block, self.cells, self.waiting, self.table = block, [], 0, None

    def add(self, part) -> None:
        if part[0] == "sparse":
            self.cells.append(part[1])
            self.waiting += len(part[1])
            if len(self.cells) == MAX_PARTS or self.waiting > self.block**2 // 16:
                self._settle()
            return
        values, seen = self._full()
        a, b = part[1].shape
        values[:a, :b] += part[1]
        seen[:a, :b] |= part[2]

    def _full(self) -> tuple[np.ndarray, np.ndarray]:
        if self.table is None:
            shape = (self.block, self.block)
            self.table = np.zeros(shape), np.zeros(shape, dtype=bool)
        return self.table

    def _settle(self) -> None:
        if self.table is None:
            merged = _tile_cells([("sparse", c) for c in self.cells])
            if len(merged) <= self.block**2 // 32:
                self.cells, self.waiting = [merged], len(merged)
                return
            self.cells = [merged]
        values, seen = self._full()
        for c in self.cells:
            at = (c["a"].to_numpy(), c["b"].to_numpy())
            np.add.at(values, at, c["value"].to_numpy())
            seen[at] = True
        self.cells, self.waiting = [], 0

    def result(self) -> pd.DataFrame:
        parts = [("sparse", c) for c in self.cells]
        return _tile_cells(parts if self.table is None else [("dense", *self.table), *parts])


def _tile_product_fn(keys: Sequence[str], block: int):
    """Products of paired tiles, summed per output tile within the task.

    A task keeps at most ``MAX_OPEN_TILES`` output tiles open, so each emits
    its cells once per task rather than once per tile pair (a map-side
    combine on tiles); the final sum over tasks is a cell-level aggregate.
    """

    def flush(open_tiles):
        while open_tiles:
            (key, oi, oj), tile = open_tiles.popitem()
            cells = tile.result()
            out = pd.DataFrame(
                {
                    "i": oi * block + cells["a"].to_numpy(dtype=np.int64),
                    "j": oj * block + cells["b"].to_numpy(dtype=np.int64),
                    "value": cells["value"].to_numpy(dtype=np.float64),
                }
            )
            for name, v in zip(keys, key):
                out[name] = v
            yield out[[*keys, "i", "j", "value"]]

    def products(batches):
        open_tiles: dict = {}
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                part = _tile_product_parts(row.lk, row.la, row.lv, row.rk, row.rb, row.rv)
                if part is None:
                    continue
                tile = (tuple(getattr(row, k) for k in keys), int(row.oi), int(row.oj))
                if tile not in open_tiles and len(open_tiles) >= MAX_OPEN_TILES:
                    yield from flush(open_tiles)
                open_tiles.setdefault(tile, _OpenTile(block)).add(part)
        yield from flush(open_tiles)

    return products


def _split_inner_blocks(lhs: DataFrame, rhs: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Deal the tile pairs of a busy inner block to several groups.

    With ``l`` left and ``r`` right tiles, an inner block has ``l * r`` pairs.
    Left tiles are dealt into bands and right tiles into strips of about
    ``TILES_PER_SIDE``; every band meets every strip in a group of its own, so
    a tile is copied once for each group it takes part in.  Most inner blocks
    have one band and one strip and copy nothing.
    """
    right_keys = [f"_r_{k}" for k in keys]
    wanted = lhs.groupBy(*keys, "_inner").agg(F.count(F.lit(1)).alias("_l"))
    offered = rhs.groupBy(*right_keys, "_inner_r").agg(F.count(F.lit(1)).alias("_r"))
    same = [wanted["_inner"] == offered["_inner_r"]] + [wanted[k] == offered[r] for k, r in zip(keys, right_keys)]
    groups = lambda n: F.ceil(F.col(n) / F.lit(float(TILES_PER_SIDE))).cast("int")
    split = materialize(
        wanted.join(offered, same)
        .select(*keys, "_inner", groups("_l").alias("_bands"), groups("_r").alias("_strips"))
        .where((F.col("_bands") > 1) | (F.col("_strips") > 1))
    )
    busy = broadcast_if_small(split)
    busy_r = broadcast_if_small(split.toDF(*right_keys, "_inner_r", "_bands", "_strips"))

    def dealt(side: DataFrame, groups: DataFrame, on: list[str], own: str, other: str, out: tuple[str, str]):
        number, copies = (F.coalesce(c, F.lit(1)) for c in (own, other))
        tile = F.pmod(F.xxhash64(F.col("oi" if "oi" in side.columns else "oj")), number)
        return side.join(groups, on, "left").select(
            *side.columns,
            tile.cast("int").alias(out[0]),
            F.explode(F.sequence(F.lit(0), copies - 1)).alias(out[1]),
        )

    return (
        dealt(lhs, busy, [*keys, "_inner"], "_bands", "_strips", ("_band", "_strip")),
        dealt(rhs, busy_r, [*right_keys, "_inner_r"], "_strips", "_bands", ("_strip_r", "_band_r")),
    )


def multiply_blocks(
    left: DataFrame,
    right: DataFrame,
    matrix_key: Sequence[str] = (),
    block: int = BLOCK,
    upper: bool = False,
) -> DataFrame:
    """Block product ``left * right`` of two tiled matrices (same tile size).

    Tiles pair up on left ``block_j`` = right ``block_i``; each pair is
    multiplied in a pandas batch (sparse tiles cost their non-zeros), and
    partial products are summed per output coordinate.  Pairs that have more
    products than entries are first brought together by output tile, so that
    entries are shuffled instead of products.  Returns coordinate entries
    ``*matrix_key, i, j, value`` for every coordinate that received a product,
    zero sums included.  ``upper`` leaves out those below the diagonal, which
    a symmetric product only repeats.
    """
    keys = _keys(matrix_key)
    lhs = left.select(
        *keys,
        F.col("block_i").alias("oi"),
        F.col("block_j").alias("_inner"),
        F.col("cells.c").alias("lk"),
        F.col("cells.r").alias("la"),
        F.col("cells.value").alias("lv"),
    )
    rhs = right.select(
        *[F.col(k).alias(f"_r_{k}") for k in keys],
        F.col("block_i").alias("_inner_r"),
        F.col("block_j").alias("oj"),
        F.col("cells.r").alias("rk"),
        F.col("cells.c").alias("rb"),
        F.col("cells.value").alias("rv"),
    )
    # Tile products are compute-heavy rows: both sides are hash-partitioned
    # on the shared block index with the session's partition count, which
    # the join reuses and adaptive execution does not coalesce away.
    parts = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    lhs, rhs = _split_inner_blocks(lhs, rhs, keys)
    lhs = lhs.repartition(parts, *keys, "_inner", "_band", "_strip")
    rhs = rhs.repartition(parts, *[f"_r_{k}" for k in keys], "_inner_r", "_band_r", "_strip_r")
    cond = [lhs[c] == rhs[f"{c}_r"] for c in ("_inner", "_band", "_strip")]
    cond += [lhs[k] == rhs[f"_r_{k}"] for k in keys]
    columns = [*keys, "oi", "oj", "lk", "la", "lv", "rk", "rb", "rv"]
    pairs = lhs.join(rhs, cond).select(*columns, "_inner")
    if upper:
        pairs = pairs.where("oi <= oj")
    schema = T.StructType(
        [pairs.schema[k] for k in keys]
        + [
            T.StructField("i", T.LongType()),
            T.StructField("j", T.LongType()),
            T.StructField("value", T.DoubleType()),
        ]
    )
    # On average an entry meets one of ``block`` shared indices: l * r / block products of l + r entries.
    l, r = F.size("lk").cast("double"), F.size("rk").cast("double")
    many = l * r > block * (l + r)
    together = [*keys, "oi", "oj", F.expr(f"_inner div {INNER_PER_TASK}")]
    gathered = pairs.where(many).repartition(parts, *together).sortWithinPartitions(*together)
    multiply = _tile_product_fn(keys, block)
    partial = gathered.select(*columns).mapInPandas(multiply, schema).union(
        pairs.where(~many).select(*columns).mapInPandas(multiply, schema)
    )
    if upper:
        partial = partial.where("i <= j")
    return partial.groupBy(*keys, "i", "j").agg(F.sum("value").alias("value"))


def gram(entries: DataFrame, matrix_key: Sequence[str] = (), block: int = BLOCK) -> DataFrame:
    """AᵀA of consolidated entries, computed on tiles as ``transpose(A) * A``."""
    tiles = written(to_blocks(entries, matrix_key, block, block), run_folder(entries.sparkSession, "tiles"))
    return multiply_blocks(
        transpose_blocks(tiles, matrix_key, sort_cells=False), tiles, matrix_key, block
    )


def multiply_small(
    entries: DataFrame,
    right: DataFrame,
    matrix_key: Sequence[str] = (),
) -> DataFrame:
    """``A * W`` for a right-hand matrix W proven small by a count.

    W is broadcast (or shuffled when the count is above the bound); each
    entry of A meets the row of W with its column index, and products are
    summed per output coordinate.  Column indices of A with no row in W
    contribute nothing.
    """
    keys = _keys(matrix_key)
    w = broadcast_if_small(
        right.select(F.col("i").alias("_k"), F.col("j").alias("_j"), F.col("value").alias("_w"))
    )
    joined = entries.join(w, entries["j"] == w["_k"])
    return joined.groupBy(*keys, "i", F.col("_j").alias("j")).agg(
        F.sum(F.col("value") * F.col("_w")).alias("value")
    )


def coordinate_rows(entries: DataFrame, matrix_key: Sequence[str] = ()) -> DataFrame:
    """One sparse row per non-empty matrix row, with the matrix's shape.

    ``size`` is the matrix's column count; ``indices`` ascending; values
    summed per coordinate beforehand (see :func:`consolidate`).
    """
    keys = _keys(matrix_key)
    shp = shape(entries, keys)
    rows = entries.groupBy(*keys, "i").agg(
        F.array_sort(F.collect_list(F.struct("j", "value"))).alias("_e")
    )
    if not keys:
        rows = rows.withColumn("_all", F.lit(0))
        shp = shp.withColumn("_all", F.lit(0))
    joined = rows.join(shp, keys or ["_all"])
    return joined.select(
        *keys,
        "i",
        F.col("num_cols").alias("size"),
        F.col("_e.j").cast("array<bigint>").alias("indices"),
        F.col("_e.value").cast("array<double>").alias("values"),
        "num_rows",
    )


def cells(entries: DataFrame, num_rows: int, num_cols: int) -> DataFrame:
    """Full ``num_rows x num_cols`` cell table with explicit zeros.

    Entries outside the shape fail the job.  The grid comes from
    ``spark.range`` (distributed), joined with the summed entries.
    """
    spark = entries.sparkSession
    summed = entries.groupBy("i", "j").agg(F.sum("value").alias("_v"))
    outside = (F.col("i") < 0) | (F.col("i") >= num_rows) | (F.col("j") < 0) | (F.col("j") >= num_cols)
    checked = summed.select(
        "i", "j", guard(F.col("_v"), outside, "an entry lies outside the matrix shape").alias("_v")
    )
    grid = spark.range(num_rows * num_cols).select(
        (F.col("id") / num_cols).cast("bigint").alias("i"),
        F.pmod(F.col("id"), F.lit(num_cols)).cast("bigint").alias("j"),
    )
    # Entries outside the grid still flow through the full outer join, so
    # their check runs.
    joined = grid.join(checked, ["i", "j"], "full_outer")
    return joined.select(
        "i", "j", F.coalesce(F.col("_v"), F.lit(0.0)).alias("value")
    ).where((F.col("i") < num_rows) & (F.col("j") < num_cols))


def array_width(df: DataFrame, col: str) -> int:
    """Width of an array column, taken from one row (checked later in full)."""
    row = df.select(F.size(col).alias("w")).where(F.col("w") >= 0).head(1)
    return int(row[0]["w"]) if row else 0


def _mirror(upper: DataFrame) -> DataFrame:
    """``i, j, value`` for both (i, j) and (j, i) from upper-triangle rows."""
    both = F.when(
        F.col("i") == F.col("j"), F.array(F.struct("i", "j", "value"))
    ).otherwise(
        F.array(
            F.struct("i", "j", "value"),
            F.struct(F.col("j").alias("i"), F.col("i").alias("j"), "value"),
        )
    )
    return upper.select(F.inline(both)).select(
        F.col("i").cast("int"), F.col("j").cast("int"), F.col("value").cast("double")
    )


def dense_gram(df: DataFrame, col: str, width: int) -> DataFrame:
    """AᵀA of a dense ``array<double>`` column: ``i, j, value`` for all d x d.

    One aggregation of the ``d(d+1)/2`` products (written as SQL text, so a
    wide matrix is planned in one call); the symmetric half is mirrored
    afterwards.  Rows of another width fail the job.
    """
    arr = f"`{col}`"
    pairs = [(i, j) for i in range(width) for j in range(i, width)]
    entries = ", ".join(
        f"named_struct('i', {i}, 'j', {j}, 'value', sum({arr}[{i}] * {arr}[{j}]))" for i, j in pairs
    )
    agg = df.selectExpr(
        f"min(size({arr})) AS _lo", f"max(size({arr})) AS _hi", f"array({entries}) AS _u"
    )
    bad = (F.col("_lo") != width) | (F.col("_hi") != width)
    checked = agg.select(guard(F.col("_u"), bad, f"rows must all have {width} elements").alias("_u"))
    return _mirror(checked.select(F.inline("_u")))


def dense_correlation(df: DataFrame, col: str, width: int) -> DataFrame:
    """Pearson correlation matrix of the positions of a dense array column.

    1 on the diagonal, null for a constant position or fewer than two rows.
    Each pair uses the rows in which both elements are present; elements that
    are not finite make a value NaN.  See :mod:`cairn.operators.comoments`,
    which takes hundreds of positions.
    """
    return _mirror(correlations(co_moments(df, col, width)))


def whole_number(number: Column) -> Column:
    """A double truncated toward zero; null beyond 64 bits or if it is not a number."""
    return F.when(F.abs(number) < 2.0**63, number).cast("bigint")


def _index(df: DataFrame, name: str) -> Column:
    """A column as a matrix index: whole numbers as they are, others truncated.

    Null for text that is no number and for numbers beyond 64 bits.
    """
    if isinstance(df.schema[name].dataType, T.IntegralType):
        return F.col(name).cast("bigint")
    number = F.col(name).try_cast("double")
    if isinstance(df.schema[name].dataType, T.StringType):
        return F.coalesce(F.col(name).try_cast("bigint"), whole_number(number))
    return whole_number(number)


def to_entries(df: DataFrame, i: str, j: str, value: str, matrix_key: Sequence[str] = ()) -> DataFrame:
    """Read each record as one matrix entry; indices truncate toward zero.

    Negative indices and null values are dropped (see :func:`invalid_entries`
    for the quarantine); repeated coordinates are added up.
    """
    entries = df.select(
        *matrix_key,
        _index(df, i).alias("i"),
        _index(df, j).alias("j"),
        F.col(value).cast("double").alias("value"),
    )
    return consolidate(entries, matrix_key)


def row_shape(df: DataFrame, col: str) -> DataFrame:
    """``num_rows, num_cols`` of a table of dense rows; mixed widths fail."""
    shaped = df.agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.min(F.size(col)).alias("_lo"),
        F.max(F.size(col)).alias("_hi"),
    )
    return shaped.select(
        "num_rows",
        guard(F.col("_hi"), F.col("_lo") != F.col("_hi"), "rows of different widths").cast("int").alias(
            "num_cols"
        ),
    )


def indexed_shape(df: DataFrame, index: str, col: str) -> DataFrame:
    """Shape of indexed rows: ``max(index) + 1`` rows, gaps counting as zero rows."""
    return df.agg(
        (F.max(index) + 1).cast("bigint").alias("num_rows"),
        F.max(F.size(col)).cast("int").alias("num_cols"),
    )


def row_indices(df: DataFrame, index: str = "i") -> DataFrame:
    """The row indices of an indexed row table."""
    return df.select(index)


def drop_index(df: DataFrame, index: str = "i") -> DataFrame:
    """The rows of an indexed row table without their indices."""
    return df.drop(index)


def validate_blocks(
    blocks: DataFrame,
    num_rows: int,
    num_cols: int,
    matrix_key: Sequence[str] = (),
    rows_per_block: int = BLOCK,
    cols_per_block: int = BLOCK,
) -> DataFrame:
    """Per matrix: tiles, repeated tiles, tiles outside the grid, bad cells.

    A cell is bad when it lies outside its tile, outside the matrix shape, or
    repeats a coordinate within its tile.
    """
    keys = _keys(matrix_key)
    grid_rows = -(-num_rows // rows_per_block)
    grid_cols = -(-num_cols // cols_per_block)
    per_tile = blocks.select(
        *keys,
        "block_i",
        "block_j",
        F.size("cells").alias("_n"),
        F.size(F.array_distinct(F.transform("cells", lambda c: F.struct(c["r"], c["c"])))).alias("_d"),
        F.size(
            F.filter(
                "cells",
                lambda c: (c["r"] < 0) | (c["r"] >= rows_per_block) | (c["c"] < 0) | (c["c"] >= cols_per_block)
                | (F.col("block_i") * rows_per_block + c["r"] >= num_rows)
                | (F.col("block_j") * cols_per_block + c["c"] >= num_cols),
            )
        ).alias("_out"),
    )
    tiles = per_tile.groupBy(*keys, "block_i", "block_j").agg(
        F.count(F.lit(1)).alias("_copies"), F.sum("_n").alias("_n"), F.sum("_d").alias("_d"),
        F.sum("_out").alias("_out"),
    )
    outside = (F.col("block_i") < 0) | (F.col("block_i") >= grid_rows) | (F.col("block_j") < 0) | (
        F.col("block_j") >= grid_cols
    )
    grouped = tiles.groupBy(*keys) if keys else tiles.groupBy()
    return grouped.agg(
        F.count(F.lit(1)).alias("tiles"),
        F.count_if(F.col("_copies") > 1).alias("repeated_tiles"),
        F.count_if(outside).alias("tiles_outside"),
        F.sum("_out").cast("bigint").alias("cells_outside"),
        F.sum(F.col("_n") - F.col("_d")).cast("bigint").alias("repeated_cells"),
    )
