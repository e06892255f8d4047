"""Pearson chi-square tests: goodness of fit and independence.

Counts (or summed weights) are built from tables of any size with grouped
aggregation; only the observed cells are ever materialized.  For
independence tests the empty cells are folded in algebraically: an empty
cell contributes (0 - E)^2 / E = E, and the expected values of all r*c cells
add up to N, so

    statistic = sum over observed cells of (O - E)^2 / E + (N - sum of their E).

No cross product of categories is built, so a sparse r x c table with
thousands of rows and columns costs only its observed cells.

Degrees of freedom are k - 1 for fit and (r - 1)(c - 1) for independence;
there is no continuity correction.  p-values are upper-tail chi-square
probabilities (1 when dof = 0).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions.pvalues import chi2_pvalue
from cairn.runtime import broadcast_if_small, guard, materialize

RESULT_COLUMNS = ("statistic", "dof", "p_value")


def _finish(df: DataFrame, *keep: str) -> DataFrame:
    return df.select(
        *keep,
        F.col("statistic").cast("double"),
        F.col("dof").cast("bigint"),
        F.when(F.col("dof") == 0, F.lit(1.0))
        .otherwise(chi2_pvalue(F.col("statistic"), F.col("dof")))
        .alias("p_value"),
    )


def evidence(p_value: Column) -> Column:
    """How strongly a test speaks against its hypothesis, in words."""
    return (
        F.when(p_value <= 0.01, "very strong").when(p_value <= 0.05, "strong").when(p_value <= 0.1, "low")
        .otherwise("none")
    )


def _weight_column(weight: str | None) -> Column:
    return F.lit(1.0) if weight is None else F.col(weight).cast("double")


def _fit_statistic(cells: DataFrame) -> DataFrame:
    """Fit statistic from cells ``o`` (observed) and ``_share`` (expected weight).

    E = total * share / (sum of shares).  E = 0 with O > 0 gives infinity.
    The category table is small: it is stored once, its totals are read,
    and the exact sum of (O - E)^2 / E runs over the stored cells.
    """
    cells = materialize(cells)
    totals = cells.agg(
        F.count(F.lit(1)).alias("k"),
        F.sum("o").alias("total"),
        F.sum("_share").alias("share_total"),
        F.min("_wmin").alias("wmin"),
    ).first()
    k = int(totals["k"])
    total = float(totals["total"] or 0.0)
    if totals["wmin"] is not None and totals["wmin"] < 0:
        raise ValueError("negative weight")
    if k > 0 and total <= 0:
        raise ValueError("the total is 0")
    o = F.col("o")
    e = F.lit(total) * F.col("_share") / F.lit(float(totals["share_total"] or 0.0))
    contrib = (
        F.when((e == 0) & (o > 0), F.lit(float("inf")))
        .when(e == 0, F.lit(0.0))
        .otherwise((o - e) * (o - e) / e)
    )
    stat = cells.agg(F.coalesce(F.sum(contrib), F.lit(0.0)).alias("statistic")).select(
        "statistic", F.lit(max(k - 1, 0)).alias("dof")
    )
    return _finish(stat)


def fit_uniform(df: DataFrame, category: str, weight: str | None = None) -> DataFrame:
    """Goodness of fit of category totals against equal shares.

    Categories are the distinct non-null values observed; rows with a null
    category (or null weight) are left out.  A negative weight or a zero
    total fails the job.
    """
    w = _weight_column(weight)
    rows = df.where(F.col(category).isNotNull() & w.isNotNull())
    cells = rows.groupBy(category).agg(
        F.sum(w).alias("o"), F.min(w).alias("_wmin"), F.lit(1.0).alias("_share")
    )
    return _fit_statistic(cells)


def fit_expected(
    df: DataFrame,
    category: str,
    expected: DataFrame,
    expected_category: str,
    share: str | None,
    weight: str | None = None,
) -> DataFrame:
    """Goodness of fit over the domain of categories listed in ``expected``.

    Rows whose category is not in the domain (or is null) are left out; a
    domain category without rows has O = 0.  With ``share`` the expected
    values are N * share / sum(shares); without it, equal shares.  E = 0 with
    O > 0 gives an infinite statistic and p-value 0.  A negative weight or a
    zero total fails the job.
    """
    w = _weight_column(weight)
    domain = expected.select(
        F.col(expected_category).alias("_cat"),
        (F.col(share).cast("double") if share else F.lit(1.0)).alias("_share"),
    )
    domain = broadcast_if_small(domain)
    rows = df.where(w.isNotNull()).select(F.col(category).alias("_cat"), w.alias("_w"))
    observed = (
        rows.join(domain.select("_cat"), "_cat", "left_semi")
        .groupBy("_cat")
        .agg(F.sum("_w").alias("o"), F.min("_w").alias("_wmin"))
    )
    cells = domain.join(observed, "_cat", "left").select(
        "_cat", F.coalesce(F.col("o"), F.lit(0.0)).alias("o"), "_wmin", "_share"
    )
    return _fit_statistic(cells)


def independence_from_cells(
    cells: DataFrame,
    row_key: Sequence[str],
    col_key: Sequence[str],
    group_cols: Sequence[str] = (),
    count: str = "o",
) -> DataFrame:
    """Chi-square independence test from the observed cells of a table.

    ``cells`` has one row per observed (group, row category, column
    category) with its total in ``count``.  Returns one row per group with
    ``statistic, dof, p_value``.  A row or column category whose total is
    not positive fails the job.  Row and column totals are joined onto the
    cells by their categories; per-group sizes by the group key.  Without
    groups the (small) cell table is stored once and its three sizes are
    read as numbers.
    """
    groups = list(group_cols)
    rk, ck = list(row_key), list(col_key)
    if not groups:
        cells = materialize(cells)
    row_tot = cells.groupBy(*groups, *rk).agg(F.sum(count).alias("_rt"))
    col_tot = cells.groupBy(*groups, *ck).agg(F.sum(count).alias("_ct"))
    per_cell = cells.join(row_tot, [*groups, *rk]).join(col_tot, [*groups, *ck])
    if groups:
        shape = row_tot.groupBy(*groups).agg(
            F.count(F.lit(1)).alias("_r"), F.sum("_rt").alias("_n"), F.min("_rt").alias("_rmin")
        ).join(
            col_tot.groupBy(*groups).agg(F.count(F.lit(1)).alias("_c"), F.min("_ct").alias("_cmin")),
            groups,
        )
        per_cell = per_cell.join(shape, groups)
    else:
        sizes = row_tot.agg(
            F.count(F.lit(1)).alias("r"), F.sum("_rt").alias("n"), F.min("_rt").alias("rmin")
        ).first()
        cols = col_tot.agg(F.count(F.lit(1)).alias("c"), F.min("_ct").alias("cmin")).first()
        if not sizes["r"]:
            return _finish(
                cells.sparkSession.createDataFrame([], "statistic double, dof bigint")
            )
        if min(sizes["rmin"], cols["cmin"]) <= 0:
            raise ValueError("a category has total 0")
        per_cell = per_cell.select(
            "*",
            F.lit(int(sizes["r"])).alias("_r"),
            F.lit(int(cols["c"])).alias("_c"),
            F.lit(float(sizes["n"])).alias("_n"),
            F.lit(0.0).alias("_rmin"),
            F.lit(0.0).alias("_cmin"),
            F.lit(0).alias("_all"),
        )
        groups = ["_all"]
    e = F.col("_rt") * F.col("_ct") / F.col("_n")
    o = F.col(count)
    stat = per_cell.groupBy(*groups).agg(
        F.sum((o - e) * (o - e) / e).alias("_obs"),
        F.sum(e).alias("_e_obs"),
        F.first("_n").alias("_n"),
        F.first("_r").alias("_r"),
        F.first("_c").alias("_c"),
        F.min(F.least("_rt", "_ct")).alias("_tmin"),
    )
    result = stat.select(
        *group_cols,
        guard(
            F.col("_obs") + F.col("_n") - F.col("_e_obs"),
            F.col("_tmin") <= 0,
            "a category has total 0",
        ).alias("statistic"),
        ((F.col("_r") - 1) * (F.col("_c") - 1)).alias("dof"),
    )
    return _finish(result, *group_cols)


def group_fit(df: DataFrame, group: str, category: str) -> DataFrame:
    """Test every group's category counts against the category shares of all rows.

    Returns ``group, n, statistic, dof, p_value, evidence``.  Rows with a null
    group or category are left out.  A category that a group lacks counts with
    the whole of its expected number, so only observed cells are built.
    """
    rows = df.where(F.col(group).isNotNull() & F.col(category).isNotNull())
    cells = materialize(rows.groupBy(group, category).agg(F.count(F.lit(1)).alias("_o")))
    totals = cells.groupBy(category).agg(F.sum("_o").alias("_total"))
    sizes = totals.agg(F.count(F.lit(1)).alias("k"), F.sum("_total").alias("n")).first()
    shares = totals.select(category, (F.col("_total") / float(sizes["n"] or 1)).alias("_share"))
    n = cells.groupBy(group).agg(F.sum("_o").alias("n"))
    expected = F.col("n") * F.col("_share")
    fit = (
        cells.join(broadcast_if_small(shares), category)
        .join(n, group)
        .groupBy(group, "n")
        .agg(
            F.sum((F.col("_o") - expected) * (F.col("_o") - expected) / expected).alias("_seen"),
            F.sum(expected).alias("_expected"),
        )
        .select(
            group,
            "n",
            (F.col("_seen") + F.greatest(F.col("n") - F.col("_expected"), F.lit(0.0))).alias("statistic"),
            F.lit(max(sizes["k"] - 1, 0)).alias("dof"),
        )
    )
    return _finish(fit, group, "n").withColumn("evidence", evidence(F.col("p_value")))


def independence(
    df: DataFrame,
    a: str,
    b: str,
    weight: str | None = None,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Test two categorical columns for independence (per group if given).

    Rows with a null in either category (or in the weight) are left out.
    With ``weight`` the cells hold summed weights; a negative weight, or a
    row or column category whose total is 0, fails the job.
    """
    w = _weight_column(weight)
    rows = df.where(F.col(a).isNotNull() & F.col(b).isNotNull() & w.isNotNull())
    cells = rows.groupBy(*group_cols, a, b).agg(F.sum(w).alias("o"), F.min(w).alias("_wmin"))
    cells = cells.select(
        *group_cols, a, b,
        F.when(F.col("_wmin") < 0, F.raise_error(F.lit("negative weight")))
        .otherwise(F.col("o")).alias("o"),
    )
    return independence_from_cells(cells, [a], [b], group_cols)


def feature_independence(
    df: DataFrame, label: str, indices: Column, values: Column, size: int
) -> DataFrame:
    """Chi-square independence of every sparse feature from the label.

    Each distinct value of a feature (0 included, absent positions being 0)
    is a category.  Only the listed non-zero entries are exploded; the zero
    category of each feature is folded in from the label totals, using

        statistic = n * sum over cells of O^2 / (R * C) - n

    where the zero row's part reduces to sums over the observed non-zero
    cells.  No features-by-labels or values-by-labels grid is built.
    A listed value that is null leaves its row out of that feature's test.
    Returns ``feature, statistic, dof, p_value`` for features ``0..size-1``.
    """
    rows = df.where(F.col(label).isNotNull())
    lab = F.col(label).cast("double")
    label_tot = rows.groupBy(lab.alias("_l")).agg(F.count(F.lit(1)).alias("_C"))
    sizes = label_tot.agg(F.sum("_C").alias("n"), F.count(F.lit(1)).alias("c")).first()
    n_rows, n_labels = int(sizes["n"] or 0), int(sizes["c"] or 0)
    entries = rows.select(lab.alias("_l"), F.inline(F.arrays_zip(indices, values)))
    listed = entries.toDF("_l", "_f", "_v")
    missing = listed.where(F.col("_v").isNull()).groupBy("_f", "_l").agg(F.count(F.lit(1)).alias("_m"))
    left_out = missing.join(label_tot, "_l").groupBy("_f").agg(
        F.sum("_m").alias("_M"), F.count(F.when(F.col("_m") == F.col("_C"), 1)).alias("_lost")
    )
    cells = listed.where(F.col("_v") != 0).groupBy("_f", "_v", "_l").agg(F.count(F.lit(1)).alias("_o"))
    cells = (
        cells.join(label_tot, "_l")
        .join(missing, ["_f", "_l"], "left")
        .withColumn("_C", F.col("_C") - F.coalesce(F.col("_m"), F.lit(0)))
    )
    value_tot = cells.groupBy("_f", "_v").agg(F.sum("_o").alias("_R"))
    per_value = (
        cells.join(value_tot, ["_f", "_v"])
        .groupBy("_f", "_v")
        .agg(F.sum(F.col("_o") * F.col("_o") / (F.col("_R") * F.col("_C"))).alias("_q"),
             F.first("_R").alias("_R"))
    )
    nz_label = cells.groupBy("_f", "_l").agg(F.sum("_o").alias("_nz"), F.first("_C").alias("_C"))
    zero_part = nz_label.groupBy("_f").agg(
        F.sum(F.col("_nz") * F.col("_nz") / F.col("_C")).alias("_s2"),
        F.sum("_nz").alias("_NZ"),
    )
    per_feature = per_value.groupBy("_f").agg(
        F.sum("_q").alias("_qnz"), F.count(F.lit(1)).alias("_k_nz")
    ).join(zero_part, "_f")
    spark = df.sparkSession
    features = spark.range(size).select(F.col("id").cast("int").alias("_f"))
    joined = features.join(per_feature, "_f", "left").join(left_out, "_f", "left")
    n = F.lit(float(n_rows)) - F.coalesce(F.col("_M"), F.lit(0))
    nz = F.coalesce(F.col("_NZ"), F.lit(0)).cast("double")
    r0 = n - nz
    zero_q = F.when(
        r0 > 0, (n - F.lit(2.0) * nz + F.coalesce(F.col("_s2"), F.lit(0.0))) / r0
    ).otherwise(F.lit(0.0))
    total_q = F.coalesce(F.col("_qnz"), F.lit(0.0)) + zero_q
    k = F.coalesce(F.col("_k_nz"), F.lit(0)) + F.when(r0 > 0, F.lit(1)).otherwise(F.lit(0))
    labels = F.lit(n_labels) - F.coalesce(F.col("_lost"), F.lit(0))
    dof = F.greatest(k - 1, F.lit(0)) * F.greatest(labels - 1, F.lit(0))
    stat = F.when(dof == 0, F.lit(0.0)).otherwise(F.greatest(n * total_q - n, F.lit(0.0)))
    result = joined.select(
        F.col("_f").alias("feature"), stat.alias("statistic"), dof.alias("dof")
    )
    return _finish(result, "feature")
