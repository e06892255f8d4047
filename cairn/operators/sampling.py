"""Stratified sampling without replacement, reproducible under any partitioning.

Every row gets ``u``, a uniform number hashed from a seed and the row's
unique id (:func:`cairn.functions.columns.hashed_uniform`), so the same rows
are chosen whatever the partitioning, row order or task retries.

* :func:`sample_by_key` keeps a row when ``u < fraction`` of its stratum
  (independent Bernoulli trials).
* :func:`sample_by_key_exact` keeps exactly ``ceil(n * fraction)`` rows per
  stratum: the rows with the smallest ``u``.  A window over a whole stratum
  would put a hot stratum in one task, so each stratum's ``u`` range is cut
  into slices sized to its population.  Counts per slice give a threshold to
  accept rows below and one to drop rows above; only the slice between them
  is shuffled and ranked (after Meng, "Scalable Simple Random Sampling and Stratified
  Sampling", 2013).

The fraction table is a parameter: it is broadcast only after a count proves
it small.  Rows with a null stratum are never sampled; a non-null stratum
without a fraction fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.columns import hashed_uniform
from cairn.runtime import broadcast_if_small, guard, materialize

# Rows per u-bucket in the exact sampler: bounds the rows any one ranking
# task sees, whatever the size of a stratum.
ROWS_PER_BUCKET = 50_000


def _with_fractions(
    df: DataFrame, key: str, fractions: DataFrame, fraction_key: str, fraction: str
) -> DataFrame:
    table = fractions.select(
        F.col(fraction_key).alias("_fkey"), F.col(fraction).cast("double").alias("_fraction")
    )
    table = broadcast_if_small(table)
    keyed = df.where(F.col(key).isNotNull())
    joined = keyed.join(table, keyed[key] == table["_fkey"], "left")
    return joined.withColumn(
        "_fraction",
        guard(F.col("_fraction"), F.col("_fkey").isNull(), "a stratum has no sampling fraction"),
    ).drop("_fkey")


def sample_by_key(
    df: DataFrame,
    key: str,
    fractions: DataFrame,
    id_col: str,
    seed: int = 42,
    fraction_key: str = "stratum",
    fraction: str = "fraction",
) -> DataFrame:
    """Keep each row independently with its stratum's probability."""
    cols = df.columns
    joined = _with_fractions(df, key, fractions, fraction_key, fraction)
    u = hashed_uniform(seed, F.col(id_col))
    return joined.where(u < F.col("_fraction")).select(*cols)


def exact_targets(
    df: DataFrame,
    key: str,
    fractions: DataFrame,
    fraction_key: str = "stratum",
    fraction: str = "fraction",
) -> DataFrame:
    """Population, fraction and exact sample size per stratum.

    ``exact = ceil(population * fraction)`` in double arithmetic.
    """
    pop = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("population")
    )
    joined = _with_fractions(pop, key, fractions, fraction_key, fraction)
    return joined.select(
        key,
        "population",
        F.col("_fraction").alias("fraction"),
        F.ceil(F.col("population").cast("double") * F.col("_fraction")).cast("bigint").alias(
            "exact"
        ),
    )


def sample_by_key_exact(
    df: DataFrame,
    key: str,
    fractions: DataFrame,
    id_col: str,
    seed: int = 42,
    fraction_key: str = "stratum",
    fraction: str = "fraction",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Keep exactly ``ceil(n * fraction)`` rows per stratum, uniformly chosen.

    Every row has a number in [0, 1) hashed from its id, and a stratum keeps the
    rows with the smallest ones.  Counting rows per slice of that range finds
    the slice in which a stratum's sample ends.  Rows in slices before it are
    accepted where they are read, rows after it are dropped, and only the rows
    of that one slice wait: they are shuffled and ranked.
    """
    cols = df.columns
    targets = materialize(
        exact_targets(df, key, fractions, fraction_key, fraction).select(
            F.col(key).alias("_key"),
            "exact",
            F.greatest(F.lit(1), F.ceil(F.col("population") / F.lit(float(rows_per_bucket))))
            .cast("long")
            .alias("_slices"),
        )
    )
    u = hashed_uniform(seed, F.col(id_col))

    def sliced(strata: DataFrame) -> DataFrame:
        """Rows with their number and slice, and what ``strata`` says of their stratum."""
        return (
            df.join(broadcast_if_small(strata), F.col(key) == F.col("_key"))
            .withColumn("_u", u)
            .withColumn("_slice", F.least(F.floor(F.col("_u") * F.col("_slices")), F.col("_slices") - 1))
        )

    counts = sliced(targets).groupBy("_key", "_slice").agg(
        F.count(F.lit(1)).alias("_c"), F.first("exact").alias("exact"), F.first("_slices").alias("_slices")
    )
    through = F.sum("_c").over(Window.partitionBy("_key").orderBy("_slice"))
    ends = materialize(
        counts.withColumn("_before", through - F.col("_c"))
        .where((F.col("_before") < F.col("exact")) & (F.col("exact") <= F.col("_before") + F.col("_c")))
        .select("_key", "_slices", F.col("_slice").alias("_last"), (F.col("exact") - F.col("_before")).alias("_open"))
    )
    rows = sliced(ends)
    accepted = rows.where(F.col("_slice") < F.col("_last"))
    order = Window.partitionBy("_key").orderBy("_u", id_col)
    waiting = (
        rows.where(F.col("_slice") == F.col("_last"))
        .withColumn("_place", F.row_number().over(order))
        .where(F.col("_place") <= F.col("_open"))
    )
    return accepted.select(*cols).unionByName(waiting.select(*cols))


def sample_report(
    population: DataFrame,
    key: str,
    fractions: DataFrame,
    approx_sample: DataFrame,
    fraction_key: str = "stratum",
    fraction: str = "fraction",
) -> DataFrame:
    """Per stratum: population, fraction, approximate and exact sample sizes.

    The exact sample's size is known from the population alone, so it is not
    drawn here; strata whose approximate sample is empty report 0.
    """
    targets = exact_targets(population, key, fractions, fraction_key, fraction)
    drawn = approx_sample.groupBy(key).agg(F.count(F.lit(1)).alias("approx_sample"))
    return targets.join(drawn, key, "left").select(
        key,
        "population",
        "fraction",
        F.coalesce(F.col("approx_sample"), F.lit(0)).cast("bigint").alias("approx_sample"),
        F.col("exact").alias("exact_sample"),
    )
