"""Temperature mixing of sources.

A corpus in its natural proportions is dominated by its largest sources.
Raising every source's token share to a power below one flattens the mix.
The power is found by bisection: it is the largest that reaches a target
entropy, or the smallest that keeps every source within a repetition limit.

The mix never drops a document.  The largest source is read once; smaller
ones are read again, in whole passes and one partial pass, until they have
their budget.  Each pass reads a source's blocks of documents in an order of
its own, and ``mix_position`` spreads every source evenly over the training
order, so any stretch of it holds the target mix.

Everything runs as DataFrame functions.  A null source is a source of its
own, a text without words counts as one token, repeated rows count each, and
an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.tables import packed, stored, unpacked
from cairn.runtime import broadcast_if_small

#: Blocks of documents per source; a partial pass is exact to within one block.
BLOCKS = 256
#: Exponents tried at once in each round of the bisection, and the rounds.
SECTIONS, ROUNDS = 16, 6


def word_count(text: Column) -> Column:
    """Words of a text, at least one: the default measure of its tokens."""
    return F.greatest(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(1)).cast("long")


def _flattest(shares: DataFrame, measure, fits) -> float:
    """The end of the interval [0, 1] of exponents up to which ``fits`` changes its answer.

    ``measure(exponent)`` is an aggregate over ``shares``; ``fits(value)``
    must hold at 1 and may fail towards 0.
    """
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        tried = [low + (high - low) * k / SECTIONS for k in range(SECTIONS)]
        values = shares.agg(*(measure(a).alias(f"m{k}") for k, a in enumerate(tried))).first()
        fitting = [k for k, value in enumerate(values) if fits(value)]
        if fitting and fitting[0] == 0:
            return tried[0]
        first = fitting[0] if fitting else SECTIONS
        low, high = tried[first - 1], (tried + [high])[first]
    return high


def exponent(shares: DataFrame, max_repeats: float, target_entropy: float | None) -> float:
    """The power for the token shares ``share`` (relative to the largest source's).

    Without a target entropy (in nats) this is the flattest mix in which no
    source is repeated more than ``max_repeats`` times; with one, it is the
    least flattened mix that reaches the target, still within that limit.
    """
    repeats = lambda a: F.max(F.pow("share", F.lit(a - 1.0)))
    limit = _flattest(shares, repeats, lambda value: value <= max_repeats)
    if target_entropy is None:
        return limit

    def entropy(a: float) -> Column:
        weight = F.pow("share", F.lit(a))
        return F.ln(F.sum(weight)) - a * F.sum(weight * F.ln("share")) / F.sum(weight)

    # entropy falls as the exponent grows: find where it drops below the target
    reached = _flattest(shares, entropy, lambda value: value < target_entropy)
    return max(limit, reached)


def mix_sources(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    source: str = "source",
    tokens: Column | None = None,
    max_repeats: float = 1.5,
    target_entropy: float | None = None,
    seed: int = 17,
) -> DataFrame:
    """``docs`` in their target proportions, with ``mix_pass`` and ``mix_position``.

    A document occurs once for each pass that reads it.  ``mix_position`` (0
    to 1) is its place in the training order.  Columns of these two names in
    ``docs`` are replaced, all others come back as they are.
    """
    if max_repeats < 1:
        raise ValueError("max_repeats must be at least 1: no source is dropped")
    size = word_count(F.coalesce(F.col("text"), F.lit(""))) if tokens is None else tokens
    block = F.pmod(F.xxhash64(F.col(id_column), F.lit(seed)), F.lit(BLOCKS))
    blocks = stored(
        docs.groupBy(F.col(source).alias("_source"), block.alias("_block")).agg(
            F.sum(size).alias("tokens")
        ),
        "source-blocks",
    )
    sources = blocks.groupBy("_source").agg(F.sum("tokens").alias("source_tokens"))
    largest = sources.agg(F.max("source_tokens")).first()[0]
    if largest is None:
        return docs.withColumns(
            {"mix_pass": F.lit(1), "mix_position": F.lit(0.0)}
        )
    shares = sources.withColumn("share", F.col("source_tokens") / F.lit(float(largest)))
    power = exponent(shares, max_repeats, target_entropy)

    # Every pass reads the blocks of a source in an order of its own.
    passes = shares.withColumn("_budget", F.pow("share", F.lit(power - 1.0))).withColumn(
        "mix_pass", F.explode(F.sequence(F.lit(1), F.ceil("_budget").cast("int")))
    )
    order = Window.partitionBy("_source", "mix_pass").orderBy(
        F.xxhash64("_block", "mix_pass", F.lit(seed)), "_block"
    )
    plan = (
        blocks.join(
            passes.withColumnRenamed("_source", "_of"), F.col("_source").eqNullSafe(F.col("_of"))
        )
        .withColumn("_read", F.sum("tokens").over(order) / F.col("source_tokens"))
        .withColumn("_part", F.col("tokens") / F.col("source_tokens"))
        .withColumn("_middle", F.col("mix_pass") - 1 + F.col("_read") - F.col("_part") / 2)
        .where((F.col("mix_pass") == 1) | (F.col("_middle") <= F.col("_budget")))
        .groupBy("_source", "_block")
        .agg(
            F.collect_list(
                F.struct(
                    "mix_pass",
                    ((F.col("mix_pass") - 1 + F.col("_read") - F.col("_part")) / F.col("_budget")).alias("start"),
                    (F.col("_part") / F.col("_budget")).alias("length"),
                )
            ).alias("_passes")
        )
        .select(F.col("_source").alias("_plan_source"), F.col("_block").alias("_plan_block"), "_passes")
    )
    # At most BLOCKS rows a source: the documents meet it where they are.
    plan = broadcast_if_small(stored(plan, "mix-plan"))
    of_doc = lambda column: F.col("doc")[column]
    place = docs.select(packed(docs), block.alias("_block"))
    passes = place.join(
        plan, of_doc(source).eqNullSafe(F.col("_plan_source")) & (F.col("_block") == F.col("_plan_block"))
    ).select("doc", F.explode("_passes").alias("_pass"))
    within = F.pmod(F.xxhash64(of_doc(id_column), F.col("_pass.mix_pass"), F.lit(seed + 1)), F.lit(1 << 20))
    position = F.least(F.col("_pass.start") + F.col("_pass.length") * within / (1 << 20), F.lit(1.0))
    own = unpacked(docs.drop("mix_pass", "mix_position"))
    return passes.select(*own, F.col("_pass.mix_pass").alias("mix_pass"), position.alias("mix_position"))
