"""Exact histogram of document lengths in tokens, with totals for every context limit.

The histogram has a row for each length that occurs.  Sums over the documents
at least that long answer, for any context limit, how many documents it cuts,
how many tokens remain and which quantile it is, without another look at the
texts.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cairn.llm.byte_bpe import ByteBpe
from cairn.llm.tables import limit_batches, stored

#: Lengths summed in one task; their totals are summed in a second, small step.
SPAN = 4_096


def encoded_length(bpe: ByteBpe):
    """A function from a text column to the number of its tokens; null counts as empty."""

    @F.pandas_udf(LongType())
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([len(bpe.encode(t)) for t in texts], dtype="int64")

    return count


def length_histogram(docs: DataFrame, bpe: ByteBpe, *, text: str = "text") -> DataFrame:
    """One row per length ``n_tokens`` that occurs among ``docs``.

    * ``documents``: documents of exactly this length;
    * ``documents_at_least``, ``tokens_at_least``: count and tokens of those this long or longer;
    * ``truncated_tokens``: tokens that remain when every document is cut to this length;
    * ``share_within``: share of documents that a limit of this length leaves whole.

    An empty table gives no row; null and empty texts have length 0.
    """
    limit_batches(docs.sparkSession)
    lengths = docs.select(encoded_length(bpe)(F.col(text)).alias("n_tokens"))
    histogram = stored(
        lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents")), "token-lengths"
    )
    tokens = F.col("n_tokens") * F.col("documents")
    spans = histogram.groupBy(F.floor(F.col("n_tokens") / SPAN).alias("span")).agg(
        F.sum("documents").alias("span_documents"), F.sum(tokens).alias("span_tokens")
    )
    # one row for each SPAN lengths up to the longest text
    above = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    later = spans.select(
        "span",
        F.coalesce(F.sum("span_documents").over(above), F.lit(0)).alias("later_documents"),
        F.coalesce(F.sum("span_tokens").over(above), F.lit(0)).alias("later_tokens"),
    )
    total = histogram.agg(F.sum("documents")).first()[0]
    down = Window.partitionBy("span").orderBy(F.desc("n_tokens"))
    summed = (
        histogram.withColumn("span", F.floor(F.col("n_tokens") / SPAN))
        .join(later, "span")
        .select(
            "n_tokens",
            "documents",
            (F.sum("documents").over(down) + F.col("later_documents")).alias("documents_at_least"),
            (F.sum(tokens).over(down) + F.col("later_tokens")).alias("tokens_at_least"),
        )
    )
    all_tokens = histogram.agg(F.sum(tokens)).first()[0]
    longer = F.col("documents_at_least") * F.col("n_tokens")
    return summed.select(
        "*",
        (F.lit(all_tokens) - F.col("tokens_at_least") + longer).cast("long").alias("truncated_tokens"),
        (
            (F.lit(total) - F.col("documents_at_least") + F.col("documents")) / F.lit(total)
        ).alias("share_within"),
    )
