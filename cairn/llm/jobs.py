"""Ready-made runs of the text operators over a folder of tables.

Each function takes the session and a folder that holds ``documents``,
``labels``, ``pages`` and ``embeddings``, and returns one row per item of the
table it works on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import (
    alignment,
    archive,
    chunk_encoding,
    language,
    neighbours,
    passages,
    piece_encoding,
    quality_model,
    quality_rules,
    simhash,
    source_mix,
    token_lengths,
)
from cairn.llm.byte_bpe import ByteBpe
from cairn.llm.piece_bpe import PieceBpe
from cairn.llm.tables import is_remainder
from cairn.runtime import read_table, run_folder


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = is_remainder("doc_id", 4, 2)
    trees = language.fit_languages(docs.where(~held_out))
    return language.identify_languages(
        docs.select("doc_id", held_out.alias("held_out"), "text"), trees
    ).select("doc_id", "held_out", "lang_pred", "score")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then read the records back."""
    pages = read_table(spark, folder, "pages")
    written = archive.write_archive(pages, run_folder(spark, "page-archive"))
    return archive.read_archive(spark, written).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document under thresholds of its language and source."""
    return quality_rules.apply_quality_rules(read_table(spark, folder, "documents"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labelled ones."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = is_remainder("doc_id", 5, 0)
    model = quality_model.fit_quality(docs, labels.where(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= quality_model.CUT).cast("int"))


def document_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The training order in which sources have their target proportions."""
    mixed = source_mix.mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "source", "mix_pass", "mix_position")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode it again, and return digests of both."""
    bpe = ByteBpe.from_folder()
    encoded = chunk_encoding.encode_documents(read_table(spark, folder, "documents"), bpe)
    return encoded.select(
        "doc_id", chunk_encoding.digests(bpe)("token_ids").alias("found")
    ).select("doc_id", "found.*")


def document_token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of document lengths in tokens, with totals for every context limit."""
    return token_lengths.length_histogram(
        read_table(spark, folder, "documents"), ByteBpe.from_folder()
    )


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words and more that an earlier document holds too."""
    return passages.shared_passages(read_table(spark, folder, "documents"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all of them."""
    return neighbours.nearest_neighbours(
        read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0
    )


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into pieces, decode it again, and return digests of both."""
    model = PieceBpe.from_folder()
    encoded = piece_encoding.encode_documents(read_table(spark, folder, "documents"), model)
    return encoded.select(
        "doc_id", chunk_encoding.digests(model)("token_ids").alias("found")
    ).select("doc_id", "found.*")


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how common the matches are."""
    tokenizers = ByteBpe.from_folder(), PieceBpe.from_folder()
    docs = read_table(spark, folder, "documents")
    aligned = alignment.align(docs, *tokenizers, note=alignment.group_digest)
    documents = aligned.select(
        "row",
        "doc_id",
        F.size("a_ids").cast("long").alias("n_a"),
        F.size("b_ids").cast("long").alias("n_b"),
        "n_groups",
        F.col("note").alias("groups_sha256"),
    )
    scores = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")]
    return documents.join(alignment.link_scores(aligned, *tokenizers), "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", *scores, "groups_sha256"
    )


def run_digests(found: DataFrame) -> DataFrame:
    """Number of runs, the run with most periods, and digests of runs and collapsed text.

    ``found`` comes from ``word_runs.periodic_runs``.  Of runs with equally many
    periods the first counts, and of those the one with the shorter period.
    """
    lines = F.transform(
        "runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"])
    )
    ranked = F.transform(
        "runs",
        lambda r: F.struct(
            (r["length"] / r["period"]).alias("exponent"), -r["start"], -r["period"], r.alias("run")
        ),
    )
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.array_max(ranked)["run"].alias("run"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id",
        "n_runs",
        "run.*",
        F.expr("1000 * run.length div run.period").alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
