"""From raw documents to token ids, in five stages.

Each stage takes the documents that the one before it kept.  ``run`` writes
every stage's result under the shared folder and reads it back, so a failure
late in the run never repeats the early stages' work on lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import chunk_encoding, passages, quality_model, simhash, source_mix
from cairn.llm.byte_bpe import ByteBpe
from cairn.llm.tables import packed, stored, unpacked
from cairn.runtime import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null and empty texts are scored like any other; repeated rows share their fate.
    """
    model = quality_model.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(model.score(F.col("text")) >= quality_model.CUT)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id of every near-duplicate group.

    Rows are told apart by a number of their own, so that repeated and null
    ids lose copies only.  A row without an id comes after all others.
    """
    numbered = stored(docs.select(packed(docs), F.monotonically_increasing_id().alias("row")), "numbered-documents")
    place = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), F.col("doc.doc_id").alias("doc_id"), "row")
    groups = simhash.near_duplicates(numbered.select(place.alias("place"), F.col("doc.text").alias("text")), id_column="place")
    extra = groups.where(F.col("doc_id.row") != F.col("component_id.row")).select(F.col("doc_id.row").alias("row"))
    return numbered.join(extra, "row", "left_anti").select(*unpacked(docs))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that another document keeps; texts keep all the rest.

    A document is known by a hash of its id and text, so two texts with one id
    are two documents.  Rows without a text stay as they are, empty texts stay
    empty, and repeated rows are cut alike.
    """
    key = F.when(F.col("text").isNotNull(), F.xxhash64("doc_id", "text"))
    found = passages.shared_passages(docs.select(key.alias("key"), "text"), id_column="key")
    shorter = passages.drop_repeated_passages(docs, found, id_column=key)
    return shorter.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources until the sources have their target shares.

    A null source is a source of its own; null and empty texts stay and count
    no words; repeated rows are documents like any other.
    """
    mixed = source_mix.mix_sources(docs.select(packed(docs), "doc_id", "source", "text"))
    return mixed.select(*unpacked(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document; null and empty texts have none, repeated rows are encoded each."""
    return chunk_encoding.encode_documents(docs, ByteBpe.from_folder())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate documents", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
