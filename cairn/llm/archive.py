"""Content-addressed web archive.

A crawl fetches the same payload under many addresses.  The archive keeps
each distinct payload once, under its SHA-256 digest, and the exact header of
every WARC record in a table of its own.  A join of the two gives back the
original records.  The first record of a payload (the smallest page id) is a
``response``; later ones are ``revisit`` records that refer to it.

A payload that very many records share is read back in as many numbered
copies as its records need, so that no single task rebuilds them all.

Null payloads are archived as empty ones.  Repeated rows give repeated
records; all rows that carry a payload's smallest page id are responses.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.runtime import guard, join_path
from cairn.sources.measurements import utc_date

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: Records that one copy of a shared payload serves when records are rebuilt.
RECORDS_PER_COPY = 1_000
END_OF_LINE = "\r\n"
#: What a revisit record has in common with the record it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class Archive:
    """Where an archive keeps its payloads and its record headers."""

    folder: str

    @property
    def payloads(self) -> str:
        return join_path(self.folder, "payloads")

    @property
    def headers(self) -> str:
        return join_path(self.folder, "headers")


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in upper-case base32, the form WARC headers use.

    Five hexadecimal digits are exactly four base32 digits, so the digest is
    rewritten group by group.
    """
    digest = F.sha1(payload)
    groups = [
        F.lpad(F.conv(F.substring(digest, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)
    ]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def _record_id(page_id: Column, address: Column) -> Column:
    digest = F.sha2(F.concat_ws(" ", page_id.cast("string"), address), 256)
    parts = [F.substring(digest, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _header() -> Column:
    """The record's header block, up to and including its empty line."""
    is_revisit = F.col("record_type") == "revisit"
    fields = [
        ("WARC-Type", F.col("record_type")),
        ("WARC-Record-ID", _record_id(F.col("page_id"), F.col("address"))),
        ("WARC-Date", F.col("captured")),
        ("WARC-Target-URI", F.regexp_replace(F.col("url"), r"[\r\n]", "")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        (
            "WARC-Refers-To",
            F.when(is_revisit, _record_id(F.col("refers_to"), F.col("address"))),
        ),
        ("WARC-Profile", F.when(is_revisit, F.lit(SAME_PAYLOAD))),
        ("Content-Type", F.lit("text/html; charset=utf-8")),
        (
            "Content-Length",
            F.when(is_revisit, F.lit("0")).otherwise(F.col("payload_bytes").cast("string")),
        ),
    ]
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields]
    return F.concat(
        F.concat_ws(END_OF_LINE, F.lit("WARC/1.1"), *lines), F.lit(END_OF_LINE * 2)
    )


def _utc_text(moment: Column) -> Column:
    """A timestamp as UTC text with microseconds, whatever the session's time zone."""
    rest = F.pmod(F.unix_micros(moment), F.lit(86_400_000_000))
    seconds = F.floor(rest / 1_000_000)
    return F.concat(
        utc_date(moment).cast("string"),
        F.format_string(
            "T%02d:%02d:%02d.%06dZ",
            F.floor(seconds / 3600), F.floor(seconds / 60) % 60, seconds % 60, rest % 1_000_000,
        ),
    )


def write_archive(
    pages: DataFrame,
    folder: str,
    *,
    id_column: str = "page_id",
    url: str = "url",
    payload: str = "html",
    captured_at: str | None = None,
    min_revisit_bytes: int = 0,
) -> Archive:
    """Archive every row of ``pages`` into the new folder ``folder``.

    ``captured_at`` names the timestamp column that says when a page was
    fetched; without one, or where it is null, the time of archiving counts.

    Equal payloads of at least ``min_revisit_bytes`` bytes share one response;
    smaller ones are written as responses each time.
    """
    spark, archive = pages.sparkSession, Archive(folder)
    now = F.lit(datetime.now(timezone.utc))
    records = pages.select(
        F.col(id_column).alias("page_id"),
        F.col(url).alias("url"),
        _utc_text(F.coalesce(F.col(captured_at), now) if captured_at else now).alias("captured"),
        F.coalesce(F.col(payload), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("address", F.sha2("payload", 256))

    # One payload per address; a second, unrelated hash proves that the address means one payload.
    check = F.xxhash64("payload")
    stored = records.groupBy("address").agg(
        F.first("payload").alias("payload"),
        F.min("page_id").alias("first_page"),
        F.count(F.lit(1)).alias("n_records"),
        (F.min(check) != F.max(check)).alias("_mixed"),
    )
    stored.select(
        guard(F.col("address"), F.col("_mixed"), "two payloads share one SHA-256").alias("address"),
        "first_page",
        "n_records",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("payload_digest"),
        "payload",
    ).write.parquet(archive.payloads)

    facts = spark.read.parquet(archive.payloads).drop("payload")
    first, own = F.col("first_page"), F.col("page_id")
    revisits = (F.col("payload_bytes") >= min_revisit_bytes) & ~own.eqNullSafe(first)
    copies = F.ceil(F.col("n_records") / RECORDS_PER_COPY)
    records.drop("payload").join(facts, "address").select(
        "page_id",
        "url",
        "captured",
        "address",
        F.pmod(F.xxhash64("page_id", "url"), copies).alias("copy"),
        F.when(revisits, "revisit").otherwise("response").alias("record_type"),
        F.when(revisits, first).alias("refers_to"),
        "payload_bytes",
        "payload_digest",
    ).withColumn("header", _header()).select(
        "page_id", "address", "copy", "record_type", "refers_to", "header"
    ).write.parquet(archive.headers)
    return archive


def header_field(header: Column, name: str) -> Column:
    """The value of a header's field, null where the header lacks it."""
    return F.nullif(F.regexp_extract(header, rf"\r\n{name}: ([^\r]*)\r\n", 1), F.lit(""))


def read_archive(spark: SparkSession, archive: Archive) -> DataFrame:
    """Rebuild every record: page id, type, header, payload and the payload's digest.

    Each stored payload is hashed again as it is read; a payload that no
    longer matches its address, or a header that names another digest, fails
    the read.  ``payload`` is the full payload for revisits too.
    """
    payloads = spark.read.parquet(archive.payloads)
    intact = F.sha2("payload", 256) == F.col("address")
    copies = F.ceil(F.col("n_records") / RECORDS_PER_COPY)
    payloads = payloads.select(
        guard(F.col("address"), ~intact, "a stored payload does not match its digest").alias(
            "address"
        ),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("payload_digest"),
        "payload",
        F.explode(F.sequence(F.lit(0).cast("long"), copies - 1)).alias("copy"),
    )
    headers = spark.read.parquet(archive.headers)
    named = header_field(F.col("header"), "WARC-Payload-Digest")
    differs = ~named.eqNullSafe(F.concat(F.lit("sha1:"), F.col("payload_digest")))
    return headers.join(payloads, ["address", "copy"]).select(
        "page_id",
        "payload_bytes",
        guard(F.col("payload_digest"), differs, "a header names another payload digest").alias("payload_digest"),
        header_field(F.col("header"), "WARC-Type").alias("record_type"),
        "refers_to",
        "header",
        "payload",
    )


def record_bytes(records: DataFrame) -> Column:
    """The bytes of each record as they stand in a WARC file; revisits have no body."""
    body = F.when(records["record_type"] == "revisit", F.lit(b"")).otherwise(records["payload"])
    return F.concat(records["header"].cast("binary"), body, F.lit(b"\r\n\r\n"))
