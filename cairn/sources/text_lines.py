"""Parsers for headerless text files of numbers, vectors and labeled points.

Input is a table of raw lines ``(line_id, source_file, line_no, line)``, as
read from text drops.  Each parser is one projection of SQL expressions
(regular expressions, ``split``, casts and array functions), so parsing runs
in the JVM, in parallel, with no Python per row.  It adds ``_valid`` and the
typed columns; :func:`write_parsed` then writes valid rows and the
quarantine (``line_id, source_file, line_no, line``) in a single pass, and
later steps read the valid rows back from storage.

Number syntax everywhere: a decimal with optional sign, fraction and
exponent (``-0.5``, ``3``, ``1.234e-01``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.columns import decimal_pattern, is_decimal, trim_space
from cairn.runtime import read_table

LINE_COLUMNS = ("line_id", "source_file", "line_no", "line")
NUM = decimal_pattern()


@dataclass
class Parsed:
    """Valid rows and quarantined lines of one parse, both read from storage."""

    valid: DataFrame
    quarantine: DataFrame


def read_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Raw lines of one line table (``pair_lines``, ``series_lines`` ...)."""
    return read_table(spark, folder, name).select(*LINE_COLUMNS)


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines straight from text files, numbered by file and line.

    Lines keep their order inside each file split (block), and splits are
    ordered by their start offset, so a line's number is the lines of the
    earlier splits of its file plus its position in its own split.  Only the
    small table of splits is ranked; no window ever spans a whole file, and
    nothing leaves the JVM.  ``line_id`` is a hash of file path and line
    number, stable across runs.
    """
    raw = spark.read.text(path).select(
        F.input_file_name().alias("source_file"),
        F.input_file_block_start().alias("_split"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("source_file", "_split").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy("source_file").orderBy("_split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = splits.select(
        "source_file",
        "_split",
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
    )
    lines = raw.join(offsets, ["source_file", "_split"]).select(
        "source_file",
        (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("int").alias("line_no"),
        "line",
    )
    return lines.select(
        F.xxhash64("source_file", "line_no").alias("line_id"), "source_file", "line_no", "line"
    )


def write_parsed(parsed: DataFrame, folder: str, valid_cols: list[str]) -> Parsed:
    """Write valid rows and quarantined lines in one pass; read both back.

    Rows land in ``folder/status=valid`` and ``folder/status=invalid``; only
    the columns each side needs are kept (the others are written as nulls,
    which Parquet stores in a few bytes).
    """
    spark = parsed.sparkSession
    status = F.when(F.col("_valid"), F.lit("valid")).otherwise(F.lit("invalid"))
    out = parsed.select(
        *[F.when(F.col("_valid"), F.col(c)).alias(c) for c in valid_cols if c not in LINE_COLUMNS],
        *[c for c in LINE_COLUMNS if c != "line" or c in valid_cols],
        *([] if "line" in valid_cols else [F.when(status == "invalid", F.col("line")).alias("line")]),
        status.alias("status"),
    )
    out.write.mode("errorifexists").partitionBy("status").parquet(folder)
    stored = spark.read.schema(out.schema).parquet(folder)
    valid = stored.where(F.col("status") == "valid").select(*valid_cols)
    quarantine = stored.where(F.col("status") == "invalid").select(*LINE_COLUMNS)
    return Parsed(valid, quarantine)


# ---------------------------------------------------------------- pairs


def parse_pairs(lines: DataFrame, numeric_key: bool = False) -> DataFrame:
    """``KEY VALUE`` lines split on the single space character, no trimming.

    Valid when there are at least two fields, the first non-empty (or a
    decimal number when ``numeric_key``) and the second a decimal number;
    further fields are ignored.  A tab is not a separator.  Adds ``key``
    (as stored), ``value`` (double) and, with ``numeric_key``, ``key_value``.
    """
    fields = F.split(F.col("line"), " ", -1)
    first = F.get(fields, 0)
    second = F.get(fields, 1)
    key_ok = is_decimal(first) if numeric_key else (F.length(first) > 0)
    valid = (F.size(fields) >= 2) & key_ok & is_decimal(second)
    valid = F.coalesce(valid, F.lit(False))
    out = lines.select(
        *LINE_COLUMNS,
        valid.alias("_valid"),
        F.when(valid, first).alias("key"),
        F.when(valid, second.cast("double")).alias("value"),
    )
    if numeric_key:
        out = out.withColumn("key_value", F.when(F.col("_valid"), F.col("key").cast("double")))
    return out


# ---------------------------------------------------------------- series


def parse_series(lines: DataFrame) -> DataFrame:
    """One number per line, surrounding white space trimmed; adds ``value``."""
    text = trim_space(F.col("line"))
    valid = F.coalesce(is_decimal(text), F.lit(False))
    return lines.select(
        *LINE_COLUMNS, valid.alias("_valid"), F.when(valid, text.cast("double")).alias("value")
    )


# ---------------------------------------------------------------- vectors


def _number_list(text: Column) -> Column:
    """Comma-separated items of a bracketed list, each trimmed; [] for empty text."""
    items = F.transform(F.split(text, ","), lambda t: trim_space(t))
    return F.when(trim_space(text) == "", F.array().cast("array<string>")).otherwise(items)


def _all_match(items: Column, pattern: str) -> Column:
    return F.forall(items, lambda t: t.rlike(pattern))


def _strictly_ascending(arr: Column) -> Column:
    """True when an integer array is strictly ascending (empty arrays too)."""
    return (F.array_sort(arr) == arr) & (F.size(F.array_distinct(arr)) == F.size(arr))


def parse_vectors(lines: DataFrame, width: int) -> DataFrame:
    """Dense ``[v0,...]`` or sparse ``(size,[indices],[values])`` vector lines.

    After trimming, a dense line must hold exactly ``width`` numbers; a
    sparse line must have size ``width``, strictly ascending 0-based integer
    indices below ``width`` and as many values.  White space around numbers
    is allowed.  Adds ``features``: ``width`` doubles, zeros where a sparse
    line lists nothing.  The list items are split out in one projection and
    checked in the next, so every item is parsed once.
    """
    text = trim_space(F.col("line"))
    dense_re = r"^\[(.*)\]\z"
    sparse_re = r"^\(\s*([0-9]+)\s*,\s*\[([^\]]*)\]\s*,\s*\[([^\]]*)\]\s*\)\z"
    num_re = "^" + NUM + r"\z"
    split = lines.select(
        *LINE_COLUMNS,
        text.rlike(dense_re).alias("_is_dense"),
        text.rlike(sparse_re).alias("_is_sparse"),
        _number_list(F.regexp_extract(text, dense_re, 1)).alias("_dense"),
        F.regexp_extract(text, sparse_re, 1).alias("_size"),
        _number_list(F.regexp_extract(text, sparse_re, 2)).alias("_idx_txt"),
        _number_list(F.regexp_extract(text, sparse_re, 3)).alias("_val_txt"),
    )
    typed = split.select(
        *LINE_COLUMNS,
        "_is_dense",
        "_is_sparse",
        "_dense",
        "_size",
        "_idx_txt",
        "_val_txt",
        F.transform("_idx_txt", lambda t: t.try_cast("int")).alias("_idx"),
    )
    dense_ok = (
        F.col("_is_dense")
        & (F.size("_dense") == width)
        & _all_match(F.col("_dense"), num_re)
    )
    idx = F.col("_idx")
    sparse_ok = (
        F.col("_is_sparse")
        & (F.length("_size") < 10)
        & (F.col("_size").cast("int") == width)
        & _all_match(F.col("_idx_txt"), r"^[0-9]{1,9}$")
        & _all_match(F.col("_val_txt"), num_re)
        & (F.size("_idx_txt") == F.size("_val_txt"))
        & F.forall(idx, lambda i: i < width)
        & _strictly_ascending(idx)
    )
    dense_ok = F.coalesce(dense_ok, F.lit(False))
    sparse_ok = F.coalesce(sparse_ok, F.lit(False))
    lookup = F.map_from_arrays(idx, F.transform("_val_txt", lambda t: t.try_cast("double")))
    sparse_vals = F.transform(
        F.sequence(F.lit(0), F.lit(width - 1)),
        lambda k: F.coalesce(F.try_element_at(lookup, k), F.lit(0.0)),
    )
    dense_vals = F.transform("_dense", lambda t: t.try_cast("double"))
    checked = typed.select(
        *LINE_COLUMNS, dense_ok.alias("_dense_ok"), sparse_ok.alias("_sparse_ok"),
        "_dense", "_idx", "_val_txt",
    )
    return checked.select(
        *LINE_COLUMNS,
        (F.col("_dense_ok") | F.col("_sparse_ok")).alias("_valid"),
        F.when(F.col("_dense_ok"), dense_vals)
        .when(F.col("_sparse_ok"), sparse_vals)
        .alias("features"),
    )


# ---------------------------------------------------------------- LIBSVM


def parse_libsvm(lines: DataFrame) -> DataFrame:
    """``LABEL INDEX:VALUE ...`` lines with 1-based, strictly ascending indices.

    After trimming, empty lines and ``#`` comment lines are skipped (neither
    rows nor quarantined; ``_skip`` marks them).  Tokens are split on runs of
    spaces.  Adds ``label`` (double), ``indices`` (0-based ``array<int>``),
    ``values`` (``array<double>``, explicit zeros kept) and ``max_index``.
    Tokens are split and typed in one projection and checked in the next,
    so every token is matched once.
    """
    text = trim_space(F.col("line"))
    pair_re = r"^([0-9]+):(" + NUM + r")\z"
    tokens = F.split(text, " +", -1)
    feats = F.when(F.size(tokens) > 1, F.slice(tokens, 2, F.size(tokens) - 1)).otherwise(
        F.array().cast("array<string>")
    )
    split = lines.select(
        *LINE_COLUMNS,
        ((text == "") | text.startswith("#")).alias("_skip"),
        F.get(tokens, 0).alias("_label"),
        feats.alias("_feats"),
    )
    typed = split.select(
        *LINE_COLUMNS,
        "_skip",
        "_label",
        F.forall("_feats", lambda t: t.rlike(pair_re)).alias("_pairs_ok"),
        F.transform("_feats", lambda t: F.regexp_extract(t, pair_re, 1).try_cast("int")).alias(
            "_idx"
        ),
        F.transform("_feats", lambda t: F.regexp_extract(t, pair_re, 2).try_cast("double")).alias(
            "_vals"
        ),
    )
    idx = F.col("_idx")
    valid = (
        ~F.col("_skip")
        & is_decimal(F.col("_label"))
        & F.col("_pairs_ok")
        & F.forall(idx, lambda i: i >= 1)
        & _strictly_ascending(idx)
    )
    checked = typed.select(
        *LINE_COLUMNS, "_skip", "_label", "_idx", "_vals",
        F.coalesce(valid, F.lit(False)).alias("_valid"),
    )
    ok = F.col("_valid")
    return checked.select(
        *LINE_COLUMNS,
        "_skip",
        "_valid",
        F.when(ok, F.col("_label").cast("double")).alias("label"),
        F.when(ok, F.transform(idx, lambda i: i - 1)).alias("indices"),
        F.when(ok, F.col("_vals")).alias("values"),
        F.when(ok, F.coalesce(F.array_max(idx), F.lit(0))).alias("max_index"),
    )


# ---------------------------------------------------------------- files


def read_pair_file(spark: SparkSession, path: str) -> DataFrame:
    """``KEY VALUE`` text files parsed into ``_valid, key, value`` and line columns."""
    return parse_pairs(read_text_files(spark, path))


def read_series_file(spark: SparkSession, path: str) -> DataFrame:
    """One-number-per-line text files parsed into ``_valid, value`` and line columns."""
    return parse_series(read_text_files(spark, path))


def read_vector_file(spark: SparkSession, path: str, width: int) -> DataFrame:
    """Dense or sparse vector text files parsed into ``_valid, features``."""
    return parse_vectors(read_text_files(spark, path), width)


def read_libsvm_file(spark: SparkSession, path: str) -> DataFrame:
    """LIBSVM text files parsed into ``label, indices, values``; comments dropped."""
    return parse_libsvm(read_text_files(spark, path)).where(~F.col("_skip"))
