"""Quality rules whose thresholds follow each language and source.

Fixed cutoffs either let junk through in one language or reject clean text in
another.  Here every measure of a document is held against the spread of that
measure among comparable documents: quantile sketches are built per language
and source, small groups borrow the merged sketch of their language (or of
the whole corpus), and a document fails when a measure lies far outside the
middle half of its group.

Everything runs as DataFrame functions.  Null texts count as empty; repeated
rows are judged one by one; null languages and sources form groups of their
own; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.tables import bind, stored

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 3

#: Each measure and the least distance from the middle half that counts as far.
MEASURES = {
    "symbol_share": 0.02,
    "upper_share": 0.15,
    "repeat_share": 0.15,
    "dup_line_share": 0.5,
    "word_length": 3.0,
}


def repeated_window_words(words: Column) -> Column:
    """How many words lie in a run of three words that occurs more than once."""

    def covered(places: Column) -> Column:
        # places: ascending starts of repeated runs; overlapping runs count once
        steps = F.zip_with(
            places,
            F.slice(places, 2, F.size(places)),
            lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)),
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated_places(runs: Column) -> Column:
        # runs: (hash, start) in order, so equal runs are neighbours
        equal = F.zip_with(
            runs,
            F.slice(runs, 2, F.size(runs)),
            lambda a, b: F.when(a["run"] == b["run"], F.array(a["start"], b["start"])),
        )
        return F.array_sort(F.array_distinct(F.flatten(F.filter(equal, lambda p: p.isNotNull()))))

    def count(hashes: Column) -> Column:
        runs = F.transform(hashes, lambda h, i: F.struct(h.alias("run"), i.alias("start")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            bind(F.sort_array(runs), lambda r: bind(repeated_places(r), covered))
        )

    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW),
        lambda i: F.xxhash64(*(words[i + k] for k in range(WINDOW))),
    )
    return F.when(F.size(words) < WINDOW, 0).otherwise(bind(hashes, count))


def text_counts(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """The ``keep`` columns and the word, symbol and repetition counts of every text."""
    body = F.coalesce(F.col(text), F.lit(""))
    parts = docs.select(
        *keep,
        F.regexp_extract_all(body, F.lit(WORD), F.lit(0)).alias("_words"),
        F.filter(F.split(body, "\n", -1), lambda line: line.rlike(WORD)).alias("_lines"),
        F.regexp_count(body, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        F.regexp_count(body, F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
    )
    words, lines = F.col("_words"), F.col("_lines")
    return parts.select(
        *keep,
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        bind(words, repeated_window_words).cast("long").alias("n_repeat_words"),
        "n_upper",
        F.size(lines).cast("long").alias("n_lines"),
    )


def _fences(sketches: DataFrame, spread: float) -> list[Column]:
    """Lower and upper bound of each measure from its group's sketch."""
    bounds = []
    for name, least in MEASURES.items():
        low, high = (
            F.kll_sketch_get_quantile_double(F.col(name), F.lit(q)) for q in (0.25, 0.75)
        )
        reach = F.greatest((high - low) * spread, F.lit(least))
        bounds.append(F.struct((low - reach).alias("low"), (high + reach).alias("high")).alias(name))
    return bounds


def apply_quality_rules(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    source: str = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_group: int = 200,
    spread: float = 3.0,
) -> DataFrame:
    """Judge every document; returns its id, its counts, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts that are too short or mostly repetition in any
    corpus.  The rest must stay within ``spread`` times the interquartile
    range of their group on every measure.  Groups of fewer than ``min_group``
    documents use their language's merged sketch, or the corpus's.
    """
    renamed = docs.select(
        F.col(id_column).alias("doc_id"),
        F.col(text).alias("text"),
        F.col(language).alias("_lang"),
        F.col(source).alias("_source"),
    )
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    counts = stored(
        text_counts(renamed, keep=("doc_id", "_lang", "_source")).withColumns(
            {
                "symbol_share": share("n_symbols", "word_chars"),
                "upper_share": share("n_upper", "word_chars"),
                "repeat_share": share("n_repeat_words", "n_words"),
                "dup_line_share": share("n_dup_lines", "n_lines"),
                "word_length": share("word_chars", "n_words"),
                "base_failed": base_failed,
            }
        ),
        "text-counts",
    )

    sound = counts.where(~F.col("base_failed"))
    groups = stored(
        sound.groupBy("_lang", "_source").agg(
            F.count(F.lit(1)).alias("_n"),
            *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES),
        ),
        "measure-sketches",
    )
    merged = [F.sum("_n").alias("_n"), *(F.kll_merge_agg_double(m).alias(m) for m in MEASURES)]
    languages = groups.groupBy("_lang").agg(*merged)
    corpus = groups.agg(*merged).where(F.col("_n") > 0).select(*_fences(groups, spread)).first()
    if corpus is None:  # no document passed the base rules, so there is nothing to compare
        return counts.select(*RESULT, F.lit(False).alias("kept"))

    per_language = languages.where(F.col("_n") >= min_group).select(
        F.col("_lang").alias("_of_lang"),
        *(c.alias(f"_lang_{m}") for m, c in zip(MEASURES, _fences(languages, spread))),
    )
    whole = {
        m: F.struct(F.lit(corpus[m]["low"]).alias("low"), F.lit(corpus[m]["high"]).alias("high"))
        for m in MEASURES
    }
    own = groups.select(
        F.col("_lang").alias("_group_lang"),
        F.col("_source").alias("_group_source"),
        "_n",
        *_fences(groups, spread),
    )
    fences = own.join(
        per_language, F.col("_group_lang").eqNullSafe(F.col("_of_lang")), "left"
    ).select(
        "_group_lang",
        "_group_source",
        *(
            F.when(F.col("_n") >= min_group, F.col(m))
            .otherwise(F.coalesce(F.col(f"_lang_{m}"), whole[m]))
            .alias(f"_fence_{m}")
            for m in MEASURES
        ),
    )
    judged = counts.join(
        fences,
        F.col("_lang").eqNullSafe(F.col("_group_lang"))
        & F.col("_source").eqNullSafe(F.col("_group_source")),
        "left",
    )
    within = ~F.col("base_failed")
    for m in MEASURES:
        fence = F.col(f"_fence_{m}")
        within = within & F.col(m).between(fence["low"], fence["high"])
    return judged.select(*RESULT, F.coalesce(within, F.lit(False)).alias("kept"))


RESULT = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
