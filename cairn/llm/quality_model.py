"""Document quality learned from preference pairs.

A Bradley-Terry model gives every document a strength that is linear in its
text measures; the chance that one document is preferred to another is the
logistic function of the difference of their strengths.  It is fitted on
pairs of a good and a bad document.  The cut between keeping and rejecting is
the quantile of strengths below which the labels put the bad share.

Every labelled document takes part in the fit and in the cut.  Documents are
dealt to groups, and each good document of a group is compared with each bad
one, so the number of pairs grows with the documents and not with their
square.  The groups are spread over tasks; each step of the fit brings back a
slope and a curvature per task.  Scoring runs as DataFrame functions over every
whole text.  Null and empty texts are scored as texts without words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.tables import bind, discard, stored
from cairn.operators.robust import kth_value

#: Documents of the commoner and of the rarer label in a group, on average.
COMMON_PER_GROUP, RARE_PER_GROUP = 128, 32
#: Score at the cut; documents at or above it are kept.
CUT = 0.3


def text_measures(text: Column) -> dict[str, Column]:
    """Measures of one text that tell prose from tables, shouting and repetition."""
    body = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.char_length(body), F.lit(1))
    share = lambda pattern: F.sqrt(F.regexp_count(body, F.lit(pattern)) / chars)

    def of_words(words: Column) -> Column:
        n = F.greatest(F.size(words), F.lit(1))
        again = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: a == b)
        return F.array(
            F.log1p(F.size(words)),
            F.char_length(F.array_join(words, "")) / n,
            F.size(F.array_distinct(words)) / n,
            F.sqrt(F.size(F.filter(again, lambda same: same)) / n),
            F.sqrt(F.size(F.filter(words, lambda w: F.char_length(w) <= 3)) / n),
        )

    return {
        "upper": share(r"\p{Lu}"),
        "digits": share(r"\p{N}"),
        "stops": share(r"[.,;:?]"),
        "marks": share(r"[^\p{L}\p{N}\s.,;:?]"),
        "bars": share(r"\|"),
        "lines": share(r"\n"),
        "words": bind(F.regexp_extract_all(body, F.lit(r"\S+"), F.lit(0)), of_words),
    }


def _vector(text: Column) -> Column:
    measures = text_measures(text)
    words = measures.pop("words")
    return F.concat(F.array(*measures.values()), words)


@dataclass(frozen=True)
class QualityModel:
    """Weights on the raw measures, and the strength at the cut."""

    weights: tuple[float, ...]
    cut: float

    def score(self, text: Column) -> Column:
        """0 to 1; ``CUT`` or more means that label 1 is likelier than the cut asks."""
        products = F.zip_with(
            _vector(text), F.array(*map(F.lit, self.weights)), lambda x, w: x * w
        )
        strength = F.aggregate(products, F.lit(0.0), lambda total, p: total + p)
        return 1 / (1 + F.exp(-(strength - self.cut + math.log(CUT / (1 - CUT)))))


def _slopes(groups: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Number of pairs, slope and curvature of the logistic loss over the pairs of all ``groups``."""
    width = len(weights)

    def of_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, slope, curve = 0, np.zeros(width), np.zeros((width, width))
        for batch in batches:
            for good, bad in zip(batch["good"], batch["bad"]):
                better, worse = np.reshape(good, (-1, 1, width)), np.reshape(bad, (1, -1, width))
                differences = (better - worse).reshape(-1, width)
                chance = 1 / (1 + np.exp(-np.clip(differences @ weights, -30, 30)))
                n += len(differences)
                slope += differences.T @ (chance - 1)
                curve += (differences.T * (chance * (1 - chance))) @ differences
        yield pd.DataFrame({"n": [n], "slope": [slope], "curve": [curve.ravel()]})

    found = groups.mapInPandas(of_task, "n long, slope array<double>, curve array<double>").toPandas()
    return found.n.sum(), np.sum(found.slope.tolist(), axis=0), np.sum(found.curve.tolist(), axis=0).reshape(width, width)


def _fit_pairs(groups: DataFrame, width: int, penalty: float = 1e-3, steps: int = 30) -> np.ndarray:
    """Logistic loss on feature differences, minimised by Newton's method."""
    weights = np.zeros(width)
    for _ in range(steps):
        n, slope, curve = _slopes(groups, weights)
        step = np.linalg.solve(curve / n + penalty * np.eye(width), slope / n + penalty * weights)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _groups(known: DataFrame, counts: dict[int, int], scale: np.ndarray, seed: int) -> DataFrame:
    """Scaled measures of the ``good`` and the ``bad`` documents of every group.

    Documents of the rarer label are dealt to several groups where there are
    too few for one each.
    """
    rare = min(counts, key=counts.get)
    groups = -(-max(counts.values()) // COMMON_PER_GROUP)
    copies = min(groups, -(-RARE_PER_GROUP * groups // counts[rare]))
    place = F.pmod(F.xxhash64("_id", "x", F.lit(seed)), F.lit(groups))
    last = F.when(F.col("_label") == rare, copies - 1).otherwise(0)
    dealt = known.select(
        "_label",
        F.zip_with("x", F.array(*map(F.lit, scale.tolist())), lambda x, s: x / s).alias("scaled"),
        F.explode(F.transform(F.sequence(F.lit(0), last), lambda k: F.pmod(place + k, F.lit(groups)))).alias("group"),
    )
    of = lambda label: F.flatten(F.collect_list(F.when(F.col("_label") == label, F.col("scaled"))))
    return dealt.groupBy("group").agg(of(1).alias("good"), of(0).alias("bad")).select("good", "bad")


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    seed: int = 11,
) -> QualityModel:
    """Fit on all documents with a label of 1 (good) or 0 (bad).

    Without both good and bad labels there are no preferences, and the model
    gives every document the score at the cut, so all are kept.
    """
    labelled = labels.select(F.col(id_column).alias("_id"), F.col(label).alias("_label")).where(
        F.col("_label").isin(0, 1) & F.col("_id").isNotNull()
    )
    known = stored(
        docs.select(F.col(id_column).alias("_id"), _vector(F.col(text)).alias("x"))
        .join(labelled, "_id")
        .select("_id", "_label", "x"),
        "labelled-measures",
    )
    width = len(text_measures(F.lit(""))) + 4
    counts = {int(r["_label"]): r["count"] for r in known.groupBy("_label").count().collect()}
    if len(counts) < 2:
        discard(known)
        return QualityModel((0.0,) * width, 0.0)
    spread = known.agg(*[F.stddev_pop(F.col("x")[k]) for k in range(width)]).first()
    scale = np.maximum(np.array(spread, dtype=float), 1e-3)
    groups = stored(_groups(known, counts, scale, seed), "preference-groups")
    weights = _fit_pairs(groups, width) / scale
    discard(groups)
    n, bad = sum(counts.values()), counts[0]
    products = F.zip_with("x", F.array(*map(F.lit, weights.tolist())), lambda x, w: x * w)
    strengths = stored(
        known.select(F.aggregate(products, F.lit(0.0), lambda total, p: total + p).alias("v")), "strengths"
    )
    below, above = (kth_value(strengths, n, k) for k in (bad - 1, bad))
    discard(known)
    discard(strengths)
    return QualityModel(tuple(map(float, weights)), above - (above - below) * bad / n)
