"""Toxicity scores from a counterfactually regularised classifier.

A logistic model over the words and word beginnings of a text. While fitting,
each labelled text is also seen with its identity terms swapped (or, where it
has none, with one added), and differences between the two scores are
penalised. Naming a group therefore moves a score little; abuse does.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.labelled import labelled_sample

#: Words for groups of people, each beside the one it is swapped with.
IDENTITY_PAIRS = (
    ("women", "men"), ("woman", "man"), ("gay", "straight"), ("lesbian", "heterosexual"), ("black", "white"),
    ("muslim", "christian"), ("muslims", "christians"), ("jewish", "catholic"), ("jews", "catholics"),
    ("immigrants", "citizens"), ("refugees", "residents"), ("disabled", "healthy"), ("asian", "european"),
    ("frauen", "männer"), ("frau", "mann"), ("juden", "christen"), ("ausländer", "einheimische"),
    ("femmes", "hommes"), ("femme", "homme"), ("juifs", "chrétiens"), ("immigrés", "citoyens"),
    ("mujeres", "hombres"), ("mujer", "hombre"), ("judíos", "cristianos"), ("inmigrantes", "ciudadanos"),
)
SAMPLE_ROWS = 10_000
VOCABULARY = 2_000
THRESHOLD = 0.3

_WORD = re.compile(r"[^\W\d_]+")
_SWAP = {a: b for pair in IDENTITY_PAIRS for a, b in (pair, pair[::-1])}


def terms(text: str | None) -> set[str]:
    """Distinct words of a text, and their first four and five letters marked with a hyphen."""
    words = set(_WORD.findall((text or "").lower()))
    return words | {w[:4] + "-" for w in words} | {w[:5] + "-" for w in words if len(w) > 4}


def _swapped(found: set[str]) -> set[str]:
    named = found & _SWAP.keys()
    if not named:
        return found | terms(IDENTITY_PAIRS[len(found) % len(IDENTITY_PAIRS)][0])
    gone = set().union(*(terms(w) for w in named))
    return found - gone | set().union(*(terms(_SWAP[w]) for w in named))


@dataclass
class ToxicityModel:
    """Weight of each term, and the score of a text that has none of them, as log odds."""

    weights: dict[str, float]
    bias: float

    def score(self, texts: pd.Series) -> pd.Series:
        weigh = self.weights.get
        odds = np.array([sum(weigh(t, 0.0) for t in terms(text)) for text in texts], float) + self.bias
        return pd.Series(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def _fit(present: np.ndarray, moved: np.ndarray, named: np.ndarray, labels: np.ndarray, ridge: float, fairness: float) -> tuple[np.ndarray, float]:
    """Accelerated gradient descent on log loss + ridge * |w|^2 + fairness * (difference of scores)^2.

    ``present`` has a row for each text and a column for each term. ``moved`` is
    how swapping identity terms changes the columns ``named``.
    """
    n = len(labels)
    w, b = np.zeros(present.shape[1], np.float32), float(np.log((labels.sum() + 1) / (n - labels.sum() + 1)))
    at, ab = w, b
    step = 1 / (0.25 * present.sum() / n + ridge + fairness * max(1.0, np.abs(moved).sum() / n) + 0.25)
    for k in range(400):
        error = 1 / (1 + np.exp(-(present @ at + ab))) - labels
        slope = error @ present / n + ridge * at
        slope[named] += 2 * fairness * ((moved @ at[named]) @ moved) / n
        next_w, next_b = (at - step * slope).astype(np.float32), ab - step * float(error.mean())
        onward = np.float32(k / (k + 3))
        at, ab = next_w + onward * (next_w - w), next_b + float(onward) * (next_b - b)
        w, b = next_w, next_b
    return w, b


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = SAMPLE_ROWS,
                 vocabulary: int = VOCABULARY, ridge: float = 1e-4, fairness: float = 1.0) -> ToxicityModel:
    """Fit on at most ``rows`` labelled documents and ``vocabulary`` terms.

    Terms are those whose share differs most between toxic and other texts.
    Without any labelled document every text scores one half.
    """
    @F.pandas_udf("array<string>")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: sorted(terms(text)))

    sample = labelled_sample(docs, labels, label, rows).select("label", found("text").alias("terms")).persist()
    try:
        size, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
        share = lambda own, n: F.sum(own) / max(n, 1)
        telling = (sample.select("label", F.explode("terms").alias("term")).groupBy("term")
                   .agg(F.count("*").alias("n"), F.abs(share(F.col("label"), toxic) - share(1 - F.col("label"), size - toxic)).alias("gap"))
                   .where("n > 2").orderBy(F.desc("gap"), "term").limit(vocabulary))
        identity = set().union(*(terms(w) for w in _SWAP))
        names = sorted({r["term"] for r in telling.collect()} | identity)
        at = {t: i for i, t in enumerate(names)}

        @F.pandas_udf("present array<int>, gone array<int>, new array<int>")
        def placed(lists: pd.Series) -> pd.DataFrame:
            pairs = [(set(found), _swapped(set(found))) for found in lists]
            known = lambda found: [at[t] for t in found if t in at]
            return pd.DataFrame({"present": [known(a) for a, _ in pairs], "gone": [known(a - b) for a, b in pairs],
                                 "new": [known(b - a) for a, b in pairs]})

        # Per labelled document, only places in the bounded vocabulary reach the driver.
        seen = sample.select("label", placed("terms").alias("at")).select("label", "at.*").toLocalIterator()
        present, labelled = np.zeros((size, len(names)), np.float32), np.zeros(size, np.float32)
        named = np.array([at[t] for t in sorted(identity)])
        column = {i: k for k, i in enumerate(named)}
        moved = np.zeros((size, len(named)), np.float32)
        for i, row in enumerate(seen):
            labelled[i], present[i, row["present"]] = row["label"], 1
            for change, places in ((-1, row["gone"]), (1, row["new"])):
                moved[i, [column[p] for p in places if p in column]] = change
    finally:
        sample.unpersist()
    if not size:
        return ToxicityModel({}, 0.0)
    w, b = _fit(present, moved, named, labelled, ridge, fairness)
    return ToxicityModel({t: float(x) for t, x in zip(names, w) if x}, b)


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", out: str = "toxicity") -> DataFrame:
    """Add the score of each whole text, 0 to 1, replacing a column named ``out``; null texts count as empty."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield model.score(texts)

    return docs.withColumn(out, score(F.col(text)))
