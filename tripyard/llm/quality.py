"""Quality scores by similarity-weighted votes of labelled documents.

A text is described by its words, hashed into bins, by how often each word shape
occurs in it (capitals, lower case, attached symbols, lone symbols) and by how much it
repeats words and lines. A singular value decomposition of the labelled texts gives short
vectors. Every text's vector is compared with all labelled ones by cosine, and
its nearest neighbours' labels vote with their similarity as weight.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.labelled import labelled_sample

SAMPLE_ROWS = 5_000
DIMENSIONS = 48
#: Terms beside the bins of words: word shapes and marks.
TERMS = 600
WORD_BINS = 512
#: Words say less about quality than shapes do, so they weigh less.
WORD_WEIGHT = 0.1
NEIGHBOURS = 15
THRESHOLD = 0.3
#: Labelled vectors are compared with so many texts at once.
BLOCK = 1_000

_SHAPES = ((re.compile(r"[^\W\d_]+"), lambda m: "A" if len(m[0]) > 1 and m[0].isupper() else "a"),
           (re.compile(r"\d+"), "0"), (re.compile(r"([^\w\s])\1+"), r"\1\1"))


def _steps(share: float) -> int:
    return min(10, int(share * 10))


def described(text: str | None) -> dict[str, float]:
    """Relative frequency of each bin of words and each word shape, and marks for repetition, length and mean word length."""
    text = text or ""
    words = text.split()
    if not words:
        return {"(empty)": 1.0}
    distinct = Counter(words)
    found, bins = Counter(), Counter()
    for word, n in distinct.items():
        bins[crc32(word.lower().encode(errors="replace")) % WORD_BINS] += n
        shape = word
        for pattern, to in _SHAPES:
            shape = pattern.sub(to, shape)
        found[shape[:12]] += n
    result = {shape: n / len(words) for shape, n in found.items()}
    result |= {f"(word {at})": WORD_WEIGHT * n / len(words) for at, n in bins.items()}
    lines = [line for line in text.split("\n") if line]
    result[f"(words said before {_steps(1 - len(distinct) / len(words))})"] = 0.3
    result[f"(same word again {_steps(sum(map(eq, words, words[1:])) / len(words))})"] = 0.5
    result[f"(lines said before {_steps(1 - len(set(lines)) / len(lines))})"] = 0.3
    result[f"(letters a word {min(20, sum(map(len, words)) // len(words))})"] = 0.2
    result[f"(length {min(14, len(words).bit_length())})"] = 0.2
    return result


@dataclass
class QualityModel:
    """Labelled vectors, at most as many as the sample had rows, and the way into their space."""

    terms: dict[str, int]
    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, found: list[dict[str, float]]) -> np.ndarray:
        table = np.zeros((len(found), len(self.terms)), np.float32)
        for i, shares in enumerate(found):
            for term, share in shares.items():
                if (at := self.terms.get(term)) is not None:
                    table[i, at] = share ** 0.5
        vectors = (table * self.weights) @ self.axes
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def score(self, texts: pd.Series, neighbours: int = NEIGHBOURS) -> pd.Series:
        if not len(self.labels):
            return pd.Series(np.full(len(texts), 0.5))
        scores = [np.zeros(0)]
        for begin in range(0, len(texts), BLOCK):
            alike = self.embed([described(t) for t in texts.iloc[begin:begin + BLOCK]]) @ self.vectors.T
            k = min(neighbours, alike.shape[1])
            nearest = np.argpartition(-alike, k - 1, axis=1)[:, :k]
            votes = np.maximum(np.take_along_axis(alike, nearest, 1), 0.01).astype(float) ** 8
            scores.append((votes * self.labels[nearest]).sum(1) / votes.sum(1))
        return pd.Series(np.clip(np.concatenate(scores), 0, 1).astype(float))


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = SAMPLE_ROWS,
                terms: int = TERMS, dimensions: int = DIMENSIONS) -> QualityModel:
    """Fit on at most ``rows`` labelled documents; without any, every text scores one half."""
    @F.pandas_udf("map<string,double>")
    def shares(texts: pd.Series) -> pd.Series:
        return texts.map(described)

    sample = labelled_sample(docs, labels, label, rows).select("label", shares("text").alias("shares")).collect()
    seen = Counter(term for row in sample for term in row["shares"])
    names = [t for t, _ in sorted(seen.items(), key=lambda x: (-x[1], x[0]))[:terms + WORD_BINS]]
    weights = np.array([np.log(1 + len(sample) / seen[t]) for t in names], np.float32)
    model = QualityModel({t: i for i, t in enumerate(names)}, weights, np.eye(len(names), dtype=np.float32),
                         np.zeros((0, 0), np.float32), np.array([r["label"] for r in sample], np.float32))
    if sample:
        table = model.embed([r["shares"] for r in sample])
        _, axes = np.linalg.eigh(table.T @ table)  # the right singular vectors of the table
        model.axes = axes[:, ::-1][:, :dimensions].astype(np.float32)
        model.vectors = model.embed([r["shares"] for r in sample])
    return model


def with_quality(docs: DataFrame, model: QualityModel, text: str = "text", out: str = "quality_score") -> DataFrame:
    """Add the score of each whole text, 0 to 1, replacing a column named ``out``; null texts count as empty."""
    spread = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield spread.value.score(texts)

    return docs.withColumn(out, score(F.col(text)))
