"""Classifiers by held-out accuracy on made-up texts."""

import random

import pandas as pd
import pytest

from tripyard.llm.labelled import labelled_sample
from tripyard.llm.quality import NEIGHBOURS, described, fit_quality, with_quality
from tripyard.llm.toxicity import fit_toxicity, with_toxicity

WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "nu") for b in ("ra", "se", "ti", "vo", "xu", "za")]


@pytest.fixture(scope="module")
def texts(spark):
    """Made up: insults mark toxic texts; shouting and attached symbols mark poor ones."""
    rng, rows = random.Random(2), []
    for i in range(600):
        words = [rng.choice(WORDS) for _ in range(rng.randint(20, 80))]
        toxic, good = int(rng.random() < 0.3), int(rng.random() < 0.7)
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["grumph", "snarkle"])
        if i % 10 == 0:
            words[0] = "women"
        rows.append((i, " ".join(words if good else [w.upper() + "!!" for w in words]), toxic, good))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")


@pytest.mark.parametrize(("fit", "apply", "label", "out"), [
    (fit_toxicity, with_toxicity, "toxic", "toxicity"), (fit_quality, with_quality, "quality", "quality_score")])
def test_held_out_accuracy(spark, texts, fit, apply, label, out):
    model = fit(texts, texts.where("doc_id % 4 != 0"))
    rows = apply(texts, model).where("doc_id % 4 = 0").collect()
    assert sum((r[out] >= 0.3) == r[label] for r in rows) / len(rows) > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("x" * 200_000,)], "text string")
    assert all(0 <= r[out] <= 1 for r in apply(odd, model).collect())
    unlabelled = apply(odd, fit(texts, texts.limit(0)))
    assert {r[out] for r in unlabelled.collect()} == {0.5}


def test_words_decide_where_shapes_are_alike(spark):
    """Made up: good and poor prose of the same shapes, from two vocabularies."""
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(WORDS[:15] if i % 3 else WORDS[15:], k=60)), int(i % 3 > 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = with_quality(docs, fit_quality(docs, docs.where("doc_id % 4 != 0"))).where("doc_id % 4 = 0").collect()
    assert sum((r.quality_score >= 0.5) == r.quality for r in scored) / len(scored) > 0.95


def test_votes_equal_plain_cosines(texts):
    model = fit_quality(texts, texts)
    some = [r.text for r in texts.orderBy("doc_id").limit(20).collect()]
    for text, score in zip(some, model.score(pd.Series(some))):
        vector = model.embed([described(text)])[0]
        near = sorted(((float(vector @ other), float(label)) for other, label in zip(model.vectors, model.labels)), reverse=True)[:NEIGHBOURS]
        votes = [(max(alike, 0.01) ** 8, label) for alike, label in near]
        assert score == pytest.approx(sum(v * label for v, label in votes) / sum(v for v, _ in votes), abs=0.01)


def test_naming_a_group_moves_a_score_little(texts):
    model = fit_toxicity(texts, texts)
    plain, named, insulted = model.score(pd.Series(["bara kese loti", "bara kese loti women", "bara kese loti grumph"]))
    assert abs(named - plain) < 0.05 and insulted > 0.3


def test_sample_keeps_its_limit_with_repeated_ids(spark):
    docs = spark.createDataFrame([(1, f"text {i}") for i in range(100)] + [(i, "x") for i in range(2, 9)], "doc_id long, text string")
    labels = spark.createDataFrame([(i % 9, 1) for i in range(40)], "doc_id long, toxic int")
    assert labelled_sample(docs, labels, "toxic", 5).count() == 5
    assert labelled_sample(docs, labels, "toxic", 50).count() == 8
