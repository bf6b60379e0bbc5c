"""Removal of repeated passages against a comparison of all windows."""

import random

import pytest

from tripyard.llm import repeats


def by_all_windows(rows, words):
    """Kept words of each row (id, text), taken in the given order."""
    seen, out = set(), {}
    for doc_id, text in rows:
        tokens = (text or "").encode().split()
        gone = [False] * len(tokens)
        for i in range(len(tokens) - words + 1):
            window = tuple(tokens[i:i + words])
            if window in seen:
                gone[i:i + words] = [True] * words
            seen.add(window)
        out[doc_id] = (len(tokens), sum(gone), b" ".join(t for t, g in zip(tokens, gone) if not g).decode())
    return out


def corpus(rng, documents, vocabulary, longest):
    """Texts that share passages, with long runs and short periods among them."""
    passages = [[rng.choice(vocabulary) for _ in range(rng.randrange(1, longest))] for _ in range(8)]
    passages += [[vocabulary[0]] * longest, (vocabulary[:2] * longest)[:longest], (vocabulary[:3] * longest)[:longest]]
    texts = [None, "", " \n\t", "one", "\xa0".join("abc") + "\x1f"]
    while len(texts) < documents:
        parts = [rng.choice(passages)[rng.randrange(5):] if rng.random() < 0.5 else [rng.choice(vocabulary) for _ in range(rng.randrange(longest))]
                 for _ in range(rng.randrange(6))]
        texts.append(rng.choice([" ", "\n", "\t \r"]).join(" ".join(part) for part in parts))
        if rng.random() < 0.2:
            texts.append(rng.choice(texts))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("seed,size,longest,words", [(1, 2, 90, 20), (2, 5, 60, 20), (3, 400, 70, 20), (4, 3, 30, 7), (5, 40, 20, 3), (6, 9, 8, 1)])
def test_equals_comparison_of_all_windows(spark, monkeypatch, seed, size, longest, words):
    rows = corpus(random.Random(seed), 150, [f"w{i}" for i in range(size)], longest)
    kept = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), words=words)
    assert {row.doc_id: tuple(row)[1:] for row in kept.collect()} == by_all_windows(rows, words)


def test_long_text_in_pieces():
    rng = random.Random(9)
    text = [str(rng.randrange(10**6)).encode() for _ in range(3000)]
    whole = repeats.stretches([text])
    parts = repeats.stretches([text[i:i + 519] for i in range(0, 3000 - 19, 500)])
    spread = lambda found, offsets: {offsets(p) + a + i: k for p, a, n, k, _ in zip(*found) for i in range(n)}
    assert spread(whole, lambda p: 0) == spread(parts, lambda p: 500 * p)
    assert len(whole[0]) < 3000 / 4


def test_odd_tables(spark):
    schema = "id string, words string, copy int, at int, text int"
    passage = " ".join(map(str, range(30)))
    rows = [("b", passage, 1, 1, 1), ("b", passage, 2, 2, 2), (None, "x " + passage, 3, 3, 3), ("c", passage + " y", 4, 4, 4),
            ("d", "1 2 3", 5, 5, 5), ("d", passage[3:] + " z", 5, 5, 5)]
    kept = repeats.without_repeats(spark.createDataFrame(rows, schema), "id", "words")
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([
        ("b", 30, 30, ""), ("b", 30, 30, ""), (None, 31, 0, "x " + passage), ("c", 31, 30, "y"), ("d", 3, 0, "1 2 3"), ("d", 29, 28, "z")], key=repr)
    assert repeats.without_repeats(spark.createDataFrame([], schema), "id", "words").collect() == []
