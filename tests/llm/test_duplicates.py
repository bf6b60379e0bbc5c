"""Fingerprints, near-duplicate groups and benchmark leaks against brute force."""

import random
from itertools import combinations

import xxhash
from pyspark.sql import functions as F

from tripyard.llm.components import connected_components
from tripyard.llm.decontamination import benchmark_leaks
from tripyard.llm.fingerprints import likeness, with_fingerprint
from tripyard.llm.simhash import near_duplicate_groups, simhash, simhash_links


def find(parent, x):
    while parent[x] != x:
        x = parent[x]
    return x


def groups_of(values, linked):
    parent = {v: v for v in values}
    for a in values:
        for b in values:
            if a < b and linked(a, b):
                x, y = sorted((find(parent, a), find(parent, b)))
                parent[y] = x
    return {v: find(parent, v) for v in values}


def test_likeness_estimates_common_shingles(spark):
    rng = random.Random(3)
    rows = []
    for i, share in enumerate((0.0, 0.3, 0.6, 0.9, 1.0) * 4):
        a = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice([60, 400, 3000]))]
        b = a[:int(len(a) * share)] + [f"v{rng.randrange(10**6)}" for _ in range(len(a) - int(len(a) * share))]
        shingles = [{tuple(x[k:k + 5]) for k in range(len(x) - 4)} for x in (a, b)]
        rows.append((i, " ".join(a), " ".join(b), len(shingles[0] & shingles[1]) / len(shingles[0] | shingles[1])))
    df = with_fingerprint(with_fingerprint(spark.createDataFrame(rows, "i int, a string, b string, truth double"), "a", "fa"), "b", "fb")
    for row in df.select("truth", likeness(F.col("fa"), F.col("fb")).alias("near")).collect():
        assert abs(row.near - row.truth) < 0.15


def test_fingerprints_of_odd_texts(spark):
    texts = [None, "", "  \n", "one", "One", "one two three four five"]
    rows = [tuple(r) for r in with_fingerprint(spark.createDataFrame([(t,) for t in texts], "text string")).collect()]
    assert [p for _, p in rows[:3]] == [""] * 3 and rows[3][1] == rows[4][1] != rows[5][1]
    assert all(len(p) == 256 for _, p in rows[3:])


def test_simhash_is_the_majority_of_shingle_hashes():
    words = "the quick Brown fox\tjumps over the quick brown fox jumps".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), seed=42) for i in range(len(words) - 3)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash("the quick Brown fox\tjumps over the quick brown fox jumps") % 2**64 == bits
    assert simhash(None) == simhash(" \n") == 0


def test_links_connect_all_close_fingerprints(spark):
    rng = random.Random(5)
    signed = lambda v: v - 2**64 if v >= 2**63 else v
    values = set()
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 12])):
            values.add(signed(value))
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                value ^= 1 << bit
    want = groups_of(values, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 4)
    links = simhash_links(spark.createDataFrame([(v,) for v in values], "simhash long"))
    got = {v: v for v in values} | {r.node: r.component for r in connected_components(links).collect()}
    assert got == want


def test_crowded_values_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("tripyard.llm.simhash.BLOCK", 8)
    rng = random.Random(9)
    # Most share their low half; each has a far neighbour only through others.
    values = {rng.getrandbits(31) << 32 | rng.choice([77, 77, 77, 78, 5]) for _ in range(150)}
    values |= {v ^ 1 << rng.randrange(32, 63) ^ 1 << rng.randrange(32, 63) for v in list(values)[:80]}
    want = groups_of(values, lambda a, b: (a ^ b).bit_count() <= 4)
    links = simhash_links(spark.createDataFrame([(v,) for v in values], "simhash long"))
    assert {v: v for v in values} | {r.node: r.component for r in connected_components(links).collect()} == want


def test_long_chain_is_one_component(spark):
    links = spark.range(300).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    rows = connected_components(links).collect()
    assert len(rows) == 301 and {r.component for r in rows} == {0}


def test_groups_keep_every_row(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text), (3, text + " more"), (3, text), (None, text), (8, None), (9, ""), (10, "something else entirely here")]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.component_id) for r in found) == [
        (False, 3, 3), (False, 3, 3), (False, 5, 3), (False, 8, 8), (False, 9, 8), (False, 10, 10), (True, 0, 3)]
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_leaks_tolerate_two_changed_words_in_thirteen(spark):
    rng = random.Random(7)
    word = lambda: f"w{rng.randrange(10**5)}"
    item = [word() for _ in range(13)]
    rows = []
    for i in range(60):
        copy, changed = list(item), i % 4
        for at in rng.sample(range(13), changed):
            copy[at] = "changed"
        rows.append((i, " ".join([word() for _ in range(i)] + copy + [word() for _ in range(5)]).title()))
    docs = spark.createDataFrame([*rows, (None, " ".join(item)), (70, None), (71, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, ", ".join(item)), (2, "too short"), (None, " ".join(item)), (3, None)], "item_id long, text string")
    found = benchmark_leaks(docs, benchmark).collect()
    assert sorted(r.doc_id for r in found) == [i for i in range(60) if i % 4 <= 2]
    assert all(r.item_id == 1 and r.first_word == r.doc_id and r.same_words == 13 - r.doc_id % 4 for r in found)


def test_leaks_of_short_items(spark):
    # Every way to change up to two words of items of 9 to 12 words, and shorter items as they are or with one word changed.
    items = {n: [f"w{n}x{i}" for i in range(n)] for n in (1, 4, 8, 9, 10, 11, 12)}
    rows, leaking = [], set()
    for n, item in items.items():
        for changed in [(), *combinations(range(n), 1), *combinations(range(n), 2)]:
            if not changed or n >= 9:
                leaking.add((len(rows), n, 2, n - len(changed)))
            rows.append((len(rows), " ".join(["so", "then", *("changed" if i in changed else word for i, word in enumerate(item)), "end"])))
    benchmark = spark.createDataFrame([(n, " ".join(item) + "?") for n, item in items.items()], "item_id long, text string")
    found = benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.same_words) for r in found} == leaking and len(found) == len(leaking)
