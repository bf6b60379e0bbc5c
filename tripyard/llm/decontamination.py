"""Benchmark passages in training documents, found with spaced seeds.

A spaced seed hashes the words at some places of a nine-word window and ignores
the others, so it also matches where ignored words were changed. Any 13 words
in a row with at most two of them changed share a seed with the original under
one of the two masks. Shorter items have masks of their own, and the shortest are
looked up by all their words. Texts are then compared word by word where a seed
matched.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.common import stored, word_hashes

#: Places of the window that each mask compares.
MASKS = ((0, 1, 2, 5, 7, 8), (0, 2, 3, 6, 7, 8))
#: For items of 9 to 12 words: any nine words in a row with at most two changed share a seed under one of these.
SHORT_MASKS = ((0, 1, 3, 6), (0, 3, 4, 6))
#: Items with fewer words must be there unchanged.
SHORT = 9
#: A leak is so many words in a row with at most so many changed.
WINDOW, CHANGED = 13, 2
#: Up to so many benchmark seeds (some 50 MB) every task gets all of them; beyond, both sides are shuffled.
BROADCAST_SEEDS = 1_000_000

_NOT_WORD = r"[^\p{L}\p{N}]+"


def _masks(words: int) -> tuple[tuple[int, ...], ...]:
    """Masks that find an item of so many words."""
    return MASKS if words >= WINDOW else SHORT_MASKS if words >= SHORT else (tuple(range(words)),)


def _seeded(texts: DataFrame, key: str, place: str, masks: Sequence[tuple[int, ...]]) -> DataFrame:
    """(key, place, seed) for each mask and window; a window may reach beyond the end."""
    windows = F.size("hashes") - min(mask[-1] for mask in masks)
    starts = F.sequence(F.lit(0), windows - 1)
    # The places as bits tell the masks apart.
    seeds = lambda mask: F.transform(starts, lambda i: F.xxhash64(F.lit(sum(1 << k for k in mask)), *[F.get("hashes", i + k) for k in mask]))
    return (texts.select(key, windows.alias("windows"), F.posexplode(F.when(windows > 0, F.concat(*map(seeds, masks)))).alias("at", "seed"))
            .select(key, (F.col("at") % F.col("windows")).alias(place), "seed"))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Documents that repeat benchmark items, one row per ``doc_id`` and ``item_id``.

    ``first_word`` is where the item's first word falls in the document,
    ``same_words`` how many of its ``item_words`` words are the same there. An
    item shorter than 13 words must be there as a whole, with at most two words
    changed; one shorter than nine words, with none. Case, punctuation
    and white space don't matter. Rows without an id or a text are left out.
    """
    texts = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    items = stored(benchmark.where(F.col(item_id).isNotNull())
                   .select(F.col(item_id).alias("item_id"), word_hashes(F.col(item_text), _NOT_WORD).alias("hashes"))
                   .where(F.size("hashes") > 0).distinct(), "benchmark")
    length = F.least(F.size("hashes"), F.lit(WINDOW))
    # At most 13 lengths; only the masks that they need are tried on the documents.
    by_masks = defaultdict(list)
    for row in items.select(length.alias("n")).distinct().collect():
        by_masks[_masks(row["n"])].append(row["n"])
    by_masks = by_masks or {MASKS: [WINDOW]}
    item_seeds = stored(reduce(DataFrame.unionByName, [
        _seeded(items.where(length.isin(lengths)), "item_id", "item_at", masks).withColumn("whole", F.lit(max(lengths) < SHORT))
        for masks, lengths in by_masks.items()]), "benchmark-seeds")
    if item_seeds.count() <= BROADCAST_SEEDS:
        item_seeds = F.broadcast(item_seeds)
    hashed = texts.select("doc_id", word_hashes(F.col("text"), _NOT_WORD).alias("hashes"))
    first_word = F.col("doc_at") - F.col("item_at")
    # Unchanged copies are all alike, so the first in a document will do.
    hits = stored(_seeded(hashed, "doc_id", "doc_at", sorted({mask for masks in by_masks for mask in masks})).join(item_seeds, "seed")
                  .groupBy("doc_id", "item_id", F.when(~F.col("whole"), first_word).alias("apart"))
                  .agg(F.min(first_word).alias("first_word")).drop("apart"), "seed-hits")

    suspects = texts.join(hits.select("doc_id").distinct(), "doc_id", "left_semi").select(
        "doc_id", word_hashes(F.col("text"), _NOT_WORD).alias("words"))
    aligned = suspects.join(hits, "doc_id").join(items, "item_id").withColumn(
        "same", F.transform("hashes", lambda word, i: F.coalesce(F.get("words", F.col("first_word") + i) == word, F.lit(False)).cast("int")))
    window = F.least(F.size("same"), F.lit(WINDOW))
    starts = F.sequence(F.lit(1), F.size("same") - window + 1)
    enough = F.exists(starts, lambda i: F.aggregate(F.slice("same", i, window), F.lit(0), lambda n, one: n + one) >= window - F.when(window < SHORT, 0).otherwise(CHANGED))
    return (aligned.where(enough)
            .select("doc_id", "item_id", F.struct(F.aggregate("same", F.lit(0), lambda n, one: n + one).alias("same_words"),
                                                  (-F.col("first_word")).alias("back"), F.size("same").alias("item_words")).alias("best"))
            .groupBy("doc_id", "item_id").agg(F.max("best").alias("best"))
            .select("doc_id", "item_id", (-F.col("best.back")).alias("first_word"), "best.same_words", "best.item_words"))
