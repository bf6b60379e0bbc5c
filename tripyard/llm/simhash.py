"""Near-duplicate groups by SimHash fingerprints and multi-index hashing.

Two 64-bit fingerprints within ``max_distance`` bits agree in one of their
halves to within half that distance. Each fingerprint is therefore filed, per
half, under every value in a small Hamming ball around that half; two halves
that are close enough share such a value. Only fingerprints filed together are
compared in full.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.common import matched, stored
from tripyard.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
#: Fingerprints in a block, about.
BLOCK = 2048

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LOWER = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
_hash = partial(xxhash.xxh64_intdigest, seed=42)


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text, as a signed 64-bit number.

    Bit by bit the majority over the hashes of its word shingles, repeats
    included; 0 for a text without words.
    """
    words = _WORD.findall((text or "").translate(_LOWER))
    if not words:
        return 0
    shingles = map(" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else iter([" ".join(words)])
    n, ones = 0, np.zeros(64, np.int64)
    while len(hashes := np.fromiter(map(_hash, islice(shingles, 100_000)), "u8").astype(">u8")):
        n += len(hashes)
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def with_simhash(docs: DataFrame, text: str = "text", out: str = "simhash", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the 64-bit fingerprint of each whole text, replacing a column named ``out``."""
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(out, fingerprints(F.col(text)))


def _ball(half: Column, radius: int) -> Column:
    masks = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(32), r)]
    return F.transform(F.array(*[F.lit(m).cast("long") for m in masks]), lambda mask: half.bitwiseXOR(mask))


def _links(frames: Iterator[pd.DataFrame], max_distance: int) -> Iterator[pd.DataFrame]:
    """Links that connect the close fingerprints of each piece of work, given in order of piece.

    Every fingerprint is compared with all that no link has reached yet, so a
    piece of n fingerprints gives fewer than n links, however dense it is.
    """
    def links(values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rest, reached = np.unique(values), []
        while len(rest) or reached:
            if not reached:
                reached, rest = [rest[0]], rest[1:]
            at = reached.pop()
            close = np.bitwise_count((rest ^ at).view(np.uint64)) <= max_distance
            if close.any():
                yield np.full(close.sum(), at), rest[close]
                reached.extend(rest[close])
                rest = rest[~close]

    kept = None
    for frame in frames:
        frame = frame if kept is None else pd.concat([kept, frame])
        pieces, values = frame[["key", "piece"]].to_numpy(), frame["simhash"].to_numpy()
        cuts = np.flatnonzero((pieces[1:] != pieces[:-1]).any(1)) + 1
        found = [link for group in np.split(values, cuts)[:-1] for link in links(group)]
        kept = frame.iloc[cuts[-1]:] if len(cuts) else frame
        if found:
            yield pd.DataFrame({"src": np.concatenate([a for a, _ in found]), "dst": np.concatenate([b for _, b in found])})
    if kept is not None:
        found = list(links(kept["simhash"].to_numpy()))
        if found:
            yield pd.DataFrame({"src": np.concatenate([a for a, _ in found]), "dst": np.concatenate([b for _, b in found])})


def simhash_links(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (src, dst) that connect all fingerprints within ``max_distance`` bits.

    Takes distinct fingerprints in column ``simhash``. Pairs that other links
    already connect may be left out. Where very many fingerprints are filed under
    one value, their hashes deal them into blocks, and each pair of blocks is
    compared on its own.
    """
    radius = (max_distance // 2 + 1) // 2
    low, high = F.col("simhash").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("simhash", 32)
    # The two halves' values must not meet: those of the low half stay apart through bit 33.
    keys = F.concat(_ball(low.bitwiseOR(F.lit(1 << 33)), radius), _ball(high, radius))
    filed = distinct.select("simhash", F.explode(keys).alias("key"))
    crowded = (filed.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK)
               .select("key", F.ceil(F.col("n") / BLOCK).alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1).cast("long"))
    own = F.pmod(F.xxhash64("simhash"), blocks)
    pieces = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1),
                         lambda other: F.least(own, other) * blocks + F.greatest(own, other))
    partitions = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (filed.join(crowded, "key", "left").select("simhash", "key", F.explode(pieces).alias("piece"))
            .repartition(partitions, "key", "piece")
            .withColumn("n", F.count("*").over(Window.partitionBy("key", "piece"))).where("n > 1").drop("n")
            .sortWithinPartitions("key", "piece")
            .mapInPandas(lambda frames: _links(frames, max_distance), "src long, dst long").distinct())


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: ``doc_id``, ``simhash`` and ``component_id``.

    Documents are linked when their fingerprints differ in at most
    ``max_distance`` bits; ``component_id`` is the smallest id that links reach,
    the document itself included. Texts without words have fingerprint 0 and
    are linked like any other. Rows that repeat an id are all kept; a null id
    keeps its row and never names a group unless all its members' ids are null.
    """
    prints = stored(with_simhash(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), shingle_words=shingle_words)
                    .select("doc_id", "simhash"), "simhash")
    distinct = stored(prints.groupBy("simhash").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "simhash-distinct")
    groups = connected_components(simhash_links(distinct.select("simhash"), max_distance))
    grouped = stored(distinct.join(groups, distinct["simhash"] == groups["node"], "left").select(
        "simhash", "first", "copies", F.coalesce("component", "simhash").alias("component")), "simhash-grouped")
    smallest = stored(grouped.groupBy("component").agg(F.min("first").alias("component_id"), F.count("*").alias("members")), "simhash-smallest")
    named = stored(matched(grouped, smallest, "component", "members").select("simhash", "copies", "component_id"), "simhash-named")
    return matched(prints, named, "simhash", "copies").select("doc_id", "simhash", "component_id")
