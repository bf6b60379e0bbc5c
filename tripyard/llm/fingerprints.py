"""One-permutation MinHash fingerprints of whole texts.

Every shingle of five words is hashed once. The hash's high bits choose one of
256 bins and each bin keeps its smallest hash. A bin that no shingle reached
borrows from a bin chosen by hashing the empty bin's number, so each empty bin
picks its donor independently (optimal densification). Only the four lowest
bits of each bin are stored, as one hexadecimal digit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.common import word_hashes

BINS = 256
SHINGLE_WORDS = 5
#: Below the eight bits that choose the bin.
_REST = (1 << 56) - 1
#: Donors tried by hash before the bins are walked in a cycle.
_TRIES = 24


def shingle_hashes(hashes: Column, size: int = SHINGLE_WORDS) -> Column:
    """One hash per run of ``size`` words; a shorter text is one shingle, an empty one none."""
    n = F.size(hashes)
    runs = F.transform(F.sequence(F.lit(0), F.greatest(n - size, F.lit(0))),
                       lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(size)]))
    return F.when(n >= size, runs).when(n > 0, F.array(F.xxhash64(hashes))).otherwise(F.array().cast("array<bigint>"))


def _donor(digits: Column, i: Column) -> Column:
    """The stored digit of the first non-empty bin on bin ``i``'s own probe path."""
    tried = [F.get(digits, F.xxhash64(i, F.lit(k)).bitwiseAND(F.lit(BINS - 1)).cast("int")) for k in range(_TRIES)]
    start = F.xxhash64(i).bitwiseAND(F.lit(BINS - 1))
    step = F.xxhash64(i, F.lit(-1)).bitwiseAND(F.lit(BINS - 1)).bitwiseOR(F.lit(1))
    walked = F.aggregate(F.sequence(F.lit(0), F.lit(BINS - 1)), F.lit(None).cast("string"), lambda found, k: F.coalesce(
        found, F.get(digits, (start + step * k).bitwiseAND(F.lit(BINS - 1)).cast("int"))))
    return F.coalesce(*tried, walked)


def with_fingerprint(docs: DataFrame, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of ``text``: 256 hexadecimal digits, one per bin.

    Words are split at white space and compared in lower case. Equal texts get
    equal fingerprints. A null text, or one without words, gets the empty
    string. A column already named ``out`` is replaced; all rows are kept.
    """
    hashes, lowest, digits = f"_{out}_words", f"_{out}_lowest", f"_{out}_digits"
    df = docs.withColumn(hashes, word_hashes(F.col(text)))
    # One filler per bin, larger than any hash in it, gives every bin an entry.
    filler = F.transform(F.sequence(F.lit(-BINS // 2), F.lit(BINS // 2 - 1)),
                         lambda b: F.shiftleft(b.cast("long"), 56).bitwiseOR(F.lit(_REST)))
    df = df.withColumn(lowest, F.when(F.size(hashes) > 0, F.sort_array(F.concat(shingle_hashes(F.col(hashes)), filler))))
    df = df.withColumn(lowest, F.filter(lowest, lambda h, i: (i == 0) | (
        F.shiftright(h, 56) != F.shiftright(F.get(lowest, i - 1), 56))))
    df = df.withColumn(digits, F.transform(lowest, lambda h: F.when(
        h.bitwiseAND(F.lit(_REST)) != _REST, F.lower(F.hex(h.bitwiseAND(F.lit(15)))))))
    full = F.transform(digits, lambda digit, i: F.coalesce(digit, _donor(F.col(digits), i)))
    return df.withColumn(out, F.coalesce(F.array_join(full, ""), F.lit(""))).drop(hashes, lowest, digits)


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of common shingles of two fingerprinted texts, 0 to 1.

    Unrelated bins agree in four bits once in 16 times; the estimate corrects
    for that. Two texts without words are alike, one without and one with aren't.
    """
    ours, theirs = F.split(left, ""), F.split(right, "")
    agreeing = F.size(F.filter(F.arrays_zip(ours.alias("a"), theirs.alias("b")), lambda pair: pair["a"] == pair["b"]))
    chance = 1 / 16
    corrected = (agreeing / F.lit(float(BINS)) - chance) / (1 - chance)
    return (F.when(left == right, 1.0).when((left == "") | (right == ""), 0.0)
            .otherwise(F.greatest(F.lit(0.0), corrected)))
