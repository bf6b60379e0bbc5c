"""Credentials in texts, single ones and those in several parts.

Strict patterns find assignments of secrets, access identifiers and long
hexadecimal strings. Other parts are weak evidence on their own: an access
identifier of another form, a random-looking string, an endpoint. They are
reported only where complementary parts occur near each other in one text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.common import regex_spans, stored

#: In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")
ASSIGN = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
STRICT = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{12,}", "hex": "[0-9a-f]{32,}"}
#: A random-looking part has a digit, a capital and a small letter.
_MIXED = r"(?=[A-Za-z+/_-]{0,60}[0-9])(?=[a-z0-9+/_-]{0,60}[A-Z])(?=[A-Z0-9+/_-]{0,60}[a-z])"
#: One such part of 20 characters, or two side by side in a token of 20.
_RANDOM = rf"{_MIXED}(?:[A-Za-z0-9+/_-]{{20}}|(?=[A-Za-z0-9+/_.=-]{{20}})[A-Za-z0-9+/_-]++={{0,2}}+\.{_MIXED})"
WEAK = {
    "identifier": r"(?<![A-Za-z0-9_])(?:ASIA|AGPA|AIDA|AROA|GOOG)[A-Z0-9]{12,}|(?i:client_?id|account(?:_?(?:name|id))?|user(?:_?(?:name|id))?|login)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9@._-]{3,}",
    # Whole tokens of one or more parts with dots between them, but not the host and path of an address.
    "secret": r"(?<![A-Za-z0-9+/_-])(?<![A-Za-z0-9+/_=-]\.)(?!//[A-Za-z0-9+/_-]*+\.)"
              rf"(?=(?:(?!{_RANDOM})[A-Za-z0-9+/_-]++={{0,2}}+\.)*+{_RANDOM})"
              r"[A-Za-z0-9+/_-]++(?:={0,2}+\.[A-Za-z0-9+/_-]++)*+={0,2}+(?![A-Za-z0-9+/_=-])",
    "endpoint": r"(?i:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp|ftp)://[A-Za-z0-9.-]+(?::[0-9]+)?",
}
_NEEDS = {"identifier": "[:=]|[A-Z]{4}[A-Z0-9]{12}", "endpoint": "://"}
#: Parts belong together within so many characters.
SCOPE = 400


def _parts(kind: str) -> Column:
    return F.transform(kind, lambda span: F.struct(
        span["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"),
        span["end"].alias("end"), span["match"].alias("match")))


def _overlaps(with_: Column) -> Column:
    """Whether a part overlaps one of the same text for which ``with_`` holds: what began before it ends later, or the next begins within."""
    earlier = Window.partitionBy("row").orderBy("part.start")
    later = earlier.rangeBetween(Window.currentRow, Window.unboundedFollowing)
    reach, ahead = F.max(F.when(with_, F.col("part.end"))).over(earlier), F.min(F.when(with_, F.col("part.start"))).over(later)
    return F.coalesce(reach > F.col("part.start"), F.lit(False)) | F.coalesce(ahead < F.col("part.end"), F.lit(False))


def _linked(parts: DataFrame, scope: int) -> DataFrame:
    """Weak parts (row, part) with a complementary part at most ``scope`` characters away.

    Texts are cut into stretches as long as the scope. A part is looked up in
    its own stretch and both next to it, so parts meet by equality and only
    near ones do. Which kinds occur where is all that has to be known, so each
    stretch keeps its first and last part of a kind besides the weak parts.
    Parts marked ``named`` are identifiers with a random-looking value, and
    those values: they don't complement each other.
    """
    role = F.when(F.col("part.kind").isin("access", "identifier"), "who").when(F.col("part.kind") == "endpoint", "where").otherwise("what")
    parts = parts.withColumn("role", role).withColumn("stretch", F.floor(F.col("part.start") / scope))
    there = (parts.groupBy("row", "stretch", F.col("role").alias("other"), F.col("named").alias("other_named"))
             .agg(F.min("part.start").alias("first"), F.max("part.start").alias("last")))
    weak = parts.where(F.col("part.rank") >= len(STRICT))
    looked = weak.withColumn("stretch", F.explode(F.array(*[F.col("stretch") + d for d in (-1, 0, 1)])))
    start = F.col("part.start")
    # In the stretch before, the last part is the nearest; in the one after, the first is.
    near = (F.col("last").between(start - scope, start + scope)) | (F.col("first").between(start - scope, start + scope))
    met = looked.join(there, ["row", "stretch"]).where((F.col("role") != F.col("other")) & ~(F.col("named") & F.col("other_named")) & near)
    # A secret needs its owner or its place; those two alone give nothing away.
    return met.where((F.col("role") == "what") | (F.col("other") == "what")).select("row", "part").distinct()


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", scope: int = SCOPE) -> DataFrame:
    """One row per document: ``doc_id`` and ``secrets``, an array of (start, rank, kind, end, match).

    Ordered by start, then by the order of KINDS; code points, end exclusive.
    Null texts have none. Repeated and null ids keep their rows.
    """
    df = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    for kind, pattern in {**STRICT, **WEAK}.items():
        df = regex_spans(df, "text", pattern, kind, _NEEDS.get(kind, ""))
    long_enough = lambda s: F.length(F.regexp_extract(s["match"], ASSIGN, 1)) >= 8
    df = df.withColumn("assign", F.filter("assign", long_enough))
    found = stored(df.select("doc_id", F.concat(*map(_parts, STRICT)).alias("sure"), F.concat(*map(_parts, WEAK)).alias("maybe"),
                             F.monotonically_increasing_id().alias("row")), "secret-parts")
    parts = found.where(F.size("maybe") > 0).select("row", F.explode(F.concat("sure", "maybe")).alias("part"))
    sure, kind = F.col("part.rank") < len(STRICT), F.col("part.kind")
    parts = parts.withColumn("covered", _overlaps(sure)).where(sure | ~F.col("covered"))
    named = ((kind == "identifier") & _overlaps(kind == "secret")) | ((kind == "secret") & _overlaps(kind == "identifier"))
    parts = parts.select("row", "part", named.alias("named"))
    linked = _linked(parts, scope).groupBy("row").agg(F.collect_list("part").alias("linked"))
    return found.join(linked, "row", "left").select("doc_id", F.sort_array(
        F.when(F.col("linked").isNull(), F.col("sure")).otherwise(F.concat("sure", "linked"))).alias("secrets"))
