"""Expressions and storage helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.session import new_work_dir
from tripyard.sources import files

def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    Later steps then read the copy instead of computing ``df`` again, and a
    lost executor costs only the tasks it was running.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table.stored_in = path
    return table


def discard(table: DataFrame) -> None:
    """Delete what ``stored`` wrote for ``table``, once nothing is left to read it."""
    files.delete(table.sparkSession, table.stored_in)


def set_aside(docs: DataFrame) -> DataFrame:
    """All columns packed into one, ``_row``, so that work columns beside it can't clash with theirs."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))


def brought_back(docs: DataFrame, columns: list[str], out: str, value: Column) -> DataFrame:
    """The ``columns`` that ``set_aside`` packed, and ``value`` as column ``out``, replacing one of that name."""
    return docs.select(*[F.col(f"_row.`{c}`").alias(c) for c in columns if c != out], value.alias(out))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or one like it that is no column of ``df``."""
    while name in df.columns:
        name += "_"
    return name


def matched(rows: DataFrame, table: DataFrame, key: str, frequency: str, total: int | None = None, heavy: int = 1000) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which has one row per ``key``, however often a key occurs in ``rows``.

    Column ``frequency`` of ``table`` says how often, and ``total`` how many rows there are,
    if known. Few keys, about ``heavy`` at most, can make up more than one in ``heavy`` rows
    each; they are joined where the rows are, the others after a shuffle.
    """
    if total is None:
        total = table.agg(F.sum(frequency)).first()[0] or 0
    often = F.broadcast(table.where(F.col(frequency) * heavy > total))
    seldom = table.where(F.col(frequency) * heavy <= total)
    return rows.join(often, key).unionByName(rows.join(often.select(key), key, "left_anti").join(seldom, key))


def words(text: Column, separator: str = r"\s+") -> Column:
    """Lower-cased words of a text; a null text has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), separator), "")


def word_hashes(text: Column, separator: str = r"\s+") -> Column:
    """64-bit hash of each word, in order."""
    return F.transform(words(text, separator), lambda word: F.xxhash64(word))


def running(values: Column, combine: Callable[[Column, Column], Column] = add, block: int = 200) -> Column:
    """``combine`` (a sum unless given) over the array's elements up to and including each one.

    For whole numbers from 0 up. Works in blocks, so that texts with very many
    elements don't pay for copying one growing array per element.
    """
    zero, none = F.lit(0).cast("long"), F.array().cast("array<bigint>")

    def scan(part: Column) -> Column:
        return F.aggregate(part, F.struct(zero.alias("last"), none.alias("all")), lambda acc, value: F.struct(
            combine(acc["last"], value).alias("last"), F.concat(acc["all"], F.array(combine(acc["last"], value))).alias("all")),
            lambda acc: acc["all"])

    starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(block))
    blocks = F.transform(starts, lambda first: scan(F.slice(values, first, block)))
    ends = scan(F.transform(blocks, lambda part: F.coalesce(F.try_element_at(part, F.lit(-1)), zero)))
    shifted = F.zip_with(blocks, F.concat(F.array(zero), ends), lambda part, before: F.transform(
        F.coalesce(part, none), lambda value: combine(value, before)))
    return F.when(F.size(values) > 0, F.flatten(shifted)).otherwise(none)


def regex_spans(df: DataFrame, text: str, pattern: str, out: str, needs: str = "") -> DataFrame:
    """Add the leftmost non-overlapping matches of ``pattern`` in ``text``.

    Column ``out`` is an array of (start, end, match, before): code-point
    offsets with an exclusive end, the matched text, and up to 40 characters
    before it, earlier matches included. ``needs`` is a pattern that is
    quick to look for and occurs in every text with a match; others aren't searched.
    """
    found, gaps = f"_{out}_found", f"_{out}_gaps"
    empty = F.array().cast("array<struct<start:bigint,end:bigint,match:string,before:string>>")
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    df = df.withColumn(found, F.when(F.col(text).rlike(needs), matches) if needs else matches)
    df = df.withColumn(gaps, F.when(F.size(found) > 0, F.split(text, pattern, -1)))
    ends = running(F.zip_with(F.slice(gaps, 1, F.size(found)), found,
                                     lambda gap, match: (F.char_length(gap) + F.char_length(match)).cast("long")))
    # Ends of the pieces of text up to each match; 40 of them reach back far enough.
    tails = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, match: F.right(F.concat(F.right(gap, F.lit(40)), match), F.lit(40)))
    df = df.withColumns({f"_{out}_ends": F.when(F.size(found) > 0, ends), f"_{out}_tails": F.when(F.size(found) > 0, tails)})
    earlier = lambda i: F.array_join(F.slice(f"_{out}_tails", F.greatest(i - 39, F.lit(1)), F.least(i, F.lit(40))), "")
    spans = F.transform(found, lambda match, i: F.struct(
        (F.get(f"_{out}_ends", i) - F.char_length(match)).alias("start"), F.get(f"_{out}_ends", i).alias("end"),
        match.alias("match"), F.right(F.concat(earlier(i), F.right(F.get(gaps, i), F.lit(40))), F.lit(40)).alias("before")))
    return df.withColumn(out, F.when(F.size(f"_{out}_tails") > 0, spans).otherwise(empty)).drop(found, gaps, f"_{out}_ends", f"_{out}_tails")


def span_text(spans: Column) -> Column:
    """Spans (start, rank, kind, end) as ``kind:start:end``, comma-joined in order of start, then rank."""
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
