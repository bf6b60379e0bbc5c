"""Texts as fill-in-the-middle examples: cut into three parts and put in another order.

A cut falls after a number of units: code points, or what a pattern matches
(words, lines). To find its place, a text is divided into fixed blocks, and a
Fenwick tree over them holds how many units and code points end in each. A
descent through the tree by halving steps finds the block of a cut, and only
that block is searched for the exact place.
"""

from __future__ import annotations

import hashlib
import re
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks in front of prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")
#: Percentage of texts left as they are, and percentage of the others that start with their suffix.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
#: Code points in a block.
BLOCK = 4096
PARTS = "form string, n_units long, prefix_chars long, middle_chars long, text string"


class BlockTree:
    """How many units and code points of a text lie before each of its blocks."""

    def __init__(self, text: str, unit: re.Pattern | None = None):
        self.text, self.unit = text, unit
        blocks = -(-len(text) // BLOCK)
        self.units, self.chars = [0] * (blocks + 1), [0] * (blocks + 1)
        if unit is None:
            for i in range(1, blocks + 1):
                self.units[i] = self.chars[i] = min(BLOCK, len(text) - (i - 1) * BLOCK)
        else:
            at = 0
            for end in self._ends(0):
                i = (end - 1) // BLOCK + 1
                self.units[i] += 1
                self.chars[i] += end - at
                at = end
        self.n_units = sum(self.units)
        for i in range(1, blocks + 1):
            if (above := i + (i & -i)) <= blocks:
                self.units[above] += self.units[i]
                self.chars[above] += self.chars[i]

    def _ends(self, start: int):
        """Ends of the units from ``start`` on; a match without any text is no unit."""
        return (m.end() for m in self.unit.finditer(self.text, start) if m.end() > m.start())

    def place(self, count: int) -> int:
        """Code points before the cut after ``count`` units; all of the text after its last unit."""
        if count >= self.n_units:
            return len(self.text)
        block = at = 0
        for step in reversed(range(len(self.units).bit_length())):
            above = block + (1 << step)
            if above < len(self.units) and self.units[above] <= count:
                block, count, at = above, count - self.units[above], at + self.chars[above]
        if self.unit is None or not count:
            return at + count
        return next(islice(self._ends(at), count - 1, None))


def _numbers(seed: str, key: str) -> list[int]:
    """Four numbers from 0 to 2**32 - 1 that depend on ``seed`` and ``key`` only."""
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def fill_in_middle(text: str | None, key: str, unit: re.Pattern | None = None, marks: tuple[str, str, str] = MARKS,
                   seed: str = "1") -> tuple[str, int, int | None, int | None, str]:
    """One text's ``form``, units, code points of prefix and middle, and the rearranged text.

    The form is 'psm' or 'spm', after the order of the parts, or 'plain' for a
    text that stays as it is: one left out by chance, an empty one, and one that
    holds a mark and so couldn't be taken apart again.
    """
    text = text or ""
    first, second, plain, order = _numbers(seed, key)
    tree = BlockTree(text, unit)
    if not text or any(mark in text for mark in marks) or plain % 100 >= 100 - PLAIN_PERCENT:
        return "plain", tree.n_units, None, None, text
    begin, end = sorted(tree.place(number % (tree.n_units + 1)) for number in (first, second))
    prefix, middle, suffix = (mark + part for mark, part in zip((marks[0], marks[2], marks[1]), (text[:begin], text[begin:end], text[end:])))
    form = "spm" if order % 100 < SUFFIX_FIRST_PERCENT else "psm"
    arranged = suffix + prefix + middle if form == "spm" else prefix + suffix + middle
    return form, tree.n_units, begin, end - begin, arranged


def with_fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", out: str = "fill_in_middle",
                        unit: str | None = None, marks: tuple[str, str, str] = MARKS, seed: str = "1") -> DataFrame:
    """Add struct ``out`` (form, n_units, prefix_chars, middle_chars, text), replacing a column of that name.

    ``unit`` is a regular expression for what cuts keep whole; without it, cuts
    fall between any two code points. Places, form and order follow from ``seed``
    and the id, so a repeated run gives the same examples; rows with equal ids and
    texts get equal ones, and a null id counts as empty text. Null texts count as
    empty and stay plain. All rows and other columns are kept.
    """
    pattern = re.compile(unit) if unit else None

    @F.pandas_udf(PARTS)
    def arranged(ids: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = [fill_in_middle(t, i or "", pattern, marks, seed) for i, t in zip(ids, texts)]
        frame = pd.DataFrame(rows, columns=[part.split()[0] for part in PARTS.split(", ")])
        return frame.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    return docs.withColumn(out, arranged(F.col(doc_id).cast("string"), F.col(text)))


def restored(arranged: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that was rearranged, put together again from the result and its form."""
    p, s, m = (re.escape(mark) for mark in marks)
    return (F.when(form == "psm", F.regexp_replace(arranged, f"(?s)^{p}(.*?){s}(.*?){m}(.*)$", "$1$3$2"))
            .when(form == "spm", F.regexp_replace(arranged, f"(?s)^{s}(.*?){p}(.*?){m}(.*)$", "$2$3$1"))
            .otherwise(arranged))
