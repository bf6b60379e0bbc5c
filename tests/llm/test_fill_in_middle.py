"""Fill-in-the-middle examples against plain slicing, and put together again."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tripyard.llm import fill_in_middle as fim
from tripyard.llm.queries import fill_in_middle_examples


@pytest.mark.parametrize("unit", [None, r"\S+", r"[^\n]*\n", r"\s*", r"(?s)."])
def test_cuts_fall_where_counting_puts_them(unit, monkeypatch):
    monkeypatch.setattr(fim, "BLOCK", 7)
    rng = random.Random(4)
    pattern = re.compile(unit) if unit else None
    for length in [0, 1, 6, 7, 8, 60, 500]:
        text = "".join(rng.choice("ab é\n\U0001F600") for _ in range(length))
        ends = [m.end() for m in re.finditer(unit or r"(?s).", text) if m.end() > m.start()]
        tree = fim.BlockTree(text, pattern)
        assert tree.n_units == len(ends)
        assert [tree.place(k) for k in range(1, len(ends))] == ends[:-1]
        assert tree.place(len(ends)) == length and (not ends or tree.place(0) == 0)


def expected(doc_id, text):
    text, digest = text or "", hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or c % 100 >= 90:
        return "plain", None, None, text
    low, high = sorted((a % (len(text) + 1), b % (len(text) + 1)))
    p, m, s = text[:low], text[low:high], text[high:]
    return ("spm", low, high - low, f"<S>{s}<P>{p}<M>{m}") if d % 100 < 20 else ("psm", low, high - low, f"<P>{p}<S>{s}<M>{m}")


def test_examples_read_back_as_the_documents(spark, tmp_out):
    rng = random.Random(8)
    odd = [None, "", "x", "a<P>b", "<M>", "<", "<S", "$1 \\ $2", "\n\n", "é\U0001F600" * 9000, "word " * 100_000]
    texts = odd + ["".join(rng.choice("<PSM> \nabc") for _ in range(rng.randrange(40))) for _ in range(300)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_out}/documents.parquet")
    rows = {row.doc_id: row for row in fill_in_middle_examples(spark, tmp_out).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert len(rows) == len(texts)
    for doc_id, text in enumerate(texts):
        form, prefix, middle, output = expected(doc_id, text)
        assert tuple(rows[doc_id]) == (doc_id, len(text or ""), form, prefix, middle, digest(output), digest(text or ""))
    assert {row.form for row in rows.values()} == {"plain", "psm", "spm"}


def test_odd_inputs(spark):
    schema = "doc_id string, text string, form int, fill_in_middle int"
    rows = [(None, "some text", 1, 2), ("a", "some text", 1, 2), ("a", "some text", 1, 2), ("b", None, 1, 2)]
    done = fim.with_fill_in_middle(spark.createDataFrame(rows, schema), unit=r"\S+\s*")
    back = done.select("form", fim.restored(F.col("fill_in_middle.text"), F.col("fill_in_middle.form")).alias("text"), "fill_in_middle").collect()
    assert [row.text for row in back] == ["some text"] * 3 + [""] and back[1] == back[2] and back[0].form == 1
    assert fim.with_fill_in_middle(spark.createDataFrame([], schema)).collect() == []
