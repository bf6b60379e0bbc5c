"""Token counts against the library, transcripts by round trip, source mixing by its promise."""

import os
import random

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripyard.llm.chat import END, format_turns, parse, render
from tripyard.llm.mixing import mixed, pfair_period, schedule
from tripyard.llm.token_counts import PrefixCounter, longest_prefix, token_count, with_prefix_token_counts

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
needs_model = pytest.mark.skipif(not os.path.exists(MODEL), reason="no tokenizer files")


@needs_model
def test_every_prefix_is_counted_as_the_library_does():
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    with open(MODEL, "rb") as file:
        counter = PrefixCounter(file.read())
    rng = random.Random(1)
    pieces = ["a", "the", " ", "  ", "\n", "é", "😀", "漢", "<s>", "▁", "0", "==", "\t", "ing", "aaa", "-----", "².", "Word", "(it's)"]
    for _ in range(500):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(12)))
        assert list(counter.counts(text)) == [len(library.encode(text[:k + 1])) for k in range(len(text))]


@needs_model
def test_counts_by_document(spark):
    rows = [(1, "Hello there, world"), (2, None), (3, ""), (3, "x" * 10_000)]
    df = with_prefix_token_counts(spark.createDataFrame(rows, "prefix_tokens int, text string").withColumnRenamed("prefix_tokens", "id"), MODEL)
    found = df.select("id", token_count(F.col("prefix_tokens")).alias("n"), longest_prefix(F.col("prefix_tokens"), 2).alias("cut")).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    assert [r.n for r in found] == [len(library.encode(t or "")) for _, t in rows]
    assert found[0].cut == max(k for k in range(19) if len(library.encode(rows[0][1][:k])) <= 2) and found[1].cut == 0


# Made-up turns, many of them full of the template's own marks.
marks = st.lists(st.sampled_from(["\\", "</turn>", "</turn>\n", "### ", "assistant: ", "<", ":", "\n", "hi", "é"]), max_size=8).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(marks, marks | st.text(max_size=20)), max_size=4))
def test_transcripts_read_back(turns):
    assert parse("".join("".join(render(*turn)) + END for turn in turns)) == turns


def test_formatted_turns_mark_what_is_learned(spark):
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes \\ no </turn>\n"), (None, None, None, None)]  # made up
    found = {r.role: r for r in format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert found["user"].learned_from is None and found[None].formatted == "### : </turn>\n"
    turn = found["assistant"]
    assert turn.formatted[turn.learned_from:turn.learned_to] == "yes \\\\ no \\</turn>\n"


def test_large_ids_beside_a_null_stay_exact(spark):
    turns = spark.createDataFrame([(2**53 + 1, 2**53 + 3, "user", "hi"), (None, None, "user", "ho")], "conv_id long, turn long, role string, text string")
    assert {(r.conversation, r.turn) for r in format_turns(turns).collect()} == {(2**53 + 1, 2**53 + 3), (None, None)}


def test_mixing_leaves_other_columns_alone(spark):
    rows = [(i, "s", 7, 8, 9) for i in range(5)]
    done = mixed(spark.createDataFrame(rows, "doc_id int, source string, _n int, phases int, n int"))
    assert sorted(tuple(r)[:5] for r in done.collect()) == rows


@pytest.mark.parametrize("shares", [{"a": 5, "b": 3, "c": 1, "d": 1}, {s: i % 7 + 1 for i, s in enumerate("abcdefghijkl")}, {"a": 1}])
def test_sources_stay_within_a_block_of_their_share(shares):
    places, period = pfair_period(shares), sum(shares.values())
    assert sorted(p for own in places.values() for p in own) == list(range(period))
    for source, own in places.items():
        for t in range(period + 1):
            assert abs(sum(p < t for p in own) - t * shares[source] / period) < 1


@pytest.mark.parametrize("blocks, shares", [
    ({"a": 100, "b": 7, "c": 0, "d": 31}, {"a": 2, "b": 3, "c": 1, "d": 1}),
    ({i: i % 40 + 1 for i in range(300)}, {i: i % 5 + 1 for i in range(300)})])
def test_schedule_places_every_block_once(blocks, shares):
    placed, taken = dict.fromkeys(blocks, 0), []
    for p in schedule(blocks, shares):
        assert p["first"] == placed[p["source"]] < p["end"]
        placed[p["source"]] = p["end"]
        taken += [p["begin"] + k // len(p["places"]) * p["period"] + p["places"][k % len(p["places"])]
                  for k in range(p["end"] - p["first"])]
    assert placed == blocks and sorted(taken) == list(range(sum(blocks.values())))


def test_many_sources_and_rows_without_an_id_are_mixed(spark):
    rows = spark.range(6000).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"), F.col("id").alias("n"),
                                    F.when(F.col("id") % 2 > 0, F.lit("large")).otherwise(F.concat(F.lit("s"), F.col("id") % 700)).alias("source"))
    found = mixed(rows, block=4)
    assert found.select("position").distinct().count() == found.select("n").distinct().count() == 6000


def test_all_documents_are_mixed(spark):
    rows = [(i, "big" if i % 3 else None if i % 2 else "small") for i in range(700)] + [(1, "big"), (None, "big")]
    docs = spark.createDataFrame(rows, "doc_id long, source string").withColumn("position", F.lit("clash"))
    found = mixed(docs, {"big": 2, "small": 1, None: 1}, block=4).sort("position").collect()
    assert len({r.position for r in found}) == len(rows) and found[0].position is not None
    for n in range(4, 400, 4):
        assert abs(sum(r.source == "big" for r in found[:n]) - n / 2) < 4 + 1
    assert mixed(docs.limit(0)).count() == 0
