"""The stages together, on a small made-up corpus."""

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    words = lambda k, n=60: " ".join(f"w{k}x{i}" for i in range(n))
    docs = [(i, words(i), "en", f"s{i % 3}", 5) for i in range(40)]
    docs += [(100, words(7), "en", "s1", 5), (101, words(200) + " grumph", "en", "s1", 5), (102, words(201) + " " + words("bench", 20), "en", "s2", 5),
             (103, words(202) + " mail a@b.co", None, None, None), (104, None, None, None, None)]
    docs += [(300 + i, words(300 + i) + " grumph", "en", "s1", 5) for i in range(20)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, 0) for i in range(40)] + [(300 + i, 1, 1) for i in range(20)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, words("bench", 20))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(kept) == [*range(40), 103, 104]
    assert kept[103].text.endswith(" mail [EMAIL]") and kept[103].n_chars == len(kept[103].text)
    assert kept[5].text == words(5) and len({r.position for r in kept.values()}) == 42


def test_repeated_and_missing_ids(spark, tmp_path):
    text = lambda k, n=80: " ".join(f"w{k}x{i}" for i in range(n))
    item = text("bench", 20)
    rows = [(1, text(1)), (1, text(1)), (1, text(2)), (None, text(1)), (None, text(3)), (None, text(3)), (4, None), (None, "")]
    leaking = [(7, text(7) + " " + item), (7, text(8)), (None, text(9) + " " + item), (None, text(10))]
    table = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.without_near_duplicates(spark, table(rows), str(tmp_path)).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(1, text(1)), (1, text(2)), (None, text(3)), (4, None)]))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.without_benchmark(spark, table(leaking + rows[:1]), str(tmp_path)).collect()
    assert {tuple(r) for r in kept} == {(7, text(8)), (None, text(10)), (1, text(1))}


def test_nothing_goes_without_a_reason(spark, tmp_path):
    """No document is labelled, and a benchmark item is one common word."""
    docs = spark.createDataFrame([(i, " ".join(f"w{i}x{k}" for k in range(30)) + " yes", "en", "s", 5, 1) for i in range(10)],
                                 "doc_id long, text string, lang string, source string, n_chars long, _toxicity int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "Yes!")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert sorted(r[:6] for r in map(tuple, corpus_pipeline.run(spark, str(tmp_path)).collect())) == sorted(map(tuple, docs.collect()))
