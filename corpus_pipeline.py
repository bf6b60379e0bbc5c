"""Prepares a corpus for training: each stage takes documents and returns those it keeps.

Stages are written and read again between them, so each starts from a stored
table. ``run`` applies them all to the documents of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import decontamination, mixing, personal_data, simhash, toxicity
from tripyard.llm.common import free_name, stored

#: Words that a document must share with a benchmark item to go.
LEAKED_WORDS = 8


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that score as toxic, learning from the folder's labels; without any, all stay."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    if not model.weights:
        return docs
    score = free_name(docs, "toxicity")
    return toxicity.with_toxicity(docs, model, out=score).where(F.col(score) < toxicity.THRESHOLD).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates.

    It is the one with the smallest id; of rows that repeat this id, only one
    stays. Documents without an id stay only where their whole group has none.
    """
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("row"))
    key = free_name(docs, "rank")
    ranked = stored(docs.withColumn(key, rank), "ranked")
    groups = simhash.near_duplicate_groups(ranked, doc_id=key)
    spare = groups.where("doc_id != component_id").select(F.col("doc_id").alias(key))
    return ranked.join(spare, key, "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that repeat a benchmark item, also those without an id or with a repeated one.

    Items of which fewer than ``LEAKED_WORDS`` words are the same give nothing away: they may be everyday phrases.
    """
    key = free_name(docs, "key")
    keyed = docs.withColumn(key, F.struct("doc_id", F.xxhash64("text").alias("text")))
    leaks = decontamination.benchmark_leaks(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), doc_id=key)
    leaking = leaks.where(F.col("same_words") >= LEAKED_WORDS).select(F.col("doc_id").alias(key)).distinct()
    return keyed.join(leaking, key, "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts the kind of data in place of each piece of personal data; ``n_chars`` follows."""
    spans = free_name(docs, "spans")
    found = personal_data.find_personal_data(docs, out=spans)
    clean = found.withColumn("text", personal_data.redacted("text", spans))
    return clean.withColumn("n_chars", F.when(F.size(spans) > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents in an order that mixes their sources by target shares, with their ``position`` in it."""
    return mixing.mixed(docs).sort("position")


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("personal_data", without_personal_data),
    ("mixing", mixed_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents of ``sf_dir`` after all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
