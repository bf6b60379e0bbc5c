"""Text operators over a folder of landed tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import (
    decontamination,
    fill_in_middle,
    mixing,
    personal_data,
    quality,
    repeats,
    secrets,
    simhash,
    token_counts,
    toxicity,
)
from tripyard.llm.common import span_text

#: Texts above this many tokens are marked.
TOKEN_LIMIT = 4096


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, "documents").select("doc_id", "text")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the token limit."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = token_counts.with_prefix_token_counts(_documents(spark, tables_dir), model)
    n_tokens = token_counts.token_count(F.col("prefix_tokens"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          n_tokens.alias("n_tokens"), (n_tokens > TOKEN_LIMIT).alias("over_limit"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    groups = simhash.near_duplicate_groups(_documents(spark, tables_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def _fold(folds: int) -> Column:
    """A fixed fold number of each document, by its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def _judged(scored: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; one fold in five is held out of the fit to test it."""
    docs, held_out = _documents(spark, tables_dir), _fold(5) == 0
    model = quality.fit_quality(docs, _table(spark, tables_dir, "labels").where(~held_out))
    return _judged(quality.with_quality(docs, model, out="score"), held_out, quality.THRESHOLD)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; one fold in four is held out of the fit to test it."""
    docs, held_out = _documents(spark, tables_dir), _fold(4) == 2
    model = toxicity.fit_toxicity(docs, _table(spark, tables_dir, "labels").where(~held_out))
    return _judged(toxicity.with_toxicity(docs, model, out="score"), held_out, toxicity.THRESHOLD)


def _listed(spans: Column) -> tuple[Column, Column]:
    """Digest of the strictly matched spans, and all spans, as text."""
    strict = F.filter(spans, lambda s: s["strict"])
    return _digest(span_text(strict)).alias("base_sha256"), span_text(spans).alias("spans")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["strict"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and the places of all spans."""
    found, spans = personal_data.find_personal_data(_documents(spark, tables_dir)), F.col("personal_data")
    return found.select("doc_id", *[_count(spans, kind) for kind in personal_data.KINDS], *_listed(spans))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind and the places of all spans."""
    found = secrets.find_secrets(_documents(spark, tables_dir))
    spans = F.transform("secrets", lambda s: s.withField("strict", s["rank"] < len(secrets.STRICT)))
    return found.select("doc_id", spans.alias("spans")).select(
        "doc_id", *[_count(F.col("spans"), kind) for kind in secrets.STRICT], *_listed(F.col("spans")))


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents repeat, one row per document and item."""
    return decontamination.benchmark_leaks(_documents(spark, tables_dir), _table(spark, tables_dir, "benchmark"))


def _digest(text: Column) -> Column:
    """Lower-case SHA-256 of a text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def fill_in_middle_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: its parts' lengths, and digests of it and of what it reads back as."""
    example = F.col("fill_in_middle")
    done = fill_in_middle.with_fill_in_middle(_documents(spark, tables_dir))
    return done.select("doc_id", example["n_units"].alias("n"), example["form"].alias("form"), example["prefix_chars"].alias("prefix_chars"),
                       example["middle_chars"].alias("middle_chars"), _digest(example["text"]).alias("output_sha256"),
                       _digest(fill_in_middle.restored(example["text"], example["form"])).alias("restored_sha256"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, how many of them repeat an earlier passage, and a digest of the others."""
    kept = repeats.without_repeats(_documents(spark, tables_dir))
    return kept.select("doc_id", "n_words", "n_removed", _digest(F.col("text")).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's position in an order that mixes the sources by their target shares."""
    return mixing.mixed(_table(spark, tables_dir, "documents").select("doc_id", "source"))
