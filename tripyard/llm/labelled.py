"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, doc_id: str = "doc_id") -> DataFrame:
    """At most ``rows`` labelled documents with columns ``text`` and ``label`` (0 or 1).

    The sample is the same in every run: ids are ordered by hash. An id that is
    labelled more than once counts as 1 if any of its labels is, and one with more
    than one text by the first in order; null ids and null labels are left out.
    """
    chosen = (labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull())
              .groupBy(F.col(doc_id).alias("_id")).agg(F.max(label).cast("int").alias("label"))
              .join(docs.select(F.col(doc_id).alias("_id")).distinct(), "_id", "left_semi")
              .orderBy(F.xxhash64("_id"), "_id").limit(rows))
    # Bounded by ``rows``, so each task can hold all of it.
    return (docs.select(F.col(doc_id).alias("_id"), "text").join(F.broadcast(chosen), "_id")
            .groupBy("_id").agg(F.min("text").alias("text"), F.first("label").alias("label")).select("text", "label"))
