"""Numbering rows within groups without putting a whole group in one task.

A window ``row_number() over (partition by key order by ...)`` sorts each key
in a single task; one key holding a large share of all rows would then run
alone. Here rows are range-partitioned on (key, order columns), so a hot key
is cut into consecutive slices over several partitions. Each slice is numbered
on its own, and a small summary (one row per partition and key, so at most as
many rows per key as there are partitions) gives each slice its offset, the
first value of the next slice and the key's total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sequence_within_groups(df: DataFrame, key: str, order: list[str], next_of: str,
                           partitions: int | None = None) -> DataFrame:
    """Add ``_seq`` (1, 2, ... per key in ``order``), ``_next`` (the next row's ``next_of``,
    NULL for the last) and ``_count`` (rows of the key).

    The result is written to the session's checkpoint folder once, so slice
    ids stay fixed if a task is retried.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = (df.repartitionByRange(n, key, *order)
                .withColumn("_slice", F.spark_partition_id())
                .checkpoint())
    summary = (sliced.groupBy("_slice", key)
                     .agg(F.count(F.lit(1)).alias("_n"),
                          F.min(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                                         F.col(next_of).alias("_v"))).alias("_first")))
    by_key = Window.partitionBy(key).orderBy("_slice")
    offsets = summary.select(
        "_slice", key,
        F.coalesce(F.sum("_n").over(by_key.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.lead(F.col("_first._v")).over(by_key).alias("_next_slice_first"),
        F.sum("_n").over(Window.partitionBy(key)).alias("_count"))
    local = Window.partitionBy("_slice", key).orderBy(*order)
    numbered = (sliced.withColumn("_local", F.row_number().over(local))
                      .withColumn("_local_next", F.lead(next_of).over(local)))
    return (numbered.join(offsets, ["_slice", key], "inner")
                    .withColumn("_seq", F.col("_local") + F.col("_offset"))
                    .withColumn("_next", F.coalesce("_local_next", "_next_slice_first"))
                    .drop("_slice", "_local", "_local_next", "_offset", "_next_slice_first"))
