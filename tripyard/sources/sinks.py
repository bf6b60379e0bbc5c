"""Writers: Parquet tables (plain or date-partitioned), single-file CSV, views."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.columns import plain_double_text
from tripyard.operators.star import FACT_COLUMNS, trip_surrogate_key

#: Compression of stored tables: hashed keys take half the space that Spark's default leaves them.
CODEC = "zstd"
#: Files that one task of a partitioned write keeps open at a time.
OPEN_FILES = 40


def write_table(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path`` with ``df``."""
    df.write.mode("overwrite").option("compression", CODEC).parquet(path)


@contextmanager
def unsorted_writes(df: DataFrame) -> Iterator[None]:
    """Partitioned writes of ``df`` in this block put each row straight into its partition's file.

    Otherwise Spark first sorts all rows of a task by partition, and spills them where a task
    has much to write. Only what lies in more than ``OPEN_FILES`` partitions is still sorted.
    """
    conf, name = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name, None)
    conf.set(name, OPEN_FILES)
    try:
        yield
    finally:
        conf.unset(name) if before is None else conf.set(name, before)


def shuffled(df: DataFrame, how: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``df`` after the shuffle ``how``.

    The surrogate key of fact rows is a hash of other columns and hardly compresses: it is
    left out of the shuffle and worked out again behind it.
    """
    if not set(FACT_COLUMNS) <= set(df.columns):
        return how(df)
    return how(df.drop("trip_sk")).withColumn("trip_sk", trip_surrogate_key("pu_zone_id", "do_zone_id")).select(*df.columns)


def rebalanced(df: DataFrame, partition_col: str) -> DataFrame:
    """Rows of equal ``partition_col`` brought together in few tasks."""
    return shuffled(df, lambda rows: rows.hint("rebalance", partition_col))


def write_partitioned(df: DataFrame, path: str, partition_col: str = "pickup_date",
                      dynamic: bool = False, placed: bool = False) -> None:
    """Write ``df`` as Parquet partitioned by ``partition_col``.

    Rows are rebalanced on the partition column first, so each task writes few
    partitions and each partition gets few files; adaptive execution splits a
    hot date over several tasks instead of one. With ``dynamic`` only the
    partitions present in ``df`` are replaced and all others are kept. ``placed``
    rows have few partitions per task already and are written where they are.
    """
    mode = "dynamic" if dynamic else "static"
    with unsorted_writes(df):
        ((df if placed else rebalanced(df, partition_col))
           .write.mode("overwrite").option("compression", CODEC)
           .option("partitionOverwriteMode", mode)
           .partitionBy(partition_col)
           .parquet(path))


def write_single_csv(df: DataFrame, path: str) -> None:
    """Write a small report as one CSV file with a header, replacing an earlier one.

    Only for report-sized results: all rows pass through one task. Text is written
    unchanged, and in quotes only if it holds a comma, quote or line break, with
    inner quotes doubled. Doubles are plain decimals in their shortest form. NULL
    and empty text are both an empty field.
    """
    plain = [plain_double_text(c).alias(c) if kind == "double" else F.col(c) for c, kind in df.dtypes]
    (df.select(plain).coalesce(1).write.mode("overwrite").option("header", True)
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("escape", '"').option("emptyValue", "").csv(path))


def csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of a small CSV file, header included; a quoted line break doesn't end one."""
    lines = F.regexp_extract_all("value", F.lit(r'(?:[^"\n]++|"[^"]*+")++'), F.lit(0))
    return spark.read.text(path, wholetext=True).select(F.explode(lines).alias("line"))


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a session view named ``name`` and return it."""
    df.createOrReplaceTempView(name)
    return df


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True
