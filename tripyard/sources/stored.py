"""Partitioned Parquet tables whose changes survive a stop at any point.

Plain Parquet folders have no transactions: a job that is stopped while it replaces
partitions can leave some replaced, some not, and one missing. Here the new
partitions are first written in full beside the table. A small record then decides
that they count. From there on readers take them from the copy, and whoever changes
the table next finishes putting them in place. Without the record, the table stays as
it was and the copy is dropped.

Rows are written once: when the replaced partitions are empty, a second record says so,
and the new files move into them. From then on every file, moved or not, counts.

Beside a table at ``path``, folder ``path__changes`` holds the copy while there is one
(``rows``) and the records, small files per change: ``N.ready``, ``N.cleared`` and ``N.done``.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.sources import files
from tripyard.sources.sinks import CODEC, shuffled, unsorted_writes, write_partitioned

_NULL = "__HIVE_DEFAULT_PARTITION__"


class StoredTable:
    """A Parquet table at ``path``, partitioned by one column, with one writer at a time.

    ``on_step`` is called with the name of each step once it is done: 'staged',
    'decided', 'stored' (after every ``at_once`` partitions) and 'finished'. What it
    raises stops the change there, as a lost driver would.
    """

    def __init__(self, spark: SparkSession, path: str, partition_col: str = "pickup_date",
                 on_step: Callable[[str], None] | None = None, at_once: int = 1000):
        self.spark, self.path, self.partition_col = spark, path.rstrip("/"), partition_col
        self.changes = f"{self.path}__changes"
        self.staging = f"{self.changes}/rows"
        self.on_step, self.at_once = on_step or (lambda step: None), at_once

    def _records(self) -> list[str]:
        return [name for name, _ in files.entries(self.spark, self.changes) if name.endswith((".ready", ".done", ".loading"))]

    def _record(self, name: str) -> dict:
        return json.loads(files.read_text(self.spark, f"{self.changes}/{name}"))

    def _write(self, number: int, kind: str, record: dict) -> None:
        files.make_folder(self.spark, self.changes)
        files.write_text(self.spark, f"{self.changes}/{number:08d}.{kind}", json.dumps(record))

    def _last(self) -> tuple[int, str]:
        """Number and kind of the latest record; 'done' sorts before the kind it ends."""
        records = self._records()
        if not records:
            return 0, "done"
        number = records[-1].split(".")[0]
        return int(number), "done" if f"{number}.done" in records else records[-1].split(".")[1]

    def partitions(self, folder: str | None = None) -> list[str]:
        """Names of the partition folders, as ``column=value``."""
        return [name for name, _ in files.entries(self.spark, folder or self.path) if name.startswith(f"{self.partition_col}=")]

    def exists(self) -> bool:
        """False also for a table whose first load was stopped: it counts as not loaded."""
        return files.exists(self.spark, self.path) and self._last()[1] != "loading"

    def note(self) -> dict:
        """The latest note of a finished change."""
        done = [name for name in self._records() if name.endswith(".done")]
        return self._record(done[-1])["note"] if done else {}

    def _in(self, names: list[str]) -> F.Column:
        """Rows whose partition is among ``names``; only these partitions are listed and read."""
        value = F.coalesce(F.col(self.partition_col).cast("string"), F.lit(_NULL))
        return value.isin([name.split("=", 1)[1] for name in names])

    def read(self, schema: T.StructType | None = None) -> DataFrame:
        """The table after its latest decided change, also while that change is put in place or after it was stopped there.

        With ``schema``, a table without any row can be read too.
        """
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        number, kind = self._last()
        if kind != "ready":
            return reader.parquet(self.path)
        record = self._record(f"{number:08d}.ready")
        if self._cleared(number):
            left = [name for name in record["partitions"] if self._files(f"{self.staging}/{name}")]
            if not left:
                return reader.parquet(self.path)
            unmoved = reader.parquet(self.staging)
            return self.spark.read.schema(unmoved.schema).parquet(self.path).unionByName(unmoved)
        table = reader.parquet(self.path)
        table = table.where(~self._in(record["partitions"] + record.get("emptied", [])))
        return table.unionByName(reader.parquet(self.staging)) if record["partitions"] else table

    def load(self, rows: DataFrame, note: dict | None = None, placed: bool = False) -> None:
        """First load of the whole table. After a stop it counts as missing and is loaded anew.

        ``placed`` rows have few partitions per task already and are written where they are.
        """
        number = self._last()[0] + 1
        self._write(number, "loading", {})
        write_partitioned(rows, self.path, self.partition_col, placed=placed)
        self._write(number, "done", {"note": note or self.note()})
        self.on_step("finished")

    def _files(self, folder: str) -> list[tuple[str, int]]:
        """Name and length of the data files in a folder."""
        return [(name, length) for name, length in files.entries(self.spark, folder) if not name.startswith(("_", "."))]

    def _stage(self, rows: DataFrame | Iterable[DataFrame], files_of: dict[str, int] | None, rows_per_file: int) -> None:
        """Writes the new partitions beside the table; with ``files_of``, each as that many files at least, of limited length."""
        if not isinstance(rows, DataFrame):
            for i, part in enumerate(rows):
                with unsorted_writes(part):
                    (part.write.mode("append" if i else "overwrite").partitionBy(self.partition_col).option("compression", CODEC)
                         .option("partitionOverwriteMode", "static").parquet(self.staging))
            return None
        if files_of is None:
            return write_partitioned(rows, self.staging, self.partition_col)
        pieces = F.lit(1)
        if large := [name for name, count in files_of.items() if count > 1]:
            pieces = F.when(self._in(large), max(files_of.values())).otherwise(1)
        # Equal partitions and pieces meet in one task, which writes one file for them.
        with unsorted_writes(rows):
            (shuffled(rows, lambda df: df.repartition(self.partition_col, F.pmod(F.xxhash64(*df.columns), pieces)))
                 .write.mode("overwrite").partitionBy(self.partition_col).option("maxRecordsPerFile", rows_per_file)
                 .option("compression", CODEC).option("partitionOverwriteMode", "static").parquet(self.staging))

    def compact(self, target_mb: float = 128) -> list[str]:
        """Merges the files of each partition that has more than its size calls for; returns the names of those rewritten.

        What fits into one file of ``target_mb`` gets exactly one; a larger partition gets
        several of about that size. The rows stay the same, and a second run finds nothing to do.
        """
        self.recover()
        wanted, size = {}, 0
        for name in self.partitions():
            lengths = [length for _, length in self._files(f"{self.path}/{name}")]
            count = max(1, -(-sum(lengths) // int(target_mb * 2**20)))
            # Files of a large partition differ in size, so twice as many as needed still count as few.
            if len(lengths) > (1 if count == 1 else 2 * count):
                wanted[name], size = count, size + sum(lengths)
        if wanted:
            rows = self.read().where(self._in(list(wanted)))
            per_file = max(1, int(rows.count() * target_mb * 2**20 / size)) if max(wanted.values()) > 1 else 0
            self.replace(rows, files_of=wanted, rows_per_file=per_file)
        return list(wanted)

    def replace(self, rows: DataFrame | Iterable[DataFrame], note: dict | None = None, files_of: dict[str, int] | None = None, rows_per_file: int = 0,
                whole: Iterable = ()) -> int:
        """Puts ``rows`` in place of every partition that they have a row of: all of them or none. Returns their number.

        Several tables of rows are written one after the other and as they are dealt out: so rows that come from the
        table's own files need no shuffle.
        Partitions of the values in ``whole`` lose their rows even if ``rows`` has none to put there. ``note`` is kept
        with the change and adds to earlier notes, so that what it says, such as a watermark, moves exactly when the rows do.
        """
        self.recover()
        self._stage(rows, files_of, rows_per_file)
        self.on_step("staged")
        names = self.partitions(self.staging)
        if not names and not whole and note is None:
            files.delete(self.spark, self.staging)
            return 0
        given = {f"{self.partition_col}={value}" for value in whole}
        emptied = [name for name in self.partitions() if name in given and name not in names]
        number = self._last()[0] + 1
        self._write(number, "ready", {"partitions": names, "emptied": emptied, "note": {**self.note(), **(note or {})}})
        self.on_step("decided")
        self._finish(number)
        # Written by this very call, so it can go as a folder.
        files.delete(self.spark, self.staging)
        self.on_step("finished")
        return len(names) + len(emptied)

    def _cleared(self, number: int) -> bool:
        return files.exists(self.spark, f"{self.changes}/{number:08d}.cleared")

    def _clear(self, names: list[str], emptied: list[str]) -> None:
        """Takes all rows out of these partitions of the table, by writing tables without rows over them."""
        def over(nothing: DataFrame, by: list[str]) -> Callable[[str], None]:
            write = nothing.write.mode("overwrite").option("partitionOverwriteMode", "static")
            return (write.partitionBy(*by) if by else write).parquet

        with ThreadPoolExecutor(8) as pool:
            if emptied:
                # These keep a file without rows, so that the table can still be read.
                like = self.spark.read.parquet(self.staging if names else self.path).drop(self.partition_col).schema
                list(pool.map(over(self.spark.createDataFrame([], like), []), [f"{self.path}/{name}" for name in emptied]))
                self.on_step("stored")
            # A partitioned table without rows has no file at all.
            stored = set(self.partitions())
            nothing = self.spark.createDataFrame([], "a int, b int")
            list(pool.map(over(nothing, ["b"]), [f"{self.path}/{name}" for name in names if name in stored]))

    def _finish(self, number: int) -> None:
        record = self._record(f"{number:08d}.ready")
        names = record["partitions"]
        if not self._cleared(number):
            self._clear(names, record.get("emptied", []))
            self._write(number, "cleared", {})
        for i in range(0, len(names), self.at_once):
            for name in names[i:i + self.at_once]:
                files.make_folder(self.spark, f"{self.path}/{name}")
                for file, _ in self._files(f"{self.staging}/{name}"):
                    files.move(self.spark, f"{self.staging}/{name}/{file}", f"{self.path}/{name}/{file}")
            self.on_step("stored")
        self._write(number, "done", {"note": record["note"]})

    def recover(self) -> bool:
        """Finishes a change that was stopped after it was decided, or drops one that wasn't. True if there was one."""
        number, kind = self._last()
        if kind == "ready":
            self._finish(number)
        elif all(name.startswith(("_SUCCESS", "part-")) for name, _ in files.entries(self.spark, self.staging)):
            return False
        # An earlier run wrote the copy: it goes by writing a table without rows over it.
        self.spark.range(0).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(self.staging)
        return True
