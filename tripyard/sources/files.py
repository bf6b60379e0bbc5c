"""Files and folders of any store that Spark reads, through its own file-system layer."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder is at ``path``."""
    store, place = _at(spark, path)
    return store.exists(place)


def entries(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Name and size in bytes of everything directly in a folder, by name; nothing if there is no folder."""
    store, place = _at(spark, path)
    if not store.exists(place):
        return []
    return sorted((status.getPath().getName(), status.getLen()) for status in store.listStatus(place))


def make_folder(spark: SparkSession, path: str) -> None:
    store, place = _at(spark, path)
    store.mkdirs(place)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Renames a file or folder within one store; its new parent folder must exist."""
    store, place = _at(spark, source)
    if not store.rename(place, _at(spark, target)[1]):
        raise OSError(f"{source} could not be moved to {target}")


def delete(spark: SparkSession, path: str) -> None:
    """Removes a file, or a folder with all it holds. Only for what the caller wrote itself."""
    store, place = _at(spark, path)
    store.delete(place, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small file that is there whole or not at all."""
    store, place = _at(spark, path + ".part")
    out = store.create(place, True)
    out.write(bytearray(text.encode()))
    out.close()
    move(spark, path + ".part", path)


def read_text(spark: SparkSession, path: str) -> str:
    """All of a small file."""
    store, place = _at(spark, path)
    stream = store.open(place)
    try:
        return bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)).decode()
    finally:
        stream.close()
