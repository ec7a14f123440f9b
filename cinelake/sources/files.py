"""Small files and folder moves on whatever file system a path belongs to."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    located = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), located


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the files and folders that match a glob pattern; none where its folder is missing."""
    store, path = _located(spark, pattern)
    return [str(found.getPath().toString()) for found in store.globStatus(path) or []]


def read_text(spark: SparkSession, path: str) -> str:
    store, located = _located(spark, path)
    stream = store.open(located)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new file that readers see whole or not at all."""
    store, located = _located(spark, path)
    _, part = _located(spark, f"{path}.part")
    stream = store.create(part, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    move(spark, f"{path}.part", path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder to a path that does not exist yet."""
    store, located = _located(spark, target)
    store.mkdirs(located.getParent())
    if store.exists(located) or not store.rename(_located(spark, source)[1], located):
        raise FileExistsError(f"cannot move {source} to {target}")
