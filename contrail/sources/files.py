"""Small files on any store that Spark reaches: listing folders, first lines, short notes."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession


def open_path(spark: SparkSession, path: str):
    """The file system of ``path`` and the path on it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def files_under(spark: SparkSession, path: str, suffix: str) -> list[str]:
    """Files whose names end in ``suffix``, in the folder ``path`` and all folders below; a file stands for itself. ``path`` may be a pattern.

    Names that start with a dot or an underscore are skipped, as Spark does, unless they name a partition.
    """
    fs, target = open_path(spark, path)
    found = []
    for top in fs.globStatus(target) or []:
        if top.isFile():
            found.append(top.getPath().toString())
            continue
        base, below = top.getPath().toString(), fs.listFiles(top.getPath(), True)
        while below.hasNext():
            name = below.next().getPath().toString()
            hidden = any(part[:1] in (".", "_") and "=" not in part for part in name[len(base) + 1 :].split("/"))
            if name.endswith(suffix) and not hidden:
                found.append(name)
    return sorted(found)


def lines_of(spark: SparkSession, path: str) -> Iterator[str]:
    """The lines of a UTF-8 text file, read as far as they are asked for."""
    fs, target = open_path(spark, path)
    io = spark.sparkContext._jvm.java.io
    reader = io.BufferedReader(io.InputStreamReader(fs.open(target), "UTF-8"))
    try:
        while (line := reader.readLine()) is not None:
            yield line
    finally:
        reader.close()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """A new small text file; an existing one is an error."""
    fs, target = open_path(spark, path)
    out = fs.create(target, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
