"""File-system checks through the session's Hadoop configuration (any supported scheme)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def has_files(spark: SparkSession, path: str) -> bool:
    """True when the folder exists and holds at least one data file."""
    if not path_exists(spark, path):
        return False
    fs, p = _fs_path(spark, path)
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def materialize(df, name: str, mode: str = "view", path: str | None = None):
    """Publish a model as a temporary view, or as a table written to `path`.

    `path` is the run's own folder (for example `<table>/run=<id>`): a table is never
    written over the data it is computed from or over an earlier run's output. The view
    named `name` then reads the written copy.
    """
    if mode == "view":
        df.createOrReplaceTempView(name)
        return df
    if mode != "table" or not path:
        raise ValueError("mode is 'view', or 'table' with a path")
    df.write.mode("overwrite").parquet(path)
    out = df.sparkSession.read.parquet(path)
    out.createOrReplaceTempView(name)
    return out


def write_once(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that appears whole or not at all; an existing one is an error."""
    fs, target = _fs_path(spark, path)
    if fs.exists(target):
        raise FileExistsError(path)
    part = target.getParent().suffix(f"/.{target.getName()}.{uuid.uuid4().hex}")
    out = fs.create(part, False)
    out.write(bytearray(text.encode()))
    out.close()
    if not fs.rename(part, target):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the visible files of a folder, in order; none if it doesn't exist."""
    if not path_exists(spark, folder):
        return []
    fs, p = _fs_path(spark, folder)
    return sorted(n for n in (s.getPath().getName() for s in fs.listStatus(p)) if not n.startswith(("_", ".")))
