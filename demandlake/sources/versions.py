"""Stored tables that survive a stop at any moment.

A table is a folder with one subfolder per write, ``write=<number>``. A write never touches an
earlier one. It counts once Spark has put its success marker there, which it does after all
files are in place; a write that stopped before that is never read. So readers find the table
as it was before a write or as it is after it, never something between.

A write either holds the whole table (:func:`replace_whole`) or only the parts that it
replaces (:func:`replace_parts`), one subfolder per value of a partition column; each part is
then read from the newest write that holds it. Rows to be written may come from the table itself.

One job at a time may write to a table. Writes that newer ones have replaced stay in the
folder, so that running readers keep their files; whoever owns the storage may remove them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_WRITE = "write"


def _folders(spark: SparkSession, path: str) -> list[str]:
    """The folders directly under ``path``; none if it doesn't exist. Works for any storage that Spark can use."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    storage = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not storage.exists(folder):
        return []
    return [entry.getPath().toString() for entry in storage.listStatus(folder) if entry.isDirectory()]


def _finished(spark: SparkSession, folder: str) -> bool:
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def _writes(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """Number and folder of every write, finished or not, newest first."""
    names = [(folder.rsplit("/", 1)[1].partition("="), folder) for folder in _folders(spark, path)]
    return sorted(((int(number), folder) for (name, _, number), folder in names if name == _WRITE), reverse=True)


def _next_folder(spark: SparkSession, path: str) -> str:
    writes = _writes(spark, path)
    return f"{path.rstrip('/')}/{_WRITE}={writes[0][0] + 1 if writes else 1}"


def newest_folder(spark: SparkSession, path: str) -> str | None:
    """The folder that holds the whole table now; None before the first finished write."""
    return next((folder for _, folder in _writes(spark, path) if _finished(spark, folder)), None)


def replace_whole(rows: DataFrame, path: str) -> str:
    """Store ``rows`` as the new content of the table at ``path`` and return their folder."""
    folder = _next_folder(rows.sparkSession, path)
    rows.write.parquet(folder)
    return folder


def replace_parts(rows: DataFrame, path: str, column: str) -> None:
    """Store ``rows`` in place of all parts of the table whose value of ``column`` occurs in them."""
    rows.write.partitionBy(column).parquet(_next_folder(rows.sparkSession, path))


def read_parts(spark: SparkSession, path: str) -> DataFrame | None:
    """All parts of the table, each from the newest finished write that holds it; None if there are none."""
    newest: dict[str, str] = {}
    for _, write in _writes(spark, path):
        if _finished(spark, write):
            for part in _folders(spark, write):
                newest.setdefault(part.rsplit("/", 1)[1], part)
    if not newest:
        return None
    base = next(iter(newest.values())).rsplit("/", 2)[0]
    return spark.read.option("basePath", base).parquet(*newest.values()).drop(_WRITE)


def read_folder(spark: SparkSession, path: str) -> DataFrame | None:
    """A plain folder of Parquet files, to which rows are only ever added, or None if nothing has been written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # missing, or without files
            raise
        return None
