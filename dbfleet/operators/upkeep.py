"""Nightly upkeep of many stored tables: measure each, compact the fragmented ones."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping
from multiprocessing.pool import ThreadPool

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from dbfleet.operators.maintenance import fragmentation, rewrite_files
from dbfleet.sources.folders import Folders

REPORT_SCHEMA = ("table_name string, row_count bigint, files_before bigint, bytes_before bigint, "
                 "fragmentation_pct decimal(5,1), advice string, files_after bigint, status string, error string")


def selected(names: Collection[str], include: Collection[str] = (), exclude: Collection[str] = ()) -> list[str]:
    """The names to work on, sorted: all unless some are included, never the excluded ones."""
    return sorted(n for n in names if (not include or n in include) and n not in exclude)


def _compact_in_place(spark: SparkSession, path: str, found, rows: int) -> int:
    """Rewrite a table beside itself and put the new version in its place.

    Readers see the old version or the new one, never a half-written table.  The old
    version stays beside the table as ``<table>.replaced-<id>`` for its owner to remove."""
    folders, run = Folders(spark), uuid.uuid4().hex[:12]
    new, old = f"{path}.new-{run}", f"{path}.replaced-{run}"
    try:
        files = rewrite_files(spark, path, new, found)
        written = spark.read.parquet(new).count()
        if written != rows:
            raise OSError(f"{written} of {rows} rows were rewritten")
        folders.rename(path, old)
        try:
            folders.rename(new, path)
        except Exception:
            folders.rename(old, path)
            raise
    except Exception:
        folders.remove(new)
        raise
    return files


def _reason(error: Exception) -> str:
    """One line that says why: the innermost cause, where Spark names one."""
    text = error.java_exception.toString() if isinstance(error, Py4JJavaError) else str(error)
    lines = text.strip().split("\n")
    causes = [line.removeprefix("Caused by: ") for line in lines if line.startswith("Caused by: ")]
    return (causes[-1] if causes else lines[0]) or type(error).__name__


def maintain_tables(spark: SparkSession, tables: Mapping[str, str], file_bytes: int, include: Collection[str] = (),
                    exclude: Collection[str] = (), apply: bool = True, workers: int = 4) -> DataFrame:
    """Measure each selected table and, with ``apply``, carry out the advice.

    ``tables`` maps names to Parquet folders; an empty ``include`` means all, and
    ``exclude`` wins.  One row per table: rows, files, bytes and fragmentation before the
    run, the advice, the files afterwards and the status.  A table that can't be read or
    rewritten is ``failed`` with the reason and stays as it was; the
    others are still done.  ``workers`` tables are worked on at a time.
    """

    def maintain(name: str) -> tuple:
        path = tables[name].rstrip("/")
        try:
            found = fragmentation(spark, path, file_bytes)
            rows = spark.read.parquet(path).count()
            after = found.files
            if apply and found.advice != "none":
                after = _compact_in_place(spark, path, found, rows)
        except (PySparkException, Py4JJavaError, OSError) as e:
            return (name, *[None] * 6, "failed", _reason(e))
        return name, rows, found.files, found.size, found.percent, found.advice, after, "ok", None

    names = selected(tables, include, exclude)
    with ThreadPool(workers) as pool:
        report = pool.map(inheritable_thread_target(spark)(maintain), names, chunksize=1)
    return spark.createDataFrame(report, REPORT_SCHEMA)
