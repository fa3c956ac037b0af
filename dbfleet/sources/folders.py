"""Folders on whatever file system the cluster uses."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folders:
    """Renames and removes folders."""

    def __init__(self, spark: SparkSession):
        self._jvm, self._conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def _at(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def rename(self, old: str, new: str) -> None:
        """Move a folder to a path that is not taken, with the folders above it."""
        fs, p = self._at(old)
        target = self._at(new)[1]
        fs.mkdirs(target.getParent())
        if fs.exists(target) or not fs.rename(p, target):
            raise OSError(f"could not rename {old} to {new}")

    def remove(self, path: str) -> None:
        fs, p = self._at(path)
        fs.delete(p, True)
