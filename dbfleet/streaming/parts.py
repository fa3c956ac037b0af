"""A stored state that a stream adds to batch by batch and that stays cheap to read.

Every micro-batch writes a part of its own.  Each time ten parts of one level have
gathered, the batch that completes them also writes them merged into one part of the next
level.  A reader takes the largest parts that cover all batches: at most nine per level,
so 27 after 1,000 batches, and a row is rewritten only once per level.

Which parts belong together follows from the batch numbers alone.  A batch that is
repeated after a failure writes the same parts again, and its own part comes last: until
that one is there, readers do without the merged ones that it completed.  Parts that a
merged one replaces are not removed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dbfleet.sources.catalog import read_if_written

#: Parts of one level that are merged into one of the next.
WIDTH = 10


def covering(batches: int) -> list[tuple[int, int]]:
    """The parts, as level and number, that together hold the first ``batches`` batches."""
    parts, level, done = [], 0, batches
    while done:
        parts += [(level, n) for n in range(done - done % WIDTH, done)]
        done //= WIDTH
        level += 1
    return parts


class Parts:
    """The parts under a folder; ``schema`` is that of the rows, and ``merge`` reduces rows
    (of one batch or of several) to those that later readers need."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.schema, self.merge = spark, path, schema, merge

    def _stored(self) -> DataFrame | None:
        key = [T.StructField("level", T.IntegerType()), T.StructField("part", T.LongType())]
        return read_if_written(self.spark, self.path, T.StructType([*self.schema.fields, *key]))

    def _pick(self, parts: list[tuple[int, int]]) -> DataFrame:
        stored = self._stored()
        if stored is None or not parts:
            return self.spark.createDataFrame([], self.schema)
        chosen = F.lit(False)
        for level in {level for level, _ in parts}:
            chosen |= (F.col("level") == level) & F.col("part").isin([n for x, n in parts if x == level])
        return stored.where(chosen).select(self.schema.fieldNames())

    def _write(self, rows: DataFrame, level: int, part: int) -> None:
        (rows.select(self.schema.fieldNames())
         .withColumns({"level": F.lit(level), "part": F.lit(part).cast("bigint")})
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("level", "part")
         .parquet(self.path))

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Add one micro-batch; adding it again changes nothing."""
        rows, level, part = self.merge(batch), 0, batch_id
        while (part + 1) % WIDTH == 0:
            below = [(level, n) for n in range(part + 1 - WIDTH, part)]
            part, level = (part + 1) // WIDTH - 1, level + 1
            # A merged part starts from the batch and the parts before it, level by level.
            rows = self.merge(self._pick(below).unionByName(rows.select(self.schema.fieldNames())))
            self._write(rows, level, part)
        self._write(self.merge(batch), 0, batch_id)

    def read(self) -> DataFrame | None:
        """The merged rows of all batches, or None before the first one."""
        stored = self._stored()
        if stored is None:
            return None
        newest = stored.where("level = 0").agg(F.max("part")).first()[0]
        return self.merge(self._pick(covering(0 if newest is None else newest + 1)))
