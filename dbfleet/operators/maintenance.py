"""Table maintenance: statistics, histograms, integrity, usage and file layout.

These run on any Parquet table.  Measuring is a distributed scan; deciding is a
small plan DataFrame; acting is one distributed write per table into a new
folder.  The Spark driver loops over tables, never over rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dbfleet.functions.exprs import col, idiv
from dbfleet.functions.ordering import running_total

STAT_SCHEMA = "column_name string, rows bigint, rows_sampled bigint, nulls bigint, distinct_values bigint, " \
              "min_value string, max_value string"


def _as_text(c: str | Column, dtype: T.DataType) -> Column:
    v = col(c)
    if isinstance(dtype, T.DateType):
        return F.date_format(v, "yyyy-MM-dd")
    return v.cast("string")


def _orderable(dtype: T.DataType) -> bool:
    return not isinstance(dtype, (T.BinaryType, T.ArrayType, T.MapType, T.StructType))


def column_statistics(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows, nulls, exact distinct count, minimum and maximum of every column.

    Each column is read on its own and grouped by value, which folds repeated
    values before the shuffle; its figures follow from the distinct values.
    """
    per_column = []
    for f in df.schema.fields:
        if columns is not None and f.name not in columns:
            continue
        v = F.col("v")
        ends = [_as_text(end(v), f.dataType) if _orderable(f.dataType) else F.lit(None).cast("string")
                for end in (F.min, F.max)]
        total = lambda n: F.coalesce(F.sum(n), F.lit(0)).cast("bigint")
        per_column.append(
            df.groupBy(F.col(f.name).alias("v")).agg(F.count(F.lit(1)).alias("n"))
            .agg(total("n").alias("rows"), total(F.when(v.isNull(), F.col("n"))).alias("nulls"),
                 F.count(v).alias("distinct_values"), ends[0].alias("min_value"), ends[1].alias("max_value"))
            .select(F.lit(f.name).alias("column_name"), "rows", F.col("rows").alias("rows_sampled"), "nulls",
                    "distinct_values", "min_value", "max_value"))
    return reduce(DataFrame.unionByName, per_column)


def column_statistics_sampled(df: DataFrame, percent: int = 10, columns: Sequence[str] | None = None,
                              rsd: float = 0.02) -> DataFrame:
    """Column statistics from a row sample and approximate distinct counting.

    Rows are sampled by a hash of the whole row (so a repeated row is in or out
    together, and the sample is the same on every run).  ``rows`` is exact; null
    counts are the sample's, scaled up; distinct counts come from HyperLogLog++
    over all rows (relative error ``rsd``); minimum and maximum are exact.
    """
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    in_sample = F.pmod(F.xxhash64(*[F.col(f.name) for f in df.schema.fields]), F.lit(100)) < percent
    aggs = [F.count(F.lit(1)).alias("_rows"), F.count_if(in_sample).alias("_sampled")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs += [F.count_if(in_sample & c.isNull()).alias(f"n{i}"),
                 F.approx_count_distinct(c, rsd).alias(f"d{i}")]
        if _orderable(f.dataType):
            aggs += [F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    per_col = []
    for i, f in enumerate(fields):
        lo = _as_text(f"lo{i}", f.dataType) if _orderable(f.dataType) else F.lit(None).cast("string")
        hi = _as_text(f"hi{i}", f.dataType) if _orderable(f.dataType) else F.lit(None).cast("string")
        scaled = F.when(F.col("_sampled") > 0,
                        F.round(F.col(f"n{i}") * F.col("_rows") / F.col("_sampled")).cast("bigint")).otherwise(0)
        per_col.append(F.struct(F.lit(f.name).alias("column_name"), scaled.alias("nulls"),
                                F.col(f"d{i}").alias("distinct_values"), lo.alias("min_value"),
                                hi.alias("max_value")))
    rows = wide.select("_rows", "_sampled", F.explode(F.array(*per_col)).alias("s"))
    return rows.select("s.column_name", F.col("_rows").alias("rows"), F.col("_sampled").alias("rows_sampled"),
                       "s.nulls", "s.distinct_values", "s.min_value", "s.max_value")


def column_histogram(df: DataFrame, column: str, buckets: int = 20) -> DataFrame:
    """Equal-depth histogram of a column, NULLs ignored.

    Bucket bounds are the values at ranks ``ceil(k·N/buckets)`` of the sorted
    values; repeated bounds merge.  Exact and distributed: values are counted
    per distinct value, a global running total gives each value's rank range
    (``running_total`` never sorts in one task), a value is a bound when a
    target rank falls in its range, and a second running total numbers the
    bounds so every value finds its bucket.
    """
    v = df.select(F.col(column).alias("v")).filter(F.col("v").isNotNull())
    counts = v.groupBy("v").agg(F.count(F.lit(1)).alias("cnt"))
    cum = running_total(counts, ["v"], "cnt", "cum_le")
    # the total is one row, joined to every value on a constant key
    total = counts.agg(F.sum("cnt").alias("_n")).withColumn("_one", F.lit(1))
    cum = cum.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one").drop("_one")
    lt = F.col("cum_le") - F.col("cnt")
    is_bound = idiv(F.col("cum_le") * buckets, "_n") > idiv(lt * buckets, "_n")
    flagged = cum.withColumn("is_bound", is_bound.cast("bigint"))
    numbered = running_total(flagged, ["v"], "is_bound", "bounds_le")
    # a bound is its own bucket's top; any other value belongs to the next bound
    bucket = F.when(F.col("is_bound") == 1, F.col("bounds_le")).otherwise(F.col("bounds_le") + 1)
    per = numbered.withColumn("bucket", bucket.cast("int"))
    agg = per.groupBy("bucket").agg(
        F.max("v").alias("upper_bound"),
        F.sum("cnt").alias("rows"),
        F.max(F.when(F.col("is_bound") == 1, F.col("cnt"))).alias("eq_rows"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.max("cum_le").alias("cumulative_rows"))
    return agg.select("bucket", "upper_bound", F.col("rows").cast("bigint"), F.col("eq_rows").cast("bigint"),
                      "distinct_values", F.col("cumulative_rows").cast("bigint"))


@dataclass(frozen=True)
class Constraint:
    """A declared constraint: ``unique``, ``not_null``, ``max_length`` (with
    ``limit``) or ``reference`` (to ``parent_table.parent_column``).  A reference
    may exempt child keys whose first change (by ``seq``) is an insert."""

    table: str
    column: str
    kind: str
    limit: int | None = None
    parent_table: str | None = None
    parent_column: str | None = None
    exempt_first_insert_seq: str | None = None

    @property
    def name(self) -> str:
        return f"{self.table}.{self.column}:{self.kind}"


def integrity_check(tables: Mapping[str, DataFrame], constraints: Iterable[Constraint]) -> DataFrame:
    """One row per violated constraint with the number of offending rows.

    Unique counts the rows beyond the first per value; references count child
    rows whose non-NULL value has no parent (an anti join).  All checks are
    unioned into one result; satisfied constraints give no row.
    """
    parts = []
    for c in constraints:
        t = tables[c.table]
        col = F.col(c.column)
        if c.kind == "unique":
            g = t.filter(col.isNotNull()).groupBy(c.column).agg(F.count(F.lit(1)).alias("_n"))
            v = g.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("violations"))
        elif c.kind == "not_null":
            v = t.agg(F.count_if(col.isNull()).alias("violations"))
        elif c.kind == "max_length":
            v = t.agg(F.count_if(F.length(col) > c.limit).alias("violations"))
        elif c.kind == "reference":
            parent = tables[c.parent_table].select(F.col(c.parent_column).alias("_p")).distinct()
            # count child rows per value first: a hot value is folded on the map
            # side, and the anti join sees each value once
            child = t.filter(col.isNotNull()).groupBy(c.column).agg(F.count(F.lit(1)).alias("_n"))
            orphans = child.join(parent, child[c.column] == parent["_p"], "left_anti")
            if c.exempt_first_insert_seq:
                firsts = (t.groupBy(c.column)
                          .agg(F.min_by("op", c.exempt_first_insert_seq).alias("_first_op"))
                          .filter(F.col("_first_op") == "insert").select(F.col(c.column).alias("_e")))
                orphans = orphans.join(firsts, orphans[c.column] == firsts["_e"], "left_anti")
            v = orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("violations"))
        else:
            raise ValueError(f"unknown constraint kind {c.kind!r}")
        parts.append(v.select(F.lit(c.name).alias("constraint_name"), F.col("violations").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("violations") > 0)


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """The data files of a stored table with their sizes, from the folder's listing:
    files without rows are in it, and no content is read."""
    return spark.read.format("binaryFile").load(path).select("_metadata.file_path", "_metadata.file_size")


def file_usage(spark: SparkSession, path: str) -> DataFrame:
    """Rows, data files and bytes of a stored Parquet table."""
    files = data_files(spark, path).agg(
        F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("file_size"), F.lit(0)).alias("bytes"))
    rows = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
    one = F.lit(1).alias("_one")  # each side is a single row
    return rows.select(one, "rows").join(files.select(one, "files", "bytes"), "_one").select("rows", "files", "bytes")


def recount_usage(spark: SparkSession, tables: Mapping[str, str], recorded: DataFrame) -> DataFrame:
    """Recount rows, files and bytes of stored tables and compare them with the
    recorded figures (table_name, rows, files, bytes)."""
    parts = [file_usage(spark, path).select(F.lit(name).alias("table_name"), "*")
             for name, path in tables.items()]
    actual = parts[0]
    for p in parts[1:]:
        actual = actual.unionByName(p)
    rec = recorded.select("table_name", F.col("rows").alias("recorded_rows"),
                          F.col("files").alias("recorded_files"), F.col("bytes").alias("recorded_bytes"))
    j = actual.join(rec, "table_name", "left")
    drift = ~(F.col("rows").eqNullSafe(F.col("recorded_rows")) & F.col("files").eqNullSafe(F.col("recorded_files"))
              & F.col("bytes").eqNullSafe(F.col("recorded_bytes")))
    return j.select("table_name", "rows", "files", "bytes", "recorded_rows", "recorded_files", "recorded_bytes",
                    drift.alias("drift"))


def copy_table(df: DataFrame, target: str, mode: str = "overwrite", repeat: int = 1) -> DataFrame:
    """Write a query result to a table (``overwrite``) or add it (``append``),
    each row ``repeat`` times; returns the target table as read back."""
    out = df if repeat == 1 else df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(repeat)))).drop("_copy")
    out.write.mode(mode).parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


@dataclass(frozen=True)
class Fragmentation:
    """How far a stored table is from the number of files that its size needs.

    ``percent`` is the share of files beyond those needed, to one place.  From 30
    percent on the whole table should be rewritten (``rebuild``), from 5 on its
    small files merged (``reorganize``)."""

    files: int
    size: int
    per_file: float

    @property
    def needed(self) -> int:
        return math.ceil(self.size / self.per_file)

    @property
    def percent(self) -> Decimal:
        beyond = max(0, self.files - self.needed)
        return Decimal((2000 * beyond + self.files) // (2 * self.files) if self.files else 0) / 10

    @property
    def advice(self) -> str:
        return "rebuild" if self.percent >= 30 else "reorganize" if self.percent >= 5 else "none"


def fragmentation(spark: SparkSession, path: str, per_file: float) -> Fragmentation:
    """Measure a stored table against files of ``per_file`` bytes."""
    files, size = data_files(spark, path).agg(F.count(F.lit(1)), F.coalesce(F.sum("file_size"), F.lit(0))).first()
    return Fragmentation(files, size, per_file)


def rewrite_files(spark: SparkSession, source: str, target: str, found: Fragmentation) -> int:
    """Write a fragmented table to ``target`` as advised and return its number of files."""
    df = spark.read.parquet(source)
    if found.advice == "rebuild":
        df.repartition(max(1, found.needed)).write.mode("overwrite").parquet(target)
    else:
        small, files = F.col("file_size") < found.per_file / 2, data_files(spark, source)
        merged = math.ceil((files.where(small).agg(F.sum("file_size")).first()[0] or 0) / found.per_file)
        # Every kept file has a partition of its own; the rows of small files share the last ones.
        kept = files.where(~small).withColumn("_part", F.row_number().over(Window.orderBy("file_path")) - 1)
        n_kept = kept.count()
        spread = F.pmod(F.monotonically_increasing_id(), F.lit(max(1, merged))).cast("int") + n_kept
        parts = (df.withColumn("file_path", F.col("_metadata.file_path")).withColumn("_spread", spread)
                 .join(kept.select("file_path", "_part"), "file_path", "left")
                 .withColumn("_part", F.coalesce("_part", "_spread")))
        (parts.repartitionById(max(1, n_kept + merged), F.col("_part")).select(df.columns)
         .write.mode("overwrite").parquet(target))
    return data_files(spark, target).count()


def compact_table(spark: SparkSession, source: str, target: str, file_bytes: int,
                  fill_factor: int = 100) -> DataFrame:
    """Rewrite a fragmented Parquet folder into ``target``, in files of ``file_bytes``
    scaled by ``fill_factor`` percent; a table that is not fragmented is left alone and
    nothing is written.  Returns one row: files before and after, fragmentation percent
    and the action taken.
    """
    found = fragmentation(spark, source, file_bytes * fill_factor / 100)
    after = found.files if found.advice == "none" else rewrite_files(spark, source, target, found)
    return spark.createDataFrame([(found.files, after, found.percent, found.advice)],
                                 "files_before bigint, files_after bigint, fragmentation_pct decimal(5,1), "
                                 "action string")


def cluster_table(df: DataFrame, keys: Sequence[str], target: str, partitions: int | None = None) -> DataFrame:
    """Rewrite a table in key order: range-partitioned on the keys and sorted
    within each file, so file and row-group min/max statistics let point and
    range filters skip data.  Returns the rewritten table."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).write.mode("overwrite").parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def file_key_ranges(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Per data file of a table: its first and last key in key order, and the
    minimum and maximum of each key column (what row-group skipping uses)."""
    df = spark.read.parquet(path)
    aggs = []
    for k in keys:
        aggs += [F.min(k).alias(f"min_{k}"), F.max(k).alias(f"max_{k}")]
    key = F.struct(*[F.col(k) for k in keys])
    return df.groupBy(F.col("_metadata.file_path").alias("file_path")).agg(
        F.count(F.lit(1)).alias("rows"), F.min(key).alias("first_key"), F.max(key).alias("last_key"), *aggs)


def covering_projection(df: DataFrame, keys: Sequence[str], include: Sequence[str], row_key: str,
                        target: str) -> DataFrame:
    """Write a narrow copy of ``keys + include + row_key`` clustered on ``keys``."""
    narrow = df.select(*keys, *[c for c in include if c not in keys], row_key)
    return cluster_table(narrow, keys, target)


def lookup(projection: DataFrame, base: DataFrame, key: str, value, row_key: str,
           extra: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``key`` equals ``value``, read from the clustered projection (the
    filter reaches the Parquet scan as a pushed predicate), with ``extra``
    columns joined back from the base table on ``row_key``.

    The literal is cast to the key's own type first, so a number-like string
    still compares as text and the predicate stays pushable.
    """
    dtype = projection.schema[key].dataType
    hits = projection.filter(F.col(key) == F.lit(value).cast(dtype))
    if not extra:
        return hits
    back = base.select(row_key, *extra)
    return hits.join(back, row_key, "inner")
