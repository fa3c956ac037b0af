"""Copy-only snapshots of tables: write, verify and restore.

A snapshot is one compressed Parquet folder per table,
``<root>/<name>_COPY_ONLY_<yyyyMMdd>``, plus a manifest table beside them with
each table's schema, row count and checksum.  The checksum is the sum of a
64-bit hash of every row as ``decimal(38,0)``: it ignores row order, counts
repeated rows, and tells NULL positions apart (each column's NULL flag is
hashed with it).  Everything is computed by distributed aggregation; the Spark
driver only loops over the handful of table names.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

MANIFEST_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("path", T.StringType()),
    T.StructField("row_count", T.LongType()), T.StructField("schema_json", T.StringType()),
    T.StructField("checksum", T.DecimalType(38, 0)), T.StructField("as_of", T.TimestampNTZType()),
])


def row_hash(df: DataFrame):
    """A 64-bit hash of a row's values and NULL positions."""
    parts = []
    for f in df.schema.fields:
        parts += [F.col(f.name), F.col(f.name).isNull()]
    return F.xxhash64(*parts)


def table_fingerprint(df: DataFrame) -> DataFrame:
    """One row: the row count and the order-independent checksum."""
    return df.agg(F.count(F.lit(1)).alias("row_count"),
                  F.coalesce(F.sum(row_hash(df).cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)"))
                  .cast("decimal(38,0)").alias("checksum"))


def copy_path(root: str, name: str, as_of: dt.datetime) -> str:
    return f"{root.rstrip('/')}/{name}_COPY_ONLY_{as_of:%Y%m%d}"


def manifest_path(root: str, as_of: dt.datetime) -> str:
    return f"{root.rstrip('/')}/_manifest_{as_of:%Y%m%d}"


def snapshot_tables(spark: SparkSession, tables: Mapping[str, DataFrame], root: str,
                    as_of: dt.datetime, compression: str = "zstd") -> DataFrame:
    """Copy every table in full and write the manifest beside the copies.

    A later call with the same ``as_of`` replaces the copies and the manifest.
    The fingerprint is taken from the written copy, so it describes exactly
    what a restore will read.
    """
    rows = []
    for name, df in tables.items():
        path = copy_path(root, name, as_of)
        df.write.mode("overwrite").option("compression", compression).parquet(path)
        fp = table_fingerprint(spark.read.schema(df.schema).parquet(path)).first()
        rows.append((name, path, int(fp["row_count"]), df.schema.json(), fp["checksum"], as_of))
    manifest = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("overwrite").parquet(manifest_path(root, as_of))
    return spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path(root, as_of))


def read_manifest(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The manifest of the snapshot taken at ``as_of``, by default of the newest."""
    if as_of:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path(root, as_of))
    every = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root.rstrip('/')}/_manifest_*")
    return every.join(F.broadcast(every.agg(F.max("as_of").alias("as_of"))), "as_of", "left_semi")


#: What Spark reports when files are missing or damaged, rather than the cluster.
_READ_ERRORS = ("PATH_NOT_FOUND", "FAILED_READ_FILE", "CANNOT_READ_FILE_FOOTER")


def _check_copy(spark: SparkSession, entry) -> tuple[int | None, object | None]:
    """Row count and checksum of a copy as it reads now, or (None, None) when
    the copy is missing or damaged.  Other errors are raised."""
    schema = T.StructType.fromJson(json.loads(entry["schema_json"]))
    try:
        fp = table_fingerprint(spark.read.schema(schema).parquet(entry["path"])).first()
        return int(fp["row_count"]), fp["checksum"]
    except (PySparkException, Py4JJavaError) as e:
        if not any(error in str(e) for error in _READ_ERRORS):
            raise
        return None, None


VERIFY_SCHEMA = "table_name string, expected_rows bigint, actual_rows bigint, status string"


def verify_snapshot(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Reread each copy of a snapshot and compare it with the manifest: ``ok``,
    ``mismatch`` (reads, but count or checksum differ) or ``unreadable``."""
    out = []
    for e in read_manifest(spark, root, as_of).collect():
        rows, checksum = _check_copy(spark, e)
        if rows is None:
            status = "unreadable"
        elif rows == e["row_count"] and checksum == e["checksum"]:
            status = "ok"
        else:
            status = "mismatch"
        out.append((e["table_name"], e["row_count"], rows, status))
    return spark.createDataFrame(out, VERIFY_SCHEMA)


RESTORE_SCHEMA = "table_name string, restored_rows bigint, status string"


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def restore_tables(spark: SparkSession, root: str, target: str, replace: bool = False,
                   keep_changes: bool = False, as_of: dt.datetime | None = None,
                   change_suffix: str = "_changes") -> DataFrame:
    """Restore every table of a snapshot to ``<target>/<table_name>``.

    The name comes from the manifest, not from the dated folder.  An existing
    target table is left alone (``skipped``) unless ``replace``; change feeds
    (tables named ``*_changes``) are restored only with ``keep_changes``.  Each
    restored table is reread and checked against the manifest; a copy that
    cannot be read or whose checksum differs is ``failed``.  Running the job
    again with the same arguments gives the same target.
    """
    out = []
    for e in read_manifest(spark, root, as_of).collect():
        name = e["table_name"]
        dest = f"{target.rstrip('/')}/{name}"
        if name.endswith(change_suffix) and not keep_changes:
            out.append((name, None, "skipped"))
            continue
        if not replace and _exists(spark, dest):
            out.append((name, None, "skipped"))
            continue
        rows, checksum = _check_copy(spark, e)
        if rows is None or checksum != e["checksum"]:
            out.append((name, None, "failed"))
            continue
        schema = T.StructType.fromJson(json.loads(e["schema_json"]))
        spark.read.schema(schema).parquet(e["path"]).write.mode("overwrite").parquet(dest)
        fp = table_fingerprint(spark.read.schema(schema).parquet(dest)).first()
        ok = int(fp["row_count"]) == e["row_count"] and fp["checksum"] == e["checksum"]
        out.append((name, int(fp["row_count"]), "restored" if ok else "failed"))
    return spark.createDataFrame(out, RESTORE_SCHEMA)
