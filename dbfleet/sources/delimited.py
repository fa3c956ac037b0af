"""Loading headerless delimited text into a declared schema.

Nothing is inferred: every field is parsed to its declared type.  A line that
does not parse (a field of the wrong type, an impossible date, too few or too
many fields) is kept, with the fields that did parse, and marked with its raw
text in ``bad_record`` so it can be quarantined and fixed at the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def csv_options(sep: str = ",", line_sep: str = "\n") -> dict[str, str]:
    """Options shared by the writer and the loader, so a round trip is exact:
    blanks inside fields are kept, an empty field is NULL, and quotes protect
    separators inside values."""
    return {
        "sep": sep, "lineSep": line_sep, "header": "false", "quote": '"', "escape": '"',
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
        "nullValue": "", "emptyValue": "", "dateFormat": "yyyy-MM-dd",
        "timestampNTZFormat": TIMESTAMP_FORMAT, "timestampFormat": TIMESTAMP_FORMAT,
    }


def bulk_load_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                  line_sep: str = "\n", bad_column: str = "bad_record", target: str | None = None) -> DataFrame:
    """Read delimited text into ``schema`` plus ``bad_column``.

    Spark's permissive CSV reader parses each line once; a field that fails to
    parse becomes NULL and the raw line lands in ``bad_column``.  A line with too
    few or too many fields is marked the same way (separators inside quotes do
    not count).

    With ``target`` the parsed rows are written there as Parquet and the loaded
    table is returned as read back.  Spark refuses queries on raw text that
    read nothing but the marker column (counting bad lines, for one), so a
    quarantine step should run on the written table.
    """
    with_bad = T.StructType(list(schema.fields) + [T.StructField(bad_column, T.StringType(), True)])
    opts = csv_options(sep, line_sep)
    df = (spark.read.schema(with_bad).options(**opts)
          .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", bad_column)
          .csv(path))
    if target is None:
        return df
    df.write.mode("overwrite").parquet(target)
    return spark.read.schema(with_bad).parquet(target)


def write_csv(df: DataFrame, path: str, sep: str = ",", line_sep: str = "\n") -> None:
    """Write a DataFrame as headerless delimited text that ``bulk_load_csv``
    reads back exactly."""
    df.write.mode("overwrite").options(**csv_options(sep, line_sep)).csv(path)


def quarantine(loaded: DataFrame, bad_column: str = "bad_record") -> tuple[DataFrame, DataFrame]:
    """Split a load into its good rows (without the marker column) and its bad
    lines (the raw text first, then whatever fields did parse)."""
    good = loaded.filter(F.col(bad_column).isNull()).drop(bad_column)
    bad = loaded.filter(F.col(bad_column).isNotNull()).select(
        bad_column, *[c for c in loaded.columns if c != bad_column])
    return good, bad
