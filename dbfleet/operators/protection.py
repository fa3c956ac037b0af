"""Data protection: column masks, row filters and column encryption.

These are transformations on read, not access control: whoever can read the
underlying files bypasses them.  Masks keep each column's type; NULL stays NULL.
Encryption keys enter a query as a scalar subquery over a one-row DataFrame,
so the key never appears as a literal in a query plan or its logs.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Mask:
    """A masking rule: ``default``, ``partial(prefix, pad, suffix)``, ``email``
    or ``random(low, high)``."""

    kind: str
    prefix: int = 0
    pad: str = ""
    suffix: int = 0
    low: int = 0
    high: int = 0

    def describe(self) -> str:
        if self.kind == "partial":
            return f"partial({self.prefix}, '{self.pad}', {self.suffix})"
        if self.kind == "random":
            return f"random({self.low}, {self.high})"
        return self.kind


def default() -> Mask:
    return Mask("default")


def partial(prefix: int, pad: str, suffix: int) -> Mask:
    return Mask("partial", prefix=prefix, pad=pad, suffix=suffix)


def email() -> Mask:
    return Mask("email")


def random_int(low: int, high: int) -> Mask:
    return Mask("random", low=low, high=high)


def stable_hash(*parts: Column) -> Column:
    """A 60-bit non-negative hash: the first 15 hex digits of the MD5 of the
    parts joined by ``:``.  Plain MD5 and hex, so other engines reproduce it."""
    s = F.concat_ws(":", *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(s), 1, 15), 16, 10).cast("bigint")


def _mask_expr(c: str, dtype: T.DataType, m: Mask, key: Column, seed: int) -> Column:
    v = F.col(c)
    if m.kind == "default":
        if isinstance(dtype, T.StringType):
            out = F.lit("xxxx")
        elif isinstance(dtype, (T.DateType,)):
            out = F.lit("1900-01-01").cast("date")
        elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
            out = F.lit("1900-01-01 00:00:00").cast(dtype)
        elif isinstance(dtype, T.BooleanType):
            out = F.lit(False)
        else:
            out = F.lit(0).cast(dtype)
    elif m.kind == "partial":
        n = F.length(v)
        out = F.when(n < m.prefix + m.suffix + 1, F.lit(m.pad)).otherwise(
            F.concat(F.substring(v, 1, m.prefix), F.lit(m.pad),
                     F.substring(v, -m.suffix, m.suffix) if m.suffix else F.lit("")))
    elif m.kind == "email":
        out = F.concat(F.substring(v, 1, 1), F.lit("XXX@XXXX.com"))
    elif m.kind == "random":
        span = m.high - m.low + 1
        out = (F.lit(m.low) + F.pmod(stable_hash(F.lit(seed), key), F.lit(span))).cast(dtype)
    else:
        raise ValueError(f"unknown mask {m.kind!r}")
    return F.when(v.isNull(), F.lit(None).cast(dtype)).otherwise(out.cast(dtype))


def mask_columns(df: DataFrame, policy: Mapping[str, Mask], key: str, seed: int = 0,
                 unmask: bool = False) -> DataFrame:
    """Apply the policy's masks; with ``unmask`` the rows pass through unchanged.

    Each masked column carries its mask in the column metadata (``mask``), so
    ``masked_columns`` lists them; dropping a mask is dropping it from the policy.
    """
    if unmask:
        return df
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in df.schema.fields:
        if f.name in policy:
            m = policy[f.name]
            cols.append(_mask_expr(f.name, types[f.name], m, F.col(key), seed)
                        .alias(f.name, metadata={"mask": m.describe()}))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def masked_columns(df: DataFrame) -> dict[str, str]:
    """The masks recorded on a masked DataFrame's columns."""
    return {f.name: f.metadata["mask"] for f in df.schema.fields if "mask" in (f.metadata or {})}


def row_filter(df: DataFrame, key: str, entitlements: DataFrame, principal: str,
               bypass_role: str = "Admin") -> DataFrame:
    """Rows whose ``key`` the principal is entitled to; all rows for members of
    the bypass role; none for an unknown principal.

    ``entitlements`` has (principal, role, key).  The role check reads the
    principal's few entitlement rows; the row filter is a left-semi join, so a
    row appears once however many entitlements match it.
    """
    mine = entitlements.filter(F.col("principal") == principal)
    if not mine.filter(F.col("role") == bypass_role).isEmpty():
        return df
    keys = mine.select(F.col("key").alias("_key")).filter(F.col("_key").isNotNull())
    return df.join(keys, df[key] == keys["_key"], "left_semi")


def key_table(df: DataFrame, key: bytes) -> DataFrame:
    """A one-row DataFrame holding a key."""
    if len(key) not in (16, 24, 32):
        raise ValueError("AES keys are 16, 24 or 32 bytes")
    return df.sparkSession.createDataFrame([(bytearray(key),)], "_aes_key binary")


def _key(df: DataFrame, key: bytes) -> Column:
    # a scalar subquery over the one-row key table: evaluated once per query,
    # shown in plans as a subquery reference rather than as the key's bytes
    return key_table(df, key).scalar()


def encrypt_columns(df: DataFrame, columns: Iterable[str], key: bytes) -> DataFrame:
    """Add ``<column>_encrypted``: AES-GCM ciphertext of the column's UTF-8 text
    with a fresh random nonce per value (equal inputs give different bytes)."""
    k = _key(df, key)
    out = df
    for c in columns:
        out = out.withColumn(f"{c}_encrypted", F.aes_encrypt(F.col(c).cast("string").cast("binary"), k, F.lit("GCM")))
    return out


def decrypt_columns(df: DataFrame, columns: Iterable[str], key: bytes) -> DataFrame:
    """Add ``<column>_decrypted`` from ``<column>_encrypted``; a wrong key, a
    damaged ciphertext or NULL gives NULL rather than an error."""
    k = _key(df, key)
    out = df
    for c in columns:
        plain = F.try_aes_decrypt(F.col(f"{c}_encrypted"), k, F.lit("GCM"))
        out = out.withColumn(f"{c}_decrypted", plain.try_cast("string"))
    return out
