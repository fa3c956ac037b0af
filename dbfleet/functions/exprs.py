"""Column expressions shared by the operators.

The telemetry queries follow the integer and decimal rules of the server they
describe: integer division truncates, ratios round half away from zero, and a
zero divisor gives NULL (or 0 where a report asks for 0).  Everything here is a
plain ``Column`` built from Spark's built-in functions, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Scope of a snapshot table: one server at one capture time.
K = ("server_id", "captured_at")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def idiv(a: str | Column, b: str | Column | int) -> Column:
    """Integer division truncating toward zero (SQL ``div``); NULL when ``b`` is 0."""
    b = F.lit(b) if isinstance(b, int) else col(b)
    return F.when(b != 0, F.call_function("div", col(a), b))


def idiv_or_zero(a: str | Column, b: str | Column) -> Column:
    """``a div b``, or 0 when the divisor is 0 (the drive latency convention)."""
    return F.coalesce(idiv(a, b), F.lit(0).cast("bigint"))


def half_up(num: str | Column, den: str | Column | int, scale: int, precision: int = 18) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, exactly.

    Works in ``decimal(38, 0)`` integers: ``(2·|num|·10^scale + |den|) div (2·|den|)``,
    so no binary floating point or intermediate rounding is involved.  NULL when
    ``den`` is 0 or either side is NULL.  Returns ``decimal(precision, scale)``.
    """
    n = col(num).cast("decimal(38,0)")
    d = (F.lit(den) if isinstance(den, int) else col(den)).cast("decimal(38,0)")
    f = 10**scale
    an, ad = F.abs(n), F.abs(d)
    t = an * F.lit(2 * f) + ad
    two_d = ad * F.lit(2)
    q = ((t - F.pmod(t, two_d)) / two_d).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    scaled = signed / F.lit(f) if scale else signed
    return F.when(d != 0, scaled.cast(f"decimal({precision},{scale})"))


def top_n(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int | None,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows per ``keys`` in ``order`` and number them 1..n.

    A ``row_number`` filter, which Spark plans as a partial per-group limit before
    the shuffle, so a hot group does not ship all of its rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df.withColumn(rank_col, F.row_number().over(w))
    return out.filter(F.col(rank_col) <= n) if n is not None else out


_EPOCH = "1970-01-01 00:00:00"


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal from a Python datetime, independent of the
    session and process time zones."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def micros_since_epoch(c: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp, from its
    calendar day and time of day.  Spark's own differences and truncations of
    zone-less values pass through the session time zone and go wrong inside a
    daylight-saving gap; this arithmetic does not."""
    t = col(c)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = (F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)).cast("long")
    return days * 86_400_000_000 + seconds * 1_000_000 + F.date_format(t, "SSSSSS").cast("long")


def ntz_from_micros(m: Column) -> Column:
    """The zone-less timestamp ``m`` microseconds after 1970-01-01 00:00."""
    return F.timestamp_add("MICROSECOND", m, F.lit(_EPOCH).cast("timestamp_ntz"))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Microseconds from ``start`` to ``end`` of two zone-less timestamps."""
    return micros_since_epoch(end) - micros_since_epoch(start)


def truncate_ntz(c: str | Column, unit_micros: int) -> Column:
    """A zone-less timestamp truncated to a whole unit (minute, hour...)."""
    m = micros_since_epoch(c)
    return ntz_from_micros(m - F.pmod(m, F.lit(unit_micros)))


def ntz_as_utc(c: str | Column) -> Column:
    """A zone-less timestamp read as UTC, as a zoned timestamp (for watermarks
    and windows), whatever the session time zone is."""
    return F.timestamp_micros(micros_since_epoch(c))


def utc_as_ntz(c: str | Column) -> Column:
    """The inverse of ``ntz_as_utc``: a zoned timestamp's UTC wall clock."""
    return ntz_from_micros(F.unix_micros(col(c)))


def first_chars(c: str | Column, n: int) -> Column:
    """The first ``n`` characters, as a ``varchar(n)`` cast would keep."""
    return F.substring(col(c), 1, n)


def rtrim_len(c: str | Column) -> Column:
    """Length ignoring trailing blanks (the server's ``LEN``)."""
    return F.length(F.rtrim(col(c)))


def utf16_substring(text: str | Column, start_offset: str | Column, end_offset: str | Column) -> Column:
    """Cut a statement out of its batch by byte offsets into the UTF-16 text.

    The statement starts at code unit ``start div 2`` and runs for
    ``(end − start) div 2`` units; ``end = −1`` means the end of the batch.
    Characters outside the basic plane take two code units.  The text is encoded
    to UTF-16LE, sliced on bytes and decoded back, so the cut is exact for any
    character.
    """
    t, s, e = col(text), col(start_offset), col(end_offset)
    enc = F.encode(t, "UTF-16LE")
    total = F.octet_length(enc)
    start_unit = F.call_function("div", s, F.lit(2))
    end_bytes = F.when(e == -1, total).otherwise(e)
    length_units = F.call_function("div", end_bytes - s, F.lit(2))
    start_byte = start_unit * 2 + 1
    # substring on binary counts bytes; clamp so a bad offset yields an empty cut
    sliced = F.substring(enc, start_byte.cast("int"), F.greatest(length_units * 2, F.lit(0)).cast("int"))
    return F.decode(sliced, "UTF-16LE")
