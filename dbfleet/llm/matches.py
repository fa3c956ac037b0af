"""All matches of a regular expression with their places, in plain SQL functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start: bigint, end: bigint, found: string, before: string, after: string>>"
#: Lengths are summed in stretches of this many, as appending to a long array is slow.
_STRETCH = 256


def _running_sums(values: Column) -> Column:
    """The sum of each array element and all before it."""
    zero = F.lit(0).cast("bigint")
    append = lambda sums, x: F.concat(sums, F.array(F.coalesce(F.get(sums, F.size(sums) - 1), zero) + x))
    sums = lambda a: F.aggregate(a, F.array().cast("array<bigint>"), append)
    stretches = F.transform(F.sequence(F.lit(0), F.floor(F.size(values) / _STRETCH).cast("int")),
                            lambda i: F.slice(values, i * _STRETCH + 1, _STRETCH))
    totals = F.transform(stretches, lambda s: F.aggregate(s, zero, lambda a, x: a + x))
    return F.flatten(F.zip_with(
        stretches, F.concat(F.array(zero), sums(totals)),
        lambda s, earlier: F.transform(sums(F.coalesce(s, F.array().cast("array<bigint>"))), lambda x: x + earlier)))


def match_spans(text: Column, pattern: str, worth: Column | None = None, context: int = 24) -> Column:
    """Every leftmost, non-overlapping match of ``pattern`` in ``text``.

    An array of structs in text order: ``start`` and ``end`` in code points (end
    exclusive), ``found`` and up to ``context`` characters ``before`` and ``after``.
    The places follow from the lengths of the matches and of what lies between
    them.  Texts for which ``worth`` is not true are not searched.  ``pattern``
    must not match the empty string; a NULL text has no matches.
    """
    text = F.coalesce(text, F.lit(""))
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    both = F.struct(found.alias("found"), between.alias("between"))
    length = lambda s: F.length(s).cast("bigint")

    def spans(m: Column) -> Column:
        ends = _running_sums(F.zip_with(m["found"], F.slice(m["between"], 1, F.size(m["found"])),
                                        lambda f, b: length(f) + length(b)))
        return F.transform(F.arrays_zip(m["found"], ends), lambda x, i: F.struct(
            (x["1"] - length(x["found"])).alias("start"), x["1"].alias("end"), x["found"].alias("found"),
            F.right(F.get(m["between"], i), F.lit(context)).alias("before"),
            F.left(F.get(m["between"], i + 1), F.lit(context)).alias("after")))

    wanted = F.rlike(text, F.lit(pattern)) if worth is None else worth & F.rlike(text, F.lit(pattern))
    # A one-element array holds both results, so that each search runs once.
    return F.when(wanted, F.flatten(F.transform(F.array(both), spans))).otherwise(F.array().cast(SPAN))
