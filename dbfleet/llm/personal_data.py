"""Find personal data: broad patterns propose spans, boosted trees pick among them.

Proposals overlap and are meant to miss little.  Those that pass a strict check
of their format are taken as they are.  They also serve, with the proposals of
the same patterns that fail it, as examples from which gradient-boosted trees
learn how personal data looks and what stands around it; the trees then score
the proposals that no strict check covers.  The threshold is the lowest that
keeps a wanted precision on examples held back from the fit.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbfleet.llm.matches import match_spans
from dbfleet.llm.tables import stored

_LOCAL = "A-Za-z0-9._%+-"
#: Patterns by kind.  Each begins where a run of its characters does and does not
#: go back within one, so that long runs take linear time.
CHECKED = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PROPOSED = {
    "spelled_email": r"(?i)(?<![a-z0-9._-])[a-z0-9._-]{2,64}+\x20?[\[(]at[\])]\x20?[a-z0-9-]{2,64}"
                     r"(?:\x20?[\[(]dot[\])]\x20?|\.)[a-z]{2,10}",
    "local_phone": r"(?<![0-9+.-])(?<!\+[0-9]{1,3}[\x20.-]\(?)\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
    "national_id": r"(?<![0-9.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
KINDS = (*CHECKED, *PROPOSED)
#: The precision that the trees must keep.
PRECISION = 0.95


def _digits(s: Column) -> Column:
    return F.regexp_replace(s, "[^0-9]", "")


def _passes(kind: Column, found: Column) -> Column:
    """Whether a span passes the strict check of its kind; false where there is none."""
    digits = _digits(found)
    part = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return (F.when(kind == "email", F.lit(True))
            .when(kind == "ip", F.rlike(found, F.lit(rf"^{part}(\.{part}){{3}}$")))
            .when((kind == "card") & F.length(digits).between(13, 19), F.call_function("luhn_check", digits))
            .when(kind == "phone", F.length(digits).between(9, 15))
            .otherwise(F.lit(False)))


def propose_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document, ``row, doc_id, spans``: what any pattern matches."""
    text = F.col(text_column)

    def spans(rank: int, kind: str, pattern: str) -> Column:
        return F.transform(match_spans(text, pattern), lambda s: F.struct(
            F.lit(rank).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind"),
            _passes(F.lit(kind), s["found"]).alias("passes"), s["found"].alias("found"),
            s["before"].alias("before"), s["after"].alias("after")))

    patterns = CHECKED | PROPOSED
    return docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("doc_id"),
        F.concat(*[spans(i, kind, patterns[kind]) for i, kind in enumerate(KINDS)]).alias("spans"))


def _features() -> dict[str, Column]:
    """Format and context of a span; nothing that only a strict check would know."""
    found, before, after = F.col("found"), F.col("before"), F.col("after")
    count = lambda chars: F.length(F.regexp_replace(found, f"[^{chars}]", ""))
    near = lambda words: F.rlike(before, F.lit(rf"(?i)({words})[^A-Za-z0-9]*$"))
    return {
        "length": F.length(found), "digits": count("0-9"), "letters": count("A-Za-z"), "points": count("."),
        "gaps": count(r"\x20()-"), "at": F.contains(found, F.lit("@")), "plus": F.startswith(found, F.lit("+")),
        "kinds_of_digit": F.size(F.array_distinct(F.split(_digits(found), ""))),
        "first": F.coalesce(F.try_to_number(F.left(_digits(found), F.lit(1)), F.lit("9")), F.lit(-1)),
        "joined_before": F.rlike(before, F.lit("[A-Za-z0-9_]$")), "joined_after": F.rlike(after, F.lit("^[A-Za-z0-9_]")),
        "number_before": F.rlike(before, F.lit(r"[0-9][.,:/-]?$")), "number_after": F.rlike(after, F.lit("^[.,:/-]?[0-9]")),
        "named": near("e-?mail|contact|phone|tel|call|fax|mobile|card|visa|account|ssn|host|address"),
        "other_number": near("version|release|v|id|no|nr|number|section|isbn|part|page"),
    }


def fit_trees(examples: DataFrame, iterations: int = 10, depth: int = 3) -> tuple[GBTClassificationModel, float] | None:
    """Trees and threshold from all ``examples``, spans with their ``passes``.

    A fifth, by the hash of the span and what is around it, is held back to set
    the threshold.  None if the examples have one outcome only, or no threshold
    keeps the precision."""
    key = F.xxhash64("found", "before", "after")
    rows = stored(examples.where("passes is not null").select(
        F.col("passes").cast("double").alias("label"), "vector", (F.pmod(key, F.lit(5)) == 0).alias("held")), "examples")
    if rows.where("not held").select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(featuresCol="vector", maxIter=iterations, maxDepth=depth, seed=7).fit(rows.where("not held"))
    steps = (_scored(model, rows.where("held")).groupBy(F.floor(F.col("score") * 100).alias("step"))
             .agg(F.sum("label").alias("right"), F.count("*").alias("all")).orderBy(F.desc("step")).collect())
    right = taken = 0
    threshold = None
    for step in steps:  # at most 101
        right, taken = right + step["right"], taken + step["all"]
        if right >= PRECISION * taken:
            threshold = step["step"] / 100
    return None if threshold is None else (model, threshold)


def _scored(model: GBTClassificationModel, spans: DataFrame) -> DataFrame:
    return model.transform(spans).withColumn("score", vector_to_array("probability")[1])


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Personal data in each document.

    Returns one row per input row: ``doc_id`` and ``spans``, an array of ``(rank,
    start, end, kind, checked)`` in that order, with places in code points (end
    exclusive), ``rank`` counting ``KINDS`` from 0, and ``checked`` for those that
    pass a strict check.  Spans of different kinds may overlap.  A NULL or empty
    text has none.  Without examples of both outcomes only checked spans are
    returned.
    """
    proposed = stored(propose_spans(docs, id_column, text_column), "proposed")
    features = _features()
    spans = (proposed.select("row", F.inline("spans"))
             .select("*", *[x.cast("double").alias(f"f_{name}") for name, x in features.items()]))
    spans = VectorAssembler(inputCols=[f"f_{x}" for x in features], outputCol="vector").transform(spans)
    checkable = F.col("kind").isin(*CHECKED)
    fitted = fit_trees(spans.where(checkable))
    taken = spans.where("passes").select("row", "rank", "start", "end", "kind", F.lit(True).alias("checked"))
    if fitted:
        model, threshold = fitted
        more = _scored(model, spans.where(~F.col("passes"))).where(F.col("score") >= threshold)
        taken = taken.union(more.select("row", "rank", "start", "end", "kind", F.lit(False).alias("checked")))
    by_row = taken.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("rank", "start", "end", "kind", "checked"))).alias("spans"))
    none = F.array().cast("array<struct<rank: int, start: bigint, end: bigint, kind: string, checked: boolean>>")
    return (proposed.select("row", "doc_id").join(by_row, "row", "left")
            .select("doc_id", F.coalesce("spans", none).alias("spans")))
