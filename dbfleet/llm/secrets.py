"""Find credentials in texts through an inverted index of trigrams.

Each rule is a regular expression.  From its syntax follows which trigrams any
match must hold: every clause of the rule's query needs all trigrams of one of
its alternatives.  The index lists the documents with each trigram that some
rule needs; intersecting and uniting the lists gives the rule's candidates, and
only those are searched.  A rule without such trigrams searches every document.
"""

from __future__ import annotations

from itertools import product
from re import _constants as op
from re import _parser as parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbfleet.llm.matches import match_spans
from dbfleet.llm.tables import stored, unused


class Rule(NamedTuple):
    """``pattern`` in syntax that Java and Python share.  Of its matches, those
    with ``group`` shorter than ``at_least`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    at_least: int = 0


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("signed", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("login_url", r"://[A-Za-z0-9._~-]{1,64}:[^\s/:@]{3,64}@[A-Za-z0-9.-]+"),
)
#: Kinds whose spans make up the digest of a document.
BASE_KINDS = ("assign", "access", "hex")

Clause = frozenset[frozenset[str]]
#: Most spellings of a stretch of a rule that are told apart.
_SPELLINGS = 64


def trigram_query(pattern: str) -> list[Clause]:
    """Clauses that hold for every text with a match; all must hold.

    A clause holds if the lower-cased text has all trigrams of one of its
    alternatives.  An empty list says nothing about the text.
    """
    clauses: list[Clause] = []

    def spellings(node) -> set[str] | None:
        """All strings that a syntax element matches, or None if too many."""
        kind, value = node
        if kind is op.LITERAL:
            return {chr(value).lower()}
        if kind is op.SUBPATTERN:
            return of(value[3])
        if kind is op.BRANCH:
            parts = [of(x) for x in value[1]]
            return None if None in parts else set().union(*parts)
        if kind is op.IN and all(k is op.LITERAL for k, _ in value):
            return {chr(v).lower() for _, v in value}
        if kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[1] <= 5 and (one := of(value[2])) is not None:
            sizes = range(value[0], value[1] + 1)
            if sum(len(one) ** n for n in sizes) <= _SPELLINGS:
                return {"".join(x) for n in sizes for x in product(one, repeat=n)}
        return None

    def of(nodes) -> set[str] | None:
        out = {""}
        for node in nodes:
            more = spellings(node)
            if more is None or len(out) * len(more) > _SPELLINGS:
                return None
            out = {a + b for a in out for b in more}
        return out

    def close(stretch: set[str]) -> None:
        if all(len(s) >= 3 for s in stretch):
            clauses.append(frozenset(frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in stretch))

    stretch = {""}
    for node in parser.parse(pattern):
        more = spellings(node)
        if more is None or len(stretch) * len(more) > _SPELLINGS:
            close(stretch)
            stretch = more if more and len(more) <= _SPELLINGS else {""}
        else:
            stretch = {a + b for a in stretch for b in more}
    close(stretch)
    return clauses


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings ``(trigram, doc_id)`` of the given trigrams, letters in any case."""
    low = docs.select("doc_id", F.lower("text").alias("low"))
    return low.select("doc_id", F.explode(F.array_compact(F.array(
        *[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]))).alias("trigram")).distinct()


def candidates(docs: DataFrame, queries: dict[str, list[Clause]]) -> DataFrame:
    """The kinds of rules whose query each document satisfies: ``doc_id, kinds``."""
    wanted = sorted({(kind, i, "|".join(sorted(alt)), t, len(alt)) for kind, clauses in queries.items()
                     for i, clause in enumerate(clauses) for alt in clause for t in alt})
    terms = docs.sparkSession.createDataFrame(
        wanted, "kind string, clause int, alternative string, trigram string, needed int")  # as long as the rules
    postings = trigram_index(docs, sorted({x[3] for x in wanted}))
    holds = (postings.join(F.broadcast(terms), "trigram").groupBy("doc_id", "kind", "clause", "alternative")
             .agg(F.count("*").alias("n"), F.first("needed").alias("needed")).where("n = needed")
             .groupBy("doc_id").agg(F.collect_set(F.struct("kind", "clause")).alias("clauses")))
    satisfied = [F.when(F.forall(F.array(*[F.struct(F.lit(kind).alias("kind"), F.lit(i).alias("clause"))
                                           for i in range(len(clauses))]),
                                 lambda c: F.array_contains("clauses", c)), F.lit(kind))
                 for kind, clauses in queries.items()]
    return (holds.select("doc_id", F.array_compact(F.array(*satisfied)).alias("kinds")).where("size(kinds) > 0"))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_column: str = "doc_id",
                 text_column: str = "text", output: str = "secrets") -> DataFrame:
    """All matches of all rules in each document, and the document's columns.

    Adds ``output``, an array of ``(start, rank, end, kind, found)`` in that
    order, places in code points and ``rank`` counting the rules from 0; a column
    of that name is replaced.  A NULL or empty text has none.  Matches of
    different rules may overlap.  Documents that share an id share candidates, so
    each is still searched for all it may hold.
    """
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    ids = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    docs = docs.drop(output)
    key, kinds = unused(docs, "_id"), unused(docs, "_kinds")
    if queries:
        found = stored(candidates(ids, queries), "candidates").select(F.col("doc_id").alias(key),
                                                                      F.col("kinds").alias(kinds))
        joined = docs.join(found, docs[id_column].eqNullSafe(F.col(key)), "left")
    else:
        joined = docs.withColumn(key, F.lit(None)).withColumn(kinds, F.lit(None).cast("array<string>"))

    def spans(rank: int, rule: Rule) -> Column:
        worth = F.coalesce(F.array_contains(kinds, rule.kind), F.lit(False)) if rule.kind in queries else None
        found = match_spans(F.col(text_column), rule.pattern, worth)
        if rule.at_least:
            found = F.filter(found, lambda s: F.length(
                F.regexp_extract(s["found"], rule.pattern, rule.group)) >= rule.at_least)
        return F.transform(found, lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"),
            F.lit(rule.kind).alias("kind"), s["found"].alias("found")))

    secrets = F.array_sort(F.concat(*[spans(i, r) for i, r in enumerate(rules)]))
    return joined.withColumn(output, secrets).drop(key, kinds)


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mark: str = "[secret]",
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with each secret replaced by ``mark``; overlapping ones by one.

    All rows and columns stay; texts without secrets are unchanged."""
    secrets = unused(docs, "secrets")
    found = find_secrets(docs, rules, id_column, text_column, secrets)
    text = F.col(text_column)
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("bigint").alias("at"))

    def replace(done: Column, s: Column) -> Column:
        gap = F.substring(text, (done["at"] + 1).cast("int"), F.greatest(s["start"] - done["at"], F.lit(0)).cast("int"))
        marked = F.when(s["start"] < done["at"], F.lit("")).otherwise(F.concat(gap, F.lit(mark)))
        return F.struct(F.concat(done["text"], marked).alias("text"), F.greatest(done["at"], s["end"]).alias("at"))

    rest = lambda done: F.concat(done["text"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))
    clean = F.when(F.size(secrets) > 0, F.aggregate(secrets, start, replace, rest)).otherwise(text)
    return found.withColumn(text_column, clean).drop(secrets)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
