"""Change capture: net change feeds between table versions, and applying them.

A change feed row is a table row plus ``op`` (``insert``, ``update_before``,
``update_after``, ``delete``), a sequence number that orders the changes, and
the source time ``changed_at`` (which may drift, so it never decides order).
Parquet has no in-place update; applying changes produces a new table version.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbfleet.functions.exprs import ntz_literal
from dbfleet.functions.ordering import consecutive_number

OP_ORDER = ("delete", "update_before", "update_after", "insert")


def capture_changes(before: DataFrame, after: DataFrame, keys: Sequence[str], changed_at: dt.datetime,
                    seq: str = "seq") -> DataFrame:
    """The net difference of two versions of a keyed table.

    One full outer join on the keys.  Keys only in ``after`` give an insert,
    keys only in ``before`` a delete, and keys whose other columns differ in any
    way (NULL-safe, exact) an update_before and an update_after row.  Rows are
    numbered 1.. by key, then by the operation order delete, update_before,
    update_after, insert.
    """
    keys = list(keys)
    values = [c for c in before.columns if c not in keys]
    b = before.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in values], F.lit(True).alias("_in_b"))
    a = after.select(*keys, *[F.col(c).alias(f"_a_{c}") for c in values], F.lit(True).alias("_in_a"))
    j = b.join(a, keys, "full_outer")
    same = F.lit(True)
    for c in values:
        same = same & F.col(f"_b_{c}").eqNullSafe(F.col(f"_a_{c}"))
    in_b, in_a = F.col("_in_b").isNotNull(), F.col("_in_a").isNotNull()
    ops = (F.when(in_b & ~in_a, F.array(F.lit("delete")))
           .when(~in_b & in_a, F.array(F.lit("insert")))
           .when(~same, F.array(F.lit("update_before"), F.lit("update_after")))
           .otherwise(F.array().cast("array<string>")))
    rows = j.withColumn("op", F.explode(ops))
    take_before = F.col("op").isin("delete", "update_before")
    out = rows.select(
        "op", *keys,
        *[F.when(take_before, F.col(f"_b_{c}")).otherwise(F.col(f"_a_{c}")).alias(c) for c in values])
    op_rank = F.array_position(F.array(*[F.lit(o) for o in OP_ORDER]), F.col("op"))
    numbered = consecutive_number(out.withColumn("_op_rank", op_rank),
                                  [*[F.col(k) for k in keys], F.col("_op_rank")], seq)
    return numbered.select("op", seq, ntz_literal(changed_at).alias("changed_at"),
                           *keys, *values)


def latest_changes(changes: DataFrame, keys: Sequence[str], seq: str = "change_seq",
                   up_to: int | None = None) -> DataFrame:
    """The deciding change per key: the highest sequence number at or below
    ``up_to``, ignoring update_before rows and counting redelivered copies once.

    A ``max`` over a struct led by the sequence number, so the reduction is a
    partial aggregate: a key with a third of all changes is folded on the map
    side before anything is shuffled.
    """
    keys = list(keys)
    c = changes.filter(F.col("op") != "update_before")
    if up_to is not None:
        c = c.filter(F.col(seq) <= up_to)
    others = [x for x in c.columns if x not in keys and x != seq]
    best = c.groupBy(*keys).agg(F.max(F.struct(F.col(seq), *[F.col(x) for x in others])).alias("_c"))
    return best.select(*keys, *[F.col(f"_c.{x}").alias(x) for x in [seq, *others]])


def apply_changes(base: DataFrame, changes: DataFrame, keys: Sequence[str], seq: str = "change_seq",
                  changed_at: str = "changed_at", modified_at: str = "modified_at",
                  up_to: int | None = None) -> DataFrame:
    """Apply a change feed to a table, giving its next version.

    Per key the latest change decides: a delete removes the row, an insert or
    update_after sets the changed columns and ``modified_at`` (from the change's
    ``changed_at``); columns the feed does not carry keep the base value (NULL
    for a new key).  Keys without changes keep their row.  One full outer join;
    applying the same feed again changes nothing.
    """
    keys = list(keys)
    last = latest_changes(changes, keys, seq, up_to)
    fed = [c for c in last.columns if c in base.columns and c not in keys]
    b = base.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in base.columns if c not in keys])
    ch = last.select(*keys, F.col("op").alias("_op"), F.col(changed_at).alias("_changed_at"),
                     *[F.col(c).alias(f"_c_{c}") for c in fed])
    j = b.join(ch, keys, "full_outer").filter(F.col("_op").isNull() | (F.col("_op") != "delete"))
    changed = F.col("_op").isNotNull()
    cols = []
    for c in base.columns:
        if c in keys:
            cols.append(F.col(c))
        elif c in fed:
            cols.append(F.when(changed, F.col(f"_c_{c}")).otherwise(F.col(f"_b_{c}")).alias(c))
        elif c == modified_at:
            cols.append(F.when(changed, F.col("_changed_at")).otherwise(F.col(f"_b_{c}")).alias(c))
        else:
            cols.append(F.col(f"_b_{c}").alias(c))
    return j.select(*cols)


def expire_changes(changes: DataFrame, as_of: dt.datetime, retention_minutes: int = 14400,
                   changed_at: str = "changed_at") -> DataFrame:
    """Keep the changes at or after ``as_of − retention``; later ones stay too."""
    cut = as_of - dt.timedelta(minutes=retention_minutes)
    return changes.filter(F.col(changed_at) >= ntz_literal(cut))
