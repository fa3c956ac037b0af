"""Who waits for whom through locked resources: deadlocks and head blockers."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbfleet.functions.exprs import K


def _finish_order(nodes: Iterable[int], following: dict[int, set[int]], seen: set[int]) -> list[int]:
    """Every unseen node that can be reached from ``nodes``, each after all that it leads to."""
    order = []
    for root in nodes:
        if root in seen:
            continue
        seen.add(root)
        path = [(root, iter(following.get(root, ())))]
        while path:
            node, rest = path[-1]
            new = next((n for n in rest if n not in seen), None)
            if new is None:
                order.append(node)
                path.pop()
            else:
                seen.add(new)
                path.append((new, iter(following.get(new, ()))))
    return order


def _trace(waits: dict[int, set[int]]) -> dict[int, tuple[int | None, int | None]]:
    """The deadlock and head blocker of each waiting session, in linear time.

    Sessions that reach each other form one component.  Components are met in an order
    in which each comes after those that it waits for, so heads pass on from one to the next."""
    waited_by: dict[int, set[int]] = {}
    for session, blockers in waits.items():
        for b in blockers:
            waited_by.setdefault(b, set()).add(session)
    component: dict[int, int] = {}
    members: list[list[int]] = []
    seen: set[int] = set()
    # Visited against the waits, a session's turn comes after those of all that wait for it.
    for node in reversed(_finish_order(waited_by, waited_by, set())):
        if group := _finish_order([node], waits, seen):
            component.update(dict.fromkeys(group, len(members)))
            members.append(group)
    heads: list[int | None] = []
    out = {}
    for i, group in enumerate(members):
        ahead = {b for s in group for b in waits.get(s, ()) if component[b] != i}
        found = [b if b not in waits else heads[component[b]] for b in ahead]
        heads.append(min((h for h in found if h is not None), default=None))
        deadlock = min(group) if len(group) > 1 else None
        out.update({s: (deadlock, heads[i]) for s in group if s in waits})
    return out


def lock_wait_graph(captures: DataFrame) -> DataFrame:
    """Each session that waits for a lock, with its deadlock and its head blocker.

    A lock's session waits for the session that blocks the task waiting at the lock's
    address.  ``waits_for`` counts the sessions waited for directly and ``longest_wait_ms``
    is the longest of those waits.  ``deadlock_id`` is the smallest session of the circle
    that the session is part of, and ``head_session_id`` the smallest session at the end of
    its chains that waits for nobody; NULL if there is none.

    A capture holds its locks and tasks in one row and is bounded by its server, so
    every capture is followed where it was read, without a shuffle; only the result is
    reduced to one copy of captures that were delivered twice.
    """
    locks = F.transform("locks", lambda x: F.struct(x["lock_owner_address"].alias("address"),
                                                    x["request_session_id"].alias("session")))
    tasks = F.transform("waiting_tasks", lambda x: F.struct(
        x["resource_address"].alias("address"), x["blocking_session_id"].alias("blocker"),
        x["wait_duration_ms"].alias("ms")))

    def follow(batches):
        for batch in batches:
            at, found = [], []
            for i, (held, waiting) in enumerate(zip(batch.column("locks").to_pylist(), batch.column("tasks").to_pylist(),
                                                    strict=True)):
                by_address: dict[str, list[dict]] = {}
                for task in waiting or ():
                    if task["address"] is not None and task["blocker"] is not None:
                        by_address.setdefault(task["address"], []).append(task)
                waits, longest = {}, {}
                for lock in held or ():
                    session = lock["session"]
                    for task in by_address.get(lock["address"], ()) if session is not None else ():
                        if task["blocker"] != session:
                            waits.setdefault(session, set()).add(task["blocker"])
                            longest[session] = max((x for x in (longest.get(session), task["ms"]) if x is not None),
                                                   default=None)
                for session, ends in _trace(waits).items():
                    at.append(i)
                    found.append((session, len(waits[session]), longest[session], *ends))
            keys = [batch.column(k).take(pa.array(at, pa.int64())) for k in K]
            values = [pa.array(c, pa.int64()) for c in zip(*found, strict=True)] or [pa.array([], pa.int64())] * 5
            yield pa.RecordBatch.from_arrays([*keys, *values], names=[*K, *_FOUND])

    schema = "server_id bigint, captured_at timestamp_ntz, " + ", ".join(f"{c} bigint" for c in _FOUND)
    return captures.select(*K, locks.alias("locks"), tasks.alias("tasks")).mapInArrow(follow, schema).distinct()


_FOUND = ("session_id", "waits_for", "longest_wait_ms", "deadlock_id", "head_session_id")
