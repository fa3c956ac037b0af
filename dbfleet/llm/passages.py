"""Find passages that repeat, exactly or nearly, in different documents.

A text is read as its sequence of hashed five-word shingles.  Two passages that are
similar enough have a run of equal shingles in common, and ``common_run`` gives its
least length.  The Cartesian tree over the hashes groups all subsequences of that
length or more by their minimum: one compact window ``(left, center, right)`` stands
for every subsequence that begins in ``[left, center]`` and ends in ``[center,
right]``, and a text of n shingles has about ``2 n / length`` windows.  Equal runs
have equal minima, and half of the run lies before or after the minimum, so texts
meet in lists of windows with an equal phrase there.

Each text of a list is compared, shingle by shingle, with one that stands for all,
the hub.  Two others may have more in common with each other than with the hub.  Then
they share a shingle near the window that the hub does not have there, and they meet
again in the list of that shingle, unless it lies in a passage found already.  Lists
grow shorter each time and end when no two texts share anything else that their hub
lacks, without comparing all with all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dbfleet.llm import words as w
from dbfleet.llm.tables import Steps, stored

_WINDOW = "struct<earlier: bigint, later: bigint, center: int>"
#: All texts of a list with at most this many windows are compared with each other.
_SHORT = 20
_PASSAGE = ["hub", "key", "start", "end", "other_start", "other_end", "similarity", "n_windows"]
_VERIFIED = [*_PASSAGE, "value", "center"]


def common_run(length: int, percent: int, n_words: int) -> int:
    """The longest run of equal shingles that two similar passages of at least
    ``length`` shingles have in common is at least this long.

    With d places where they differ, the shared shingles form d + 1 runs.  Each place
    costs both passages ``n_words - 1`` shingles or more, which ``percent`` limits."""
    if percent >= 100:
        return length
    least = -(-2 * percent * length // (100 + percent))
    runs = [-(-max(least, -(-2 * (n_words - 1) * d * percent // (100 - percent))) // (d + 1)) for d in range(1, length)]
    return max(1, min([length, *runs]))


def compact_windows(hashes: np.ndarray, length: int) -> Iterator[tuple[int, int, int]]:
    """``(left, center, right)`` of every compact window of at least ``length``
    hashes.  Of equal hashes the first is the smallest."""
    if len(hashes) < length:
        return
    place = np.uint64((1 << max(1, len(hashes).bit_length())) - 1)
    packed = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64)
    least, reach = packed, 1
    while reach < length:  # smallest of the next `reach` hashes, then of twice as many
        step = min(reach, length - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    least = least[np.concatenate([[True], least[1:] != least[:-1]])]
    # Only these can be the smallest of a long window, and only they can bound one.
    stack: list[tuple[int, int, int]] = []
    end = len(hashes)
    for value, center in zip([*least.tolist(), -1], [*(least & place).tolist(), end], strict=True):
        left = center
        while stack and stack[-1][0] > value:
            _, first, middle = stack.pop()
            if center - first >= length:
                yield first, middle, center - 1
        left = stack[-1][2] + 1 if stack else 0
        stack.append((value, left, center))


def _read(docs: DataFrame, n_words: int, run: int) -> DataFrame:
    """Each document's key (one for equal word sequences), size and windows, with the
    phrases that end and begin at their centers."""
    half = (run + 1) // 2
    phrase = half + n_words - 1

    def read(batches):
        for batch in batches:
            for at, data, offsets in w.text_groups(batch.column("text")):
                words = w.hash_words(data, offsets, w.WHITE_SPACE)
                runs, first, _ = w.sequences(words, n_words)
                keys, centers, ends = [], [np.zeros(0, np.int64)], [0]
                for i in range(len(offsets) - 1):
                    own = runs[first[i]:first[i + 1]]
                    keys.append(_key(own))
                    centers.append(np.array([c for _, c, _ in compact_windows(own, run)], np.int64))
                    ends.append(ends[-1] + len(centers[-1]))
                center, text = np.concatenate(centers), np.repeat(np.arange(len(keys)), np.diff(ends))
                phrases = []
                for side, begin in enumerate((center - half + 1, center)):
                    inside = (begin >= 0) & (begin + phrase <= np.diff(words.first)[text])
                    found = w.runs_at(words, (words.first[text] + begin)[inside], phrase)
                    values = np.zeros(len(center), np.uint64)
                    values[inside] = w.mix(found + np.uint64(side))
                    phrases.append(pa.array(values.view(np.int64), mask=~inside))
                windows = pa.StructArray.from_arrays([*phrases, pa.array(center.astype(np.int32))],
                                                     names=["earlier", "later", "center"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(keys)), pa.array(keys, pa.int64()),
                     pa.array(np.diff(words.first), pa.int64()),
                     pa.ListArray.from_arrays(np.array(ends, np.int32), windows)],
                    names=["doc_id", "key", "n_words", "windows"])

    return docs.mapInArrow(read, f"doc_id bigint, key bigint, n_words bigint, windows array<{_WINDOW}>")


def _key(runs: np.ndarray) -> int:
    places = np.arange(1, len(runs) + 1, dtype=np.uint64)
    return int(w.mix(w.mix(runs + w.mix(places)).sum(keepdims=True)).view(np.int64)[0])


def _sides(pairs: DataFrame) -> DataFrame:
    """The texts to compare, and whether each is a hub, compared with one, or both."""
    texts = pairs.select("key", F.lit(False).alias("hub_side")).union(pairs.select("hub", F.lit(True)))
    return texts.groupBy("key").agg(F.bool_or("hub_side").alias("is_hub"), (~F.bool_and("hub_side")).alias("has_hub"))


def _sequences(docs: DataFrame, wanted: DataFrame, n_words: int) -> DataFrame:
    """The shingles, in order and as 32-bit values, of the ``wanted`` texts."""
    names = ["key", "is_hub", "has_hub"]

    def read(batches):
        for batch in batches:
            for at, data, offsets in w.text_groups(batch.column("text")):
                runs, first, _ = w.sequences(w.hash_words(data, offsets, w.WHITE_SPACE), n_words)
                rows = batch.select(names).slice(at, len(offsets) - 1)
                own = [runs[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
                same = [_key(r) == k for r, k in zip(own, rows.column("key").to_pylist(), strict=True)]
                found = [r.astype(np.uint32).view(np.int32) for r, s in zip(own, same, strict=True) if s]
                yield pa.RecordBatch.from_arrays([*rows.filter(pa.array(same, pa.bool_())).columns,
                                                  pa.array(found, pa.list_(pa.int32()))], names=[*names, "runs"])

    texts = docs.join(wanted.select(F.col("doc_id").alias("_id"), *names), F.col("doc_id").eqNullSafe(F.col("_id")))
    return texts.select("text", *names).mapInArrow(read, "key bigint, is_hub boolean, has_hub boolean, runs array<int>")


def _best_stretch(shared: np.ndarray, percent: int) -> tuple[int, int]:
    """Where shared shingles outweigh others the most, each other one counting as
    many as a similarity of ``percent`` allows for it."""
    sums = np.zeros(len(shared) + 1, np.int64)
    np.add.accumulate(shared * np.int64(100 + percent) - 2 * percent, out=sums[1:])
    gain = sums - np.minimum.accumulate(sums)
    end = int(gain.argmax())
    return int(sums[:end + 1].argmin()) if end else 0, end


def shared_passages(a: np.ndarray, b: np.ndarray, length: int, percent: int) -> Iterator[tuple[int, int, int, int, float]]:
    """The passages of ``a`` that ``b`` holds as well: their places in both and their
    Jaccard similarity.  Each is long and similar enough, and none overlap in ``a``.

    The best stretches of both are narrowed to each other's shingles until they stay.
    What is left beside them is searched in turn, and so are the parts of stretches
    that are not similar as a whole."""
    ids = np.unique(np.concatenate([a, b]), return_inverse=True)[1]
    a, b, n = ids[:len(a)], ids[len(a):], int(ids.max(initial=-1)) + 1

    def held(runs: np.ndarray) -> np.ndarray:
        out = np.zeros(n, bool)
        out[runs] = True
        return out

    todo = [(0, len(a), 0, len(b))]
    while todo:
        low, high, first, last = todo.pop()
        if min(high - low, last - first) < length:
            continue
        known = held(b[first:last])[a[low:high]]
        if 100 * known.sum() < percent * length:
            continue
        a0, a1 = (low + x for x in _best_stretch(known, percent))
        b0, b1 = first, last
        while True:  # a stretch only changes once the other one has
            before, (b0, b1) = (b0, b1), (b0 + x for x in _best_stretch(held(a[a0:a1])[b[b0:b1]], percent))
            if before == (b0, b1):
                break
            before, (a0, a1) = (a0, a1), (a0 + x for x in _best_stretch(held(b[b0:b1])[a[a0:a1]], percent))
            if before == (a0, a1):
                break
        todo += [(low, a0, first, last), (a1, high, first, last)]
        own, other = held(a[a0:a1]), held(b[b0:b1])
        both, union = int((own & other).sum()), int((own | other).sum())
        if min(a1 - a0, b1 - b0) >= length and 100 * both >= percent * union:
            yield a0, a1, b0, b1, both / union
            continue
        todo += [(a0, a1, first, b0), (a0, a1, b1, last)]
        if len(apart := np.flatnonzero(~other[a[a0:a1]])):
            middle = a0 + int(apart[len(apart) // 2])
            todo += [(a0, middle, b0, b1), (middle + 1, a1, b0, b1)]
        elif len(apart := np.flatnonzero(~own[b[b0:b1]])):
            middle = b0 + int(apart[len(apart) // 2])
            todo += [(a0, a1, b0, middle), (a0, a1, middle + 1, b1)]


def _lacking(a: np.ndarray, b: np.ndarray, found: np.ndarray, values: np.ndarray, centers: np.ndarray,
             others: np.ndarray, reach: int, every: bool) -> tuple[np.ndarray, np.ndarray]:
    """The lists in which windows of ``a`` meet next: one for each shingle near the
    center that is not ``found`` in a passage yet and that ``b`` does not have near
    its own, or for the nearest such on either side.  Returns their values and centers."""
    around = np.arange(-reach, reach + 1)

    def near(runs: np.ndarray, middle: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = middle[:, None] + around
        window, place = np.nonzero((at >= 0) & (at < len(runs)) & wanted[np.clip(at, 0, len(runs) - 1)])
        return window.astype(np.uint64) << np.uint64(32) | runs[at[window, place]].view(np.uint32), place

    own, place = near(a, centers, ~found)
    new = ~np.isin(own, near(b, others, np.ones(len(b), bool))[0])
    own, after = own[new], place[new] > reach
    if every:
        own = np.unique(own)
    else:
        sides = own[~after][::-1], own[after]
        own = np.concatenate([side[np.unique(side >> np.uint64(32), return_index=True)[1]] for side in sides])
    window = (own >> np.uint64(32)).astype(np.int64)
    return w.mix(values[window].view(np.uint64) ^ w.mix(own & np.uint64(0xFFFFFFFF))).view(np.int64), centers[window]


def _verify(n_words: int, length: int, percent: int, every: bool):
    """The passages that each pair shares and, without a hub, the lists in which
    the windows of texts that are in a list with others meet next."""

    def verify(batches):
        for batch in batches:
            out, keys, values, centers = [], [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            hubs, texts = batch.column("hub").to_pylist(), batch.column("key").to_pylist()
            for i, (hub, key) in enumerate(zip(hubs, texts, strict=True)):
                a, b = (batch.column(c)[i].values.to_numpy() for c in ("runs", "hub_runs"))
                value, center, other, more = (x.to_numpy(zero_copy_only=False) for x in batch.column("windows")[i].values.flatten())
                met, inside = np.unique(center), np.zeros(len(a), bool)
                for p in shared_passages(a, b, length, percent):
                    out.append((hub, key, p[0], p[1] + n_words - 1, p[2], p[3] + n_words - 1, p[4],
                                int(np.searchsorted(met, p[1]) - np.searchsorted(met, p[0]))))
                    inside[p[0]:p[1]] = True
                if more.any():
                    new = _lacking(a, b, inside, value[more], center[more], other[more], length, every)
                    values.append(new[0])
                    centers.append(new[1])
                    keys.append(np.full(len(new[0]), key, np.int64))
            columns = list(zip(*out, strict=True)) or [()] * len(_PASSAGE)
            types = [pa.float64() if name == "similarity" else pa.int64() for name in _VERIFIED]
            found = [pa.array(c, t) for c, t in zip(columns, types, strict=False)]
            yield pa.RecordBatch.from_arrays([*found, *(pa.nulls(len(out), pa.int64()) for _ in range(2))], names=_VERIFIED)
            if keys:
                lists = {"key": np.concatenate(keys), "value": np.concatenate(values), "center": np.concatenate(centers)}
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lists[name]) if name in lists else pa.nulls(len(lists["key"]), t)
                     for name, t in zip(_VERIFIED, types, strict=True)], names=_VERIFIED)

    return verify


def _pairs(lists: DataFrame) -> DataFrame:
    """The pairs of texts to compare, with the windows in which they meet.

    Lists of the same windows count as one.  In a short list all texts are paired with
    each other, in a longer one (``more``) with the one that stands for all.  Only the
    windows of the latter keep their list and the hub's center, to meet again."""
    of_more = lambda column: F.when(F.col("more"), F.col(column)).otherwise(0)
    one = Window.partitionBy("value")
    shared = (lists.select("*", F.min("key").over(one).alias("first"), F.max("key").over(one).alias("last"))
              .where("first < last").distinct()
              .select(F.struct(F.xxhash64("key").alias("place"), "key", "center").alias("window"),
                      F.bit_xor(F.xxhash64("key", "center")).over(one).alias("value"),
                      F.min(F.struct(F.xxhash64("key").alias("place"), "key", "center")).over(one).alias("hub"),
                      (F.count("*").over(one) > _SHORT).alias("more")))
    short = (shared.where("not more").groupBy("value").agg(F.collect_set("window").alias("windows"))
             .select("value", F.explode("windows").alias("hub"), "windows")
             .select("value", "hub", F.explode("windows").alias("window"), F.lit(False).alias("more")))
    return (short.union(shared.where("more").select("value", "hub", "window", "more"))
            .where("(hub.place, hub.key) < (window.place, window.key)")
            .groupBy("hub.key", "window.key")
            .agg(F.collect_set(F.struct(of_more("value").alias("value"), "window.center",
                                           of_more("hub.center").alias("hub_center"), "more")).alias("windows"))
            .toDF("hub", "key", "windows"))


def repeated_passages(docs: DataFrame, min_words: int = 50, percent: int = 80, n_words: int = 5,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Passages of at least ``min_words`` words that other documents hold as well.

    Returns one row per document and passage: ``doc_id``, ``start`` and ``end``
    (words, end exclusive), ``other_id`` with ``other_start`` and ``other_end``, a
    document that stands for those that share the passage, ``similarity`` of the
    two passages' shingles and ``n_windows``, how many pairs of windows met in it.
    A document that stands for others may appear as their ``other_id`` only.
    Copies of a whole text are rows against its smallest id and repeat the text's
    other passages.  Texts that are NULL, empty or shorter have none, and passages
    repeated within one text only are not reported.

    A passage begins and ends with shingles that both documents hold.  Documents that
    share a phrase with few others are compared with each of them.  Where many share
    it, two can stay unpaired if one lies there in a passage that it shares with the
    text that stands for all, or if all else that they share is common as well and
    apart from the phrase.
    """
    docs = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    length = min_words - n_words + 1
    steps = Steps()
    texts = steps.stored(_read(docs, n_words, common_run(length, percent, n_words)), "windows")
    members = stored(texts.where(F.col("n_words") >= min_words).select("doc_id", "key", "n_words"), "members")
    first = members.groupBy("key").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies"))

    windows = texts.where(F.col("n_words") >= min_words).select("key", F.inline("windows"))
    lists = windows.select("key", "center", F.explode(F.array("earlier", "later")).alias("value")).where("value is not null")
    pairs = steps.stored(_pairs(lists), "pairs")
    steps.delete(texts)
    wanted = stored(first.join(_sides(pairs), "key").select(F.col("first").alias("doc_id"), "key", "is_hub", "has_hub"), "wanted")
    runs = steps.stored(_sequences(docs, wanted, n_words), "runs")
    schema = ", ".join(f"{name} {'double' if name == 'similarity' else 'bigint'}" for name in _VERIFIED)
    found, compared = None, []
    while found is None or not pairs.isEmpty():
        if found:  # each time fewer texts are compared, and only these are sent
            runs, all_runs = steps.stored(runs.select("key", "runs").join(_sides(pairs), "key"), "runs"), runs
            steps.delete(all_runs)
        hub_runs = runs.where("is_hub").select(F.col("key").alias("hub"), F.col("runs").alias("hub_runs"))
        verified = steps.stored(pairs.join(runs.where("has_hub").select("key", "runs"), "key").join(hub_runs, "hub")
                                .mapInArrow(_verify(n_words, length, percent, found is None), schema), "verified")
        new = stored(verified.where("hub is not null").select(_PASSAGE), "passages")
        found = found.union(new) if found else new
        compared.append(pairs)
        old = reduce(DataFrame.union, (p.select("hub", "key") for p in compared)).distinct().withColumn("old", F.lit(True))
        pairs = steps.stored(_pairs(verified.where("hub is null").select("key", "center", "value"))
                             .join(old, ["hub", "key"], "left").where("old is null or exists(windows, x -> x.more)")
                             .drop("old"), "pairs")
        steps.delete(verified)
    steps.delete(pairs, runs, *compared)
    found = found.groupBy(_PASSAGE[:-1]).agg(F.max("n_windows").alias("n_windows"))

    zero = F.lit(0).cast("bigint")
    near = (found.join(first.select(F.col("key").alias("hub"), F.col("first").alias("other_id")), "hub")
            .join(members, "key").select("doc_id", "start", "end", "other_id", "other_start", "other_end",
                                         "similarity", "n_windows"))
    copies = (members.join(first.where("copies > 1"), "key").where(~F.col("doc_id").eqNullSafe(F.col("first")))
              .select("doc_id", zero.alias("start"), F.col("n_words").alias("end"), F.col("first").alias("other_id"),
                      zero.alias("other_start"), F.col("n_words").alias("other_end"),
                      F.lit(1.0).alias("similarity"), zero.alias("n_windows")))
    return near.union(copies)
