"""Groups of documents whose word-shingle sets have a high Jaccard similarity.

The join is exact and treats sets by their size.  Under one order of all
shingles, rare ones first, two similar sets share at least two shingles within the
first ``n - needed + 2`` of each.  Sets below a boundary size publish every pair of
those shingles and meet where a whole pair is shared.  Larger sets are divided by
the value of their shingles into more parts than similar sets can differ in, so
that some part is the same in both; they publish their largest parts, whose
inverted lists are scanned.  A part holds several shingles, so few sets that are
not similar meet.  The boundary is where publishing pairs would start to cost more
than scanning lists, from the sizes and shingle frequencies of the whole corpus.

Frequencies come from a table of counters of fixed size, filled from every
document, so only the order depends on them and no pair is lost to their error.
Equal sets are joined once.  In each list all sets are paired with the smallest
one, the hub, only; sets that are not similar to their hub are then compared
with the hub's other partners, in blocks of bounded size.  An outline of each set,
how many shingles fall into each of 128 classes, bounds what two sets can share,
so that whole sets are only read where they may be similar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbfleet.llm import words as w
from dbfleet.llm.tables import connected_components, small_batches, stored

#: Counters per row of the frequency table, which has two rows.
CELLS = 1 << 17
#: Set sizes that are counted one by one to choose the boundary.
SIZES = 1 << 12
#: The counters travel in parts of this many.
PART = 1 << 12
#: Sets of a hub that are compared with each other in one block.
BLOCK = 256
#: Classes of an outline.
CLASSES = 128


def _needed(n, percent: int):
    """Fewest shingles that a set of ``n`` shares with any similar set."""
    return -(-n * percent // 100)


def _apart(a, b, percent: int):
    """Most shingles that are in one only of two similar sets of these sizes."""
    return (a + b) * (100 - percent) // (100 + percent)


def _cells(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return ((shingles >> np.uint64(47)).astype(np.int64),
            CELLS + ((shingles >> np.uint64(20)) & np.uint64(CELLS - 1)).astype(np.int64))


def _sets(batch: pa.RecordBatch, text: str, n_words: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    for at, data, offsets in w.text_groups(batch.column(text)):
        yield at, w.shingle_sets(w.hash_words(data, offsets, w.WHITE_SPACE), n_words)


def _corpus_counts(docs: DataFrame, n_words: int) -> np.ndarray:
    """Counters of all shingles of all documents, then of all set sizes."""

    def count(batches):
        total = np.zeros(2 * CELLS + SIZES, np.int64)
        for batch in batches:
            for _, sets in _sets(batch, "text", n_words):
                for cells in _cells(np.concatenate(sets)):
                    total[:2 * CELLS] += np.bincount(cells, minlength=2 * CELLS)
                total[2 * CELLS:] += np.bincount([min(len(s), SIZES - 1) for s in sets], minlength=SIZES)
        parts = total.reshape(-1, PART)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(parts)), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())],
            names=["part", "counts"])

    def add(part: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(c, np.int64) for c in part["counts"]], axis=0)
        return pd.DataFrame({"part": part["part"].iloc[:1], "counts": [total.tobytes()]})

    schema = "part int, counts binary"
    parts = docs.select("text").mapInArrow(count, schema).withColumn("some", F.spark_partition_id() % 64)
    rows = (parts.groupBy("part", "some").applyInPandas(add, schema)
            .groupBy("part").applyInPandas(add, schema).collect())  # as many rows as there are parts
    total = np.zeros(((2 * CELLS + SIZES) // PART, PART), np.int64)
    for row in rows:
        total[row["part"]] = np.frombuffer(row["counts"], np.int64)
    return total.ravel()


def _usual(counts: np.ndarray) -> float:
    """Counters up to this value differ by chance: five standard deviations."""
    return counts.mean() + 5 * np.sqrt(counts.mean()) + 1


def _levels(counts: np.ndarray) -> np.ndarray:
    """How far each counter stands above the usual, in doublings."""
    mean, usual = counts.mean(), _usual(counts)
    return np.ceil(np.log2(np.maximum((counts - mean) / (usual - mean), 1))).astype(np.int8)


def _boundary(sizes: np.ndarray, counts: np.ndarray, percent: int) -> int:
    """Set size from which scanning lists costs less than publishing pairs."""
    total = counts.sum()
    usual = counts[counts <= _usual(counts)].astype(float)
    # Mean entries of a list: what the counters' spread exceeds pure chance by.
    entries = 2 + max(0.0, usual.var() / max(usual.mean(), 1e-9) - 1) if total else 2
    n = np.arange(SIZES)
    prefix = n - _needed(n, percent) + 1
    parts = _apart(n, 100 * n // percent, percent) + 1
    pairs, lists = sizes * prefix * (prefix + 1) / 2, sizes * parts * entries
    return int(np.argmin(np.concatenate([[0], np.cumsum(pairs)]) + np.concatenate([np.cumsum(lists[::-1])[::-1], [0]])))


def _parts(shingles: np.ndarray, percent: int) -> Iterator[np.ndarray]:
    """One value for each part that a set publishes, its shingles given ascending.

    Two sets meet in the division made for the larger one's size, which is the same
    for all sizes between two powers of two.  They differ in at most ``_apart``
    parts, so the first part that they have in common, larger parts first, is among
    the first ``_apart + 1`` of each."""
    n = len(shingles)
    largest = 100 * n // percent
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(w.mix(shingles))])
    for bits in range(n.bit_length(), largest.bit_length() + 1):
        top = (1 << bits) - 1
        most = _apart(top, top, percent)
        count = most + 1 + most // 6  # some more, so that small parts need not be published
        part = ((shingles >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)
        ends = np.searchsorted(part, np.arange(count + 1))
        first = np.argsort(-np.diff(ends), kind="stable")[:_apart(n, min(largest, top), percent) + 1]
        yield w.mix(sums[ends[first + 1]] - sums[ends[first]] + w.mix((first + (bits << 40)).astype(np.uint64)))


def _signatures(shingles: np.ndarray, ordered: np.ndarray, percent: int, boundary: int) -> np.ndarray:
    """What a set publishes, its shingles given ascending and rare ones first."""
    n = len(ordered)
    prefix = n - _needed(n, percent) + 1
    if n < 2 or _needed(n, percent) == n and 100 * n < percent * (n + 1):
        return ordered[:0]  # only an equal set is similar
    out = []
    if n < boundary:
        front = ordered[:prefix + 1]
        i, j = np.triu_indices(len(front), 1)
        out.append(w.mix(front[i] * np.uint64(3) + w.mix(front[j])))
    if 100 * n >= percent * boundary:
        out += _parts(shingles, percent)
    return np.concatenate(out)


def _key(shingles: np.ndarray) -> int:
    """One value for equal sets."""
    return int(w.mix(w.mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(keepdims=True)).view(np.int64)[0])


def _outline(shingles: np.ndarray) -> bytes:
    """Shingles per class, as bytes; 255 stands for that many or more."""
    counts = np.bincount((shingles & np.uint64(CLASSES - 1)).astype(np.int64), minlength=CLASSES)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _outlines(column) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(-1, CLASSES)


def _may_share(a: np.ndarray, b: np.ndarray, a_size: np.ndarray, b_size: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets with these outlines and sizes may be similar."""
    least = np.minimum(a, b)
    shared = np.where((least == 255).any(axis=-1), np.minimum(a_size, b_size), least.sum(axis=-1, dtype=np.int64))
    return 100 * shared >= percent * (a_size + b_size - shared)


def _published(docs: DataFrame, n_words: int, percent: int) -> DataFrame:
    counts = _corpus_counts(docs, n_words)
    levels = _levels(counts[:CELLS]), _levels(counts[CELLS:2 * CELLS])
    boundary = _boundary(counts[2 * CELLS:], counts[:CELLS], percent)

    def publish(batches):
        for batch in batches:
            for at, sets in _sets(batch, "text", n_words):
                signs, keys = [], []
                for s in sets:
                    a, b = _cells(s)
                    order = np.argsort(np.minimum(levels[0][a], levels[1][b - CELLS]), kind="stable")
                    signs.append(_signatures(s, s[order], percent, boundary))
                    keys.append(_key(s) if len(s) else None)
                ends = np.concatenate([[0], np.cumsum([len(s) for s in signs])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(keys, pa.int64()), pa.array([_outline(s) for s in sets], pa.binary()),
                     pa.ListArray.from_arrays(ends, np.concatenate(signs).view(np.int64))],
                    names=["doc_id", "n_shingles", "key", "outline", "signs"])

    return docs.mapInArrow(publish, "doc_id bigint, n_shingles bigint, key bigint, outline binary, signs array<bigint>")


def _shingles_of(docs: DataFrame, wanted: DataFrame, n_words: int) -> DataFrame:
    """The shingle sets with the ``wanted`` keys, read from one document each."""

    def sets(batches):
        for batch in batches:
            for at, found in _sets(batch, "text", n_words):
                keys = batch.column("key").slice(at, len(found)).to_pylist()
                held = [(k, s) for k, s in zip(keys, found, strict=True) if len(s) and _key(s) == k]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k for k, _ in held], pa.int64()),
                     pa.array([s.view(np.int64) for _, s in held], pa.list_(pa.int64()))], names=["key", "shingles"])

    texts = docs.join(wanted.select(F.col("doc_id").alias("_id"), "key"), F.col("doc_id").eqNullSafe(F.col("_id")))
    return texts.select("text", "key").mapInArrow(sets, "key bigint, shingles array<bigint>")


def _may_be_similar(percent: int):
    """Keep the pairs of outlines whose sets may share enough."""

    def keep(batches):
        for batch in batches:
            a, b = (_outlines(batch.column(c).to_pylist()) for c in ("outline", "hub_outline"))
            mask = _may_share(a, b, batch.column("n").to_numpy(), batch.column("hub_n").to_numpy(), percent)
            yield pa.RecordBatch.from_arrays([batch.column(c).filter(pa.array(mask)) for c in ("hub", "key")],
                                             names=["hub", "key"])

    return keep


def _by_blocks(members: DataFrame, compare, schema: str) -> DataFrame:
    """Apply ``compare`` to blocks that bring each hub's sets that are not linked
    with it (``probe``) together with all its sets.

    ``members`` has hub, key, linked, n and value.  A block holds about ``BLOCK`` sets of
    either side; small blocks share a call."""
    groups = (members.groupBy("hub").agg(F.count("*").alias("all"), F.count_if(~F.col("linked")).alias("apart"))
              .where("apart > 0 and all > 1")
              .select("hub", F.ceil(F.col("apart") / BLOCK).alias("rows"), F.ceil(F.col("all") / BLOCK).alias("cols")))
    own = members.join(groups, "hub")
    side = lambda n: F.pmod(F.xxhash64("key"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    probes = own.where(~F.col("linked")).select("hub", "key", "n", "value", F.lit(True).alias("probe"),
                                                side("rows").alias("row"), every("cols").alias("col"))
    targets = own.select("hub", "key", "n", "value", F.lit(False).alias("probe"),
                         every("rows").alias("row"), side("cols").alias("col"))

    def call(rows: pd.DataFrame) -> pd.DataFrame:
        found = [x for _, part in rows.groupby(["hub", "row", "col"], sort=False)
                 if part["probe"].any() and not part["probe"].all() for x in compare(part)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    n_calls = max(1, members.count() // (2 * BLOCK))
    return (probes.union(targets).withColumn("call", F.pmod(F.xxhash64("hub", "row", "col"), F.lit(n_calls)))
            .groupBy("call").applyInPandas(call, schema))


def _block_partners(percent: int):
    """The sets of a block that may be similar to another one, with their hub."""

    def partners(rows: pd.DataFrame) -> Iterator[tuple[int, int]]:
        probe, sizes = rows["probe"].to_numpy(), rows["n"].to_numpy()
        keys, outlines = rows["key"].to_numpy(), _outlines(rows["value"])
        targets, target_keys, target_sizes = outlines[~probe], keys[~probe], sizes[~probe]
        found = set()
        for key, outline, size in zip(keys[probe], outlines[probe], sizes[probe], strict=True):
            similar = target_keys[_may_share(targets, outline, target_sizes, size, percent)]
            if len(similar) > 1 or len(similar) and similar[0] != key:  # each probe is among the targets of one block
                found.update(similar.tolist(), [int(key)])
        hub = int(rows["hub"].iloc[0])
        yield from ((hub, key) for key in found)

    return partners


def _block_links(percent: int):
    """Links that join the similar sets of a block, at most one fewer than it has sets."""

    def links(rows: pd.DataFrame) -> Iterator[tuple[int, int]]:
        targets = rows[~rows["probe"]]
        sizes = targets["value"].map(len).to_numpy()
        keys = targets["key"].to_numpy()
        values = np.concatenate(targets["value"].to_list())
        order = np.argsort(values, kind="stable")
        values, owner = values[order], np.repeat(np.arange(len(sizes)), sizes)[order]
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while parent.setdefault(x, x) != x:
                parent[x] = x = parent[parent[x]]
            return x

        for key, shingles in rows.loc[rows["probe"], ["key", "value"]].itertuples(index=False):
            low, high = np.searchsorted(values, shingles), np.searchsorted(values, shingles, "right")
            at = np.repeat(low - np.concatenate([[0], np.cumsum(high - low)[:-1]]), high - low)
            shared = np.bincount(owner[at + np.arange(len(at))], minlength=len(sizes))
            for other in keys[100 * shared >= percent * (sizes + len(shingles) - shared)]:
                if (a := root(int(key))) != (b := root(int(other))):
                    parent[a] = b
                    yield int(key), int(other)

    return links


def similar_links(docs: DataFrame, published: DataFrame, n_words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between set keys that connect all similar sets."""
    postings = published.select(F.explode("signs").alias("sign"), "key")
    hubs = (postings.groupBy("sign").agg(F.min("key").alias("hub"), F.max("key").alias("last"))
            .where("hub < last").select("sign", "hub"))  # lists with a single set, however often it occurs, link nothing
    stars = stored(postings.join(hubs, "sign").where("key != hub").select("hub", "key").distinct(), "stars")
    used = stars.select("key").union(stars.select("hub")).distinct()
    sets = stored(published.join(used, "key").groupBy("key")
                  .agg(F.min("doc_id").alias("doc_id"), F.first("outline").alias("outline"),
                       F.first("n_shingles").alias("n")), "outlines")

    def whole(pairs: DataFrame) -> DataFrame:
        keys = pairs.select("key").union(pairs.select("hub")).distinct()
        return stored(_shingles_of(docs, stored(sets.join(keys, "key").select("key", "doc_id"), "wanted"), n_words), "sets")

    def of_hub(sets: DataFrame, *columns: str) -> DataFrame:
        return sets.select(F.col("key").alias("hub"), *[F.col(c).alias(f"hub_{c}") for c in columns])

    likely = stored(stars.join(sets, "key").join(of_hub(sets, "outline", "n"), "hub")
                    .select("hub", "key", "n", "outline", "hub_n", "hub_outline")
                    .mapInArrow(_may_be_similar(percent), "hub bigint, key bigint"), "likely")
    shingles = whole(likely)
    shared = F.size(F.array_intersect("shingles", "hub_shingles"))
    linked = stored(likely.join(shingles, "key").join(of_hub(shingles, "shingles"), "hub")
                    .where(100 * shared >= percent * (F.size("shingles") + F.size("hub_shingles") - shared))
                    .select("hub", "key").distinct(), "linked")

    # A set similar to its hub is connected already; the others meet all partners of the hub.
    members = stars.join(linked.withColumn("linked", F.lit(True)), ["hub", "key"], "left").select(
        "hub", "key", F.coalesce("linked", F.lit(False)).alias("linked"))
    partners = stored(_by_blocks(members.join(sets, "key").select("hub", "key", "linked", "n", F.col("outline").alias("value")),
                                 _block_partners(percent), "a bigint, b bigint")
                      .select(F.col("a").alias("hub"), F.col("b").alias("key")).distinct(), "partners")
    close = members.join(partners, ["hub", "key"]).join(whole(partners), "key").select(
        "hub", "key", "linked", F.size("shingles").cast("bigint").alias("n"), F.col("shingles").alias("value"))
    more = _by_blocks(close, _block_links(percent), "a bigint, b bigint")
    return linked.select(F.col("hub").alias("a"), F.col("key").alias("b")).union(more)


def near_duplicate_groups(docs: DataFrame, n_words: int = 5, percent: int = 80,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Put each document into the group of all documents it is linked with.

    Words are what stands between ASCII white space, A to Z lower-cased.  A
    document's set holds its distinct ``n_words``-word shingles, or its whole word
    sequence if it has fewer words.  Two documents are linked when their sets'
    Jaccard similarity is at least ``percent`` in a hundred; groups are the
    connected components of all links.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (the set's size) and
    ``component_id``, the smallest id in the group.  A NULL or empty text has no
    shingles and is linked with nothing.  Repeated rows are documents of their
    own and share a group.  A NULL id is never a group's smallest unless all are.
    ``percent`` must be above 50.
    """
    if percent <= 50:
        raise ValueError("similar sets share more than half of their shingles")
    docs = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    with small_batches(docs.sparkSession):
        published = stored(_published(docs, n_words, percent), "published")
        labels = connected_components(similar_links(docs, published, n_words, percent))
    ids = published.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("first"))
    grouped = (ids.join(labels.withColumnRenamed("node", "key"), "key", "left")
               .withColumn("component", F.coalesce("component", "key")))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    by_key = grouped.join(smallest, "component").select("key", "component_id")
    return (published.select("doc_id", "n_shingles", "key").join(by_key, "key", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
                    .alias("component_id")))
