"""Find where passages of benchmark items occur in documents.

An item's windows are all its runs of ten words, or its whole text if it has
fewer.  A window occurs only where all its five-word shingles do, so its rarest
shingle is prefix enough: documents are joined with windows on that shingle
alone, at the offset it has in the window and only where the window fits the
document, and then the whole window is compared.  Rarity is counted over the
shingles' occurrences in all documents; shingles of no item are set aside by a
bit table of fixed size while the documents are read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dbfleet.llm import words as w
from dbfleet.llm.tables import stored

#: Words of a window, and of the shingles that find it.
WINDOW, SHINGLE = 10, 5
#: The bit table has this many bits, in 64-bit cells.
BITS = 1 << 24


def _windows(items: DataFrame) -> DataFrame:
    """One row per item and window: its length in words, hash and shingles."""

    def cut(batches):
        for batch in batches:
            for at, data, offsets in w.text_groups(batch.column("text")):
                words = w.hash_words(data, offsets, w.NOT_ALPHANUMERIC)
                ids, lengths, windows, shingles = [], [], [], []
                for i, item in enumerate(batch.column("item_id").slice(at, len(offsets) - 1).to_pylist()):
                    first, last = words.first[i], words.first[i + 1]
                    n = min(WINDOW, last - first)
                    if not n:
                        continue
                    starts = np.arange(first, last - n + 1)
                    inner = starts[:, None] + np.arange(n - min(n, SHINGLE) + 1)
                    shingles += list(w.runs_at(words, inner, min(n, SHINGLE)).view(np.int64))
                    windows += w.runs_at(words, starts, n).view(np.int64).tolist()
                    ids += [item] * len(starts)
                    lengths += [int(n)] * len(starts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.string()), pa.array(lengths, pa.int32()), pa.array(windows, pa.int64()),
                     pa.array(shingles, pa.list_(pa.int64()))], names=["item_id", "length", "window", "shingles"])

    return items.mapInArrow(cut, "item_id string, length int, window bigint, shingles array<bigint>").distinct()


def _bit(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(40)).astype(np.int64)


def _bit_table(windows: DataFrame) -> np.ndarray:
    """Which shingles may belong to a window; at most BITS / 64 cells are collected."""
    bit = F.shiftrightunsigned("shingle", 40)
    cells = (windows.select(F.explode("shingles").alias("shingle"))
             .groupBy((bit / 64).cast("int").alias("cell"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(shiftrightunsigned(shingle, 40) % 64 as int))")).alias("bits"))
             .toPandas())
    table = np.zeros(BITS // 64, np.int64)
    table[cells["cell"].to_numpy(int)] = cells["bits"].to_numpy(np.int64)
    return np.unpackbits(table.view(np.uint8), bitorder="little").astype(bool)


def _scan(docs: DataFrame, known: np.ndarray, lengths: list[int]) -> DataFrame:
    """Read the documents: their words, and each occurrence of a shingle that may
    belong to a window, with the hashes of all windows around it."""
    packed = np.packbits(known)

    def scan(batches):
        known = np.unpackbits(packed).astype(bool)
        for batch in batches:
            for at, data, offsets in w.text_groups(batch.column("text")):
                words = w.hash_words(data, offsets, w.NOT_ALPHANUMERIC)
                n = len(offsets) - 1
                found = []
                for length in lengths:
                    size = min(length, SHINGLE)
                    runs, first, starts = w.sequences(words, size)
                    hit = np.flatnonzero(known[_bit(runs)])
                    doc = np.searchsorted(first, hit, "right") - 1
                    begin = starts[hit][:, None] - np.arange(length - size + 1)
                    fits = (begin >= words.first[doc][:, None]) & (begin + length <= words.first[doc + 1][:, None])
                    around = w.runs_at(words, np.where(fits, begin, 0), length).view(np.int64) if len(hit) else begin
                    found.append((doc, np.full(len(hit), length), starts[hit] - words.first[doc],
                                  runs[hit].view(np.int64), np.where(fits, around, 0)))
                doc = np.concatenate([f[0] for f in found]) if found else np.zeros(0, int)
                order = np.argsort(doc, kind="stable")
                around = pa.array([x for f in found for x in f[4]], pa.list_(pa.int64())).take(pa.array(order))
                columns = [np.concatenate([f[k] for f in found])[order] if found else doc for k in (1, 2, 3)]
                hits = pa.StructArray.from_arrays(
                    [pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int64()),
                     pa.array(columns[2], pa.int64()), around], names=["length", "at", "shingle", "windows"])
                ends = np.searchsorted(doc[order], np.arange(n + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, n), pa.array(np.diff(words.first), pa.int64()),
                     pa.ListArray.from_arrays(ends, hits)], names=["doc_id", "n_words", "hits"])

    return docs.mapInArrow(
        scan, "doc_id bigint, n_words bigint, "
              "hits array<struct<length: int, at: bigint, shingle: bigint, windows: array<bigint>>>")


def benchmark_passages(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Count the words of each document that lie in a benchmark passage.

    Words are runs of ASCII letters (A to Z lower-cased), digits and characters
    beyond ASCII.  Returns one row per input row: ``doc_id``, ``n_words``,
    ``n_hit`` (words inside any occurrence of a window), ``n_items`` and
    ``items`` (ids of the items that have an occurring window, as ascending
    strings), ``contaminated`` (``n_hit > 0``) and ``longest``, the words of the
    longest window that occurs.  A NULL or empty text has no
    words; items without words have no windows; repeated items count once, and an
    item without id marks words but is not listed.  Repeated documents are
    reported one by one.
    """
    docs = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    items = items.select(F.col(item_column).cast("string").alias("item_id"), F.col(item_text_column).alias("text"))
    windows = stored(_windows(items), "windows")
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect())  # 1 to WINDOW
    scanned = stored(_scan(docs, _bit_table(windows), lengths)
                     .withColumn("row", F.monotonically_increasing_id()), "scanned")

    hits = scanned.select("row", F.inline("hits"))
    rarity = hits.groupBy("length", "shingle").agg(F.count("*").alias("n"))
    rarest = (windows.select("length", "window", "shingles").distinct()
              .select("length", "window", F.posexplode("shingles").alias("offset", "shingle"))
              .join(rarity, ["length", "shingle"])
              .groupBy("length", "window").agg(F.min(F.struct("n", "offset", "shingle")).alias("first"))
              .select("length", "window", "first.offset", "first.shingle"))
    found = stored(hits.join(rarest, ["length", "shingle"])
                   .where(F.get("windows", F.col("offset")) == F.col("window"))
                   .select("row", "length", "window", (F.col("at") - F.col("offset")).alias("start")), "found")

    # A window adds the words that no earlier one of its document covers.
    end = F.col("start") + F.col("length")
    before = (Window.partitionBy("row").orderBy("start", "length")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow - 1))
    covered = (found.withColumn("_to", F.coalesce(F.max(end).over(before), F.lit(0)))
               .groupBy("row").agg(F.sum(F.greatest(end - F.greatest("start", "_to"), F.lit(0))).alias("n_hit")))
    named = (found.select("row", "length", "window").distinct()
             .join(windows.select("length", "window", "item_id"), ["length", "window"])
             .groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("items"), F.max("length").alias("longest")))
    none = F.array().cast("array<string>")
    return (scanned.select("row", "doc_id", "n_words").join(covered, "row", "left").join(named, "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("bigint").alias("n_items"),
                    F.coalesce("items", none).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"),
                    F.coalesce("longest", F.lit(0)).alias("longest")))
