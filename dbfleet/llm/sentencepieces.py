"""Encode and decode texts with a merge-type SentencePiece vocabulary.

A text is cut before each run of spaces, which no piece of such a vocabulary
crosses.  Within a part, all adjacent pairs of symbols that form a piece wait on
an agenda ordered by the piece's score, leftmost first among equals; the best
pair is merged and its new neighbours join the agenda until none is left.  Parts
recur, so each task remembers those it has encoded.  The parts that an Arrow
batch brings anew are also given to the sentencepiece library, and a difference
stops the job.
"""

from __future__ import annotations

import re
import struct
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Parts that a task remembers at most, and the longest part worth remembering.
REMEMBERED, LONGEST = 300_000, 40
#: Texts that are encoded before their parts are checked.
CHECKED = 1_000

_PARTS = re.compile(f"{SPACE}+[^{SPACE}]*")


class Pieces(dict):
    """The encoding of each part seen lately, as packed 32-bit ids."""

    def __init__(self, model: bytes):
        super().__init__()
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = self.library.get_piece_size()
        names = [self.library.id_to_piece(i) for i in range(n)]
        special = [self.library.is_control(i) or self.library.is_unknown(i) for i in range(n)]
        plain = [i for i in range(n) if not special[i] and not self.library.is_byte(i)]
        self.ids = {names[i]: i for i in plain}
        self.costs = {names[i]: -self.library.get_score(i) for i in plain}
        self.byte_ids = {int(names[i][3:5], 16): i for i in range(n) if self.library.is_byte(i)}
        self.unknown = self.library.unk_id()
        self.surfaces = [b"" if special[i] else names[i].replace(SPACE, " ").encode() for i in range(n)]
        self.surfaces[self.unknown] = " ⁇ ".encode()
        for value, i in self.byte_ids.items():
            self.surfaces[i] = bytes([value])
        if any(SPACE in x.lstrip(SPACE) for x in self.ids) or self.library.normalize("ﬁ  A ") != "▁ﬁ▁▁A▁":
            raise ValueError("the vocabulary has pieces across spaces, or normalizes its texts")
        self.new: list[str] = []

    def merged(self, part: str) -> list[int]:
        """Encode one part by merging pairs in the order of their scores."""
        costs = self.costs
        symbols: list[str] = list(part)
        before, after = list(range(-1, len(part) - 1)), list(range(1, len(part) + 1))
        agenda = [(costs[pair], i, pair) for i in range(len(part) - 1)
                  if (pair := symbols[i] + symbols[i + 1]) in costs]
        heapify(agenda)
        end = len(part)
        while agenda:
            _, i, pair = heappop(agenda)
            j = after[i]
            if not symbols[i] or j == end or symbols[i] + symbols[j] != pair:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = pair, ""
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (pair := symbols[i] + symbols[k]) in costs:
                    heappush(agenda, (costs[pair], i, pair))
            if (h := before[i]) >= 0 and (pair := symbols[h] + symbols[i]) in costs:
                heappush(agenda, (costs[pair], h, pair))
        out: list[int] = []
        for symbol in symbols:
            if symbol in self.ids:
                out.append(self.ids[symbol])
            elif symbol:
                out += [self.byte_ids.get(x, self.unknown) for x in symbol.encode()] if self.byte_ids else [self.unknown]
        return out

    def __missing__(self, part: str) -> bytes:
        ids = self.merged(part)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(part) <= LONGEST:
            self[part] = packed
        if part != SPACE:  # alone, the library takes it for an empty text
            self.new.append(part)
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, packed."""
        if not text:
            return b""
        return b"".join(map(self.__getitem__, _PARTS.findall(SPACE + text.replace(" ", SPACE))))

    def check(self) -> None:
        """Compare the parts encoded since the last call with the library."""
        for part, ids in zip(self.new, self.library.encode([x[1:] for x in self.new], num_threads=1), strict=True):
            mine = self.get(part) or struct.pack(f"<{len(m := self.merged(part))}I", *m)
            if mine != struct.pack(f"<{len(ids)}I", *ids):
                raise ValueError(f"encoded otherwise than by the library: {part[:100]!r}")
        self.new.clear()
        if len(self) > REMEMBERED:
            self.clear()

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; the space put before each text is taken off."""
        text = b"".join(map(self.surfaces.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return text.decode(errors="replace").removeprefix(" ")


_loaded: dict[bytes, Pieces] = {}


def _pieces(model: bytes) -> Pieces:
    if model not in _loaded:
        _loaded[model] = Pieces(model)
    return _loaded[model]


def read_model(path: str) -> bytes:
    """The content of a model file on the machine that plans the job; the job
    carries it to the executors."""
    with open(path, "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, model: bytes, text_column: str = "text", out: str = "ids",
                 decoded: str | None = None) -> DataFrame:
    """Add ``out``, the ids of each text between the begin and end ids, packed as
    little-endian unsigned 32-bit integers, and ``decoded``, if named, the text that
    these ids stand for, from the same pass.

    All rows and other columns stay, except those already named so, which are
    replaced.  A NULL text counts as empty and gives the begin and end ids."""

    def encode(batches):
        pieces = _pieces(model)
        begin, end = (struct.pack("<I", i) for i in (pieces.library.bos_id(), pieces.library.eos_id()))
        for batch in (b.slice(i, CHECKED) for b in batches for i in range(0, len(b), CHECKED)):
            ids = [begin + pieces.encode(text.as_py() or "") + end for text in batch.column(text_column)]
            pieces.check()
            columns = {name: batch.column(name) for name in batch.schema.names} | {out: pa.array(ids, pa.binary())}
            if decoded:
                columns[decoded] = pa.array(map(pieces.decode, ids), pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    kept = docs.drop(out, *[decoded] * bool(decoded))
    added = {out: F.lit(None).cast("binary")} | ({decoded: F.lit(None).cast("string")} if decoded else {})
    return kept.mapInArrow(encode, kept.withColumns(added).schema)


def decode_ids(docs: DataFrame, model: bytes, ids_column: str = "ids", out: str = "decoded") -> DataFrame:
    """Add ``out``, the text that packed ids stand for; NULL ids give NULL."""

    def decode(batches):
        pieces = _pieces(model)
        for batch in batches:
            texts = [None if (x := ids.as_py()) is None else pieces.decode(x) for ids in batch.column(ids_column)]
            columns = {name: batch.column(name) for name in batch.schema.names} | {out: pa.array(texts, pa.string())}
            yield pa.RecordBatch.from_pydict(columns)

    kept = docs.drop(out)
    return kept.mapInArrow(decode, kept.withColumn(out, F.lit(None).cast("string")).schema)
