"""SentencePiece encoding and decoding, with a parallel scan over giant documents.

A byte-pair segmentation is the one path through a text on which every two neighbouring pieces
stay as they are when encoded together. As max-plus weights, such neighbours score 0 and others
minus infinity. A giant document is cut into chunks. The state at a cut is the piece that holds
the last character before it, and each chunk yields the pairs of states it can link (the finite
entries of its transfer matrix). Matrix products along the document leave one state at each cut,
and then every chunk writes its own pieces independently.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
CHUNK = 65536
CACHE = 300_000
SOME = 500  # rows turned into Python objects at a time


class Encoder:
    """Byte-pair encoding of word-sized units, which pieces never cross, with a cache of units."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        if proto.trainer_spec.model_type != 2 or proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only byte-pair models that leave the text as it is are supported")
        if any(SPACE in p.piece.lstrip(SPACE) for p in proto.pieces):
            raise ValueError("a piece of this model runs on into the next word")
        self.processor = SentencePieceProcessor(model_proto=model)
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type in (1, 4)}
        self.longest = max(map(len, self.ids))
        written = [
            bytes([int(p.piece[3:5], 16)]) if p.type == 6 else b"" if p.type == 3 else p.piece.replace(SPACE, " ").encode()
            for p in proto.pieces
        ]
        self.bytes = pa.array(written, pa.large_binary())
        # A control character keeps the prefix that the processor adds apart from the unit.
        self.before = len(self.processor.encode("\0"))
        self.cache: dict[str, bytes] = {}
        self.neighbours: dict[tuple[str, str], bool] = {}

    def unit(self, text: str) -> list[int]:
        return self.processor.encode("\0" + text)[self.before :]

    def encode(self, text: str) -> bytes:
        """The ids of a text in which spaces are already marked, as 32-bit integers."""
        units = UNIT.findall(text)
        try:
            return b"".join(map(self.cache.__getitem__, units))
        except KeyError:
            pass
        if len(self.cache) > CACHE:
            self.cache.clear()
        new = list({u for u in units if u not in self.cache})
        for u, ids in zip(new, self.processor.encode(["\0" + u for u in new], num_threads=1)):
            self.cache[u] = np.asarray(ids[self.before :], np.int32).tobytes()
        return b"".join(map(self.cache.__getitem__, units))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of lists of ids: one lookup of all their bytes, cut at the lists' ends."""
        ends = np.r_[0, np.cumsum(np.asarray(ids.value_lengths().fill_null(0)))]
        joined = self.bytes.take(ids.flatten())
        places = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset :][ends].tolist()
        data = memoryview(joined.buffers()[2] or b"")
        texts = (str(data[a:b], "utf-8", "replace") for a, b in zip(places, places[1:]))
        return pa.array([t[1:] if t.startswith(" ") else t for t in texts], pa.string())

    def stay(self, a: str, b: str) -> bool:
        """Whether two neighbouring pieces are left as they are when encoded together."""
        if (a, b) not in self.neighbours:
            self.neighbours[a, b] = self.unit(a + b) == self.unit(a) + self.unit(b)
        return self.neighbours[a, b]

    def first_last(self, text: str) -> tuple[str, int]:
        """The first piece of a text and the length of its last one."""
        spans = []
        left = text
        ids = self.unit(text)
        at = 0
        while at < len(ids):
            piece = self.processor.id_to_piece(ids[at])
            if piece in self.ids:
                spans.append(piece)
                at += 1
            else:  # a character outside the vocabulary is written as its bytes
                spans.append(left[0])
                at += len(left[0].encode())
            left = left[len(spans[-1]) :]
        return spans[0], len(spans[-1])


@lru_cache(maxsize=2)
def encoder(model: bytes) -> Encoder:
    return Encoder(model)


def _around(enc: Encoder, text: str, cut: int) -> list[tuple[int, int]]:
    """Every piece (start, end) that holds the character before ``cut``."""
    return [
        (a, b)
        for a in range(max(0, cut - enc.longest), cut)
        for b in range(cut, min(len(text), a + enc.longest) + 1)
        if (text[a:b] in enc.ids and len(enc.unit(text[a:b])) == 1) or b == a + 1
    ]


def links(enc: Encoder, text: str, start: int, end: int, last: bool) -> list[tuple[int, int, int, int]]:
    """Pairs of states at the two cuts of a chunk that a segmentation can pass through.

    ``text`` is the chunk with enough characters on both sides; ``start`` and ``end`` are its cuts.
    """
    entries = _around(enc, text, start) if start else [(0, 0)]
    exits = [x for x in _around(enc, text, end) if not last or x[1] == end]
    inside = [i for i in range(start + 1, end) if text[i] == SPACE != text[i - 1]]
    follows = lambda e, first: e[0] == e[1] or enc.stay(text[e[0] : e[1]], first)
    if inside:
        u, v = inside[0], inside[-1]
        ins = [e for e in entries if e[1] <= u and (e[1] == u or follows(e, enc.first_last(text[e[1] : u])[0]))]
        outs = [x for x in exits if x[0] >= v and enc.first_last(text[v : x[1]])[1] == x[1] - x[0]]
        return [(*e, *x) for e in ins for x in outs]
    found = []
    for e in entries:
        for x in exits:
            if e == x:
                found.append((*e, *x))
            elif e[1] <= x[0]:
                first, size = enc.first_last(text[e[1] : x[1]])
                if size == x[1] - x[0] and follows(e, first):
                    found.append((*e, *x))
    return found


def combine(left: dict, right: dict) -> dict:
    """The max-plus product of two transfer matrices, given as state -> states it is linked to."""
    return {a: {c for b in bs for c in right.get(b, ())} for a, bs in left.items()}


def choose_states(matrices: list[dict]) -> list[tuple]:
    """The state at every cut, first and last included, on the path through all matrices."""
    start = next(iter(matrices[0]))
    forward = [p.get(start, set()) for p in accumulate(matrices, combine)]
    states = [next(iter(forward[-1]))]
    for reached, matrix in zip([{start}, *forward[:-1]][::-1], matrices[::-1]):
        states.append(next(s for s in reached if states[-1] in matrix.get(s, ())))
    return states[::-1]


def _mark(text: str) -> str:
    return SPACE + text.replace(" ", SPACE) if text else ""


def _run(one: Callable, keys: list[str], names: list[str], kinds: list[pa.DataType]):
    """A batch function that keeps ``keys`` and adds the columns that ``one`` makes of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, SOME) for b in batches for i in range(0, b.num_rows, SOME)):
            made = [one(row) for row in batch.to_pylist()]
            yield pa.record_batch(
                [batch.column(k) for k in keys] + [pa.array([m[i] for m in made], t) for i, t in enumerate(kinds)], names=keys + names
            )

    return run


def encode(docs: DataFrame, model: bytes, text: str = "text", chunk: int = CHUNK, place: Column | None = None) -> DataFrame:
    """(doc_id, ids): the piece ids of every document; a null or empty text has none.

    Repeated rows give repeated results. Texts longer than ``chunk`` characters take the scan, so
    the rows' order is lost; a number ``place`` given for each row is returned as a third column.
    """
    number = (F.lit(0) if place is None else place).cast("long").alias("place")
    rows = docs.select("doc_id", number, F.coalesce(F.col(text), F.lit("")).alias("t"))
    ids = pa.list_(pa.int32())
    numbers = lambda data: np.frombuffer(data, np.int32)
    whole = _run(lambda r: (numbers(encoder(model).encode(_mark(r["t"]))),), ["doc_id", "place"], ["ids"], [ids])
    short = rows.where(F.char_length("t") <= chunk).mapInArrow(whole, "doc_id long, place long, ids array<int>")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        side = encoder(model).longest
        longs = [(x, pa.int64()) for x in ("doc_id", "content", "k", "base", "start", "end", "size")]
        schema = pa.schema([*longs, ("t", pa.string())])
        for batch in batches:
            for row in batch.to_pylist():
                s = _mark(row["t"])
                for k, a in enumerate(range(0, len(s), chunk)):
                    before = max(0, a - side)
                    piece = {"base": before, "start": a, "end": min(len(s), a + chunk), "size": len(s), "t": s[before : a + chunk + side]}
                    yield pa.RecordBatch.from_pylist([{x: row[x] for x in ("doc_id", "content")} | {"k": k} | piece], schema)

    def transfer(r: dict) -> tuple:
        b = r["base"]
        found = links(encoder(model), r["t"], r["start"] - b, r["end"] - b, r["end"] == r["size"])
        return ([x + b for pair in found for x in pair],)

    def scan(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("k")
        matrices = []
        for flat in group["links"]:
            matrix: dict = {}
            for a, b, c, d in np.reshape(flat, (-1, 4)).tolist():
                matrix.setdefault((a, b), set()).add((c, d))
            matrices.append(matrix)
        states = choose_states(matrices)
        return group[["doc_id", "content", "k"]].assign(first=[s[1] for s in states[:-1]], last=[s[1] for s in states[1:]])

    def write(r: dict) -> tuple:
        return (numbers(encoder(model).encode(r["t"][r["first"] - r["base"] : r["last"] - r["base"]])),)

    giants = rows.where(F.char_length("t") > chunk).withColumn("content", F.xxhash64("t"))
    places = giants.select(F.col("doc_id").alias("id"), F.col("content").alias("hash"), "place")
    giants = giants.groupBy("doc_id", "content").agg(F.first("t").alias("t"))
    chunks = giants.mapInArrow(
        cut, "doc_id long, content long, k long, base long, start long, end long, size long, t string"
    ).repartition("doc_id", "content", "k")
    key = ["doc_id", "content", "k"]
    matrices = chunks.mapInArrow(_run(transfer, key, ["links"], [pa.list_(pa.int64())]), "doc_id long, content long, k long, links array<long>")
    states = matrices.groupBy("doc_id", "content").applyInPandas(scan, "doc_id long, content long, k long, first long, last long")
    states = states.select(F.struct(*key).alias("at"), "first", "last")
    written = chunks.join(states, F.struct(*key).eqNullSafe(F.col("at"))).drop("at").mapInArrow(
        _run(write, key, ["ids"], [ids]), "doc_id long, content long, k long, ids array<int>"
    )
    parts = F.array_sort(F.collect_list(F.struct("k", "ids")))
    long = written.groupBy("doc_id", "content").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
    long = long.join(places, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("content") == F.col("hash")))
    every = short.select("doc_id", "ids", "place").unionByName(long.select("doc_id", "ids", "place"))
    return every.drop("place") if place is None else every


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids, text): the text that the ids stand for. Null ids give the empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, SOME) for b in batches for i in range(0, b.num_rows, SOME)):
            texts = encoder(model).decode(batch.column("ids"))
            yield pa.record_batch([*batch.columns, texts], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
