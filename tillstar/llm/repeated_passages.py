"""Removal of passages that an earlier document already holds, byte for byte.

Every string of 50 bytes is judged: where it also starts in a document with a
smaller id, its bytes go. Such strings are too many to compare one by one, so
each text is first cut into pieces at anchors. An anchor is the 16-byte run with
the smallest hash among those inside a 50-byte string, so equal strings have
equal anchors, wherever they stand. All strings around one anchor form a piece.

* A piece that an earlier document holds in full goes as a whole.
* A piece whose anchor occurs nowhere else with other surroundings stays.
* Only the rest, mostly where repeated passages begin and end, is sent with its
  bytes and compared string by string, in groups of anchors. Anchors with too
  many surroundings for one task are compared by the hashes of their strings.

Copies within a task are settled there, so a passage that a third of all
documents share sends one row for each batch of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.storage import stored
from tillstar.llm.words import mix, text_slices

LENGTH = 50
ANCHOR = 16
# Pieces with their bytes that are compared in one task, at most twice as many.
GROUP = 100_000
# Texts put together again at a time.
CUT_ROWS = 500

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = mix(np.arange(1000, 1256, dtype=np.uint64))
_LOW = np.uint64(0xFFFFFFFF)


class Strings:
    """Hashes of all byte strings of some text, by running totals."""

    def __init__(self, data: np.ndarray):
        size = len(data) + 1
        factors, inverses = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
        factors[0] = inverses[0] = 1
        self.inverses = np.multiply.accumulate(inverses)
        self.totals = np.zeros(size, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * np.multiply.accumulate(factors)[:-1], out=self.totals[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.totals[end] - self.totals[start]) * self.inverses[start] + (end - start).astype(np.uint64))


def pieces(offsets: np.ndarray, data: np.ndarray) -> dict[str, np.ndarray]:
    """The pieces of consecutive texts: text number, first string's start in it, number of strings, anchor and content hash."""
    starts = np.concatenate([np.arange(a, b - LENGTH + 1) for a, b in zip(offsets[:-1], offsets[1:]) if b - a >= LENGTH] or [np.zeros(0, np.int64)])
    if not len(starts):
        return {name: np.zeros(0, np.int64) for name in ("text", "start", "strings", "anchor", "content")}
    strings = Strings(data)
    at = np.arange(len(data) - ANCHOR + 1)
    runs = strings.hashes(at, at + ANCHOR)
    # The smallest hash wins, then the first place; both are in one number.
    least = (runs & ~_LOW) | at.astype(np.uint64)
    width, wanted = 1, LENGTH - ANCHOR + 1
    while 2 * width <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(least) - (wanted - width)], least[wanted - width :])
    anchors = (least[starts] & _LOW).astype(np.int64)
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    count = np.diff(first, append=len(starts))
    begin = starts[first]
    text = np.searchsorted(offsets, begin, side="right") - 1
    return {"text": text, "start": begin - offsets[text], "strings": count, "anchor": runs[anchors[first]].astype(np.uint32).view(np.int32),
            "content": strings.hashes(begin, begin + count + LENGTH - 1).view(np.int64)}


def _settled(found: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Pieces of a batch with those joined that a smaller id in the batch holds too (``copied``)."""
    order = np.lexsort((found["id"], found["content"]))
    new = np.diff(found["content"][order], prepend=0) != 0
    new[:1] = True
    smallest = found["id"][order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    copied = np.zeros(len(order), bool)
    copied[order] = found["id"][order] > smallest
    ends = found["start"] + found["strings"]
    follows = copied[1:] & copied[:-1] & (found["row"][1:] == found["row"][:-1]) & (found["start"][1:] == ends[:-1])
    heads = np.flatnonzero(np.concatenate([[True], ~follows])) if len(order) else np.zeros(0, np.int64)
    joined = {name: column[heads] for name, column in found.items()}
    joined["strings"] = np.add.reduceat(found["strings"], heads) if len(heads) else found["strings"]
    return {**joined, "copied": copied[heads]}


def _find_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = []
        for first, offsets, data in text_slices(batch.column("text")):
            part = pieces(offsets, data)
            part["row"] = part.pop("text") + first
            parts.append(part)
        found = {name: np.concatenate([p[name] for p in parts]) for name in parts[0]} if parts else {}
        if found and len(found["row"]):
            found["id"], found["version"] = (batch.column(c).to_numpy()[found["row"]] for c in ("id", "version"))
            found = _settled(found)
            names = ["id", "version", "start", "strings", "anchor", "content", "copied"]
            yield pa.RecordBatch.from_arrays([pa.array(found[n], pa.int32() if n in ("start", "strings") else None) for n in names], names)


def _with_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The listed pieces of each text, a row each, with their bytes."""
    for batch in batches:
        for at in range(0, len(batch), CUT_ROWS):
            rows = batch.slice(at, CUT_ROWS)
            lists = rows.column("pieces")
            listed, count = lists.flatten(), lists.value_lengths().to_numpy()
            owner = np.repeat(np.arange(len(rows)), count)
            texts = [text.as_py().encode() for text in rows.column("text")]
            start, strings = listed.field("start").to_numpy(), listed.field("strings").to_numpy()
            content = [texts[i][a : a + n + LENGTH - 1] for i, a, n in zip(owner.tolist(), start.tolist(), strings.tolist())]
            yield pa.RecordBatch.from_arrays([listed.field("anchor"), rows.column("id").take(owner), rows.column("version").take(owner), listed.field("start"),
                                              pa.array(content, pa.binary())], ["anchor", "id", "version", "start", "content"])


def _strings_of(pieces: pa.RecordBatch | pa.Table) -> dict[str, np.ndarray]:
    """Every string of some pieces: the piece's number, the start in its text and the hashes of both halves."""
    contents = pieces.column("content")
    size = np.array([len(c.as_buffer()) for c in contents], np.int64)
    strings = Strings(np.frombuffer(b"".join(c.as_buffer() for c in contents), np.uint8))
    count = size - LENGTH + 1
    piece = np.repeat(np.arange(len(size)), count)
    within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    begin = (np.cumsum(size) - size)[piece] + within
    return {"piece": piece, "start": pieces.column("start").to_numpy()[piece] + within, "left": strings.hashes(begin, begin + LENGTH // 2).view(np.int64),
            "right": strings.hashes(begin + LENGTH // 2, begin + LENGTH).view(np.int64)}


def _compare(pieces: pa.Table) -> pa.Table:
    """The strings that a smaller id in the group holds too."""
    found, ids = _strings_of(pieces), pieces.column("id").to_numpy()
    owner = ids[found["piece"]]
    order = np.lexsort((owner, found["right"], found["left"]))
    left, right = found["left"][order], found["right"][order]
    new = np.concatenate([[True], (left[1:] != left[:-1]) | (right[1:] != right[:-1])])
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    gone = np.sort(order[owner[order] > owner[order][first]])
    # Neighbours of one piece make one mark.
    piece, start = found["piece"][gone], found["start"][gone]
    heads = np.flatnonzero((np.diff(piece, prepend=-1) != 0) | (np.diff(start, prepend=-2) != 1))
    at = piece[heads]
    return pa.table({"id": ids[at], "version": pieces.column("version").to_numpy()[at], "start": pa.array(start[heads], pa.int32()),
                     "strings": pa.array(np.diff(heads, append=len(gone)), pa.int32())})


def _hashed_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = _strings_of(batch)
        owner = found.pop("piece")
        names = ["id", "version", *found]
        columns = [batch.column("id").take(owner), batch.column("version").take(owner), pa.array(found["start"], pa.int32()), pa.array(found["left"]), pa.array(found["right"])]
        yield pa.RecordBatch.from_arrays(columns, names)


def _spans(marks: pa.StructArray) -> list[tuple[int, int]]:
    """The byte ranges that marked strings cover together."""
    start, strings = (marks.field(n).to_numpy().astype(np.int64) for n in ("start", "strings"))
    order = np.argsort(start)
    start, end = start[order], np.maximum.accumulate((start + strings + LENGTH - 1)[order])
    heads = np.flatnonzero(np.concatenate([[True], start[1:] > end[:-1]]))
    return list(zip(start[heads].tolist(), end[np.append(heads[1:], len(end)) - 1].tolist()))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the bytes of their marked strings, and the spans that went."""
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        for at in range(0, len(batch), CUT_ROWS):
            rows = batch.slice(at, CUT_ROWS)
            lengths, removed, left = [], [], []
            for text, marks in zip(rows.column("text"), rows.column("marks")):
                text = text.as_py().encode()
                spans = _spans(marks.values) if marks.is_valid else []
                edges = [0, *[edge for span_ in spans for edge in span_], len(text)]
                lengths.append(len(text))
                removed.append([{"start": a, "end": b} for a, b in spans])
                left.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            columns = [rows.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(removed, span), pa.array(left, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "spans", "kept"])


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", group: int = GROUP) -> DataFrame:
    """(doc_id, n_bytes, spans, kept): every text without the passages that a smaller id holds.

    ``spans`` are the removed byte ranges and ``kept`` the remaining bytes, which
    may end within a character. A null text counts as empty, and texts under 50
    bytes stay whole. A null id counts as the smallest. Rows that share an id
    never take anything from each other. Other columns are ignored.
    """
    number = F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("id")
    texts = docs.select(F.col(id_col).alias("doc_id"), number, F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # Tells rows that share an id apart.
    texts = texts.withColumn("version", F.hash("text"))
    schema = "id long, version int, start int, strings int, anchor int, content long, copied boolean"
    # Both windows below use this one shuffle.
    found = texts.select("id", "version", "text").mapInArrow(_find_pieces, schema).repartition("anchor")
    content = F.when(~F.col("copied"), F.col("content"))
    same, around = Window.partitionBy("anchor", "content"), Window.partitionBy("anchor")
    found = found.select("id", "version", "start", "strings", "anchor", (F.col("copied") | (F.col("id") > F.min("id").over(same))).alias("gone"),
                         (F.min(content).over(around) != F.max(content).over(around)).alias("unsure"))
    found = stored(found.filter("gone or unsure"))

    # One shuffle of the texts serves both joins with them.
    texts = texts.repartition("id", "version")
    unsure = found.filter("not gone")
    crowded = stored(unsure.groupBy("anchor").count().filter(F.col("count") > group).select("anchor"))
    groups = unsure.count() // group + 1
    repeated = _with_text(texts, unsure.join(crowded, "anchor", "left_anti")).groupBy(F.pmod("anchor", F.lit(groups))).applyInArrow(
        _compare, "id long, version int, start int, strings int")
    marks = found.filter("gone").select("id", "version", "start", "strings").union(repeated)
    if crowded.limit(1).count():
        strings = stored(_with_text(texts, unsure.join(crowded, "anchor", "left_semi")).mapInArrow(
            _hashed_strings, "id long, version int, start int, left long, right long"))
        earliest = strings.groupBy("left", "right").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
        marks = marks.union(strings.join(earliest, ["left", "right"]).filter("id > first").select("id", "version", "start", F.lit(1)))

    marks = marks.groupBy("id", "version").agg(F.collect_list(F.struct("start", "strings")).alias("marks"))
    marked = texts.join(marks, ["id", "version"], "left").select("doc_id", "text", "marks")
    kind = docs.schema[id_col].dataType.simpleString()
    return marked.mapInArrow(_cut, f"doc_id {kind}, n_bytes long, spans array<struct<start: int, end: int>>, kept binary")


def _with_text(texts: DataFrame, pieces: DataFrame) -> DataFrame:
    listed = pieces.groupBy("id", "version").agg(F.collect_list(F.struct("anchor", "start", "strings")).alias("pieces"))
    joined = texts.join(listed, ["id", "version"]).select("doc_id", "id", "version", "text", "pieces")
    return joined.mapInArrow(_with_bytes, "anchor int, id long, version int, start int, content binary")


def run_unrepeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the passages of earlier ones."""
    kept = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return kept.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
