"""Exact similarity join of documents under the Jaccard distance of their word shingles.

Jaccard distance is a metric, so documents can be joined region by region:

1. Documents with equal shingle sets collapse into one set.
2. A set within the distance limit of another shares rare shingles with it.
   Sets without enough shared rare shingles are at a safe distance from all
   others and leave. Among the sets that share a rare shingle, the one with
   the most shared shingles becomes the *pivot*; its region takes every set
   that it can be near to, and sets on a boundary are copied into each region.
   Any two similar sets share a rare shingle and so meet in its pivot's region.
3. Each region joins on its own. Sets with too many shingles that no other set
   of the region has leave; shared shingles of the rest are counted exactly. A
   region above two blocks is split and joined block against block.
4. The links of all regions form one graph; its components are the result.

How rare a shingle is comes from a table of fixed size that counts hashed
shingles over all documents. It orders shingles only, and any order gives the
same result. Shingles and sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.components import connected_components
from tillstar.llm.storage import stored
from tillstar.llm.words import shingles, word_slices

THRESHOLD = 80
COUNTERS = 1 << 18
BLOCK = 1000
#: Rare shingles looked at beyond those that a similar set may lack: a few, and one for so many shingles.
#: The more there are, the more a set must share to stay, so one passage that many documents hold is not enough.
EXTRA, EXTRA_PER = 2, 8
#: Bits of the table that tells which documents the regions may need.
NEEDED_BITS = 1 << 25


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: int = THRESHOLD, block: int = BLOCK
) -> DataFrame:
    """(doc_id long, n_shingles long, component_id long, set_id long) for every document.

    Two documents link when 100 * shared >= ``threshold`` * united shingles.
    A text with fewer than five words is one shingle; a null text or one
    without words has none, links with nothing and is its own component.
    ``set_id`` (null without shingles) is equal for equal shingle sets.
    Ids must be unique and not null; other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    described = stored(texts.mapInArrow(_describe, "doc_id long, n_shingles long, set_id long, counter int, seen long"))
    members = described.filter("counter is null").select("doc_id", "n_shingles", "set_id")
    counts = spark.sparkContext.broadcast(_counters(described))

    rare = texts.mapInArrow(_rare_shingles(counts, threshold), "shingle long, set_id long, n int")
    same = Window.partitionBy("shingle")
    rare = rare.withColumns({"lo": F.min("set_id").over(same), "hi": F.max("set_id").over(same)}).filter("lo <> hi").drop("lo", "hi")
    shared = stored(rare.dropDuplicates(["shingle", "set_id"]))
    near = shared.groupBy("set_id", "n").agg(F.count("*").alias("support"))
    least = F.ceil(F.col("n") * threshold / 100)
    looked_at = F.least(F.col("n"), F.col("n") - least + 1 + EXTRA + F.floor(F.col("n") / EXTRA_PER))
    near = near.filter(F.col("support") >= F.least(least, 1 + EXTRA + F.floor(least / EXTRA_PER)))
    near = near.select("set_id", F.struct(-F.col("support") / looked_at, F.col("set_id")).alias("rank"))
    postings = stored(shared.select("shingle", "set_id", "n").join(near, "set_id"))
    pivots = postings.groupBy("shingle").agg(F.min("rank")["set_id"].alias("region"), F.count("*").alias("size"))
    regions = postings.join(pivots.filter("size > 1"), "shingle").select("region", "set_id").distinct()

    first = members.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    regions = stored(regions.join(first, "set_id"))
    links = stored(_join_regions(regions, _needed(texts, regions), threshold, block))

    named = links.join(first.toDF("set_a", "a"), "set_a").join(first.toDF("set_b", "b"), "set_b").select("a", "b")
    components = connected_components(named).toDF("first_id", "component")
    classes = first.filter("set_id is not null").join(components, F.col("doc_id") == F.col("first_id"), "left")
    classes = classes.select("set_id", F.coalesce("component", "doc_id").alias("component"))
    return members.join(classes, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"), "set_id"
    )


def run_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: each document's shingle count and component."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))


def _set_id(members: np.ndarray) -> int:
    return int((members * np.uint64(0x9E3779B97F4A7C15) ^ (members >> np.uint64(29))).sum() + np.uint64(len(members)))


def _signed(x: int) -> int:
    return x - (1 << 64) if x >= 1 << 63 else x


def _describe(batches):
    """Size and id of each document's shingle set; at the end, how often each counter's shingles were seen."""
    seen = np.zeros(COUNTERS, np.int64)
    done = set()
    for batch in batches:
        sizes, ids = [], []
        for words in word_slices(batch.column(1)):
            runs = shingles(words)
            fresh = []
            for i in range(len(runs)):
                members = np.unique(runs.of(i))
                key = _set_id(members)
                sizes.append(len(members))
                ids.append(_signed(key) if len(members) else None)
                if key not in done:
                    done.add(key)
                    fresh.append(members)
            if fresh:
                seen += np.bincount((np.concatenate(fresh) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        none = pa.nulls(len(sizes), pa.int32()), pa.nulls(len(sizes), pa.int64())
        yield _batch(doc_id=batch.column(0), n_shingles=pa.array(sizes, pa.int64()), set_id=pa.array(ids, pa.int64()), counter=none[0], seen=none[1])
    used = np.flatnonzero(seen)
    none = pa.nulls(len(used), pa.int64())
    yield _batch(doc_id=none, n_shingles=none, set_id=none, counter=pa.array(used.astype(np.int32)), seen=pa.array(seen[used]))


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def _counters(described: DataFrame) -> np.ndarray:
    """The summed counters; their number is fixed, whatever the input's size."""
    rows = described.filter("counter is not null").groupBy("counter").agg(F.sum("seen").alias("seen")).toPandas()
    counts = np.zeros(COUNTERS, np.int64)
    counts[rows["counter"].to_numpy(np.int64)] = rows["seen"].to_numpy(np.int64)
    return counts


def _rare_shingles(counts, threshold: int):
    """Each distinct set's rarest shingles: some more than a similar set may lack, so that similar sets share several."""

    def rare(batches):
        order, done = counts.value, set()
        for batch in batches:
            out, keys, sizes = [], [], []
            for words in word_slices(batch.column(1)):
                runs = shingles(words)
                for i in range(len(runs)):
                    members = np.unique(runs.of(i))
                    key = _set_id(members)
                    if not len(members) or key in done:
                        continue
                    done.add(key)
                    n = len(members)
                    rank = np.lexsort((members, order[(members % np.uint64(COUNTERS)).astype(np.int64)]))
                    chosen = members[rank[: n - -(-n * threshold // 100) + 1 + EXTRA + n // EXTRA_PER]]
                    out.append(chosen)
                    keys.append(_signed(key))
                    sizes.append(n)
            if out:
                times = [len(chosen) for chosen in out]
                yield _batch(
                    shingle=pa.array(np.concatenate(out).view(np.int64)),
                    set_id=pa.array(np.repeat(np.array(keys, np.int64), times)),
                    n=pa.array(np.repeat(np.array(sizes, np.int32), times)),
                )

    return rare


def _needed(texts: DataFrame, regions: DataFrame) -> DataFrame:
    """The texts that the regions need, and few others, so that most texts are never moved.

    Ids are looked up by hash in a bit table of fixed size. It lets some
    other texts pass, more of them the fuller it is; the join drops those.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(NEEDED_BITS))
    rows = regions.select(place.alias("place")).groupBy(F.expr("place div 64").alias("word"))
    rows = rows.agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")).toPandas()
    table = np.zeros(NEEDED_BITS // 64, np.int64)
    table[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    shared = texts.sparkSession.sparkContext.broadcast(table)

    def keep(batches):
        for batch in batches:
            at = batch.column(2).to_numpy()
            yield batch.select([0, 1]).filter(pa.array(shared.value[at // 64] >> (at % 64) & 1 == 1))

    return texts.select("doc_id", "text", place.alias("place")).mapInArrow(keep, "doc_id long, text string")


def _join_regions(regions: DataFrame, texts: DataFrame, threshold: int, block: int) -> DataFrame:
    """Links (set_a, set_b) that connect all similar sets of each region.

    A region of at most two blocks is one group. In a larger one every pair of
    blocks is a group, so a group holds two blocks of sets at most.
    """
    sizes = regions.groupBy("region").agg(F.count("*").alias("size"))
    blocks = F.when(F.col("size") <= 2 * block, 1).otherwise(F.ceil(F.col("size") / block)).cast("int")
    placed = regions.join(sizes, "region").withColumn("blocks", blocks)
    placed = placed.withColumn("own", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select(
        "region", "set_id", "doc_id", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right")
    )

    def join(table: pa.Table) -> pa.Table:
        a, b = _links(table.column("set_id").to_numpy(), _sets(table.column("text")), threshold)
        return pa.table({"set_a": pa.array(a, pa.int64()), "set_b": pa.array(b, pa.int64())})

    groups = placed.join(texts, "doc_id").drop("doc_id").groupBy("region", "left", "right")
    return groups.applyInArrow(join, "set_a long, set_b long").distinct()


def _sets(texts: pa.ChunkedArray) -> list[np.ndarray]:
    """Sorted distinct shingles of each text."""
    slices = (shingles(words) for chunk in texts.chunks for words in word_slices(chunk))
    return [np.unique(runs.of(i)) for runs in slices for i in range(len(runs))]


def _links(ids: np.ndarray, members: list[np.ndarray], threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same sets as all links between the given sets would."""
    sizes = np.array([len(m) for m in members])
    while True:
        # a shingle that no other set here has can't be shared: too many of them keep a set out of every link
        values, place, times = np.unique(np.concatenate(members), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(members)), [len(m) for m in members])
        shared = np.bincount(owner, weights=times[place] > 1, minlength=len(members)).astype(np.int64)
        smallest = np.maximum(sizes.min(), -(-sizes * threshold // 100))
        keep = shared * (100 + threshold) >= threshold * (sizes + smallest)
        if keep.all():
            break
        ids, sizes = ids[keep], sizes[keep]
        members = [m for m, k in zip(members, keep, strict=True) if k]
        if len(ids) < 2:
            return ids[:0], ids[:0]
    if len(ids) < 2:
        return ids[:0], ids[:0]

    both = np.zeros((len(ids), len(ids)), np.float32)
    at = times[place] > 1
    column = (np.cumsum(times > 1) - 1)[place[at]]
    row = owner[at]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = max(1, (1 << 22) // len(ids))
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [low, low + width]))
        has = np.zeros((len(ids), width), np.float32)
        has[row[part], column[part] - low] = 1
        both += has @ has.T
    common = both.astype(np.int64)
    linked = common * (100 + threshold) >= threshold * (sizes[:, None] + sizes[None, :])
    return _spanning(ids, linked)


def _spanning(ids: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One link from each set to the first set of its component."""
    label = np.full(len(ids), -1)
    for start in range(len(ids)):
        if label[start] >= 0:
            continue
        reached = np.zeros(len(ids), bool)
        reached[start] = True
        edge = reached
        while edge.any():
            edge = linked[edge].any(axis=0) & ~reached
            reached |= edge
        label[reached] = start
    away = np.flatnonzero(label != np.arange(len(ids)))
    return ids[away], ids[label[away]]
