"""Interleave sources so that every stretch of the result holds them in their target shares.

Each source is cut into blocks of equal bytes. A block is a unit of work with a
window in time: the n-th block of a source with share w is released at n / w
and due at (n + 1) / w. Serving the released block with the earliest deadline in
every slot keeps each source within one block of its share at any point, however
long the run. When a source runs out, the others divide its share among
themselves in their proportions, and their windows move up accordingly.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.running import with_running_totals

BLOCK_BYTES = 1 << 16


def block_schedule(weights: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(source, block) served in each slot, for sources with positive weights and so many blocks each."""
    source = np.repeat(np.arange(len(blocks)), blocks)
    block = np.arange(len(source)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    # At time v, source i has had min(blocks[i], v * weights[i]) of its blocks; all together make the slot.
    ends = blocks / weights
    order = np.argsort(ends)
    ended = np.concatenate([[0], np.cumsum(blocks[order])])
    active = np.concatenate([np.cumsum(weights[order][::-1])[::-1], [0.0]])

    def slot_at(time):
        gone = np.searchsorted(ends[order], time)
        return np.round(ended[gone] + time * active[gone], 6)

    release = np.floor(slot_at(block / weights[source])).astype(np.int64)
    due = np.ceil(slot_at((block + 1) / weights[source])).astype(np.int64)
    coming = np.argsort(release, kind="stable")
    releases, dues = release[coming].tolist(), due[coming].tolist()
    waiting, served, after = [], [], 0
    for slot in range(len(coming)):
        while after < len(coming) and (releases[after] <= slot or not waiting):
            heappush(waiting, (dues[after], after))
            after += 1
        served.append(heappop(waiting)[1])
    served = coming[np.array(served, np.int64)]
    return source[served], block[served]


def _bytes(text_col: str):
    return (F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)) + 1).cast("long")


def softened_weights(docs: DataFrame, source_col: str = "source", text_col: str = "text", power: float = 0.5) -> DataFrame:
    """(source, weight): each source's bytes to the given power, so that small sources gain on large ones."""
    return docs.groupBy(F.col(source_col).cast("string").alias("source")).agg(F.pow(F.sum(_bytes(text_col)), F.lit(power)).alias("weight"))


def mixed_order(
    docs: DataFrame,
    weights: DataFrame,
    order_by: tuple[str, ...] = ("doc_id",),
    source_col: str = "source",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The ``order_by`` columns with source, share, block and slot of every row; reading by slot, then ``order_by``, gives the mixture.

    ``weights`` (source, weight) has one row for each source. Every row keeps
    its place once: when a source runs out, the others go on in the same
    proportions. A null source is a source of its own. Rows of a source without
    a positive weight get the null slot and share, for the caller to place.
    ``order_by`` must tell rows apart; a null text counts as an empty one.
    """
    spark = docs.sparkSession
    rows = docs.select(*order_by, F.col(source_col).cast("string").alias("_source"), _bytes(text_col).alias("_size"))
    sizes = rows.groupBy("_source").agg(F.sum("_size").alias("size"))
    sizes = sizes.join(weights.filter("weight > 0"), F.col("_source").eqNullSafe(F.col("source"))).orderBy("source").toPandas()
    weight = sizes["weight"].to_numpy(np.float64)
    served, block = block_schedule(weight, -(-sizes["size"].to_numpy(np.int64) // block_bytes))
    names = pa.array(sizes["source"], pa.string(), from_pandas=True)
    columns = {"source": names.take(pa.array(served)), "share": (weight / weight.sum())[served], "_block": block, "slot": np.arange(len(block))}
    schedule = spark.createDataFrame(pa.table(columns), "source string, share double, _block long, slot long")

    rows = with_running_totals(rows, list(order_by), {"_before": F.col("_size")}, group_by="_source")
    rows = rows.withColumn("block", F.expr(f"_before div {block_bytes}"))
    same = F.col("_source").eqNullSafe(F.col("source")) & (F.col("block") == F.col("_block"))
    return rows.join(schedule, same, "left").select(*order_by, F.col("_source").alias("source"), "share", "block", "slot")


def run_source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mixture whose sources weigh the square root of their bytes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    mixed = mixed_order(docs, softened_weights(docs))
    return with_running_totals(mixed, ["slot", "doc_id"], {"position": F.lit(1).cast("long")})
