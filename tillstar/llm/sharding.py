"""Contiguous shards of nearly equal byte size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.running import with_running_totals

SHARDS = 8


def balanced_shards(docs: DataFrame, shards: int = SHARDS, order_by: tuple[str, ...] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """The ``order_by`` columns with size, text_crc32, shard and slot of every row.

    A row's size is its text's UTF-8 bytes plus one; a null text counts as an
    empty one. In the given order, the running size up to a row's middle decides
    its shard, so shards follow each other without overlap and each misses the
    equal share by less than one row. ``slot`` numbers a shard's rows from 0.
    ``order_by`` must tell rows apart. Other columns are ignored, and a single
    row larger than a share can leave a shard empty.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    sized = docs.select(
        *order_by, (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = with_running_totals(sized, list(order_by), {"before": F.col("size"), "row": F.lit(1).cast("long")})
    whole = sized.agg(F.sum("size").alias("whole"))
    middle = F.expr(f"(2 * before + size) * {shards} div (2 * whole)")
    placed = placed.join(F.broadcast(whole)).withColumn("shard", F.least(middle, F.lit(shards - 1)).cast("int"))
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        *order_by, "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot")
    )


def run_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` in eight shards of equal bytes, cut in doc_id order."""
    shards = balanced_shards(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
