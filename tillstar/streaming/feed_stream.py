"""Maintaining the store dimension from the change feed read as a stream.

Changes arrive in feed order, which is not ``changed_at`` order: a change
can arrive days after later-dated ones, and some arrive twice. None may be
dropped as late, so there is no watermark. The versions of a type-2
dimension built by the merge rule are exactly the first occurrence, by
``(changed_at, feed_offset)``, of each distinct ``(store_id, branch,
city)``; that first occurrence is a streaming ``min`` aggregate, which a
late, earlier-dated change simply lowers. Spark keeps it as checkpointed
state (one row per version, not per change), and each micro-batch publishes
the state; the version chain of a store is then read off with a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.functions.calendar import OPEN_END
from tillstar.sources.layers import LayerStore, checkpoint_id

FEED_SCHEMA = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("branch", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("feed_offset", T.LongType()),
    T.StructField("feed", T.StringType()),
])


def first_occurrences(changes: DataFrame) -> DataFrame:
    """Earliest ``(changed_at, feed_offset)`` of every distinct store value; works on a stream."""
    return changes.filter(F.col("store_id").isNotNull()).groupBy("store_id", "branch", "city").agg(
        F.min(F.struct("changed_at", "feed_offset")).alias("first")
    )


def versions_from_firsts(firsts: DataFrame) -> DataFrame:
    """Versions named by store and ``version_no`` (1 first), with validity dates."""
    by_store = Window.partitionBy("store_id").orderBy("first.changed_at", "first.feed_offset")
    start = F.to_date(F.col("first.changed_at"))
    return firsts.select(
        "store_id",
        F.row_number().over(by_store).alias("version_no"),
        "branch", "city",
        start.alias("start_ts"),
        F.coalesce(F.lead(start).over(by_store), F.lit(OPEN_END)).alias("end_ts"),
        F.lead("store_id").over(by_store).isNull().alias("is_current"),
    )


def run_feed_stream(spark: SparkSession, landing: str, checkpoint: str, root: str,
                    files_per_batch: int = 1) -> LayerStore:
    """Process every feed file now in ``landing`` and stop; rerun to continue from the checkpoint."""
    store = LayerStore(spark, root)

    def publish(state: DataFrame, batch_id: int) -> None:
        store.refresh()
        step = f"feed-batch:{checkpoint_id(store.files, checkpoint)}:{batch_id}"
        if store.done(step):
            return
        store.commit(replaces={"firsts": (store.write("firsts", state, f"b{batch_id:08d}"), state.schema)}, steps=[step])

    stream = spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    query = (
        first_occurrences(stream).writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    store.refresh()
    return store
