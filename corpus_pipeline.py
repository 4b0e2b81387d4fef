"""Training-corpus pipeline: clean, deduplicate, decontaminate, mix and shard documents.

Every stage takes (spark, docs, data_dir) and returns a DataFrame. Stages are
joined by Parquet tables, so each one starts from stored rows. All but the last
return the columns of ``docs``. Rows are told apart by a number of their own, so
ids may be null or occur more than once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.decontaminate import benchmark_leaks
from tillstar.llm.jaccard_join import similar_documents
from tillstar.llm.mixing import mixed_order, softened_weights
from tillstar.llm.quality import fit_from_labels, score_quality
from tillstar.llm.sharding import balanced_shards
from tillstar.llm.storage import stored
from tillstar.operators.keys import assign_ids


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The rows with a number of their own, and the name of its column.

    A row's number follows from its file and its place there, so it stays the
    same however often the table is read and no copy of the texts is needed.
    """
    name = "_row"
    while name in docs.columns:
        name += "_"
    try:
        placed = docs.select("*", F.col("_metadata.file_path").alias(f"{name}_file"), F.col("_metadata.row_index").alias(f"{name}_index"))
    except AnalysisException:  # not read from files
        return numbered(stored(docs))
    files = assign_ids(placed.select(f"{name}_file").distinct(), [f"{name}_file"], id_col=name)
    row = F.shiftleft(name, 40) + F.col(f"{name}_index")
    return placed.join(F.broadcast(files), f"{name}_file").withColumn(name, row).select(*docs.columns, name), name


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts. A null text is judged like an empty one."""
    model = fit_from_labels(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    rows = docs.select(F.struct("*").alias("doc"), "text")
    return score_quality(rows, model, id_col="doc").filter("score >= 0.5").select("doc_id.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Documents without words, null texts among them, are similar to nothing and stay.
    """
    rows, row = numbered(docs)
    groups = stored(similar_documents(rows, id_col=row).select(F.col("doc_id").alias(row), "component_id"))
    several = groups.filter(F.col(row) != F.col("component_id")).select("component_id").distinct()
    members = stored(groups.join(several, "component_id").join(rows.select(row, "doc_id"), row))
    place = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    kept = members.groupBy("component_id").agg(F.min(place)[row].alias(row))
    later = stored(members.join(kept, row, "left_anti").select(row))
    return rows.join(later, row, "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item; empty and null texts contain none."""
    rows, row = numbered(docs)
    leaks = benchmark_leaks(rows, spark.read.parquet(f"{data_dir}/benchmark.parquet"), id_col=row)
    leaks = stored(leaks.select(F.col("doc_id").alias(row)).distinct())
    return rows.join(leaks, row, "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, stored in an order that interleaves their sources by target weight."""
    rows, row = numbered(docs)
    order = mixed_order(rows.select("doc_id", "source", "text", row), softened_weights(docs), order_by=("doc_id", row))
    # Slots grow with the documents, so they are merged with them and never broadcast.
    order = stored(order.select(F.col(row), F.col("slot").alias(f"{row}_slot"))).hint("merge")
    return rows.join(order, row).orderBy(f"{row}_slot", "doc_id", row).select(*docs.columns)


def cut_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Shard and slot of every document; shards are contiguous in the stored order."""
    place = {"file": F.input_file_name(), "block": F.input_file_block_start(), "row": F.monotonically_increasing_id()}
    shards = balanced_shards(docs.select("doc_id", "text").withColumns(place), order_by=(*place, "doc_id"))
    return shards.drop(*place)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns each kept document's shard and slot."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
