"""Reading the delivered input tables.

A data folder holds one Parquet table per input, named ``<table>.parquet``:
``raw_receipts`` (delivered sales lines), ``drop_manifest`` (announced
files), ``branch_feed`` (store master-data changes) and ``label_edits``
(dictionary label corrections).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def raw_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_receipts")
