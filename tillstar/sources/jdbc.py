"""Reading a table or view held in another database over JDBC.

The mart load can read the wide sales view from the database that holds the
star, as a federated read. The read is split into ``partitions`` range
queries on a numeric column so that executors fetch in parallel instead of
one connection pulling the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    partitions: int = 1,
    properties: dict[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """A table, view or ``(SELECT ...) alias`` of the database at ``url`` as a DataFrame.

    With ``partition_column`` and bounds, the read is split into
    ``partitions`` ranges of that column; rows outside the bounds still go
    to the first and last range.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", partitions)
        )
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict[str, str] | None = None, batch_size: int = 10_000) -> None:
    """Write ``df`` to a table of the database at ``url``, one connection per partition."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode(mode).save()
