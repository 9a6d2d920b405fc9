"""Reading a source database table over JDBC in parallel splits."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    split_by: str | None = None,
    partitions: int = 1,
) -> DataFrame:
    """Read a whole table, split into ``partitions`` ranges of the numeric column ``split_by``.

    The bounds come from one ``MIN``/``MAX`` query that the database runs; the ranges only spread
    the reads, every row is read exactly once whatever the bounds.
    """
    props = dict(properties or {})
    if not split_by or partitions <= 1:
        return spark.read.jdbc(url, table, properties=props)
    bounds = f"(SELECT MIN({split_by}) AS low, MAX({split_by}) AS high FROM {table}) bounds"
    low, high = spark.read.jdbc(url, bounds, properties=props).first()
    if low is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=split_by,
        lowerBound=int(low),
        upperBound=int(high) + 1,
        numPartitions=partitions,
        properties=props,
    )
