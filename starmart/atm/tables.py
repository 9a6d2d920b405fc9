"""Reading the cash-machine tables from a folder of Parquet files."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.atm.schema import FEED_NAMES, FEED_SCHEMA

# Columns that identify a feed row's position in its source file.
SOURCE_POSITION = ["__src_file", "__src_row"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_version(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and modification times of a table's files.

    The folder is listed by the file system that its path names, so a changed
    table is noticed on shared storage as well.
    """
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(where)
    listed = re.sub(r"access_time=\d+", "", spark.sparkContext._jvm.org.apache.commons.lang3.ArrayUtils.toString(files))
    return hashlib.sha256(listed.encode()).hexdigest()


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """The landed lines."""
    return read_table(spark, root, "feed_lines")


def read_feed(spark: SparkSession, root: str, with_position: bool = False) -> DataFrame:
    """The 34-column feed, typed as declared.

    ``with_position`` adds the source file and row index of each row, which
    let identical rows be told apart when they are numbered.
    """
    raw = spark.read.schema(FEED_SCHEMA).parquet(table_path(root, "atm_feed"))
    cols = [F.col(c) for c in FEED_NAMES]
    if with_position:
        cols += [
            F.col("_metadata.file_path").alias(SOURCE_POSITION[0]),
            F.col("_metadata.row_index").alias(SOURCE_POSITION[1]),
        ]
    return raw.select(*cols)
