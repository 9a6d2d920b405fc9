"""Data profiling, repair and integrity checks.

Each check is one or two passes of built-in aggregates; none collects data to
the driver.  Results are small tables of findings.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, IntegralType, LongType, StringType

from starmart.functions import replace_if_contains, strict_double, strict_int, token_at
from starmart.operators.joins import sized_broadcast


def _typed_token(token: Column, data_type) -> Column:
    """A token as the column's type; missing, empty or invalid tokens give NULL."""
    if isinstance(data_type, (IntegerType, LongType)):
        return strict_int(token)
    if isinstance(data_type, DoubleType):
        return strict_double(token)
    if isinstance(data_type, StringType):
        return F.when(token != F.lit(""), token)
    return F.when(token != F.lit(""), token.try_cast(data_type))


def repair_shifted_columns(
    df: DataFrame,
    carrier: str,
    sep: str,
    positions: Mapping[str, int],
    keep_token: int = 0,
) -> DataFrame:
    """Move values that one text column swallowed back to their columns.

    A row is shifted when ``carrier`` holds ``sep``.  For such rows each column
    in ``positions`` takes the token at its 0-based position, converted to the
    column's own type, and ``carrier`` keeps only token ``keep_token``.  Other
    rows and columns are untouched.  The repair is idempotent once no carrier
    holds ``sep``.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    replaced: dict[str, Column] = {
        name: replace_if_contains(
            carrier, sep, _typed_token(token_at(carrier, sep, pos), types[name]), name
        ).cast(types[name])
        for name, pos in positions.items()
    }
    replaced[carrier] = replace_if_contains(carrier, sep, token_at(carrier, sep, keep_token), carrier)
    return df.select(*[replaced[c].alias(c) if c in replaced else F.col(c) for c in df.columns])


def find_shifted_rows(
    df: DataFrame, carrier: str, sep: str, keep: Sequence[str]
) -> DataFrame:
    """Rows whose ``carrier`` holds ``sep``, with the number of pieces it splits into."""
    return df.where(F.col(carrier).contains(sep)).select(
        *keep,
        F.size(F.split(F.col(carrier), re.escape(sep), -1)).cast("int").alias("token_count"),
    )


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column with its NULL count, from a single aggregate pass (0, never NULL)."""
    cols = list(columns or df.columns)
    counted = df.agg(
        *[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in cols]
    )
    return counted.unpivot([], cols, "column_name", "null_count")


def value_domains(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each column's distinct values as text with their row counts; NULL is one value."""
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    long_form = as_text.unpivot([], list(columns), "column_name", "value")
    return long_form.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))


def check_primary_keys(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Key values that are NULL or shared by several rows, once per table and value.

    Keys keep their type.  Where the tables' keys have different ones, integers
    take the widest, and anything else is reported as text.
    """
    types = {df.schema[key].dataType for df, key in tables.values()}
    mixed = len(types) > 1 and not all(isinstance(t, IntegralType) for t in types)
    found = [
        df.groupBy((F.col(key).cast("string") if mixed else F.col(key)).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("key_value").isNull() | (F.col("row_count") > 1))
        .select(F.lit(name).alias("table_name"), "key_value", "row_count")
        for name, (df, key) in tables.items()
    ]
    return reduce(DataFrame.unionByName, found)


def check_foreign_key(
    child: DataFrame, child_column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """One row: child rows whose key has no parent (orphans) and child rows with a NULL key.

    The parent side is reduced to its distinct keys, so repeated parent keys
    multiply nothing.
    """
    keys = sized_broadcast(parent.select(F.col(parent_column).alias("__fk_parent")).distinct())
    joined = child.select(F.col(child_column).alias("__fk_child")).join(
        keys, F.col("__fk_child") == F.col("__fk_parent"), "left"
    )
    return joined.agg(
        F.count_if(F.col("__fk_child").isNotNull() & F.col("__fk_parent").isNull())
        .cast("long")
        .alias("orphan_count"),
        F.count_if(F.col("__fk_child").isNull()).cast("long").alias("null_count"),
    )


def row_counts(tables: Mapping[str, DataFrame], name: str = "stage") -> DataFrame:
    """Row count per named table, in one job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(label).alias(name), "row_count"
        )
        for label, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def length_violations(
    df: DataFrame, table_name: str, limits: Mapping[str, int]
) -> DataFrame:
    """Distinct text values longer than their column's declared length (in characters).

    One pass: rows with any over-long value are kept, turned into
    (column, value) pairs and checked against that column's limit.
    """
    cols = list(limits)
    too_long = reduce(lambda a, b: a | b, [F.char_length(c) > limits[c] for c in cols])
    limit_of = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(limits[c]))])
    pairs = (
        df.where(too_long)
        .select(*[F.col(c).cast("string").alias(c) for c in cols])
        .unpivot([], cols, "column_name", "value")
        .withColumn("max_length", F.element_at(limit_of, F.col("column_name")).cast("int"))
    )
    return (
        pairs.where(F.char_length("value") > F.col("max_length"))
        .distinct()
        .select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            "value",
            F.char_length("value").cast("int").alias("length"),
            "max_length",
        )
    )


def duplicate_rows(df: DataFrame, name: str = "occurrences") -> DataFrame:
    """Distinct rows that occur two or more times, with how often (NULL equals NULL).

    Rows are counted by a hash first; whole rows are compared only where a hash repeats.
    """
    hashed = df.withColumn("__hash", F.xxhash64(*df.columns))
    repeated = hashed.groupBy("__hash").agg(F.count(F.lit(1)).alias("__n")).where("__n >= 2").select("__hash")
    return (
        hashed.join(sized_broadcast(repeated), "__hash", "left_semi")
        .groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias(name))
        .where(F.col(name) >= 2)
    )
