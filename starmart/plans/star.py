"""Generic builders for dimensions, facts and typed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.plans.model import TableSpec


def conform(df: DataFrame, table: TableSpec, check_lengths: bool = False) -> DataFrame:
    """Select and cast ``df`` to a declared table's columns, in its order.

    With ``check_lengths`` a text value longer than its declared length stops
    the job with an error naming the table and column.
    """
    cols = []
    for c in table.columns:
        e = F.col(c.name).cast(c.type)
        if check_lengths and c.max_length:
            e = F.when(
                F.char_length(e) > c.max_length,
                F.raise_error(
                    F.lit(f"{table.name}.{c.name}: value longer than {c.max_length} characters")
                ),
            ).otherwise(e)
        cols.append(e.alias(c.name))
    return df.select(*cols)


def half_up_decimal(column: Column | str, precision: int = 10, scale: int = 3) -> Column:
    """A double as DECIMAL(precision, scale), rounded half up."""
    c = F.col(column) if isinstance(column, str) else column
    return c.cast(f"decimal({precision},{scale})")
