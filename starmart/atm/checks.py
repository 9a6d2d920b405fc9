"""Data-quality checks on the feed, the built star and the loaded warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.atm.schema import ATM_MODEL, DATE_PARTS, FEED_NAMES
from starmart.atm.sql_helpers import month_name as sql_month_name
from starmart.atm.sql_helpers import month_number as sql_month_number
from starmart.atm.sql_helpers import valid_date
from starmart.atm.star import STAR_TABLES_SQL, AtmStar, repair_feed
from starmart.functions import date_from_parts, month_name, month_number
from starmart.operators import quality
from starmart.operators.joins import sized_broadcast

# Categorical feed columns whose values are listed by feed_value_domains.
DOMAIN_COLUMNS = [
    "month",
    "weekday",
    "atm_status",
    "atm_manufacturer",
    "currency",
    "card_type",
    "service",
    "message_code",
    "message_text",
    "weather_main",
    "weather_description",
]


def find_shifted_rows(feed: DataFrame) -> DataFrame:
    """Feed rows whose trailing fields were swallowed by message_text, with their token count."""
    return quality.find_shifted_rows(
        feed, "message_text", "|", ["atm_id", "message_code", "message_text"]
    )


def feed_null_counts(feed: DataFrame) -> DataFrame:
    """NULLs per feed column before and after the repair, from one pass over the feed."""
    before = [F.col(c).alias(f"__before__{c}") for c in FEED_NAMES]
    side_by_side = repair_feed(feed.select(*FEED_NAMES, *before))
    names = [f"__before__{c}" for c in FEED_NAMES] + FEED_NAMES
    counts = side_by_side.agg(*[F.count_if(F.col(n).isNull()).cast("long").alias(n) for n in names])
    long_form = counts.unpivot([], names, "__name", "null_count")
    is_before = F.col("__name").startswith("__before__")
    return long_form.select(
        F.when(is_before, F.lit("before")).otherwise(F.lit("after")).alias("stage"),
        F.regexp_replace("__name", "^__before__", "").alias("column_name"),
        "null_count",
    )


def feed_value_domains(repaired: DataFrame) -> DataFrame:
    """Distinct values and their row counts for the categorical columns after repair."""
    return quality.value_domains(repaired, DOMAIN_COLUMNS)


def check_star_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Duplicate and NULL primary keys of stored star tables, given by name, the fact's included."""
    return quality.check_primary_keys({name: (df, ATM_MODEL.table(name).key) for name, df in tables.items()})


def check_primary_keys(
    wh_location: DataFrame, wh_atm: DataFrame, wh_card_type: DataFrame
) -> DataFrame:
    """Duplicate and NULL primary keys of the loaded dimension tables."""
    return quality.check_primary_keys(
        {
            "wh_location": (wh_location, "location_id"),
            "wh_atm": (wh_atm, "atm_id"),
            "wh_card_type": (wh_card_type, "card_type_id"),
        }
    )


def check_foreign_keys(wh_atm: DataFrame, wh_location: DataFrame) -> DataFrame:
    """Orphan and NULL machine-to-location keys of the loaded tables."""
    counts = quality.check_foreign_key(wh_atm, "atm_location_id", wh_location, "location_id")
    return counts.select(
        F.lit("wh_atm").alias("child_table"),
        F.lit("atm_location_id").alias("child_column"),
        F.lit("wh_location").alias("parent_table"),
        "orphan_count",
        "null_count",
    )


def star_key_coverage(star: AtmStar) -> DataFrame:
    """NULL and orphan foreign keys of the built star, the fact's four checked in one pass."""
    fact = star.fact_rows
    fks = [
        ("atm_id", star.dim_atm, "atm_id", "dim_atm"),
        ("weather_loc_id", star.dim_location, "location_id", "dim_location"),
        ("date_id", star.dim_date, "date_id", "dim_date"),
        ("card_type_id", star.dim_card_type, "card_type_id", "dim_card_type"),
    ]
    checked = fact.select(*[fk for fk, _, _, _ in fks])
    for i, (fk, dim, pk, name) in enumerate(fks):
        keys = sized_broadcast(
            dim.select(F.col(pk).alias(f"__pk{i}"), F.lit(True).alias(f"__hit{i}")).distinct(),
            known_rows=star.rows[name],
        )
        checked = checked.join(keys, checked[fk] == keys[f"__pk{i}"], "left")
    aggs = []
    for i, (fk, _, _, _) in enumerate(fks):
        aggs.append(F.count_if(F.col(fk).isNull()).cast("long").alias(f"n{i}"))
        aggs.append(
            F.count_if(F.col(fk).isNotNull() & F.col(f"__hit{i}").isNull()).cast("long").alias(f"o{i}")
        )
    counted = checked.agg(*aggs)
    fact_rows = [
        counted.select(
            F.lit("fact_atm_trans").alias("child_table"),
            F.lit(fk).alias("child_column"),
            F.col(f"n{i}").alias("null_count"),
            F.col(f"o{i}").alias("orphan_count"),
        )
        for i, (fk, _, _, _) in enumerate(fks)
    ]
    atm_fk = quality.check_foreign_key(
        star.dim_atm, "atm_location_id", star.dim_location, "location_id"
    ).select(
        F.lit("dim_atm").alias("child_table"),
        F.lit("atm_location_id").alias("child_column"),
        "null_count",
        "orphan_count",
    )
    return reduce(DataFrame.unionByName, [*fact_rows, atm_fk])


def stage_row_counts(feed: DataFrame, star: AtmStar) -> DataFrame:
    """Row counts of the feed, the repaired feed, each dimension and the fact."""
    return quality.row_counts(
        {
            "feed": feed,
            "repaired_feed": star.repaired,
            "dim_location": star.dim_location,
            "dim_atm": star.dim_atm,
            "dim_date": star.dim_date,
            "dim_card_type": star.dim_card_type,
            "fact_atm_trans": star.fact_rows,
        }
    )


def conform_violations(star: AtmStar) -> DataFrame:
    """Distinct text values of the star longer than the warehouse declares."""
    tables = {
        "dim_location": star.dim_location,
        "dim_atm": star.dim_atm,
        "dim_date": star.dim_date,
        "dim_card_type": star.dim_card_type,
        "fact_atm_trans": star.fact_rows,
    }
    found = []
    for name, df in tables.items():
        limits = {c.name: c.max_length for c in ATM_MODEL.table(name).columns if c.max_length}
        found.append(quality.length_violations(df, name, limits))
    return reduce(DataFrame.unionByName, found)


def duplicate_transaction_rows(feed: DataFrame) -> DataFrame:
    """Feed rows identical in all 34 columns that occur more than once, and how often."""
    return quality.duplicate_rows(feed.select(*FEED_NAMES))


def calendar_consistency_check(feed: DataFrame) -> DataFrame:
    """Calendar tuples that cannot form a proper transaction hour, with the first reason."""
    tuples = feed.groupBy("year", "month", "day", "hour", "weekday").agg(
        F.count(F.lit(1)).alias("row_count")
    )
    mn = month_number("month")
    date = date_from_parts("year", "month", "day")
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in DATE_PARTS])
    reason = (
        F.when(any_null, F.lit("null_part"))
        .when(mn.isNull(), F.lit("bad_month"))
        .when(date.isNull() | ~F.col("hour").between(0, 23), F.lit("bad_date"))
        .when(F.col("month") != month_name(mn), F.lit("month_case"))
        .when(F.col("weekday") != F.date_format(date, "EEEE"), F.lit("weekday_mismatch"))
    )
    return (
        tuples.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("year", "month", "day", "hour", "weekday", "reason", "row_count")
    )


# Reference SQL (DuckDB dialect) for the checks.

FIND_SHIFTED_ROWS_SQL = """
SELECT atm_id, message_code, message_text, CAST(len(string_split(message_text, '|')) AS INTEGER) AS token_count
FROM atm_feed WHERE contains(message_text, '|')
"""

REPAIR_SHIFTED_ROWS_SQL = STAR_TABLES_SQL + "SELECT * FROM repaired"

FEED_NULL_COUNTS_SQL = (
    STAR_TABLES_SQL
    + "SELECT 'before' AS stage, column_name, null_count FROM (UNPIVOT (SELECT "
    + ", ".join(f"CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS {c}" for c in FEED_NAMES)
    + " FROM atm_feed) ON COLUMNS(*) INTO NAME column_name VALUE null_count) "
    + "UNION ALL SELECT 'after' AS stage, column_name, null_count FROM (UNPIVOT (SELECT "
    + ", ".join(f"CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS {c}" for c in FEED_NAMES)
    + " FROM repaired) ON COLUMNS(*) INTO NAME column_name VALUE null_count)"
)

FEED_VALUE_DOMAINS_SQL = STAR_TABLES_SQL + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, COUNT(*) AS row_count "
    f"FROM repaired GROUP BY {c}"
    for c in DOMAIN_COLUMNS
)

CHECK_PRIMARY_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS INTEGER) AS key_value, COUNT(*) AS row_count FROM {t} "
    f"GROUP BY {k} HAVING {k} IS NULL OR COUNT(*) > 1"
    for t, k in [("wh_location", "location_id"), ("wh_atm", "atm_id"), ("wh_card_type", "card_type_id")]
)

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'wh_atm' AS child_table, 'atm_location_id' AS child_column, 'wh_location' AS parent_table,
       CAST(COUNT(*) FILTER (WHERE a.atm_location_id IS NOT NULL AND a.atm_location_id NOT IN
            (SELECT location_id FROM wh_location WHERE location_id IS NOT NULL)) AS BIGINT) AS orphan_count,
       CAST(COUNT(*) FILTER (WHERE a.atm_location_id IS NULL) AS BIGINT) AS null_count
FROM wh_atm a
"""

STAR_KEY_COVERAGE_SQL = STAR_TABLES_SQL + " UNION ALL ".join(
    f"SELECT '{child}' AS child_table, '{col}' AS child_column, "
    f"CAST(COUNT(*) FILTER (WHERE {col} IS NULL) AS BIGINT) AS null_count, "
    f"CAST(COUNT(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pk} FROM {parent})) AS BIGINT) "
    f"AS orphan_count FROM {src}"
    for child, src, col, parent, pk in [
        ("fact_atm_trans", "fact_rows", "atm_id", "dim_atm", "atm_id"),
        ("fact_atm_trans", "fact_rows", "weather_loc_id", "dim_location", "location_id"),
        ("fact_atm_trans", "fact_rows", "date_id", "dim_date", "date_id"),
        ("fact_atm_trans", "fact_rows", "card_type_id", "dim_card_type", "card_type_id"),
        ("dim_atm", "dim_atm", "atm_location_id", "dim_location", "location_id"),
    ]
)

STAGE_ROW_COUNTS_SQL = STAR_TABLES_SQL + " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, COUNT(*) AS row_count FROM {src}"
    for stage, src in [
        ("feed", "atm_feed"),
        ("repaired_feed", "repaired"),
        ("dim_location", "dim_location"),
        ("dim_atm", "dim_atm"),
        ("dim_date", "dim_date"),
        ("dim_card_type", "dim_card_type"),
        ("fact_atm_trans", "fact_rows"),
    ]
)

CONFORM_VIOLATIONS_SQL = STAR_TABLES_SQL + " UNION ALL ".join(
    f"SELECT DISTINCT '{t.name}' AS table_name, '{c.name}' AS column_name, {c.name} AS value, "
    f"CAST(length({c.name}) AS INTEGER) AS length, {c.max_length} AS max_length "
    f"FROM {'fact_rows' if t.name == 'fact_atm_trans' else t.name} WHERE length({c.name}) > {c.max_length}"
    for t in ATM_MODEL.tables
    for c in t.columns
    if c.max_length
)

DUPLICATE_TRANSACTION_ROWS_SQL = f"""
SELECT *, COUNT(*) AS occurrences FROM atm_feed GROUP BY ALL HAVING COUNT(*) >= 2
"""

_DATE = valid_date()
CALENDAR_CONSISTENCY_CHECK_SQL = f"""
SELECT year, month, day, hour, weekday, reason, row_count FROM (
  SELECT year, month, day, hour, weekday, COUNT(*) AS row_count,
         CASE WHEN year IS NULL OR month IS NULL OR day IS NULL OR hour IS NULL OR weekday IS NULL THEN 'null_part'
              WHEN {sql_month_number()} IS NULL THEN 'bad_month'
              WHEN {_DATE} IS NULL OR hour NOT BETWEEN 0 AND 23 THEN 'bad_date'
              WHEN month <> {sql_month_name(sql_month_number())} THEN 'month_case'
              WHEN weekday <> dayname({_DATE}) THEN 'weekday_mismatch' END AS reason
  FROM atm_feed GROUP BY year, month, day, hour, weekday)
WHERE reason IS NOT NULL
"""
