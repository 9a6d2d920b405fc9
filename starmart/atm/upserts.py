"""Incremental loads: merge a new feed batch into the loaded warehouse tables.

The loaded dimensions keep every row and key, repeated keys and NULLs
included; unseen natural keys get new keys after the current maximum.  A new
fact batch is keyed against the merged dimensions and numbered after the
last loaded transaction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.atm.schema import ADDRESS, DATE_PARTS, DIM_DATE, FACT_ATM_TRANS, LOCATION_COLUMNS
from starmart.atm.star import FACT_KEY_ORDER, repair_feed
from starmart.functions import timestamp_from_parts
from starmart.operators.joins import lookup_key
from starmart.operators.keys import number_in_buckets, number_rows
from starmart.session import cut_lineage
from starmart.plans.star import conform, half_up_decimal
from starmart.plans.upsert import max_key, merge_dimension, smallest_key

ATM_NATURAL = ["atm_number", "atm_manufacturer", "atm_location_id"]


def feed_addresses(feed: DataFrame, *carry: Column | str) -> DataFrame:
    """The feed's addresses in the location dimension's names, coordinates rounded half up.

    ``carry`` names further feed columns to keep.
    """
    return feed.select(
        *[F.col(a).alias(l) for a, l in zip(ADDRESS[:4], LOCATION_COLUMNS[:4])],
        half_up_decimal("atm_lat").alias("lat"),
        half_up_decimal("atm_lon").alias("lon"),
        *carry,
    )


def upsert_location_dimension(wh_location: DataFrame, feed: DataFrame) -> DataFrame:
    """Loaded locations plus unseen feed addresses, keyed after the current maximum."""
    return merge_dimension(wh_location, feed_addresses(feed), "location_id", LOCATION_COLUMNS)


def feed_machines(feed: DataFrame, locations: DataFrame, *carry: str) -> DataFrame:
    """Distinct feed machines with the smallest merged location key of their address.

    ``carry`` names further feed columns to keep.
    """
    machines = feed_addresses(feed, F.col("atm_id").alias("atm_number"), "atm_manufacturer", *carry).distinct()
    keys = smallest_key(locations, "location_id", LOCATION_COLUMNS)
    located = lookup_key(machines, keys, LOCATION_COLUMNS, "location_id", as_name="atm_location_id",
                         null_safe=True)
    return located.select(*ATM_NATURAL, *carry)


def upsert_atm_dimension(wh_atm: DataFrame, locations: DataFrame, feed: DataFrame) -> DataFrame:
    """Loaded machines plus unseen (number, maker, location key) triples from the feed."""
    return merge_dimension(wh_atm, feed_machines(feed, locations), "atm_id", ATM_NATURAL)


def upsert_card_type_dimension(wh_card_type: DataFrame, feed: DataFrame) -> DataFrame:
    """Loaded card types plus unseen feed card types (text compared exactly)."""
    return merge_dimension(wh_card_type, feed.select("card_type"), "card_type_id", ["card_type"])


def upsert_date_dimension(dates: DataFrame, feed: DataFrame) -> DataFrame:
    """Loaded hours plus unseen observed hours, with their zoneless timestamps."""
    merged = merge_dimension(dates, feed.select(*DATE_PARTS), "date_id", DATE_PARTS)
    return conform(
        merged.withColumn(
            "full_date_time",
            F.coalesce("full_date_time", timestamp_from_parts("year", "month", "day", "hour")),
        ),
        DIM_DATE,
    )


def append_fact_increment(
    loaded_fact: DataFrame,
    batch: DataFrame,
    locations: DataFrame,
    atms: DataFrame,
    dates: DataFrame,
    cards: DataFrame,
) -> DataFrame:
    """The batch's fact rows keyed against the merged dimensions, numbered after the last loaded one.

    The batch is repaired first.  Keys are looked up NULL-safely, taking the
    smallest key where a loaded dimension repeats a natural key, so no batch
    row is lost or multiplied.
    """
    repaired = repair_feed(batch).withColumn("__lat", half_up_decimal("atm_lat")).withColumn(
        "__lon", half_up_decimal("atm_lon")
    )
    df = lookup_key(repaired, smallest_key(cards, "card_type_id", ["card_type"]), ["card_type"],
                    "card_type_id", null_safe=True)
    df = lookup_key(df, smallest_key(dates, "date_id", DATE_PARTS), DATE_PARTS, "date_id", null_safe=True)
    df = lookup_key(
        df,
        smallest_key(locations, "location_id", LOCATION_COLUMNS),
        dict(zip([*ADDRESS[:4], "__lat", "__lon"], LOCATION_COLUMNS)),
        "location_id",
        as_name="weather_loc_id",
        null_safe=True,
    )
    df = lookup_key(
        df,
        smallest_key(atms, "atm_id", ATM_NATURAL),
        {"atm_id": "atm_number", "atm_manufacturer": "atm_manufacturer", "weather_loc_id": "atm_location_id"},
        "atm_id",
        as_name="__atm_key",
        null_safe=True,
    )
    rows = df.select(
        F.col("__atm_key").alias("atm_id"),
        "weather_loc_id",
        "date_id",
        "card_type_id",
        *[half_up_decimal(c).alias(c) if c == "rain_3h" else F.col(c) for c in FACT_KEY_ORDER[4:]],
    )
    start = max_key(loaded_fact, "trans_id") + 1
    # Rows per date key of the batch size the numbering buckets; a date too large for
    # one task falls back to range partitioning.
    counts = cut_lineage(rows.groupBy("date_id").agg(F.count(F.lit(1)).alias("__n")))
    keyed = number_in_buckets(
        rows, "trans_id", "date_id", counts, counts.count(), FACT_KEY_ORDER, key_type="long", start=start
    )
    if keyed is None:
        total = counts.agg(F.sum("__n")).first()[0]
        keyed = number_rows(rows, "trans_id", FACT_KEY_ORDER, key_type="long", start=start, known_rows=total)
    return conform(keyed.df, FACT_ATM_TRANS)


# Reference SQL (DuckDB dialect) for the merges.

def _nd(cols: list[str], a: str, b: str) -> str:
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in cols)


def _nf(cols: list[str]) -> str:
    return ", ".join(f"{c} NULLS FIRST" for c in cols)


_LOC = ", ".join(LOCATION_COLUMNS)

MERGED_LOCATION_CTES_SQL = f"""
WITH feed_loc AS (
  SELECT DISTINCT atm_location AS location, atm_streetname AS streetname, atm_street_number AS street_number,
         atm_zipcode AS zipcode, CAST(atm_lat AS DECIMAL(10,3)) AS lat, CAST(atm_lon AS DECIMAL(10,3)) AS lon
  FROM atm_feed),
new_loc AS (
  SELECT * FROM feed_loc f
  WHERE NOT EXISTS (SELECT 1 FROM wh_location w WHERE {_nd(LOCATION_COLUMNS, "w", "f")})),
merged_location AS (
  SELECT location_id, {_LOC} FROM wh_location
  UNION ALL
  SELECT CAST((SELECT COALESCE(MAX(location_id), 0) FROM wh_location)
              + row_number() OVER (ORDER BY {_nf(LOCATION_COLUMNS)}) AS INTEGER) AS location_id, {_LOC}
  FROM new_loc)
"""

UPSERT_LOCATION_DIMENSION_SQL = MERGED_LOCATION_CTES_SQL + "SELECT * FROM merged_location"

UPSERT_ATM_DIMENSION_SQL = MERGED_LOCATION_CTES_SQL + f"""
, loc_key AS (SELECT {_LOC}, MIN(location_id) AS location_id FROM merged_location GROUP BY ALL),
machines AS (
  SELECT DISTINCT atm_id AS atm_number, atm_manufacturer, atm_location AS location, atm_streetname AS streetname,
         atm_street_number AS street_number, atm_zipcode AS zipcode,
         CAST(atm_lat AS DECIMAL(10,3)) AS lat, CAST(atm_lon AS DECIMAL(10,3)) AS lon
  FROM atm_feed),
cand AS (
  SELECT DISTINCT m.atm_number, m.atm_manufacturer, k.location_id AS atm_location_id
  FROM machines m LEFT JOIN loc_key k ON {_nd(LOCATION_COLUMNS, "m", "k")}),
new_atm AS (
  SELECT * FROM cand c WHERE NOT EXISTS (SELECT 1 FROM wh_atm w WHERE {_nd(ATM_NATURAL, "w", "c")}))
SELECT atm_id, atm_number, atm_manufacturer, atm_location_id FROM wh_atm
UNION ALL
SELECT CAST((SELECT COALESCE(MAX(atm_id), 0) FROM wh_atm)
            + row_number() OVER (ORDER BY {_nf(ATM_NATURAL)}) AS INTEGER), atm_number, atm_manufacturer,
       atm_location_id
FROM new_atm
"""

UPSERT_CARD_TYPE_DIMENSION_SQL = """
WITH new_card AS (
  SELECT DISTINCT card_type FROM atm_feed f
  WHERE NOT EXISTS (SELECT 1 FROM wh_card_type w WHERE w.card_type IS NOT DISTINCT FROM f.card_type))
SELECT card_type_id, card_type FROM wh_card_type
UNION ALL
SELECT CAST((SELECT COALESCE(MAX(card_type_id), 0) FROM wh_card_type)
            + row_number() OVER (ORDER BY card_type NULLS FIRST) AS INTEGER), card_type
FROM new_card
"""
