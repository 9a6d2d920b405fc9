"""Build the cash-machine star from the transaction feed.

The transform repairs column-shifted rows, builds four dimensions with dense
keys, looks up the fact's four foreign keys and numbers the fact.  Dimension
keys follow the orders the warehouse has always used:

* locations by place name, then the rest of the address;
* machines by machine number *as text* (so '10' sorts before '2');
* dates by year, then month *name* (so April comes first), day, hour, weekday;
* card types alphabetically;

always ascending with NULLs first and text by code point.  Remaining ties are
broken on the other columns, so keys are deterministic.

The distinct tuples of all four dimensions come from one grouping-sets
aggregate over the feed, so the feed is scanned once for the dimensions and
once for the fact.  Dimension sizes are known exactly from the numbering, and
decide whether a lookup broadcasts the dimension.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import timestamp_from_parts
from starmart.operators.aggregates import grouping_id_of
from starmart.operators.joins import lookup_key
from starmart.operators.keys import MIN_ROWS_PER_PART, Keyed, number_in_buckets, number_rows
from starmart.operators.quality import repair_shifted_columns
from starmart.plans.star import conform, half_up_decimal
from starmart.session import cut_lineage, store
from starmart.atm.schema import (
    ADDRESS,
    DATE_PARTS,
    DIM_ATM,
    DIM_CARD_TYPE,
    DIM_DATE,
    DIM_LOCATION,
    FACT_ATM_TRANS,
    FACT_MEASURES,
    LOCATION_COLUMNS,
    REPAIR_POSITIONS,
)


def repair_feed(feed: DataFrame) -> DataFrame:
    """Restore rows whose trailing weather fields were swallowed into ``message_text``.

    A shifted row's ``message_text`` holds the message and the lost fields
    joined by '|'; token 0 is the message and tokens 11-14 are ``rain_3h``,
    ``clouds_all``, ``weather_id`` and ``weather_main``.  Invalid or missing
    tokens become NULL; other columns are left as they are.
    """
    return repair_shifted_columns(feed, "message_text", "|", REPAIR_POSITIONS)


MACHINE = ["atm_id", "atm_manufacturer", *ADDRESS]

# The natural-key sets of the four dimensions, computed in one pass.
NATURAL_SETS = {
    "location": ADDRESS,
    "machine": MACHINE,
    "date": DATE_PARTS,
    "card": ["card_type"],
}
_NATURAL_COLUMNS = list(dict.fromkeys(c for cols in NATURAL_SETS.values() for c in cols))


def _grouping_id(cols: list[str]) -> int:
    return grouping_id_of(_NATURAL_COLUMNS, cols)


@dataclass
class NaturalKeys:
    """Distinct natural-key tuples of the four dimensions and how many each has."""

    df: DataFrame
    rows: dict[str, int]

    def tuples(self, name: str, with_counts: bool = False) -> DataFrame:
        """Distinct tuples of one set; ``with_counts`` adds feed rows per tuple as ``__n``."""
        cols = NATURAL_SETS[name]
        extra = ["__n"] if with_counts else []
        return self.df.where(F.col("__set") == _grouping_id(cols)).select(*cols, *extra)


def natural_keys(repaired: DataFrame) -> NaturalKeys:
    """Distinct natural-key tuples of all four dimensions, tagged by set, in one aggregate.

    The result is dimension-sized and is written to the shared folder, so the
    four dimensions read it instead of the feed.  One small job counts the
    tuples of each set.
    """
    grouped = repaired.groupingSets(list(NATURAL_SETS.values()), *_NATURAL_COLUMNS).agg(
        F.grouping_id().alias("__set"), F.count(F.lit(1)).alias("__n")
    )
    pinned = cut_lineage(grouped)
    by_set = {r[0]: r[1] for r in pinned.groupBy("__set").count().collect()}
    rows = {name: int(by_set.get(_grouping_id(cols), 0)) for name, cols in NATURAL_SETS.items()}
    return NaturalKeys(pinned, rows)


def location_keys(addresses: DataFrame, known_rows: int | None = None) -> Keyed:
    """``location_id`` for each distinct address, with the six columns as stored in the feed.

    Lookups use these original values; the published dimension rounds the
    coordinates to three decimals.
    """
    return number_rows(addresses.select(*ADDRESS), "location_id", ADDRESS, known_rows=known_rows)


def dim_location(locations: DataFrame) -> DataFrame:
    """The published location dimension from :func:`location_keys`."""
    renamed = locations.select(
        "location_id",
        *[F.col(a).alias(l) for a, l in zip(ADDRESS[:4], LOCATION_COLUMNS[:4])],
        half_up_decimal("atm_lat").alias("lat"),
        half_up_decimal("atm_lon").alias("lon"),
    )
    return conform(renamed, DIM_LOCATION)


def dim_atm(
    machines: DataFrame, locations: Keyed, known_rows: int | None = None, null_safe: bool = False
) -> Keyed:
    """One row per distinct machine, maker and address, with the address's key.

    The address is matched by plain equality, so an address with a NULL part
    gets a NULL ``atm_location_id`` unless ``null_safe``.  Rows are not merged
    after the lookup.
    """
    located = lookup_key(
        machines.select(*MACHINE), locations.df, ADDRESS, "location_id",
        as_name="atm_location_id", dim_rows=locations.rows, null_safe=null_safe,
    )
    rows = located.select(
        F.col("atm_id").alias("atm_number"), "atm_manufacturer", "atm_location_id"
    )
    keyed = number_rows(
        rows, "atm_id", ["atm_number", "atm_manufacturer", "atm_location_id"], known_rows=known_rows
    )
    return Keyed(conform(keyed.df, DIM_ATM), keyed.rows)


def dim_date(hours: DataFrame, known_rows: int | None = None) -> Keyed:
    """One row per observed transaction hour with its zoneless timestamp."""
    keyed = number_rows(hours.select(*DATE_PARTS), "date_id", DATE_PARTS, known_rows=known_rows)
    df = keyed.df.withColumn(
        "full_date_time", timestamp_from_parts("year", "month", "day", "hour")
    )
    return Keyed(conform(df, DIM_DATE), keyed.rows)


def dim_card_type(cards: DataFrame, known_rows: int | None = None) -> Keyed:
    """Distinct card types, the NULL type included, keyed alphabetically."""
    keyed = number_rows(
        cards.select("card_type"), "card_type_id", ["card_type"], known_rows=known_rows
    )
    return Keyed(conform(keyed.df, DIM_CARD_TYPE), keyed.rows)


FACT_KEY_ORDER = ["date_id", "atm_id", "weather_loc_id", "card_type_id", *FACT_MEASURES]


def fact_rows(
    repaired: DataFrame,
    locations: Keyed,
    atms: Keyed,
    dates: Keyed,
    cards: Keyed,
    carry: list[str] | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Every repaired feed row with its four foreign keys, before numbering.

    Keys come by plain equality, so any NULL natural-key part gives a NULL
    key; ``null_safe`` matches NULL to NULL instead.  The machine is found by
    number, maker and the location key just found.  ``carry`` names extra
    columns kept for ordering.
    """
    ns = null_safe
    df = lookup_key(repaired, cards.df, ["card_type"], "card_type_id", dim_rows=cards.rows, null_safe=ns)
    df = lookup_key(df, dates.df, DATE_PARTS, "date_id", dim_rows=dates.rows, null_safe=ns)
    df = lookup_key(
        df, locations.df, ADDRESS, "location_id", as_name="weather_loc_id", dim_rows=locations.rows,
        null_safe=ns,
    )
    df = lookup_key(
        df,
        atms.df,
        {"atm_id": "atm_number", "atm_manufacturer": "atm_manufacturer", "weather_loc_id": "atm_location_id"},
        "atm_id",
        as_name="__atm_key",
        dim_rows=atms.rows,
        null_safe=ns,
    )
    return df.select(
        F.col("__atm_key").alias("atm_id"),
        "weather_loc_id",
        "date_id",
        "card_type_id",
        *[half_up_decimal(c).alias(c) if c == "rain_3h" else F.col(c) for c in FACT_MEASURES],
        *(carry or []),
    )


def rows_per_date(natural: NaturalKeys, dates: Keyed, null_safe: bool = False) -> DataFrame:
    """Exact fact rows per ``date_id`` (NULL included), from the natural-key counts.

    Every feed row with a complete date tuple gets that tuple's ``date_id``;
    rows with a NULL part get a NULL ``date_id``.  No pass over the fact.
    """
    counted = lookup_key(
        natural.tuples("date", with_counts=True), dates.df, DATE_PARTS, "date_id",
        dim_rows=dates.rows, null_safe=null_safe,
    )
    return counted.groupBy("date_id").agg(F.sum("__n").alias("__n"))


def number_fact(
    rows: DataFrame,
    tiebreak: list[str] | None = None,
    date_counts: DataFrame | None = None,
    date_rows: int | None = None,
) -> Keyed:
    """Add ``trans_id`` 1..N by date, machine, location and card keys, then the other columns.

    With the exact rows per ``date_id`` the fact is numbered in date buckets
    with no sampling pass.  A date too large for one task is split by the exact
    counts of the columns that follow.  Only unknown counts fall back to range
    partitioning, and so do too many identical rows without a ``tiebreak``.
    These columns, a source file and the row's number in it, order identical rows;
    identical rows are interchangeable, so any tie-break gives a valid numbering.
    """
    order = FACT_KEY_ORDER + list(tiebreak or [])
    levels: list[Column | str] = order[1:]
    if tiebreak:
        levels[-1] = F.floor(F.col(order[-1]) / MIN_ROWS_PER_PART)
    keyed = None
    if date_counts is not None and date_rows is not None:
        keyed = number_in_buckets(
            rows, "trans_id", "date_id", date_counts, date_rows + 1, order, key_type="long", levels=levels
        )
    if keyed is None:
        total = date_counts.agg(F.sum("__n")).first()[0] if date_counts is not None else None
        keyed = number_rows(rows, "trans_id", order, key_type="long", known_rows=total)
    return Keyed(conform(keyed.df, FACT_ATM_TRANS), keyed.rows)


@dataclass
class AtmStar:
    """The five star tables, built from one feed.

    Dimensions are numbered when the star is built; ``fact_rows`` is the fact
    before numbering and stays lazy.  Reports use it, since none of them reads
    ``trans_id``.  ``rows`` holds the exact dimension sizes.
    """

    repaired: DataFrame | None
    locations: DataFrame | None
    dim_location: DataFrame
    dim_atm: DataFrame
    dim_date: DataFrame
    dim_card_type: DataFrame
    fact_rows: DataFrame
    tiebreak: list[str]
    rows: dict[str, int] = field(default_factory=dict)
    date_counts: DataFrame | None = None

    @cached_property
    def fact_atm_trans(self) -> DataFrame:
        """The numbered fact, written to the shared folder on first use and read from there."""
        numbered = number_fact(self.fact_rows, self.tiebreak, self.date_counts, self.rows.get("dim_date"))
        return store(numbered.df, "fact_atm_trans")

    def dimensions(self) -> dict[str, DataFrame]:
        return {
            "dim_location": self.dim_location,
            "dim_atm": self.dim_atm,
            "dim_date": self.dim_date,
            "dim_card_type": self.dim_card_type,
        }

    def tables(self) -> dict[str, DataFrame]:
        return {**self.dimensions(), "fact_atm_trans": self.fact_atm_trans}


def stored_star(tables: Mapping[str, DataFrame]) -> AtmStar:
    """A star over tables that are stored already, by name; nothing is built again.

    Reports thus run on Parquet folders or catalog tables, without the feed.
    """
    dimensions = {name: df for name, df in tables.items() if name != "fact_atm_trans"}
    star = AtmStar(
        repaired=None,
        locations=None,
        **dimensions,
        fact_rows=tables["fact_atm_trans"],
        tiebreak=[],
        rows={name: df.count() for name, df in dimensions.items()},
    )
    star.fact_atm_trans = tables["fact_atm_trans"]
    return star


def materialize(star: AtmStar, path: str) -> AtmStar:
    """Write the dimensions and the keyed fact rows below ``path``; return a star reading them.

    Reports then scan only the Parquet columns they need instead of
    repeating the feed scan, repair and lookups, and every key is fixed on
    disk.  ``path`` should lie in the shared folder.
    """
    spark = star.fact_rows.sparkSession

    def keep(df: DataFrame, name: str) -> DataFrame:
        folder = f"{path.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(folder)
        return spark.read.parquet(folder)

    return AtmStar(
        repaired=star.repaired,
        locations=keep(star.locations, "locations"),
        dim_location=keep(star.dim_location, "dim_location"),
        dim_atm=keep(star.dim_atm, "dim_atm"),
        dim_date=keep(star.dim_date, "dim_date"),
        dim_card_type=keep(star.dim_card_type, "dim_card_type"),
        fact_rows=keep(star.fact_rows, "fact_rows"),
        tiebreak=star.tiebreak,
        rows=dict(star.rows),
        date_counts=keep(star.date_counts, "date_counts") if star.date_counts is not None else None,
    )


def build_star(
    feed: DataFrame, tiebreak: list[str] | None = None, null_safe: bool = False
) -> AtmStar:
    """Repair the feed, number the four dimensions and prepare the fact rows.

    ``tiebreak`` names feed columns that identify a source row (for example a
    file path and row index); they only order identical fact rows.  With
    ``null_safe`` natural keys with NULL parts find their dimension rows, so
    no key is lost; the default keeps the warehouse's plain-equality lookups.
    """
    repaired = repair_feed(feed)
    natural = natural_keys(repaired)
    locations = location_keys(natural.tuples("location"), natural.rows["location"])
    atms = dim_atm(natural.tuples("machine"), locations, natural.rows["machine"], null_safe)
    dates = dim_date(natural.tuples("date"), natural.rows["date"])
    cards = dim_card_type(natural.tuples("card"), natural.rows["card"])
    rows = fact_rows(
        repaired, locations, atms, dates, cards, carry=list(tiebreak or []), null_safe=null_safe
    )
    return AtmStar(
        repaired=repaired,
        locations=locations.df,
        dim_location=dim_location(locations.df),
        dim_atm=atms.df,
        dim_date=dates.df,
        dim_card_type=cards.df,
        fact_rows=rows,
        tiebreak=list(tiebreak or []),
        rows={
            "dim_location": locations.rows,
            "dim_atm": atms.rows,
            "dim_date": dates.rows,
            "dim_card_type": cards.rows,
        },
        date_counts=rows_per_date(natural, dates, null_safe),
    )


def _nf(cols: list[str], prefix: str = "") -> str:
    return ", ".join(f"{prefix}{c} NULLS FIRST" for c in cols)


def _eq(cols_left: list[str], cols_right: list[str], left: str, right: str) -> str:
    return " AND ".join(f"{left}.{a} = {right}.{b}" for a, b in zip(cols_left, cols_right))


def _token(i: int) -> str:
    return f"string_split(message_text, '|')[{i + 1}]"


_INT_RE = r"'[+-]?[0-9]+'"
_DOUBLE_RE = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"

# Reference SQL (DuckDB dialect) for the repaired feed and the five star tables,
# as common table expressions over a view named atm_feed.  Queries that check
# the star append their own SELECT to it.
STAR_TABLES_SQL = f"""
WITH repaired AS (
  SELECT year, month, day, weekday, hour, atm_status, atm_id, atm_manufacturer,
         atm_location, atm_streetname, atm_street_number, atm_zipcode, atm_lat, atm_lon,
         currency, card_type, transaction_amount, service, message_code,
         CASE WHEN contains(message_text, '|') THEN {_token(0)} ELSE message_text END AS message_text,
         weather_lat, weather_lon, weather_city_id, weather_city_name, temp, pressure,
         humidity, wind_speed, wind_deg,
         CASE WHEN contains(message_text, '|')
              THEN CASE WHEN regexp_full_match({_token(11)}, {_DOUBLE_RE}) THEN TRY_CAST({_token(11)} AS DOUBLE) END
              ELSE rain_3h END AS rain_3h,
         CASE WHEN contains(message_text, '|')
              THEN CASE WHEN regexp_full_match({_token(12)}, {_INT_RE}) THEN TRY_CAST({_token(12)} AS INTEGER) END
              ELSE clouds_all END AS clouds_all,
         CASE WHEN contains(message_text, '|')
              THEN CASE WHEN regexp_full_match({_token(13)}, {_INT_RE}) THEN TRY_CAST({_token(13)} AS INTEGER) END
              ELSE weather_id END AS weather_id,
         CASE WHEN contains(message_text, '|') THEN NULLIF({_token(14)}, '') ELSE weather_main END AS weather_main,
         weather_description
  FROM atm_feed
),
loc_k AS (
  SELECT CAST(row_number() OVER (ORDER BY {_nf(ADDRESS)}) AS INTEGER) AS location_id, *
  FROM (SELECT DISTINCT {", ".join(ADDRESS)} FROM repaired)
),
dim_location AS (
  SELECT location_id, atm_location AS location, atm_streetname AS streetname,
         atm_street_number AS street_number, atm_zipcode AS zipcode,
         CAST(atm_lat AS DECIMAL(10,3)) AS lat, CAST(atm_lon AS DECIMAL(10,3)) AS lon
  FROM loc_k
),
atm_rows AS (
  SELECT m.atm_id AS atm_number, m.atm_manufacturer, l.location_id AS atm_location_id
  FROM (SELECT DISTINCT atm_id, atm_manufacturer, {", ".join(ADDRESS)} FROM repaired) m
  LEFT JOIN loc_k l ON {_eq(ADDRESS, ADDRESS, "m", "l")}
),
dim_atm AS (
  SELECT CAST(row_number() OVER (ORDER BY atm_number NULLS FIRST, atm_manufacturer NULLS FIRST,
                                 atm_location_id NULLS FIRST) AS INTEGER) AS atm_id, *
  FROM atm_rows
),
dim_date AS (
  SELECT CAST(row_number() OVER (ORDER BY {_nf(DATE_PARTS)}) AS INTEGER) AS date_id,
         CASE WHEN hour BETWEEN 0 AND 23 THEN
           TRY_CAST(printf('%04d-%02d-%02d', year,
             list_position(['january','february','march','april','may','june','july','august',
                            'september','october','november','december'], lower(month)), day) AS DATE)
           + hour * INTERVAL 1 HOUR END AS full_date_time,
         year, month, day, hour, weekday
  FROM (SELECT DISTINCT year, month, day, hour, weekday FROM repaired)
),
dim_card_type AS (
  SELECT CAST(row_number() OVER (ORDER BY card_type NULLS FIRST) AS INTEGER) AS card_type_id, card_type
  FROM (SELECT DISTINCT card_type FROM repaired)
),
fact_rows AS (
  SELECT a.atm_id, l.location_id AS weather_loc_id, d.date_id, c.card_type_id,
         r.atm_status, r.currency, r.service, r.transaction_amount, r.message_code, r.message_text,
         CAST(r.rain_3h AS DECIMAL(10,3)) AS rain_3h, r.clouds_all, r.weather_id, r.weather_main,
         r.weather_description
  FROM repaired r
  LEFT JOIN dim_card_type c ON r.card_type = c.card_type
  LEFT JOIN dim_date d ON {_eq(DATE_PARTS, DATE_PARTS, "r", "d")}
  LEFT JOIN loc_k l ON {_eq(ADDRESS, ADDRESS, "r", "l")}
  LEFT JOIN dim_atm a ON r.atm_id = a.atm_number AND r.atm_manufacturer = a.atm_manufacturer
                      AND l.location_id = a.atm_location_id
),
fact_atm_trans AS (
  SELECT CAST(row_number() OVER (ORDER BY {_nf(FACT_KEY_ORDER)}) AS BIGINT) AS trans_id, *
  FROM fact_rows
)
"""

BUILD_DIM_LOCATION_SQL = STAR_TABLES_SQL + "SELECT * FROM dim_location"
BUILD_DIM_ATM_SQL = STAR_TABLES_SQL + "SELECT * FROM dim_atm"
BUILD_DIM_DATE_SQL = STAR_TABLES_SQL + "SELECT * FROM dim_date"
BUILD_DIM_CARD_TYPE_SQL = STAR_TABLES_SQL + "SELECT * FROM dim_card_type"
BUILD_FACT_ATM_TRANS_SQL = STAR_TABLES_SQL + "SELECT * FROM fact_atm_trans"
REPAIRED_FEED_SQL = STAR_TABLES_SQL + "SELECT * FROM repaired"
