"""The cash-machine transaction feed and the warehouse star built from it."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from starmart.plans.model import ColumnSpec, ForeignKey, StarModel, TableSpec

# The 34 feed columns in source order with their types.
FEED_COLUMNS: list[tuple[str, str]] = [
    ("year", "int"),
    ("month", "string"),
    ("day", "int"),
    ("weekday", "string"),
    ("hour", "int"),
    ("atm_status", "string"),
    ("atm_id", "string"),
    ("atm_manufacturer", "string"),
    ("atm_location", "string"),
    ("atm_streetname", "string"),
    ("atm_street_number", "int"),
    ("atm_zipcode", "int"),
    ("atm_lat", "double"),
    ("atm_lon", "double"),
    ("currency", "string"),
    ("card_type", "string"),
    ("transaction_amount", "int"),
    ("service", "string"),
    ("message_code", "string"),
    ("message_text", "string"),
    ("weather_lat", "double"),
    ("weather_lon", "double"),
    ("weather_city_id", "int"),
    ("weather_city_name", "string"),
    ("temp", "double"),
    ("pressure", "int"),
    ("humidity", "int"),
    ("wind_speed", "int"),
    ("wind_deg", "int"),
    ("rain_3h", "double"),
    ("clouds_all", "int"),
    ("weather_id", "int"),
    ("weather_main", "string"),
    ("weather_description", "string"),
]

FEED_NAMES = [n for n, _ in FEED_COLUMNS]

_TYPES = {"int": IntegerType(), "double": DoubleType(), "string": StringType()}

FEED_SCHEMA = StructType([StructField(n, _TYPES[t], True) for n, t in FEED_COLUMNS])

# Calendar parts of the transaction hour.
DATE_PARTS = ["year", "month", "day", "hour", "weekday"]

# A machine's address in the feed.
ADDRESS = [
    "atm_location",
    "atm_streetname",
    "atm_street_number",
    "atm_zipcode",
    "atm_lat",
    "atm_lon",
]

# The same address as the location dimension names it.
LOCATION_COLUMNS = ["location", "streetname", "street_number", "zipcode", "lat", "lon"]

# Feed columns that a shifted row loses into message_text.
WEATHER_TAIL = FEED_NAMES[FEED_NAMES.index("weather_lat"):]

# Columns the repair restores, with the 0-based token of message_text each comes from.
REPAIR_POSITIONS = {"rain_3h": 11, "clouds_all": 12, "weather_id": 13, "weather_main": 14}

# Fact columns copied from the feed, after the four keys.
FACT_MEASURES = [
    "atm_status",
    "currency",
    "service",
    "transaction_amount",
    "message_code",
    "message_text",
    "rain_3h",
    "clouds_all",
    "weather_id",
    "weather_main",
    "weather_description",
]

ACTIVE = "Active"
INACTIVE = "Inactive"
WITHDRAWAL = "Withdrawal"

DIM_LOCATION = TableSpec(
    "dim_location",
    (
        ColumnSpec("location_id", "int"),
        ColumnSpec("location", "string", 50),
        ColumnSpec("streetname", "string", 255),
        ColumnSpec("street_number", "int"),
        ColumnSpec("zipcode", "int"),
        ColumnSpec("lat", "decimal(10,3)"),
        ColumnSpec("lon", "decimal(10,3)"),
    ),
    replicated=True,
)

DIM_ATM = TableSpec(
    "dim_atm",
    (
        ColumnSpec("atm_id", "int"),
        ColumnSpec("atm_number", "string", 20),
        ColumnSpec("atm_manufacturer", "string", 50),
        ColumnSpec("atm_location_id", "int"),
    ),
    foreign_keys=(ForeignKey("atm_location_id", "dim_location", "location_id"),),
    replicated=True,
)

DIM_DATE = TableSpec(
    "dim_date",
    (
        ColumnSpec("date_id", "int"),
        ColumnSpec("full_date_time", "timestamp_ntz"),
        ColumnSpec("year", "int"),
        ColumnSpec("month", "string", 20),
        ColumnSpec("day", "int"),
        ColumnSpec("hour", "int"),
        ColumnSpec("weekday", "string", 20),
    ),
    replicated=True,
)

DIM_CARD_TYPE = TableSpec(
    "dim_card_type",
    (ColumnSpec("card_type_id", "int"), ColumnSpec("card_type", "string", 30)),
    replicated=True,
)

FACT_ATM_TRANS = TableSpec(
    "fact_atm_trans",
    (
        ColumnSpec("trans_id", "bigint"),
        ColumnSpec("atm_id", "int"),
        ColumnSpec("weather_loc_id", "int"),
        ColumnSpec("date_id", "int"),
        ColumnSpec("card_type_id", "int"),
        ColumnSpec("atm_status", "string", 20),
        ColumnSpec("currency", "string", 10),
        ColumnSpec("service", "string", 20),
        ColumnSpec("transaction_amount", "int"),
        ColumnSpec("message_code", "string", 255),
        ColumnSpec("message_text", "string", 255),
        ColumnSpec("rain_3h", "decimal(10,3)"),
        ColumnSpec("clouds_all", "int"),
        ColumnSpec("weather_id", "int"),
        ColumnSpec("weather_main", "string", 50),
        ColumnSpec("weather_description", "string", 255),
    ),
    foreign_keys=(
        ForeignKey("atm_id", "dim_atm", "atm_id"),
        ForeignKey("weather_loc_id", "dim_location", "location_id"),
        ForeignKey("date_id", "dim_date", "date_id"),
        ForeignKey("card_type_id", "dim_card_type", "card_type_id"),
    ),
)

ATM_MODEL = StarModel(
    (DIM_LOCATION, DIM_ATM, DIM_DATE, DIM_CARD_TYPE, FACT_ATM_TRANS), name="atm_model"
)
