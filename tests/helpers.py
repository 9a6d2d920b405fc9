"""Small hand-made feeds for unit tests (all values are made up for the tests)."""

from __future__ import annotations

from starmart.atm.schema import FEED_NAMES, FEED_SCHEMA

BASE = {
    "year": 2017,
    "month": "March",
    "day": 5,
    "weekday": "Sunday",
    "hour": 7,
    "atm_status": "Active",
    "atm_id": "1",
    "atm_manufacturer": "Maker A",
    "atm_location": "Vejgaard",
    "atm_streetname": "Street 0",
    "atm_street_number": 1,
    "atm_zipcode": 9000,
    "atm_lat": 55.0,
    "atm_lon": 8.0,
    "currency": "DKK",
    "card_type": "Card 1",
    "transaction_amount": 500,
    "service": "Withdrawal",
    "message_code": None,
    "message_text": None,
    "weather_lat": 55.0,
    "weather_lon": 8.0,
    "weather_city_id": 2600000,
    "weather_city_name": "City 0",
    "temp": 290.0,
    "pressure": 1040,
    "humidity": 80,
    "wind_speed": 0,
    "wind_deg": 80,
    "rain_3h": 0.0,
    "clouds_all": 20,
    "weather_id": 800,
    "weather_main": "Clear",
    "weather_description": "condition 0",
}


def feed(spark, *changes: dict):
    """A feed DataFrame with one row per ``changes`` entry, each overriding ``BASE``."""
    rows = [tuple({**BASE, **c}[n] for n in FEED_NAMES) for c in changes]
    return spark.createDataFrame(rows, FEED_SCHEMA)
