from collections import Counter

from helpers import feed
from starmart.atm import upserts
from starmart.atm.schema import DIM_ATM, DIM_CARD_TYPE, DIM_DATE, DIM_LOCATION, FACT_ATM_TRANS


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_card_type_merge_keeps_keys_and_adds_nothing_twice(spark):
    loaded = spark.createDataFrame([(1, None), (2, "Card 1"), (5, "Card 9")], DIM_CARD_TYPE.schema)
    batch = feed(spark, {"card_type": "Card 1"}, {"card_type": "Card 1 "}, {"card_type": None}, {"card_type": "CARD 1"})
    merged = upserts.upsert_card_type_dimension(loaded, batch)
    assert _rows(merged) == _rows(loaded) + Counter({(6, "CARD 1"): 1, (7, "Card 1 "): 1})
    again = upserts.upsert_card_type_dimension(merged, batch)
    assert _rows(again) == _rows(merged)


def test_location_and_machine_merges_respect_repeated_loaded_keys(spark):
    loaded_loc = spark.createDataFrame(
        [(1, "Vejgaard", "Street 0", 1, 9000, 55.0, 8.0), (1, "Other", "Street 1", None, 9001, 55.1, 8.1)],
        "location_id int, location string, streetname string, street_number int, zipcode int, "
        "lat double, lon double",
    ).select(*[c.name for c in DIM_LOCATION.columns]).selectExpr(
        "location_id", "location", "streetname", "street_number", "zipcode",
        "cast(lat as decimal(10,3)) lat", "cast(lon as decimal(10,3)) lon",
    )
    loaded_atm = spark.createDataFrame([(3, "1", "Maker A", 1), (3, "1", "Maker A", 1)], DIM_ATM.schema)
    batch = feed(spark, {}, {"atm_streetname": "Street 5"})
    locations = upserts.upsert_location_dimension(loaded_loc, batch)
    assert locations.count() == 3 and locations.where("location_id = 2").count() == 1
    atms = upserts.upsert_atm_dimension(loaded_atm, locations, batch)
    assert _rows(atms) == Counter({(3, "1", "Maker A", 1): 2, (4, "1", "Maker A", 2): 1})
    assert _rows(upserts.upsert_atm_dimension(atms, locations, batch)) == _rows(atms)


def test_fact_increment_numbers_after_the_last_loaded_row(spark):
    batch = feed(spark, {}, {}, {"hour": 9}, {"card_type": None})
    cards = upserts.upsert_card_type_dimension(spark.createDataFrame([], DIM_CARD_TYPE.schema), batch)
    locations = upserts.upsert_location_dimension(spark.createDataFrame([], DIM_LOCATION.schema), batch)
    atms = upserts.upsert_atm_dimension(spark.createDataFrame([], DIM_ATM.schema), locations, batch)
    dates = upserts.upsert_date_dimension(spark.createDataFrame([], DIM_DATE.schema), batch)
    loaded = spark.createDataFrame([(41,) + (None,) * 15], FACT_ATM_TRANS.schema)
    fact = upserts.append_fact_increment(loaded, batch, locations, atms, dates, cards)
    rows = fact.collect()
    assert sorted(r.trans_id for r in rows) == [42, 43, 44, 45]
    assert all(r.atm_id is not None and r.weather_loc_id is not None and r.date_id is not None for r in rows)
    assert sum(r.card_type_id is None for r in rows) == 0
