import pytest

from helpers import feed
from starmart.atm.star import build_star, repair_feed
from starmart.operators.quality import find_shifted_rows


def test_months_sort_alphabetically_in_date_keys(spark):
    star = build_star(feed(spark, {"month": "January"}, {"month": "February"}, {"month": "April"}))
    got = {r.month: r.date_id for r in star.dim_date.collect()}
    assert got == {"April": 1, "February": 2, "January": 3}


def test_machine_numbers_sort_as_text(spark):
    star = build_star(feed(spark, {"atm_id": "1"}, {"atm_id": "2"}, {"atm_id": "10"}))
    got = {r.atm_number: r.atm_id for r in star.dim_atm.collect()}
    assert got == {"1": 1, "10": 2, "2": 3}


def test_null_address_part_gives_null_keys_but_keeps_the_row(spark):
    star = build_star(feed(spark, {"atm_street_number": None}, {}))
    fact = sorted(star.fact_atm_trans.collect(), key=lambda r: r.trans_id)
    assert len(fact) == 2
    assert sum(1 for r in fact if r.weather_loc_id is None and r.atm_id is None) == 1
    assert star.dim_location.count() == 2


def test_identical_transactions_get_consecutive_keys(spark):
    star = build_star(feed(spark, {}, {}, {"hour": 8}))
    keys = sorted(r.trans_id for r in star.fact_atm_trans.collect())
    assert keys == [1, 2, 3]


def test_impossible_date_keeps_dimension_row(spark):
    star = build_star(feed(spark, {"month": "February", "day": 30}))
    rows = star.dim_date.collect()
    assert len(rows) == 1 and rows[0].full_date_time is None


def test_empty_feed_gives_empty_tables(spark):
    star = build_star(feed(spark))
    assert all(df.count() == 0 for df in star.tables().values())


def test_repair_short_overflow_and_bad_numbers(spark):
    # A made-up shifted row whose tail is cut short, and one whose cloud cover is '75.000'.
    tail = "|".join(["0.000"] + ["1"] * 9 + ["0.5", "75.000", "800", "Clear"])
    df = feed(
        spark,
        {"message_text": "Fault 0|0.000", "weather_main": None, "rain_3h": None, "clouds_all": None,
         "weather_id": None},
        {"message_text": "Fault 1|" + tail},
        {"message_text": "Fault 2"},
    )
    repaired = repair_feed(df)
    rows = sorted(repaired.collect(), key=lambda r: r.message_text)
    assert [r.message_text for r in rows] == ["Fault 0", "Fault 1", "Fault 2"]
    assert (rows[0].rain_3h, rows[0].clouds_all, rows[0].weather_id, rows[0].weather_main) == (None,) * 4
    assert (rows[1].rain_3h, rows[1].clouds_all, rows[1].weather_id, rows[1].weather_main) == (
        0.5, None, 800, "Clear")
    assert rows[2].clouds_all == 20
    assert sorted(map(tuple, repair_feed(repaired).collect())) == sorted(map(tuple, repaired.collect()))
    counts = [r.token_count for r in find_shifted_rows(df, "message_text", "|", ["atm_id"]).collect()]
    assert sorted(counts) == [2, 15]
