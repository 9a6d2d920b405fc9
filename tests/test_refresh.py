"""From landed text to stored tables, refreshed night by night (all lines are made up for the tests)."""

import datetime as dt

from helpers import feed
from starmart.atm import publish
from starmart.atm.cash import cash_out_risk_by_atm
from starmart.atm.star import build_star
from starmart.session import scratch_path


def _lines(spark, *nights):
    rows = [
        (f"f{day}", i + 1, line, dt.datetime(2017, 3, day, 2))
        for day, lines in nights
        for i, line in enumerate(lines)
    ]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string, landed_at timestamp")


def test_stored_reports_equal_those_of_a_fresh_star(spark):
    star = build_star(feed(spark, {}, {"atm_status": "Inactive"}, {"atm_id": "2", "weekday": "Monday"}))
    folders = publish.write_star(star, scratch_path(spark, "star"))
    out = publish.reports_on_loaded_warehouse(spark, folders, scratch_path(spark, "reports"))
    for name, report in publish.REPORTS.items():
        fresh = report(star)
        stored = out.where(out.report == name).select(*fresh.columns)
        assert sorted(map(str, stored.collect())) == sorted(map(str, fresh.collect()))


def test_cash_lasts_until_the_weekday_forecasts_add_up(spark):
    # 31 December 2017 is a Sunday; 800 on one Monday of the last eight is 100 for each coming Monday.
    day = {"month": "December", "day": 18, "weekday": "Monday", "transaction_amount": 800}
    rows = feed(spark, {**day, "atm_id": "1"}, {**day, "atm_id": "2"}, {**day, "atm_id": "3"})
    refills = spark.createDataFrame(
        [(1, "1", dt.datetime(2017, 12, 18, 7), 1001), (2, "2", dt.datetime(2017, 12, 18, 7, 1), None),
         (3, "3", dt.datetime(2017, 12, 1), 800), (4, "4", dt.datetime(2017, 12, 1), 5),
         (5, "5", dt.datetime(2018, 1, 1), 5), (6, "6", dt.datetime(2017, 12, 1), None)],
        "refill_id long, atm_id string, refilled_at timestamp_ntz, amount_loaded int",
    )
    cassettes = spark.createDataFrame([(1, "2", 60), (2, "2", 40)], "cassette_id long, atm_id string, capacity int")
    got = {r.atm_id: (r.cash_left, r.days_left) for r in cash_out_risk_by_atm(rows, refills, cassettes).collect()}
    assert got == {"1": (201, 15), "2": (100, 1), "3": (0, 0), "4": (5, None), "6": (None, None)}
