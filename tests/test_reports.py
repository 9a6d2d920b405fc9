"""Business reports on a small hand-made feed, with rows worked out by hand."""

import datetime as dt

import pytest

from helpers import feed
from starmart.atm import analytics

# Made-up machines: "10" at the default place, "2" at another.
MONDAY = {"weekday": "Monday", "day": 6}
HARBOUR = {**MONDAY, "atm_id": "2", "atm_location": "Harbour", "atm_streetname": "Quay", "atm_manufacturer": "Maker B"}
DOWN = {"atm_status": "Inactive"}
SATURDAY = {"weekday": "Saturday", "day": 4}


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_outage_runs_idle_gaps_and_monthly_change(spark):
    hours = feed(
        spark,
        # Down from 7 to 8, mixed at 9, down again at 12; then nothing until the next month.
        {**DOWN, "hour": 7}, {**DOWN, "hour": 7}, {**DOWN, "hour": 8}, {**DOWN, "hour": 9}, {"hour": 9},
        {**DOWN, "hour": 12}, {"month": "April", "day": 5, "hour": 12, "transaction_amount": 1500},
    )
    at = lambda month, day, hour: dt.datetime(2017, month, day, hour)
    assert sorted(rows(analytics.atm_outage_runs(hours))) == [
        ("1", at(3, 5, 7), at(3, 5, 8), 2, 3), ("1", at(3, 5, 12), at(3, 5, 12), 1, 1)
    ]
    assert rows(analytics.atm_idle_gaps(hours)) == [("1", at(3, 5, 12), at(4, 5, 12), 31 * 24)]
    assert sorted(rows(analytics.monthly_withdrawal_change_by_atm(hours))) == [
        ("1", 2017, 3, 3000, None, None), ("1", 2017, 4, 1500, 3000, -1500)
    ]
