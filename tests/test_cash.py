"""Refill cycles and frequencies on worked-out, made-up withdrawals."""

import datetime as dt

from helpers import feed

from starmart.atm import cash


def at(day, hour=0, minute=0):
    return dt.datetime(2017, 3, day, hour, minute)


def tables(spark):
    spent = [(1, 8, 100), (1, 9, 300), (2, 9, 700), (2, 9, 700), (5, 7, 50), (9, 23, 2500)]
    rows = [{"day": day, "hour": hour, "transaction_amount": amount} for day, hour, amount in spent]
    ignored = [{"service": "Deposit"}, {"transaction_amount": 0}, {"day": 31, "month": "April"}, {"atm_id": None}]
    refills = [(1, "1", at(1, 8, 30), 900), (2, "1", at(2, 9), None), (3, "1", at(2, 9), 1000), (4, "1", at(5, 8), None), (5, "1", None, 5), (6, "2", at(3), None)]
    return (
        feed(spark, *rows, *ignored, {"atm_id": "9", "transaction_amount": 10}),
        spark.createDataFrame(refills, "refill_id long, atm_id string, refilled_at timestamp_ntz, amount_loaded int"),
        spark.createDataFrame([(1, "1", 600), (2, "1", 400), (3, "1", None), (4, "9", 0)], "cassette_id long, atm_id string, capacity int"),
    )


def test_refill_cycles(spark):
    got = sorted(map(tuple, cash.refill_cycle_review(*tables(spark)).collect()))
    assert got == [
        ("1", at(1, 8, 30), at(2, 9), 900, 300, 600, None),
        ("1", at(2, 9), at(5, 8), 1000, 1450, -450, at(2, 9)),
        ("1", at(5, 8), None, 1000, 2500, -1500, at(9, 23)),
        ("2", at(3), None, None, 0, None, None),
    ]


def test_refills_needed(spark):
    # Machine 1 is filled on the 1st (600 left), twice on the 2nd (600 left), and three times on the 9th.
    got = sorted(map(tuple, cash.refill_frequency_by_atm(*tables(spark)).collect()))
    assert got == [("1", 1000, 4350, 3, 6), ("9", None, 10, 0, None)]
