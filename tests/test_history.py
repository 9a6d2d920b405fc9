"""Address history and the monthly count of address changes, on small hand-made feeds."""

from helpers import feed

from starmart.atm import analytics

# Made-up addresses for the test.
A = {"atm_streetname": "Street 0", "atm_street_number": 1}
B = {"atm_streetname": "Street 1", "atm_street_number": 2}
C = {"atm_streetname": "Street 2", "atm_street_number": 3}


def _moves(spark):
    return feed(
        spark,
        # Machine 1: A in March (twice, identical), B in April, back to A in May,
        # then A with its street name missing, which counts as a new address.
        {"atm_id": "1", "month": "March", "day": 5, "hour": 7, **A},
        {"atm_id": "1", "month": "March", "day": 5, "hour": 7, **A},
        {"atm_id": "1", "month": "April", "day": 2, "hour": 10, **B},
        {"atm_id": "1", "month": "May", "day": 1, "hour": 8, **A},
        {"atm_id": "1", "month": "May", "day": 3, "hour": 9, **A, "atm_streetname": None},
        # Machine 2: month names in other cases, one move in May and one back in June.
        {"atm_id": "2", "month": "MARCH", "day": 5, "hour": 7, **A},
        {"atm_id": "2", "month": "may", "day": 20, "hour": 7, **B},
        {"atm_id": "2", "month": "June", "day": 1, "hour": 7, **A},
        # Rows without a valid hour or machine never start a version.
        {"atm_id": "2", "month": "Smarch", "day": 1, "hour": 7, **C},
        {"atm_id": "2", "month": "July", "day": 1, "hour": None, **C},
        {"atm_id": None, "month": "July", "day": 1, "hour": 7, **C},
        # Machine 3 never moves.
        {"atm_id": "3", "month": "March", "day": 5, "hour": 7, **A},
        {"atm_id": "3", "month": "August", "day": 9, "hour": 7, **A},
        {"atm_id": "3", "month": "August", "day": 9, "hour": 7, **A},
    )


def test_history_versions_follow_every_address_change(spark):
    rows = analytics.scd2_atm_location_history(_moves(spark)).collect()
    versions = {(r.atm_id, r.version): (r.atm_streetname, r.is_current) for r in rows}
    assert versions == {
        ("1", 1): ("Street 0", False),
        ("1", 2): ("Street 1", False),
        ("1", 3): ("Street 0", False),
        ("1", 4): (None, True),
        ("2", 1): ("Street 0", False),
        ("2", 2): ("Street 1", False),
        ("2", 3): ("Street 0", True),
        ("3", 1): ("Street 0", True),
    }


def test_changes_per_month_count_machines_and_changes(spark):
    df = analytics.location_history_changes_per_month(_moves(spark))
    assert df.columns == ["year", "month_number", "machines_moved", "address_changes"]
    got = {(r.year, r.month_number): (r.machines_moved, r.address_changes) for r in df.collect()}
    assert got == {(2017, 4): (1, 1), (2017, 5): (2, 3), (2017, 6): (1, 1)}


def test_changes_per_month_of_an_empty_feed_is_empty(spark):
    empty = _moves(spark).limit(0)
    assert analytics.location_history_changes_per_month(empty).count() == 0
