"""The nearest working machine during an outage, on made-up feeds with places all over the globe."""

import math
import random

from helpers import feed
from starmart.atm.outages import nearest_working_atm_in_outage

HOURS = 30


def km(a, b):
    (lat, lon), (other_lat, other_lon) = (tuple(map(math.radians, p)) for p in (a, b))
    square = math.sin((other_lat - lat) / 2) ** 2 + math.cos(lat) * math.cos(other_lat) * math.sin((other_lon - lon) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(square)))


def test_equals_all_machines_compared(spark):
    rnd = random.Random(4)
    corners = [(89.9, 10.0), (89.9, -170.0), (10.0, 179.99), (10.0, -179.99), (-90.0, 0.0), (55.0, 8.0), (55.001, 8.0), (91.0, 8.0), (None, 8.0)]
    homes = {str(i): corners[i] if i < len(corners) else (rnd.uniform(54, 57), rnd.uniform(8, 12)) for i in range(24)}
    rows = []
    for atm, home in homes.items():
        for hour in range(HOURS):
            if rnd.random() < 0.5:
                lat, lon = home if rnd.random() < 0.9 else homes["5"]
                rows.append((atm, hour, rnd.choice(["Active", "Inactive", "Inactive"]), lat, lon))
    names = ("atm_id", "hour", "atm_status", "atm_lat", "atm_lon")
    table = feed(spark, *({**dict(zip(names, r)), "day": 1 + r[1] // 24, "hour": r[1] % 24} for r in rows + rows[:50]))
    got = nearest_working_atm_in_outage(table).collect()

    want = {}
    real = lambda r: r[3] is not None and abs(r[3]) <= 90
    for atm in homes:
        used = sorted({r[1] for r in rows if r[0] == atm})
        down = [all(r[2] == "Inactive" for r in rows if r[:2] == (atm, h)) for h in used]
        start = None
        for i, hour in enumerate(used):
            if down[i] and start is None:
                start = hour
            if down[i] and (i + 1 == len(used) or not down[i + 1]):
                here = {r[3:] for r in rows if r[0] == atm and start <= r[1] <= hour and real(r)}
                there = {r[3:] for r in rows if r[0] != atm and start <= r[1] <= hour and r[2] == "Active" and real(r)}
                want[atm, start] = min((km(a, b) for a in here for b in there), default=None)
                start = None
    found = {(r.atm_id, (r.outage_start.day - 1) * 24 + r.outage_start.hour): r.nearest_working_km for r in got}
    assert len(got) == len(found) and found.keys() == want.keys() and len(want) > 50
    for key, distance in want.items():
        assert (found[key] is None) == (distance is None)
        assert distance is None or math.isclose(found[key], distance, rel_tol=1e-6, abs_tol=1e-6)


def test_goes_on_past_many_idle_places(spark):
    at = lambda atm, hour, status, lat: {"atm_id": atm, "hour": hour, "atm_status": status, "atm_lat": lat}
    street = [at(f"s{i}", 1, "Active", 55 + i * 0.005) for i in range(100)]
    # The machine moved during its outage: few places near the first address, very many near the second.
    outage = [at("moved", 5, "Inactive", 57.0), at("moved", 6, "Inactive", 55.3)]
    working = [at("far", 5, "Active", 57.15), at("s30", 6, "Active", 55.15), at("s85", 5, "Active", 55.425)]
    (found,) = nearest_working_atm_in_outage(feed(spark, *street, *outage, *working)).collect()
    assert math.isclose(found.nearest_working_km, km((55.3, 8.0), (55.425, 8.0)), rel_tol=1e-6)


def test_outages_are_not_sent_to_every_task(spark, capsys):
    rows = [{"atm_id": "1", "atm_status": "Inactive"}, {"atm_id": "2"}]
    nearest_working_atm_in_outage(feed(spark, *rows)).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_odd_rows_and_repeated_rows_change_nothing(spark):
    outage = [{"atm_id": "down", "atm_status": "Inactive"}, {"atm_id": "down", "atm_status": "Inactive", "hour": 8}]
    working = [{"atm_id": "near", "atm_lat": 55.1, "hour": 8}, {"atm_id": "far", "atm_lat": 56.0}]
    # A row without machine, status, place or a real hour is no working machine, however near.
    odd = [{"atm_id": None}, {"atm_id": "a", "atm_status": None}, {"atm_id": "b", "atm_lat": None}, {"atm_id": "c", "month": None}, {"atm_id": "d", "hour": 25}]
    # Not an outage: some row of the hour is not inactive.
    mixed = [{"atm_id": "e", "atm_status": "Inactive"}, {"atm_id": "e", "atm_status": None}]
    found = nearest_working_atm_in_outage(feed(spark, *outage, *outage, *working, *working[:1], *odd, *mixed)).collect()
    assert [(r.atm_id, r.outage_start.hour, r.outage_end.hour) for r in found] == [("down", 7, 8)]
    assert math.isclose(found[0].nearest_working_km, km((55.0, 8.0), (55.1, 8.0)), rel_tol=1e-6)
