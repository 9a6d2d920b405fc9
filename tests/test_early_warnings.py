"""Fault sequences before outages, on made-up feeds."""

import random
from itertools import product

import pytest
from helpers import feed

from starmart.atm.early_warnings import fault_sequences_before_outages


def at(hour, **changes):
    return {"day": 1 + hour // 24, "hour": hour % 24, **changes}


def test_equals_all_sequences_tried(spark):
    rnd = random.Random(8)
    rows = []
    for atm in "123":
        for hour in sorted(rnd.sample(range(30 * 24), 140)):
            code = rnd.choice([None, None, None, "A", "B", "C ", "C"])
            rows += [(atm, hour, rnd.choice(["Active", "Active", "Inactive", None]), code)] * rnd.choice([1, 1, 2])
            if rnd.random() < 0.2:
                rows.append((atm, hour, "Inactive", "A"))
    table = feed(spark, *(at(h, atm_id=a, atm_status=s, message_code=c) for a, h, s, c in rows))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in fault_sequences_before_outages(table).collect()}

    starts, working = [], []
    for atm in "123":
        was_down = False
        for hour in sorted({r[1] for r in rows if r[0] == atm}):
            down = all(r[2] == "Inactive" for r in rows if r[:2] == (atm, hour))
            if not down:
                working.append((atm, hour))
            elif not was_down:
                starts.append((atm, hour))
            was_down = down

    def precedes(codes, atm, hour):
        """Latest faults first, back from the hour."""
        now = hour
        for code in reversed(codes):
            now = max((r[1] for r in rows if r[0] == atm and r[3] == code and r[1] < now), default=-1000)
        return now >= hour - 168

    want = {}
    for n in (2, 3):
        for codes in product(["A", "B", "C ", "C"], repeat=n):
            count = sum(precedes(codes, *s) for s in starts)
            if count and count * 100 >= len(starts):
                share = 100 * sum(precedes(codes, *w) for w in working) / len(working)
                want[(*codes, None)[:3]] = (count, pytest.approx(100 * count / len(starts)), pytest.approx(share))
    assert len(want) > 40 and got == want


def test_the_week_has_168_hours_and_faults_of_one_hour_are_no_sequence(spark):
    table = feed(
        spark, at(0, message_code="A"), at(1, message_code="B"), at(1, message_code="D"), at(168, atm_status="Inactive"),
        at(0, message_code="A", atm_id="2"), at(1, message_code="C", atm_id="2"), at(169, atm_status="Inactive", atm_id="2"),
    )
    got = sorted(tuple(r)[:4] for r in fault_sequences_before_outages(table).collect())
    assert got == [("A", "B", None, 1), ("A", "D", None, 1)]


def test_no_outages_and_empty_feed(spark):
    table = feed(spark, at(0, message_code="A"), at(1, message_code="B"), at(2))
    assert fault_sequences_before_outages(table).collect() == []
    assert fault_sequences_before_outages(table.limit(0)).collect() == []


def test_rows_without_machine_hour_or_code_and_repeated_rows_change_nothing(spark):
    rows = [at(0, message_code="A"), at(2, message_code="B"), at(2), at(3, message_code="C"), at(5, atm_status="Inactive"), at(7)]
    odd = [at(1, atm_id=None, message_code="A"), at(1, month=None, message_code="A"), {"hour": 25, "message_code": "B"}, at(1, message_code=None)]
    want = [("A", "B", None, 1, 100.0, 40.0), ("A", "B", "C", 1, 100.0, 20.0), ("A", "C", None, 1, 100.0, 20.0), ("B", "C", None, 1, 100.0, 20.0)]
    by_codes = lambda r: tuple(code or "" for code in r[:3])
    got = [tuple(r) for r in fault_sequences_before_outages(feed(spark, *rows, *rows[:3], *odd)).collect()]
    assert sorted(got, key=by_codes) == [(*r[:5], pytest.approx(r[5])) for r in want]


def test_found_sequences_are_counted_without_another_lookup(spark, capsys):
    fault_sequences_before_outages(feed(spark, at(0, message_code="A"), at(1, message_code="B"), at(2, atm_status="Inactive"))).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Window" not in plan
