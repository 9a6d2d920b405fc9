import tempfile
from collections import Counter

import pytest

from helpers import feed
from starmart.atm.schema import ATM_MODEL, FEED_SCHEMA
from starmart.atm.publish import land_source_to_text
from starmart.atm.star import build_star

AWKWARD = ["\\N", "\\", "a\\nb", "two\nlines", "cr\r\n", "\\\\r|", "a,b", 'say "hi"', "  padded  ", "", None, "x|y", "Kirkestræde"]


def _tmp():
    return tempfile.mkdtemp(prefix="starmart-io-")


def test_landed_text_round_trips_awkward_text(spark):
    df = feed(spark, *[{"atm_streetname": v, "card_type": v} for v in AWKWARD])
    back = land_source_to_text(df, _tmp() + "/landed")
    assert back.schema == FEED_SCHEMA
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, df.collect()))


def test_restarted_build_equals_a_clean_run(spark):
    from starmart.atm.publish import StopRequested, run_build_and_load

    df = feed(spark, {}, {}, {"hour": 9, "atm_id": "2"}, {"atm_street_number": None}, {"card_type": None})
    star = build_star(df)
    stopped, clean = _tmp(), _tmp()
    with pytest.raises(StopRequested):
        run_build_and_load(spark, star, stopped, "first", "v1", stop_after=2)
    resumed = run_build_and_load(spark, star, stopped, "restart", "v1")
    once = run_build_and_load(spark, star, clean, "clean", "v1")
    for name in ATM_MODEL.names:
        a = spark.read.parquet(resumed[name]).collect()
        b = spark.read.parquet(once[name]).collect()
        assert Counter(map(tuple, a)) == Counter(map(tuple, b)), name
    runs = {r.table_name: r.run for r in spark.read.parquet(f"{stopped}/_runs/*").collect()}
    assert list(runs.values()).count("first") == 2 and len(runs) == 5
    # A later run on a changed feed replaces every table.
    grown = build_star(feed(spark, {}, {"hour": 11, "atm_id": "9", "card_type": "Card 9"}, {"hour": 12}))
    again = run_build_and_load(spark, grown, stopped, "next day", "v2")
    for name, df in grown.tables().items():
        assert Counter(map(tuple, spark.read.parquet(again[name]).collect())) == Counter(map(tuple, df.collect()))


def test_a_changed_table_has_another_version(spark):
    from starmart.atm.tables import table_version

    path = "file://" + _tmp() + "/t"
    spark.range(3).write.parquet(path)
    first = table_version(spark, path)
    assert table_version(spark, path) == first
    spark.range(3).write.mode("append").parquet(path)
    assert table_version(spark, path) != first


def test_preview_rows_come_from_the_fact(spark):
    from starmart.operators.ordering import preview

    star = build_star(feed(spark, *[{"hour": h} for h in range(12)]))
    fact = Counter(map(tuple, star.fact_atm_trans.collect()))
    rows = Counter(map(tuple, preview(star.fact_atm_trans, 10).collect()))
    assert sum(rows.values()) == 10 and all(fact[r] >= n for r, n in rows.items())
