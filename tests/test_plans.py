"""Plan shape: the star build scales out, broadcasts bounded dimensions and stays in the JVM."""

import re

from oracle import data_root
from starmart.atm import jobs
from starmart.atm.star import build_star, number_fact
from starmart.atm.tables import SOURCE_POSITION, read_feed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_lookups_broadcast_dimensions_without_python(spark):
    feed = read_feed(spark, data_root("sf0.001"), with_position=True)
    plan = _plan(build_star(feed, SOURCE_POSITION).fact_rows)
    assert plan.count("BroadcastHashJoin") >= 4
    assert "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_fact_numbering_shuffles_by_date_bucket(spark):
    # Only dimension-sized inputs (broadcast sides) are numbered in one task; fact rows are
    # spread over date buckets.
    star = jobs.atm_star(spark, data_root("sf0.001"))
    plan = _plan(number_fact(star.fact_rows, star.tiebreak, star.date_counts, star.rows["dim_date"]).df)
    assert "hashpartitioning(__part" in plan


def _read_schemas(df) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^>]*>)", _plan(df))


def test_scans_read_only_the_columns_a_query_needs(spark):
    root = data_root("sf0.001")
    assert _read_schemas(jobs.inactive_rate_by_hour_of_day(spark, root)) == [
        "struct<hour:int,atm_status:string>"
    ]
    report = jobs.top_withdrawal_atms(spark, root)
    fact_scans = [s for s in _read_schemas(report) if "service" in s]
    assert fact_scans and all("message_text" not in s for s in fact_scans)
    assert "EqualTo(service,Withdrawal)" in _plan(report)


def test_grouped_reports_filter_in_the_scan_and_shuffle_once(spark):
    plan = _plan(jobs.withdrawal_totals_by_currency_month(spark, data_root("sf0.001")))
    assert "EqualTo(service,Withdrawal)" in plan
    assert plan.count("Exchange hashpartitioning") == 1 and "RoundRobin" not in plan


def test_distinct_machine_counts_do_not_expand_the_feed(spark):
    # Counting per (key, machine) first keeps every feed row single; an Expand would copy each one.
    root = data_root("sf0.001")
    for df in [jobs.inactive_rate_by_location(spark, root), jobs.inactive_rate_by_manufacturer(spark, root)]:
        plan = _plan(df)
        assert "Expand" not in plan
        assert len(_read_schemas(df)) == 1
    assert _read_schemas(jobs.inactive_rate_by_location(spark, root)) == [
        "struct<atm_status:string,atm_id:string,atm_location:string>"
    ]
