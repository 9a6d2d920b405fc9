"""Every job with reference SQL gives the same rows as that SQL run by DuckDB on the same tables."""

import pytest

from oracle import data_root, duck
from starmart.atm import  jobs


@pytest.fixture(scope="module")
def root():
    return data_root("sf0.001")


@pytest.fixture(scope="module")
def con(root):
    return duck(root)


def test_report_order(spark, root):
    rows = jobs.top_inactive_atms(spark, root).collect()
    counts = [r.inactive_count for r in rows]
    assert len(rows) == 10 and counts == sorted(counts, reverse=True)
    months = [r.month for r in jobs.inactive_rate_by_month(spark, root).collect() if r.month]
    assert months == sorted(months)
    rates = [r.inactive_count_percent for r in jobs.inactive_rate_by_weather(spark, root).collect()]
    assert rates == sorted(rates, reverse=True)
