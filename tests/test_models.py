"""Approximate and learned results checked against exact brute-force figures."""

import math
from collections import Counter

from oracle import data_root
from starmart.atm import jobs


def _feed_rows(spark, root, *cols):
    return spark.read.parquet(f"{root}/atm_feed.parquet").select(*cols).collect()


def test_approximate_distinct_machines_within_five_percent(spark):
    root = data_root("sf0.01")
    exact = {}
    from starmart.functions.columns import MONTH_NAMES

    months = {m.lower(): i + 1 for i, m in enumerate(MONTH_NAMES)}
    for r in _feed_rows(spark, root, "atm_location", "month", "atm_id"):
        key = (r.atm_location, months.get((r.month or "").lower()))
        exact.setdefault(key, set())
        if r.atm_id is not None:
            exact[key].add(r.atm_id)
    got = {(r.atm_location, r.month_number): r.distinct_machines
           for r in jobs.approx_distinct_atms_per_location_month(spark, root).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - len(v)) <= 0.05 * len(v)


def test_approximate_percentiles_within_rank_tolerance(spark):
    root = data_root("sf0.01")
    by_service = {}
    for r in _feed_rows(spark, root, "service", "transaction_amount"):
        if r.transaction_amount is not None:
            by_service.setdefault(r.service, []).append(r.transaction_amount)
    for row in jobs.approx_amount_percentiles_by_service(spark, root).collect():
        values = sorted(by_service[row.service])
        n = len(values)
        assert row.n == n
        for q, v in zip([0.5, 0.9, 0.99], [row.p50, row.p90, row.p99]):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= 0.01 * n


def test_heavy_hitters_found_with_bounded_error(spark):
    root = data_root("sf0.01")
    ids = [r.atm_id for r in _feed_rows(spark, root, "atm_id")]
    n = len(ids)
    exact = Counter(i for i in ids if i is not None)
    got = {r.atm_id: r.estimated_count for r in jobs.approx_busiest_atms(spark, root).collect()}
    assert "3" in got
    assert all(a in got for a, c in exact.items() if c >= 0.01 * n)
    assert not any(a in got for a, c in exact.items() if c < 0.009 * n)
    assert all(abs(got[a] - exact[a]) <= 0.001 * n for a in got)


def test_inactivity_model_beats_chance_on_held_out_months(spark):
    row = jobs.predict_inactive_transactions(spark, data_root("sf0.01")).first()
    assert row.train_rows > 0 and row.scored_rows > 0
    assert row.auc >= 0.60


def test_forecast_covers_every_machine_for_the_horizon(spark):
    root = data_root("sf0.001")
    forecast = jobs.forecast_daily_withdrawals(spark, root)
    per_machine = Counter(r.atm_id for r in forecast.collect())
    assert per_machine and set(per_machine.values()) == {14}
    assert forecast.where("forecast_amount < 0").count() == 0


def test_usage_clusters_cover_every_machine(spark):
    root = data_root("sf0.001")
    machines = {r.atm_id for r in _feed_rows(spark, root, "atm_id") if r.atm_id is not None}
    rows = jobs.cluster_atms_by_usage_profile(spark, root).collect()
    assert {r.atm_id for r in rows} == machines
    assert {r.cluster for r in rows} <= set(range(4))


def test_forecast_backtest_matches_brute_force(spark):
    import datetime as dt

    from starmart.functions.columns import MONTH_NAMES

    root = data_root("sf0.001")
    months = {m.lower(): i + 1 for i, m in enumerate(MONTH_NAMES)}
    daily = Counter()
    for r in _feed_rows(spark, root, "atm_id", "year", "month", "day", "service", "transaction_amount"):
        if r.service != "Withdrawal" or r.atm_id is None or None in (r.year, r.day):
            continue
        m = months.get((r.month or "").lower())
        try:
            d = dt.date(r.year, m, r.day)
        except (TypeError, ValueError):
            continue
        daily[(r.atm_id, d)] += r.transaction_amount or 0
    last = max(d for _, d in daily)
    cutoff = last - dt.timedelta(days=14)
    machines = {a for a, d in daily if d <= cutoff}
    got = {r.atm_id: r for r in jobs.forecast_backtest_by_atm(spark, root).collect()}
    assert set(got) == machines
    for a in machines:
        errors = []
        for k in range(1, 15):
            day = cutoff + dt.timedelta(days=k)
            same = [cutoff - dt.timedelta(days=7 * w + (cutoff - day).days % 7) for w in range(9)]
            window = [d for d in same if cutoff - dt.timedelta(days=56) < d <= cutoff]
            forecast = sum(daily.get((a, d), 0) for d in window) / 8
            errors.append(abs(daily.get((a, day), 0) - forecast))
        assert got[a].days == 14
        assert abs(got[a].mean_absolute_error - round(sum(errors) / 14, 2)) < 0.011
