"""Approximate queries stay within their stated error against exact answers."""

from __future__ import annotations

import bisect

import pytest

from storepulse.plans import bi, sales_reports
from storepulse.plans import sql_transactions as T
from tests.compare import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root, odd_dir):
    return odd_dir if request.param == "odd" else f"{data_root}/{request.param}"


def test_approx_daily_customers_within_two_percent(spark, base):
    exact = {(str(d), r): (n, c, p) for d, r, n, c, p in duck(base).execute("""
        SELECT CAST(o.order_time AS DATE), s.region, count(*), count(DISTINCT o.customer_id),
               count(DISTINCT (o.customer_id, o.store_id))
        FROM pos_orders o LEFT JOIN stores s ON s.store_id = o.store_id
        WHERE o.customer_id IS NOT NULL GROUP BY 1, 2""").fetchall()}
    got = {(str(r.sale_date), r.region): r for r in bi.approx_daily_customers(spark, base).collect()}
    assert set(got) == set(exact)
    for k, (n, c, p) in exact.items():
        g = got[k]
        assert g.lines == n
        for est, true in ((g.customers, c), (g.customer_store_pairs, p)):
            assert abs(est - true) <= (2 if true < 100 else 0.02 * true), (k, est, true)


def test_approx_latency_ranks_within_tenth_of_a_percent(spark, base):
    lags = sorted(r[0] for r in duck(base).execute(T.with_tx("SELECT ingest_lag_seconds FROM tx")).fetchall())
    n = len(lags)
    row = sales_reports.approx_latency_profile(spark, base).first()
    assert row.total == n and row.min_lag == lags[0] and row.max_lag == lags[-1]
    for value, p in ((row.p50, 0.5), (row.p95, 0.95)):
        lo, hi = bisect.bisect_left(lags, value), bisect.bisect_right(lags, value) - 1
        target = p * n
        assert value in lags
        assert lo - 0.001 * n <= target <= hi + 1 + 0.001 * n, (value, p, lo, hi, target)
