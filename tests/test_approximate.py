"""Approximate statistics stay inside their stated error bounds against exact answers."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from shoplake import jobs
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_visitors_within_five_percent(spark, scale):
    got = {r.day: r for r in jobs.approx_daily_visitors(spark, data_dir(scale)).collect()}
    events = jobs.Build(spark, data_dir(scale)).events().select("created_at", "user_id",
                                                                "session_id").collect()
    users, sessions = defaultdict(set), defaultdict(set)
    for e in events:
        d = e.created_at.date() if e.created_at else None
        users[d].add(e.user_id)
        sessions[d].add(e.session_id)
    assert set(got) == set(users)
    for d in users:
        exact_u = len(users[d] - {None})
        exact_s = len(sessions[d] - {None})
        assert abs(got[d].visitors_estimate - exact_u) <= 0.05 * exact_u
        assert abs(got[d].sessions_estimate - exact_s) <= 0.05 * exact_s


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, scale):
    got = jobs.approx_order_value_quantiles(spark, data_dir(scale)).collect()
    orders = jobs.Build(spark, data_dir(scale)).orders().select("created_at", "order_total").collect()
    by_month = defaultdict(list)
    for o in orders:
        if o.order_total is not None:
            m = o.created_at.replace(day=1, hour=0, minute=0, second=0, microsecond=0) if o.created_at else None
            by_month[m].append(o.order_total)
    assert {r.month for r in got} == set(by_month)
    for r in got:
        values = sorted(by_month[r.month])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            # some position among equal values lies within 0.01 n of q n
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_top_viewed_products_bounds(spark):
    loc = data_dir("sf0.01")
    got = {(r.month, r.product_id): r.views_estimate
           for r in jobs.approx_top_viewed_products(spark, loc).collect()}
    ev = (jobs.Build(spark, loc).events()
          .where("event_type = 'page_view' and product_id is not null")
          .select("event_id", "product_id", "created_at").collect())
    seen = set()
    counts, totals = Counter(), Counter()
    for e in ev:
        m = e.created_at.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
        if (e.event_id, m, e.product_id) in seen:
            continue
        seen.add((e.event_id, m, e.product_id))
        counts[(m, e.product_id)] += 1
        totals[m] += 1
    for key, c in counts.items():
        n = totals[key[0]]
        if c >= 0.01 * n:
            assert key in got and abs(got[key] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert key not in got
