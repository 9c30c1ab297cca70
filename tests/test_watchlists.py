"""Watchlist jobs against their DuckDB statements, on plain and on odd tables."""

from __future__ import annotations

import os

import pytest

from marquee.plans import changes, changes_sql, screens, screens_sql
from marquee.plans import watchlists as W
from marquee.plans import watchlists_sql as Q

from oracle import assert_same, duck

CASES = [
    (W.gateway_daily_sla, Q.GATEWAY_DAILY_SLA_SQL),
    (W.movie_release_curve, Q.MOVIE_RELEASE_CURVE_SQL),
    (W.customer_churn_risk, Q.CUSTOMER_CHURN_RISK_SQL),
    (W.refunds_owed, Q.REFUNDS_OWED_SQL),
    (W.campaign_audience, Q.CAMPAIGN_AUDIENCE_SQL),
    (screens.screen_utilization_daily, screens_sql.SCREEN_UTILIZATION_SQL),
    (changes.silver_booking_changes, changes_sql.BOOKING_CHANGES_SQL),
]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_watchlist(spark, data_root, job, sql, name):
    folder = os.path.join(data_root, name)
    if not os.path.isdir(folder):
        pytest.skip("no such tables next to the test data")
    assert_same(job(spark, folder), duck(folder), sql)
