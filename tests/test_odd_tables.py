"""Core jobs on the tables with extra nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest
from marquee.plans import models as M


MODELS = [M.payment_failure_model, M.booking_cancellation_model, M.show_occupancy_forecast, M.movie_recommendations, M.customer_kmeans_segments]


@pytest.mark.parametrize("job", MODELS, ids=lambda job: job.__name__)
def test_models_run_on_odd_tables(spark, data_root, job):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the test data")
    assert job(spark, folder).count() > 0
