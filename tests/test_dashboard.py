"""Tests for the dashboard refresh, using synthetic daily data."""

import random
from threading import Barrier

from ebbtide.jobs import dashboard
from ebbtide.jobs.modelling import ModelStore, TrainingSet
from ebbtide.model.boosting import BoostingParams
from ebbtide.operators.labels import get_labelled_keys
from tests.support import make_daily_df, random_histories, rows


def test_independent_tables_are_built_concurrently(spark, tmp_path, monkeypatch):
    barrier = Barrier(2, timeout=60)

    def patch_with_barrier(target, name):
        original = getattr(target, name)

        def wrapper(*args):
            barrier.wait()
            return original(*args)

        monkeypatch.setattr(target, name, wrapper)

    patch_with_barrier(dashboard.gold, "write_retention")
    patch_with_barrier(TrainingSet, "from_features")
    patch_with_barrier(ModelStore, "assess")
    patch_with_barrier(dashboard, "materialize")
    daily_df = make_daily_df(spark, random_histories(random.Random(3), 8))
    overview_df = dashboard.refresh_dashboard(
        daily_df, str(tmp_path), BoostingParams(rounds=1)
    )
    assert rows(overview_df, "domain_code") == rows(get_labelled_keys(daily_df))
