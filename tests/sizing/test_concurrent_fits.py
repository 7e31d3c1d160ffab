"""Tests for how many model fits can cache their training data on the executors at once."""

from functools import partial
from threading import Barrier, BrokenBarrierError

import pytest
from pyspark.ml.classification import GBTClassifier

from clickodds.concurrency import run_concurrently
from clickodds.model import boosting
from clickodds.model.boosting import BoostingSettings, ConversionModel


@pytest.mark.parametrize(("count", "overlap"), [(100, True), (1000, False)])
def test_only_small_fits_run_concurrently(spark, monkeypatch, count, overlap):
    barrier = Barrier(2, timeout=60 if overlap else 3)
    overlapped = []
    original_fit = GBTClassifier.fit

    def fit_after_barrier(estimator, train_df):
        try:
            barrier.wait()
            overlapped.append(True)
        except BrokenBarrierError:
            overlapped.append(False)
        return original_fit(estimator, train_df)

    monkeypatch.setattr(GBTClassifier, "fit", fit_after_barrier)
    monkeypatch.setattr(boosting, "MAX_PARTITION_VALUES", 200)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    df = spark.range(count).selectExpr("id AS x", "int(id % 2) AS is_trade")
    job = partial(ConversionModel.fit, df, BoostingSettings(rounds=1, depth=1))
    assert [model.rounds for model in run_concurrently(spark, [job, job])] == [1, 1]
    assert overlapped == [overlap, overlap]
