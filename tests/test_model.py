"""Tests for the boosting model, using synthetic data."""

import math
import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import spark_partition_id
from clickodds.model.boosting import (
    BoostingSettings,
    ConversionModel,
    find_early_stopping_rounds,
    fit_with_early_stopping,
    repartition_deterministically,
)
from clickodds.sources.literals import create_local_df
from clickodds.sources.stored import read_table
from tests.helpers import assert_same_rows, session_settings

SETTINGS = BoostingSettings(
    rounds=6, learning_rate=0.2, depth=3, bins=32, input_share=1
)
COLUMNS = "instance_id long, day int, hour int, price int, visits long, constant int, is_trade int"


def generate_synthetic_rows(count, seed, day=7):
    rng = random.Random(seed)
    for i in range(count):
        price = rng.randrange(10)
        visits = rng.choice([None, -1, 1, 2])
        rate = 0.01 + (0.1 if price < 2 else 0) + (0.1 if visits is None else 0)
        yield i // 2, day, rng.randrange(14), price, visits, 5, int(rng.random() < rate)


def test_fit_with_sampled_bins_is_independent_of_parallelism(spark, monkeypatch):
    def fit_and_score(num_cores):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", num_cores)
        train_df = spark.range(70_000, numPartitions=num_cores).selectExpr(
            "if(id % 3 = 0, 0, sin(id)) AS x",
            "int(sin(id) + cos(7 * id) > 1) AS is_trade",
        )
        with session_settings(spark, {"spark.sql.shuffle.partitions": num_cores}):
            model = ConversionModel.fit(train_df, BoostingSettings(rounds=2, depth=3))
        return model.score(spark.range(-999, 999).selectExpr("id / 1000 AS x"))

    assert_same_rows(fit_and_score(2), fit_and_score(5))


def test_repartition_distributes_duplicate_rows_across_partitions(spark):
    df = spark.range(90_000).selectExpr("if(id % 3 = 0, 0, id) AS x")
    repartitioned_df = repartition_deterministically(df, parallelism=8)
    sizes = [
        row[1]
        for row in repartitioned_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert repartitioned_df.exceptAll(df).isEmpty() and sum(sizes) == 90_000 > 4 * max(
        sizes
    )


def test_default_patience_stops_early_when_overfitting(spark):
    train_df, validation_df = (
        spark.range(start, start + 300, 1, 1).selectExpr(
            "sin(id) x", "int(hash(id) > 0) is_trade"
        )
        for start in (0, 300)
    )
    settings = BoostingSettings(learning_rate=0.3, depth=1, min_leaf_rows=1)
    result = fit_with_early_stopping(train_df, settings, validation_df)
    assert len(result.losses) == result.best_round + 50 < settings.rounds


@pytest.mark.parametrize(
    ("losses", "patience", "best_and_stop"),
    [
        ([0.5, 0.4, 0.41, 0.4, 0.3], 2, (2, 4)),
        ([0.5, 0.4, 0.41, 0.4, 0.3], 3, (5, 5)),
        ([0.5, 0.5, 0.5], 1, (1, 2)),
        ([0.5, 0.3, 0.3], None, (2, 3)),
    ],
)
def test_only_strictly_lower_loss_resets_patience(losses, patience, best_and_stop):
    assert find_early_stopping_rounds(losses, patience) == best_and_stop


@pytest.mark.parametrize("label", [0, 1])
def test_single_row_with_null_features_fits_model_without_splits(spark, label):
    df = create_local_df(spark, [(1, 7, 0, None, None, None, label)], COLUMNS)
    result = fit_with_early_stopping(df, SETTINGS)
    assert 0 < result.model.score(df).first().predicted_score < 1
    assert all(map(math.isfinite, result.losses)) and not any(
        result.model.importances().values()
    )
