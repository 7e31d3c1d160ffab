"""Tests for the number of input scans when fitting with early stopping."""

import pytest

from clickodds.model.boosting import (
    BoostingSettings,
    ConversionModel,
    fit_with_early_stopping,
)


def test_monitoring_training_loss_does_not_rescan_input(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(700, numPartitions=2).selectExpr(
        "id % 7 x", "int(id % 7 < 2) is_trade"
    )
    instrumented_df = df.mapInArrow(count_reads, df.schema)
    settings = BoostingSettings(2, depth=1)
    model = ConversionModel.fit(instrumented_df, settings)
    rows_read_per_fit = rows_read.value
    result = fit_with_early_stopping(instrumented_df, settings)
    assert list(result.losses) == pytest.approx(model.loss_curve(df), rel=1e-12)
    assert rows_read.value == 2 * rows_read_per_fit
