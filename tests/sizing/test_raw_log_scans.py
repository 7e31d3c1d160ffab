"""Tests for the number of raw log scans needed to build the feature table."""

import pytest

from clickodds.operators.features import add_features
from clickodds.presets import FeatureSpec
from clickodds.queries.feature_table import build_features
from clickodds.queries.inputs import read_keyed_log
from tests.helpers import assert_same_rows


def test_raw_log_is_scanned_once_each_for_targets_history_and_dictionaries(
    spark, messy_tables, split_hot_keys, plans_run
):
    assert build_features(spark, messy_tables).collect()
    assert "".join(plans_run).count("FileScan") == 3


@pytest.mark.parametrize("tables", ["messy_tables", "empty_tables"])
def test_checkpointing_targets_preserves_null_keys_duplicates_and_ties(
    spark, request, split_hot_keys, tables
):
    log_df = read_keyed_log(spark, request.getfixturevalue(tables))
    key_sets = (("user_id",), ("user_id", "item_id"))
    spec = FeatureSpec(sequence_keys=key_sets, history_keys=key_sets[:1])
    assert_same_rows(
        add_features(log_df, spec, checkpoint_targets=True), add_features(log_df, spec)
    )
