"""Tests for partition sizes when sorting for sequence features."""

import pytest

from clickodds.operators.sequences import GAP_MEASURES, add_sequence_features
from clickodds.presets import SEQUENCE_KEYS
from tests.sizing.helpers import get_max_task_rows


@pytest.mark.parametrize("count", [5000, 10_000])
def test_sort_partition_size_stays_bounded_as_log_grows(clicks, small_tasks, count):
    gaps_df = add_sequence_features(
        clicks.filter(f"instance_id < {count}"), SEQUENCE_KEYS, GAP_MEASURES
    )
    assert get_max_task_rows(gaps_df) < 700
