"""Tests for shuffles during dictionary encoding and decoding of IDs."""

import pytest

from clickodds.operators.encoding import build_dictionaries, decode_ids, encode_ids
from clickodds.operators.joins import MAX_BROADCAST_ROWS_SETTING
from clickodds.sources.scratch import checkpoint
from tests.helpers import assert_same_rows, get_executed_plan, session_settings

COLUMNS = ("user_id", "shop_id", "item_brand_id")


@pytest.mark.parametrize(
    ("limit", "join"), [(1000, "ShuffledHashJoin"), (300, "SortMergeJoin")]
)
def test_only_large_dictionaries_use_shuffle_joins(
    spark, clicks, no_automatic_broadcasts, limit, join
):
    dictionaries_df = checkpoint(build_dictionaries(clicks, COLUMNS))
    with session_settings(spark, {MAX_BROADCAST_ROWS_SETTING: limit}):
        encoded_df = encode_ids(clicks, dictionaries_df, COLUMNS)
        decoded_df = decode_ids(checkpoint(encoded_df), dictionaries_df, COLUMNS)
    with session_settings(
        spark, {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": 0}
    ):
        plan = get_executed_plan(encoded_df)
    assert (plan.count("BroadcastHashJoin"), plan.count(join)) == (2, 1)
    assert_same_rows(decoded_df, clicks)
