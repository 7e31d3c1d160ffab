"""Tests for shuffles when joining stored totals to clicks."""

from clickodds.operators.joins import lookup_batch, lookup_each
from clickodds.operators.key_totals import attach_totals, window_totals
from tests.helpers import get_executed_plan


def test_batch_lookup_with_many_keys_shuffles_table_once(
    spark, clicks, no_broadcasts, no_automatic_broadcasts
):
    lookup_df = spark.range(9999).selectExpr("id AS user_id", "-id AS negated")
    joined_df = lookup_batch(clicks, {("user_id",): lookup_df})
    assert get_executed_plan(joined_df).count("Exchange ") == 2
    assert joined_df.filter("negated = -user_id").count() == 10_000


def test_totals_joins_are_grouped_by_leading_key(clicks):
    leading_keys = []

    def lookup_spy(df, tables):
        leading_keys.extend(keys[0] for keys in tables)
        return lookup_each(df, tables)

    attach_totals(clicks, window_totals(clicks, 8), join=lookup_spy)
    assert leading_keys[:5] == ["user_id"] * 5
