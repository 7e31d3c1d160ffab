import pytest
from pyspark.sql.functions import lit

from clickodds.operators.encoding import build_dictionaries, encode_ids
from clickodds.operators.prepare import union_logs
from clickodds.schema import UNLABELLED_SCHEMA, SchemaError
from clickodds.sources.literals import create_local_df
from tests.helpers import assert_same_rows, make_click, create_df


def test_ids_are_encoded_in_numeric_order_and_only_brands_keep_missing_sentinel(spark):
    ids = [100, 9, 10, 9, -1, None, -5]
    columns = ["item_id", "item_brand_id"]
    df = create_local_df(
        spark, zip(ids, ids, ids), "raw long, item_id long, item_brand_id long"
    )
    assert_same_rows(
        encode_ids(df, build_dictionaries(df, columns), columns),
        zip(ids, [4, 2, 3, 2, 1, None, 0], [3, 1, 2, 1, -1, None, 0]),
    )


def test_union_logs_rejects_missing_or_mistyped_columns(spark):
    invalid_df = (
        create_df(spark, [make_click(1)])
        .drop("shop_id")
        .withColumn("user_id", lit(1.0))
    )
    with pytest.raises(
        SchemaError, match="user_id is double, not bigint; shop_id is missing"
    ):
        union_logs([invalid_df])


@pytest.fixture
def arrived(spark):
    rows = [
        make_click(3, user_id=15, item_brand_id=-1),
        make_click(4, user_id=5, item_brand_id=70),
        make_click(5, user_id=20, item_brand_id=60),
    ]
    return create_df(spark, rows, UNLABELLED_SCHEMA).withColumn("campaign", lit("sale"))


EXPECTED_AFTER_APPEND = [
    (1, 0, None, 0, None),
    (2, 1, None, 0, None),
    (3, 3, -1, None, "sale"),
    (4, 2, 1, None, "sale"),
    (5, 1, 0, None, "sale"),
]


def select_compared_columns(clicks_df):
    return clicks_df.select(
        "instance_id", "user_id", "item_brand_id", "is_trade", "campaign"
    )
