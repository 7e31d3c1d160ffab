from clickodds.operators.quality import find_duplicate_ids, profile_numeric_columns
from clickodds.sources.literals import create_local_df
from tests.helpers import assert_same_rows, make_click, create_df


def test_duplicate_versions_are_distinguished_by_exact_value_and_null_position(spark):
    long_list = "7;" * 30_000
    pairs = {
        1: ({"shop_score_service": 0.0}, {"shop_score_service": -0.0}),
        2: ({"user_id": None}, {"user_id": None}),
        3: ({"user_id": None}, {"user_id": -1}),
        4: ({"item_brand_id": None}, {"item_city_id": None}),
        5: ({"item_property_list": None}, {"item_property_list": ""}),
        6: ({"item_property_list": long_list}, {"item_property_list": long_list + " "}),
    }
    logs = {
        name: create_df(
            spark, [make_click(click_id, **pair[i]) for click_id, pair in pairs.items()]
        )
        for i, name in enumerate(["old", "new"])
    }
    assert_same_rows(
        find_duplicate_ids(logs),
        [(click_id, 1, 1, 1 if click_id < 3 else 2) for click_id in pairs],
    )


def test_profile_counts_ids_beyond_double_precision_as_distinct(spark):
    df = create_local_df(
        spark, [(2**60, -1.0), (2**60 + 1, None), (-1, 0.5)], "id long, x double"
    )
    assert_same_rows(
        profile_numeric_columns({"log": df}),
        [("log", "id", 3, 0, 1, 3), ("log", "x", 3, 1, 1, 2)],
    )
