"""Column names, column groups and schema validation for the click log."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    AtomicType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

KeySet = tuple[str, ...]

ID = "instance_id"
TIME = "context_timestamp"
LABEL = "is_trade"
USER = "user_id"
ITEM = "item_id"
SHOP = "shop_id"
BRAND = "item_brand_id"

DAY = "day"
HOUR = "hour"
LOCAL_DATE = "local_date"
SCORE = "predicted_score"
DELIVERY_ID = "delivery_id"
DELIVERED_AT = "delivered_at"

# Sentinel for an attribute missing from the source data. Unlike null, it is a valid grouping key.
UNKNOWN = -1

ENTITY_COLUMNS = (USER, ITEM, SHOP, BRAND)

# Id columns that are label-encoded to dense codes, in descending order of cardinality.
ID_COLUMNS = ("context_id", USER, ITEM, SHOP, BRAND, "item_city_id")

# Columns whose codes consist of a two-digit prefix and a level.
LEVEL_COLUMNS = (
    "user_age_level",
    "user_occupation_id",
    "user_star_level",
    "context_page_id",
    "shop_star_level",
)

# Long string-encoded lists that no feature uses.
TEXT_COLUMNS = ("item_category_list", "item_property_list", "predict_category_property")

CLICK_SCHEMA = StructType(
    [
        StructField(ID, LongType()),
        StructField(ITEM, LongType()),
        StructField("item_category_list", StringType()),
        StructField("item_property_list", StringType()),
        StructField(BRAND, LongType()),
        StructField("item_city_id", LongType()),
        StructField("item_price_level", IntegerType()),
        StructField("item_sales_level", IntegerType()),
        StructField("item_collected_level", IntegerType()),
        StructField("item_pv_level", IntegerType()),
        StructField(USER, LongType()),
        StructField("extra_attr", IntegerType()),
        StructField("user_age_level", IntegerType()),
        StructField("user_occupation_id", IntegerType()),
        StructField("user_star_level", IntegerType()),
        StructField("context_id", LongType()),
        StructField(TIME, LongType()),
        StructField("context_page_id", IntegerType()),
        StructField("predict_category_property", StringType()),
        StructField(SHOP, LongType()),
        StructField("shop_review_num_level", IntegerType()),
        StructField("shop_review_positive_rate", DoubleType()),
        StructField("shop_star_level", IntegerType()),
        StructField("shop_score_service", DoubleType()),
        StructField("shop_score_delivery", DoubleType()),
        StructField("shop_score_description", DoubleType()),
        StructField(LABEL, IntegerType()),
    ]
)

UNLABELLED_SCHEMA = StructType([field for field in CLICK_SCHEMA if field.name != LABEL])

DELIVERY_SCHEMA = StructType(
    [
        StructField(DELIVERY_ID, LongType()),
        StructField(DELIVERED_AT, LongType()),
        *CLICK_SCHEMA,
    ]
)


def scalar_columns(df: DataFrame) -> list[str]:
    """Return the names of the scalar columns, which are always sortable."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def validate_schema(
    df: DataFrame, expected: StructType, optional: Collection[str] = ()
) -> None:
    """Raise `SchemaError` listing every missing or mistyped column. Extra columns are allowed."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in expected:
        if field.name not in actual_types:
            if field.name not in optional:
                errors.append(f"{field.name} is missing")
        elif actual_types[field.name].simpleString() != field.dataType.simpleString():
            errors.append(
                f"{field.name} is {actual_types[field.name].simpleString()}, "
                f"not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError("; ".join(errors))
