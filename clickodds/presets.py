"""Default keys, target days and lookback windows for the standard feature set."""

from dataclasses import dataclass

from clickodds.schema import BRAND, ITEM, SHOP, USER, KeySet

UTC_OFFSET_HOURS = 8
TARGET_DAY = 7
LOOKBACK_DAYS = (2, 7)

# Labelled clicks before this local hour form the training set; the rest form the validation set.
HOLDOUT_HOUR = 10

# Optional extra training day with regular traffic (the target day is a sale day).
EXTRA_DAY = 4

# Partition keys for the same-day click sequence features.
SEQUENCE_KEYS = (
    (USER,),
    (USER, ITEM),
    (USER, SHOP),
    (USER, BRAND),
    (USER, SHOP, BRAND),
)

ITEM_SIDE_KEYS = ((ITEM,), (SHOP,), (BRAND,), (SHOP, BRAND))

# Grouping keys for click and conversion counts over the lookback windows.
HISTORY_KEYS = (
    (USER,),
    (ITEM,),
    (SHOP,),
    (BRAND,),
    (SHOP, BRAND),
    (USER, ITEM),
    (USER, SHOP),
    (USER, BRAND),
    (USER, SHOP, BRAND),
)

# Columns whose lookback mean and variance describe user preferences or a product's audience.
HISTORY_MOMENT_COLUMNS = {
    (USER,): (
        "context_page_id",
        "item_collected_level",
        "item_price_level",
        "item_pv_level",
        "item_sales_level",
        "shop_review_num_level",
        "shop_review_positive_rate",
        "shop_score_delivery",
        "shop_score_service",
        "shop_score_description",
        "shop_star_level",
    ),
    (ITEM,): ("context_page_id", "user_age_level", "user_star_level"),
    (SHOP,): ("context_page_id", "user_age_level", "user_star_level"),
    (BRAND,): ("user_age_level", "user_star_level"),
}

# Columns whose distinct values are counted over the lookback window.
HISTORY_DISTINCT_COLUMNS = {(USER,): (ITEM, SHOP, BRAND)}


@dataclass(frozen=True)
class FeatureSpec:
    """Feature table configuration. The defaults produce the 56 standard features for day 7."""

    target_days: tuple[int, ...] = (TARGET_DAY,)
    lookbacks: tuple[int, ...] = LOOKBACK_DAYS
    sequence_keys: tuple[KeySet, ...] = SEQUENCE_KEYS
    history_keys: tuple[KeySet, ...] = HISTORY_KEYS

    def __post_init__(self) -> None:
        if not self.lookbacks or min(self.lookbacks) < 1:
            raise ValueError("look-back windows must be at least one day long")


STANDARD_FEATURES = FeatureSpec()
