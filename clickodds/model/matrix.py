"""Build model inputs from the feature table: column selection, splits and null imputation."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    nanvl,
    transform,
    when,
)
from pyspark.sql.types import NumericType

from clickodds.presets import HOLDOUT_HOUR
from clickodds.schema import DAY, DELIVERED_AT, DELIVERY_ID, HOUR, ID, LABEL, TIME

# The delivery columns come with late-arriving rows and would leak which labels were corrected.
NON_INPUT_COLUMNS = (ID, TIME, LABEL, DAY, HOUR, DELIVERY_ID, DELIVERED_AT)

# Lower than any real value, including the unknown sentinel, so one tree split can isolate nulls.
MISSING_INPUT = -999.0

SPLIT = "split"


def input_columns(
    features: DataFrame, exclude: Collection[str] = NON_INPUT_COLUMNS
) -> list[str]:
    """Return the numeric columns not in `exclude`, in schema order. Ids are treated as numeric."""
    return [
        field.name
        for field in features.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]


def input_array(inputs: Sequence[str]) -> Column:
    """Combine the inputs into an array of doubles, replacing null and NaN with `MISSING_INPUT`."""
    fill_value = lit(MISSING_INPUT)
    values = array(*inputs).cast("array<double>")
    return transform(
        values, lambda value: nanvl(coalesce(value, fill_value), fill_value)
    )


def split_by_label(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into labelled rows for training and unlabelled rows for scoring."""
    return features.filter(isnotnull(LABEL)), features.filter(isnull(LABEL))


def split_by_hour(
    features: DataFrame, hour: int = HOLDOUT_HOUR
) -> tuple[DataFrame, DataFrame]:
    """Split the labelled rows into those before `hour` and those at or after it.

    The holdout is time-based because the clicks to be scored also come after the labelled ones.
    """
    labelled_df, _ = split_by_label(features)
    return labelled_df.filter(col(HOUR) < hour), labelled_df.filter(col(HOUR) >= hour)


def add_split(features: DataFrame, hour: int = HOLDOUT_HOUR) -> DataFrame:
    """Add a column with each row's split: ``train``, ``validation`` or ``score``."""
    split = when(isnull(LABEL), "score").when(col(HOUR) < hour, "train")
    return features.withColumn(SPLIT, split.otherwise("validation"))


def to_matrix(
    features: DataFrame, inputs: Sequence[str], hour: int = HOLDOUT_HOUR
) -> DataFrame:
    """Return each click's id, time, ``split``, ``label`` and ordered ``features`` for any model."""
    return add_split(features, hour).select(
        ID,
        TIME,
        SPLIT,
        col(LABEL).cast("double").alias("label"),
        input_array(inputs).alias("features"),
    )
