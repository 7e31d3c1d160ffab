"""Table exports for downstream consumers outside this library."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, FloatType, IntegerType, ShortType

from clickodds.model.matrix import MISSING_INPUT, SPLIT, input_columns, to_matrix
from clickodds.operators.narrowing import downcast_columns
from clickodds.operators.ordering import with_position
from clickodds.operators.sequences import SequenceMeasure
from clickodds.presets import HOLDOUT_HOUR, SEQUENCE_KEYS
from clickodds.schema import ID, TIME, KeySet
from clickodds.sources.stored import StoredTable

DAY_POSITION = "day_position"

DOWNCAST_TYPES = {
    SequenceMeasure.NEXT_GAP: FloatType(),
    SequenceMeasure.PREVIOUS_GAP: FloatType(),
    SequenceMeasure.POSITION: ShortType(),
    SequenceMeasure.SIZE: IntegerType(),
}


def export_in_time_order(clicks_df: DataFrame, path: str) -> DataFrame:
    """Write full click rows sorted by time and id, with a position column. File names follow that order."""
    sorted_df = with_position(clicks_df, [TIME, ID], DAY_POSITION)
    return StoredTable(clicks_df.sparkSession, path).replace(sorted_df)


def export_downcast_features(
    features_df: DataFrame,
    path: str,
    types: Mapping[SequenceMeasure, DataType] = DOWNCAST_TYPES,
    key_sets: Sequence[KeySet] = SEQUENCE_KEYS,
) -> DataFrame:
    """Write each click's downcast sequence features, with a count of the values that did not fit."""
    column_types = {
        m.column(keys): data_type for m, data_type in types.items() for keys in key_sets
    }
    downcast_df = downcast_columns(
        features_df.select(ID, TIME, *column_types), column_types
    )
    return StoredTable(features_df.sparkSession, path).replace(downcast_df)


def export_training_matrix(
    features_df: DataFrame, path: str, holdout_hour: int = HOLDOUT_HOUR
) -> DataFrame:
    """Write the training, validation and scoring sets, partitioned by split.

    The ordered input column names and the null sentinel are saved in the table metadata (`marks`).
    """
    input_cols = input_columns(features_df)
    metadata = {"inputs": input_cols, "missing_input": MISSING_INPUT}
    matrix_df = to_matrix(features_df, input_cols, holdout_hour)
    return StoredTable(features_df.sparkSession, path, [SPLIT]).replace(
        matrix_df, metadata
    )
