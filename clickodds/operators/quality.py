"""Data quality checks to run on raw logs before downstream processing."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.types import DoubleType, IntegralType, NumericType, StructType

from clickodds.functions.levels import decode_level
from clickodds.operators.joins import semi_join_keys
from clickodds.operators.prepare import union_logs
from clickodds.schema import ID, LEVEL_COLUMNS, UNKNOWN
from clickodds.sources.literals import create_local_df
from clickodds.sources.scratch import checkpoint


def profile_numeric_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, nulls, `UNKNOWN` sentinels and exact distinct values per numeric column."""
    frequencies_df = reduce(
        DataFrame.unionByName,
        (_count_value_frequencies(name, df) for name, df in tables.items()),
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_null = isnull("integer") & isnull("fraction")
    is_unknown = (col("integer") == UNKNOWN) | (col("fraction") == UNKNOWN)
    return frequencies_df.groupBy("table_name", "column_name").agg(
        F.sum("count").alias("row_count"),
        count_rows_where(is_null).alias("null_count"),
        count_rows_where(is_unknown).alias("unknown_count"),
        count_if(~is_null).alias("distinct_count"),
    )


def _count_value_frequencies(table_name: str, df: DataFrame) -> DataFrame:
    """Count each value per numeric column, storing integers separately to avoid precision loss."""
    numeric_fields = [
        field for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    value_structs = []
    for field in numeric_fields:
        value, null_value = col(field.name), lit(None)
        is_integer = isinstance(field.dataType, IntegralType)
        value_structs.append(
            struct(
                lit(field.name).alias("column_name"),
                (value if is_integer else null_value).cast("long").alias("integer"),
                (null_value if is_integer else value).cast("double").alias("fraction"),
            )
        )
    grouped_values = df.select(inline(array(*value_structs))).groupBy(
        "column_name", "integer", "fraction"
    )
    # Add zero counts so that the columns of an empty table still appear in the report.
    zero_counts_df = create_local_df(
        df.sparkSession,
        [(field.name, 0) for field in numeric_fields],
        "column_name string, count long",
    )
    frequencies_df = grouped_values.count().unionByName(
        zero_counts_df, allowMissingColumns=True
    )
    return frequencies_df.withColumn("table_name", lit(table_name))


def find_duplicate_ids(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Return duplicate click ids with ``<log>_rows`` per log and a count of distinct ``versions``.

    Rows are compared by SHA-256 digest, so the long list columns are never shuffled. Ids are
    counted first; if there are few duplicates, only their rows need to be hashed.
    """
    combined_df = union_logs(
        [df.withColumn("_log", lit(name)) for name, df in logs.items()]
    )
    duplicate_ids_df = checkpoint(
        combined_df.groupBy(ID).count().filter(col("count") > 1).select(ID)
    )
    digests_df = combined_df.select(
        ID, "_log", _row_hash(combined_df.drop("_log").schema).alias("digest")
    )
    duplicates_df = semi_join_keys(
        digests_df, duplicate_ids_df, duplicate_ids_df.count()
    )
    versions_df = duplicates_df.groupBy(ID, "digest").agg(
        *(count_if(col("_log") == name).alias(f"{name}_rows") for name in logs)
    )
    return versions_df.groupBy(ID).agg(
        *(F.sum(f"{name}_rows").alias(f"{name}_rows") for name in logs),
        count("*").alias("versions"),
    )


def _row_hash(schema: StructType) -> Column:
    """Return a row's SHA-256 digest. Adding zero normalizes -0.0 to 0.0 so both hash the same."""
    values = [
        (
            (col(f.name) + 0.0).alias(f.name)
            if isinstance(f.dataType, DoubleType)
            else f.name
        )
        for f in schema
    ]
    return unhex(sha2(to_json(struct(*values)), 256))


def find_invalid_requests(requests: DataFrame, scorable_df: DataFrame) -> DataFrame:
    """Return requested ids that would get no score, or more than one line, in the score file."""
    tagged_df = requests.select(ID, lit(True).alias("requested")).unionByName(
        scorable_df.select(ID, lit(False).alias("requested"))
    )
    counts_df = tagged_df.groupBy(ID).agg(
        count_if("requested").alias("request_rows"),
        count_if(~col("requested")).alias("scorable_rows"),
    )
    request_count = col("request_rows")
    scorable_count = col("scorable_rows")
    return counts_df.filter(
        (request_count > 0) & ((request_count != 1) | (scorable_count != 1))
    ).withColumns(
        {
            "output_rows": request_count * greatest(scorable_count, lit(1)),
            "problem": when(scorable_count == 0, "unscored").otherwise("multiplied"),
        }
    )


def check_level_codes(
    log: DataFrame, columns: Sequence[str] = LEVEL_COLUMNS
) -> DataFrame:
    """Return each level code in use with its decoded level, flagging collisions within a column."""
    codes_df = (
        log.unpivot([], list(columns), "column_name", "raw_code")
        .filter(isnotnull("raw_code"))
        .groupBy("column_name", "raw_code")
        .agg(count("*").alias("row_count"))
        .withColumn("decoded_level", decode_level(col("raw_code")))
    )
    # Few codes can share a level, but any number can decode to null, so give each of those its own
    # window partition.
    undecodable_code = when(isnull("decoded_level"), col("raw_code"))
    level_window = Window.partitionBy("column_name", "decoded_level", undecodable_code)
    has_collision = (count("*").over(level_window) > 1).alias("collides")
    return codes_df.select(
        "column_name", "raw_code", "decoded_level", "row_count", has_collision
    )
