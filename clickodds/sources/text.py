"""Parse whitespace-separated text logs in which each file has its own header.

A file may be a folder of part files, which are concatenated in path order, with the header in the
first part only. See `delivery` for file discovery.

Large files are read in input splits like any other text. Headers and line offsets are joined in
from small lookup tables, so no file is funnelled through a single task and no lines are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    explode_outer,
    first,
    get,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    size,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from clickodds.functions.fields import (
    FIELD_KINDS,
    infer_field_kind,
    are_numbers_valid,
    parse_numbers,
    parse_string,
    split_fields,
)
from clickodds.functions.keys import all_not_null
from clickodds.operators.joins import broadcast_if_small, join_lookup
from clickodds.schema import CLICK_SCHEMA, ID, TIME
from clickodds.sources.delivery import FILE_KIND, FILE_NAME, TextSource, locate_files
from clickodds.sources.scratch import checkpoint

LINE_NO = "line_no"
LINE_TEXT = "line_text"
FILE_KEY_COLUMNS = (FILE_KIND, FILE_NAME)

LINE_SCHEMA = StructType(
    [
        StructField(FILE_NAME, StringType()),
        StructField(FILE_KIND, StringType()),
        StructField(LINE_NO, LongType()),
        StructField(LINE_TEXT, StringType()),
    ]
)

# Every line after the header gets a status: one of these two, or its rejection reason.
STATUS = "status"
STATUS_VALID = "good"
STATUS_BLANK = "blank"

# A header is about 1 KB, so it counts as this many narrow rows against the broadcast limit.
_HEADER_WEIGHT = 32

_MAX_EXACT_DOUBLE = 2**53


def read_text_files(
    spark: SparkSession,
    source: TextSource,
    schema: StructType | None = CLICK_SCHEMA,
    required: Sequence[str] = (ID, TIME),
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Parse named files or a delivery folder, optionally `only` some ``<kind>/<name>`` entries.

    The output matches `parse_line_table` and is checkpointed, so it is cheap to read repeatedly.
    If `schema` is None, an extra pass infers it from the columns of all headers.
    """
    files = locate_files(spark, source, only)
    lines_df = spark.read.text(
        files.paths, lineSep="\n", recursiveFileLookup=True
    ).select(
        col("_metadata.file_path").alias("_path"),
        col("_metadata.file_block_start").alias("_split"),
        monotonically_increasing_id().alias("_serial"),
        col("value").alias(LINE_TEXT),
    )
    file_columns = files.describe(col("_path"))
    part_window = Window.partitionBy(*FILE_KEY_COLUMNS).orderBy("_path")
    headers_df = checkpoint(
        lines_df.filter(col("_split") == 0)
        .groupBy("_path")
        .agg(min_by(LINE_TEXT, "_serial").alias("first_line"))
        .withColumns(file_columns)
        .select("_path", first("first_line").over(part_window).alias(LINE_TEXT))
    )
    if schema is None:
        schema = _profile_to_schema(_profile_columns(lines_df, headers_df, "_path"))
    # `_serial` depends on how a scan packs splits into partitions, so checkpoint a single scan
    # and derive the line numbers from it.
    parsed_df = checkpoint(
        _parse_lines(lines_df, headers_df, "_path", schema, required)
    )
    numbered_df = _add_line_numbers(parsed_df, file_columns).filter(col(LINE_NO) > 1)
    return numbered_df.select(
        *FILE_KEY_COLUMNS, LINE_NO, STATUS, LINE_TEXT, *schema.names
    )


def parse_line_table(
    lines_df: DataFrame,
    schema: StructType = CLICK_SCHEMA,
    required: Sequence[str] = (ID, TIME),
) -> DataFrame:
    """Parse files stored as a table with `LINE_SCHEMA`.

    Returns one row per line after the header: its file, ``line_no``, ``status``, the columns of
    `schema` and, for invalid lines, ``line_text``. Header columns not in `schema` are ignored, and
    columns missing from a header are null. The status is the first of these that applies:

    - ``blank``: the line has no fields;
    - ``field_count``: it has more or fewer fields than its header;
    - ``bad_value``: a field cannot be parsed as its column's type;
    - ``missing_key``: a `required` column is null;
    - ``good``.
    """
    data_df = lines_df.filter(col(LINE_NO) > 1).select(
        *FILE_KEY_COLUMNS, LINE_NO, LINE_TEXT
    )
    return _parse_lines(
        data_df, lines_df.filter(col(LINE_NO) == 1), FILE_NAME, schema, required
    )


def profile_line_table(lines_df: DataFrame) -> DataFrame:
    """Count each header column's null, integer, decimal and text fields, and infer its type.

    The inferred type fits all fields, except that a column with integers too large to be exact as
    doubles stays ``bigint``: rejecting its few decimals avoids rounding all of its ids.
    Repeated headers and lines with the wrong number of fields are excluded.
    """
    profile_df = _profile_columns(
        lines_df, lines_df.filter(col(LINE_NO) == 1), FILE_NAME
    )
    return profile_df.drop("place")


def get_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines as typed rows, each with its file and line number."""
    return parsed_df.filter(col(STATUS) == STATUS_VALID).drop(STATUS, LINE_TEXT)


def get_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their raw text and rejection ``reason``."""
    return parsed_df.filter(~col(STATUS).isin(STATUS_VALID, STATUS_BLANK)).select(
        *FILE_KEY_COLUMNS, LINE_NO, col(STATUS).alias("reason"), LINE_TEXT
    )


def _add_line_numbers(
    lines_df: DataFrame, file_columns: dict[str, Column]
) -> DataFrame:
    """Add each line's file and line number (position in its split plus lines in earlier splits)."""
    split_window = Window.partitionBy(*FILE_KEY_COLUMNS).orderBy("_path", "_split")
    offset = F.sum("lines").over(split_window) - col("last_serial")
    offsets_df = checkpoint(
        lines_df.groupBy("_path", "_split")
        .agg(count("*").alias("lines"), F.max("_serial").alias("last_serial"))
        .withColumns(file_columns)
        .select("_path", "_split", *FILE_KEY_COLUMNS, offset.alias("_shift"))
    )
    joined_df = join_lookup(
        lines_df, broadcast_if_small(offsets_df), ["_path", "_split"]
    )
    return joined_df.withColumn(LINE_NO, col("_serial") + col("_shift"))


def _split_and_join_headers(
    lines_df: DataFrame, headers_df: DataFrame, join_key: str, **header_exprs: Column
) -> DataFrame:
    """Split lines into ``_fields`` and join `header_exprs`, computed from each header's ``names``."""
    header_info_df = headers_df.withColumn(
        "names", split_fields(LINE_TEXT)
    ).withColumns(header_exprs)
    lookup_df = broadcast_if_small(
        header_info_df.select(join_key, *header_exprs), _HEADER_WEIGHT
    )
    return join_lookup(
        lines_df.withColumn("_fields", split_fields(LINE_TEXT)), lookup_df, [join_key]
    )


def _parse_lines(
    lines_df: DataFrame,
    headers_df: DataFrame,
    join_key: str,
    schema: StructType,
    required: Sequence[str],
) -> DataFrame:
    """Add the status and the typed columns of `schema`, keeping raw text for invalid lines only."""
    numeric_schema = StructType(
        [field for field in schema if isinstance(field.dataType, NumericType)]
    )
    string_columns = [name for name in schema.names if name not in numeric_schema.names]
    field_indices = transform(
        lit([*numeric_schema.names, *string_columns]),
        lambda name: (array_position("names", name) - 1).cast("int"),
    )
    fields_df = _split_and_join_headers(
        lines_df, headers_df, join_key, _width=size("names"), _places=field_indices
    )
    fields_df = fields_df.withColumn(
        "_ordered", transform("_places", lambda i: get("_fields", i))
    )
    numeric_values = parse_numbers(
        F.slice("_ordered", 1, len(numeric_schema)), numeric_schema
    )
    string_values = {
        name: parse_string(get("_ordered", index))
        for index, name in enumerate(string_columns, start=len(numeric_schema))
    }
    # Exploding a one-element array stops a later filter from re-evaluating the parse at each use.
    parsed_df = fields_df.withColumn("_numbers", explode_outer(array(numeric_values)))
    status = (
        when(size("_fields") == 0, STATUS_BLANK)
        .when(~size("_fields").eqNullSafe(col("_width")), "field_count")
        .when(~are_numbers_valid(col("_numbers"), numeric_schema), "bad_value")
        .when(~all_not_null(required), "missing_key")
        .otherwise(STATUS_VALID)
    )
    typed_df = (
        parsed_df.withColumns(string_values)
        .select("*", "_numbers.*")
        .withColumn(STATUS, status)
    )
    invalid_text = when(
        ~col(STATUS).isin(STATUS_VALID, STATUS_BLANK), col(LINE_TEXT)
    ).alias(LINE_TEXT)
    return typed_df.select(
        *lines_df.drop(LINE_TEXT).columns, STATUS, invalid_text, *schema.names
    )


def _profile_columns(
    lines_df: DataFrame, headers_df: DataFrame, join_key: str
) -> DataFrame:
    """Profile columns as in `profile_line_table`, adding each one's lowest header index (``place``)."""
    fields = col("_fields")
    header_names = col("_names")
    # Header lines, including repeated ones, contribute column names but no values.
    field_value = when(~col("is_header"), get(fields, "place"))
    is_large_integer = (col("kind") == "integer") & ~col("field").try_cast(
        "long"
    ).between(-_MAX_EXACT_DOUBLE, _MAX_EXACT_DOUBLE)
    counts_df = (
        _split_and_join_headers(lines_df, headers_df, join_key, _names=col("names"))
        .withColumn("is_header", fields == header_names)
        .select(
            fields,
            "is_header",
            posexplode(when(size(fields) == size(header_names), header_names)).alias(
                "place", "name"
            ),
        )
        .select(col("name").alias("column_name"), "place", field_value.alias("field"))
        .withColumn("kind", when(isnotnull("field"), infer_field_kind(col("field"))))
        .groupBy("column_name")
        .agg(
            F.min("place").alias("place"),
            *(count_if(col("kind") == k).alias(f"{k}_fields") for k in FIELD_KINDS),
            count_if(is_large_integer).alias("long_fields"),
        )
    )
    inferred_type = (
        when(col("text_fields") > 0, "string")
        .when((col("decimal_fields") > 0) & (col("long_fields") == 0), "double")
        .otherwise("bigint")
    )
    return counts_df.withColumn("inferred_type", inferred_type).drop("long_fields")


def _profile_to_schema(profile_df: DataFrame) -> StructType:
    columns = sorted(
        profile_df.select("place", "column_name", "inferred_type").collect()
    )
    return StructType(
        [StructField(name, DataType.fromDDL(dtype)) for _, name, dtype in columns]
    )
