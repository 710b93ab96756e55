"""Read and write directories of JSON Lines order files.

Reads never fail on malformed input. A missing or mistyped field becomes null without affecting
other fields, a line that isn't a JSON object becomes a row of nulls, and a blank line is skipped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, from_json, inline, when
from pyspark.sql.types import ArrayType, StructField, StructType

from ordertally.functions.json_text import (
    JSON_OPTIONS,
    CORRUPT_RECORD_COLUMN,
    is_blank,
    is_json_object,
    with_corrupt_record_field,
)
from ordertally.schemas import (
    HEADER_COLUMNS,
    HEADER_SCHEMA,
    ITEM_SCHEMA,
    ITEMS_KEY,
    ORDER_SCHEMA,
    as_schema,
)

# By default, Spark ignores new files more than a week older than the latest file it has seen,
# which would silently drop late-arriving data.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def read_orders(
    spark: SparkSession,
    path: str,
    schema: StructType | str = ORDER_SCHEMA,
    **options: str,
) -> DataFrame:
    """Read a directory of orders as a batch.

    ``schema`` is a ``StructType`` or a DDL string; ``options`` are passed to the reader.
    """
    read_schema = as_schema(schema)
    reader = spark.read.schema(with_corrupt_record_field(read_schema)).option(
        "recursiveFileLookup", "true"
    )
    parsed = reader.options(**JSON_OPTIONS | options).json(path)
    return _nullify_malformed_records(parsed, read_schema.names).select(
        *read_schema.names
    )


def stream_orders(
    spark: SparkSession,
    path: str,
    schema: StructType | str = ORDER_SCHEMA,
    **options: str,
) -> DataFrame:
    """Read a directory of orders as a stream.

    Orders have no event timestamp, so ``written_at`` is the file modification time.
    """
    read_schema = as_schema(schema)
    reader = spark.readStream.schema(with_corrupt_record_field(read_schema))
    parsed = reader.options(**JSON_OPTIONS | FILE_STREAM_OPTIONS | options).json(path)
    timestamped = parsed.withColumn(
        "written_at", col("_metadata.file_modification_time")
    )
    return _nullify_malformed_records(timestamped, read_schema.names).select(
        *read_schema.names, "written_at"
    )


def stream_lines(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream unparsed lines from a directory as a ``raw_line`` column."""
    return (
        spark.readStream.options(**FILE_STREAM_OPTIONS | options)
        .text(path)
        .toDF("raw_line")
    )


def parse_lines(
    lines: DataFrame, candidate_keys: Sequence[str] = (ITEMS_KEY,)
) -> DataFrame:
    """Parse the ``raw_line`` column of a table or stream, keeping every row and column.

    Adds the declared order fields and:

    - ``line_kind``: 'blank', 'unreadable' or 'document';
    - ``mistyped``: whether the document has a field that doesn't match its declared type;
    - ``items_key``: the first of ``candidate_keys`` that holds an item array. That array becomes
      ``line_items``.
    """
    if not candidate_keys:
        raise ValueError("at least one spelling of the item array's key is needed")
    array_columns = {
        key: f"_items_{i}" for i, key in enumerate(dict.fromkeys(candidate_keys))
    }
    schema = StructType(
        [
            *HEADER_SCHEMA.fields,
            *(StructField(key, ArrayType(ITEM_SCHEMA)) for key in array_columns),
        ]
    )
    fields = [*HEADER_COLUMNS, *array_columns.values()]
    document = from_json("raw_line", with_corrupt_record_field(schema), JSON_OPTIONS)
    # The generator blocks predicate pushdown, so downstream filters don't parse the line again.
    parsed = lines.select(
        "*", inline(array(document)).alias(*fields, CORRUPT_RECORD_COLUMN)
    )
    line_kind = (
        when(is_blank(col("raw_line")), "blank")
        .when(col("_readable"), "document")
        .otherwise("unreadable")
    )
    matched_keys = [
        when(col(column).isNotNull(), key) for key, column in array_columns.items()
    ]
    return _nullify_malformed_records(parsed, fields).select(
        *lines.columns,
        *HEADER_COLUMNS,
        coalesce(*array_columns.values()).alias(ITEMS_KEY),
        coalesce(*matched_keys).alias("items_key"),
        line_kind.alias("line_kind"),
        (col("_readable") & col(CORRUPT_RECORD_COLUMN).isNotNull()).alias("mistyped"),
    )


def write_orders(orders: DataFrame, path: str) -> DataFrame:
    """Write order documents to a new directory of JSON Lines files and read them back."""
    orders.write.json(path)
    # Spark serializes NaN and infinities as strings; in its own output they are safe to read as
    # numbers.
    return read_orders(
        orders.sparkSession, path, orders.schema, allowNonNumericNumbers="true"
    )


def _nullify_malformed_records(parsed: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add a ``_readable`` flag and set ``fields`` to null for malformed records.

    After a syntax error inside the item array, Spark's parser still returns partial results. Only
    the few records it flags as corrupt are revalidated to catch this case.
    """
    corrupt_record = col(CORRUPT_RECORD_COLUMN)
    flagged = parsed.withColumn(
        "_readable", corrupt_record.isNull() | is_json_object(corrupt_record)
    )
    return flagged.withColumns(
        {name: when(col("_readable"), col(name)) for name in fields}
    )
