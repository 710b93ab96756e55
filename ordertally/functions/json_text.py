"""Expressions over raw JSON lines. All readers share these options so parsing is consistent."""

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, struct
from pyspark.sql.types import StringType, StructField, StructType

# Spark fills this field with the raw text when a line doesn't match the schema.
CORRUPT_RECORD_COLUMN = "_misfit"

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def with_corrupt_record_field(schema: StructType) -> StructType:
    return StructType(
        [*schema.fields, StructField(CORRUPT_RECORD_COLUMN, StringType())]
    )


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return line.rlike(r"\A[ \t]*+\z")


def is_json_object(line: Column) -> Column:
    """Check whether a line is a well-formed JSON object, regardless of its field values."""
    # With no data fields in the schema, only invalid syntax or a non-object is a corrupt record.
    parsed = from_json(line, with_corrupt_record_field(StructType()), JSON_OPTIONS)
    return parsed.eqNullSafe(
        struct(lit(None).cast("string").alias(CORRUPT_RECORD_COLUMN))
    )
