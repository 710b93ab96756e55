"""Detect schema drift by profiling the keys and JSON types present in a feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    flatten,
    from_json,
    get,
    inline,
    lit,
    map_entries,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    when,
)

from ordertally.functions.json_text import JSON_OPTIONS, is_json_object
from ordertally.schemas import ITEM_COLUMNS, ITEMS_KEY, ORDER_COLUMNS

DECLARED_PATHS = [*ORDER_COLUMNS, *(f"{ITEMS_KEY}[].{field}" for field in ITEM_COLUMNS)]

# Match a key, a string value or a run of digits. Strings match in full, so their contents are never
# mistaken for syntax. Capture groups hold what masking preserves: the key, or the value's quotes.
_STRING_BODY_PATTERN = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_TOKEN_PATTERN = rf'("{_STRING_BODY_PATTERN}"\s*+:)|("){_STRING_BODY_PATTERN}(")|-?\d++'


def profile_json_keys(lines: DataFrame) -> DataFrame:
    """Return one row per key path and JSON type in the lines that are JSON objects.

    Paths cover one nesting level: ``K``, ``K.F`` in an object, and ``K[].F`` in an array's objects.
    Values are masked first, which reduces millions of lines to a few distinct structures
    (outlines). Only those outlines are parsed for key paths.
    """
    outlines = (
        lines.filter(is_json_object(col("raw_line")))
        .groupBy(_mask_json_values(col("raw_line")).alias("outline"))
        .agg(count("*").alias("lines"), F.min("batch_no").alias("first_batch"))
    )
    key_paths = flatten(transform(_members(col("outline")), _extract_key_paths))
    # Sorting makes duplicate paths adjacent. Flag the first so each line is counted only once.
    flagged_paths = transform(
        "found",
        lambda path, index: path.withField(
            "first", ~path.eqNullSafe(get("found", index - 1))
        ),
    )
    return (
        outlines.withColumn("found", sort_array(key_paths))
        .select("lines", "first_batch", inline(flagged_paths))
        .groupBy("key_path", "json_type")
        .agg(
            F.sum("lines").alias("occurrences"),
            F.sum(when(col("first"), col("lines"))).alias("line_count"),
            F.min("first_batch").alias("first_batch"),
        )
        .withColumn("declared", col("key_path").isin(DECLARED_PATHS))
    )


def _mask_json_values(line: Column) -> Column:
    """Replace every JSON string value with an empty string and every run of digits with 0."""
    # Line breaks are JSON whitespace and never occur within a line, so they can delimit tokens.
    # An empty delimiter pair marks a removed run of digits.
    delimited = regexp_replace(line, _TOKEN_PATTERN, "\n$1$2$3\r")
    return replace(delimited, lit("\n\r"), lit("0"))


def _members(outline: Column) -> Column:
    """Return an object's key-value entries, with the values as JSON text."""
    return map_entries(from_json(outline, "map<string,string>", JSON_OPTIONS))


def _extract_key_paths(member: Column) -> Column:
    """Return the key path of a top-level member, followed by those of its direct children."""
    key, value = member["key"], member["value"]
    is_array = value.startswith("[")
    prefix = concat(key, when(is_array, "[].").otherwise("."))
    elements = from_json(value, "array<string>", JSON_OPTIONS)
    candidates = when(is_array, elements).otherwise(array(value))
    objects = F.filter(candidates, lambda candidate: candidate.startswith("{"))
    nested_paths = transform(
        flatten(transform(objects, _members)),
        lambda child: _key_path_struct(concat(prefix, child["key"]), child["value"]),
    )
    return concat(array(_key_path_struct(key, value)), nested_paths)


def _key_path_struct(key_path: Column, value: Column) -> Column:
    json_type = (
        when(value.isNull(), "null")
        .when(value == "", "string")
        .when(value == "0", "integer")
        .when(value.isin("true", "false"), "boolean")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .otherwise("decimal")
    )
    return struct(key_path.alias("key_path"), json_type.alias("json_type"))
