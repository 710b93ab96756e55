"""Repair JSON lines whose schema violations have an unambiguous fix."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    explode,
    is_variant_null,
    lit,
    schema_of_variant,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType, FloatType, LongType

from ordertally.schemas import HEADER_TYPES, ITEM_TYPES, ITEMS_KEY, KNOWN_SPELLINGS

# For each numeric type: regexes for the accepted JSON types and the accepted numeric strings.
_NUMERIC_PATTERNS = {
    LongType(): (r"\ABIGINT", r"\A-?[0-9]++\z"),
    FloatType(): (r"\A(BIGINT|DECIMAL|DOUBLE)", r"\A-?[0-9]++(\.[0-9]++)?\z"),
}


def repair_lines(lines: DataFrame) -> DataFrame:
    """Return ``raw_line``, the declared order fields after repair, and a ``repaired`` flag.

    A null ``line_items`` falls back to the misspelled array key, a single item is wrapped in an
    array, and plain numeric strings are cast to numbers. ``repaired`` is false if the line is
    still unreadable or has a type mismatch.
    """
    # Filters can't be pushed below a generator, so the explode prevents parsing the line twice.
    parsed = lines.withColumn("json", explode(array(try_parse_json("raw_line"))))
    document = col("json")
    raw_items = col("given")
    elements = col("elements")
    items_array = when(_is_object(raw_items), array(raw_items)).otherwise(
        raw_items.try_cast("array<variant>")
    )
    unpacked = parsed.withColumn(
        "given",
        coalesce(*(_get_variant_field(document, key) for key in KNOWN_SPELLINGS)),
    ).withColumn("elements", items_array)

    def is_invalid_item(element: Column) -> Column:
        return _is_present(element) & (
            ~_is_object(element) | _has_type_mismatch(element, ITEM_TYPES)
        )

    def parse_item(element: Column) -> Column:
        return when(_is_object(element), struct(*_fields(element, ITEM_TYPES)))

    has_invalid_items = raw_items.isNotNull() & (
        elements.isNull() | exists(elements, is_invalid_item)
    )
    is_repaired = (
        _is_object(document)
        & ~_has_type_mismatch(document, HEADER_TYPES)
        & ~has_invalid_items
    )
    return unpacked.select(
        "raw_line",
        *_fields(document, HEADER_TYPES),
        transform(elements, parse_item).alias(ITEMS_KEY),
        coalesce(is_repaired, lit(False)).alias("repaired"),
    )


def _fields(parent: Column, types: Mapping[str, DataType]) -> list[Column]:
    return [
        _try_cast_variant(_get_variant_field(parent, name), dtype).alias(name)
        for name, dtype in types.items()
    ]


def _has_type_mismatch(parent: Column, types: Mapping[str, DataType]) -> Column:
    values = [
        (_get_variant_field(parent, name), dtype)
        for name, dtype in types.items()
        if dtype in _NUMERIC_PATTERNS
    ]
    return reduce(
        or_,
        (
            value.isNotNull() & _try_cast_variant(value, dtype).isNull()
            for value, dtype in values
        ),
    )


def _try_cast_variant(value: Column, dtype: DataType) -> Column:
    text = value.cast("string")
    if dtype not in _NUMERIC_PATTERNS:
        return text
    type_pattern, number_pattern = _NUMERIC_PATTERNS[dtype]
    source_type = schema_of_variant(value)
    is_castable = when(source_type == "STRING", text.rlike(number_pattern)).otherwise(
        source_type.rlike(type_pattern)
    )
    return when(is_castable, text.try_cast(dtype))


def _get_variant_field(parent: Column, key: str) -> Column:
    """Return the value for ``key``, or SQL null if the key is absent or its value is JSON null."""
    value = try_variant_get(parent, f"$.{key}", "variant")
    return when(_is_present(value), value)


def _is_present(value: Column) -> Column:
    return value.isNotNull() & ~is_variant_null(value)


def _is_object(value: Column) -> Column:
    return schema_of_variant(value).startswith("OBJECT")
