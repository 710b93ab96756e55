"""Tests for reading JSON orders. The corrupt lines are synthetic."""

import json
import random
from collections import Counter

import pytest

from ordertally.operators.feed_checks import validate_lines
from ordertally.operators.flatten import flatten
from ordertally.operators.key_census import profile_json_keys
from ordertally.operators.totals import TOTALS_INPUT_COLUMNS
from ordertally.schemas import (
    HEADER_TYPES,
    ITEM_TYPES,
    KNOWN_SPELLINGS,
    ORDER_COLUMNS,
    ORDER_DDL,
    ORDER_SCHEMA,
    SINGLE_ITEM_ORDER_SCHEMA,
    as_schema,
    order_schema_for,
)
from ordertally.sources.json_orders import parse_lines, read_orders, write_orders
from tests.awkward_archive import EDGE_CASE_LINES
from tests.comparing import assert_same_rows
from tests.samples import INFINITY, NAN, documents, make_df, item, line, order

FUZZ_VALUES = [
    *(None, True, 7, -1.5, 2**63, "7", "", "NaN", '":3, "x": [', "tab\t\\"),
    *(
        [],
        [1],
        [None],
        [[{}]],
        [{"order_id": 5}, "x"],
        {},
        {"order_id": 5, "line_items": []},
    ),
]
TRICKY_LINES = [
    *(
        "\x00{\x00}",
        "\x0c",
        "123 orders sent",
        "null pointer",
        "[INFO] started",
        "{oops}",
    ),
    '{"order_id": 1, "line_items": [{"order_item_id": 007}]}',
    '{"order_id": 1, "city": "raw\ttab"}',
    '{"order_id": -0, "customer_id": 1E+2, "pincode": 1e-5, "": {"": 1}}',
    r'{"order\u005fid": 5, "city": "\ud83d\ude00", "_misfit": "x"}',
    line(order(2, 2, item(2), city='\\"' * 50_000)),
]
JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    int: "integer",
    float: "decimal",
    str: "string",
    list: "array",
    dict: "object",
}


@pytest.fixture(scope="module")
def damaged_lines() -> list[str]:
    rng = random.Random(1)
    return (
        EDGE_CASE_LINES
        + TRICKY_LINES
        + [_generate_corrupt_line(rng, order_id) for order_id in range(1500)]
    )


def _generate_corrupt_line(rng: random.Random, order_id: int) -> str:
    def corrupt_fields(fields: dict) -> dict:
        for key in [*fields, "line_iems", 'odd "key":1']:
            if rng.random() < 0.07 and not isinstance(fields.get(key), str):
                fields[key] = rng.choice(FUZZ_VALUES)
        sampled_fields = [pair for pair in fields.items() if rng.random() < 0.95]
        return dict(rng.sample(sampled_fields, len(sampled_fields)))

    items = [corrupt_fields(item(order_id, 2.5)) for _ in range(rng.randrange(3))]
    separators = rng.choice([(",", ":"), (" , ", "\t: ")])
    text = json.dumps(
        corrupt_fields(json.loads(line(order(order_id, 1, *items)))),
        separators=separators,
    )
    return text[: rng.randrange(len(text))] if rng.random() < 0.15 else text


def _parse_json_object(text: str) -> dict | None:
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _cast_fields(fields: dict, field_types: dict) -> dict:
    def cast_value(value, type_name: str):
        if type_name == "long":
            return value if type(value) is int and -(2**63) <= value < 2**63 else None
        if type_name == "float":
            return float(value) if type(value) in (int, float) else None
        return value

    return {
        name: cast_value(fields.get(name), dtype.typeName())
        for name, dtype in field_types.items()
    }


def _is_item_array(value) -> bool:
    return isinstance(value, list) and all(
        isinstance(element, dict | None) for element in value
    )


def _reference_parse_line(text: str) -> dict:
    fields = _parse_json_object(text) or {}
    raw_items, items = fields.get("line_items"), None
    if _is_item_array(raw_items):
        items = [
            None if raw_item is None else _cast_fields(raw_item, ITEM_TYPES)
            for raw_item in raw_items
        ]
    return _cast_fields(fields, HEADER_TYPES) | {"line_items": items}


def _reference_rejection_reason(text: str) -> str | None:
    def has_type_mismatch(raw_fields: dict, field_types: dict) -> bool:
        typed_fields = _cast_fields(raw_fields, field_types)
        return any(
            typed_fields[name] is None and raw_fields.get(name) is not None
            for name in field_types
        )

    fields = _parse_json_object(text)
    if fields is None:
        return "unreadable"
    items = fields.get("line_items")
    if items is None and isinstance(fields.get("line_iems"), list):
        return "misspelled_key"
    if items is not None and not _is_item_array(items):
        return "wrong_shape"
    has_invalid_item = any(
        has_type_mismatch(raw_item or {}, ITEM_TYPES) for raw_item in items or []
    )
    if has_invalid_item or has_type_mismatch(fields, HEADER_TYPES):
        return "wrong_type"
    if fields.get("order_id") is None or fields.get("customer_id") is None:
        return "missing_id"
    return None if items else "no_items"


def _make_lines_df(spark, lines):
    return make_df(
        spark, [(text, 0) for text in lines], "raw_line string, batch_no bigint"
    )


def test_directory_and_column_readers_match_reference_parser(
    spark, harness, damaged_lines
):
    expected = [
        _reference_parse_line(text) for text in damaged_lines if text.strip(" \t")
    ]
    harness.send_lines(*damaged_lines)
    loaded_df = read_orders(spark, str(harness.inbox))
    parsed_df = parse_lines(_make_lines_df(spark, damaged_lines)).filter(
        "line_kind != 'blank'"
    )

    assert_same_rows(loaded_df, expected)
    assert_same_rows(parsed_df.select(*ORDER_COLUMNS), expected)
    assert loaded_df.count() == len(expected)
    for column in ("order_id", "line_items"):
        assert_same_rows(loaded_df.select(column), [(row[column],) for row in expected])


def test_schema_pruning_preserves_selected_values(spark, harness, damaged_lines):
    harness.send_lines(*damaged_lines)
    full_df = read_orders(spark, str(harness.inbox))
    pruned_df = read_orders(
        spark, str(harness.inbox), order_schema_for(TOTALS_INPUT_COLUMNS)
    )
    assert_same_rows(
        flatten(pruned_df, TOTALS_INPUT_COLUMNS), flatten(full_df, TOTALS_INPUT_COLUMNS)
    )


def test_rejection_reasons_match_reference_validator(spark, damaged_lines):
    expected = [
        (text, _reference_rejection_reason(text))
        for text in damaged_lines
        if text.strip(" \t")
    ]
    validated_df = validate_lines(_make_lines_df(spark, damaged_lines))
    assert_same_rows(validated_df.select("raw_line", "reason"), expected)


def test_json_key_profile_matches_reference_counts(spark, damaged_lines):
    occurrences, line_counts = Counter(), Counter()
    for fields in filter(None, map(_parse_json_object, damaged_lines)):
        entries = list(fields.items())
        for key, value in fields.items():
            prefix, children = (
                (f"{key}[].", value) if type(value) is list else (f"{key}.", [value])
            )
            objects = [child for child in children if type(child) is dict]
            entries += [
                (prefix + name, nested_value)
                for obj in objects
                for name, nested_value in obj.items()
            ]
        path_types = [(path, JSON_TYPES[type(value)]) for path, value in entries]
        occurrences.update(path_types)
        line_counts.update(set(path_types))

    profile_df = profile_json_keys(_make_lines_df(spark, damaged_lines)).drop(
        "first_batch", "declared"
    )
    assert_same_rows(
        profile_df, [(*key, occurrences[key], line_counts[key]) for key in occurrences]
    )


def test_ddl_and_struct_type_schemas_are_equivalent(spark, harness):
    harness.send_lines(*EDGE_CASE_LINES)
    input_path = str(harness.inbox)
    assert as_schema(ORDER_DDL) == ORDER_SCHEMA
    assert_same_rows(
        read_orders(spark, input_path, ORDER_DDL), read_orders(spark, input_path)
    )


def test_schema_mismatch_nulls_items_but_preserves_rows(spark, harness):
    harness.send_lines(
        line(order(1, 5, item(1))), line(order(2, 6, line_items=item(2)))
    )
    orders_df = read_orders(spark, str(harness.inbox), SINGLE_ITEM_ORDER_SCHEMA)
    ids_df = orders_df.select("order_id", "customer_id", "line_items.order_item_id")
    assert_same_rows(ids_df, [(1, 5, None), (2, 6, 2)])


def test_misspelled_key_silently_yields_no_items(spark, harness):
    harness.send_lines(line(order(1, 5, item(1)), "line_iems"))
    orders_df = read_orders(spark, str(harness.inbox))
    assert (orders_df.count(), flatten(orders_df).count()) == (1, 0)


@pytest.mark.parametrize(
    ("spellings", "expected"),
    [
        (
            KNOWN_SPELLINGS,
            [(1, "line_iems", [1]), (2, "line_items", []), (3, None, None)],
        ),
        (
            ["lines", "line_iems"],
            [(1, "line_iems", [1]), (2, "line_iems", [2]), (3, "lines", [3])],
        ),
        (
            ["line_items", "LINE_ITEMS"],
            [(1, None, None), (2, "line_items", []), (3, None, None)],
        ),
    ],
)
def test_uses_first_key_spelling_with_array_value(spark, spellings, expected):
    lines = [
        line(order(1, 5, item(1)), "line_iems"),
        line(order(2, 5), line_iems=[item(2)]),
        line(order(3, 5, item(3)), "lines"),
    ]
    parsed_df = parse_lines(_make_lines_df(spark, lines), spellings)
    assert_same_rows(
        parsed_df.select("order_id", "items_key", "line_items.order_item_id"), expected
    )


def test_orders_round_trip_through_json(spark, tmp_path):
    orders_df = documents(
        spark,
        order(1, None, item(1, 299.98), None, item(None, None, None, quantity=None)),
        order(
            2, 5, item(2, NAN), item(3, -INFINITY), city='two\nlines, "quoted" \\ 市'
        ),
        order(None, 5, line_items=None, state=""),
        order(3, 5),
    ).select(*ORDER_COLUMNS)
    assert_same_rows(write_orders(orders_df, str(tmp_path / "orders")), orders_df)
