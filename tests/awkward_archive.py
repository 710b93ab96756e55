"""A small test archive in which nearly every row is an edge case.

All data is synthetic, including the intentionally malformed JSON lines.
"""

import json
from pathlib import Path

import pyarrow.parquet as pq

from ordertally.schemas import FLAT_ITEM_FIELDS, FLOAT_TOTALS_DDL, as_schema
from ordertally.sources import archive
from tests.samples import INFINITY, NAN, make_arrow_table, at, item, line, order

SCHEMAS = {
    "order_docs": archive.DOCUMENTS_SCHEMA,
    "order_feed": archive.FEED_SCHEMA,
    "flat_lines": archive.FLAT_LINES_SCHEMA,
    "stored_totals": FLOAT_TOTALS_DDL,
    "totals_changes": archive.CHANGES_DDL,
}

LARGEST_ID, SMALLEST_ID = 2**63 - 1, -(2**63)

# Batch numbers need not start at 0 or be consecutive. Batch 9 has no line items.
ORDERS_BY_BATCH = {
    -2: [
        order(1, 1, item(1, 299.98), item(2, 0.125, 8)),
        order(1, 1, item(1, 299.98), item(2, 0.125, 8)),
        order(2, None, item(3), None, state=None),
        order(None, 2, item(None, 5.5, None), state="", city=""),
        order(3, 3, item(4, None), written_at=at(days=14, hours=23)),
        order(
            4,
            4,
            item(5, -0.125, quantity=-1),
            customer_fname=" ADA ",
            customer_lname="Twin",
        ),
        order(
            LARGEST_ID, SMALLEST_ID, item(LARGEST_ID, 2.5e7), state="qa ", pincode=None
        ),
        order(20, 20, item(20, NAN), item(21, 4.0), state="QB"),
        order(0, 0, item(0, 0.0, 0), pincode=0),
    ],
    5: [
        order(
            1,
            1,
            item(6, 20.0, quantity=3, price=6.0),
            city="Oakby",
            written_at=at(days=14),
        ),
        order(2, None, item(7, None), written_at=at(days=3)),
        order(3, 3, item(8, 1.5), written_at=at(days=1, microseconds=7)),
        order(4, 5, item(5, 9.0), customer_lname="twin", written_at=at(days=2)),
        order(5, 5, item(1), customer_fname="\u00c9va", customer_lname='O"Neil, \\'),
        order(6, 6, None, customer_fname="\u00e9va", customer_lname='O"Neil, \\'),
        order(21, 21, item(22, INFINITY), state="QB"),
    ],
    9: [
        order(7, 7, written_at=at(days=30)),
        order(8, 1, line_items=None, city="\U0001d538", written_at=at(days=31)),
        order(8, 1, line_items=None, city="\uff21", written_at=at(days=31)),
        order(1, None, written_at=at(days=40)),
    ],
    10: [
        order(1, 1, item(2, 0.5, 8), written_at=at(days=7)),
        order(None, None, item(9), city="x" * 5000),
        order(9, 8, item(10), customer_fname="\u00c9VA", customer_lname='o"neil, \\'),
        order(21, 21, item(22, 3.0), state="QB", written_at=at(hours=1)),
        *(
            order(30 + n, 9, item(40 + n), item(50 + n, 2.0, 8), item(None, 1, 9))
            for n in range(5)
        ),
    ],
}

_VALID_ORDER = order(60, 60, item(60), item(61, 2.25))
EDGE_CASE_LINES = [
    "",
    " \t ",
    "{}",
    "null",
    "42",
    "connection reset",
    line(_VALID_ORDER)[:40],
    line(_VALID_ORDER)[:-30],
    line(_VALID_ORDER)[:-1],
    f"  {line(_VALID_ORDER)}\t",
    line(_VALID_ORDER, "line_iems"),
    line(
        _VALID_ORDER,
        "Line_Items",
        note={"by": "phone", "v2": [1]},
        tags=[{"k": 1e3}, 2, {"k": True}],
    ),
    line(order(61, 61, item(62)), "line_iems"),
    line(order(62, 62), line_iems=[item(63)]),
    line(order(63, 63, line_items=None), line_iems=[item(64), None]),
    line(order(64, 64, line_items="none"), line_iems=[item(65)]),
    line(order(65, 65, line_items=item(66, "1.5"))),
    line(
        order("66", 66.0, item("67", 3), item(68, quantity=1.5), pincode=LARGEST_ID + 1)
    ),
    json.dumps(
        {"line_items": [item(69), 4, item(70)], "order_id": 67, "customer_id": 67}
    ),
    json.dumps(
        {"line_items": [{}], "customer_id": "", "order_id": [68], "city": "Elmford"}
    ),
]

STORED_TOTALS = [
    (1, 2, 3, 1.1),
    (1, 1, 1, None),
    (3, 1, 1, None),
    (None, 4, 4, 4.0),
    (None, 5, 5, 5.0),
    (77, 1, 1, 7.5),
    (77, 1, 1, 7.5),
]

TOTALS_CHANGES = [
    (1, 3, 4, 10.1, 0),
    (1, 3, 4, 10.1, 0),
    (1, 4, 6, None, 2),
    (1, 1, 1, 2.0, 7),
    (1, 1, 1, None, 7),
    (None, 1, 1, None, 2),
    (None, 1, 1, None, 2),
    (0, 1, 1, 1.0, 2),
    (88, 1, 2, 3.0, 7),
    (88, 2, 1, 1.0, 7),
]


def write_archive(output_dir: Path, **rows_by_table: list) -> str:
    """Write each archive table to Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        table = make_arrow_table(rows_by_table.get(name, []), as_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_edge_case_archive(output_dir: Path) -> str:
    orders = [
        document | {"batch_no": batch_no}
        for batch_no, batch in ORDERS_BY_BATCH.items()
        for document in batch
    ]
    flat_lines = [
        document
        | {
            name: (line_item or {}).get(field)
            for name, field in FLAT_ITEM_FIELDS.items()
        }
        for document in orders
        for line_item in document["line_items"] or []
    ]
    return write_archive(
        output_dir,
        order_docs=orders,
        order_feed=_build_feed_rows(),
        flat_lines=flat_lines,
        stored_totals=STORED_TOTALS,
        totals_changes=TOTALS_CHANGES,
    )


def _build_feed_rows() -> list[tuple]:
    # Exclude orders from state QB: they contain NaN and infinity, which JSON can't represent.
    files = [
        (batch_no, [line(document) for document in batch if document["state"] != "QB"])
        for batch_no, batch in ORDERS_BY_BATCH.items()
    ]
    files += [
        (10, EDGE_CASE_LINES),
        (5, EDGE_CASE_LINES[::-1]),
        (5, [*EDGE_CASE_LINES, ""]),
        (11, [""]),
    ]
    rows = [
        (file_id, batch_no, at(), text)
        for file_id, (batch_no, file_lines) in enumerate(files)
        for text in file_lines
    ]
    return [(line_id, *row) for line_id, row in enumerate(rows)]
