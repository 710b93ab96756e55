"""Test feed and order checks against hand-computed results. The corrupt lines are synthetic."""

from ordertally.operators import feed_checks, order_checks
from ordertally.schemas import ORDER_SCHEMA
from tests.comparing import assert_same_rows
from tests.samples import NAN, at, documents, make_df, item, line, order

VALID_LINE = line(order(1, 5, item(1), None))
MISSPELLED_LINE = line(order(2, 5, item(2, 4.0)), "line_iems")


def _make_feed_df(spark, *files: tuple[int, list[str]]):
    """Build a raw-line DataFrame from one (batch_no, lines) pair per file. File IDs start at 0."""
    rows = [
        (file_id, batch_no, text)
        for file_id, (batch_no, lines) in enumerate(files)
        for text in lines
    ]
    return make_df(spark, rows, "file_id bigint, batch_no bigint, raw_line string")


def test_null_rate_is_flagged_only_above_threshold(spark):
    lines_df = _make_feed_df(
        spark,
        (0, [VALID_LINE] * 71 + ["junk"] * 29 + [""]),
        (1, [MISSPELLED_LINE]),
        (2, [" "]),
    )
    rates_df = feed_checks.null_rates(lines_df, threshold=0.29)
    assert rates_df.count() == 3 * 13
    assert_same_rows(
        rates_df.filter("field_name IN ('line_items', 'order_item_id')"),
        [
            (0, "line_items", 100, 29, 0.29, False),
            (0, "order_item_id", 142, 71, 0.5, True),
            (1, "line_items", 1, 1, 1.0, True),
            (1, "order_item_id", 0, 0, None, False),
            (2, "line_items", 0, 0, None, False),
            (2, "order_item_id", 0, 0, None, False),
        ],
    )


def test_audit_flags_file_with_orders_but_no_items(spark):
    lines_df = _make_feed_df(
        spark,
        (0, [VALID_LINE, VALID_LINE, "", VALID_LINE[:-5]]),
        (0, [MISSPELLED_LINE]),
        (0, ["junk"]),
    )
    assert_same_rows(
        feed_checks.audit_files(lines_df),
        [
            (0, 4, 1, 1, 2, 4, 20.0, False),
            (1, 1, 0, 0, 1, 0, None, True),
            (2, 1, 0, 1, 0, 0, None, False),
        ],
    )


def test_duplicate_files_require_same_multiset_of_lines(spark):
    lines_df = _make_feed_df(
        spark,
        (3, ["a", "b", "b"]),
        (1, ["b", "a", "b"]),
        (1, ["b", "b", "a"]),
        (0, ["a", "a", "b"]),
        (0, ["a", "c", "c"]),
        (0, ["a", "b", "b "]),
    )
    assert_same_rows(
        feed_checks.find_duplicate_files(lines_df), [(0, 3, 1, 3), (2, 1, 1, 3)]
    )


def test_order_is_lost_only_if_all_items_use_misspelled_key(spark):
    partial_loss_line = line(order(1, 5, item(3, 1.0)), "line_iems")
    full_loss_line = line(order(3, 6, None), "line_iems")
    lines_df = _make_feed_df(
        spark,
        (
            0,
            [
                VALID_LINE,
                MISSPELLED_LINE,
                partial_loss_line,
                full_loss_line,
                line(order(4, 7, item(4))),
            ],
        ),
    )
    expected = [(5, 1, 2, 5.0, False), (6, 1, 0, None, True)]
    assert_same_rows(feed_checks.key_variant_losses(lines_df), expected)


def test_every_non_blank_line_is_accepted_or_rejected(spark, tmp_path):
    lines_df = _make_feed_df(
        spark, (0, [VALID_LINE, VALID_LINE, "\t", MISSPELLED_LINE, "junk"])
    ).select("raw_line")
    accepted_df, rejected_df = feed_checks.quarantine_lines(
        lines_df, str(tmp_path / "sorted")
    )
    assert accepted_df.schema == ORDER_SCHEMA
    assert_same_rows(
        accepted_df.select("order_id", "line_items.order_item_id"), [(1, [1, None])] * 2
    )
    assert_same_rows(
        rejected_df, [(MISSPELLED_LINE, "misspelled_key"), ("junk", "unreadable")]
    )


def test_reports_first_violated_rule_per_item(spark):
    items = [
        None,
        item(1, NAN, quantity=0),
        item(2, quantity=0),
        item(3, 30.01, quantity=3, price=10.0),
        item(4, 30.02, quantity=3, price=10.0),
        item(5, 1.0, quantity=2**62, price=100.0),
    ]
    violations_df = order_checks.rule_violations(documents(spark, order(1, 5, *items)))
    mismatches = [(4, "subtotal_mismatch"), (5, "subtotal_mismatch")]
    expected = [
        (None, "missing_id"),
        (1, "missing_amount"),
        (2, "bad_quantity"),
        *mismatches,
    ]
    assert_same_rows(violations_df.select("item_id", "reason"), expected)


def test_duplicates_and_null_parent_ids_are_not_conflicts(spark):
    orders_df = documents(
        spark,
        *[order(1, 5, item(1))] * 2,
        order(1, None, item(1)),
        order(2, 5, item(2), item(2)),
        order(2, 6),
        order(3, None, item(2)),
    )
    expected = [("order", 2, 2, 5, 6, 2), ("item", 2, 2, 2, 3, 3)]
    assert_same_rows(order_checks.id_conflicts(orders_df), expected)


def test_order_in_three_batches_is_overcounted_by_two(spark):
    multi_batch_orders = [
        order(1, None, None, batch_no=batch_no) for batch_no in (0, 0, 1, 2)
    ]
    orders_df = documents(
        spark, *multi_batch_orders, order(2, None, item(1)), order(2, None, batch_no=1)
    )
    assert_same_rows(order_checks.additive_overcounts(orders_df), [(None, 4, 2, 2, 1)])


def test_lateness_is_measured_against_all_earlier_batches(spark):
    watermark = at(hours=1)
    orders_df = documents(
        spark,
        order(1, 5, written_at=watermark),
        order(2, 5, item(1), batch_no=1, written_at=at(microseconds=1)),
        order(3, 5, item(2), batch_no=2, written_at=watermark),
    )
    assert_same_rows(
        order_checks.lateness_by_batch(orders_df),
        [
            (0, None, 1, 0, None, None),
            (1, watermark, 1, 1, 3599, 10.0),
            (2, watermark, 1, 0, None, None),
        ],
    )
