import math
import random
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, count_distinct

from ordertally.functions.money import cents
from ordertally.operators import totals
from ordertally.operators.flatten import flatten
from ordertally.operators.locations import LOCATION_COLUMNS, totals_by_location
from ordertally.plans.additive_streams import (
    FLAT_FEED_TOTALS_SQL,
    stream_stateless_approx_orders,
)
from ordertally.plans.feed_streams import EXACT_FEED_TOTALS_SQL, stream_complete_totals
from ordertally.plans.stateful_streams import (
    EXACT_PRODUCT_REACH_SQL,
    approx_product_buyers,
)
from ordertally.plans.totals import (
    CUSTOMER_TOTALS_SQL,
    SORTED_ORDER_VALUES_SQL,
    approx_order_value_percentiles,
    customer_totals_approx,
)
from tests.comparing import assert_same_rows, to_sorted_rows, run_sql
from tests.samples import INFINITY, NAN, documents, make_df, item, order


def test_customer_totals_match_hand_computed_values(spark):
    orders = documents(
        spark,
        order(1, 5, item(1, 2.5, quantity=4), item(None, 1.0)),
        order(1, 5, item(1, 2.5, quantity=4)),
        order(1, 6, item(2, None)),
        order(2, 5),
        order(3, 7, line_items=None),
        order(None, None, None),
    )
    expected = [(5, 1, 2, 6.0), (6, 1, 1, None), (None, 0, 0, None)]
    assert_same_rows(totals.exact_totals(flatten(orders)), expected)
    assert_same_rows(totals.approx_totals(flatten(orders)), expected)


def test_float_subtotals_are_summed_at_double_precision(spark):
    orders = documents(spark, order(1, 5, item(1, 2.0**24), item(2, 0.25)))
    assert totals.exact_totals(flatten(orders)).first().amount_spent == 2**24 + 0.25


def test_cents_match_decimal_arithmetic(spark):
    rng = random.Random(2)
    edge_cases = [0.125, -0.125, 0.005, 1.005, 0.0]
    random_amounts = [
        rng.uniform(-1, 1) * 10 ** rng.randrange(-3, 16) for _ in range(2000)
    ]
    amounts = [float(np.float32(amount)) for amount in edge_cases + random_amounts]
    expected = [
        (int((Decimal(a) * 100).to_integral_value(ROUND_HALF_UP)),) for a in amounts
    ]

    df = make_df(
        spark,
        [(amount,) for amount in [*amounts, NAN, -INFINITY, None]],
        "amount float",
    )
    assert_same_rows(df.select(cents(col("amount"))), expected + [(None,)] * 3)


def test_counts_distinct_orders_per_location_level(spark):
    orders = documents(
        spark, order(1, 5, item(1), pincode=None), order(1, 5, item(2), city="Oakby")
    )
    result = totals_by_location(orders).drop("state", "amount_spent")
    assert_same_rows(
        result,
        [
            ("pincode", "Elmford", None, 1, 1, 1),
            ("pincode", "Oakby", 725, 1, 1, 1),
            ("city", "Elmford", None, 1, 1, 1),
            ("city", "Oakby", None, 1, 1, 1),
            ("state", None, None, 1, 2, 1),
            ("all", None, None, 1, 2, 1),
        ],
    )


def test_location_totals_match_builtin_rollup(spark):
    rng = random.Random(7)

    def pick(*values):
        return rng.choice([None, *values])

    def pick_location() -> dict:
        return {"state": pick("", "QA"), "city": pick("a", "A"), "pincode": pick(0, 1)}

    ids = range(40)
    orders = documents(
        spark,
        *(
            order(pick(*ids), pick(*ids), pick(item(1)), **pick_location())
            for _ in range(300)
        )
    )
    location_rollup = flatten(orders).rollup(*LOCATION_COLUMNS)
    expected = location_rollup.agg(
        count_distinct("order_id"),
        *totals.item_measures(),
        count_distinct("customer_id")
    )
    assert_same_rows(totals_by_location(orders).drop("area_level"), expected)


def test_best_sellers_break_ties_by_lowest_product_id(spark):
    items = [
        item(1, 1.0, 9),
        item(2, 2.0, 8),
        item(3, 4.0, 10, quantity=2),
        item(4, quantity=-5),
    ]
    result = totals.best_sellers_by_state(
        flatten(documents(spark, order(1, 5, *items))), count=2
    )
    assert_same_rows(result, [("QA", 1, 10, 2, 4.0), ("QA", 2, 8, 1, 2.0)])


@pytest.mark.parametrize("archive", ["medium_archive", "awkward_archive"])
@pytest.mark.parametrize(
    ("plan", "exact_sql"),
    [
        (customer_totals_approx, CUSTOMER_TOTALS_SQL),
        (stream_complete_totals, EXACT_FEED_TOTALS_SQL),
        (stream_stateless_approx_orders, FLAT_FEED_TOTALS_SQL),
        (approx_product_buyers, EXACT_PRODUCT_REACH_SQL),
    ],
    ids=["batch", "complete", "sketches", "product-reach"],
)
def test_estimates_within_tolerance_other_columns_exact(
    request, spark, plan, exact_sql, archive
):
    data_dir = request.getfixturevalue(archive)
    result = plan(spark, data_dir)
    exact = run_sql(exact_sql, data_dir)
    approx_columns = [
        name for name in ("orders_placed", "buyers") if name in result.columns
    ]
    assert result.columns == exact.column_names
    assert_same_rows(result.drop(*approx_columns), exact.drop(approx_columns))

    for name in approx_columns:
        columns = [result.columns[0], name]
        approx_counts = np.array(
            [count for _, count in to_sorted_rows(result.select(columns))]
        )
        exact_counts = np.array(
            [count for _, count in to_sorted_rows(exact.select(columns))]
        )
        errors = abs(approx_counts - exact_counts)
        assert np.mean(errors <= np.maximum(1, 0.1 * exact_counts)) >= 0.9
        assert np.all(errors <= np.maximum(6, 0.35 * exact_counts))
        assert not approx_counts[exact_counts == 0].any()


@pytest.mark.parametrize("archive", ["medium_archive", "awkward_archive"])
def test_percentiles_are_order_values_within_rank_tolerance(request, spark, archive):
    data_dir = request.getfixturevalue(archive)
    values_by_state = dict(to_sorted_rows(run_sql(SORTED_ORDER_VALUES_SQL, data_dir)))
    rows = approx_order_value_percentiles(spark, data_dir).collect()
    assert len(rows) == len(values_by_state)
    for row in rows:
        values = values_by_state[row.state]
        assert row.order_count == len(values)
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            min_rank = max(1, math.floor((quantile - 0.005) * len(values)))
            max_rank = math.ceil((quantile + 0.005) * len(values))
            assert pytest.approx(estimate, rel=1e-12) in values[min_rank - 1 : max_rank]
