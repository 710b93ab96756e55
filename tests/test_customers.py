import random
from collections import Counter
from datetime import timedelta
from itertools import combinations, groupby, pairwise

import pytest

from ordertally.operators import joins
from ordertally.operators.addresses import address_history
from ordertally.operators.baskets import frequent_sets
from ordertally.operators.linking import connected_components, linked_totals
from ordertally.streaming.stateful_jobs import keep_leaderboard
from ordertally.workspace import Scratch
from tests.comparing import assert_same_rows
from tests.samples import at, documents, make_df, item, order


@pytest.mark.parametrize(
    "chunk", [timedelta(seconds=1), timedelta(hours=1), timedelta(days=999)]
)
def test_address_history_matches_sequential_reference(spark, chunk):
    rng = random.Random(4)
    minutes = sorted(rng.sample(range(3000), 300))
    events = [(at(minutes=minute), rng.choice("aaaab")) for minute in minutes]
    address_changes = [
        next(group) for _, group in groupby(events, key=lambda event: event[1])
    ]
    expected = [
        (version_no, city, start, end)
        for version_no, ((start, city), (end, _)) in enumerate(
            pairwise([*address_changes, (None, None)]), 1
        )
    ]

    effective_orders = [order(2, 5, city=city, written_at=ts) for ts, city in events]
    superseded_orders = [order(1, 5, city="z", written_at=ts) for ts, _ in events]
    history_df = address_history(
        documents(spark, *effective_orders, *superseded_orders, order(3, 5, city=None)),
        chunk,
    )
    assert_same_rows(
        history_df.select("version_no", "city", "valid_from", "valid_to"), expected
    )


def test_long_chain_and_star_graph_each_form_one_component(spark, monkeypatch):
    # Early iterations use a salted join; later ones use a broadcast join.
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 100)
    chain = random.Random(5).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((1000, leaf) for leaf in range(1001, 1500)),
        (2000, 2000),
    ]
    with Scratch(spark, "test") as scratch:
        labels_df = connected_components(
            make_df(spark, edges, "a bigint, b bigint"), scratch
        )
        nodes_by_component = {}
        for node, component in labels_df.collect():
            nodes_by_component.setdefault(component, set()).add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(range(300)),
        set(range(1000, 1500)),
    ]


def test_name_matching_ignores_only_surrounding_spaces_and_ascii_case(spark):
    def make_order(customer_id: int, first_name: str, pincode: int | None = 1) -> dict:
        customer_fields = {
            "customer_fname": first_name,
            "customer_lname": "Lee",
            "pincode": pincode,
        }
        return order(1, customer_id, item(1, 1.0), **customer_fields)

    linked = [
        make_order(3, "Zoë"),
        make_order(2, " ZOë "),
        make_order(2, "Bo", 2),
        make_order(1, "BO", 2),
    ]
    unlinked = [
        make_order(4, "ZOË"),
        make_order(5, "\tZoë"),
        make_order(6, " "),
        make_order(7, " "),
    ]
    unlinked += [make_order(8, "Bo", None), make_order(9, "Bo", None)]
    expected = [(customer_id, 1, 3, 4.0) for customer_id in (1, 2, 3)]
    expected += [(customer_id, customer_id, 1, 1.0) for customer_id in range(4, 10)]
    assert_same_rows(linked_totals(documents(spark, *linked, *unlinked)), expected)


@pytest.mark.parametrize("broadcast_rows", [0, joins.BROADCAST_ROWS])
def test_frequent_itemsets_match_brute_force(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(6)
    baskets = [rng.choices(range(8), k=rng.randrange(1, 9)) for _ in range(99)]
    counts = Counter(
        itemset
        for basket in [*baskets, range(8)]
        for size in range(2, 9)
        for itemset in combinations(sorted(set(basket)), size)
    )
    expected = [
        (itemset, len(itemset), count, count / 100)
        for itemset, count in counts.items()
        if count >= 7
    ]

    # The large basket contains the same eight products plus thousands found in no other basket.
    indexed_baskets = enumerate([*baskets, range(3000), [None]])
    rows = [
        (order_id, product_id)
        for order_id, basket in indexed_baskets
        for product_id in basket
    ]
    items_df = make_df(
        spark, [*rows, (None, 1), (None, 2)], "order_id bigint, product_id bigint"
    )
    assert max(size for _, size, _, _ in expected) >= 4
    assert_same_rows(frequent_sets(items_df, min_support=0.07), expected)


def test_refund_promotes_unchanged_customer_to_leaderboard(harness):
    harness.send(
        *(
            order(1, customer_id, item(1, 5.0 if customer_id > 1 else 9.0))
            for customer_id in (1, 2, 3, 4)
        )
    )
    leaderboard_df = harness.run(keep_leaderboard, harness.items(), size=2).read()
    assert_same_rows(leaderboard_df, [(1, 1, 1, 900), (2, 2, 1, 500)])

    harness.send(order(2, 1, item(2, -8.0)))
    leaderboard_df = harness.run(keep_leaderboard, harness.items(), size=2).read()
    assert_same_rows(leaderboard_df, [(1, 2, 1, 500), (2, 3, 1, 500)])
