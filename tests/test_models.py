from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ordertally.models import recommendations, repeat_purchase, segments
from ordertally.operators.flatten import flatten
from ordertally.plans import customers
from ordertally.schemas import MEASURE_COLUMNS, TOTALS_DDL
from ordertally.sources import archive
from ordertally.tables import open_table
from tests.comparing import assert_same_rows
from tests.samples import documents, make_df, item, order

PURCHASES_DDL = "customer_id bigint, product_id bigint"


def test_segments_have_lower_sse_than_spending_quintiles(
    spark, medium_archive, tmp_path
):
    centroids_dir = str(tmp_path / "centres")
    result = customers.customer_segments(spark, medium_archive, centroids_dir)
    result_pdf = result.orderBy("amount_spent", "customer_id").toPandas()
    points = np.log1p(result_pdf[list(MEASURE_COLUMNS)].clip(lower=0).to_numpy())
    labels = result_pdf["segment"].to_numpy()
    assert set(labels) == set(range(5))

    means = np.array([points[labels == segment].mean(axis=0) for segment in range(5)])
    distances = ((points[:, None] - means) ** 2).sum(axis=2)
    baseline_sse = sum(
        ((part - part.mean(axis=0)) ** 2).sum() for part in np.array_split(points, 5)
    )
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert ((points - means[labels]) ** 2).sum() < baseline_sse

    saved_centroids = open_table(spark, centroids_dir).read()
    assert_same_rows(
        segments.assign_segments(result.drop("segment"), saved_centroids), result
    )


@pytest.mark.parametrize("kinds", [1, 3])
def test_fewer_than_k_distinct_points_get_one_segment_each(spark, kinds):
    rows = [
        (customer_id, 2, 2, 20.0 * 10 ** (customer_id % kinds))
        for customer_id in range(9)
    ]
    measures = make_df(spark, rows, TOTALS_DDL)
    assigned = segments.assign_segments(measures, segments.fit_centroids(measures))
    assert_same_rows(assigned, [(*row, row[0] % kinds) for row in rows])


def test_repeat_purchase_scores_outperform_baseline(spark, medium_archive, tmp_path):
    scores = customers.repeat_purchase_scores(
        spark, medium_archive, str(tmp_path)
    ).toPandas()
    num_batches = (
        archive.order_docs(spark, medium_archive).select("batch_no").distinct().count()
    )
    baseline = scores["active_batches"] / (num_batches - 1)
    labels = scores["ordered_again"].astype(float)

    assert scores["customer_id"].is_unique and scores["score"].between(0, 1).all()
    errors = [
        ((predictions - labels) ** 2).mean()
        for predictions in (scores["score"], baseline)
    ]
    assert errors[0] < errors[1]
    assert open_table(spark, str(tmp_path)).read().first() == pytest.approx(
        (len(scores), *errors)
    )


def test_backtest_uses_all_label_batches_by_default(spark, small_archive):
    orders = archive.order_docs(spark, small_archive)
    default, six_batches, two_batches = (
        dict(
            repeat_purchase.backtest(orders, count)
            .select("customer_id", "score")
            .collect()
        )
        for count in (None, 6, 2)
    )
    assert default == pytest.approx(six_batches) and default != pytest.approx(
        two_batches
    )


def test_holdout_batch_does_not_leak_into_scores(spark, small_archive):
    orders = archive.order_docs(spark, small_archive)
    holdout = col("batch_no") == orders.agg(F.max("batch_no")).first()[0]
    modified = orders.withColumn(
        "customer_id", when(holdout, -1).otherwise(col("customer_id"))
    )
    before, after = (
        dict(repeat_purchase.backtest(df).select("customer_id", "score").collect())
        for df in (orders, modified)
    )
    assert after == pytest.approx(before)


def test_backtest_handles_single_history_batch(spark):
    history = [
        order(1, 5, item(1)),
        order(2, 6, None),
        order(3, 7),
        order(4, None, item(2)),
    ]
    later = [order(5, 5, item(3), batch_no=4), order(6, 8, item(4), batch_no=4)]
    scores = repeat_purchase.backtest(
        documents(spark, *history, *later, order(7, 6, batch_no=9))
    )
    assert_same_rows(
        scores.drop("plain_guess"), [(5, 1, 2 / 3, True), (6, 1, 2 / 3, False)]
    )


def test_recommendations_outperform_best_sellers_on_holdout(spark, medium_archive):
    orders = archive.order_docs(spark, medium_archive)
    holdout = col("batch_no") == orders.agg(F.max("batch_no")).first()[0]
    train_df, test_df = (
        flatten(orders.where(split), ["customer_id", "product_id"])
        for split in (~holdout, holdout)
    )
    purchased = defaultdict(set)
    for customer_id, product_id in train_df.dropna().collect():
        purchased[customer_id].add(product_id)
    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    ranking = [product for product, _ in buyer_counts.most_common()]
    best_sellers = [
        (customer_id, product)
        for customer_id, products in purchased.items()
        for product in [
            candidate for candidate in ranking if candidate not in products
        ][:10]
    ]

    recs_df = recommendations.recommend(train_df)
    pairs = recs_df.select("customer_id", "product_id").collect()
    assert len(set(pairs)) == len(pairs) == len(best_sellers)
    assert not any(product in purchased[customer_id] for customer_id, product in pairs)
    model_hit_rate, baseline_hit_rate = (
        recommendations.hit_rate(df, test_df).first().hit_rate
        for df in (recs_df, make_df(spark, best_sellers, PURCHASES_DDL))
    )
    assert model_hit_rate > 1.15 * baseline_hit_rate


def test_long_tail_buyers_form_separate_clusters(spark):
    wholesale = spark.range(61 * 10_100).selectExpr("id % 61", "1000 + id div 61")
    long_tail = [
        (100 + i, 10 * (i % 2) + product) for i in range(120) for product in range(5)
    ]
    recs_df = recommendations.recommend(
        make_df(spark, long_tail, PURCHASES_DDL).union(wholesale)
    )
    rows = recs_df.where("customer_id >= 100").collect()
    assignments = {(row.customer_id % 2, row.taste_group) for row in rows}
    assert len(assignments) == len({cluster for _, cluster in assignments}) == 2
    assert set(Counter(row.customer_id for row in rows).values()) == {10}


def test_recommend_handles_fewer_purchase_patterns_than_clusters(spark):
    purchases = [(i, product) for i in range(200) for product in (7, i % 2)]
    recs_df = recommendations.recommend(make_df(spark, purchases, PURCHASES_DDL))
    expected = [(i, 1 - i % 2) for i in range(200)]
    assert_same_rows(recs_df.select("customer_id", "product_id"), expected)


def test_recommend_skips_customer_who_bought_every_product(spark):
    purchases = [
        (1, 7),
        (1, 8),
        (1, 9),
        (2, 8),
        (2, 8),
        (3, 8),
        (3, 9),
        (None, 6),
        (4, None),
    ]
    recs_df = recommendations.recommend(make_df(spark, purchases, PURCHASES_DDL))
    ranked = recs_df.select("customer_id", "suggestion_rank", "product_id")
    assert_same_rows(ranked, [(2, 1, 9), (2, 2, 7), (3, 1, 7)])


@pytest.mark.parametrize(
    "plan",
    [
        customers.customer_segments,
        customers.repeat_purchase_scores,
        customers.product_recommendations,
    ],
)
def test_models_handle_edge_case_and_empty_input(
    spark, awkward_archive, empty_archive, plan
):
    edge_case_df = plan(spark, awkward_archive)
    empty_df = plan(spark, empty_archive)
    assert edge_case_df.count() == edge_case_df.dropna().count() > 0
    assert empty_df.isEmpty() and empty_df.dtypes == edge_case_df.dtypes
