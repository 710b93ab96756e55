"""Cluster-based product recommendations.

Customers are clustered by purchase history, and each is recommended the most popular products in
their cluster that they have not bought yet. Products are ranked once per cluster, so the cost
scales with the number of purchases rather than with customers times products.
"""

from itertools import accumulate

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_set,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    xxhash64,
)

from ordertally.operators.joins import join_lookup
from ordertally.workspace import Scratch

# Products are hashed into this many features, so every purchase counts at a fixed model size.
NUM_PURCHASE_FEATURES = 1 << 14

# Number of products ranked per cluster. Spark pushes a limit of up to 1,000 below the shuffle.
SHORTLIST_SIZE = 1_000

# Smooth each cluster's ranking towards global popularity, as if adding this many average customers.
PRIOR_CUSTOMERS = 5


def recommend(items: DataFrame, top_k: int = 10, num_clusters: int = 40) -> DataFrame:
    """Return the ``top_k`` best products that each known customer has not bought yet.

    ``score`` estimates the fraction of the customer's cluster (``taste_group``) that bought the
    product. If the cluster's shortlist has too few new products, fall back to global best sellers.
    """
    scratch = Scratch(items.sparkSession, "recommendations")
    purchases = scratch.store(
        items.select("customer_id", "product_id").dropna().distinct()
    )
    customers = scratch.store(_cluster_customers(purchases, num_clusters, scratch))
    prior = count("*") * PRIOR_CUSTOMERS / max(customers.count(), 1)
    popularity = scratch.store(
        purchases.groupBy("product_id").agg(prior.alias("buyers"))
    )
    num_products = popularity.count()

    buyer_counts = (
        purchases.join(customers, "customer_id")
        .groupBy("taste_group", "product_id")
        .count()
    )
    shortlists = scratch.store(
        join_lookup(buyer_counts, popularity, ["product_id"], num_products)
        .selectExpr("taste_group", "product_id", "buyers + count AS buyers")
        .withColumn("place", _rank_within_group("taste_group"))
        .filter(col("place") <= SHORTLIST_SIZE)
    )
    cluster_sizes = customers.groupBy("taste_group").agg(count("*").alias("members"))
    shortlist_sizes = shortlists.groupBy("taste_group").agg(count("*").alias("listed"))
    customers = customers.join(
        broadcast(cluster_sizes.join(shortlist_sizes, "taste_group")), "taste_group"
    )

    # This many ranks leave ``top_k`` candidates, wherever the customer's past purchases rank.
    max_rank = col("products") + top_k
    cluster_ranks = customers.withColumn(
        "place", _explode_ranks(least(max_rank, col("listed")))
    )
    global_ranks = customers.filter(max_rank > col("listed")).withColumn(
        "place", _explode_ranks(max_rank)
    )
    candidates = join_lookup(
        cluster_ranks,
        shortlists,
        ["taste_group", "place"],
        num_clusters * SHORTLIST_SIZE,
    )
    fallbacks = join_lookup(
        global_ranks,
        _rank_products_globally(popularity, scratch),
        ["place"],
        num_products,
    )
    fallbacks = fallbacks.join(
        broadcast(shortlists), ["taste_group", "product_id"], "left_anti"
    )
    return (
        candidates.unionByName(fallbacks)
        .join(purchases, ["customer_id", "product_id"], "left_anti")
        .withColumn("suggestion_rank", _rank_within_group("customer_id"))
        .filter(col("suggestion_rank") <= top_k)
        .withColumn("score", col("buyers") / (col("members") + PRIOR_CUSTOMERS))
        .select("customer_id", "suggestion_rank", "product_id", "score", "taste_group")
    )


def hit_rate(recommendations: DataFrame, holdout_items: DataFrame) -> DataFrame:
    """Compute the fraction of returning customers with recommendations who bought at least one."""
    purchases = holdout_items.select("customer_id", "product_id").dropna().distinct()
    recommended = recommendations.select(
        "customer_id", "product_id", lit(True).alias("hit")
    )
    return (
        purchases.join(recommended, "customer_id", "left_semi")
        .join(recommended, ["customer_id", "product_id"], "left")
        .groupBy("customer_id")
        .agg((count("hit") > 0).cast("double").alias("hit"))
        .agg(count("*").alias("customers"), avg("hit").alias("hit_rate"))
    )


def _cluster_customers(
    purchases: DataFrame, num_clusters: int, scratch: Scratch
) -> DataFrame:
    """Cluster customers by cosine distance between IDF-weighted purchase vectors."""
    # Hash the ids into buckets first to bound row size, even if a customer buys every product.
    term = pmod(xxhash64("product_id"), lit(16 * NUM_PURCHASE_FEATURES))
    agg_exprs = count("*").alias("products"), collect_set(term).alias("terms")
    customers = scratch.store(purchases.groupBy("customer_id").agg(*agg_exprs))
    if num_clusters == 1 or customers.isEmpty():
        return customers.select("customer_id", "products", lit(0).alias("taste_group"))

    # Cosine distance is undefined for zero vectors, so add a small constant feature.
    customers = customers.withColumn("constant", lit(0.01))
    stages = [
        HashingTF(
            numFeatures=NUM_PURCHASE_FEATURES,
            binary=True,
            inputCol="terms",
            outputCol="bought",
        ),
        IDF(inputCol="bought", outputCol="weighted"),
        VectorAssembler(inputCols=["weighted", "constant"], outputCol="features"),
        KMeans(
            k=num_clusters, distanceMeasure="cosine", maxIter=10, seed=0, solver="row"
        ),
    ]
    clustered = Pipeline(stages=stages).fit(customers).transform(customers)
    return clustered.select(
        "customer_id", "products", col("prediction").alias("taste_group")
    )


def _rank_products_globally(popularity: DataFrame, scratch: Scratch) -> DataFrame:
    """Rank all products by ``buyers``: rank within range partitions, then add partition offsets."""
    partitioned = popularity.repartitionByRange(desc("buyers"), "product_id")
    partitioned = scratch.store(partitioned.withColumn("range", spark_partition_id()))
    sizes = dict(partitioned.groupBy("range").count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    global_rank = lit(list(offsets))[col("range")] + _rank_within_group("range")
    return partitioned.select(global_rank.alias("place"), "product_id", "buyers")


def _rank_within_group(group_col: str) -> Column:
    return row_number().over(
        Window.partitionBy(group_col).orderBy(desc("buyers"), "product_id")
    )


def _explode_ranks(max_rank: Column) -> Column:
    return explode(sequence(lit(1), max_rank))
