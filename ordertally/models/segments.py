"""K-means customer segmentation by orders, items and spending."""

import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, col, greatest, lit, log1p, struct

from ordertally.functions.money import finite_or_null
from ordertally.operators.totals import exact_totals
from ordertally.schemas import MEASURE_COLUMNS

CENTROIDS_DDL = "segment int, centre array<double>"


def customer_measures(items: DataFrame) -> DataFrame:
    """Compute exact totals for each non-null customer id.

    Non-finite subtotals are ignored, and a null ``amount_spent`` defaults to 0.
    """
    customer_items = items.filter(col("customer_id").isNotNull())
    totals = exact_totals(
        customer_items.withColumn("subtotal", finite_or_null(col("subtotal")))
    )
    return totals.fillna({"amount_spent": 0.0})


def fit_centroids(
    measures: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Fit k-means and return centroids as ``(segment, centre)``, numbered by ascending spending."""
    centroids = []
    if not measures.isEmpty():
        features = measures.select(array_to_vector(_log_features()).alias("features"))
        # The default solver fails when there are fewer distinct points than centroids.
        model = KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=0.01, solver="row"
        ).fit(features)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
        centroids.sort(key=lambda centroid: centroid[::-1])
    table = pa.table({"segment": range(len(centroids)), "centre": centroids})
    return measures.sparkSession.createDataFrame(table, CENTROIDS_DDL)


def assign_segments(measures: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add each customer's nearest ``segment``. Needs only the centroids and supports streaming."""
    features = _log_features()

    def squared_distance(centroid: list[float]) -> Column:
        return sum((features[axis] - value) ** 2 for axis, value in enumerate(centroid))

    candidates = [
        struct(
            squared_distance(row.centre).alias("distance"),
            lit(row.segment).alias("segment"),
        )
        for row in centroids.collect()
    ]
    nearest = array_min(array(*candidates))["segment"] if candidates else lit(None)
    return measures.withColumn("segment", nearest.cast("int"))


def _log_features() -> Column:
    """Log-transform the measures so that a few wholesale accounts don't dominate the clustering."""
    return array(*(log1p(greatest(col(name), lit(0))) for name in MEASURE_COLUMNS))
