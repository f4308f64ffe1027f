"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import measures
from starloom.functions.keys import is_known_member
from starloom.reports.star import read_dated_sales, last_date
from starloom.sources.tables import Tables, open_tables
from starloom.workspace import materialize

_FEATURES = ("recency_days", "sale_count", "revenue")


def compute_rfm_features(star: Tables) -> DataFrame:
    """Return the days since the last sale, sale count and revenue for each customer with a dated sale."""
    sales = read_dated_sales(star)
    recency = F.datediff(last_date(sales), F.max("full_date")).alias("recency_days")
    sales_by_customer = sales.filter(is_known_member("customer_id")).groupBy(
        "customer_id"
    )
    return sales_by_customer.agg(recency, measures.sale_count(), measures.revenue())


def assign_segments(rfm_features: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Add `segment` by running k-means on the RFM features, log-transformed to reduce skew and then standardised."""
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in _FEATURES
    ]
    customer_count, *feature_stats = rfm_features.agg(
        F.count("*"),
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in log_features),
    ).first()
    if not customer_count:
        return rfm_features.withColumn("segment", F.lit(0))

    scaled_features = (
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(log_features, feature_stats)
    )
    feature_vectors = rfm_features.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    ).fit(feature_vectors)
    return model.transform(feature_vectors).drop("features")


def customer_segments(
    spark: SparkSession, data_dir: str, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster customers into segments by purchase recency, frequency and monetary value."""
    return assign_segments(
        materialize(compute_rfm_features(open_tables(spark, data_dir)), "habits"),
        segments,
        seed,
    )
