"""Entity resolution: cluster keys that share a phone number or an email address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import measures
from starloom.functions.keys import is_known_member
from starloom.functions.text import comparable
from starloom.operators.balance import skew_aware_join
from starloom.operators.components import connected_components
from starloom.plans.conform import typed_column
from starloom.schema import DIM_STORE, FACT_SALES, SALE_RECORDS
from starloom.sources.tables import open_tables, read_table
from starloom.workspace import materialize


def _with_cluster(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `cluster` column containing the smallest node in the connected component of each row's `node`."""
    with_components = skew_aware_join(df, connected_components(edges), ["node"], "left")
    return with_components.withColumn("cluster", F.coalesce("component", "node"))


def store_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the keys of each store or chain across name, phone and email changes, with revenue per cluster."""
    tables = open_tables(spark, data_dir)
    stores = tables.read(DIM_STORE).withColumnRenamed("store_key", "node")
    # Prefix each token with its field name so a phone number never matches an email.
    tokens = F.array(
        *(
            F.concat(F.lit(f"{field}:"), comparable(field))
            for field in ("store_phone", "store_email")
        )
    )
    clustered = _with_cluster(
        stores.select("node"), stores.select("node", F.explode(tokens).alias("token"))
    )

    store_revenue = (
        tables.read(FACT_SALES)
        .groupBy(F.col("store_key").alias("node"))
        .agg(measures.revenue())
    )
    cluster_stats = (
        clustered.join(store_revenue, "node", "left")
        .groupBy("cluster")
        .agg(
            F.count("*").alias("cluster_size"),
            measures.sum_revenue("revenue").alias("cluster_revenue"),
        )
    )
    return skew_aware_join(clustered, cluster_stats, ["cluster"]).selectExpr(
        "node AS store_key", "cluster AS cluster_key", "cluster_size", "cluster_revenue"
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids that share an email in any record, to identify households and duplicate registrations."""
    customer_emails = (
        read_table(spark, data_dir, SALE_RECORDS)
        .select("sale_customer_id", "customer_email")
        .distinct()
    )
    edges = customer_emails.select(
        typed_column("customer_id").alias("node"),
        comparable("customer_email").alias("token"),
    )
    edges = materialize(
        edges.filter(is_known_member("node")).distinct(), "customer-emails"
    )

    clustered = _with_cluster(edges, edges)
    cluster_stats = clustered.groupBy("cluster").agg(
        F.count_distinct("node").alias("cluster_size"),
        F.count_distinct("token").alias("email_count"),
    )
    return skew_aware_join(
        clustered.select("node", "cluster").distinct(), cluster_stats, ["cluster"]
    ).selectExpr(
        "node AS customer_id", "cluster AS cluster_id", "cluster_size", "email_count"
    )
