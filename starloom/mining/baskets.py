"""Market basket analysis. A basket is the set of products one customer bought in one store on one day."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import DEFAULT_DATE_KEY
from starloom.functions.keys import DEFAULT_STORE_KEY, is_known_member
from starloom.operators.balance import skew_aware_join
from starloom.operators.cooccurrence import neighbour_counts, page_rank
from starloom.operators.itemsets import frequent_itemsets
from starloom.schema import FACT_SALES
from starloom.sources.tables import open_tables
from starloom.workspace import materialize

_BASKET_KEY = ["customer_id", "date_key", "store_key"]


def basket_members(facts: DataFrame) -> DataFrame:
    """Return one row per `basket` (identified by its minimum sale id) and product (`item`), with the `basket_size`.

    Facts that reference a default dimension member are excluded, as they would group unrelated sales into one basket.
    """
    has_date_and_store = (F.col("date_key") != DEFAULT_DATE_KEY) & (
        F.col("store_key") != DEFAULT_STORE_KEY
    )
    purchases = (
        facts.filter(
            has_date_and_store
            & is_known_member("customer_id")
            & is_known_member("product_id")
        )
        .groupBy(*_BASKET_KEY, F.col("product_id").alias("item"))
        .agg(F.min("sale_id").alias("sale_id"))
    )
    baskets = purchases.groupBy(*_BASKET_KEY).agg(
        F.min("sale_id").alias("basket"), F.count("*").alias("basket_size")
    )
    return materialize(
        skew_aware_join(purchases, baskets, _BASKET_KEY).select(
            "basket", "item", "basket_size"
        ),
        "basket-members",
    )


def product_copurchase_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank products by PageRank on the co-purchase graph. The scores sum to 1."""
    basket_items = basket_members(open_tables(spark, data_dir).read(FACT_SALES))
    ranked = neighbour_counts(basket_items).join(
        page_rank(basket_items, iterations, damping), "item"
    )
    return ranked.withColumnRenamed("item", "product_id")


def frequent_product_sets(
    spark: SparkSession,
    data_dir: str,
    min_baskets: int = 3,
    support_denominator: int = 100_000,
) -> DataFrame:
    """Find product sets of any size that occur in at least `min_baskets` and `1 / support_denominator` of all baskets.

    `lift` is the ratio of a set's observed support to its expected support if products were bought independently.
    """
    basket_items = basket_members(open_tables(spark, data_dir).read(FACT_SALES))
    (total_baskets,) = basket_items.agg(F.count_distinct("basket")).first()
    itemsets = frequent_itemsets(
        basket_items.filter("basket_size > 1"),
        max(min_baskets, math.ceil(total_baskets / support_denominator)),
    )
    item_support = basket_items.groupBy("item").agg(
        (F.count("*") / total_baskets).alias("share")
    )
    return (
        skew_aware_join(
            itemsets.withColumn("item", F.explode("items")), item_support, ["item"]
        )
        .groupBy("items", "basket_count")
        .agg(F.product("share").alias("chance"))
        .select(
            F.concat_ws(",", F.col("items").cast("array<string>")).alias("product_ids"),
            F.size("items").alias("set_size"),
            "basket_count",
            (F.col("basket_count") / total_baskets / F.col("chance")).alias("lift"),
        )
    )
