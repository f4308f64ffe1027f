"""Star schema readers: denormalized sales, dated sales, and stratified samples."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import default_date
from starloom.operators.balance import estimate_partition_count
from starloom.plans.conform import flat_columns
from starloom.schema import DIM_DATE, DIM_PRODUCT, DIM_STORE, DIMENSIONS, FACT_SALES
from starloom.session import kept_on_disk
from starloom.sources.tables import Tables, open_tables

# Target number of sales to denormalize per task. A single large group can exceed it.
SALES_PER_TASK = 50_000
# Lets Spark join inputs that are co-partitioned on a subset of the join keys without another shuffle.
CO_PARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def read_known_dates(star: Tables) -> DataFrame:
    """Read `dim_date`, excluding the default date."""
    return star.read(DIM_DATE).filter(F.col("full_date") != default_date())


def read_dated_sales(star: Tables) -> DataFrame:
    """Read the facts that have a known date, joined to `dim_date`."""
    return star.read(FACT_SALES).join(read_known_dates(star), "date_key")


def last_date(df: DataFrame) -> Column:
    """Return the maximum `full_date` as a literal column, or null if there are no rows."""
    (max_date,) = df.agg(F.max("full_date").cast("string")).first()
    return F.lit(max_date).cast("date")


def denormalize_sales(
    star: Tables, exit_stack: ExitStack | None = None, **partition_columns: Column
) -> DataFrame:
    """Join every fact to the current attributes of its six dimensions, with nulls where a dimension has no match.

    `partition_columns` are extra columns derived from the fact. Facts and the dimension members they reference are
    co-partitioned on them. Under CO_PARTITIONED_JOIN_CONF, this avoids reshuffling the attributes for every join.
    With an `exit_stack`, the repartitioned facts are persisted to disk until it closes. Each task then gets the
    dimension keys it needs from its own partition, which saves a scan and a shuffle per dimension.
    """
    facts = star.read(FACT_SALES).withColumns(partition_columns)
    # Date rows are narrow, so it is cheap to join them first and shuffle them with the facts.
    sales = facts.join(star.read(DIM_DATE), DIM_DATE.key_column, "left")
    other_dimensions = (
        dimension for dimension in DIMENSIONS if dimension is not DIM_DATE
    )
    if partition_columns:
        num_partitions = estimate_partition_count(
            facts.sparkSession, facts.count(), SALES_PER_TASK
        )
        sales = sales.repartition(num_partitions, *partition_columns)
        if exit_stack:
            sales = facts = exit_stack.enter_context(kept_on_disk(sales))
    # Products have the widest rows, so join them last to keep them out of later shuffles.
    for dimension in sorted(
        other_dimensions, key=lambda dimension: dimension is DIM_PRODUCT
    ):
        members = star.read(dimension).toDF(*flat_columns(dimension))
        join_keys = [dimension.key_column, *partition_columns]
        if partition_columns:
            referenced_members = (
                facts.select(*join_keys).distinct().join(members, dimension.key_column)
            )
            members = referenced_members.repartition(
                num_partitions, *partition_columns
            ).hint("merge")
        sales = sales.join(members, join_keys, "left")
    return sales.selectExpr(
        *flat_columns(FACT_SALES, *DIMENSIONS), *partition_columns
    ).drop("year_num", "month_num", "day_num")


def star_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the star schema as denormalized sale records."""
    return denormalize_sales(open_tables(spark, data_dir))


def sample_sales_for_review(
    spark: SparkSession, data_dir: str, per_country: int = 20, seed: int = 0
) -> DataFrame:
    """Uniformly sample `per_country` facts from each store country for manual review.

    Rows are ranked by a hash of the sale id, so the sample is deterministic regardless of input order. Spark
    applies the limit in every task before the shuffle, so no single task receives all of a large country's rows.
    """
    star = open_tables(spark, data_dir)
    facts = star.read(FACT_SALES)
    countries = star.read(DIM_STORE).select("store_key", "store_country")

    def add_stratum(df: DataFrame) -> DataFrame:
        return df.join(countries, "store_key", "left").withColumn(
            "stratum", F.struct("store_country")
        )

    stratum_sizes = (
        add_stratum(facts.groupBy("store_key").count())
        .groupBy("stratum")
        .agg(F.sum("count").alias("stratum_size"))
    )
    sample_window = Window.partitionBy("stratum").orderBy(
        F.xxhash64(F.lit(seed), "sale_id"), "sale_id"
    )
    sampled = (
        add_stratum(facts)
        .withColumn("place", F.row_number().over(sample_window))
        .filter(F.col("place") <= per_country)
    )
    return sampled.join(stratum_sizes, "stratum").select(
        *FACT_SALES.columns, "store_country", "stratum_size"
    )
