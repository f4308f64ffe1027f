"""Optimise the fact table layout for lookups by date and by customer, similar to two database indexes.

Each lookup column has its own copy of the facts. Partition pruning narrows the scan, and rows are
sorted within each partition so that Parquet statistics can skip most of the remaining data.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.keys import DEFAULT_MEMBER_ID
from starloom.operators.upsert import union_all
from starloom.schema import DIM_DATE, FACT_SALES
from starloom.session import run_concurrently
from starloom.sources.tables import open_tables
from starloom.workspace import new_folder

CUSTOMER_BUCKETS = 16


def _month_partition(date_key: Column) -> Column:
    return F.floor(date_key / 100)


def _customer_bucket(customer_id: Column) -> Column:
    return F.pmod(customer_id, F.lit(CUSTOMER_BUCKETS))


# Maps each lookup column to the transform that computes its partition value.
_PARTITION_TRANSFORMS = {"date_key": _month_partition, "customer_id": _customer_bucket}


@dataclass(frozen=True)
class FactLayout:
    """Two copies of the fact table under `location`, one partitioned by month and one by customer bucket."""

    spark: SparkSession
    location: str

    def write(self, facts: DataFrame) -> None:
        """Write both copies, and raise RuntimeError if a row count or checksum differs from the source."""
        run_concurrently(
            self.spark,
            [
                partial(self._write_copy, facts, column)
                for column in _PARTITION_TRANSFORMS
            ],
        )
        # Summing row hashes gives an order-independent checksum that detects missing, duplicated or modified rows.
        row_hash = f"CAST(xxhash64({', '.join(FACT_SALES.columns)}) AS decimal(28))"
        checksum_exprs = ("count(*) AS row_count", f"sum({row_hash}) AS hashes")
        datasets = (facts, *map(self._read_copy, _PARTITION_TRANSFORMS))
        checksums = set(
            union_all(df.selectExpr(*checksum_exprs) for df in datasets).collect()
        )
        if len(checksums) > 1:
            raise RuntimeError(
                f"the facts written to {self.location} differ from their source: {checksums}"
            )

    def on_dates(self, dates: DataFrame) -> DataFrame:
        """Return the facts whose `date_key` is in `dates`, scanning only the range between its min and max keys."""
        min_key, max_key = map(
            F.lit, dates.agg(F.min("date_key"), F.max("date_key")).first()
        )
        range_filter = F.col("folder").between(
            _month_partition(min_key), _month_partition(max_key)
        ) & F.col("date_key").between(min_key, max_key)
        facts = self._read_copy("date_key").filter(range_filter)
        return facts.join(dates, "date_key", "left_semi").select(*FACT_SALES.columns)

    def of_customer(self, customer_id: int | None) -> DataFrame:
        """Return the facts for the given customer."""
        lookup_key = F.lit(customer_id).cast("bigint")
        customer_filter = (F.col("folder") == _customer_bucket(lookup_key)) & (
            F.col("customer_id") == lookup_key
        )
        return (
            self._read_copy("customer_id")
            .filter(customer_filter)
            .select(*FACT_SALES.columns)
        )

    def _write_copy(self, facts: DataFrame, column: str) -> None:
        # Including sale_id in the range partitioning spreads a skewed date or customer across many tasks.
        sorted_facts = facts.withColumn(
            "folder", _PARTITION_TRANSFORMS[column](F.col(column))
        ).orderBy("folder", column, "sale_id")
        sorted_facts.write.partitionBy("folder").parquet(f"{self.location}/by_{column}")

    def _read_copy(self, column: str) -> DataFrame:
        return self.spark.read.schema(f"{FACT_SALES.ddl}, folder bigint").parquet(
            f"{self.location}/by_{column}"
        )


def lay_out_fact_sales(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    year: int = 2023,
    month: int = 3,
) -> DataFrame:
    """Write the partitioned fact copies, then look up the given month and the customer with the most sales."""
    star = open_tables(spark, data_dir)
    layout = FactLayout(spark, target or new_folder(spark, "layout"))
    facts = star.read(FACT_SALES)
    layout.write(facts)

    month_dates = star.read(DIM_DATE).filter(
        (F.col("year_num") == year) & (F.col("month_num") == month)
    )
    customer_counts = (
        facts.filter(F.col("customer_id") != DEFAULT_MEMBER_ID)
        .groupBy("customer_id")
        .count()
    )
    (top_customer_id,) = customer_counts.agg(
        F.min_by("customer_id", F.struct(-F.col("count"), "customer_id"))
    ).first()
    lookup_results = {
        "date": layout.on_dates(month_dates),
        "customer": layout.of_customer(top_customer_id),
    }
    return union_all(
        df.select(F.lit(kind).alias("lookup_kind"), "*")
        for kind, df in lookup_results.items()
    )
