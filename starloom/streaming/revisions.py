"""Incremental views in which new messages can update or retract earlier results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import measures
from starloom.functions.keys import DEFAULT_MEMBER_ID
from starloom.functions.numbers import is_finite
from starloom.operators.balance import skew_aware_join, many_to_many
from starloom.operators.ordered import with_window_columns
from starloom.operators.upsert import join_old_and_new, deduplicate_by_key
from starloom.plans.conform import (
    filter_valid_sales,
    feed_position_column,
    sales_from_messages,
)
from starloom.schema import (
    AMOUNT_TYPE,
    ARRIVAL_ORDER,
    MESSAGE_KEY,
    POSITION_TYPE,
    REVENUE_TYPE,
    VERSION,
    Table,
)
from starloom.settings import Settings
from starloom.sinks.table_folder import Snapshot
from starloom.streaming.runner import StreamJob, drain_stored_topic
from starloom.streaming.views import start_incremental_view
from starloom.workspace import materialize

SALE_AMOUNTS = Table(
    "sale_amounts",
    {"sale_id": "bigint", "full_date": "date", "sale_total_price": AMOUNT_TYPE},
    key=("sale_id",),
    version_type=POSITION_TYPE,
)
DAILY_REVENUE = Table(
    "daily_revenue",
    {"full_date": "date", "sale_count": "bigint", "revenue": REVENUE_TYPE},
    key=("full_date",),
)
# Both history tables include the arrival date, because Parquet predicate pushdown supports date but not timestamp_ntz.
PRICE_POINTS = Table(
    "price_points",
    {
        "product_id": "bigint",
        "appended_date": "date",
        **ARRIVAL_ORDER,
        "old_price": "double",
        "new_price": "double",
    },
    key=("appended_date", "product_id", *ARRIVAL_ORDER),
)
LAST_PRICES = Table(
    "last_prices",
    {"product_id": "bigint", "new_price": "double"},
    key=("product_id",),
    version_type=POSITION_TYPE,
)
SALE_TOTALS = Table(
    "sale_totals",
    {
        "appended_date": "date",
        "sale_id": "bigint",
        **ARRIVAL_ORDER,
        "total": AMOUNT_TYPE,
    },
    key=("appended_date", "sale_id", *ARRIVAL_ORDER),
)
SALE_CORRECTIONS = Table(
    "sale_corrections",
    {
        "sale_id": "bigint",
        "old_partition": "int",
        "old_offset": "bigint",
        "new_partition": "int",
        "new_offset": "bigint",
        "old_total": AMOUNT_TYPE,
        "new_total": AMOUNT_TYPE,
    },
    key=("old_partition", "old_offset", "new_partition", "new_offset"),
)


def _parse_valid_sales(messages: DataFrame, *columns: str) -> DataFrame:
    return filter_valid_sales(sales_from_messages(messages, columns))


def _arrival_position() -> Column:
    return F.struct(*ARRIVAL_ORDER)


def revise_daily_revenue(sales: DataFrame, base: Snapshot) -> dict[Table, DataFrame]:
    """Add each sale's newer version to its date's totals, and retract the superseded version from its old date."""
    latest = deduplicate_by_key(sales, SALE_AMOUNTS.key, VERSION)
    stored = base.look_up(SALE_AMOUNTS, sales.select("sale_id"), ranged_by="sale_id")
    is_newer = f"old IS NULL OR old.{VERSION} < new.{VERSION}"
    changes = join_old_and_new(stored, latest, SALE_AMOUNTS.key, "right").filter(
        is_newer
    )
    deltas = changes.selectExpr(
        "stack(2, new.full_date, 1L, new.sale_total_price, old.full_date, -1L, -old.sale_total_price)"
        " AS (full_date, sale_count, revenue)"
    ).filter("full_date IS NOT NULL")
    daily_revenue = (
        base.read(DAILY_REVENUE)
        .unionByName(deltas)
        .groupBy("full_date")
        .agg(*measures.rolled_up_totals())
    )
    return {SALE_AMOUNTS: sales, DAILY_REVENUE: daily_revenue}


def start_daily_revenue(spark: SparkSession, settings: Settings) -> StreamJob:
    """Maintain `daily_revenue`. A date whose sales have all moved to other dates is kept with a count of 0."""
    sales = _parse_valid_sales(settings.message_stream(spark), *SALE_AMOUNTS.columns)
    versioned = sales.select(
        *SALE_AMOUNTS.columns, feed_position_column(sales).alias(VERSION)
    )
    return start_incremental_view(
        DAILY_REVENUE.name, versioned, revise_daily_revenue, settings
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue incrementally, retracting a sale's old amount when its total or date changes."""
    return (
        drain_stored_topic(start_daily_revenue, spark, data_dir)
        .read(DAILY_REVENUE)
        .filter("sale_count > 0")
    )


def _read_affected_price_points(prices: DataFrame, base: Snapshot) -> DataFrame:
    """Read stored price points at or after each product's earliest new price, pruning dates before the batch."""
    (min_date,) = prices.agg(F.min("appended_date")).first()
    recent = base.look_up(PRICE_POINTS, prices.select("product_id")).filter(
        F.col("appended_date") >= min_date
    )
    earliest_new = prices.groupBy("product_id").agg(
        F.min(_arrival_position()).alias("earliest_new")
    )
    return skew_aware_join(recent, earliest_new, ["product_id"]).filter(
        _arrival_position() >= F.col("earliest_new")
    )


def _add_previous_price(prices: DataFrame) -> DataFrame:
    lag_cols = {"old_price": F.col("new_price")}
    return with_window_columns(
        prices.distinct(), ["product_id"], list(ARRIVAL_ORDER), previous=lag_cols
    )


def revise_price_points(prices: DataFrame, base: Snapshot) -> dict[Table, DataFrame]:
    """Compute `old_price` for each new price point, and recompute it for stored points that follow a late arrival.

    Each product's first recomputed point takes the `old_price` of its earliest affected stored point,
    or the product's last stored price if no stored points are affected.
    """
    last_prices = prices.withColumn(VERSION, feed_position_column(prices))
    if not base.has_table(PRICE_POINTS):
        return {PRICE_POINTS: _add_previous_price(prices), LAST_PRICES: last_prices}

    affected = _read_affected_price_points(prices, base)
    first_affected = affected.groupBy("product_id").agg(
        F.min_by(F.struct("old_price"), _arrival_position()).alias("first")
    )
    baseline_prices = (
        base.look_up(LAST_PRICES, prices.select("product_id"))
        .join(first_affected, "product_id", "left")
        .selectExpr(
            "product_id", "IF(first IS NULL, new_price, first.old_price) AS anchor"
        )
    )
    points = skew_aware_join(
        _add_previous_price(prices.union(affected.select(*prices.columns))),
        baseline_prices,
        ["product_id"],
        "left",
    )
    return {
        PRICE_POINTS: points.withColumn("old_price", F.coalesce("old_price", "anchor")),
        LAST_PRICES: last_prices,
    }


def start_price_tracker(spark: SparkSession, settings: Settings) -> StreamJob:
    """Maintain `price_points`: every positive, finite list price of a known product, with its previous price."""
    price = F.col("product_price")
    prices = (
        _parse_valid_sales(settings.offset_stream(spark), "product_id", "product_price")
        .filter(
            (F.col("product_id") != DEFAULT_MEMBER_ID) & (price > 0) & is_finite(price)
        )
        .withColumn("appended_date", F.to_date("appended_at"))
        .select(*PRICE_POINTS.key, price.alias("new_price"))
    )
    return start_incremental_view(
        PRICE_POINTS.name, prices, revise_price_points, settings
    )


def stream_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each change in a product's list price, with the message that introduced it."""
    points = drain_stored_topic(start_price_tracker, spark, data_dir).read(PRICE_POINTS)
    changes = points.filter("old_price != new_price")
    return changes.select(
        *MESSAGE_KEY, "appended_at", "product_id", "old_price", "new_price"
    )


def _find_correction_pairs(messages: DataFrame) -> DataFrame:
    """Find message pairs for the same sale with different totals within 24 hours, where at least one `is_new`.

    Each message is first joined to the other distinct totals its sale has in the next 24 hours, and
    only then to the messages with those totals. Messages with equal totals are never paired, so the cost
    scales with the number of corrections rather than quadratically with a sale's messages. Both joins
    are split into blocks to spread a hot key across many tasks.
    """
    message_struct = F.struct(_arrival_position().alias("arrival"), "total", "is_new")
    variant_keys = ["sale_id", "appended_date", "variant"]
    later = messages.select(
        "sale_id",
        "appended_date",
        F.struct("total", "is_new").alias("variant"),
        message_struct.alias("new"),
    )
    variants = later.groupBy(*variant_keys).agg(
        F.min("new.arrival.appended_at").alias("first_at"),
        F.max("new.arrival.appended_at").alias("last_at"),
    )
    earlier = messages.select(
        "sale_id",
        F.expr("explode(array(appended_date, appended_date + 1)) AS appended_date"),
        F.expr("appended_at + INTERVAL 24 HOURS AS deadline"),
        message_struct.alias("old"),
    )
    candidates = (
        many_to_many(earlier, variants, ["sale_id", "appended_date"])
        .filter("NOT old.total <=> variant.total AND (old.is_new OR variant.is_new)")
        .filter("last_at >= old.arrival.appended_at AND first_at <= deadline")
        .select(*variant_keys, "old", "deadline")
    )
    return (
        many_to_many(
            materialize(candidates, "correction-openings"), later, variant_keys
        )
        .filter("old.arrival < new.arrival AND new.arrival.appended_at <= deadline")
        .selectExpr(
            "sale_id",
            *(
                f"{side}.arrival.topic_partition AS {side}_partition"
                for side in ("old", "new")
            ),
            *(f"{side}.arrival.msg_offset AS {side}_offset" for side in ("old", "new")),
            *(f"{side}.total AS {side}_total" for side in ("old", "new")),
        )
    )


def revise_corrections(totals: DataFrame, base: Snapshot) -> dict[Table, DataFrame]:
    """Find corrections within a batch, and against its sales' stored messages from the same or adjacent dates."""
    messages = totals.distinct().withColumn("is_new", F.lit(True))
    if base.has_table(SALE_TOTALS):
        date_range_sql = (
            "explode(sequence(appended_date - 1, appended_date + 1)) AS appended_date"
        )
        lookup_keys = totals.selectExpr("sale_id", date_range_sql)
        min_date, max_date = lookup_keys.agg(
            F.min("appended_date"), F.max("appended_date")
        ).first()
        stored = base.look_up(SALE_TOTALS, lookup_keys).filter(
            F.col("appended_date").between(min_date, max_date)
        )
        messages = messages.unionByName(
            stored.select(*totals.columns, F.lit(False).alias("is_new"))
        )
    return {SALE_TOTALS: totals, SALE_CORRECTIONS: _find_correction_pairs(messages)}


def start_correction_tracker(spark: SparkSession, settings: Settings) -> StreamJob:
    """Maintain `sale_corrections` for messages with a publisher-assigned sale id."""
    totals = (
        _parse_valid_sales(
            settings.offset_stream(spark), "stream_sale_id", "sale_total_price"
        )
        .filter("stream_sale_id != 0")
        .selectExpr(
            "to_date(appended_at) AS appended_date",
            "stream_sale_id AS sale_id",
            *ARRIVAL_ORDER,
            "sale_total_price AS total",
        )
    )
    return start_incremental_view(
        SALE_CORRECTIONS.name, totals, revise_corrections, settings
    )


def stream_sale_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each sale message with later messages that change its total within 24 hours."""
    return drain_stored_topic(start_correction_tracker, spark, data_dir).read(
        SALE_CORRECTIONS
    )
