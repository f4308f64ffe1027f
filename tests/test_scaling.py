"""What keeps the jobs fast on large data: pruned scans, split hot keys, and storage that all machines share."""

from __future__ import annotations

import re
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F

from starloom import workspace
from starloom.catalog import discover_jobs
from starloom.ingest import export
from starloom.mining import recommendations
from starloom.operators import balance, cooccurrence, itemsets
from starloom.operators.balance import skew_aware_join, repartition_if_needed
from starloom.operators.ordered import with_window_columns
from starloom.operators.upsert import deduplicate_by_key
from starloom.plans.conform import (
    feed_position_column,
    sales_from_messages,
    sales_from_records,
    build_star_rows,
)
from starloom.plans.layout import FactLayout
from starloom.plans.upserts import upsert_fact_sales
from starloom.reports.revenue import monthly_category_revenue
from starloom.schema import (
    DIM_SELLER,
    DIMENSIONS,
    FACT_SALES,
    SALE_MESSAGES,
    SALE_RECORDS,
    VERSION,
)
from starloom.session import session_conf
from starloom.settings import Settings
from starloom.sinks.table_folder import TableFolder
from starloom.sources.tables import read_table
from starloom.streaming.backlog import prepare_backlog
from starloom.streaming.revisions import (
    DAILY_REVENUE,
    SALE_CORRECTIONS,
    revise_corrections,
    revise_daily_revenue,
    revise_price_points,
)
from tests.handmade import fact, message, write_tables

ROWS = 60_000


@pytest.fixture
def as_if_large(spark):
    """Settings under which a small table is planned like a huge one."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    with session_conf(spark, conf):
        yield


@pytest.fixture
def plan_of(capsys):
    def explained(rows: DataFrame, mode: str = "simple") -> str:
        rows.explain(mode)
        return capsys.readouterr().out

    return explained


@pytest.fixture
def one_hot_key(spark) -> DataFrame:
    return spark.range(ROWS, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, -1, id % 1000) AS key", "id"
    )


@pytest.fixture
def facts_read(spark, monkeypatch):
    """Counts the rows that come out of all scans of facts, whether stored or written by a load."""
    counter = spark.sparkContext.accumulator(0)
    read = DataFrameReader.parquet

    def tally() -> bool:
        counter.add(1)
        return True

    def counting(reader, *paths, **options) -> DataFrame:
        rows = read(reader, *paths, **options)
        is_counted = F.udf(tally, "boolean").asNondeterministic()
        return (
            rows.filter(is_counted())
            if any(f"/{FACT_SALES.name}" in path for path in paths)
            else rows
        )

    monkeypatch.setattr(DataFrameReader, "parquet", counting)
    return counter


def max_partition_share(rows: DataFrame) -> float:
    return (
        max(
            count
            for _, count in rows.groupBy(F.spark_partition_id())
            .agg(F.count("result"))
            .collect()
        )
        / ROWS
    )


def test_a_join_with_an_aggregate_splits_the_hot_key(as_if_large, one_hot_key):
    counts = one_hot_key.groupBy("key").agg(F.count("*").alias("result"))
    attached = skew_aware_join(one_hot_key, counts, ["key"]).withColumn(
        "result", F.nullif("result", "id")
    )
    assert max_partition_share(attached) < 0.1


def test_a_scan_in_order_splits_the_hot_key(as_if_large, one_hot_key):
    scanned = with_window_columns(
        one_hot_key, ["key"], ["id"], running={"result": F.lit(1)}, slice_rows=200
    )
    assert max_partition_share(scanned) < 0.1


def test_winners_are_picked_before_the_shuffle(one_hot_key, plan_of):
    _, before_shuffle = plan_of(deduplicate_by_key(one_hot_key, ["key"], "id")).split(
        "Exchange"
    )
    assert re.search("WindowGroupLimit .*, 1, Partial", before_shuffle)


@pytest.mark.parametrize(
    "name",
    ["top_products_per_category", "sample_sales_for_review", "recommend_products"],
)
def test_top_lists_are_cut_before_the_shuffle(spark, sample_dir, plan_of, name):
    assert re.search(
        "WindowGroupLimit .*, Partial",
        plan_of(discover_jobs()[name](spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, job in discover_jobs().items()
        if re.search("reports|quality", job.__module__)
    ],
)
def test_reports_and_checks_need_no_broadcast_cross_join_or_python(
    spark, empty_dir, as_if_large, plan_of, name
):
    assert not re.search(
        "Broadcast|Cartesian|Python|Arrow",
        plan_of(discover_jobs()[name](spark, empty_dir)),
    )


def test_only_a_narrow_scan_is_spread(spark, plan_of):
    assert "Exchange" in plan_of(repartition_if_needed(spark.range(9, numPartitions=1)))
    assert "Exchange" not in plan_of(
        repartition_if_needed(spark.range(9, numPartitions=9))
    )


def test_a_payload_is_parsed_once_unless_a_number_field_begins_with_a_quote(
    spark, sample_dir, plan_of
):
    facts = build_star_rows(
        sales_from_messages(read_table(spark, sample_dir, SALE_MESSAGES)), FACT_SALES
    )
    always, in_doubt = re.findall(
        r"explode\(array\((.*?)from_json\(", plan := plan_of(facts, "formatted")
    )
    assert (
        plan.count("from_json(") == 2
        and always == ""
        and in_doubt.startswith("CASE WHEN")
    )


def test_a_larger_feed_gives_more_batches_and_not_larger_ones(
    spark, sample_dir, large_sample_dir
):
    batch_counts, limit = [], 500_000
    for data_dir in (sample_dir, large_sample_dir):
        backlog = prepare_backlog(
            spark, data_dir, SALE_MESSAGES, batches=2, batch_bytes=limit
        )
        sizes = sorted(
            row.length
            for row in spark.read.format("binaryFile")
            .load(backlog.path)
            .select("length")
            .collect()
        )
        assert sum(sizes[-backlog.files_per_batch :]) <= limit
        assert (
            spark.read.parquet(backlog.path).count()
            == read_table(spark, data_dir, SALE_MESSAGES).count()
        )
        batch_counts.append(len(sizes) / backlog.files_per_batch)
    assert batch_counts[1] > 3 * batch_counts[0]


def test_a_small_batch_of_daily_revenue_skips_unrelated_sales(spark, tmp_path, plan_of):
    def batch(*sale_ids: int) -> DataFrame:
        sales = spark.createDataFrame(
            [(number, number) for number in sale_ids], "sale_id long, msg_offset long"
        )
        amounts = sales.selectExpr(
            "*",
            "DATE '2024-07-01' full_date",
            "CAST(1 AS decimal(14, 2)) sale_total_price",
        )
        return amounts.withColumn(VERSION, feed_position_column(sales))

    tables = TableFolder(spark, str(tmp_path))
    tables.commit(
        revise_daily_revenue(batch(*range(0, 10**7, 10**4)), tables.snapshot())
    )
    revised = revise_daily_revenue(batch(0, 9_000_000, 9_000_005), tables.snapshot())
    scans = re.findall(
        "sale_amounts/.*\nPushedFilters: (.*)",
        plan_of(revised[DAILY_REVENUE], "formatted"),
    )
    assert scans and all(
        "LessThanOrEqual(sale_id,0)),And(GreaterThanOrEqual(sale_id,9000000)" in scan
        for scan in scans
    )


def test_the_corrections_of_a_hot_sale_come_from_many_tasks(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(balance, "BLOCK_ROWS", 30)
    times = (
        "DATE '2024-07-01' AS appended_date",
        "TIMESTAMP_NTZ '2024-07-01' AS appended_at",
    )
    totals = spark.range(400).selectExpr(
        *times, "1L sale_id", "0 topic_partition", "id msg_offset", "id % 2 AS total"
    )
    pairs = revise_corrections(totals, TableFolder(spark, str(tmp_path)).snapshot())[
        SALE_CORRECTIONS
    ]
    per_task = [
        count for _, count in pairs.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(per_task) == 200 * 200 and max(per_task) < 0.15 * sum(per_task)


@pytest.mark.parametrize(
    "module", [cooccurrence, itemsets], ids=lambda module: module.__name__
)
def test_giant_baskets_cause_work_in_proportion_to_their_items(
    spark, monkeypatch, module
):
    joined = []

    def counting(*arguments) -> DataFrame:
        joined.append(balance.many_to_many(*arguments).count())
        return balance.many_to_many(*arguments)

    monkeypatch.setattr(module, "many_to_many", counting)
    # Each of 6,000 widely spaced items lies in two of four giant baskets, and in a short one with a stranger.
    baskets = "explode(array(id % 2, 2 + id % 2, 10 + id DIV 2)) AS basket"
    members = spark.range(6000).selectExpr("id * 1000 AS item", baskets)
    members = members.withColumn("basket_size", F.expr("IF(basket < 10, 3000, 2)"))
    if module is itemsets:
        assert itemsets.frequent_itemsets(members, min_baskets=3).isEmpty()
    else:
        assert cooccurrence.neighbour_counts(members).groupBy(
            "neighbour_count"
        ).count().collect() == [(3000, 6000)]
    assert 0 < sum(joined) <= members.count()


def test_scans_read_only_the_columns_they_need(spark, sample_dir, plan_of):
    def columns_read(rows: DataFrame) -> list[int]:
        return sorted(
            schema.count(":")
            for schema in re.findall("ReadSchema: (.*)", plan_of(rows, "formatted"))
        )

    sellers = build_star_rows(
        sales_from_records(read_table(spark, sample_dir, SALE_RECORDS)), DIM_SELLER
    )
    assert columns_read(sellers) == [
        len([*DIM_SELLER.columns, *SALE_RECORDS.key, "sale_total_price"])
    ]
    assert columns_read(monthly_category_revenue(spark, sample_dir)) == [2, 3, 4]


def test_look_ups_in_the_laid_out_facts_prune_folders_and_rows(
    spark, sample_dir, tmp_path, plan_of
):
    layout = FactLayout(spark, str(tmp_path))
    layout.write(read_table(spark, sample_dir, FACT_SALES))
    one_day = spark.sql("SELECT 20230301L AS date_key")
    for column, found in (
        ("customer_id", layout.of_customer(7)),
        ("date_key", layout.on_dates(one_day)),
    ):
        filters = rf"PartitionFilters: .*folder.*\nPushedFilters: .*Equal.*{column}"
        assert re.search(filters, plan_of(found, "formatted"))


@pytest.mark.parametrize(
    ("revise", "values"),
    [
        (revise_price_points, "1L product_id, 2.5D new_price"),
        (revise_corrections, "1L sale_id, 2.50 total"),
    ],
)
def test_revising_views_skip_the_history_before_their_batch(
    spark, tmp_path, plan_of, revise, values
):
    def batch(day: str) -> DataFrame:
        times = f"DATE '{day}' AS appended_date, TIMESTAMP_NTZ '{day}' AS appended_at"
        return spark.sql(f"SELECT 0 topic_partition, 0L msg_offset, {times}, {values}")

    tables = TableFolder(spark, str(tmp_path))
    tables.commit(revise(batch("2024-01-01"), tables.snapshot()))
    plans = "".join(
        plan_of(rows, "formatted")
        for rows in revise(batch("2024-07-15"), tables.snapshot()).values()
    )
    history_scans = re.findall(
        "(?:price_points|sale_totals)/.*\nPushedFilters: (.*)", plans
    )
    assert history_scans and all(
        "GreaterThanOrEqual(appended_date,2024-07" in pushed for pushed in history_scans
    )


def test_intermediate_tables_lie_in_the_shared_folder(spark):
    folder = workspace.shared_folder(spark).removeprefix("file:")
    assert all(
        folder in path
        for path in workspace.materialize(spark.range(3), "numbers").inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_a_cluster_must_name_its_shared_folder(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert workspace.shared_folder(session) == "hdfs:///shared"


def test_each_increment_of_a_merge_has_files_of_its_own(spark, sample_dir, monkeypatch):
    files, commit = [], TableFolder.commit

    def recording(star, changes):
        files.append(
            {
                name
                for (name,) in changes[FACT_SALES]
                .select(F.input_file_name())
                .distinct()
                .collect()
            }
        )
        return commit(star, changes)

    monkeypatch.setattr(TableFolder, "commit", recording)
    upsert_fact_sales(spark, sample_dir, increments=3)
    assert len(files) == 3 and all(files)
    assert len(set().union(*files)) == sum(map(len, files))


def test_all_dimensions_meet_their_references_in_one_join(
    spark, sample_dir, as_if_large, plan_of
):
    plan = plan_of(discover_jobs()["unreferenced_dimension_rows"](spark, sample_dir))
    assert plan.count("Join") == 1


def test_more_candidates_are_made_and_compared_by_more_tasks(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(recommendations, "CANDIDATES_PER_TASK", 1_000, raising=False)
    columns = (
        "id DIV 2 AS customer_id",
        "id % 50 AS product_id",
        "id AS sale_id",
        "DATE'2024-01-01' AS full_date",
    )
    for customers, tasks in ((100, 6), (300, 18)):
        plan = plan_of(
            recommendations.recommend(spark.range(2 * customers).selectExpr(*columns))
        )
        dealt = set(
            re.findall(r"hashpartitioning\((\w+)#.*, (\d+)\), REPARTITION_BY_NUM", plan)
        )
        assert dealt == {("ranking", str(tasks)), ("customer_id", str(tasks))}


def test_an_export_shuffles_neither_whole_sales_nor_the_text_of_its_files(
    spark, sample_dir, as_if_large, plan_of, monkeypatch
):
    plans, write_text = [], DataFrameWriter.text

    def recording(writer, path):
        plans.append(plan_of(writer._df, "formatted"))
        write_text(writer, path)

    monkeypatch.setattr(DataFrameWriter, "text", recording)
    read_back = plan_of(
        discover_jobs()["export_star_to_csv"](spark, sample_dir), "formatted"
    )
    shuffled = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", "".join([*plans, read_back])
    )
    assert sum("customer_email#" in columns for columns in shuffled) == 2
    assert "binaryFile" in read_back and not any(
        re.search(r"\b(line|text)#", columns) for columns in shuffled
    )


def test_an_export_reads_the_facts_only_to_count_write_and_compare_them(
    spark, tmp_path, facts_read
):
    members = {
        table.name: [{table.key_column: fact(0)[table.key_column]}]
        for table in DIMENSIONS
    }
    data_dir = write_tables(
        tmp_path, fact_sales=[fact(number * 100_000) for number in range(40)], **members
    )
    assert len(discover_jobs()["export_star_to_csv"](spark, data_dir).collect()) == 40
    assert facts_read.value == 3 * 40


def test_an_export_quotes_an_attribute_once_however_many_sales_have_it(
    spark, tmp_path, monkeypatch
):
    quoted = spark.sparkContext.accumulator(0)
    csv_value = export._csv_value

    def tally(text: str | None) -> str | None:
        quoted.add(text == '"a,b"')
        return text

    monkeypatch.setattr(
        export, "_csv_value", lambda text: F.udf(tally, useArrow=False)(csv_value(text))
    )
    stores = [{"store_key": "shop||", "store_name": "a,b"}]
    data_dir = write_tables(
        tmp_path, fact_sales=[*map(fact, range(20))], dim_store=stores
    )
    assert [
        row.store_name for row in export.export_star_to_csv(spark, data_dir).collect()
    ] == ["a,b"] * 20
    assert quoted.value == 1


def test_an_export_keeps_no_rows_afterwards_even_if_it_fails(
    spark, tmp_path, monkeypatch
):
    def failing(writer, path):
        raise OSError("no space left")

    data_dir = write_tables(tmp_path, fact_sales=[fact(1)])
    kept = spark.sparkContext._jsc.getPersistentRDDs
    before = set(kept())
    discover_jobs()["export_star_to_csv"](spark, data_dir)
    monkeypatch.setattr(DataFrameWriter, "text", failing)
    with pytest.raises(OSError, match="no space left"):
        discover_jobs()["export_star_to_csv"](spark, data_dir)
    assert set(kept()) <= before


def test_the_changes_of_a_resumed_load_are_counted_without_reading_what_compaction_copied(
    spark, tmp_path, facts_read
):
    messages = [message(sale_id, {"id": sale_id}) for sale_id in range(36, 46)]
    data_dir = write_tables(
        tmp_path, fact_sales=[*map(fact, range(40))], sale_messages=messages
    )
    changes = discover_jobs()["resume_star_load"](spark, data_dir)
    facts_read.value = 0
    assert ("fact_sales", 40, 6, 4, 46) in changes.collect()
    assert facts_read.value == 40 + 2 * len(messages)
