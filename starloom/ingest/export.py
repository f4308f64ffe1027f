"""Export the star schema as numbered CSV files that the publisher can read."""

from __future__ import annotations

import uuid
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.files import Folder
from starloom.functions.keys import IDS_PER_FILE
from starloom.functions.text import null_to_empty
from starloom.ingest.landing import to_records
from starloom.plans.conform import flat_columns, sales_from_records
from starloom.reports.star import CO_PARTITIONED_JOIN_CONF, denormalize_sales
from starloom.schema import (
    FACT_SALES,
    MEMBER_ID_FIELDS,
    PUBLISH_ORDER,
    RECORD_FIELDS,
    Table,
)
from starloom.session import session_conf
from starloom.sources.csv_files import CsvSource
from starloom.sources.tables import Tables, open_tables
from starloom.workspace import new_folder

_FILE_INDEX = f"greatest(sale_id DIV {IDS_PER_FILE}, 0)"
_SHOWN_FIELDS = ("sale_date", "store_name", "product_description")


def _csv_value(text: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)


@dataclass(frozen=True)
class _QuotedStar:
    """A star schema wrapper that CSV-quotes string attributes once per dimension row instead of once per sale."""

    star: Tables

    def read(self, table: Table) -> DataFrame:
        df = self.star.read(table)
        string_columns = (
            name for name in table.attributes if table.columns[name] == "string"
        )
        return (
            df
            if table is FACT_SALES
            else df.withColumns(
                {name: _csv_value(F.col(name)) for name in string_columns}
            )
        )


def _to_ordered_csv_lines(sales: DataFrame) -> DataFrame:
    """Format denormalized `_QuotedStar` sales as `file_index` and `line`. Each file's first row includes the header."""
    field_exprs = {
        "id": f"sale_id - file_index * {IDS_PER_FILE}",
        "sale_date": "concat(month(full_date), '/', day(full_date), '/', lpad(year(full_date), 4, '0'))",
        **{
            field: dimension.key_column for dimension, field in MEMBER_ID_FIELDS.items()
        },
    }
    values = {
        field: F.expr(f"CAST({field_exprs.get(field, field)} AS string)")
        for field in RECORD_FIELDS
    }
    # Numbers and dates need no quoting, and this is the only string that comes from the fact table.
    values["supplier_email"] = _csv_value(values["supplier_email"])
    line = F.concat_ws(",", *map(null_to_empty, values.values()))
    records = sales.select("file_index", "sale_id", line.alias("line"))
    is_first = (
        F.row_number().over(Window.partitionBy("file_index").orderBy("sale_id")) == 1
    )
    header = F.when(is_first, ",".join(RECORD_FIELDS))
    lines = records.withColumn("line", F.concat_ws("\n", header, "line"))
    return lines.sortWithinPartitions("file_index", "sale_id").drop("sale_id")


def export_star(star: Tables, folder: str) -> None:
    """Write all facts, with their dimension attributes, to files named `MOCK_DATA (n).csv` in `folder`.

    File n contains the n-th million of sale ids, in order; file 0 also contains negative ids. Nulls and attributes of
    missing dimension members are written as empty fields. Each file is created atomically and never overwritten.
    """
    with ExitStack() as stack:
        sales = denormalize_sales(
            _QuotedStar(star), stack, file_index=F.expr(_FILE_INDEX)
        )
        output = Folder(sales.sparkSession, folder)
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        with session_conf(sales.sparkSession, CO_PARTITIONED_JOIN_CONF):
            _to_ordered_csv_lines(sales).write.partitionBy("file_index").text(
                output / staging_dir
            )
    for partition_dir in output.names(staging_dir):
        if (index := partition_dir.removeprefix("file_index=")) != partition_dir:
            (part_file,) = (
                name
                for name in output.names(f"{staging_dir}/{partition_dir}")
                if name.endswith(".txt")
            )
            output.publish(
                f"{staging_dir}/{partition_dir}/{part_file}", f"MOCK_DATA ({index}).csv"
            )


def export_star_to_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the star schema to CSV, read it back, and list the columns of each fact that a reload would change."""
    star = open_tables(spark, data_dir)
    folder = target or new_folder(spark, "export")
    export_star(star, folder)
    records = to_records(CsvSource(spark, folder).read())
    reloaded = sales_from_records(
        records, flat_columns(FACT_SALES), verbatim=_SHOWN_FIELDS
    )
    stored = star.read(FACT_SALES).select(
        "sale_id", F.struct(*FACT_SALES.attributes).alias("stored")
    )
    changed = (
        F.when(~F.col(name).eqNullSafe(F.col("stored")[name]), name)
        for name in FACT_SALES.attributes
    )
    changed_columns = F.concat_ws(",", *changed).alias("changed_columns")
    return reloaded.join(stored, "sale_id").select(
        "sale_id", *PUBLISH_ORDER, *_SHOWN_FIELDS, changed_columns
    )
