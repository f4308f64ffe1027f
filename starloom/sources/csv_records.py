"""Parse raw CSV text into records.

Spark's CSV reader is unsuitable here: it applies one column order to all files, does not distinguish
empty from missing values, does not expose a record's row number, and reads each file in a single task
in multiline mode. The text is therefore parsed with regular expressions, still inside the JVM: first
into chunks of complete records, which are distributed across the cluster, and then into values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.balance import skew_aware_join
from starloom.workspace import materialize

# Files up to SMALL_FILE_BYTES form a single chunk; larger ones are split into chunks of CHUNK_LINES lines.
SMALL_FILE_BYTES = 2**19
CHUNK_LINES = 1_000

# A value that starts with a double quote may contain commas, newlines and doubled quotes. All quantifiers
# are possessive, so matching takes linear time and constant stack space for values of any length.
_VALUE = r'(?:"[^"]*+"?)*+[^,\r\n]*+'
_VALUES = rf"{_VALUE}(?:,{_VALUE})*+"
# The first line is the header even if it is empty; later empty lines are skipped.
_HEADER = rf"\A{_VALUES}"
_RECORD = rf"(?=[^\r\n]){_VALUES}"
# `"a""b"` parses as the adjacent segments `"a"` and `"b"`; every segment but the first keeps its opening quote.
_QUOTED_PIECE = r'\G(?:\A"|("))([^"]*+)"?'


def to_chunks(files_df: DataFrame) -> DataFrame:
    """Split `CsvSource` rows into chunks of complete records, at least one per file, balanced across tasks.

    Each chunk has a `file_name`, the file's `header` column names, its `first_row` number, and its `text`.
    Whole files from a folder are bounded in size, so they are not shuffled if the scan already uses most cores.
    """
    num_partitions = files_df.rdd.getNumPartitions()
    num_cores = files_df.sparkSession.sparkContext.defaultParallelism
    is_folder = "block" in files_df.columns
    has_lines = is_folder and not files_df.filter("block IS NOT NULL").isEmpty()
    if has_lines:
        chunks_df = _chunk_whole_files(files_df.filter("block IS NULL")).unionByName(
            _chunk_lines(files_df.filter("block IS NOT NULL"))
        )
    else:
        chunks_df = _chunk_whole_files(files_df)
    if has_lines or not is_folder or 2 * num_partitions <= num_cores:
        chunks_df = chunks_df.repartition(
            max(num_partitions, num_cores), "file_name", "first_row"
        )
    column_names = F.when(
        F.col("header") != "", _parse_values(F.col("header"))
    ).otherwise(F.array())
    return chunks_df.withColumn("header", column_names)


def explode_records(chunks_df: DataFrame, keep_empty_chunks: bool = False) -> DataFrame:
    """Return one row per record with its chunk's other columns, its 1-based `row_num` in the file, and its `values`."""
    explode = F.posexplode_outer if keep_empty_chunks else F.posexplode
    passthrough_cols = [
        name for name in chunks_df.columns if name not in ("first_row", "text")
    ]
    records_df = chunks_df.select(
        *passthrough_cols,
        "first_row",
        explode(_extract_matches(F.col("text"), _RECORD)).alias("index", "record"),
    )
    return records_df.select(
        *passthrough_cols,
        F.expr("first_row + index AS row_num"),
        _parse_values(F.col("record")).alias("values"),
    )


def header_indexes(header: Column, column_names: Column) -> Column:
    """Return each column name's index in the header: null if it is missing, the last occurrence if duplicated."""

    def find_last_index(name: Column) -> Column:
        return (
            F.size(header) - F.nullifzero(F.array_position(F.reverse(header), name))
        ).cast("int")

    return F.transform(column_names, find_last_index)


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _parse_values(line: Column) -> Column:
    """Parse one record into an array of unquoted values."""
    raw_values = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_VALUE})"), 1
    )
    unquoted = F.transform(
        raw_values,
        lambda value: F.when(
            value.startswith('"'), F.regexp_replace(value, _QUOTED_PIECE, "$1$2")
        ).otherwise(value),
    )
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, ","))


def _chunk_whole_files(files_df: DataFrame) -> DataFrame:
    """Build chunks from files that were read as a single row each."""
    content = F.col("content")
    header_and_body = _extract_matches(content, f"{_HEADER}|(?s:.++)")
    header_and_chunks = _extract_matches(
        content, rf"{_HEADER}|(?:{_RECORD}[\r\n]*+){{1,{CHUNK_LINES}}}+"
    )
    parts = F.when(
        F.octet_length(content) <= SMALL_FILE_BYTES, header_and_body
    ).otherwise(header_and_chunks)
    return (
        files_df.select("file_name", parts.alias("parts"))
        .selectExpr(
            "file_name", "parts[0] AS header", "slice(parts, 2, size(parts)) AS texts"
        )
        .selectExpr("file_name", "header", "posexplode_outer(texts) AS (index, text)")
        .selectExpr(
            "file_name", "header", f"index * {CHUNK_LINES}L + 1 AS first_row", "text"
        )
    )


def _chunk_lines(lines_df: DataFrame) -> DataFrame:
    """Build chunks from files that were read line by line.

    Lines are grouped into fragments, identified by the `piece` column, ignoring quotes. If a fragment
    starts mid-record, the rest of that record is moved to the fragment where the record started.
    """

    def concat_text_ordered_by(order_col: str) -> Column:
        return F.expr(
            f"array_join(sort_array(collect_list(struct({order_col}, text))).text, '') AS text"
        )

    numbered_df = lines_df.withColumnRenamed("content", "text").withColumn(
        "line", F.monotonically_increasing_id()
    )
    grouped_lines = numbered_df.groupBy(
        "file_name", F.expr(f"struct(block, line DIV {CHUNK_LINES} AS run) AS piece")
    )
    fragments_df = materialize(
        grouped_lines.agg(
            concat_text_ordered_by("line"), F.max("file_bytes").alias("file_bytes")
        ),
        "csv-pieces",
    )
    head_sql = "earlier_row, left(text, head_length)"
    body_sql = "first_row, substr(text, head_length + 1)"
    chunks_df = (
        fragments_df.join(
            materialize(_locate_fragments(fragments_df), "csv-piece-rows"),
            ["file_name", "piece"],
        )
        .withColumn(
            "text", F.expr("IF(has_added_break, left(text, length(text) - 1), text)")
        )
        .selectExpr(
            "file_name",
            "piece",
            f"stack(2, {head_sql}, {body_sql}) AS (first_row, text)",
        )
        .filter("first_row IS NOT NULL")
        .groupBy("file_name", "first_row")
        .agg(concat_text_ordered_by("piece"))
    )
    has_header = F.col("first_row") == 0
    headers_df = chunks_df.filter(has_header).select(
        "file_name", F.regexp_extract("text", _HEADER, 0).alias("header")
    )
    records_text = F.when(
        has_header, F.substr("text", F.length("header") + 1)
    ).otherwise(F.col("text"))
    first_row = F.greatest("first_row", F.lit(1))
    return skew_aware_join(chunks_df, headers_df, ["file_name"]).withColumns(
        {"text": records_text, "first_row": first_row}
    )


def _locate_fragments(fragments_df: DataFrame) -> DataFrame:
    """Compute each fragment's row offset within its file, counting the header as row 0.

    The first `head_length` characters belong to the chunk that starts at `earlier_row`; the remainder
    starts at `first_row`. Each fragment is speculatively parsed twice, assuming it starts outside and
    inside quotes. The window that selects the correct parse processes only summaries, not the text.
    `has_added_break` marks the last fragment of a file that has no trailing newline.
    """
    text = F.col("text")
    parsed_df = fragments_df.select(
        "file_name",
        "piece",
        "file_bytes",
        F.octet_length(text).alias("bytes"),
        text.rlike(r"\A[\r\n]").alias("begins_empty"),
        _extract_matches(text, _RECORD).alias("if_outside"),
        _extract_matches(F.concat(F.lit('"'), text), _RECORD).alias("if_inside"),
    )
    # Every fragment ends in a newline, which belongs to its last record only if a quote is still open.
    summaries_df = parsed_df.selectExpr(
        "file_name",
        "piece",
        "file_bytes",
        "bytes",
        "begins_empty",
        "size(if_outside) AS rows_if_outside",
        "size(if_inside) - 1 AS rows_if_inside",
        "length(if_inside[0]) - 1 AS head_if_inside",
        r"endswith(try_element_at(if_outside, -1), '\n') IS TRUE AS open_if_outside",
        r"endswith(try_element_at(if_inside, -1), '\n') IS TRUE AS open_if_inside",
    )
    file_window = Window.partitionBy("file_name").orderBy("piece")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    # An added newline makes the text one byte longer than the file; a stripped BOM makes it three bytes shorter.
    has_extra_byte = (F.sum("bytes").over(file_window) - F.col("file_bytes")).isin(
        1, 1 - 3
    )
    # A fragment either ends in a fixed quote state regardless of its initial state, preserves that state, or flips it.
    odd_flips = (
        F.count_if(F.expr("open_if_outside AND NOT open_if_inside")).over(
            preceding_window
        )
        % 2
        == 1
    )
    fixed_state = F.expr(
        "IF(open_if_outside = open_if_inside, open_if_outside != odd_flips, NULL)"
    )
    starts_in_quotes = F.coalesce(
        F.last(fixed_state, ignorenulls=True).over(preceding_window), F.lit(False)
    ) != F.col("odd_flips")
    has_empty_header = F.col("begins_empty") & (
        F.count("*").over(preceding_window) == 0
    )
    row_count = F.expr(
        "IF(begins_inside, rows_if_inside, rows_if_outside)"
    ) + has_empty_header.cast("int")
    return (
        summaries_df.withColumn("odd_flips", odd_flips)
        .withColumn("begins_inside", starts_in_quotes)
        .withColumn("rows", row_count)
        .withColumn(
            "first_row",
            F.when(
                F.col("rows") > 0,
                F.coalesce(F.sum("rows").over(preceding_window), F.lit(0)),
            ),
        )
        .select(
            "file_name",
            "piece",
            F.expr("IF(begins_inside, head_if_inside, 0) AS head_length"),
            F.when(
                F.col("begins_inside"), F.max("first_row").over(preceding_window)
            ).alias("earlier_row"),
            "first_row",
            (F.isnull(F.lead("piece").over(file_window)) & has_extra_byte).alias(
                "has_added_break"
            ),
        )
    )
