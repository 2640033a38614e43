"""Read CSV files that share a header, such as a case sheet export or a county's saved docket.

Spark's CSV reader cannot split a multiline file across tasks, so this module reads files as lines, in blocks.
Each block is summarized for both possible starting states: outside and inside a quoted field. These summaries,
one row per block, then determine each block's actual starting state and record offset.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    expr,
    get,
    greatest,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from docketry.functions import csv_text
from docketry.functions.text import null_to_empty
from docketry.operators.joins import join_lookup
from docketry.scratch import checkpoint

# These options round-trip commas, quotes, line breaks and leading or trailing whitespace.
CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Split large tables into files small enough to open in a spreadsheet.
    "maxRecordsPerFile": "100000",
    # These files are edited by hand. Disable Hadoop's local checksum files, which would fail reads after an edit.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory as string columns, with ``''`` for empty cells.

    ``row_id`` numbers the rows in order of file name and line. Lines may end in LF or CRLF, and empty lines are
    skipped. Raises ``ValueError`` if a file ends in an unterminated quoted field, or if the headers differ;
    use ``docketry.sources.backups`` for such files.
    """
    records = checkpoint(
        _assemble_records(spark.read.options(**CSV_OPTIONS).text(str(path)))
    )
    headers = (
        records.filter("is_header").select(csv_text.header("text")).distinct().take(2)
    )
    if len(headers) > 1:
        raise ValueError(
            f"The files of {path} have different headers, such as {headers[0][0]} and {headers[1][0]}."
        )

    header_options = {
        name: value for name, value in CSV_OPTIONS.items() if name != "lineSep"
    }
    columns = spark.read.options(**header_options).csv(str(path)).columns
    cells = [
        null_to_empty(get("cells", i)).alias(name)
        for i, name in enumerate(columns)
        if name.lower() != "row_id"
    ]
    return (
        records.filter(~col("is_header"))
        .withColumn("cells", csv_text.fields("text"))
        .select("row_id", *cells)
    )


def split_csv_into_chunks(lines: DataFrame, records_per_chunk: int = 1000) -> DataFrame:
    """Split a text scan of CSV files of any size or layout into chunks, each prefixed with its file's header.

    Returns ``file`` (the URI), ``csv_text`` and ``records_before`` (the chunk's record offset in its file).
    Raises ``ValueError`` if a file ends in an unterminated quoted field.
    """
    records = checkpoint(_assemble_records(lines))
    # A header shares its row_id with the last data row of the preceding files.
    headers = records.filter("is_header").selectExpr(
        "file", "row_id AS header_id", "text AS header"
    )
    texts = sort_array(collect_list(when(~col("is_header"), struct("row_id", "text"))))[
        "text"
    ]
    chunks = records.groupBy(
        "file", expr(f"row_id div {records_per_chunk} AS piece")
    ).agg(texts.alias("texts"))
    return join_lookup(chunks, headers, "file", spread_by=["piece"]).select(
        "file",
        concat_ws("\n", "header", "texts").alias("csv_text"),
        greatest(col("piece") * records_per_chunk - col("header_id") - 1, lit(0)).alias(
            "records_before"
        ),
    )


def _assemble_records(raw_lines: DataFrame) -> DataFrame:
    """Assemble lines into CSV records with ``file``, ``row_id``, ``is_header`` and the full record ``text``."""
    lines = raw_lines.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        # Each block is read by one task, so IDs increase in line order within it, even on task retries.
        monotonically_increasing_id().alias("line"),
        "value",
        csv_text.ends_in_quotes("value", starts_in_quotes=False).alias("from_outside"),
        csv_text.ends_in_quotes("value", starts_in_quotes=True).alias("from_inside"),
        (~col("value").isin("", "\r")).alias("has_text"),
    )
    block_window = Window.partitionBy("file", "block").orderBy("line")
    lines = _accumulate_quote_state(lines, block_window)

    ends_in_quotes = when(col("starts_inside"), col("from_inside")).otherwise(
        col("from_outside")
    )
    lines = lines.join(_compute_block_offsets(lines), ["file", "block"]).filter(
        ends_in_quotes | col("has_text")
    )
    record_index = col("records_before") + count_if(~ends_in_quotes).over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    indexed = lines.withColumns(
        {
            "row_id": col("rows_of_earlier_files") + record_index,
            "is_header": record_index == 0,
        }
    )
    text = array_join(
        sort_array(collect_list(struct("block", "line", "value")))["value"], "\n"
    )
    return indexed.groupBy("file", "row_id", "is_header").agg(
        regexp_replace(text, r"\r\z", "").alias("text")
    )


def _accumulate_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Make the ends-in-quotes flags ``from_outside`` and ``from_inside`` cumulative over ``window``.

    Each line or block preserves the quote state, toggles it, or resets it to a constant. Only toggles after the
    last reset affect the result.
    """
    outside = col("from_outside")
    inside = col("from_inside")
    df = df.withColumn("flipped", count_if(outside & ~inside).over(window) % 2 == 1)
    last_reset = last(
        when(outside == inside, outside != col("flipped")), ignorenulls=True
    ).over(window)
    initial_states = {"from_outside": lit(False), "from_inside": lit(True)}
    return df.withColumns(
        {
            name: coalesce(last_reset, state) != col("flipped")
            for name, state in initial_states.items()
        }
    )


def _compute_block_offsets(lines: DataFrame) -> DataFrame:
    """Compute each block's ``starts_inside`` quote state, in-file ``records_before`` and ``rows_of_earlier_files``."""
    state_columns = ("from_outside", "from_inside")
    blocks = lines.groupBy("file", "block").agg(
        *[max_by(column, "line").alias(column) for column in state_columns],
        *[
            count_if(~col(column) & col("has_text")).alias(f"records_{column}")
            for column in state_columns
        ],
    )
    file_window = Window.partitionBy("file").orderBy("block")
    blocks = checkpoint(_accumulate_quote_state(blocks, file_window))
    if (
        unterminated := blocks.groupBy("file")
        .agg(max_by("from_outside", "block").alias("open"))
        .filter("open")
        .first()
    ):
        raise ValueError(f"{unterminated.file} ends inside a quoted field.")

    num_records = when(col("starts_inside"), col("records_from_inside")).otherwise(
        col("records_from_outside")
    )
    blocks = blocks.withColumn(
        "starts_inside", lag("from_outside", 1, False).over(file_window)
    )
    blocks = blocks.withColumn(
        "records_before", F.sum(num_records).over(file_window) - num_records
    )
    num_data_rows = num_records - (
        (col("records_before") == 0) & (num_records > 0)
    ).cast("long")
    file_row_offset = F.sum(num_data_rows).over(Window.orderBy("file")) - F.sum(
        num_data_rows
    ).over(Window.partitionBy("file"))
    blocks = blocks.withColumn("rows_of_earlier_files", file_row_offset)
    return blocks.select(
        "file", "block", "starts_inside", "records_before", "rows_of_earlier_files"
    )
