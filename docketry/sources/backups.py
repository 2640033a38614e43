"""Read CSV backups with any column layout, and write one backup per docket.

Files are represented as a DataFrame of ``file_name`` and ``csv_text``, one row per file, so each is parsed
with its own header and even a million files need only one scan. A file too large for one task is split into
chunks, one per row, each with the header and a ``records_before`` offset.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    length,
    lit,
    make_valid_utf8,
    map_from_arrays,
    posexplode_outer,
    regexp_extract,
    size,
    sort_array,
    substr,
    substring_index,
    transform,
    when,
)

from docketry.functions import csv_text
from docketry.functions.columns import ColumnOrName, once, array_index_of
from docketry.functions.text import folder_name, null_to_empty, unless_blank
from docketry.operators.derive import is_eviction_hearing
from docketry.operators.headers import source_headings
from docketry.operators.joins import join_lookup, get_shuffle_partitions
from docketry.operators.notes import NOTES
from docketry.schema import (
    CASE_COLUMNS,
    EXTRA_COLUMNS,
    FLAG_COLUMNS,
    TABLE_COLUMNS,
    header_name,
)
from docketry.scratch import checkpoint
from docketry.sources.csv_files import CSV_OPTIONS, split_csv_into_chunks
from docketry.sources.files import Location, literally
from docketry.sources.store import Snapshot, Transaction

# Field values that are treated as null.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null")

# Present in early backups and dropped on read.
DEPRECATED_COLUMNS = ("party_disposition",)

LAYOUT_COLUMNS = ("missing_columns", "needs_derive", "note_columns")
_READ_COLUMNS = (*CASE_COLUMNS, *FLAG_COLUMNS)

BACKUPS = "backups"
UNKNOWN_ROOM = "unknown"
_PARTITION_COLUMNS = ("docket_month", "docket_date", "docket_room")


def read_whole_files(
    spark: SparkSession, path: str, pattern: str = "*.csv"
) -> DataFrame:
    """Recursively read the non-empty files matching ``pattern`` in a directory, or read a single file.

    ``file_name`` is the path relative to the directory. Selecting only that column does not open any files.

    For a store or its ``backups`` directory, only currently published backups are read, skipping superseded and
    uncommitted ones. Store directories found any other way are rejected, as their commit status is unknown.
    """
    root = Location(spark, str(path))
    base_dir = (
        root.qualified().rpartition("/")[0]
        if root.is_file()
        else root.qualified().rstrip("/")
    )
    if not root.is_file() and BACKUPS in (
        snapshot := Snapshot(spark, base_dir.removesuffix(f"/{BACKUPS}"))
    ):
        return _filter_latest_run_files(
            _files(
                spark,
                snapshot.folders(BACKUPS),
                f"{snapshot.location}/{BACKUPS}",
                pattern,
            )
        )
    files = _files(spark, [str(root)], base_dir, pattern)
    if not files.filter(col("file_name").rlike("(^|/)segment=")).isEmpty():
        raise ValueError(
            f"{path} holds folders of a store. Name a store with backups to read its current ones."
        )
    return files


def read_file_in_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read one file of any size in parallel chunks, using the same ``file_name`` as ``read_whole_files``."""
    if not Location(spark, str(path)).is_file():
        raise ValueError(f"{path} is not a file.")
    chunks = split_csv_into_chunks(
        spark.read.options(**CSV_OPTIONS).text(literally(str(path)))
    )
    return chunks.select(
        lit(str(path).rpartition("/")[2]).alias("file_name"),
        "csv_text",
        "records_before",
    )


def _files(
    spark: SparkSession, paths: list[str], base_dir: str, pattern: str
) -> DataFrame:
    files = spark.read.load(
        list(map(literally, paths)),
        "binaryFile",
        pathGlobFilter=pattern,
        recursiveFileLookup=True,
    )
    text = make_valid_utf8(col("content").cast("string"))
    return files.select(
        substr("path", lit(len(base_dir) + 2)).alias("file_name"),
        text.alias("csv_text"),
    )


def _filter_latest_run_files(files: DataFrame) -> DataFrame:
    """Keep the files from each docket's latest run. File names have the form ``<run>/<docket partitions>/<part>``."""
    run = substring_index("file_name", "/", 1)
    docket = regexp_extract("file_name", "/(.*)/", 1)
    with_docket = files.withColumn("docket", docket)
    latest_runs = checkpoint(
        with_docket.groupBy("docket").agg(F.max(run).alias("last_run"))
    )
    with_latest_run = join_lookup(
        with_docket, latest_runs, "docket", spread_by=["file_name"]
    )
    return with_latest_run.filter(run == col("last_run")).select(*files.columns)


def _with_header_layout(files: DataFrame) -> DataFrame:
    """Add layout metadata from each file's header: column indices, missing columns and note columns."""

    def get_indices(headings: ColumnOrName) -> Column:
        return transform(headings, lambda heading: array_index_of("header", heading))

    layout = {
        "places": get_indices(source_headings(_READ_COLUMNS)),
        "missing_columns": sort_array(
            array_except(source_headings(CASE_COLUMNS), "header")
        ),
        "needs_derive": size(array_except(source_headings(EXTRA_COLUMNS), "header"))
        > 0,
        "note_columns": sort_array(
            array_except(
                "header", source_headings(("", *DEPRECATED_COLUMNS, *TABLE_COLUMNS))
            )
        ),
    }
    with_header = files.withColumn("header", csv_text.header("csv_text"))
    return with_header.withColumns(layout).withColumn(
        "note_places", get_indices("note_columns")
    )


def _parse_rows_with_header(
    files: DataFrame, missing_as_blank: bool = False
) -> DataFrame:
    """Parse like ``parse_backup_rows``, keeping headers as line 0. An empty file yields one row with null ``line_no``."""

    def get_field(index: Column) -> Column:
        text = get("fields", index)
        value = when(~text.isin(*NULL_MARKERS), text)
        return when(index >= 0, null_to_empty(value)) if missing_as_blank else value

    records = posexplode_outer(csv_text.records("csv_text")).alias("line_no", "record")
    lines = (
        _with_header_layout(files)
        .select("*", records)
        .withColumn("fields", csv_text.fields("record"))
    )
    if "records_before" in files.columns:
        lines = lines.withColumn(
            "line_no",
            expr("IF(line_no > 0, line_no + records_before, line_no)").cast("int"),
        )
    return lines.select("*", once(values=transform("places", get_field))).select(
        "file_name",
        "line_no",
        *[
            col("values")[index].alias(column)
            for index, column in enumerate(_READ_COLUMNS)
        ],
        map_from_arrays("note_columns", transform("note_places", get_field)).alias(
            NOTES
        ),
        *LAYOUT_COLUMNS,
    )


def parse_backup_rows(files: DataFrame, *, missing_as_blank: bool = False) -> DataFrame:
    """Return one row per record with ``file_name``, ``line_no``, and the case columns and both flags as strings.

    ``NOTES`` maps unrecognized headings, lowercased, to their values, and ``LAYOUT_COLUMNS`` describe the
    file. Columns absent from the file are null. Missing values in the other columns are also null, or empty
    strings if ``missing_as_blank`` is set.
    """
    return _parse_rows_with_header(files, missing_as_blank).filter(col("line_no") > 0)


def audit_layouts(files: DataFrame) -> DataFrame:
    """Report each file's total and replayable record counts, missing columns and note columns."""
    is_record = col("line_no") > 0
    counts = count_if(is_record).alias("num_rows"), count_if(
        is_record & is_eviction_hearing()
    ).alias("num_usable")
    audit = (
        _parse_rows_with_header(files)
        .groupBy("file_name", *LAYOUT_COLUMNS)
        .agg(*counts)
    )
    return audit.select("file_name", "num_rows", "num_usable", *LAYOUT_COLUMNS)


def backup_room(room: ColumnOrName = "room") -> Column:
    """Return the room used to partition a record's backup, or ``UNKNOWN_ROOM`` if it is blank."""
    return coalesce(unless_blank(room), lit(UNKNOWN_ROOM))


def _docket_partition_values(hearing_date: Column, room: Column) -> dict[str, Column]:
    iso_date = hearing_date.cast("string")
    return dict(
        zip(
            _PARTITION_COLUMNS,
            (iso_date.substr(1, 7), iso_date, folder_name(backup_room(room))),
        )
    )


def write_backups(transaction: Transaction, cases: DataFrame, row_id: str) -> None:
    """Upsert derived records as CSV partitioned by docket, replacing earlier backups of those dockets.

    Headers use the names that ``parse_backup_rows`` expects. Rows are range-partitioned by docket and ``row_id``,
    so most dockets produce one file and very large ones are split across tasks.
    """
    partitioned = cases.withColumns(
        _docket_partition_values(col("hearing_date"), col("room"))
    )
    sort_keys = (*_PARTITION_COLUMNS, row_id)
    partitioned = partitioned.repartitionByRange(
        get_shuffle_partitions(cases.sparkSession), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    renamed = partitioned.select(
        *[col(column).alias(header_name(column)) for column in TABLE_COLUMNS],
        *_PARTITION_COLUMNS,
    )
    transaction.upsert(
        BACKUPS,
        renamed,
        key=_PARTITION_COLUMNS,
        partition_by=_PARTITION_COLUMNS,
        format="csv",
        options=CSV_OPTIONS,
    )


def read_backups(
    snapshot: Snapshot, docket: tuple[str, str] | None = None
) -> DataFrame:
    """Read the current backups with their original types, optionally pruned to one ``(date, room)`` docket."""
    backups = snapshot.read(BACKUPS)
    if docket:
        for partition_column, value in _docket_partition_values(
            *map(lit, docket)
        ).items():
            backups = backups.filter(col(partition_column) == value)
    return backups.select(
        *[col(header_name(column)).alias(column) for column in TABLE_COLUMNS]
    )


def summarize_docket_backups(backups: DataFrame) -> DataFrame:
    """Compute control totals for each docket's backup: rows, cases, evictions and action history length."""
    return backups.groupBy("hearing_date", backup_room().alias("room")).agg(
        count("*").alias("num_rows"),
        count_distinct("case_number").alias("num_cases"),
        count_if("evicted_flag").alias("num_evictions"),
        F.sum(length(null_to_empty("action_history"))).alias("history_chars"),
    )
