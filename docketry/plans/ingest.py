"""Merge batches into a store, publishing the case table together with its weekly and monthly totals."""

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, explode, lit

from docketry.functions.dates import month_label
from docketry.operators import totals
from docketry.operators.derive import with_hearing_day
from docketry.operators.headers import normalize_column_names
from docketry.operators.joins import prefiltered_semi_join, split_by_key_bitmap
from docketry.operators.merge import (
    INGEST_METADATA_COLUMNS,
    find_affected_cases,
    reorder_columns,
    merge_batch,
)
from docketry.operators.numbering import number_rows
from docketry.operators.upkeep import with_sheet_notes
from docketry.schema import TABLE_COLUMNS
from docketry.scratch import checkpoint, new_scratch_path
from docketry.sources.csv_files import CSV_OPTIONS
from docketry.sources.sheet import format_as_sheet, load_sheet, audit_sheet
from docketry.sources.store import PART, Snapshot, TableStore, Transaction
from docketry.threads import run_concurrently

log = logging.getLogger(__name__)

ALL_CASES = "all_cases"
WEEKLY_TOTALS = "weekly_totals"
MONTHLY_TOTALS = "monthly_totals"
SHEET = "sheet"
TOTALS_SHEETS = {WEEKLY_TOTALS: "weekly_sheet", MONTHLY_TOTALS: "monthly_sheet"}


def stored_cases(snapshot: Snapshot, like: DataFrame) -> DataFrame:
    """Read the case table. If it does not exist, return an empty DataFrame with the table columns of ``like``."""
    if ALL_CASES in snapshot:
        return snapshot.read(ALL_CASES)
    like = with_hearing_day(normalize_column_names(like))
    return like.select(*[name for name in TABLE_COLUMNS if name in like.columns]).limit(
        0
    )


def _write_with_totals(
    transaction: Transaction, sorted_cases: DataFrame, kept_months: Collection[str] = ()
) -> None:
    transaction.replace_parts(ALL_CASES, reorder_columns(sorted_cases), kept_months)
    daily_counts = checkpoint(
        totals.compute_daily_counts(transaction.read(ALL_CASES))
    ).coalesce(1)

    def write_totals(table_name: str, df: DataFrame) -> None:
        transaction.replace(table_name, df.sortWithinPartitions(*df.columns[:2]))

    run_concurrently(
        lambda: write_totals(WEEKLY_TOTALS, totals.roll_up_weekly(daily_counts)),
        lambda: write_totals(MONTHLY_TOTALS, totals.roll_up_monthly(daily_counts)),
    )


def _sort_by_hearing_date(cases: DataFrame) -> DataFrame:
    """Add the hearing month as ``PART`` and sort. Tie-breakers let a skewed date span several range partitions."""
    sort_columns = [
        name
        for name in ("hearing_date", "row_id", "case_number")
        if name in cases.columns
    ]
    return cases.withColumn(PART, month_label("hearing_date")).orderBy(
        PART, *sort_columns
    )


def write_case_table(transaction: Transaction, cases: DataFrame) -> None:
    """Overwrite the case table, partitioned by month and sorted by hearing date, and recompute both totals."""
    _write_with_totals(transaction, _sort_by_hearing_date(cases))


def merge_into(transaction: Transaction, batch: DataFrame, row_id: str) -> None:
    """Merge the batch into the case table and recompute its totals.

    Month partitions with no changed cases are neither shuffled nor rewritten.
    """
    existing_cases = stored_cases(transaction, like=batch)
    affected_cases = checkpoint(find_affected_cases(existing_cases, batch, row_id))
    affected_months = {
        month
        for [month] in affected_cases.select(explode("months")).distinct().collect()
    }
    if kept_months := set(transaction.parts(ALL_CASES)) - affected_months:
        existing_cases = transaction.read(ALL_CASES, affected_months)
    _write_with_totals(
        transaction,
        _sort_by_hearing_date(
            merge_batch(existing_cases, batch, row_id, affected_cases)
        ),
        kept_months,
    )


def upsert_cases(transaction: Transaction, cases: DataFrame) -> None:
    """Upsert ``cases`` into a table with one row per case and recompute its totals.

    Only month partitions containing the old or new version of these cases are shuffled and rewritten.
    """
    cases = checkpoint(cases)
    join_keys = ["case_number"]
    replaced_rows = prefiltered_semi_join(transaction.read(ALL_CASES), cases, join_keys)
    affected_dates = replaced_rows.select("hearing_date").union(
        cases.select("hearing_date")
    )
    affected_months = {
        month
        for [month] in affected_dates.select(month_label("hearing_date"))
        .distinct()
        .collect()
    }
    candidate_rows, unchanged_rows = split_by_key_bitmap(
        transaction.read(ALL_CASES, affected_months), cases, join_keys
    )
    unchanged_rows = unchanged_rows.unionByName(
        candidate_rows.join(cases.select(join_keys), join_keys, "left_anti")
    )
    merged_cases = _sort_by_hearing_date(
        cases.unionByName(unchanged_rows, allowMissingColumns=True)
    )
    _write_with_totals(
        transaction,
        merged_cases,
        kept_months=set(transaction.parts(ALL_CASES)) - affected_months,
    )


def import_sheet(sheet: DataFrame, location: str, download_id: str) -> Snapshot:
    """Overwrite the case table with a downloaded case sheet, logging any dropped or unparseable data.

    Idempotent per ``download_id``, so a retry does not undo later merges.
    """

    def apply(transaction: Transaction) -> None:
        run_concurrently(
            lambda: audit_sheet(sheet),
            lambda: write_case_table(transaction, load_sheet(sheet)),
        )

    return TableStore(sheet.sparkSession, location).apply_once(
        f"sheet:{download_id}", apply
    )


def import_notes(sheet: DataFrame, location: str, download_id: str) -> Snapshot:
    """Import notes from an edited sheet without undoing the merges made since it was exported."""

    def apply(transaction: Transaction) -> None:
        write_case_table(
            transaction,
            with_sheet_notes(transaction.read(ALL_CASES), load_sheet(sheet)),
        )

    return TableStore(sheet.sparkSession, location).apply_once(
        f"notes:{download_id}", apply
    )


def export_sheet(spark: SparkSession, location: str) -> str:
    """Write the store's case table as a CSV sheet for volunteers to add notes to, and return its folder.

    Rows are sorted by hearing date across files. Use ``read_sheet`` and ``import_notes`` to import the notes.
    Totals from the same version are also exported, as the CSV tables ``weekly_sheet`` and ``monthly_sheet``.
    """
    with TableStore(spark, location).transaction() as transaction:
        case_sheet = format_as_sheet(
            _sort_by_hearing_date(transaction.read(ALL_CASES)).drop(PART)
        )
        sheets = {SHEET: case_sheet} | {
            sheet: transaction.read(name) for name, sheet in TOTALS_SHEETS.items()
        }
        write_csv = partial(transaction.replace, format="csv", options=CSV_OPTIONS)
        run_concurrently(*[partial(write_csv, name, df) for name, df in sheets.items()])
    return transaction.folders(SHEET)[0]


def ingest_batch(
    batch: DataFrame, location: str, batch_id: str, row_id: str = "record_id"
) -> Snapshot:
    """Merge a batch of flagged hearings into the store and publish the result.

    Idempotent per ``batch_id``, since merging a batch twice would double-count its hearings.
    """
    store = TableStore(batch.sparkSession, location)
    return store.apply_once(
        f"batch:{batch_id}", lambda transaction: merge_into(transaction, batch, row_id)
    )


def ingest_batches_sequentially(batches: DataFrame, location: str) -> Snapshot:
    """Merge and publish flagged hearings in ascending ``batch_no`` order, skipping batches already applied.

    The input is read once and staged in shared storage, partitioned by batch, so each merge reads only its own rows.
    """
    spark = batches.sparkSession
    snapshot = TableStore(spark, location).snapshot()
    pending = batches.filter(
        ~concat(lit("batch:"), col("batch_no").cast("string")).isin(snapshot.applied)
    )
    staging_path = new_scratch_path(spark, "batches")
    pending.write.partitionBy("batch_no").parquet(staging_path)
    staged = spark.read.schema(pending.schema).parquet(staging_path)
    for batch_no in sorted(
        row.batch_no for row in staged.select("batch_no").distinct().collect()
    ):
        snapshot = ingest_batch(
            staged.filter(col("batch_no") == batch_no), location, str(batch_no)
        )
        log.info(
            "Published batch %d as version %d of %s.",
            batch_no,
            snapshot.version,
            location,
        )
    return snapshot


def run_initial_load(
    batch: DataFrame, location: str, batch_id: str, row_id: str = "record_id"
) -> DataFrame:
    """Initialize a store from a batch of derived records, without merging or deduplicating.

    Returns the published records with their ``sheet_row``, which is the table's ``row_id``. The store must
    be missing or have an empty case table; otherwise raises ``ValueError``, unless it was initialized
    by this same batch.
    """
    numbered_rows = number_rows(
        normalize_column_names(batch), ["hearing_date", row_id]
    ).drop("group_size")

    def apply(transaction: Transaction) -> None:
        if not stored_cases(transaction, like=batch).isEmpty():
            raise ValueError(
                f"{location} already holds cases; merge into it with ingest_batch."
            )
        cases = numbered_rows.drop(row_id, *INGEST_METADATA_COLUMNS).withColumnRenamed(
            "row_no", "row_id"
        )
        cases = cases.withColumn(PART, month_label("hearing_date"))
        _write_with_totals(transaction, cases.sortWithinPartitions(PART, "row_id"))

    TableStore(batch.sparkSession, location).apply_once(f"batch:{batch_id}", apply)
    return numbered_rows.withColumnRenamed("row_no", "sheet_row")
