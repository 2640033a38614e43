"""Sync volunteers' sheet edits into a store that has changed since the sheet was exported."""

from pyspark.sql import DataFrame

from docketry.operators import sync
from docketry.operators.headers import normalize_column_names
from docketry.plans.ingest import ALL_CASES, write_case_table
from docketry.scratch import checkpoint
from docketry.sources.sheet import load_sheet
from docketry.sources.store import Snapshot, TableStore, Transaction
from docketry.threads import run_concurrently

SYNC_REPORT = "sync_report"
SET_ASIDE_ROWS = "set_aside_rows"


def sync_sheet(
    base_sheet: DataFrame, edited_sheet: DataFrame, location: str, download_id: str
) -> Snapshot:
    """Diff two sheet downloads and apply the notes, corrections, deletions and new cases to the store.

    If a merge and a volunteer changed the same cell, the scraped value takes precedence. A single commit publishes
    the case table, its totals, the ``sync_report`` of added, deleted and conflicting cases, and the ``set_aside_rows``
    rejected for a missing case number or date. Idempotent per ``download_id``.
    """

    def apply(transaction: Transaction) -> None:
        edited_rows = load_sheet(edited_sheet)
        reconciled_cases = checkpoint(
            sync.reconcile_cases(
                transaction.read(ALL_CASES), load_sheet(base_sheet), edited_rows
            )
        )
        run_concurrently(
            lambda: write_case_table(
                transaction, sync.build_synced_table(reconciled_cases, edited_rows)
            ),
            lambda: transaction.replace(
                SYNC_REPORT, sync.sync_report(reconciled_cases)
            ),
            lambda: transaction.replace(
                SET_ASIDE_ROWS,
                sync.get_rejected_rows(
                    reconciled_cases, normalize_column_names(edited_sheet)
                ),
            ),
        )

    return TableStore(edited_sheet.sparkSession, location).apply_once(
        f"sync:{download_id}", apply
    )
