"""Daily pipeline: parse fetched pages, write backups, and update the case table and its totals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from docketry.operators.dockets import DocketRange
from docketry.operators.scrape import fingerprint_requests, plan_requests, scrape
from docketry.plans.ingest import merge_into
from docketry.scratch import checkpoint
from docketry.sources.backups import write_backups
from docketry.sources.store import Snapshot, TableStore, Transaction
from docketry.threads import run_concurrently

SCRAPED_CASES = "scraped_cases"
SCRAPE_ERRORS = "scrape_errors"
ERRORS = "errors"


def publish_scrape(
    docket_pages: DataFrame, case_pages: DataFrame, dockets: DocketRange, location: str
) -> Snapshot:
    """Publish the dockets' eviction records as ``scraped_cases`` and their failed pages as ``scrape_errors``."""
    scrape_result = scrape(
        plan_requests(docket_pages, case_pages, dockets),
        case_pages.filter(dockets.covers_page()),
    )
    store = TableStore(docket_pages.sparkSession, location)
    return store.publish(
        {SCRAPED_CASES: scrape_result.cases, SCRAPE_ERRORS: scrape_result.errors}
    )


def run_daily(
    docket_pages: DataFrame, case_pages: DataFrame, dockets: DocketRange, location: str
) -> Snapshot:
    """Scrape a range of dockets and merge its eviction records into the store at ``location``.

    A single commit publishes ``all_cases``, both totals, the CSV ``backups`` of the scraped dockets, and this
    run's ``errors`` rows. The run ID includes a fingerprint of the input pages, so retries are idempotent,
    while newly fetched pages for the same dockets start a new run.
    """
    requests = plan_requests(docket_pages, case_pages, dockets)
    run_id = f"scrape:{dockets.first_date}:{dockets.last_date}:{fingerprint_requests(requests)}"

    def apply(transaction: Transaction) -> None:
        scrape_result = scrape(requests, case_pages.filter(dockets.covers_page()))
        cases = checkpoint(scrape_result.cases)
        run_concurrently(
            lambda: merge_into(transaction, cases, row_id="page_id"),
            lambda: write_backups(transaction, cases, row_id="page_id"),
            lambda: transaction.append(
                ERRORS, scrape_result.errors.withColumn("run_id", lit(run_id))
            ),
        )

    return TableStore(docket_pages.sparkSession, location).apply_once(run_id, apply)


def publish_backups(
    cases: DataFrame, location: str, row_id: str = "record_id"
) -> Snapshot:
    """Publish only the CSV backups of derived records. A rerun overwrites the backups for the same dockets."""
    with TableStore(cases.sparkSession, location).transaction() as transaction:
        write_backups(transaction, checkpoint(cases), row_id)
    return transaction
