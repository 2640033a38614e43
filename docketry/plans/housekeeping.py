"""Maintenance jobs that archive, quarantine and compact raw data. Input tables are not modified."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
)

from docketry.operators import case_pages, logs
from docketry.operators.derive import is_eviction
from docketry.operators.joins import prefiltered_semi_join, salted_join
from docketry.scratch import checkpoint
from docketry.sources.store import Snapshot, TableStore

ARCHIVE = "archived_pages"
QUARANTINE = "quarantined_pages"
COMPACT_ACTIONS = "compact_actions"


def archive_eviction_pages(pages: DataFrame, location: str) -> Snapshot:
    """Archive all raw pages for every case that at least one page identifies as an eviction.

    Most of these pages match the eviction filter and are copied without a shuffle. The rest, such as failed
    fetches, are matched by key, so no page is parsed twice and only those few are shuffled.
    """
    with TableStore(pages.sparkSession, location).transaction() as transaction:
        transaction.replace(
            ARCHIVE,
            case_pages.with_status(pages).filter(is_eviction()).select(*pages.columns),
        )
        archived_pages = transaction.read(ARCHIVE)
        unarchived_keys = pages.select("page_id", "case_number").join(
            archived_pages, "page_id", "left_anti"
        )
        eviction_cases = archived_pages.select("case_number").distinct()
        keys_to_archive = checkpoint(
            salted_join(
                unarchived_keys, eviction_cases, ["case_number"], spread_by=["page_id"]
            )
        )
        transaction.append(
            ARCHIVE, prefiltered_semi_join(pages, keys_to_archive, ["page_id"])
        )
    return transaction


def summarize_archive(pages: DataFrame, archive: DataFrame) -> DataFrame:
    """Count archived pages, excluded pages and excluded cases per scrape date."""
    flagged_pages = pages.join(
        archive.select("page_id", lit(True).alias("kept")), "page_id", "left"
    )
    return flagged_pages.groupBy("scraped_on").agg(
        count("kept").alias("pages_kept"),
        count_if(isnull("kept")).alias("pages_left_out"),
        count_distinct(when(isnull("kept"), col("case_number"))).alias(
            "cases_left_out"
        ),
    )


def quarantine_failed_pages(pages: DataFrame, location: str) -> Snapshot:
    """Publish the case pages that failed to parse, with the failure reason, so they can be fetched again."""
    failures = case_pages.select_parse_failures(case_pages.parse_pages(pages))
    return TableStore(pages.sparkSession, location).publish({QUARANTINE: failures})


def compact_action_log(actions: DataFrame, location: str) -> Snapshot:
    """Publish the action log, deduplicated to one row per distinct action."""
    return TableStore(actions.sparkSession, location).publish(
        {COMPACT_ACTIONS: logs.compact_actions(actions)}
    )
