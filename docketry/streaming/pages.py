"""Tables maintained from the streams of fetched docket and case pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull
from pyspark.sql.streaming import StreamingQuery

from docketry.functions.dates import readable_day
from docketry.functions.text import null_to_empty
from docketry.operators.case_pages import (
    redact_non_eviction_cases,
    select_parse_failures,
    parse_pages,
    select_case_records,
)
from docketry.operators.derive import filter_dated_hearings, get_flagged_hearings
from docketry.operators.dockets import parse_listed_cases
from docketry.operators.joins import salted_many_to_many_join, split_by_key_bitmap
from docketry.schema import HEARING_KEY
from docketry.scratch import checkpoint
from docketry.sources.store import Transaction
from docketry.streaming.increments import publish_micro_batches
from docketry.threads import run_concurrently

ACCEPTED_RECORDS = "accepted_records"
ERRORS = "errors"
SIGHTINGS = "sightings"
PAGE_PAIRS = "page_pairs"

_JOIN_KEY = (*HEARING_KEY, "scrape_day")


def take_in_case_pages(
    pages: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Parse each page once, appending eviction records to ``accepted_records`` and failed pages to ``errors``.

    Data parsed from non-eviction cases is never persisted.
    """

    def process_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        parsed = checkpoint(redact_non_eviction_cases(parse_pages(batch_df)))
        run_concurrently(
            lambda: transaction.append(
                ACCEPTED_RECORDS, get_flagged_hearings(select_case_records(parsed))
            ),
            lambda: transaction.append(ERRORS, select_parse_failures(parsed)),
        )

    return publish_micro_batches(
        pages, location, ACCEPTED_RECORDS, process_batch, every
    )


def match_pages(
    docket_pages: DataFrame,
    case_pages: DataFrame,
    location: str,
    every: str | None = None,
) -> StreamingQuery:
    """Join docket pages to their listed case pages fetched the same day, appending the matches to ``page_pairs``.

    Either side may arrive first, with unbounded delay. A stream-stream join would have to hold every page in
    executor state indefinitely, so previously seen keys are stored in the ``sightings`` table instead, and each
    micro-batch reads only the keys within its own range of scrape days.
    """
    listings = parse_listed_cases(docket_pages).drop("line_no")
    fetches = (
        filter_dated_hearings(case_pages)
        .withColumn("has_content", null_to_empty("html") != "")
        .drop("html")
    )
    # has_content is null for docket listings and non-null for case pages.
    combined = listings.unionByName(fetches, allowMissingColumns=True).withColumn(
        "scrape_day", readable_day("scraped_on")
    )
    sightings = combined.filter(isnotnull("scrape_day")).select(
        "page_id", *_JOIN_KEY, "has_content"
    )

    def process_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        incoming = checkpoint(batch_df.distinct())
        pairs = _join_pages(incoming, incoming)
        if SIGHTINGS in transaction:
            first_day, last_day = incoming.agg(
                F.min("scrape_day"), F.max("scrape_day")
            ).first()
            candidates = transaction.read(SIGHTINGS).filter(
                col("scrape_day").between(first_day, last_day)
            )
            existing, _ = split_by_key_bitmap(candidates, incoming, _JOIN_KEY)
            pairs = _join_pages(incoming, incoming.unionByName(existing)).unionByName(
                _join_pages(existing, incoming)
            )
        run_concurrently(
            lambda: transaction.append(PAGE_PAIRS, pairs),
            lambda: transaction.append(
                SIGHTINGS, incoming.sortWithinPartitions("scrape_day")
            ),
        )

    return publish_micro_batches(sightings, location, PAGE_PAIRS, process_batch, every)


def _join_pages(docket_side: DataFrame, case_side: DataFrame) -> DataFrame:
    is_docket = isnull("has_content")
    listings = docket_side.filter(is_docket).select(
        *_JOIN_KEY, col("page_id").alias("docket_page_id")
    )
    fetches = case_side.filter(~is_docket).withColumnRenamed("page_id", "case_page_id")
    pairs = salted_many_to_many_join(
        listings,
        fetches,
        _JOIN_KEY,
        spread_left="docket_page_id",
        spread_right="case_page_id",
    )
    return pairs.select("docket_page_id", "case_page_id", *HEARING_KEY, "has_content")
