"""Extract eviction case records from the pages fetched for a range of dockets."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, isnotnull, isnull, lit, xxhash64

from docketry.operators.case_pages import redact_non_eviction_cases, parse_pages
from docketry.operators.derive import derive_columns
from docketry.operators.dockets import (
    DocketRange,
    build_case_requests,
    with_latest_page_id,
)
from docketry.operators.joins import split_by_key_bitmap
from docketry.schema import CASE_COLUMNS, HEARING_KEY
from docketry.scratch import checkpoint


@dataclass(frozen=True)
class ScrapeResult:
    """Results of the case page requests. Neither DataFrame contains parties to non-eviction cases.

    ``cases`` holds the eviction records with their derived columns and source ``page_id``.
    ``errors`` holds the requests to retry because their page is missing or failed, with the ``reason``.
    """

    cases: DataFrame
    errors: DataFrame


def plan_requests(
    docket_pages: DataFrame, case_pages: DataFrame, docket_range: DocketRange
) -> DataFrame:
    """Return one request per docketed hearing, with the ``page_id`` of its latest case page, if any."""
    in_range = docket_range.covers_page()
    requests = with_latest_page_id(
        build_case_requests(docket_pages.filter(in_range)), case_pages.filter(in_range)
    )
    return checkpoint(
        requests.select(
            *HEARING_KEY, "request_key", col("case_page_id").alias("page_id")
        )
    )


def fingerprint_requests(requests: DataFrame) -> str:
    """Return a fingerprint that is identical for runs that use the same pages for the same requests."""
    count, digest = requests.agg(
        F.count("*"), F.hex(bit_xor(xxhash64("request_key", "page_id")))
    ).first()
    return f"{count}-{digest or 0}"


def scrape(requests: DataFrame, case_pages: DataFrame) -> ScrapeResult:
    """Parse the page for each request from ``plan_requests``. A failed page does not fall back to an earlier one.

    Pages are prefiltered and parsed before the join, so HTML is never shuffled and few unneeded pages are parsed.
    """
    fetched = requests.filter(isnotnull("page_id"))
    candidate_pages, _ = split_by_key_bitmap(case_pages, fetched, ["page_id"])
    parsed = redact_non_eviction_cases(parse_pages(candidate_pages))
    results = checkpoint(fetched.join(parsed.drop(*HEARING_KEY), "page_id"))

    missing = requests.filter(isnull("page_id")).withColumn(
        "reason", lit("missing_page")
    )
    failed = results.filter(isnotnull("reason")).select(*missing.columns)
    return ScrapeResult(
        derive_columns(results.select("page_id", *CASE_COLUMNS), row_id="page_id"),
        failed.union(missing),
    )
