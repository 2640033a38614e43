"""Export records as JSON request bodies. Downstream consumers are responsible for sending them.

Each job publishes ``payloads``, a table that describes each body, and ``bodies``, text files with one body
per line, located at ``Snapshot.folders("bodies")``. A rerun overwrites both atomically.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, isnotnull, isnull

from docketry.functions.text import folder_name
from docketry.operators import county
from docketry.operators.derive import is_eviction
from docketry.operators.joins import join_lookup
from docketry.operators.payloads import RECORDS_PER_PAYLOAD, build_payloads
from docketry.schema import CASE_COLUMNS
from docketry.scratch import checkpoint
from docketry.sources.store import Snapshot, TableStore
from docketry.threads import run_concurrently

PAYLOADS = "payloads"
BODIES = "bodies"
WITHOUT_ENDPOINT = "rows_without_endpoint"


def export_records(
    records: DataFrame, location: str, size: int = RECORDS_PER_PAYLOAD
) -> Snapshot:
    """Export the case columns of all eviction records, in ``record_id`` order."""
    record_ids = col("members.record_id")
    payloads = build_payloads(
        records.filter(is_eviction()), CASE_COLUMNS, ["record_id"], size=size
    ).select(
        "payload_no",
        F.size(record_ids).alias("num_records"),
        array_min(record_ids).alias("first_record_id"),
        array_max(record_ids).alias("last_record_id"),
        "payload",
    )
    payloads = checkpoint(payloads)
    with TableStore(records.sparkSession, location).transaction() as transaction:
        run_concurrently(
            lambda: transaction.replace(PAYLOADS, payloads),
            lambda: transaction.replace(
                BODIES, payloads.select("payload"), format="text"
            ),
        )
    return transaction


def export_county_dockets(
    pages: DataFrame,
    counties: DataFrame,
    location: str,
    size: int = RECORDS_PER_PAYLOAD,
) -> Snapshot:
    """Export each county's eviction docket, with request bodies partitioned by endpoint.

    Cases from counties with no endpoint are listed in ``rows_without_endpoint``.
    """
    docket = county.build_eviction_docket(pages)
    fields = [name for name in docket.columns if name not in ("page_id", "county")]
    endpoints = counties.groupBy("county").agg(
        F.min("endpoint_id").alias("endpoint_id")
    )
    enriched_cases = checkpoint(
        join_lookup(docket, endpoints, "county", spread_by=["page_id"])
    )

    matched_cases = enriched_cases.filter(isnotnull("endpoint_id"))
    payloads = build_payloads(
        matched_cases,
        fields,
        ["page_id", "case_number"],
        within=["county", "endpoint_id"],
        size=size,
    )
    case_numbers = col("members.case_number").alias("case_numbers")
    payloads = checkpoint(
        payloads.select("county", "payload_no", "endpoint_id", case_numbers, "payload")
    )
    bodies = payloads.select("payload", folder_name("endpoint_id").alias("endpoint"))
    unmatched_cases = enriched_cases.filter(isnull("endpoint_id")).select(
        "county", "page_id", "case_number"
    )

    with TableStore(pages.sparkSession, location).transaction() as transaction:
        run_concurrently(
            lambda: transaction.replace(PAYLOADS, payloads),
            lambda: transaction.replace(
                BODIES, bodies, format="text", partition_by=["endpoint"]
            ),
            lambda: transaction.replace(WITHOUT_ENDPOINT, unmatched_cases),
        )
    return transaction
