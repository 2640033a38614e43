"""Tables maintained from a stream of scraped case records, independent of arrival order and batch boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from docketry.functions.dates import week_start
from docketry.functions.text import null_to_empty
from docketry.operators import totals
from docketry.operators.derive import (
    filter_eviction_hearings,
    get_flagged_hearings,
    with_calendar,
)
from docketry.operators.latest import get_latest_rows, get_latest_values, recency_rank
from docketry.schema import DETAIL_COLUMNS, FLAG_COLUMNS, TABLE_COLUMNS
from docketry.scratch import checkpoint
from docketry.sources.store import Snapshot, Transaction
from docketry.streaming.increments import deduplicate_stream, publish_micro_batches
from docketry.threads import run_concurrently

CASES = "cases"
HEARING_COUNTS = "hearing_counts"
COUNTED_RECORDS = "counted_records"
MONTHLY_TOTALS = "monthly_totals"
WEEKLY_HEARINGS = "weekly_hearings"

_COUNTED_COLUMNS = (
    "case_number",
    "hearing_date",
    "scraped_on",
    "record_id",
    *FLAG_COLUMNS,
)


def keep_case_table(
    records: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per eviction case with its latest known values; read it with ``read_case_table``.

    Spark's state store holds each case's values with the recency ranks of their records, so a late record only
    overrides values older than itself. It also holds the case's record count per hearing date. Each micro-batch
    reads and writes only the affected keys.
    """
    value_columns = (*DETAIL_COLUMNS, *FLAG_COLUMNS, "hearing_date")
    # A stream allows only one such aggregation, so emit each record twice: per day, and per case with a null day.
    rows = get_flagged_hearings(records).withColumn(
        "day", explode(array(lit(None), "hearing_date"))
    )
    is_case = isnull("day")
    rows = rows.withColumns({name: when(is_case, col(name)) for name in value_columns})
    states = get_latest_values(
        rows,
        ["case_number", "day"],
        value_columns,
        recency_rank("record_id"),
        count("*").alias("records"),
    )

    def process_batch(updates: DataFrame, transaction: Transaction) -> None:
        updates = checkpoint(updates)
        counts = updates.filter(~is_case).selectExpr(
            "case_number", "day AS hearing_date", "records AS num_hearings"
        )
        run_concurrently(
            lambda: transaction.upsert(
                CASES, updates.filter(is_case).drop("day", "records"), ["case_number"]
            ),
            lambda: transaction.upsert(
                HEARING_COUNTS, counts, ["case_number", "hearing_date"]
            ),
        )

    return publish_micro_batches(states, location, CASES, process_batch, every)


def read_case_table(snapshot: Snapshot) -> DataFrame:
    """Read the case table published by ``keep_case_table``."""
    cases = snapshot.read(CASES).join(
        snapshot.read(HEARING_COUNTS), ["case_number", "hearing_date"]
    )
    return with_calendar(cases).select(*TABLE_COLUMNS)


def keep_monthly_totals(
    records: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``monthly_totals``, counting each case once using its latest record.

    Spark's state store tracks the latest record, and ``counted_records`` holds the one last counted, sorted by case.
    Each micro-batch retracts the previous records of updated cases and adds their latest, avoiding a full recompute.
    """
    month_columns = ["hearing_year", "hearing_month"]
    count_columns = totals.MEASURES[:3]
    states = get_latest_rows(
        get_flagged_hearings(records).select(*_COUNTED_COLUMNS),
        ["case_number"],
        recency_rank("record_id"),
    )

    def process_batch(updates: DataFrame, transaction: Transaction) -> None:
        latest = checkpoint(updates)
        previous = latest.limit(0)
        if COUNTED_RECORDS in transaction:
            previous = transaction.lookup(COUNTED_RECORDS, latest)

        retractions = totals.monthly_totals(previous).withColumns(
            {name: -col(name) for name in count_columns}
        )
        partial_totals = totals.monthly_totals(latest).unionByName(retractions)
        if MONTHLY_TOTALS in transaction:
            partial_totals = partial_totals.unionByName(
                transaction.read(MONTHLY_TOTALS)
            )
        summed = partial_totals.groupBy(*month_columns).agg(
            *[F.sum(name).alias(name) for name in count_columns]
        )
        monthly = totals.with_rates(summed.filter(col("num_fed_hearings") > 0))
        run_concurrently(
            lambda: transaction.upsert(
                COUNTED_RECORDS, latest.orderBy("case_number"), ["case_number"]
            ),
            lambda: transaction.replace(
                MONTHLY_TOTALS, monthly.orderBy(*month_columns)
            ),
        )

    return publish_micro_batches(states, location, MONTHLY_TOTALS, process_batch, every)


def keep_weekly_hearings(
    records: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``weekly_hearings``, the number of distinct eviction hearings per week and room."""
    hearings = filter_eviction_hearings(records).select(
        "case_number", "hearing_date", null_to_empty("room").alias("room")
    )

    def process_batch(new_hearings: DataFrame, transaction: Transaction) -> None:
        week = week_start("hearing_date").alias("week_start")
        partial_counts = new_hearings.select(week, "room", lit(1).alias("num_hearings"))
        if WEEKLY_HEARINGS in transaction:
            partial_counts = partial_counts.unionByName(
                transaction.read(WEEKLY_HEARINGS)
            )
        counts = partial_counts.groupBy("week_start", "room").agg(
            F.sum("num_hearings").alias("num_hearings")
        )
        transaction.replace(WEEKLY_HEARINGS, counts)

    return publish_micro_batches(
        deduplicate_stream(hearings), location, WEEKLY_HEARINGS, process_batch, every
    )
