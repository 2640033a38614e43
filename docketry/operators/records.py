"""Views of scraped case records, which have one row per case, hearing and scrape."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_distinct,
    get,
    posexplode,
    size,
    when,
)

from docketry.functions import history
from docketry.functions.case_numbers import is_case_number
from docketry.functions.dates import readable_time
from docketry.functions.text import code, unless_blank
from docketry.operators.derive import (
    filter_dated_hearings,
    filter_eviction_hearings,
    with_hearing_day,
)
from docketry.operators.latest import get_latest_rows, get_latest_values, recency_rank
from docketry.schema import CASE_COLUMNS, HEARING_KEY


def deduplicate_hearings(records: DataFrame) -> DataFrame:
    """Deduplicate by case, date string and room, keeping the lowest ``record_id`` and adding ``num_copies``."""
    valid_records = records.filter(is_case_number()).select("record_id", *CASE_COLUMNS)
    earliest_first = bitwise_not("record_id")
    deduplicated = get_latest_rows(
        valid_records, HEARING_KEY, earliest_first, count("*").alias("num_copies")
    )
    return deduplicated.select("record_id", *CASE_COLUMNS, "num_copies")


def get_latest_case_values(records: DataFrame) -> DataFrame:
    """Return one row per case of any type, with each column's latest non-null value and ``num_records``."""
    dated = with_hearing_day(records.filter(is_case_number()))
    num_records = count("*").alias("num_records")
    return get_latest_values(
        dated, ["case_number"], CASE_COLUMNS[1:], recency_rank("record_id"), num_records
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each eviction case as scraped, without filling in missing values."""
    return get_latest_rows(
        filter_eviction_hearings(records), ["case_number"], recency_rank("record_id")
    )


def hearing_counts(records: DataFrame) -> DataFrame:
    """Count records, distinct rooms and distinct scrape days per case and date. Duplicates inflate only the first."""
    return (
        filter_dated_hearings(records)
        .groupBy("case_number", "hearing_date")
        .agg(
            count("*").alias("num_hearings"),
            count_distinct(unless_blank("room")).alias("num_rooms"),
            count_distinct(unless_blank("scraped_on")).alias("num_scrape_days"),
        )
    )


def explode_histories(records: DataFrame) -> DataFrame:
    """Explode each action history into one typed row per entry, flagged ``malformed`` unless it has three fields."""
    entries = records.filter(col("action_history") != "").select(
        "record_id",
        "case_number",
        posexplode(history.split_entries("action_history")).alias("index", "entry"),
    )
    action = get("fields", 1)
    return entries.withColumn("fields", history.split_fields("entry")).select(
        "record_id",
        (col("index") + 1).alias("entry_no"),
        "case_number",
        readable_time(get("fields", 0)).alias("acted_at"),
        when(action.isNotNull(), code(action)).alias("action_code"),
        get("fields", 2).alias("act_status"),
        (size("fields") != len(history.ACTION_FIELDS)).alias("malformed"),
    )
