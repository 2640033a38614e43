"""Change history of cases and their derived metrics across scrapes and batches.

Each report first aggregates a case to one row per day or batch, so window partitions stay small regardless of
how many records the case has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    make_ym_interval,
    map_from_entries,
    max_by,
    row_number,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    try_element_at,
    when,
)

from docketry.functions.dates import month_start, readable_day
from docketry.functions.text import unless_blank
from docketry.operators.derive import filter_eviction_hearings, get_flagged_hearings
from docketry.operators.latest import recency_rank
from docketry.schema import FLAG_COLUMNS


def find_continuances(records: DataFrame) -> DataFrame:
    """Number each eviction case's hearing dates, with the days since the previous one and whether the room changed."""
    hearing_days = (
        filter_eviction_hearings(records)
        .groupBy("case_number", "hearing_date")
        .agg(sort_array(collect_set(unless_blank("room"))).alias("rooms"))
    )
    case_window = Window.partitionBy("case_number").orderBy("hearing_date")
    prev_rooms = lag("rooms").over(case_window)
    both_have_rooms = (size("rooms") > 0) & (size(prev_rooms) > 0)
    return hearing_days.select(
        "case_number",
        "hearing_date",
        row_number().over(case_window).alias("hearing_no"),
        lead("hearing_date").over(case_window).isNull().alias("is_latest"),
        "rooms",
        datediff("hearing_date", lag("hearing_date").over(case_window)).alias(
            "days_since_previous"
        ),
        when(both_have_rooms, ~arrays_overlap("rooms", prev_rooms)).alias(
            "room_changed"
        ),
    )


def build_outcome_versions(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each case's hearing date and outcome flags, with validity by scrape date."""
    state = struct("hearing_date", *FLAG_COLUMNS)
    daily_states = (
        get_flagged_hearings(records)
        .groupBy("case_number", readable_day("scraped_on").alias("day"))
        .agg(max_by(state, struct("hearing_date", "record_id")).alias("state"))
        .filter(isnotnull("day"))
    )
    case_window = Window.partitionBy("case_number").orderBy("day")
    changes = daily_states.withColumn(
        "is_change", ~col("state").eqNullSafe(lag("state").over(case_window))
    )
    versions = (
        changes.withColumn(
            "version_no", count_if("is_change").over(case_window).cast("int")
        )
        .groupBy("case_number", "version_no", "state")
        .agg(F.min("day").alias("valid_from"), count("*").alias("num_scrape_days"))
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy("case_number").orderBy("version_no")
    )
    return versions.select(
        "case_number",
        "version_no",
        "state.*",
        "valid_from",
        valid_to.alias("valid_to"),
        "num_scrape_days",
    )


def monthly_totals_by_batch(records: DataFrame) -> DataFrame:
    """Return monthly case, writ and eviction totals as of each batch.

    To avoid replicating cases across all later batches, each batch containing a case adds its latest record so
    far and retracts the previous one. Running sums of these deltas give the totals.
    """
    record = struct(
        recency_rank("record_id").alias("rank"),
        month_start("hearing_date").alias("month"),
        *FLAG_COLUMNS
    )
    latest_per_batch = (
        get_flagged_hearings(records)
        .groupBy("case_number", "batch_no")
        .agg(F.max(record).alias("record"))
    )
    case_window = Window.partitionBy("case_number").orderBy("batch_no")
    changelog = latest_per_batch.select(
        "batch_no",
        F.max("record")
        .over(case_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("after"),
        F.max("record")
        .over(case_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("before"),
    )
    signed = changelog.select(
        "batch_no",
        stack(lit(2), "after", lit(1), "before", lit(-1)).alias("record", "sign"),
    )
    measures = {
        "num_cases": lit(True),
        "num_writ_restitution": col("record.writ_of_restitution"),
        "num_evictions": col("record.evicted_flag"),
    }
    sums = [
        F.sum(col("sign") * condition.cast("int")).alias(name)
        for name, condition in measures.items()
    ]
    deltas = (
        signed.filter(isnotnull("record"))
        .groupBy("batch_no", col("record.month").alias("month_start"))
        .agg(struct(*sums).alias("change"))
    )

    # From here on there is one row per batch, each with at most one entry per calendar month.
    batches = deltas.groupBy(col("batch_no").alias("as_of_batch")).agg(
        map_from_entries(collect_list(struct("month_start", "change"))).alias(
            "changes"
        ),
        F.min("month_start").alias("first"),
        F.max("month_start").alias("last"),
    )
    batch_window = Window.orderBy("as_of_batch")
    months = sequence(
        F.min("first").over(batch_window),
        F.max("last").over(batch_window),
        make_ym_interval(months=lit(1)),
    )
    batch_months = batches.withColumn("months", months).withColumn(
        "month_start", explode("months")
    )
    delta = try_element_at("changes", "month_start")
    month_window = Window.partitionBy("month_start").orderBy("as_of_batch")
    running_totals = [
        F.sum(delta[name]).over(month_window).alias(name) for name in measures
    ]
    return batch_months.select("as_of_batch", "month_start", *running_totals).filter(
        col("num_cases") > 0
    )
