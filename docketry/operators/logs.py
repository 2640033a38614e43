"""Transform the action and party logs, where each scrape appends a full snapshot of a case's lines.

Rows with the same ``action_id`` or ``party_id`` are duplicate deliveries of the same line.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    exists,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from docketry.functions import history, parties
from docketry.functions.case_numbers import is_case_number
from docketry.functions.dates import readable_time
from docketry.functions.history import DISMISSALS, WRIT
from docketry.functions.text import code, null_to_empty
from docketry.operators.derive import with_outcome_flags
from docketry.operators.joins import split_by_key_bitmap
from docketry.operators.latest import get_latest_values


def normalize_actions(actions: DataFrame) -> DataFrame:
    """Keep actions with a case number and add ``action_code`` and ``acted_at``."""
    return actions.filter(is_case_number()).withColumns(
        {"action_code": code("act_description"), "acted_at": readable_time("act_date")}
    )


def compute_case_outcomes(actions: DataFrame) -> DataFrame:
    """Compute both outcome flags and the latest writ, dismissal and action timestamps per case.

    The outcome depends only on max aggregates, so it is unaffected by row order or duplicates, and ``actions``
    may be a streaming DataFrame.
    """
    is_writ = col("action_code") == WRIT
    is_dismissal = col("action_code").isin(*DISMISSALS)
    cases = (
        normalize_actions(actions)
        .groupBy("case_number")
        .agg(
            bool_or(is_writ).alias("writ_of_restitution"),
            F.max(when(is_writ, readable_time("act_date"))).alias("latest_writ_at"),
            F.max(when(is_dismissal, readable_time("act_date"))).alias(
                "latest_dismissal_at"
            ),
            F.max("acted_at").alias("last_action_at"),
        )
    )
    is_evicted = history.is_eviction_in_effect(
        "writ_of_restitution", "latest_writ_at", "latest_dismissal_at"
    )
    return cases.select(
        *cases.columns[:2], is_evicted.alias("evicted_flag"), *cases.columns[2:]
    )


def _collect_lines_per_scrape(log_df: DataFrame, line: Column) -> DataFrame:
    """Collect sorted, distinct ``lines`` per scrape. Each scrape covers one page, which bounds the array size."""
    scrapes = log_df.filter(is_case_number()).groupBy("scrape_id", "case_number")
    return scrapes.agg(sort_array(collect_set(line)).alias("lines"))


def assemble_histories(actions: DataFrame) -> DataFrame:
    """Serialize each scrape's actions into a case record's ``action_history``, ordered by raw date string.

    A history is ``ambiguous`` if any field contains a comma or pipe delimiter, since it cannot be parsed back.
    """
    date, description, status = (
        null_to_empty(name).alias(name) for name in history.ACTION_FIELDS
    )

    def contains_delimiter(line: Column) -> Column:
        return concat(*[line[name] for name in history.ACTION_FIELDS]).rlike("[,|]")

    return _collect_lines_per_scrape(
        actions, struct(date, "action_id", description, status)
    ).select(
        "scrape_id",
        "case_number",
        history.render_history("lines").alias("action_history"),
        size("lines").cast("long").alias("num_actions"),
        exists("lines", contains_delimiter).alias("ambiguous"),
    )


def parties_by_role(party_lines: DataFrame) -> DataFrame:
    """Aggregate each scrape's lines into a case record's four party columns, plus plaintiff and defendant counts."""
    line = struct("party_id", "party_type", "party_name", "attorney_name")
    counts = {
        "num_plaintiffs": size(parties.filter_by_role("lines", parties.PLAINTIFF)).cast(
            "long"
        ),
        "num_defendants": size(parties.filter_by_role("lines", parties.DEFENDANT)).cast(
            "long"
        ),
    }
    return (
        _collect_lines_per_scrape(party_lines, line)
        .withColumns(parties.party_lists("lines") | counts)
        .drop("lines")
    )


def _assemble_latest_scrapes(
    log_df: DataFrame, assemble: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Assemble only the latest scrape per case. A bitmap prefilter drops most older lines before the shuffle."""
    latest_scrape_id = max_by("scrape_id", struct("scraped_on", "scrape_id")).alias(
        "scrape_id"
    )
    join_keys = ["scrape_id", "case_number"]
    latest_scrapes = log_df.groupBy("case_number").agg(latest_scrape_id)
    candidates, _ = split_by_key_bitmap(log_df, latest_scrapes, join_keys)
    return assemble(candidates).join(latest_scrapes, join_keys).drop("scrape_id")


def build_latest_case_records(actions: DataFrame, party_lines: DataFrame) -> DataFrame:
    """Build one record per case in either log with its latest parties, latest history and derived outcome flags."""
    case_parties = _assemble_latest_scrapes(party_lines, parties_by_role).drop(
        "num_plaintiffs", "num_defendants"
    )
    histories = _assemble_latest_scrapes(actions, assemble_histories).select(
        "case_number", "action_history"
    )
    return with_outcome_flags(case_parties.join(histories, "case_number", "full"))


def compact_actions(actions: DataFrame) -> DataFrame:
    """Deduplicate actions by case, raw date string and action code, with the latest status and scrape statistics."""
    group_keys = ["case_number", "act_date", "action_code"]
    compacted = get_latest_values(
        normalize_actions(actions).withColumn("act_date", null_to_empty("act_date")),
        group_keys,
        ["act_status"],
        struct("scraped_on", "action_id"),
        F.min("scraped_on").alias("first_seen"),
        F.max("scraped_on").alias("last_seen"),
        count_distinct("scrape_id").alias("num_scrapes"),
    )
    return compacted.select(
        *group_keys,
        readable_time("act_date").alias("acted_at"),
        col("act_status").alias("latest_status"),
        "first_seen",
        "last_seen",
        "num_scrapes",
    )


def summarize_action_codes(actions: DataFrame) -> DataFrame:
    """Count lines, cases and spellings per action code, and classify each code's role in the outcome flags.

    A ``near_miss`` code mentions restitution or dismissal but is not counted as either.
    """
    lines = (
        actions.filter(col("act_description").isNotNull())
        .select(
            "action_id",
            "act_description",
            when(is_case_number(), col("case_number")).alias("case_number"),
        )
        .distinct()
        .withColumn("action_code", code("act_description"))
    )
    spelling_and_case_counts = lines.groupingSets(
        [["action_code", "act_description"], ["action_code", "case_number"]],
        "action_code",
        "act_description",
        "case_number",
    ).agg(count("*").alias("lines"))

    is_spelling_group = col("act_description").isNotNull()
    action_code = col("action_code")
    frequency_sort_key = when(
        is_spelling_group, struct(-col("lines"), "act_description")
    )
    role = (
        when(action_code == WRIT, "writ")
        .when(action_code.isin(*DISMISSALS), "dismissal")
        .when(action_code.rlike("RESTITUTION|DISMISS"), "near_miss")
        .otherwise("other")
    )
    return spelling_and_case_counts.groupBy("action_code").agg(
        F.sum(when(is_spelling_group, col("lines"))).alias("num_lines"),
        count("case_number").alias("num_cases"),
        count("act_description").alias("num_spellings"),
        min_by("act_description", frequency_sort_key).alias("usual_spelling"),
        role.alias("outcome_role"),
    )
