"""Case timeline analytics, based on the action log for the city and on docket and terminal pages elsewhere."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    first,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    product,
    stack,
    struct,
    try_divide,
    when,
    year,
)

from docketry.functions import parties
from docketry.functions.dates import month_start, readable_day
from docketry.functions.history import DISMISSALS, WRIT
from docketry.functions.text import is_filled_in
from docketry.operators import county, terminal
from docketry.operators.logs import normalize_actions
from docketry.operators.series import fill_gaps

# Action codes that mark each case milestone.
MILESTONES = {
    "filed_on": ("COMPLAINTFILED",),
    "served_on": ("RETURNOFSERVICE",),
    "judgment_on": ("JUDGMENTFORPOSSESSION",),
    "writ_on": (WRIT,),
    "dismissed_on": DISMISSALS,
}
# Action codes that count as a response from the defendant.
RESPONSES = ("ANSWERFILED", "ENTRYOFAPPEARANCE", "STIPULATIONFILED")


def _build_timelines(
    actions: DataFrame, milestones: Mapping[str, Sequence[str]] = MILESTONES
) -> DataFrame:
    """Return each case's first date per milestone and ``last_scraped_on``, the end of its observation period."""
    day = col("day")
    first_dates = [
        F.min(when(col("action_code").isin(*codes), day)).alias(name)
        for name, codes in milestones.items()
    ]
    cases = (
        normalize_actions(actions)
        .withColumn("day", readable_day("act_date"))
        .groupBy("case_number")
        .agg(
            *first_dates,
            count(day).alias("dated_actions"),
            F.max(readable_day("scraped_on")).alias("last_scraped_on")
        )
    )
    dated_cases = cases.filter(col("dated_actions") > 0).drop("dated_actions")
    return dated_cases.withColumn("days_to_writ", datediff("writ_on", "filed_on"))


def compute_milestones(actions: DataFrame) -> DataFrame:
    """Return the first date of each of the ``MILESTONES`` and ``days_to_writ`` for each case with a dated action."""
    return _build_timelines(actions).drop("last_scraped_on")


def summarize_default_judgments(actions: DataFrame) -> DataFrame:
    """Count judgments for possession, default judgments and defaults with a writ per filing month.

    A default judgment is one entered before the tenant responded. Outreach before the hearing can prevent these.
    """
    cases = _build_timelines(actions, MILESTONES | {"responded_on": RESPONSES}).filter(
        isnotnull("filed_on")
    )
    is_unanswered = isnull("responded_on") | (col("responded_on") > col("judgment_on"))
    is_default = isnotnull("judgment_on") & is_unanswered
    monthly_counts = cases.groupBy(month_start("filed_on").alias("month_start")).agg(
        count("*").alias("num_cases"),
        count("judgment_on").alias("num_judgments"),
        count_if(is_default).alias("num_defaults"),
        count_if(is_default & isnotnull("writ_on")).alias("num_default_writs"),
    )
    return monthly_counts.withColumn(
        "default_share", try_divide("num_defaults", "num_judgments")
    )


def compute_daily_backlog(actions: DataFrame) -> DataFrame:
    """Count the cases filed, resolved by a writ or dismissal, and still open at the end of each calendar day."""
    decided_on = least("writ_on", "dismissed_on")
    resolved_on = when(decided_on.isNotNull(), greatest(decided_on, "filed_on"))
    events = stack(lit(2), "filed_on", lit(True), resolved_on, lit(False)).alias(
        "court_day", "opens"
    )
    daily_counts = (
        compute_milestones(actions)
        .filter(isnotnull("filed_on"))
        .select(events)
        .filter(isnotnull("court_day"))
        .groupBy("court_day")
        .agg(
            count_if("opens").alias("num_opened"),
            count_if(~col("opens")).alias("num_resolved"),
        )
    )
    # The unpartitioned window is safe: there is one row per calendar day regardless of the number of cases.
    num_open = F.sum(col("num_opened") - col("num_resolved")).over(
        Window.orderBy("court_day")
    )
    return fill_gaps(daily_counts, "court_day").withColumn("num_open", num_open)


def compute_transitions(actions: DataFrame) -> DataFrame:
    """Compute transition counts and elapsed days for each pair of consecutive action codes within a case.

    No window partition holds an entire case. Same-day transitions are partitioned by case and day;
    cross-day transitions need only each day's first and last action.
    """
    events = (
        normalize_actions(
            actions.select("case_number", "act_date", "act_description").distinct()
        )
        .select(
            "case_number",
            readable_day("act_date").alias("day"),
            "acted_at",
            "action_code",
        )
        .filter(isnotnull("day") & (col("action_code") != ""))
        .repartition("case_number", "day")
        .distinct()
    )
    same_day_window = Window.partitionBy("case_number", "day").orderBy(
        "acted_at", "action_code"
    )
    next_code = lead("action_code").over(same_day_window)
    first_code = first("action_code").over(same_day_window)
    sequenced_events = events.withColumns({"to_code": next_code, "opening": first_code})

    # The last actions of a case's days share one window partition; every other action gets its own partition key.
    is_last_of_day = isnull("to_code")
    partition_key = when(~is_last_of_day, struct("acted_at", "action_code"))
    cross_day_window = Window.partitionBy("case_number", partition_key).orderBy("day")
    transitions = sequenced_events.select(
        "case_number",
        col("action_code").alias("from_code"),
        coalesce("to_code", lead("opening").over(cross_day_window)).alias("to_code"),
        when(is_last_of_day, datediff(lead("day").over(cross_day_window), "day"))
        .otherwise(0)
        .alias("days"),
    )
    return (
        transitions.filter(isnotnull("to_code"))
        .groupBy("from_code", "to_code")
        .agg(
            count("*").alias("num_transitions"),
            count_distinct("case_number").alias("num_cases"),
            avg("days").alias("avg_days"),
            F.max("days").alias("max_days"),
        )
    )


def estimate_writ_survival(actions: DataFrame, party_lines: DataFrame) -> DataFrame:
    """Estimate Kaplan-Meier survival curves for days from filing to writ, for represented and unrepresented tenants.

    A case without a writ is right-censored at its last scrape date.
    """
    represented_cases = party_lines.filter(
        (col("party_type") == parties.DEFENDANT) & is_filled_in("attorney_name")
    )
    represented_cases = represented_cases.select(
        "case_number", lit(True).alias("defended")
    ).distinct()
    duration = datediff(coalesce("writ_on", "last_scraped_on"), "filed_on")
    event_counts = (
        _build_timelines(actions)
        .filter(duration >= 0)
        .join(represented_cases, "case_number", "left")
        .groupBy(
            isnotnull("defended").alias("represented"), duration.alias("duration_days")
        )
        .agg(
            count("writ_on").alias("num_writs"),
            count_if(isnull("writ_on")).alias("num_censored"),
        )
    )
    # The window partitions stay small: one row per duration regardless of the number of cases.
    ascending_window = Window.partitionBy("represented").orderBy("duration_days")
    descending_window = Window.partitionBy("represented").orderBy(desc("duration_days"))
    num_at_risk = F.sum(col("num_writs") + col("num_censored")).over(descending_window)
    survival = product(1 - col("num_writs") / col("num_at_risk")).over(ascending_window)
    return event_counts.withColumn("num_at_risk", num_at_risk).select(
        "represented",
        "duration_days",
        "num_at_risk",
        "num_writs",
        "num_censored",
        survival.alias("survival"),
    )


def days_to_hearing(county_pages: DataFrame, terminal_pages: DataFrame) -> DataFrame:
    """Aggregate days from complaint to first hearing (the outreach lead time) by county and filing year.

    Excludes cases that have no terminal lookup or whose complaint is dated after their first hearing.
    """
    first_hearings = (
        county.extract_hearing_days(county_pages)
        .groupBy(*county.COUNTY_CASE_KEY)
        .agg(F.min("day").alias("heard_on"))
    )
    cases = first_hearings.join(
        terminal.get_filing_dates(terminal_pages), "case_number"
    )
    lead_times = cases.withColumn("days", datediff("heard_on", "filed_on")).filter(
        col("days") >= 0
    )
    return lead_times.groupBy("county", year("filed_on").alias("filing_year")).agg(
        count("*").alias("num_cases"),
        F.min("days").alias("min_days"),
        avg("days").alias("avg_days"),
        F.max("days").alias("max_days"),
    )
