"""Reports on the court's eviction cases. Each takes the output of ``get_latest_cases``: one typed row per case."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    datediff,
    expr,
    get,
    grouping_id,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    size,
    when,
)

from docketry.functions import cells, history, parties
from docketry.functions.columns import quoted
from docketry.functions.dates import month_start, readable_day, week_start
from docketry.functions.text import is_filled_in
from docketry.operators.derive import is_eviction
from docketry.operators.numbering import number_rows
from docketry.operators.series import fill_gaps
from docketry.operators.totals import MEASURES, aggregate_outcomes
from docketry.sources.sheet import load_sheet


def get_latest_cases(sheet: DataFrame) -> DataFrame:
    """Return the last sheet row with a hearing date for each eviction case, with typed columns.

    Each column is aggregated separately, so column pruning lets a report read and shuffle only those it uses.
    """
    rows = load_sheet(sheet).filter(is_eviction() & isnotnull("hearing_date"))
    value_cols = [quoted(name) for name in rows.columns if name != "case_number"]
    return rows.groupBy("case_number").agg(
        *[expr(f"max_by({name}, row_id) AS {name}") for name in value_cols]
    )


def courtroom_subtotals(cases: DataFrame) -> DataFrame:
    """Roll up totals and rates by room and month, room and year, room, and overall; ``grain`` identifies the level."""
    year = date_format("hearing_date", "yyyy")
    month = date_format("hearing_date", "yyyy-MM")
    with_periods = cases.withColumns({"year": year, "month": month})
    rollup_level = bit_count(grouping_id()).alias("rolled_up")
    return aggregate_outcomes(
        with_periods.rollup("room", "year", "month"), rollup_level
    ).select(
        get(lit(["room_month", "room_year", "room", "total"]), "rolled_up").alias(
            "grain"
        ),
        coalesce("room", lit("all")).alias("room"),
        coalesce("month", "year", lit("all")).alias("period"),
        *MEASURES,
    )


def weekly_trend(cases: DataFrame) -> DataFrame:
    """Return gap-filled weekly counts with a four-week moving average, a running total and the prior-year count."""
    weekly_counts = cases.groupBy(week_start("hearing_date").alias("week_start")).agg(
        count("*").alias("num_cases"), count_if("evicted_flag").alias("num_evictions")
    )
    # An unpartitioned window is safe: there is one row per calendar week, regardless of the number of cases.
    week_window = Window.orderBy("week_start")
    return fill_gaps(weekly_counts, "week_start", step_days=7).withColumns(
        {
            "avg_cases_4w": avg("num_cases").over(week_window.rowsBetween(-3, 0)),
            "evictions_to_date": F.sum("num_evictions").over(week_window),
            "cases_year_before": lag("num_cases", 52).over(week_window),
        }
    )


def representation_outcomes(cases: DataFrame) -> DataFrame:
    """Return totals and rates by year and each side's legal representation, with each row's share of its year."""
    grouped = cases.groupBy(
        F.year("hearing_date").alias("hearing_year"),
        is_filled_in("plaintiff_attorney").alias("plaintiff_represented"),
        is_filled_in("defendant_attorney").alias("defendant_represented"),
    )
    year_total = F.sum("num_fed_hearings").over(Window.partitionBy("hearing_year"))
    return aggregate_outcomes(grouped).withColumn(
        "year_share", col("num_fed_hearings") / year_total
    )


def summarize_claim_amounts(cases: DataFrame) -> DataFrame:
    """Return the exact sum, median and 90th percentile of the claimed amounts per month.

    Quantiles come from a cumulative count over each month's distinct amounts. The count is range-partitioned,
    so no task has to hold a whole month. Cases without an amount have zero weight.
    """
    month = month_start("hearing_date").alias("month_start")
    amount = cells.amount("total_amount").alias("amount")
    counts = cases.groupBy(month, amount).count()
    weighted = counts.withColumn(
        "amounts", when(isnull("amount"), 0).otherwise(col("count"))
    )
    ranked = number_rows(weighted, ["amount"], within=["month_start"], weight="amounts")

    def compute_decile(decile: int) -> Column:
        return F.min(
            when(
                col("running_weight") * 10 >= col("group_weight") * decile,
                col("amount"),
            )
        )

    return ranked.groupBy("month_start").agg(
        F.sum("count").alias("num_cases"),
        F.sum("amounts").alias("num_amounts"),
        F.sum(col("amount") * col("amounts")).cast("decimal(28,2)").alias("sum_amount"),
        compute_decile(5).alias("median_amount"),
        compute_decile(9).alias("p90_amount"),
    )


def build_rescrape_worklist(cases: DataFrame) -> DataFrame:
    """Return dockets with cases whose history showed neither a writ nor a dismissal when last scraped."""
    flagged = cases.withColumn(
        "unresolved", size(history.extract_outcome_actions("action_history")) == 0
    )
    last_scraped = when(col("unresolved"), readable_day("scraped_on"))
    dockets = flagged.groupBy("hearing_date", "room").agg(
        count("*").alias("num_cases"),
        count_if("unresolved").alias("num_unresolved"),
        count_if(last_scraped <= col("hearing_date")).alias("num_seen_early"),
        F.min(last_scraped).alias("oldest_scrape"),
    )
    return dockets.filter(col("num_unresolved") > 0)


def build_outreach_list(cases: DataFrame, as_of: date) -> DataFrame:
    """Return named tenants with a hearing on or after ``as_of`` who have no attorney and have not been contacted."""
    has_attorney_or_outreach = is_filled_in("defendant_attorney") | is_filled_in(
        "outreach"
    )
    eligible_cases = cases.filter(
        (col("hearing_date") >= as_of) & ~has_attorney_or_outreach
    )
    return eligible_cases.select(
        "case_number",
        inline(parties.tenants(parties.split_defendant_names("defendant"))).alias(
            "defendant_code", "defendant_name"
        ),
        "hearing_date",
        datediff("hearing_date", lit(as_of)).alias("days_until"),
        "room",
        "plaintiff",
    )
