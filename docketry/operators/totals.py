"""Weekly and monthly counts and rates of hearings, writs and evictions.

Totals are computed from typed cases and count every row that has a ``hearing_date``. Null flags count as false.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    extract,
    lit,
    make_date,
    try_divide,
    weekofyear,
)

from docketry.functions.dates import week_start
from docketry.operators.derive import with_calendar

# The three counts and three rates in every totals table.
MEASURES = (
    "num_fed_hearings",
    "num_writ_restitution",
    "num_evictions",
    "eviction_rate",
    "judgement_rate",
    "mediation_rate",
)


def outcome_counts() -> list[Column]:
    """Return aggregate expressions that count rows, writs and evictions."""
    return [
        count("*").alias("num_fed_hearings"),
        count_if("writ_of_restitution").alias("num_writ_restitution"),
        count_if("evicted_flag").alias("num_evictions"),
    ]


def with_rates(counts: DataFrame) -> DataFrame:
    """Add the fractions of hearings with an eviction, with a writ, and with a writ that was later reversed."""
    hearings, writs, evictions = map(col, MEASURES[:3])
    return counts.withColumns(
        {
            "eviction_rate": try_divide(evictions, hearings),
            "judgement_rate": try_divide(writs, hearings),
            "mediation_rate": try_divide(writs - evictions, hearings),
        }
    )


def aggregate_outcomes(grouped: GroupedData, *extra_aggregates: Column) -> DataFrame:
    """Compute the ``MEASURES`` for each group. Any ``extra_aggregates`` precede them in the output."""
    return with_rates(grouped.agg(*extra_aggregates, *outcome_counts()))


def compute_daily_counts(cases: DataFrame) -> DataFrame:
    """Count outcomes per ``hearing_date``. The result is small, so it uses one partition to avoid later shuffles."""
    grouped = cases.filter(col("hearing_date").isNotNull()).groupBy("hearing_date")
    # With ``coalesce``, one task would also run the aggregation and build a hash table for every shuffle partition.
    return grouped.agg(*outcome_counts()).repartition(1)


def _sum_daily_counts(grouped: GroupedData, *extra_aggregates: Column) -> DataFrame:
    return with_rates(
        grouped.agg(
            *extra_aggregates, *[F.sum(name).alias(name) for name in MEASURES[:3]]
        )
    )


def weekly_totals(cases: DataFrame) -> DataFrame:
    """Compute totals per calendar year and ISO week number, matching the published sheet.

    A week that spans New Year is split, and its December days may be grouped with week 1 of their calendar year.
    ``iso_weekly_totals`` avoids both issues.
    """
    return roll_up_weekly(compute_daily_counts(cases))


def roll_up_weekly(daily_counts: DataFrame) -> DataFrame:
    """Roll up the output of ``compute_daily_counts`` into ``weekly_totals``."""
    by_week = with_calendar(daily_counts).groupBy("hearing_year", "hearing_week")
    return _sum_daily_counts(
        by_week, week_start(F.min("hearing_date")).alias("week_start")
    )


def iso_weekly_totals(cases: DataFrame) -> DataFrame:
    """Compute totals per ISO week (Monday to Sunday)."""
    totals = _sum_daily_counts(
        compute_daily_counts(cases).groupBy(
            week_start("hearing_date").alias("week_start")
        )
    )
    iso_year = extract(lit("YEAROFWEEK"), col("week_start")).alias("iso_year")
    return totals.select(
        "week_start", iso_year, weekofyear("week_start").alias("iso_week"), *MEASURES
    )


def monthly_totals(cases: DataFrame) -> DataFrame:
    """Compute totals per calendar month."""
    return roll_up_monthly(compute_daily_counts(cases))


def roll_up_monthly(daily_counts: DataFrame) -> DataFrame:
    """Roll up the output of ``compute_daily_counts`` into ``monthly_totals``."""
    return _sum_daily_counts(
        with_calendar(daily_counts).groupBy("hearing_year", "hearing_month")
    )


def union_totals(weekly: DataFrame, monthly: DataFrame) -> DataFrame:
    """Union weekly and monthly totals, with a ``grain`` column to distinguish them."""
    weeks = weekly.select(
        lit("week"), "hearing_year", "hearing_week", "week_start", *MEASURES
    )
    month_start = make_date("hearing_year", "hearing_month", lit(1))
    months = monthly.select(
        lit("month"), "hearing_year", "hearing_month", month_start, *MEASURES
    )
    return weeks.union(months).toDF(
        "grain", "hearing_year", "period_no", "period_start", *MEASURES
    )
