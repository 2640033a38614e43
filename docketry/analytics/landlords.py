"""Reports on eviction plaintiffs: rankings, serial filings against tenants, and outcomes by attorney."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    lag,
    lit,
    min_by,
    month,
    row_number,
    struct,
    try_divide,
    when,
    year,
)

from docketry.functions import parties
from docketry.functions.case_numbers import is_case_number
from docketry.functions.dates import month_start
from docketry.functions.text import code, is_filled_in, unless_blank
from docketry.operators.joins import salted_join
from docketry.operators.logs import compute_case_outcomes
from docketry.operators.numbering import number_rows


def with_plaintiff_code(cases: DataFrame) -> DataFrame:
    """Filter to cases that name a plaintiff and add the normalized name as ``plaintiff_code``."""
    return cases.filter(is_filled_in("plaintiff")).withColumn(
        "plaintiff_code", code("plaintiff")
    )


def rank_evictors(cases: DataFrame) -> DataFrame:
    """Rank all plaintiffs by eviction count, with the cumulative share of all evictions at each rank."""
    name_variants = (
        with_plaintiff_code(cases)
        .groupBy("plaintiff_code", "plaintiff")
        .agg(
            count("*").alias("num_cases"),
            count_if("writ_of_restitution").alias("num_writs"),
            count_if("evicted_flag").alias("num_evictions"),
        )
    )
    plaintiffs = name_variants.groupBy("plaintiff_code").agg(
        min_by("plaintiff", struct(-col("num_cases"), "plaintiff")).alias(
            "plaintiff_name"
        ),
        *[
            F.sum(name).alias(name)
            for name in ("num_cases", "num_writs", "num_evictions")
        ],
    )
    sort_cols = [desc("num_evictions"), desc("num_cases"), "plaintiff_code"]
    return number_rows(plaintiffs, sort_cols, weight="num_evictions").select(
        *plaintiffs.columns,
        (col("num_evictions") / col("num_cases")).alias("eviction_rate"),
        col("row_no").alias("evictor_rank"),
        try_divide("running_weight", "group_weight").alias("cumulative_share"),
    )


def rank_top_filers(cases: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each month's ``top_n`` plaintiffs by case count, with their share and their previous month's count."""
    counts = (
        with_plaintiff_code(cases)
        .groupBy(month_start("hearing_date").alias("month_start"), "plaintiff_code")
        .agg(count("*").alias("num_cases"))
    )
    month_index = year("month_start") * 12 + month("month_start")
    lag_window = (
        Window.partitionBy("plaintiff_code").orderBy(month_index).rangeBetween(-1, -1)
    )
    with_previous = counts.withColumn(
        "cases_month_before", coalesce(F.sum("num_cases").over(lag_window), lit(0))
    )

    # Spark applies the row_number limit in each task before the shuffle, which avoids sorting a whole month.
    rank_window = Window.partitionBy("month_start").orderBy(
        desc("num_cases"), "plaintiff_code"
    )
    top_filers = with_previous.withColumn(
        "filer_rank", row_number().over(rank_window)
    ).filter(col("filer_rank") <= top_n)
    monthly_totals = counts.groupBy("month_start").agg(
        F.sum("num_cases").alias("month_cases")
    )
    return top_filers.join(monthly_totals, "month_start").select(
        "month_start",
        "filer_rank",
        "plaintiff_code",
        "num_cases",
        (col("num_cases") / col("month_cases")).alias("month_share"),
        "cases_month_before",
    )


def serial_filings(cases: DataFrame) -> DataFrame:
    """Return landlord-tenant pairs with two or more cases, and the shortest gap between their hearings."""
    pair_keys = ["plaintiff_code", "defendant_code"]
    tenants = explode(parties.tenant_codes(parties.split_defendant_names("defendant")))
    daily = (
        with_plaintiff_code(cases)
        .withColumn("defendant_code", tenants)
        .groupBy(*pair_keys, "hearing_date")
        .agg(count("*").alias("cases"), count_if("evicted_flag").alias("evictions"))
    )
    # Window partitions stay small: each pair has at most one row per day, regardless of its number of cases.
    prev_date = lag("hearing_date").over(
        Window.partitionBy(*pair_keys).orderBy("hearing_date")
    )
    gaps = daily.withColumn(
        "gap", when(col("cases") > 1, 0).otherwise(datediff("hearing_date", prev_date))
    )
    pairs = gaps.groupBy(*pair_keys).agg(
        F.sum("cases").alias("num_cases"),
        F.sum("evictions").alias("num_evictions"),
        F.min("hearing_date").alias("first_hearing"),
        F.max("hearing_date").alias("last_hearing"),
        F.min("gap").alias("shortest_gap_days"),
    )
    return pairs.filter(col("num_cases") > 1)


def attorney_outcomes(party_lines: DataFrame, actions: DataFrame) -> DataFrame:
    """Count cases, clients, cases with a writ and cases with an eviction per attorney and party type."""
    attorney_keys = ["party_type", "attorney_code"]
    is_represented = col("party_type").isin(
        parties.PLAINTIFF, parties.DEFENDANT
    ) & is_filled_in("attorney_name")
    represented = party_lines.filter(is_case_number() & is_represented).withColumns(
        {"attorney_code": code("attorney_name"), "client": code("party_name")}
    )
    client_counts = represented.groupBy(*attorney_keys).agg(
        count_distinct(unless_blank("client")).alias("num_clients")
    )

    cases = represented.select(*attorney_keys, "case_number").distinct()
    with_outcomes = salted_join(
        cases,
        compute_case_outcomes(actions),
        ["case_number"],
        spread_by=attorney_keys,
        how="left",
    )
    caseloads = with_outcomes.groupBy(*attorney_keys).agg(
        count("*").alias("num_cases"),
        count_if("writ_of_restitution").alias("num_writs"),
        count_if("evicted_flag").alias("num_evictions"),
    )
    eviction_rate = (col("num_evictions") / col("num_cases")).alias("eviction_rate")
    attorneys = caseloads.join(client_counts, attorney_keys)
    return attorneys.select(
        *attorney_keys,
        "num_cases",
        "num_clients",
        "num_writs",
        "num_evictions",
        eviction_rate,
    )
