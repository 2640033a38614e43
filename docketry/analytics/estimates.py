"""Approximate aggregates using fixed-size sketches, which each task builds before the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    substring,
    year,
)

from docketry.analytics.landlords import with_plaintiff_code
from docketry.analytics.timelines import compute_milestones
from docketry.functions import parties
from docketry.operators.derive import filter_eviction_hearings

# 2**15 HyperLogLog registers give a standard error of about 0.6%.
_SKETCH_BITS = 15
_QUANTILES = {"p25_days": 0.25, "p50_days": 0.5, "p75_days": 0.75, "p95_days": 0.95}
# The count error is at most 3.5 times the number of rows divided by this value.
_MAX_TRACKED_PLAINTIFFS = 10_000


def estimate_distinct_tenants(records: DataFrame) -> DataFrame:
    """Count eviction records that name a tenant and estimate distinct tenants, per month, year and ``all``.

    Only monthly sketches are built from the records; yearly and overall estimates are unions of those sketches.
    """
    tenants = posexplode(
        parties.tenant_codes(parties.split_defendant_names("defendant"))
    ).alias("index", "tenant")
    monthly = (
        filter_eviction_hearings(records)
        .select(date_format("hearing_date", "yyyy-MM").alias("month"), tenants)
        .groupBy("month")
        .agg(
            count_if(col("index") == 0).alias("records"),
            hll_sketch_agg("tenant", _SKETCH_BITS).alias("sketch"),
        )
    )
    periods = monthly.withColumn(
        "period", explode(array("month", substring("month", 1, 4), lit("all")))
    )
    return periods.groupBy("period").agg(
        F.sum("records").alias("num_records"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_defendants"),
    )


def days_to_writ(actions: DataFrame) -> DataFrame:
    """Estimate the quartiles and 95th percentile of days from complaint to writ, per filing month and ``all``."""
    periods = explode(array(date_format("filed_on", "yyyy-MM"), lit("all")))
    cases = (
        compute_milestones(actions)
        .filter(col("days_to_writ") >= 0)
        .withColumn("period", periods)
    )
    quantiles = percentile_approx("days_to_writ", list(_QUANTILES.values()))
    return cases.groupBy("period").agg(
        count("*").alias("num_cases"),
        *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
    )


def find_frequent_plaintiffs(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every plaintiff with at least ``min_share`` of a year's eviction records, with an approximate count.

    The cutoff is lowered to 75% of that share so that sketch error causes no false negatives.
    """
    cutoff = 0.75 * min_share
    k = int(2 / cutoff)
    max_tracked = max(_MAX_TRACKED_PLAINTIFFS, 10 * k)
    top_k = call_function(
        "approx_top_k", col("plaintiff_code"), lit(k), lit(max_tracked)
    )
    yearly = (
        with_plaintiff_code(filter_eviction_hearings(records))
        .groupBy(year("hearing_date").alias("hearing_year"))
        .agg(top_k.alias("top"), count("*").alias("year_records"))
    )
    candidates = yearly.select(
        "hearing_year",
        inline("top").alias("plaintiff_code", "approx_records"),
        "year_records",
    )
    return candidates.filter(col("approx_records") >= cutoff * col("year_records"))
