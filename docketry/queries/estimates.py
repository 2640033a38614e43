"""Queries that use approximate aggregation or machine learning."""

from pyspark.sql import DataFrame, SparkSession

from docketry.analytics import estimates, forecast, linkage, segments
from docketry.operators import terminal
from docketry.plans import scoring
from docketry.queries.inputs import load_sheet_cases
from docketry.queries.settings import FORECAST_FROM, SCORED_FROM
from docketry.scratch import new_scratch_path
from docketry.sources.tables import read_table


def approx_distinct_defendants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct tenants facing eviction per month, per year and overall."""
    return estimates.estimate_distinct_tenants(
        read_table(spark, data_dir, "case_records")
    )


def approx_days_to_writ(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the days from complaint to writ, per filing month and overall."""
    return estimates.days_to_writ(read_table(spark, data_dir, "case_actions"))


def approx_frequent_plaintiffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plaintiffs that account for approximately 1% or more of a year's eviction records."""
    return estimates.find_frequent_plaintiffs(
        read_table(spark, data_dir, "case_records")
    )


def eviction_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on earlier cases, then score later cases for eviction risk."""
    location = new_scratch_path(spark, "risk")
    published = scoring.train_and_score(
        load_sheet_cases(spark, data_dir), SCORED_FROM, f"{location}/model", location
    )
    return published.read(scoring.RISK_SCORES).drop("evicted_flag")


def weekly_hearings_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 13-week forecast of hearings per courtroom, alongside the actual counts."""
    return forecast.forecast_hearings(
        read_table(spark, data_dir, "case_records"), FORECAST_FROM
    )


def landlord_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster landlords with three or more cases into four segments."""
    return segments.segment_landlords(
        segments.build_landlord_profiles(load_sheet_cases(spark, data_dir))
    )


def tenant_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link tenant mentions across city and county cases, assigning one ID per person."""
    county_cases = terminal.case_parties(read_table(spark, data_dir, "terminal_pages"))
    return linkage.link_tenants(
        linkage.extract_tenant_mentions(load_sheet_cases(spark, data_dir), county_cases)
    )


def tenant_linkage_with_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link tenants as in ``tenant_record_linkage``, also including volunteers' manual terminal lookups."""
    sources = read_table(spark, data_dir, "terminal_pages"), read_table(
        spark, data_dir, "terminal_lookups"
    )
    return linkage.link_tenants(
        linkage.extract_tenant_mentions(
            load_sheet_cases(spark, data_dir), terminal.resolve_parties(*sources)
        )
    )
