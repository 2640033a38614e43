"""Reports on court caseload, landlords and case timelines."""

from pyspark.sql import DataFrame, SparkSession

from docketry.analytics import caseload, landlords, networks, revisions, timelines
from docketry.queries.inputs import load_sheet_cases
from docketry.queries.settings import OUTREACH_AS_OF
from docketry.sources.tables import read_table


def courtroom_outcome_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up outcomes per courtroom by month and year, with subtotals and a grand total."""
    return caseload.courtroom_subtotals(load_sheet_cases(spark, data_dir))


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled weekly time series of cases and evictions."""
    return caseload.weekly_trend(load_sheet_cases(spark, data_dir))


def representation_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outcomes by year and by whether the landlord and tenant had an attorney."""
    return caseload.representation_outcomes(load_sheet_cases(spark, data_dir))


def claim_amounts_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, median and 90th percentile of claim amounts per month."""
    return caseload.summarize_claim_amounts(load_sheet_cases(spark, data_dir))


def rescrape_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dockets to rescrape because they contain unresolved cases."""
    return caseload.build_rescrape_worklist(load_sheet_cases(spark, data_dir))


def outreach_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List tenants with an upcoming hearing, no attorney and no outreach note."""
    return caseload.build_outreach_list(
        load_sheet_cases(spark, data_dir), OUTREACH_AS_OF
    )


def main_evictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all plaintiffs by eviction count and compute their cumulative share."""
    return landlords.rank_evictors(load_sheet_cases(spark, data_dir))


def top_filers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five plaintiffs by case count for each month."""
    return landlords.rank_top_filers(load_sheet_cases(spark, data_dir))


def serial_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landlords who sued the same tenant more than once."""
    return landlords.serial_filings(load_sheet_cases(spark, data_dir))


def attorney_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize caseload, clients and outcomes per attorney."""
    parties_df = read_table(spark, data_dir, "case_parties")
    return landlords.attorney_outcomes(
        parties_df, read_table(spark, data_dir, "case_actions")
    )


def landlord_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster landlord name variants that are transitively linked by an edit distance of one."""
    return networks.cluster_plaintiff_names(read_table(spark, data_dir, "case_parties"))


def landlord_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group co-plaintiff landlords into portfolios, with case and eviction counts."""
    return networks.build_portfolios(
        read_table(spark, data_dir, "case_parties"),
        read_table(spark, data_dir, "case_actions"),
    )


def household_case_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group and number each landlord's cases against the same household, even if the named tenants change."""
    return networks.group_cases_by_household(load_sheet_cases(spark, data_dir))


def case_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complaint, service, judgment, writ and dismissal dates for each case."""
    return timelines.compute_milestones(read_table(spark, data_dir, "case_actions"))


def default_judgments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count judgments against tenants who had not responded, by filing month."""
    return timelines.summarize_default_judgments(
        read_table(spark, data_dir, "case_actions")
    )


def action_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition counts and elapsed days between consecutive actions."""
    return timelines.compute_transitions(read_table(spark, data_dir, "case_actions"))


def open_case_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opened, resolved and pending cases per day."""
    return timelines.compute_daily_backlog(read_table(spark, data_dir, "case_actions"))


def writ_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of cases still without a writ by days since filing, split by tenant representation."""
    actions_df = read_table(spark, data_dir, "case_actions")
    return timelines.estimate_writ_survival(
        actions_df, read_table(spark, data_dir, "case_parties")
    )


def hearing_continuances(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each eviction case's hearing dates, with the length of each continuance."""
    return revisions.find_continuances(read_table(spark, data_dir, "case_records"))


def case_outcome_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each case's hearing date and outcome, which merges otherwise overwrite."""
    return revisions.build_outcome_versions(read_table(spark, data_dir, "case_records"))


def monthly_totals_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time monthly totals as of each batch."""
    return revisions.monthly_totals_by_batch(
        read_table(spark, data_dir, "case_records")
    )
