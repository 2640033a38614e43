"""Queries that load, validate, deduplicate, export and aggregate the downloaded case sheet."""

from pyspark.sql import DataFrame, SparkSession

from docketry.analytics import audits
from docketry.operators import totals
from docketry.operators.upkeep import deduplicate_cases
from docketry.plans.ingest import export_sheet
from docketry.queries.inputs import create_store_from_sheet
from docketry.sources.sheet import load_sheet, read_sheet, audit_sheet
from docketry.sources.tables import read_table


def load_stored_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sheet as a typed table, logging counts of dropped rows and unparseable cells."""
    sheet_df = read_table(spark, data_dir, "stored_cases")
    audit_sheet(sheet_df)
    return load_sheet(sheet_df)


def stored_case_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sheet rows that fail validation, returning one row per issue."""
    return audits.find_sheet_issues(read_table(spark, data_dir, "stored_cases"))


def stale_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sheet rows whose stored flags do not match their action history."""
    return audits.find_stale_flags(read_table(spark, data_dir, "stored_cases"))


def deduplicated_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the sheet to one row per eviction case, preserving notes from all duplicates."""
    return deduplicate_cases(load_sheet(read_table(spark, data_dir, "stored_cases")))


def export_case_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the case table as a CSV sheet for volunteers, then reload and return it."""
    return load_sheet(
        read_sheet(spark, export_sheet(spark, create_store_from_sheet(spark, data_dir)))
    )


def weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hearing, writ and eviction counts and outcome rates per calendar year and ISO week number."""
    return totals.weekly_totals(load_sheet(read_table(spark, data_dir, "stored_cases")))


def weekly_totals_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hearing, writ and eviction counts and outcome rates per ISO week (Monday to Sunday)."""
    return totals.iso_weekly_totals(
        load_sheet(read_table(spark, data_dir, "stored_cases"))
    )


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hearing, writ and eviction counts and outcome rates per month."""
    return totals.monthly_totals(
        load_sheet(read_table(spark, data_dir, "stored_cases"))
    )
