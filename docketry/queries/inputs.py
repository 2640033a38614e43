"""Shared query inputs built from the downloaded case sheet."""

from pyspark.sql import DataFrame, SparkSession

from docketry.analytics.caseload import get_latest_cases
from docketry.plans.ingest import import_sheet
from docketry.scratch import new_scratch_path
from docketry.sources.tables import read_table


def load_sheet_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sheet as one typed row per eviction case."""
    return get_latest_cases(read_table(spark, data_dir, "stored_cases"))


def create_store_from_sheet(spark: SparkSession, data_dir: str) -> str:
    """Create a store, import the sheet as its case table, and return the store's location."""
    location = new_scratch_path(spark, "store")
    import_sheet(
        read_table(spark, data_dir, "stored_cases"),
        location,
        download_id="stored_cases",
    )
    return location
