"""City and surrounding county eviction cases in a common schema, with case and court counts per landlord."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    max_by,
    size,
    split,
    struct,
    when,
)

from docketry.functions.dates import readable_day
from docketry.functions.parties import split_defendant_names, clean_defendant_names
from docketry.functions.text import code, null_to_empty
from docketry.operators import county, terminal
from docketry.operators.joins import with_group_aggregates
from docketry.schema import FLAG_COLUMNS
from docketry.scratch import checkpoint


def _normalize_city_cases(cases: DataFrame) -> DataFrame:
    return cases.select(
        lit("city").alias("court"),
        lit("").alias("county"),
        "case_number",
        "hearing_date",
        col("room").alias("location"),
        "plaintiff",
        clean_defendant_names(split_defendant_names("defendant")).alias("defendants"),
        *FLAG_COLUMNS,
    )


def _normalize_county_cases(
    county_pages: DataFrame, terminal_pages: DataFrame
) -> DataFrame:
    eviction_rows = county.extract_eviction_rows(
        county_pages, day=county.HEADINGS["hearing_dates"]
    )
    cases = eviction_rows.groupBy(*county.COUNTY_CASE_KEY).agg(
        F.max(readable_day("day")).alias("hearing_date"),
        max_by("court_location", "page_id").alias("location"),
    )
    return cases.join(
        terminal.case_parties(terminal_pages), "case_number", "left"
    ).select(
        lit("county").alias("court"),
        *cases.columns,
        "plaintiff",
        clean_defendant_names(split(null_to_empty("defendant"), ";")).alias(
            "defendants"
        ),
    )


def regional_cases(
    city_cases: DataFrame, county_pages: DataFrame, terminal_pages: DataFrame
) -> DataFrame:
    """Return one row per ``court``, ``county`` and case, from the city's ``get_latest_cases`` output and county pages.

    Counties publish no actions, so their flags are null. ``plaintiff_cases`` and ``plaintiff_courts`` count the
    cases and courts across the region with the same plaintiff code; they are null if the plaintiff is missing.
    """
    all_cases = _normalize_city_cases(city_cases).unionByName(
        _normalize_county_cases(county_pages, terminal_pages), allowMissingColumns=True
    )
    has_plaintiff = col("landlord") != ""
    courts = collect_set(struct("court", "county"))
    with_counts = with_group_aggregates(
        checkpoint(all_cases.withColumn("landlord", code("plaintiff"))),
        ["landlord"],
        when(has_plaintiff, count("*")).alias("plaintiff_cases"),
        when(has_plaintiff, size(courts)).cast("long").alias("plaintiff_courts"),
        spread_by=["case_number"],
    )
    return with_counts.drop("landlord")
