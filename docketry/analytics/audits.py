"""Data quality checks for the case sheet: internal consistency, stale flags and cross-source reconciliation."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from docketry.functions import history
from docketry.functions.case_numbers import is_case_number
from docketry.functions.columns import once
from docketry.functions.dates import calendar_parts
from docketry.operators.derive import filter_eviction_hearings, is_eviction
from docketry.operators.joins import with_group_aggregates
from docketry.sources.sheet import load_sheet, cast_sheet_columns


def find_sheet_issues(sheet: DataFrame) -> DataFrame:
    """Return one row per sheet row and failed data quality check."""
    first_row = F.min("row_id").alias("first_row")
    rows = with_group_aggregates(
        cast_sheet_columns(sheet), ["case_number"], first_row, spread_by=["row_id"]
    )
    writ = col("writ_of_restitution")
    evicted = col("evicted_flag")
    date_parts = calendar_parts("hearing_date")
    checks = {
        "no_case_number": ~is_case_number(),
        "repeated_case": is_case_number() & (col("row_id") > col("first_row")),
        "bad_date": isnull("hearing_date"),
        "not_fed": ~is_eviction(),
        "bad_flag": writ.isNull() | evicted.isNull(),
        "evicted_without_writ": evicted & ~writ,
        "calendar_mismatch": isnotnull("hearing_date")
        & (array(*date_parts) != array(*date_parts.values())),
    }
    issues = array_compact(
        array(*[when(condition, issue) for issue, condition in checks.items()])
    )
    return rows.select("row_id", explode(issues).alias("problem"), "case_number")


def find_stale_flags(sheet: DataFrame) -> DataFrame:
    """Return sheet rows with a flag that cannot be parsed or does not match the row's action history."""
    compared = load_sheet(sheet).select(
        "row_id",
        "case_number",
        col("writ_of_restitution").alias("stored_writ"),
        col("evicted_flag").alias("stored_evicted"),
        once(outcome=history.outcome("action_history")),
    )
    writ = col("outcome.writ_of_restitution")
    evicted = col("outcome.evicted_flag")
    stale = compared.filter(
        ~(
            writ.eqNullSafe(col("stored_writ"))
            & evicted.eqNullSafe(col("stored_evicted"))
        )
    )
    return stale.withColumns({"history_writ": writ, "history_evicted": evicted}).drop(
        "outcome"
    )


def reconcile(sheet: DataFrame, **other_sources: DataFrame) -> DataFrame:
    """Count each eviction case's rows in the sheet and every other source, and report whether the sheet is up to date.

    Each keyword names the row count column for that source. The ``finding`` is ``not_stored``,
    ``only_stored``, ``behind`` if another source has a later hearing, or ``current``.
    """
    sources = {"num_stored": sheet, **other_sources}
    hearings = reduce(
        DataFrame.union,
        [
            filter_eviction_hearings(df).select(
                "case_number", "hearing_date", lit(index).alias("source")
            )
            for index, df in enumerate(sources.values())
        ],
    )
    source = col("source")
    hearing_date = col("hearing_date")
    cases = hearings.groupBy("case_number").agg(
        *[count_if(source == index).alias(name) for index, name in enumerate(sources)],
        F.max(when(source == 0, hearing_date)).alias("stored_date"),
        F.max(when(source > 0, hearing_date)).alias("source_date"),
    )
    finding = (
        when(isnull("stored_date"), "not_stored")
        .when(isnull("source_date"), "only_stored")
        .when(col("source_date") > col("stored_date"), "behind")
        .otherwise("current")
    )
    return cases.withColumn("finding", finding)
