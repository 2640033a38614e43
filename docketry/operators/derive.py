"""Filter eviction records and derive the calendar, outcome and hearing-count columns."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from docketry.functions import history
from docketry.functions.case_numbers import is_case_number
from docketry.functions.columns import named
from docketry.functions.dates import calendar_parts, readable_day
from docketry.operators.joins import with_group_aggregates
from docketry.schema import EVICTION_TYPE, EXTRA_COLUMNS, FLAG_COLUMNS


def is_eviction() -> Column:
    """Return a predicate matching eviction cases."""
    return col("case_type") == EVICTION_TYPE


def is_eviction_hearing() -> Column:
    """Return a predicate matching eviction cases with a case number and a parseable hearing date."""
    return is_eviction() & is_case_number() & readable_day("hearing_date").isNotNull()


def with_hearing_day(records: DataFrame) -> DataFrame:
    """Parse ``hearing_date`` as a date. Unparseable values become null."""
    return records.withColumn("hearing_date", readable_day("hearing_date"))


def filter_dated_hearings(records: DataFrame) -> DataFrame:
    """Keep records of any case type with a case number and a valid ``hearing_date``, parsed as a date."""
    return with_hearing_day(records.filter(is_case_number())).filter(
        col("hearing_date").isNotNull()
    )


def filter_eviction_hearings(records: DataFrame) -> DataFrame:
    """Keep only eviction cases and apply ``filter_dated_hearings``."""
    return filter_dated_hearings(records.filter(is_eviction()))


def with_calendar(cases: DataFrame) -> DataFrame:
    """Set year, month and ISO week from ``hearing_date``."""
    return cases.withColumns(calendar_parts("hearing_date"))


def with_outcome_flags(records: DataFrame) -> DataFrame:
    """Set ``writ_of_restitution`` and ``evicted_flag`` from ``action_history``."""
    with_outcome = records.withColumn("_outcome", history.outcome("action_history"))
    return with_outcome.withColumns(
        {name: col("_outcome")[name] for name in FLAG_COLUMNS}
    ).drop("_outcome")


def get_flagged_hearings(
    records: DataFrame, run_date: date | str | None = None
) -> DataFrame:
    """Apply ``filter_eviction_hearings`` and add outcome flags, preparing records for a merge without a shuffle.

    If the ``scraped_on`` column is missing, it is set to ``run_date``. Jobs never read the system clock, so
    reruns are deterministic.
    """
    if "scraped_on" not in records.columns:
        if run_date is None:
            raise ValueError("Records without a scraped_on column need a run_date.")
        records = records.withColumn("scraped_on", lit(str(run_date)))
    return with_outcome_flags(filter_eviction_hearings(records))


def derive_columns(
    records: DataFrame, run_date: date | str | None = None, row_id: str = "record_id"
) -> DataFrame:
    """Return eviction hearings with the six ``EXTRA_COLUMNS`` recomputed and placed last.

    ``num_hearings`` is the row count per case and day. To handle skew, rows are salted by ``row_id``, or by
    their content if that column is missing. This transformation is idempotent.
    """
    hearings = get_flagged_hearings(records.drop(*EXTRA_COLUMNS), run_date)
    base_columns = [name for name in hearings.columns if name not in EXTRA_COLUMNS]
    with_counts = with_group_aggregates(
        hearings,
        ["case_number", "hearing_date"],
        count("*").alias("num_hearings"),
        spread_by=[row_id] if row_id in base_columns else base_columns,
    )
    return with_calendar(with_counts).select(*map(named, base_columns), *EXTRA_COLUMNS)
