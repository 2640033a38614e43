"""Read, format and audit the volunteer-edited case sheet, in which every cell is a string."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, initcap, lit

from docketry.functions import cells
from docketry.functions.case_numbers import MISSING_CASE_NUMBER, is_case_number
from docketry.functions.columns import named
from docketry.functions.dates import readable_day
from docketry.functions.text import null_to_empty
from docketry.operators.headers import normalize_column_names
from docketry.schema import CALENDAR_COLUMNS, FLAG_COLUMNS, TABLE_COLUMNS, header_name
from docketry.sources.csv_files import read_csv

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SheetReport:
    """Data quality counts for a sheet load: dropped rows, and unparseable values in the remaining rows."""

    rows: int
    dropped_rows: int
    nan_case_numbers: int
    unreadable_dates: int
    unreadable_flags: int


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export of the sheet with the case table's column names. Missing columns are filled with ``''``."""
    sheet = normalize_column_names(read_csv(spark, path))
    return sheet.withColumns(
        {name: lit("") for name in TABLE_COLUMNS if name not in sheet.columns}
    )


def format_as_sheet(cases: DataFrame) -> DataFrame:
    """Format a typed case table as string columns with the sheet's headings."""

    def format_cell(name: str) -> Column:
        text = named(name).cast("string")
        return null_to_empty(initcap(text) if name in FLAG_COLUMNS else text)

    def get_heading(name: str) -> str:
        return name if header_name(name) in cases.columns else header_name(name)

    return cases.select(
        *[
            format_cell(name).alias(get_heading(name))
            for name in cases.columns
            if name != "row_id"
        ]
    )


def cast_sheet_columns(sheet: DataFrame) -> DataFrame:
    """Cast the date, flag and numeric columns, keeping every row. Unparseable values become null."""
    sheet = normalize_column_names(sheet)
    casts = {
        "hearing_date": readable_day("hearing_date"),
        **{name: cells.whole_number(name) for name in CALENDAR_COLUMNS},
        **{name: cells.flag(name) for name in FLAG_COLUMNS},
        "num_hearings": cells.whole_number("num_hearings").cast("long"),
    }
    return sheet.withColumns(
        {name: value for name, value in casts.items() if name in sheet.columns}
    )


def load_sheet(sheet: DataFrame) -> DataFrame:
    """Cast the sheet's columns and keep the rows that have a case number."""
    return cast_sheet_columns(sheet).filter(is_case_number())


def audit_sheet(sheet: DataFrame) -> SheetReport:
    """Count and log the rows ``load_sheet`` drops and the values it cannot parse. Scans only four columns."""
    has_case_number = coalesce(is_case_number(), lit(False))
    counts = cast_sheet_columns(sheet).agg(
        count("*"),
        count_if(~has_case_number),
        count_if(col("case_number") == MISSING_CASE_NUMBER),
        count_if(has_case_number & col("hearing_date").isNull()),
        sum(count_if(has_case_number & col(name).isNull()) for name in FLAG_COLUMNS),
    )
    report = SheetReport(*counts.first())
    if report.nan_case_numbers:
        log.warning(
            "%d sheet rows have the case number 'nan'; remove them from the sheet.",
            report.nan_case_numbers,
        )
    is_clean = not (
        report.dropped_rows or report.unreadable_dates or report.unreadable_flags
    )
    log.log(
        logging.INFO if is_clean else logging.WARNING,
        "Loaded the case sheet: %s",
        report,
    )
    return report
