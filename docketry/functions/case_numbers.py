"""Validate case numbers and parse state case numbers, such as ``C112020C57``, into county, year and serial."""

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, regexp_extract_all, regexp_replace, when

from docketry.functions.columns import ColumnOrName, as_column

# The placeholder that a missing case number becomes after a spreadsheet round trip.
MISSING_CASE_NUMBER = "nan"

# Regex patterns for the three parts of a state case number.
_COUNTY = r"C([^ \t\r\n]{2})"
_YEAR = r"(20\d{2})"
_SERIAL = r"C(\d+)"
_STATE_NUMBER = rf"^{_COUNTY}{_YEAR}{_SERIAL}\z"


def is_case_number(text: ColumnOrName = "case_number") -> Column:
    """Return a filter condition that excludes null, empty and ``nan`` case numbers."""
    return ~as_column(text).isin("", MISSING_CASE_NUMBER)


def _extract_match(
    text: ColumnOrName, pattern: str, group: int = 1, occurrence: int = 0
) -> Column:
    return get(regexp_extract_all(text, lit(pattern), group), occurrence)


def parse_parts_strict(text: ColumnOrName) -> dict[str, Column]:
    """Extract the county code, year and serial. All are null unless the entire string is a state case number."""
    column_names = ("county_code", "case_year", "case_serial")
    return {
        name: _extract_match(text, _STATE_NUMBER, group)
        for group, name in enumerate(column_names, start=1)
    }


def parse_parts_lenient(text: ColumnOrName) -> dict[str, Column]:
    """Extract the county code, year and serial by matching each one independently.

    This recovers parts of malformed case numbers, but misreads county code ``20`` as the start of the year.
    """
    return {
        "loose_county": _extract_match(text, _COUNTY),
        "loose_year": _extract_match(text, _YEAR),
        "loose_serial": _extract_match(text, _SERIAL, occurrence=1),
    }


def lookup_path(text: ColumnOrName) -> Column:
    """Where the public terminal keeps a state case, such as ``11/C/2020/C/57``; null for other texts."""
    return when(
        as_column(text).rlike(_STATE_NUMBER),
        regexp_replace(text, _STATE_NUMBER, "$1/C/$2/C/$3"),
    )
