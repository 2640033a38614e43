"""Parse spreadsheet cells into typed values. Invalid input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, substring_index, trim, when

from docketry.functions.columns import ColumnOrName, as_column


def flag(text: ColumnOrName) -> Column:
    """Parse ``true`` or ``false`` as a boolean, ignoring case and surrounding spaces."""
    normalized = lower(trim(text))
    return when(normalized == "true", True).when(normalized == "false", False)


def whole_number(text: ColumnOrName) -> Column:
    """Parse an integer of up to nine digits, allowing the ``.0`` suffix that spreadsheets add."""
    text = as_column(text)
    return when(
        text.rlike(r"^ *\d{1,9}(?:\.0)? *\z"), substring_index(text, ".", 1).cast("int")
    )


def amount(text: ColumnOrName) -> Column:
    """Parse a monetary amount such as ``$1,234.50`` or ``1250``. Credits such as ``($85.00)`` return null."""
    numeric_text = regexp_replace(trim(text), r"^\$|,", "")
    return when(
        numeric_text.rlike(r"^\d{1,12}(?:\.\d\d?)?\z"),
        numeric_text.cast("decimal(18,2)"),
    )
