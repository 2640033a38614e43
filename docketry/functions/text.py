"""Column functions for normalising free text."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace, sha2, trim, upper, when

from docketry.functions.columns import ColumnOrName, as_column, let


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def unless_blank(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    text = as_column(text)
    return when(text != "", text)


def code(text: ColumnOrName) -> Column:
    """Normalise text to its upper-cased Unicode letters and numbers. Null becomes ``''``.

    Used as a match key for actions and names, so comparisons ignore case, spacing and punctuation.
    """
    return upper(regexp_replace(null_to_empty(text), r"[^\p{L}\p{N}]+", ""))


def is_filled_in(text: ColumnOrName) -> Column:
    """Return whether the text contains a letter or number. False for a list of empty names such as ``', '``."""
    return null_to_empty(text).rlike(r"[\p{L}\p{N}]")


def tidy(text: ColumnOrName) -> Column:
    """Trim the text and collapse whitespace to single spaces. Return null if the result is empty."""
    return let(trim(regexp_replace(text, r"[ \t\r\n]+", " ")), unless_blank)


def folder_name(text: ColumnOrName) -> Column:
    """Return a unique, filesystem-safe partition directory name for the text.

    Short values made of safe characters stay readable; all others are replaced by their SHA-256 digest.
    """
    text = as_column(text)
    return when(text.rlike(r"^[A-Za-z0-9][A-Za-z0-9 ._-]{0,59}\z"), text).otherwise(
        sha2(text, 256)
    )
