"""Map between source headers and canonical column names."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from docketry.schema import TABLE_COLUMNS, header_name


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lowercase all column names and map source headers such as ``date`` and ``type`` to canonical names.

    Raises ``ValueError`` if two columns differ only in case.
    """
    names = [name.lower() for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"Columns differ only in case: {duplicates}")
    header_to_column = {
        header_name(column): column for column in TABLE_COLUMNS if column not in names
    }
    return df.toDF(*[header_to_column.get(name, name) for name in names])


def source_headings(columns: Sequence[str]) -> Column:
    """Return an array of the headings used for these columns in source files and spreadsheet tabs."""
    return lit([header_name(column) for column in columns])
