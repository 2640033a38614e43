"""Manually entered note columns, whose headers vary across files and tabs.

Readers store each row's notes in the ``NOTES`` map column. In a case table, each header is a separate column.
"""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, map_keys

from docketry.schema import FILE_NOTE_COLUMNS, TABLE_COLUMNS

NOTES = "_notes"

# Column names reserved by the jobs and the store.
_RESERVED_COLUMNS = (
    *TABLE_COLUMNS,
    "row_id",
    "tab_id",
    "file_name",
    "line_no",
    "segment",
)


def expand_notes(df: DataFrame) -> DataFrame:
    """Expand ``NOTES`` into columns: the standard notes, then any others sorted by name. Scans ``df`` twice.

    Column names are the lowercased headers. Reserved names are prefixed with ``note_``, as is the later of
    two headers that differ only in case.
    """
    headers = {
        header for [header] in df.select(explode(map_keys(NOTES))).distinct().collect()
    }
    columns = {}
    for header in [*FILE_NOTE_COLUMNS, *sorted(headers.difference(FILE_NOTE_COLUMNS))]:
        name = header.lower()
        if re.sub("^(note_)+", "", name) in _RESERVED_COLUMNS or re.match(
            "(note_)*_", name
        ):
            name = f"note_{name}"
        while name in columns:
            name = f"note_{name}"
        columns[name] = col(NOTES)[header]
    return df.withColumns(columns).drop(NOTES)
