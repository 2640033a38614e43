"""Parse CSV content stored in a string column.

Spark's CSV reader applies one header to every file in a scan. Backup headers vary from file to file,
so the backups are read as text and parsed here.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_substr,
    replace,
    transform,
    when,
)

from docketry.functions.columns import ColumnOrName

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED = r'"(?>[^"]*)(?:""[^"]*)*+"'
_FIELD = rf"(?:{_QUOTED})?+[^,\r\n]*(?:\r(?!\n)[^,\r\n]*)*+"
# A record cannot start at a byte order mark, a line ending or the end of the input.
_RECORD = rf"(?!\A\uFEFF|\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_ENDS_IN_QUOTES = rf'\A(?:(?:{_QUOTED}|(?!"))[^,]*+,)*+"[^"]*+(?:""[^"]*+)*+\z'


def records(text: ColumnOrName) -> Column:
    """Split CSV text into records, skipping empty lines. A quoted field may span lines."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def fields(record: ColumnOrName) -> Column:
    """Split a record into unquoted fields without trimming whitespace."""
    return transform(
        regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1), _unquote
    )


def header(text: ColumnOrName) -> Column:
    """Return the lowercased fields of the first CSV record, or an empty array if there are no records."""
    first_record = regexp_substr(text, lit(_RECORD))
    return coalesce(fields(lower(first_record)), array())


def ends_in_quotes(line: ColumnOrName, *, starts_in_quotes: bool) -> Column:
    """Check whether the line ends inside a quoted field. An opening quote counts only at the start of a field."""
    return concat(lit('"' if starts_in_quotes else ""), line).rlike(_ENDS_IN_QUOTES)


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(field)
