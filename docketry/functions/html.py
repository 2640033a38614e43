"""Extract tables, rows, cells and elements by class from court HTML pages.

Court pages are machine-generated and their tables are flat, so they can be parsed with regexes inside the JVM.
Tag and attribute names are case-insensitive, values may use any quoting, and row and cell end tags are optional.
Nested tables are not supported. Repeated groups use possessive quantifiers, so matching cannot overflow the
stack on long pages.
"""

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    get,
    left,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    size,
    struct,
    transform,
    trim,
    when,
)

from docketry.functions.columns import (
    ColumnOrName,
    array_tail,
    as_column,
    let,
    array_index_of,
)
from docketry.functions.entities import decode_entities
from docketry.functions.text import null_to_empty, tidy, unless_blank

_VALUE = r"""(?>"[^"]*"|'[^']*'|[^\s>]*)"""
_TAG_END = rf"(?:>|(?>[^>=]*)(?:=\s*{_VALUE}[^>=]*)*+>)"
_TAG = rf"</?[a-zA-Z]{_TAG_END}"
_HIDDEN = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)[\s>].*?(?:</\1\s*+>|\z))"
_HIDDEN_PREFILTER = r"<[!sS][-cCtT]"
_VOID_TAGS = "area|br|col|embed|hr|img|input|link|meta|source|wbr"


def _tag_name_pattern(names: str) -> str:
    return rf"(?i:{names})(?=[\s/>])"


def _until_tag_pattern(tags: str) -> str:
    """Build a regex matching everything up to the next start or end tag named in ``tags``."""
    return rf"(?>[^<]*)(?:<(?!/?{_tag_name_pattern(tags)})[^<]*)*+"


_ROW_START = rf"<{_tag_name_pattern('tr')}{_TAG_END}"
_ROW = rf"{_ROW_START}({_until_tag_pattern('tr|table')})"
_CELL_CONTENT = _until_tag_pattern("t[dhr]")
_CELL = rf"<{_tag_name_pattern('t[dh]')}{_TAG_END}({_CELL_CONTENT})"
_CELL_END = rf"(?:</{_tag_name_pattern('t[dh]')}{_TAG_END}{_CELL_CONTENT})*+"
_CELL_AND_NEXT = (
    rf"{_CELL}{_CELL_END}(?=<{_tag_name_pattern('td')}{_TAG_END}({_CELL_CONTENT}))"
)


def _attribute_pattern(name: str, value: str, *, token: bool) -> str:
    """Build a regex for the rest of a start tag whose attribute ``name`` equals ``value`` or has it as a token."""
    value = re.escape(value)
    other_attrs = rf"(?:\s*+(?!(?i:{name})[\s=])[^\s=>]++(?:\s*+=\s*+{_VALUE})?+)*+"
    quoted = [
        rf"{q}(?:[^{q}]*\s)?{value}(?:\s[^{q}]*+)?{q}" if token else q + value + q
        for q in "\"'"
    ]
    return rf"{other_attrs}\s*+(?i:{name})\s*+=\s*+(?:{'|'.join(quoted)}|{value}(?=[\s>])){_TAG_END}"


def strip_hidden_markup(page: ColumnOrName) -> Column:
    """Remove comments, scripts and styles from a page. The other functions expect this to be applied first."""
    page = as_column(page)
    return when(
        page.rlike(_HIDDEN_PREFILTER), regexp_replace(page, _HIDDEN, "")
    ).otherwise(page)


def has_tables(page: ColumnOrName) -> Column:
    """Return whether a page contains a table (false for null). Pages without one are error pages."""
    return null_to_empty(page).rlike(f"<{_tag_name_pattern('table')}")


def _table(attr_pattern: str) -> Column:
    return lit(
        rf"<{_tag_name_pattern('table')}{attr_pattern}{_until_tag_pattern('table')}"
    )


def tables_of_class(page: ColumnOrName, class_name: str) -> Column:
    """Return all tables with the given class, in document order."""
    return regexp_extract_all(
        page, _table(_attribute_pattern("class", class_name, token=True)), 0
    )


def first_table_of_class(page: ColumnOrName, class_name: str) -> Column:
    """Return the first table with the given class, or null."""
    return regexp_substr(
        page, _table(_attribute_pattern("class", class_name, token=True))
    )


def first_table_with_id(page: ColumnOrName, table_id: str) -> Column:
    """Return the first table whose id matches exactly, or null."""
    return regexp_substr(page, _table(_attribute_pattern("id", table_id, token=False)))


def first_elements_of_classes(row: ColumnOrName, class_names: Sequence[str]) -> Column:
    """For each class, return the first matching element of any tag in a table row, or null."""
    return transform(
        array(
            *[regexp_substr(row, lit(_element_pattern(name))) for name in class_names]
        ),
        _truncate_at_closing_tag,
    )


def _element_pattern(class_name: str) -> str:
    """Build a regex for an element with this class. If it nests its own tag, match to the end of the cell."""
    attrs = _attribute_pattern("class", class_name, token=True)
    content = rf"{_until_tag_pattern(r'\1|t[dh]')}(?:(?=<{_tag_name_pattern(r'\1')}){_until_tag_pattern('t[dh]')})?"
    non_void = rf"(?!{_tag_name_pattern(_VOID_TAGS)})([a-zA-Z][^\s/>]*+){attrs}(?:(?<=/>)|{content})"
    return rf"<(?:{non_void}|{_tag_name_pattern(_VOID_TAGS)}{attrs})"


def _truncate_at_closing_tag(element: Column) -> Column:
    """Truncate an ``_element_pattern`` match at the end tag that balances its start tag."""

    def get_tag_name(markup: Column) -> Column:
        return lower(regexp_extract(markup, r"^</?([^\s/>]+)", 1))

    def consume_fragment(acc: Column, fragment: Column) -> Column:
        changes_depth = (get_tag_name(fragment) == acc["name"]) & ~fragment.endswith(
            "/>"
        )
        depth = acc["depth"] + when(~changes_depth, 0).when(
            fragment.startswith("</"), -1
        ).otherwise(1)
        updated = acc.withField("depth", depth).withField(
            "length", acc["length"] + F.length(fragment)
        )
        return when((acc["depth"] > 0) | (acc["length"] == 0), updated).otherwise(acc)

    initial = struct(
        get_tag_name(element).alias("name"),
        lit(0).alias("depth"),
        lit(0).alias("length"),
    )
    length = aggregate(
        regexp_extract_all(element, lit(f"{_TAG}|<|[^<]++"), 0),
        initial,
        consume_fragment,
    )["length"]
    is_nested = element.rlike(r"(?is)^<([^\s/>]++).*?<\1[\s/>]")
    return when(is_nested, left(element, length)).otherwise(element)


def rows(markup: ColumnOrName) -> Column:
    """Extract the inner HTML of each ``tr``."""
    return regexp_extract_all(markup, lit(_ROW), 1)


def has_rows(markup: ColumnOrName) -> Column:
    """Return whether the markup contains a ``tr`` (false for null)."""
    return null_to_empty(markup).rlike(_ROW_START)


def first_row(markup: ColumnOrName) -> Column:
    """Extract the inner HTML of the first ``tr``, or ``''`` if there is none."""
    return regexp_extract(markup, _ROW, 1)


def cells(row: ColumnOrName) -> Column:
    """Extract the inner HTML of each ``td`` and ``th``."""
    return regexp_extract_all(row, lit(_CELL), 1)


def text(markup: ColumnOrName) -> Column:
    """Strip tags and decode HTML entities. Plain text skips both steps."""
    markup = as_column(markup)
    stripped = when(markup.contains("<"), regexp_replace(markup, _TAG, "")).otherwise(
        markup
    )
    decoded = let(
        stripped,
        lambda value: when(value.contains("&"), decode_entities(value)).otherwise(
            value
        ),
    )
    return when(markup.contains("&"), decoded).otherwise(stripped)


def tidy_text(markup: ColumnOrName) -> Column:
    """Extract text, trimming and collapsing whitespace as a browser would. Return null if it is empty."""
    is_plain = ~as_column(markup).rlike(r"[<&\t\r\n]|  ")
    return when(is_plain, unless_blank(trim(markup))).otherwise(tidy(text(markup)))


def labelled_values(table: ColumnOrName) -> Column:
    """Extract ``(label, value)`` pairs, labelling each ``td`` with the preceding cell in its row."""
    labels, values = (
        regexp_extract_all(table, lit(_CELL_AND_NEXT), group) for group in (1, 2)
    )
    return arrays_zip(
        transform(labels, text).alias("label"), transform(values, text).alias("value")
    )


def records(
    table: ColumnOrName,
    columns: Mapping[str, str],
    *,
    read: Callable[[Column], Column] = text,
    drop_ragged: bool = True,
) -> Column:
    """Parse a table into an array of structs, using its first row as the header.

    ``columns`` maps each output field to its column heading. A field is null if the heading or the cell is
    missing. ``read`` extracts the text of a cell. With ``drop_ragged``, rows whose cell count differs from
    the header's are dropped.
    """

    def parse_body(grid: Column, header: Column) -> Column:
        body = array_tail(grid)
        if drop_ragged:
            body = F.filter(body, lambda row: size(row) == size(header))
        indices = array(
            *[array_index_of(header, heading) for heading in columns.values()]
        )
        texts = let(
            indices,
            lambda idx: transform(
                body, lambda row: transform(idx, lambda i: read(get(row, i)))
            ),
        )
        return transform(
            texts,
            lambda row: struct(
                *[row[i].alias(field) for i, field in enumerate(columns)]
            ),
        )

    def parse_grid(grid: Column) -> Column:
        return let(
            transform(get(grid, 0), read), lambda header: parse_body(grid, header)
        )

    return let(transform(rows(table), cells), parse_grid)
