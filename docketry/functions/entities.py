"""Decode HTML character references such as ``&amp;``, ``&#39;`` and ``&#xE9;``."""

from html import unescape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    call_function,
    expr,
    lit,
    regexp_extract_all,
)

from docketry.functions.columns import ColumnOrName

# Each HTML5 entity name followed by its UTF-8 bytes in hex. Lookups scan from the end, so legacy names go last.
_ENTITY_NAMES = sorted(
    (name for name in html5 if name.endswith(";")),
    key=lambda name: (name[:-1] in html5, -len(name)),
)
_ENTITY_LOOKUP = "".join(
    f"&{name}{html5[name].encode().hex()}" for name in _ENTITY_NAMES
)

# Browsers decode code points 128 to 159 as Windows-1252, as legacy pages intend: &#146; is an apostrophe.
_WINDOWS_CHARACTERS = "".join(
    unescape(f"&#{code_point};") for code_point in range(128, 160)
)

# The trailing semicolon is optional for numeric references and legacy entity names.
_LEGACY_ENTITY_NAMES = "|".join(name for name in html5 if not name.endswith(";"))
_REFERENCE_OR_TEXT = rf"&(?:#\d{{1,7}}(?!\d);?|#[xX]\p{{XDigit}}{{1,6}};?|\w++;|{_LEGACY_ENTITY_NAMES})?|[^&]++"
_CODE_POINT_SQL = "int(IF(piece ILIKE '&#x%', conv(btrim(piece, '&#xX;'), 16, 10), btrim(piece, '&#;')))"
_CODE_POINT_TO_CHAR_SQL = f"""CASE
    WHEN point = 0 OR point > {0x10FFFF} OR point BETWEEN {0xD800} AND {0xDFFF} THEN '\N{REPLACEMENT CHARACTER}'
    WHEN point BETWEEN 128 AND 159 THEN substr('{_WINDOWS_CHARACTERS}', point - 127, 1)
    ELSE decode(unhex(lpad(hex(point), 8, '0')), 'UTF-32') END"""
_ENTITY_HEX_SQL = f"substring_index(substring_index('{_ENTITY_LOOKUP}', btrim(piece, ';') || ';', -1), '&', 1)"
_DECODE_LAMBDA_SQL = f"""piece -> CASE
    WHEN piece LIKE '&#%' THEN transform(array({_CODE_POINT_SQL}), point -> {_CODE_POINT_TO_CHAR_SQL})[0]
    WHEN piece LIKE '&_%' THEN transform(array({_ENTITY_HEX_SQL}), hex -> IF(hex = '', piece, string(unhex(hex))))[0]
    ELSE piece END"""


def decode_entities(text: ColumnOrName) -> Column:
    """Decode numeric and named references in one pass (``&amp;lt;`` becomes ``&lt;``), leaving unknown ones as is."""
    tokens = regexp_extract_all(text, lit(_REFERENCE_OR_TEXT), 0)
    return array_join(call_function("transform", tokens, expr(_DECODE_LAMBDA_SQL)), "")
