"""Strict CSV field splitting and type parsing.

``from_csv`` maps fields by position and silently repairs stray quotes, and ``CAST`` accepts strings
such as ``1f`` as numbers. Ingestion must detect both cases to quarantine malformed lines.
"""

from collections.abc import Mapping

from txrisk.functions.sql import array_of, literal

# Possessive quantifiers keep matching time linear and stack depth constant on long fields.
_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'

_MISSING_NUMBER_PATTERN = r"\A *+(?i:nan)? *+\z"
_INTEGER_PATTERN = r"\A *+([+-]?[0-9]++)(?:\.0*+)? *+\z"
_DOUBLE_PATTERN = r"\A *+([+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|(?i:inf))) *+\z"


def split_fields(line: str) -> str:
    """Split a line into raw fields, keeping quotes and stopping at a stray or unclosed quote."""
    return f"regexp_extract_all(concat({line}, ','), {literal(_FIELD_PATTERN)}, 1)"


def is_well_formed(line: str, fields: str) -> str:
    """Return whether :func:`split_fields` consumed the entire line."""
    return f"(octet_length(concat_ws(',', {fields})) = octet_length({line}))"


def unquote(field: str) -> str:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    inner = f"substr({field}, 2, length({field}) - 2)"
    return f"""IF(startswith({field}, '"'), replace({inner}, '""', '"'), {field})"""


def parse_value(text: str, data_type: str) -> str:
    """Parse a field as ``data_type``; empty fields and NaN or invalid numbers become null."""
    if data_type == "string":
        return f"nullif({text}, '')"
    pattern = _DOUBLE_PATTERN if data_type == "double" else _INTEGER_PATTERN
    return f"try_cast(regexp_extract({text}, {literal(pattern)}) AS {data_type})"


def has_parse_error(parsed_by_raw: Mapping[str, str]) -> str:
    """Return whether :func:`parse_value` failed on any non-missing numeric field."""
    unparsed = array_of(
        f"IF({parsed} IS NULL, {raw}, '')" for raw, parsed in parsed_by_raw.items()
    )
    return f"exists({unparsed}, text -> text <> '' AND NOT rlike(text, {literal(_MISSING_NUMBER_PATTERN)}))"
