"""Strict parsing of JSON lines and their numeric values."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "__end_of_line__"
# Randomized per process so that input lines cannot forge the sentinel.
_SENTINEL_VALUE = secrets.token_hex(8)

_PLAIN_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?\z"
_SCIENTIFIC_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?[eE][+-]?[0-9]+\z"
# Captures the text before the next unquoted number, then the number itself. Assumes valid JSON.
_NEXT_BARE_NUMBER = r'\G((?:[^-0-9"]++|"(?:[^"\\]++|\\.)*+")*+)([-+.0-9eE]++)'


def parse_line(line: Column, fields: Sequence[str]) -> Column:
    """Parse a line for :func:`extract_single_object`, reading top-level ``fields`` as strings.

    ``from_json`` stops after the first object and would accept two concatenated records. To
    detect this, the line is wrapped in an array and followed by a sentinel, which is only parsed
    as the second element if the object has no trailing content.
    """
    schema = StructType(
        [StructField(name, StringType()) for name in (*fields, _SENTINEL_FIELD)]
    )
    wrapped = F.concat(
        F.lit("["), line, F.lit(f',{{"{_SENTINEL_FIELD}":"{_SENTINEL_VALUE}"}}]')
    )
    return F.from_json(wrapped, ArrayType(schema), _STRICT_JSON_OPTIONS)


def extract_single_object(parsed: Column) -> Column:
    """Return the parsed fields as a struct, or null unless the line was exactly one JSON object."""
    is_valid = (F.size(parsed) == 2) & (
        F.get(parsed, 1)[_SENTINEL_FIELD] == _SENTINEL_VALUE
    )
    return F.when(is_valid, F.get(parsed, 0))


def extract_exact_number(text: Column, line: Column, field: str) -> Column:
    """Return a field's parsed ``text``, or its raw digits if rounding could affect truncation.

    The parser rounds an unquoted decimal to a double. That can only change the integer part when
    the result is a whole number, so only those lines are reparsed, with their numbers quoted.
    """
    quoted = F.regexp_replace(line, _NEXT_BARE_NUMBER, '$1"$2"')
    digits = F.from_json(quoted, StructType([StructField(field, StringType())]))[field]
    return F.when(
        text.contains(".") & (text.try_cast("double") % 1 == 0), digits
    ).otherwise(text)


def to_integer(text: Column) -> Column:
    """Parse a JSON number, truncating toward zero; null on invalid input or 64-bit overflow."""
    magnitude = F.abs(text.try_cast("double"))
    # Ruling out extreme exponents first keeps the exact decimal conversion cheap.
    scaled = F.when(magnitude < 0.5, F.lit(0)).when(
        magnitude < 1e19, text.try_cast("decimal(38,18)").try_cast("long")
    )
    integer_part = F.substring_index(text, ".", 1).try_cast("long")
    return F.when(text.rlike(_PLAIN_NUMBER), integer_part).when(
        text.rlike(_SCIENTIFIC_NUMBER), scaled
    )
