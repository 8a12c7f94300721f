"""Keyword matching on comment bodies."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default search terms for the keyword studies.
DEFAULT_KEYWORDS = ("hitler", "nazi")


def is_single_line(body: Column) -> Column:
    """Return whether the body is a single line, allowing one trailing newline."""
    return ~body.contains("\n") | (F.instr(body, "\n") == F.length(body))


def has_keyword(
    body: Column, words: Sequence[str] = DEFAULT_KEYWORDS, single_line: bool = True
) -> Column:
    """Return whether the body contains any of the words, ignoring case; false for a null body.

    Words are matched as literal substrings, including inside longer words. With ``single_line``,
    multiline bodies never match.
    """
    if isinstance(words, str) or not words or not all(words):
        raise ValueError("words must be a non-empty list of non-empty strings")
    body_lower = F.lower(body)
    is_match = reduce(
        operator.or_, (body_lower.contains(word.lower()) for word in words)
    )
    if single_line:
        is_match = is_match & is_single_line(body)
    return body.isNotNull() & is_match
