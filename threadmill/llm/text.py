"""Column expressions for processing document text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    # For pure ASCII, lower() is equivalent to translate() and many times faster.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def words(text: Column) -> Column:
    """Tokenize text into lowercase runs of Unicode letters, marks and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def shingle_hashes(word_column: str, shingle_words: int) -> Column:
    """Return the XXH64 hash (seed 42) of each space-joined shingle of ``shingle_words`` words.

    Shorter arrays produce one shingle, and empty arrays produce none. Takes a column name rather
    than an expression, because an expression inside a lambda would be re-evaluated per shingle.
    """
    n_words = F.size(word_column)
    starts = F.sequence(F.lit(1), F.greatest(n_words - shingle_words + 1, F.lit(1)))
    hashes = F.transform(
        starts,
        lambda start: F.xxhash64(
            F.concat_ws(" ", F.slice(word_column, start, shingle_words))
        ),
    )
    return F.when(n_words > 0, hashes).otherwise(F.array().cast("array<bigint>"))
