"""Parse raw dump lines into typed post records."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.epoch import utc_hour, utc_year
from threadmill.functions.json_text import (
    extract_exact_number,
    parse_line,
    extract_single_object,
    to_integer,
)
from threadmill.functions.numbers import hash_fraction
from threadmill.functions.posts import post_kind
from threadmill.sources.tables import COMMENTS

INTEGER_FIELDS = ("created_utc", "score", "retrieved_on")
POST_FIELDS = (
    "name",
    "parent_id",
    "body",
    "author",
    "subreddit",
    "created_utc",
    "score",
)
# Needed only to group posts into threads and to distinguish fetches of the same post.
FETCH_FIELDS = ("link_id", "retrieved_on")


def extract_fields(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add ``is_object`` and a string column for each requested top-level field of ``line``."""
    parsed = lines.select(
        "*", _pushdown_barrier(parse_line(F.col("line"), fields).alias("_parsed"))
    )
    return parsed.withColumn("_record", extract_single_object(F.col("_parsed"))).select(
        *lines.columns,
        F.isnotnull("_record").alias("is_object"),
        *[F.col("_record")[field].alias(field) for field in fields],
    )


def decode_lines(lines: DataFrame, fields: Sequence[str] = POST_FIELDS) -> DataFrame:
    """Like :func:`extract_fields`, but convert timestamps and scores to integers.

    No lines are dropped. Missing fields and unparseable numbers become null, as do all fields of
    a line that is not a single JSON object.
    """
    extracted = extract_fields(lines, fields)
    integer_fields = [field for field in fields if field in INTEGER_FIELDS]
    if not integer_fields:
        return extracted
    other_columns = extracted.drop(*integer_fields).columns
    raw_numbers = [
        extract_exact_number(F.col(field), F.col("line"), field).alias(field)
        for field in integer_fields
    ]
    integers = [to_integer(F.col(field)).alias(field) for field in integer_fields]
    return extracted.select(*other_columns, _pushdown_barrier(*raw_numbers)).select(
        *other_columns, _pushdown_barrier(*integers)
    )


def with_created_time(lines: DataFrame) -> DataFrame:
    """Add ``created_utc`` and its UTC ``year``, both null if the line has no valid timestamp."""
    decoded = decode_lines(lines, ["created_utc"]).drop("is_object")
    return decoded.withColumn("year", utc_year(F.col("created_utc")))


def filter_lines_by_year(lines: DataFrame, years: Collection[int]) -> DataFrame:
    """Filter to lines created in the given years, adding ``created_utc`` and ``year``."""
    return with_created_time(lines).filter(F.col("year").isin(list(years)))


def decode_posts(lines: DataFrame) -> DataFrame:
    """Decode all post fields and add each post's ``kind`` and UTC ``year`` and ``hour``."""
    created = F.col("created_utc")
    return decode_lines(lines, (*POST_FIELDS, *FETCH_FIELDS)).withColumns(
        {
            "kind": post_kind(F.col("name")),
            "year": utc_year(created),
            "hour": utc_hour(created),
        }
    )


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return lines that are invalid for at least one job, with the first failure as ``reason``.

    ``lines`` needs a ``source`` column, because only comments require a parent and a body.
    """
    is_comment = F.col("source") == COMMENTS
    failure_conditions = {
        "blank": F.col("line").rlike(r"\A[ \t]*\z"),
        "not_object": ~F.col("is_object"),
        "bad_created_utc": F.isnull("created_utc"),
        "bad_score": F.isnull("score"),
        "no_name": F.isnull("name"),
        "no_author": F.isnull("author"),
        "no_subreddit": F.isnull("subreddit"),
        "no_parent_id": is_comment & F.isnull("parent_id"),
        "no_body": is_comment & F.isnull("body"),
    }
    reason = F.coalesce(
        *[F.when(condition, name) for name, condition in failure_conditions.items()]
    )
    validated = decode_lines(lines).select(*lines.columns, reason.alias("reason"))
    return validated.filter(F.col("reason").isNotNull())


def sample_lines(lines: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Sample lines with probability ``fraction``, using a hash of ``source`` and ``line_id``."""
    return lines.filter(hash_fraction(F.lit(seed), "source", "line_id") < fraction)


def _pushdown_barrier(*columns: Column) -> Column:
    """Wrap columns in a one-row generator so the optimizer cannot inline them in later filters."""
    return F.inline(F.array(F.struct(*columns)))
