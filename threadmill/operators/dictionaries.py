"""Dictionary encoding of authors and communities as integer ids for factor models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadmill.functions.numbers import hash_bucket
from threadmill.operators.skew import KeySalter

_N_BUCKETS = 16_384


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of a column."""
    return df.select(column).filter(F.isnotnull(column)).distinct()


def build_dictionary(df: DataFrame, column: str) -> DataFrame:
    """Return ``(<column>, <column>_id)`` with a unique id for each distinct non-null value."""
    return _assign_ids(distinct_values(df, column), column, first_id=0)


def extend_dictionary(existing: DataFrame, df: DataFrame, column: str) -> DataFrame:
    """Append unseen values to an existing dictionary, flagging them with ``is_new``.

    New ids are greater than all existing ones, so factors saved under an existing id stay valid.
    """
    max_id = existing.agg(F.greatest(F.max(f"{column}_id"), F.lit(-1))).first()[0]
    new_values = distinct_values(df, column).join(existing, column, "left_anti")
    new_entries = _assign_ids(new_values, column, max_id + 1).withColumn(
        "is_new", F.lit(True)
    )
    return new_entries.unionByName(existing.withColumn("is_new", F.lit(False)))


def join_authors_and_communities(
    pairs: DataFrame, authors: DataFrame, communities: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join materialized pairs to the author and community tables, each on its shared column."""
    joined = pairs
    for lookup in (authors, communities):
        (join_key,) = set(lookup.columns) & set(pairs.columns)
        joined = KeySalter(pairs, join_key).join(joined, lookup, how)
    return joined


def encode(
    ratings: DataFrame, author_ids: DataFrame, community_ids: DataFrame
) -> DataFrame:
    """Encode materialized ratings as ``(author_id, subreddit_id, rating)``.

    Ratings whose author or community is missing from its dictionary are dropped.
    """
    encoded = join_authors_and_communities(ratings, author_ids, community_ids)
    return encoded.select("author_id", "subreddit_id", "rating")


def decode(
    encoded: DataFrame, author_ids: DataFrame, community_ids: DataFrame
) -> DataFrame:
    """Replace the ids in a materialized DataFrame with ``author`` and ``subreddit``."""
    other_columns = encoded.drop("author_id", "subreddit_id").columns
    decoded = join_authors_and_communities(encoded, author_ids, community_ids)
    return decoded.select("author", "subreddit", *other_columns)


def union_authors_and_communities(
    authors: DataFrame, communities: DataFrame
) -> DataFrame:
    """Union author and community tables with matching schemas, keyed by ``kind`` and ``value``."""

    def normalize_schema(df: DataFrame, kind: str) -> DataFrame:
        renamed = df.withColumnsRenamed({kind: "value", f"{kind}_id": "id"})
        return renamed.select(
            F.lit(kind).alias("kind"), "value", *renamed.drop("value").columns
        )

    return normalize_schema(authors, "author").unionByName(
        normalize_schema(communities, "subreddit")
    )


def _assign_ids(values: DataFrame, column: str, first_id: int) -> DataFrame:
    """Assign ids by numbering values within hash buckets and interleaving the buckets.

    This takes one parallel shuffle, is deterministic for a given set of values, and produces ids
    dense enough that two billion values still fit the 32-bit ids of Spark's ALS.
    """
    bucketed = values.withColumn("_bucket", hash_bucket(_N_BUCKETS, column))
    row_index = (
        F.row_number().over(Window.partitionBy("_bucket").orderBy(column)).cast("long")
        - 1
    )
    value_id = first_id + row_index * _N_BUCKETS + F.col("_bucket")
    return bucketed.select(column, value_id.alias(f"{column}_id"))
