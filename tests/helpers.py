"""Helpers for building small test tables and comparing results."""

import gzip
import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadmill.sources.models import FactorModel
from threadmill.sources.tables import SCHEMAS

RATING_SCHEMA = "author string, subreddit string, rating bigint"


def create_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, schema, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows))


def comments(spark, rows):
    return create_df(spark, SCHEMAS["forum_comments"], rows)


def create_vectors_df(spark, key, features):
    return create_df(spark, f"{key} string, features array<double>", features.items())


def create_factor_model(spark, authors, communities):
    """Build a model from two dicts of vectors, with ids that do not fit in 32 bits."""
    parts = []
    for key, features in (("author", authors), ("subreddit", communities)):
        rows = [
            (2**40 + 3 * index, *entry) for index, entry in enumerate(features.items())
        ]
        df = create_df(
            spark, f"{key}_id bigint, {key} string, features array<double>", rows
        )
        parts.append((df.drop("features"), df.drop(key)))
    (author_ids, author_factors), (community_ids, community_factors) = parts
    return FactorModel(author_ids, community_ids, author_factors, community_factors)


def to_json_line(record):
    return record if isinstance(record, str) else json.dumps(record, ensure_ascii=False)


def create_lines_df(spark, records, dump_file="dump.jsonl"):
    rows = [
        (index, dump_file, to_json_line(record)) for index, record in enumerate(records)
    ]
    return create_df(spark, SCHEMAS["comment_lines"], rows)


def write_dump(path, records):
    """Write a dump file, gzipped if its suffix is ``.gz``, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    data = "".join(f"{to_json_line(record)}\n" for record in records).encode()
    path.write_bytes(gzip.compress(data) if path.suffix == ".gz" else data)
    return str(path)


def read_gzip_lines(directory):
    """Return the sorted lines of all gzip files under a directory, without using Spark."""
    texts = [
        gzip.decompress(file.read_bytes()).decode()
        for file in Path(directory).rglob("*.gz")
    ]
    return sorted(line for text in texts for line in text.split("\n")[:-1])


def get_file_mtimes(directory):
    return {
        file: file.stat().st_mtime_ns
        for file in Path(directory).rglob("*")
        if file.is_file()
    }


def run_sql(tables_dir, sql):
    """Run a DuckDB query over a directory of tables and return its column names and rows."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.sql(f"CREATE VIEW {table} AS FROM '{tables_dir}/{table}.parquet'")
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def assert_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""
    actual_rows = _sort_rows(actual.collect() if hasattr(actual, "collect") else actual)
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}: {actual_rows[:20]}"
    for row, expected_row in zip(actual_rows, expected_rows):
        pairs = zip(row, expected_row, strict=True)
        assert all(
            _values_match(a, b, tolerance) for a, b in pairs
        ), f"{row} != {expected_row}"


def _values_match(a, b, tolerance):
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def _sort_rows(rows):
    def sort_key(value):
        return value is None, round(value, 6) if isinstance(value, float) else value

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])
