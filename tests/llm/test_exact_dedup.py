import hashlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import create_arrow_table, assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    random_text,
    run_sql,
    add_placeholder_columns,
)
from threadmill.llm import queries
from threadmill.llm.exact_dedup import (
    StreamingExactDedup,
    drop_exact_copies,
    group_exact_duplicates,
    stream_documents,
)

LONG_TEXT = random_text(200_000, 1)
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(10, "Same É"), (11, "sAME É"), (12, "same é"), (13, "same É ")],
    *[(20, LONG_TEXT + "a"), (21, LONG_TEXT.upper() + "A"), (22, LONG_TEXT + "b")],
    *[(30, "twice"), (30, "twice"), (30, "other"), (None, "twice"), (None, "alone")],
    *[(100 + n, "hot") for n in range(40)],
]


def deliver(path, rows):
    path.parent.mkdir(exist_ok=True)
    pq.write_table(
        create_arrow_table("doc_id bigint, text string", rows), path, row_group_size=7
    )
    return str(path)


def expected_groups(rows):
    groups = defaultdict(list)
    for id_, text in rows:
        groups[ascii_lower(text)].append(id_)
    results = []
    for text, ids in groups.items():
        ids.sort(key=lambda id_: -1 if id_ is None else id_, reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        results += [
            (id_, ids[0], len(ids), n == 0, digest) for n, id_ in enumerate(ids)
        ]
    return results


@pytest.mark.parametrize("session", ["spark", "unaided_spark"])
def test_groups_edge_case_rows_from_path_with_special_characters(
    request, session, tmp_path
):
    spark = request.getfixturevalue(session)
    path = deliver(tmp_path / "a b%20[1]{x,y}.parquet", ROWS)
    assert_rows(group_exact_duplicates(spark, path).drop("key"), expected_groups(ROWS))


def test_streaming_state_survives_restarts_and_handles_hash_collisions(spark, tmp_path):
    batches = [
        [(5, "aa"), (6, "b")],
        [(1, "AA"), (2, "cc"), (7, "ddd")],
        [(3, "CC"), (9, "aa"), (4, "ee")],
    ]
    for batch_index, rows in enumerate(batches):
        deliver(tmp_path / "inbox" / f"{9 - batch_index}.parquet", rows)
        # Use the text length as the digest to force collisions between different texts.
        dedup = StreamingExactDedup(
            spark,
            str(tmp_path / "live"),
            digest=lambda text: F.length(text).cast("string"),
        )
        query = dedup.start(stream_documents(spark, str(tmp_path / "inbox")))
        query.awaitTermination()

    expected = [row[:4] for row in expected_groups(sum(batches, []))]
    assert_rows(dedup.read().drop("key", "digest"), expected)
    assert_rows(
        dedup.seen().filter("is_copy").select("doc_id", "copy_of"), [(1, 5), (9, 5)]
    )
    (state,) = query.lastProgress.stateOperators
    assert state.numRowsTotal == 3 and "rocksdbGetCount" in state.customMetrics
    assert query.lastProgress.numInputRows == len(batches[-1])


@pytest.mark.parametrize("session", ["spark", "unaided_spark"])
def test_dedup_keeps_one_row_per_group_with_all_columns(request, session):
    extra_columns = "key", "row", "kept", "digest", "locator"
    df = add_placeholder_columns(
        documents(request.getfixturevalue(session), ROWS), *extra_columns
    )
    result = drop_exact_copies(df)
    assert result.columns == df.columns
    assert_rows(
        result.select("doc_id", "key"),
        [(row[0], "own key") for row in expected_groups(ROWS) if row[3]],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_copies(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, tables_dir):
    path = f"{tables_dir}/documents.parquet"
    columns, rows = run_sql("documents", path, queries.EXACT_DUPLICATES_SQL)
    result = queries.exact_duplicates(spark, tables_dir)
    assert result.columns == columns
    assert_rows(result, rows)
