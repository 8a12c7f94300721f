"""Test streaming jobs one synthetic micro-batch at a time, restarting after each batch."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force, tangled_forum
from tests.helpers import (
    create_arrow_table,
    assert_rows,
    create_factor_model,
    create_df,
    read_gzip_lines,
    write_dump,
)
from threadmill.operators.training import AlsSettings
from threadmill.operators.word_lists import WordLists
from threadmill.plans import streams
from threadmill.session import clone_session
from threadmill.sources.dumps import stream_dump
from threadmill.sources.tables import SCHEMAS, ForumTables, stream_table
from threadmill.sources.versions import BUCKET_BYTES_SETTING, TableStore
from threadmill.streaming.archive import StreamingArchive
from threadmill.streaming.events import FirstHourReplies, KeywordAlerts
from threadmill.streaming.keyword_depth import StreamingKeywordDepth
from threadmill.streaming.model_refresh import StreamingModel
from threadmill.streaming.outbox import RequestOutbox
from threadmill.streaming.totals import StreamingHourlyProfile, StreamingRatings


class Inbox:
    def __init__(self, spark, base_dir, table):
        self._folder = base_dir / table
        self._schema = SCHEMAS[table]
        self._folder.mkdir()
        self.stream = stream_table(spark, str(self._folder), self._schema)

    def deliver(self, *rows):
        file_index = len(list(self._folder.iterdir()))
        pq.write_table(
            create_arrow_table(self._schema, rows),
            self._folder / f"{file_index}.parquet",
        )
        return self.stream


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "live")


@pytest.fixture
def comments(spark, tmp_path):
    return Inbox(spark, tmp_path, "forum_comments")


@pytest.fixture
def submissions(spark, tmp_path):
    return Inbox(spark, tmp_path, "forum_submissions")


def make_post(name, author="ann", subreddit="cats", **extra_fields):
    return {"name": name, "author": author, "subreddit": subreddit, **extra_fields}


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before commit", "after commit"]
)
def test_batch_is_applied_exactly_once_after_failure(
    spark, folder, comments, submissions, monkeypatch, committed
):
    job = StreamingRatings(spark, folder)
    original_commit = TableStore.commit

    def failing_commit(store, changes):
        if committed:
            original_commit(store, changes)
        raise OSError("power cut")

    job.start(
        comments.deliver(make_post("t1_a", created_utc=9)), submissions.stream
    ).awaitTermination()
    submissions.deliver(make_post("t3_late", created_utc=2))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(TableStore, "commit", failing_commit)
        job.start(comments.stream, submissions.stream).awaitTermination()
    job.start(comments.stream, submissions.stream).awaitTermination()
    assert_rows(job.read(), [("ann", "cats", 3, 2, 9)])
    job.start(
        comments.deliver(make_post("t1_b")), submissions.stream
    ).awaitTermination()
    assert_rows(job.read(), [("ann", "cats", 4, 3, 9)])


def test_uses_rocksdb_state_store_without_changing_caller_config(
    spark, folder, comments, submissions
):
    original_conf = spark.conf.getAll
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    query = StreamingRatings(spark, folder).start(
        comments.deliver(make_post("t1_a")), submissions.stream
    )
    assert spark.conf.getAll == original_conf
    query.awaitTermination()
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path, folder):
    job = StreamingHourlyProfile(spark, folder)
    write_dump(tmp_path / "in" / "1", [{"created_utc": -1, "score": 4}, "not json"])
    query = job.start(stream_dump(spark, f"{tmp_path}/in"), interval="100 milliseconds")
    try:
        query.processAllAvailable()
        write_dump(tmp_path / "2.gz", [{"created_utc": "86399", "score": "1.9"}])
        (tmp_path / "2.gz").rename(tmp_path / "in" / "2.gz")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.read(), [(23, 5, 2, 2.5)])


def test_restart_requires_original_checkpoint(spark, tmp_path, folder):
    job = StreamingHourlyProfile(spark, folder)
    write_dump(tmp_path / "in" / "1", [{"created_utc": 0, "score": 4}])
    job.start(stream_dump(spark, f"{tmp_path}/in")).awaitTermination()
    (tmp_path / "live" / "checkpoint").rename(tmp_path / "mislaid")
    with pytest.raises(RuntimeError, match="checkpoint"):
        job.start(stream_dump(spark, f"{tmp_path}/in"))


def test_archive_is_idempotent_on_replay_and_quarantines_undated_lines(
    spark, tmp_path, folder
):
    job = StreamingArchive(spark, folder)
    line = '{"created_utc": 1136073600, "title": "é"} '
    write_dump(tmp_path / "in" / "1", ["cut off {", '{"created_utc":0}'])
    lines = stream_dump(spark, f"{tmp_path}/in")
    job.start(lines).awaitTermination()
    assert_rows(job.read(), [])
    write_dump(tmp_path / "in" / "2", [line, line])
    job.start(lines).awaitTermination()
    for commit_file in (tmp_path / "live" / "checkpoint" / "commits").glob("*1*"):
        commit_file.unlink()
    job.start(lines).awaitTermination()
    assert_rows(job.read(), [(2006, line)] * 2)
    assert read_gzip_lines(f"{folder}/lines/status=archived/year=2006") == [line] * 2
    assert_rows(job.set_aside(), [("cut off {",)])


def test_late_parents_matches_and_refetches_update_histogram(spark, folder, comments):
    job = StreamingKeywordDepth(spark, folder, words=["x"])

    def update_histogram(*records):
        rows = [
            {"name": name, "parent_id": parent, "body": body}
            for name, parent, body in records
        ]
        job.start(comments.deliver(*rows)).awaitTermination()
        return dict(job.read().collect())

    assert update_histogram(("d", "c", "x"), ("b", "t3", ""), ("apart", "t3", "x")) == {
        1: 2
    }
    assert update_histogram(("c", "b", "")) == {1: 1, 3: 1}
    assert update_histogram(("b", "t3", "x"), ("d", "c", "edited")) == {1: 2, 2: 1}
    # The smaller parent_id takes precedence, reparenting b under a new comment that forms a cycle.
    assert update_histogram(("b", "a", ""), ("a", "d", "")) == {1: 1, 2: 2}
    assert update_histogram(("e", "c", "x")) == {1: 1, 2: 3}


def list_stored_files(folder, *tables):
    return [
        file
        for table in tables
        for file in Path(folder).glob(f"v*/{table}/*/*.parquet")
    ]


def read_last_written_rows(folder, table):
    files = max(Path(folder).glob("v*")).glob(f"{table}/*/*.parquet")
    return [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]


def corrupt_other_partitions(files, *values):
    """Corrupt partitions containing none of ``values``; at least 75% of partitions must qualify."""
    matching_partitions = {
        file.parent
        for file in files
        if any(
            value in values
            for row in pq.ParquetFile(file).read().to_pylist()
            for value in row.values()
        )
    }
    assert len(matching_partitions) <= len({file.parent for file in files}) / 4
    for file in files:
        if file.parent not in matching_partitions:
            # Zero out the file so the batch fails if this partition is not pruned.
            file.write_bytes(bytes(file.stat().st_size))


@pytest.fixture
def partitioning_spark(spark):
    return clone_session(spark, {BUCKET_BYTES_SETTING: "1000"})


def test_small_batch_prunes_tree_partitions_and_writes_only_changed_links(
    partitioning_spark, folder, comments
):
    job = StreamingKeywordDepth(partitioning_spark, folder, words=["x"])
    # Each connected component is a two-node cycle.
    edges = [(f"{a}{n}", f"{b}{n}") for n in range(1000) for a, b in ("ab", "ba")]
    cyclic_comments = [
        make_post(name, parent_id=parent, body="") for name, parent in edges
    ]
    job.start(comments.deliver(*cyclic_comments)).awaitTermination()
    corrupt_other_partitions(list_stored_files(folder, "links", "names"), "a7", "b7")
    job.start(
        comments.deliver(make_post("b7", parent_id="a7", body="x"))
    ).awaitTermination()
    assert_rows(job.read(), [(2, 1)])
    assert [
        (row["tree"], row["name"]) for row in read_last_written_rows(folder, "links")
    ] == [("a7", "b7")]


def test_changed_links_are_committed_without_recomputing_tree_diff(
    spark, folder, comments, monkeypatch, capsys
):
    job = StreamingKeywordDepth(spark, folder, words=["x"])
    original_commit = TableStore.commit

    def explain_and_commit(store, changes):
        changes["links"].explain()
        changes["names"].explain()
        original_commit(store, changes)

    reply_chain = [
        make_post("b", parent_id="a", body=""),
        make_post("c", parent_id="b", body="x"),
    ]
    unrelated_comment = make_post("apart", parent_id="t3", body="")
    job.start(comments.deliver(*reply_chain, unrelated_comment)).awaitTermination()
    monkeypatch.setattr(TableStore, "commit", explain_and_commit)
    job.start(
        comments.deliver(make_post("a", parent_id="t3", body=""), unrelated_comment)
    ).awaitTermination()
    plans = capsys.readouterr().out
    assert "Scan" in plans and "Join" not in plans and "Aggregate" not in plans
    assert_rows(job.read(), [(3, 1)])
    assert_rows(
        [row.values() for row in read_last_written_rows(folder, "names")],
        [("a", "a", False), ("b", "a", False), ("c", "a", False), ("t3", "a", True)],
    )


def test_small_batch_prunes_author_partitions_and_writes_only_changed_ratings(
    partitioning_spark, folder, comments, submissions
):
    authors = {f"u{n}": [1.0] for n in range(1000)}
    initial_model = create_factor_model(partitioning_spark, authors, {"cats": [1.0]})
    job = StreamingModel(partitioning_spark, folder, initial_model, AlsSettings())
    history = [
        make_post("t1_", author, subreddit)
        for author in authors
        for subreddit in ("cats", "dogs")
    ]
    job.start(comments.deliver(*history), submissions.stream).awaitTermination()
    corrupt_other_partitions(
        list_stored_files(folder, "ratings", "author", "saved_author"), "u7"
    )
    job.start(
        comments.deliver(make_post("t1_", "u7")), submissions.stream
    ).awaitTermination()
    assert read_last_written_rows(folder, "ratings") == [
        {"author": "u7", "subreddit": "cats", "rating": 2}
    ]
    assert len(read_last_written_rows(folder, "author")) == 1


def test_small_batch_prunes_outbox_partitions(
    spark, partitioning_spark, tmp_path, folder
):
    requests = Inbox(spark, tmp_path, "recommendation_requests")
    model = create_factor_model(partitioning_spark, {"ann": [1.0]}, {"cats": [1.0]})
    job = RequestOutbox(partitioning_spark, folder, model)
    history = [(n, "ann", f"{n}@mail.example", 1, 0) for n in range(3000)]
    job.start(requests.deliver(*history)).awaitTermination()
    corrupt_other_partitions(list_stored_files(folder, "outbox"), "7@mail.example")
    job.start(requests.deliver(history[7])).awaitTermination()
    assert read_last_written_rows(folder, "outbox") == []


@pytest.mark.parametrize("max_inline", [100, 0], ids=["searched", "joined"])
def test_keyword_alerts_are_deduplicated(spark, folder, comments, max_inline):
    keywords_df = create_df(
        spark, SCHEMAS["keyword_lists"], [("pets", "CAT"), ("pets", "dog"), ("d", "d")]
    )
    job = KeywordAlerts(spark, folder, WordLists.prepare(keywords_df, max_inline))
    comment = make_post("a", body="cat", retrieved_on=1)
    job.start(
        comments.deliver(comment, comment, make_post("b", body="cat\nx"))
    ).awaitTermination()
    job.start(
        comments.deliver(make_post("a", body="cat dog", retrieved_on=2))
    ).awaitTermination()
    assert_rows(job.read(), [("pets", "a", 1, "cat"), ("d", "a", 2, "cat dog")])


def test_first_hour_replies_join_regardless_of_arrival_order(
    spark, folder, comments, submissions
):
    job = FirstHourReplies(spark, folder, n_shards=7)
    submitted_utc = 3000

    def make_replies(*delays):
        return [
            make_post(f"r{delay}", link_id="s", created_utc=submitted_utc + delay)
            for delay in delays
        ]

    job.start(
        comments.deliver(*make_replies(-1, 0, 3601)), submissions.stream
    ).awaitTermination()
    submissions.deliver(*[make_post("s", created_utc=submitted_utc)] * 2)
    job.start(comments.stream, submissions.stream).awaitTermination()
    with pytest.raises(ValueError, match="started with"):
        FirstHourReplies(spark, folder, n_shards=2)
    job = FirstHourReplies(spark, folder)
    job.start(
        comments.deliver(*make_replies(0, 3600)), submissions.stream
    ).awaitTermination()
    assert_rows(job.read(), [("s", "r0", 0), ("s", "r3600", 3600)])


def test_late_submission_prunes_reply_partitions_and_appends_only_new_pairs(
    partitioning_spark, folder, comments, submissions
):
    job = FirstHourReplies(partitioning_spark, folder, n_shards=1)
    history = [
        make_post(f"r{n}", link_id=f"s{n}", created_utc=100) for n in range(3000)
    ]
    history.append(make_post("far", link_id="s7", created_utc=-(2**63)))
    submissions.deliver(make_post("s7", created_utc=90))
    query = job.start(comments.deliver(*history), submissions.stream)
    query.awaitTermination()
    assert sum(state.numRowsTotal for state in query.lastProgress.stateOperators) == 0
    corrupt_other_partitions(list_stored_files(folder, "replies"), "s7")
    submissions.deliver(
        make_post("s7", created_utc=90), make_post("s7", created_utc=40)
    )
    job.start(comments.deliver(history[7]), submissions.stream).awaitTermination()
    assert read_last_written_rows(folder, "pairs") == [
        {"link_id": "s7", "name": "r7", "delay_seconds": 60}
    ]
    assert_rows(job.read(), [("s7", "r7", 10), ("s7", "r7", 60)])


def test_outbox_deduplicates_requests(spark, tmp_path, folder):
    requests = Inbox(spark, tmp_path, "recommendation_requests")
    model = create_factor_model(spark, {"ann": [1.0]}, {"a": [1.0], "b": [2.0]})
    job = RequestOutbox(spark, folder, model)
    email = "ann@mail.example"
    first_batch = [
        (1, "ann", email, 2, 0),
        (2, "ann", None, 2, 0),
        (3, "bob", email, 2, 0),
    ]
    for batch in (first_batch, [(4, "ann", email, 2, 0), (5, "ann", email, 1, 0)]):
        job.start(requests.deliver(*batch)).awaitTermination()
    assert_rows(job.read(), [("ann", email, 2, "b,a"), ("ann", email, 1, "b")])
    rejected_df = job.set_aside().select("request_id", "status")
    assert_rows(rejected_df, [(2, "bad_email"), (3, "unknown_author")])


def test_streaming_model_matches_refit_on_all_ratings(
    spark, folder, comments, submissions
):
    rng = random.Random(6)
    default_vector = [2**-0.5] * 2
    initial_factors = [
        {f"{prefix}{n}": [rng.random(), rng.random()] for n in range(4)}
        for prefix in "uc"
    ]
    job = StreamingModel(
        spark, folder, create_factor_model(spark, *initial_factors), AlsSettings(rank=2)
    )
    anchors = [
        defaultdict(lambda: default_vector, factors) for factors in initial_factors
    ]
    authors, communities = (factors.copy() for factors in anchors)
    ratings = Counter()
    for author_ids in ([1, 2, 4], [2, 5]):
        batch = [
            make_post("t1_", f"u{rng.choice(author_ids)}", f"c{rng.randint(1, 5)}")
            for _ in range(12)
        ]
        job.start(comments.deliver(*batch), submissions.stream).awaitTermination()
        ratings.update(brute_force.compute_ratings(batch))
        refitted = brute_force.refit_factors(
            ratings, 0, communities, anchors=anchors[0]
        )
        authors |= {row["author"]: refitted[row["author"]] for row in batch}
        communities |= brute_force.refit_factors(
            ratings, 1, authors, anchors=anchors[1]
        )
    for actual_df, expected in (
        (job.authors(), authors),
        (job.communities(), communities),
    ):
        vectors = dict(actual_df.drop("n_ratings").collect())
        assert vectors == {
            key: pytest.approx(list(vector)) for key, vector in expected.items()
        }


def test_alert_query_emits_one_alert_per_list_and_matching_comment(spark, tmp_path):
    tables = ForumTables(spark, tangled_forum.write_tables(tmp_path))
    keywords = [
        (list_name, word.lower())
        for list_name, word in tables.keyword_lists.collect()
        if word
    ]
    expected_matches = {
        (list_name, row.name, row.retrieved_on, row.body)
        for row in tables.comments.filter("body IS NOT NULL").collect()
        for list_name, word in keywords
        if word in row.body.lower() and "\n" not in row.body[:-1]
    }
    alerts = streams.stream_keyword_alerts(spark, tables.folder).collect()
    assert alerts and set(alerts) <= expected_matches
    assert_rows(
        [alert[:2] for alert in alerts], {match[:2] for match in expected_matches}
    )


def test_refresh_query_factors_are_independent_of_file_layout(spark, tmp_path):
    tables = ForumTables(spark, tangled_forum.write_tables(tmp_path))
    for file in list(tmp_path.glob("*.parquet")):
        arrow_table = pq.read_table(file)
        output_dir = tmp_path / "scattered" / file.name
        output_dir.mkdir(parents=True)
        for part in range(3):
            pq.write_table(arrow_table[::-1][part::3], output_dir / f"{part}.parquet")
    expected = streams.stream_model_refresh(spark, tables.folder).collect()
    assert sum(row.n_ratings for row in expected if row.dim == 0) == 2 * len(
        brute_force.compute_ratings(tables.posts.collect())
    )
    assert_rows(
        streams.stream_model_refresh(spark, f"{tmp_path}/scattered"), expected, 1e-6
    )
