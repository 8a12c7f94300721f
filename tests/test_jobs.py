"""End-to-end tests for the batch jobs. All posts are synthetic, some deliberately corrupted."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_rows,
    comments,
    create_factor_model,
    get_file_mtimes,
    create_df,
    read_gzip_lines,
    create_lines_df,
    write_dump,
)
from threadmill.jobs.archive import (
    archive_year,
    archive_years,
    compact_archive,
    merge_delivery,
)
from threadmill.jobs.hourly_profile import write_hourly_profile
from threadmill.jobs.ingest import InvalidLinesError, ingest_lines, validate_lines
from threadmill.jobs.keyword_depth import write_keyword_depth
from threadmill.jobs.merge import StoredComments, StoredRatings
from threadmill.jobs.recommender import (
    load_or_train,
    write_recommendations,
    write_reports,
)
from threadmill.session import clone_session
from threadmill.sources import archives
from threadmill.sources.archives import Archive
from threadmill.sources.dumps import FILE_ORDER, read_dump, read_numbered_dump
from threadmill.sources.filesystem import Location
from threadmill.sources.tables import union_sources

LINE_2005 = '{"name":"t3_4","created_utc":1136073599,"score":7}'
LINES_2006 = [
    '{"name":"t3_1","created_utc":"1136073600","score":10}',
    ' {"name": "t3_2", "created_utc": 1136077199.9, "score": "-3"} ',
    '{"name":"t3_3","created_utc":1136077200,"score":4,"media":{"tags":["é","\\u00e9"]}}',
    '{"name":"t3_5","created_utc":1167609599,"score":0}',
]
LINE_2007 = '{"name":"t3_6","created_utc":1167609600,"score":1}'
UNDATED_LINES = [
    "",
    '{"name":"t3_7","crea',
    '{"media":{"created_utc":1136073600},"score":1}',
]
LINES = [LINE_2005, *LINES_2006, LINE_2007, *UNDATED_LINES]


class SimulatedFailure(Exception):
    pass


@pytest.fixture
def stop_at_second_folder(monkeypatch):
    """Fail the job once, after it moves its second folder but before it marks it complete."""
    mark_complete = Location.mark_complete
    seen_folders = []

    def fail_on_second_call(folder):
        seen_folders.append(folder)
        if len(seen_folders) == 2:
            raise SimulatedFailure
        mark_complete(folder)

    monkeypatch.setattr(Location, "mark_complete", fail_on_second_call)
    monkeypatch.setattr("threadmill.sources.archives._PUBLISHING_THREADS", 1)


def test_hourly_profile_reads_folders_globs_and_gzip(spark, tmp_path):
    write_dump(tmp_path / "folder" / "nested" / "a.jsonl", LINES[:3])
    write_dump(
        tmp_path / "b.jsonl.gz", [*LINES[3:], {"created_utc": 5, "score": "n/a"}]
    )
    inputs = [f"{tmp_path}/folder", f"{tmp_path}/*.gz"]
    output = f"{tmp_path}/out"
    result = write_hourly_profile(spark, inputs, output)
    assert_rows(result.profile, [(0, 8, 3, 8 / 3), (1, 4, 1, 4.0), (23, 7, 2, 3.5)])
    assert result.n_skipped == 4
    with pytest.raises(FileExistsError):
        write_hourly_profile(spark, inputs, output)


def test_keyword_depth_writes_reports_with_and_without_matches(spark, tmp_path):
    dump = write_dump(
        tmp_path / "comments.jsonl",
        [
            {"name": "t1_a", "parent_id": "t3_x", "body": "plain"},
            {"name": "t1_b", "parent_id": "t1_z", "body": "ALPHA"},
            {"name": "t1_b", "parent_id": "t1_a", "body": "[deleted]"},
            {"parent_id": "t1_a", "body": "alpha without a name"},
            "<html>",
        ],
    )
    result = write_keyword_depth(spark, dump, f"{tmp_path}/found", ["alpha"])
    assert_rows(result.histogram, [(1, 0), (2, 1)])
    assert_rows(result.summary, [(1, 0, 2.0, 2)])
    assert result.n_skipped == 2
    empty_result = write_keyword_depth(spark, dump, f"{tmp_path}/nothing", ["omega"])
    assert_rows(empty_result.histogram, [])
    assert_rows(empty_result.summary, [(0, 0, None, None)])


def test_recommender_reuses_saved_model_without_reading_posts(spark, tmp_path):
    posts = [{"name": "t1_a", "author": "zoë", "subreddit": "cats"}] * 3
    dumps = (
        write_dump(
            tmp_path / "c.jsonl",
            [*posts, {"name": "t1_b", "subreddit": "cats"}, "oops"],
        ),
        write_dump(
            tmp_path / "s.jsonl",
            [{"name": "t3_a", "author": "zoë", "subreddit": "dogs"}],
        ),
    )
    requests = create_df(spark, "author string, n int", [("zoë", 5), ("nobody", 5)])
    first_run = write_recommendations(spark, *dumps, f"{tmp_path}/out", requests)
    assert (first_run.source.action, first_run.source.n_skipped) == ("trained", 2)
    report = "".join(
        file.read_text("utf-8")
        for file in Path(first_run.folder).glob("reports/part-*")
    )
    assert report == "Recommendations for /u/zoë:\n0: /r/cats\n1: /r/dogs\n\n"

    second_run = write_recommendations(
        spark, "/no/such", "/no/such", f"{tmp_path}/out", requests
    )
    assert second_run.source.action == "loaded"
    assert_rows(second_run.answers, first_run.answers.collect(), tolerance=0)


def test_retrains_only_when_model_is_incomplete_or_retrain_is_set(spark, tmp_path):
    posts = comments(spark, [{"name": "t1_a", "author": "ann", "subreddit": "cats"}])
    (tmp_path / "v000000000-stopped" / "author_ids").mkdir(parents=True)
    actions = [
        load_or_train(spark, str(tmp_path), lambda: posts, retrain=retrain).action
        for retrain in (False, False, True)
    ]
    assert actions == ["trained", "loaded", "trained"]


def test_reports_are_written_as_utf8_text(spark, tmp_path):
    model = create_factor_model(spark, {"zoë": [1.0]}, {"été": [1.0]})
    write_reports(
        create_df(spark, "author string, n int", [("zoë", 1)]), model, f"{tmp_path}/out"
    )
    written = b"".join(file.read_bytes() for file in tmp_path.glob("out/text/part-*"))
    assert written == "Recommendations for /u/zoë:\n0: /r/été\n\n".encode()


def test_archived_year_preserves_lines_and_is_readable_by_other_jobs(spark, tmp_path):
    dump = write_dump(tmp_path / "in.jsonl.gz", LINES + LINES_2006[:1])
    output = tmp_path / "out"
    assert archive_year(spark, dump, str(output)) == len(UNDATED_LINES)
    assert list(output.rglob("*.gz")) == [output / "year=2006" / "2006.jsonl.gz"]
    assert read_gzip_lines(output) == sorted(LINES_2006 + LINES_2006[:1])
    with pytest.raises(FileExistsError):
        archive_year(spark, dump, str(output))
    archive_year(spark, dump, str(output), year=1999)
    assert read_gzip_lines(output / "year=1999") == []
    profile = write_hourly_profile(spark, str(output), f"{tmp_path}/profile").profile
    assert_rows(profile.select("hour", "n_posts"), [(0, 3), (1, 1), (23, 1)])


@pytest.mark.usefixtures("stop_at_second_folder")
def test_archiving_resumes_without_rewrites_or_duplicates(spark, tmp_path):
    dumps = {"posts": write_dump(tmp_path / "in.jsonl", LINES)}
    output = tmp_path / "out"
    with pytest.raises(SimulatedFailure):
        archive_years(spark, dumps, str(output))
    mtimes_2006 = get_file_mtimes(output / "source=posts" / "year=2006")
    assert read_gzip_lines(output / "source=posts" / "year=2007") == [LINE_2007]

    lines = archive_years(spark, dumps, str(output)).read()
    assert_rows(
        lines,
        [*(("posts", 2006, line) for line in LINES_2006), ("posts", 2007, LINE_2007)],
    )
    assert get_file_mtimes(output / "source=posts" / "year=2006") == mtimes_2006

    mtimes_before = get_file_mtimes(output)
    archive_years(spark, {"posts": "/no/such"}, str(output))
    assert get_file_mtimes(output) == mtimes_before


@pytest.mark.usefixtures("stop_at_second_folder")
def test_merge_delivery_is_idempotent_across_failures_and_reruns(spark, tmp_path):
    january = create_lines_df(
        spark, [LINE_2005, LINES_2006[0], LINE_2007, LINE_2007], "2007-01"
    )
    february = create_lines_df(spark, [LINE_2007, *UNDATED_LINES], "2007-02 [é]")
    with pytest.raises(SimulatedFailure):
        merge_delivery(january, str(tmp_path))
    merge_delivery(january, str(tmp_path))
    mtimes_2006 = get_file_mtimes(tmp_path / "year=2006")

    archive = merge_delivery(january.union(february), str(tmp_path))
    expected = [(2006, "2007-01", LINES_2006[0]), *[(2007, "2007-01", LINE_2007)] * 2]
    assert_rows(archive.read(), [*expected, (2007, "2007-02 [é]", LINE_2007)])
    assert get_file_mtimes(tmp_path / "year=2006") == mtimes_2006

    mtimes_before = get_file_mtimes(tmp_path)
    merge_delivery(february, str(tmp_path))
    with pytest.raises(FileExistsError, match="other content"):
        merge_delivery(create_lines_df(spark, LINES_2006, "2007-02 [é]"), str(tmp_path))
    assert get_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.usefixtures("stop_at_second_folder")
def test_rejects_file_name_collision_with_partial_delivery(spark, tmp_path):
    january = write_dump(
        tmp_path / "jan" / "comments.jsonl", [LINES_2006[0], LINE_2007]
    )
    february = write_dump(tmp_path / "feb" / "comments.jsonl", LINES_2006[1:3])
    with pytest.raises(SimulatedFailure):
        merge_delivery(read_dump(spark, january), f"{tmp_path}/out")
    with pytest.raises(FileExistsError, match="comments.jsonl"):
        merge_delivery(read_dump(spark, february), f"{tmp_path}/out")


def test_line_numbers_are_independent_of_input_splits_and_other_files(spark, tmp_path):
    dumps = {"a/x.jsonl": 300, "b/x.jsonl": 7, "c.jsonl.gz": 40}
    for name, n_lines in dumps.items():
        write_dump(tmp_path / name, [f"{name} {number}" for number in range(n_lines)])
    expected = [
        (n, f"{name} {n}") for name, n_lines in dumps.items() for n in range(n_lines)
    ]
    for session in (
        spark,
        clone_session(spark, {"spark.sql.files.maxPartitionBytes": "500"}),
    ):
        assert_rows(
            read_numbered_dump(session, str(tmp_path)).drop("dump_file"), expected
        )


@pytest.mark.parametrize("larger", ["01", "02"])
def test_merge_tie_breaking_and_quarantine_are_independent_of_file_size(
    spark, tmp_path, larger
):
    for month in ("01", "02"):
        record = {
            "name": "a",
            "body": month,
            "retrieved_on": 1,
            "pad": "x" * 999 * (month == larger),
        }
        write_dump(tmp_path / "in" / month / "comments.jsonl", ["junk", record])
    stored = StoredComments(spark, f"{tmp_path}/out")
    for path in ("in", "in/01"):
        stored.merge(read_numbered_dump(spark, f"{tmp_path}/{path}"), FILE_ORDER)
        assert_rows(stored.read().select("body"), [("02",)])
        assert stored.set_aside().count() == 2


def test_ingest_keeps_undated_posts_and_quarantines_malformed_lines(spark, tmp_path):
    lines = union_sources(
        create_lines_df(spark, UNDATED_LINES), create_lines_df(spark, [LINE_2007])
    )
    result = ingest_lines(lines, f"{tmp_path}/out")
    posts = result.posts.select("source", "line_id", "kind", "year", "hour")
    expected = [
        ("comments", 2, "other", None, None),
        ("submissions", 0, "submission", 2007, 0),
    ]
    assert_rows(posts, expected)
    assert_rows(
        result.set_aside.select("line_id", "line"), enumerate(UNDATED_LINES[:2])
    )
    assert (tmp_path / "out" / "table=posts" / "year=2007").is_dir()


def test_validation_counts_errors_and_raises_only_in_strict_mode(spark, tmp_path):
    submission = {
        "name": "t3_a",
        "author": "",
        "subreddit": "s",
        "created_utc": "1",
        "score": 1.5,
    }
    lines = union_sources(
        create_lines_df(spark, [submission, "", " "]),
        create_lines_df(spark, [submission]),
    )
    counts = validate_lines(lines, f"{tmp_path}/lenient").counts.drop("dump_file")
    assert_rows(counts, [("comments", "no_parent_id", 1), ("comments", "blank", 2)])
    with pytest.raises(InvalidLinesError, match="dump.jsonl"):
        validate_lines(lines, f"{tmp_path}/strict", strict=True)
    validate_lines(
        lines.filter("source = 'submissions'"), f"{tmp_path}/sound", strict=True
    )


def test_upsert_replaces_stored_comments_only_with_newer_records(spark, tmp_path):
    stored = StoredComments(spark, str(tmp_path))
    stored.create(
        comments(spark, [{"name": n, "body": "old", "retrieved_on": 5} for n in "ab"])
    )
    updates = [
        {"name": "a", "body": "same time", "retrieved_on": 5},
        {"name": "b", "retrieved_on": "6"},
        {"name": "c", "body": "first line", "retrieved_on": 1},
        {"name": "c", "body": "last line", "retrieved_on": 1},
        {"name": "d", "body": "never fetched"},
    ]
    expected = [("a", "old", 5), ("b", None, 6), ("c", "last line", 1)]
    for actions in (["kept", "updated", "inserted"], ["kept"] * 3):
        stored.merge(create_lines_df(spark, updates))
        merged = stored.read().select("name", "body", "retrieved_on", "action")
        assert_rows(merged, [(*row, action) for row, action in zip(expected, actions)])
        assert_rows(stored.set_aside().select("line_id"), [(4,)])


def test_ratings_merge_is_idempotent(spark, tmp_path):
    def make_post(name, author):
        return {"name": name, "author": author, "subreddit": "cats"}

    stored = StoredRatings(spark, str(tmp_path))
    stored.create(comments(spark, [make_post("t1_a", "ann"), make_post("t1_b", None)]))
    new_posts = [
        make_post("t1_b", "bob"),
        make_post("t3_c", "ann"),
        make_post("t3_c", "ann"),
        make_post("t5_d", "cy"),
    ]
    stored.merge(create_lines_df(spark, new_posts))
    assert_rows(stored.read(), [("ann", "cats", 1, 2, 5), ("cy", "cats", None, 1, 0)])
    stored.merge(create_lines_df(spark, new_posts))
    assert_rows(stored.read(), [("ann", "cats", 5, 0, 5), ("cy", "cats", 0, 0, 0)])


def create_fragmented_archive(spark, folder):
    first = create_lines_df(spark, [*LINES_2006, LINE_2007], "a")
    second = create_lines_df(spark, LINES_2006, "b [é]")
    return merge_delivery(first.union(second), str(folder))


def test_compaction_handles_interruption_and_later_deliveries(spark, tmp_path):
    archive = create_fragmented_archive(spark, tmp_path)
    mtimes_2007 = get_file_mtimes(tmp_path / "year=2007")
    archive.merge_year(2006)
    assert_rows(
        archive.read([2006]).select("line"), [(line,) for line in LINES_2006 * 2]
    )

    merge_delivery(create_lines_df(spark, LINES_2006[:1], "c"), str(tmp_path))
    compact_archive(spark, str(tmp_path))
    assert len(list(tmp_path.glob("year=2006/**/*.gz"))) == 1
    assert read_gzip_lines(tmp_path / "year=2006") == sorted(
        LINES_2006 * 2 + LINES_2006[:1]
    )
    assert read_dump(spark, str(tmp_path)).count() == archive.read().count() == 10
    assert get_file_mtimes(tmp_path / "year=2007") == mtimes_2007

    mtimes_before = get_file_mtimes(tmp_path)
    compact_archive(spark, str(tmp_path))
    archive.add(
        create_df(
            spark,
            "year int, dump_file string, line string",
            [(2006, "a", LINES_2006[0])],
        )
    )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_compaction_aborts_if_merged_file_drops_duplicates(
    spark, tmp_path, monkeypatch
):
    create_fragmented_archive(spark, tmp_path)
    mtimes_before = get_file_mtimes(tmp_path)
    original_write = Archive.add_single_file

    def write_deduplicated(archive, lines, file_name, **partition_values):
        original_write(
            archive, lines.dropDuplicates(["line"]), file_name, **partition_values
        )

    monkeypatch.setattr(Archive, "add_single_file", write_deduplicated)
    with pytest.raises(OSError, match="differs"):
        compact_archive(spark, str(tmp_path))
    assert get_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize("can_concatenate", [True, False])
def test_merged_file_is_verified_in_parallel(
    spark, tmp_path, monkeypatch, can_concatenate
):
    spark = clone_session(spark, {"spark.sql.files.maxPartitionBytes": "16k"})
    archive = Archive(spark, str(tmp_path), "year int, dump_file string")
    columns = (
        "2006 AS year",
        "string(id % 8) AS dump_file",
        "md5(string(id)) || ' é' AS line",
    )
    lines = spark.range(0, 4000, 1, 1).selectExpr(*columns)
    archive.add(lines)
    partition_sizes = []
    original_checksum = archives._checksum

    def checksum_spy(df):
        partition_sizes.extend(
            n for _, n in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_checksum(df)

    monkeypatch.setattr(Location, "can_concatenate", lambda _: can_concatenate)
    monkeypatch.setattr(archives, "_checksum", checksum_spy)
    archive.merge_year(2006)
    assert max(partition_sizes) <= 2000 and len(archive.data_files(2006)) == 1
    assert_rows(archive.read().select("line"), [(row.line,) for row in lines.collect()])
